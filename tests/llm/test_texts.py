"""Quality rules, secrets and near-duplicates against plain Python versions."""

import random
import re
import time
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from touchline.llm import components, quality, secrets, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text or "")
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_quality_counts(spark, odd_docs):
    texts = [None, "a b c a b c", "a a a a", "x\nx\n\n \nx # |", "a b", "ä b c d ä b c\n...", *(r.text for r in odd_docs.collect())]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: tuple(r)[1:6] for r in quality.quality(docs).collect()}
    assert got == {i: plain_counts(t) for i, t in enumerate(texts)}


def test_good_documents_stay_whole(spark):
    good = " ".join(f"the word{i} and" for i in range(40))
    docs = spark.createDataFrame([(1, good, 5), (2, None, 5), (3, "% " * 90, 5), (1, good, 5)], "doc_id int, text string, kept int")
    assert [tuple(r) for r in quality.keep_good(docs).collect()] == [(1, good, 5)] * 2
    assert quality.keep_good(docs.limit(0)).count() == 0


# All credentials below are made up for the test.
KEY = "wJalrXUtnFEMIK7MDENGbPxRfiCYzzEXAMPLEKEY"[:40].ljust(40, "Q")


def found(spark, text):
    row = secrets.find_secrets(spark.createDataFrame([(1, text)], "doc_id int, text string")).first()
    return [(s.kind, text[s.start:s.end]) for s in row.spans]


def test_weak_parts_need_the_parts_that_complete_them(spark):
    access = "AKIA" + "A1" * 8
    assert found(spark, f"é {access} and {KEY} at https://api.example.com/v1") == [
        ("access", access), ("key", KEY), ("endpoint", "https://api.example.com/v1")]
    assert found(spark, f"only {KEY} at https://api.example.com/v1") == []
    assert found(spark, f"{access} {'far ' * 80} {KEY}") == [("access", access)]
    assert found(spark, "user=bob password: hunter22") == [("identifier", "user=bob"), ("assign", "password: hunter22")]


def test_keys_are_found_right_after_an_equals_sign(spark):
    access = "AKIA" + "A1" * 8
    for line in (f"AWS_ACCESS_KEY_ID={access}\nAWS_SECRET_ACCESS_KEY={KEY}\n", f"export ID={access} KEY={KEY}",
                 f"https://api.example.com/v1?id={access}&key={KEY}&x=1"):
        assert found(spark, line) == [("access", access), ("key", KEY)]
    address = f"https://api.example.com/v1?user=bob&key={KEY}"
    assert found(spark, address) == [("endpoint", address), ("identifier", "user=bob"), ("key", KEY)]


def test_names_and_folders_are_no_keys(spark):
    assert found(spark, f"client_id={KEY} user=bob") == []
    assert found(spark, f"user=bob https://example.com/{'a' * 17}/{'b' * 18}.html") == []


def test_short_values_are_dropped_with_what_they_span(spark):
    assert found(spark, "token=token: abcdefg") == []
    assert found(spark, 'API_KEY = "abc.def" ' + "0f" * 12) == [("assign", 'API_KEY = "abc.def'), ("hex", "0f" * 12)]


def test_redaction_keeps_rows_and_columns(spark):
    docs = spark.createDataFrame([(1, "é password=abcdef end", 9, "s"), (2, None, None, "s"), (3, "clean", 5, "s")],
                                 "doc_id int, text string, n_chars long, spans string")
    got = sorted(map(tuple, secrets.redact_secrets(docs).collect()))
    assert got == [(1, "é [redacted] end", 16, "s"), (2, None, None, "s"), (3, "clean", 5, "s")]


def test_redaction_blots_out_keys_in_settings_and_addresses(spark):
    access = "AKIA" + "A1" * 8
    docs = spark.createDataFrame([(1, f"ID={access}\nKEY={KEY}\n"), (2, f"see https://example.com/?user=bob&key={KEY}&x=1 end")],
                                 "doc_id int, text string")
    assert sorted(map(tuple, secrets.redact_secrets(docs).collect())) == [
        (1, "ID=[redacted]\nKEY=[redacted]\n"), (2, "see https://example.com/?[redacted]&key=[redacted]&x=1 end")]


def plain_spans(text, scope=200):
    """All spans by comparing each weak candidate with every other part."""
    found = {kind: [(m.start(), 3 if kind in secrets.WEAK else list(secrets.STRONG).index(kind), m.end(), kind, m)
                    for m in re.finditer(pattern, text)] for kind, pattern in (secrets.STRONG | secrets.WEAK).items()}
    found["assign"] = [s for s in found["assign"] if len(s[4][2]) >= 6]
    found["key"] = [s for s in found["key"] if "://" not in s[4][0]]

    def near(s, others, reach=0):
        return any(o[0] < s[2] + reach and s[0] < o[2] + reach for o in others)

    strong = [s for kind in secrets.STRONG for s in found[kind]]
    found["key"] = [s for s in found["key"] if not near(s, found["identifier"])]
    weak = {kind: [s for s in found[kind] if not near(s, strong)] for kind in secrets.WEAK}
    names, values = found["access"] + weak["identifier"], found["assign"] + found["hex"] + weak["key"]
    linked = [s for s in weak["key"] if near(s, names, scope)] + [s for s in weak["identifier"] if near(s, values, scope)]
    linked += [s for s in weak["endpoint"] if near(s, names, scope) and near(s, values, scope)]
    return sorted(s[:4] for s in strong), sorted(s[:4] for s in strong + linked)


def test_spans_and_redaction_equal_a_plain_search(spark):
    draw = random.Random(4)
    parts = ["é𝒳 plain ", "words " * 30, "token=abc ", "Secret: 'hunter22x' ", "AKIA" + "B2" * 9 + " ", "0f" * 13 + "\n", f"{KEY} ", "login=eve ",
             "https://x.example.com/a?b=1 ", "api_key=" + "ab12" * 9 + " ", "https://y.example.com/?user=bob&key=" + KEY + " "]
    texts = ["".join(draw.choices(parts, k=draw.choice([3, 12, 60, 700]))) for _ in range(40)] + ["", "0f" * 20 + " " + "ab" * 700]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(len(texts), None)], "doc_id int, text string")
    got = {r.doc_id: ([tuple(s) for s in r.strong], [tuple(s) for s in r.spans]) for r in secrets.find_secrets(docs).collect()}
    assert got == {i: plain_spans(t) for i, t in enumerate([*texts, ""])}
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(docs).collect()}
    for i, text in enumerate(texts):
        out, at = "", 0
        for start, _, end, kind in got[i][1]:
            if kind != "endpoint":
                out += text[at:start] + secrets.REDACTED if start >= at else ""
                at = max(at, end)
        assert clean[i] == out + text[at:]
    assert clean[len(texts)] is None


def test_a_long_list_of_checksums_is_read_in_seconds(spark):
    sums = " ".join(f"{i:040x}" for i in range(50_000))
    docs = spark.createDataFrame([(1, sums)], "doc_id int, text string")
    began = time.monotonic()
    assert secrets.redact_secrets(docs).first().text == " ".join([secrets.REDACTED] * 50_000)
    assert time.monotonic() - began < 60


def plain_groups(marks, max_bits=3):
    group = {m: m for m in marks}
    for _ in marks:
        for a in marks:
            for b in marks:
                if bin((a ^ b) & (2**64 - 1)).count("1") <= max_bits:
                    group[a] = group[b] = min(group[a], group[b])
    return group


@settings(max_examples=3, deadline=None)
@given(base=st.integers(-2**63, 2**63 - 1), flips=st.lists(st.sets(st.integers(0, 62), max_size=5), max_size=25))
def test_close_fingerprints_are_all_linked(spark, base, flips):
    marks = sorted({base ^ sum(1 << b for b in bits) for bits in flips} | {base, 0})
    df = spark.createDataFrame([(m,) for m in marks], "fingerprint long")
    got = dict(map(tuple, components.connected_components(simhash.close_pairs(df)).collect()))
    want = plain_groups(marks)
    assert {m: got.get(m, m) for m in marks} == want


def test_one_document_of_each_group_stays(spark, odd_docs):
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(odd_docs).collect()}
    assert {(1, 1), (2, 2), (3, 2), (None, None)} <= found
    kept = [r.doc_id for r in simhash.drop_near_duplicates(odd_docs).collect()]
    assert Counter(kept) == Counter([1, 2, None, 4, 5, 6])
    assert simhash.drop_near_duplicates(odd_docs.limit(0)).count() == 0
