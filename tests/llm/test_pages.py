"""Archive, main text, URL filter and phrase fingerprints."""

import hashlib
import itertools
import time

from pyspark.sql import functions as F

from touchline.llm import maintext, phrases, queries, urls, warc
from touchline.llm.blocks import read_blocks
from touchline.llm.labelled_pages import labelled_pages


def test_archive_gives_back_exact_records(spark, scratch_dir):
    big, small = "ü" * 600, "tiny"
    pages = [(1, "http://a/1", big), (3, "http://a/3", big), (2, None, big), (4, "http://a/4", small), (5, "x", small), (6, "y", None)]
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), scratch_dir + "/w")
    rows = {r.page_id: r for r in warc.read_records(spark, scratch_dir + "/w").collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in rows.items()} == {
        1: ("revisit", 3), 2: ("revisit", 3), 3: ("response", None), 4: ("response", None), 5: ("response", None), 6: ("response", None)}
    assert warc.read_payloads(spark, scratch_dir + "/w").count() == 3
    head, block = bytes(rows[3].record).split(b"\r\n\r\n", 1)
    assert block == big.encode() + b"\r\n\r\n" and b"Content-Length: 1200" in head
    assert b"sha1:" + hashlib.sha1(big.encode()).hexdigest().encode() in head


def test_digests_come_from_the_rebuilt_records(spark, scratch_dir, monkeypatch):
    big = "ü" * 600
    pages = [(1, "http://a/é", big), (3, "http://a/3", big), (4, None, "tiny"), (6, "y", None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{scratch_dir}/pages.parquet")

    def want(end=b""):
        kinds = {1: ("revisit", 3)}
        texts = {i: (html or "").encode() + (b"" if i in kinds else end) for i, _, html in pages}
        return [(i, len(t), hashlib.sha1(t).hexdigest(), *kinds.get(i, ("response", None))) for i, t in texts.items()]

    assert sorted(map(tuple, queries.archived_pages(spark, scratch_dir).collect())) == want()
    read = warc.read_records
    monkeypatch.setattr(warc, "read_records", lambda *a: read(*a).withColumn("record", F.concat("record", F.lit(b"more"))))
    assert sorted(map(tuple, queries.archived_pages(spark, scratch_dir).collect())) == want(b"\r\n\r\n")


def test_main_text_on_pages_the_model_has_not_seen(spark):
    model = maintext.train(labelled_pages())
    held_out = [(guess, label) for html, labels in labelled_pages(200, seed=99)
                for guess, label in zip(maintext.label(read_blocks(html), model), labels)]
    assert sum(a == b for a, b in held_out) / len(held_out) > 0.98
    page = ("<title>t</title><nav><a href='/'>Home</a></nav><div class='ad'>Buy this now.</div><article><h1>A &amp; B</h1>"
            "<p><b>One\n two.<br><p>Three.</p></article><div class='comments'><p>I think so too.</p></div><footer>&copy; us</footer>")
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (2, None, "")], "page_id long, url string, html string")
    assert sorted((r.page_id, r.text) for r in maintext.extract(pages, model).collect()) == [
        (1, "A & B\n\nOne two.\n\nThree."), (2, ""), (2, "")]


def test_names_of_the_whole_page_change_nothing():
    part = "<div class='ad'>Buy</div><article><p>One two three.</p></article>"
    plain = read_blocks(f"<html><body>{part}")
    for name in ("single comments-open", "footer-dark", "with-ads", "ad-free"):
        assert read_blocks(f"<html class='{name}'><body id='x' class='{name}'>{part}") == plain


def test_unclosed_elements_are_read_in_seconds():
    began = time.monotonic()
    blocks = read_blocks("<div class='a'>x<p>y" * 100_000)
    assert len(blocks) == 200_000 and blocks[-2].around == blocks[2].around
    assert time.monotonic() - began < 30


def labelling_score(blocks, model, labels):
    weights = sum(model.weights.get(f, 0.0) for b, main in zip(blocks, labels) if main for f in (*b.around, *maintext.shape(b)))
    return weights + model.begin[labels[0]] + sum(model.moves[a][b] for a, b in zip(labels, labels[1:]))


def test_decoding_finds_the_best_of_all_labellings():
    model = maintext.train(labelled_pages())
    for html, _ in labelled_pages(60, seed=3):
        blocks = read_blocks(html)[:8]
        found = maintext.label(blocks, model)
        scores = {ys: labelling_score(blocks, model, ys) for ys in itertools.product((False, True), repeat=len(blocks))}
        assert scores[tuple(map(bool, found))] >= max(scores.values()) - 1e-6


def test_url_rules_and_models(spark):
    made_up = [f"http://{w}{i}.com/en/{i}" for i in range(40) for w in ("garden", "bread")]
    made_up += [f"http://{w}{i}.net/fr/{i}" for i in range(40) for w in ("casino", "pills")]
    asked = ["http://garden7.org/x", "http://casino7.org/x", None, "no scheme", "HTTP://WWW.Example.COM/en/?q", "http://a.example.com/en/#t"]
    rows = spark.createDataFrame(list(enumerate(asked + made_up)), "page_id int, url string")
    got = {r.page_id: r for r in urls.judge(rows).collect()}
    assert (got[0].verdict, got[1].verdict) == ("allow", "block")
    assert [(got[i].host, got[i].path, got[i].rule) for i in (2, 3)] == [("", "", None)] * 2
    assert (got[4].host, got[4].path, got[4].rule, got[4].verdict) == ("www.example.com", "/en/", "www.example.com/en/", "allow")
    assert (got[5].rule, got[5].verdict) == ("example.com/en/", "block")


def test_phrase_fingerprints_follow_the_next_document(spark, odd_docs):
    docs = sorted(odd_docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    want = []
    for doc, after in zip(docs, docs[1:] + docs[:1]):
        text, half = doc.text or "", len(doc.text or "") // 2
        want.append((doc.doc_id, text[:len(text) - half] + (after.text or "")[:half], phrases.written(phrases.fingerprint(text))))
    got = phrases.compare_with_next(odd_docs).collect()
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.edited, r.fingerprint)) for r in got)
    assert all(0 <= r.near_next <= 1 for r in got)
    assert phrases.compare_with_next(odd_docs.limit(0)).count() == 0
