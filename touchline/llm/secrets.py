r"""Secret scanning by linking the parts of a credential.

Some strings give themselves away: a value assigned to ``password``, an access
key id, a long run of hexadecimal digits.  Others are only suspicious: a
40-character token, a user name, a service address.  These weak candidates are
joined with the other parts on their intervals, and are reported only where
the parts that complete a credential lie within the same scope, which is
``SCOPE`` characters to either side.  Scopes never leave a document, so the
join runs inside the row, over its arrays of spans, and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import let, running_max, running_sum, text_between

SCOPE = 200
REDACTED = "[redacted]"

ASSIGNMENT = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
# Strong kinds with their patterns, in the order in which equal starts are listed.
STRONG = {
    "assign": ASSIGNMENT,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
ADDRESS = r"https?://[A-Za-z0-9.-]+"
# Each kind has a pass of its own, as an address may hold identifiers and keys in its query.
WEAK = {
    "endpoint": ADDRESS + r"""(?::[0-9]+)?(?:/[^\s"'<>]*)?""",
    "identifier": r"""(?i:\b(?:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]+)""",
    # The path of an address is stepped over: its folders are no key, however long they are together.
    "key": ADDRESS + r"(?::[0-9]+\b)?(?:/[A-Za-z0-9+/._~%-]*)?"
           r"|(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])",
}

_SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"
NOWHERE = -(1 << 30)
# Redaction reads the text in pieces of so many characters, as finding a place means counting from the start.
PIECE = 1024


def _placed(kind: str, pattern: str, rank: int, holds: Callable[[Column], Column] | None = None) -> Column:
    """Spans of all matches of ``pattern`` whose text ``holds``.

    Matches alternate with the pieces that split() leaves, so adding up both
    lengths gives each match's end in code points.
    """
    found = F.regexp_extract_all("_text", F.lit(pattern), F.lit(0))

    def spans(texts: Column) -> Column:
        steps = F.zip_with(texts, F.slice(F.split("_text", pattern), F.lit(1), F.size(texts)),
                           lambda text, gap: F.length(text) + F.length(gap))
        placed = F.zip_with(texts, running_sum(steps), lambda text, end: F.struct(
            (end - F.length(text)).alias("start"), F.lit(rank).alias("rank"), end.alias("end"), text.alias("kind")))
        kept = F.filter(placed, lambda s: holds(s["kind"])) if holds else placed
        return F.transform(kept, lambda s: s.withField("kind", F.lit(kind)))

    return let(found, lambda texts: F.when(F.size(texts) > 0, spans(texts)).otherwise(F.array().cast(_SPAN))).cast(_SPAN)


def _near(some: str, others: str, reach: int = 0, near: bool = True) -> Column:
    """The spans of ``some`` that lie within ``reach`` characters of a span of ``others``, or all but those.

    Both are put in one order, in which each of ``some`` comes after all
    ``others`` that begin early enough; it is near if one of those also ends
    late enough, so the furthest end so far decides.
    """
    nothing = F.lit(None).cast(_SPAN[6:-1])
    events = F.sort_array(F.concat(
        F.transform(some, lambda s: F.struct((s["end"] + reach).alias("at"), F.lit(0).alias("turn"), F.lit(NOWHERE).alias("end"), s.alias("span"))),
        F.transform(others, lambda s: F.struct(s["start"].alias("at"), F.lit(1).alias("turn"), s["end"].alias("end"), nothing.alias("span")))))

    def chosen(e: Column) -> Column:
        furthest = running_max(F.transform(e, lambda x: x["end"]), NOWHERE)
        return F.filter(F.zip_with(e, furthest, lambda x, end: F.when(
            (end > x["span"]["start"] - reach) == near, x["span"])), lambda s: s.isNotNull())

    alone = F.array().cast(_SPAN) if near else F.col(some)
    return F.when((F.size(some) == 0) | (F.size(others) == 0), alone).otherwise(let(events, chosen))


def find_secrets(docs: DataFrame, keep: Sequence[str] = ("doc_id",), scope: int = SCOPE) -> DataFrame:
    """The columns ``keep`` of ``docs``, and the spans found in each text.

    ``strong`` and ``spans`` (strong and linked weak ones) are arrays of
    ``(start, rank, end, kind)`` sorted by start and kind; places count code
    points from 0 and ends are exclusive.  Null text counts as empty and has
    no spans; rows that repeat get equal spans.  The time for a text follows
    its length, however many secrets it holds.
    """
    rows = docs.select(F.struct(*[docs[c] for c in keep]).alias("_row"),
                       F.coalesce(docs["text"], F.lit("")).alias("_text"))
    rows = rows.select(
        "_row",
        _placed("assign", ASSIGNMENT, 0, lambda x: F.length(F.regexp_extract(x, ASSIGNMENT, 2)) >= 6).alias("_assign"),
        _placed("access", STRONG["access"], 1).alias("_access"), _placed("hex", STRONG["hex"], 2).alias("_hex"),
        _placed("endpoint", WEAK["endpoint"], 3).alias("_endpoint"),
        _placed("identifier", WEAK["identifier"], 3).alias("_identifier"),
        _placed("key", WEAK["key"], 3, lambda x: ~x.contains("://")).alias("_key"))
    rows = rows.withColumn("strong", F.sort_array(F.concat("_assign", "_access", "_hex")))
    # What is assigned to an identifier is a name, not a key.
    rows = rows.withColumn("_key", _near("_key", "_identifier", near=False))
    rows = rows.withColumns({k: _near(k, "strong", near=False) for k in ("_endpoint", "_identifier", "_key")})
    rows = rows.withColumns({"_names": F.concat("_access", "_identifier"), "_values": F.concat("_assign", "_hex", "_key")})
    rows = rows.withColumn("_endpoint", _near("_endpoint", "_names", scope))
    linked = [_near("_key", "_names", scope), _near("_identifier", "_values", scope), _near("_endpoint", "_values", scope)]
    return rows.select("_row.*", "strong", F.sort_array(F.concat("strong", *linked)).alias("spans"))


def listed(spans: str) -> Column:
    """A span array as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _blotted(text: Column, hidden: Column) -> Column:
    """``text`` with one mark for each span, or group of overlapping ones, of the sorted array ``hidden``."""
    def joined(pieces: Column, spans: Column, ends: Column) -> Column:
        def part(span: Column, i: Column) -> Column:
            shown_from = F.coalesce(F.get(ends, i - 1), F.lit(0))
            return F.when(span["start"] < shown_from, "").otherwise(F.concat(
                text_between(pieces, shown_from, span["start"], PIECE), F.lit(REDACTED)))

        last = F.element_at(ends, -1)
        whole = (F.size(pieces) - 1) * PIECE + F.length(F.element_at(pieces, -1))
        return F.concat(F.array_join(F.transform(spans, part), ""), text_between(pieces, last, whole, PIECE))

    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    return let(pieces, lambda p: let(hidden, lambda spans: let(
        running_max(F.transform(spans, lambda s: s["end"]), 0), lambda ends: joined(p, spans, ends))))


def redact_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """``docs`` with a mark in place of every secret; addresses stay readable.

    All rows and columns stay.  ``n_chars``, where there is one, follows the
    new text.  Null text stays null.
    """
    whole = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("_document"), "text")
    rows = find_secrets(whole, ("_document", "text"), scope)
    rows = rows.withColumn("_hidden", F.filter("spans", lambda s: s["kind"] != "endpoint"))
    rows = rows.select("_document", F.when(F.size("_hidden") > 0, _blotted(F.col("text"), F.col("_hidden")))
                                     .otherwise(F.col("text")).alias("_clean"))
    new = {"text": F.col("_clean"), "n_chars": F.length("_clean").cast("long")}
    return rows.select(*[new.get(c, F.col("_document")[c]).alias(c) for c in docs.columns])
