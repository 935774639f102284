"""Rule-based document quality, as one projection of SQL functions.

``THRESHOLDS`` is a table of measures with the range in which a document
passes.  It is compiled into column expressions that Spark evaluates next to
the scan: nothing is shuffled and no Python runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Threshold(NamedTuple):
    """A document passes if ``low <= measure <= high``; None leaves a side open."""
    measure: str
    low: float | None
    high: float | None


# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "a", "and", "are", "as", "at", "be", "by", "for", "from", "have", "in", "is", "it", "not", "of", "on", "or",
    "that", "the", "this", "to", "was", "with", "you",
    "au", "avec", "dans", "de", "des", "du", "en", "est", "et", "la", "le", "les", "par", "pas", "pour", "que",
    "qui", "sur", "un", "une",
    "auf", "das", "dem", "den", "der", "die", "ein", "eine", "ist", "mit", "nicht", "sich", "und", "von", "zu",
    "con", "del", "el", "los", "no", "por", "se", "su",
)

THRESHOLDS = (
    Threshold("n_words", 50, None),
    Threshold("repeat_word_ratio", None, 0.5),
    Threshold("mean_word_chars", 2, 15),
    Threshold("symbol_ratio", None, 0.1),
    Threshold("stop_word_ratio", 0.005, None),
    Threshold("dup_line_ratio", None, 0.5),
    Threshold("ellipsis_line_ratio", None, 0.5),
)

WHITE = r"[\x20\x09-\x0D]+"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _measures() -> dict[str, Column]:
    """Ratios over the counts; a ratio over nothing is 0."""
    def per(top: str, bottom: str) -> Column:
        return F.coalesce(F.try_divide(F.col(top), F.col(bottom)), F.lit(0.0))

    return {
        "n_words": F.col("n_words"),
        "repeat_word_ratio": per("n_repeat_words", "n_words"),
        "mean_word_chars": per("word_chars", "n_words"),
        "symbol_ratio": per("n_symbols", "n_words"),
        "stop_word_ratio": per("n_stop_words", "n_words"),
        "dup_line_ratio": per("n_dup_lines", "n_lines"),
        "ellipsis_line_ratio": per("n_ellipsis_lines", "n_lines"),
    }


def compile_thresholds(rules: Sequence[Threshold]) -> Column:
    """The names of the broken rules, in table order."""
    measures = _measures()
    broken = []
    for rule in rules:
        value = measures[rule.measure]
        outside = F.lit(False)
        if rule.low is not None:
            outside = outside | (value < rule.low)
        if rule.high is not None:
            outside = outside | (value > rule.high)
        broken.append(F.when(outside, F.lit(rule.measure)))
    return F.array_compact(F.array(*broken))


# Words in windows of three that occur at least twice.  Each window's hash is
# joined with its position in one long, so a primitive sort brings equal
# windows together; _bits is the width of a position.
_WINDOWS = """CASE WHEN n_words >= 3 THEN transform(sequence(0L, n_words - 3),
    i -> xxhash64(get(_words, int(i)), get(_words, int(i) + 1), get(_words, int(i) + 2)))
    ELSE array() END"""
_ORDERED = """CASE WHEN size(array_distinct(_windows)) < size(_windows)
    THEN sort_array(transform(_windows, (h, i) -> shiftleft(h, _bits) | bigint(i))) ELSE array() END"""
_SAME = """(shiftright(k, _bits) = shiftright(get(_ordered, {0}), _bits)
    AND get(_windows, int(k & _low)) = get(_windows, int(get(_ordered, {0}) & _low)))"""
_REPEATED = (f"sort_array(transform(filter(_ordered, (k, j) -> {_SAME.format('j - 1')} OR {_SAME.format('j + 1')}),"
             " k -> k & _low))")
_COVERED = """bigint(aggregate(transform(_repeated, (p, i) -> least(3L, coalesce(get(_repeated, i + 1) - p, 3L))),
    0L, (n, x) -> n + x))"""


def quality(docs: DataFrame, rules: Sequence[Threshold] = THRESHOLDS, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Counts and verdict for every row of ``docs``, in one narrow projection.

    Returns the columns ``keep`` of ``docs``, the counts, ``broken`` (names of
    the rules that the text breaks) and ``kept`` (true if there are none).
    Null text counts as text without words, and so is rejected by the length
    rule.  Rows that repeat get equal verdicts.
    """
    rows = docs.select(F.struct(*[docs[c] for c in keep]).alias("_row"),
                       F.coalesce(docs["text"], F.lit("")).alias("_text"))
    rows = rows.select("_row", "_text", F.expr(f"array_remove(split(_text, r'{WHITE}'), '')").alias("_words"),
                       F.expr(f"filter(split(_text, '\\n'), l -> l rlike r'[^\\x20\\x09-\\x0D]')").alias("_lines"))
    rows = rows.select(
        "_row", "_words", F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("_lines").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("_lines", lambda x: x.rlike(r"(\.\.\.|…)[\x20\x09-\x0D]*$"))).alias("n_ellipsis_lines"),
        F.size(F.filter("_words", lambda w: F.lower(w).isin(*STOP_WORDS))).alias("n_stop_words"))
    rows = rows.withColumns({"_windows": F.expr(_WINDOWS), "_bits": F.length(F.bin("n_words"))}).drop("_words")
    rows = rows.withColumns({"_ordered": F.expr(_ORDERED), "_low": F.expr("shiftleft(1L, _bits) - 1")})
    rows = rows.withColumn("_repeated", F.expr(_REPEATED)).drop("_windows", "_ordered")
    rows = rows.withColumn("n_repeat_words", F.expr(_COVERED))
    rows = rows.withColumn("broken", compile_thresholds(rules))
    return rows.select("_row.*", *COUNTS, "broken", (F.size("broken") == 0).alias("kept"))


def keep_good(docs: DataFrame, rules: Sequence[Threshold] = THRESHOLDS) -> DataFrame:
    """The rows of ``docs`` that pass every rule, with their columns."""
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("_document"), "text")
    # Spark moves a filter below projections by repeating their expressions in
    # it, unless one of them is not deterministic, as row numbers are.
    judged = quality(rows, rules, ["_document"]).withColumn("_at", F.monotonically_increasing_id())
    return judged.where("kept AND _at >= 0").select("_document.*")
