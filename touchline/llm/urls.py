"""URL filtering by rules, and by character models where no rule applies.

The URLs that a rule decides train two smoothed variable-order Markov models,
one of accepted and one of rejected URLs.  Another URL is accepted if its
log-likelihood under the first, less that under the second, for each
character, reaches the threshold that best parts the training URLs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """Decides URLs of ``host`` and its subdomains whose path starts with ``path``."""
    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

# What the models tell apart: letters in lower case, any digit, URL punctuation,
# and one symbol for all else.  0 stands before the first character.
SYMBOLS = "abcdefghijklmnopqrstuvwxyz0./-_?=&#%:"
BASE = len(SYMBOLS) + 2
ORDER = 3
BINS = 400  # of the histogram of scores, which reaches from -4 to 4 nats a character

_CODES = np.full(256, BASE - 1, np.int64)
for _i, _c in enumerate(SYMBOLS):
    _CODES[ord(_c)] = _CODES[ord(_c.upper())] = _i + 1
_CODES[ord("0"):ord("9") + 1] = SYMBOLS.index("0") + 1


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """Lower-case host and path; both empty for null and for text without ``://``."""
    rest = F.when(F.instr(F.col(url), "://") > 0, F.expr(f"substring({url}, instr({url}, '://') + 3)"))
    host = F.regexp_extract(rest, r"\A([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, capitals, capitals.lower()), F.lit("")), F.coalesce(path, F.lit(""))


def longest_rule(rules: Sequence[Rule]) -> Column:
    """``(rule, verdict)`` of the longest rule that fits ``host`` and ``path``, or null."""
    found: Column = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def contexts(urls: Sequence[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """A number for each character with the ``ORDER`` before it, and each URL's length."""
    sizes = np.array([len(u or b"") for u in urls], np.int64)
    text = _CODES[np.frombuffer(b"".join(u or b"" for u in urls), np.uint8)]
    place = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    grams = text.copy()
    for back in range(1, ORDER + 1):
        before = np.concatenate([np.zeros(min(back, len(text)), np.int64), text[:-back]])
        grams += np.where(place >= back, before, 0) * BASE ** back
    return grams, sizes


def log_model(counts: np.ndarray) -> np.ndarray:
    """Log-probability of each character after each context.

    ``counts`` has one axis for each character, the newest last.  Each order
    is mixed with the next shorter one by the number of different characters
    that followed the context (Witten-Bell smoothing).
    """
    shape = (BASE,) * (ORDER + 1)
    counts = counts.reshape(shape).astype(float)
    chance = np.full(BASE, 1 / BASE)
    for order in range(ORDER + 1):
        seen = counts.sum(axis=tuple(range(ORDER - order)))
        total, kinds = seen.sum(-1, keepdims=True), np.count_nonzero(seen, -1, keepdims=True) if order else np.full(1, BASE)
        chance = np.where(total > 0, (seen + kinds * chance) / np.maximum(total + kinds, 1), chance)
    return np.log(chance).ravel()


def train(labelled: DataFrame) -> tuple[np.ndarray, float]:
    """The models' difference for each context, and the threshold, from ``(url, verdict)``.

    Counts cover every row.  They are added up on the executors; the driver
    gets at most ``BASE ** (ORDER + 1)`` sums for each verdict.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, sizes = contexts(batch.column(0).to_pylist())
            allowed = np.repeat(np.array(batch.column(1).to_pylist(), bool), sizes)
            keys, n = np.unique(grams * 2 + allowed, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["gram", "n"])

    rows = labelled.select(F.col("url").cast("binary"), (F.col("verdict") == "allow").alias("allowed"))
    sums = rows.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(2 * BASE ** (ORDER + 1))
    counts[sums["gram"].to_numpy(np.int64)] = sums["n"].to_numpy(float)
    model = (log_model(counts[1::2]) - log_model(counts[::2])).astype(np.float32)

    bins = F.least(F.greatest(F.floor((F.col("score") + 4) * (BINS / 8)), F.lit(0)), F.lit(BINS - 1))
    spread = (labelled.select("verdict", scorer(model)(F.col("url").cast("binary")).alias("score"))
                      .groupBy("verdict", bins.cast("int").alias("bin")).count().collect())
    share = {v: np.zeros(BINS + 1) for v in ("allow", "block")}
    for row in spread:
        share[row["verdict"]][row["bin"]] += row["count"]
    if not all(s.sum() for s in share.values()):
        return model, 0.0
    below = {v: np.concatenate([[0], np.cumsum(s)])[:BINS + 1] / s.sum() for v, s in share.items()}
    gain = below["block"] - below["allow"]
    best = np.flatnonzero(gain == gain.max())
    return model, float(best.mean() * 8 / BINS - 4)


def scorer(model: np.ndarray):
    """A column function: log-likelihood difference for each character; 0 for no text."""
    @F.pandas_udf("double")
    def score(urls: pd.Series) -> pd.Series:
        grams, sizes = contexts(list(urls))
        sums = np.concatenate([[0.0], np.cumsum(model[grams], dtype=float)])
        ends = np.cumsum(sizes)
        return pd.Series((sums[ends] - sums[ends - sizes]) / np.maximum(sizes, 1))

    return score


def judge(pages: DataFrame, rules: Sequence[Rule] = RULES, keep: Sequence[str] = ("page_id",)) -> DataFrame:
    """``host``, ``path``, ``rule``, ``score`` and ``verdict`` for every row of ``pages``.

    ``rule`` is null where none fits and the models decide.  A null or empty
    URL scores 0; without training URLs of both kinds every score is measured
    against 0.  Repeated rows count as often as they occur.
    """
    host, path = host_and_path()
    rows = pages.select(*keep, "url").withColumns({"host": host, "path": path})
    rows = rows.withColumn("_found", longest_rule(rules))
    model, threshold = train(rows.where("_found IS NOT NULL").select("url", "_found.verdict"))
    rows = rows.withColumn("score", scorer(model)(F.col("url").cast("binary")))
    own = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return rows.select(*keep, "host", "path", "_found.rule", "score",
                       F.coalesce("_found.verdict", own).alias("verdict"))
