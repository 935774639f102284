"""Hard negatives: rows of another label that score close to an anchor's positives.

All rows are packed into blocks, and each block into an R-tree (see ``rtree``).
Every anchor is searched for in every block, first for its best rows of the
same label, then, for each of those, for the best rows of other labels whose
score lies in a window below it.  A task holds one block and a bounded number
of searches, and returns ``k`` rows for each; the best of all blocks are chosen
by an ordinary window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.common import stored
from touchline.llm.rtree import RTree

BLOCK_ROWS = 4096
SEARCHES_PER_TASK = 20_000
# Scaled components up to this size keep inner products of up to 512 components exact in doubles.
LARGEST = 1 << 22
FOUND = "anchor_id long, positive_id long, positive_score long, found_id long, score long"


def clean_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``(vec_id, label, vector)``: components as ``floor(scale * x)``, one row for each id.

    Rows with a null id, label, vector or component, or with a component that
    is not finite or larger than ``LARGEST`` when scaled, are left out.  Of
    rows that share an id the one with the smallest label and vector counts.
    """
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) <= LARGEST, F.lit(False))))
    row = F.struct(F.col("label").cast("long").alias("label"), F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("vector"))
    return usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(row).alias("row")).select(
        "vec_id", "row.label", "row.vector")


def packed(rows: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` stored in blocks of about ``block_rows``, cut along the first coordinate.

    Ties are cut by id, so a vector that many rows share fills several blocks.
    Shorter vectors are filled up with zeros.
    """
    rows = stored(rows, "vectors")
    count, width = rows.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    filled = F.concat("vector", F.array_repeat(F.lit(0), F.lit(width or 0) - F.size("vector")))
    return stored(rows.withColumn("vector", filled)
                      .repartitionByRange(-(-count // block_rows) or 1, F.get("vector", F.lit(0)), "vec_id")
                      .withColumn("block", F.spark_partition_id()), "blocks")


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1).astype(np.float64)


def _answers(rows: pa.Table, searches: pa.Table, k: int) -> pa.Table:
    out = []
    if rows.num_rows and searches.num_rows:
        tree = RTree(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"]))
        asked = searches.select(["anchor_id", "own_label", "same", "low", "high", "positive_id", "positive_score"]).to_pylist()
        for s, query in zip(asked, _matrix(searches["query"])):
            found = tree.best(query, k, s["own_label"], s["same"], s["low"], s["high"], s["anchor_id"])
            out += [(s["anchor_id"], s["positive_id"], s["positive_score"], i, int(score)) for score, i in found]
    names = ["anchor_id", "positive_id", "positive_score", "found_id", "score"]
    return pa.table([pa.array(c, pa.int64()) for c in (zip(*out) if out else [[]] * 5)], names)


def search(blocks: DataFrame, searches: DataFrame, k: int) -> DataFrame:
    """The best ``k`` rows of all ``blocks`` for each of ``searches``, ranked from 1.

    ``searches`` has the columns anchor_id, query, own_label, same, low, high,
    positive_id and positive_score; the last two are passed on.
    """
    last = blocks.agg(F.max("block")).first()[0] or 0
    parts = -(-searches.count() // SEARCHES_PER_TASK) or 1
    asked = (searches.withColumn("part", F.pmod(F.xxhash64("anchor_id", "positive_id"), F.lit(parts)).cast("int"))
                     .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(last)))))
    held = blocks.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    found = held.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInArrow(
        lambda rows, some: _answers(rows, some, k), FOUND)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   window: tuple[int, int] = (80, 100), scale: int = 256) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``vectors`` has vec_id, embedding and label; ``is_anchor`` is a condition
    on vec_id.  Scores are inner products of the scaled vectors.  For each of
    an anchor's best ``positives`` rows of its own label, the best
    ``negatives`` rows of other labels are given whose score lies between the
    ``window``'s percentages of the positive's; ties go to the smaller id.
    Which rows take part is told in ``clean_vectors``; other columns don't
    matter, and an empty table gives an empty result.
    """
    blocks = packed(clean_vectors(vectors, scale))
    anchors = blocks.where(is_anchor).select(
        F.col("vec_id").alias("anchor_id"), F.col("vector").alias("query"), F.col("label").alias("own_label"))
    none, limit = F.lit(None).cast("long"), 1 << 60
    alike = search(blocks, anchors.select("*", F.lit(True).alias("same"), F.lit(-limit).alias("low"), F.lit(limit).alias("high"),
                                          none.alias("positive_id"), none.alias("positive_score")), positives)
    alike = stored(alike.select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")),
                   "positives")
    low, high = (F.lit(p) * F.col("positive_score") for p in window)
    windows = alike.join(anchors, "anchor_id").select(
        "anchor_id", "query", "own_label", F.lit(False).alias("same"), F.ceil(low / 100).alias("low"),
        F.floor(high / 100).alias("high"), "positive_id", "positive_score")
    return search(blocks, windows, negatives).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
