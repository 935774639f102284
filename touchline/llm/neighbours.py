"""Each row next to the one that follows it by key, without a global sort."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_ranges(docs: DataFrame, parts: int) -> DataFrame:
    """``(doc_id, text, borrowed)`` in partitions that are ranges of ``doc_id``.

    Rows are sorted by id and text; null ids come first.  Every partition ends
    with a copy, marked ``borrowed``, of the row that opens the next one, and
    the last with the first row of all, so each row's successor follows it.
    ``parts`` ranges at most are made, from the ids alone; only their first
    ids reach the driver.
    """
    key = F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf")))
    rows = docs.select("doc_id", "text", key.alias("_key"))
    opening = (rows.select("_key").repartitionByRange(parts, "_key").groupBy(F.spark_partition_id())
                   .agg(F.min("_key").alias("at")).select("at").distinct().collect())
    opening = sorted(r["at"] for r in opening)
    edges = opening[1:]

    def ranged(some: DataFrame) -> DataFrame:
        if not edges:  # Bucketizer needs one
            return some.withColumn("_range", F.lit(0))
        splits = [float("-inf"), *edges, float("inf")]
        return Bucketizer(splits=splits, inputCol="_key", outputCol="_range").transform(some)

    own = ranged(rows).select("doc_id", "text", F.col("_range").cast("int").alias("_range"),
                                     F.lit(False).alias("borrowed"))
    first = F.struct(F.col("doc_id").isNotNull().alias("named"), "doc_id", "text")
    heads = (ranged(rows.where(F.col("_key").isin(opening)))
                .groupBy("_range").agg(F.min(first).alias("head"))
                .select("head.doc_id", "head.text",
                        F.pmod(F.col("_range").cast("int") - 1, F.lit(len(edges) + 1)).alias("_range"),
                        F.lit(True).alias("borrowed")))
    return (own.unionByName(heads).repartitionById(len(edges) + 1, "_range")
               .sortWithinPartitions("borrowed", "doc_id", "text").select("doc_id", "text", "borrowed"))
