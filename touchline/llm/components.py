"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.common import stored


def _hang_on_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Re-hang each node's neighbours on the smallest of them.

    ``links`` holds ``node`` > ``low``.  With ``both_ways`` every neighbour of
    a node counts and the larger ones move; otherwise the smaller ones and
    the node itself move.
    """
    seen = links
    if both_ways:
        seen = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    smallest = seen.groupBy("node").agg(F.min("low").alias("least"))
    smallest = smallest.select("node", F.least("node", "least").alias("least"))
    if both_ways:
        moved = (seen.where("low > node").join(smallest, "node")
                     .select(F.col("low").alias("node"), F.col("least").alias("low")))
    else:
        moved = (seen.join(smallest, "node").select(F.col("low").alias("node"), F.col("least").alias("low"))
                     .unionByName(smallest.select("node", F.col("least").alias("low"))))
    return moved.where("node > low").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows ``(node, component)`` for every node of ``edges(a, b)``.

    The component is its smallest node.  Each pass halves the depth of the
    trees, and its result is written to shared storage, so neither the edges
    nor the labels ever reach the driver.  Self-links and repeated links are
    allowed; an empty edge table gives an empty result.
    """
    links = stored(edges.where("a <> b")
                        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct(), "links")
    mark = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
        if not now[0]:
            break
        links = stored(_hang_on_smallest(_hang_on_smallest(links, True), False), "links")
    return (links.select("node", F.col("low").alias("component"))
                 .unionByName(links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()))
