"""Join and layout helpers: a size check before broadcasting, and spreading
a thinly split input over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is shipped whole to every executor.
BROADCAST_ROW_LIMIT = 1_000_000

# Partitions for each core that keep tasks short and evenly filled.
PARTITIONS_PER_CORE = 4


def has_at_most(df: DataFrame, rows: int) -> bool:
    """True when ``df`` has no more than ``rows`` rows.

    Reads at most ``rows + 1`` rows, so the check stays cheap on big inputs.
    """
    return df.limit(rows + 1).count() <= rows


def bounded_broadcast(df: DataFrame, rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only if it is proven small; otherwise leave
    the choice (sort-merge or adaptive broadcast) to the planner."""
    return F.broadcast(df) if has_at_most(df, rows) else df


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster when the input arrives in few partitions
    for its cores, so heavy per-row work runs in parallel.  Inputs that are
    already split finely are left as they are, with no shuffle.

    One partition for each core is not enough: a large Parquet file counts as
    many, but those without the start of a row group are empty.
    """
    wanted = PARTITIONS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= wanted:
        return df
    return df.repartition(wanted)
