"""Keep one row per key, chosen by an ordering.

Both helpers are aggregates (``min_by`` / ``max_by`` over a struct of the
row), not windows: Spark combines them map-side before the shuffle, so a key
holding a large share of all rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], fn) -> DataFrame:
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    order_key = F.struct(*_as_cols(order))
    picked = fn(F.struct(*[F.col(c) for c in rest]), order_key).alias("_row")
    return (df.groupBy(*keys).agg(picked)
              .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])
              .select(*df.columns))


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """The whole row with the smallest ``order`` per ``keys``.

    Ties in ``order`` must only occur between identical rows (for example
    rows sharing a fetch sequence are copies of one fetch).
    """
    return _pick(df, keys, order, F.min_by)


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """The whole row with the largest ``order`` per ``keys``."""
    return _pick(df, keys, order, F.max_by)


def first_profiles(profiles: DataFrame) -> DataFrame:
    """One profile per player: the first fetched copy (lowest ``fetch_seq``)."""
    return keep_first(profiles, ["player_id"], ["fetch_seq"])
