"""A reproducible shuffle of rows into shards, by a Feistel permutation.

The rows are numbered in a fixed order, and a keyed permutation of the numbers
gives each its place in the shuffle.  Place ``p`` lies in shard ``p % shards``
at slot ``p div shards``, so shards differ by one row at most, and anybody who
knows the number of rows and the seed can work out where a row went
(``place_of``) or which row lies at a place (``number_at``) without the data.

The permutation splits a number into two digits and, round by round, adds a
hash of one digit to the other.  Their bases are chosen so that they can write
few more numbers than there are rows.  A number that lands beyond the rows is
permuted again until it lands among them (cycle walking).
"""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.common import stored

ROUNDS = 6
# monotonically_increasing_id() keeps the row's place in its partition in the lower bits.
_PLACE_BITS = 33


def _bases(rows: int) -> tuple[int, int]:
    """Bases of the high and the low digit; their product exceeds ``rows`` by less than its root."""
    high = isqrt(rows - 1) + 1
    return high, -(-rows // high)


def _permuted(number: Column, rows: int, seed: int, back: bool) -> Column:
    """One pass of all rounds over the numbers that the two digits can write."""
    high, low = _bases(rows)
    rounds = [F.struct(F.lit(i).alias("round"), F.lit(high if i % 2 == 0 else low).cast("long").alias("base"))
              for i in range(ROUNDS)]

    def mixed(digit: Column, step: Column) -> Column:
        return F.pmod(F.xxhash64(digit, step["round"], F.lit(seed)), step["base"])

    def forth_step(s: Column, step: Column) -> Column:
        return F.struct(s["b"].alias("a"), F.pmod(s["a"] + mixed(s["b"], step), step["base"]).alias("b"))

    def back_step(s: Column, step: Column) -> Column:
        return F.struct(F.pmod(s["b"] - mixed(s["a"], step), step["base"]).alias("a"), s["a"].alias("b"))

    digits = F.struct(F.call_function("div", number, F.lit(low)).alias("a"), (number % low).cast("long").alias("b"))
    return F.aggregate(F.array(*(reversed(rounds) if back else rounds)), digits, back_step if back else forth_step,
                       lambda s: s["a"] * low + s["b"])


def longest_walk(spark: SparkSession, rows: int, seed: int) -> int:
    """How many more passes than one the slowest number needs to land among the rows.

    Only the few numbers beyond the rows can prolong a walk, so those that follow a row's number are traced.
    """
    high, low = _bases(rows)
    outside = spark.range(rows, high * low).where(_permuted(F.col("id"), rows, seed, True) < rows)
    steps = 0
    while not outside.isEmpty():
        outside = outside.select(_permuted(F.col("id"), rows, seed, False).alias("id")).where(F.col("id") >= rows)
        steps += 1
    return steps


def _walked(number: Column, rows: int, seed: int, walk: int, back: bool) -> Column:
    first = _permuted(number.cast("long"), rows, seed, back)
    if not walk:
        return first
    return F.aggregate(F.sequence(F.lit(1), F.lit(walk)), first,
                       lambda p, _: F.when(p < rows, p).otherwise(_permuted(p, rows, seed, back)))


def place_of(number: Column, rows: int, seed: int, walk: int) -> Column:
    """Place in the shuffle of the row with this number, both counted from 0; ``walk`` is that of ``longest_walk``."""
    return _walked(number, rows, seed, walk, back=False)


def number_at(place: Column, rows: int, seed: int, walk: int) -> Column:
    """Number of the row at this place of the shuffle; undoes ``place_of``."""
    return _walked(place, rows, seed, walk, back=True)


def numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``(row, number)``: every row as a struct, numbered from 0 by the columns ``order``, nulls first.

    Rows that tie are spread over tasks like any others and numbered in any order.
    """
    keys = [F.col("row")[c] for c in order]
    sliced = (rows.select(F.struct(*[rows[c] for c in rows.columns]).alias("row"))
                  .withColumn("tie", F.monotonically_increasing_id())
                  .repartitionByRange(*keys, "tie").sortWithinPartitions(*keys, "tie")
                  .select("row", F.monotonically_increasing_id().alias("at")))
    placed = stored(sliced.select("row", F.shiftright("at", _PLACE_BITS).alias("slice"),
                                  F.col("at").bitwiseAND((1 << _PLACE_BITS) - 1).alias("within")), "numbered")
    sizes = placed.groupBy("slice").agg(F.count(F.lit(1)).alias("size"))
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("slice", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    # One small row for each shuffle partition, however many rows there are.
    return placed.join(F.broadcast(starts), "slice").select("row", (F.col("start") + F.col("within")).alias("number"))


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0, order: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    The result depends on the rows, ``seed`` and ``order`` alone, not on files
    or partitions, where ``order`` tells all differing rows apart.  Every row
    keeps a place of its own, repeated ones and those with nulls included;
    columns that are called ``shard`` or ``slot`` already are replaced, and an
    empty table stays empty.
    """
    counted = numbered(rows, order)
    total = counted.count()
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c.lower() not in ("shard", "slot")]
    if not total:
        return counted.select(*kept, F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    place = place_of(F.col("number"), total, seed, longest_walk(rows.sparkSession, total, seed))
    return counted.withColumn("place", place).select(
        *kept, (F.col("place") % shards).cast("int").alias("shard"),
        F.call_function("div", F.col("place"), F.lit(shards)).alias("slot"))


def write_shards(placed: DataFrame, folder: str) -> None:
    """Write one subfolder ``shard=N`` for each shard, its files and their rows in the order of the slots."""
    (placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
           .write.partitionBy("shard").parquet(folder))
