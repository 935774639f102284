"""Table names, declared schemas and the reader for a folder of tables.

A *root* is any Hadoop-compatible folder (local, HDFS, object store) holding
one Parquet dataset per table, named ``{root}/{table}.parquet``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PROFILE_FIELDS = [
    T.StructField("player_id", T.LongType()),
    T.StructField("fetch_seq", T.LongType()),
    T.StructField("shirt_number", T.IntegerType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("date_of_death", T.DateType()),
    T.StructField("caps", T.IntegerType()),
    T.StructField("goals", T.IntegerType()),
    T.StructField("position", T.StringType()),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
    T.StructField("date_of_birth", T.DateType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("club", T.StringType()),
    T.StructField("league", T.StringType()),
    T.StructField("joined", T.DateType()),
    T.StructField("contract_expires", T.DateType()),
    T.StructField("player_img", T.StringType()),
    T.StructField("url", T.StringType()),
]
PROFILES = T.StructType(PROFILE_FIELDS)

# Profiles as extracted from pages carry no fetch order column.
PROFILE_COLUMNS = [f.name for f in PROFILE_FIELDS if f.name != "fetch_seq"]

MARKET_VALUE_HISTORY = T.StructType([
    T.StructField("valuation_club", T.StringType()),
    T.StructField("valuation_age", T.IntegerType()),
    T.StructField("player_id", T.LongType()),
    T.StructField("market_value_amount", T.LongType()),
    T.StructField("currency", T.StringType()),
    T.StructField("valuation_date", T.DateType()),
    T.StructField("highest_market_value", T.LongType()),
    T.StructField("highest_market_value_date", T.DateType()),
    T.StructField("last_change_date", T.DateType()),
])

PLAYERS_STATS = T.StructType([
    T.StructField("player_id", T.LongType()),
    T.StructField("season", T.StringType()),
    T.StructField("appearances", T.IntegerType()),
    T.StructField("goals", T.IntegerType()),
    T.StructField("assists", T.IntegerType()),
    T.StructField("yellow_cards", T.IntegerType()),
    T.StructField("second_yellow_cards", T.IntegerType()),
    T.StructField("red_cards", T.IntegerType()),
    T.StructField("minutes", T.DoubleType()),
])

# The seven additive measures of a season line.
STAT_MEASURES = ["appearances", "goals", "assists", "yellow_cards",
                 "second_yellow_cards", "red_cards", "minutes"]

LANDED = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("fetch_seq", T.LongType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

COMPETITIONS = T.StructType([
    T.StructField("match_date", T.DateType()),
    T.StructField("fetch_seq", T.LongType()),
    T.StructField("competition_pos", T.IntegerType()),
    T.StructField("competition", T.StringType()),
    T.StructField("icon_url", T.StringType()),
])

MATCHES = T.StructType([
    T.StructField("match_date", T.DateType()),
    T.StructField("fetch_seq", T.LongType()),
    T.StructField("competition_pos", T.IntegerType()),
    T.StructField("match_pos", T.IntegerType()),
    T.StructField("round", T.StringType()),
    T.StructField("home_team", T.StringType()),
    T.StructField("away_team", T.StringType()),
    T.StructField("score", T.StringType()),
    T.StructField("home_icon_url", T.StringType()),
    T.StructField("away_icon_url", T.StringType()),
])

HOLIDAYS = T.StructType([
    T.StructField("holiday_date", T.DateType()),
    T.StructField("name", T.StringType()),
])

LEDGER = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("key", T.StringType()),
])

SCHEMAS = {
    "profiles": PROFILES,
    "market_value_history": MARKET_VALUE_HISTORY,
    "players_stats": PLAYERS_STATS,
    "landed": LANDED,
    "competitions": COMPETITIONS,
    "matches": MATCHES,
    "holidays": HOLIDAYS,
    "ledger": LEDGER,
}

TABLE_NAMES = tuple(SCHEMAS)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; columns come in their declared order."""
    df = spark.read.parquet(table_path(root, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """Lazy access to the tables under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def profiles(self) -> DataFrame:
        return self["profiles"]

    @cached_property
    def market_value_history(self) -> DataFrame:
        return self["market_value_history"]

    @cached_property
    def players_stats(self) -> DataFrame:
        return self["players_stats"]

    @cached_property
    def landed(self) -> DataFrame:
        return self["landed"]

    @cached_property
    def competitions(self) -> DataFrame:
        return self["competitions"]

    @cached_property
    def matches(self) -> DataFrame:
        return self["matches"]

    @cached_property
    def holidays(self) -> DataFrame:
        return self["holidays"]

    @cached_property
    def ledger(self) -> DataFrame:
        return self["ledger"]
