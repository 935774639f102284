"""Profile cleaning: keep the first fetched copy of each player and tidy it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.text import tidy_text
from touchline.operators.keep import first_profiles
from touchline.session import work_path
from touchline.sources.exchange import replace_table
from touchline.sources.tables import Tables

TEXT_COLUMNS = ("full_name", "position", "club", "league", "player_img", "url")


def tidy_profiles(profiles: DataFrame) -> DataFrame:
    """First fetched row per player, with text and attribute values tidied."""
    firsts = first_profiles(profiles)
    out = []
    for name in firsts.columns:
        if name in TEXT_COLUMNS:
            out.append(tidy_text(F.col(name)).alias(name))
        elif name == "attributes":
            out.append(F.transform_values("attributes", lambda _k, v: tidy_text(v)).alias(name))
        else:
            out.append(F.col(name))
    return firsts.select(*out)


def dedup_profiles(spark: SparkSession, root: str) -> DataFrame:
    return first_profiles(Tables(spark, root).profiles)


def clean_profiles(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The cleaned profiles table, stored under ``path`` in place of an earlier one."""
    return replace_table(tidy_profiles(Tables(spark, root).profiles),
                         path or work_path(spark, "cleaned", "profiles.parquet"))
