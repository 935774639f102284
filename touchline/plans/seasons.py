"""Season statistics: totals, the wide season pivot, counts and rankings.

A season has one line per competition, so (player_id, season) is not a key
of the stats table; totals sum those lines.  All aggregates here combine
map-side, which keeps a player with a large share of lines cheap.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.text import distinct_names
from touchline.sources.tables import STAT_MEASURES, Tables


def _summed(measure: str):
    zero = F.lit(0.0) if measure == "minutes" else F.lit(0).cast("long")
    return F.sum(F.coalesce(F.col(measure), zero)).alias(measure)


def total_seasons(stats: DataFrame) -> DataFrame:
    """Per (player, season): the seven measures summed, nulls read as 0.

    Lines without a season are dropped; every other line counts, repeats
    included.
    """
    return (stats.where(F.col("season").isNotNull())
                 .groupBy("player_id", "season")
                 .agg(*[_summed(m) for m in STAT_MEASURES]))


def season_slug(season: str) -> str:
    """Column-name form of a season text: ``23/24`` becomes ``23_24``."""
    return re.sub(r"[^0-9A-Za-z]+", "_", season).strip("_")


def pivot_season_totals(stats: DataFrame, seasons: list[str] | None = None) -> DataFrame:
    """One row per player, one column per measure and season (``goals_23_24``).

    The season list is the only value brought to the driver; it is small
    (one entry per distinct season text) whatever the table size.  A season
    the player lacks is null.  Seasons that shorten to one name get numbers.
    """
    totals = total_seasons(stats)
    if seasons is None:
        seasons = sorted(r.season for r in stats.select("season").where("season IS NOT NULL").distinct().collect())
    wide = (totals.groupBy("player_id")
                  .pivot("season", seasons)
                  .agg(*[F.first(m).alias(m) for m in STAT_MEASURES]))
    names = [f"{m}_{season_slug(season)}" for season in seasons for m in STAT_MEASURES]
    return wide.toDF("player_id", *distinct_names(names))


def season_columns(stats: DataFrame) -> DataFrame:
    """The season pivot with headings for readers: ``Goals 23/24``, statistic by statistic.

    Within a statistic, seasons ascend; headings that agree but for case get numbers.
    """
    seasons = sorted(r.season for r in stats.select("season").where("season IS NOT NULL").distinct().collect())
    wide = pivot_season_totals(stats, seasons)
    cells = wide.columns[1:]  # season by season
    width = len(STAT_MEASURES)
    titles = [m.replace("_", " ").title() for m in STAT_MEASURES]
    names = distinct_names(["player_id", *(f"{t} {season}".strip() for t in titles for season in seasons)])
    return wide.select("player_id", *[F.col(f"`{c}`") for i in range(width) for c in cells[i::width]]).toDF(*names)


def listed_cells(wide: DataFrame) -> DataFrame:
    """(player_id, column_pos, column_name, value) of every cell of a wide table that isn't null."""
    names = wide.columns[1:]
    cells = F.array(*[F.struct(F.lit(i).alias("column_pos"), F.lit(n).alias("column_name"),
                               F.col(f"`{n}`").cast("double").alias("value")) for i, n in enumerate(names, 1)])
    if not names:
        cells = F.array().cast("array<struct<column_pos:int,column_name:string,value:double>>")
    return wide.select("player_id", F.inline(cells)).where("value IS NOT NULL")


def count_career_seasons(profiles: DataFrame, stats: DataFrame) -> DataFrame:
    """Distinct non-null seasons with statistics, for every profiled player."""
    per_player = stats.groupBy("player_id").agg(
        F.countDistinct("season").alias("num_seasons_played"))
    players = profiles.select("player_id").distinct()
    return (players.join(per_player, "player_id", "left")
                   .select("player_id",
                           F.coalesce("num_seasons_played", F.lit(0).cast("long"))
                            .alias("num_seasons_played")))


def rank_scorers(stats: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` leading goal scorers of every season.

    ``row_number() <= k`` is planned as a window group limit, which keeps
    only the top ``k`` per season inside each task before the shuffle, so a
    season holding most lines moves only ``k`` rows per task.
    """
    totals = total_seasons(stats).select("player_id", "season", "goals", "minutes")
    w = Window.partitionBy("season").orderBy(F.col("goals").desc(), F.col("minutes").asc(),
                                             F.col("player_id").asc())
    return (totals.withColumn("rank", F.row_number().over(w))
                  .where(F.col("rank") <= k)
                  .select("season", F.col("rank").cast("int").alias("rank"),
                          "player_id", "goals", "minutes"))


def total_careers(stats: DataFrame) -> DataFrame:
    """Career totals per player over all lines, seasons and competitions."""
    return (stats.groupBy("player_id")
                 .agg(F.count(F.lit(1)).alias("lines"),
                      F.countDistinct("season").alias("seasons"),
                      *[_summed(m) for m in STAT_MEASURES]))


def season_start_year(season: Column) -> Column:
    """First calendar year of a season text: ``23/24`` is 2023, ``98/99`` is
    1998; otherwise the first four digits count, as in ``2024`` or ``Apertura
    2023``; null without any."""
    short = F.regexp_extract(season, r"^([0-9]{2})/[0-9]{2}$", 1)
    full = F.regexp_extract(season, r"([0-9]{4})", 1)
    yy = short.try_cast("int")
    return (F.when(full != "", full.try_cast("int"))
             .when(short != "", F.when(yy < 50, yy + 2000).otherwise(yy + 1900)))


def form_trend(stats: DataFrame) -> DataFrame:
    """Season-on-season form per player: goals and minutes per appearance in
    each season and their change from the player's previous season.

    Seasons are first totalled (combined map-side), so the window per player
    orders one row per season, a few dozen at most.
    """
    totals = total_seasons(stats).withColumn("start_year", season_start_year(F.col("season")))
    def per_app(m: str) -> Column:
        return F.when(F.col("appearances") > 0, F.col(m) / F.col("appearances"))

    rates = totals.select(
        "player_id", "season", "start_year", "appearances",
        per_app("goals").alias("goals_per_appearance"),
        per_app("minutes").alias("minutes_per_appearance"))
    order = Window.partitionBy("player_id").orderBy(F.col("start_year").asc_nulls_last(), "season")
    return rates.select(
        "player_id", "season", "appearances", "goals_per_appearance", "minutes_per_appearance",
        F.lag("season").over(order).alias("previous_season"),
        (F.col("goals_per_appearance") - F.lag("goals_per_appearance").over(order))
        .alias("goals_per_appearance_change"),
        (F.col("minutes_per_appearance") - F.lag("minutes_per_appearance").over(order))
        .alias("minutes_per_appearance_change"))


def season_totals(spark: SparkSession, root: str) -> DataFrame:
    return total_seasons(Tables(spark, root).players_stats)


def pivot_seasons(spark: SparkSession, root: str) -> DataFrame:
    return pivot_season_totals(Tables(spark, root).players_stats)


def career_season_count(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return count_career_seasons(t.profiles, t.players_stats)


def top_scorers_by_season(spark: SparkSession, root: str) -> DataFrame:
    return rank_scorers(Tables(spark, root).players_stats)


def player_career_totals(spark: SparkSession, root: str) -> DataFrame:
    return total_careers(Tables(spark, root).players_stats)


def player_form_trend(spark: SparkSession, root: str) -> DataFrame:
    return form_trend(Tables(spark, root).players_stats)
