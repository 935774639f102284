"""What was known when: dated versions of profiles, and career totals as of
each valuation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.text import trim_edges
from touchline.operators.keep import first_profiles
from touchline.plans.ingest import profile_pages, profile_record
from touchline.plans.seasons import STAT_MEASURES
from touchline.sources.tables import Tables

VERSIONED = ("club", "league", "joined", "contract_expires")


def profile_versions(pages: DataFrame) -> DataFrame:
    """Each stretch of a player's pages with one club and contract, in order of time.

    ``pages`` has one row per fetched page: player_id, run_date, fetch_seq and
    the columns in ``VERSIONED``.  A page that arrives late takes its place by
    run date, and a return to an earlier club is a new version.
    """
    in_time = Window.partitionBy("player_id").orderBy("run_date", "fetch_seq")
    state = F.struct(*VERSIONED)
    changed = F.coalesce(~F.lag(state).over(in_time).eqNullSafe(state), F.lit(True))
    numbered = (pages.withColumn("changed", changed.cast("int"))
                     .withColumn("version", F.sum("changed").over(in_time).cast("int")))
    versions = numbered.groupBy("player_id", "version", *VERSIONED).agg(
        F.min("run_date").alias("valid_from"), F.count("*").alias("pages"))
    following = F.lead("valid_from").over(Window.partitionBy("player_id").orderBy("version"))
    return versions.select("player_id", "version", *VERSIONED, "valid_from", following.alias("valid_to"), "pages")


def season_end(season: Column) -> Column:
    """Last day of a season: 30 June for ``23/24``, 31 December for ``2023``; else null."""
    text = trim_edges(season)
    second = F.try_element_at(F.split(text, "/"), F.lit(2)).try_cast("int")
    split_year = F.make_date(second + F.when(second >= 70, 1900).otherwise(2000), F.lit(6), F.lit(30))
    return (F.when(text.rlike(r"\A[0-9]{2}/[0-9]{2}\z"), split_year)
             .when(text.rlike(r"\A[0-9]{4}\z"), F.make_date(text.try_cast("int"), F.lit(12), F.lit(31))))


def features_as_of(profiles: DataFrame, history: DataFrame, stats: DataFrame) -> DataFrame:
    """Per valuation of a profiled player: age, position and totals of the seasons over by then.

    Lines are first added up per player and season, and a running sum over a
    player's seasons gives the totals at each season's end, so a valuation
    meets one row and not each of the player's lines.
    """
    people = first_profiles(profiles).select("player_id", "date_of_birth", "position")
    valued = (history.where("valuation_date IS NOT NULL AND market_value_amount IS NOT NULL")
                     .select("player_id", "valuation_date", "market_value_amount").distinct())
    lines = stats.withColumn("season_end", season_end(F.col("season")))
    undated = lines.where("season_end IS NULL").groupBy("player_id").agg(F.count("*").alias("undated_rows"))
    ended = lines.where("season_end IS NOT NULL").groupBy("player_id", F.col("season_end").alias("at")).agg(
        *[F.sum(m).alias(m) for m in STAT_MEASURES], F.countDistinct(trim_edges(F.col("season"))).alias("seasons_played"))

    # Seasons and valuations in one timeline; a season that ends on the day itself isn't over yet.
    sums = [*STAT_MEASURES, "seasons_played"]
    timeline = ended.withColumn("market_value_amount", F.lit(None).cast("long")).unionByName(
        valued.withColumnRenamed("valuation_date", "at"), allowMissingColumns=True)
    before = Window.partitionBy("player_id").orderBy(F.datediff("at", F.lit("1970-01-01"))).rangeBetween(
        Window.unboundedPreceding, -1)
    known = timeline.select("player_id", F.col("at").alias("valuation_date"), "market_value_amount", *[
        F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in sums]).where("market_value_amount IS NOT NULL")
    age = (F.year("valuation_date") - F.year("date_of_birth")).alias("age")
    return known.join(people, "player_id").join(undated, "player_id", "left").select(
        "player_id", "valuation_date", "market_value_amount", age, "position", *sums,
        F.coalesce("undated_rows", F.lit(0)).cast("long").alias("undated_rows"))


def profile_history(spark: SparkSession, root: str) -> DataFrame:
    """Every dated version of each player's club and contract, from all stored pages."""
    pages = profile_pages(Tables(spark, root).landed).select(
        "run_date", "fetch_seq", *profile_record(F.col("body"), F.col("items"), F.col("url")))
    return profile_versions(pages.select("player_id", "run_date", "fetch_seq", *VERSIONED)
                                 .where("player_id IS NOT NULL").dropDuplicates(["fetch_seq"]))


def value_features_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Training rows that use nothing from after the valuation they describe."""
    t = Tables(spark, root)
    return features_as_of(t.profiles, t.market_value_history, t.players_stats)
