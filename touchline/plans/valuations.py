"""Questions about player market values.

Every plan aggregates the valuation history per player *before* joining it
to profiles, so the join sees one row per player on each side and the
aggregation itself is combined map-side (safe when one player owns a large
share of all valuations).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.operators.keep import first_profiles
from touchline.sources.tables import Tables

HIGH_VALUE = 10_000_000
MEDIUM_VALUE = 5_000_000


def classify_value_tier(avg_value: Column) -> Column:
    """Value tier of a player from their mean market value."""
    return (F.when(avg_value >= HIGH_VALUE, "High Value Player")
             .when(avg_value >= MEDIUM_VALUE, "Medium Value Player")
             .otherwise("Low Value Player"))


def rank_peak_values(profiles: DataFrame, history: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` highest stored career peaks of profiled players.

    The stored peak repeats on every valuation row, so the history is first
    reduced to its distinct peak tuples; the join then touches one row per
    tuple instead of one per valuation.
    """
    names = first_profiles(profiles).select("player_id", "full_name")
    peaks = history.select("player_id", "highest_market_value",
                           "highest_market_value_date").distinct()
    return (peaks.join(names, "player_id")
                 .select("player_id", "full_name", "highest_market_value",
                         "highest_market_value_date")
                 .orderBy(F.col("highest_market_value").desc_nulls_last(),
                          F.col("player_id").asc(),
                          F.col("highest_market_value_date").asc_nulls_last())
                 .limit(k))


def summarize_values(profiles: DataFrame, history: DataFrame, ordered: bool = True) -> DataFrame:
    """Clubs, value statistics and value tier for every profiled player.

    Missing club names count as ``Unknown`` and missing amounts as 0; a
    player without any valuation gets ``['Unknown']``, one club and zeros.
    """
    amount = F.coalesce(F.col("market_value_amount"), F.lit(0).cast("long"))
    per_player = history.groupBy("player_id").agg(
        F.sort_array(F.collect_set(F.coalesce(F.col("valuation_club"), F.lit("Unknown"))))
         .alias("club_list"),
        F.avg(amount).alias("avg_market_value"),
        F.max(amount).alias("max_market_value"),
        F.min(amount).alias("min_market_value"),
    )
    players = first_profiles(profiles).select("player_id", "full_name", "position", "club", "league")
    out = (players.join(per_player, "player_id", "left")
           .select(
               "player_id", "full_name", "position", "club", "league",
               F.coalesce("club_list", F.array(F.lit("Unknown"))).alias("club_list"),
               F.lit(0).alias("num_clubs"),
               F.coalesce("avg_market_value", F.lit(0.0)).alias("avg_market_value"),
               F.coalesce("max_market_value", F.lit(0).cast("long")).alias("max_market_value"),
               F.coalesce("min_market_value", F.lit(0).cast("long")).alias("min_market_value"))
           .withColumn("num_clubs", F.size("club_list"))
           .withColumn("player_value_category", classify_value_tier(F.col("avg_market_value"))))
    if ordered:
        out = out.orderBy(F.col("avg_market_value").desc(), F.col("player_id").asc())
    return out


def check_peaks(history: DataFrame) -> DataFrame:
    """Stored career peak against the largest listed amount, per player."""
    stored = F.col("stored_peak")
    listed = F.col("max_amount")
    return (history.groupBy("player_id")
            .agg(F.max("highest_market_value").alias("stored_peak"),
                 F.max("market_value_amount").alias("max_amount"),
                 F.countDistinct("highest_market_value").alias("peak_variants"))
            .withColumn("status",
                        F.when(stored.isNull() | listed.isNull(), "unknown")
                         .when(stored == listed, "match")
                         .when(stored > listed, "above")
                         .otherwise("below")))


def latest_values(history: DataFrame, *within: str) -> DataFrame:
    """Each player's most recent valuation with an amount and a date, for each value of ``within``.

    Among valuations on the latest date the largest amount wins, then the
    club first in ascending order (missing clubs last).
    """
    valued = history.where(F.col("market_value_amount").isNotNull()
                           & F.col("valuation_date").isNotNull())
    row = F.struct("valuation_date", "market_value_amount", "valuation_club")
    # min_by over a key that sorts the wanted row first: newest date,
    # largest amount, then club ascending with nulls last.
    rank = F.struct(-F.unix_date("valuation_date"), -F.col("market_value_amount"),
                    F.col("valuation_club").isNull(), F.col("valuation_club"))
    return (valued.groupBy("player_id", *within).agg(F.min_by(row, rank).alias("_v"))
                  .select("player_id", *within, "_v.valuation_date", "_v.market_value_amount",
                          "_v.valuation_club"))


def squad_values(profiles: DataFrame, history: DataFrame) -> DataFrame:
    """Current clubs ranked by the summed latest value of their players."""
    players = first_profiles(profiles).where(F.col("club").isNotNull()).select("player_id", "club")
    latest = latest_values(history).select("player_id", F.col("market_value_amount").alias("v"))
    return (players.join(latest, "player_id", "left")
            .groupBy("club")
            .agg(F.count(F.lit(1)).alias("players"),
                 F.count("v").alias("valued_players"),
                 F.coalesce(F.sum("v"), F.lit(0).cast("long")).alias("squad_value"),
                 F.max("v").alias("top_value"))
            .orderBy(F.col("squad_value").desc(), F.col("club").asc()))


def monthly_club_values(history: DataFrame, hold: int = 12) -> DataFrame:
    """Players and summed values of every club, month by month.

    A month's last valuation of a player counts from that month until the
    player's next one, for ``hold`` months at most and not beyond the last
    month with any valuation.  One without a club ends the earlier one.
    """
    latest = latest_values(history.withColumn("month", F.trunc("valuation_date", "month")), "month")
    last = latest.agg(F.max("month")).first()[0]
    following = F.lead("month").over(Window.partitionBy("player_id").orderBy("month"))
    held = latest.withColumn("until", F.least(F.add_months(following, -1), F.add_months("month", hold - 1), F.lit(last)))
    return (held.where("valuation_club IS NOT NULL")
                .select(F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))).alias("month"),
                        F.col("valuation_club").alias("club"), "market_value_amount")
                .groupBy("month", "club")
                .agg(F.count(F.lit(1)).alias("players"), F.sum("market_value_amount").alias("club_value")))


def values_by_age(history: DataFrame) -> DataFrame:
    """Count, mean and range of market values per age at valuation."""
    rows = (history.where(F.col("valuation_age").isNotNull()
                          & F.col("market_value_amount").isNotNull())
                   .distinct())
    return (rows.groupBy("valuation_age")
                .agg(F.count(F.lit(1)).alias("valuations"),
                     F.avg("market_value_amount").alias("avg_value"),
                     F.min("market_value_amount").alias("min_value"),
                     F.max("market_value_amount").alias("max_value")))


def contracts_expiring(profiles: DataFrame, history: DataFrame,
                       as_of: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Players whose contract ends within twelve months of ``as_of``."""
    start = F.lit(as_of)
    players = (first_profiles(profiles)
               .where(F.col("contract_expires").between(start, F.add_months(start, 12)))
               .select("player_id", "full_name", "club", "contract_expires"))
    latest = latest_values(history).select(
        "player_id", F.col("market_value_amount").alias("latest_value"),
        F.col("valuation_date").alias("latest_value_date"))
    return players.join(latest, "player_id", "left")


def position_quartiles(profiles: DataFrame, history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of market values per playing position.

    ``percentile_approx`` keeps a mergeable sketch per position, so a
    position holding most valuations is still summarised map-side; the rank
    error is at most ``1/accuracy`` of the count.
    """
    positions = first_profiles(profiles).where(F.col("position").isNotNull()) \
                                        .select("player_id", "position")
    valued = history.where(F.col("market_value_amount").isNotNull()) \
                    .select("player_id", "market_value_amount")
    q = F.percentile_approx("market_value_amount", [0.25, 0.5, 0.75], accuracy)
    return (valued.join(positions, "player_id")
                  .groupBy("position")
                  .agg(F.count(F.lit(1)).alias("valuations"), q.alias("_q"))
                  .select("position", "valuations",
                          F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                          F.col("_q")[2].alias("p75")))


def club_changes(history: DataFrame) -> DataFrame:
    """Each change of valuation club in a player's history, in date order.

    Rows are first reduced to distinct (player, date, club): repeats cannot
    create a change, and the window then holds one row per dated club entry.
    """
    from pyspark.sql import Window

    entries = (history.where(F.col("valuation_date").isNotNull()
                             & F.col("valuation_club").isNotNull())
                      .select("player_id", "valuation_date", "valuation_club").distinct())
    w = Window.partitionBy("player_id").orderBy("valuation_date", "valuation_club")
    return (entries.withColumn("from_club", F.lag("valuation_club").over(w))
                   .where(F.col("from_club").isNotNull()
                          & (F.col("from_club") != F.col("valuation_club")))
                   .select("player_id", F.col("valuation_date").alias("change_date"),
                           "from_club", F.col("valuation_club").alias("to_club")))


def value_rises(history: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` players whose value rose most from first to latest valuation."""
    valued = history.where(F.col("market_value_amount").isNotNull()
                           & F.col("valuation_date").isNotNull())
    amount = F.col("market_value_amount")
    day = F.col("valuation_date")
    return (valued.groupBy("player_id")
                  .agg(F.min_by(amount, F.struct(day, -amount)).alias("first_value"),
                       F.max_by(amount, F.struct(day, amount)).alias("last_value"))
                  .withColumn("rise", F.col("last_value") - F.col("first_value"))
                  .orderBy(F.col("rise").desc(), F.col("player_id").asc())
                  .limit(k))


def data_gaps(profiles: DataFrame, history: DataFrame, stats: DataFrame) -> DataFrame:
    """Players missing a profile, a valued valuation or a stats line."""
    t, f = F.lit(True), F.lit(False)
    marks = (profiles.select("player_id", t.alias("p"), f.alias("v"), f.alias("s"))
             .unionByName(history.where(F.col("market_value_amount").isNotNull())
                          .select("player_id", f.alias("p"), t.alias("v"), f.alias("s")))
             .unionByName(stats.select("player_id", f.alias("p"), f.alias("v"), t.alias("s"))))
    return (marks.groupBy("player_id")
                 .agg(F.bool_or("p").alias("has_profile"), F.bool_or("v").alias("has_value"),
                      F.bool_or("s").alias("has_stats"))
                 .where(~(F.col("has_profile") & F.col("has_value") & F.col("has_stats"))))


# Jobs over a folder of tables, one per question.

def top_peak_values(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rank_peak_values(t.profiles, t.market_value_history)


def player_value_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return summarize_values(t.profiles, t.market_value_history)


def peak_value_check(spark: SparkSession, root: str) -> DataFrame:
    return check_peaks(Tables(spark, root).market_value_history)


def latest_market_values(spark: SparkSession, root: str) -> DataFrame:
    return latest_values(Tables(spark, root).market_value_history)


def club_squad_values(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return squad_values(t.profiles, t.market_value_history)


def value_by_age(spark: SparkSession, root: str) -> DataFrame:
    return values_by_age(Tables(spark, root).market_value_history)


def expiring_contracts(spark: SparkSession, root: str,
                       as_of: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    t = Tables(spark, root)
    return contracts_expiring(t.profiles, t.market_value_history, as_of)


def value_quantiles_by_position(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return position_quartiles(t.profiles, t.market_value_history)


def valuation_club_changes(spark: SparkSession, root: str) -> DataFrame:
    return club_changes(Tables(spark, root).market_value_history)


def biggest_value_rises(spark: SparkSession, root: str) -> DataFrame:
    return value_rises(Tables(spark, root).market_value_history)


def coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return data_gaps(t.profiles, t.market_value_history, t.players_stats)


def club_value_history(spark: SparkSession, root: str, hold: int = 12) -> DataFrame:
    return monthly_club_values(Tables(spark, root).market_value_history, hold)
