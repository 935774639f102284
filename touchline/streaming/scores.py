"""Live scores as streams: keeping each day's newest snapshot and its report
current, and a feed of score changes.

Both jobs keep their state in Parquet tables partitioned by ``match_date``
and, per micro-batch, recompute only the dates the batch touches: a day's
page is bounded (a few hundred matches), so the work per batch grows with
the batch, not with the archive.  Each write replaces whole date
partitions (dynamic partition overwrite), so replaying a batch after a
stop leaves the stored result unchanged, and the results do not depend on
the order in which snapshots arrive.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.operators.keep import keep_first
from touchline.plans.ingest import live_snapshots
from touchline.plans.scores import DEFAULT_BASE_URL, render_reports
from touchline.session import work_path
from touchline.sources.tables import LANDED, MATCHES

LIVE_COLUMNS = ["match_date", "fetch_seq", "competition_pos", "competition", "icon_url",
                "match_pos", "round", "home_team", "away_team", "score", "home_icon_url",
                "away_icon_url"]
LIVE_SCHEMA = ("match_date date, fetch_seq bigint, competition_pos int, competition string, "
               "icon_url string, match_pos int, round string, home_team string, "
               "away_team string, score string, home_icon_url string, away_icon_url string")

MATCH_KEY = ["match_date", "home_team", "away_team"]
OBSERVATION_SCHEMA = ("match_date date, home_team string, away_team string, fetch_seq bigint, "
                      "competition_pos int, match_pos int, score string")
FEED_SCHEMA = ("match_date date, home_team string, away_team string, fetch_seq bigint, "
               "previous_score string, score string")


def _replace_dates(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("match_date").parquet(path))


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stored date-partitioned table, or an empty one before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _stored_dates(path: str, schema: str, touched: DataFrame) -> DataFrame:
    """The partitions of a date-partitioned table that a batch touches, and no others.

    The dates are gathered first, one a day at most, so that they prune the
    listing of files; a join would read the whole table.
    """
    days = [r.match_date for r in touched.select("match_date").distinct().collect()]
    return _stored(touched.sparkSession, path, schema).where(F.col("match_date").isin(days))


# -- newest snapshot per date and its report ----------------------------------

def snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """Rows of the given snapshots; a snapshot without headings keeps one
    marker row whose competition columns are null, so that storing it
    replaces (empties) its date."""
    heads = snapshots.select("match_date", "fetch_seq",
                             F.posexplode_outer("headings").alias("competition_pos", "h"))
    rows = heads.select("match_date", "fetch_seq", "competition_pos",
                        F.col("h.competition").alias("competition"),
                        F.col("h.icon_url").alias("icon_url"),
                        F.posexplode_outer("h.matches").alias("match_pos", "m"))
    return rows.select("match_date", "fetch_seq", F.col("competition_pos").cast("int"),
                       "competition", "icon_url", F.col("match_pos").cast("int"),
                       "m.round", "m.home_team", "m.away_team", "m.score",
                       "m.home_icon_url", "m.away_icon_url")


def refresh_batch(batch: DataFrame, batch_id: int, out_dir: str,
                  base_url: str = DEFAULT_BASE_URL) -> None:
    """Apply one micro-batch of live pages to the stored days and reports."""
    spark = batch.sparkSession
    live_path = os.path.join(out_dir, "live")
    snaps = live_snapshots(batch).where(F.col("match_date").isNotNull()).persist()
    try:
        newest = snaps.groupBy("match_date").agg(F.max("fetch_seq").alias("fetch_seq"))
        stored = (_stored_dates(live_path, LIVE_SCHEMA, newest).groupBy("match_date")
                  .agg(F.max("fetch_seq").alias("stored_seq")))
        # Dates whose batch snapshot is at least as new as the stored one; an
        # equal one is rewritten, so a replayed batch finishes an interrupted write.
        winners = (newest.join(stored, "match_date", "left")
                         .where(F.col("stored_seq").isNull()
                                | (F.col("fetch_seq") >= F.col("stored_seq")))
                         .select("match_date", "fetch_seq"))
        work_path(spark)
        winners = winners.checkpoint(eager=True)
        rows = snapshot_rows(snaps.join(winners, ["match_date", "fetch_seq"], "left_semi"))
        _replace_dates(rows.select(*LIVE_COLUMNS), live_path)

        kept = rows.where(F.col("competition_pos").isNotNull())
        competitions = kept.select("match_date", "fetch_seq", "competition_pos", "competition",
                                   "icon_url").distinct()
        matches = kept.where(F.col("match_pos").isNotNull()).select(
            "match_date", "fetch_seq", "competition_pos", "match_pos", "round", "home_team",
            "away_team", "score", "home_icon_url", "away_icon_url")
        reports = render_reports(spark, competitions, matches, base_url, days=winners)
        (reports.select(F.regexp_replace("report", r"\n$", "").alias("report"), "match_date")
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("match_date").text(os.path.join(out_dir, "reports")))
    finally:
        snaps.unpersist()


def start_refresh(spark: SparkSession, landing_dir: str, out_dir: str,
                  checkpoint_dir: str | None = None, files_per_batch: int = 1,
                  base_url: str = DEFAULT_BASE_URL) -> StreamingQuery:
    """Stream live pages from ``landing_dir`` into per-date tables and reports."""
    stream = (spark.readStream.schema(LANDED).option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing_dir).where(F.col("kind") == "live"))
    return (stream.writeStream
            .foreachBatch(lambda df, bid: refresh_batch(df, bid, out_dir, base_url))
            .option("checkpointLocation", checkpoint_dir or os.path.join(out_dir, "_checkpoint"))
            .trigger(availableNow=True).start())


def current_live_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Stored rows of every date's newest snapshot (markers left out)."""
    return (_stored(spark, os.path.join(out_dir, "live"), LIVE_SCHEMA)
            .where(F.col("competition_pos").isNotNull()).select(*LIVE_COLUMNS))


def run_refresh(spark: SparkSession, landing_dir: str, out_dir: str | None = None,
                checkpoint_dir: str | None = None, files_per_batch: int = 1) -> DataFrame:
    out_dir = out_dir or work_path(spark, "live_scores")
    start_refresh(spark, landing_dir, out_dir, checkpoint_dir, files_per_batch).awaitTermination()
    return current_live_rows(spark, out_dir)


# -- score change feed ----------------------------------------------------------

def changes_of(observations: DataFrame) -> DataFrame:
    """Rows where a match's score differs from its nearest earlier snapshot,
    or where no earlier snapshot holds the match."""
    order = Window.partitionBy(*MATCH_KEY).orderBy("fetch_seq")
    previous = F.lag("score").over(order)
    first = F.lag("fetch_seq").over(order).isNull()
    marked = observations.select(*MATCH_KEY, "fetch_seq", previous.alias("previous_score"),
                                 "score", first.alias("first"))
    return (marked.where(F.col("first") | ~F.col("previous_score").eqNullSafe(F.col("score")))
                  .select(*MATCH_KEY, "fetch_seq", "previous_score", "score"))


def feed_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Merge one batch of match rows into the stored observations of its
    dates and rewrite those dates' change feed."""
    obs_path = os.path.join(out_dir, "observations")
    fresh = batch.select(*MATCH_KEY, "fetch_seq", "competition_pos", "match_pos", "score")
    earlier = _stored_dates(obs_path, OBSERVATION_SCHEMA, fresh)
    merged = keep_first(fresh.unionByName(earlier.select(*fresh.columns)),
                        [*MATCH_KEY, "fetch_seq"], ["competition_pos", "match_pos"])
    work_path(batch.sparkSession)
    merged = merged.checkpoint(eager=True)
    _replace_dates(merged, obs_path)
    _replace_dates(changes_of(merged), os.path.join(out_dir, "feed"))


def start_feed(spark: SparkSession, matches_dir: str, out_dir: str,
               checkpoint_dir: str | None = None, files_per_batch: int = 1) -> StreamingQuery:
    stream = (spark.readStream.schema(MATCHES).option("maxFilesPerTrigger", files_per_batch)
              .parquet(matches_dir))
    return (stream.writeStream
            .foreachBatch(lambda df, bid: feed_batch(df, bid, out_dir))
            .option("checkpointLocation", checkpoint_dir or os.path.join(out_dir, "_checkpoint"))
            .trigger(availableNow=True).start())


def run_feed(spark: SparkSession, matches_dir: str, out_dir: str | None = None,
             checkpoint_dir: str | None = None, files_per_batch: int = 1) -> DataFrame:
    out_dir = out_dir or work_path(spark, "score_feed")
    start_feed(spark, matches_dir, out_dir, checkpoint_dir, files_per_batch).awaitTermination()
    return _stored(spark, os.path.join(out_dir, "feed"), FEED_SCHEMA).select(
        *MATCH_KEY, "fetch_seq", "previous_score", "score")
