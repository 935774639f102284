"""Stored tables replayed as streams.

The streaming jobs read a landing folder of many files, as documents or
snapshots arrive.  These functions lay a stored table out as such a folder,
ordered by fetch sequence, under the session's checkpoint folder, and run the
stream over it: to rebuild the tables from an archive, or to check that the
stream and the one-shot jobs agree.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.joins import PARTITIONS_PER_CORE
from touchline.session import work_path
from touchline.sources.tables import Tables
from touchline.streaming.ingest import run_incremental_ingest
from touchline.streaming.scores import run_feed, run_refresh

LANDING_FILES = 8
FILES_PER_BATCH = 4


def landing_files(spark: SparkSession) -> int:
    """Files for a table of page bodies: enough for every core to write and read some."""
    return max(LANDING_FILES, 2 * PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism)


def lay_out(df: DataFrame, folder: str, key: str, files: int = LANDING_FILES) -> str:
    """Write ``df`` as ``files`` Parquet files split by ranges of ``key``."""
    df.repartitionByRange(files, key).sortWithinPartitions(key).write.parquet(folder)
    return folder


def _run_dir(spark: SparkSession, name: str) -> str:
    return work_path(spark, "stream-runs", f"{name}-{uuid.uuid4().hex}")


def ingest_incremental(spark: SparkSession, root: str) -> DataFrame:
    run = _run_dir(spark, "ingest")
    files = landing_files(spark)
    landing = lay_out(Tables(spark, root).landed, f"{run}/landing", "fetch_seq", files)
    return run_incremental_ingest(spark, landing, f"{run}/out", files_per_batch=files // 2)


def refresh_daily_scores(spark: SparkSession, root: str) -> DataFrame:
    run = _run_dir(spark, "live")
    landed = Tables(spark, root).landed.where("kind = 'live'")
    landing = lay_out(landed, f"{run}/landing", "fetch_seq")
    return run_refresh(spark, landing, f"{run}/out", files_per_batch=FILES_PER_BATCH)


def score_change_feed(spark: SparkSession, root: str) -> DataFrame:
    run = _run_dir(spark, "feed")
    landing = lay_out(Tables(spark, root).matches, f"{run}/landing", "fetch_seq")
    return run_feed(spark, landing, f"{run}/out", files_per_batch=FILES_PER_BATCH)
