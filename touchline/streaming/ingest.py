"""Incremental ingest of stored documents with Structured Streaming.

Documents land as Parquet files in a landing folder.  A file stream reads
them in micro-batches; each batch (``foreachBatch``) brings the stored player
tables up to date (see ``touchline.plans.nights``) and then records its
rejected documents and, last, its ledger lines.  Only the buckets of players
whose pages a batch brings are read and written, so a batch costs what it
holds and not what is stored.

The first fetched readable page of a player counts, as in the one-shot ingest.
A page that arrives late but was fetched earlier takes the place of the stored
one, and one that comes again changes nothing, so stops, replays and any order
of arrival give the same tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.plans.documents import DOCUMENT_KINDS, find_rejects, player_id_in_url, reject_reason
from touchline.plans.nights import merge_documents, open_store
from touchline.session import work_path
from touchline.sources.store import PlayerStore
from touchline.sources.tables import LANDED, PROFILE_COLUMNS


def _write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace the ``batch_id`` partition under ``path`` with ``df``."""
    (df.withColumn("batch_id", F.lit(batch_id))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("batch_id").parquet(path))


def ledger_lines(docs: DataFrame) -> DataFrame:
    """(kind, run_date, key) of each readable profile, market or stats
    document: the url for profiles, the player id for the other two."""
    readable = docs.where(F.col("kind").isin(*DOCUMENT_KINDS)
                          & reject_reason(F.col("kind"), F.col("body")).isNull())
    key = F.when(F.col("kind") == "profile", F.col("url")).otherwise(
        player_id_in_url(F.col("url")).cast("string"))
    return readable.select("kind", "run_date", key.alias("key")).distinct()


def ingest_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Store one micro-batch: player tables and rejects, then the ledger."""
    batch = batch.persist()
    try:
        merge_documents(player_store(batch.sparkSession, out_dir), batch, {}, first_counts=True)
        _write_batch_partition(find_rejects(batch), os.path.join(out_dir, "rejects"), batch_id)
        _write_batch_partition(ledger_lines(batch), os.path.join(out_dir, "ledger"), batch_id)
    finally:
        batch.unpersist()


def start_ingest(spark: SparkSession, landing_dir: str, out_dir: str,
                 checkpoint_dir: str | None = None, files_per_batch: int = 1,
                 available_now: bool = True) -> StreamingQuery:
    """Start the stream over ``landing_dir``; resumes from ``checkpoint_dir``."""
    checkpoint_dir = checkpoint_dir or os.path.join(out_dir, "_checkpoint")
    stream = (spark.readStream.schema(LANDED)
              .option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir))
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: ingest_batch(df, bid, out_dir))
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def player_store(spark: SparkSession, out_dir: str) -> PlayerStore:
    return open_store(spark, os.path.join(out_dir, "players"))


def ingested_tables(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The three player tables as of the last finished batch."""
    store = player_store(spark, out_dir)
    return {"profiles": store.read("profiles").select(*PROFILE_COLUMNS),
            "market_value_history": store.read("market_value_history"),
            "players_stats": store.read("players_stats")}


def run_incremental_ingest(spark: SparkSession, landing_dir: str, out_dir: str | None = None,
                           checkpoint_dir: str | None = None,
                           files_per_batch: int = 1) -> DataFrame:
    """Ingest everything now in ``landing_dir``; returns the profiles."""
    out_dir = out_dir or work_path(spark, "ingest")
    start_ingest(spark, landing_dir, out_dir, checkpoint_dir, files_per_batch).awaitTermination()
    return ingested_tables(spark, out_dir)["profiles"]
