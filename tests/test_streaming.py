"""Streaming jobs: a stopped and resumed stream, replayed batches and any
arrival order must give the one-shot result."""

import os

import pandas as pd
from pyspark.sql import functions as F

from support import data_root
from touchline.plans import ingest
from touchline.sources.tables import Tables
from touchline.streaming import ingest as stream_ingest
from touchline.streaming import landing
from touchline.streaming import scores as stream_scores


def land(df, folder, files):
    """Write ``df`` into ``folder`` as new files (a later call adds more)."""
    df.repartition(files).write.mode("append").parquet(folder)


def comparable(df):
    if "attributes" in df.columns:
        df = df.withColumn("attributes", F.to_json(F.map_entries("attributes")))
    return sorted(map(tuple, df.collect()), key=repr)


def test_resumed_ingest_equals_one_shot(spark, scratch_dir):
    landed = Tables(spark, data_root("odd")).landed
    cut = landed.approxQuantile("fetch_seq", [0.5], 0.0)[0]
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")
    # Newer documents land first; older ones (lower fetch_seq) arrive after a stop.
    land(landed.where(F.col("fetch_seq") > cut), landing, 3)
    stream_ingest.start_ingest(spark, landing, out).awaitTermination()
    land(landed.where(F.col("fetch_seq") <= cut), landing, 3)
    stream_ingest.start_ingest(spark, landing, out).awaitTermination()
    tables = stream_ingest.ingested_tables(spark, out)
    assert comparable(tables["profiles"]) == comparable(ingest.extract_profiles(landed))
    assert comparable(tables["market_value_history"]) == comparable(
        ingest.extract_valuations(landed))
    assert comparable(tables["players_stats"]) == comparable(
        ingest.extract_season_lines(landed))
    ledger = spark.read.parquet(os.path.join(out, "ledger"))
    assert ledger.select("batch_id").distinct().count() == 6


def test_replayed_ingest_batch_changes_nothing(spark, scratch_dir):
    landed = Tables(spark, data_root("odd")).landed
    stream_ingest.ingest_batch(landed, 0, scratch_dir)
    first = comparable(stream_ingest.ingested_tables(spark, scratch_dir)["market_value_history"])
    stream_ingest.ingest_batch(landed, 0, scratch_dir)
    again = comparable(stream_ingest.ingested_tables(spark, scratch_dir)["market_value_history"])
    assert first == again and len(first) > 0


def newest_live_rows(landed):
    rows = ingest.extract_live(landed)
    newest = (ingest.live_snapshots(landed).groupBy("match_date")
              .agg(F.max("fetch_seq").alias("fetch_seq")))
    return rows.join(newest, ["match_date", "fetch_seq"], "left_semi")


def test_refresh_keeps_newest_snapshot_in_any_order(spark, scratch_dir):
    live = Tables(spark, data_root("sf0.01")).landed.where(F.col("kind") == "live")
    cut = live.approxQuantile("fetch_seq", [0.5], 0.0)[0]
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")
    land(live.where(F.col("fetch_seq") > cut), landing, 2)
    stream_scores.start_refresh(spark, landing, out).awaitTermination()
    land(live.where(F.col("fetch_seq") <= cut), landing, 2)
    stream_scores.start_refresh(spark, landing, out).awaitTermination()
    got = stream_scores.current_live_rows(spark, out)
    before = comparable(got)
    assert before == comparable(newest_live_rows(live).select(*got.columns))
    stream_scores.refresh_batch(live, 99, out)
    assert comparable(stream_scores.current_live_rows(spark, out)) == before
    reports = spark.read.text(os.path.join(out, "reports"))
    assert reports.where(F.col("value").startswith("# Matches of ")).count() == \
        live.select(F.regexp_extract("url", "datum=([0-9-]+)", 1)).distinct().count()


def brute_force_feed(matches: pd.DataFrame) -> set:
    """Score changes computed row by row in plain Python."""
    best = {}
    for r in matches.itertuples(index=False):
        key = (r.match_date, r.home_team, r.away_team, r.fetch_seq)
        if key not in best or (r.competition_pos, r.match_pos) < best[key][0]:
            best[key] = ((r.competition_pos, r.match_pos), r.score)
    out, last = set(), {}
    for (d, h, a, seq) in sorted(best, key=lambda k: (k[0], k[1], k[2], k[3])):
        score = best[(d, h, a, seq)][1]
        prev = last.get((d, h, a), ("absent",))
        if prev == ("absent",) or prev[0] != score:
            out.add((d, h, a, seq, None if prev == ("absent",) else prev[0], score))
        last[(d, h, a)] = (score,)
    return out


def test_score_feed_matches_brute_force_in_any_order(spark, scratch_dir):
    matches = Tables(spark, data_root("odd")).matches
    want = brute_force_feed(matches.toPandas())
    cut = matches.approxQuantile("fetch_seq", [0.5], 0.0)[0]
    results = []
    for name, parts in (("forward", [F.col("fetch_seq") <= cut, F.col("fetch_seq") > cut]),
                        ("backward", [F.col("fetch_seq") > cut, F.col("fetch_seq") <= cut])):
        landing = os.path.join(scratch_dir, name, "landing")
        out = os.path.join(scratch_dir, name, "out")
        for part in parts:
            land(matches.where(part), landing, 2)
            stream_scores.start_feed(spark, landing, out).awaitTermination()
        got = stream_scores._stored(spark, os.path.join(out, "feed"), stream_scores.FEED_SCHEMA)
        results.append({(r.match_date, r.home_team, r.away_team, r.fetch_seq, r.previous_score,
                         r.score) for r in got.collect()})
    assert results[0] == results[1] == want


def test_stored_days_are_found_under_any_spelling_of_the_path(spark, scratch_dir):
    path = scratch_dir + "/days"
    assert stream_scores._stored(spark, "file:" + path, "n int, match_date date").count() == 0
    spark.sql("SELECT 1 AS n, DATE'2024-01-01' AS match_date").write.partitionBy("match_date").parquet(path)
    for spelled in (path, "file:" + path, "file://" + path):
        assert stream_scores._stored(spark, spelled, "n int, match_date date").count() == 1


def test_every_core_gets_files_of_a_replayed_table(spark):
    assert landing.landing_files(spark) // 2 >= spark.sparkContext.defaultParallelism
