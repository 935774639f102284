"""Season, profile and feature plans against reference SQL and invariants."""

import pytest
from pyspark.sql import functions as F

from support import data_root
from touchline.plans import ingest, profiles, seasons


def test_pivot_cells_add_up_to_career_totals(spark):
    root = data_root("odd")
    wide = seasons.pivot_seasons(spark, root)
    totals = seasons.season_totals(spark, root)
    goal_cols = [c for c in wide.columns if c.startswith("goals_")]
    assert goal_cols and all(c.count("/") == 0 for c in wide.columns)
    summed = wide.select("player_id", sum(F.coalesce(F.col(c), F.lit(0)) for c in goal_cols)
                         .alias("g"))
    expected = totals.groupBy("player_id").agg(F.sum("goals").alias("g"))
    assert summed.exceptAll(expected).count() == 0
    assert expected.exceptAll(summed).count() == 0
    # one row per player that has a season line
    assert wide.count() == wide.select("player_id").distinct().count() == expected.count()


def test_pivot_names_and_missing_seasons(spark):
    stats = spark.createDataFrame(
        [(1, "23/24", 1, 2, None, None, None, None, 90.0),
         (1, "23/24", 1, 1, None, None, None, None, 10.0),
         (2, "2024", 3, None, 1, None, None, None, None),
         (2, None, 9, 9, 9, 9, 9, 9, 9.0)],
        "player_id long, season string, appearances int, goals int, assists int, "
        "yellow_cards int, second_yellow_cards int, red_cards int, minutes double")
    rows = {r.player_id: r for r in seasons.pivot_season_totals(stats).collect()}
    assert rows[1].goals_23_24 == 3 and rows[1].minutes_23_24 == 100.0
    assert rows[1].goals_2024 is None
    assert rows[2].goals_2024 == 0 and rows[2].appearances_2024 == 3


def test_seasons_and_labels_that_look_alike_keep_their_own_columns(spark, scratch_dir):
    stats = spark.createDataFrame(
        [(1, "23/24", 1, 2, 0, 0, 0, 0, 90.0), (1, "23-24", 1, 5, 0, 0, 0, 0, 90.0),
         (1, "Apertura 2023", 2, 4, 0, 0, 0, 0, 90.0)],
        "player_id long, season string, appearances int, goals int, assists int, "
        "yellow_cards int, second_yellow_cards int, red_cards int, minutes double")
    seasons.pivot_season_totals(stats).write.parquet(scratch_dir + "/wide")
    row = spark.read.parquet(scratch_dir + "/wide").first()
    assert (row["goals_23_24"], row["goals_23_24 (2)"]) == (5, 2)
    assert seasons.form_trend(stats).count() == 3
    labels = spark.createDataFrame([(1, "Foot", "left"), (1, "foot", "right")],
                                   "player_id long, label string, value string")
    ingest.widen_attribute_rows(labels).write.parquet(scratch_dir + "/labels")
    row = spark.read.parquet(scratch_dir + "/labels").first()
    assert (row["Foot"], row["foot (2)"]) == ("left", "right")
