import datetime as dt

import pytest
from support import assert_same_rows, data_root, duck_query, reference_sql

from touchline.plans import history, ingest, seasons
from touchline.sources.tables import Tables


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_features_as_of_agree_with_reference_sql(spark, scale):
    root = data_root(scale)
    assert_same_rows(history.value_features_as_of(spark, root), duck_query(root, reference_sql("value_features_as_of")))


def test_profile_versions_follow_run_dates(spark):
    def day(n):
        return dt.date(2024, 1, n)

    # The page of 3 January arrives last; the player returns to A on the 5th.
    pages = [(1, day(1), 1, "A"), (1, day(2), 2, "A"), (1, day(4), 3, None), (1, day(5), 4, "A"), (1, day(3), 5, None)]
    df = spark.createDataFrame([(*p, "L", None, None) for p in pages],
                               "player_id long, run_date date, fetch_seq long, club string, league string, "
                               "joined date, contract_expires date")
    got = history.profile_versions(df).orderBy("version").select("version", "club", "valid_from", "valid_to", "pages")
    assert [tuple(r) for r in got.collect()] == [
        (1, "A", day(1), day(3), 2), (2, None, day(3), day(5), 2), (3, "A", day(5), None, 1)]


def test_profile_history_covers_every_player(spark):
    got = history.profile_history(spark, data_root("odd"))
    assert got.count() == got.select("player_id", "version").distinct().count() > 0


def test_season_table_holds_the_totals_of_stored_pages(spark, scratch_dir):
    got = ingest.season_pivot_table(spark, data_root("odd"), scratch_dir)
    totals = seasons.total_seasons(ingest.extract_season_lines(Tables(spark, data_root("odd")).landed))
    assert got.count() == len(seasons.STAT_MEASURES) * totals.count()
