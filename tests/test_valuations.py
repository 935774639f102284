"""Valuation questions against their reference SQL, on a regular scale and on
the small copy with nulls, repeats and repeated keys."""

import pytest

from support import data_root, duck_query
from touchline.plans import valuations as V

UNORDERED = ["player_value_summary", "peak_value_check", "latest_market_values",
             "club_squad_values", "value_by_age", "expiring_contracts",
             "valuation_club_changes", "coverage_gaps"]
ORDERED = ["top_peak_values", "biggest_value_rises"]


def test_summary_null_rules(spark):
    # Made-up rows: one player valued 10m and null, one never valued.
    profiles = spark.createDataFrame(
        [(1, 1, "A", None, None, None), (2, 2, "B", "GK", "North", "L1"),
         (1, 5, "A later", None, None, None)],
        "player_id long, fetch_seq long, full_name string, position string, club string, league string")
    history = spark.createDataFrame(
        [(1, 10_000_000, "North"), (1, None, None)],
        "player_id long, market_value_amount long, valuation_club string")
    rows = {r.player_id: r for r in V.summarize_values(profiles, history).collect()}
    assert rows[1].full_name == "A"
    assert rows[1].club_list == ["North", "Unknown"] and rows[1].num_clubs == 2
    assert rows[1].avg_market_value == 5_000_000 and rows[1].min_market_value == 0
    assert rows[1].player_value_category == "Medium Value Player"
    assert rows[2].club_list == ["Unknown"] and rows[2].num_clubs == 1
    assert rows[2].max_market_value == 0 and rows[2].player_value_category == "Low Value Player"


def test_quartiles_are_listed_values_near_their_rank(spark):
    root = data_root("sf0.01")
    got = V.value_quantiles_by_position(spark, root).toPandas()
    exact = duck_query(root, """
        WITH p AS (SELECT * FROM profiles QUALIFY row_number() OVER
                   (PARTITION BY player_id ORDER BY fetch_seq) = 1)
        SELECT p.position, list_sort(list(h.market_value_amount)) AS amounts
        FROM p JOIN market_value_history h USING (player_id)
        WHERE h.market_value_amount IS NOT NULL AND p.position IS NOT NULL
        GROUP BY p.position""")
    amounts = {r.position: list(r.amounts) for r in exact.itertuples()}
    assert set(got.position) == set(amounts)
    for row in got.itertuples():
        values = amounts[row.position]
        n = len(values)
        assert row.valuations == n
        for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, v
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1
