"""League tables, names linked to clubs, and squad values over time."""

import datetime as dt

import pytest

from support import assert_same_rows, data_root, duck_query, reference_sql
from touchline.plans import leagues, valuations

COMP = "match_date date, fetch_seq long, competition_pos int, competition string, icon_url string"
MATCH = ("match_date date, fetch_seq long, competition_pos int, match_pos int, round string, "
         "home_team string, away_team string, score string, home_icon_url string, away_icon_url string")


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job", [leagues.league_tables, valuations.club_value_history])
def test_matches_reference_sql(spark, job, scale):
    root = data_root(scale)
    want = duck_query(root, reference_sql(job.__name__))
    assert len(want)
    assert_same_rows(job(spark, root), want)


def test_only_finished_league_matches_count_once(spark):
    june, july = dt.date(2024, 6, 30), dt.date(2024, 7, 1)
    comps = [(june, 1, 0, "Liga", "a"), (july, 2, 0, "Liga", None), (july, 2, 1, "Liga", "a")]
    rows = [(june, 1, 0, 0, "matchday 38", "A", "B", "2:0"), (july, 2, 0, 0, "matchday 1", "A", "B", "1:1"),
            (july, 2, 1, 0, "matchday 1", "A", "B", "9:0"), (july, 2, 1, 1, "Final", "A", "C", "1:0"),
            (july, 2, 1, 2, "Group A", "C", "A", "3:0 AET"), (july, 2, 1, 3, "Group A", "C", "C", "3:0")]
    got = leagues.rank_leagues(spark.createDataFrame(comps, COMP), spark.createDataFrame([(*r, None, None) for r in rows], MATCH))
    assert sorted((r.season, r.icon_url, r["rank"], r.team, r.points) for r in got.collect()) == [
        ("23/24", "a", 1, "A", 3), ("23/24", "a", 2, "B", 0), ("24/25", "a", 1, "A", 1), ("24/25", "a", 2, "B", 1)]


def shortens(short, full):
    """Plain version of the rule for shortened names."""
    a, b = short.lower().split(), full.lower().split()

    def fits(x, y):
        rest = iter(y)
        return x == y or (len(x) > 1 and x[-1] == "." and x[0] == y[0] and all(c in rest for c in x[:-1]))
    return len(a) == len(b) and all(map(fits, a, b))


def test_shortened_names_find_their_only_club(spark):
    clubs = ["Maccabi Tel Aviv", "Cambridge United", "Real Unión", "Real Union", "FC Nord", "Fc Nord", "A+B (x) Club", "Ost United",
             "Ort United", "Sport. Club"]
    teams = ["M. Tel Aviv", "Cambridge Utd.", "cambridge UNITED", "R. Unión", "R. Un.", "FC Nord", "fc nord", "A+. (x) C.", "O. United",
             "Os. United", "Ots. United", "Tel Aviv", ". United", "Sport. Club", "Sp. Club", "Nobody"]
    got = leagues.link_names(spark.createDataFrame([(t,) for t in teams], "team string"),
                             spark.createDataFrame([(c,) for c in clubs], "club string"))
    want = {t: [t] if t in clubs else [c for c in clubs if shortens(t, c)] for t in teams}
    assert {r.team: r.club for r in got.collect()} == {t: c[0] for t, c in want.items() if len(c) == 1}
