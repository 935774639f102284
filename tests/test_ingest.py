"""Stored pages to typed tables, on small hand-written pages.

All pages, names and values below are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from support import data_root
from touchline.functions.markup import decode_page, inner_first, unescape
from touchline.operators.joins import spread
from touchline.plans import ingest
from touchline.sources.tables import Tables

LANDED = "kind string, url string, run_date date, fetch_seq long, body string, fetched_at timestamp"
DAY = dt.date(2024, 3, 1)
AT = dt.datetime(2024, 3, 1, 12, 0)


def page(inner: str) -> str:
    return f"<!DOCTYPE html><html><head></head><body>{inner}</body></html>"


def landed(spark, rows):
    return spark.createDataFrame([(k, u, DAY, s, b, AT) for k, u, s, b in rows], LANDED)


PROFILE = page("""<meta property="og:image" content="https://example.test/7.jpg">
<h1 class="data-header__headline-wrapper">
  <span class="data-header__shirt-number">#10</span> Sam <strong>Example</strong></h1>
<span class="data-header__club"><a href="/north">North FC</a></span>
<a class="data-header__league-link" href="/l1">First League</a>
<div>
  <span class="data-header__label">League level: First Tier</span>
  <span class="data-header__label">Joined: <span>
    Jul 1, 2020 </span></span>
  <span class="data-header__label">Contract expires: <span>-</span></span>
</div>
<ul>
  <li class="data-header__label">Date of birth/Age: <span itemprop="birthDate">Dec 20, 1998 (25)</span></li>
  <li class="data-header__label">Height: <span itemprop="height">1,85 m</span></li>
  <li class="data-header__label">Position: Centre-Forward</li>
  <li class="data-header__label">Citizenship: Utopia</li>
  <li class="data-header__label">Agent: A: B</li>
  <li class="data-header__label">Citizenship: Atlantis</li>
  <li class="data-header__label">No colon here</li>
  <li class="data-header__label">Caps/Goals: <a>12</a> / <a>3</a></li>
</ul>""")

SINGLE_NAME = page("""<h1 class="data-header__headline-wrapper">Pelo</h1>
<ul><li class="data-header__label">Date of birth/Age: <span itemprop="birthDate">Feb 30, 1990 (34)</span></li>
<li class="data-header__label">Height: <span itemprop="height">N/A</span></li>
<li class="data-header__label">Date of death: 03.04.2020 (45)</li></ul>""")


def test_profile_fields(spark):
    docs = landed(spark, [
        ("profile", "https://example.test/sam-example/profil/spieler/7", 5, PROFILE),
        ("profile", "https://example.test/sam-example/profil/spieler/7", 5, PROFILE),
        ("profile", "https://example.test/pelo/profil/spieler/8", 6, SINGLE_NAME),
        ("profile", "https://example.test/pelo/profil/spieler/8", 4, "<html><h1>cut"),
    ])
    rows = {r.player_id: r for r in ingest.extract_profiles(docs).collect()}
    assert set(rows) == {7, 8}
    sam = rows[7]
    assert (sam.shirt_number, sam.full_name, sam.height, sam.caps, sam.goals) == (
        10, "Sam Example", 185, 12, 3)
    assert sam.date_of_birth == dt.date(1998, 12, 20)
    assert (sam.joined, sam.contract_expires) == (dt.date(2020, 7, 1), None)
    assert (sam.position, sam.club, sam.league) == ("Centre-Forward", "North FC", "First League")
    assert sam.player_img == "https://example.test/7.jpg"
    assert sam.attributes == {"Citizenship": "Atlantis", "Agent": "A: B", "No colon here": None}
    pelo = rows[8]
    assert (pelo.shirt_number, pelo.full_name, pelo.date_of_birth, pelo.height) == (
        None, "Pelo", None, None)
    assert pelo.date_of_death == dt.date(2020, 4, 3)


def test_profile_copy_choice(spark):
    older = PROFILE.replace("North FC", "Old Club")
    docs = landed(spark, [
        ("profile", "https://example.test/sam-example/profil/spieler/7", 1, older),
        ("profile", "https://example.test/sam-example/profil/spieler/7", 9, PROFILE),
    ])
    assert ingest.extract_profiles(docs).collect()[0].club == "Old Club"
    assert ingest.extract_profiles(docs, newest=True).collect()[0].club == "North FC"


def test_attribute_rows_and_wide_form(spark):
    docs = landed(spark, [
        ("profile", "https://example.test/sam-example/profil/spieler/7", 5, PROFILE),
        ("profile", "https://example.test/pelo/profil/spieler/8", 6,
         SINGLE_NAME.replace("</ul>", '<li class="data-header__label">Foot: left</li></ul>')),
    ])
    rows = ingest.profile_attribute_rows(docs)
    got = sorted((r.player_id, r.label, r.value) for r in rows.collect())
    assert got == [(7, "Agent", "A: B"), (7, "Citizenship", "Atlantis"),
                   (7, "No colon here", None), (8, "Foot", "left")]
    wide = {r.player_id: r.asDict() for r in ingest.widen_attribute_rows(rows).collect()}
    assert wide[8] == {"player_id": 8, "Agent": None, "Citizenship": None,
                       "Foot": "left", "No colon here": None}


def test_valuation_payload(spark):
    payload = json.dumps({
        "list": [{"verein": "North FC", "age": "17", "mw": "€500k", "datum_mw": "Jan 2, 2016"},
                 {"verein": "South FC", "age": "21", "mw": "€4.10m", "datum_mw": "Jun 15, 2020",
                  "x": 1, "wappen": "w.png"},
                 {"verein": "South FC", "age": "-", "mw": "-", "datum_mw": "-"},
                 {"verein": "Away", "age": "22", "mw": "£2m", "datum_mw": "Feb 30, 2021"},
                 {"verein": "Big", "age": "23", "mw": "€1.2bn", "datum_mw": "Mar 1, 2022"}],
        "highest": "€4.10m", "highest_date": "Jun 15, 2020", "last_change": "-", "current": "x"},
        ensure_ascii=False)
    docs = landed(spark, [
        ("market", "https://example.test/api/graph/7", 3, "﻿" + payload),
        ("market", "https://example.test/api/graph/7", 8, payload.replace("North", "Later")),
        ("market", "https://example.test/api/graph/9", 4, '{"list": []}'),
        ("market", "https://example.test/api/graph/10", 4, "<html>rate limited</html>"),
    ])
    rows = ingest.extract_valuations(docs).collect()
    got = [(r.valuation_club, r.valuation_age, r.market_value_amount, r.currency,
            r.valuation_date) for r in rows]
    assert sorted(got, key=str) == sorted([
        ("North FC", 17, 500000, "€", dt.date(2016, 1, 2)),
        ("South FC", 21, 4100000, "€", dt.date(2020, 6, 15)),
        ("South FC", None, None, None, None),
        ("Away", 22, None, "£", None),
        ("Big", 23, None, "€", dt.date(2022, 3, 1))], key=str)
    assert {(r.player_id, r.highest_market_value, r.highest_market_value_date,
             r.last_change_date) for r in rows} == {(7, 4100000, dt.date(2020, 6, 15), None)}


STATS = page("""<table>
  <thead><tr><th>Season</th><th></th><th>Competition</th><th>Club</th>
    <th><span title="Appearances"></span></th><th><span title="Goals"></span></th>
    <th><span title="Assists"></span></th><th><span title="Yellow cards"></span></th>
    <th><span title="Minutes played"></span></th></tr></thead>
  <tr><td>23/24</td><td></td><td>League</td><td></td><td>30</td><td>12</td><td>-</td>
    <td>4 / - / 1</td><td class="rechts">2.430'</td></tr>
  <tr><td>23/24</td><td></td><td>Cup</td><td></td><td>2</td><td>1</td><td>-</td>
    <td>-</td><td class="rechts">180'</td></tr>
  <tr><td colspan="9">Too few cells</td></tr>
  <tfoot><tr><td colspan="4">Total :</td><td>32</td><td>13</td><td></td><td></td>
    <td class="rechts">2.610'</td></tr></tfoot>
</table>""")

KEEPER = page("""<table><thead><tr><th> Season </th><th></th><th></th><th></th>
  <th>Appearances</th><th><span title="Goals conceded"></span></th>
  <th><span title="Clean sheets"></span></th><th>Yellow cards</th><th>Minutes played</th>
  <th><span title="Yellow cards"></span></th></tr></thead>
  <tr><td>2024</td><td></td><td></td><td></td><td>5</td><td>7</td><td>2</td><td>1</td>
  <td class="rechts">450'</td><td>3</td></tr></table>""")


def test_stat_headers(spark):
    docs = landed(spark, [
        ("stats", "https://example.test/a/leistungsdaten/spieler/7/plus/0?saison=", 2, STATS),
        ("stats", "https://example.test/b/leistungsdaten/spieler/8/plus/0?saison=", 2, KEEPER),
        ("stats", "https://example.test/c/leistungsdaten/spieler/9/plus/0?saison=", 2,
         page("<p>No table</p>")),
    ])
    got = sorted((r.player_id, r.header, r.col_index)
                 for r in ingest.resolve_headers(docs).collect())
    assert got == sorted([
        (7, "Season", 0), (7, "Appearances", 4), (7, "Goals", 5), (7, "Assists", 6),
        (7, "Yellow cards", 7), (7, "Minutes played", 8),
        (8, "Season", 0), (8, "Appearances", 4), (8, "Yellow cards", 9),
        (8, "Minutes played", 8)])


def test_season_lines(spark):
    docs = landed(spark, [
        ("stats", "https://example.test/a/leistungsdaten/spieler/7/plus/0?saison=", 2, STATS),
        ("stats", "https://example.test/b/leistungsdaten/spieler/8/plus/0?saison=", 2, KEEPER),
        ("stats", "https://example.test/c/leistungsdaten/spieler/9/plus/0?saison=", 2,
         page("<p>No table</p>")),
        ("stats", "https://example.test/d/leistungsdaten/spieler/10/plus/0?saison=", 2,
         page("<table><thead><tr><th>Season</th></tr></thead></table>")),
    ])
    got = sorted((tuple(r) for r in ingest.extract_season_lines(docs).collect()), key=str)
    assert got == sorted([
        (7, "23/24", 30, 12, None, 4, None, 1, 2430.0),
        (7, "23/24", 2, 1, None, None, None, None, 180.0),
        (8, "2024", 5, None, None, 3, None, None, 450.0),
        (9, None, None, None, None, None, None, None, None)], key=str)


LIVE = page("""<h1>Live scores</h1>
<div class="kategorie"><h2><img data-src="https://example.test/l1.png"><a>First League</a></h2></div>
<table class="livescore"><tr class="begegnungZeile">
  <td class="zeit">matchday 1</td>
  <td class="verein-heim"><a>North FC</a><img data-src="https://example.test/n.png"></td>
  <td class="ergebnis"><a><span> 1:4 </span></a></td>
  <td class="verein-gast"><a>King&#39;s Park</a><img data-src="https://example.test/k.png"></td>
</tr><tr class="begegnungZeile">
  <td class="verein-heim"><a>East</a></td><td class="ergebnis"></td>
  <td class="verein-gast"><a>West</a></td></tr></table>
<div class="kategorie"><h2><a>Cup A/B</a></h2></div>
<div class="kategorie"><h2><a>Cup C</a></h2></div>
<table class="livescore"><tr class="begegnungZeile"><td class="zeit">67'</td>
  <td class="verein-heim"><a>Up</a></td><td class="ergebnis"><a><span>1:0 HT</span></a></td>
  <td class="verein-gast"><a>Down</a></td></tr></table>
<div class="kategorie"><h2><a>No table</a></h2></div>""")


def test_live_snapshot(spark):
    docs = landed(spark, [
        ("live", "https://example.test/live?datum=2024-01-02", 11, LIVE),
        ("live", "https://example.test/live?datum=2024-01-02", 11, LIVE),
        ("live", "https://example.test/live?datum=2024-01-03", 12, page("<h1>Live</h1>")),
    ])
    rows = [tuple(r) for r in ingest.extract_live(docs).orderBy(
        "competition_pos", "match_pos").collect()]
    d = dt.date(2024, 1, 2)
    assert rows == [
        (d, 11, 0, "First League", "https://example.test/l1.png", 0, "matchday 1", "North FC",
         "King's Park", "1:4", "https://example.test/n.png", "https://example.test/k.png"),
        (d, 11, 0, "First League", "https://example.test/l1.png", 1, "", "East", "West",
         "N/A", None, None),
        (d, 11, 1, "Cup A/B", None, 0, "67'", "Up", "Down", "1:0 HT", None, None),
        (d, 11, 2, "Cup C", None, 0, "67'", "Up", "Down", "1:0 HT", None, None),
        (d, 11, 3, "No table", None, None, None, None, None, None, None, None),
    ]


# Reference resolution examples of RFC 3986, section 5.4, against the base
# "http://a/b/c/d;p?q".
RFC_BASE = "http://a/b/c/d;p?q"
RFC_EXAMPLES = [
    ("g:h", "g:h"), ("g", "http://a/b/c/g"), ("./g", "http://a/b/c/g"),
    ("g/", "http://a/b/c/g/"), ("/g", "http://a/g"), ("//g", "http://g"),
    ("?y", "http://a/b/c/d;p?y"), ("g?y", "http://a/b/c/g?y"), ("#s", "http://a/b/c/d;p?q#s"),
    ("g#s", "http://a/b/c/g#s"), ("g?y#s", "http://a/b/c/g?y#s"), (";x", "http://a/b/c/;x"),
    ("g;x", "http://a/b/c/g;x"), ("g;x?y#s", "http://a/b/c/g;x?y#s"), ("", "http://a/b/c/d;p?q"),
    (".", "http://a/b/c/"), ("./", "http://a/b/c/"), ("..", "http://a/b/"), ("../", "http://a/b/"),
    ("../g", "http://a/b/g"), ("../..", "http://a/"), ("../../", "http://a/"),
    ("../../g", "http://a/g"), ("../../../g", "http://a/g"), ("../../../../g", "http://a/g"),
    ("/./g", "http://a/g"), ("/../g", "http://a/g"), ("g.", "http://a/b/c/g."),
    (".g", "http://a/b/c/.g"), ("g..", "http://a/b/c/g.."), ("..g", "http://a/b/c/..g"),
    ("./../g", "http://a/b/g"), ("./g/.", "http://a/b/c/g/"), ("g/./h", "http://a/b/c/g/h"),
    ("g/../h", "http://a/b/c/h"), ("g;x=1/./y", "http://a/b/c/g;x=1/y"),
    ("g;x=1/../y", "http://a/b/c/y"), ("g?y/./x", "http://a/b/c/g?y/./x"),
    ("g#s/../x", "http://a/b/c/g#s/../x"),
]


INDEX = page("""<a href="/l-one/startseite/wettbewerb/L1">One</a>
<a href="/l-one/startseite/wettbewerb/L1">One again</a><a href="/about">About</a>
<ul><li class="tm-pagination__list-item--icon-next-page"><a href="?page=2">Next</a></li></ul>""")
INDEX2 = page("""<a href="/l-two/startseite/wettbewerb/L2">Two</a>
<ul><li class="tm-pagination__list-item--icon-next-page"><a href="/r0">Back to start</a></li></ul>""")
LEAGUE = page("""<table><tr><td class="hauptlink no-border-links"><a href="/c1/startseite/verein/1">C1</a>
<a href="/other">x</a></td></tr><tr><td class="hauptlink no-border-links extra">
<a href="/c9/startseite/verein/9">skip</a></td></tr></table>""")
CLUB = page("""<table><tr><td class="hauptlink"><a href="/sam/profil/spieler/7">Sam</a></td>
<td class="rechts hauptlink"><a href="/sam/marktwertverlauf/spieler/7">€</a></td></tr>
<tr><td class="hauptlink"><a href="/sam/profil/spieler/7">Sam again</a></td></tr></table>""")


def link_pages(spark):
    return landed(spark, [
        ("index", "https://s.test/r0", 1, INDEX),
        ("index", "https://s.test/r0?page=2", 2, INDEX2),
        ("index", "https://s.test/r5", 3, page('<li class="tm-pagination__list-item--icon-next-page">'
                                             '<a href="/r5?page=2">n</a></li>')),
        ("league", "https://s.test/l-one/startseite/wettbewerb/L1", 4, LEAGUE),
        ("club", "https://s.test/c1/startseite/verein/1", 5, CLUB),
    ])


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_extractors_run_on_stored_documents(spark, scale):
    root = data_root(scale)
    profiles = ingest.ingest_profiles(spark, root)
    assert profiles.count() == profiles.select("player_id").distinct().count()
    lines = ingest.ingest_season_stats(spark, root)
    assert lines.where(F.col("player_id").isNull()).count() == 0
    live = ingest.ingest_live_scores(spark, root)
    assert live.groupBy("fetch_seq", "competition_pos", "match_pos").count() \
               .where("count > 1").count() == 0
    assert ingest.ingest_market_values(spark, root).where(
        F.col("market_value_amount") < 0).count() == 0


def test_one_shot_ingest_writes_every_table(spark, scratch_dir):
    landed = Tables(spark, data_root("odd")).landed
    ingest.write_ingest(landed, scratch_dir)
    names = {"profiles", "market_value_history", "players_stats", "season_totals",
             "season_pivot", "competitions", "matches", "rejects"}
    for name in names:
        assert spark.read.parquet(f"{scratch_dir}/{name}.parquet").count() >= 0
    stored = spark.read.parquet(f"{scratch_dir}/profiles.parquet")
    assert stored.count() == ingest.extract_profiles(landed).count()


def test_character_references(spark):
    texts = ["M&uuml;ller &amp; S&#248;n", "O&#x27;Neil&apos;s", "&amp;lt; &bogus; & &#0;", "a&nbsp;b&#160;c", "", None, "&#128512;"]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i").select(unescape(decode_page(F.col("t"))))
    assert [r[0] for r in got.collect()] == ["Müller & Søn", "O'Neil's", "&lt; &bogus; & &#0;", "a b c", "", None, "😀"]


def test_ingest_replaces_its_tables_and_keeps_rejects(spark, scratch_dir):
    good = ("market", "https://s.test/graph/7", 1, '{"list": [{"mw": "€2.00m", "verein": "A"}]}\n')
    bad = ("market", "https://s.test/graph/8", 2, '{"list": [')
    for _ in range(2):
        rows = ingest.store_valuations(landed(spark, [good, bad]), scratch_dir)
        assert [(r["player_id"], r["market_value_amount"]) for r in rows.collect()] == [(7, 2_000_000)]
        ingest.store_profiles(landed(spark, [("profile", "https://s.test/spieler/7", 3, None)]), scratch_dir)
        rejects = spark.read.parquet(f"{scratch_dir}/rejects.parquet").orderBy("fetch_seq").collect()
        assert [(r["url"], r["fetch_seq"], r["reason"], r["kind"]) for r in rejects] == [
            ("https://s.test/graph/8", 2, "unparsable", "market"), ("https://s.test/spieler/7", 3, "no_body", "profile")]


def test_first_element_is_that_of_all(spark):
    row = spark.sql("SELECT '<td class=\"a\">1</td>\n<td>2</td><td class=\"a\">3</td>\n' AS h").select(
        *[inner_first(F.col("h"), "td", c) for c in (None, "a", "b")]).first()
    assert tuple(row) == ("1", "1", None)


def test_label_items_are_selected_once_a_page(spark):
    landed = spark.createDataFrame([], LANDED)
    plan = ingest.profile_records(landed)._jdf.queryExecution().analyzed().toString()
    assert plan.count("<li") == 1


def test_input_in_few_partitions_is_spread_finely(spark):
    cores = spark.sparkContext.defaultParallelism
    assert spread(spark.range(10).repartition(cores)).rdd.getNumPartitions() > cores
