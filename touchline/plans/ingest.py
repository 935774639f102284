"""Stored documents to typed tables: profiles, valuations, season lines and
live-score snapshots.

Every extractor follows the same plan:

1. keep the documents of one kind (a filter pushed into the Parquet scan)
   that are readable as that kind;
2. select the wanted values from each body with native expressions (JVM
   regular expressions and higher-order array functions) in a narrow
   stage, so page bodies are never shuffled and never reach Python;
3. choose one document per player (or per snapshot) on the small
   extracted rows, with a map-side-combined aggregate;
4. type the values (dates, numbers, money) with native casts.

Each kind has two halves: ``*_records`` selects the values of every
readable document (one record per document, player and fetch order kept),
and ``*_from`` chooses one record per player and types the table.  The
one-shot jobs chain the two; the incremental ingest stores the records of
each batch and applies the same choice to all of them, so both give the
same tables.  Which copy of a player's page counts is a parameter; by
default the first readable copy (lowest ``fetch_seq``), as the crawl
fetches each player once and later copies are refetches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.markup import (attr_value, decode_page, inner_all, inner_first, itemprop_inner,
                                        meta_content, open_tag, strip_bom, text_of)
from touchline.functions.text import distinct_names, null_if_blank, squeeze_text, trim_edges
from touchline.operators.joins import spread
from touchline.operators.keep import keep_first, keep_last
from touchline.plans.documents import find_rejects, player_id_in_url, reject_reason
from touchline.plans.seasons import listed_cells, pivot_season_totals, season_columns, total_seasons
from touchline.session import work_path
from touchline.sources.exchange import replace_table
from touchline.sources.tables import PROFILE_COLUMNS, Tables

# Profile labels that have their own typed column and stay out of the
# open-ended attributes.
TYPED_LABELS = ("Date of birth/Age", "Height", "Position", "Caps/Goals", "Date of death")

# Statistics headers a performance page may carry, in the site's wording.
STAT_HEADERS = ("Season", "Appearances", "Goals", "Assists", "Yellow cards",
                "Second yellow cards", "Red cards", "Minutes played")

# A data row of a performance page has at least this many cells.
MIN_LINE_CELLS = 9

DATE_TEXT = "MMM d, yyyy"


# -- shared steps ------------------------------------------------------------

def readable_pages(landed: DataFrame, kind: str) -> DataFrame:
    """Documents of ``kind`` that are readable as such, with any BOM removed.

    Copies of one fetch are not collapsed here: extraction is narrow, and
    the per-player choice afterwards treats copies as one.
    """
    docs = spread(landed.where(F.col("kind") == kind))
    body = strip_bom(F.col("body"))
    return (docs.where(reject_reason(F.col("kind"), F.col("body")).isNull())
                .select("url", "fetch_seq", "run_date", (body if kind == "market" else decode_page(body)).alias("body")))


def pick_page(df: DataFrame, newest: bool) -> DataFrame:
    """One extracted page per player: newest or first by ``fetch_seq``."""
    keep = keep_last if newest else keep_first
    return keep(df.where(F.col("player_id").isNotNull()), ["player_id"], ["fetch_seq"])


def field_text(html: Column) -> Column:
    """Text of a fragment, trimmed with inner white space collapsed;
    ``-``, ``N/A`` and the empty text give null."""
    return null_if_blank(squeeze_text(text_of(html)))


def parse_site_date(text: Column) -> Column:
    """``MMM d, yyyy`` text as a date; anything else (``-``, ``Feb 30``) is null."""
    return F.try_to_date(squeeze_text(text), DATE_TEXT)


def digits_int(text: Column) -> Column:
    """Integer of all digits in a text (``1,85 m`` is 185), or null."""
    digits = F.regexp_replace(text, r"[^0-9]", "")
    return F.when(digits != "", digits.try_cast("int"))


def whole_int(text: Column) -> Column:
    """A text that is only digits (after trimming) as an integer, else null."""
    t = squeeze_text(text)
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("int"))


# -- profiles ----------------------------------------------------------------

def _label_items(body: Column) -> Column:
    """Every ``li.data-header__label`` as (label, value), in page order.

    The item text is split at its first colon; both sides are trimmed and
    an item without a colon has a null value.
    """
    items = inner_all(body, "li", "data-header__label")

    def split_item(html: Column) -> Column:
        text = squeeze_text(text_of(html))
        label = squeeze_text(F.substring_index(text, ":", 1))
        value = F.when(text.contains(":"),
                       squeeze_text(F.regexp_extract(text, r"(?s)^[^:]*:(.*)$", 1)))
        return F.struct(label.alias("label"), value.alias("value"))

    return F.transform(items, split_item)


def _last_per_label(items: Column) -> Column:
    """One item per label, the last one on the page.

    A fold that drops an earlier item of the same label as each item is
    appended; it reads the item array once (a lambda that referred back to
    the array would re-extract it for every element).
    """
    empty = F.array().cast("array<struct<label:string,value:string>>")
    return F.aggregate(items, empty, lambda acc, x: F.array_append(
        F.filter(acc, lambda y: y["label"] != x["label"]), x))


def _item(items: Column, label: str) -> Column:
    """The last item carrying ``label`` (a struct), or null."""
    return F.try_element_at(F.filter(items, lambda x: x["label"] == label), F.lit(-1))


def _header_label_date(span_html: Column) -> Column:
    """Date held by a header label span: the inner span's text, else the text
    after the label's colon."""
    inner = inner_first(span_html, "span")
    text = F.coalesce(inner, F.regexp_extract(text_of(span_html), r"(?s)^[^:]*:(.*)$", 1))
    return parse_site_date(text_of(text))


def profile_record(body: Column, items: Column, url: Column) -> list[Column]:
    """Typed profile columns selected from one page and its label items (see ``PROFILE_COLUMNS``)."""
    headline = squeeze_text(text_of(inner_first(body, "h1", "data-header__headline-wrapper")))
    shirt_token = F.regexp_extract(headline, r"^#(\S*)", 1)
    has_shirt = headline.startswith("#")
    full_name = null_if_blank(F.when(has_shirt, squeeze_text(
        F.regexp_replace(headline, r"^#\S*", ""))).otherwise(headline))

    birth_html = itemprop_inner(body, "span", "birthDate")
    height_html = itemprop_inner(body, "span", "height")
    caps_goals = F.split(_item(items, "Caps/Goals")["value"], "/")
    death = F.regexp_extract(_item(items, "Date of death")["value"],
                             r"([0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4})", 1)
    labels = inner_all(body, "span", "data-header__label", nested_once=True)
    og_image = meta_content(body, "og:image")
    attributes = F.map_from_entries(F.transform(
        F.filter(_last_per_label(items), lambda x: ~x["label"].isin(*TYPED_LABELS)),
        lambda x: F.struct(x["label"], x["value"])))

    return [
        player_id_in_url(url, "spieler").alias("player_id"),
        F.when(has_shirt, digits_int(shirt_token)).alias("shirt_number"),
        full_name.alias("full_name"),
        F.when(death != "", F.try_to_date(death, "d.M.yyyy")).alias("date_of_death"),
        whole_int(F.get(caps_goals, 0)).alias("caps"),
        whole_int(F.get(caps_goals, 1)).alias("goals"),
        null_if_blank(_item(items, "Position")["value"]).alias("position"),
        attributes.alias("attributes"),
        parse_site_date(F.substring_index(text_of(birth_html), "(", 1)).alias("date_of_birth"),
        digits_int(text_of(height_html)).alias("height"),
        field_text(inner_first(inner_first(body, "span", "data-header__club"), "a")).alias("club"),
        field_text(inner_first(body, "a", "data-header__league-link")).alias("league"),
        _header_label_date(F.get(labels, 1)).alias("joined"),
        _header_label_date(F.get(labels, 2)).alias("contract_expires"),
        null_if_blank(F.trim(og_image)).alias("player_img"),
        url.alias("url"),
    ]


def profile_pages(landed: DataFrame) -> DataFrame:
    """Readable profile pages with their label items.

    The items have a projection of their own, as several profile columns read
    them and each would select them from the page again.
    """
    return readable_pages(landed, "profile").withColumn("items", _label_items(F.col("body")))


def profile_records(landed: DataFrame) -> DataFrame:
    """(fetch_seq, profile columns) of every readable profile page."""
    return profile_pages(landed).select("fetch_seq", *profile_record(F.col("body"), F.col("items"), F.col("url")))


def profiles_from(records: DataFrame, newest: bool = False) -> DataFrame:
    return pick_page(records, newest).select(*PROFILE_COLUMNS)


def extract_profiles(landed: DataFrame, newest: bool = False) -> DataFrame:
    """The typed profiles table: one row per player from one readable page."""
    return profiles_from(profile_records(landed), newest)


def profile_attribute_rows(landed: DataFrame, newest: bool = False) -> DataFrame:
    """(player_id, label, value) of each open-ended profile label."""
    pages = readable_pages(landed, "profile").select(
        player_id_in_url(F.col("url"), "spieler").alias("player_id"), "fetch_seq",
        _label_items(F.col("body")).alias("items"))
    chosen = pick_page(pages, newest)
    kept = F.filter(_last_per_label(F.col("items")), lambda x: ~x["label"].isin(*TYPED_LABELS))
    return (chosen.select("player_id", F.explode(kept).alias("item"))
                  .select("player_id", F.col("item.label").alias("label"),
                          F.col("item.value").alias("value")))


def widen_attribute_rows(attributes: DataFrame) -> DataFrame:
    """One row per player, one column per label seen on any page.

    The label set is small and bounded by the site's profile layout; it is
    gathered with one distinct aggregate before the pivot, so the pivot
    itself is a single map-side-combined aggregation.  Labels that differ
    only in case get numbers, so that every column can be told apart.
    """
    labels = sorted(r.label for r in
                    attributes.select("label").where(F.col("label").isNotNull())
                              .distinct().collect())
    wide = attributes.groupBy("player_id").pivot("label", labels).agg(F.max("value"))
    return wide.toDF(*distinct_names(["player_id", *labels]))


# -- valuations --------------------------------------------------------------

MARKET_JSON = ("struct<list:array<struct<verein:string,age:string,mw:string,datum_mw:string>>,"
               "highest:string,highest_date:string,last_change:string>")


def money_amount(text: Column) -> Column:
    """Euro text such as ``€500k`` or ``€4.10m`` as whole euros, computed in
    decimal arithmetic; any other text gives null."""
    t = F.trim(text)
    pattern = r"^€([0-9]+(?:\.[0-9]+)?|\.[0-9]+)([km]?)$"
    number = F.regexp_extract(t, pattern, 1).try_cast("decimal(30,6)")
    unit = F.regexp_extract(t, pattern, 2)
    factor = (F.when(unit == "k", F.lit(1000)).when(unit == "m", F.lit(1000000))
               .otherwise(F.lit(1)).cast("decimal(30,6)"))
    return F.when(t.rlike(pattern), F.floor(number * factor).cast("long"))


def money_currency(text: Column) -> Column:
    """First character of a money text; null for ``-`` or an empty text."""
    t = F.trim(text)
    return F.when(~t.isin("-", ""), F.substring(t, 1, 1))


def market_records(landed: DataFrame) -> DataFrame:
    """(player_id, fetch_seq, doc) of every readable valuation payload."""
    return readable_pages(landed, "market").select(
        player_id_in_url(F.col("url"), "graph").alias("player_id"), "fetch_seq",
        F.from_json("body", MARKET_JSON).alias("doc"))


def extract_valuations(landed: DataFrame, newest: bool = False) -> DataFrame:
    """The typed valuation history: one row per item of each player's payload."""
    return valuations_from(market_records(landed), newest)


def valuations_from(records: DataFrame, newest: bool = False) -> DataFrame:
    chosen = pick_page(records, newest)
    items = chosen.select("player_id", "doc", F.explode("doc.list").alias("item"))
    return items.select(
        F.col("item.verein").alias("valuation_club"),
        whole_int(F.col("item.age")).alias("valuation_age"),
        "player_id",
        money_amount(F.col("item.mw")).alias("market_value_amount"),
        money_currency(F.col("item.mw")).alias("currency"),
        parse_site_date(F.col("item.datum_mw")).alias("valuation_date"),
        money_amount(F.col("doc.highest")).alias("highest_market_value"),
        parse_site_date(F.col("doc.highest_date")).alias("highest_market_value_date"),
        parse_site_date(F.col("doc.last_change")).alias("last_change_date"),
    )


# -- season lines ------------------------------------------------------------

def header_cells(body: Column) -> Column:
    """(text, title) of each ``th`` of the page's first ``thead``; null when
    the page has none."""
    thead = inner_first(body, "thead")
    cells = F.transform(inner_all(thead, "th"), lambda th: F.struct(
        trim_edges(text_of(th)).alias("text"),
        attr_value(th, "span", "title").alias("title")))
    return F.when(thead.isNotNull(), cells)


def header_positions(cells: Column, headers=STAT_HEADERS) -> Column:
    """(header, col_index) of each known header found among ``cells``.

    A cell matches by its trimmed text, else by its first span's title;
    when several cells match, the highest position wins.  Null when there
    is no ``thead``.
    """
    def position(h: str) -> Column:
        hits = F.filter(F.transform(cells, lambda c, i: F.when(
            F.coalesce(c["text"] == h, F.lit(False)) | F.coalesce(c["title"] == h, F.lit(False)),
            i)), lambda i: i.isNotNull())
        return F.array_max(hits)

    entries = F.array(*[F.struct(F.lit(h).alias("header"), position(h).alias("col_index"))
                        for h in headers])
    return F.when(cells.isNotNull(), F.filter(entries, lambda e: e["col_index"].isNotNull()))


def stats_records(landed: DataFrame) -> DataFrame:
    """(player_id, fetch_seq, headers, rows) of every readable performance
    page; ``rows`` holds each candidate data row's cells and minutes cell.

    Page-level selections come first, in their own projection, so the
    per-header and per-row steps read them as columns instead of repeating
    the page scans.
    """
    pages = readable_pages(landed, "stats").select(
        player_id_in_url(F.col("url"), "spieler").alias("player_id"), "fetch_seq",
        header_cells(F.col("body")).alias("cells"),
        F.slice(inner_all(F.col("body"), "tr"), 2, 1 << 30).alias("trs"))
    rows = F.transform("trs", lambda r: F.struct(
        inner_all(r, "td").alias("cells"), inner_first(r, "td", "rechts").alias("minutes_cell")))
    return pages.select("player_id", "fetch_seq",
                        header_positions(F.col("cells")).alias("headers"), rows.alias("rows"))


def stats_pages(landed: DataFrame, newest: bool = False) -> DataFrame:
    """Chosen performance page per player with its header positions and rows."""
    return pick_page(stats_records(landed), newest)


def resolve_headers(landed: DataFrame) -> DataFrame:
    """(player_id, header, col_index) of each known header per page."""
    pages = stats_pages(landed).select("player_id", F.explode("headers").alias("h"))
    return pages.select("player_id", F.col("h.header").alias("header"),
                        F.col("h.col_index").cast("int").alias("col_index"))


def _count(text: Column) -> Column:
    return whole_int(text)


def _minutes(cell_html: Column) -> Column:
    t = F.regexp_replace(squeeze_text(text_of(cell_html)), "'", "")
    t = F.regexp_replace(t, r"\.(?=[0-9]{3}(?![0-9]))", "")
    return F.when(t.rlike(r"^[0-9]+(\.[0-9]+)?$"), t.try_cast("double"))


def extract_season_lines(landed: DataFrame, newest: bool = False) -> DataFrame:
    """The typed season-line table (one row per data row of each page)."""
    return season_lines_from(stats_records(landed), newest)


def season_lines_from(records: DataFrame, newest: bool = False) -> DataFrame:
    pages = pick_page(records, newest)
    index = F.map_from_entries(F.col("headers"))

    def cell(cells: Column, header: str) -> Column:
        return trim_edges(text_of(F.get(cells, index[header])))

    lines = pages.select("player_id", "headers",
                         F.filter("rows", lambda r: F.size(r["cells"]) >= MIN_LINE_CELLS)
                          .alias("rows"))
    no_header = (lines.where(F.col("headers").isNull())
                      .select("player_id", F.lit(None).cast("struct<cells:array<string>,"
                                                            "minutes_cell:string>").alias("row")))
    with_rows = (lines.where(F.col("headers").isNotNull())
                      .select("player_id", "headers", F.explode("rows").alias("row")))
    typed = (with_rows
             .select("player_id", "row",
                     F.split(cell(F.col("row.cells"), "Yellow cards"), "/").alias("cards"),
                     cell(F.col("row.cells"), "Season").alias("season"),
                     cell(F.col("row.cells"), "Appearances").alias("appearances"),
                     cell(F.col("row.cells"), "Goals").alias("goals"),
                     cell(F.col("row.cells"), "Assists").alias("assists"))
             .select("player_id", "season",
                     _count(F.col("appearances")).alias("appearances"),
                     _count(F.col("goals")).alias("goals"),
                     _count(F.col("assists")).alias("assists"),
                     _count(F.get("cards", 0)).alias("yellow_cards"),
                     _count(F.get("cards", 1)).alias("second_yellow_cards"),
                     _count(F.get("cards", 2)).alias("red_cards"),
                     _minutes(F.col("row.minutes_cell")).alias("minutes")))
    empty = no_header.select(
        "player_id", F.lit(None).cast("string").alias("season"),
        *[F.lit(None).cast("int").alias(c) for c in
          ("appearances", "goals", "assists", "yellow_cards", "second_yellow_cards",
           "red_cards")],
        F.lit(None).cast("double").alias("minutes"))
    return typed.unionByName(empty)


# -- live scores -------------------------------------------------------------

# Competition headings and score tables, matched in one pass in page order.
_BLOCKS = (rf"(?si)({open_tag('div', 'kategorie')}.*?</div\s*>"
           rf"|{open_tag('table', 'livescore')}.*?</table\s*>)")


def _match_row(tr: Column) -> Column:
    zeit = inner_first(tr, "td", "zeit")
    home = inner_first(tr, "td", "verein-heim")
    away = inner_first(tr, "td", "verein-gast")
    result = inner_first(inner_first(inner_first(tr, "td", "ergebnis"), "a"), "span")
    return F.struct(
        F.coalesce(text_of(zeit), F.lit("")).alias("round"),
        trim_edges(text_of(inner_first(home, "a"))).alias("home_team"),
        trim_edges(text_of(inner_first(away, "a"))).alias("away_team"),
        F.coalesce(trim_edges(text_of(result)), F.lit("N/A")).alias("score"),
        attr_value(home, "img", "data-src").alias("home_icon_url"),
        attr_value(away, "img", "data-src").alias("away_icon_url"))


def _is_table(block: Column) -> Column:
    return F.lower(F.substring(block, 1, 6)) == "<table"


def live_snapshots(landed: DataFrame) -> DataFrame:
    """One row per distinct snapshot with its headings and their matches.

    Headings and score tables are read in page order in one pass; each
    heading takes the first score table after it.
    """
    pages = readable_pages(landed, "live").select(
        "url", "fetch_seq", F.regexp_extract_all(F.col("body"), F.lit(_BLOCKS), 1).alias("blocks"))
    blocks = F.col("blocks")

    def heading(b: Column, i: Column) -> Column:
        h2 = inner_first(b, "h2")
        table = F.get(F.filter(F.slice(blocks, i + 2, F.greatest(F.size(blocks), F.lit(1))),
                               _is_table), 0)
        return F.struct(
            text_of(inner_first(h2, "a")).alias("competition"),
            attr_value(h2, "img", "data-src").alias("icon_url"),
            F.transform(inner_all(table, "tr", "begegnungZeile"), _match_row).alias("matches"),
            _is_table(b).alias("is_table"))

    snaps = pages.select(
        F.regexp_extract("url", r"datum=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
         .try_cast("date").alias("match_date"),
        "fetch_seq",
        F.filter(F.transform(blocks, heading), lambda h: ~h["is_table"]).alias("headings"))
    return snaps.dropDuplicates(["fetch_seq"])


def extract_live(landed: DataFrame) -> DataFrame:
    """Competition and match rows of every snapshot; a competition without
    matches gives one row with null match columns."""
    heads = live_snapshots(landed).select(
        "match_date", "fetch_seq", F.posexplode("headings").alias("competition_pos", "h"))
    rows = heads.select("match_date", "fetch_seq", "competition_pos",
                        F.col("h.competition").alias("competition"),
                        F.col("h.icon_url").alias("icon_url"),
                        F.posexplode_outer("h.matches").alias("match_pos", "m"))
    return rows.select("match_date", "fetch_seq", F.col("competition_pos").cast("int"),
                       "competition", "icon_url", F.col("match_pos").cast("int"),
                       "m.round", "m.home_team", "m.away_team", "m.score",
                       "m.home_icon_url", "m.away_icon_url")


def competitions_of(live_rows: DataFrame) -> DataFrame:
    return live_rows.select("match_date", "fetch_seq", "competition_pos", "competition",
                            "icon_url").distinct()


def matches_of(live_rows: DataFrame) -> DataFrame:
    return live_rows.where(F.col("match_pos").isNotNull()).select(
        "match_date", "fetch_seq", "competition_pos", "match_pos", "round", "home_team",
        "away_team", "score", "home_icon_url", "away_icon_url")


# -- storing the tables ------------------------------------------------------

def _store(df: DataFrame, out_root: str, name: str) -> DataFrame:
    return replace_table(df, f"{out_root.rstrip('/')}/{name}.parquet")


def store_rejects(landed: DataFrame, out_root: str, kind: str) -> DataFrame:
    """Replace one kind's part of the table ``rejects``: url, fetch_seq and reason."""
    found = find_rejects(landed.where(F.col("kind") == kind)).drop("kind")
    return replace_table(found, f"{out_root.rstrip('/')}/rejects.parquet/kind={kind}")


def store_profiles(landed: DataFrame, out_root: str) -> DataFrame:
    """Store ``profiles`` and the rejected profile pages; returns the profiles."""
    store_rejects(landed, out_root, "profile")
    return _store(extract_profiles(landed), out_root, "profiles")


def store_valuations(landed: DataFrame, out_root: str) -> DataFrame:
    """Store ``market_value_history`` and the rejected payloads; returns the history."""
    store_rejects(landed, out_root, "market")
    return _store(extract_valuations(landed), out_root, "market_value_history")


def store_season_lines(landed: DataFrame, out_root: str) -> DataFrame:
    """Store ``players_stats``, then its season totals and pivot; returns the lines.

    The pages are parsed once: totals and pivot start from the stored lines.
    """
    store_rejects(landed, out_root, "stats")
    lines = _store(extract_season_lines(landed), out_root, "players_stats")
    _store(total_seasons(lines), out_root, "season_totals")
    _store(pivot_season_totals(lines), out_root, "season_pivot")
    return lines


def store_live(landed: DataFrame, out_root: str) -> DataFrame:
    """Store ``competitions`` and ``matches``; returns the rows of both together.

    The pages are parsed once, into ``live_rows``, from which both tables start.
    """
    store_rejects(landed, out_root, "live")
    rows = _store(extract_live(landed), out_root, "live_rows")
    _store(competitions_of(rows), out_root, "competitions")
    _store(matches_of(rows), out_root, "matches")
    return rows


def write_ingest(landed: DataFrame, out_root: str) -> None:
    """Replace every table of the ingest under ``out_root/{name}.parquet``."""
    for store in (store_profiles, store_valuations, store_season_lines, store_live):
        store(landed, out_root)
    for kind in ("index", "league", "club"):
        store_rejects(landed, out_root, kind)


# -- registered questions ----------------------------------------------------

def ingest_profiles(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return store_profiles(Tables(spark, root).landed, out_root or work_path(spark, "ingested"))


def extract_profile_attributes(spark: SparkSession, root: str) -> DataFrame:
    return profile_attribute_rows(Tables(spark, root).landed)


def widen_attributes(spark: SparkSession, root: str) -> DataFrame:
    return widen_attribute_rows(profile_attribute_rows(Tables(spark, root).landed))


def ingest_market_values(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return store_valuations(Tables(spark, root).landed, out_root or work_path(spark, "ingested"))


def ingest_season_stats(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return store_season_lines(Tables(spark, root).landed, out_root or work_path(spark, "ingested"))


def resolve_stat_headers(spark: SparkSession, root: str) -> DataFrame:
    return resolve_headers(Tables(spark, root).landed)


def ingest_live_scores(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return store_live(Tables(spark, root).landed, out_root or work_path(spark, "ingested"))


def season_pivot_table(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Store the wide season table under readable headings; returns its filled cells, as read back."""
    work_path(spark)
    lines = extract_season_lines(Tables(spark, root).landed).checkpoint()
    return listed_cells(_store(season_columns(lines), out_root or work_path(spark, "ingested"), "season_columns"))
