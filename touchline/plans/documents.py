"""The stored-document catalogue: rejects, newest copies, late files and
the work still to do.

``landed`` holds one row per fetched document (rows sharing ``fetch_seq``
are copies of one fetch).  These plans read it with native expressions
only; page bodies are never shipped to Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.markup import has_element, strip_bom
from touchline.operators.joins import bounded_broadcast
from touchline.operators.keep import keep_last
from touchline.sources.tables import Tables

DOCUMENT_KINDS = ("profile", "market", "stats")

# Fetch sequence numbers per block when computing running maxima; a block's
# rows are ordered inside one task, and only one summary row per block is
# ordered globally.
SEQ_BLOCK = 1 << 16


def _blank(body: Column) -> Column:
    return body.isNull() | ~body.rlike(r"(?U)[^\s\p{Z}]")


def _json_with_list(body: Column) -> Column:
    parsed = F.from_json(body, "struct<list:array<string>>", {"allowSingleQuotes": "false"})
    return body.rlike(r"\A\s*\{") & body.rlike(r"\}\s*\z") & parsed["list"].isNotNull()


def reject_reason(kind: Column, raw_body: Column) -> Column:
    """Why a document cannot be read as its kind, or null when it can."""
    body = strip_bom(raw_body)
    closed = body.rlike(r"(?i)</html\s*>")
    return (F.when(_blank(body), "no_body")
             .when((kind == "market") & ~F.coalesce(_json_with_list(body), F.lit(False)),
                   "unparsable")
             .when((kind != "market") & ~closed, "unparsable")
             .when((kind == "profile")
                   & ~has_element(body, "h1", "data-header__headline-wrapper"), "no_content")
             .when((kind == "live") & ~has_element(body, "h1"), "no_content"))


def fetches(landed: DataFrame) -> DataFrame:
    """One row per fetch: copies landed twice collapse to one."""
    return landed.dropDuplicates(["fetch_seq"])


def find_rejects(landed: DataFrame) -> DataFrame:
    """(fetch_seq, kind, url, reason) of each unreadable fetch.

    The reason is found where a page is read, so its body never moves.
    """
    return fetches(landed.select("fetch_seq", "kind", "url",
                                 reject_reason(F.col("kind"), F.col("body")).alias("reason"))
                         .where(F.col("reason").isNotNull()))


def index_newest(landed: DataFrame) -> DataFrame:
    """Per url: the newest readable copy, how many copies exist, its size."""
    copies = landed.groupBy("url").agg(F.countDistinct("fetch_seq").alias("copies"))
    newest = keep_last(
        landed.where(reject_reason(F.col("kind"), F.col("body")).isNull())
              .select("url", "kind", "fetch_seq", "run_date",
                      F.octet_length("body").cast("long").alias("bytes")),
        ["url"], ["fetch_seq"])
    return (newest.join(copies, "url")
                  .select("url", "kind", "fetch_seq", "run_date", "copies", "bytes"))


def find_late(landed: DataFrame) -> DataFrame:
    """Fetches whose run date is older than that of some earlier fetch.

    The running maximum of ``run_date`` over fetch order is computed in two
    levels: inside fixed blocks of fetch sequence numbers (one window per
    block) and across the per-block maxima (one small row per block), so no
    single task has to order the whole table.
    """
    docs = (fetches(landed).select("fetch_seq", "kind", "run_date")
            .withColumn("block", F.floor(F.col("fetch_seq") / SEQ_BLOCK)))
    inside = Window.partitionBy("block").orderBy("fetch_seq") \
                   .rowsBetween(Window.unboundedPreceding, -1)
    docs = docs.withColumn("before_in_block", F.max("run_date").over(inside))
    blocks = docs.groupBy("block").agg(F.max("run_date").alias("block_max"))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("block", F.max("block_max").over(earlier).alias("before_block"))
    joined = docs.join(bounded_broadcast(blocks), "block", "left")
    before = F.greatest("before_in_block", "before_block")
    return (joined.withColumn("before", before)
                  .where(F.col("before") > F.col("run_date"))
                  .select("fetch_seq", "kind", "run_date",
                          F.datediff("before", "run_date").alias("lag_days")))


def player_id_in_url(url: Column, segment: str = "spieler|graph") -> Column:
    """The integer following ``/spieler/`` (or ``/graph/``) in a url."""
    digits = F.regexp_extract(url, rf"/(?:{segment})/([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("long"))


_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def ledger_number(key: Column) -> Column:
    """A ledger key read as a whole number ('12345.0' is 12345), else null."""
    value = F.when(key.rlike(_NUMBER), F.trim(key).try_cast("double"))
    return F.when((value == F.floor(value)) & (F.abs(value) < 9.0e18), value.cast("long"))


def outstanding_work(landed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Valuation and stats downloads of crawled players not yet finished."""
    players = (landed.where(F.col("kind") == "profile")
                     .select(player_id_in_url(F.col("url"), "spieler").alias("player_id"))
                     .where(F.col("player_id").isNotNull()).distinct())
    work = (players.select(F.lit("market").alias("kind"), "player_id")
                   .unionByName(players.select(F.lit("stats").alias("kind"), "player_id")))
    done = (ledger.where(F.col("kind").isin("market", "stats"))
                  .select("kind", ledger_number(F.col("key")).alias("player_id"))
                  .where(F.col("player_id").isNotNull()).distinct())
    return work.join(done, ["kind", "player_id"], "left_anti").select("kind", "player_id")


def unfinished_runs(landed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Run dates with documents the ledger does not record as finished."""
    docs = (fetches(landed.where(F.col("kind").isin(*DOCUMENT_KINDS)))
            .select("fetch_seq", "kind", "run_date",
                    F.when(F.col("kind") == "profile", F.col("url"))
                     .otherwise(player_id_in_url(F.col("url")).cast("string")).alias("doc_key")))
    keys = (ledger.where(F.col("kind").isin(*DOCUMENT_KINDS))
                  .select("kind",
                          F.when(F.col("kind") == "profile", F.col("key"))
                           .otherwise(ledger_number(F.col("key")).cast("string")).alias("doc_key"))
                  .where(F.col("doc_key").isNotNull()).distinct()
                  .withColumn("recorded", F.lit(True)))
    marked = docs.join(keys, ["kind", "doc_key"], "left")
    return (marked.groupBy("run_date")
                  .agg(F.count(F.when(F.col("recorded").isNull(), 1)).alias("missing"),
                       F.count(F.lit(1)).alias("total"))
                  .where(F.col("missing") > 0))


def document_rejects(spark: SparkSession, root: str) -> DataFrame:
    return find_rejects(Tables(spark, root).landed)


def latest_documents(spark: SparkSession, root: str) -> DataFrame:
    return index_newest(Tables(spark, root).landed)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return find_late(Tables(spark, root).landed)


def pending_work(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return outstanding_work(t.landed, t.ledger)


def pending_runs(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return unfinished_runs(t.landed, t.ledger)
