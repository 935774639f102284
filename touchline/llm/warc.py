r"""A content-addressed web archive.

An archive is a folder with two tables.  ``headers`` has one exact WARC header
for each page, and the SHA-256 of its payload; ``payloads`` holds the bytes for
each SHA-256 once.  Joining the two gives the original records back.  A page
whose payload another page already delivered is a revisit: its header names
the response record and its own block is empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Payloads below this many bytes are repeated rather than referred to.
LEAST_REVISIT = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _field(header: str, name: str) -> Column:
    return F.regexp_extract(header, rf"\r\n{name}: ([^\r\n]*)", 1)


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Archive ``pages`` (page_id, url, html) in the new folder ``folder``.

    The payload is the html in UTF-8, null being empty.  Of the pages with one
    payload of at least ``LEAST_REVISIT`` bytes, the largest ``page_id`` is the
    response and the others revisit it; repeated rows of that page are
    responses too.  Rows without an id are archived under ``<urn:page:>``.
    ``date`` is the time of capture that goes into the headers.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"))
    rows = rows.select("page_id", "url", "payload", F.sha2("payload", 256).alias("sha256"))
    (rows.groupBy("sha256").agg(F.first("payload").alias("payload"))
         .write.option("compression", "zstd").parquet(f"{folder}/payloads"))

    marked = rows.select("page_id", "url", "sha256", F.sha1("payload").alias("sha1"),
                         F.octet_length("payload").alias("size"))
    latest = marked.groupBy("sha256").agg(F.max("page_id").alias("latest"))
    marked = marked.join(latest, "sha256")
    revisits = (F.col("size") >= LEAST_REVISIT) & (F.col("latest") != F.coalesce("page_id", F.lit(-1)))
    marked = marked.withColumn("revisits", F.coalesce(revisits, F.lit(False)))

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    def record(page: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(">"))

    address = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", " ")
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(F.col("revisits"), "revisit").otherwise("response")),
        line("WARC-Record-ID", record("page_id")), line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", address),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        F.when(F.col("revisits"), F.concat(line("WARC-Refers-To", record("latest")),
                                           line("WARC-Profile", F.lit(PROFILE)))).otherwise(""),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(F.col("revisits"), 0).otherwise(F.col("size")).cast("string")),
        F.lit("\r\n"))
    marked.select(header.alias("header"), "sha256").write.parquet(f"{folder}/headers")


def read_headers(spark: SparkSession, folder: str) -> DataFrame:
    """``(page_id, url, record_type, refers_to, header, sha256)``, read from the header texts."""
    def page(name: str) -> Column:
        return F.nullif(F.regexp_extract(_field("header", name), r"<urn:page:(.*)>", 1), F.lit("")).cast("long")

    return spark.read.parquet(f"{folder}/headers").select(
        page("WARC-Record-ID").alias("page_id"), _field("header", "WARC-Target-URI").alias("url"),
        _field("header", "WARC-Type").alias("record_type"), page("WARC-Refers-To").alias("refers_to"),
        "header", "sha256")


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """``(sha256, payload)``; the read fails if bytes don't match their address."""
    found = spark.read.parquet(f"{folder}/payloads")
    return found.select("sha256", F.when(F.sha2("payload", 256) == F.col("sha256"), F.col("payload"))
                                   .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "sha256")))
                                   .alias("payload"))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """The headers' columns with ``record``: the exact bytes of each WARC record."""
    rows = read_headers(spark, folder).join(read_payloads(spark, folder), "sha256")
    block = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return rows.withColumn("record", F.concat(F.col("header").cast("binary"), block, F.lit(b"\r\n\r\n")))
