"""The corpus operators over stored tables.

Each function takes a session and the folder that holds the tables and
returns the operator's result as digests: counts, offsets and checksums that
can be compared between runs without moving the texts themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import (lexicon, maintext, packing, phrases, quality, secrets, sharding, simhash, tokenfiles, urls,
                           warc)
from touchline.llm.common import new_folder, table
from touchline.llm.tokens import tokenizer_path


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, root, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol, line and repetition counts of every document and whether it is kept."""
    found = quality.quality(table(spark, root, "documents"))
    too_short_or_repetitive = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select("doc_id", *quality.COUNTS, too_short_or_repetitive.alias("base_failed"),
                        (F.col("kept") & ~too_short_or_repetitive).alias("kept"), "broken")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where."""
    found = secrets.find_secrets(table(spark, root, "documents"))
    counts = [F.expr(f"bigint(size(filter(strong, s -> s.kind = '{kind}')))").alias(f"n_{kind}")
              for kind in secrets.STRONG]
    return found.select("doc_id", *counts, F.sha2(secrets.listed("strong"), 256).alias("base_sha256"),
                        secrets.listed("spans").alias("spans"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    pieces = packing.cut_documents(table(spark, root, "documents"), tokenizer_path("word_bpe_49k.json"), end_id=2)
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(digests).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Phrase fingerprints of every document and of a half-replaced version."""
    found = phrases.compare_with_next(table(spark, root, "documents"))
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                        "edited_fingerprint", "near_edited", "near_next")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, then rebuild each record and digest the payload that it stands for."""
    folder = new_folder(spark, "archive")
    warc.write_archive(table(spark, root, "pages"), folder)
    head, whole = F.octet_length("header"), F.octet_length("record")
    block = F.substring("record", head + 1, whole - head - 4)  # an empty line ends the record
    # A revisit's own block is empty; its payload is the one that its response delivered.
    payload = F.when(F.col("record_type") == "revisit", F.col("payload")).otherwise(block)
    return warc.read_records(spark, folder).select(
        "page_id", F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha1(payload).alias("payload_digest"),
        "record_type", "refers_to")


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address is allowed, and the rule that says so, if any."""
    return urls.judge(table(spark, root, "pages")).select("page_id", "host", "path", "rule", "verdict", "score")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document by the compiled lexicon, decoded again."""
    tokenizer = tokenizer_path("word_bpe_49k.json")
    found = lexicon.decode(lexicon.encode(table(spark, root, "documents"), tokenizer), tokenizer)
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def stored_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's token ids to compressed files and report what they hold."""
    folder = new_folder(spark, "tokens")
    tokenfiles.write_tokens(table(spark, root, "documents"), folder, tokenizer_path("byte_bpe_50k.json"), end_id=0)
    found = tokenfiles.read_tokens(spark, folder).select(
        "part", "block", "doc_id", "within", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
    return found.join(tokenfiles.block_starts(spark, folder), ["part", "block"]).select(
        "doc_id", (F.col("start") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def page_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return maintext.extract(table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document in a shuffle over eight shards of even row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = sharding.shuffle_into_shards(docs, 8, order=("doc_id", "text_crc32", "size"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
