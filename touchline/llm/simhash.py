"""SimHash near-duplicate detection by pigeonhole blocks.

A document's 64-bit fingerprint takes the majority bit of its shingles'
hashes.  Fingerprints that differ in at most ``k`` bits agree on all but
``k`` of any set of blocks they are cut into, so they share at least one
choice of ``blocks - k`` blocks.  Each distinct fingerprint is joined with
the others on those choices and only pairs that pass the exact Hamming check
leave the join.  Copies fall together before the join, so a group of equal
texts costs one fingerprint however large it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.common import stored
from touchline.llm.components import connected_components

SEED = 42


def simhash(text: bytes | None, shingle: int = 3) -> int:
    """Fingerprint of one UTF-8 text as a signed 64-bit number; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs], dtype=">u8")
    ones = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` for every row of ``docs``; null text has no words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [simhash(x, shingle) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks, pa.int64())],
                                             ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
                .mapInArrow(run, f"doc_id {kind}, fingerprint long"))


def block_masks(max_bits: int, blocks: int) -> list[int]:
    """Signed masks of every choice of ``blocks - max_bits`` blocks."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    one = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(one, blocks - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_pairs(marks: DataFrame, max_bits: int = 3, blocks: int = 6) -> DataFrame:
    """Pairs ``(a, b)``, a < b, of the distinct fingerprints at most ``max_bits`` apart.

    More blocks mean longer shared keys and so fewer chance meetings, at the
    price of more keys for each fingerprint: 6 blocks give 20 keys of about 32
    bits.  A pair leaves the join only under the first key that it shares.
    """
    masks = block_masks(max_bits, blocks)
    keyed = marks.select("fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("choice", "shared"))
    a, b = keyed.alias("a"), keyed.alias("b")
    differing = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    first: Column = F.lit(None)
    for i, m in reversed(list(enumerate(masks))):
        first = F.when(differing.bitwiseAND(F.lit(m)) == 0, i).otherwise(first)
    return (a.join(b, (F.col("a.choice") == F.col("b.choice")) & (F.col("a.shared") == F.col("b.shared"))
                   & (F.col("a.fingerprint") < F.col("b.fingerprint"))
                   & (F.bit_count(differing) <= max_bits) & (first == F.col("a.choice")))
             .select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row ``(doc_id, fingerprint, component_id)`` for each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over
    fingerprints at most ``max_bits`` apart, the document's own included.
    Repeated rows keep a row each; rows without an id get one too, but are
    never chosen as a component's name unless nothing else is in it (then it
    is null).  An empty table gives an empty result.
    """
    marked = stored(fingerprints(docs, shingle), "fingerprints")
    classes = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "classes")
    found = connected_components(close_pairs(classes, max_bits))
    joined = (classes.join(found, classes.fingerprint == found.node, "left")
                     .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")))
    joined = stored(joined, "joined")
    names = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = joined.join(names, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with the lowest ``doc_id`` of each group of near-duplicates.

    Rows that repeat an id count as one document.  Rows without an id can't be
    named as copies of others, so they stay, equal texts among them once.
    """
    gone = (near_duplicates(docs, shingle, max_bits).where("doc_id <> component_id").select("doc_id").distinct())
    kept = docs.join(gone, "doc_id", "left_anti").select(docs.columns)
    unnamed = F.when(F.col("doc_id").isNull(), F.xxhash64("text"))
    order = "_row_of_document"
    rows = Window.partitionBy("doc_id", unnamed).orderBy("doc_id")
    return kept.withColumn(order, F.row_number().over(rows)).where(f"{order} = 1").drop(order)
