"""Packing documents into training sequences of a fixed length.

Documents are cut into pieces of at most ``size`` tokens.  The histogram of
piece lengths, which has at most ``size`` bins however many documents there
are, is packed on the driver: lengths go longest first, each into the
emptiest of the open packs that has room.  The result is a list of packing patterns with
their counts.  Executors then give every piece its place by its rank among
the pieces of its length.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.common import binary_rows, stored
from touchline.llm.tokens import CACHED_WORDS, encoder

SEQUENCE = 4096


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = SEQUENCE) -> DataFrame:
    """Token pieces ``(doc_id, start, length, doc_tokens, ids)`` of whole texts.

    ``ids`` holds little-endian unsigned 32-bit ids, the document's last one
    being ``end_id``.  Null and empty texts give one piece with that id alone;
    repeated rows are cut like any others.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer, cached=CACHED_WORDS // 2)  # the JVM holds the ids of these batches too
        for batch in batches:
            ids, begin = coder.encode(batch.column(1).to_pylist())
            count = len(begin) - 1
            ids = np.insert(ids, begin[1:], end_id).astype("<u4")
            begin = begin + np.arange(count + 1)
            tokens = np.diff(begin)
            pieces = -(-tokens // size)
            doc = np.repeat(np.arange(count), pieces)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * size
            length = np.minimum(tokens[doc] - start, size)
            packed = binary_rows(ids, np.concatenate([begin[doc] + start, begin[-1:]]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(tokens[doc]), packed],
                ["doc_id", "start", "length", "doc_tokens", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
                .mapInArrow(run, f"doc_id {kind}, start long, length long, doc_tokens long, ids binary"))


def shortest_pack_first(histogram: dict[int, int], size: int = SEQUENCE) -> list[tuple[int, list[tuple[int, int]]]]:
    """Packing patterns ``(packs, [(length, copies), ...])`` for a histogram of lengths.

    Packs that are filled alike are handled together, and an emptiest pack
    takes as many copies at once as it would get one by one, so the work
    depends on the number of different lengths and not on their counts.
    """
    open_packs: list[tuple[int, int, int, tuple]] = []  # (-room, order, packs, pattern as nested pairs)
    order = 0

    def put(room: int, packs: int, pattern: tuple) -> None:
        nonlocal order
        if packs:
            order += 1
            heapq.heappush(open_packs, (-room, order, packs, pattern))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if open_packs and -open_packs[0][0] >= length:
                room, _, packs, pattern = heapq.heappop(open_packs)
                room, next_room = -room, -open_packs[0][0] if open_packs else 0
                copies = min(room // length, max(1, (room - next_room) // length))
            else:
                room, packs, pattern, copies = size, -(-left // (size // length)), (), size // length
                if packs > 1 or left < copies:
                    copies = min(copies, -(-left // packs))
            full, rest = min(packs, left // copies), 0
            if full < packs:
                rest = left - full * copies
            put(room - copies * length, full, (pattern, length, copies))
            if rest:
                put(room - rest * length, 1, (pattern, length, rest))
            put(room, packs - full - bool(rest), pattern)
            left -= full * copies + rest
    found = []
    for _, _, packs, pattern in open_packs:
        if pattern:
            items = []
            while pattern:
                pattern, length, copies = pattern
                items.append((length, copies))
            found.append((packs, items[::-1]))
    return found


def _slots(patterns: list[tuple[int, list[tuple[int, int]]]]) -> pd.DataFrame:
    """Runs of places, each for consecutive ranks of one length."""
    rows, taken, first = [], {}, 0
    for packs, items in patterns:
        offset = 0
        for length, copies in items:
            rank = taken.get(length, 0)
            rows.append((length, rank, copies, first, offset))
            taken[length] = rank + packs * copies
            offset += length * copies
        first += packs
    return pd.DataFrame(rows, columns=["length", "rank", "copies", "sequence", "offset"]).sort_values(
        ["length", "rank"], ignore_index=True)


def pack(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, filling sequences of ``size`` without gaps.

    ``pieces`` needs a column ``length`` from 1 to ``size``; the other columns
    pass through, but for ones named ``sequence_id`` or ``offset``, which are
    replaced.  Equal lengths are told apart by the part and order in which
    their rows are stored, so repeated rows get places of their own.
    """
    pieces = stored(pieces.drop("sequence_id", "offset")
                          .withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}),
                    "pieces")
    counts = stored(pieces.groupBy("length", "_part").agg(F.count("*").alias("_count")), "lengths")
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "_part", F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_before"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_count").alias("n")).collect()}
    slots = _slots(shortest_pack_first(histogram, size))
    lengths, ranks, copies, first, offsets = (slots[c].to_numpy(np.int64) for c in slots)
    # Lengths are small, so a length and a rank fit into one sorted key.
    keys = (lengths << 48) + ranks

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        at = np.searchsorted(keys, (length << 48) + rank, side="right") - 1
        pack_number, copy = np.divmod(rank - ranks[at], copies[at])
        return pd.DataFrame({"sequence_id": first[at] + pack_number, "offset": offsets[at] + copy * length})

    within = F.row_number().over(Window.partitionBy("length", "_part").orderBy("_row")) - 1
    ranked = pieces.withColumn("_rank", within).join(before.hint("merge"), ["length", "_part"])
    placed = ranked.withColumn("_place", place("length", F.col("_rank") + F.col("_before")))
    kept = [c for c in pieces.columns if c not in ("_part", "_row")]
    return placed.select(*kept, "_place.sequence_id", "_place.offset")
