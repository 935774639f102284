"""Byte-pair encoding with a compiled lexicon of frequent words.

The frequent words of the corpus and their token ids are compiled into a
minimal acyclic transducer, which every worker maps into memory.  Words that
it lacks go through the vocabulary's merges, so the ids are always those of
the tokenizers library; the lexicon only saves work.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.automaton import Automaton
from touchline.llm.common import binary_rows, in_slices, new_folder, stored
from touchline.llm.tokens import encoder

# Every word that makes up at least this share of all words is compiled, so
# there are at most 4 / 3 / SHARE of them.
SHARE = 1e-5
BLOCK = 8_000_000  # bytes of text that are counted at a time
SLICE = 1_000_000  # bytes that are encoded or decoded at a time
CACHED_WORDS = 100_000  # few are needed, as the lexicon has the frequent ones
_SPACE = np.isin(np.arange(256), list(b"\t\n\x0b\x0c\r "))


def frequent_words(docs: DataFrame, share: float = SHARE) -> list[bytes]:
    """All words with at least ``share`` of the words of ``docs``, in order.

    Words are counted in blocks, and counts below a quarter of ``share`` of
    a block stay behind.  What a word loses that way is less than a quarter of
    ``share`` of all words, so words with three quarters are enough to have them all.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text", BLOCK):
            seen: Counter[bytes] = Counter()
            for text in batch.column(0).to_pylist():
                seen.update((text or b"").split())
            total = seen.total()
            some = {w: n for w, n in seen.items() if n >= share / 4 * total}
            yield pa.RecordBatch.from_arrays([pa.array([b"", *some], pa.binary()), pa.array([total, *some.values()], pa.int64())],
                                             ["word", "n"])

    rows = docs.select(F.col("text").cast("binary").alias("text"))
    counts = stored(rows.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    total = counts.where(F.octet_length("word") == 0).select("n").first()
    often = counts.where((F.octet_length("word") > 0) & (F.col("n") >= 0.75 * share * (total["n"] if total else 0)))
    return sorted(bytes(r["word"]) for r in often.collect())


class Lexicon:
    """The transducer, and the ids of its words, over one array of 32-bit numbers."""

    def __init__(self, numbers: np.ndarray) -> None:
        states, words, ids = numbers[:3]
        ends = np.cumsum([3, 256, states, words + 1, ids])
        classes, final, self.begin, self.pool = (numbers[a:b] for a, b in zip(ends, ends[1:]))
        self.words = Automaton(classes.astype(np.int64), numbers[ends[-1]:].reshape(2, -1), final.astype(bool))

    @staticmethod
    def compile(words: list[bytes], tokenizer: str) -> np.ndarray:
        """The numbers for a sorted list of words."""
        machine = Automaton.compile(words)
        ids, begin = encoder(tokenizer).encode(words)
        return np.concatenate([[len(machine.final), len(words), len(ids)], machine.classes, machine.final, begin, ids,
                               machine.table.ravel()]).astype("<i4")

    def encode(self, texts: list[bytes | None], tokenizer: str) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and where each text's ids begin (with the end)."""
        sizes = np.array([len(t or b"") + 1 for t in texts], np.int64)
        text = np.frombuffer(b"".join((t or b"") + b" " for t in texts), np.uint8)
        edges = np.flatnonzero(np.diff(_SPACE[text], prepend=True))
        start, end = edges[::2], edges[1::2]
        ranks = self.words.ranks(text, start, end - start)
        known, new = np.flatnonzero(ranks >= 0), np.flatnonzero(ranks < 0)
        whole = text.tobytes()
        others, bounds = encoder(tokenizer, cached=CACHED_WORDS).encode([whole[a:b] for a, b in zip(start[new], end[new])])
        count = np.zeros(len(ranks), np.int64)
        begin = self.begin[ranks[known]].astype(np.int64)
        count[known] = self.begin[ranks[known] + 1] - begin
        count[new] = np.diff(bounds)
        after = np.concatenate([[0], np.cumsum(count)])
        ids = np.empty(after[-1], np.uint32)
        for chosen, source, first in ((known, self.pool, begin), (new, others, bounds[:-1])):
            n = count[chosen]
            step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            ids[np.repeat(after[chosen], n) + step] = source[np.repeat(first, n) + step]
        return ids, after[np.searchsorted(start, np.concatenate([[0], np.cumsum(sizes)]))]


def publish(spark: SparkSession, numbers: np.ndarray) -> str:
    """Put a compiled lexicon on shared storage and have Spark hand it to every executor."""
    folder = new_folder(spark, "lexicon")
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{folder.rsplit('/', 1)[-1]}.bin")
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(numbers.tobytes()))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return path.getName()


@lru_cache(maxsize=2)
def mapped(name: str) -> Lexicon:
    """This worker's view of a published lexicon."""
    return Lexicon(np.memmap(SparkFiles.get(name), "<i4", "r"))


def encode(docs: DataFrame, tokenizer: str, share: float = SHARE) -> DataFrame:
    """``(doc_id, ids)`` for every row of ``docs``, ids as little-endian unsigned 32-bit numbers.

    The vocabulary must treat white space as mere separation of words.  Null
    and empty texts have no ids, and repeated rows get equal ones.
    """
    name = publish(docs.sparkSession, Lexicon.compile(frequent_words(docs, share), tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text", SLICE):
            ids, begin = mapped(name).encode(batch.column(1).to_pylist(), tokenizer)
            yield pa.RecordBatch.from_arrays([batch.column(0), binary_rows(ids.astype("<u4"), begin)], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, f"doc_id {kind}, ids binary")


@lru_cache(maxsize=2)
def _spellings(tokenizer: str) -> list[str]:
    known = encoder(tokenizer).tokenizer
    return [known.id_to_token(i) or "" for i in range(known.get_vocab_size())]


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``decoded``: its tokens with spaces between them.

    That is how the library decodes for vocabularies without a decoder of their own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spell = _spellings(tokenizer).__getitem__
        for batch in in_slices(batches, "ids", SLICE):
            texts = [" ".join(map(spell, np.frombuffer(ids, "<u4").tolist())) for ids in batch.column(1).to_pylist()]
            yield batch.append_column("decoded", pa.array(texts, pa.string()))

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids binary, decoded string")
