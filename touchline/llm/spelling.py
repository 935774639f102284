"""Spelling variants: rare words grouped under a frequent word one edit away.

Each word of a corpus is compared with all words one letter apart.  The words
are shared out over blocks by the top of a K-d tree over their letter counts
(see ``lettertree``), a tree for each length, and every word is looked up in
the blocks that its range search reaches: those of its own length and of words
one letter longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.common import stored
from touchline.llm.lettertree import Box, build, codes, letter_counts, one_edit_pairs

LETTERS = r"[A-Za-z\x{C0}-\x{FF}]"
# Words that a block should hold, and words that the top of the trees is fitted to.
BLOCK_WORDS = 40_000
SAMPLE_WORDS = 50_000


def words_of(docs: DataFrame, min_length: int) -> DataFrame:
    """``(doc_id, word)`` for every run of at least ``min_length`` letters; A-Z become lower case.  Null text has none."""
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{min_length},}}"), F.lit(0))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", upper, upper.lower()))


def top_trees(sample: list[str], total: int) -> dict[int, Box]:
    """A tree over all possible letter counts for each length in ``sample``; leaves are numbered through."""
    by_length: dict[int, list[str]] = {}
    for word in sample:
        by_length.setdefault(len(word), []).append(word)
    size = max(16, BLOCK_WORDS * len(sample) // max(total, 1))
    trees = {n: build(letter_counts(codes(words)), size, whole=True) for n, words in sorted(by_length.items())}
    for number, leaf in enumerate(leaf for tree in trees.values() for leaf in tree.leaves()):
        leaf.leaf, leaf.points = number, None
    return trees


def _routed(batches: Iterator[pa.RecordBatch], trees: dict[int, Box]) -> Iterator[pa.RecordBatch]:
    """Each word once for its own block and once for each block to look it up in.

    Lengths without a tree are rare; each is one block, numbered below zero.
    """
    for batch in batches:
        lengths = pc.utf8_length(batch.column("word")).to_numpy()
        for length in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == length)
            counts = letter_counts(codes(batch.column("word").take(pa.array(rows)).to_pylist()))
            for wanted, radius, asks in ((length, 0, False), (length, 2, True), (length + 1, 1, True)):
                if wanted in trees:
                    reached = [(leaf.leaf, rows[near]) for leaf, near in trees[wanted].near(counts, radius)]
                else:
                    reached = [(-wanted, rows)]
                for block, some in reached:
                    part = batch.take(pa.array(some))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(some), block), pa.int32()), pa.array(np.full(len(some), asks)), *part.columns],
                        ["block", "asks", *part.schema.names])


def _nearest(block: pa.Table) -> pa.Table:
    """For each word with near ones in this block: their number, and the most frequent (ties: first by code point)."""
    held = block.filter(pc.invert(block["asks"]))
    own = held["word"].to_pylist()
    who, near, texts, counts = [], [], list(own), [held["n"].to_numpy()]
    asking = block.filter(block["asks"])
    lengths = pc.utf8_length(asking["word"]).to_numpy()
    for length in np.unique(lengths).tolist() if own else []:
        some = asking.filter(pa.array(lengths == length))
        queries = some["word"].to_pylist()
        one, other = one_edit_pairs(queries, own)
        one = one + len(texts)
        texts += queries
        counts.append(some["n"].to_numpy())
        who.append(one)
        near.append(other)
        if length < len(own[0]):  # looked up in this direction only
            who.append(other)
            near.append(one)
    who, near, n = (np.concatenate([np.zeros(0, np.int64), *x]).astype(np.int64) for x in (who, near, counts))
    rank = np.empty(len(texts), np.int64)
    rank[sorted(range(len(texts)), key=texts.__getitem__)] = np.arange(len(texts))
    order = np.lexsort((rank[near], -n[near], who)) if len(who) else who
    who, near = who[order], near[order]
    first = np.flatnonzero(np.diff(who, prepend=-1))
    return pa.table({"word": pa.array([texts[i] for i in who[first]], pa.string()),
                     "n_near": pa.array(np.diff(np.append(first, len(who))), pa.int64()),
                     "near_n": pa.array(n[near[first]], pa.int64()),
                     "near": pa.array([texts[i] for i in near[first]], pa.string())})


def near_words(counted: DataFrame) -> DataFrame:
    """``(word, n_near, near_n, near)`` for each of the distinct words ``counted(word, n)`` that has near ones."""
    total = counted.count()
    sample = [r.word for r in counted.select("word").orderBy(F.xxhash64("word"), "word").limit(SAMPLE_WORDS).collect()]
    trees = top_trees(sample, total)
    routed = counted.select("word", "n").mapInArrow(lambda batches: _routed(batches, trees),
                                                    "block int, asks boolean, word string, n long")
    found = routed.groupBy("block").applyInArrow(_nearest, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", (-F.col("best.minus_n")).alias("near_n"), "best.near")


def spelling_variants(words: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for each distinct word that is long and frequent enough.

    ``words`` has a row, with the column ``word``, for each time that a word
    occurs.  Near words differ by one added, missing or replaced letter.  The
    form of a word is the most frequent near one if that is ``ratio`` times as
    frequent; ties go to the first in code-point order.  The root is where the
    forms lead in the end, or the word itself.  Nulls and empty words don't
    count, other columns don't matter, and an empty table gives an empty result.
    """
    counted = stored(words.where(F.length("word") >= max(min_length, 1)).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                          .where(F.col("n") >= min_count), "words")
    has_form = F.col("near_n") >= ratio * F.col("n")
    found = stored(counted.join(near_words(counted), "word", "left").select(
        "word", F.when(has_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(has_form, F.col("near_n")).alias("form_n")), "forms")
    # Each form is ``ratio`` times as frequent as the word before it, which bounds the steps; each pass doubles them.
    steps = log(max(counted.agg(F.max("n")).first()[0] or 1, ratio), ratio)
    leads = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(ceil(log2(steps + 1))):
        on = leads.select(F.col("word").alias("root"), F.col("root").alias("next"))
        leads = stored(leads.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return found.join(leads, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
