"""Shuffled shards, hard negatives and spelling variants against plain Python versions.

The rows are made up for the tests."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm import lettertree, negatives, sharding, spelling
from touchline.llm.rtree import RTree


@pytest.mark.parametrize("rows", [1, 2, 3, 5, 7, 10, 97, 1000, 1023])
def test_the_shuffle_is_a_permutation_that_can_be_undone(spark, rows):
    walk = sharding.longest_walk(spark, rows, seed=3)
    place = sharding.place_of(F.col("id"), rows, 3, walk)
    got = spark.range(rows).select("id", place.alias("place")).select(
        "id", "place", sharding.number_at(F.col("place"), rows, 3, walk).alias("back")).collect()
    assert sorted(r.place for r in got) == list(range(rows))
    assert all(r.id == r.back for r in got)
    if rows > 50:
        moved = np.array([r.place for r in sorted(got)])
        assert abs(np.corrcoef(np.arange(rows), moved)[0, 1]) < 0.3


def test_shards_are_even_gapless_and_do_not_depend_on_partitions(spark, odd_docs, scratch_dir):
    docs = odd_docs.withColumn("shard", F.lit("old"))
    order = ["doc_id", "text"]
    got = sorted(map(repr, sharding.shuffle_into_shards(docs, 3, order=order).collect()))
    assert got == sorted(map(repr, sharding.shuffle_into_shards(docs.repartition(5, "text"), 3, order=order).collect()))
    placed = sharding.shuffle_into_shards(docs, 3, order=order)
    assert placed.columns == ["doc_id", "text", "fingerprint", "shard", "slot"]
    slots = {}
    for r in placed.collect():
        slots.setdefault(r.shard, []).append(r.slot)
    sizes = [len(s) for s in slots.values()]
    assert sum(sizes) == docs.count() and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sharding.write_shards(placed, scratch_dir + "/shards")
    assert sorted(map(repr, spark.read.schema(placed.schema).parquet(scratch_dir + "/shards").select(placed.columns).collect())) == got
    assert sharding.shuffle_into_shards(docs.limit(0), 3).count() == 0


def plain_negatives(rows, is_anchor):
    scaled = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows}

    def best(anchor, fits):
        scores = [(-sum(a * b for a, b in zip(scaled[anchor][1], v)), i, label) for i, (label, v) in scaled.items()]
        return [(i, -s) for s, i, label in sorted(scores) if fits(i, label, -s)][:5]

    out = set()
    for a in filter(is_anchor, scaled):
        own = scaled[a][0]
        for p, ps in best(a, lambda i, label, s: i != a and label == own):
            found = best(a, lambda i, label, s: label != own and 80 * ps <= 100 * s <= 100 * ps)
            out |= {(a, p, rank + 1, i, ps, s) for rank, (i, s) in enumerate(found)}
    return out


def test_hard_negatives_are_those_of_a_full_search(spark, monkeypatch):
    monkeypatch.setattr(negatives, "SEARCHES_PER_TASK", 20)
    draw = np.random.default_rng(1)
    base = draw.normal(size=(4, 6))
    vectors = np.round(base[draw.integers(0, 4, 300)] + draw.normal(size=(300, 6)) * 0.4, 1)
    vectors[50:120] = vectors[50]  # many equal rows
    rows = [(i, [float(x) for x in v], int(draw.integers(0, 3))) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (910, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (920, [float("nan")] * 6, 1), (930, [float("inf")] * 6, 2),
           (940, [0.1] * 6, None), (None, [0.5] * 6, 1), rows[10], rows[0]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").withColumn("score", F.lit(1))
    blocks = negatives.packed(negatives.clean_vectors(table, 256), block_rows=64)
    assert blocks.select("block").distinct().count() > 3 and blocks.count() == 300
    got = {tuple(r) for r in negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()}
    assert got == plain_negatives(rows, lambda i: i % 10 == 0)
    assert negatives.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_tree_search_keeps_ties_and_skips_boxes():
    draw = np.random.default_rng(2)
    vectors = draw.integers(-3, 4, (3000, 3)).astype(float)
    labels = draw.integers(0, 3, 3000)
    tree = RTree(np.arange(3000), labels, vectors)
    for query in draw.integers(-3, 4, (30, 3)).astype(float):
        scores = vectors @ query
        want = sorted((-s, i) for i, s in enumerate(scores.tolist()) if labels[i] != 1 and 2 <= s <= 9)[:4]
        assert tree.best(query, 4, 1, False, 2, 9) == [(-s, i) for s, i in want]


def plainly_near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(words, min_length, ratio):
    count = {w: n for w, n in Counter(words).items() if w and len(w) >= min_length and n > 1}
    form, out = {}, {}
    for w, n in count.items():
        near = sorted((-count[x], x) for x in count if plainly_near(w, x))
        good = near and -near[0][0] >= ratio * n
        form[w] = near[0][1] if good else None
        out[w] = (form[w], n, len(near), -near[0][0] if good else None)
    for w in count:
        root = w
        while form[root]:
            root = form[root]
        f, n, k, fn = out[w]
        out[w] = (w, f, root, n, k, fn)
    return set(out.values())


def test_variants_are_those_of_comparing_all_words(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 30)
    draw = random.Random(5)
    words = [None, "", "ab"] + ["zzzzzzzzzzzz" * 20] * 2 + ["straße"] * 60 + ["strasse"] * 3 + ["straßen"] * 5 + ["𝒳bcde", "xbcde"] * 2
    for i in range(700):
        words += ["".join(draw.choice("abcé") for _ in range(draw.randint(4, 7)))] * draw.choice([1, 2, 3, 30, 400])
    got = spelling.spelling_variants(spark.createDataFrame([(w, 1) for w in words], "word string, n int"), min_length=4, ratio=3)
    want = plain_variants(words, 4, 3)
    assert {tuple(r) for r in got.collect()} == want
    assert any(form and root != form for _, form, root, *_ in want)
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_words_are_whole_runs_of_letters(spark, odd_docs):
    docs = spark.createDataFrame([(1, "Éa÷the Über-STRASSE x1yz É"), (2, None), (3, "")], "doc_id int, text string")
    assert [tuple(r) for r in spelling.words_of(docs, 3).collect()] == [(1, "Éa÷the"), (1, "Über"), (1, "strasse")]


def test_range_search_misses_no_pair():
    draw = random.Random(7)
    words = sorted({"".join(draw.choice("abcd") for _ in range(6)) for _ in range(900)})
    longer = sorted({"".join(draw.choice("abcd") for _ in range(7)) for _ in range(900)})
    for other in (words, longer):
        one, two = lettertree.one_edit_pairs(words, other)
        assert sorted((words[i], other[j]) for i, j in zip(one, two)) == [(a, b) for a in words for b in other if plainly_near(a, b)]
