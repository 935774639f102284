"""Encoding, packing, the lexicon and token files against the tokenizers library."""

import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from touchline.llm import lexicon, mixing, packing, tokenfiles
from touchline.llm.automaton import Automaton
from touchline.llm.tokens import encoder


def texts(n=4000):
    rng = random.Random(1)
    parts = [*"ab'sΣéZ1.,́", " ", " ", "  ", "\n", "\t", "\x1c", " ", "<|endoftext|>", " the", "-"]
    return ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(n)]


@pytest.mark.parametrize("spaced", [False, True])
def test_word_by_word_equals_whole_texts(word_bpe, byte_bpe, spaced):
    path, made_up = (byte_bpe if spaced else word_bpe), texts()
    ids, begin = encoder(path, spaced).encode([t.encode() for t in made_up])
    whole = Tokenizer.from_file(path).encode_batch(made_up, add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(begin, begin[1:])] == [e.ids for e in whole]


def test_automaton_ranks_words():
    rng = random.Random(3)
    words = sorted({bytes(rng.choices(b"abc\xc3", k=rng.randint(1, 6))) for _ in range(500)})
    asked = words + [bytes(rng.choices(b"abcd", k=rng.randint(1, 8))) for _ in range(500)]
    size = np.array([len(w) for w in asked])
    machine = Automaton.compile(words)
    got = machine.ranks(np.frombuffer(b"".join(asked), np.uint8), np.cumsum(size) - size, size)
    rank = {w: i for i, w in enumerate(words)}
    assert got.tolist() == [rank.get(w, -1) for w in asked]
    assert len(machine.final) < len(words)  # endings are shared


def test_lexicon_round_trip(spark, odd_docs, word_bpe):
    known = Tokenizer.from_file(word_bpe)
    got = Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist()), r.decoded)
                  for r in lexicon.decode(lexicon.encode(odd_docs, word_bpe), word_bpe).collect())
    want = Counter()
    for r in odd_docs.collect():
        ids = known.encode(r.text or "", add_special_tokens=False).ids
        want[r.doc_id, tuple(ids), known.decode(ids, skip_special_tokens=False)] += 1
    assert got == want


@pytest.mark.parametrize("count,vocabulary", [(0, 5), (1, 5), (300, 50257), (9000, 7), (70_000, 50257)])
def test_blocks_round_trip(count, vocabulary):
    rng = np.random.default_rng(count)
    for ids in (rng.integers(0, vocabulary, count), rng.zipf(1.2, count) % vocabulary, np.zeros(count, int)):
        assert mixing.decode_block(mixing.encode_block(ids, vocabulary)).tolist() == ids.tolist()


def test_long_repetitive_blocks_round_trip():
    rng = np.random.default_rng(1)
    ids = np.arange(3_000_000) % 7
    broken = np.where(rng.random(len(ids)) < 0.01, rng.integers(0, 50257, len(ids)), ids)
    for case in (ids, broken):
        assert np.array_equal(mixing.decode_block(mixing.encode_block(case, 50257)), case)


def test_damaged_block_is_noticed():
    block = bytearray(mixing.encode_block(np.arange(3000) % 90, 100))
    block[len(block) // 2] ^= 8
    with pytest.raises(ValueError):
        mixing.decode_block(bytes(block))


def test_token_files_hold_documents_in_order(spark, odd_docs, byte_bpe, scratch_dir):
    tokenfiles.write_tokens(odd_docs, scratch_dir + "/t", byte_bpe, end_id=0)
    rows = (tokenfiles.read_tokens(spark, scratch_dir + "/t").join(tokenfiles.block_starts(spark, scratch_dir + "/t"), ["part", "block"])
            .selectExpr("doc_id", "start + within AS start", "ids").orderBy("start").collect())
    known, at = Tokenizer.from_file(byte_bpe), 0
    docs = sorted(odd_docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    assert len(rows) == len(docs)
    for row, doc in zip(rows, docs):
        ids = [*known.encode(doc.text or "", add_special_tokens=False).ids, 0]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (doc.doc_id, at, ids)
        at += len(ids)


def test_patterns_hold_every_length_once():
    rng = random.Random(5)
    for histogram in ({}, {64: 3, 1: 7}, {1: 10**9}, {n: rng.randint(1, 99) for n in range(1, 65)}):
        held = Counter()
        for packs, items in packing.shortest_pack_first(histogram, 64):
            assert sum(n * copies for n, copies in items) <= 64
            for n, copies in items:
                held[n] += packs * copies
        assert held == histogram


def test_sequences_are_gapless_and_whole(spark, odd_docs, word_bpe):
    pieces = packing.cut_documents(odd_docs, word_bpe, end_id=2, size=128)
    rows = packing.pack(pieces, size=128).collect()
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id] and r.length * 4 == len(r.ids)
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 128 and set(ends) == set(range(len(ends)))
    long = sorted((r.start, r.ids) for r in rows if r.doc_id == 5)
    want = Tokenizer.from_file(word_bpe).encode(odd_docs.where("doc_id = 5").first().text, add_special_tokens=False).ids
    assert np.frombuffer(b"".join(ids for _, ids in long), "<u4").tolist() == [*want, 2]
    assert packing.pack(pieces.limit(0), size=128).count() == 0
