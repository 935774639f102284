"""K-d trees over letter counts, to find words one edit apart.

A replaced letter changes two letter counts by one and an added letter changes
one, so such words lie within a distance of two, or one, in the sum of
absolute differences.  A range search finds them all; whether the letters also
stand in the right order is checked afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Letters are counted by the last five bits of their code point, up to 127.
# Letters that share a count, counts that end there and sums of differences that
# overflow can only bring words closer, so no near pair is missed.
COUNTS = 32
MOST = 127
LEAF_POINTS = 32
# Words looked up at a time, and pairs of words compared at a time.
QUERIES = 4096
PAIRS = 500_000


@dataclass
class Box:
    """Part of a tree: the range of counts it covers, and its halves or, in a leaf, its points' numbers."""

    low: np.ndarray
    high: np.ndarray
    halves: tuple["Box", ...] = ()
    points: np.ndarray | None = None
    leaf: int = 0

    def leaves(self) -> Iterator["Box"]:
        boxes = [self]
        while boxes:
            box = boxes.pop()
            if not box.halves:
                yield box
            boxes += box.halves

    def near(self, queries: np.ndarray, radius: int) -> Iterator[tuple["Box", np.ndarray]]:
        """Each leaf within ``radius`` of some queries, with the numbers of those."""
        boxes = [(self, np.arange(len(queries)))]
        while boxes:
            box, rows = boxes.pop()
            some = queries[rows]
            beside = np.maximum(box.low - some, 0) + np.maximum(some - box.high, 0)
            rows = rows[beside.sum(axis=1, dtype=np.int8) <= radius]
            if len(rows) and box.halves:
                boxes += [(half, rows) for half in box.halves]
            elif len(rows):
                yield box, rows


def build(points: np.ndarray, size: int = LEAF_POINTS, whole: bool = False) -> Box:
    """A tree whose leaves hold up to ``size`` points, or more that are equal.

    Boxes are drawn tightly around their points, or, for a ``whole`` tree, so
    that they share out all possible counts.
    """
    def box(rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> Box:
        least, most = points[rows].min(axis=0), points[rows].max(axis=0)
        if not whole:
            low, high = least, most
        if len(rows) <= size or (least == most).all():
            return Box(low, high, points=rows)
        letter = int(np.argmax(np.where(most > least, points[rows].var(axis=0), -1)))
        cut = min(int(np.median(points[rows, letter])), most[letter] - 1)
        below, above = high.copy(), low.copy()
        below[letter], above[letter] = cut, cut + 1
        left = points[rows, letter] <= cut
        return Box(low, high, (box(rows[left], low, below), box(rows[~left], above, high)))

    return box(np.arange(len(points)), np.zeros(COUNTS, np.int8), np.full(COUNTS, MOST, np.int8))


def codes(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row for each word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each letter stands in each row of ``letters``."""
    cells = np.arange(len(letters))[:, None] * COUNTS + letters % COUNTS
    counts = np.bincount(cells.ravel(), minlength=len(letters) * COUNTS).reshape(-1, COUNTS)
    return np.minimum(counts, MOST).astype(np.int8)


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of ``a`` and ``b`` differ by one replaced letter, or one more letter in ``b``."""
    width = a.shape[1]
    if b.shape[1] == width:
        return (a != b).sum(axis=1) == 1
    alike_from_left = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
    alike_from_right = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return alike_from_left + alike_from_right >= width


class Grouped:
    """Words of one length with those of equal letter counts side by side."""

    def __init__(self, words: list[str]) -> None:
        letters = codes(words)
        counts = letter_counts(letters)
        keys = counts.view(np.uint64)
        self.rows = np.lexsort(keys.T)
        self.letters, keys = letters[self.rows], keys[self.rows]
        opens = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)]))
        self.points, self.begin = counts[self.rows[opens]], np.append(opens, len(words))


def _spelt_out(a: Grouped, b: Grouped, one: np.ndarray, other: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of words for pairs of points, some at a time."""
    wide = b.begin[other + 1] - b.begin[other]
    sizes = (a.begin[one + 1] - a.begin[one]) * wide
    upto = np.cumsum(sizes)
    for part in np.split(np.arange(len(one)), np.flatnonzero(np.diff(upto // PAIRS)) + 1):
        within = np.arange(sizes[part].sum()) - np.repeat(np.cumsum(sizes[part]) - sizes[part], sizes[part])
        owner = np.repeat(part, sizes[part])
        yield a.begin[one[owner]] + within // wide[owner], b.begin[other[owner]] + within % wide[owner]


def one_edit_pairs(queries: list[str], words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all (query, word) one edit apart; words are as long as queries or one letter longer."""
    a, b = Grouped(queries), Grouped(words)
    radius = 2 if a.letters.shape[1] == b.letters.shape[1] else 1
    tree, found = build(b.points), []
    # An edit changes no count by more than one, so the squared distance serves as well and is a matrix product.
    ours, theirs = a.points.astype(np.float32), b.points.astype(np.float32)
    our_square, their_square = (ours**2).sum(axis=1), (theirs**2).sum(axis=1)
    for start in range(0, len(a.points), QUERIES):
        for leaf, rows in tree.near(a.points[start:start + QUERIES], radius):
            rows, points = rows + start, leaf.points
            apart = our_square[rows, None] + their_square[points] - 2 * (ours[rows] @ theirs[points].T)
            one, other = np.nonzero(apart <= radius)
            for x, y in _spelt_out(a, b, rows[one], points[other]):
                near = one_edit(a.letters[x], b.letters[y])
                found.append((a.rows[x[near]], b.rows[y[near]]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(side) for side in zip(*found))
