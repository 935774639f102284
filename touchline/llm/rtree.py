"""An R-tree packed by the sort-tile-recursive rule, searched by inner product.

Rows are sorted by one coordinate and cut into slabs, each slab by the next
coordinate, until a leaf's worth is left; neighbouring boxes are then bound
together level by level.  A box gives an interval for each coordinate's share
of the inner product and so for the whole product.  The search opens the boxes
with the highest bound first and skips those outside the wanted scores or
below the ``k``-th score found.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np

LEAF_ROWS = 256
FANOUT = 8


def tiled(vectors: np.ndarray, leaf_rows: int = LEAF_ROWS) -> list[np.ndarray]:
    """Row numbers of each leaf."""
    open_tiles, leaves = [(np.arange(len(vectors)), 0)], []
    while open_tiles:
        rows, axis = open_tiles.pop()
        leaf_count, left = -(-len(rows) // leaf_rows), vectors.shape[1] - axis
        if leaf_count <= 1 or not left:
            leaves += np.array_split(rows, max(leaf_count, 1))
            continue
        slabs = int(np.ceil(leaf_count ** (1 / left)))
        rows = rows[np.argsort(vectors[rows, axis], kind="stable")]
        open_tiles += [(slab, axis + 1) for slab in reversed(np.array_split(rows, slabs))]
    return leaves


class RTree:
    """``ids``, ``labels`` and ``vectors`` (whole numbers as doubles) of the same rows."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        leaves = tiled(vectors)
        rows = np.concatenate(leaves)
        self.ids, self.labels, self.vectors = ids[rows], labels[rows], vectors[rows]
        self.begin = begin = np.cumsum([0, *map(len, leaves)])
        starts = begin[:-1]
        # levels[0] holds the leaves' boxes, each later level those of FANOUT boxes of the one before.
        self.levels = [(np.minimum.reduceat(self.vectors, starts), np.maximum.reduceat(self.vectors, starts))]
        while len(self.levels[-1][0]) > 1:
            low, high = self.levels[-1]
            starts = np.arange(0, len(low), FANOUT)
            self.levels.append((np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))

    def best(self, query: np.ndarray, k: int, label: int, same: bool, low: float, high: float,
             but: int | None = None) -> list[tuple[float, int]]:
        """Up to ``k`` pairs (score, id) with ``low <= score <= high``, best first, ties by smaller id.

        Rows have the given label, or any other unless ``same``; the row called ``but`` is left out.
        """
        up, down = np.maximum(query, 0), np.minimum(query, 0)
        found: list[tuple[float, int]] = []  # (-score, id)
        queue = [(-np.inf, len(self.levels), 0)]
        while queue:
            bound, level, box = heappop(queue)
            if len(found) == k and bound > found[-1][0]:  # strictly below the k-th: an equal score may have a smaller id
                break
            if level:
                lows, highs = self.levels[level - 1]
                first = box * FANOUT
                lows, highs = lows[first:first + FANOUT], highs[first:first + FANOUT]
                most, least = highs @ up + lows @ down, lows @ up + highs @ down
                for i in np.flatnonzero((most >= low) & (least <= high)).tolist():
                    heappush(queue, (-most[i], level - 1, first + i))
                continue
            rows = slice(self.begin[box], self.begin[box + 1])
            scores = self.vectors[rows] @ query
            floor = max(low, -found[-1][0]) if len(found) == k else low
            fits = (scores >= floor) & (scores <= high) & ((self.labels[rows] == label) == same)
            if but is not None:
                fits &= self.ids[rows] != but
            hits = np.flatnonzero(fits)
            if len(hits):
                hits = hits[np.lexsort((self.ids[rows][hits], -scores[hits]))[:k]]
                found = sorted(found + list(zip((-scores[hits]).tolist(), self.ids[rows][hits].tolist())))[:k]
        return [(-score, i) for score, i in found]
