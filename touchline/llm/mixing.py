"""Compression of token ids by context mixing and range coding.

A block is coded by many lanes at once, each a stretch of the ids with a range
coder of its own.  The lanes share one adaptive model that learns from all of
them after every step: how often each id occurs, and which id last followed
the previous one and the previous two.  Each of the two predicted ids gets
extra probability by how well such predictions have done.  Blocks start from an empty
model and carry a checksum, so any block can be read alone.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

LANES = 4096
STEPS = 64  # ids in each lane at least, as far as there are enough
_HEAD = struct.Struct("<4sIQIII")  # mark, vocabulary, ids, lanes, steps, checksum
_MARK = b"TIC1"
_SLOTS = 1 << 18  # of the table of two-id contexts
_GAIN, _MOST, _REFRESH = 16, 15, 32
_LEAST_SPAN = 1 << 30  # of a lane; a narrower one puts out a word
# Two guesses add up to _MOST times the frequencies each, and the least span must still hold them all.
_MOST_TOTAL = _LEAST_SPAN // (2 * _MOST + 1)
_BITS = 3
_LEVELS = 1 << _BITS
_TRUST = np.array([level for k in range(_LEVELS) for level in (1, min(k + 1, _LEVELS - 1))])  # after a wrong, a right guess
_CELL_BITS = 16  # a decoder finds ids through up to 2 ** 16 cells of the range of frequencies
_U = np.uint64


class _Model:
    """Predicts the next id of every lane from the last two, then learns the true ones."""

    def __init__(self, vocabulary: int, lanes: int) -> None:
        self.often = np.ones(vocabulary, _U)
        self.fresh: list[np.ndarray] = []
        self.steps = 0
        self.before = [np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)]
        # What followed a context last, and in the lowest bits how far to trust it; 0: not seen yet.
        self.follower = [np.zeros(vocabulary, np.int64), np.zeros(_SLOTS, np.int64)]
        self.score = np.ones((2, 2 * _LEVELS), np.int64)  # wrong and right guesses of each level, in turn
        self._add_up()

    def _add_up(self) -> None:
        """Order-0 frequencies change every few steps only, so that their sums do."""
        if self.fresh:
            self.often += np.bincount(np.concatenate(self.fresh), minlength=len(self.often)).astype(_U) * _U(_GAIN)
            self.fresh = []
            if int(self.often.sum()) > _MOST_TOTAL:
                self.often -= self.often >> _U(1)  # none becomes 0
        self.sums = np.concatenate([np.zeros(1, _U), np.cumsum(self.often, dtype=_U)])
        self.total = self.sums[-1]
        self.cells = None

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The two ids that are guessed for each lane, and their weights."""
        last, earlier = self.before
        self.places = [last, (earlier * 40503 + last) & (_SLOTS - 1)]
        found = [f[p] for f, p in zip(self.follower, self.places)]
        self.guess, self.level = [x >> _BITS for x in found], [x & (_LEVELS - 1) for x in found]
        wrong, right = self.score[:, ::2], self.score[:, 1::2]
        weight = np.minimum(int(self.total) * right // wrong, int(self.total) * _MOST).astype(_U)
        weight[:, 0] = 0
        return *self.guess, *(w[level] for w, level in zip(weight, self.level))

    def learn(self, ids: np.ndarray) -> None:
        raised = ids << _BITS
        for k in (0, 1):
            case = 2 * self.level[k] + (self.guess[k] == ids)
            self.score[k] += np.bincount(case, minlength=2 * _LEVELS)
            self.follower[k][self.places[k]] = raised + _TRUST[case]
        self.before = [ids, self.before[0]]
        self.fresh.append(ids)
        self.steps += 1
        if self.steps % _REFRESH == 0 or self.steps < _REFRESH and self.steps.bit_count() == 1:
            self._add_up()

    def find(self, aim: np.ndarray) -> np.ndarray:
        """The ids whose order-0 stretches hold the points ``aim``."""
        if self.cells is None:
            self.shift = _U(max(0, int(self.total).bit_length() - _CELL_BITS))
            points = np.arange((int(self.total) >> int(self.shift)) + 1, dtype=_U) << self.shift
            self.cells = np.searchsorted(self.sums, points, side="right") - 1
        ids = self.cells[aim >> self.shift]
        ids += self.sums[ids + 1] <= aim
        late = np.flatnonzero(self.sums[ids + 1] <= aim)
        ids[late] = np.searchsorted(self.sums, aim[late], side="right") - 1
        return ids


def encode_block(ids: np.ndarray, vocabulary: int) -> bytes:
    """A block that holds ``ids``, all below ``vocabulary``."""
    lanes = max(1, min(LANES, len(ids) // STEPS))
    steps = -(-len(ids) // lanes)
    grid = np.zeros(lanes * steps, np.int64)
    grid[:len(ids)] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    model = _Model(vocabulary, lanes)
    low, span = np.zeros(lanes, _U), np.full(lanes, (1 << 62) - 1, _U)
    out, filled, lane = np.zeros((steps + 2, lanes), _U), np.zeros(lanes, np.int64), np.arange(lanes)
    for row in grid:
        a, b, wa, wb = model.predict()
        unit = span // (model.total + wa + wb)
        low += unit * (model.sums[row] + wa * (a < row) + wb * (b < row))
        span = unit * (model.often[row] + wa * (a == row) + wb * (b == row))
        full = np.flatnonzero(span < _U(_LEAST_SPAN))
        if len(full):
            out[filled[full], full] = low[full] >> _U(30)
            filled[full] += 1
            low[full] = (low[full] & _U((1 << 30) - 1)) << _U(32)
            span[full] <<= _U(32)
        model.learn(row)
    for _ in range(2):
        out[filled, lane] = low >> _U(30)
        filled += 1
        low = (low & _U((1 << 30) - 1)) << _U(32)
    for k in range(len(out) - 1, 0, -1):  # a sum that outgrew its word carries into the one before
        out[k - 1] += out[k] >> _U(32)
    words = out.astype("<u4").T[np.arange(len(out)) < filled[:, None]]
    check = zlib.crc32(ids.astype("<u4").tobytes())
    return _HEAD.pack(_MARK, vocabulary, len(ids), lanes, steps, check) + filled.astype("<u4").tobytes() + words.tobytes()


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a block; raises ValueError if they don't match the checksum."""
    mark, vocabulary, count, lanes, steps, check = _HEAD.unpack_from(block)
    if mark != _MARK:
        raise ValueError("not a block of token ids")
    filled = np.frombuffer(block, "<u4", lanes, _HEAD.size).astype(np.int64)
    words = np.zeros((lanes, int(filled.max()) + 2), _U)
    words[np.arange(words.shape[1]) < filled[:, None]] = np.frombuffer(block, "<u4", offset=_HEAD.size + 4 * lanes)
    code = (words[:, 0] << _U(30)) | (words[:, 1] >> _U(2))
    coming = np.ascontiguousarray(((words[:, 1:-1] & _U(3)) << _U(30) | (words[:, 2:] >> _U(2))).T)
    read = np.zeros(lanes, np.int64)
    model = _Model(vocabulary, lanes)
    span = np.full(lanes, (1 << 62) - 1, _U)
    grid = np.zeros((steps, lanes), np.int64)
    for k in range(steps):
        a, b, wa, wb = model.predict()
        unit = span // (model.total + wa + wb)
        aim = code // unit
        # Where each guess's stretch begins and ends, with the weights that belong to it.
        first_a, first_b = model.sums[a] + wb * (b < a), model.sums[b] + wa * (a < b)
        same = a == b
        end_a, end_b = first_a + model.often[a] + wa + wb * same, first_b + model.often[b] + wb + wa * same
        past_a, past_b = aim >= end_a, aim >= end_b
        is_b = (aim >= first_b) & ~past_b
        row = np.where(is_b, b, a)
        free = np.flatnonzero(~is_b & ((aim < first_a) | past_a))
        row[free] = model.find((aim - wa * past_a - wb * past_b)[free])
        code = code - unit * (model.sums[row] + wa * (a < row) + wb * (b < row))
        span = unit * (model.often[row] + wa * (a == row) + wb * (b == row))
        full = np.flatnonzero(span < _U(_LEAST_SPAN))
        if len(full):
            code[full] = (code[full] << _U(32)) | coming[read[full], full]
            read[full] += 1
            span[full] <<= _U(32)
        model.learn(row)
        grid[k] = row
    ids = grid.T.ravel()[:count].astype("<u4")
    if zlib.crc32(ids.tobytes()) != check:
        raise ValueError("token ids don't match their checksum")
    return ids
