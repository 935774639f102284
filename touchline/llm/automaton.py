"""A minimal acyclic transducer from words to numbers, looked up in bulk.

Words that end alike share their last states.  Each transition carries a
number, and the numbers along a word's path add up to its rank among the
sorted words.  The tables are plain arrays in one file, so processes map the
file into memory and share its pages.
"""

from __future__ import annotations

from collections.abc import Sequence
from os.path import commonprefix

import numpy as np


class Automaton:
    """``table[0]`` has the next state, or -1, and ``table[1]`` the output, by state and byte class."""

    def __init__(self, classes: np.ndarray, table: np.ndarray, final: np.ndarray) -> None:
        self.classes, self.table, self.final = classes, table, final

    @classmethod
    def compile(cls, words: Sequence[bytes]) -> Automaton:
        """Build from distinct words in ascending order; the empty word is not allowed."""
        known: dict[tuple, int] = {}
        states: list[tuple] = []
        # The open states of the latest word: [ends here, transitions so far].
        path: list[list] = [[False, []]]

        def close(depth: int, word: bytes) -> None:
            while len(path) > depth + 1:
                ends, moves = path.pop()
                shape = (ends, tuple(moves))
                if shape not in known:
                    known[shape] = len(states)
                    states.append(shape)
                path[-1][1].append((word[len(path) - 1], known[shape]))

        last = b""
        for word in words:
            close(len(commonprefix([last, word])), last)
            path.extend([False, []] for _ in range(len(word) - len(path) + 1))
            path[-1][0] = True
            last = word
        close(0, last)
        states.append((path[0][0], tuple(path[0][1])))

        used = sorted({byte for _, moves in states for byte, _ in moves})
        classes = np.zeros(256, np.int64)  # class 0 is for bytes that no word has
        classes[used] = np.arange(1, len(used) + 1)
        table = np.full((2, len(states), len(used) + 1), -1, np.int32)
        final = np.zeros(len(states), bool)
        below = np.zeros(len(states), np.int64)  # words that end in or after a state
        for state, (ends, moves) in enumerate(states):
            final[state] = below[state] = ends
            for byte, target in moves:
                table[:, state, classes[byte]] = target, below[state]
                below[state] += below[target]
        return cls(classes, table.reshape(2, -1), final)

    def ranks(self, text: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
        """The rank of each word ``text[begin:begin + size]``, or -1; words are not empty."""
        found = np.full(len(begin), -1, np.int64)
        width = self.table.shape[1] // len(self.final)
        alive, state, rank = np.arange(len(begin)), np.full(len(begin), len(self.final) - 1), np.zeros(len(begin), np.int64)
        at, end = begin, begin + size
        while len(alive):
            move = state * width + self.classes[text[at]]
            state, rank, at = self.table[0][move].astype(np.int64), rank + self.table[1][move], at + 1
            done = (at == end) & (state >= 0)
            hit = done & self.final[state]
            found[alive[hit]] = rank[hit]
            on = (state >= 0) & ~done
            alive, state, rank, at, end = alive[on], state[on], rank[on], at[on], end[on]
        return found
