"""Token ids of whole texts, with each distinct word encoded once per worker."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# Words kept per worker before the cache starts afresh (about 300 MB).
CACHED_WORDS = 1_000_000
# Bytes of text whose words are held as objects at a time.
SLICE = 4_000_000


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class _Ranks(dict):
    """Numbers words as they are first looked up and remembers the new ones."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        rank = self[word] = len(self)
        self.new.append(word)
        return rank


# Byte-level vocabularies write each byte as a visible character: printable ones
# of Latin-1 as themselves, the rest counted on from 256.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(_VISIBLE)))}


class WordwiseEncoder:
    """Encodes UTF-8 texts exactly as the tokenizers library does.

    ``split`` cuts a text where the tokenizer's own rules never join what
    stands on both sides, so encoding piece by piece gives the same ids.
    ``spell`` gives a piece's text.  A new piece of Latin letters with plain
    punctuation behind it goes straight to the vocabulary's merges, letters
    and punctuation apart; any other goes through the whole library.
    """

    PLAIN = re.compile(rb"((?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+)([!\"#$%&()*+,./:;=?@\[\]^_`{|}~-]*)")

    def __init__(self, path: str, cached: int = CACHED_WORDS) -> None:
        self.cached = cached
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merges = self.tokenizer.model
        self._forget()

    def _forget(self) -> None:
        self.ranks = _Ranks()
        self.parts: dict[bytes, bytes] = {b"": b""}  # ids as the bytes of an array
        self.begin = np.zeros(1, np.int64)  # where each word's ids begin in the pool, and the end
        self.pool = np.zeros(0, np.uint32)

    def split(self, text: bytes) -> list[bytes]:
        """White space only separates words, so they are independent."""
        return text.split()

    def spell(self, word: bytes) -> str:
        return word.decode()

    def letters(self, word: bytes, core: bytes) -> bytes:
        """What the vocabulary sees of the letters of ``word``: lower case."""
        return core.decode().lower().encode()

    def _part(self, part: bytes) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            spelled = part.decode("latin-1").translate(BYTE_LETTERS)
            ids = self.parts[part] = array("I", [t.id for t in self.merges.tokenize(spelled)]).tobytes()
        return ids

    def _learn(self) -> None:
        new: list[bytes] = []
        others = []
        for word in self.ranks.new:
            plain = self.PLAIN.fullmatch(word)
            if plain:
                new.append(self._part(self.letters(word, plain[1])) + self._part(plain[2]))
            else:
                others.append(len(new))
                new.append(b"")
        coded = self.tokenizer.encode_batch_fast([self.spell(self.ranks.new[i]) for i in others],
                                                 add_special_tokens=False)
        for i, code in zip(others, coded):
            new[i] = array("I", code.ids).tobytes()
        ends = np.cumsum(np.fromiter(map(len, new), np.int64, len(new))) // 4 + self.begin[-1]
        self.begin = np.concatenate([self.begin, ends])
        self.pool = np.concatenate([self.pool, np.frombuffer(b"".join(new), np.uint32)])
        self.ranks.new = []

    def encode(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and where each text's ids begin (with the end); null is empty."""
        if len(self.ranks) > self.cached:
            self._forget()
        words: list[bytes] = []
        found, size = [], 0
        ends = np.zeros(len(texts) + 1, np.int64)
        for i, text in enumerate(texts):
            held = len(words)
            words += self.split(text or b"")
            ends[i + 1] = ends[i] + len(words) - held
            size += len(text or b"")
            if size > SLICE or i == len(texts) - 1:
                found.append(np.fromiter(map(self.ranks.__getitem__, words), np.int32, len(words)))
                words, size = [], 0
        ranks = np.concatenate([np.zeros(0, np.int32), *found])
        if self.ranks.new:
            self._learn()
        begin = self.begin[ranks]
        sizes = self.begin[ranks + 1] - begin
        after = np.concatenate([[0], np.cumsum(sizes)])
        places = np.repeat(begin - after[:-1], sizes) + np.arange(after[-1])
        return self.pool[places], after[ends]


class SpacedEncoder(WordwiseEncoder):
    """For byte-level vocabularies, where a space belongs to the word after it.

    A space or line end with a visible character after it always starts a new
    piece.  Texts where one has more white space or nothing after it are
    encoded whole.
    """

    BARE = b"\xff"  # never part of UTF-8, so it can mark pieces that have no space before them
    LOOSE = re.compile(rb"[\x20\n](?:[\s\x1c-\x1f]|$|\xc2[\x85\xa0]|\xe1\x9a\x80"
                       rb"|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80)")

    def split(self, text: bytes) -> list[bytes]:
        if self.LOOSE.search(text):
            return [self.BARE + text]
        return (self.BARE + text.replace(b"\n", b" \xff\n \xff")).split(b" ")

    def spell(self, word: bytes) -> str:
        return word[1:].decode() if word.startswith(self.BARE) else " " + word.decode()

    def letters(self, word: bytes, core: bytes) -> bytes:
        """A piece that is not marked bare has its space in front."""
        return b" " + core


@lru_cache(maxsize=4)
def encoder(path: str, spaced: bool = False, cached: int = CACHED_WORDS) -> WordwiseEncoder:
    """This worker's encoder for a vocabulary file."""
    return (SpacedEncoder if spaced else WordwiseEncoder)(path, cached)
