"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed as a dictionary compressor would: each phrase is the longest
one met before plus one character.  Texts that would compress well together
share phrases, so the least hashes of the phrase set make a short signature
whose overlap estimates that likeness.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.neighbours import in_ranges

HASHES = 64


def add_phrases(seen: set[str], text: str, open_phrase: str = "") -> str:
    """Parse ``text`` on from an earlier parse; returns the phrase left open."""
    for char in text:
        open_phrase += char
        if open_phrase not in seen:
            seen.add(open_phrase)
            open_phrase = ""
    return open_phrase


def signature(phrases: set[str]) -> np.ndarray:
    """The ``HASHES`` least 32-bit hashes of the phrases, sorted; all of them if there are fewer."""
    hashes = np.unique(np.fromiter((xxhash.xxh32_intdigest(p) for p in phrases), "<u4", len(phrases)))
    return hashes[:HASHES]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common phrases, from 0 to 1; two empty texts are alike."""
    union = np.union1d(a, b)[:HASHES]
    return float(np.isin(union, np.intersect1d(a, b, assume_unique=True)).mean()) if len(union) else 1.0


def fingerprint(text: str | None) -> np.ndarray:
    """Signature of a whole text; null counts as empty."""
    seen: set[str] = set()
    add_phrases(seen, text or "")
    return signature(seen)


def written(mark: np.ndarray) -> str:
    return base64.b64encode(mark.tobytes()).decode()


def with_half_of_next(text: str, following: str) -> tuple[str, str]:
    """The first half of ``text``, and what comes instead of its second half."""
    half = len(text) // 2
    return text[:len(text) - half], following[:half]


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document, of an edited version, and how alike they are.

    The edited version has the second half replaced by the beginning of the
    next document, in order of ``doc_id`` (repeated ids by text, null ids
    first; the last is followed by the first).  One row comes back for each
    row of ``docs``, with ``edited`` as text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = []
            for doc_id, text, borrowed in zip(*(c.to_pylist() for c in batch.columns)):
                text = text or ""
                if held:
                    rows.append(compared(*held, text, mark := fingerprint(text)))
                else:
                    mark = fingerprint(text)
                held = None if borrowed else (doc_id, text, mark)
            yield pa.RecordBatch.from_pylist(rows, schema)

    def compared(doc_id: object, text: str, mark: np.ndarray, following: str, next_mark: np.ndarray) -> dict:
        kept, new = with_half_of_next(text, following)
        edited_mark = fingerprint(kept + new)
        return {"doc_id": doc_id, "n_chars": len(text), "edited": kept + new, "fingerprint": written(mark),
                "edited_fingerprint": written(edited_mark), "near_edited": likeness(mark, edited_mark),
                "near_next": likeness(mark, next_mark)}

    kind = docs.schema["doc_id"].dataType
    id_type = {"int": pa.int32(), "bigint": pa.int64()}[kind.simpleString()]
    schema = pa.schema([("doc_id", id_type), ("n_chars", pa.int64()), ("edited", pa.string()),
                        ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                        ("near_edited", pa.float64()), ("near_next", pa.float64())])
    parts = 4 * max(1, docs.select("doc_id").rdd.getNumPartitions())
    return in_ranges(docs, parts).mapInArrow(
        run, f"doc_id {kind.simpleString()}, n_chars long, edited string, fingerprint string, "
             "edited_fingerprint string, near_edited double, near_next double")
