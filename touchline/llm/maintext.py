"""Main-text extraction with a linear-chain conditional random field.

A page is a chain of text blocks, each labelled main text or not.  Features of
a block are its ancestors' tags and names and the shape of its text; the chain
adds how likely a label follows another.  The most likely labelling is found
by Viterbi's algorithm.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.blocks import Block, read_blocks
from touchline.llm.common import in_slices
from touchline.llm.labelled_pages import labelled_pages


class Model(NamedTuple):
    weights: dict[str, float]  # for main text; other text has none
    moves: list[list[float]]  # moves[a][b]: from label a to b
    begin: list[float]


def shape(block: Block) -> list[str]:
    """Features of a block's text."""
    words = block.text.count(" ") + 1
    found = ["few words" if words < 4 else "some words" if words < 12 else "many words"]
    if block.text[-1] in ".!?:;\"'”":
        found.append("ends a sentence")
    if 2 * block.linked > len(block.text):
        found.append("mostly links")
    if "©" in block.text:
        found.append("copyright")
    return found


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def train(pages: Sequence[tuple[str, list[bool]]], rounds: int = 100, decay: float = 1e-3) -> Model:
    """Fit the model to labelled pages by gradient ascent on the likelihood (Adam).

    All pages go through the forward-backward recursion side by side, padded
    to the longest; the work is bounded by the labelled set.
    """
    chains = [([[*b.around, *shape(b)] for b in read_blocks(html)], labels) for html, labels in pages]
    chains = [c for c in chains if c[0] and len(c[0]) == len(c[1])]
    names = {f: i for i, f in enumerate(sorted({f for blocks, _ in chains for fs in blocks for f in fs}))}
    size, longest = len(chains), max(len(c[1]) for c in chains)
    has = np.zeros((size, longest, len(names)), np.float32)
    truth, real = np.zeros((size, longest), int), np.zeros((size, longest), bool)
    for i, (blocks, labels) in enumerate(chains):
        real[i, :len(labels)], truth[i, :len(labels)] = True, labels
        for j, features in enumerate(blocks):
            has[i, j, [names[f] for f in features]] = 1
    has = has.reshape(-1, len(names))
    pairs = real[:, 1:]
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[:, :-1][pairs], truth[:, 1:][pairs]), 1)
    goal = np.concatenate([(truth * real).ravel() @ has, seen.ravel(), np.bincount(truth[:, 0], minlength=2)])

    theta, mean, spread = (np.zeros(len(goal)) for _ in range(3))
    for step in range(1, rounds + 1):
        weights, moves, begin = theta[:-6], theta[-6:-2].reshape(2, 2), theta[-2:]
        score = np.zeros((size, longest, 2))
        score[..., 1] = (has @ weights.astype(np.float32)).reshape(size, longest)
        ahead, back = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = begin + score[:, 0]
        for t in range(1, longest):
            ahead[:, t] = np.where(real[:, t, None], _log_sum(ahead[:, t - 1, :, None] + moves, 1) + score[:, t], ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            back[:, t] = np.where(real[:, t + 1, None], _log_sum(moves + (score[:, t + 1] + back[:, t + 1])[:, None], 2), 0)
        whole = _log_sum(ahead[:, -1], 1)[:, None, None]
        chance = np.exp(ahead + back - whole) * real[..., None]
        joint = np.exp(ahead[:, :-1, :, None] + moves + (score + back)[:, 1:, None] - whole[..., None]) * pairs[..., None, None]
        slope = (goal - np.concatenate([chance[..., 1].ravel() @ has, joint.sum((0, 1)).ravel(), chance[:, 0].sum(0)])) / size
        slope -= decay * theta
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        theta += 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return Model(dict(zip(names, theta[:-6].tolist())), theta[-6:-2].reshape(2, 2).tolist(), theta[-2:].tolist())


def label(blocks: Sequence[Block], model: Model) -> list[bool]:
    """The most likely labels of a page's blocks."""
    weigh, known = model.weights.get, {}
    (stay, enter), (leave, go_on) = model.moves
    came: list[tuple[bool, bool]] = []
    other = main = 0.0
    for i, block in enumerate(blocks):
        if id(block.around) not in known:
            known[id(block.around)] = sum(weigh(f, 0.0) for f in block.around)
        score = known[id(block.around)] + sum(weigh(f, 0.0) for f in shape(block))
        if i:
            came.append((main + leave > other + stay, main + go_on > other + enter))
            other, main = max(other + stay, main + leave), max(other + enter, main + go_on) + score
        else:
            other, main = model.begin[0], model.begin[1] + score
    labels = [main > other] if blocks else []
    for step in reversed(came):
        labels.append(step[labels[-1]])
    return labels[::-1]


def main_text(html: str | None, model: Model) -> str:
    """The main blocks of a page, joined by empty lines; empty if there are none."""
    blocks = read_blocks(html)
    return "\n\n".join(b.text for b, main in zip(blocks, label(blocks, model)) if main)


def extract(pages: DataFrame, model: Model | None = None) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages``; null html gives empty text.

    Without a ``model``, one is trained on the labelled pages of the library.
    """
    model = model or train(labelled_pages())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "html"):
            texts = [main_text(None if h is None else h.decode(), model) for h in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", F.col("html").cast("binary").alias("html")).mapInArrow(
        run, f"page_id {kind}, url string, text string")
