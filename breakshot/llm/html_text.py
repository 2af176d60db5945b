"""Main text of web pages, by a recurrent labeller of text blocks.

A page becomes a sequence of text blocks.  A bidirectional LSTM reads each
block's element path and words, and tells main text from menus, notices, adverts
and the like with the whole page in view.  It is trained on invented pages.
"""

from __future__ import annotations

import random
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from breakshot.llm.html_blocks import WIDTH, Block, Blocks, Vectors, invented_page

PAGES_AT_ONCE = 256


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def reverse(x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each sequence of a padded batch backwards, padding still at the end."""
    steps = np.arange(x.shape[1])[None, :]
    order = np.where(steps < lengths[:, None], lengths[:, None] - 1 - steps, steps)
    return x[np.arange(len(x))[:, None], order]


class Lstm:
    """One direction: ``inputs`` (WIDTH x 4H), ``state`` (H x 4H) and ``bias`` (4H)."""

    def __init__(self, hidden: int, rng: np.random.Generator) -> None:
        self.hidden = hidden
        self.inputs = rng.normal(0, 0.1, (WIDTH, 4 * hidden)).astype(np.float32)
        self.state = rng.normal(0, 0.2, (hidden, 4 * hidden)).astype(np.float32)
        self.bias = np.r_[np.zeros(hidden), np.ones(hidden), np.zeros(2 * hidden)].astype(np.float32)

    def forward(self, x: np.ndarray) -> tuple[np.ndarray, list]:
        """Outputs (batch x time x H), and what ``backward`` needs."""
        n = self.hidden
        pre = x @ self.inputs + self.bias
        h = c = np.zeros((len(x), n), np.float32)
        outputs, tape = np.zeros((*x.shape[:2], n), np.float32), []
        for t in range(x.shape[1]):
            z = pre[:, t] + h @ self.state
            gates, new = sigmoid(z[:, : 3 * n]), np.tanh(z[:, 3 * n :])
            add, keep, show = gates[:, :n], gates[:, n : 2 * n], gates[:, 2 * n :]
            before = (h, c)
            c = keep * c + add * new
            h = show * np.tanh(c)
            outputs[:, t] = h
            tape.append((before, add, keep, show, new, c))
        return outputs, tape

    def backward(self, x: np.ndarray, tape: list, d_out: np.ndarray) -> list[np.ndarray]:
        """Gradients of ``inputs``, ``state`` and ``bias``."""
        d_pre, d_state = np.zeros((*x.shape[:2], 4 * self.hidden), np.float32), np.zeros_like(self.state)
        dh = dc = np.zeros((len(x), self.hidden), np.float32)
        for t in range(x.shape[1] - 1, -1, -1):
            (h0, c0), add, keep, show, new, c = tape[t]
            dh = dh + d_out[:, t]
            shown = np.tanh(c)
            dc = dc + dh * show * (1 - shown**2)
            dz = np.concatenate((dc * new * add * (1 - add), dc * c0 * keep * (1 - keep), dh * shown * show * (1 - show), dc * add * (1 - new**2)), 1)
            d_pre[:, t] = dz
            d_state += h0.T @ dz
            dh, dc = dz @ self.state.T, dc * keep
        flat = d_pre.reshape(-1, d_pre.shape[2])
        return [x.reshape(-1, x.shape[2]).T @ flat, d_state, flat.sum(0)]


class Labeller:
    """A bidirectional LSTM with a logistic output for each block."""

    def __init__(self, hidden: int, seed: int) -> None:
        rng = np.random.default_rng(seed)
        self.ahead, self.back = Lstm(hidden, rng), Lstm(hidden, rng)
        self.out = rng.normal(0, 0.1, 2 * hidden + 1).astype(np.float32)

    def weights(self) -> list[np.ndarray]:
        return [w for side in (self.ahead, self.back) for w in (side.inputs, side.state, side.bias)] + [self.out]

    def run(self, x: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The probability of each block to be main text."""
        flipped = reverse(x, lengths)
        (a, tape_a), (b, tape_b) = self.ahead.forward(x), self.back.forward(flipped)
        both = np.concatenate((a, reverse(b, lengths)), 2)
        return sigmoid(both @ self.out[:-1] + self.out[-1]), (flipped, tape_a, tape_b, both)

    def gradients(self, x: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        p, (flipped, tape_a, tape_b, both) = self.run(x, lengths)
        real = np.arange(x.shape[1])[None, :] < lengths[:, None]
        error = ((p - labels) * real / real.sum()).astype(np.float32)
        d_both = error[:, :, None] * self.out[:-1]
        n = self.ahead.hidden
        return [
            *self.ahead.backward(x, tape_a, d_both[:, :, :n]),
            *self.back.backward(flipped, tape_b, reverse(d_both[:, :, n:], lengths)),
            np.append((both * error[:, :, None]).sum((0, 1)), error.sum()),
        ]


def padded(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(r) for r in rows])
    out = np.zeros((len(rows), lengths.max(), *rows[0].shape[1:]), np.float32)
    for place, row in zip(out, rows, strict=True):
        place[: len(row)] = row
    return out, lengths


@lru_cache(maxsize=2)
def trained(pages: int = 4000, epochs: int = 7, hidden: int = 12, seed: int = 7) -> Labeller:
    """A labeller fitted by Adam on ``pages`` invented pages; the same arguments give the same one."""
    rng, vectors = random.Random(seed), Vectors()
    made = [invented_page(rng) for _ in range(pages)]
    made = [(vectors.rows(blocks).astype(np.float16), np.array(labels, np.float32)) for blocks, labels in made]
    model = Labeller(hidden, seed)
    first = [np.zeros_like(w) for w in model.weights()]
    second = [np.zeros_like(w) for w in model.weights()]
    step = 0
    for epoch in range(epochs):
        rng.shuffle(made)
        for i in range(0, len(made), 32):
            (x, lengths), (y, _) = padded([m[0] for m in made[i : i + 32]]), padded([m[1] for m in made[i : i + 32]])
            step += 1
            for w, g, m, v in zip(model.weights(), model.gradients(x, lengths, y), first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= 0.01 * 0.65**epoch * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model


def label(model: Labeller, pages: list[list[Block]], vectors: Vectors) -> list[np.ndarray]:
    """The probabilities of all blocks of each page; pages of similar length run together."""
    results: list[np.ndarray] = [np.zeros(0)] * len(pages)
    order = sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i]))
    while order:
        # Fewer pages at once where they are long, so that a batch stays small.
        batch = order[: max(1, min(PAGES_AT_ONCE, 4096 // len(pages[order[min(PAGES_AT_ONCE, len(order)) - 1]])))]
        order = order[len(batch) :]
        x, lengths = padded([vectors.rows(pages[i]) for i in batch])
        for i, row, n in zip(batch, model.run(x, lengths)[0], lengths, strict=True):
            results[i] = row[:n]
    return results


def main_text(html: Column, threshold: float = 0.5) -> Column:
    """The main text of a column of web pages: its blocks in page order, one per line.

    Character references are decoded and white space within a block becomes one
    space.  Null, empty and text-free pages give an empty text.
    """
    model = trained()

    @F.arrow_udf(T.StringType())
    def extract(pages: pa.Array) -> pa.Array:
        vectors, texts = Vectors(), []
        for start in range(0, len(pages), PAGES_AT_ONCE):
            blocks = [Blocks(p.as_py() or "").found for p in pages.slice(start, PAGES_AT_ONCE)]
            for page, scores in zip(blocks, label(model, blocks, vectors), strict=True):
                texts.append("\n".join(b.text for b, s in zip(page, scores, strict=True) if s > threshold))
        return pa.array(texts, pa.string())

    return extract(html)


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(id_col, url_col, text, n_chars)`` for every row of ``pages``; repeated rows are extracted one by one.

    Only the named columns are read; an empty table gives an empty result.
    """
    return pages.select(id_col, url_col, main_text(F.col(html_col)).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
