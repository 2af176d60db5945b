"""Toxicity of texts by a support vector machine on string subsequences.

Two words are alike if they share subsequences of characters; gaps count less the
wider they are.  So an insult is still recognised with characters put in, left out
or spaced apart.  A word is described by its likeness to landmark words (Nyström's
method), a sentence by the sum over its words.  A linear machine, trained on
sentences of labelled texts, rates each sentence, and a text gets the probability
that fits the ratings of its sentences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from breakshot.llm.quality_classifier import fit
from breakshot.llm.shared import by_size, saved
from breakshot.llm.words import words

# Subsequences have so many characters and span at most so many; each character skipped costs the factor.
LENGTH, SPAN, DECAY = 4, 8, 0.7
SHAPES = [(0, *rest) for rest in combinations(range(1, SPAN), LENGTH - 1)]
SHAPE_WEIGHTS = np.array([DECAY ** (shape[-1] + 1 - LENGTH) for shape in SHAPES])
MIXERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)
FILTER_BITS = 20
PIECE_BYTES = 4 << 20
# Words are compared in groups of this many; longer ones than UNIT characters in overlapping pieces.
GROUP, UNIT = 4096, 32
# A sentence ends with a word that matches, or after so many words.
SENTENCE_END, SENTENCE_WORDS = r"[.!?…。]['\")\]]*$", 50
SPACES = "[ \\t-\\r]+"


def reach(sizes: np.ndarray) -> np.ndarray:
    """The norm of a string's vector of subsequences, by its length, as if none repeated."""
    room = np.maximum(sizes[:, None] - np.array([shape[-1] for shape in SHAPES]), 0)
    return np.sqrt(np.maximum(room @ SHAPE_WEIGHTS**2, 1e-9))


def subsequences(units: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Owner and key of every subsequence of ``units``, shape by shape, and the shape's weight."""
    sizes = np.fromiter(map(len, units), np.int64, len(units))
    text = np.frombuffer("".join(units).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    owners = np.repeat(np.arange(len(units)), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(text))
    mixed = text * MIXERS[:, None]
    span, starts = 0, np.arange(len(text))
    for shape, weight in sorted(zip(SHAPES, SHAPE_WEIGHTS, strict=True), key=lambda x: x[0][-1]):
        if shape[-1] > span:
            span, starts = shape[-1], starts[left[starts] > shape[-1]]
        keys = mixed[0][starts]
        for row, shift in zip(mixed[1:], shape[1:], strict=True):
            keys ^= row[starts + shift]
        yield owners[starts], keys, weight


class Landmarks:
    """Words that others are compared with, as a sorted table of their subsequences."""

    def __init__(self, names: list[str]) -> None:
        self.size = len(names)
        found = list(subsequences(names))
        owners, keys = (np.concatenate([f[i] for f in found]) for i in (0, 1))
        weights = np.repeat([f[2] for f in found], [len(f[0]) for f in found])
        order = np.argsort(keys, kind="stable")
        self.keys, first = np.unique(keys[order], return_index=True)
        self.ends = np.append(first, len(keys))
        self.owners = owners[order]
        self.weights = (weights / reach(np.fromiter(map(len, names), np.int64, len(names)))[owners])[order]
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[self.keys >> np.uint64(64 - FILTER_BITS)] = True

    def likeness(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``units`` share subsequences with landmarks, and how alike those are to each landmark, from 0 to 1."""
        cells, amounts = [], []
        for owners, keys, weight in subsequences(units):
            some = np.flatnonzero(self.maybe[keys >> np.uint64(64 - FILTER_BITS)])
            keys = keys[some]
            nth = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            same = self.keys[nth] == keys
            nth, some = nth[same], some[same]
            sizes = self.ends[nth + 1] - self.ends[nth]
            at = np.arange(sizes.sum()) + np.repeat(self.ends[nth] - np.cumsum(sizes) + sizes, sizes)
            cells.append(np.repeat(owners[some], sizes) * self.size + self.owners[at])
            amounts.append(self.weights[at] * weight)
        total = np.bincount(np.concatenate(cells), np.concatenate(amounts), len(units) * self.size).reshape(-1, self.size)
        some = np.flatnonzero(total.max(1) > 0)
        sizes = np.fromiter((len(units[i]) for i in some), np.int64, len(some))
        alike = np.minimum(total[some] / reach(sizes)[:, None], 1)
        # Cubed, so that a few common parts count little.
        return some, alike * alike * alike

    def sums(self, names: list[str], directions: np.ndarray) -> np.ndarray:
        """``likeness`` times ``directions`` for each name; a long name is the sum of overlapping pieces."""
        counts = np.fromiter((1 if len(n) <= UNIT else -(-(len(n) - SPAN) // (UNIT - SPAN)) for n in names), np.int64, len(names))
        pieces = names if len(names) == counts.sum() else [n[k * (UNIT - SPAN) : k * (UNIT - SPAN) + UNIT] for n, c in zip(names, counts.tolist(), strict=True) for k in range(c)]
        rated = np.zeros((len(pieces), directions.shape[1]))
        for i in range(0, len(pieces), GROUP):
            some, alike = self.likeness(pieces[i : i + GROUP])
            rated[i + some] = alike @ directions
        return np.add.reduceat(rated, np.cumsum(counts) - counts)


def sentences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
    """Number of sentences of each text, where each sentence starts, and the words of all texts as positions in a list.

    Four or more words in a row that are single characters count as one more word, spelt together.
    """
    counts, order, distinct = words(pc.utf8_lower(texts.fill_null("")))
    names = distinct.to_pylist()
    ending = pc.match_substring_regex(distinct, SENTENCE_END).to_numpy(zero_copy_only=False).astype(bool)
    single = pc.equal(pc.utf8_length(distinct), 1).to_numpy(zero_copy_only=False).astype(bool)[order]
    begins = np.cumsum(counts) - counts
    new_text = np.zeros(len(order) + 1, bool)
    new_text[begins] = True
    edge = np.flatnonzero(np.diff(np.r_[False, single, False]) | (new_text & np.r_[single, False] & np.r_[False, single]))
    runs = [(a, b) for a, b in zip(edge[:-1].tolist(), edge[1:].tolist(), strict=True) if b - a >= LENGTH and single[a]]
    new = new_text[:-1] | np.r_[False, ending[order[:-1]]] if len(order) else new_text[:-1]
    starts = np.flatnonzero(new)
    sizes = np.diff(np.r_[starts, len(order)])
    pieces = -(-sizes // SENTENCE_WORDS)
    starts = np.repeat(starts, pieces) + SENTENCE_WORDS * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    of_text = np.diff(np.searchsorted(starts, np.r_[begins, len(order)]))
    if runs:
        joined = ["".join(names[i] for i in order[a:b]) for a, b in runs]
        places = np.array([a for a, _ in runs]) + 1
        order = np.insert(order, places, np.arange(len(names), len(names) + len(joined)))
        starts = starts + np.searchsorted(places, starts, "right")
        names += joined
    return of_text, starts, order, names


def pieces(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in slices of bounded size."""
    return (b.column("text") for b in by_size(iter([pa.RecordBatch.from_arrays([texts], names=["text"])]), "text", PIECE_BYTES))


@dataclass(frozen=True)
class Machine:
    """Rates sentences: ``weights`` for the likeness to each landmark, and what a sentence without any gets."""

    landmarks: Landmarks
    weights: np.ndarray

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """For each text its highest sentence rating, the sum of all positive ones and its number of sentences (two on a log scale)."""
        return np.concatenate([self.rated(piece) for piece in pieces(texts)]) if len(texts) else np.zeros((0, 3))

    def rated(self, texts: pa.Array) -> np.ndarray:
        """The ``evidence`` of a few texts."""
        of_text, starts, order, names = sentences(texts)
        out = np.zeros((len(texts), 3))
        if len(order):
            rating = np.add.reduceat(self.landmarks.sums(names, self.weights[:, None])[order, 0], starts)
            full = np.flatnonzero(of_text)
            first = (np.cumsum(of_text) - of_text)[full]
            out[full] = np.stack([np.maximum.reduceat(rating, first), np.log1p(np.add.reduceat(np.maximum(rating - 0.05, 0), first)), np.log1p(of_text[full])], 1)
        return out


def separate(x: np.ndarray, toxic: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, by Newton's method."""
    sign = np.where(toxic, 1.0, -1.0)
    share = np.where(toxic, 1 / max(toxic.sum(), 1), 1 / max((~toxic).sum(), 1)) * len(x) / 2
    penalty = ridge * np.eye(x.shape[1] + 1)
    penalty[-1, -1] = 1e-3
    w = np.zeros(len(penalty))
    for _ in range(steps):
        curve, pull = penalty.copy(), -penalty @ w
        for start in range(0, len(x), GROUP):
            some = slice(start, start + GROUP)
            rows = np.c_[x[some].astype(float), np.ones(len(x[some]))]
            margin = 1 - sign[some] * (rows @ w)
            inside = margin > 0
            active = rows[inside] * share[some][inside, None]
            curve += active.T @ rows[inside]
            pull += active.T @ (sign[some] * margin)[inside]
        step = np.linalg.solve(curve, pull)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return w[:-1]


def landmark_words(sample: DataFrame, most: int) -> list[str]:
    """The words that tell toxic texts of ``sample(body, bad)`` best from others."""
    word = F.explode(F.array_distinct(F.split(F.lower("body"), SPACES))).alias("word")
    n = sample.agg(F.greatest(F.count_if("bad"), F.lit(1)).alias("bad"), F.greatest(F.count_if(~F.col("bad")), F.lit(1)).alias("rest")).first()
    uses = sample.select("bad", word).filter(F.length("word").between(LENGTH, UNIT)).groupBy("word").agg(F.count_if("bad").alias("b"), F.count_if(~F.col("bad")).alias("r"))
    contrast = (F.col("b") / n.bad - F.col("r") / n.rest) / F.sqrt(F.col("b") + F.col("r") + 3)
    return [r.word for r in uses.orderBy(contrast.desc(), "word").limit(most).collect()]


def train(sample: DataFrame, landmarks: int, texts: int, per_text: int) -> Machine | None:
    """Fit on at most ``per_text`` sentences, evenly spaced, of at most ``texts`` texts of each kind in ``sample(key, body, bad)``."""
    names = landmark_words(sample, landmarks)
    if not names:
        return None
    table = Landmarks(names)
    values, vectors = np.linalg.eigh(table.likeness(names)[1])
    # Likeness in these directions is the inner product that the machine needs.
    root = vectors / np.sqrt(np.maximum(values, 1e-2)) @ vectors.T

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "body", PIECE_BYTES):
            of_text, starts, order, found = sentences(batch.column("body"))
            if not len(order):
                continue
            used = table.sums(found, root).astype(np.float32)
            ends = np.r_[starts[1:], len(order)]
            chosen = np.concatenate([b + np.unique(np.linspace(0, n - 1, min(n, per_text)).astype(int)) for b, n in zip(np.cumsum(of_text) - of_text, of_text, strict=True) if n])
            rows = [used[order[starts[i] : ends[i]]].sum(0).astype(np.float16).tobytes() for i in chosen]
            bad = np.repeat(batch.column("bad").to_numpy(zero_copy_only=False).astype(bool), of_text)[chosen]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), pa.array(bad)], names=["x", "bad"])

    kinds = [sample.filter(c).orderBy("key").limit(texts).select("body", "bad") for c in ("bad", "not bad")]
    rows = kinds[0].unionByName(kinds[1]).mapInArrow(describe, "x binary, bad boolean").toArrow()
    bad = rows.column("bad").to_numpy().astype(bool)
    if bad.all() or not bad.any():
        return None
    x = np.concatenate([np.frombuffer(b"".join(chunk.to_pylist()), np.float16) for chunk in rows.column("x").chunks]).reshape(len(bad), -1)
    return Machine(table, root @ separate(x, bad))


def score(
    docs: DataFrame, labels: DataFrame, held_out: str = "crc32(cast(doc_id as string)) % 4 = 2", threshold: float = 0.3,
    max_labels: int = 20_000, landmarks: int = 192, texts: int = 1500, per_text: int = 30, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``(id_col, held_out, score, predicted)`` of every row of ``docs``: the probability that its text is toxic, and whether that reaches ``threshold``.

    Labels are learned from rows where ``held_out`` isn't true, at most ``max_labels``
    of them: those with the smallest hashes of their id.  ``train`` explains the
    other bounds, which also concern learning only.  Nothing but a text itself enters its score.

    A null text counts as an empty one, which gets a score like any other.  Rows with
    a null id are scored but not learned from; repeated rows get the same score.
    Without toxic and clean labels every text has the same score.  An empty table
    gives an empty result.
    """
    held = F.coalesce(F.expr(held_out), F.lit(False))
    known = labels.filter(F.col("toxic").isin(0, 1) & ~held).groupBy(F.col(id_col).alias("key")).agg((F.max("toxic") == 1).alias("bad"))
    chosen = known.orderBy(F.xxhash64("key"), "key").limit(max_labels)
    texts_of = docs.select(F.col(id_col).alias("key"), F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    sample = saved(texts_of.join(F.broadcast(chosen), "key").select(F.xxhash64("key").alias("key"), "body", "bad"))
    machine = train(sample, landmarks, texts, per_text)
    if machine is None:
        rate = sample.agg(F.coalesce(F.avg(F.col("bad").cast("double")), F.lit(0.0)).alias("rate")).first().rate
        probability = F.lit(rate)
    else:
        probability = probabilities(sample, machine)(F.coalesce(F.col(text_col), F.lit("")))
    scored = docs.select(F.col(id_col), held.alias("held_out"), probability.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def probabilities(sample: DataFrame, machine: Machine) -> Column:
    """A function of a text column that turns the machine's ratings into probabilities, fitted on ``sample``."""

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def measure(bodies: pa.Array) -> pa.Array:
        return pa.array(machine.evidence(bodies).tolist(), pa.list_(pa.float64()))

    rows = sample.select(measure("body").alias("x"), "bad").toPandas()
    model = fit(np.array(rows.x.tolist()), rows.bad.to_numpy(float))

    @F.arrow_udf(T.DoubleType())
    def rate(bodies: pa.Array) -> pa.Array:
        return pa.array(model.probability(machine.evidence(bodies)))

    return rate
