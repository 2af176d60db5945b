"""Scoring texts with a hashed maximum-entropy language model.

The model predicts the class of the next word from the words before it (the
previous one, the one before that, and both), by a softmax over classes; within
its class, a word has its smoothed relative frequency.  Classes group words by
their endings.

Every context keeps weights of its own for the classes that followed it, so what
is learned grows with the corpus.  Word counts and weights are tables, joined to
the texts by shuffle, never broadcast.  To keep that cheap, texts are first packed
into blocks that list each of their distinct words once, and weights into parts
by ranges of their keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breakshot.llm.shared import by_size, saved
from breakshot.llm.words import words

CLASSES = 32
SMOOTHING = 0.1
BLOCK_BYTES = 8 << 20
CHUNK_TOKENS = 1 << 17
# Parts of the tables of words and weights: at least so many, and one for each block of a larger corpus.
PARTS = 64
# Odd multipliers that tell the kinds of context apart: one word back, two back, both.
MIXERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
# Context keys have so many bits, above those of a class.
KEY_BITS = 48
BLOCK = "block long, ids array<long>, held_out array<boolean>, sizes array<int>, tokens binary, words array<long>, classes array<tinyint>, uses array<int>"
ASKED = "block long, part int, start int, contexts binary"
ANSWERED = "of_block long, cells binary, weights binary"
WORDS = "part int, words binary, uses binary, classes binary"
USES = "of_block long, start int, uses binary"
GRADIENT = "part int, features binary, seen binary, expected binary"
STEPS = "part int, features binary, steps binary"


def pack(docs: DataFrame, held_out: str) -> DataFrame:
    """Blocks of ``docs(id, text, held_out)``: their words as positions in the block's list of distinct words, in order of hash.

    ``uses`` counts each distinct word in the texts that aren't held out.  Every
    text ends with one more token, the empty word.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, nth = TaskContext.get().partitionId(), 0
        for batch in by_size(batches, "text", BLOCK_BYTES):
            sizes, order, distinct = words(pa.compute.ascii_lower(batch.column("text")))
            names = [*(w.encode() for w in distinct.to_pylist()), b""]
            hashes = np.array([xxhash.xxh64_intdigest(w) for w in names], np.uint64)
            by_hash = np.argsort(hashes)
            place = np.empty(len(names), np.uint32)
            place[by_hash] = np.arange(len(names))
            tokens = place[np.insert(order, np.cumsum(sizes), len(names) - 1)]
            held = batch.column(held_out).to_numpy(zero_copy_only=False).astype(bool)
            uses = np.bincount(tokens[np.repeat(~held, sizes + 1)], minlength=len(names))
            classes = np.array([xxhash.xxh32_intdigest(w[-2:]) % CLASSES for w in names], np.int8)[by_hash]
            row = ((part << 32) + nth, batch.column("id").to_pylist(), held.tolist(), (sizes + 1).tolist(),
                   zstandard.compress(tokens.tobytes(), 1), hashes[by_hash].view(np.int64), classes, uses)
            types = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int8()), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names=[c.split()[0] for c in BLOCK.split(", ")])
            nth += 1

    return docs.mapInArrow(run, BLOCK)


def contexts(tokens: np.ndarray, hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, in order, of the words that can stand before a token, and which of them do (kinds x tokens).

    A key is a hash above 5 bits left free for a class.  Where a text has no word
    that far back, its beginning stands in.
    """
    nth = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    n = len(hashes)
    single = [np.append(hashes.view(np.uint64), np.uint64(back)) * MIXERS[back - 1] for back in (1, 2)]
    one, two = (np.where(nth >= back, np.roll(tokens, back), n) for back in (1, 2))
    both = (single[0][one] ^ single[1][two]) * MIXERS[2]
    distinct, place = np.unique(np.concatenate([*single, both]) >> np.uint64(64 - KEY_BITS) & ~np.uint64(CLASSES - 1), return_inverse=True)
    place = place.astype(np.uint32)
    return distinct, np.stack([place[one], place[two + n + 1], place[2 * (n + 1) :]])


def values(block: pa.RecordBatch | pa.Table, column: str) -> np.ndarray:
    """The list that a single block holds in ``column``."""
    return pa.concat_arrays([block.column(column)] if isinstance(block, pa.RecordBatch) else block.column(column).chunks).flatten().to_numpy(zero_copy_only=False)


def opened(block: pa.RecordBatch | pa.Table, learning: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tokens, text sizes, word hashes and word classes of a block; if ``learning``, of its texts that aren't held out."""
    tokens = np.frombuffer(zstandard.decompress(block.column("tokens")[0].as_py()), np.uint32)
    sizes, hashes, classes = (values(block, c).astype(np.int64) for c in ("sizes", "words", "classes"))
    if learning:
        texts = ~values(block, "held_out").astype(bool)
        tokens, sizes = tokens[np.repeat(texts, sizes)], sizes[texts]
        used = np.zeros(len(hashes), bool)
        used[tokens] = True
        tokens = (np.cumsum(used) - 1).astype(np.uint32)[tokens]
        hashes, classes = hashes[used], classes[used]
    return tokens, sizes, hashes, classes


def packed(numbers: np.ndarray) -> bytes:
    """An array in little room: whole numbers, which must be in order, as differences, others with 8 significant bits; each byte of all numbers together."""
    if numbers.dtype.kind == "u":
        numbers = np.diff(numbers, prepend=numbers.dtype.type(0))
    else:
        numbers = ((numbers.view(np.uint32) + np.uint32(1 << 15)) >> np.uint32(16)).astype(np.uint16)
    return zstandard.compress(numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes(), 1)


def unpacked(content: bytes, kind: type) -> np.ndarray:
    """The array that ``packed`` made ``content`` from."""
    stored = np.dtype(kind if np.dtype(kind).kind == "u" else np.uint16)
    numbers = np.ascontiguousarray(np.frombuffer(zstandard.decompress(content), np.uint8).reshape(stored.itemsize, -1).T).view(stored).ravel()
    return np.cumsum(numbers, dtype=kind) if stored == kind else (numbers.astype(np.uint32) << np.uint32(16)).view(kind)


def arrays(table: pa.Table, column: str, kind: type) -> list[np.ndarray]:
    """The binary values of ``column`` as arrays of numbers."""
    return [unpacked(v.as_buffer(), kind) for v in table.column(column)]


def record(schema: str, columns: list) -> pa.RecordBatch:
    """Rows of ``schema`` from lists of numbers and arrays; arrays become binary values."""
    types = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array([packed(v) for v in c] if t == "binary" else c, types[t]) for c, (_, t) in zip(columns, fields, strict=True)], names=[n for n, _ in fields])


def cuts(keys: np.ndarray, parts: int, bits: int = KEY_BITS) -> np.ndarray:
    """Where each part of the key range begins and ends in sorted ``keys``."""
    bounds = np.array([(i << bits) // parts for i in range(parts)], np.uint64)
    return np.append(np.searchsorted(keys, bounds), len(keys))


def added(features: np.ndarray, *numbers: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct features in order, and the sums of their ``numbers``."""
    if not len(features):
        return features, *numbers
    order = np.argsort(features, kind="stable")
    features = features[order]
    first = np.flatnonzero(np.append(True, features[1:] != features[:-1]))
    return features[first], *(np.add.reduceat(x[order], first) for x in numbers)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of all batches, each as a batch of its own."""
    return (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows))


def question(block: int, keys: np.ndarray, parts: int, bits: int) -> pa.RecordBatch:
    """What a block asks each part of a table about its sorted ``keys``."""
    ends = cuts(keys, parts, bits)
    full = np.flatnonzero(np.diff(ends))
    return record(ASKED, [[block] * len(full), full, ends[full], [keys[ends[i] : ends[i + 1]] for i in full]])


def word_counts(blocks: DataFrame, parts: int) -> DataFrame:
    """How often each word is used in learning texts, and its class; one row for each part of the words."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            found = [values(row, c).view(t) for c, t in (("words", np.uint64), ("uses", np.uint32), ("classes", np.uint8))]
            ends = cuts(found[0], parts, 64)
            full = np.flatnonzero(np.diff(ends))
            yield record(WORDS, [full, *([x[ends[i] : ends[i + 1]] for i in full] for x in found)])

    def merge(key: tuple, rows: pa.Table) -> pa.Table:
        names, uses, classes = (np.concatenate(arrays(rows, c, t)) for c, t in (("words", np.uint64), ("uses", np.uint32), ("classes", np.uint8)))
        distinct, total = added(names, uses.astype(np.uint64))
        first = np.unique(names, return_index=True)[1]
        return pa.Table.from_batches([record(WORDS, [[key[0].as_py()], [distinct], [total], [classes[first]]])])

    return blocks.select("words", "uses", "classes").mapInArrow(tally, WORDS).groupBy("part").applyInArrow(merge, WORDS)


def class_totals(counts: DataFrame) -> np.ndarray:
    """Uses of all words of each class, and how many different ones are used."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            table = pa.Table.from_batches([row])
            uses, classes = arrays(table, "uses", np.uint64)[0], arrays(table, "classes", np.uint8)[0]
            sums = [np.bincount(classes, x, CLASSES).astype(np.int64) for x in (uses, uses > 0)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (np.arange(CLASSES), *sums)], names=["class", "c", "v"])

    out = np.zeros((2, CLASSES))
    for row in counts.mapInArrow(total, "class long, c long, v long").groupBy("class").agg(F.sum("c").alias("c"), F.sum("v").alias("v")).collect():
        out[:, row["class"]] = row.c, row.v
    return out


def uses_of(blocks: DataFrame, counts: DataFrame, parts: int) -> DataFrame:
    """The ``word_counts`` of all words of ``blocks``, for runs of the block's list of words."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            yield question(row.column("block")[0].as_py(), values(row, "words").view(np.uint64), parts, 64)

    def answer(asked: pa.Table, counted: pa.Table) -> pa.Table:
        (names,), (uses,) = arrays(counted, "words", np.uint64), arrays(counted, "uses", np.uint64)
        found = [uses[np.searchsorted(names, wanted)] for wanted in arrays(asked, "contexts", np.uint64)]
        return pa.Table.from_batches([record(USES, [asked.column("block").to_pylist(), asked.column("start").to_pylist(), found])])

    asked = blocks.select("block", "words").mapInArrow(ask, ASKED)
    return asked.groupBy("part").cogroup(counts.groupBy("part")).applyInArrow(answer, USES)


def weights_of(blocks: DataFrame, steps: DataFrame, parts: int, learning: bool = False) -> DataFrame:
    """The weights of all contexts in ``blocks``; if ``learning``, in their texts that aren't held out.

    A weight is the sum of its ``steps``.  It comes with its cell in a table of the
    block's distinct contexts, in order, by classes.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            tokens, sizes, hashes, _ = opened(row, learning)
            yield question(row.column("block")[0].as_py(), contexts(tokens, hashes, sizes)[0], parts, KEY_BITS)

    def answer(asked: pa.Table, learnt: pa.Table) -> pa.Table:
        cells, found = [], []
        if asked.num_rows and learnt.num_rows:
            features, weights = added(*(np.concatenate(arrays(learnt, c, t)) for c, t in (("features", np.uint64), ("steps", np.float32))))
            for start, wanted in zip(asked.column("start").to_pylist(), arrays(asked, "contexts", np.uint64), strict=True):
                low = np.searchsorted(features, wanted)
                sizes = np.searchsorted(features, wanted | np.uint64(CLASSES - 1), "right") - low
                at = np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)
                cells.append((np.repeat(np.arange(start, start + len(wanted)), sizes) * CLASSES + (features[at] & np.uint64(CLASSES - 1)).astype(np.int64)).astype(np.uint32))
                found.append(weights[at])
        return pa.Table.from_batches([record(ANSWERED, [asked.column("block").to_pylist()[: len(cells)], cells, found])])

    asked = blocks.select("block", "held_out", "sizes", "tokens", "words", "classes").mapInArrow(ask, ASKED)
    return asked.groupBy("part").cogroup(steps.groupBy("part")).applyInArrow(answer, ANSWERED)


def filled(answers: pa.Table, contexts: int) -> np.ndarray:
    """Weights (contexts x classes) of a block; those never learned are 0."""
    table = np.zeros((contexts, CLASSES), np.float32)
    for cells, weights in zip(arrays(answers, "cells", np.uint32), arrays(answers, "weights", np.float32), strict=True):
        table.ravel()[cells] = weights
    return table


def probabilities(table: np.ndarray, places: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Class probabilities (tokens x classes) for tokens whose contexts lie at ``places`` (kinds x tokens) of ``table``."""
    total = table[places[0]]
    for column in places[1:]:
        total += table[column]
    total += bias
    np.exp(total, out=total)
    total /= total.sum(1, keepdims=True)
    return total


def alike(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens with the same contexts taken together: their ``places`` (kinds x groups), and how many tokens each group has."""
    places = places[:, np.argsort(places[0].astype(np.uint64) << np.uint64(32) | places[1])]
    first = np.flatnonzero(np.append(True, (places[:, 1:] != places[:, :-1]).any(0)))
    return places[:, first], np.diff(np.append(first, places.shape[1]))


def share(blocks: DataFrame, nth: int, shares: int) -> DataFrame:
    """The ``nth`` of so many equal shares of the blocks."""
    # A block's number is that of its partition, shifted, and its own there.
    return blocks.filter((F.shiftright("block", 32) + F.col("block")) % shares == nth)


def train(blocks: DataFrame, bias: np.ndarray, parts: int, turns: int) -> DataFrame:
    """Fit the weights of all contexts in ``turns`` distributed updates, each on its own share of the blocks.

    Returns the steps of all updates.  The gradient of the log-likelihood compares
    how often a class followed a context with how often the weights expected it to.
    Each weight moves by the ratio of both, on a log scale, which needs no learning
    rate: common contexts don't overshoot and rare ones, held back by ``prior``,
    don't run away.
    """
    prior = 5.0

    def compare(block: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, sizes, hashes, classes = opened(block, learning=True)
        distinct, places = contexts(tokens, hashes, sizes)
        actual = classes[tokens]
        table = filled(answers, len(distinct))
        seen = np.bincount((places * np.int64(CLASSES) + actual).ravel(), minlength=table.size).astype(np.float32)
        expected = np.zeros_like(table)
        groups, uses = alike(places) if len(tokens) else (places, np.zeros(0))
        for start in range(0, len(uses), CHUNK_TOKENS):
            some = groups[:, start : start + CHUNK_TOKENS]
            p = probabilities(table, some, bias) * uses[start : start + CHUNK_TOKENS, None].astype(np.float32)
            for column in some:
                order = np.argsort(column)
                present = column[order]
                first = np.flatnonzero(np.append(True, present[1:] != present[:-1]))
                expected[present[first]] += p[order] if len(first) == len(order) else np.add.reduceat(p[order], first, axis=0)
        cells = np.flatnonzero((seen > 0) | (table.ravel() != 0))
        features = distinct[cells // CLASSES] | (cells % CLASSES).astype(np.uint64)
        ends = cuts(features, parts)
        full = np.flatnonzero(np.diff(ends))
        pieces = [[x[ends[i] : ends[i + 1]] for i in full] for x in (features, seen[cells], expected.ravel()[cells])]
        return pa.Table.from_batches([record(GRADIENT, [full, *pieces])])

    def step(key: tuple, rows: pa.Table) -> pa.Table:
        features, seen, expected = added(*(np.concatenate(arrays(rows, c, t)) for c, t in (("features", np.uint64), ("seen", np.float32), ("expected", np.float32))))
        moved = (np.log((seen + prior) / (expected + prior)) / 2).astype(np.float32)
        return pa.Table.from_batches([record(STEPS, [[key[0].as_py()], [features], [moved]])])

    steps = blocks.sparkSession.createDataFrame([], STEPS)
    for turn in range(turns):
        texts = share(blocks, turn, turns).select("block", "held_out", "sizes", "tokens", "words", "classes")
        answers = weights_of(texts, steps, parts, learning=True) if turn else blocks.sparkSession.createDataFrame([], ANSWERED)
        gradient = texts.groupBy("block").cogroup(answers.groupBy("of_block")).applyInArrow(compare, GRADIENT)
        steps = steps.union(saved(gradient.groupBy("part").applyInArrow(step, STEPS)))
    return steps


def score(
    docs: DataFrame, held_out: str = "crc32(cast(doc_id as string)) % 10 = 0", turns: int = 6, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Log10 probabilities of every text of ``docs``, learned from those where ``held_out`` isn't true.

    Texts are lower-cased (A-Z) and split at ASCII white space; each ends with one
    more token.  The result has ``(id_col, held_out, n_tokens, n_known,
    train_tokens, base_score, score)``: ``n_known`` tokens occur in the learning
    texts, ``base_score`` is that of smoothed word frequencies alone and ``score``
    that of the model.  A null text is an empty one; a null id is learned from;
    rows that repeat an id are scored one by one; an empty table gives an empty
    result.  Ids are whole numbers; only the id and text are read.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"))
    blocks = saved(pack(rows, "held_out"))
    parts = max(PARTS, blocks.count())
    counts = saved(word_counts(blocks, parts))
    of_class = class_totals(counts)
    n, v = of_class.sum(1)
    bias = np.log((of_class[0] + SMOOTHING) / (n + SMOOTHING * CLASSES)).astype(np.float32)
    steps = train(blocks, bias, parts, turns)

    def rate(left: pa.Table, right: pa.Table) -> pa.Table:
        tokens, sizes, hashes, classes = opened(left)
        counted, answers = right.filter(pa.compute.is_valid(right["uses"])), right.filter(pa.compute.is_valid(right["cells"]))
        c = np.zeros(len(hashes))
        for start, uses in zip(counted.column("start").to_pylist(), arrays(counted, "uses", np.uint64), strict=True):
            c[start : start + len(uses)] = uses
        base = np.log10((c + SMOOTHING) / (n + SMOOTHING * (v + 1)))
        inside = np.log10((c + SMOOTHING) / (of_class[0] + SMOOTHING * (of_class[1] + 1))[classes])
        of_tokens = inside[tokens]
        distinct, places = contexts(tokens, hashes, sizes)
        table = filled(answers, len(distinct))
        for start in range(0, len(tokens), CHUNK_TOKENS):
            some = slice(start, start + CHUNK_TOKENS)
            p = probabilities(table, places[:, some], bias)
            of_tokens[some] += np.log10(p[np.arange(len(p)), classes[tokens[some]]])
        starts = np.cumsum(sizes) - sizes
        sums = [np.add.reduceat(x, starts) for x in ((c > 0)[tokens].astype(np.int64), base[tokens], of_tokens)]
        ids = pa.concat_arrays(left.column("ids").chunks).flatten()
        return pa.table([ids, pa.array(values(left, "held_out").astype(bool)), pa.array(sizes), pa.array(sums[0]),
                         pa.array(np.full(len(sizes), int(n))), pa.array(sums[1]), pa.array(sums[2])], names=[id_col, *(x.split()[0] for x in result.split(", "))])

    result = "held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"

    def scored(mine: DataFrame) -> DataFrame:
        texts = mine.select("block", "ids", "held_out", "sizes", "tokens", "words", "classes")
        known = uses_of(mine, counts, parts).unionByName(weights_of(mine, steps, parts), allowMissingColumns=True)
        return saved(texts.groupBy("block").cogroup(known.groupBy("of_block")).applyInArrow(rate, f"`{id_col}` long, {result}"))

    # Share by share: what the blocks ask and are told takes far more room than their scores.
    return reduce(DataFrame.union, [scored(share(blocks, nth, turns)) for nth in range(turns)])
