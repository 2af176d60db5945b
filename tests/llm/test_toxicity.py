"""The toxicity classifier: its kernel against plain loops, and accuracy on held-out texts.  All texts and insults are made up."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from breakshot.llm import toxicity as tox

INSULTS = ["blorgface", "snivelwit", "grumpfel", "dölpkopf"]


def likeness(a, b):
    """The kernel by its definition, subsequence by subsequence."""

    def parts(word):
        found = defaultdict(float)
        for places in combinations(range(len(word)), tox.LENGTH):
            if places[-1] - places[0] < tox.SPAN:
                found["".join(word[i] for i in places)] += tox.DECAY ** (places[-1] - places[0] + 1 - tox.LENGTH)
        return found

    def norm(size):
        return sum(x * x for x in parts([chr(i + 100) for i in range(size)]).values()) ** 0.5

    x, y = parts(a), parts(b)
    common = sum(v * y.get(k, 0) for k, v in x.items())
    return min(1.0, common / norm(len(a)) / norm(len(b))) ** 3 if common else 0


def test_likeness_equals_its_definition():
    words = ["moonbeam", "moon-beam", "m.o.o.n.b.e.a.m", "beammoon", "aaaaaaa", "🙂🙂🙂🙂x", "noise", "abc", "", "mooonbeeam"]
    landmarks = tox.Landmarks(["moonbeam", "aaaaa", "🙂🙂🙂🙂"])
    rows, found = landmarks.likeness(words)
    full = np.zeros((len(words), 3))
    full[rows] = found
    assert full == pytest.approx(np.array([[likeness(w, x) for x in ("moonbeam", "aaaaa", "🙂🙂🙂🙂")] for w in words]))
    assert full[0, 0] == 1 and full[1, 0] > 0.3 > full[3, 0]


def test_sentences_and_spelt_out_words():
    texts = pa.array(["One two. Three four", None, "", "he is a n o o b y ok", "a b c", " ".join(["w"] * 3 + ["xy"] * 118)])
    of_text, starts, order, names = tox.sentences(texts)
    assert of_text.tolist() == [2, 0, 0, 1, 1, 3]
    rows = [[names[i] for i in order[a:b]] for a, b in zip(starts, [*starts[1:], len(order)], strict=True)]
    assert rows[:2] == [["one", "two."], ["three", "four"]]
    assert "anooby" in rows[2] and len(rows[2]) == 10 and rows[3] == ["a", "b", "c"] and [len(r) for r in rows[4:]] == [50, 50, 21]
    empty = tox.sentences(pa.array([None, ""], pa.string()))
    assert [len(x) for x in empty] == [2, 0, 0, 0]


def made_up(rng, words, bad):
    text = [" ".join(rng.choices(words, k=rng.randint(4, 12))) + "." for _ in range(rng.randint(2, 12))]
    if bad:
        for _ in range(rng.randint(1, 4)):
            insult = rng.choice(INSULTS)
            insult = rng.choice([insult, insult, insult.upper(), ".".join(insult), insult[:4] + "*" + insult[4:], " ".join(insult)])
            text.insert(rng.randrange(len(text)), f"{rng.choice(words)} {insult} {rng.choice(words)}.")
    return " ".join(text)


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("aeioustrnldm", k=rng.randint(2, 9))) for _ in range(900)]
    bad = [rng.random() < 0.2 for _ in range(900)]
    rows = [(i, made_up(rng, words, b), 1, "x") for i, b in enumerate(bad)]
    odd = [(900, None, 1, "x"), (901, "", 1, "x"), (902, "q" * 300_000, 1, "x"), (None, rows[0][1], 1, "x"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, score int, bad string")
    labels = spark.createDataFrame([(i, int(b)) for i, b in enumerate(bad)] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    found = tox.score(docs, labels).collect()
    assert len(found) == len(rows) + len(odd) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)
    assert len({r.score for r in found if r.doc_id in (900, 901)}) == 1 and len([r for r in found if r.doc_id == 0]) == 3
    held = [r for r in found if r.doc_id is not None and r.doc_id < 900 and zlib.crc32(str(r.doc_id).encode()) % 4 == 2]
    assert held and all(r.held_out for r in held)
    hits = sum(r.predicted == bad[r.doc_id] for r in held)
    assert hits >= 0.97 * len(held)


def test_tables_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "some words here"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.score for r in tox.score(docs, none).collect()} == {0.0}
    assert tox.score(docs.limit(0), none).count() == 0
