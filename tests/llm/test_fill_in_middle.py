"""Fill-in-the-middle against a plain model, and its boundary set against a list.  All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from breakshot.llm import fill_in_middle as fim

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(doc_id, text):
    text = text or ""
    tokens = TOKEN.findall(text)
    digest = sha(f"42:{'' if doc_id is None else doc_id}")
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    first, last = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    pieces = ["".join(x) for x in (tokens[:first], tokens[first:last], tokens[last:])]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    prefix, middle, suffix = pieces
    if h[3] % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_output_equals_a_plain_model_and_restores(spark):
    rng = random.Random(5)
    odd = [None, "", " ", " \t\n", "a", " a", "a ", "é b \x1c c", "x <S y", "a <M> b", "🙂 🙂\n\n🙂  ", "< P> <S"]
    long = " ".join(rng.choices(["Ünder", "a", "the", "🙂"], k=60_000))
    texts = odd * 12 + [" ".join(rng.choices(["é", "word", "\n", "x y"], k=rng.randint(1, 90))) for _ in range(150)] + [long] * 6
    rows = [(i, t, "clash", 7) for i, t in enumerate(texts)] + [(3, "same id", "clash", 7), (3, "same id", "clash", 7), (None, "no id", "clash", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int")
    filled = fim.fill_in_middle(docs)
    found = sorted(((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in filled.collect()), key=repr)
    assert found == sorted(((i, *expected(i, t)) for i, t, *_ in rows), key=repr)
    assert {r[2] for r in found} == {"plain", "spm", "psm"}
    texts_of = fim.digests(filled).select("doc_id", "restored_sha256").collect()
    assert sorted(map(repr, map(tuple, texts_of))) == sorted(repr((i, sha(t or ""))) for i, t, *_ in rows)
    assert fim.digests(fim.fill_in_middle(docs.limit(0))).count() == 0


@pytest.mark.parametrize("offsets", [
    np.arange(5, 200_000, 9), np.arange(0, 300_000), np.arange(3, 140_000, 31), np.array([0]), np.array([65_535, 65_536, 1 << 33]),
    np.unique(np.r_[np.arange(70_000, 71_000), np.arange(71_500, 90_000, 2), np.arange(131_072, 131_080)]),
])
def test_boundary_set_selects_by_rank(offsets):
    found = fim.BoundarySet(offsets)
    ranks = range(len(offsets)) if len(offsets) < 100 else [0, 1, len(offsets) - 1, *range(0, len(offsets), 997)]
    assert [found.select(r) for r in ranks] == [int(offsets[r]) for r in ranks]


def test_every_kind_of_container_is_used():
    kinds = [type(fim.smallest(x)) for x in (np.arange(0, 900, 3), np.arange(0, 60_000, 4), np.arange(100, 50_000))]
    assert kinds == [fim.ArrayContainer, fim.BitmapContainer, fim.RunContainer]
