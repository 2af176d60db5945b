"""The filter audit against plain loops over every order.  All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from breakshot.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FIELDS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def fails(rows, i):
    doc_id, text, _ = rows[i]
    text = text or ""
    words = WORD.findall(text)
    found = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": doc_id is not None and any((t or "") == text and d is not None and d < doc_id for d, t, _ in rows),
    }
    return {k for k, v in found.items() if v}


def expected(rows, labels):
    groups = Counter()
    for i, (doc_id, _, source) in enumerate(rows):
        quality, toxic = labels.get(doc_id, (None, None))
        groups[source or "", frozenset(fails(rows, i)), quality == 1, toxic == 1] += 1
    out, shapley = {}, Counter()
    for part in {g[0] for g in groups}:
        own = [(failed, good, toxic, n) for (p, failed, good, toxic), n in groups.items() if p == part]
        for order in permutations("ABCDE"):
            for k, f in enumerate(order):
                before = set(order[:k])
                removed = [g for g in own if f in g[0] and not g[0] & before]
                out[part, "".join(order), k + 1] = [
                    sum(g[3] for g in own if not g[0] & {*before, f}), sum(g[3] for g in removed), sum(g[3] for g in own if f in g[0] and g[0] & before),
                    sum(g[3] for g in own if g[0] == {f}), sum(g[3] for g in removed if g[1]), sum(g[3] for g in removed if g[2])]
                shapley[part, f] += out[part, "".join(order), k + 1][1]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_audit_equals_plain_loops(spark):
    rng = random.Random(9)
    words = [a + b for a in "bcdfgh" for b in ("am", "en", "io", "ur", "É", "Ab")]
    texts = [None, "", "", " \n", "ONE TWO", "a # b", "x" * 200_000]
    for _ in range(120):
        text = " ".join(rng.sample(words * 3, rng.choice([8, 49, 50, 80])))
        texts += [text + rng.choice(["", "", " $", " |"])] * rng.choice([1, 1, 2, 5])
    rows = [(i * 7 % 1009, t, rng.choice(["hot", "hot", "hot", "b", "", None])) for i, t in enumerate(texts)]
    rows += [rows[9], rows[9], (None, texts[20], "b"), (None, None, None)]
    labels = {r[0]: (rng.choice([0, 1, None]), rng.choice([0, 1])) for r in rows if r[0] is not None and rng.random() < 0.6}
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, source string, good int, failed string")
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    found = {(r.part, r.filter_order, r.step): tuple(r[f] for f in FIELDS) for r in filter_audit.audit(docs, marks).collect()}
    assert found == expected(rows, labels)
    assert filter_audit.audit(docs.limit(0), marks).count() == 0


def test_other_filters_can_be_named(spark):
    """Two conditions of the caller's own."""
    docs = spark.createDataFrame([(1, "a b", "s"), (2, "a b c", "s"), (3, "a", "s")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = filter_audit.audit(docs, labels, {"X": "n_words > 1", "Y": "n_words > 2"}).collect()
    assert {(r.filter_order, r.step, r.removed, r.redundant, r.kept) for r in rows} == {("XY", 1, 2, 0, 1), ("XY", 2, 0, 1, 1), ("YX", 1, 1, 0, 2), ("YX", 2, 1, 1, 1)}
