"""Training-data operators against brute force, round trips and held-out rows.  All texts are made up."""

from __future__ import annotations

import json
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from breakshot.llm import bpe, html_blocks, html_text, jobs, language_model, mixing, neighbours, quality_classifier, quality_rules, simhash, token_files, tool_calls
from breakshot.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, component_id string, kept int, size string"


def made_up_docs(seed=1, n=160):
    """Texts with near and exact copies, odd white space, nulls and special tokens; extra columns have clashing names."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("aeioustrnl", k=rng.randint(1, 7))) for _ in range(400)] + ["the", "of", "and", "to"] * 25
    rows = [None, "", " \t\n", "a", "Éa  <|endoftext|> b\n\nb ", "x y 🙂 \x1c", "<|endoftext|><|endoftext|>", "aaaa aaaaaaa"]
    while len(rows) < n:
        text = " ".join(rng.choices(words, k=rng.choice([5, 60, 300])))
        rows += [text, text, text.replace(" ", "  ", 1), text + " end"][: rng.randint(1, 4)]
    return [(i, t, rng.choice(["en", "fr", None]), rng.choice(["a", "a", "b", None]), "x", 0, "y") for i, t in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_docs(), SCHEMA).cache()


def components(fps, bits):
    group = {f: f for f in fps}
    for _ in fps:
        new = {f: min(group[g] for g in fps if (f ^ g).bit_count() <= bits) for f in fps}
        if new == group:
            return group
        group = new
    return group


def test_near_duplicate_groups_equal_brute_force(docs):
    rows = simhash.near_duplicate_groups(docs).collect()
    group = components(sorted({int(r.fingerprint, 16) for r in rows}), 4)
    first = {}
    for r in sorted(rows, key=lambda r: r.doc_id):
        first.setdefault(group[int(r.fingerprint, 16)], r.doc_id)
    assert {r.doc_id: r.component_id for r in rows} == {r.doc_id: first[group[int(r.fingerprint, 16)]] for r in rows}
    assert simhash.one_of_each_group(docs).count() == len(first)


def test_rows_are_removed_one_by_one_whatever_their_ids(spark):
    """Made-up rows: repeated ones, null ids, and different texts under one id."""
    a, b, c = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    rows = [(1, a, "xx"), (2, a, "xx"), (2, b, "xx"), (2, b, "xx"), (None, c, "xx"), (None, c, "xx"), (2, "short", "xx"), (None, "brief", "xx")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    good = quality_rules.passing(docs)
    assert good.columns == docs.columns and good.count() == 6
    kept = simhash.one_of_each_group(good).collect()
    assert len(kept) == 3 and {(r.doc_id, r.text) for r in kept} == {(1, a), (2, b), (None, c)}


@pytest.mark.parametrize("bits", [2, 3, 4])
def test_crowded_lookups_link_the_same_fingerprints(spark, bits):
    rng = random.Random(bits)
    fps = {0, (1 << 63) - 1}
    for _ in range(12):
        base = rng.getrandbits(63)
        fps |= {base ^ sum(1 << b for b in rng.sample(range(63), rng.randint(0, 3))) for _ in range(8)}
    want = {f: c for f, c in components(sorted(fps), bits).items()}
    frame = spark.createDataFrame([(f,) for f in fps], "fp long")
    for crowded in (2, 4096):
        found = {r.node: r.component for r in connected_components(simhash.near_pairs(frame, bits, crowded=crowded)).collect()}
        assert {f: found.get(f, f) for f in fps} == want


def test_mix_meets_targets(docs):
    rows = mixing.mix(docs).collect()
    assert all(r["size"] == len(WORD.findall(r.text or "")) and r.taken <= 2 * r["size"] for r in rows)
    per = {r.source: (r.source_size, r.target) for r in rows}
    total = sum(s for s, _ in per.values())
    assert sum(t for _, t in per.values()) == pytest.approx(1.5 * total)
    assert all(t <= 2 * s + 1e-6 for s, t in per.values())
    for source, (_, target) in per.items():
        assert sum(r.taken for r in rows if r.source == source) == pytest.approx(target, rel=0.1)
    mixed = mixing.mixed(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)


def test_quality_counts_equal_plain_python(docs):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in quality_rules.judge(docs).collect():
        words = WORD.findall(texts[r.doc_id])
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))


def test_short_texts_unlike_their_language_are_rejected(spark):
    """Made-up language; the last two texts are deliberately junk: symbols, and a list without function words."""
    rng = random.Random(4)
    rare = ["".join(rng.choices("aeioustrnl", k=6)) for _ in range(2000)]
    texts = [" ".join(rng.choice(["the", "of", "and", "to", "in"]) if rng.random() < 0.4 else rng.choice(rare) for _ in range(n)) for n in [300] * 50 + [60, 90, 120]]
    texts += [" ".join("".join(rng.choices("#*$%&|<>", k=5)) + rng.choice(["", " the"]) for _ in range(60)), " ".join(rng.sample(rare, 120))]
    rows = quality_rules.judge(spark.createDataFrame([(i, t, "xx") for i, t in enumerate(texts)], "doc_id long, text string, lang string")).collect()
    assert not any(r.base_failed for r in rows) and {r.doc_id for r in rows if not r.kept} == {53, 54}


def test_classifier_keeps_good_documents_it_never_saw(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    table, labels = jobs.table(spark, folder, "documents"), jobs.table(spark, folder, "labels")
    judged = quality_classifier.classify(table, labels.filter("doc_id % 2 = 0"))
    unseen = judged.select("doc_id", "kept").join(labels.filter("doc_id % 2 = 1").withColumnRenamed("quality", "good"), "doc_id").collect()
    assert np.mean([r.kept == bool(r.good) for r in unseen]) > 0.95
    assert np.mean([r.kept for r in unseen if r.good]) > 0.98


def test_tokens_equal_the_library_and_decode_back(docs):
    path = jobs.vocabulary(jobs.BYTE_VOCABULARY)
    library = Tokenizer.from_file(path)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in bpe.round_trip(docs, path).collect():
        assert r.ids == library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.decoded == texts[r.doc_id]


def test_token_files_give_back_every_document(spark, docs, scratch):
    path = jobs.vocabulary(jobs.WORD_VOCABULARY)
    library, at = Tokenizer.from_file(path), 0
    token_files.write_tokens(docs, f"{scratch}/tokens", path, end_id=1)
    stored = token_files.read_tokens(spark, f"{scratch}/tokens")
    placed = {r.doc_id: r for r in token_files.offsets(stored).collect()}
    for r in docs.orderBy("doc_id").collect():
        ids = [*library.encode(r.text or "", add_special_tokens=False).ids, 1]
        assert tuple(placed[r.doc_id]) == (r.doc_id, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    assert [r.doc_id for r in token_files.read_tokens(spark, f"{scratch}/tokens", only=[7]).collect()] == [7]


def test_base_scores_are_smoothed_frequencies(docs):
    tokens = {r.doc_id: [*(w.lower() if w.isascii() else re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in WORD.findall(r.text or "")), None] for r in docs.collect()}
    counts = Counter(w for i, ws in tokens.items() if zlib.crc32(str(i).encode()) % 10 for w in ws)
    total = sum(counts.values())
    for r in language_model.score(docs).collect():
        want = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens[r.doc_id])
        assert (r.n_tokens, r.train_tokens) == (len(tokens[r.doc_id]), total) and r.base_score == pytest.approx(want)


def test_every_context_keeps_weights_of_its_own(spark):
    """Made-up pairs: each of 20,000 first words has one word that follows it."""
    rng = random.Random(5)
    pairs = [f"w{i} {rng.choice('abcdefgh')}{rng.choice('klmnopqr')}" for i in range(20_000)] * 15
    rng.shuffle(pairs)
    texts = spark.createDataFrame([(i, " ".join(pairs[i * 1000 : i * 1000 + 1000])) for i in range(300)], "doc_id long, text string")
    held = language_model.score(texts).filter("held_out").agg(F.sum("score") - F.sum("base_score"), F.sum("n_tokens")).first()
    assert held[0] / held[1] > 0.22


def test_nearest_vectors_reach_the_promised_recall(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(600, 16)).astype(np.float32)
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(frame, F.col("vec_id") % 20 == 0, k=10, segment_rows=200).collect()
    hits = 0
    for query in range(0, 600, 20):
        products = vectors.astype(float) @ vectors[query].astype(float)
        best = [i for i in np.lexsort((np.arange(600), -products)) if i != query][:10]
        hits += len({*best} & {r.vec_id for r in found if r.query_id == query})
    assert len(found) == 300 and hits / 300 >= 0.9


def test_equal_scores_go_to_smaller_ids(spark):
    """Made-up vectors that all have the same product with the query but differ from each other."""
    rng = np.random.default_rng(4)
    rows = [(0, [1.0] + [0.0] * 8)] + [(i, [0.5, *rng.normal(size=8).tolist()]) for i in range(1, 400)]
    frame = spark.createDataFrame(random.Random(2).sample(rows, len(rows)), "vec_id long, embedding array<float>")
    found = neighbours.nearest(frame, F.col("vec_id") == 0, share=1.0, segment_rows=150).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(i, 0.5) for i in range(1, 21)]


def test_main_text_leaves_out_the_rest_of_the_page(spark):
    page = (
        "<header><h1>My site</h1></header><nav class=menu><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>First \n part of the text.<p>Second <b>part</b> of it."
        "<div class=advert>Buy this thing now.</div></article><footer>Copyright by us</footer><script>var x = '<p>no</p>'</script>"
    )
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<div><<p")], "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in html_text.extract_pages(rows).collect()}
    assert texts[1] == "A & B\nFirst part of the text.\nSecond part of it." and texts[2] == texts[3] == ""


ARTICLE = "<h1>Flood</h1><p>The river had risen in the night and nobody was on the road.</p><p>By noon the town waited for news from the hills.</p><p>It came late.</p>"


@pytest.mark.parametrize("page", [
    f"<article>{ARTICLE}</article><ol class=commentlist><li><p>Great piece, thank you.</p></li><li><p>I was there too.</p></li></ol>",
    f"<div class=cookie>We use cookies to improve this site.</div><div>{ARTICLE}</div>",
    f"<div>{ARTICLE}</div><div class=cookiebar>We use cookies to improve this site.</div><div id=usercomments><p>I was there too.</p></div>",
    f"<ul class=topmenu><li><a href=/>Home</a></li></ul><div>{ARTICLE}</div><div class=footerlinks>About us</div>",
])
def test_comments_and_notices_are_left_out_of_plain_pages(page):
    """Made-up pages whose article has no telling name, beside parts with compound names."""
    blocks = html_blocks.Blocks(f"<html><body>{page}</body></html>").found
    (scores,) = html_text.label(html_text.trained(), [blocks], html_blocks.Vectors())
    assert [b.text for b, s in zip(blocks, scores, strict=True) if s > 0.5] == [b.text for b in html_blocks.Blocks(ARTICLE).found]


@pytest.mark.parametrize("start", ["<body>", "", "<div>"])
def test_a_head_without_end_tag_hides_no_text(start):
    page = f"<html><head><title>T</title><noscript><p>no</p></noscript><style>p {{}}</style>\n{start}<article><p>First part.</p></article>"
    assert [b.text for b in html_blocks.Blocks(page).found] == ["First part."]
    assert [b.text for b in html_blocks.Blocks("<head><title>T</title>Bare text<p>and more").found] == ["Bare text", "and more"]


def test_tool_calls_are_linked_ordered_and_checked(spark):
    tools = {"add": {"a": tool_calls.Parameter("integer"), "b": tool_calls.Parameter("number", required=False)}}
    chain = [(1, i, f"c{i}", "add", f'{{"b": 1.5, "a": {i}}}', f"c{i - 1}" if i else None) for i in range(20)]
    odd = [(2, 0, "x", "add", "{}", "y"), (2, 1, "y", "add", '{"a": "1", "z": 0}', "x"), (2, 2, "q", "sub", "[", "gone"), (None, 0, "x", "add", "{}", None)]
    calls = spark.createDataFrame(chain + odd, "conv_id long, turn long, call_id string, name string, arguments string, after string")
    results = spark.createDataFrame([(1, 9, "c3", "ok"), (1, 8, "c3", "first"), (5, 1, "c1", "lost")], "conv_id long, turn long, call_id string, content string")
    found = {(r.conv_id, r.call_id): r for r in tool_calls.link(calls, results, tools).collect()}
    assert [found[1, f"c{i}"].step for i in range(20)] == [*range(20)] and len(found) == 23
    assert found[1, "c3"].json == '{"arguments":{"a":3,"b":1.5},"id":"c3","name":"add","result":"first"}'
    assert json.loads(found[1, "c4"].json)["result"] is None and not found[1, "c4"].answered
    assert found[2, "x"].step is None and found[2, "q"].step == 0
    assert found[2, "y"].problems == ["a is not of type integer", "z is unknown"] and found[2, "q"].problems == ["arguments are not a JSON object"]


def test_arguments_must_be_one_json_text(spark):
    """Made-up arguments, most of them with something after the first value."""
    texts = ['{"a": 1} junk', '{"a": 1} {"a": 2}', '{"a": 1}],[2', '{"a": 1}, 2', '{"a": 1', "", None, ' {"a": 1}\n']
    calls = spark.createDataFrame([(1, i, str(i), "add", t, None) for i, t in enumerate(texts)], "conv_id long, turn long, call_id string, name string, arguments string, after string")
    results = spark.createDataFrame([], "conv_id long, turn long, call_id string, content string")
    found = {r.turn: r.problems for r in tool_calls.link(calls, results, {"add": {"a": tool_calls.Parameter("integer")}}).collect()}
    assert found == {i: [] if i == 7 else ["arguments are not a JSON object"] for i in range(8)}


@pytest.mark.parametrize("name", ["mix_plan", "plan", "record", "good", "labelled_id", "id", "RECORD", "quality"])
def test_extra_columns_may_have_any_name(docs, spark, name):
    named = docs.select("doc_id", "text", "lang", "source", F.lit("mine").alias(name))
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    assert mixing.mix(named).filter(F.col(name) == "mine").count() == docs.count()
    assert quality_classifier.classify(named, labels).filter("doc_quality is not null").count() == docs.count()


def test_target_words_equal_a_plain_share_out(docs):
    """Targets recomputed by handing the excess of full sources to the others until none is left."""
    rows = mixing.mix(docs).collect()
    sizes = {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + len(WORD.findall(r.text or ""))
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), [3, 1, 2] * len(sizes)))
    full, want = set(), {}
    while True:
        rest = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        free = sum(w for s, w in weights.items() if s not in full)
        want = {s: 2 * sizes[s] if s in full else rest * weights[s] / free for s in sizes}
        over = {s for s in sizes if want[s] > 2 * sizes[s]}
        if not over:
            break
        full |= over
    assert all(r.target == pytest.approx(want[r.source]) and r.source_size == sizes[r.source] for r in rows)


def test_empty_tables_give_empty_results(spark, scratch):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (
        simhash.near_duplicate_groups(docs), mixing.mix(docs), quality_rules.judge(docs), quality_classifier.classify(docs, labels),
        language_model.score(docs), bpe.round_trip(docs, jobs.vocabulary(jobs.BYTE_VOCABULARY)),
        neighbours.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)),
    ):
        assert result.count() == 0
    token_files.write_tokens(docs, f"{scratch}/none", jobs.vocabulary(jobs.WORD_VOCABULARY), end_id=1)
    assert token_files.offsets(token_files.read_tokens(spark, f"{scratch}/none")).count() == 0
