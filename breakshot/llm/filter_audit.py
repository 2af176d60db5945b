"""How document filters interact: what each one removes, depending on which ran before it.

Every filter is stored as a table of the rows that fail it.  One left-semi and one
left-anti join with each table split the documents by the filters that they fail.
What survives any prefix of any order of the filters follows from these groups,
of which each part of the corpus has at most two to the number of filters.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breakshot.llm.shared import long_struct, saved

UPPER = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"
CONTINUATION = bytes(range(0x80, 0xC0))
REPEATED = "repeated"
COUNTS = ["n_words", "n_distinct", "n_upper", "n_symbols", "n_chars"]

# Conditions under which a document fails, over the columns of ``measured``.
TEXT_FILTERS = {
    "A": "n_words < 50",
    "B": "100 * n_distinct < 65 * n_words",
    "C": "100 * n_upper > 5 * n_chars",
    "D": "n_symbols > 0",
    "E": REPEATED,
}


@F.arrow_udf(long_struct(COUNTS))
def counts(texts: pa.Array) -> pa.Array:
    """Words, distinct words, capital letters A-Z, symbols and code points of UTF-8 texts."""
    found = []
    for value in texts:
        text = value.as_py()
        words = text.split()
        without = [len(text) - len(text.translate(None, group)) for group in (UPPER, SYMBOLS, CONTINUATION)]
        found.append((len(words), len(set(words)), without[0], without[1], len(text) - without[2]))
    columns = zip(*found, strict=True) if found else ([],) * len(COUNTS)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=COUNTS)


def measured(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """``(row_key, id, part, digest, n_words, n_distinct, n_upper, n_symbols, n_chars, good, toxic)`` of every row, saved without its text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.monotonically_increasing_id().alias("row_key"), F.col(id_col).alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"),
        F.sha2(text, 256).alias("digest"), counts(text.cast("binary")).alias("counts"))
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = saved(rows.select("row_key", "id", "part", "digest", "counts.*")).join(marks, "id", "left")
    return saved(marked.withColumns({c: F.coalesce(F.col(c), F.lit(False)) for c in ("good", "toxic")}))


def failing(rows: DataFrame, filters: Mapping[str, str | Column]) -> dict[str, DataFrame]:
    """For each filter the saved table of ``row_key`` of the ``rows`` that fail it.

    The condition ``repeated`` holds for a row whose text a smaller id has too: all
    rows but those of the smallest id of each text.
    """
    firsts = rows.groupBy("digest").agg(F.min("id").alias("id"))
    repeated = rows.filter(F.col("id").isNotNull()).join(firsts, ["digest", "id"], "left_anti")
    return {
        name: saved((repeated if isinstance(c, str) and c == REPEATED else rows.filter(c)).select("row_key"))
        for name, c in filters.items()
    }


def failure_groups(rows: DataFrame, relations: Mapping[str, DataFrame]) -> DataFrame:
    """``(part, failed, n, n_good, n_toxic)``: how many rows fail exactly the filters whose bits are set in ``failed``."""
    split = rows.select("row_key", "part", "good", "toxic", F.lit(0).alias("failed"))
    partitions = max(1, rows.rdd.getNumPartitions())
    for i, relation in enumerate(relations.values()):
        hit = split.join(relation, "row_key", "left_semi").withColumn("failed", F.col("failed") + (1 << i))
        both = hit.unionByName(split.join(relation, "row_key", "left_anti"))
        split = saved(both.coalesce(partitions))
    return split.groupBy("part", "failed").agg(F.count("*").alias("n"), F.count_if("good").alias("n_good"), F.count_if("toxic").alias("n_toxic"))


def audit(docs: DataFrame, labels: DataFrame, filters: Mapping[str, str | Column] = TEXT_FILTERS, **columns: str) -> DataFrame:
    """What every filter does at every step of every order of ``filters``, per part of the corpus.

    One row per ``(part, filter_order, step)``.  It counts the documents ``kept``
    after the step and ``removed`` by it, those that fail its filter but were
    removed earlier (``redundant``), those that fail no other filter
    (``unique_fails``), removed ones labelled good or toxic (``good_lost``,
    ``toxic_lost``), and as ``shapley`` what the filter removes in all orders together.

    ``filters`` maps one-letter names to conditions over the columns of ``measured``.
    Null texts are empty ones and null parts the empty string.  Repeated rows count
    one by one, and a text is no repeat of its own id's.  A null id is never a
    repeat and has no label.  Without documents there are no rows.
    """
    rows = measured(docs, labels, **columns)
    groups = failure_groups(rows, failing(rows, filters))
    bit = {name: 1 << i for i, name in enumerate(filters)}
    orders = ["".join(p) for p in permutations(filters)]
    steps = [(order, i + 1, sum(bit[x] for x in order[:i]), bit[order[i]]) for order in orders for i in range(len(order))]
    earlier, own, failed = F.col("earlier"), F.col("own"), F.col("failed")
    fails, gone = failed.bitwiseAND(own) != 0, failed.bitwiseAND(earlier) != 0

    def total(column: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0)).alias

    # What a filter does hangs on the set of filters before it, not on their order.
    pairs = json.dumps([{"earlier": before, "own": mine} for before, mine in sorted({s[2:] for s in steps})])
    after = groups.select("*", F.inline(F.from_json(F.lit(pairs), "array<struct<earlier:int,own:int>>")))
    effects = after.groupBy("part", "earlier", "own").agg(
        total("n", ~fails & ~gone)("kept"), total("n", fails & ~gone)("removed"), total("n", fails & gone)("redundant"), total("n", failed == own)("unique_fails"),
        total("n_good", fails & ~gone)("good_lost"), total("n_toxic", fails & ~gone)("toxic_lost"))
    places = docs.sparkSession.createDataFrame(steps, "filter_order string, step int, earlier int, own int")
    placed = effects.join(F.broadcast(places), ["earlier", "own"])
    shares = placed.groupBy("part", "own").agg(F.sum("removed").alias("shapley"))
    return placed.join(shares, ["part", "own"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
