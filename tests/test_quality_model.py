"""The Spark verdicts agree with a row-at-a-time Python model on whole tables."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from breakshot.functions.checks import with_violations
from breakshot.operators import quality as Q
from breakshot.operators.rules import Lookup
from breakshot.sources.topics import read_table
from tests import model


def _compare(spark, tables_dir):
    raw = read_table(spark, tables_dir, "raw_events")
    lookup_rows = read_table(spark, tables_dir, "country_lookup").collect()
    lookup = {r["country_id"]: r["country_name"] for r in lookup_rows}
    judged = Q.judge(raw, Lookup(mapping=lookup))
    rows = judged.select(
        "kafka_partition", "kafka_offset", "value", "decoded", "text", "stage", "status", "clean_value",
        F.transform("violations", lambda v: F.struct(v["field"], v["rule"])).alias("found"),
    ).collect()
    assert len(rows) == raw.count()
    mismatches = []
    for r in rows:
        expected = model.judge(None if r["value"] is None else bytes(r["value"]), lookup)
        got_found = sorted((x[0], x[1]) for x in (r["found"] or []))
        problems = []
        if r["stage"] != expected["stage"]:
            problems.append(("stage", r["stage"], expected["stage"]))
        if r["text"] != expected["text"]:
            problems.append(("text", r["text"], expected["text"]))
        if expected["stage"] == "schema" and got_found != expected["violations"]:
            problems.append(("violations", got_found, expected["violations"]))
        if expected["clean"] is not None and not model.typed_equal(json.loads(r["clean_value"]), expected["clean"]):
            problems.append(("clean", r["clean_value"], expected["clean"]))
        if problems:
            mismatches.append((r["kafka_partition"], r["kafka_offset"], problems))
    assert not mismatches, mismatches[:5]


def test_verdicts_match_model_on_odd_tables(spark, odd):
    _compare(spark, odd)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_verdicts_match_model(spark, scale, sf0001):
    import os

    _compare(spark, os.path.join(os.path.dirname(sf0001), scale))


def test_every_row_lands_on_one_side(spark, sf0001):
    judged = Q.judge(read_table(spark, sf0001, "raw_events"))
    counts = Q.counters(judged).first()
    assert counts["clean"] + counts["dead_letter"] == counts["processed"]
    assert counts["decode"] + counts["schema"] + counts["transform"] == counts["dead_letter"]


def test_violations_frame_is_null_for_undecoded(spark):
    df = spark.createDataFrame([(b"{",), (None,)], "value binary")
    out = with_violations(Q.decode_messages(df)).select("violations").collect()
    assert [r[0] for r in out] == [None, None]
