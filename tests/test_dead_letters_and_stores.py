"""Dead-letter envelopes, replay, stores and the quality job's outputs."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from breakshot.operators import dead_letters as D
from breakshot.operators import enrich as E
from breakshot.operators import quality as Q
from breakshot.operators.events import parse_clean
from breakshot.plans.dead_letter_jobs import run_replay
from breakshot.plans.quality_jobs import publish_strict, run_quality_job, strict_messages
from breakshot.plans.report_jobs import dedupe_events
from breakshot.plans.stores import DimensionStore, write_report_partitions
from breakshot.sources.topics import TEXT_SCHEMA, read_store_or_empty, read_table
from tests.test_decode_and_validate import INIT, raw_frame, with_change
from tests.test_reports import clean_topic, init


def envelopes(spark, values):
    rows = [(0, i, dt.datetime(2024, 1, 1), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "kafka_partition bigint, kafka_offset bigint, broker_ts timestamp, value string")


# Made-up dead letters with every original shape.
VALUES = [
    '{"reason": "schema: bad", "original": {"time": 1.0, "a": [1, 2.50]}, "failed_at": 5}',
    '{"reason": "decode: cut", "original": "{\\"a\\":", "failed_at": 6}',
    '{"reason": "transform: x", "failed_at": 7}',
    '{"reason": "schema: y", "original": null, "failed_at": 8}',
    '{"reason": "oops", "original": [1], "failed_at": "9"}',
    '{"reason": "schema: bad", "original": {"time"',
]


def test_scan_envelopes(spark):
    rows = D.scan_envelopes(envelopes(spark, VALUES)).orderBy("kafka_offset").collect()
    assert [r["original_kind"] for r in rows] == ["object", "string", "absent", "other", "other", None]
    assert [r["stage"] for r in rows] == ["schema", "decode", "transform", "schema", None, None]
    assert rows[0]["original"] == '{"time":1.0,"a":[1,2.50]}'
    assert rows[1]["original"] == '{"a":'
    assert rows[4]["failed_at"] is None and rows[0]["failed_at"] == 5
    assert rows[5]["reason"] is None


def test_replay_counters_and_reasons(spark):
    scanned = D.scan_envelopes(envelopes(spark, VALUES))
    counts = D.replay_counters(scanned).first()
    assert (counts["replayed"], counts["skipped"]) == (1, 5)
    by_reason = {(r[0], r[1]): r[2] for r in D.by_reason(scanned).collect()}
    assert sum(by_reason.values()) == len(VALUES) and by_reason[(None, None)] == 1


def test_replay_publishes_objects_in_their_number_form(spark, scratch):
    run = run_replay(envelopes(spark, VALUES), f"{scratch}/raw")
    published = spark.read.parquet(run.published).collect()
    assert (run.replayed, run.skipped) == (1, 5)
    assert json.loads(published[0]["value"]) == {"time": 1.0, "a": [1, 2.5]}
    assert isinstance(json.loads(published[0]["value"])["time"], float)


def test_quality_job_routes_every_row_once(spark, sf0001, scratch):
    raw = read_table(spark, sf0001, "raw_events")
    run = run_quality_job(raw, {"1": "X"}, scratch, clock_ms=123)
    clean = spark.read.parquet(run.clean)
    dead = spark.read.parquet(run.dead_letters)
    assert clean.count() + dead.count() == raw.count() == run.counts["processed"]
    assert clean.join(dead, ["kafka_partition", "kafka_offset"]).count() == 0
    scanned = D.scan_envelopes(dead).collect()
    assert {r["failed_at"] for r in scanned} == {123}
    assert all(r["stage"] in ("decode", "schema", "transform") for r in scanned)
    # Decode failures carry their text; the rest carry objects that replay as-is.
    assert {r["original_kind"] for r in scanned if r["stage"] == "decode"} <= {"string", "absent", "other"}


def test_replay_of_failures_fails_again(spark, sf0001, scratch):
    raw = read_table(spark, sf0001, "raw_events")
    run = run_quality_job(raw, {}, scratch)
    replayed = run_replay(spark.read.parquet(run.dead_letters), f"{scratch}/again")
    again = Q.judge(spark.read.parquet(replayed.published).withColumn("value", F.col("value").cast("binary")))
    assert again.filter("status = 'ok'").count() == 0


def test_strict_publish_fails_and_writes_nothing(spark, sf0001, scratch):
    raw = read_table(spark, sf0001, "raw_events")
    with pytest.raises(Exception, match="strict publish stopped"):
        publish_strict(raw, f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out") or not [f for f in os.listdir(f"{scratch}/out") if f.endswith(".parquet")]


def test_strict_publish_passes_valid_events(spark):
    payloads = [with_change(INIT), with_change(INIT, user_id="u2")]
    rows = strict_messages(raw_frame(spark, payloads)).orderBy("kafka_offset").collect()
    assert [r["value"] for r in rows] == payloads


def test_dimension_store_merge_equals_full_dimension(spark, scratch):
    events = [init("a", "X", "P", 10), init("b", "Y", "P", 20), init("a", "Z", "P", 5), init("c", "W", "P", 1), init("b", "V", "P", 30)]
    parsed = parse_clean(clean_topic(spark, events))
    store = DimensionStore(f"{scratch}/dim")
    first, second = parsed.filter("kafka_offset < 2"), parsed.filter("kafka_offset >= 2")
    store.merge(E.user_dim_with_time(first), batch=0)
    store.merge(E.user_dim_with_time(second), batch=1)
    store.merge(E.user_dim_with_time(second), batch=1)
    got = {(r["uid"], r["country_name"]) for r in store.read(spark).collect()}
    assert got == {(r["uid"], r["country_name"]) for r in E.user_dim(parsed).collect()} == {("a", "Z"), ("b", "Y"), ("c", "W")}


def test_interrupted_merge_loses_no_stored_user(spark, scratch):
    store = DimensionStore(f"{scratch}/dim")
    first = parse_clean(clean_topic(spark, [init("a", "X", "P", 10), init("b", "Y", "P", 20)]))
    store.merge(E.user_dim_with_time(first), batch=0)
    second = E.user_dim_with_time(parse_clean(clean_topic(spark, [init("c", "Z", "P", 30)])))
    with pytest.raises(Exception, match="stopped on purpose"):
        store.merge(second.withColumn("platform", F.raise_error(F.lit("stopped on purpose")).cast("string")), batch=1)
    assert {r["uid"] for r in store.read(spark).collect()} == {"a", "b"}
    store.merge(second, batch=1)
    assert {r["uid"] for r in store.read(spark).collect()} == {"a", "b", "c"}


def test_replayed_numbers_keep_every_digit(spark):
    original = '{"big":12345678901234567890,"deep":{"a":{"b":{"c":{"d":1.0}}}},"id":9007199254740993}'
    envelope = '{"reason":"schema: x","original":' + original + ',"failed_at":1}'
    frame = spark.createDataFrame([(0, 0, envelope)], "kafka_partition long, kafka_offset long, value string")
    assert D.scan_envelopes(frame).first()["original"] == original


def test_dedupe_compares_numbers_exactly(spark):
    values = ['{"id":9007199254740993}', '{"id":9007199254740992}', '{"id":5}', '{"id":5.0}', '{"id":5e0}', '{"id":{"a":{"b":{"c":{"d":1.5}}}}}']
    rows = [(0, i, dt.datetime(2024, 1, 1), v) for i, v in enumerate(values)]
    topic = spark.createDataFrame(rows, "kafka_partition long, kafka_offset long, broker_ts timestamp, value string")
    assert sorted(r["copies"] for r in dedupe_events(topic).collect()) == [1, 1, 1, 3]


def test_partition_rewrite_keeps_untouched_files(spark, scratch):
    path = f"{scratch}/report"
    df = spark.createDataFrame([(dt.date(2024, 1, d), d) for d in (1, 2)], "event_date date, n int")
    write_report_partitions(df, path, "event_date")
    untouched = sorted(os.listdir(f"{path}/event_date=2024-01-01"))
    write_report_partitions(spark.createDataFrame([(dt.date(2024, 1, 2), 9)], "event_date date, n int"), path, "event_date")
    assert sorted(os.listdir(f"{path}/event_date=2024-01-01")) == untouched
    assert {(r["event_date"].day, r["n"]) for r in spark.read.parquet(path).collect()} == {(1, 1), (2, 9)}


def test_missing_store_reads_empty_with_schema(spark, scratch):
    df = read_store_or_empty(spark, f"{scratch}/nothing-here", TEXT_SCHEMA)
    assert df.count() == 0 and df.schema == TEXT_SCHEMA
