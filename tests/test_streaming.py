"""Micro-batch jobs on folders of made-up topic files: restarts and retried batches."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import time

from breakshot.sources.topics import RAW_SCHEMA, TEXT_SCHEMA, read_topic_stream
from breakshot.streaming.common import drain
from breakshot.streaming.quality_stream import QualityStream
from breakshot.streaming.report_stream import ReportStream
from breakshot.streaming.stateful import dedupe_within_watermark, to_files, to_table_snapshot, live_counts_by_reason
from breakshot.operators.dead_letters import scan_envelopes
from tests.test_decode_and_validate import INIT, with_change

EVENING = dt.datetime(2026, 3, 2, 18)


def land(spark, folder, rows, schema, name):
    """Write one topic file into ``folder`` (a new file per call, newer than the last)."""
    staging = f"{folder}-staging-{name}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staging)
    os.makedirs(folder, exist_ok=True)
    part = glob.glob(f"{staging}/*.parquet")[0]
    time.sleep(0.05)
    os.replace(part, f"{folder}/{name}.parquet")


def message(offset, event):
    return (0, offset, EVENING + dt.timedelta(days=1, seconds=offset), json.dumps(event))


def millis(minute):
    """Epoch milliseconds, ``minute`` minutes after the evening began."""
    return int((EVENING.replace(tzinfo=dt.UTC) + dt.timedelta(minutes=minute)).timestamp() * 1000)


def buy(uid, minute, value):
    return {"event-type": "in-app-purchase", "time": millis(minute), "purchase_value": value, "user-id": uid, "product-id": "cue"}


def init(uid, minute, country):
    return {"event-type": "init", "time": millis(minute), "user-id": uid, "country_name": country, "platform": "WEB"}


def match(a, b, minute):
    return {"event-type": "match", "time": millis(minute), "user-a": a, "user-b": b}


def run(spark, job, folder):
    drain(job.start(read_topic_stream(spark, folder, TEXT_SCHEMA, max_files_per_trigger=1)))


def test_late_inits_change_the_country_of_later_facts_only(spark, scratch):
    """Made-up events: an init that arrives late, but is earlier than the one known, moves its user."""
    topic, job = f"{scratch}/clean", ReportStream(f"{scratch}/reports")
    batches = [
        [init("ana", 50, "Ostvik"), buy("ana", 60, 3.0), match("ana", "bo", 61)],
        [init("ana", 10, "Kelmora"), match("bo", "ana", 61)],
        [buy("ana", 60, 2.5), buy("bo", 60, 0.25), init("ana", 70, "Ostvik")],
    ]
    for k, events in enumerate(batches):
        land(spark, topic, [message(10 * k + i, e) for i, e in enumerate(events)], TEXT_SCHEMA, f"b{k}")
    run(spark, job, topic)

    def found(path, *columns):
        rows = job.report(spark, path).collect()
        return {((r.window_start - EVENING).total_seconds() / 60, *(r[c] for c in columns[:-1])): r[columns[-1]] for r in rows}

    def reports():
        return found(job.metrics, "purchase_count"), found(job.metrics, "distinct_users"), found(job.revenue, "country_name", "revenue"), found(job.matches, "country_name", "matches")

    slots = {(61, "Ostvik"): 1, (61, "Kelmora"): 1, (61, "UNKNOWN"): 2}
    assert reports() == ({(60,): 3}, {(60,): 2}, {(60, "Ostvik"): 3.0, (60, "Kelmora"): 2.5, (60, "UNKNOWN"): 0.25}, slots)
    # After a restart, purchases of many hours ago get minutes of their own and change no other.
    old = {-60 * hours: 1.0 for hours in range(1, 400, 19)}
    land(spark, topic, [message(40 + i, buy("bo", minute, 1.0)) for i, minute in enumerate(old)], TEXT_SCHEMA, "b3")
    run(spark, job, topic)
    after = reports()
    assert after[0] == {(60,): 3} | {(m,): 1 for m in old} and after[3] == slots
    assert after[2] == {(60, "Ostvik"): 3.0, (60, "Kelmora"): 2.5, (60, "UNKNOWN"): 0.25} | {(m, "UNKNOWN"): v for m, v in old.items()}
    # Retrying the last batch leaves every store as it was.
    last = spark.read.parquet(job.purchases).agg({"batch_id": "max"}).first()[0]
    job.process(spark.read.schema(TEXT_SCHEMA).parquet(f"{topic}/b3.parquet"), last)
    assert reports() == after and spark.read.parquet(job.purchases).count() == 3 + len(old)
    assert [(r.uid, r.country_name) for r in job.dims.read(spark).collect()] == [("ana", "Kelmora")]


def test_quality_stream_restart_and_retry(spark, scratch, sf0001):
    raw = spark.read.parquet(f"{sf0001}/raw_events.parquet")
    topic, job = f"{scratch}/raw", QualityStream(f"{scratch}/quality")
    land(spark, topic, raw.filter("kafka_offset < 100").collect(), RAW_SCHEMA, "a")
    drain(job.start(read_topic_stream(spark, topic, RAW_SCHEMA, 1), {}))
    land(spark, topic, raw.filter("kafka_offset >= 100").collect(), RAW_SCHEMA, "b")
    drain(job.start(read_topic_stream(spark, topic, RAW_SCHEMA, 1), {}))
    job.process({})(spark.read.schema(RAW_SCHEMA).parquet(f"{topic}/b.parquet"), 1)
    totals = job.totals(spark).first()
    assert totals["processed"] == raw.count()
    published = job.published(spark)
    assert published.count() == totals["clean"]
    assert published.select("kafka_partition", "kafka_offset").distinct().count() == totals["clean"]


def test_live_counts_by_reason(spark, scratch):
    topic, out = f"{scratch}/dlq", f"{scratch}/by_reason"
    values = ['{"reason": "schema: a", "original": {}}', '{"reason": "schema: a"}', "cut"]
    for k, v in enumerate(values):
        land(spark, topic, [(0, k, dt.datetime(2024, 1, 1), v)], TEXT_SCHEMA, f"f{k}")
    drain(to_table_snapshot(live_counts_by_reason(scan_envelopes(read_topic_stream(spark, topic, TEXT_SCHEMA, 1))), out, f"{out}-ck"))
    got = {(r["stage"], r["reason"]): r["dead_letters"] for r in spark.read.parquet(out).collect()}
    assert got == {("schema", "schema: a"): 2, (None, None): 1}


def test_dedupe_within_watermark(spark, scratch):
    topic, out = f"{scratch}/clean", f"{scratch}/deduped"
    same = with_change(INIT)
    spaced = json.dumps(json.loads(same), indent=2)
    rows = [(0, 0, dt.datetime(2024, 1, 1, 0, 0, 0), same), (0, 1, dt.datetime(2024, 1, 1, 0, 0, 5), spaced),
            (0, 2, dt.datetime(2024, 1, 1, 0, 0, 6), with_change(INIT, user_id="u2"))]
    land(spark, topic, rows, TEXT_SCHEMA, "f0")
    drain(to_files(dedupe_within_watermark(read_topic_stream(spark, topic, TEXT_SCHEMA, 1)), out, f"{out}/_checkpoint"))
    assert sorted(r["kafka_offset"] for r in spark.read.parquet(out).collect()) == [0, 2]
