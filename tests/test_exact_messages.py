"""Messages keep their exact values on every way through the topics.  Events with odd values are made up for the test."""

from __future__ import annotations

import json
import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from breakshot.functions import exact_json as X
from breakshot.operators import dead_letters as D
from breakshot.operators import quality as Q
from breakshot.operators.repairs import game_repairs
from breakshot.operators.rules import Rule, rewrite
from breakshot.plans import dead_letter_jobs, quality_jobs, report_jobs
from breakshot.plans.stores import VersionedStore

NUMBERS = ["1e999", "-0.0", "1.0", "1e2", "9007199254740993.0", "123456789012345678901234567890123456789012", "0.1000000000000000055511151231257827"]


def exact(text):
    """A JSON text as a value that tells numbers apart by how they are written."""
    return json.loads(text, parse_int=lambda s: ("number", s), parse_float=lambda s: ("number", s))


def messages(spark, values):
    rows = [(0, i, datetime(2026, 3, 2), v.encode() if isinstance(v, str) else v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "kafka_partition long, kafka_offset long, broker_ts timestamp, value binary")


def test_trees_are_written_as_they_were_read():
    text = '{"a":[' + ",".join(NUMBERS) + '],"b":{"c":{"d":{"e":"\\ud83d x \\u0000"}}},"f":[true,null,{}]}'
    assert X.write(X.read(text)) == text
    assert X.write(X.read('{"a":1,"b":2,"a":3.0}')) == '{"a":3.0,"b":2}'


@pytest.mark.parametrize("number", [n for n in NUMBERS if n != "-0.0"])
def test_clean_purchases_keep_their_value(spark, number):
    event = f'{{"purchase_value": {number}, "event-type": "in-app-purchase", "time": 5, "user-id": 7, "product-id": "\\"purchase_value\\": 3"}}'
    judged = Q.judge(messages(spark, [event]), {}).first()
    assert judged.status == "ok"
    assert exact(judged.clean_value) == exact(event) | {"user-id": "7"}


def test_dead_letters_carry_and_replay_exact_originals(spark, scratch):
    hard = [f'{{"event-type": "init", "x": {{"y": [{{"z": {n}}}]}}}}' for n in NUMBERS] + ['{"event-type": "init", "nick": "\\ud83d", "nick": "e\\u0301\\ud83d"}', "[1e999]", "{'a': 1}", b"\xff{", None]
    raw = messages(spark, hard)
    run = quality_jobs.run_quality_job(raw, {}, scratch, clock_ms=9)
    letters = {r.kafka_offset: r.value for r in spark.read.parquet(run.dead_letters).collect()}
    assert len(letters) == len(hard)
    for i, value in enumerate(hard[:-3]):
        assert exact(letters[i])["original"] == exact(value)
    assert [json.loads(letters[i])["original"] for i in range(len(hard) - 3, len(hard))] == ["{'a': 1}", "�{", None]
    scanned = {r.kafka_offset: r for r in D.scan_envelopes(spark.read.parquet(run.dead_letters)).collect()}
    for i, value in enumerate(hard[:-4]):
        assert scanned[i].original_kind == "object" and exact(scanned[i].original) == exact(value)


def test_the_last_of_repeated_originals_counts(spark):
    value = '{"reason": "schema: x", "original": "text", "original": {"a": 1e999, "original": 2}}'
    row = D.scan_envelopes(messages(spark, [value])).first()
    assert row.original_kind == "object" and exact(row.original) == exact('{"a":1e999,"original":2}')


def test_round_trip_fails_for_the_same_reason(spark, sf0001):
    rows = dead_letter_jobs.replay_round_trip(spark, sf0001).collect()
    records = quality_jobs.publish_verdicts(spark, sf0001).groupBy("topic").count().collect()
    assert len(rows) == {r.topic: r["count"] for r in records}["events.dlq"]
    assert any(r.replayed for r in rows) and any(not r.replayed for r in rows)
    for r in rows:
        assert (r.second_stage, r.second_reason) == ((r.stage, r.reason) if r.replayed else (None, None))
        assert r.stage != "decode" or not r.replayed


def test_published_originals_equal_the_messages(spark, sf0001):
    raw = {(r.kafka_partition, r.kafka_offset): r.value for r in quality_jobs.all_raw_events(spark, sf0001).collect()}
    records = quality_jobs.publish_verdicts(spark, sf0001).collect()
    assert len(records) == len(raw)
    for r in records:
        if r.topic == "events.dlq":
            letter = exact(r.value.decode())
            assert set(letter) == {"reason", "original", "failed_at"}
            if not letter["reason"].startswith("decode"):
                assert letter["original"] == exact(raw[r.kafka_partition, r.kafka_offset].decode())


def test_rules_reach_any_depth_and_take_whole_objects(spark):
    def marked(value, *, name):
        return {"was": value, "name": name}

    rules = [Rule(marked, "a.b.c.d.e", {"name": "deep"}), Rule(marked, "a.b", {"name": "object", "target": "copy"}), Rule(marked, "a.none.x", {"name": "-"}), Rule(marked, "n.x", {"name": "-"})]
    text = '{"a":{"b":{"c":{"d":{"e":1e999}}}},"n":5}'
    found = spark.createDataFrame([(text,), (None,)], "t string").select(rewrite(F.col("t"), rules).alias("t")).collect()
    inner = '{"c":{"d":{"e":{"was":1e999,"name":"deep"}}}}'
    assert found[0].t == f'{{"a":{{"b":{inner},"copy":{{"was":{inner},"name":"object"}}}},"n":5}}' and found[1].t is None


def test_repairs(spark, sf0001):
    event = {"event-type": "match", "time": "0012", "junk": 1, "user-a-postmatch-info": {"device": "🙂" * 201, "extra": 1, "platform": "ios"}, "user-b-postmatch-info": 5}
    want = {"event-type": "match", "time": 12, "user-a-postmatch-info": {"device": "🙂" * 200, "platform": "ios"}, "user-b-postmatch-info": 5}
    unknown = {"event-type": "chat", "junk": 1, "time": "1２"}
    letters = messages(spark, [json.dumps({"reason": "schema: x", "original": o}) for o in (event, unknown, [1])])
    found = {r.kafka_offset: json.loads(r.payload) for r in dead_letter_jobs.repaired(letters, game_repairs()).collect()}
    assert found == {0: want, 1: unknown}
    rows = dead_letter_jobs.repair_dead_letters(spark, sf0001)
    again = rows.select("kafka_partition", "kafka_offset", F.concat(F.lit('{"reason":"schema: x","original":'), "payload", F.lit("}")).alias("value"))
    once = {(r.kafka_partition, r.kafka_offset): r.payload for r in rows.collect()}
    twice = {(r.kafka_partition, r.kafka_offset): r.payload for r in dead_letter_jobs.repaired(again, game_repairs()).collect()}
    assert once == twice and len(once) == dead_letter_jobs.dlq_replay_job(spark, sf0001).count()
    statuses = {r.status for r in rows.collect()}
    assert statuses == {"ok", "dead_letter"}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_backfill_sets_the_names_of_the_lookup(spark, request, folder, scratch):
    folder = request.getfixturevalue(folder)
    lookup = {r.country_id: r.country_name for r in spark.read.parquet(f"{folder}/country_lookup.parquet").collect()}
    stored = [spark.read.parquet(f"{folder}/{t}.parquet").select("kafka_partition", "kafka_offset", "value") for t in ("clean_events", "late_inits")]
    want = []
    for r in stored[0].unionByName(stored[1]).collect():
        try:
            old = exact(r.value)
        except (TypeError, ValueError):
            old = None
        new = old
        if isinstance(old, dict) and old.get("event-type") == "init" and isinstance(old.get("country"), str):
            new = old | {"country_name": lookup.get(old["country"], "UNKNOWN")}
        want.append(repr((r.kafka_partition, r.kafka_offset, new, new != old)))
    found = report_jobs.backfill_country_names(spark, folder, scratch)

    def tree(value):
        try:
            return exact(value)
        except (TypeError, ValueError):
            return None

    rows = [(r.kafka_partition, r.kafka_offset, tree(r.value), r.changed) for r in found.collect()]
    assert sorted(want) == sorted(map(repr, rows))
    again = report_jobs.renamed_countries(found.drop("changed"), spark.read.parquet(f"{folder}/country_lookup.parquet"))
    assert again.filter("changed").count() == 0
    assert VersionedStore(f"{scratch}/user_dim").read(spark).count() > 0


def test_a_cut_off_version_is_never_read(spark, scratch):
    store = VersionedStore(f"{scratch}/table")
    with pytest.raises(FileNotFoundError):
        store.read(spark)
    assert store.write(spark.range(3)) == 1
    cut_off = spark.range(9).withColumn("x", F.when(F.col("id") == 8, F.raise_error(F.lit("stopped"))).otherwise(F.lit("a")))
    with pytest.raises(Exception, match="stopped"):
        store.write(cut_off)
    assert store.read(spark).count() == 3
    assert store.write(spark.range(5)) > 1 and store.read(spark).count() == 5 and store.read(spark, 1).count() == 3


def test_a_long_text_is_searched_once_for_a_number(spark):
    text = F.concat(F.lit('{"note":"'), F.repeat(F.lit("x"), 400_000), F.lit('"}'))
    begun = time.monotonic()
    assert spark.range(4).select(X.written_number(text, "price").alias("n")).filter("n is not null").count() == 0
    assert time.monotonic() - begun < 20
