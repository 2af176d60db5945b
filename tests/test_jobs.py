"""Whole-table jobs checked against brute-force Python versions or exact round trips."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from breakshot.operators import quality as Q
from breakshot.plans import quality_jobs as QJ
from breakshot.plans import report_jobs as RJ
from breakshot.sources.topics import read_table
from tests import model


def test_progress_log_matches_running_counts(spark, sf001):
    lookup = {r[0]: r[1] for r in read_table(spark, sf001, "country_lookup").collect()}
    raw = read_table(spark, sf001, "raw_events").collect()
    ordered = sorted(raw, key=lambda r: (r["broker_ts"], r["kafka_partition"], r["kafka_offset"]))
    expected, clean = [], 0
    for n, r in enumerate(ordered, start=1):
        clean += model.judge(None if r["value"] is None else bytes(r["value"]), lookup)["stage"] is None
        if n % 500 == 0:
            expected.append((n, clean, n - clean))
    got = sorted(tuple(r) for r in QJ.dq_progress_log(spark, sf001).collect())
    assert got == expected


def test_progress_log_needs_no_reused_shuffle(spark, sf001):
    logs = []
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        judged = Q.judge(read_table(spark, sf001, "raw_events").repartition(5))
        logs.append(sorted(tuple(r) for r in Q.progress_log(judged).collect()))
    spark.conf.unset("spark.sql.exchange.reuse")
    assert logs[0] == logs[1]


def test_partition_rewrite_equals_full_report(spark, sf001):
    stored = sorted(tuple(r[1:]) for r in RJ.overwrite_report_partitions(spark, sf001).collect())
    full = sorted(tuple(r) for r in RJ.minute_revenue_by_country(spark, sf001).collect())
    assert len(stored) == len(full)
    for a, b in zip(stored, full):
        assert a[:3] == b[:3] and abs(a[3] - b[3]) < 1e-6


def test_merge_equals_full_dimension(spark, sf001):
    merged = sorted(tuple(r) for r in RJ.merge_user_dim(spark, sf001).collect())
    full = sorted(tuple(r) for r in RJ.user_dim(spark, sf001).collect())
    assert merged == full


def test_encode_round_trip(spark, odd):
    clean = {(r[0], r[1]): r[2] for r in read_table(spark, odd, "clean_events").select("kafka_partition", "kafka_offset", "value").collect()}
    encoded = RJ.encode_clean_json(spark, odd).collect()
    assert len(encoded) == len(clean)

    def same(a, b, top=True):
        if isinstance(a, dict) and isinstance(b, dict):
            keys = {k for k in a if a[k] is not None} | {k for k in b if b[k] is not None}
            return all(same(a.get(k), b.get(k), False) if k != "user-id" else str(a.get(k)) == str(b.get(k)) for k in keys)
        if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
            return a == b
        return a == b

    bad = [k for k, v in ((k, v) for k, v in ((tuple(r[:2]), r[2]) for r in encoded))
           if not same(json.loads(clean[k]), json.loads(v))]
    assert not bad, bad[:3]


def test_dedupe_matches_brute_force(spark, odd):
    rows = read_table(spark, odd, "clean_events").collect()

    def canon(text):
        def norm(v):
            if isinstance(v, dict):
                return {k: norm(x) for k, x in v.items()}
            if isinstance(v, list):
                return [norm(x) for x in v]
            if isinstance(v, (int, float)) and not isinstance(v, bool):
                return float(v)
            return v
        try:
            return json.dumps(norm(json.loads(text)), sort_keys=True)
        except ValueError:
            return "undecoded:" + text

    groups: dict = {}
    for r in rows:
        groups.setdefault(canon(r["value"]), []).append((r["broker_ts"], r["kafka_partition"], r["kafka_offset"]))
    expected = sorted((min(g)[1], min(g)[2], len(g)) for g in groups.values())
    got = sorted(tuple(r) for r in RJ.dedupe_clean_events(spark, odd).collect())
    assert got == expected


def test_failures_by_field_sums_to_violations(spark, sf0001):
    by_field = QJ.failures_by_field(spark, sf0001).agg(F.sum("violations")).first()[0]
    assert by_field == QJ.violations(spark, sf0001).count()


def test_end_to_end_reports_equal_reparsed_clean_values(spark, sf001):
    from breakshot.operators import enrich as E
    from breakshot.operators import reports as R
    from breakshot.operators.events import parse_clean
    from breakshot.plans.quality_jobs import country_lookup

    judged = Q.judge(read_table(spark, sf001, "raw_events"), country_lookup(spark, sf001))
    clean = judged.filter("status = 'ok'").select("kafka_partition", "kafka_offset", "broker_ts", F.col("clean_value").alias("value"))
    parsed = parse_clean(clean)
    daily = sorted(tuple(r) for r in R.daily_distinct_users(parsed).collect())
    assert daily == sorted(tuple(r) for r in RJ.daily_distinct_users_from_raw(spark, sf001).collect())
    revenue = sorted((r[0], r[1], r[2], round(r[3], 6)) for r in R.revenue_by_country_joined(parsed, E.user_dim(parsed)).collect())
    got = sorted((r[0], r[1], r[2], round(r[3], 6)) for r in RJ.minute_reports_from_raw(spark, sf001).collect())
    assert got == revenue
