"""Reports on small made-up clean topics, with hand-computed answers."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from breakshot.operators import enrich as E
from breakshot.operators import reports as R
from breakshot.operators.events import parse_clean
from breakshot.plans.report_jobs import dedupe_events

T = 1719100000000  # 2024-06-22 23:46:40 UTC


def clean_topic(spark, events):
    rows = [(0, i, dt.datetime(2024, 6, 23) + dt.timedelta(seconds=i), e if isinstance(e, str) else json.dumps(e)) for i, e in enumerate(events)]
    return spark.createDataFrame(rows, "kafka_partition bigint, kafka_offset bigint, broker_ts timestamp, value string")


def init(uid, country, platform, time=T):
    return {"event-type": "init", "time": time, "user-id": uid, "country_name": country, "platform": platform}


def buy(uid, value, time):
    return {"event-type": "in-app-purchase", "time": time, "purchase_value": value, "user-id": uid, "product-id": "p"}


def match(a, b, time):
    return {"event-type": "match", "time": time, "user-a": a, "user-b": b}


def made_up_day(seed):
    """Random events around minute and day edges; one user has half of them, some never send an init."""
    rng = random.Random(seed)
    day = 86_400_000 * 20_001
    users = [f"player {i}" for i in range(12)]
    events = []
    for _ in range(400):
        uid = users[0] if rng.random() < 0.5 else rng.choice(users)
        time = day + rng.choice([-60_000, -1, 0, 59_999, 60_000, 3_600_000]) + rng.randint(0, 1) * 60_000
        kind = rng.random()
        if kind < 0.2 and uid not in users[-3:]:
            events.append(init(uid, rng.choice(["Kelmora", "Ostvik", None]), rng.choice(["TVOS", "WEB"]), time))
        elif kind < 0.6:
            events.append(buy(uid, rng.randint(0, 400) / 4, time))
        else:
            events.append(match(uid, rng.choice(users), time))
    return events


def test_reports_equal_plain_counting(spark):
    events = made_up_day(5)
    parsed = parse_clean(clean_topic(spark, events))
    dim = E.user_dim(parsed)
    country = {r["uid"]: r["country_name"] for r in dim.collect()}
    minute = lambda e: dt.datetime(1970, 1, 1) + dt.timedelta(minutes=e["time"] // 60_000)
    bought, revenue, slots, daily = defaultdict(list), Counter(), Counter(), defaultdict(set)
    for e in events:
        if e["event-type"] == "in-app-purchase":
            bought[minute(e)].append(e)
            revenue[minute(e), country.get(e["user-id"]) or "UNKNOWN"] += e["purchase_value"]
        elif e["event-type"] == "match":
            slots.update((minute(e), country.get(e[side]) or "UNKNOWN") for side in ("user-a", "user-b"))
        else:
            daily[minute(e).date(), e["country_name"], e["platform"]].add(e["user-id"])
    metrics = {r["window_start"]: tuple(r[c] for c in ("purchase_count", "revenue", "distinct_users")) for r in R.purchase_metrics(E.purchases(parsed)).collect()}
    assert metrics == {m: (len(es), sum(e["purchase_value"] for e in es), len({e["user-id"] for e in es})) for m, es in bought.items()}
    assert {(r["window_start"], r["country_name"]): r["revenue"] for r in R.revenue_by_country_joined(parsed, dim).collect()} == revenue
    assert {(r["window_start"], r["country_name"]): r["matches"] for r in R.matches_by_country_joined(parsed, dim).collect()} == slots
    assert {tuple(r)[:3]: r[3] for r in R.daily_distinct_users(parsed).collect()} == {k: len(v) for k, v in daily.items()}


def test_daily_counts_integer_ids_as_text_and_null_groups(spark):
    events = [init(7, "X", "IOS"), init("7", "X", "IOS"), {"event-type": "init", "time": T, "platform": "IOS"},
              {"event-type": "init", "time": T, "user-id": "u9", "platform": "WEB"}]
    out = {(r[1], r[2]): r[3] for r in R.daily_distinct_users(parse_clean(clean_topic(spark, events))).collect()}
    assert out == {("X", "IOS"): 1, (None, "IOS"): 0, (None, "WEB"): 1}


def test_window_edges_and_utc_days(spark):
    minute = 1719100020000  # 23:47:00.000 UTC
    midnight = 1719100800000  # 2024-06-23 00:00:00 UTC
    events = [buy("u", 1.0, minute - 1), buy("u", 1.0, minute), init("a", "X", "P", midnight - 1), init("b", "X", "P", midnight)]
    parsed = parse_clean(clean_topic(spark, events))
    starts = sorted(r["window_start"] for r in R.purchase_metrics(E.purchases(parsed)).collect())
    assert starts == [dt.datetime(2024, 6, 22, 23, 46), dt.datetime(2024, 6, 22, 23, 47)]
    days = sorted(r["event_date"] for r in R.daily_distinct_users(parsed).collect())
    assert days == [dt.date(2024, 6, 22), dt.date(2024, 6, 23)]


def test_same_country_and_self_matches_add_two(spark):
    events = [init("a", "X", "P"), init("b", "X", "P"), match("a", "b", T), match("a", "a", T), match("c", "d", T)]
    parsed = parse_clean(clean_topic(spark, events))
    out = {r["country_name"]: r["matches"] for r in R.matches_by_country_joined(parsed, E.user_dim(parsed)).collect()}
    assert out == {"X": 4, "UNKNOWN": 2}
    assert R.match_volume(parsed).first()["matches"] == 3


def test_earliest_init_wins_with_null_first_ties(spark):
    events = [init("u", "B", "WEB", T + 5), init("u", "A", "IOS", T), init("v", "Z", "P", T), init("v", None, "P", T)]
    dims = {r["uid"]: (r["country_name"], r["platform"]) for r in E.user_dim(parse_clean(clean_topic(spark, events))).collect()}
    assert dims == {"u": ("A", "IOS"), "v": (None, "P")}


def test_purchase_without_init_is_unknown(spark):
    events = [init("u1", "X", "P"), buy("u1", 2.0, T), buy("ghost", 3.0, T), buy(None, 1.0, T)]
    parsed = parse_clean(clean_topic(spark, events))
    enriched = {(r["user_id"], r["country_name"]) for r in E.enrich_purchases(parsed).collect()}
    assert enriched == {("u1", "X"), ("ghost", "UNKNOWN"), (None, "UNKNOWN")}
    missing = [(r["user_id"], r["purchases"], r["revenue"]) for r in R.purchasers_without_init(parsed, E.user_dim(parsed)).collect()]
    assert missing == [("ghost", 1, 3.0)]


def test_conflicting_inits(spark):
    events = [init("u", "A", "IOS"), init("u", "A", "IOS", T + 1), init("u", None, "IOS", T + 2), init("w", "A", "IOS")]
    rows = R.conflicting_inits(parse_clean(clean_topic(spark, events))).collect()
    assert [(r["uid"], r["inits"], r["pairs"], r["country_name"]) for r in rows] == [("u", 3, 2, "A")]


def test_lenient_parse(spark):
    events = ['{"event-type": "init", "time": 1.5, "user-id": true, "platform": 7}', "[1]", "not json",
              '{"event-type": "in-app-purchase", "time": 5, "purchase_value": 5}']
    rows = parse_clean(clean_topic(spark, events)).orderBy("kafka_offset").collect()
    assert (rows[0]["time"], rows[0]["user_id"], rows[0]["platform"]) == (None, None, "7")
    assert rows[1]["event_type"] is None and rows[2]["event_type"] is None
    assert rows[3]["purchase_value"] == 5.0 and rows[3]["ts"] == dt.datetime(1970, 1, 1, 0, 0, 0, 5000)


def test_dedupe_compares_as_json(spark):
    events = ['{"a": 1, "b": {"x": 5}}', '{"b":{"x":5.0},"a":1}', '{"a": 1, "b": {"x": 6}}', '{"a":"1","b":{"x":5}}']
    rows = {(r["kafka_offset"], r["copies"]) for r in dedupe_events(clean_topic(spark, events)).collect()}
    assert rows == {(0, 2), (2, 1), (3, 1)}


def test_approx_counts_stay_close(spark):
    events = [buy(f"u{i % 997}", 1.0, T + (i % 3) * 60_000) for i in range(6000)]
    parsed = parse_clean(clean_topic(spark, events))
    exact = {r["window_start"]: r["distinct_users"] for r in R.purchase_metrics(E.purchases(parsed)).collect()}
    approx = {r["window_start"]: r["approx_users"] for r in R.approx_purchasers(E.purchases(parsed)).collect()}
    assert exact.keys() == approx.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= max(0.05 * n, 1)


def test_approx_daily_from_sketches(spark):
    events = [init(f"u{i}", "X", "P", T + i) for i in range(3000)] + [init(f"u{i}", "Y", "P", T) for i in range(5)]
    parsed = parse_clean(clean_topic(spark, events))
    exact = {(r[1], r[2]): r[3] for r in R.daily_distinct_users(parsed).collect()}
    approx = {(r[1], r[2]): r[3] for r in R.approx_daily_distinct_users(parsed).collect()}
    assert approx[("Y", "P")] == exact[("Y", "P")] == 5
    assert abs(approx[("X", "P")] - 3000) <= 0.05 * 3000


def test_slots_keep_repeats_and_nulls(spark):
    events = [match("a", "a", T), match("a", "a", T), {"event-type": "match", "time": T, "user-a": "z"}]
    slots = E.match_player_slots(parse_clean(clean_topic(spark, events)))
    assert slots.count() == 6
    assert slots.filter(F.col("uid").isNull()).count() == 1
