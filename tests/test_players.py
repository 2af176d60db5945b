"""Player reports and arrival delays against plain loops over the parsed events."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest

from breakshot.operators import players as P
from breakshot.plans import report_jobs as RJ

MAX_TIME = 253402300799999


@pytest.fixture(params=["odd", "sf0.001"])
def tables(request, sf0001):
    return os.path.join(os.path.dirname(sf0001), request.param)


def test_profiles(spark, tables):
    seen, last = defaultdict(lambda: [0, 0]), {}
    for row in P.match_events(RJ.clean_events(spark, tables)).collect():
        event = row["event"]
        for uid in {event["user-a"], event["user-b"]} - {None}:
            seen[uid][0] += 1
            seen[uid][1] += event["winner"] == uid
        for side in "ab":
            uid, block = event[f"user-{side}"], event[f"user-{side}-postmatch-info"]
            if uid is not None and block is not None and event["time"] is not None:
                key = (event["time"], row["broker_ts"], row["kafka_partition"], row["kafka_offset"], side)
                if uid not in last or key > last[uid][0]:
                    last[uid] = key, (block["level-after-match"], block["coin-balance-after-match"], block["device"])
    got = {r["uid"]: tuple(r)[1:6] for r in RJ.player_profiles(spark, tables).collect()}
    assert got == {u: (*n, *(last[u][1] if u in last else (None,) * 3)) for u, n in seen.items()}
    assert got


def test_retention(spark, tables):
    days = defaultdict(set)
    for r in RJ.clean_with_late_inits(spark, tables).collect():
        if r["event_type"] == "init" and r["user_id"] is not None and r["time"] is not None and 0 <= r["time"] <= MAX_TIME:
            days[r["user_id"]].add(r["time"] // 86_400_000)
    expected = defaultdict(int)
    for active in days.values():
        for day in active:
            expected[min(active), day - min(active)] += 1
    got = {((r["cohort_date"].toordinal() - 719163), r["day"]): r["users"] for r in RJ.player_retention(spark, tables).collect()}
    assert got == expected and got


def test_arrival_delays(spark, tables):
    delays = defaultdict(list)
    parsed = RJ.clean_with_late_inits(spark, tables)
    for r in parsed.selectExpr("event_type", "time", "unix_millis(broker_ts) AS arrived").collect():
        if r["time"] is not None and 0 <= r["time"] <= MAX_TIME:
            delays[r["event_type"]].append(r["arrived"] - r["time"])
    expected = {
        k: (len(v), *[sorted(v)[math.ceil(len(v) * share / 1000) - 1] for share in (900, 990, 999, 1000)]) for k, v in delays.items()
    }
    assert {r["event_type"]: tuple(r)[1:] for r in RJ.watermark_delay(spark, tables).collect()} == expected
    assert expected
