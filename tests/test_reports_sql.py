"""Reports agree with their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb
import pytest

from breakshot.plans import dead_letter_jobs as DL
from breakshot.plans import report_jobs as RJ
from breakshot.plans import report_sql as SQL

CASES = [
    ("user_dim", RJ.user_dim, SQL.USER_DIM),
    ("minute_purchase_metrics", RJ.minute_purchase_metrics, SQL.MINUTE_PURCHASE_METRICS),
    ("hourly_purchase_metrics", RJ.hourly_purchase_metrics, SQL.HOURLY_PURCHASE_METRICS),
    ("minute_revenue_by_country", RJ.minute_revenue_by_country, SQL.MINUTE_REVENUE_BY_COUNTRY),
    ("minute_matches_by_country", RJ.minute_matches_by_country, SQL.MINUTE_MATCHES_BY_COUNTRY),
    ("minute_match_volume", RJ.minute_match_volume, SQL.MINUTE_MATCH_VOLUME),
    ("daily_report_job", RJ.daily_report_job, SQL.DAILY_REPORT),
    ("purchasers_without_init", RJ.purchasers_without_init, SQL.PURCHASERS_WITHOUT_INIT),
    ("conflicting_inits", RJ.conflicting_inits, SQL.CONFLICTING_INITS),
    ("match_player_slots", RJ.match_player_slots, SQL.MATCH_PLAYER_SLOTS),
    ("enrich_purchases", RJ.enrich_purchases, SQL.ENRICH_PURCHASES),
    ("dead_letters_by_reason", DL.dead_letters_by_reason, SQL.DEAD_LETTERS_BY_REASON),
    ("dlq_replay_counters", DL.dlq_replay_counters, SQL.DLQ_REPLAY_COUNTERS),
]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def duck(tables_dir: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("clean_events", "dead_letters", "raw_events", "country_lookup"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.sql(sql)
    assert rel.columns == columns, (rel.columns, columns)
    return Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_matches_reference_sql(spark, sf0001, name, query, sql, scale):
    tables = os.path.join(os.path.dirname(sf0001), scale)
    df = query(spark, tables)
    got = Counter(tuple(_norm(v) for v in row) for row in df.collect())
    expected = duck(tables, sql, df.columns)
    assert got == expected, (len(got), len(expected), list((got - expected).items())[:3], list((expected - got).items())[:3])
