"""Countries as known at a time, and changes of the user dimension, against plain loops over parsed events."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

import pytest

from breakshot.plans import report_jobs


def first(inits):
    """The values of the earliest init; ties go by country, then platform, nulls first."""
    best = min(inits, key=lambda r: (r.time, r.country_name is not None, r.country_name or "", r.platform is not None, r.platform or ""))
    return best.country_name, best.platform


def is_init(r):
    return r.event_type == "init" and r.user_id is not None and r.time is not None


@pytest.fixture(params=["sf0001", "odd", "sf001"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_restated_revenue(spark, folder):
    parsed, late = (x.collect() for x in report_jobs.arrivals(spark, folder))
    by_user, final = defaultdict(list), defaultdict(list)
    for r in filter(is_init, parsed):
        by_user[r.user_id].append(r)
    for r in filter(is_init, [*parsed, *late]):
        final[r.user_id].append(r)
    want = defaultdict(lambda: [0, None])
    for r in parsed:
        if r.event_type == "in-app-purchase" and r.ts is not None:
            hour = r.broker_ts.replace(minute=0, second=0, microsecond=0)
            seen = [i for i in by_user[r.user_id] if i.broker_ts.replace(minute=0, second=0, microsecond=0) <= hour]
            names = [(first(i)[0] if i else None) or "UNKNOWN" for i in (seen, final[r.user_id])]
            if names[0] != names[1]:
                total = want[r.ts.date(), *names]
                total[0] += 1
                if r.purchase_value is not None:
                    total[1] = (total[1] or 0) + r.purchase_value
    found = {(r.event_date, r.live_country, r.final_country): [r.purchases, r.revenue] for r in report_jobs.restated_revenue(spark, folder).collect()}
    assert set(found) == set(want) and all(isinstance(k[0], date) for k in found)
    for k, v in want.items():
        assert found[k][0] == v[0] and found[k][1] == pytest.approx(v[1])


def test_user_dim_changes(spark, folder):
    parsed, late = (list(filter(is_init, x.collect())) for x in report_jobs.arrivals(spark, folder))
    known = defaultdict(list)
    for r in parsed:
        known[r.user_id].append(r)
    want = set()
    for batch in sorted({r.batch_id for r in late}):
        old = {u: first(i) for u, i in known.items() if i}
        arrived = [r for r in late if r.batch_id == batch]
        for r in arrived:
            known[r.user_id].append(r)
        want |= {(batch, u, *old[u], *first(known[u])) for u in {r.user_id for r in arrived} if u in old and old[u] != first(known[u])}
    rows = [tuple(r) for r in report_jobs.user_dim_changes(spark, folder).collect()]
    assert len(rows) == len(want) and set(rows) == want
