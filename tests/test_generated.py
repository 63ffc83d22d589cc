"""Operators on generated inputs against plain-Python statements of their rules."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_EVEN, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from firmlens.functions.columns import add_weekdays
from firmlens.operators import staffing, workforce
from firmlens.rules import TEAM_SHARE
from firmlens.schemas import TABLE_SCHEMAS
from tests.test_brute_force import _rebuild_history

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _nth_weekday_after(start: dt.date, n: int) -> dt.date:
    day, seen = start, 0
    while seen < n:
        day += dt.timedelta(days=1)
        if day.weekday() < 5:
            seen += 1
    return day


@SETTINGS
@given(cases=st.lists(st.tuples(st.dates(dt.date(2010, 1, 1), dt.date(2030, 12, 31)), st.integers(1, 300)), min_size=1, max_size=40))
def test_add_weekdays_matches_counting(spark, cases):
    df = spark.createDataFrame(cases, "d date, n int")
    got = [r.x for r in df.select(add_weekdays(F.col("d"), F.col("n")).alias("x")).collect()]
    assert got == [_nth_weekday_after(d, n) for d, n in cases]


def _quotas(n: int) -> list[int]:
    q = [max(1, int((Decimal(n - 1) * Decimal(TEAM_SHARE[t])).quantize(Decimal(1), ROUND_HALF_EVEN))) for t in range(1, 7)]
    while sum(q) > n - 1 and max(q) > 1:
        q[q.index(max(q))] -= 1
    return q


def test_team_quotas_for_every_size(spark):
    sizes = list(range(-1, 80))
    plans = spark.createDataFrame([(i, f'{{"target_team_size": {n}}}') for i, n in enumerate(sizes)], TABLE_SCHEMAS["project_plans"])
    got = {}
    for r in staffing.team_quotas(plans, TEAM_SHARE).collect():
        got.setdefault(r.ProjectID, [0] * 6)[r.TitleID - 1] = r.Quota
    for i, n in enumerate(sizes):
        if n < 2:
            assert i not in got
        else:
            assert got[i] == _quotas(n), n


event = st.fixed_dictionaries({
    "kind": st.sampled_from(["Hire", "Promotion", "Attrition", "Layoff", "Continuation"]),
    "day": st.integers(0, 1500),
    "title": st.integers(1, 6),
    "salary": st.integers(30000, 250000),
})


@SETTINGS
@given(people=st.lists(st.lists(event, min_size=1, max_size=8), min_size=1, max_size=6))
def test_history_rebuild_matches_fold(spark, people):
    base = dt.date(2012, 1, 1)
    rows, next_id = [], 1
    for p, events in enumerate(people):
        for e in events:
            day = base + dt.timedelta(days=e["day"])
            leaver = e["kind"] in ("Attrition", "Layoff")
            rows.append({
                "ID": next_id, "ConsultantID": f"P{p}", "TitleID": e["title"],
                "StartDate": day.replace(month=1, day=1) if leaver else day, "EndDate": day if leaver else None,
                "EventType": e["kind"], "Salary": e["salary"],
            })
            next_id += 1
    schema = TABLE_SCHEMAS["title_history"]
    history = spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)
    got = sorted(map(tuple, workforce.history_from_events(history).collect()), key=str)
    assert got == sorted(_rebuild_history(rows), key=str)
