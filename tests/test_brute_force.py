"""Jobs whose result SQL cannot state simply, checked against plain-Python versions."""

from __future__ import annotations

import math
import unicodedata
from collections import defaultdict
from decimal import Decimal

import pandas as pd
import pytest

from firmlens.plans import people, quality
from tests.sqlcheck import assert_same, duck

DATASETS = ["sf0.001", "odd"]


def _frame(folder, table):
    return duck(folder).execute(f"SELECT * FROM {table}").df()


def _none(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    return v


def _title_on(history, person, day):
    best = None
    for r in history.get(person, []):
        if r["StartDate"] is not None and day is not None and r["StartDate"] <= day:
            key = (r["StartDate"], r["ID"])
            if best is None or key > best[0]:
                best = (key, r["TitleID"])
    return None if best is None else best[1]


def _rebuild_history(rows):
    events = {}
    for r in rows:
        if r["ConsultantID"] is None or r["StartDate"] is None or r["Salary"] is None:
            continue
        kind = {"Hire": 0, "Promotion": 1, "Attrition": 2, "Layoff": 2}.get(r["EventType"])
        if kind is None:
            continue
        day = r["EndDate"] if kind == 2 else r["StartDate"]
        if day is None:
            continue
        key = (r["ConsultantID"], r["EventType"], day)
        if key not in events or r["ID"] > events[key]["ID"]:
            events[key] = dict(r, day=day, kind=kind)
    per = defaultdict(list)
    for e in events.values():
        per[e["ConsultantID"]].append(e)
    out = []
    for person, evs in per.items():
        evs.sort(key=lambda e: (e["day"], e["kind"], e["ID"]))
        open_row = None
        for e in evs:
            if e["kind"] == 0 and open_row is None:
                open_row = dict(TitleID=e["TitleID"], StartDate=e["day"], EventType="Hire", Salary=e["Salary"])
            elif e["kind"] == 1 and open_row is not None:
                out.append((person, open_row["TitleID"], open_row["StartDate"], e["day"] - pd.Timedelta(days=1), open_row["EventType"], open_row["Salary"]))
                raised = max(e["Salary"], (open_row["Salary"] * 11) // 10)
                open_row = dict(TitleID=e["TitleID"], StartDate=e["day"], EventType="Promotion", Salary=raised)
            elif e["kind"] == 2 and open_row is not None:
                out.append((person, open_row["TitleID"], open_row["StartDate"], e["day"], open_row["EventType"], open_row["Salary"]))
                out.append((person, open_row["TitleID"], e["day"].replace(month=1, day=1), e["day"], e["EventType"], open_row["Salary"]))
                open_row = None
        if open_row is not None:
            out.append((person, open_row["TitleID"], open_row["StartDate"], None, open_row["EventType"], open_row["Salary"]))
    return out


@pytest.mark.parametrize("dataset", DATASETS + ["sf0.01"])
def test_history_from_events_matches_fold(spark, root, dataset):
    folder = root / dataset
    rows = []
    for r in _frame(folder, "title_history").to_dict("records"):
        r = {k: _none(v) for k, v in r.items()}
        for c in ("StartDate", "EndDate"):
            r[c] = None if r[c] is None else pd.Timestamp(r[c]).date()
        rows.append(r)
    expected = _rebuild_history(rows)
    got = people.history_from_events(spark, str(folder)).collect()
    assert_same([tuple(x) for x in got], expected, label=f"history_from_events@{dataset}")


def _latin(name):
    if name is None:
        return None
    s = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c) and not unicodedata.category(c).startswith("M"))
    return bool(s) and all(c.isspace() or ("a" <= c.lower() <= "z") for c in s)


@pytest.mark.parametrize("dataset", DATASETS + ["sf0.01"])
def test_consultant_identity(spark, root, dataset):
    folder = root / dataset
    expected = []
    for r in _frame(folder, "consultants").to_dict("records"):
        r = {k: _none(v) for k, v in r.items()}
        fl, ll = _latin(r["FirstName"]), _latin(r["LastName"])
        both = bool(fl) and bool(ll)
        email = None
        if both:
            initials = "".join(p[0] for p in r["FirstName"].split())
            email = (initials + "".join(r["LastName"].split())).lower() + r["ConsultantID"][-4:] + "@staff.example"
        expected.append((r["ConsultantID"], fl, ll, not both, email))
    got = quality.consultant_identity(spark, str(folder)).collect()
    assert_same([tuple(x) for x in got], expected, label=f"consultant_identity@{dataset}")


def test_weighted_unit_assignment_is_repeatable_and_proportional(spark, root):
    folder = str(root / "sf0.01")
    a = quality.weighted_unit_assignment(spark, folder)
    b = quality.weighted_unit_assignment(spark, folder).repartition(7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    counts = defaultdict(int)
    rows = a.collect()
    for _, unit in rows:
        counts[unit] += 1
    n = len(rows)
    for unit, w in {1: 0.6, 2: 0.1, 3: 0.2, 4: 0.1}.items():
        assert abs(counts[unit] - n * w) <= 4 * math.sqrt(n * w * (1 - w)) + 1, (unit, counts[unit], n * w)
