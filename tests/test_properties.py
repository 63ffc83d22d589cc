"""Properties on generated inputs, and checks of the physical plans of every job."""

from __future__ import annotations

import datetime as dt
import importlib
import io
import contextlib
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from firmlens.operators import finance
from firmlens.schemas import TABLE_SCHEMAS

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def table(spark, name, rows):
    schema = TABLE_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


entry = st.fixed_dictionaries({
    "person": st.sampled_from(["A", "B", None]),
    "deliverable": st.sampled_from([1, 2, 3, None]),
    "day": st.integers(0, 3),
    "minute": st.integers(0, 5),
    "hours": st.one_of(st.none(), st.decimals(min_value=0, max_value=12, places=1)),
})


@SETTINGS
@given(amounts=st.lists(st.floats(min_value=0, max_value=250000, allow_nan=False), min_size=1, max_size=10))
def test_instalments_sum_to_budget(spark, amounts):
    budget = spark.createDataFrame(
        [(1, 100 + i, "Travel", a, True) for i, a in enumerate(amounts)],
        "ProjectID bigint, DeliverableID bigint, Category string, Amount double, IsBillable boolean",
    )
    projects = table(spark, "projects", [{"ProjectID": 1, "PlannedStartDate": dt.date(2016, 1, 1), "PlannedEndDate": dt.date(2016, 6, 30), "ActualEndDate": dt.date(2016, 3, 1)}])
    parts = finance.split_instalments(budget, projects)
    totals = {r.DeliverableID: r.total for r in parts.groupBy("DeliverableID").agg(F.sum("Amount").alias("total")).collect()}
    assert all(r.Date <= dt.date(2016, 3, 1) for r in parts.collect())
    for i, a in enumerate(amounts):
        rounded = Decimal(str(round(Decimal(repr(a)), 2)))
        if rounded > 0:
            assert totals[100 + i] == rounded


_MODULES = ["time_tracking", "people", "staffing", "money", "projects", "quality", "reports", "ingest"]


def _job(name):
    for m in _MODULES:
        fn = getattr(importlib.import_module(f"firmlens.plans.{m}"), name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


_PY_UDF_ALLOWED = {"consultant_identity"}


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()
