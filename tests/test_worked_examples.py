"""Formula operators on small rows built here, including odd rows (nulls, repeats, ties)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from firmlens.operators import delivery, finance, payroll, reports, staffing, workforce
from firmlens.rules import HEADCOUNT_SHARE, PROMOTION_MIN_YEARS, TEAM_SHARE
from firmlens.schemas import TABLE_SCHEMAS

D = dt.date


def table(spark, name, rows):
    """Rows of a declared table, made up for the tests; missing columns are NULL."""
    schema = TABLE_SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def test_plan_end_and_hours(spark):
    projects = table(spark, "projects", [{"ProjectID": 12, "PlannedStartDate": D(2015, 1, 5)}])
    plans = table(spark, "project_plans", [{"ProjectID": 12, "CustomData": '{"target_team_size": 5}'}])
    row = delivery.project_plan_dates(projects, plans).collect()[0]
    assert (row.Months, row.TeamSize, row.PlanEnd, row.PlanHours) == (1, 5, D(2015, 2, 3), 630)
    assert row.TargetHours == 693


@pytest.mark.parametrize("start, n, expected", [
    (D(2015, 1, 9), 1, D(2015, 1, 12)),   # Friday -> Monday
    (D(2015, 1, 10), 1, D(2015, 1, 12)),  # Saturday -> Monday
    (D(2015, 1, 11), 1, D(2015, 1, 12)),  # Sunday -> Monday
    (D(2015, 1, 8), 2, D(2015, 1, 12)),   # Thursday + 2 -> Monday
])
def test_add_weekdays(spark, start, n, expected):
    from firmlens.functions.columns import add_weekdays
    got = spark.createDataFrame([(start,)], "d date").select(add_weekdays(F.col("d"), F.lit(n)).alias("x")).collect()[0].x
    assert got == expected


def test_billing_rate_example(spark):
    df = spark.createDataFrame([(3, 5, "Fixed"), (3, 5, "T&M"), (7, 5, "Fixed"), (2, 30, "Other")], "t bigint, y int, k string")
    got = [r.r for r in df.select(finance.billing_rate(F.col("t"), F.col("y"), F.col("k")).alias("r")).collect()]
    assert got == [Decimal("270.00"), Decimal("300.00"), None, None]


def test_promotion_score_example(spark):
    roster = spark.createDataFrame([("A", 2, 2011), ("B", 6, 2000), ("C", 1, None)], "ConsultantID string, TitleID bigint, HireYear int")
    years = spark.createDataFrame([("A", 3.0), ("B", 9.0), ("C", 0.2)], "ConsultantID string, YearsInRole double")
    got = {r.ConsultantID: r.Score for r in workforce.promotion_scores(roster, years, 2016, PROMOTION_MIN_YEARS).collect()}
    assert got["A"] == pytest.approx(0.75)
    assert got["B"] == 0.0 and got["C"] == 0.0


def test_title_pyramid_example(spark):
    roster = spark.createDataFrame([(f"P{i}", 1) for i in range(100)], "ConsultantID string, TitleID bigint")
    got = [r.Slots for r in workforce.headcount_gap(roster, "0", HEADCOUNT_SHARE).orderBy("TitleID").collect()]
    assert got == [25, 32, 28, 14, 7, 2]


def test_team_quota_examples(spark):
    plans = table(spark, "project_plans", [
        {"ProjectID": 1, "CustomData": '{"target_team_size": 5}'},
        {"ProjectID": 2, "CustomData": '{"target_team_size": 10}'},
        {"ProjectID": 3, "CustomData": '{"target_team_size": 15}'},
        {"ProjectID": 4, "CustomData": '{"target_team_size": "15"}'},  # text size: left out
        {"ProjectID": 5, "CustomData": '{"target_team_size": 1'},      # truncated on purpose (made up for the test): left out
    ])
    got = {}
    for r in staffing.team_quotas(plans, TEAM_SHARE).collect():
        got.setdefault(r.ProjectID, {})[r.TitleID] = r.Quota
    assert sorted(got) == [1, 2, 3]
    assert [got[1][t] for t in range(1, 7)] == [1, 1, 1, 1, 1, 1]
    assert [got[2][t] for t in range(1, 7)] == [2, 3, 1, 1, 1, 1]
    assert [got[3][t] for t in range(1, 7)] == [5, 4, 2, 1, 1, 1]


def test_hourly_cost_examples(spark):
    history = table(spark, "title_history", [{"ID": 1, "ConsultantID": "A", "StartDate": D(2016, 1, 1), "Salary": 104000}])
    monthly = finance.hourly_cost_from_salary(history).collect()[0].HourlyCost
    annual = finance.hourly_cost_from_salary(history, annual_basis=True).collect()[0].HourlyCost
    assert monthly == pytest.approx(5.416667, rel=1e-6) and annual == pytest.approx(65.0)


def test_non_billable_examples(spark):
    # Made-up person and payments for the test.
    consultants = table(spark, "consultants", [{"ConsultantID": "A", "FirstName": " Ann ", "LastName": "Lee"}])
    pay = table(spark, "payroll", [
        {"PayRollID": 1, "ConsultantID": "A", "EffectiveDate": D(2016, 1, 15)},
        {"PayRollID": 2, "ConsultantID": "A", "EffectiveDate": D(2016, 2, 15)},
        {"PayRollID": 3, "ConsultantID": "A", "EffectiveDate": D(2016, 3, 15)},
        {"PayRollID": 4, "ConsultantID": "a", "EffectiveDate": D(2016, 3, 15)},  # other case: unknown person
    ])
    ts = table(spark, "timesheets", [
        {"ID": 1, "ConsultantID": "A", "Date": D(2016, 1, 4), "Hours": Decimal("100")},
        {"ID": 2, "ConsultantID": "A", "Date": D(2016, 2, 4), "Hours": Decimal("170")},
        {"ID": 2, "ConsultantID": "A", "Date": D(2016, 2, 4), "Hours": Decimal("170")},
    ])
    got = {r.Date.month: (r.Hours, r.NonBillableHours, r.FirstName) for r in reports.non_billable_time(pay, ts, consultants).collect()}
    assert got == {1: (Decimal("100.0"), Decimal("60.0"), " Ann "), 2: (Decimal("170.0"), Decimal("0.0"), " Ann "), 3: (Decimal("0.0"), Decimal("160.0"), " Ann ")}


def test_pay_schedule_example(spark):
    history = table(spark, "title_history", [
        {"ID": 1, "ConsultantID": "A", "StartDate": D(2015, 3, 15), "EndDate": D(2015, 6, 14), "EventType": "Hire", "Salary": 60000},
        {"ID": 2, "ConsultantID": "A", "StartDate": D(2015, 1, 1), "EndDate": D(2015, 6, 14), "EventType": "Attrition", "Salary": 60000},
        {"ID": 3, "ConsultantID": "B", "StartDate": D(2016, 1, 31), "EndDate": None, "EventType": "Hire", "Salary": 12000},
    ])
    rows = payroll.payroll_schedule(history, 2016).collect()
    a = sorted((r.EffectiveDate, r.Amount) for r in rows if r.ConsultantID == "A")
    assert a == [(D(2015, 3, 15), Decimal("5000.00")), (D(2015, 4, 15), Decimal("5000.00")), (D(2015, 5, 15), Decimal("5000.00"))]
    b = sorted(r.EffectiveDate for r in rows if r.ConsultantID == "B")
    assert b[:3] == [D(2016, 1, 31), D(2016, 2, 29), D(2016, 3, 31)] and len(b) == 12


def test_availability_without_assignments(spark):
    consultants = table(spark, "consultants", [{"ConsultantID": "A", "HireYear": 2015}, {"ConsultantID": "B", "HireYear": 2015}])
    history = table(spark, "title_history", [{"ID": 1, "ConsultantID": "A", "TitleID": 4, "StartDate": D(2015, 1, 1)}])
    team = table(spark, "project_team", [{"ID": 1, "ProjectID": 7, "ConsultantID": "B", "StartDate": D(2016, 1, 1)}])
    got = {r.ConsultantID: (r.ActiveCount, r.Rank) for r in staffing.consultant_availability(consultants, history, team, "2016-06-30").collect()}
    assert got == {"A": (0, 1), "B": (1, 2)}


def test_indirect_cost_first_two_months(spark):
    calendar = spark.createDataFrame(
        [(1, D(2015, 1, 31), 0, True), (1, D(2015, 2, 28), 1, False)], "BusinessUnitID bigint, MonthEnd date, MonthIndex int, FirstMonth boolean"
    )
    got = [r["Non-proj Labor Costs"] for r in reports.indirect_costs(calendar).orderBy("MonthEnd").collect()]
    assert got == [Decimal("251250.00"), Decimal("252875.71")]


def test_workload_never_below_zero(spark):
    team = table(spark, "project_team", [
        {"ID": 1, "ProjectID": 1, "ConsultantID": "A", "StartDate": D(2016, 2, 1), "EndDate": D(2016, 1, 10)},
        {"ID": 2, "ProjectID": 2, "ConsultantID": "A", "StartDate": D(2016, 3, 1)},
    ])
    got = staffing.consultant_workload(team, "2016-12-31").collect()[0]
    assert (got.ActiveProjects, got.LastEventDate) == (2, D(2016, 3, 1))


def test_rate_card_variants(spark):
    team = table(spark, "project_team", [{"ID": 1, "ProjectID": 5, "ConsultantID": "A"}, {"ID": 2, "ProjectID": 5, "ConsultantID": "B"}])
    history = table(spark, "title_history", [
        {"ID": 1, "ConsultantID": "A", "TitleID": 3, "StartDate": D(2014, 1, 1)},
        {"ID": 2, "ConsultantID": "B", "TitleID": 3, "StartDate": D(2015, 1, 1)},
    ])
    base = finance.rate_card_base(team, history, uplift=1.13).collect()
    assert [(r.TitleID, r.Rate) for r in base] == [(3, Decimal("225.00"))]
    consultants = table(spark, "consultants", [{"ConsultantID": "A", "HireYear": 2011}, {"ConsultantID": "B", "HireYear": 2013}])
    projects = table(spark, "projects", [{"ProjectID": 5, "Type": "T&M", "PlannedStartDate": D(2016, 3, 1)}])
    rates = {r.TitleID: r.Rate for r in finance.rate_card_all_titles(projects, consultants, history).collect()}
    # Title 3 holders on 2016-01-01 have 5 and 3 years: mean 4 -> 200 + 200 x 0.4; nobody else: 5 years.
    assert rates[3] == Decimal("280.00") and rates[1] == Decimal("150.00") and len(rates) == 6


def test_progress_variants(spark):
    deliverables = table(spark, "deliverables", [
        {"DeliverableID": 1, "ProjectID": 1, "PlannedHours": Decimal("30"), "ActualHours": Decimal("30"), "Progress": 100},
        {"DeliverableID": 2, "ProjectID": 1, "PlannedHours": Decimal("10"), "ActualHours": Decimal("1"), "Progress": 10},
        {"DeliverableID": 3, "ProjectID": 2, "PlannedHours": None, "ActualHours": None, "Progress": None},
    ])
    weighted = {r.ProjectID: r.Progress for r in delivery.project_progress(deliverables, "weighted").collect()}
    assert weighted == {1: 78, 2: 0}
    hours = {r.ProjectID: r.Progress for r in delivery.project_progress(deliverables, "hours").collect()}
    assert hours == {1: 78, 2: 0}
    projects = table(spark, "projects", [{"ProjectID": 1, "ActualHours": Decimal("55.5")}])
    plans = table(spark, "project_plans", [{"ProjectID": 1, "CustomData": '{"target_hours": 111}'}])
    target = delivery.project_progress(deliverables, "target", projects, plans).collect()
    assert [(r.ProjectID, r.Progress) for r in target] == [(1, 50)]


def test_legacy_spread_and_project_count(spark):
    projects = table(spark, "projects", [
        {"ProjectID": 1, "Type": "T&M", "EstimatedBudget": Decimal("1000.00")},
        {"ProjectID": 2, "Type": "Fixed", "Price": Decimal("100.00")},
    ])
    deliverables = table(spark, "deliverables", [
        {"DeliverableID": 1, "ProjectID": 1, "PlannedHours": Decimal("1")},
        {"DeliverableID": 2, "ProjectID": 1, "PlannedHours": Decimal("2")},
        {"DeliverableID": 3, "ProjectID": 2, "PlannedHours": Decimal("1")},
        {"DeliverableID": 4, "ProjectID": 2, "PlannedHours": Decimal("2")},
    ])
    modern = {r.DeliverableID: r.Price for r in finance.prorate_price(projects, deliverables).collect()}
    assert modern == {3: Decimal("33.33"), 4: Decimal("66.67")}
    legacy = {r.DeliverableID: r.Price for r in finance.prorate_price(projects, deliverables, include_budgets=True).collect()}
    assert legacy == {1: Decimal("333.00"), 2: Decimal("667.00"), 3: Decimal("33.00"), 4: Decimal("67.00")}
    roster = spark.createDataFrame([(f"P{i}",) for i in range(30)], "ConsultantID string")
    assert workforce.legacy_project_count(roster, 0.2).collect()[0].Projects == 8
    assert workforce.legacy_project_count(roster.limit(4), 0.2).collect()[0].Projects == 5


def test_latest_and_latest_open_title(spark):
    history = table(spark, "title_history", [
        {"ID": 1, "ConsultantID": "A", "TitleID": 1, "StartDate": D(2015, 1, 1), "EndDate": None},
        {"ID": 2, "ConsultantID": "A", "TitleID": 2, "StartDate": D(2016, 1, 1), "EndDate": D(2016, 5, 1)},
        {"ID": 3, "ConsultantID": "A", "TitleID": 5, "StartDate": D(2016, 1, 1), "EndDate": D(2016, 5, 1)},  # same start: larger ID wins
    ])
    assert workforce.latest_title(history).collect()[0].TitleID == 5
    assert workforce.latest_title(history, open_only=True).collect()[0].TitleID == 1


def test_transliteration_callable(spark):
    from firmlens.operators import quality

    # Made-up names for the test: one Cyrillic, one accented Latin.
    consultants = table(spark, "consultants", [
        {"ConsultantID": "C000000011", "FirstName": "Иван", "LastName": "Петров"},
        {"ConsultantID": "C000000012", "FirstName": "Zoë Ann", "LastName": "Brontë Smith"},
    ])
    plain = {r.ConsultantID: r.ProposedEmail for r in quality.consultant_identity(consultants, "staff.example").collect()}
    assert plain == {"C000000011": None, "C000000012": "zabrontësmith0012@staff.example"}
    table_map = {"Иван": "Ivan", "Петров": "Petrov"}
    converted = {r.ConsultantID: (r.NeedsTransliteration, r.ProposedEmail) for r in quality.consultant_identity(consultants, "staff.example", table_map.get).collect()}
    assert converted["C000000011"] == (True, "ipetrov0011@staff.example")


def test_assign_weighted_generic(spark):
    from firmlens.operators import quality

    clients = spark.createDataFrame([(i,) for i in range(2000)], "ClientID bigint")
    got = quality.assign_weighted(clients, "ClientID", {1: 0.5, 2: 0.5, 3: 1.0}, seed=3, eligible=[1, 2], output="Region").groupBy("Region").count().collect()
    counts = {r.Region: r["count"] for r in got}
    assert set(counts) == {1, 2} and abs(counts[1] - 1000) < 4 * (2000 * 0.25) ** 0.5 + 1
