"""New project plans, invoices and cost series on small invented tables, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from firmlens.operators import billing, documents, reports, staffing
from firmlens.plans import projects
from firmlens.schemas import SURVEY_REPLIES, TABLE_SCHEMAS, UNIT_COSTS


def day(text):
    return dt.date.fromisoformat(text) if text else None


@pytest.fixture()
def table(spark):
    def make(name, *rows, schema=None):
        schema = schema or TABLE_SCHEMAS[name]
        full = []
        for row in rows:
            given = {k: day(v) if str(schema[k].dataType) == "DateType()" else Decimal(str(v)) if "Decimal" in str(schema[k].dataType) and v is not None else v for k, v in row.items()}
            full.append([given.get(f.name) for f in schema.fields])
        return spark.createDataFrame(full, schema)

    return make


def test_one_project_from_seats_to_prices(spark, table, tmp_path):
    plan = {"target_team_size": 3, "target_hours": 100, "deliverables": {"1": {"target_hours": 60}, "2": {"target_hours": 40}}}
    people = [("M", 4, 208000), ("A", 1, 62400), ("B", 3, 124800)]
    tables = {
        "projects": table("projects", dict(ProjectID=12, Type="Fixed", Status="Not Started", PlannedStartDate="2016-12-05")),
        "project_plans": table("project_plans", dict(ProjectID=12, CustomData=json.dumps(plan))),
        "project_team": table("project_team"),
        "consultants": table("consultants", *[dict(ConsultantID=c, HireYear=2014) for c, _, _ in people]),
        "title_history": table("title_history", *[dict(ID=i, ConsultantID=c, TitleID=t, StartDate="2016-01-01", EventType="Hire", Salary=s) for i, (c, t, s) in enumerate(people)]),
        "deliverables": table("deliverables"),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    (row,) = projects.plan_new_projects(spark, str(tmp_path)).collect()
    # 21 weekdays from Monday 5 December end on 3 January: 29 days, 21 of them worked by 3 people for 6 hours.
    assert (row.PlanEnd, row.PlanHours, row.TargetHours) == (day("2017-01-03"), 378, 416)
    assert [(m.ConsultantID, m.TitleID, m.Role) for m in row.Team] == [("M", 4, "Project Manager"), ("A", 1, "Team Member"), ("B", 3, "Team Lead")]
    # 126 hours each at 10.83, 3.25 and 6.50 an hour; rates 270, 108 and 216; each deliverable has every category's smallest budget.
    assert row.LabourCost == pytest.approx(2593.5) and row.ExpenseBudget == 2 * 11500
    assert row.Revenue == 126 * 594 + 2 * 8000 and row.QuotedAmount == 90844
    found = [(d.DeliverableID, d.PlannedStartDate, d.DueDate, float(d.PlannedHours), float(d.Price)) for d in row.Deliverables]
    assert found == [(1, day("2016-12-05"), day("2016-12-22"), 226.8, 54506.4), (2, day("2016-12-23"), day("2017-01-03"), 151.2, 36337.6)]


def test_invoices_budget_and_contribution_by_hand(table):
    t = {
        "projects": table("projects", dict(ProjectID=1, ClientID=7, UnitID=1, Type="T&M", PlannedStartDate="2016-01-04", EstimatedBudget=2000), dict(ProjectID=2, ClientID=8, Type="Fixed")),
        "deliverables": table("deliverables", dict(DeliverableID=10, ProjectID=1), dict(DeliverableID=20, ProjectID=2, Price=500, InvoicedDate="2016-02-03"), dict(DeliverableID=21, ProjectID=2, InvoicedDate="2016-02-09")),
        "timesheets": table(
            "timesheets", dict(ID=1, ConsultantID="A", DeliverableID=10, Date="2016-01-05", Hours=8), dict(ID=1, ConsultantID="A", DeliverableID=10, Date="2016-01-05", Hours=8),
            dict(ID=2, ConsultantID="A", DeliverableID=10, Date="2016-01-06", Hours=8), dict(ID=3, ConsultantID="Z", DeliverableID=10, Date="2016-01-06", Hours=3), dict(ID=4, ConsultantID="A", DeliverableID=20, Date="2016-01-06", Hours=5),
        ),
        "team": table("project_team", dict(ID=1, ProjectID=1, ConsultantID="A")),
        "consultants": table("consultants", dict(ConsultantID="A", HireYear=2011, BusinessUnitID=1)),
        "history": table("title_history", dict(ID=1, ConsultantID="A", TitleID=1, StartDate="2015-01-01")),
        "expenses": table("project_expenses", dict(ProjectExpenseID=1, ProjectID=1, Date="2016-01-05", Amount=900, IsBillable=True), dict(ProjectExpenseID=2, ProjectID=1, Date="2016-02-05", Amount=-900, IsBillable=True), dict(ProjectExpenseID=3, ProjectID=9, Date="2016-02-05", Amount=50, IsBillable=False)),
    }
    # Title 1 with five years' experience costs 150 an hour.
    invoices = billing.client_invoices(**t)
    found = {(r.ProjectID, str(r.Month)[:7], r.ClientID, float(r.Fees), float(r.Expenses), float(r.UnratedHours), float(r.Total)) for r in invoices.collect()}
    assert found == {(1, "2016-01", 7, 2400, 900, 3, 3300), (1, "2016-02", 7, 0, -900, 0, -900), (2, "2016-02", 8, 500, 0, 0, 500)}
    burn = billing.budget_burn(billing.time_and_material_billings(**t, period=F.col("Date")), t["projects"], "2016-12-31").collect()
    assert [(r.ProjectID, float(r.Billed), r.Share, r.ExhaustedOn) for r in burn] == [(1, 2400, 1.2, day("2016-01-05"))]
    pay = table("payroll", dict(PayRollID=1, ConsultantID="A", Amount=1000, EffectiveDate="2016-01-31"), dict(PayRollID=2, ConsultantID="?", Amount=10, EffectiveDate="2016-01-31"))
    rows = billing.unit_contribution(invoices, t["projects"], pay, t["consultants"], t["expenses"]).collect()
    assert {(r.BusinessUnitID, str(r.Month)[:7], *map(float, (r.Revenue, r.Pay, r.Expenses, r.Contribution))) for r in rows} == {
        (1, "2016-01", 3300, 1000, 900, 1400), (1, "2016-02", -900, 0, -900, 0), (None, "2016-01", 0, 10, 0, -10), (None, "2016-02", 500, 0, 50, 450),
    }


def test_three_months_of_indirect_costs(spark, table):
    months = [("2016-01-31", 0), ("2016-02-29", 1), ("2016-03-31", 2)]
    calendar = spark.createDataFrame([(2, day(m), i, i == 0) for m, i in months], "BusinessUnitID bigint, MonthEnd date, MonthIndex int, FirstMonth boolean")
    costs = table(
        "unit_costs", dict(UnitCostID=1, BusinessUnitID=2, Date="2016-01-31", LaborCost=900, OtherCost=100, InflationChange="0.01", CostFactor=1),
        dict(UnitCostID=2, BusinessUnitID=2, Date="2016-01-30", LaborCost=1000), dict(UnitCostID=3, BusinessUnitID=2, Date="2016-02-29", OtherCost=-5, InflationChange="0.01", CostFactor=2), schema=UNIT_COSTS,
    )
    rows = reports.indirect_costs(calendar, costs, inflation=0.0, seasonality=0.0, multipliers={2: 0.5}).orderBy("MonthEnd").collect()
    # Labour: 1000 x 1.01 / 2 doubled; then 510 + 505 = 1015, reported twice as high; then 510 + 507.50.
    assert [float(r["Non-proj Labor Costs"]) for r in rows] == [1010, 2030, 1017.5]
    assert [float(r["Other Expense Costs"]) for r in rows] == [101, 101, 25.25]


def test_bench_time_between_assignments(table):
    history = table("title_history", dict(ID=1, ConsultantID="A", TitleID=1, StartDate="2014-01-01", EndDate="2015-12-31"), dict(ID=2, ConsultantID="A", TitleID=2, StartDate="2016-01-01", EndDate="2016-01-20"), dict(ID=3, ConsultantID="A", TitleID=2, StartDate="2016-01-10", EndDate="2016-01-05"))
    team = table("project_team", dict(ID=1, ConsultantID="A", StartDate="2014-06-01", EndDate="2015-12-29"), dict(ID=2, ConsultantID="A", StartDate="2016-01-03", EndDate="2016-01-10"), dict(ID=3, ConsultantID="A", StartDate="2016-01-05", EndDate="2016-01-08"), dict(ID=4, ConsultantID="B", StartDate="2016-01-05"))
    found = {(r.ConsultantID, str(r.StartDate), str(r.EndDate), r.Days, r.TitleID) for r in staffing.bench_periods(history, team, "2015-01-01", "2016-12-31").collect()}
    assert found == {("A", "2015-12-30", "2016-01-02", 4, 1), ("A", "2016-01-11", "2016-01-20", 10, 2)}


def test_completed_project_without_replies_has_a_document(table):
    # Survey replies made up for the test.
    done = table("projects", dict(ProjectID=1, Status="Completed"), dict(ProjectID=2, Status="Completed"), dict(ProjectID=3, Status="In Progress"))
    replies = table("survey_replies", dict(ReplyID=1, ProjectID=1, QuestionID="Q1", ReplyText=" 4 "), schema=SURVEY_REPLIES)
    found = {r.projectID: [(x.questionID, x.responseValue) for x in r.responses] for r in documents.feedback_documents(documents.feedback_answers(done, replies)).collect()}
    assert found == {1: [("Q1", "4")], 2: []}
