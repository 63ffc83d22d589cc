"""Jobs with outputs: warehouse, ingest, streaming, payroll, documents, refresh and ledger posting."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from firmlens.plans import documents, ingest, money, projects
from firmlens.schemas import TABLE_SCHEMAS
from firmlens.sources.sinks import read_report, write_report
from firmlens.sources.tables import Tables, read_table
from firmlens.streaming import timesheet_hours
from tests.sqlcheck import assert_same, duck, sql_rows


@pytest.fixture()
def odd(root):
    return str(root / "odd")


def test_timesheet_ingest_splits_every_id_once_and_reruns(spark, odd, tmp_path):
    target = str(tmp_path / "ingest")
    clean = ingest.timesheet_ingest(spark, odd, target)
    clean_rows = clean.count()
    _, expected = sql_rows(Path(odd), "timesheet_ingest")
    assert_same([tuple(r) for r in clean.collect()], expected, label="ingest clean")
    quarantine = ingest.quarantine_table(spark, target)
    ids = clean.select("ID").union(quarantine.select("ID"))
    distinct_ids = duck(odd).execute("SELECT COUNT(DISTINCT ID) FROM timesheets").fetchone()[0]
    assert ids.count() == ids.distinct().count() == distinct_ids
    assert quarantine.where(F.col("Reason").isNull()).count() == 0
    again = ingest.timesheet_ingest(spark, odd, target)
    assert again.count() == clean_rows


def test_stream_restarts_from_checkpoint(spark, odd, tmp_path):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    first = timesheet_hours.timesheet_stream_monthly_hours(spark, odd, out, ck).collect()
    second = timesheet_hours.timesheet_stream_monthly_hours(spark, odd, out, ck).collect()
    _, expected = sql_rows(Path(odd), "timesheet_stream_monthly_hours")
    assert_same([tuple(r) for r in first], expected, label="stream first run")
    assert_same([tuple(r) for r in second], expected, label="stream after restart")


def test_payroll_run_replaces_previous_run(spark, odd, tmp_path):
    target = str(tmp_path / "payroll")
    a = money.payroll_run(spark, odd, target).count()
    b = money.payroll_run(spark, odd, target).count()
    assert a == b
    ids = [r.PayRollID for r in spark.read.parquet(target).select("PayRollID").collect()]
    assert sorted(ids) == list(range(1, a + 1))


def test_pack_then_unpack_round_trip(spark, odd):
    packed = documents.pack_project_plans(spark, odd).collect()
    t = Tables(spark, odd)
    assert len(packed) == t.projects.count()
    team = {}
    for r in t.project_team.where(F.col("ConsultantID").isNotNull()).collect():
        team.setdefault(r.ProjectID, {}).setdefault(r.ConsultantID, r.ID)
        team[r.ProjectID][r.ConsultantID] = min(team[r.ProjectID][r.ConsultantID], r.ID)
    keys = {"team", "deliverables", "target_hours", "target_team_size", "remaining_slots",
            "predefined_expenses", "estimated_total_cost", "estimated_total_revenue"}
    for row in packed:
        doc = json.loads(row.CustomData)
        assert set(doc) == keys
        members = team.get(row.ProjectID, {})
        assert doc["team"] == sorted(members, key=members.get)
        assert doc["target_team_size"] == len(members)


def test_status_refresh_is_idempotent_and_keeps_rows(spark, odd, tmp_path):
    first = sorted(map(tuple, projects.project_status_refresh(spark, odd, str(tmp_path / "a")).collect()))
    second = sorted(map(tuple, projects.project_status_refresh(spark, odd, str(tmp_path / "a")).collect()))
    assert first == second
    a = spark.read.parquet(str(tmp_path / "a" / "projects.parquet"))
    assert a.count() == Tables(spark, odd).projects.count()
    status = {r.ProjectID: r for r in projects.project_status(spark, odd).collect()}
    for r in a.collect():
        assert (r.Status, r.Progress, r.ActualEndDate) == (status[r.ProjectID].Status, status[r.ProjectID].Progress, status[r.ProjectID].ActualEndDate)
    d = spark.read.parquet(str(tmp_path / "a" / "deliverables.parquet"))
    assert d.count() == Tables(spark, odd).deliverables.count()


def test_expense_posting_posts_nothing_on_rerun(spark, odd, tmp_path):
    ledger = str(tmp_path / "ledger")
    first = sorted(map(str, documents.expense_ledger_posting(spark, odd, ledger=str(tmp_path / "own")).collect()))
    again = sorted(map(str, documents.expense_ledger_posting(spark, odd, ledger=str(tmp_path / "own")).collect()))
    assert first == again
    assert documents.expense_ledger(spark, odd, str(tmp_path / "own")).count() == Tables(spark, odd).project_expenses.count() + len(first)
    expected = len(first)
    posted = documents.post_expenses(spark, odd, ledger)
    assert posted.count() == expected
    assert documents.post_expenses(spark, odd, ledger).count() == 0
    ids = documents.expense_ledger(spark, odd, ledger).select("ProjectExpenseID")
    assert ids.count() == ids.distinct().count()


def copied_source(spark, source, folder, **replaced):
    """A source folder with the tables of ``source``, some of them replaced."""
    for name in TABLE_SCHEMAS:
        replaced.get(name, read_table(spark, source, name)).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_line_that_the_source_takes_over_is_not_posted(spark, odd, tmp_path):
    ledger = str(tmp_path / "ledger")
    first = documents.post_expenses(spark, odd, ledger, "2016-01-01", "2016-06-30").count()
    due = documents.expense_ledger_posting(spark, odd, "2016-07-01", "2016-12-31", str(tmp_path / "other")).orderBy("Amount", "Description").limit(1)
    taken = due.select(F.lit(10**9).alias("ProjectExpenseID"), "*").collect()
    added = spark.createDataFrame(taken, TABLE_SCHEMAS["project_expenses"])
    grown = copied_source(spark, odd, tmp_path / "grown", project_expenses=Tables(spark, odd).project_expenses.unionByName(added))
    later = documents.post_expenses(spark, grown, ledger)
    everything = documents.expense_ledger_posting(spark, odd, ledger=str(tmp_path / "all"))
    key = ("ProjectID", "DeliverableID", "Date", "Amount", "Category")
    equal = [r for r in everything.collect() if [r[c] for c in key] == [taken[0][c] for c in key]]
    assert first > 0 and later.count() == everything.count() - first - len(equal)
    assert later.agg(F.min("ProjectExpenseID")).first()[0] == 10**9 + 1


def test_close_out_writes_the_closed_team(spark, odd, tmp_path):
    target = str(tmp_path / "team")
    deliverables = projects.project_close_out(spark, odd, target=target).count()
    team = spark.read.parquet(target)
    assert team.count() == Tables(spark, odd).project_team.count()
    completed = {r.ProjectID for r in Tables(spark, odd).projects.where(F.col("Status") == "Completed").select("ProjectID").collect()}
    still_open = team.where(F.col("EndDate").isNull() & F.col("ProjectID").isin(list(completed))).count()
    ends = {r.ProjectID: r.ActualEndDate for r in Tables(spark, odd).projects.where(F.col("Status") == "Completed").collect()}
    assert still_open == sum(1 for r in team.where(F.col("EndDate").isNull()).collect() if r.ProjectID in completed and ends[r.ProjectID] is None)
    assert deliverables >= 0


def test_report_text_comes_back_unchanged(spark, tmp_path):
    # Names made up to hold everything a flat file may trip over.
    names = ["two\nlines", "a\r\nb", "c\rd", 'say "hi"', "back\\slash", "", None, " padded ", "comma, name", '"', "\\"]
    report = spark.createDataFrame([(i, name) for i, name in enumerate(names)], "n int, name string")
    write_report(report, str(tmp_path / "report"))
    assert [r.name for r in read_report(spark, str(tmp_path / "report"), report.schema).orderBy("n").collect()] == names
