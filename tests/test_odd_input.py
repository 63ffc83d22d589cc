"""Jobs on odd made-up input: late files, missing hire years, negative hours, loose JSON."""

import datetime as dt
from decimal import Decimal

from firmlens.operators import delivery, documents, finance
from firmlens.schemas import SURVEY_REPLIES, TABLE_SCHEMAS
from firmlens.streaming.timesheet_hours import monthly_hours_table, start_monthly_hours_stream, timesheet_stream_monthly_hours

DAY = dt.date(2016, 3, 7)


def entry(number, hours, arrived, person="C1", day=DAY):
    values = {"ID": number, "ConsultantID": person, "DeliverableID": 1, "Date": day, "Hours": Decimal(hours), "RecordedAt": arrived}
    return tuple(values.get(f.name) for f in TABLE_SCHEMAS["timesheets"].fields)


def test_stream_counts_late_files_and_copies_once(spark, tmp_path):
    feed = tmp_path / "source" / "timesheets.parquet"
    late, early = dt.datetime(2016, 12, 1), dt.datetime(2016, 3, 8)
    for rows in ([entry(1, 8, late), entry(2, 1, None)], [entry(3, 4, early), entry(2, 1, None)], [entry(1, 8, late)]):
        spark.createDataFrame(rows, TABLE_SCHEMAS["timesheets"]).coalesce(1).write.mode("append").parquet(str(feed))
    for _ in range(2):
        found = timesheet_stream_monthly_hours(spark, str(tmp_path / "source"), str(tmp_path / "out"), str(tmp_path / "checkpoint")).collect()
        assert [tuple(r) for r in found] == [("C1", dt.date(2016, 3, 1), Decimal("13.0"), 3)]


def test_stream_takes_small_files_together(spark, tmp_path):
    source, entries = tmp_path / "source", [entry(i, 1, None) for i in range(12)]
    spark.createDataFrame(entries, TABLE_SCHEMAS["timesheets"]).repartition(6).write.parquet(str(source / "timesheets.parquet"))
    found = timesheet_stream_monthly_hours(spark, str(source), str(tmp_path / "out"), str(tmp_path / "checkpoint")).collect()
    assert [tuple(r) for r in found] == [("C1", dt.date(2016, 3, 1), Decimal("12.0"), 12)]
    assert len([p for p in (tmp_path / "checkpoint" / "commits").iterdir() if p.name.isdigit()]) == 1


def test_files_beyond_a_batch_wait_for_the_next(spark, tmp_path):
    feed, out, checkpoint = (str(tmp_path / name) for name in ("feed", "out", "checkpoint"))
    rows = [entry(1, 8, None), entry(2, 1, None), entry(1, 8, None)]
    for row in rows:
        spark.createDataFrame([row], TABLE_SCHEMAS["timesheets"]).coalesce(1).write.mode("append").parquet(feed)
    start_monthly_hours_stream(spark, feed, out, checkpoint, bytes_per_trigger=1).awaitTermination()
    assert [tuple(r) for r in monthly_hours_table(spark, out).collect()] == [("C1", dt.date(2016, 3, 1), Decimal("9.0"), 2)]
    assert len([p for p in (tmp_path / "checkpoint" / "commits").iterdir() if p.name.isdigit()]) == 3


def test_no_rate_without_hire_year(spark):
    rows = spark.sql("SELECT 1L AS t, cast(null AS int) AS y UNION ALL SELECT 1L, 0")
    from pyspark.sql import functions as F

    assert {r[0] for r in rows.select(finance.billing_rate(F.col("t"), F.col("y"), F.lit("T&M"))).collect()} == {None, Decimal("100.00")}


def test_only_whole_json_objects_are_plans(spark):
    texts = ['{"a":1}', '{"a":1} x', "{'a':1}", '{"a":1},{"b":2}', "[1]", None, '{"team":["C1",5,null]}']
    plans = spark.createDataFrame(list(enumerate(texts)), "ProjectID long, CustomData string")
    assert {r.ProjectID for r in documents.parse_plans(plans).where("Valid").collect()} == {0, 6}
    assert plans.where("ProjectID = 6").select(documents.text_elements("CustomData", "team")).first()[0] == ["C1"]


def test_target_progress_without_plan_is_zero(spark):
    projects = spark.createDataFrame([(1, Decimal(5))], "ProjectID long, ActualHours decimal(12,1)")
    plans = spark.createDataFrame([], "ProjectID long, CustomData string")
    assert delivery.project_progress(None, "target", projects, plans).first().Progress == 0


def test_surveys_hold_the_latest_usable_replies(spark):
    early, late = dt.datetime(2016, 1, 1), dt.datetime(2016, 2, 1)
    # Replies made up for this test.
    replies = [
        (1, 1, "Q1", "2", late), (2, 1, "Q1", " 4 ", late), (3, 1, "Q1", "5", early), (4, 1, "Q1", "6", late), (5, 1, "Q1", "1", None),
        (6, 1, "Q3", '"Très \\bien\nmerci"', early), (7, 1, "Q3", None, late), (8, 1, "Q9", "x", late), (9, 1, None, "x", late),
        (10, 2, "Q2", "3", late), (11, 9, "Q1", "3", late), (12, 4, "Q4", "More time", None), (13, 5, "Q1", "n/a", late),
    ]
    projects = spark.createDataFrame([(i, 7, "In Progress" if i == 2 else "Completed", DAY) for i in range(1, 6)], "ProjectID long, ClientID long, Status string, ActualEndDate date")
    answers = documents.feedback_answers(projects, spark.createDataFrame(replies, SURVEY_REPLIES))
    silent = [(i, 7, DAY, None, None, None, None) for i in (3, 5)]
    found = sorted((tuple(r) for r in answers.collect()), key=lambda r: r[0])
    assert found == sorted([(1, 7, DAY, 4, None, "Très bien\nmerci", None), (4, 7, DAY, None, None, None, "More time"), *silent], key=lambda r: r[0])
    surveys = {r.projectID: ([(a.questionID, a.responseValue) for a in r.responses], r.overallSatisfaction) for r in documents.feedback_documents(answers).collect()}
    assert surveys == {1: ([("Q1", "4"), ("Q3", "Très bien\nmerci")], "4.0"), 4: ([("Q4", "More time")], None), 3: ([], None), 5: ([], None)}
