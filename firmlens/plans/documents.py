"""Document jobs: plan documents in and out, client surveys, and expense posting from plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.operators import documents as docs
from firmlens.plans.money import project_financials
from firmlens.operators.common import number_rows
from firmlens.schemas import SURVEY_REPLIES, TABLE_SCHEMAS
from firmlens.session import source_work_path
from firmlens.sources.sinks import write_documents
from firmlens.sources.tables import Tables, path_exists, read_table


def plan_documents_unpack(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Typed header of every plan document; child rows are written under ``target``.

    Writes team members, deliverable targets and planned expense lines as
    three Parquet tables (overwrite) and returns the header table.
    """
    plans = Tables(spark, source).project_plans
    target = (target or source_work_path(spark, "plan_documents_unpack", source)).rstrip("/")
    docs.plan_team_rows(plans).write.mode("overwrite").parquet(f"{target}/plan_team.parquet")
    docs.plan_deliverable_rows(plans).write.mode("overwrite").parquet(f"{target}/plan_deliverables.parquet")
    docs.plan_expense_rows(plans).write.mode("overwrite").parquet(f"{target}/plan_expenses.parquet")
    return docs.plan_documents_unpack(plans)


def pack_project_plans(spark: SparkSession, source: str) -> DataFrame:
    """One plan document per project from its current tables."""
    t = Tables(spark, source)
    return docs.pack_project_plans(t.projects, t.project_team, t.deliverables, t.project_expenses, project_financials(spark, source))


def feedback_text_generation(spark: SparkSession, source: str) -> DataFrame:
    """Scores and free-text answers from the clients' replies for completed projects."""
    return docs.feedback_answers(Tables(spark, source).projects, read_table(spark, source, "survey_replies", SURVEY_REPLIES))


def client_feedback_export(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Nested survey documents for completed projects, exported as JSON Lines to ``target``."""
    documents = docs.feedback_documents(feedback_text_generation(spark, source))
    target = target or source_work_path(spark, "client_feedback_export", source, "surveys")
    write_documents(documents, target)
    return spark.read.schema(documents.schema).json(target)


def expense_ledger_posting(spark: SparkSession, source: str, start: str = "2016-01-01", end: str = "2016-12-31", ledger: str | None = None) -> DataFrame:
    """Post the due planned expense lines of open projects; returns all lines of the period posted so far.

    The lines go to the ledger kept for the source (see ``post_expenses``). A rerun
    posts nothing new and so returns the same lines. A posted line that the source's
    own expense table has taken over since counts there, not here.
    """
    ledger = ledger or source_work_path(spark, "expense_ledger_posting", source, "ledger")
    post_expenses(spark, source, ledger, start, end)
    posted = _posted(spark, ledger).where(F.col("Date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return docs.lines_not_held(posted, Tables(spark, source).project_expenses).select(
        "ProjectID", "DeliverableID", "Date", "Amount", "Description", "Category", "IsBillable"
    )


def _posted(spark: SparkSession, ledger: str) -> DataFrame:
    schema = TABLE_SCHEMAS["project_expenses"]
    return spark.read.schema(schema).parquet(ledger) if path_exists(spark, ledger) else spark.createDataFrame([], schema)


def expense_ledger(spark: SparkSession, source: str, ledger: str) -> DataFrame:
    """The source's expenses as they are now, followed by the lines posted to ``ledger`` that it does not hold."""
    expenses = Tables(spark, source).project_expenses
    return expenses.unionByName(docs.lines_not_held(_posted(spark, ledger), expenses))


def post_expenses(spark: SparkSession, source: str, ledger: str, start: str = "2016-01-01", end: str = "2016-12-31") -> DataFrame:
    """Append due plan lines to the posted lines at ``ledger`` with new unique IDs.

    Both tables grow between runs, so a due line is compared with the source's
    expenses as they are now and with all lines posted before: a line in either is
    not posted again. New IDs continue after the largest ID of both, in (ProjectID,
    DeliverableID, Date, Category, Description, Amount) order. Returns the rows
    posted by this run.
    """
    t = Tables(spark, source)
    current = t.project_expenses.unionByName(_posted(spark, ledger))
    lines = docs.expense_ledger_lines(t.project_plans, t.projects, current, start, end)
    order = [F.col(c).asc_nulls_first() for c in ("ProjectID", "DeliverableID", "Date", "Category", "Description", "Amount", "IsBillable")]
    numbered = number_rows(lines, order, "_n")
    top = current.select(F.coalesce(F.max("ProjectExpenseID"), F.lit(0))).scalar()
    # Freeze the posted rows before appending: the ledger being appended to
    # is also an input of this plan.
    posted = numbered.select(
        (top + F.col("_n")).alias("ProjectExpenseID"),
        "ProjectID", "DeliverableID", "Date", "Amount", "Description", "Category", "IsBillable",
    ).checkpoint(eager=True)
    posted.write.mode("append").parquet(ledger)
    return posted


def plan_expense_lines(spark: SparkSession, source: str) -> DataFrame:
    """Planned expense lines of every readable plan document, one row per line."""
    return docs.plan_expense_rows(Tables(spark, source).project_plans)
