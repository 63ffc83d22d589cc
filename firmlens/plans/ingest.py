"""Timesheet ingest: validate the raw feed, quarantine bad entries, write a clean table by work month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmlens.functions.columns import month_start
from firmlens.schemas import TABLE_SCHEMAS
from firmlens.session import source_work_path
from firmlens.sources.tables import Tables

ENTRY_COLUMNS = ["ID", "ConsultantID", "DeliverableID", "Date", "Hours", "RecordedAt"]


def classify_entries(timesheets: DataFrame, consultants: DataFrame, deliverables: DataFrame) -> DataFrame:
    """Entries once per ID with WorkMonth and Reason (NULL when valid).

    Reason is the first failing rule of: unknown_consultant,
    unknown_deliverable, missing_date, missing_hours, hours_out_of_range.
    Reference checks are left joins to the distinct keys of the dimensions.
    """
    return _classify(timesheets.select(*ENTRY_COLUMNS).dropDuplicates(["ID"]), consultants, deliverables)


def _classify(entries: DataFrame, consultants: DataFrame, deliverables: DataFrame) -> DataFrame:
    # Both keys are unique in their tables, so these lookups never repeat an entry.
    people = consultants.select("ConsultantID", F.lit(True).alias("_c")).where(F.col("ConsultantID").isNotNull())
    work = deliverables.select("DeliverableID", F.lit(True).alias("_d"))
    rows = entries.join(people, "ConsultantID", "left").join(work, "DeliverableID", "left")
    reason = (
        F.when(F.col("_c").isNull(), F.lit("unknown_consultant"))
        .when(F.col("_d").isNull(), F.lit("unknown_deliverable"))
        .when(F.col("Date").isNull(), F.lit("missing_date"))
        .when(F.col("Hours").isNull(), F.lit("missing_hours"))
        .when(~((F.col("Hours") > 0) & (F.col("Hours") <= 24)), F.lit("hours_out_of_range"))
    )
    return rows.select(*ENTRY_COLUMNS, month_start("Date").alias("WorkMonth"), reason.alias("Reason"))


def _clean_schema() -> T.StructType:
    return T.StructType(TABLE_SCHEMAS["timesheets"].fields + [T.StructField("WorkMonth", T.DateType())])


def timesheet_ingest(spark: SparkSession, source: str, target: str | None = None, max_records_per_file: int = 5_000_000) -> DataFrame:
    """Write the clean and quarantine tables under ``target`` in one pass; return the clean table.

    All entries are classified once and written together, partitioned by
    Outcome (clean / quarantine) and WorkMonth, with overwrite: a rerun, or
    a rerun after a stop (Spark commits a write only when the job
    completes), leaves the same two tables with every ID exactly once.
    ``<target>/Outcome=clean`` is the clean table; ``<target>/Outcome=quarantine``
    holds the rejected entries with their Reason.
    """
    t = Tables(spark, source)
    target = (target or source_work_path(spark, "timesheet_ingest", source)).rstrip("/")
    # Copies of an ID are identical, so they get the same outcome and month.
    # Range partitioning on (outcome, month, ID) puts copies together (they are
    # dropped inside the partition, with no separate shuffle on ID), splits a
    # busy month over as many tasks as its size needs, and each task writes
    # one or two month folders; files are capped in size.
    classified = _classify(t.timesheets.select(*ENTRY_COLUMNS), t.consultants, t.deliverables).withColumn(
        "Outcome", F.when(F.col("Reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    (
        classified.repartitionByRange("Outcome", "WorkMonth", "ID")
        .dropDuplicates(["ID", "Outcome", "WorkMonth"])
        .write.mode("overwrite")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("Outcome", "WorkMonth")
        .parquet(target)
    )
    return clean_table(spark, target)


def _outcome(spark: SparkSession, target: str, outcome: str) -> DataFrame:
    """One of the two tables; empty when no entry had that outcome."""
    fields = [*_clean_schema().fields, T.StructField("Reason", T.StringType()), T.StructField("Outcome", T.StringType())]
    return spark.read.schema(T.StructType(fields)).parquet(target).where(F.col("Outcome") == outcome).drop("Outcome")


def clean_table(spark: SparkSession, target: str) -> DataFrame:
    """The clean entries written by ``timesheet_ingest``."""
    return _outcome(spark, target, "clean").select(*ENTRY_COLUMNS, "WorkMonth")


def quarantine_table(spark: SparkSession, target: str) -> DataFrame:
    """The rejected entries written by ``timesheet_ingest``, with their Reason."""
    return _outcome(spark, target, "quarantine")


def timesheet_quarantine(spark: SparkSession, source: str) -> DataFrame:
    """Timesheet entries that fail validation, once per ID, with the first failing rule."""
    t = Tables(spark, source)
    return classify_entries(t.timesheets, t.consultants, t.deliverables).where(F.col("Reason").isNotNull())
