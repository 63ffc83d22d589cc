"""Payroll: the monthly pay schedule from title history, and reconciliation against payments."""

from __future__ import annotations

from decimal import Decimal

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlens.functions.columns import lit_date, month_start
from firmlens.operators.common import number_rows
from firmlens.rules import LEAVER_EVENTS


def payroll_schedule(history: DataFrame, end_year: int, pay_markers: bool = False) -> DataFrame:
    """One payment per history row and month: Salary / 12, half-up to cents.

    Payments fall on the start's day of month (capped at the month's end,
    always counted from the start day) up to the earlier of the row's end and
    31 December of ``end_year``. Each row expands to at most its own months.
    Columns: HistoryID, ConsultantID, Amount, EffectiveDate.
    """
    rows = history.where(F.col("ConsultantID").isNotNull() & F.col("StartDate").isNotNull() & F.col("Salary").isNotNull())
    if not pay_markers:
        rows = rows.where(~F.coalesce(F.col("EventType").isin(*LEAVER_EVENTS), F.lit(False)))
    cap = lit_date(dt.date(end_year, 12, 31))
    bound = F.least(F.coalesce(F.col("EndDate"), cap), cap)
    span = (F.year(bound) * 12 + F.month(bound)) - (F.year("StartDate") * 12 + F.month("StartDate"))
    last = F.when(F.add_months("StartDate", span) <= bound, span).otherwise(span - 1)
    due = rows.select("ID", "ConsultantID", "StartDate", "Salary", last.alias("_last")).where(F.col("_last") >= 0)
    months = due.select("*", F.explode(F.sequence(F.lit(0), F.col("_last"))).alias("_k"))
    return months.select(
        F.col("ID").alias("HistoryID"),
        "ConsultantID",
        F.round(F.col("Salary").cast("decimal(20,2)") / F.lit(12), 2).cast("decimal(18,2)").alias("Amount"),
        F.add_months("StartDate", F.col("_k")).alias("EffectiveDate"),
    )


def number_payroll(schedule: DataFrame) -> DataFrame:
    """Payroll IDs 1..n in order of pay date, person and history row."""
    numbered = number_rows(schedule, [F.col("EffectiveDate"), F.col("ConsultantID"), F.col("HistoryID")], "PayRollID")
    return numbered.select("PayRollID", "ConsultantID", "Amount", "EffectiveDate")


def payroll_reconciliation(payroll: DataFrame, schedule: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Paid against expected pay per person and month, flagging gaps and overpayments.

    Both sides are reduced to (person, month) totals before a full outer join.
    """
    expected = schedule.groupBy("ConsultantID", month_start("EffectiveDate").alias("Month")).agg(
        F.sum("Amount").cast("decimal(18,2)").alias("ExpectedAmount")
    )
    paid = (
        payroll.where(F.col("ConsultantID").isNotNull() & F.col("EffectiveDate").isNotNull() & F.col("Amount").isNotNull())
        .groupBy("ConsultantID", month_start("EffectiveDate").alias("Month"))
        .agg(F.sum("Amount").cast("decimal(18,2)").alias("PaidAmount"), F.count(F.lit(1)).alias("Payments"))
    )
    both = expected.join(paid, ["ConsultantID", "Month"], "full")
    gap = F.abs(F.col("PaidAmount") - F.col("ExpectedAmount"))
    status = (
        F.when(F.col("PaidAmount").isNull(), F.lit("missing"))
        .when(F.col("ExpectedAmount").isNull(), F.lit("unexpected"))
        .when(gap <= F.col("ExpectedAmount") * F.lit(Decimal(str(tolerance))) + F.lit(Decimal("0.01")), F.lit("ok"))
        .otherwise(F.lit("mismatch"))
    )
    return both.select(
        "ConsultantID", "Month", "ExpectedAmount", "PaidAmount",
        F.coalesce("Payments", F.lit(0)).cast("bigint").alias("Payments"),
        status.alias("Status"),
    )
