"""Report jobs: non-billable time, utilisation, invoicing, expense and indirect-cost reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmlens.operators import reports as rp
from firmlens.schemas import UNIT_COSTS
from firmlens.session import source_work_path
from firmlens.sources.sinks import read_report, write_report
from firmlens.sources.tables import Tables, read_table


def non_billable_time_report(spark: SparkSession, source: str, target: str | None = None, hours_per_month: int = 160) -> DataFrame:
    """Paid hours not booked, per payment; written as one CSV table with a header to ``target``.

    Returns the report as written (read back from ``target``).
    """
    t = Tables(spark, source)
    report = rp.non_billable_time(t.payroll, t.timesheets, t.consultants, hours_per_month)
    target = target or source_work_path(spark, "non_billable_time_report", source)
    write_report(report, target, "csv")
    return read_report(spark, target, report.schema)


def non_billable_time(spark: SparkSession, source: str, hours_per_month: int = 160) -> DataFrame:
    """The non-billable time report without writing it."""
    t = Tables(spark, source)
    return rp.non_billable_time(t.payroll, t.timesheets, t.consultants, hours_per_month)


def utilisation_by_unit_month(spark: SparkSession, source: str, first_month: str = "2015-01-01", last_month: str = "2016-12-01") -> DataFrame:
    """Billable utilisation per unit and month."""
    t = Tables(spark, source)
    return rp.utilisation_by_unit_month(t.payroll, t.timesheets, t.consultants, first_month, last_month)


def expense_summary_by_category(spark: SparkSession, source: str) -> DataFrame:
    """Expense totals per project and standard category."""
    return rp.expense_summary_by_category(Tables(spark, source).project_expenses)


def unit_month_calendar(spark: SparkSession, source: str, buffer_days: int = 30) -> DataFrame:
    """Month-end calendar of the cost reports per unit."""
    return rp.unit_month_calendar(Tables(spark, source).projects, buffer_days)


def indirect_costs(spark: SparkSession, source: str) -> DataFrame:
    """Monthly indirect labour and other costs per unit."""
    return rp.indirect_costs(rp.unit_month_calendar(Tables(spark, source).projects), read_table(spark, source, "unit_costs", UNIT_COSTS))


def indirect_cost_report(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """The indirect-cost series written as a flat CSV report to ``target``; returns it as written."""
    report = indirect_costs(spark, source).drop("MonthEnd")
    target = target or source_work_path(spark, "indirect_cost_report", source)
    write_report(report, target, "csv")
    return read_report(spark, target, report.schema)
