"""Costing, pricing and payroll jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.operators import billing as bill
from firmlens.operators import finance as fin
from firmlens.operators import payroll as pay
from firmlens.session import source_work_path
from firmlens.sources.tables import Tables


def hourly_cost_from_salary(spark: SparkSession, source: str, year: int = 2016, annual_basis: bool = False) -> DataFrame:
    """Each consultant's salary-based hourly cost for a year (NULL without a history row that year)."""
    t = Tables(spark, source)
    costs = fin.hourly_cost_from_salary(t.title_history, annual_basis).where(F.col("Year") == year)
    return t.consultants.select("ConsultantID").join(costs, "ConsultantID", "left").select("ConsultantID", "HourlyCost")


def hourly_cost_from_payroll(spark: SparkSession, source: str, year: int = 2016) -> DataFrame:
    """Each consultant's payroll-based hourly cost for a year (0 without payments)."""
    t = Tables(spark, source)
    costs = fin.hourly_cost_from_payroll(t.payroll).where(F.col("Year") == year)
    return t.consultants.select("ConsultantID").join(costs, "ConsultantID", "left").select(
        "ConsultantID", F.coalesce("HourlyCost", F.lit(0.0)).alias("HourlyCost")
    )


def billing_rate_quotes(spark: SparkSession, source: str) -> DataFrame:
    """Billing rate of every team assignment."""
    t = Tables(spark, source)
    return fin.billing_rate_quotes(t.project_team, t.projects, t.consultants, t.title_history)


def rate_card(spark: SparkSession, source: str) -> DataFrame:
    """One rate per project and staffed title."""
    return fin.rate_card(billing_rate_quotes(spark, source))


def _stable(df: DataFrame, *columns: str) -> DataFrame:
    """Sums of doubles rounded to 6 decimals, so results do not depend on summation order."""
    return df.select(*[F.round(c, 6).alias(c) if c in columns else F.col(c) for c in df.columns])


def project_financials(spark: SparkSession, source: str) -> DataFrame:
    """Estimated cost, revenue and quote per staffed project."""
    t = Tables(spark, source)
    result = fin.project_financials(t.projects, t.project_team, t.project_plans, t.consultants, t.title_history).select(
        "ProjectID", "Type", "LabourCost", "Cost", "Revenue", "QuotedAmount"
    )
    return _stable(result, "LabourCost", "Cost", "Revenue")


def cost_plus_price(spark: SparkSession, source: str, margin: float = 0.20, buffer: float = 1.10) -> DataFrame:
    """Cost-plus quote per staffed project."""
    t = Tables(spark, source)
    result = fin.cost_plus_price(t.projects, t.project_team, t.consultants, t.payroll, t.project_expenses, margin, buffer).select(
        "ProjectID", "Type", "Cost", "Billable", "Quote"
    )
    return _stable(result, "Cost", "Billable")


def expense_budget(spark: SparkSession, source: str) -> DataFrame:
    """Planned expense budget per deliverable and category."""
    t = Tables(spark, source)
    financials = fin.project_financials(t.projects, t.project_team, t.project_plans, t.consultants, t.title_history)
    return _stable(fin.expense_budget(financials, t.deliverables), "Amount")


def split_instalments(spark: SparkSession, source: str) -> DataFrame:
    """Budget lines split into dated instalments."""
    t = Tables(spark, source)
    financials = fin.project_financials(t.projects, t.project_team, t.project_plans, t.consultants, t.title_history)
    return fin.split_instalments(fin.expense_budget(financials, t.deliverables), t.projects)


def prorate_price(spark: SparkSession, source: str) -> DataFrame:
    """Fixed prices spread over deliverables."""
    t = Tables(spark, source)
    return fin.prorate_price(t.projects, t.deliverables)


def worked_expenses(spark: SparkSession, source: str, cutoff: str = "2016-12-31") -> DataFrame:
    """Expense estimates for worked deliverables."""
    t = Tables(spark, source)
    labour = fin.cost_plus_price(t.projects, t.project_team, t.consultants, t.payroll, t.project_expenses)
    return fin.worked_expenses(t.projects, t.deliverables, t.timesheets, labour, cutoff)


def project_margin_actuals(spark: SparkSession, source: str) -> DataFrame:
    """Margin to date per project."""
    t = Tables(spark, source)
    result = fin.project_margin_actuals(t.projects, t.deliverables, t.timesheets, t.project_team, t.consultants, t.title_history, t.project_expenses)
    stable = _stable(result, "LabourCost", "Expenses", "Revenue")
    margin = F.round(F.col("Revenue") - F.col("LabourCost") - F.col("Expenses"), 6)
    return stable.withColumn("Margin", margin)


def payroll_schedule(spark: SparkSession, source: str, end_year: int = 2016, pay_markers: bool = False) -> DataFrame:
    """Numbered monthly pay schedule from title history (not written)."""
    return pay.number_payroll(pay.payroll_schedule(Tables(spark, source).title_history, end_year, pay_markers))


def payroll_run(spark: SparkSession, source: str, target: str | None = None, end_year: int = 2016, pay_markers: bool = False) -> DataFrame:
    """Build the pay schedule and write it as the payroll table, replacing the previous run.

    ``target`` defaults to a folder under the cluster's shared work folder.
    Returns the written table.
    """
    target = target or source_work_path(spark, "payroll_run", source, "payroll")
    payroll_schedule(spark, source, end_year, pay_markers).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def payroll_reconciliation(spark: SparkSession, source: str, end_year: int = 2016) -> DataFrame:
    """Paid against expected pay per person and month."""
    t = Tables(spark, source)
    return pay.payroll_reconciliation(t.payroll, pay.payroll_schedule(t.title_history, end_year, False))


def rate_card_all_titles(spark: SparkSession, source: str) -> DataFrame:
    """Rates of all six titles for every project, from the average experience of each title's holders."""
    t = Tables(spark, source)
    return fin.rate_card_all_titles(t.projects, t.consultants, t.title_history)


def invoices(spark: SparkSession, source: str) -> DataFrame:
    """Client invoices per project and month (not written)."""
    t = Tables(spark, source)
    return bill.client_invoices(t.projects, t.deliverables, t.timesheets, t.project_team, t.consultants, t.title_history, t.project_expenses)


def unit_contribution_statement(spark: SparkSession, source: str) -> DataFrame:
    """Revenue less pay and project expenses per business unit and month."""
    t = Tables(spark, source)
    return bill.unit_contribution(invoices(spark, source), t.projects, t.payroll, t.consultants, t.project_expenses)


def budget_burn(spark: SparkSession, source: str, as_of: str = "2016-12-31") -> DataFrame:
    """Billings of time-and-material projects against their budgets, with the day each budget ran out."""
    t = Tables(spark, source)
    daily = bill.time_and_material_billings(
        t.projects, t.deliverables, t.timesheets, t.project_team, t.consultants, t.title_history, t.project_expenses, F.col("Date")
    )
    return bill.budget_burn(daily, t.projects, as_of)


def unbilled_work(spark: SparkSession, source: str, first_month_end: str = "2015-01-31", last_month_end: str = "2016-12-31") -> DataFrame:
    """Month-end statement of fixed-price work done but not invoiced, or invoiced ahead."""
    t = Tables(spark, source)
    return bill.unbilled_work(t.projects, t.deliverables, t.timesheets, first_month_end, last_month_end)
