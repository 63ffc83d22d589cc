"""What clients are billed: invoices, budget use, unbilled work and unit contribution.

Time entries are reduced to hours per project, person and period before they meet
the rates, so the feed is shuffled once on (project, person) and a firm-wide
project is spread over its people.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlens.functions.columns import lit_date, month_ends_between, month_start
from firmlens.operators.common import unique_entries
from firmlens.operators.finance import billing_rate_quotes, member_rates

_MONEY = "decimal(18,2)"
_H = "decimal(12,1)"


def _amount(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast(_MONEY).alias(column)


def time_and_material_billings(
    projects: DataFrame, deliverables: DataFrame, timesheets: DataFrame, team: DataFrame,
    consultants: DataFrame, history: DataFrame, expenses: DataFrame, period: Column,
) -> DataFrame:
    """Unrounded fees and billable expenses of time-and-material projects per ``period``, an expression over Date.

    A person's hours cost the project's rate for the title of their first team row;
    hours of people without a rate are counted apart. Columns: ProjectID, Period,
    Fees, Expenses, UnratedHours.
    """
    open_ended = projects.where(F.col("Type") == "T&M").select("ProjectID")
    work = deliverables.select("DeliverableID", "ProjectID").join(open_ended, "ProjectID", "left_semi")
    booked = timesheets.where(F.col("Date").isNotNull()).select("ID", "ConsultantID", "DeliverableID", "Date", "Hours").join(work, "DeliverableID")
    entries = unique_entries(booked, "ConsultantID", "ProjectID", "Date", "Hours", within=("ProjectID", "ConsultantID"), table=timesheets)
    hours = entries.groupBy("ProjectID", "ConsultantID", period.alias("Period")).agg(F.sum(F.coalesce("Hours", F.lit(0))).cast("decimal(16,1)").alias("_h"))
    rates = member_rates(team, billing_rate_quotes(team, projects, consultants, history)).select("ProjectID", "ConsultantID", "Rate")
    fees = hours.join(rates, ["ProjectID", "ConsultantID"], "left").select(
        "ProjectID", "Period", (F.col("_h") * F.coalesce("Rate", F.lit(0).cast(_MONEY))).alias("Fees"),
        F.when(F.col("Rate").isNull(), F.col("_h")).alias("UnratedHours"),
    )
    spent = expenses.where(F.col("IsBillable") & F.col("Date").isNotNull()).join(open_ended, "ProjectID", "left_semi").select(
        "ProjectID", period.alias("Period"), F.col("Amount").alias("Expenses")
    )
    return fees.unionByName(spent, allowMissingColumns=True).groupBy("ProjectID", "Period").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("Fees", "Expenses", "UnratedHours")]
    )


def client_invoices(
    projects: DataFrame, deliverables: DataFrame, timesheets: DataFrame, team: DataFrame,
    consultants: DataFrame, history: DataFrame, expenses: DataFrame,
) -> DataFrame:
    """One invoice per project and month.

    Fixed-price projects are billed the prices of the deliverables invoiced in the
    month, time-and-material projects their hours at the rate card (rounded once per
    invoice) plus billable expenses, reversals included.
    """
    billed = time_and_material_billings(projects, deliverables, timesheets, team, consultants, history, expenses, month_start("Date"))
    fixed = projects.where(F.col("Type") == "Fixed").select("ProjectID")
    delivered = (
        deliverables.where(F.col("InvoicedDate").isNotNull()).join(fixed, "ProjectID", "left_semi")
        .groupBy("ProjectID", month_start("InvoicedDate").alias("Period")).agg(F.coalesce(F.sum("Price"), F.lit(0)).alias("Fees"))
    )
    zero = F.lit(0)
    rows = billed.unionByName(delivered, allowMissingColumns=True).select(
        "ProjectID", F.col("Period").alias("Month"), F.round("Fees", 2).cast(_MONEY).alias("Fees"),
        F.coalesce("Expenses", zero).cast(_MONEY).alias("Expenses"), F.coalesce("UnratedHours", zero).cast(_H).alias("UnratedHours"),
    )
    return rows.join(projects.select("ProjectID", "ClientID"), "ProjectID").select(
        "ProjectID", "Month", "ClientID", "Fees", "Expenses", "UnratedHours", (F.col("Fees") + F.col("Expenses")).cast(_MONEY).alias("Total")
    )


def unit_contribution(invoices: DataFrame, projects: DataFrame, payroll: DataFrame, consultants: DataFrame, expenses: DataFrame) -> DataFrame:
    """Invoiced revenue less pay and project expenses per business unit and month.

    Every dated payment and expense counts once, as stored; amounts of unknown
    people, unknown projects and projects without a unit fall to one null unit.
    """
    units = projects.select("ProjectID", F.col("UnitID").alias("BusinessUnitID"))

    def monthly(rows: DataFrame, key: str, date: str, amount: str, name: str, owners: DataFrame) -> DataFrame:
        sums = rows.where(F.col(date).isNotNull()).groupBy(key, month_start(date).alias("Month")).agg(_amount(amount))
        return sums.join(owners, key, "left").select("BusinessUnitID", "Month", F.col(amount).alias(name))

    parts = monthly(invoices, "ProjectID", "Month", "Total", "Revenue", units).unionByName(
        monthly(payroll, "ConsultantID", "EffectiveDate", "Amount", "Pay", consultants.select("ConsultantID", "BusinessUnitID")), allowMissingColumns=True
    ).unionByName(monthly(expenses, "ProjectID", "Date", "Amount", "Expenses", units), allowMissingColumns=True)
    return parts.groupBy("BusinessUnitID", "Month").agg(_amount("Revenue"), _amount("Pay"), _amount("Expenses")).withColumn(
        "Contribution", (F.col("Revenue") - F.col("Pay") - F.col("Expenses")).cast(_MONEY)
    )


def budget_burn(daily: DataFrame, projects: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Billings of each time-and-material project against its budget, and the day the budget was used up.

    ``daily`` is ``time_and_material_billings`` per day. The running total goes day by
    day, so a later reversal never moves the day on which the budget ran out.
    """
    upto = Window.partitionBy("ProjectID").orderBy("Period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    budgets = projects.where(F.col("Type") == "T&M").select("ProjectID", "EstimatedBudget")
    days = daily.where(F.col("Period") <= lit_date(as_of)).select("ProjectID", "Period", (F.col("Fees") + F.col("Expenses")).alias("_day"))
    running = days.withColumn("_sofar", F.sum("_day").over(upto)).join(budgets, "ProjectID")
    usable = F.col("EstimatedBudget") > 0
    totals = running.groupBy("ProjectID").agg(
        F.round(F.sum("_day"), 2).cast(_MONEY).alias("_billed"),
        F.min(F.when(usable & (F.col("_sofar") >= F.col("EstimatedBudget")), F.col("Period"))).alias("ExhaustedOn"),
    )
    billed = F.coalesce("_billed", F.lit(0)).cast(_MONEY)
    return budgets.join(totals, "ProjectID", "left").select(
        "ProjectID", "EstimatedBudget", billed.alias("Billed"),
        F.when(usable, billed.cast("double") / F.col("EstimatedBudget").cast("double")).alias("Share"), "ExhaustedOn",
    )


def unbilled_work(projects: DataFrame, deliverables: DataFrame, timesheets: DataFrame, first_month_end: str | dt.date, last_month_end: str | dt.date) -> DataFrame:
    """Fixed-price work earned but not invoiced, or invoiced ahead, per project and month end.

    A deliverable earns its price in step with its booked hours, and the whole of it
    once submitted. Hours are summed per deliverable and month before they are
    carried forward over the month ends.
    """
    first, last = lit_date(first_month_end), lit_date(last_month_end)
    fixed = projects.where(F.col("Type") == "Fixed").select("ProjectID")
    priced = deliverables.where(F.col("Price").isNotNull()).join(fixed, "ProjectID", "left_semi").select(
        "DeliverableID", "ProjectID", "Price", "PlannedHours", "SubmissionDate", "InvoicedDate"
    )
    booked = timesheets.where(F.col("Date") <= last).select("ID", "DeliverableID", "Date", "Hours").join(priced.select("DeliverableID"), "DeliverableID", "left_semi")
    month_end = F.greatest(F.last_day("Date"), first)
    hours = unique_entries(booked, "DeliverableID", "Date", "Hours", table=timesheets).groupBy("DeliverableID", month_end.alias("MonthEnd")).agg(
        F.sum(F.coalesce("Hours", F.lit(0))).alias("_h")
    )
    upto = Window.partitionBy("DeliverableID").orderBy("MonthEnd").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    months = priced.select("*", F.explode(month_ends_between(first, last)).alias("MonthEnd")).join(hours, ["DeliverableID", "MonthEnd"], "left")
    so_far = F.coalesce(F.sum("_h").over(upto), F.lit(0)).cast("decimal(12,1)")
    share = F.when(F.col("PlannedHours") != 0, F.round(F.col("Price") * so_far / F.col("PlannedHours"), 2))
    earned = F.when(F.col("SubmissionDate") <= F.col("MonthEnd"), F.col("Price")).otherwise(F.least("Price", F.coalesce(share, F.lit(0))))
    invoiced = F.when(F.col("InvoicedDate") <= F.col("MonthEnd"), F.col("Price")).otherwise(F.lit(0))
    states = months.select("ProjectID", "MonthEnd", earned.alias("Earned"), invoiced.alias("Invoiced"))
    return states.groupBy("ProjectID", "MonthEnd").agg(_amount("Earned"), _amount("Invoiced")).where(F.col("Earned") != F.col("Invoiced")).withColumn(
        "Balance", (F.col("Earned") - F.col("Invoiced")).cast(_MONEY)
    )
