"""Management reports: non-billable time, utilisation, expenses and indirect costs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlens.functions.columns import lit_date, month_start, trimmed_key
from firmlens.operators.timesheets import booked_hours_monthly
from firmlens.rules import EXPENSE_CATEGORIES, UNIT_COST_MULTIPLIER
from firmlens.schemas import UNIT_COSTS

_H = "decimal(12,1)"


def non_billable_time(payroll: DataFrame, timesheets: DataFrame, consultants: DataFrame, hours_per_month: int = 160, distinct_months: bool = False) -> DataFrame:
    """Paid hours not booked to deliverables, one row per payment of a known consultant.

    Booked hours are reduced to (person, month) before the join, so the feed
    is shuffled once in partial-aggregated form; a month with two payments
    gives two rows (one, on the first payment date, with ``distinct_months``)
    and months without payment do not appear.
    """
    pay = payroll.where(F.col("ConsultantID").isNotNull() & F.col("EffectiveDate").isNotNull()).select(
        "ConsultantID", "EffectiveDate", month_start("EffectiveDate").alias("Month")
    )
    if distinct_months:
        pay = pay.groupBy("ConsultantID", "Month").agg(F.min("EffectiveDate").alias("EffectiveDate"))
    names = consultants.select("ConsultantID", "FirstName", "LastName")
    booked = booked_hours_monthly(timesheets).select("ConsultantID", "Month", F.col("Hours").alias("_b"))
    hours = F.coalesce(F.col("_b"), F.lit(0)).cast(_H)
    cap = F.lit(hours_per_month).cast(_H)
    return (
        pay.join(names, "ConsultantID", "inner")
        .join(booked, ["ConsultantID", "Month"], "left")
        .select(
            "ConsultantID",
            F.col("EffectiveDate").alias("Date"),
            F.date_format("EffectiveDate", "yyyy-MM").alias("YearMonth"),
            hours.alias("Hours"),
            F.when(hours < cap, cap - hours).otherwise(F.lit(0)).cast(_H).alias("NonBillableHours"),
            "FirstName",
            "LastName",
        )
    )


def utilisation_by_unit_month(payroll: DataFrame, timesheets: DataFrame, consultants: DataFrame, first_month: str, last_month: str, hours_per_month: int = 160) -> DataFrame:
    """Booked hours of paid staff against paid capacity per unit and month."""
    lo = lit_date(first_month)
    hi = F.add_months(lit_date(last_month), 1)
    paid = (
        payroll.where(F.col("ConsultantID").isNotNull() & (F.col("EffectiveDate") >= lo) & (F.col("EffectiveDate") < hi))
        .select("ConsultantID", month_start("EffectiveDate").alias("Month"))
        .distinct()
    )
    in_range = timesheets.where((F.col("Date") >= lo) & (F.col("Date") < hi))
    booked = booked_hours_monthly(in_range).select("ConsultantID", "Month", F.col("Hours").alias("_b"))
    units = consultants.select("ConsultantID", "BusinessUnitID")
    rows = paid.join(booked, ["ConsultantID", "Month"], "left").join(units, "ConsultantID", "left")
    out = rows.groupBy("BusinessUnitID", "Month").agg(
        F.count(F.lit(1)).alias("PaidPeople"),
        F.sum(F.coalesce("_b", F.lit(0))).cast(_H).alias("BookedHours"),
    )
    capacity = (F.col("PaidPeople") * F.lit(hours_per_month)).cast("bigint")
    return out.select(
        "BusinessUnitID", "Month", "PaidPeople", "BookedHours",
        capacity.alias("CapacityHours"),
        (F.col("BookedHours").cast("double") / capacity.cast("double")).alias("Utilisation"),
    )


def expense_summary_by_category(expenses: DataFrame) -> DataFrame:
    """Expense totals per project and standard category, tolerant of case and spacing."""
    standard = F.create_map(*[x for name, *_ in EXPENSE_CATEGORIES for x in (F.lit(name.lower()), F.lit(name))])
    category = F.when(F.col("Category").isNull(), F.lit("Unknown")).otherwise(
        F.coalesce(F.element_at(standard, trimmed_key(F.col("Category"))), F.lit("Other"))
    )
    money = "decimal(18,2)"
    return expenses.groupBy("ProjectID", category.alias("Category")).agg(
        F.count(F.lit(1)).alias("Lines"),
        F.coalesce(F.sum("Amount"), F.lit(0)).cast(money).alias("Amount"),
        F.coalesce(F.sum(F.when(F.col("IsBillable"), F.col("Amount"))), F.lit(0)).cast(money).alias("Billable"),
        F.coalesce(F.sum(F.when(F.col("IsBillable") == F.lit(False), F.col("Amount"))), F.lit(0)).cast(money).alias("NonBillable"),
    )


def unit_month_calendar(projects: DataFrame, buffer_days: int = 30) -> DataFrame:
    """Month ends spanning the projects' planned starts; each unit from 30 days before its first project.

    The calendar bounds are scalar subqueries evaluated once; each unit row
    expands to its own months, so no theta join is needed.
    """
    starts = projects.where(F.col("PlannedStartDate").isNotNull())
    calendar_first = starts.select(F.last_day(F.min("PlannedStartDate"))).scalar()
    calendar_last = starts.select(F.last_day(F.max("PlannedStartDate"))).scalar()
    units = starts.where(F.col("UnitID").isNotNull()).groupBy("UnitID").agg(
        F.date_sub(F.min("PlannedStartDate"), buffer_days).alias("_unit_start")
    )
    rows = units.select("UnitID", "_unit_start", calendar_first.alias("_first"), calendar_last.alias("_last"))
    first = F.greatest(F.last_day("_unit_start"), F.col("_first"))
    months = F.months_between(F.trunc(F.col("_last"), "month"), F.trunc(first, "month")).cast("int")
    expanded = rows.where(first <= F.col("_last")).select(
        "UnitID", "_first", first.alias("_start"),
        F.explode(F.sequence(F.lit(0), months)).alias("_i"),
    ).select(
        "UnitID", "_first", "_start", F.last_day(F.add_months(F.trunc("_start", "month"), F.col("_i"))).alias("MonthEnd")
    )
    return expanded.select(
        F.col("UnitID").alias("BusinessUnitID"),
        "MonthEnd",
        F.months_between(F.trunc("MonthEnd", "month"), F.trunc("_first", "month")).cast("int").alias("MonthIndex"),
        (F.col("MonthEnd") == F.col("_start")).alias("FirstMonth"),
    )


def _monthly_unit_costs(unit_costs: DataFrame) -> DataFrame:
    """One row per unit and month; of a value entered twice the later entry counts, a missing one never."""
    values = {"LaborCost": "_labour", "OtherCost": "_other", "InflationChange": "_change", "CostFactor": "_factor"}
    return unit_costs.where(F.col("BusinessUnitID").isNotNull() & F.col("Date").isNotNull()).groupBy(
        "BusinessUnitID", F.last_day("Date").alias("MonthEnd")
    ).agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("UnitCostID"))).alias(name) for c, name in values.items()])


def indirect_costs(
    calendar: DataFrame,
    unit_costs: DataFrame | None = None,
    labour_base: float = 125000.0,
    other_base: float = 30000.0,
    inflation: float = 0.005,
    seasonality: float = 0.05,
    carry: float = 0.5,
    multipliers: dict[int, float] = UNIT_COST_MULTIPLIER,
) -> DataFrame:
    """Monthly indirect cost series per unit: labour and other costs with carry-over.

    The month's inflation rate is ``inflation`` plus the unit's changes so far. With
    x = max(0, base cost x (1 + rate) x unit multiplier) x (1 + s sin(pi i / 12)), the
    series is y = 2x in the unit's first month, else x + carry x previous y; the month's
    cost factor applies to what is reported and is not carried on. A month without a
    base cost takes the unit's last known one, or else ``labour_base`` and
    ``other_base``. The recurrence is a fold per unit over its months (one short array each).
    """
    mult = F.coalesce(
        F.element_at(F.create_map(*[x for u, m in sorted(multipliers.items()) for x in (F.lit(u).cast("bigint"), F.lit(float(m)))]), F.col("BusinessUnitID")),
        F.lit(1.0),
    )
    season = F.lit(1.0) + F.lit(seasonality) * F.sin(F.lit(math.pi) * F.col("MonthIndex") / F.lit(12.0))
    upto = Window.partitionBy("BusinessUnitID").orderBy("MonthEnd").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rate = F.lit(inflation) + F.coalesce(F.sum("_change").over(upto), F.lit(0)).cast("double")

    def level(cost: str, base: float):
        known = F.coalesce(F.last(cost, ignorenulls=True).over(upto).cast("double"), F.lit(base))
        return F.greatest(F.lit(0.0), known * (F.lit(1.0) + rate) * mult) * season

    if unit_costs is None:
        unit_costs = calendar.sparkSession.createDataFrame([], UNIT_COSTS)
    # Months before a unit's first reported one still move its inflation rate.
    months = calendar.join(_monthly_unit_costs(unit_costs), ["BusinessUnitID", "MonthEnd"], "full").select(
        "BusinessUnitID", "MonthEnd", "MonthIndex", "FirstMonth", level("_labour", labour_base).alias("xl"), level("_other", other_base).alias("xo"),
        F.coalesce(F.col("_factor").cast("double"), F.lit(1.0)).alias("f"),
    ).where(F.col("MonthIndex").isNotNull())
    per_unit = months.groupBy("BusinessUnitID").agg(F.array_sort(F.collect_list(F.struct("MonthEnd", "FirstMonth", "xl", "xo", "f"))).alias("_m"))
    out_type = "array<struct<MonthEnd:date,yl:double,yo:double>>"
    init = F.struct(F.lit(0.0).alias("pl"), F.lit(0.0).alias("po"), F.array().cast(out_type).alias("out"))

    def step(acc, m):
        yl = F.when(m["FirstMonth"], F.lit(2.0) * m["xl"]).otherwise(m["xl"] + F.lit(carry) * acc["pl"])
        yo = F.when(m["FirstMonth"], F.lit(2.0) * m["xo"]).otherwise(m["xo"] + F.lit(carry) * acc["po"])
        reported = F.struct(m["MonthEnd"].alias("MonthEnd"), (yl * m["f"]).alias("yl"), (yo * m["f"]).alias("yo"))
        return F.struct(yl.alias("pl"), yo.alias("po"), F.concat(acc["out"], F.array(reported)).alias("out"))

    series = per_unit.select("BusinessUnitID", F.inline(F.aggregate("_m", init, step, lambda acc: acc["out"])))
    labour = F.round("yl", 2).cast("decimal(18,2)")
    other = F.round("yo", 2).cast("decimal(18,2)")
    return series.select(
        "MonthEnd",
        F.date_format("MonthEnd", "MMM-yy").alias("Month"),
        F.col("BusinessUnitID").alias("Business Unit ID"),
        labour.alias("Non-proj Labor Costs"),
        other.alias("Other Expense Costs"),
        (labour + other).cast("decimal(18,2)").alias("Total Indirect Costs"),
    )
