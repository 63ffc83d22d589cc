"""Costing and pricing: hourly costs, billing rates, estimates, budgets and margins.

Facts (timesheets, expenses, plan lines) are always aggregated to the grain of
the join (project, person, year) before they meet the dimension tables.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlens.functions.columns import exact_sum, lit_date, sum_unless_null
from firmlens.operators.common import latest_row, title_on, title_periods, unique_entries
from firmlens.operators.documents import parse_plans
from firmlens.rules import EXPENSE_CATEGORIES, FIXED_PRICE_DISCOUNT, RATE_RANGE, WORK_HOURS_PER_YEAR

_OVERHEAD = 1.3


def hourly_cost_from_salary(history: DataFrame, annual_basis: bool = False) -> DataFrame:
    """Loaded hourly cost per (ConsultantID, Year) from history rows starting that year.

    Mean salary / 12 / 2080 x 1.3 on the monthly basis (the firm's historic
    figure) or / 2080 x 1.3 on the annual basis.
    """
    per_month = F.col("_s") if annual_basis else F.col("_s") / F.lit(12.0)
    return (
        history.where(F.col("Salary").isNotNull() & F.col("StartDate").isNotNull())
        .groupBy("ConsultantID", F.year("StartDate").alias("Year"))
        .agg(F.avg(F.col("Salary").cast("double")).alias("_s"))
        .select("ConsultantID", "Year", (per_month / F.lit(float(WORK_HOURS_PER_YEAR)) * F.lit(_OVERHEAD)).alias("HourlyCost"))
    )


def hourly_cost_from_payroll(payroll: DataFrame) -> DataFrame:
    """Loaded hourly cost per (ConsultantID, Year): mean payment x 12 / 2080 x 1.3."""
    return (
        payroll.where(F.col("Amount").isNotNull() & F.col("EffectiveDate").isNotNull())
        .groupBy("ConsultantID", F.year("EffectiveDate").alias("Year"))
        .agg((F.sum("Amount").cast("double") / F.count("Amount").cast("double")).alias("_m"))
        .select("ConsultantID", "Year", (F.col("_m") * F.lit(12.0) / F.lit(float(WORK_HOURS_PER_YEAR)) * F.lit(_OVERHEAD)).alias("HourlyCost"))
    )


def _rate_bound(title: Column, which: int) -> Column:
    mapping = F.create_map(*[x for t, rng in sorted(RATE_RANGE.items()) for x in (F.lit(t).cast("bigint"), F.lit(Decimal(rng[which])))])
    return F.element_at(mapping, title)


def billing_rate(title: Column, years: Column, project_type: Column) -> Column:
    """lo + (hi - lo) x min(years / 10, 1), x 0.9 for Fixed, to cents half-even."""
    lo, hi = _rate_bound(title, 0), _rate_bound(title, 1)
    # least and greatest skip nulls, so missing experience is kept apart.
    share = F.when(years.isNotNull(), F.least(years.cast("decimal(14,4)") / F.lit(Decimal(10)), F.lit(Decimal(1))))
    factor = F.when(project_type == "Fixed", F.lit(FIXED_PRICE_DISCOUNT)).when(project_type == "T&M", F.lit(Decimal("1.0")))
    return F.bround((lo + (hi - lo) * share) * factor, 2).cast("decimal(18,2)")


def billing_rate_quotes(team: DataFrame, projects: DataFrame, consultants: DataFrame, history: DataFrame) -> DataFrame:
    """Billing rate per team row from the member's title at the project's planned start."""
    p = projects.select(F.col("ProjectID").alias("_pid"), "PlannedStartDate", "Type")
    rows = team.select("ID", "ProjectID", "ConsultantID").join(p, F.col("ProjectID") == F.col("_pid"), "left")
    rows = title_on(rows, title_periods(history), "ConsultantID", "PlannedStartDate")
    rows = rows.join(consultants.select("ConsultantID", "HireYear"), "ConsultantID", "left")
    since = F.year("PlannedStartDate") - F.col("HireYear")
    years = F.when(since.isNotNull(), F.greatest(F.lit(0), since)).cast("int")
    return rows.select(
        "ID", "ProjectID", "ConsultantID", "TitleID",
        years.alias("Years"),
        billing_rate(F.col("TitleID"), years, F.col("Type")).alias("Rate"),
    )


def rate_card(quotes: DataFrame) -> DataFrame:
    """One rate per project and staffed title: the quote of the smallest team row ID (method 'team')."""
    return quotes.where(F.col("TitleID").isNotNull()).groupBy("ProjectID", "TitleID").agg(
        F.min_by(F.struct("Rate", "ConsultantID"), "ID").alias("_q")
    ).select("ProjectID", "TitleID", F.col("_q.Rate").alias("Rate"), F.col("_q.ConsultantID").alias("FirstConsultantID"))


def experience_by_title_and_year(consultants: DataFrame, history: DataFrame, until: int) -> DataFrame:
    """Mean years since hire of each title's holders on 1 January of every year up to ``until`` that a period covers.

    Each title period is expanded to the 1 Januaries inside it (bounded by
    the period), so no person-by-year cross product is formed.
    """
    periods = title_periods(history)
    first_year = F.year("ValidFrom") + F.when((F.month("ValidFrom") == 1) & (F.dayofmonth("ValidFrom") == 1), 0).otherwise(1)
    last_year = F.least(F.year(F.date_sub("ValidUntil", 1)), F.lit(until))
    held = periods.where(first_year <= last_year).select(
        "ConsultantID", "TitleID", F.explode(F.sequence(first_year, last_year)).alias("Year")
    )
    return held.join(consultants.where(F.col("HireYear").isNotNull()).select("ConsultantID", "HireYear"), "ConsultantID").groupBy(
        "Year", "TitleID"
    ).agg(F.avg(F.col("Year") - F.col("HireYear")).alias("AvgYears"))


def rate_card_all_titles(projects: DataFrame, consultants: DataFrame, history: DataFrame, default_years: float = 5.0) -> DataFrame:
    """Rates for all six titles of every project, from the average experience of each title's holders
    at the start of the project's planned start year (5 years for a title nobody holds)."""
    titles = F.array(*[F.lit(t).cast("bigint") for t in sorted(RATE_RANGE)])
    rows = projects.select("ProjectID", "Type", F.year("PlannedStartDate").alias("Year"), F.explode(titles).alias("TitleID"))
    latest = projects.agg(F.max(F.year("PlannedStartDate"))).first()[0] or 0
    experience = experience_by_title_and_year(consultants, history, latest)
    joined = rows.join(experience, ["Year", "TitleID"], "left")
    years = F.coalesce(F.col("AvgYears"), F.lit(default_years))
    return joined.select("ProjectID", "TitleID", billing_rate(F.col("TitleID"), years, F.col("Type")).alias("Rate"))


# Legacy base hourly rate per title 1..6, before an uplift.
BASE_RATE = {1: 100, 2: 150, 3: 200, 4: 250, 5: 300, 6: 400}


def rate_card_base(team: DataFrame, history: DataFrame, uplift: float = 1.0) -> DataFrame:
    """Legacy rates: base rate of each staffed title (latest history row overall) x uplift, to the nearest 5."""
    latest = latest_row(history.where(F.col("StartDate").isNotNull()), ["ConsultantID"], ["StartDate", "ID"], ["TitleID"])
    staffed = team.select("ProjectID", "ConsultantID").join(latest, "ConsultantID").select("ProjectID", "TitleID").distinct()
    base = F.element_at(F.create_map(*[x for t, r in sorted(BASE_RATE.items()) for x in (F.lit(t).cast("bigint"), F.lit(Decimal(r)))]), F.col("TitleID"))
    rate = F.bround(base * F.lit(Decimal(str(uplift))) / F.lit(Decimal(5)), 0) * F.lit(Decimal(5))
    return staffed.where(base.isNotNull()).select("ProjectID", "TitleID", rate.cast("decimal(18,2)").alias("Rate"))


def _members(team: DataFrame) -> DataFrame:
    return team.where(F.col("ConsultantID").isNotNull()).groupBy("ProjectID", "ConsultantID").agg(F.min("ID").alias("FirstRowID"))


def member_rates(team: DataFrame, quotes: DataFrame) -> DataFrame:
    """Rate of each (project, member): the rate card entry for the title of the member's first row."""
    cards = rate_card(quotes)
    first_title = _members(team).join(quotes.select(F.col("ID").alias("FirstRowID"), "TitleID"), "FirstRowID", "left")
    return first_title.join(cards.select("ProjectID", "TitleID", "Rate"), ["ProjectID", "TitleID"], "left").select(
        "ProjectID", "ConsultantID", "TitleID", "Rate"
    )


def project_financials(projects: DataFrame, team: DataFrame, plans: DataFrame, consultants: DataFrame, history: DataFrame, quote_scale: int = 0) -> DataFrame:
    """Estimated cost, revenue and quote per staffed project.

    Planned hours are split evenly over the distinct members; labour cost uses
    each member's salary-based hourly cost for the planned start year and
    revenue their rate-card rate; the plan's expense lines are added (all to
    cost, billable ones to revenue). Labour figures are NULL when any member
    lacks a cost or rate. The quote is revenue rounded half-up to a unit.
    """
    members = _members(team)
    size = members.groupBy("ProjectID").agg(F.count(F.lit(1)).alias("_n"))
    p = projects.select("ProjectID", "Type", "PlannedHours", F.year("PlannedStartDate").alias("Year"))
    known = consultants.select("ConsultantID")
    costs = hourly_cost_from_salary(history).join(known, "ConsultantID", "left_semi")
    rates = member_rates(team, billing_rate_quotes(team, projects, consultants, history))
    per_member = (
        members.join(p, "ProjectID")
        .join(size, "ProjectID")
        .join(costs, ["ConsultantID", "Year"], "left")
        .join(rates.select("ProjectID", "ConsultantID", "Rate"), ["ProjectID", "ConsultantID"], "left")
        .withColumn("_h", F.col("PlannedHours").cast("double") / F.col("_n").cast("double"))
    )
    labour = per_member.groupBy("ProjectID", "Type").agg(
        sum_unless_null(F.col("_h") * F.col("HourlyCost")).alias("LabourCost"),
        sum_unless_null(F.col("_h") * F.col("Rate").cast("double")).alias("LabourRevenue"),
    )
    lines = parse_plans(plans).where("Valid").select("ProjectID", F.explode("doc.predefined_expenses").alias("e"))
    plan_expenses = lines.groupBy("ProjectID").agg(
        exact_sum(F.col("e.Amount")).alias("_exp"),
        exact_sum(F.when(F.col("e.IsBillable"), F.col("e.Amount"))).alias("_bill"),
    )
    out = labour.join(plan_expenses, "ProjectID", "left")
    revenue = F.col("LabourRevenue") + F.coalesce("_bill", F.lit(0.0))
    return out.select(
        "ProjectID", "Type", "LabourCost",
        (F.col("LabourCost") + F.coalesce("_exp", F.lit(0.0))).alias("Cost"),
        revenue.alias("Revenue"),
        F.round(revenue, quote_scale).cast("decimal(18,2)").alias("QuotedAmount"),
    )


def cost_plus_price(projects: DataFrame, team: DataFrame, consultants: DataFrame, payroll: DataFrame, expenses: DataFrame, margin: float = 0.20, buffer: float = 1.10) -> DataFrame:
    """Cost-plus quote: every member at the full planned hours, plus expenses, then margin or buffer."""
    members = _members(team)
    p = projects.select("ProjectID", "Type", "PlannedHours", F.year("PlannedStartDate").alias("Year"))
    known = consultants.select("ConsultantID", F.lit(True).alias("_known"))
    costs = hourly_cost_from_payroll(payroll)
    per_member = (
        members.join(p, "ProjectID")
        .join(known, "ConsultantID", "left")
        .join(costs, ["ConsultantID", "Year"], "left")
        .select(
            "ProjectID", "Type",
            (F.when(F.col("_known"), F.coalesce("HourlyCost", F.lit(0.0))) * F.coalesce(F.col("PlannedHours"), F.lit(0)).cast("double")).alias("_c"),
        )
    )
    labour = per_member.groupBy("ProjectID", "Type").agg(exact_sum(F.col("_c")).alias("LabourCost"))
    spent = expenses.groupBy("ProjectID").agg(
        F.sum(F.when(F.col("IsBillable") == F.lit(False), F.col("Amount"))).cast("double").alias("_nb"),
        F.sum(F.when(F.col("IsBillable"), F.col("Amount"))).cast("double").alias("_b"),
    )
    out = labour.join(spent, "ProjectID", "left")
    billable = F.coalesce("_b", F.lit(0.0))
    cost = F.col("LabourCost") + F.coalesce("_nb", F.lit(0.0))
    quote = F.when(F.col("Type") == "Fixed", cost * F.lit(1 + margin) + billable).when(F.col("Type") == "T&M", (cost + billable) * F.lit(buffer))
    return out.select(
        "ProjectID", "Type", "LabourCost",
        cost.alias("Cost"),
        billable.alias("Billable"),
        F.round(quote, 0).cast("decimal(18,2)").alias("Quote"),
    )


def _categories() -> Column:
    return F.array(
        *[
            F.struct(
                F.lit(i).alias("Position"), F.lit(name).alias("Category"), F.lit(float(share)).alias("Share"),
                F.lit(billable).alias("IsBillable"), F.lit(float(lo)).alias("Low"), F.lit(float(hi)).alias("High"),
            )
            for i, (name, share, billable, lo, hi) in enumerate(EXPENSE_CATEGORIES)
        ]
    )


def expense_budget(financials: DataFrame, deliverables: DataFrame) -> DataFrame:
    """Planned expense budget per deliverable and category, clamped to the category range.

    Labour cost x the deliverable's share of planned hours x the category
    share. The ten categories are a literal array exploded per row (no join).
    """
    d = deliverables.where(F.col("PlannedHours").isNotNull()).select("ProjectID", "DeliverableID", "PlannedHours")
    totals = d.groupBy("ProjectID").agg(F.sum("PlannedHours").alias("_total"))
    labour = financials.where(F.col("LabourCost").isNotNull()).select("ProjectID", "LabourCost")
    shares = (
        d.join(totals, "ProjectID")
        .where(F.col("_total") != 0)
        .join(labour, "ProjectID")
        .select("ProjectID", "DeliverableID", "LabourCost", (F.col("PlannedHours").cast("double") / F.col("_total").cast("double")).alias("_share"))
    )
    c = F.col("_c")
    return shares.select("*", F.explode(_categories()).alias("_c")).select(
        "ProjectID", "DeliverableID",
        c["Category"].alias("Category"),
        F.least(F.greatest(F.col("LabourCost") * F.col("_share") * c["Share"], c["Low"]), c["High"]).alias("Amount"),
        c["IsBillable"].alias("IsBillable"),
    )


def split_instalments(budget: DataFrame, projects: DataFrame, fraction: str = "0.3", parts: int = 5) -> DataFrame:
    """Split each budget line into dated instalments.

    Each instalment takes ``fraction`` of what is left (half-up to cents) and
    the last takes the rest; k = 1 + (DeliverableID + category position) mod
    ``parts``. Dates are spread over the planned window and capped at the
    actual end. Kept amounts sum to the rounded budget.
    """
    positions = F.create_map(*[x for i, (name, *_rest) in enumerate(EXPENSE_CATEGORIES) for x in (F.lit(name), F.lit(i))])
    p = projects.select("ProjectID", "PlannedStartDate", "PlannedEndDate", "ActualEndDate")
    rows = budget.join(p, "ProjectID", "left").select(
        "DeliverableID", "Category", "PlannedStartDate", "PlannedEndDate", "ActualEndDate",
        (F.lit(1) + F.pmod(F.col("DeliverableID") + F.element_at(positions, F.col("Category")), F.lit(parts))).cast("int").alias("_k"),
        F.round("Amount", 2).cast("decimal(18,2)").alias("_total"),
    )
    frac = F.lit(Decimal(fraction))
    money = "decimal(18,2)"
    init = F.struct(F.col("_total").alias("R"), F.array().cast(f"array<{money}>").alias("out"))

    def step(acc, i):
        a = F.when(i == F.col("_k"), acc["R"]).otherwise(F.round(acc["R"] * frac, 2)).cast(money)
        return F.struct((acc["R"] - a).cast(money).alias("R"), F.concat(acc["out"], F.array(a)).alias("out"))

    amounts = F.aggregate(F.sequence(F.lit(1), F.col("_k")), init, step, lambda acc: acc["out"])
    span = F.datediff("PlannedEndDate", "PlannedStartDate")
    exploded = rows.select("*", F.posexplode(amounts).alias("_i", "Amount"))
    planned = F.date_add("PlannedStartDate", F.floor(F.col("_i") * span / F.col("_k")).cast("int"))
    return exploded.where(F.col("Amount") > 0).select(
        "DeliverableID", "Category",
        (F.col("_i") + 1).cast("int").alias("Instalment"),
        F.when(F.col("ActualEndDate") < planned, F.col("ActualEndDate")).otherwise(planned).alias("Date"),
        "Amount",
    )


def prorate_price(projects: DataFrame, deliverables: DataFrame, include_budgets: bool = False) -> DataFrame:
    """Fixed price spread over deliverables by planned-hour share, half-even to cents.

    ``include_budgets`` gives the legacy spread: T&M budgets are spread too
    and every share is rounded half-up to a whole unit.
    """
    if include_budgets:
        amount = F.when(F.col("Type") == "Fixed", F.col("Price")).when(F.col("Type") == "T&M", F.col("EstimatedBudget"))
        fixed = projects.where(amount.isNotNull()).select("ProjectID", amount.alias("_price"))
    else:
        fixed = projects.where((F.col("Type") == "Fixed") & F.col("Price").isNotNull()).select("ProjectID", F.col("Price").alias("_price"))
    d = deliverables.where(F.col("PlannedHours").isNotNull()).select("DeliverableID", "ProjectID", "PlannedHours")
    totals = d.groupBy("ProjectID").agg(F.sum("PlannedHours").alias("_h"))
    return (
        d.join(fixed, "ProjectID")
        .join(totals, "ProjectID")
        .where(F.col("_h") > 0)
        .select(
            "DeliverableID", "ProjectID",
            (F.round(F.col("_price") * F.col("PlannedHours") / F.col("_h"), 0) if include_budgets else F.bround(F.col("_price") * F.col("PlannedHours") / F.col("_h"), 2))
            .cast("decimal(18,2)")
            .alias("Price"),
        )
    )


def worked_expenses(projects: DataFrame, deliverables: DataFrame, timesheets: DataFrame, cost_plus: DataFrame, cutoff: str | dt.date) -> DataFrame:
    """Expense estimate per worked deliverable and category, dated on its first worked day.

    The window runs from the later of the deliverable's (actual, else planned)
    start and the project's planned start to the earliest of its (submission,
    else due) date, the cutoff and the project's (actual, else planned) end.
    Worked days are reduced to distinct (deliverable, day) pairs before the
    range join, so a hot deliverable contributes at most one row per day.
    """
    p = projects.select(
        "ProjectID", F.col("PlannedStartDate").alias("_ps"), F.col("PlannedHours").alias("_ph"),
        F.coalesce("ActualEndDate", "PlannedEndDate").alias("_pe"),
    )
    labour = cost_plus.where(F.col("LabourCost").isNotNull()).select("ProjectID", F.col("LabourCost").alias("_labour"))
    d = deliverables.select("DeliverableID", "ProjectID", "PlannedHours", "ActualStartDate", "PlannedStartDate", "SubmissionDate", "DueDate")
    windows = d.join(p, "ProjectID").join(labour, "ProjectID").select(
        "DeliverableID", "ProjectID", "PlannedHours", "_ph", "_labour",
        F.greatest(F.coalesce("ActualStartDate", "PlannedStartDate"), F.col("_ps")).alias("_from"),
        F.least(F.coalesce("SubmissionDate", "DueDate"), lit_date(cutoff), F.col("_pe")).alias("_to"),
    ).where(F.col("_from") < F.col("_to"))
    # Distinct (deliverable, day) pairs do not depend on repeated copies, so no dedupe by ID is needed.
    days = timesheets.where(F.col("Date") <= lit_date(cutoff)).select("DeliverableID", "Date").distinct()
    first_day = (
        windows.join(days.withColumnRenamed("DeliverableID", "_dd"), (F.col("DeliverableID") == F.col("_dd")) & F.col("Date").between(F.col("_from"), F.col("_to")))
        .groupBy("DeliverableID", "ProjectID", "PlannedHours", "_ph", "_labour")
        .agg(F.min("Date").alias("Date"))
    )
    c = F.col("_c")
    scale = F.when(F.coalesce(F.col("_ph"), F.lit(0)) == 0, F.lit(1.0)).otherwise(F.col("PlannedHours").cast("double") / F.col("_ph").cast("double"))
    amount = F.bround((F.col("_labour") * c["Share"] * scale).cast("decimal(38,6)"), -2).cast("decimal(18,2)")
    return first_day.select("*", F.explode(_categories()).alias("_c")).select(
        "ProjectID", "DeliverableID", c["Category"].alias("Category"), "Date",
        amount.alias("Amount"), c["IsBillable"].alias("IsBillable"),
    ).where(F.col("Amount") > 0)


def project_margin_actuals(projects: DataFrame, deliverables: DataFrame, timesheets: DataFrame, team: DataFrame, consultants: DataFrame, history: DataFrame, expenses: DataFrame) -> DataFrame:
    """Margin to date per project: revenue less booked labour cost and recorded expenses.

    Booked hours are first reduced to (project, person, year) totals; costs
    (annual basis) and rates are joined at that grain.
    """
    entries = unique_entries(timesheets, "ConsultantID", "DeliverableID", "Date", "Hours").join(
        deliverables.select("DeliverableID", "ProjectID"), "DeliverableID"
    )
    booked = entries.groupBy("ProjectID", "ConsultantID", F.year("Date").alias("Year")).agg(
        F.sum(F.coalesce("Hours", F.lit(0))).alias("_hours")
    )
    costs = hourly_cost_from_salary(history, annual_basis=True).join(consultants.select("ConsultantID"), "ConsultantID", "left_semi")
    rates = member_rates(team, billing_rate_quotes(team, projects, consultants, history)).select("ProjectID", "ConsultantID", "Rate")
    priced = booked.join(costs, ["ConsultantID", "Year"], "left").join(rates, ["ProjectID", "ConsultantID"], "left")
    per_project = priced.groupBy("ProjectID").agg(
        F.sum("_hours").alias("_hours"),
        F.sum(F.when(F.col("HourlyCost").isNull(), F.col("_hours"))).alias("_uncosted"),
        exact_sum(F.col("_hours").cast("double") * F.coalesce("HourlyCost", F.lit(0.0))).alias("_labour"),
        exact_sum(F.col("_hours").cast("double") * F.coalesce(F.col("Rate").cast("double"), F.lit(0.0))).alias("_rated"),
    )
    spent = expenses.groupBy("ProjectID").agg(
        F.sum("Amount").cast("double").alias("_exp"),
        F.sum(F.when(F.col("IsBillable"), F.col("Amount"))).cast("double").alias("_bill"),
    )
    out = projects.select("ProjectID", "Type", "Price").join(per_project, "ProjectID", "left").join(spent, "ProjectID", "left")
    labour = F.coalesce("_labour", F.lit(0.0))
    exp = F.coalesce("_exp", F.lit(0.0))
    revenue = F.when(F.col("Type") == "Fixed", F.coalesce(F.col("Price").cast("double"), F.lit(0.0))).when(
        F.col("Type") == "T&M", F.coalesce("_rated", F.lit(0.0)) + F.coalesce("_bill", F.lit(0.0))
    )
    return out.select(
        "ProjectID", "Type",
        F.coalesce("_hours", F.lit(0)).cast("decimal(12,1)").alias("Hours"),
        F.coalesce("_uncosted", F.lit(0)).cast("decimal(12,1)").alias("UncostedHours"),
        labour.alias("LabourCost"),
        exp.alias("Expenses"),
        revenue.alias("Revenue"),
        (revenue - labour - exp).alias("Margin"),
    )
