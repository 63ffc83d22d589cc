"""Workforce history: titles in force, rosters, tenure, history rebuilds and headcount.

History is a type-2 table (one row per person and period), so most operators
are per-person aggregates (arg-max with explicit tie-breakers) or short
per-person folds over a handful of rows.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlens.functions.columns import lit_date, month_ends_between
from firmlens.operators.common import latest_row, number_within
from firmlens.rules import LEAVER_EVENTS

_HISTORY_COLUMNS = ["ID", "ConsultantID", "TitleID", "StartDate", "EndDate", "EventType", "Salary"]


def _jan1(year: int) -> F.Column:
    return lit_date(dt.date(year, 1, 1))


def _dec31(year: int) -> F.Column:
    return lit_date(dt.date(year, 12, 31))


def title_as_of(history: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Per consultant, the history row with the latest StartDate on or before ``as_of``.

    Ties go to the larger ID; EndDate is not looked at and marker rows count.
    """
    rows = history.where(F.col("ConsultantID").isNotNull() & (F.col("StartDate") <= lit_date(as_of)))
    return latest_row(rows, ["ConsultantID"], ["StartDate", "ID"], _HISTORY_COLUMNS).select(
        "ConsultantID",
        F.col("ID").alias("HistoryID"),
        "TitleID", "EventType", "Salary", "StartDate", "EndDate",
    )


def latest_title(history: DataFrame, open_only: bool = False) -> DataFrame:
    """Per consultant, the history row with the latest StartDate overall (ties: larger ID);
    with ``open_only``, the latest row whose EndDate is NULL."""
    rows = history.where(F.col("ConsultantID").isNotNull() & F.col("StartDate").isNotNull())
    if open_only:
        rows = rows.where(F.col("EndDate").isNull())
    return latest_row(rows, ["ConsultantID"], ["StartDate", "ID"], _HISTORY_COLUMNS).select(
        "ConsultantID", F.col("ID").alias("HistoryID"), "TitleID", "EventType", "Salary", "StartDate", "EndDate"
    )


def active_roster(consultants: DataFrame, history: DataFrame, year: int) -> DataFrame:
    """Consultants employed in ``year`` judged by their latest history row overall.

    Active when that row starts by 31 December, has not ended before
    1 January and is not a leaver marker. When no history row of any
    consultant starts by year end, everyone hired by then is returned with a
    NULL title instead; that switch is an existence subquery evaluated once.
    """
    people = consultants.select("ConsultantID", "HireYear")
    rows = history.where(F.col("ConsultantID").isNotNull() & F.col("StartDate").isNotNull())
    latest = latest_row(rows, ["ConsultantID"], ["StartDate", "ID"], _HISTORY_COLUMNS)
    active = latest.where(
        (F.col("StartDate") <= _dec31(year))
        & (F.col("EndDate").isNull() | (F.col("EndDate") >= _jan1(year)))
        & ~F.coalesce(F.col("EventType").isin(*LEAVER_EVENTS), F.lit(False))
    ).select("ConsultantID", "TitleID")
    main = active.join(people, "ConsultantID", "inner")

    started = rows.where(F.col("StartDate") <= _dec31(year)).join(people.select("ConsultantID"), "ConsultantID", "left_semi")
    fallback = people.where((F.col("HireYear") <= year) & ~started.exists()).select(
        "ConsultantID", F.lit(None).cast("bigint").alias("TitleID"), "HireYear"
    )
    return main.select("ConsultantID", "TitleID", "HireYear").unionByName(fallback)


def years_in_role(history: DataFrame, year: int) -> DataFrame:
    """Years each consultant has held their current title on 1 January of ``year``.

    Measured from the latest Hire or Promotion into that title, else from the
    earliest row with that title; days / 365.25.
    """
    d = _jan1(year)
    rows = history.where(F.col("ConsultantID").isNotNull() & F.col("StartDate").isNotNull())
    current = latest_row(rows.where(F.col("StartDate") <= d), ["ConsultantID"], ["StartDate", "ID"], ["TitleID"]).withColumnRenamed(
        "TitleID", "T"
    )
    same_title = rows.join(current, "ConsultantID").where(F.col("TitleID").eqNullSafe(F.col("T")))
    starts = same_title.groupBy("ConsultantID", "T").agg(
        F.max(F.when(F.col("EventType").isin("Hire", "Promotion") & (F.col("StartDate") <= d), F.col("StartDate"))).alias("_entry"),
        F.min("StartDate").alias("_first"),
    )
    role_start = F.coalesce("_entry", "_first")
    return starts.select(
        "ConsultantID",
        F.col("T").alias("TitleID"),
        role_start.alias("RoleStart"),
        (F.datediff(d, role_start) / F.lit(365.25)).alias("YearsInRole"),
    )


def history_from_events(history: DataFrame) -> DataFrame:
    """Rebuild a type-2 title history from the HR events held in a history table.

    Hire and Promotion rows are events at their start, leaver markers events
    at their end; Continuations are dropped. Per person, events are folded in
    date order (same day: hire, promotion, exit): a promotion closes the open
    row the day before and pays max(offer, floor(1.1 x old salary)); an exit
    closes it on the exit date and adds a marker row from 1 January of that
    year. The fold runs per person over that person's few events.
    """
    base = history.where(F.col("ConsultantID").isNotNull() & F.col("StartDate").isNotNull() & F.col("Salary").isNotNull())
    kind = (
        F.when(F.col("EventType") == "Hire", F.lit(0))
        .when(F.col("EventType") == "Promotion", F.lit(1))
        .when(F.col("EventType").isin(*LEAVER_EVENTS), F.lit(2))
    )
    when_ = F.when(F.col("EventType").isin(*LEAVER_EVENTS), F.col("EndDate")).otherwise(F.col("StartDate"))
    events = (
        base.select("ConsultantID", "ID", "TitleID", "Salary", "EventType", kind.alias("kind"), when_.alias("day"))
        .where(F.col("kind").isNotNull() & F.col("day").isNotNull())
    )
    events = latest_row(events, ["ConsultantID", "EventType", "day"], ["ID"], ["ID", "TitleID", "Salary", "kind"])
    per_person = events.groupBy("ConsultantID").agg(
        F.array_sort(F.collect_list(F.struct("day", "kind", "ID", "TitleID", "Salary", "EventType"))).alias("ev")
    )
    out_type = "array<struct<TitleID:bigint,StartDate:date,EndDate:date,EventType:string,Salary:bigint>>"
    init = F.struct(
        F.lit(False).alias("open"),
        F.lit(None).cast("bigint").alias("title"),
        F.lit(None).cast("date").alias("start"),
        F.lit(None).cast("bigint").alias("salary"),
        F.lit(None).cast("string").alias("type"),
        F.array().cast(out_type).alias("out"),
    )

    def row(title, start, end, etype, salary):
        return F.struct(
            title.cast("bigint").alias("TitleID"), start.cast("date").alias("StartDate"), end.cast("date").alias("EndDate"),
            etype.cast("string").alias("EventType"), salary.cast("bigint").alias("Salary"),
        )

    def step(acc, e):
        hire = (e["kind"] == 0) & ~acc["open"]
        promo = (e["kind"] == 1) & acc["open"]
        leave = (e["kind"] == 2) & acc["open"]
        raised = F.floor(acc["salary"].cast("decimal(20,0)") * F.lit(Decimal("1.1"))).cast("bigint")
        closed_before = row(acc["title"], acc["start"], F.date_sub(e["day"], 1), acc["type"], acc["salary"])
        closed_on = row(acc["title"], acc["start"], e["day"], acc["type"], acc["salary"])
        marker = row(acc["title"], F.make_date(F.year(e["day"]), F.lit(1), F.lit(1)), e["day"], e["EventType"], acc["salary"])
        return F.struct(
            F.when(hire | promo, F.lit(True)).when(leave, F.lit(False)).otherwise(acc["open"]).alias("open"),
            F.when(hire | promo, e["TitleID"]).otherwise(acc["title"]).alias("title"),
            F.when(hire | promo, e["day"]).otherwise(acc["start"]).alias("start"),
            F.when(hire, e["Salary"]).when(promo, F.greatest(e["Salary"], raised)).otherwise(acc["salary"]).alias("salary"),
            F.when(hire | promo, e["EventType"]).otherwise(acc["type"]).alias("type"),
            F.when(promo, F.concat(acc["out"], F.array(closed_before)))
            .when(leave, F.concat(acc["out"], F.array(closed_on, marker)))
            .otherwise(acc["out"])
            .alias("out"),
        )

    def finish(acc):
        still_open = row(acc["title"], acc["start"], F.lit(None), acc["type"], acc["salary"])
        return F.when(acc["open"], F.concat(acc["out"], F.array(still_open))).otherwise(acc["out"])

    return per_person.select("ConsultantID", F.inline(F.aggregate("ev", init, step, finish))).select(
        "ConsultantID", "TitleID", "StartDate", "EndDate", "EventType", "Salary"
    )


def annual_raises(history: DataFrame, end_year: int, raise_rate: float | str = "0.03") -> DataFrame:
    """Roll open history rows forward to ``end_year`` with yearly Continuations.

    Each open, non-leaver row starting before ``end_year`` is closed on
    31 December of its start year and followed by one Continuation per year,
    the salary raised and truncated at every step; the last row stays open.
    """
    factor = F.lit(Decimal("1") + Decimal(str(raise_rate)))
    src = history.where(
        F.col("EndDate").isNull()
        & ~F.coalesce(F.col("EventType").isin(*LEAVER_EVENTS), F.lit(False))
        & F.col("Salary").isNotNull()
        & F.col("StartDate").isNotNull()
        & (F.year("StartDate") < end_year)
    ).withColumn("_y0", F.year("StartDate"))
    n = F.lit(end_year) - F.col("_y0")
    salaries = F.aggregate(
        F.sequence(F.lit(1), n),
        F.array(F.col("Salary")),
        lambda acc, _: F.concat(acc, F.array(F.floor(F.element_at(acc, -1).cast("decimal(20,0)") * factor).cast("bigint"))),
    )
    expanded = src.select(
        "ID", "ConsultantID", "TitleID", "StartDate", "EventType", "_y0", n.alias("_n"),
        F.posexplode(salaries).alias("_k", "_salary"),
    )
    year = F.col("_y0") + F.col("_k")
    first = F.col("_k") == 0
    return expanded.select(
        F.col("ID").alias("SourceID"),
        "ConsultantID",
        "TitleID",
        F.when(first, F.col("StartDate")).otherwise(F.make_date(year, F.lit(1), F.lit(1))).alias("StartDate"),
        F.when(F.col("_k") == F.col("_n"), F.lit(None).cast("date")).otherwise(F.make_date(year, F.lit(12), F.lit(31))).alias("EndDate"),
        F.when(first, F.col("EventType")).otherwise(F.lit("Continuation")).alias("EventType"),
        F.col("_salary").alias("Salary"),
    )


def workforce_movement(history: DataFrame) -> DataFrame:
    """Yearly hires, promotions, leavers and running headcount, gap years filled with zeros."""
    hires = history.where((F.col("EventType") == "Hire") & F.col("StartDate").isNotNull()).groupBy(
        F.year("StartDate").alias("Year")
    ).agg(F.countDistinct("ConsultantID").alias("Hires"))
    promotions = history.where((F.col("EventType") == "Promotion") & F.col("StartDate").isNotNull()).groupBy(
        F.year("StartDate").alias("Year")
    ).agg(F.countDistinct("ConsultantID", "StartDate").alias("Promotions"))
    leavers = history.where(F.col("EventType").isin(*LEAVER_EVENTS) & F.col("EndDate").isNotNull()).groupBy(
        F.year("EndDate").alias("Year")
    ).agg(F.countDistinct("ConsultantID").alias("Leavers"))
    counts = (
        hires.join(promotions, "Year", "full")
        .join(leavers, "Year", "full")
        .select("Year", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("Hires", "Promotions", "Leavers")])
    )
    years = counts.agg(F.min("Year").alias("lo"), F.max("Year").alias("hi")).where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("Year")
    )
    filled = years.join(counts, "Year", "left").select(
        F.col("Year").cast("int").alias("Year"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("Hires", "Promotions", "Leavers")],
    )
    running = Window.orderBy("Year").rowsBetween(Window.unboundedPreceding, 0)
    return filled.withColumn("Headcount", F.sum(F.col("Hires") - F.col("Leavers")).over(running).cast("bigint"))


def headcount_by_unit_month(history: DataFrame, consultants: DataFrame, first_month_end: str, last_month_end: str) -> DataFrame:
    """Month-end headcount per unit and title from history periods.

    Each non-leaver row is expanded to the month ends it covers inside the
    window (at most one per month), then each person keeps the row with the
    latest start on each month end.
    """
    lo, hi = lit_date(first_month_end), lit_date(last_month_end)
    rows = history.where(
        F.col("ConsultantID").isNotNull()
        & F.col("StartDate").isNotNull()
        & ~F.coalesce(F.col("EventType").isin(*LEAVER_EVENTS), F.lit(False))
    )
    first = F.greatest(F.col("StartDate"), lo)
    last = F.least(F.coalesce(F.col("EndDate"), hi), hi)
    month_ends = F.filter(month_ends_between(first, last), lambda d: (d >= F.col("StartDate")) & (d >= lo) & (d <= last))
    covered = rows.select("ConsultantID", "ID", "TitleID", "StartDate", F.explode(month_ends).alias("MonthEnd"))
    per_person = latest_row(covered, ["ConsultantID", "MonthEnd"], ["StartDate", "ID"], ["TitleID"])
    units = consultants.select("ConsultantID", "BusinessUnitID")
    return (
        per_person.join(units, "ConsultantID", "left")
        .groupBy("BusinessUnitID", "MonthEnd", "TitleID")
        .agg(F.count(F.lit(1)).alias("Headcount"))
    )


def average_experience_by_title(consultants: DataFrame, history: DataFrame, year: int, titles: DataFrame, default_years: float = 5.0) -> DataFrame:
    """Mean years since hire of the holders of each title on 1 January of ``year``."""
    held = title_as_of(history, dt.date(year, 1, 1)).select("ConsultantID", "TitleID")
    people = consultants.where(F.col("HireYear").isNotNull()).select("ConsultantID", "HireYear")
    stats = held.join(people, "ConsultantID").groupBy("TitleID").agg(
        F.count(F.lit(1)).alias("Consultants"),
        F.avg(F.lit(year) - F.col("HireYear")).alias("AvgYears"),
    )
    return titles.join(stats, "TitleID", "left").select(
        "TitleID",
        F.coalesce("Consultants", F.lit(0)).cast("bigint").alias("Consultants"),
        F.coalesce("AvgYears", F.lit(default_years)).cast("double").alias("AvgYears"),
    )


def expansion_milestones(consultants: DataFrame, thresholds: list[tuple[int, int]]) -> DataFrame:
    """Year each listed unit opens: the first year cumulative hires reach its threshold.

    At most one unit opens a year, in listed order. Hires are counted per
    year (a few dozen rows), then folded in one small aggregate.
    """
    yearly = consultants.where(F.col("HireYear").isNotNull()).groupBy("HireYear").agg(F.count(F.lit(1)).alias("n"))
    span = yearly.agg(F.min("HireYear").alias("lo"), F.max("HireYear").alias("hi")).where(F.col("lo").isNotNull())
    years = span.select(F.explode(F.sequence("lo", "hi")).alias("HireYear")).join(yearly, "HireYear", "left")
    cumulative = years.select(
        "HireYear",
        F.sum(F.coalesce("n", F.lit(0))).over(Window.orderBy("HireYear").rowsBetween(Window.unboundedPreceding, 0)).alias("C"),
    )
    units = F.array(
        *[
            F.struct(F.lit(u).cast("bigint").alias("BusinessUnitID"), F.lit(t).cast("bigint").alias("Threshold"), F.lit(None).cast("int").alias("OpenYear"))
            for u, t in thresholds
        ]
    )

    def step(acc, y):
        ready = F.transform(acc, lambda u: u["OpenYear"].isNull() & (u["Threshold"] <= y["C"]))
        pick = F.array_position(ready, True)
        return F.transform(
            acc,
            lambda u, i: F.when(i + 1 == pick, F.struct(u["BusinessUnitID"], u["Threshold"], y["HireYear"].cast("int").alias("OpenYear"))).otherwise(u),
        )

    folded = cumulative.agg(F.array_sort(F.collect_list(F.struct("HireYear", "C"))).alias("ys")).select(
        F.inline(F.aggregate("ys", units, step))
    )
    return folded


def headcount_gap(roster: DataFrame, growth: float | str, shares: dict[int, str]) -> DataFrame:
    """Target title pyramid for the grown headcount and vacancies per title.

    Slots: max(1, floor(n x share)); then upward, at least floor(0.3 x the
    grade below); then upward, plus floor(0.1 x the grade below).
    """
    g = Decimal(str(growth))
    totals = roster.agg(
        F.count(F.lit(1)).alias("H"),
        *[F.count_if(F.col("TitleID") == t).alias(f"h{t}") for t in sorted(shares)],
    )
    n = F.floor(F.col("H").cast("decimal(20,0)") * F.lit(Decimal(1) + g))
    slots = [F.greatest(F.lit(1), F.floor(n * F.lit(Decimal(shares[t])))) for t in sorted(shares)]
    for i in range(1, len(slots)):
        slots[i] = F.greatest(slots[i], F.floor(F.lit(Decimal("0.3")) * slots[i - 1]))
    for i in range(1, len(slots)):
        slots[i] = slots[i] + F.floor(F.lit(Decimal("0.1")) * slots[i - 1])
    rows = F.array(
        *[
            F.struct(F.lit(t).cast("bigint").alias("TitleID"), s.cast("bigint").alias("Slots"), F.col(f"h{t}").cast("bigint").alias("Headcount"))
            for t, s in zip(sorted(shares), slots)
        ]
    )
    return totals.select(F.inline(rows)).withColumn(
        "Vacancies", F.greatest(F.lit(0), F.col("Slots") - F.col("Headcount")).cast("bigint")
    )


def demand_plan(roster: DataFrame, growth: dict[int, float | str]) -> DataFrame:
    """Yearly headcount compounded by growth (truncated each year), projects = ceil(H / 2).

    Each month gets floor(P / 12); the remainder goes one each to April,
    May, ..., November, wrapping back to April.
    """
    h = F.count(F.lit(1)).cast("decimal(20,0)")
    cols, prev = [], None
    for year in sorted(growth):
        base = h if prev is None else prev
        prev = F.floor(base * F.lit(Decimal(1) + Decimal(str(growth[year]))))
        cols.append((year, prev))
    totals = roster.agg(*[c.cast("bigint").alias(f"h{y}") for y, c in cols])
    years = F.array(
        *[F.struct(F.lit(y).alias("Year"), F.col(f"h{y}").alias("Headcount")) for y, _ in cols]
    )
    per_year = totals.select(F.inline(years)).withColumn("YearProjects", F.ceil(F.col("Headcount") / F.lit(2)).cast("bigint"))
    months = per_year.select("*", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("Month"))
    rem = F.pmod(F.col("YearProjects"), F.lit(12))
    j = F.col("Month") - F.lit(4)
    extra = F.when((F.col("Month") >= 4) & (F.col("Month") <= 11), F.floor(rem / F.lit(8)) + F.when(j < F.pmod(rem, F.lit(8)), 1).otherwise(0)).otherwise(0)
    return months.select(
        F.col("Year").cast("int").alias("Year"),
        F.col("Month").cast("int").alias("Month"),
        F.col("Headcount").cast("bigint").alias("Headcount"),
        "YearProjects",
        (F.floor(F.col("YearProjects") / F.lit(12)) + extra).cast("bigint").alias("MonthProjects"),
    )


def promotion_scores(roster: DataFrame, tenure_years: DataFrame, year: int, min_years: dict[int, float]) -> DataFrame:
    """Promotion readiness: 0.5 + 0.05 (title - 1) + min(0.4, 0.1 extra years) + min(0.2, 0.02 tenure).

    0 for the top title, an unknown title or fewer years in role than the minimum.
    """
    minimum = F.element_at(
        F.create_map(*[x for t, v in sorted(min_years.items()) for x in (F.lit(t).cast("bigint"), F.lit(float(v)))]),
        F.col("TitleID"),
    )
    people = roster.join(tenure_years.select("ConsultantID", "YearsInRole"), "ConsultantID", "inner")
    tenure = (F.lit(year) - F.col("HireYear")).cast("int")
    score = (
        F.lit(0.5)
        + F.lit(0.05) * (F.col("TitleID") - F.lit(1))
        + F.least(F.lit(0.4), F.lit(0.1) * (F.col("YearsInRole") - minimum))
        + F.least(F.lit(0.2), F.lit(0.02) * F.coalesce(tenure, F.lit(0)))
    )
    eligible = minimum.isNotNull() & (F.col("YearsInRole") >= minimum)
    return people.select(
        "ConsultantID", "TitleID", "YearsInRole",
        tenure.alias("Tenure"),
        F.when(eligible, score).otherwise(F.lit(0.0)).cast("double").alias("Score"),
    )


def select_reductions(roster: DataFrame, tenure_years: DataFrame, growth: float, shares: dict[int, str], max_share: float = 0.2) -> DataFrame:
    """People laid off under negative growth: per title, those with the fewest years in role."""
    people = roster.join(tenure_years.select("ConsultantID", "YearsInRole"), "ConsultantID", "left").select(
        "ConsultantID", "TitleID", F.coalesce("YearsInRole", F.lit(0.0)).alias("YearsInRole")
    )
    if growth >= 0:
        return people.where(F.lit(False)).withColumn("Rank", F.lit(0))
    cut = Decimal(str(min(max_share, -growth)))
    n = F.floor(roster.select(F.count(F.lit(1))).scalar().cast("decimal(20,0)") * F.lit(cut))
    quota = F.floor(n * F.element_at(F.create_map(*[x for t, s in sorted(shares.items()) for x in (F.lit(t).cast("bigint"), F.lit(Decimal(s)))]), F.col("TitleID")))
    ranked = number_within(people.where(F.col("TitleID").isNotNull()), "TitleID", [F.col("YearsInRole").asc(), F.col("ConsultantID").asc()], "Rank")
    return ranked.where(F.col("Rank") <= quota).select("ConsultantID", "TitleID", "YearsInRole", F.col("Rank").cast("int"))


def select_promotions(scores: DataFrame, gap: DataFrame) -> DataFrame:
    """Highest-scoring eligible people of each title, up to the vacancies one grade higher."""
    vacancies = gap.select((F.col("TitleID") - 1).alias("TitleID"), F.col("Vacancies"))
    eligible = scores.where((F.col("Score") > 0) & F.col("TitleID").between(1, 5))
    ranked = number_within(eligible, "TitleID", [F.col("Score").desc(), F.col("ConsultantID").asc()], "Rank")
    return ranked.join(vacancies, "TitleID").where(F.col("Rank") <= F.col("Vacancies")).select(
        "ConsultantID",
        F.col("TitleID").alias("FromTitle"),
        (F.col("TitleID") + 1).alias("ToTitle"),
        "Score",
        F.col("Rank").cast("int"),
    )


def active_units(units: DataFrame, consultants: DataFrame, year: int) -> DataFrame:
    """Business units with at least one consultant hired by ``year`` (a semi join, each unit once)."""
    hired = consultants.where(F.col("HireYear") <= year).select("BusinessUnitID")
    return units.join(hired, "BusinessUnitID", "left_semi").select("BusinessUnitID", "BusinessUnitName")


def legacy_project_count(roster: DataFrame, growth: float, staff_per_project: int = 4, minimum: int = 5) -> DataFrame:
    """Projects to open for a roster: max(minimum, floor(floor(staff / staff_per_project) x (1 + growth)))."""
    base = F.floor(F.count(F.lit(1)) / F.lit(staff_per_project)).cast("decimal(20,0)")
    return roster.agg(F.greatest(F.lit(minimum), F.floor(base * F.lit(Decimal(1) + Decimal(str(growth))))).cast("bigint").alias("Projects"))
