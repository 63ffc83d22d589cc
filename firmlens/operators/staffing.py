"""Staffing: availability, managers, team quotas, roles, workload and conflicts.

Greedy one-project-at-a-time staffing is re-expressed as one round over a
snapshot: seats and candidates are numbered within their title and joined on
that number, so every person gets at most one seat per round.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlens.functions.columns import lit_date, month_ends_between
from firmlens.operators.common import number_rows, title_on, title_periods
from firmlens.operators.documents import parse_plans, text_elements
from firmlens.operators.workforce import title_as_of


def consultant_availability(
    consultants: DataFrame, history: DataFrame, team: DataFrame, as_of: str | dt.date, window_days: int = 60,
    exclude_leavers: bool = False, ranked: bool = True,
) -> DataFrame:
    """Consultants hired by ``as_of``'s year, ranked by current load then last project end.

    ActiveCount counts distinct projects of assignments begun by ``as_of`` and
    still open on it; LastProjectDate is the latest end among assignments open
    within ``window_days`` before ``as_of``, else the start of the title held.
    ``exclude_leavers`` drops people whose row in force is a leaver marker;
    ``ranked=False`` leaves out the Rank column (and the global numbering).
    """
    as_of = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    d = lit_date(as_of)
    people = consultants.where(F.col("HireYear") <= as_of.year).select("ConsultantID")
    in_force = title_as_of(history, as_of)
    if exclude_leavers:
        gone = in_force.where(F.col("EventType").isin("Attrition", "Layoff")).select("ConsultantID")
        people = people.join(gone, "ConsultantID", "left_anti")
    titles = in_force.select("ConsultantID", "TitleID", F.col("StartDate").alias("TitleStart"))
    considered = team.where(
        F.col("ConsultantID").isNotNull()
        & (F.col("StartDate") <= d)
        & (F.col("EndDate").isNull() | (F.col("EndDate") >= F.date_sub(d, window_days)))
    )
    load = considered.groupBy("ConsultantID").agg(
        F.countDistinct(F.when(F.col("EndDate").isNull() | (F.col("EndDate") >= d), F.col("ProjectID"))).alias("_active"),
        F.max("EndDate").alias("_last"),
    )
    joined = people.join(titles, "ConsultantID", "left").join(load, "ConsultantID", "left").select(
        "ConsultantID",
        "TitleID",
        F.coalesce("_active", F.lit(0)).cast("bigint").alias("ActiveCount"),
        F.coalesce("_last", "TitleStart").alias("LastProjectDate"),
    )
    if not ranked:
        return joined
    numbered = number_rows(
        joined,
        [F.col("ActiveCount").asc(), F.col("LastProjectDate").asc_nulls_first(), F.col("ConsultantID").asc()],
        "Rank",
    )
    return numbered.withColumn("Rank", F.col("Rank").cast("int"))


def rank_managers(availability: DataFrame, k: int, min_title: int = 4) -> DataFrame:
    """The k senior people below their project limit (title = limit), least loaded first."""
    order = [F.col("ActiveCount").asc(), F.col("TitleID").desc(), F.col("ConsultantID").asc()]
    top = (
        availability.where((F.col("TitleID") >= min_title) & (F.col("ActiveCount") < F.col("TitleID")))
        .orderBy(*order)
        .limit(k)
    )
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("Rank"),
        "ConsultantID", "TitleID", "ActiveCount",
    )


def manager_capacity(availability: DataFrame, target: int, min_title: int = 4) -> DataFrame:
    """Spare project slots of senior staff, and the month's intake min(target, capacity)."""
    senior = availability.where(F.col("TitleID") >= min_title)
    return senior.agg(
        F.count(F.lit(1)).alias("Managers"),
        F.coalesce(F.sum(F.greatest(F.lit(0), F.col("TitleID") - F.col("ActiveCount"))), F.lit(0)).cast("bigint").alias("Capacity"),
    ).select(
        "Managers", "Capacity",
        F.lit(target).cast("bigint").alias("Target"),
        F.least(F.lit(target).cast("bigint"), F.col("Capacity")).alias("Intake"),
    )


def team_quotas(plans: DataFrame, shares: dict[int, str]) -> DataFrame:
    """Seats per title below the manager for each planned team size.

    q_t = max(1, round_half_even((n - 1) x share_t)); while the total exceeds
    n - 1 and some quota is above 1, the largest (lowest title on ties) drops
    by one. The loop is a bounded fold over the six quotas per plan.
    """
    docs = parse_plans(plans).where(F.col("Valid") & (F.col("doc.target_team_size") >= 2)).select(
        "ProjectID", F.col("doc.target_team_size").alias("n")
    )
    titles = sorted(shares)
    initial = F.array(
        *[F.greatest(F.lit(1), F.bround((F.col("n") - 1).cast("decimal(20,0)") * F.lit(Decimal(shares[t])), 0)).cast("int") for t in titles]
    )
    seats = F.col("n") - 1

    def total(q):
        return F.aggregate(q, F.lit(0), lambda a, x: a + x)

    def cut(q, _):
        top = F.array_max(q)
        at = F.array_position(q, top)
        return F.when((total(q) > seats) & (top > 1), F.transform(q, lambda x, i: F.when(i + 1 == at, x - 1).otherwise(x))).otherwise(q)

    quotas = F.aggregate(F.sequence(F.lit(1), F.greatest(F.lit(1), total(initial) - seats).cast("int")), initial, cut)
    return docs.select(
        "ProjectID",
        F.col("n").cast("int").alias("TeamSize"),
        F.posexplode(quotas).alias("_i", "Quota"),
    ).select("ProjectID", "TeamSize", (F.col("_i") + 1).cast("bigint").alias("TitleID"), F.col("Quota").cast("int"))


def assign_roles(team: DataFrame, history: DataFrame, max_leads: int = 3, lead_min_title: int = 3) -> DataFrame:
    """Project roles: the recorded manager stays Project Manager, up to three of
    the most senior other members with title >= 3 lead, the rest are members.

    A member's title is the one in force on their earliest start on the project.
    """
    members = team.groupBy("ProjectID", "ConsultantID").agg(F.min("StartDate").alias("_first"))
    members = title_on(members, title_periods(history), "ConsultantID", "_first").drop("HistoryID")
    managers = team.where(F.col("Role") == "Project Manager").groupBy("ProjectID").agg(
        F.min_by("ConsultantID", "ID").alias("_manager")
    )
    m = members.join(
        managers.withColumnRenamed("ProjectID", "_mp"), F.col("ProjectID").eqNullSafe(F.col("_mp")), "left"
    ).drop("_mp")
    is_manager = F.col("_manager").isNotNull() & F.col("ConsultantID").eqNullSafe(F.col("_manager"))
    candidates = m.where(~is_manager & (F.col("TitleID") >= lead_min_title))
    # A filter on a rank with a literal bound lets Spark keep only the top
    # rows of each project before the shuffle, so a firm-wide project stays cheap.
    w = Window.partitionBy("ProjectID").orderBy(F.col("TitleID").desc(), F.col("ConsultantID").asc())
    leads = candidates.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= max_leads).select(
        F.col("ProjectID").alias("_lp"), F.col("ConsultantID").alias("_lc"), F.lit(True).alias("_lead")
    )
    roles = m.join(leads, F.col("ProjectID").eqNullSafe(F.col("_lp")) & F.col("ConsultantID").eqNullSafe(F.col("_lc")), "left").select(
        "ProjectID",
        "ConsultantID",
        "TitleID",
        F.when(is_manager, F.lit("Project Manager"))
        .when(F.coalesce(F.col("_lead"), F.lit(False)), F.lit("Team Lead"))
        .otherwise(F.lit("Team Member"))
        .alias("Role"),
    )
    r = roles.select(F.col("ProjectID").alias("_rp"), F.col("ConsultantID").alias("_rc"), "TitleID", "Role")
    return team.select("ID", "ProjectID", "ConsultantID").join(
        r, F.col("ProjectID").eqNullSafe(F.col("_rp")) & F.col("ConsultantID").eqNullSafe(F.col("_rc")), "left"
    ).select("ID", "ProjectID", "ConsultantID", "TitleID", "Role")


def consultant_workload(team: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Current assignment count from add and remove events, never below zero.

    With prefix sums S of +1/-1 in event order, the floored count after the
    last event is S_last - min(0, min S), so one running-sum window per
    person and an aggregate give the answer.
    """
    d = lit_date(as_of)
    adds = team.where(F.col("ConsultantID").isNotNull() & F.col("StartDate").isNotNull() & (F.col("StartDate") <= d)).select(
        "ConsultantID", F.col("StartDate").alias("day"), F.lit(0).alias("kind"), "ID", F.lit(1).alias("delta")
    )
    removes = team.where(F.col("ConsultantID").isNotNull() & F.col("EndDate").isNotNull() & (F.col("EndDate") <= d)).select(
        "ConsultantID", F.col("EndDate").alias("day"), F.lit(1).alias("kind"), "ID", F.lit(-1).alias("delta")
    )
    events = adds.unionByName(removes)
    w = Window.partitionBy("ConsultantID").orderBy("day", "kind", "ID").rowsBetween(Window.unboundedPreceding, 0)
    walked = events.withColumn("S", F.sum("delta").over(w))
    return walked.groupBy("ConsultantID").agg(
        (F.max_by("S", F.struct("day", "kind", "ID")) - F.least(F.lit(0), F.min("S"))).cast("int").alias("ActiveProjects"),
        F.max("day").alias("LastEventDate"),
    )


def next_free_date(consultants: DataFrame, team: DataFrame, as_of: str | dt.date) -> DataFrame:
    """First date each consultant is free: the day after their latest closed assignment, at least ``as_of``."""
    ends = team.where(F.col("EndDate").isNotNull()).groupBy("ConsultantID").agg(F.max("EndDate").alias("_e"))
    return consultants.select("ConsultantID").join(ends, "ConsultantID", "left").select(
        "ConsultantID", F.greatest(lit_date(as_of), F.date_add("_e", 1)).alias("NextFreeDate")
    )


def team_ready_date(team: DataFrame, history: DataFrame, year: int) -> DataFrame:
    """Latest title-period start in ``year`` among a project's members, at least 1 January."""
    jan1 = lit_date(dt.date(year, 1, 1))
    starts = history.where(F.year("StartDate") == year).groupBy("ConsultantID").agg(F.max("StartDate").alias("_s"))
    members = team.where(F.col("ProjectID").isNotNull()).select("ProjectID", "ConsultantID").distinct()
    return members.join(starts, "ConsultantID", "left").groupBy("ProjectID").agg(
        F.greatest(jan1, F.max("_s")).alias("ReadyDate")
    )


def team_overlap_conflicts(team: DataFrame, history: DataFrame, first_month_end: str, last_month_end: str) -> DataFrame:
    """Month ends on which a person holds more concurrent projects than their title allows.

    Both assignments and title periods are expanded to the month ends they
    cover (bounded by the window), then joined on (person, month end).
    """
    lo, hi = lit_date(first_month_end), lit_date(last_month_end)
    spans = team.where(F.col("ConsultantID").isNotNull() & F.col("StartDate").isNotNull())
    last = F.least(F.coalesce(F.col("EndDate"), hi), hi)
    ends = F.filter(month_ends_between(F.greatest(F.col("StartDate"), lo), last), lambda d: (d >= F.col("StartDate")) & (d >= lo) & (d <= last))
    active = spans.select("ConsultantID", "ProjectID", F.explode(ends).alias("MonthEnd")).groupBy("ConsultantID", "MonthEnd").agg(
        F.countDistinct("ProjectID").alias("ActiveProjects")
    )
    periods = title_periods(history)
    p_last = F.least(F.coalesce(F.date_sub(F.col("ValidUntil"), 1), hi), hi)
    p_ends = F.filter(month_ends_between(F.greatest(F.col("ValidFrom"), lo), p_last), lambda d: (d >= F.col("ValidFrom")) & (d >= lo) & (d <= p_last))
    titles = periods.select("ConsultantID", "TitleID", F.explode(p_ends).alias("MonthEnd"))
    return active.join(titles, ["ConsultantID", "MonthEnd"]).where(F.col("ActiveProjects") > F.col("TitleID")).select(
        "ConsultantID", "MonthEnd", "TitleID", F.col("TitleID").cast("int").alias("Limit"), "ActiveProjects"
    )


def missing_team_rows(plans: DataFrame, team: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Team rows to add for planned members with no assignment on the project yet."""
    planned = parse_plans(plans).where(F.col("Valid")).select(
        "ProjectID", F.explode(text_elements("CustomData", "team")).alias("ConsultantID")
    ).distinct()
    have = team.select("ProjectID", "ConsultantID")
    return planned.join(have, ["ProjectID", "ConsultantID"], "left_anti").select(
        "ProjectID", "ConsultantID", F.lit("Team Member").alias("Role"),
        lit_date(as_of).alias("StartDate"), F.lit(None).cast("date").alias("EndDate"),
    )


def unit_balance(units: DataFrame, consultants: DataFrame, projects: DataFrame, year: int) -> DataFrame:
    """Staff share minus share of the year's projects per unit; the largest gap gets the next project."""
    staff = consultants.groupBy(F.col("BusinessUnitID")).agg(F.count(F.lit(1)).alias("_staff"))
    work = projects.where(F.year("PlannedStartDate") == year).groupBy(F.col("UnitID").alias("BusinessUnitID")).agg(
        F.count(F.lit(1)).alias("_projects")
    )
    per_unit = units.select("BusinessUnitID").join(staff, "BusinessUnitID", "left").join(work, "BusinessUnitID", "left").select(
        "BusinessUnitID",
        F.coalesce("_staff", F.lit(0)).alias("_staff"),
        F.coalesce("_projects", F.lit(0)).alias("_projects"),
    )
    everyone = Window.partitionBy(F.lit(1))
    shares = per_unit.select(
        "BusinessUnitID",
        F.try_divide(F.col("_staff").cast("double"), F.sum("_staff").over(everyone).cast("double")).alias("StaffShare"),
        (F.col("_projects").cast("double") / (F.sum("_projects").over(everyone) + 1).cast("double")).alias("ProjectShare"),
    ).withColumn("Gap", F.col("StaffShare") - F.col("ProjectShare"))
    pick = Window.orderBy(F.col("Gap").desc_nulls_last(), F.col("BusinessUnitID").asc())
    return shares.withColumn("Chosen", F.row_number().over(pick) == 1)


def bench_periods(history: DataFrame, team: DataFrame, first: str | dt.date, last: str | dt.date) -> DataFrame:
    """Unbroken stretches of days in [first, last] on which a person is employed but on no project.

    Every employment and assignment row becomes a step up on its first day and a step
    down after its last. Steps are summed per person and day, so overlapping, nested
    and repeated rows count once and a person has at most one row a day. TitleID is the
    one in force when the stretch begins.
    """
    first, last = lit_date(first), lit_date(last)

    def steps(rows: DataFrame, name: str) -> DataFrame:
        start = F.greatest(F.col("StartDate"), first)
        end = F.least(F.coalesce("EndDate", last), last)
        kept = rows.where(F.col("ConsultantID").isNotNull() & F.col("StartDate").isNotNull() & (F.coalesce("EndDate", last) >= F.col("StartDate")) & (start <= end))
        edges = F.array(F.struct(start.alias("Day"), F.lit(1).alias(name)), F.struct(F.date_add(end, 1).alias("Day"), F.lit(-1).alias(name)))
        return kept.select("ConsultantID", F.inline(edges))

    by_day = Window.partitionBy("ConsultantID").orderBy("Day")
    days = steps(history, "_employed").unionByName(steps(team, "_assigned"), allowMissingColumns=True).groupBy("ConsultantID", "Day").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("_employed", "_assigned")]
    )
    idle = (F.sum("_employed").over(by_day) > 0) & (F.sum("_assigned").over(by_day) == 0)
    changes = days.select("ConsultantID", "Day", idle.alias("_idle")).withColumn("_before", F.lag("_idle", 1, False).over(by_day)).where(F.col("_idle") != F.col("_before"))
    periods = changes.withColumn("_next", F.lead("Day").over(by_day)).where("_idle").select(
        "ConsultantID", F.col("Day").alias("StartDate"), F.date_sub("_next", 1).alias("EndDate"), F.datediff("_next", "Day").alias("Days")
    )
    return title_on(periods, title_periods(history), "ConsultantID", "StartDate").drop("HistoryID")
