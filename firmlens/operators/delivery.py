"""Project delivery: plans and schedules, deliverable and project status, close-out.

Status is recovered from the timesheets rather than from a clock: running
sums of daily hours per deliverable give the day a target was reached.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlens.functions.columns import add_weekdays, lit_date, month_start, try_cast
from firmlens.operators.common import dealt, unique_entries
from firmlens.operators.documents import parse_plans
from firmlens.rules import OPEN_STATUSES, PLANNED_HOURS_PER_DAY

_H = "decimal(12,1)"


def open_projects(projects: DataFrame, as_of: str | dt.date, planned_window: bool = True) -> DataFrame:
    """Projects not started or in progress, optionally inside their planned window on ``as_of``."""
    keep = F.col("Status").isin(*OPEN_STATUSES)
    if planned_window:
        d = lit_date(as_of)
        keep = keep & (F.col("PlannedStartDate") <= d) & (d <= F.col("PlannedEndDate"))
    return projects.where(keep).select("ProjectID", "Status", "PlannedStartDate", "PlannedEndDate")


def start_due_projects(projects: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Not-started projects that start on ``as_of``: by actual start, or at month end by plan."""
    d = lit_date(as_of)
    by_actual = F.col("ActualStartDate").isNotNull() & (F.col("ActualStartDate") <= d)
    by_plan = (F.last_day(d) == d) & (F.col("PlannedStartDate") <= d) & (d <= F.col("PlannedEndDate"))
    by_plan = F.coalesce(by_plan, F.lit(False))
    return projects.where(F.col("Status") == "Not Started").select(
        "ProjectID",
        F.when(by_actual | by_plan, F.lit("In Progress")).otherwise(F.col("Status")).alias("Status"),
        F.when(by_actual, F.col("ActualStartDate")).when(by_plan, d).otherwise(F.col("ActualStartDate")).alias("ActualStartDate"),
        (by_actual | by_plan).alias("Started"),
    )


def project_plan_dates(projects: DataFrame, plans: DataFrame, overrun: str = "1.1") -> DataFrame:
    """Planned end, planned and target hours and team-size band per project.

    End = the (21 x months)-th weekday after the start; planned hours =
    ceil(calendar days x 5/7) x team size x 6; target = planned x overrun,
    half-even. Length and team size come from the project (stand-in rules)
    unless the plan document states a team size.
    """
    sizes = parse_plans(plans).where("Valid").select("ProjectID", F.col("doc.target_team_size").alias("_planned_size"))
    p = projects.where(F.col("PlannedStartDate").isNotNull()).select("ProjectID", "PlannedStartDate").join(sizes, "ProjectID", "left")
    months = (F.lit(1) + F.pmod(F.col("ProjectID"), F.lit(12))).cast("int")
    size = F.coalesce(F.col("_planned_size"), F.lit(5) + F.pmod(F.col("ProjectID"), F.lit(11))).cast("int")
    end = add_weekdays(F.col("PlannedStartDate"), F.lit(21) * months)
    days = F.datediff(end, F.col("PlannedStartDate"))
    hours = (F.floor((days * 5 + 6) / 7) * size * F.lit(PLANNED_HOURS_PER_DAY)).cast("bigint")
    return p.select(
        "ProjectID",
        months.alias("Months"),
        size.alias("TeamSize"),
        end.alias("PlanEnd"),
        hours.alias("PlanHours"),
        F.bround(hours.cast("decimal(20,0)") * F.lit(Decimal(overrun)), 0).cast("bigint").alias("TargetHours"),
        F.when(months <= 3, 5).when(months <= 6, 10).otherwise(12).cast("int").alias("BandMin"),
        F.when(months <= 3, 7).when(months <= 6, 12).otherwise(15).cast("int").alias("BandMax"),
    )


def working_days(deliverables: DataFrame) -> DataFrame:
    """Monday-to-Friday dates of each deliverable's planned period (start to due date)."""
    d = deliverables.where(
        F.col("PlannedStartDate").isNotNull() & F.col("DueDate").isNotNull() & (F.col("DueDate") >= F.col("PlannedStartDate"))
    )
    return d.select("DeliverableID", F.explode(F.sequence("PlannedStartDate", "DueDate")).alias("Date")).where(F.weekday("Date") < 5)


def schedule_deliverables(projects: DataFrame, plans: DataFrame) -> DataFrame:
    """Lay the plan's deliverables end to end over the project's planned window.

    Duration = max(1, floor(share x window days)); each starts the day after
    the previous is due and is due at min(start + duration, planned end).
    With cum = running sum of durations, due_i = min(start + cum_i + i - 1, end).
    Runs per project over its few plan entries, with no shuffle beyond the
    join of plans to projects.
    """
    docs = parse_plans(plans).where(F.col("Valid") & (F.col("doc.target_hours") > 0)).select(
        "ProjectID", F.col("doc.target_hours").alias("T"), F.col("doc.deliverables").alias("m")
    )
    p = projects.where(
        F.col("PlannedStartDate").isNotNull() & F.col("PlannedEndDate").isNotNull() & F.col("PlannedHours").isNotNull()
    ).select("ProjectID", "PlannedStartDate", "PlannedEndDate", F.col("PlannedHours").alias("_ph"))
    entries = F.array_sort(
        F.filter(
            F.transform(
                F.map_entries("m"),
                lambda e: F.struct(
                    F.when(e["key"].rlike(r"^-?[0-9]+$"), try_cast(e["key"], "bigint")).alias("id"),
                    e["value"]["target_hours"].alias("d"),
                ),
            ),
            lambda x: x["id"].isNotNull() & x["d"].isNotNull(),
        )
    )
    span = F.datediff("PlannedEndDate", "PlannedStartDate")
    rows = docs.join(p, "ProjectID").select("ProjectID", "T", "PlannedStartDate", "PlannedEndDate", "_ph", span.alias("_D"), entries.alias("_e"))
    durations = F.transform("_e", lambda x: F.greatest(F.lit(1), F.floor(F.round(x["d"] * F.col("_D") / F.col("T"), 9))).cast("int"))
    rows = rows.withColumn("_dur", durations)
    cum = F.transform(F.col("_dur"), lambda _, i: F.aggregate(F.slice(F.col("_dur"), 1, i + 1), F.lit(0), lambda a, b: a + b))
    due = F.transform(
        cum,
        lambda c, i: F.least(F.date_add(F.col("PlannedStartDate"), (c + i).cast("int")), F.col("PlannedEndDate")),
    )
    rows = rows.withColumn("_due", due)
    exploded = rows.select("*", F.posexplode("_e").alias("_i", "_x"))
    due_i = F.element_at(F.col("_due"), F.col("_i") + 1)
    start_i = F.when(F.col("_i") == 0, F.col("PlannedStartDate")).otherwise(F.date_add(F.element_at(F.col("_due"), F.col("_i")), 1))
    hours = F.round(
        F.col("_x.d").cast("decimal(24,6)") * F.col("_ph").cast("decimal(20,0)") / F.col("T").cast("decimal(24,6)"), 1
    ).cast(_H)
    return exploded.select(
        "ProjectID",
        F.col("_x.id").alias("DeliverableID"),
        start_i.alias("PlannedStartDate"),
        due_i.alias("DueDate"),
        hours.alias("PlannedHours"),
        (start_i > due_i).alias("StartsAfterDue"),
    )


def deliverable_status(deliverables: DataFrame, timesheets: DataFrame, projects: DataFrame, as_of: str | dt.date, invoice_lag_days: int = 7) -> DataFrame:
    """Booked hours, progress and status of each deliverable as of a date.

    Hours are summed per deliverable and day first (a hot deliverable becomes
    one row per day), then a running sum over those days finds the day the
    planned hours were reached.
    """
    d = lit_date(as_of)
    entries = unique_entries(
        timesheets.where((F.col("Date") <= d) & F.col("Hours").isNotNull()), "DeliverableID", "Date", "Hours", within=("DeliverableID", "Date"), table=timesheets,
    )
    daily = entries.groupBy("DeliverableID", "Date").agg(F.sum("Hours").alias("_h"))
    targets = deliverables.select("DeliverableID", F.col("PlannedHours").alias("_P"), "ProjectID")
    running = Window.partitionBy("DeliverableID").orderBy("Date").rowsBetween(Window.unboundedPreceding, 0)
    days = dealt(daily, "DeliverableID", table=timesheets)
    walked = days.join(targets.select("DeliverableID", "_P"), "DeliverableID").withColumn("_cum", F.sum("_h").over(running))
    per = walked.groupBy("DeliverableID").agg(
        F.sum("_h").alias("_actual"),
        F.min("Date").alias("FirstWorked"),
        F.min(F.when(F.col("_cum") >= F.col("_P"), F.col("Date"))).alias("_reached"),
    )
    types = projects.select(F.col("ProjectID"), F.col("Type").alias("_type"))
    rows = targets.join(per, "DeliverableID", "left").join(types, "ProjectID", "left")
    actual = F.coalesce(F.col("_actual"), F.lit(0)).cast(_H)
    completed = F.col("_P").isNotNull() & (actual >= F.col("_P"))
    status = F.when(completed, "Completed").when(actual > 0, "In Progress").otherwise("Not Started")
    progress = (
        F.when(completed, F.lit(100))
        .when(actual > 0, F.when(F.col("_P") != 0, F.least(F.lit(99), F.floor(F.lit(100) * actual / F.col("_P")))))
        .otherwise(F.lit(0))
    )
    reached = F.when(completed, F.col("_reached"))
    return rows.select(
        "DeliverableID",
        actual.alias("ActualHours"),
        "FirstWorked",
        status.alias("Status"),
        progress.cast("int").alias("Progress"),
        reached.alias("SubmissionDate"),
        F.when(F.col("_type") == "Fixed", F.date_add(reached, invoice_lag_days)).alias("InvoicedDate"),
    )


def project_weights(projects: DataFrame, plans: DataFrame, deliverables: DataFrame) -> DataFrame:
    """Deliverable weights per project: the plan's targets over its target hours,
    else planned hours over their sum. Columns ProjectID, DeliverableID, Weight."""
    parsed = parse_plans(plans).where("Valid")
    target = try_cast(F.get_json_object("CustomData", "$.target_hours"), "double")
    entries = F.from_json(F.get_json_object("CustomData", "$.deliverables"), "map<string,string>")
    plan_rows = parsed.select("ProjectID", target.alias("_T"), F.explode(entries).alias("_k", "_v")).select(
        "ProjectID",
        try_cast("_k", "bigint").alias("DeliverableID"),
        (try_cast(F.get_json_object("_v", "$.target_hours"), "double") / F.col("_T")).alias("Weight"),
        "_T",
    ).where(F.col("_T") > 0)
    usable = plan_rows.select("ProjectID").distinct()
    d = deliverables.select("ProjectID", "DeliverableID", "PlannedHours")
    fallback = (
        d.join(usable, "ProjectID", "left_anti")
        .withColumn("_sum", F.sum("PlannedHours").over(Window.partitionBy("ProjectID")))
        .select("ProjectID", "DeliverableID", F.try_divide(F.col("PlannedHours").cast("double"), F.col("_sum").cast("double")).alias("Weight"))
    )
    return plan_rows.select("ProjectID", "DeliverableID", "Weight").unionByName(fallback)


def project_status(projects: DataFrame, weights: DataFrame, deliverable_states: DataFrame, as_of: str | dt.date, cancel_after_days: int = 120) -> DataFrame:
    """Status, progress, hours and end date of each project as of a date.

    Completed and Cancelled projects keep their values; unstarted ones are
    reset. Others weight their deliverables' progress; no hours more than
    ``cancel_after_days`` after the start cancels the project, and all
    weighted deliverables done (or progress >= 99) completes it.
    """
    d = lit_date(as_of)
    ds = deliverable_states.select("DeliverableID", "Status", "Progress", "ActualHours", "SubmissionDate")
    weighted = weights.join(ds.withColumnRenamed("Status", "_ds"), "DeliverableID", "left")
    per = weighted.groupBy("ProjectID").agg(
        F.sum(F.coalesce("ActualHours", F.lit(0))).alias("_hours"),
        F.sum(F.coalesce(F.col("Progress").cast("double"), F.lit(0.0)) * F.coalesce("Weight", F.lit(0.0))).alias("_wp"),
        F.bool_and(F.coalesce(F.col("_ds") == "Completed", F.lit(False))).alias("_all_done"),
        F.max("SubmissionDate").alias("_last_sub"),
    )
    p = projects.select("ProjectID", "Status", "Progress", "ActualHours", "ActualStartDate", "ActualEndDate").join(per, "ProjectID", "left")
    kept = F.col("Status").isin("Completed", "Cancelled")
    unstarted = F.col("ActualStartDate").isNull() | (F.col("ActualStartDate") > d)
    hours = F.coalesce(F.col("_hours"), F.lit(0)).cast(_H)
    progress = F.least(F.lit(99), F.floor(F.round(F.coalesce(F.col("_wp"), F.lit(0.0)), 9))).cast("int")
    cancelled = (hours == 0) & (F.datediff(d, F.col("ActualStartDate")) > cancel_after_days)
    done = F.coalesce(F.col("_all_done"), F.lit(False)) | (progress >= 99)
    status = (
        F.when(kept, F.col("Status"))
        .when(unstarted, F.lit("Not Started"))
        .when(cancelled, F.lit("Cancelled"))
        .when(done, F.lit("Completed"))
        .otherwise(F.lit("In Progress"))
    )
    return p.select(
        "ProjectID",
        status.alias("Status"),
        F.when(kept, F.col("Progress")).when(unstarted, F.lit(0)).when(cancelled, progress).when(done, F.lit(100)).otherwise(progress).cast("int").alias("Progress"),
        F.when(kept, F.col("ActualHours")).when(unstarted, F.lit(0)).otherwise(hours).cast(_H).alias("ActualHours"),
        F.when(kept, F.col("ActualEndDate"))
        .when(unstarted, F.lit(None).cast("date"))
        .when(cancelled, F.date_add("ActualStartDate", cancel_after_days + 1))
        .when(done, F.coalesce(F.col("_last_sub"), d))
        .alias("ActualEndDate"),
    )


def project_progress(deliverables: DataFrame, method: str = "hours", projects: DataFrame | None = None, plans: DataFrame | None = None) -> DataFrame:
    """Project progress percentage.

    ``hours``: min(100, round_half_even(100 x actual / planned)) over the
    deliverables' recorded hours, 0 with nothing planned. ``weighted``: the
    planned-hour mean of deliverable progress, half-up. ``target``: min(100,
    floor(100 x the project's recorded hours / the plan's target hours)),
    which needs ``projects`` and ``plans``; 0 without a plan.
    """
    if method == "weighted":
        per = deliverables.groupBy("ProjectID").agg(
            F.coalesce(F.sum("PlannedHours"), F.lit(0)).alias("_p"),
            F.sum(F.col("PlannedHours") * F.coalesce(F.col("Progress"), F.lit(0))).alias("_wp"),
        )
        return per.select("ProjectID", F.when(F.col("_p") == 0, F.lit(0)).otherwise(F.round(F.col("_wp") / F.col("_p"), 0)).cast("int").alias("Progress"))
    if method == "target":
        targets = parse_plans(plans).where("Valid").select("ProjectID", try_cast(F.get_json_object("CustomData", "$.target_hours"), "double").alias("_t"))
        rows = projects.select("ProjectID", "ActualHours").join(targets, "ProjectID", "left")
        return rows.select(
            "ProjectID",
            F.when(F.col("_t") > 0, F.least(F.lit(100), F.floor(F.lit(100.0) * F.coalesce(F.col("ActualHours").cast("double"), F.lit(0.0)) / F.col("_t"))))
            .otherwise(0).cast("int").alias("Progress"),
        )
    if method != "hours":
        raise ValueError(f"unknown progress method: {method}")
    per = deliverables.groupBy("ProjectID").agg(
        F.coalesce(F.sum("ActualHours"), F.lit(0)).alias("_a"),
        F.coalesce(F.sum("PlannedHours"), F.lit(0)).alias("_p"),
    )
    return per.select(
        "ProjectID",
        F.when(F.col("_p") == 0, F.lit(0))
        .otherwise(F.least(F.lit(100), F.bround(F.lit(100) * F.col("_a") / F.col("_p"), 0)))
        .cast("int")
        .alias("Progress"),
    )


def project_actuals(projects: DataFrame, deliverables: DataFrame, cutoff: str | dt.date) -> DataFrame:
    """Actual start (first started deliverable) and end (last submission once all are complete)."""
    per = deliverables.groupBy("ProjectID").agg(
        F.min("ActualStartDate").alias("ActualStart"),
        F.max("SubmissionDate").alias("_last"),
        F.count(F.lit(1)).alias("_n"),
        F.count_if(~F.coalesce(F.col("Status") == "Completed", F.lit(False))).alias("_open"),
    )
    p = projects.select("ProjectID", "PlannedEndDate").join(per, "ProjectID", "left")
    finished = (F.col("_n") > 0) & (F.col("_open") == 0) & (F.col("PlannedEndDate") <= lit_date(cutoff))
    return p.select("ProjectID", "ActualStart", F.when(finished, F.col("_last")).alias("ActualEnd"))


def close_out_deliverables(projects: DataFrame, deliverables: DataFrame, invoice_lag_days: int = 7) -> DataFrame:
    """Deliverables of completed projects, finished and with missing dates filled."""
    done = projects.where(F.col("Status") == "Completed").select("ProjectID", F.col("ActualEndDate").alias("_E"), F.col("Type").alias("_type"))
    rows = deliverables.join(done, "ProjectID")
    return rows.select(
        "DeliverableID", "ProjectID",
        F.lit("Completed").alias("Status"),
        F.lit(100).cast("int").alias("Progress"),
        F.coalesce("SubmissionDate", "_E").alias("SubmissionDate"),
        F.coalesce(F.col("InvoicedDate"), F.when(F.col("_type") == "Fixed", F.date_add("_E", invoice_lag_days))).alias("InvoicedDate"),
    )


def close_out_team(projects: DataFrame, team: DataFrame) -> DataFrame:
    """The team table with open assignments of completed projects ended on the completion date."""
    done = projects.where(F.col("Status") == "Completed").select(F.col("ProjectID").alias("_pid"), F.col("ActualEndDate").alias("_E"))
    return team.join(done, F.col("ProjectID") == F.col("_pid"), "left").select(
        "ID", "ProjectID", "ConsultantID", "Role", "StartDate",
        F.when(F.col("_pid").isNotNull() & F.col("EndDate").isNull(), F.col("_E")).otherwise(F.col("EndDate")).alias("EndDate"),
    )


def invoice_schedule(deliverables: DataFrame, projects: DataFrame) -> DataFrame:
    """Fixed-price deliverables invoiced per unit and month, with amounts and unpriced counts."""
    fixed = projects.where(F.col("Type") == "Fixed").select("ProjectID", F.col("UnitID").alias("BusinessUnitID"))
    rows = deliverables.where(F.col("InvoicedDate").isNotNull()).join(fixed, "ProjectID")
    return rows.groupBy("BusinessUnitID", month_start("InvoicedDate").alias("Month")).agg(
        F.count(F.lit(1)).alias("Deliverables"),
        F.coalesce(F.sum("Price"), F.lit(0)).cast("decimal(18,2)").alias("Amount"),
        F.count_if(F.col("Price").isNull()).alias("Unpriced"),
    )
