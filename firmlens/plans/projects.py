"""Project delivery jobs: open and due projects, plans, schedules, status and close-out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.functions.columns import exact_sum
from firmlens.operators import allocation as al
from firmlens.operators import delivery as dl
from firmlens.operators import finance as fin
from firmlens.operators import staffing as st
from firmlens.operators.common import number_rows
from firmlens.rules import TEAM_SHARE
from firmlens.schemas import TABLE_SCHEMAS
from firmlens.session import WorkTables, ensure_checkpoint_dir, source_work_path
from firmlens.sources.tables import Tables


def open_projects_as_of(spark: SparkSession, source: str, as_of: str = "2016-06-30", planned_window: bool = True) -> DataFrame:
    """Projects still open on a date."""
    return dl.open_projects(Tables(spark, source).projects, as_of, planned_window)


def start_due_projects(spark: SparkSession, source: str, as_of: str = "2016-12-31") -> DataFrame:
    """Not-started projects due to start on a date."""
    return dl.start_due_projects(Tables(spark, source).projects, as_of)


def project_plan_dates(spark: SparkSession, source: str) -> DataFrame:
    """Planned end, hours and team band per project."""
    t = Tables(spark, source)
    return dl.project_plan_dates(t.projects, t.project_plans)


def working_days(spark: SparkSession, source: str) -> DataFrame:
    """Weekdays of each deliverable's planned period."""
    return dl.working_days(Tables(spark, source).deliverables)


def schedule_deliverables(spark: SparkSession, source: str) -> DataFrame:
    """Plan deliverables laid end to end over each project's window."""
    t = Tables(spark, source)
    return dl.schedule_deliverables(t.projects, t.project_plans)


def deliverable_status(spark: SparkSession, source: str, as_of: str = "2016-12-31", invoice_lag_days: int = 7) -> DataFrame:
    """Deliverable hours, progress and status from timesheets."""
    t = Tables(spark, source)
    return dl.deliverable_status(t.deliverables, t.timesheets, t.projects, as_of, invoice_lag_days)


def project_status(spark: SparkSession, source: str, as_of: str = "2016-12-31") -> DataFrame:
    """Project status, progress, hours and end date from deliverable status."""
    t = Tables(spark, source)
    states = dl.deliverable_status(t.deliverables, t.timesheets, t.projects, as_of)
    weights = dl.project_weights(t.projects, t.project_plans, t.deliverables)
    return dl.project_status(t.projects, weights, states, as_of)


def project_progress(spark: SparkSession, source: str) -> DataFrame:
    """Project progress from recorded deliverable hours."""
    return dl.project_progress(Tables(spark, source).deliverables)


def project_actuals(spark: SparkSession, source: str, cutoff: str = "2016-12-31") -> DataFrame:
    """Actual start and end of each project from its deliverables."""
    t = Tables(spark, source)
    return dl.project_actuals(t.projects, t.deliverables, cutoff)


def project_close_out(spark: SparkSession, source: str, invoice_lag_days: int = 7, target: str | None = None) -> DataFrame:
    """Finished deliverables of completed projects.

    The team table with open assignments of completed projects ended on the
    completion date is written (overwrite) to ``target``, by default a folder
    under the shared work folder for this source.
    """
    t = Tables(spark, source)
    target = target or source_work_path(spark, "project_close_out", source, "project_team")
    dl.close_out_team(t.projects, t.project_team).write.mode("overwrite").parquet(target)
    return dl.close_out_deliverables(t.projects, t.deliverables, invoice_lag_days)


def invoice_schedule(spark: SparkSession, source: str) -> DataFrame:
    """Fixed-price invoicing per unit and month."""
    t = Tables(spark, source)
    return dl.invoice_schedule(t.deliverables, t.projects)


def refreshed_tables(spark: SparkSession, source: str, as_of: str = "2016-12-31") -> dict[str, DataFrame]:
    """Projects, deliverables and team tables after merging recomputed status.

    Projects take Status, Progress, ActualHours and ActualEndDate from the
    recomputed project status. Deliverables of projects whose status was
    recomputed take the recomputed deliverable status, keeping existing
    submission and invoice dates. Team rows of projects that became Completed
    are closed on the completion date. No row is added or removed.
    """
    t = Tables(spark, source)
    projects = t.projects
    ensure_checkpoint_dir(spark)
    # One row per deliverable and per project: small next to the timesheets,
    # and each feeds several outputs, so they are computed once and frozen.
    states = dl.deliverable_status(t.deliverables, t.timesheets, projects, as_of).checkpoint(eager=True)
    weights = dl.project_weights(projects, t.project_plans, t.deliverables)
    status = dl.project_status(projects, weights, states, as_of).checkpoint(eager=True)
    new = status.select(
        F.col("ProjectID").alias("_pid"),
        F.col("Status").alias("_status"), F.col("Progress").alias("_progress"),
        F.col("ActualHours").alias("_hours"), F.col("ActualEndDate").alias("_end"),
    )
    merged = projects.join(new, F.col("ProjectID") == F.col("_pid"), "left")
    replace = {"Status": "_status", "Progress": "_progress", "ActualHours": "_hours", "ActualEndDate": "_end"}
    proj_cols = [
        (F.when(F.col("_pid").isNotNull(), F.col(replace[c])).otherwise(F.col(c)) if c in replace else F.col(c)).alias(c)
        for c in TABLE_SCHEMAS["projects"].fieldNames()
    ]
    new_projects = merged.select(*proj_cols)

    changed = (
        projects.select("ProjectID", F.col("Status").alias("_old"))
        .join(status.select("ProjectID", F.col("Status").alias("_new")), "ProjectID")
        .where(~F.coalesce(F.col("_old").isin("Completed", "Cancelled"), F.lit(False)))
        .select(F.col("ProjectID").alias("_cp"))
    )
    ds = states.select(
        F.col("DeliverableID").alias("_did"), F.col("Status").alias("_s"), F.col("Progress").alias("_p"),
        F.col("ActualHours").alias("_h"), F.col("SubmissionDate").alias("_sub"), F.col("InvoicedDate").alias("_inv"),
    )
    d = t.deliverables.join(changed, F.col("ProjectID") == F.col("_cp"), "left").join(ds, F.col("DeliverableID") == F.col("_did"), "left")
    upd = F.col("_cp").isNotNull()
    dreplace = {
        "Status": F.col("_s"), "Progress": F.col("_p"), "ActualHours": F.col("_h"),
        "SubmissionDate": F.coalesce("SubmissionDate", "_sub"), "InvoicedDate": F.coalesce("InvoicedDate", "_inv"),
    }
    new_deliverables = d.select(
        *[(F.when(upd, dreplace[c]).otherwise(F.col(c)) if c in dreplace else F.col(c)).alias(c) for c in TABLE_SCHEMAS["deliverables"].fieldNames()]
    )
    became_done = (
        projects.select("ProjectID", F.col("Status").alias("_old"))
        .join(status.select("ProjectID", F.col("Status").alias("_new"), F.col("ActualEndDate").alias("_E")), "ProjectID")
        .where((F.col("_new") == "Completed") & ~F.coalesce(F.col("_old") == "Completed", F.lit(False)))
        .select(F.col("ProjectID").alias("_dp"), "_E")
    )
    team = t.project_team.join(became_done, F.col("ProjectID") == F.col("_dp"), "left")
    new_team = team.select(
        *[
            (F.when(F.col("_dp").isNotNull() & F.col("EndDate").isNull(), F.col("_E")).otherwise(F.col("EndDate")) if c == "EndDate" else F.col(c)).alias(c)
            for c in TABLE_SCHEMAS["project_team"].fieldNames()
        ]
    )
    return {"projects": new_projects, "deliverables": new_deliverables, "project_team": new_team}


def project_status_refresh(spark: SparkSession, source: str, target: str | None = None, as_of: str = "2016-12-31") -> DataFrame:
    """Recompute status from timesheets and write the merged projects, deliverables and team tables.

    The merged tables are written (overwrite) under ``target``, by default a
    folder under the shared work folder; rerunning rewrites the same tables.
    Returns the merged projects table as written.
    """
    target = (target or source_work_path(spark, "project_status_refresh", source)).rstrip("/")
    for name, df in refreshed_tables(spark, source, as_of).items():
        df.write.mode("overwrite").parquet(f"{target}/{name}.parquet")
    return spark.read.schema(TABLE_SCHEMAS["projects"]).parquet(f"{target}/projects.parquet")


def seated_team(projects: DataFrame, seats: DataFrame, history: DataFrame) -> DataFrame:
    """Team rows of newly staffed projects: the manager and everyone who got a seat, with their roles.

    ``seats`` comes from ``staff_projects``. Assignments start with the project and are open.
    """
    people = seats.select("ProjectID", F.col("ManagerID").alias("ConsultantID"), F.lit("Project Manager").alias("Role")).distinct().unionByName(
        seats.where(F.col("ConsultantID").isNotNull()).select("ProjectID", "ConsultantID", "Role")
    )
    started = people.join(projects.select("ProjectID", F.col("PlannedStartDate").alias("StartDate")), "ProjectID")
    team = number_rows(started, [F.col("ProjectID"), F.col("Role") != "Project Manager", F.col("ConsultantID")], "ID")
    roles = st.assign_roles(team, history).select("ID", "TitleID", F.col("Role").alias("_role"))
    return team.join(roles, "ID").select("ID", "ProjectID", "ConsultantID", "TitleID", F.col("_role").alias("Role"), "StartDate", F.lit(None).cast("date").alias("EndDate"))


def plan_new_projects(spark: SparkSession, source: str, as_of: str = "2016-12-31") -> DataFrame:
    """Plan the month's new projects end to end, one row per project.

    New projects are those not started whose planned start falls in the month of
    ``as_of``. Their dates and hours are planned, seats are filled from the people
    available, and everything after that follows from the people seated: roles, labour
    cost, an expense budget per deliverable, and the quote (labour at the rate card
    plus billable expenses). Deliverables are laid end to end over the planned window
    and share the quote of a fixed-price project by their hours. ``Team`` and
    ``Deliverables`` are arrays, as both are small for any project.
    """
    t = Tables(spark, source)
    work = WorkTables(spark, "plan_new_projects")
    month = F.trunc(F.lit(dt.date.fromisoformat(as_of)), "month")
    new = t.projects.where((F.col("Status") == "Not Started") & (F.trunc("PlannedStartDate", "month") == month))
    dates = dl.project_plan_dates(new, t.project_plans)
    planned = new.drop("PlannedEndDate", "PlannedHours").join(
        dates.select("ProjectID", F.col("PlanEnd").alias("PlannedEndDate"), F.col("PlanHours").cast("int").alias("PlannedHours")), "ProjectID"
    )
    availability = st.consultant_availability(t.consultants, t.title_history, t.project_team, as_of, exclude_leavers=True)
    seats = work.write(al.staff_projects(new, t.project_plans, t.project_team, t.title_history, availability, TEAM_SHARE, as_of), "seats")
    team = work.write(seated_team(new, seats, t.title_history), "team")
    deliverables = dl.schedule_deliverables(planned, t.project_plans)

    # The plan documents' old expense lines are replaced by the new budget.
    labour = fin.project_financials(planned, team, t.project_plans.where(F.lit(False)), t.consultants, t.title_history)
    budget = fin.expense_budget(labour, deliverables).groupBy("ProjectID").agg(
        exact_sum(F.col("Amount")).alias("ExpenseBudget"), exact_sum(F.when(F.col("IsBillable"), F.col("Amount"))).alias("_billable")
    )
    revenue = F.col("Revenue") + F.coalesce("_billable", F.lit(0.0))
    money = work.write(labour.join(budget, "ProjectID", "left").select(
        "ProjectID", "LabourCost", "ExpenseBudget", revenue.alias("Revenue"), F.round(revenue, 0).cast("decimal(18,2)").alias("QuotedAmount")
    ), "money")
    quoted = planned.drop("Price").join(money.select("ProjectID", F.col("QuotedAmount").alias("Price")), "ProjectID")
    priced = deliverables.join(fin.prorate_price(quoted, deliverables).select("DeliverableID", "ProjectID", "Price"), ["ProjectID", "DeliverableID"], "left")

    def listed(rows: DataFrame, name: str, *columns: str) -> DataFrame:
        return rows.groupBy("ProjectID").agg(F.array_sort(F.collect_list(F.struct(*columns))).alias(name))

    filled = seats.groupBy("ProjectID").agg(F.count(F.lit(1)).alias("SeatsPlanned"), F.count("ConsultantID").alias("SeatsFilled"))
    parts = [
        filled, money, listed(team, "Team", "ID", "ConsultantID", "TitleID", "Role"),
        listed(priced, "Deliverables", "PlannedStartDate", "DeliverableID", "DueDate", "PlannedHours", "Price"),
    ]
    plan = new.select("ProjectID", "Type", "PlannedStartDate").join(dates, "ProjectID")
    for part in parts:
        plan = plan.join(part, "ProjectID", "left")
    return plan.select(
        "ProjectID", "Type", "PlannedStartDate", "PlanEnd", "PlanHours", "TargetHours", "BandMin", "BandMax",
        F.coalesce("SeatsPlanned", F.lit(0)).alias("SeatsPlanned"), F.coalesce("SeatsFilled", F.lit(0)).alias("SeatsFilled"),
        F.transform("Team", lambda m: m.dropFields("ID")).alias("Team"), "Deliverables", "LabourCost", "ExpenseBudget", "Revenue", "QuotedAmount",
    )


def project_progress_weighted(spark: SparkSession, source: str) -> DataFrame:
    """Project progress as the planned-hour weighted mean of deliverable progress, half-up."""
    return dl.project_progress(Tables(spark, source).deliverables, method="weighted")


def team_close_out(spark: SparkSession, source: str) -> DataFrame:
    """The team table with open assignments of completed projects ended on the completion date."""
    t = Tables(spark, source)
    return dl.close_out_team(t.projects, t.project_team)
