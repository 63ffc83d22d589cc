"""Seat allocation: filling title quotas from ranked candidates.

Seats and candidates are each numbered 1..n within their title, in their own
priority order. The k-th seat of a title asks for the k-th best candidate who
is not on its project yet; where two seats ask for one person, the earlier seat
gets them. Seats left open then ask again among the people left, until no open
seat has a suitable person. Numbering within a title uses the global numbering
helper (range-partitioned, no single-task window).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlens.functions.columns import lit_date
from firmlens.operators.common import number_rows, number_within
from firmlens.operators.documents import parse_plans
from firmlens.operators.staffing import team_quotas
from firmlens.operators.workforce import title_as_of
from firmlens.session import ensure_checkpoint_dir


def _pool(availability: DataFrame) -> DataFrame:
    """Available people below their project limit (their title's number)."""
    return availability.where(F.col("ActiveCount") < F.col("TitleID")).select("ConsultantID", "TitleID", "ActiveCount", "LastProjectDate")


def fill_seats(seats: DataFrame, people: DataFrame, members: DataFrame) -> DataFrame:
    """Seat ``people``, least loaded first, each at most once and never on a project they are on.

    ``seats`` has ProjectID, TitleID, Seat and Open, the number of people the
    project may take over all titles; ``members`` has ProjectID and ConsultantID.
    Returns ProjectID, TitleID, Seat, ConsultantID of the filled seats. Every
    round fills the first open seat of each title at least, so the rounds end.
    """
    ensure_checkpoint_dir(seats.sparkSession)
    seats, people, members = seats.checkpoint(), people.checkpoint(), members.distinct().checkpoint()
    team = ["ProjectID", "TitleID"]
    by_load = [F.col("ActiveCount").asc(), F.col("LastProjectDate").asc_nulls_first(), F.col("ConsultantID").asc()]
    filled = None
    while True:
        inside = people.join(members, "ConsultantID").groupBy(*team).agg(F.count(F.lit(1)).alias("_inside"))
        sizes = people.groupBy("TitleID").agg(F.count(F.lit(1)).alias("_people"))
        fillable = seats.join(sizes, "TitleID").join(inside, team, "left").where(F.col("_people") > F.coalesce("_inside", F.lit(0)))
        asking = number_within(fillable.select(*seats.columns), "TitleID", [F.col("ProjectID").asc(), F.col("Seat").asc()], "_at")
        ranked = number_within(people, "TitleID", by_load, "_rank")
        # A member with so many non-members before them pushes every later request of the project on by one.
        order = Window.partitionBy(*team).orderBy("_rank")
        pushes = ranked.join(members, "ConsultantID").select(*team, (F.col("_rank") - F.row_number().over(order)).alias("_at"), F.lit(1).alias("_push"))
        passed = F.sum("_push").over(Window.partitionBy(*team).orderBy("_at", "_push").rowsBetween(Window.unboundedPreceding, Window.currentRow))
        requests = (
            asking.withColumn("_push", F.lit(0)).unionByName(pushes, allowMissingColumns=True)
            .withColumn("_rank", F.col("_at") + passed).where(F.col("_push") == 0)
        )
        granted = requests.join(ranked.select("TitleID", "_rank", "ConsultantID"), ["TitleID", "_rank"]).groupBy("ConsultantID").agg(
            F.min_by(F.struct(*team, "Seat", "Open"), "_at").alias("_s")
        ).select("_s.*", "ConsultantID")
        within = F.row_number().over(Window.partitionBy("ProjectID").orderBy("TitleID", "Seat")) <= F.col("Open")
        won = granted.withColumn("_ok", within).where("_ok").select(*team, "Seat", "ConsultantID").checkpoint()
        filled = won if filled is None else filled.unionByName(won)
        if won.isEmpty():
            return filled
        people = people.join(won, "ConsultantID", "left_anti").checkpoint()
        taken = won.groupBy("ProjectID").agg(F.count(F.lit(1)).alias("_taken"))
        seats = seats.join(won, [*team, "Seat"], "left_anti").join(taken, "ProjectID", "left").select(
            *team, "Seat", (F.col("Open") - F.coalesce("_taken", F.lit(0))).alias("Open")
        ).where(F.col("Open") > 0).checkpoint()


def _new_managers(projects: DataFrame, availability: DataFrame, min_title: int = 4) -> DataFrame:
    """A manager for each project: free slots of senior people, least loaded first, each taken once."""
    slots = availability.where((F.col("TitleID") >= min_title) & (F.col("ActiveCount") < F.col("TitleID"))).select(
        F.col("ConsultantID").alias("ManagerID"), F.col("TitleID").alias("ManagerTitle"),
        F.explode(F.sequence(F.col("ActiveCount"), F.col("TitleID") - 1)).alias("_load"),
    )
    slots = number_rows(slots, [F.col("_load").asc(), F.col("ManagerTitle").desc(), F.col("ManagerID").asc()], "_n")
    return number_rows(projects, [F.col("ProjectID").asc()], "_n").join(slots, "_n").select("ProjectID", "ManagerID", "ManagerTitle")


def _members(team: DataFrame, as_of: str | dt.date) -> DataFrame:
    """People whose work on a project has not ended by the date, begun or not."""
    staying = F.col("EndDate").isNull() | (F.col("EndDate") >= lit_date(as_of))
    return team.where(F.col("ConsultantID").isNotNull() & staying).select("ProjectID", "ConsultantID")


def staff_projects(projects: DataFrame, plans: DataFrame, team: DataFrame, history: DataFrame, availability: DataFrame, shares: dict[int, str], as_of: str | dt.date) -> DataFrame:
    """Fill the title quotas of not-started projects from the available pool.

    The manager is the project's recorded Project Manager, or else the least
    loaded senior person with a free slot; a project for which no one is free
    has no seats yet. Seats above the manager's title are not offered. Returns
    one row per seat: ProjectID, TitleID, Seat, ConsultantID (NULL when nobody
    suitable is left), Role, ManagerID.
    """
    waiting = projects.where(F.col("Status") == "Not Started").select("ProjectID")
    quotas = team_quotas(plans.join(waiting, "ProjectID", "left_semi"), shares)
    recorded = team.where((F.col("Role") == "Project Manager") & F.col("ConsultantID").isNotNull()).groupBy("ProjectID").agg(F.min_by("ConsultantID", "ID").alias("ManagerID"))
    known = recorded.join(title_as_of(history, as_of).select(F.col("ConsultantID").alias("ManagerID"), F.col("TitleID").alias("ManagerTitle")), "ManagerID")
    without = quotas.select("ProjectID").distinct().join(known, "ProjectID", "left_anti")
    managers = known.select("ProjectID", "ManagerID", "ManagerTitle").unionByName(_new_managers(without, availability))
    seats = quotas.join(managers, "ProjectID").where((F.col("TitleID") <= F.col("ManagerTitle")) & (F.col("Quota") > 0)).select(
        "ProjectID", "TitleID", "ManagerID", F.explode(F.sequence(F.lit(1), F.col("Quota"))).alias("Seat"), F.col("TeamSize").alias("Open")
    )
    people = _pool(availability).join(managers.select(F.col("ManagerID").alias("ConsultantID")), "ConsultantID", "left_anti")
    filled = fill_seats(seats.drop("ManagerID"), people, _members(team, as_of))
    return seats.join(filled, ["ProjectID", "TitleID", "Seat"], "left").select(
        "ProjectID", "TitleID", F.col("Seat").cast("int"), "ConsultantID", F.lit("Team Member").alias("Role"), "ManagerID"
    )


def backfill_teams(projects: DataFrame, plans: DataFrame, team: DataFrame, history: DataFrame, availability: DataFrame, shares: dict[int, str], as_of: str | dt.date) -> DataFrame:
    """Top up short teams of running projects by per-title need, up to the open seats.

    Need per title = max(0, max(1, round(open seats x share)) - current
    members of that title). Candidates are least-loaded people below their
    limit who are not on the project, and each project takes at most its open
    seats. Returns ProjectID, ConsultantID,
    TitleID, Role, StartDate.
    """
    d = lit_date(as_of)
    running = projects.where(F.col("Status") == "In Progress").select("ProjectID")
    sizes = parse_plans(plans).where("Valid").select("ProjectID", F.col("doc.target_team_size").alias("_n")).join(running, "ProjectID", "left_semi")
    current = team.where(F.col("ConsultantID").isNotNull() & (F.col("StartDate") <= d) & (F.col("EndDate").isNull() | (F.col("EndDate") >= d))).select(
        "ProjectID", "ConsultantID"
    ).distinct()
    held = title_as_of(history, as_of).select("ConsultantID", "TitleID")
    current_titled = current.join(held, "ConsultantID", "left")
    members = current.groupBy("ProjectID").agg(F.count(F.lit(1)).alias("_have"))
    per_title = current_titled.groupBy("ProjectID", "TitleID").agg(F.count(F.lit(1)).alias("_have_t"))
    short = sizes.join(members, "ProjectID", "left").select(
        "ProjectID", (F.col("_n") - F.coalesce("_have", F.lit(0))).alias("_open")
    ).where(F.col("_open") > 0)
    titles = F.array(*[F.struct(F.lit(t).cast("bigint").alias("TitleID"), F.lit(float(s)).alias("share")) for t, s in sorted(shares.items())])
    needs = short.select("ProjectID", "_open", F.explode(titles).alias("_t")).select(
        "ProjectID", "_open", F.col("_t.TitleID").alias("TitleID"),
        F.greatest(F.lit(1), F.round(F.col("_open") * F.col("_t.share"), 0)).cast("int").alias("_want"),
    ).join(per_title, ["ProjectID", "TitleID"], "left").select(
        "ProjectID", "_open", "TitleID", F.greatest(F.lit(0), F.col("_want") - F.coalesce("_have_t", F.lit(0))).cast("int").alias("_need")
    )
    seats = needs.where(F.col("_need") > 0).select(
        "ProjectID", "TitleID", F.explode(F.sequence(F.lit(1), F.col("_need"))).alias("Seat"), F.col("_open").alias("Open")
    )
    return fill_seats(seats, _pool(availability), _members(team, as_of)).select(
        "ProjectID", "ConsultantID", "TitleID", F.lit("Team Member").alias("Role"), d.alias("StartDate")
    )
