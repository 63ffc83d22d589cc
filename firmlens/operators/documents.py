"""Plan documents (JSON side-cars of projects) and client survey documents.

Documents are parsed with built-in JSON functions. A document is valid when it
parses as a JSON object; numbers written as text are read from the raw value
where an operator accepts them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlens.functions.columns import lit_date, try_cast
from firmlens.schemas import PLAN_DOCUMENT


def _raw(doc: Column | str, path: str) -> Column:
    doc = F.col(doc) if isinstance(doc, str) else doc
    return F.get_json_object(doc, path)


def text_elements(document: str, field: str) -> Column:
    """The text elements of an array in a JSON document; numbers and other values are left out."""
    elements = F.try_variant_get(F.try_parse_json(F.col(document)), f"$.{field}", "array<variant>")
    texts = F.filter(elements, lambda x: F.schema_of_variant(x) == "STRING")
    return F.transform(texts, lambda x: F.try_variant_get(x, "$", "string"))


def parse_plans(plans: DataFrame) -> DataFrame:
    """ProjectID, Valid and the typed document ``doc`` (NULL when invalid), plus the raw text."""
    # In brackets, anything behind the object breaks the text or becomes a second element.
    whole = F.try_parse_json(F.concat(F.lit("["), "CustomData", F.lit("]")))
    valid = F.json_object_keys("CustomData").isNotNull() & whole.isNotNull() & F.try_variant_get(whole, "$[1]", "variant").isNull()
    return plans.select(
        "ProjectID",
        "CustomData",
        valid.alias("Valid"),
        F.when(valid, F.from_json("CustomData", PLAN_DOCUMENT)).alias("doc"),
    )


def plan_documents_unpack(plans: DataFrame) -> DataFrame:
    """One row per plan: validity and the document's typed header fields.

    Counts are taken from the raw JSON arrays and objects, so one malformed
    element does not hide the others.
    """
    p = parse_plans(plans)
    v = F.col("Valid")

    def on_valid(c: Column) -> Column:
        return F.when(v, c)

    return p.select(
        "ProjectID",
        "Valid",
        on_valid(F.coalesce(F.json_array_length(_raw("CustomData", "$.team")), F.lit(0))).cast("int").alias("TeamSize"),
        on_valid(F.coalesce(F.size(F.json_object_keys(_raw("CustomData", "$.deliverables"))), F.lit(0))).cast("int").alias("DeliverableCount"),
        on_valid(try_cast(_raw("CustomData", "$.target_hours"), "double")).alias("TargetHours"),
        on_valid(try_cast(_raw("CustomData", "$.target_team_size"), "int")).alias("TargetTeamSize"),
        on_valid(try_cast(_raw("CustomData", "$.remaining_slots"), "int")).alias("RemainingSlots"),
        on_valid(F.coalesce(F.json_array_length(_raw("CustomData", "$.predefined_expenses")), F.lit(0))).cast("int").alias("ExpenseLines"),
        on_valid(try_cast(_raw("CustomData", "$.estimated_total_cost"), "double")).alias("EstimatedCost"),
        on_valid(try_cast(_raw("CustomData", "$.estimated_total_revenue"), "double")).alias("EstimatedRevenue"),
    )


def plan_team_rows(plans: DataFrame) -> DataFrame:
    """Child rows: planned team members with their 1-based position."""
    p = parse_plans(plans).where("Valid")
    members = F.from_json(_raw("CustomData", "$.team"), "array<string>")
    return p.select("ProjectID", F.posexplode(members).alias("_pos", "ConsultantID")).select(
        "ProjectID", "ConsultantID", (F.col("_pos") + 1).cast("int").alias("Position")
    )


def plan_deliverable_rows(plans: DataFrame) -> DataFrame:
    """Child rows: deliverable targets (DeliverableID text and numeric target hours)."""
    p = parse_plans(plans).where("Valid")
    entries = F.from_json(_raw("CustomData", "$.deliverables"), "map<string,string>")
    return p.select("ProjectID", F.explode(entries).alias("DeliverableKey", "_v")).select(
        "ProjectID",
        "DeliverableKey",
        try_cast("DeliverableKey", "bigint").alias("DeliverableID"),
        try_cast(_raw("_v", "$.target_hours"), "double").alias("TargetHours"),
    )


def plan_expense_rows(plans: DataFrame) -> DataFrame:
    """Child rows: planned expense lines, fields as text-tolerant typed values."""
    p = parse_plans(plans).where("Valid")
    lines = F.from_json(_raw("CustomData", "$.predefined_expenses"), "array<string>")
    x = F.col("_line")
    date_text = _raw(x, "$.Date")
    return p.select("ProjectID", F.posexplode(lines).alias("_pos", "_line")).select(
        "ProjectID",
        (F.col("_pos") + 1).cast("int").alias("Line"),
        try_cast(_raw(x, "$.DeliverableID"), "bigint").alias("DeliverableID"),
        try_cast(_raw(x, "$.Amount"), "decimal(24,6)").alias("Amount"),
        _raw(x, "$.Description").alias("Description"),
        _raw(x, "$.Category").alias("Category"),
        try_cast(_raw(x, "$.IsBillable"), "boolean").alias("IsBillable"),
        F.when(date_text.rlike(r"^\d{4}-\d{2}-\d{2}$"), try_cast(date_text, "date")).alias("Date"),
    )


def expense_ledger_lines(plans: DataFrame, projects: DataFrame, expenses: DataFrame, start: str | dt.date, end: str | dt.date, open_statuses=("Not Started", "In Progress")) -> DataFrame:
    """Planned expense lines of open projects due in [start, end] not yet in the ledger.

    Identical lines post once; a line equal in project, deliverable, date,
    amount and category to a ledger row is already posted.
    """
    open_projects = projects.where(F.col("Status").isin(*open_statuses)).select("ProjectID")
    lines = (
        plan_expense_rows(plans)
        .join(open_projects, "ProjectID", "left_semi")
        .where(
            F.col("DeliverableID").isNotNull()
            & F.col("Amount").isNotNull()
            & F.col("Date").isNotNull()
            & (F.col("Date") >= lit_date(start))
            & (F.col("Date") <= lit_date(end))
        )
        .select(
            "ProjectID", "DeliverableID", "Date",
            F.round("Amount", 2).cast("decimal(18,2)").alias("Amount"),
            "Description", "Category", "IsBillable",
        )
        .distinct()
    )
    return lines_not_held(lines, expenses)


def lines_not_held(lines: DataFrame, expenses: DataFrame) -> DataFrame:
    """The expense lines without an equal row, by project, deliverable, date, amount and category, in ``expenses``."""
    held = expenses.select(
        F.col("ProjectID").alias("_p"), F.col("DeliverableID").alias("_d"), F.col("Date").alias("_t"),
        F.col("Amount").alias("_a"), F.col("Category").alias("_c"),
    )
    same = (
        (F.col("ProjectID") == F.col("_p"))
        & (F.col("DeliverableID") == F.col("_d"))
        & (F.col("Date") == F.col("_t"))
        & (F.col("Amount") == F.col("_a"))
        & F.col("Category").eqNullSafe(F.col("_c"))
    )
    return lines.join(held, same, "left_anti")


def pack_project_plans(projects: DataFrame, team: DataFrame, deliverables: DataFrame, expenses: DataFrame, financials: DataFrame) -> DataFrame:
    """One JSON plan document per project from its team, deliverables, expenses and estimates.

    Each child table is aggregated per project first, then joined once on
    ProjectID; nulls are written as JSON nulls so every document has the same keys.
    """
    members = (
        team.where(F.col("ConsultantID").isNotNull())
        .groupBy("ProjectID", "ConsultantID")
        .agg(F.min("ID").alias("_first"))
        .groupBy("ProjectID")
        .agg(F.array_sort(F.collect_list(F.struct("_first", "ConsultantID"))).alias("_m"))
        .select("ProjectID", F.transform("_m", lambda m: m["ConsultantID"]).alias("team"))
    )
    targets = deliverables.groupBy("ProjectID").agg(
        F.map_from_entries(
            F.collect_list(
                F.struct(
                    F.col("DeliverableID").cast("string"),
                    F.struct(
                        F.col("PlannedHours").cast("double").alias("target_hours"),
                        F.array().cast("array<string>").alias("consultant_deliverables"),
                    ),
                )
            )
        ).alias("deliverables")
    )
    lines = expenses.groupBy("ProjectID").agg(
        F.array_sort(
            F.collect_list(F.struct("Date", "ProjectExpenseID", "DeliverableID", "Amount", "Description", "Category", "IsBillable"))
        ).alias("_e")
    ).select(
        "ProjectID",
        F.transform(
            "_e",
            lambda e: F.struct(
                e["DeliverableID"].alias("DeliverableID"),
                e["Amount"].alias("Amount"),
                e["Description"].alias("Description"),
                e["Category"].alias("Category"),
                e["IsBillable"].alias("IsBillable"),
                F.date_format(e["Date"], "yyyy-MM-dd").alias("Date"),
            ),
        ).alias("predefined_expenses"),
    )
    est = financials.select("ProjectID", F.col("Cost").alias("_cost"), F.col("Revenue").alias("_revenue"))
    joined = (
        projects.select("ProjectID", "PlannedHours")
        .join(members, "ProjectID", "left")
        .join(targets, "ProjectID", "left")
        .join(lines, "ProjectID", "left")
        .join(est, "ProjectID", "left")
    )
    team_col = F.coalesce("team", F.array().cast("array<string>"))
    doc = F.struct(
        team_col.alias("team"),
        F.coalesce("deliverables", F.create_map().cast("map<string,struct<target_hours:double,consultant_deliverables:array<string>>>")).alias("deliverables"),
        F.col("PlannedHours").alias("target_hours"),
        F.size(team_col).alias("target_team_size"),
        F.lit(0).alias("remaining_slots"),
        F.coalesce(
            "predefined_expenses",
            F.array().cast("array<struct<DeliverableID:bigint,Amount:decimal(18,2),Description:string,Category:string,IsBillable:boolean,Date:string>>"),
        ).alias("predefined_expenses"),
        F.col("_cost").alias("estimated_total_cost"),
        F.col("_revenue").alias("estimated_total_revenue"),
    )
    return joined.select("ProjectID", F.to_json(doc, {"ignoreNullFields": "false"}).alias("CustomData"))


# Survey questions: (id, text, type).
SURVEY_QUESTIONS = [
    ("Q1", "How satisfied are you with the quality of the work delivered?", "scale"),
    ("Q2", "How likely are you to recommend us to a colleague?", "scale"),
    ("Q3", "What did the team do particularly well?", "text"),
    ("Q4", "What should the team improve on future engagements?", "text"),
]


def _clean_text(c: Column) -> Column:
    """Text answers lose backslashes, surrounding quotes and outer white space."""
    return F.regexp_replace(F.regexp_replace(c, r"\\", ""), r"^[\s\"']+|[\s\"']+$", "")


def feedback_answers(projects: DataFrame, replies: DataFrame) -> DataFrame:
    """What clients answered in the surveys of completed projects: two 1-5 scores and two texts.

    Of several replies to a question the latest usable one counts, at equal times
    the one with the largest ReplyID. Scores that are no whole number from 1 to 5
    and blank texts are not usable. An unanswered question is NULL, as is every
    question of a project whose client never replied.
    """
    text = _clean_text(F.col("ReplyText"))
    score = F.regexp_replace("ReplyText", r"^\s+|\s+$", "")
    scales = [qid for qid, _, kind in SURVEY_QUESTIONS if kind == "scale"]
    value = F.when(F.col("QuestionID").isin(scales), F.when(score.rlike(r"\A[1-5]\z"), score)).otherwise(F.when(text != "", text))
    usable = replies.select("ProjectID", "QuestionID", "RepliedAt", "ReplyID", value.alias("Value"))
    usable = usable.where(F.col("Value").isNotNull() & F.col("QuestionID").isin([qid for qid, _, _ in SURVEY_QUESTIONS]))
    latest = [F.max_by("Value", F.when(F.col("QuestionID") == qid, F.struct("RepliedAt", "ReplyID"))).alias(qid) for qid, _, _ in SURVEY_QUESTIONS]
    answers = usable.groupBy("ProjectID").agg(*latest)
    done = projects.where(F.col("Status") == "Completed").select("ProjectID", "ClientID", F.col("ActualEndDate").alias("SurveyDate"))
    return done.join(answers, "ProjectID", "left").withColumns({qid: F.col(qid).cast("int") for qid in scales})


def feedback_documents(answers: DataFrame) -> DataFrame:
    """One nested survey document per completed project, with its answers (none without replies) and the mean of its scores."""
    responses = F.array(
        *[
            F.struct(
                F.lit(qid).alias("questionID"),
                F.lit(text).alias("questionText"),
                F.lit(kind).alias("responseType"),
                (F.col(qid).cast("string") if kind == "scale" else _clean_text(F.col(qid))).alias("responseValue"),
            )
            for qid, text, kind in SURVEY_QUESTIONS
        ]
    )
    scales = [qid for qid, _, kind in SURVEY_QUESTIONS if kind == "scale"]
    given = sum(F.col(q).isNotNull().cast("int") for q in scales)
    mean = F.try_divide(sum(F.coalesce(F.col(q), F.lit(0)) for q in scales), given)
    return answers.select(
        F.concat(F.lit("FB-"), F.col("ProjectID").cast("string")).alias("responseID"),
        F.col("ProjectID").alias("projectID"),
        F.col("ClientID").alias("clientID"),
        F.date_format("SurveyDate", "yyyy-MM-dd").alias("surveyDate"),
        F.filter(responses, lambda x: x["responseValue"].isNotNull()).alias("responses"),
        F.when(given > 0, F.format_string("%.1f", mean.cast("double"))).alias("overallSatisfaction"),
    )
