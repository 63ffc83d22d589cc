"""Declared schemas of the firm's tables and the key constraints between them.

Every table is read with its declared schema, never inferred, so a drifted
file fails loudly at the scan instead of silently changing a report.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
HOURS = T.DecimalType(12, 1)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "business_units": _schema(
        ("BusinessUnitID", T.LongType()),
        ("BusinessUnitName", T.StringType()),
    ),
    "locations": _schema(
        ("LocationID", T.LongType()),
        ("State", T.StringType()),
        ("City", T.StringType()),
    ),
    "client_accounts": _schema(
        ("ClientID", T.LongType()),
        ("ClientName", T.StringType()),
        ("LocationID", T.LongType()),
        ("PhoneNumber", T.StringType()),
        ("Email", T.StringType()),
    ),
    "consultants": _schema(
        ("ConsultantID", T.StringType()),
        ("BusinessUnitID", T.LongType()),
        ("FirstName", T.StringType()),
        ("LastName", T.StringType()),
        ("Email", T.StringType()),
        ("Contact", T.StringType()),
        ("HireYear", T.IntegerType()),
    ),
    "title_history": _schema(
        ("ID", T.LongType()),
        ("ConsultantID", T.StringType()),
        ("TitleID", T.LongType()),
        ("StartDate", T.DateType()),
        ("EndDate", T.DateType()),
        ("EventType", T.StringType()),
        ("Salary", T.LongType()),
    ),
    "payroll": _schema(
        ("PayRollID", T.LongType()),
        ("ConsultantID", T.StringType()),
        ("Amount", MONEY),
        ("EffectiveDate", T.DateType()),
    ),
    "projects": _schema(
        ("ProjectID", T.LongType()),
        ("ClientID", T.LongType()),
        ("UnitID", T.LongType()),
        ("Name", T.StringType()),
        ("Type", T.StringType()),
        ("Status", T.StringType()),
        ("PlannedStartDate", T.DateType()),
        ("PlannedEndDate", T.DateType()),
        ("ActualStartDate", T.DateType()),
        ("ActualEndDate", T.DateType()),
        ("Price", MONEY),
        ("EstimatedBudget", MONEY),
        ("PlannedHours", T.IntegerType()),
        ("ActualHours", HOURS),
        ("Progress", T.IntegerType()),
        ("CreatedAt", T.TimestampNTZType()),
    ),
    "deliverables": _schema(
        ("DeliverableID", T.LongType()),
        ("ProjectID", T.LongType()),
        ("Name", T.StringType()),
        ("PlannedStartDate", T.DateType()),
        ("ActualStartDate", T.DateType()),
        ("Status", T.StringType()),
        ("Price", MONEY),
        ("DueDate", T.DateType()),
        ("SubmissionDate", T.DateType()),
        ("InvoicedDate", T.DateType()),
        ("Progress", T.IntegerType()),
        ("PlannedHours", HOURS),
        ("ActualHours", HOURS),
    ),
    "project_team": _schema(
        ("ID", T.LongType()),
        ("ProjectID", T.LongType()),
        ("ConsultantID", T.StringType()),
        ("Role", T.StringType()),
        ("StartDate", T.DateType()),
        ("EndDate", T.DateType()),
    ),
    "timesheets": _schema(
        ("ID", T.LongType()),
        ("ConsultantID", T.StringType()),
        ("DeliverableID", T.LongType()),
        ("Date", T.DateType()),
        ("Hours", HOURS),
        ("RecordedAt", T.TimestampType()),
    ),
    "project_expenses": _schema(
        ("ProjectExpenseID", T.LongType()),
        ("ProjectID", T.LongType()),
        ("DeliverableID", T.LongType()),
        ("Date", T.DateType()),
        ("Amount", MONEY),
        ("Description", T.StringType()),
        ("Category", T.StringType()),
        ("IsBillable", T.BooleanType()),
    ),
    "project_plans": _schema(
        ("ProjectID", T.LongType()),
        ("CustomData", T.StringType()),
    ),
}

# Clients' replies to the satisfaction survey, kept beside the firm's own tables.
SURVEY_REPLIES = _schema(
    ("ReplyID", T.LongType()),
    ("ProjectID", T.LongType()),
    ("QuestionID", T.StringType()),
    ("ReplyText", T.StringType()),
    ("RepliedAt", T.TimestampNTZType()),
)

# What the indirect cost series starts from, per unit and month.
UNIT_COSTS = _schema(
    ("UnitCostID", T.LongType()),
    ("BusinessUnitID", T.LongType()),
    ("Date", T.DateType()),
    ("LaborCost", MONEY),
    ("OtherCost", MONEY),
    ("InflationChange", T.DecimalType(9, 5)),
    ("CostFactor", T.DecimalType(9, 3)),
)

# The plan documents are a helper table: they feed planning jobs but are not
# part of the warehouse copy.
PLAN_TABLE = "project_plans"
WAREHOUSE_TABLES = [name for name in TABLE_SCHEMAS if name != PLAN_TABLE]

# Primary key of each table: its first column.
PRIMARY_KEYS: dict[str, str] = {
    name: schema.fields[0].name for name, schema in TABLE_SCHEMAS.items()
}

# Declared references: (child table, child column, parent table, parent column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("consultants", "BusinessUnitID", "business_units", "BusinessUnitID"),
    ("projects", "UnitID", "business_units", "BusinessUnitID"),
    ("client_accounts", "LocationID", "locations", "LocationID"),
    ("projects", "ClientID", "client_accounts", "ClientID"),
    ("title_history", "ConsultantID", "consultants", "ConsultantID"),
    ("payroll", "ConsultantID", "consultants", "ConsultantID"),
    ("project_team", "ConsultantID", "consultants", "ConsultantID"),
    ("timesheets", "ConsultantID", "consultants", "ConsultantID"),
    ("deliverables", "ProjectID", "projects", "ProjectID"),
    ("project_team", "ProjectID", "projects", "ProjectID"),
    ("project_expenses", "ProjectID", "projects", "ProjectID"),
    ("project_plans", "ProjectID", "projects", "ProjectID"),
    ("timesheets", "DeliverableID", "deliverables", "DeliverableID"),
    ("project_expenses", "DeliverableID", "deliverables", "DeliverableID"),
]

# Typed view of a project plan document. Numbers that arrive as JSON text
# parse to NULL here; callers that accept numeric text read the raw value.
PLAN_DOCUMENT = T.StructType(
    [
        T.StructField("team", T.ArrayType(T.StringType())),
        T.StructField(
            "deliverables",
            T.MapType(
                T.StringType(),
                T.StructType(
                    [
                        T.StructField("target_hours", T.DoubleType()),
                        T.StructField("consultant_deliverables", T.ArrayType(T.StringType())),
                    ]
                ),
            ),
        ),
        T.StructField("target_hours", T.DoubleType()),
        T.StructField("target_team_size", T.IntegerType()),
        T.StructField("remaining_slots", T.IntegerType()),
        T.StructField(
            "predefined_expenses",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("DeliverableID", T.LongType()),
                        T.StructField("Amount", T.DoubleType()),
                        T.StructField("Description", T.StringType()),
                        T.StructField("Category", T.StringType()),
                        T.StructField("IsBillable", T.BooleanType()),
                        T.StructField("Date", T.StringType()),
                    ]
                )
            ),
        ),
        T.StructField("estimated_total_cost", T.DoubleType()),
        T.StructField("estimated_total_revenue", T.DoubleType()),
    ]
)
