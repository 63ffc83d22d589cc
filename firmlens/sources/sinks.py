"""Writers for reports and documents."""

from __future__ import annotations

from pyspark.sql import DataFrame


# Text comes back exactly as held: padding, quotes, line breaks and empty text are kept, and null has a mark of its own.
CSV_OPTIONS = {
    "header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "true", "escape": '"', "multiLine": "true", "lineSep": "\n", "nullValue": "\\N", "emptyValue": "",
}


def read_report(spark, path: str, schema):
    """Read back a CSV report written by ``write_report``."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def write_report(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write a flat report, replacing any previous one: CSV with a header row (no index column) or Parquet."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unknown report format: {fmt}")


def write_documents(df: DataFrame, path: str) -> None:
    """Write nested documents as JSON Lines (one document per line), replacing any previous export."""
    df.write.mode("overwrite").json(path)
