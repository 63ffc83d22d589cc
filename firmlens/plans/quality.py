"""Data-quality and reference-data jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmlens.operators import quality as q
from firmlens.rules import STATE_REGION, UNIT_WEIGHTS
from firmlens.session import source_work_path
from firmlens.sources.tables import Tables, read_tables


def key_integrity_check(spark: SparkSession, source: str) -> DataFrame:
    """Null or repeated primary keys and dangling references across all tables."""
    return q.key_integrity_check(read_tables(spark, source, exclude=()))


def unit_key_repair(spark: SparkSession, source: str, default_unit: int = 1, target: str | None = None) -> DataFrame:
    """Consultants with unknown units moved to the default unit.

    The unmatched unit IDs and the headcount per unit after repair are written
    under ``target`` (default: the shared work folder).
    """
    t = Tables(spark, source)
    repaired = q.unit_key_repair(t.consultants, t.business_units, default_unit)
    target = (target or source_work_path(spark, "unit_key_repair", source)).rstrip("/")
    q.unmatched_units(repaired).write.mode("overwrite").parquet(f"{target}/unmatched_units.parquet")
    q.headcount_per_unit(repaired, t.business_units).write.mode("overwrite").parquet(f"{target}/headcount_per_unit.parquet")
    return repaired


def history_overlap_check(spark: SparkSession, source: str) -> DataFrame:
    """Overlapping title history periods of one person."""
    return q.history_overlap_check(Tables(spark, source).title_history)


def duplicate_expense_postings(spark: SparkSession, source: str) -> DataFrame:
    """Expense lines posted more than once."""
    return q.duplicate_expense_postings(Tables(spark, source).project_expenses)


def client_regions(spark: SparkSession, source: str) -> DataFrame:
    """Business-unit region of each client."""
    t = Tables(spark, source)
    return q.client_regions(t.client_accounts, t.locations, STATE_REGION)


def consultant_identity(spark: SparkSession, source: str, domain: str = "staff.example") -> DataFrame:
    """Latin-script test of names and the standard staff e-mail."""
    return q.consultant_identity(Tables(spark, source).consultants, domain)


def weighted_unit_assignment(spark: SparkSession, source: str, seed: int = 42) -> DataFrame:
    """A repeatable weighted random unit for every consultant."""
    return q.weighted_unit_assignment(Tables(spark, source).consultants, UNIT_WEIGHTS, seed)


def unit_headcount_after_repair(spark: SparkSession, source: str, default_unit: int = 1) -> DataFrame:
    """Consultants per business unit once unknown units are sent to the default unit."""
    t = Tables(spark, source)
    return q.headcount_per_unit(q.unit_key_repair(t.consultants, t.business_units, default_unit), t.business_units)
