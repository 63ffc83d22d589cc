"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def lit_date(value: str | dt.date) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def month_start(col: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(F.col(col) if isinstance(col, str) else col, "month")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def add_weekdays(start: Column, n: Column) -> Column:
    """The n-th Monday-to-Friday date after ``start`` (n >= 1, no holidays)."""
    wd = F.weekday(start)  # Monday = 0
    w = F.least(wd, F.lit(4))
    return F.date_add(start, (n + F.lit(2) * F.floor((w + n) / F.lit(5)) - (wd - w)).cast("int"))


def month_ends_between(first: Column, last: Column) -> Column:
    """Array of month-end dates from the month of ``first`` to that of ``last``.

    Empty when ``last`` falls in an earlier month than ``first``.
    """
    m0 = F.trunc(first, "month")
    months = F.months_between(F.trunc(last, "month"), m0).cast("int")
    return F.when(months < 0, F.array().cast("array<date>")).otherwise(
        F.transform(F.sequence(F.lit(0), months), lambda k: F.last_day(F.add_months(m0, k)))
    )


def exact_sum(col: Column) -> Column:
    """Sum of a double column that does not depend on the order rows are added in.

    Each value is taken as a decimal (10 places) so the sum is exact, then
    returned as a double; a plain double sum differs in its last bits with
    partitioning.
    """
    return F.sum(col.cast("decimal(38,10)")).cast("double")


def sum_unless_null(col: Column) -> Column:
    """Order-independent sum of a column, NULL as soon as any value is NULL."""
    return F.when(F.count_if(col.isNull()) > 0, F.lit(None)).otherwise(exact_sum(col))


def trimmed_key(col: Column) -> Column:
    """Lower-case text with outer white space removed, for tolerant matching."""
    return F.lower(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""))


def unit_interval(seed: int, key: Column) -> Column:
    """A repeatable number in [0, 1) from a seed and a key (md5 based)."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def try_cast(col: Column | str, dtype: str) -> Column:
    """Cast that gives NULL instead of failing on a value that does not convert."""
    return (F.col(col) if isinstance(col, str) else col).try_cast(dtype)
