"""Building blocks shared by many operators.

* ``dealt``: rows shuffled by key into parts of bounded size.
* ``unique_entries``: timesheet copies (same ID) counted once.
* ``latest_row``: arg-max per key with an explicit tie-breaker.
* ``title_periods`` / ``title_on``: the as-of join of a person and a date to
  the title history row in force, as an equi-join on the person plus a range
  condition on non-overlapping periods (no nested-loop join).
* ``number_rows``: dense 1..n numbering in a global order without moving all
  rows to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlens.session import ensure_checkpoint_dir

#: Rows that a task groups one by one; its memory is some hundred bytes for each.
_ROWS_PER_TASK = 400_000


def dealt(rows: DataFrame, *keys: str, table: DataFrame | None = None) -> DataFrame:
    """``rows`` shuffled on ``keys`` into parts that stay small however large the table is.

    Left to itself, Spark sizes parts by their compressed bytes, and some ten bytes of a
    narrow row take hundreds in a task that groups them. ``table`` is what ``rows`` come
    from; counting a stored table reads no column.
    """
    parts = (table if table is not None else rows).count() // _ROWS_PER_TASK
    if not parts:
        return rows.repartition(*keys)
    return rows.repartition(max(parts, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))), *keys)


def unique_entries(timesheets: DataFrame, *columns: Column | str, within: tuple[str, ...] = (), table: DataFrame | None = None) -> DataFrame:
    """Timesheet entries once per ID, keeping only the named columns.

    Copies of an ID are exact repeats, so any copy may be kept. Columns are
    pruned before the shuffle. With ``within`` (columns every copy shares, such
    as person and day) the rows are shuffled once on those columns and copies
    are dropped inside each partition, so an aggregation grouped by the same
    columns needs no second shuffle; without it the shuffle is on ID. ``table`` is the
    stored feed when ``timesheets`` is filtered or joined already.
    """
    cols = [F.col("ID"), *[F.col(c) if isinstance(c, str) else c for c in columns if not (isinstance(c, str) and c == "ID")]]
    rows = timesheets.select(*cols)
    return dealt(rows, *(within or ["ID"]), table=timesheets if table is None else table).dropDuplicates(["ID", *within])


def latest_row(df: DataFrame, keys: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """Per key, the row with the largest ``order`` tuple (later columns break ties)."""
    picked = F.max_by(F.struct(*columns), F.struct(*order)).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in columns if c not in keys])


def title_periods(history: DataFrame) -> DataFrame:
    """Non-overlapping periods in which each history row is the one in force.

    The row in force on a date is the one with the latest StartDate on or
    before it, ties to the larger ID. Result columns: ConsultantID, HistoryID,
    TitleID, ValidFrom, ValidUntil (exclusive; NULL = open).
    """
    rows = history.where(F.col("ConsultantID").isNotNull() & F.col("StartDate").isNotNull())
    best = rows.groupBy("ConsultantID", "StartDate").agg(
        F.max_by(F.struct("ID", "TitleID"), F.col("ID")).alias("_row")
    )
    w = Window.partitionBy("ConsultantID").orderBy("StartDate")
    return best.select(
        "ConsultantID",
        F.col("_row.ID").alias("HistoryID"),
        F.col("_row.TitleID").alias("TitleID"),
        F.col("StartDate").alias("ValidFrom"),
        F.lead("StartDate").over(w).alias("ValidUntil"),
    )


def title_on(probes: DataFrame, periods: DataFrame, person: str, date: Column | str, how: str = "left") -> DataFrame:
    """Attach TitleID and HistoryID in force for each probe's person and date."""
    date = F.col(date) if isinstance(date, str) else date
    p = periods.select(
        F.col("ConsultantID").alias("_p_person"),
        F.col("HistoryID"),
        F.col("TitleID"),
        F.col("ValidFrom").alias("_p_from"),
        F.col("ValidUntil").alias("_p_until"),
    )
    cond = (
        (F.col(person) == F.col("_p_person"))
        & (F.col("_p_from") <= date)
        & (F.col("_p_until").isNull() | (date < F.col("_p_until")))
    )
    return probes.join(p, cond, how).drop("_p_person", "_p_from", "_p_until")


def number_rows(df: DataFrame, order: list[Column | str], name: str) -> DataFrame:
    """Add ``name`` = 1, 2, ... without gaps in the given total order.

    The rows are range-partitioned and sorted on the order, tagged with their
    position inside their partition, and frozen with a reliable checkpoint so
    the tags cannot change on recomputation. Per-partition counts (one row per
    partition) give each partition its offset. No step puts all rows in one
    task. ``order`` must be a total order (end with a unique column).
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    tagged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_pos"), 33)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    local = F.col("_pos").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        tagged.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + local + F.lit(1))
        .drop("_part", "_pos", "_offset")
    )


def number_within(df: DataFrame, group: str, order: list[Column], name: str) -> DataFrame:
    """``name`` = 1, 2, ... inside each ``group`` value, in ``order`` (a total order)."""
    numbered = number_rows(df, [F.col(group).asc_nulls_last(), *order], "_global")
    firsts = numbered.groupBy(group).agg(F.min("_global").alias("_first"))
    return numbered.join(firsts, group).withColumn(name, F.col("_global") - F.col("_first") + 1).drop("_global", "_first")
