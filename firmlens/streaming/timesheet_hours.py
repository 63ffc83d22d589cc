"""Booked hours per consultant and month, kept current from the timesheet feed as a stream.

Each micro-batch adds the entries whose ID is new to a stored entry table,
partitioned by work month, and then recomputes the months it touched. Copies of
an entry share its date, so only those months are searched for them. No entry is
too late to count, files may arrive in any order, and a repeated batch changes
nothing. The checkpoint makes a restart resume where it stopped. A batch takes files
up to a size, so the months are gone over again for each gigabyte, not for each file.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.functions.columns import month_start
from firmlens.schemas import TABLE_SCHEMAS
from firmlens.session import work_path
from firmlens.sources.tables import is_folder, path_exists, table_path

_H = "decimal(12,1)"
_ENTRIES = f"ID bigint, ConsultantID string, Date date, Hours {_H}, Month date"
STATE_VERSION = 2


def monthly_hours(entries: DataFrame) -> DataFrame:
    """Hours and entry counts per (ConsultantID, Month) of already de-duplicated entries."""
    return (
        entries.where(F.col("ConsultantID").isNotNull() & F.col("Date").isNotNull())
        .groupBy("ConsultantID", month_start("Date").alias("Month"))
        .agg(F.sum(F.coalesce("Hours", F.lit(0))).cast(_H).alias("Hours"), F.count(F.lit(1)).alias("Entries"))
    )


def start_monthly_hours_stream(
    spark: SparkSession,
    feed_dir: str,
    output_path: str,
    checkpoint_path: str,
    bytes_per_trigger: int = 1 << 30,
    available_now: bool = True,
    file_pattern: str = "*.parquet",
):
    """Start the streaming job over the files landing in ``feed_dir``; returns the StreamingQuery.

    ``file_pattern`` selects the feed's files inside the folder.
    """
    feed = (
        spark.readStream.schema(TABLE_SCHEMAS["timesheets"])
        .option("maxBytesPerTrigger", bytes_per_trigger)
        .option("pathGlobFilter", file_pattern)
        .parquet(feed_dir)
    )
    entries, months = f"{output_path}/entries", f"{output_path}/months"

    def stored() -> DataFrame:
        return spark.read.schema(_ENTRIES).parquet(entries)

    def add(batch: DataFrame, _batch_id: int) -> None:
        new = batch.where(F.col("ConsultantID").isNotNull() & F.col("Date").isNotNull()).dropDuplicates(["ID"])
        new = new.select("ID", "ConsultantID", "Date", "Hours", month_start("Date").alias("Month"))
        touched = [row.Month for row in new.select("Month").distinct().collect()]  # one value per calendar month
        if not touched:
            return
        if path_exists(spark, entries):
            new = new.join(stored().where(F.col("Month").isin(touched)).select("Month", "ID"), ["Month", "ID"], "left_anti")
        new.write.mode("append").partitionBy("Month").parquet(entries)
        totals = monthly_hours(stored().where(F.col("Month").isin(touched)))
        totals.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("Month").parquet(months)

    writer = feed.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def monthly_hours_table(spark: SparkSession, output_path: str) -> DataFrame:
    """The current result written by the streaming job; empty before the first entry."""
    schema, months = "ConsultantID string, Month date, Hours decimal(12,1), Entries bigint", f"{output_path}/months"
    found = spark.read.schema(schema).parquet(months) if path_exists(spark, months) else spark.createDataFrame([], schema)
    return found.select("ConsultantID", "Month", "Hours", "Entries")


def timesheet_stream_monthly_hours(spark: SparkSession, source: str, output: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Run the stream over the source's timesheet feed until caught up; return the current result.

    Output and checkpoint default to folders under the shared work folder,
    keyed by the source, so a rerun resumes from the checkpoint.
    """
    # The state layout version is part of the key: a changed query never resumes an old checkpoint.
    key = hashlib.sha1(f"monthly_hours/{STATE_VERSION}:{source}".encode()).hexdigest()[:12]
    output = output or work_path(spark, "timesheet_stream", key, "monthly_hours")
    checkpoint = checkpoint or work_path(spark, "timesheet_stream", key, "checkpoint")
    table = table_path(source, "timesheets")
    # The feed is one file of the source folder, or a folder of part files.
    folder, pattern = (table, "*.parquet") if is_folder(spark, table) else (source, "timesheets.parquet")
    query = start_monthly_hours_stream(spark, folder, output, checkpoint, file_pattern=pattern)
    query.awaitTermination()
    return monthly_hours_table(spark, output)
