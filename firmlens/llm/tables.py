"""Written intermediate tables and connected components."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.session import work_path
from firmlens.sources.tables import table_path


def corpus_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """A text table (documents, pages, benchmark) of the source folder."""
    return spark.read.parquet(table_path(source, name))


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh location in the cluster's shared work folder."""
    return work_path(spark, "llm", f"{label}-{uuid.uuid4().hex}")


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as a Parquet table in the shared work folder and read back.

    This cuts the lineage: whatever an executor held can be read again after
    the executor is lost, and later steps do not repeat the work.
    """
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_ids(rows: DataFrame, key: str, name: str) -> DataFrame:
    """``rows`` with a number ``name`` of their own that rises with ``key``; rows without a key come first.

    Keys that are there and differ serve as they are. Otherwise rows with one key have to
    be told apart, and all rows are numbered and written once.
    """
    unclear = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where((F.col("n") > 1) | F.col(key).isNull())
    if unclear.isEmpty():
        return rows.withColumn(name, F.col(key).cast("long"))
    numbered = rows.repartitionByRange(key).sortWithinPartitions(key, "text").withColumn(name, F.monotonically_increasing_id())
    return written(numbered, "numbered-rows")


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every node of ``links`` (a long, b long).

    Alternates the large-star and small-star steps until the links no longer
    change; then each node points at the smallest node of its component. A
    node's neighbours are never gathered: minima are aggregated map-side first
    and joined back. Returns node, root (roots included, each node once).
    """
    pairs = links.where(F.col("a") != F.col("b"))
    edges = written(pairs.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links")
    state = _fingerprint(edges)
    while state[0]:
        both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        low = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("low"))
        large = both.join(low, "node").where(F.col("root") > F.col("node")).select(F.col("root").alias("node"), F.col("low").alias("root"))
        large = large.where(F.col("node") != F.col("root")).distinct()
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(low, "node").select(F.explode(F.array(F.struct("node", F.col("low").alias("root")), F.struct(F.col("root").alias("node"), F.col("low").alias("root")))).alias("e"))
        edges = written(small.select("e.*").where(F.col("node") != F.col("root")).distinct(), "links")
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    return edges.union(edges.select(F.col("root").alias("node"), "root").distinct())


def _fingerprint(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
    return row[0], int(row[1] or 0)
