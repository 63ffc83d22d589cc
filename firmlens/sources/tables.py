"""Reading the firm's tables from a source.

A source is either a folder holding one Parquet table per name
(``<name>.parquet``, a file or a folder of part files) or a database of the
session catalog, written ``catalog:<database>``. Tables are always read with
their declared schema (catalog tables are checked and cast to it), so the
scan can push filters and prune columns.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmlens.schemas import PLAN_TABLE, TABLE_SCHEMAS

log = logging.getLogger(__name__)


def table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


CATALOG_PREFIX = "catalog:"


def _catalog_database(source: str) -> str | None:
    return source[len(CATALOG_PREFIX):] if source.startswith(CATALOG_PREFIX) else None


def read_table(spark: SparkSession, source: str, name: str, schema: StructType | None = None) -> DataFrame:
    """One table of the source, by its declared schema unless another is given."""
    database = _catalog_database(source)
    schema = schema or TABLE_SCHEMAS[name]
    if database is None:
        return spark.read.schema(schema).parquet(table_path(source, name))
    table = spark.table(f"`{database}`.`{name}`")
    missing = [f.name for f in schema.fields if f.name not in table.columns]
    if missing:
        raise ValueError(f"{database}.{name} lacks columns {missing}")
    return table.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """Lazy access to the tables of one source: ``Tables(spark, src).timesheets``."""

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        self.source = source

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.source, name)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def discover_tables(spark: SparkSession, source: str, exclude: tuple[str, ...] = (PLAN_TABLE,)) -> list[str]:
    """Names of the declared tables stored in the source, in declared order.

    Raises FileNotFoundError when the source itself is missing. Files that are
    not tables of the firm's schema are not part of this source's data set.
    """
    database = _catalog_database(source)
    if database is not None:
        if not spark.catalog.databaseExists(database):
            raise FileNotFoundError(f"source not found: {source}")
        stored = {t.name for t in spark.catalog.listTables(database)}
    else:
        fs, jpath = _hadoop_fs(spark, source)
        if not fs.exists(jpath):
            raise FileNotFoundError(f"source not found: {source}")
        stored = set()
        for status in fs.listStatus(jpath):
            name = status.getPath().getName()
            if name.endswith(".parquet"):
                stored.add(name[: -len(".parquet")])
    found = [name for name in TABLE_SCHEMAS if name in stored and name not in exclude]
    if not found:
        raise FileNotFoundError(f"source holds none of the firm's tables: {source}")
    return found


def read_tables(spark: SparkSession, source: str, exclude: tuple[str, ...] = (PLAN_TABLE,)) -> dict[str, DataFrame]:
    """Every discovered table of the source, read with its declared schema."""
    return {name: read_table(spark, source, name) for name in discover_tables(spark, source, exclude)}


def source_table_scan(spark: SparkSession, source: str) -> DataFrame:
    """Shape of every table of the source except the plan documents.

    One row per table: TableName, ColumnCount, RowCount. Counts are computed
    by one distributed aggregate per table, combined with unionByName; an
    empty table is kept with RowCount 0 and logged as a warning.
    """
    frames = []
    for name, df in read_tables(spark, source).items():
        frames.append(
            df.agg(F.count(F.lit(1)).alias("RowCount")).select(
                F.lit(name).alias("TableName"),
                F.lit(len(df.columns)).cast("int").alias("ColumnCount"),
                F.col("RowCount"),
            )
        )
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def warn_empty_tables(scan: DataFrame) -> list[str]:
    """Log and return the names of tables reported with no rows."""
    empty = [row.TableName for row in scan.where(F.col("RowCount") == 0).select("TableName").collect()]
    for name in empty:
        log.warning("table %s is empty", name)
    return empty
