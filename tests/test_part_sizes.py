"""Jobs over single time entries deal them into more parts as the feed grows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from firmlens.operators import common
from firmlens.plans import projects, quality


@pytest.mark.parametrize("job", [projects.project_status, projects.project_status_refresh], ids=lambda job: job.__name__)
def test_running_totals_are_dealt_too(spark, root, monkeypatch, job):
    dealt, repartition = [], DataFrame.repartition
    monkeypatch.setattr(common, "_ROWS_PER_TASK", 500)
    monkeypatch.setattr(DataFrame, "repartition", lambda rows, *keys: dealt.append(keys) or repartition(rows, *keys))
    job(spark, str(root / "sf0.001")).count()
    assert any(isinstance(parts, int) and parts > 1 and keys == ["DeliverableID"] for parts, *keys in dealt)


def test_a_part_holds_less_than_half_a_million_rows(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        parts = common.dealt(spark.range(2_000_000), "id").groupBy(F.spark_partition_id()).count()
        assert max(row["count"] for row in parts.collect()) < 500_000
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
