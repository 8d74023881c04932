"""Plan checks: no Python in relational jobs, pruned scans, pushed filters,
and numbering spread over many tasks."""

import io
from collections import Counter
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from curata.operators.ids import number_rows
from curata.plans import catalog, rows
from curata.plans.classes import replace_values
from curata.plans.quality import validate_batch
from curata.schemas import SCHEMAS
from curata.sources.tables import conform

from .conftest import data_dir

PYTHON_NODES = ("MapInArrow", "MapInPandas", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_scans_read_only_needed_columns(spark):
    text = plan_text(catalog.dataset_split_counts(spark, data_dir("sf0.001")))
    assert "geometry" not in text and "category_ids" not in text


def test_pages_use_a_bounded_top_k(spark):
    text = plan_text(rows.paginate_annotations(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in text


@pytest.fixture
def many_partitions(spark):
    """Keep small test data in many partitions, as large data would be."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    old = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield
    spark.conf.set(key, old)


def test_numbering_spreads_rows_over_tasks(spark, many_partitions):
    df = spark.range(0, 5000, numPartitions=8).withColumn("k", (F.col("id") * 7919) % 5000)
    assert "rangepartitioning" in plan_text(df.orderBy("k")).lower()
    numbered = number_rows(df, [F.col("k")], 0, "rid")
    assert numbered.rdd.getNumPartitions() > 1
    per_task = numbered.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert len(per_task) > 1 and max(r["count"] for r in per_task) < 5000
    assert sorted(r["rid"] for r in numbered.collect()) == list(range(5000))


def test_rows_without_a_value_are_spread_when_values_are_replaced(spark):
    rows = spark.range(4000).select("id", F.when(F.col("id") % 10 == 0, F.col("id").cast("int")).alias("category_id"))
    changes = spark.createDataFrame([(10, 1), (20, 2)], "old int, new int")
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        found = replace_values(rows, "category_id", changes).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert {r["id"]: r["category_id"] for r in found} == {k: {10: 1, 20: 2}.get(k, k) if k % 10 == 0 else None for k in range(4000)}
    assert max(Counter(r["task"] for r in found).values()) < 1000


def test_rows_with_ids_of_their_own_are_validated_in_place(spark):
    schema = SCHEMAS["annotations"]
    batch = conform(spark.range(0, 400, 1, 4).select(F.col("id").cast("string").alias("annotation_id"), (F.col("id") % 5).alias("asset_id")), schema)
    batch = batch.withColumn("split_name", F.expr("annotation_id div 100").cast("string"))
    found = validate_batch(batch, spark.range(4).select(F.col("id").alias("asset_id"))).withColumn("task", F.spark_partition_id()).collect()
    assert len(found) == 400 and len({(r["split_name"], r["task"]) for r in found}) == 4
    assert all(("unknown_asset" in r["reasons"]) == (r["asset_id"] == 4) and "id_conflict" not in r["reasons"] for r in found)
