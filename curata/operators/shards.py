"""Dealing rows to tasks by the work they stand for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curata.session import cut_lineage


def deal_evenly(rows: DataFrame, size: str, order_by: list[str], most: int, least_parts: int = 1) -> DataFrame:
    """Repartition rows so that all partitions hold about the same sum of ``size``.

    There are ``least_parts`` partitions, or more if one would hold over ``most``.
    Neighbours in ``order_by`` stay together, and no partition exceeds its
    share by more than one row.  The rows are sorted over all tasks; only one sum per task is
    needed to know where each row starts in the whole.  A NULL or negative size counts as 0.
    """
    amount = F.greatest(F.coalesce(F.col(size), F.lit(0)), F.lit(0)).cast("long")
    placed = rows.orderBy(*order_by).withColumn("_task", F.spark_partition_id()).withColumn("_place", F.monotonically_increasing_id())
    placed = cut_lineage(placed.withColumn("_amount", amount))
    sums = placed.groupBy("_task").agg(F.sum("_amount").alias("_sum"))
    total = sums.agg(F.sum("_sum")).first()[0] or 0
    parts = max(1, least_parts, -(-total // most))
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("_task", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    earlier = F.coalesce(F.sum("_amount").over(Window.partitionBy("_task").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    part = F.least(F.floor((F.col("_start") + F.col("_earlier")) * parts / max(total, 1)), F.lit(parts - 1)).cast("int")
    # One row per task of the sort: small whatever the number of rows.
    dealt = placed.withColumn("_earlier", earlier).join(F.broadcast(starts), "_task")
    return dealt.repartitionById(parts, part).select(*rows.columns)
