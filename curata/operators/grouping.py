"""Grouping a column into sorted lists per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_collect(df: DataFrame, keys: list[str], column: str, count_name: str = "count", distinct: bool = False) -> DataFrame:
    """Per key (a NULL key is a group): the ascending list of ``column`` and its size.

    The list keeps the column's name; NULL values are skipped by both the
    list and the count.  With ``distinct`` repeated values are removed
    first, which Spark does with a partial aggregation before the shuffle.
    Each group becomes one row, so the largest group bounds the row size;
    for unbounded groups keep the ungrouped ``(keys, column)`` table instead.
    """
    source = df.select(*keys, column)
    if distinct:
        source = source.where(F.col(column).isNotNull()).distinct()
    return source.groupBy(*keys).agg(
        F.sort_array(F.collect_list(column)).alias(column),
        F.count(column).alias(count_name),
    )
