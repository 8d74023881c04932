"""Key checks and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, keys) -> DataFrame:
    """Key values held by two or more rows, with their row counts.

    NULL equals NULL: rows with a NULL key form one group.  Counting is a
    partial aggregation, so a hot key costs one row per task in the shuffle.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def has_duplicates(df: DataFrame, keys) -> bool:
    """Stops at the first repeated key found."""
    return not duplicate_keys(df, keys).isEmpty()


def dedup_by_key(df: DataFrame, keys: list[str], order_by: list | None = None) -> DataFrame:
    """One whole row per key value (NULL keys form one group).

    Without an order the survivor is any row of the group, chosen by an
    aggregation with map-side combining, so a hot key never sits in one task.
    With ``order_by`` the first row in that order survives; the top-1 filter
    lets Spark cut each group to one row before the shuffle.
    """
    if not order_by:
        return df.dropDuplicates(keys)
    rn = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rn", rn).where(F.col("_rn") == 1).drop("_rn")
