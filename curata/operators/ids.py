"""Gapless row numbering and id bookkeeping.

``number_rows`` gives rows the ids ``start, start+1, ...`` in a chosen order
without sending all rows through one task: a range-partitioned sort spreads the
rows over tasks, each row is tagged with its partition and its place in it, the
tagged result is checkpointed (so sampled range boundaries cannot change), and
per-partition counts become offsets.  Only one row per partition is gathered,
which is a size bound that does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curata.session import cut_lineage

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def column_max(df: DataFrame, column: str, default: int = -1) -> int:
    """Largest non-NULL value of ``column`` as an integer, ``default`` if none."""
    value = df.agg(F.max(F.col(column)).cast("long").alias("m")).collect()[0]["m"]
    return default if value is None else int(value)


def max_id_frame(df: DataFrame, column: str, default: int = -1, name: str = "max_asset_id") -> DataFrame:
    """One-row frame holding the largest non-NULL value, or ``default``."""
    return df.agg(F.coalesce(F.max(F.col(column)).cast("bigint"), F.lit(default).cast("bigint")).alias(name))


def number_rows(df: DataFrame, order_by: list, start: int | Column = 0, id_col: str = "row_id") -> DataFrame:
    """Add ``id_col`` = start, start+1, ... following ``order_by``.

    Ties in ``order_by`` are numbered in an arbitrary but fixed order; every
    row gets exactly one id and ids are gapless.  ``start`` may be a literal
    or a column (for instance from a one-row frame joined in beforehand).
    """
    tagged = df.orderBy(*order_by).withColumn("_mid", F.monotonically_increasing_id())
    tagged = cut_lineage(tagged)
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    idx = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    counts = tagged.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_c"))
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_p", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = tagged.join(F.broadcast(offsets), part == F.col("_p"))
    return numbered.withColumn(id_col, (start_col + F.col("_off") + idx).cast("bigint")).drop("_mid", "_p", "_off")


def assign_ids(df: DataFrame, start_id: int, order_by: list, id_col: str = "asset_id") -> DataFrame:
    """Set ``id_col`` to ``start_id + 1, start_id + 2, ...`` in ``order_by`` order.

    ``start_id`` is the last id in use (``column_max`` of the table, -1 for
    an empty one); an existing ``id_col`` is replaced.  Ids are always BIGINT.
    """
    base = df.drop(id_col) if id_col in df.columns else df
    return number_rows(base, order_by, start_id + 1, id_col)


def check_ids(df: DataFrame, id_col: str) -> None:
    """Fail unless ``id_col`` is non-NULL and unique."""
    bad = df.groupBy(id_col).agg(F.count(F.lit(1)).alias("_n")).where(F.col(id_col).isNull() | (F.col("_n") > 1))
    if not bad.isEmpty():
        raise ValueError(f"ids in {id_col} are NULL or repeated")
