"""NULL profiling and pruning of nested tables.

* ``null_profile``      non-NULL count of every leaf, in one aggregation
* ``leaf_counts``       the same counts brought to the driver (one row)
* ``drop_null_fields``  drop every leaf that is NULL in all rows, at any depth
* ``has_nulls``         does a column or nested path hold a NULL?

A leaf inside a NULL struct counts as NULL.  NaN, ``''`` and empty arrays are
values.  All counts are partial aggregates, so a hot value or a huge table never
lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curata.functions.paths import leaf_paths, path_col, path_text


def _count_exprs(paths: list[tuple]) -> list[Column]:
    return [F.count(path_col(p)).alias(f"_nn{i}") for i, p in enumerate(paths)]


def null_profile(df: DataFrame, group_by: list[str] | None = None) -> DataFrame:
    """One row per leaf (and group): ``[group..., path, non_null, n_rows]``.

    Computed in a single aggregation over ``df`` and then unpivoted inside the
    same plan, so no data reaches the driver.
    """
    paths = leaf_paths(df.schema)
    group_by = list(group_by or [])
    aggs = [F.count(F.lit(1)).alias("_n_rows")] + _count_exprs(paths)
    agg = df.groupBy(*group_by).agg(*aggs) if group_by else df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(F.lit(path_text(p)).alias("path"), F.col(f"_nn{i}").cast("bigint").alias("non_null"))
            for i, p in enumerate(paths)
        ]
    )
    return agg.select(
        *[F.col(g) for g in group_by],
        F.inline(entries),
        F.col("_n_rows").cast("bigint").alias("n_rows"),
    )


def leaf_counts(
    df: DataFrame, extra: dict[str, Column] | None = None, paths: list[tuple] | None = None
) -> tuple[int, dict[tuple, int], dict]:
    """``(n_rows, {leaf path: non-NULL count}, {name: extra aggregate})`` in one action.

    ``paths`` limits the profiled leaves (default: all of them).
    """
    paths = leaf_paths(df.schema) if paths is None else paths
    extra = extra or {}
    row = df.agg(
        F.count(F.lit(1)).alias("_n_rows"),
        *_count_exprs(paths),
        *[expr.alias(f"_x_{name}") for name, expr in extra.items()],
    ).collect()[0]
    counts = {p: int(row[f"_nn{i}"]) for i, p in enumerate(paths)}
    extras = {name: row[f"_x_{name}"] for name in extra}
    return int(row["_n_rows"]), counts, extras


def _prune_struct(col: Column, dtype: StructType, prefix: tuple, keep: set) -> Column | None:
    """Rebuild ``col`` with only kept leaves; None when nothing is kept.

    A NULL struct stays NULL instead of becoming a struct of NULLs.
    """
    parts = []
    for field in dtype.fields:
        path = prefix + (field.name,)
        child = col.getField(field.name)
        if isinstance(field.dataType, StructType):
            sub = _prune_struct(child, field.dataType, path, keep)
            if sub is not None:
                parts.append(sub.alias(field.name))
        elif path in keep:
            parts.append(child.alias(field.name))
    if not parts:
        return None
    return F.when(col.isNull(), F.lit(None)).otherwise(F.struct(*parts))


def pruned_columns(schema: StructType, keep: set) -> list[Column]:
    """Projection that keeps only the leaves in ``keep`` (structs rebuilt)."""
    cols = []
    for field in schema.fields:
        top = F.col(f"`{field.name.replace('`', '``')}`")
        if isinstance(field.dataType, StructType):
            sub = _prune_struct(top, field.dataType, (field.name,), keep)
            if sub is not None:
                cols.append(sub.alias(field.name))
        elif (field.name,) in keep:
            cols.append(top)
    return cols


def kept_leaves(n_rows: int, counts: dict[tuple, int]) -> set:
    """Leaves to keep: all of them for an empty table, else those with a value."""
    if n_rows == 0:
        return set(counts)
    return {p for p, n in counts.items() if n > 0}


def drop_null_fields(df: DataFrame, counts: tuple[int, dict[tuple, int]] | None = None) -> DataFrame:
    """Drop every leaf that is NULL in all rows of ``df``, at any struct depth.

    A struct whose leaves all go is dropped too.  Rows, row count and field
    order are kept.  An empty input keeps its schema.  Runs one aggregation
    unless ``counts`` (``(n_rows, leaf counts)``) are supplied.
    """
    if counts is None:
        n_rows, leaf_nn, _ = leaf_counts(df)
    else:
        n_rows, leaf_nn = counts
    keep = kept_leaves(n_rows, leaf_nn)
    return df.select(*pruned_columns(df.schema, keep))


def null_rows(df: DataFrame, path: tuple | str) -> DataFrame:
    """Rows where ``path`` is NULL (a NULL struct above it counts)."""
    if isinstance(path, str):
        path = tuple(path.split("."))
    return df.filter(path_col(path).isNull())


def has_nulls(df: DataFrame, path: tuple | str) -> bool:
    """Stops at the first NULL found."""
    return not null_rows(df, path).isEmpty()


def null_flags(df: DataFrame, paths: list[tuple]) -> DataFrame:
    """One row ``(column_path, has_null)`` per path, from a single aggregation."""
    aggs = [F.max(path_col(p).isNull()).alias(f"_h{i}") for i, p in enumerate(paths)]
    agg = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(F.lit(path_text(p)).alias("column_path"), F.coalesce(F.col(f"_h{i}"), F.lit(False)).alias("has_null"))
            for i, p in enumerate(paths)
        ]
    )
    return agg.select(F.inline(entries))
