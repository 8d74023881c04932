"""Typed tables on Parquet: read with the declared schema, write partitioned.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of files).
Reading always applies the declared schema, so partition values such as
``'007'`` or accented names come back exactly as written and columns keep the
declared order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curata.schemas import PARTITION_COLUMNS, SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema and column order."""
    schema = schema or SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(root, name))
    return df.select(*[F.col(f.name) for f in schema.fields])


def read_tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast a batch to the declared schema.

    A column the schema does not declare is an error that names it; a declared
    column missing from the batch is filled with typed NULLs.
    """
    declared = {f.name for f in schema.fields}
    unknown = [c for c in df.columns if c not in declared]
    if unknown:
        raise ValueError(f"unknown column(s) not in the declared schema: {', '.join(unknown)}")
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def write_table(
    df: DataFrame,
    root: str,
    name: str,
    mode: str = "overwrite",
    schema: StructType | None = None,
    partition_by: str | None | bool = True,
) -> str:
    """Write a batch as table ``name``: conform, then partition as declared.

    An empty-string partition value is rejected, because Parquet partition
    folders cannot tell it apart from NULL.
    """
    schema = schema or SCHEMAS[name]
    part = PARTITION_COLUMNS.get(name) if partition_by is True else (partition_by or None)
    out = conform(df, schema)
    if part is not None:
        guard = F.when(
            F.col(part).cast("string") == F.lit(""),
            F.raise_error(F.lit(f"empty string in partition column {part} of {name}")),
        ).otherwise(F.col(part))
        out = out.withColumn(part, guard.cast(schema[part].dataType))
    path = table_path(root, name)
    if part is not None:
        # adaptive execution writes few files per partition value and splits
        # a hot value over several tasks
        out = out.hint("rebalance", part)
    writer = out.write.mode(mode)
    if part is not None:
        writer = writer.partitionBy(part)
    writer.parquet(path)
    return path


def register_views(tables: dict[str, DataFrame], prefix: str = "") -> list[str]:
    """Expose frames to SQL as temporary views named ``<prefix><name>``."""
    names = []
    for name, df in tables.items():
        view = f"{prefix}{name}"
        df.createOrReplaceTempView(view)
        names.append(view)
    return names
