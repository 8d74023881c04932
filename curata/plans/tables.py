"""Typed table jobs: create the dataset tables, scan them, export them as JSON."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.schemas import DATASET_TABLES, PARTITION_COLUMNS, SCHEMAS
from curata.session import run_dir
from curata.sources.jsonl import export_json
from curata.sources.tables import read_table, register_views, write_table

JSON_TABLES = ("licenses", "sensors", "dataset_info")


def create_tables(spark: SparkSession, batches: dict, root: str) -> dict:
    """Write each batch (name -> DataFrame) as a typed table under ``root``.

    Each batch is cast to the declared types (an unknown column fails the
    batch, naming it; a missing declared column becomes typed NULLs) and
    written partitioned as declared.  Writing again replaces a table.
    Returns the tables read back with their declared schemas.
    """
    for name, batch in batches.items():
        write_table(batch, root, name)
    return {name: read_table(spark, root, name) for name in batches}


def partition_counts(tables: dict) -> DataFrame:
    """Rows per table and partition value (NULL for unpartitioned tables)."""
    parts = []
    for name, df in tables.items():
        part = PARTITION_COLUMNS.get(name)
        value = F.col(part).cast("string") if part else F.lit(None).cast("string")
        parts.append(
            df.groupBy(value.alias("partition_value"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(name).alias("table_name"), "partition_value", "n_rows")
        )
    return reduce(DataFrame.unionByName, parts)


def create_typed_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the dataset tables as typed, partitioned tables, read them back and
    count rows per table and partition."""
    out = out or run_dir(spark, "create_typed_tables")
    batches = {name: spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet") for name in DATASET_TABLES}
    return partition_counts(create_tables(spark, batches, out))


def scan_tables(spark: SparkSession, root: str, names=DATASET_TABLES, register: bool = False) -> dict:
    """Read tables with their declared schemas; register SQL views on request."""
    tables = {name: read_table(spark, root, name) for name in names}
    if register:
        register_views(tables)
    return tables


def scan_typed_tables(spark: SparkSession, root: str, register: bool = False) -> DataFrame:
    """Rows and top-level columns of each dataset table read with its declared schema."""
    tables = scan_tables(spark, root, register=register)
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(len(SCHEMAS[name].fields)).alias("n_columns")
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def export_json_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write licenses, sensors and dataset_info as JSON Lines; return the lines written.

    The returned frame reads the written files back, one row per line:
    table_name, line.
    """
    out = out or run_dir(spark, "export_json_lines")
    written = export_json({name: read_table(spark, root, name) for name in JSON_TABLES}, out)
    parts = [spark.read.text(path).select(F.lit(name).alias("table_name"), F.col("value").alias("line")) for name, path in written.items()]
    return reduce(DataFrame.unionByName, parts)
