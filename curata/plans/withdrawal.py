"""Taking data out of the store when its license is withdrawn."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.plans.export import TREE_KEYS
from curata.session import run_dir
from curata.sources.tables import read_tables, write_table

MASK_URI = "geometry.file_ref.uri"


def _only_removed(rows: DataFrame, key: str) -> DataFrame:
    """Non-NULL values of ``key`` held by rows marked ``removed`` and by no other."""
    held = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.every("removed").alias("gone"))
    return held.where("gone").select(key)


def _mark(rows: DataFrame, gone: DataFrame, key: str) -> DataFrame:
    """Add ``removed``: whether the row's ``key`` is one of the (distinct) keys in ``gone``."""
    marked = rows.join(gone.select(F.col(key).alias("_gone")), F.col(key) == F.col("_gone"), "left")
    return marked.withColumn("removed", F.col("_gone").isNotNull()).drop("_gone")


def mark_license(tables: dict[str, DataFrame], license_id: int) -> dict[str, DataFrame]:
    """The four tables that hold licensed data, each with a column ``removed``.

    A license takes its datasets with it, under all rows of their names, and
    their assets.  Annotations go when no asset of theirs is left, stored
    objects when rows that go name them and no row that stays does.
    """
    licensed = F.coalesce(F.col("license_id") == license_id, F.lit(False))
    datasets = tables["dataset_info"]
    names = datasets.where(licensed).select("data_name").dropna().distinct()
    datasets = _mark(datasets, names, "data_name").withColumn("removed", F.col("removed") | licensed)
    assets = _mark(tables["assets"], names, "data_name")
    annotations = _mark(tables["annotations"], _only_removed(assets, "asset_id"), "asset_id")
    named = assets.select("uri", "removed").union(annotations.select(MASK_URI, "removed"))
    media = _mark(tables["media_objects"], _only_removed(named, "uri"), "uri")
    return {"dataset_info": datasets, "assets": assets, "annotations": annotations, "media_objects": media}


def withdraw_license(spark: SparkSession, root: str, license_id: int = 8, out: str | None = None) -> DataFrame:
    """Remove everything held under a license, and nothing that other data still uses.

    The tables without the removed rows are written under ``out``; the source
    tables stay as they are.  Returns one row per table and key of removed rows:
    table_name, key_value (as text; NULL is a key of its own) and n_rows.
    """
    out = out or run_dir(spark, "withdraw_license")
    marked = mark_license(read_tables(spark, root, ("dataset_info", "assets", "annotations", "media_objects")), license_id)
    for name, rows in marked.items():
        write_table(rows.where(~F.col("removed")).drop("removed"), out, name)
    keys = {**TREE_KEYS, "dataset_info": "dataset_id", "media_objects": "uri"}
    removed = [
        rows.where("removed").groupBy(F.col(keys[name]).cast("string").alias("key_value")).agg(F.count("*").alias("n_rows")).select(F.lit(name).alias("table_name"), "key_value", "n_rows")
        for name, rows in marked.items()
    ]
    return reduce(DataFrame.union, removed)
