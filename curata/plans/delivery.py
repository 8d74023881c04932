"""Importing a delivered batch of assets with their annotations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.operators.ids import check_ids, column_max, number_rows
from curata.sources.steps import run_once
from curata.sources.tables import conform, read_table, write_table
from curata.schemas import SCHEMAS


def match_assets(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """What each delivered asset becomes: local_asset_id, uri, status, asset_id.

    ``known``: its media is registered, under the lowest id that has it.
    ``new``: it gets the next free id, one per URI.  ``rejected``: its rows name
    no media, or several.  Local ids say nothing about stored ones.
    """
    stated = delivered.where("asset_id IS NOT NULL").groupBy(F.col("asset_id").alias("local_asset_id")).agg(
        F.min("uri").alias("uri"), (F.every(F.col("uri").isNotNull()) & (F.min("uri") == F.max("uri"))).alias("clear")
    )
    stated = stated.select("local_asset_id", F.when(F.col("clear"), F.col("uri")).alias("uri"))
    known = stored.where("uri IS NOT NULL AND asset_id IS NOT NULL").groupBy("uri").agg(F.min("asset_id").alias("known_id"))
    fresh = stated.select("uri").dropna().distinct().join(known, "uri", "left_anti")
    fresh = number_rows(fresh, [F.col("uri")], column_max(stored, "asset_id") + 1, "new_id")
    check_ids(fresh, "new_id")
    status = F.when(F.col("uri").isNull(), "rejected").when(F.col("known_id").isNotNull(), "known").otherwise("new")
    matched = stated.join(known, "uri", "left").join(fresh, "uri", "left")
    return matched.select("local_asset_id", "uri", status.alias("status"), F.coalesce("known_id", "new_id").alias("asset_id"))


def import_delivery(spark: SparkSession, assets: DataFrame, annotations: DataFrame, store: str, out: str) -> DataFrame:
    """Add delivered ``assets`` and ``annotations`` to the tables under ``store``.

    Media that the store already has keep their ids; new ones are numbered after
    the largest id, and annotations follow their assets.  Rejected assets (see
    :func:`match_assets`), rows without an id and annotations that belong to
    neither a known nor a new asset go to ``<out>/quarantine``.

    The ids are settled once, under ``out``, before any table changes, and
    each table then takes only rows that it still lacks.  So the import can be stopped
    anywhere and called again with the same ``out``, and it is complete when its
    report is there; further calls return the report and change nothing.

    Returns one row per delivered id: local_asset_id, uri, status, asset_id
    and n_annotations (its different delivered rows).
    """
    out = out.rstrip("/")

    def carry_out() -> DataFrame:
        ids = run_once(spark, f"{out}/ids", lambda: match_assets(assets, read_table(spark, store, "assets")))
        taken = ids.where("asset_id IS NOT NULL").select("local_asset_id", F.col("asset_id").alias("stored_id"))
        labels = conform(annotations, SCHEMAS["annotations"]).distinct()

        new = ids.where("status = 'new'").select("local_asset_id", F.col("asset_id").alias("stored_id"))
        rows = conform(assets, SCHEMAS["assets"]).join(new, F.col("asset_id") == F.col("local_asset_id"))
        columns = SCHEMAS["assets"].fieldNames()
        rows = rows.groupBy("stored_id").agg(F.min(F.struct(*columns)).alias("row")).select("stored_id", "row.*")
        lacking = rows.join(read_table(spark, store, "assets").select(F.col("asset_id").alias("stored_id")), "stored_id", "left_anti")
        write_table(lacking.withColumn("asset_id", F.col("stored_id")).drop("stored_id"), store, "assets", mode="append")

        moved = labels.join(taken, labels["asset_id"] == taken["local_asset_id"]).withColumn("asset_id", F.col("stored_id"))
        present = read_table(spark, store, "annotations").join(taken, F.col("asset_id") == F.col("stored_id"), "left_semi")
        write_table(moved.select(*labels.columns).subtract(present), store, "annotations", mode="append")

        accepted = taken.select(F.col("local_asset_id").alias("asset_id"))
        for name, delivered in (("assets", assets), ("annotations", annotations)):
            run_once(spark, f"{out}/quarantine/{name}", lambda: delivered.join(accepted, "asset_id", "left_anti"))

        counts = labels.groupBy(F.col("asset_id").alias("local_asset_id")).agg(F.count("*").alias("n_annotations"))
        return ids.join(counts, "local_asset_id", "left").fillna(0, ["n_annotations"])

    return run_once(spark, f"{out}/report", carry_out)
