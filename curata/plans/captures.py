"""Captures of one scene by several sensors, and the split that an asset belongs to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.operators.groups import linked_groups
from curata.operators.nearest import pair_nearest
from curata.plans.classes import normal_name
from curata.session import run_dir
from curata.sources.tables import read_table, write_table

#: Split labels that count, the one that wins a tie last.
SPLITS = ("train", "val", "test")


def pair_pointclouds_with_images(spark: SparkSession, root: str) -> DataFrame:
    """Every point cloud with the image of its dataset captured nearest in time.

    Assets without id, dataset name or capture time take no part.  One image may
    serve several point clouds; ``image_id`` and ``image_timestamp`` are NULL
    where the dataset has no image.
    """
    captures = read_table(spark, root, "assets").select("asset_id", "data_name", "timestamp", F.lower("source_type").alias("kind"))
    captures = captures.dropna(subset=["asset_id", "data_name", "timestamp"])
    clouds = captures.where("kind = 'pointcloud'").drop("kind").distinct()
    paired = pair_nearest(clouds, captures.where("kind = 'image'"), "data_name", "timestamp", "asset_id")
    return paired.select(
        "asset_id", "data_name", "timestamp", F.col("nearest_asset_id").alias("image_id"), F.col("nearest_timestamp").alias("image_timestamp")
    )


def settle_asset_splits(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Give every asset one split, the same for assets that share stored media.

    Without this an image that was annotated for training and for testing leaks from one to the other.
    Assets that share a uri, directly or through others, get the label that most of their
    annotations carry (``valid`` is ``val``; case and outer white space don't
    matter); in a tie test goes before val and val before train.  Without any such label it is ``undef``.
    ``annotations`` is written with these labels as a table under ``out``;
    annotations of no known asset keep theirs.  Settling the result again changes nothing.

    Returns one row per asset id: asset_id, split_name and n_relabelled, its
    annotations that held another label before.
    """
    assets, annotations = read_table(spark, root, "assets"), read_table(spark, root, "annotations")
    out = out or run_dir(spark, "settle_asset_splits")
    ids = assets.select("asset_id").dropna().distinct()
    groups = ids.join(linked_groups(assets, "asset_id", "uri"), "asset_id", "left").select("asset_id", F.coalesce("kept", "asset_id").alias("group"))

    # One row per asset and stored label, whatever the number of annotations.
    stored = annotations.groupBy("asset_id", "split_name").agg(F.count("*").alias("n")).join(groups, "asset_id")
    label = normal_name(F.col("split_name"))
    label = F.when(label == "valid", "val").otherwise(label)
    votes = stored.select("group", "n", label.alias("label")).where(F.col("label").isin(*SPLITS)).groupBy("group", "label").agg(F.sum("n").alias("n"))
    place = F.array_position(F.array(*map(F.lit, SPLITS)), F.col("label"))
    winners = votes.groupBy("group").agg(F.max(F.struct("n", place.alias("place"), "label")).getField("label").alias("winner"))
    settled = groups.join(winners, "group", "left").select("asset_id", F.coalesce("winner", F.lit("undef")).alias("settled"))

    relabelled = annotations.join(settled, "asset_id", "left").withColumn("split_name", F.coalesce("settled", "split_name"))
    write_table(relabelled.select(*annotations.columns), out, "annotations")

    changed = F.when(~F.col("split_name").eqNullSafe(F.col("settled")), F.col("n")).otherwise(0)
    counts = stored.join(settled, "asset_id").groupBy("asset_id").agg(F.sum(changed).alias("n_relabelled"))
    return settled.join(counts, "asset_id", "left").select(
        "asset_id", F.col("settled").alias("split_name"), F.coalesce("n_relabelled", F.lit(0)).alias("n_relabelled")
    )
