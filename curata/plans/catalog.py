"""Reports over datasets, assets, annotations and label classes.

All are aggregations with map-side partial aggregation, so a hot dataset (a
quarter of all assets) or a hot class (a tenth of all annotations) is combined
inside each task before the shuffle.  Joins to the small reference tables are
left to the planner, which broadcasts them when their measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curata.operators.grouping import group_collect
from curata.functions.times import utc_month_start
from curata.session import run_dir
from curata.plans.classes import normal_name
from curata.sources.tables import read_table, write_table


def _asset_names(assets: DataFrame) -> DataFrame:
    """Distinct (asset_id, data_name) pairs, so repeated asset rows never multiply."""
    return assets.where(F.col("asset_id").isNotNull()).select("asset_id", "data_name").distinct()


def annotations_with_dataset(annotations: DataFrame, assets: DataFrame) -> DataFrame:
    """Annotations joined to their asset's dataset name; unknown assets left out."""
    return annotations.join(_asset_names(assets), "asset_id")


def annotation_type_mix_per_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset name, annotation rows per annotation type and their share."""
    ann = read_table(spark, root, "annotations").select("asset_id", "annotation_type")
    joined = annotations_with_dataset(ann, read_table(spark, root, "assets"))
    counts = joined.groupBy("data_name", "annotation_type").agg(F.count(F.lit(1)).alias("n_annotations"))
    total = F.sum("n_annotations").over(Window.partitionBy("data_name"))
    return counts.select(
        "data_name",
        "annotation_type",
        "n_annotations",
        (F.col("n_annotations") / total).cast("double").alias("share"),
    )


def dataset_split_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset name and split label: annotation rows and distinct assets."""
    ann = read_table(spark, root, "annotations").select("asset_id", "split_name")
    joined = annotations_with_dataset(ann, read_table(spark, root, "assets"))
    return joined.groupBy("data_name", "split_name").agg(
        F.count(F.lit(1)).alias("n_annotations"),
        F.countDistinct("asset_id").alias("n_assets"),
    )


def category_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Label classes ranked by annotation rows, with distinct assets and name.

    The rank is a window over the aggregated classes (one row per class id),
    not over annotations.
    """
    ann = read_table(spark, root, "annotations").select("category_id", "asset_id")
    names = read_table(spark, root, "categories").groupBy("category_id").agg(F.min("name").alias("name"))
    counts = ann.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("n_annotations"),
        F.countDistinct("asset_id").alias("n_assets"),
    )
    ranked = counts.join(names, "category_id", "left")
    return ranked.select(
        "category_id",
        "name",
        "n_annotations",
        "n_assets",
        F.rank().over(Window.orderBy(F.desc("n_annotations"))).cast("int").alias("rank"),
    )


def sensor_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor id named in asset sensor lists: distinct assets, known, type."""
    assets = read_table(spark, root, "assets")
    pairs = (
        assets.where(F.col("asset_id").isNotNull())
        .select("asset_id", F.explode("sensor_id").alias("sensor_id"))
        .where(F.col("sensor_id").isNotNull())
        .distinct()
    )
    usage = pairs.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("n_assets"))
    sensors = read_table(spark, root, "sensors").groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("type").alias("_typed"),
        F.min("type").alias("_tmin"),
        F.max("type").alias("_tmax"),
    )
    joined = usage.join(sensors, "sensor_id", "left")
    agree = (F.col("_rows") == F.col("_typed")) & (F.col("_tmin") == F.col("_tmax"))
    return joined.select(
        "sensor_id",
        "n_assets",
        F.col("_rows").isNotNull().alias("known"),
        F.when(agree, F.col("_tmin")).alias("type"),
    )


def _license_choice(licenses: DataFrame) -> DataFrame:
    """Per license_id, the smallest name (NULL last) and its url."""
    best = F.min(F.struct(F.col("name").isNull().alias("a"), "name", F.col("url").isNull().alias("b"), "url"))
    return (
        licenses.where(F.col("license_id").isNotNull())
        .groupBy("license_id")
        .agg(best.alias("_best"))
        .select("license_id", F.col("_best.name").alias("license_name"), F.col("_best.url").alias("license_url"))
    )


def dataset_license_report(spark: SparkSession, root: str) -> DataFrame:
    """Every dataset row with its license name and url, flagging missing ones."""
    info = read_table(spark, root, "dataset_info").select("dataset_id", "data_name", "version", "license_id").distinct()
    lic = _license_choice(read_table(spark, root, "licenses")).withColumn("_known", F.lit(True))
    joined = info.join(lic, "license_id", "left")
    status = (
        F.when(F.col("license_id").isNull(), F.lit("none"))
        .when(F.col("_known").isNull(), F.lit("unknown"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "dataset_id", "data_name", "version", "license_id", "license_name", "license_url", status.alias("license_status")
    )


def dataset_catalog_summary(spark: SparkSession, root: str) -> DataFrame:
    """One overview row per registered dataset: assets, annotations, classes,
    sensors used, and its license name."""
    info = read_table(spark, root, "dataset_info")
    assets = read_table(spark, root, "assets")
    ann = read_table(spark, root, "annotations").select("asset_id", "category_id")
    datasets = (
        info.where(F.col("data_name").isNotNull())
        .groupBy("dataset_id", "data_name")
        .agg(F.min("license_id").alias("_license_id"))
    )
    named = assets.where(F.col("data_name").isNotNull())
    asset_stats = named.groupBy("data_name").agg(F.countDistinct("asset_id").alias("n_assets"))
    sensor_stats = (
        named.select("data_name", F.explode("sensor_id").alias("s"))
        .where(F.col("s").isNotNull())
        .groupBy("data_name")
        .agg(F.countDistinct("s").alias("n_sensors"))
    )
    ann_stats = (
        annotations_with_dataset(ann, named)
        .groupBy("data_name")
        .agg(F.count(F.lit(1)).alias("n_annotations"), F.countDistinct("category_id").alias("n_categories"))
    )
    lic_names = (
        read_table(spark, root, "licenses")
        .where(F.col("license_id").isNotNull())
        .groupBy("license_id")
        .agg(F.min("name").alias("license_name"))
        .withColumnRenamed("license_id", "_license_id")
    )
    out = (
        datasets.join(asset_stats, "data_name", "left")
        .join(ann_stats, "data_name", "left")
        .join(sensor_stats, "data_name", "left")
        .join(lic_names, "_license_id", "left")
    )
    zero = F.lit(0).cast("bigint")
    return out.select(
        "dataset_id",
        "data_name",
        F.coalesce("n_assets", zero).alias("n_assets"),
        F.coalesce("n_annotations", zero).alias("n_annotations"),
        F.coalesce("n_categories", zero).alias("n_categories"),
        F.coalesce("n_sensors", zero).alias("n_sensors"),
        "license_name",
    )


def assets_captured_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Assets per dataset name, source type and UTC capture month."""
    assets = read_table(spark, root, "assets").where(F.col("asset_id").isNotNull())
    month = utc_month_start(F.col("timestamp")).alias("month")
    return assets.groupBy("data_name", "source_type", month).agg(
        F.countDistinct("asset_id").alias("n_assets"),
        F.countDistinct("uri").alias("n_uris"),
    )


def collect_categories_per_asset(spark: SparkSession, root: str) -> DataFrame:
    """Per asset_id (NULL a group of its own): sorted category ids and their count."""
    return group_collect(read_table(spark, root, "annotations"), ["asset_id"], "category_id")


def splits_membership(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (dataset_id, split_name, asset_id) of annotated assets.

    The ungrouped form of the splits table; for very large datasets it is the
    one to keep, since one split of one dataset becomes one array.
    """
    ann = read_table(spark, root, "annotations").select("asset_id", "split_name").where(F.col("asset_id").isNotNull())
    assets = _asset_names(read_table(spark, root, "assets")).where(F.col("data_name").isNotNull())
    info = (
        read_table(spark, root, "dataset_info")
        .select("dataset_id", "data_name")
        .where(F.col("dataset_id").isNotNull() & F.col("data_name").isNotNull())
        .distinct()
    )
    return ann.join(assets, "asset_id").join(info, "data_name").select("dataset_id", "split_name", "asset_id").distinct()


def build_splits_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build and write the splits table, partitioned by dataset_id.

    One row per (dataset_id, split_name): the ascending distinct asset ids
    annotated in that split and their number.  Returns the table read back.
    """
    members = splits_membership(spark, root)
    splits = members.groupBy("dataset_id", "split_name").agg(
        F.array_sort(F.collect_list("asset_id")).alias("asset_ids")
    ).withColumn("count", F.size("asset_ids").cast("int"))
    out = out or run_dir(spark, "build_splits_table")
    write_table(splits, out, "splits")
    return read_table(spark, out, "splits")


def category_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Label classes whose names collide once case and surrounding white space
    are ignored, though their ids differ."""
    cats = read_table(spark, root, "categories").where(F.col("name").isNotNull())
    grouped = cats.groupBy(normal_name(F.col("name")).alias("normal_name")).agg(
        F.array_sort(F.collect_set("category_id")).alias("category_ids"),
        F.array_sort(F.collect_set("name")).alias("names"),
    )
    return grouped.where(F.size("category_ids") >= 2)


def assets_in_several_splits(spark: SparkSession, root: str) -> DataFrame:
    """Assets whose annotations carry more than one split label."""
    ann = read_table(spark, root, "annotations").where(F.col("asset_id").isNotNull() & F.col("split_name").isNotNull())
    grouped = ann.groupBy("asset_id").agg(
        F.array_sort(F.collect_set("split_name")).alias("split_names"),
        F.count(F.lit(1)).alias("n_annotations"),
    )
    return grouped.where(F.size("split_names") >= 2)


def assets_without_annotations(spark: SparkSession, root: str) -> DataFrame:
    """Assets that no annotation row refers to."""
    assets = read_table(spark, root, "assets").where(F.col("asset_id").isNotNull())
    ann_ids = read_table(spark, root, "annotations").select("asset_id").where(F.col("asset_id").isNotNull())
    per_asset = assets.groupBy("asset_id").agg(F.min("data_name").alias("data_name"))
    return per_asset.join(ann_ids, "asset_id", "left_anti")


def split_leakage_by_uri(spark: SparkSession, root: str) -> DataFrame:
    """Stored media whose annotations fall into more than one split label.

    The same uri registered under several asset ids escapes a check by
    asset: its images leak across splits anyway.  One row per uri whose
    annotations (joined through every asset row naming that uri) carry two or
    more distinct non-NULL split labels: uri, asset_ids (ascending distinct),
    split_names (ascending distinct), n_annotations.  The per-uri lists are
    built from distinct (uri, value) pairs, so their size is bounded by the
    assets and labels of one uri, not by its annotation rows.
    """
    pairs = (
        read_table(spark, root, "assets")
        .select("asset_id", "uri")
        .where(F.col("asset_id").isNotNull() & F.col("uri").isNotNull())
        .distinct()
    )
    ann = read_table(spark, root, "annotations").select("asset_id", "split_name").where(F.col("split_name").isNotNull())
    joined = ann.join(pairs, "asset_id")
    per_uri = joined.groupBy("uri").agg(
        F.count(F.lit(1)).alias("n_annotations"),
        F.array_sort(F.collect_set("split_name")).alias("split_names"),
        F.array_sort(F.collect_set("asset_id")).alias("asset_ids"),
    )
    return per_uri.where(F.size("split_names") >= 2).select("uri", "asset_ids", "split_names", "n_annotations")
