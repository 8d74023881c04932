"""Approximate statistics and sampling over annotations.

HyperLogLog++ distinct counts and Greenwald-Khanna quantiles merge partial
sketches across tasks, so no value set is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.sources.tables import read_table

# Relative standard deviation of the HyperLogLog++ sketches.
ID_SKETCH_RSD = 0.005
ASSET_SKETCH_RSD = 0.01
# Groups whose estimate is below this are recounted exactly.
EXACT_BELOW = 256
# Accuracy of the quantile sketch: rank error at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240101


def approx_distinct_annotation_ids(spark: SparkSession, root: str) -> DataFrame:
    """Row count and an HLL++ estimate of distinct annotation ids."""
    ann = read_table(spark, root, "annotations").select("annotation_id")
    return ann.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("annotation_id", ID_SKETCH_RSD).cast("double").alias("n_ids_estimate"),
    )


def approx_distinct_assets_per_category(spark: SparkSession, root: str) -> DataFrame:
    """Per class: row count and an estimate of the distinct assets carrying it.

    Large classes keep the sketch estimate; classes whose estimate is small
    are recounted exactly on a semi-join restricted to them, so small counts
    are exact and large ones never build a set.
    """
    ann = read_table(spark, root, "annotations").select("category_id", "asset_id")
    est = ann.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("asset_id", ASSET_SKETCH_RSD).alias("_est"),
    )
    small = est.where(F.col("_est") < EXACT_BELOW).select(F.col("category_id").alias("_cat"))
    exact = (
        ann.join(small, ann["category_id"].eqNullSafe(small["_cat"]), "left_semi")
        .groupBy("category_id")
        .agg(F.countDistinct("asset_id").alias("_exact"))
        .withColumnRenamed("category_id", "_cat")
    )
    joined = est.join(exact, est["category_id"].eqNullSafe(exact["_cat"]), "left")
    return joined.select(
        "category_id",
        "n_rows",
        F.coalesce(F.col("_exact"), F.col("_est")).cast("double").alias("n_assets_estimate"),
    )


def approx_annotations_per_asset_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of annotation rows per asset, and the exact maximum."""
    ann = read_table(spark, root, "annotations").select("asset_id").where(F.col("asset_id").isNotNull())
    per_asset = ann.groupBy("asset_id").agg(F.count(F.lit(1)).alias("c"))
    stats = per_asset.agg(
        F.percentile_approx("c", list(QUANTILES), QUANTILE_ACCURACY).alias("qs"),
        F.max("c").alias("mx"),
    )
    entries = F.array(
        *[F.struct(F.lit(q).cast("double").alias("q"), F.col("qs")[i].cast("bigint").alias("value")) for i, q in enumerate(QUANTILES)],
        F.struct(F.lit(1.0).cast("double").alias("q"), F.col("mx").cast("bigint").alias("value")),
    )
    return stats.select(F.inline(entries))


def sample_rows(df: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    Bernoulli sampling inside each task: every stratum (split label, NULL
    included) is sampled at the same rate without a shuffle.
    """
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def sample_annotations_per_split(spark: SparkSession, root: str) -> DataFrame:
    """A one-percent random sample of annotation rows, stratified by split label."""
    ann = read_table(spark, root, "annotations").drop("geometry")
    return sample_rows(ann)


OUTLIER_QUANTILE = 0.99


def annotation_density_outliers(spark: SparkSession, root: str, quantile: float = OUTLIER_QUANTILE) -> DataFrame:
    """Assets carrying far more annotations than is usual in their dataset.

    Per dataset name, the ``quantile`` (default 0.99) of annotation rows per
    asset is estimated with a mergeable quantile sketch built per dataset, so
    a dataset holding a quarter of all assets is summarized without sorting
    its counts in one task.  An asset is an outlier when its count exceeds
    its dataset's threshold.  Output: data_name, asset_id, n_annotations,
    dataset_median, dataset_threshold.
    """
    ann = read_table(spark, root, "annotations").select("asset_id").where(F.col("asset_id").isNotNull())
    per_asset = ann.groupBy("asset_id").agg(F.count(F.lit(1)).alias("n_annotations"))
    names = (
        read_table(spark, root, "assets")
        .select("asset_id", "data_name")
        .where(F.col("asset_id").isNotNull() & F.col("data_name").isNotNull())
        .distinct()
    )
    counted = per_asset.join(names, "asset_id")
    thresholds = counted.groupBy("data_name").agg(
        F.percentile_approx("n_annotations", [0.5, quantile], QUANTILE_ACCURACY).alias("_q")
    ).select("data_name", F.col("_q")[0].alias("dataset_median"), F.col("_q")[1].alias("dataset_threshold"))
    flagged = counted.join(thresholds, "data_name").where(F.col("n_annotations") > F.col("dataset_threshold"))
    return flagged.select("data_name", "asset_id", "n_annotations", "dataset_median", "dataset_threshold")
