"""Data-quality checks: NULLs, keys, duplicates, geometry and references.

Every check is an aggregation or an anti-join that runs on executors; only
schema-sized facts (one row per checked column) come back.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.functions.geometry import box_problems, geometry_matches, known_split, known_type, members_set, polygon_problems
from curata.functions.paths import leaf_types, parse_path, path_text
from curata.operators.keys import duplicate_keys
from curata.operators.nulls import drop_null_fields, leaf_counts, null_flags, null_profile
from curata.session import adaptive_cache, materialize, run_dir
from curata.sources.tables import read_table, write_table

# Columns whose NULLs the store checks, as table -> nested paths.
NULL_CHECKED = {
    "annotations": ("annotation_id", "asset_id", "geometry", "geometry.bbox2d.coord_sys"),
    "assets": ("asset_id", "uri", "sensor_id"),
    "categories": ("name",),
    "sensors": ("intrinsics",),
    "media_objects": ("content",),
}

# Candidate key columns of the dataset tables, as (table, column).
KEY_CANDIDATES = (
    ("licenses", "license_id"),
    ("dataset_info", "dataset_id"),
    ("dataset_info", "data_name"),
    ("sensors", "sensor_id"),
    ("categories", "category_id"),
    ("assets", "asset_id"),
    ("assets", "uri"),
    ("annotations", "annotation_id"),
    ("annotate_user", "user_id"),
    ("media_objects", "uri"),
)

ANNOTATION_COLUMNS = ("annotation_id", "split_name", "asset_id", "annotation_type", "category_id", "category_ids")


def column_null_check(spark: SparkSession, root: str, checked: dict | None = None) -> DataFrame:
    """For each checked column (nested paths included): does any row hold a NULL?"""
    checked = checked or NULL_CHECKED
    parts = []
    for table, paths in checked.items():
        df = read_table(spark, root, table)
        flags = null_flags(df, [parse_path(p) for p in paths])
        parts.append(flags.select(F.lit(table).alias("table_name"), "column_path", "has_null"))
    return reduce(DataFrame.unionByName, parts)


def duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Values of ``column`` (NULL included) held by two or more rows, with counts."""
    return duplicate_keys(df, [column])


def key_uniqueness_report(spark: SparkSession, root: str, keys=KEY_CANDIDATES) -> DataFrame:
    """For each candidate key: any value in more than one row, and how many such values."""
    parts = []
    for table, column in keys:
        dups = duplicate_values(read_table(spark, root, table).select(column), column)
        parts.append(
            dups.agg(F.count(F.lit(1)).alias("n_duplicate_values")).select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                (F.col("n_duplicate_values") > 0).alias("has_duplicates"),
                "n_duplicate_values",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def duplicate_annotation_ids(spark: SparkSession, root: str) -> DataFrame:
    """annotation_id values held by several rows, with row and distinct-row counts.

    Ids held by several rows are found first with a partially aggregated
    count of ids; only the rows of those ids (a small share) are then grouped
    as whole rows (NULL equal to NULL, NaN to NaN), so the wide geometry
    column is shuffled for the repeated ids alone.  The NULL id is matched
    NULL-safely.
    """
    ann = read_table(spark, root, "annotations")
    repeated = duplicate_values(ann.select("annotation_id"), "annotation_id").select(F.col("annotation_id").alias("_id"))
    rows = ann.join(repeated, ann["annotation_id"].eqNullSafe(repeated["_id"]), "left_semi")
    per_row = rows.groupBy(*ann.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_id = per_row.groupBy("annotation_id").agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
    )
    return per_id.where(F.col("n_rows") > 1)


def null_leaf_profile(spark: SparkSession, root: str) -> DataFrame:
    """Non-NULL count of every annotations leaf field, in one pass."""
    return null_profile(read_table(spark, root, "annotations"))


def null_profile_per_annotation_type(spark: SparkSession, root: str) -> DataFrame:
    """Non-NULL count of every annotations leaf field per annotation type."""
    prof = null_profile(read_table(spark, root, "annotations"), ["annotation_type"])
    return prof.select("annotation_type", "path", "non_null", "n_rows")


def seg_mask_annotations(annotations: DataFrame) -> DataFrame:
    return annotations.where(F.col("annotation_type") == "seg_mask")


def drop_all_null_fields(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Drop all-NULL leaves of the seg_mask annotations.

    The pruned rows are written to ``out`` as Parquet.  Returns the schema they
    are left with, one row per kept leaf: path, position (1-based, depth first), data_type.
    """
    rows = seg_mask_annotations(read_table(spark, root, "annotations"))
    n_rows, counts, _ = leaf_counts(rows)
    pruned = drop_null_fields(rows, (n_rows, counts))
    pruned.write.parquet(out or run_dir(spark, "drop_all_null_fields"))
    kept = [(path_text(p), i + 1, t.simpleString()) for i, (p, t) in enumerate(leaf_types(pruned.schema))]
    return spark.createDataFrame(kept, "path string, position int, data_type string")


def geometry_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Annotation rows whose geometry does not match their annotation type."""
    ann = read_table(spark, root, "annotations")
    bad = ann.where(known_type(F.col("annotation_type")) & ~geometry_matches(F.col("annotation_type"), F.col("geometry")))
    return bad.select("annotation_id", "annotation_type", members_set(F.col("geometry")).alias("members"))


def dangling_annotation_references(spark: SparkSession, root: str) -> DataFrame:
    """Annotation references that point at nothing: unknown asset ids and
    unknown category ids, scalar or in the multi-label list."""
    ann = read_table(spark, root, "annotations")
    asset_ids = read_table(spark, root, "assets").select(F.col("asset_id").alias("_ref")).where(F.col("_ref").isNotNull())
    cat_ids = (
        read_table(spark, root, "categories")
        .select(F.col("category_id").cast("bigint").alias("_ref"))
        .where(F.col("_ref").isNotNull())
    )

    def missing(refs: DataFrame, known: DataFrame, column: str) -> DataFrame:
        return (
            refs.where(F.col("_ref").isNotNull())
            .join(known.distinct(), "_ref", "left_anti")
            .groupBy("annotation_id", "_ref")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select("annotation_id", F.lit(column).alias("column_name"), F.col("_ref").alias("ref_value"), "n_rows")
        )

    by_asset = ann.select("annotation_id", F.col("asset_id").alias("_ref"))
    by_cat = ann.select("annotation_id", F.col("category_id").cast("bigint").alias("_ref"))
    by_multi = ann.select("annotation_id", F.explode(F.array_distinct("category_ids")).alias("_ref")).select(
        "annotation_id", F.col("_ref").cast("bigint").alias("_ref")
    )
    return (
        missing(by_asset, asset_ids, "asset_id")
        .unionByName(missing(by_cat, cat_ids, "category_id"))
        .unionByName(missing(by_multi, cat_ids, "category_ids"))
    )


# --- batch validation -------------------------------------------------------


def validate_batch(batch: DataFrame, assets: DataFrame) -> DataFrame:
    """Distinct rows of an annotations batch with the reasons each is rejected.

    Reasons (ascending in the ``reasons`` array; empty means accepted):
    ``bad_geometry``, ``bad_split``, ``bad_type``, ``id_conflict``, ``null_id``,
    ``unknown_asset``.

    Most rows are the only one with their id and name a known asset.  The ids of
    several rows and the unknown assets are found from these columns alone and
    written, so that their size is known: if they are few, they are sent to the
    rows, and only rows of repeated ids are shuffled whole.  Conflicting ids are
    found by counting distinct rows per id and joining back, so a hot id is
    split by adaptive skew handling instead of landing in one window task.
    """
    repeated = materialize(duplicate_values(batch.select("annotation_id"), "annotation_id").select(F.col("annotation_id").alias("_id")), "repeated-ids")
    same_id = batch["annotation_id"].eqNullSafe(repeated["_id"])
    once = batch.join(repeated, same_id, "left_anti").withColumn("_versions", F.lit(1).cast("bigint"))
    rows = batch.join(repeated, same_id, "left_semi").distinct()
    per_id = rows.where(F.col("annotation_id").isNotNull()).groupBy("annotation_id").agg(F.count(F.lit(1)).alias("_versions"))
    tagged = once.unionByName(rows.join(per_id.where(F.col("_versions") > 1), "annotation_id", "left"))

    known_assets = assets.select("asset_id").where(F.col("asset_id").isNotNull())
    named = batch.select("asset_id").where(F.col("asset_id").isNotNull()).distinct()
    unknown = materialize(named.join(known_assets, "asset_id", "left_anti").select(F.col("asset_id").alias("_unknown")), "unknown-assets")
    tagged = tagged.join(unknown, F.col("asset_id") == F.col("_unknown"), "left")
    t, g = F.col("annotation_type"), F.col("geometry")
    # a type that is not one of the five has no expected member, so its
    # expected member counts as NULL
    bad_geometry = g.isNull() | ~F.coalesce(geometry_matches(t, g), F.lit(False))
    reasons = F.array(
        F.when(bad_geometry, F.lit("bad_geometry")),
        F.when(~F.coalesce(known_split(F.col("split_name")), F.lit(False)), F.lit("bad_split")),
        F.when(~F.coalesce(known_type(t), F.lit(False)), F.lit("bad_type")),
        F.when(F.col("_versions") > 1, F.lit("id_conflict")),
        F.when(F.col("annotation_id").isNull(), F.lit("null_id")),
        F.when(F.col("asset_id").isNull() | F.col("_unknown").isNotNull(), F.lit("unknown_asset")),
    )
    return tagged.select(*batch.columns, F.array_sort(F.filter(reasons, lambda x: x.isNotNull())).alias("reasons"))


def write_validated(validated: DataFrame, out: str) -> tuple[str, str]:
    """Append accepted rows to ``<out>/annotations.parquet`` (partitioned by
    annotation_type) and rejected rows with reasons to
    ``<out>/annotations_quarantine.parquet``."""
    accepted = validated.where(F.size("reasons") == 0).drop("reasons")
    rejected = validated.where(F.size("reasons") > 0)
    acc_path = write_table(accepted, out, "annotations", mode="append")
    rej_path = f"{out.rstrip('/')}/annotations_quarantine.parquet"
    rejected.write.mode("append").parquet(rej_path)
    return acc_path, rej_path


def validate_annotation_batch(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate the annotations as one batch: accepted rows are appended to the
    annotations table, rejected ones go to a quarantine table with reasons,
    and the accepted and quarantined counts go to ``<out>/counts.parquet``.

    Returns one row per distinct input row (annotations columns without
    geometry, plus reasons), read back from the two written tables.
    """
    adaptive_cache(spark)
    batch = read_table(spark, root, "annotations")
    validated = validate_batch(batch, read_table(spark, root, "assets")).persist(StorageLevel.MEMORY_AND_DISK)
    out = out or run_dir(spark, "validate_annotation_batch")
    acc_path, rej_path = write_validated(validated, out)
    validation_counts(validated).write.mode("overwrite").parquet(f"{out.rstrip('/')}/counts.parquet")
    validated.unpersist()
    accepted = read_table(spark, out, "annotations").select(*ANNOTATION_COLUMNS, F.array().cast("array<string>").alias("reasons"))
    rejected = spark.read.parquet(rej_path).select(*ANNOTATION_COLUMNS, "reasons")
    return accepted.unionByName(rejected)


def validation_counts(validated: DataFrame) -> DataFrame:
    """Accepted and quarantined row counts of a validated batch."""
    return validated.agg(
        F.count(F.when(F.size("reasons") == 0, F.lit(1))).alias("n_accepted"),
        F.count(F.when(F.size("reasons") > 0, F.lit(1))).alias("n_quarantined"),
    )



def geometry_value_check(spark: SparkSession, root: str) -> DataFrame:
    """Annotation rows whose geometry values cannot be drawn, with every problem found.

    Problems: ``bbox_nan`` (a 2-D box coordinate is NaN), ``bbox_negative_size``
    (width or height below 0), ``keypoints_length`` (the flat point list is
    neither 2 nor 3 values per joint), ``polygon_too_few_points`` (fewer than
    3 vertices) and ``polygon_bad_vertex`` (a vertex without exactly 2
    coordinates).  Only members that are set are checked; every row counts.
    """
    ann = read_table(spark, root, "annotations")
    g = F.col("geometry")
    kp = g.getField("keypoints")
    n_points = F.size(kp.getField("points"))
    joints = kp.getField("num_joints")
    problems = F.array(
        *box_problems(g.getField("bbox2d")),
        F.when(
            kp.getField("points").isNotNull() & joints.isNotNull() & (n_points != joints * 2) & (n_points != joints * 3),
            F.lit("keypoints_length"),
        ),
        *polygon_problems(g.getField("polygon")),
    )
    out = ann.select(
        "annotation_id", "annotation_type", F.array_sort(F.filter(problems, lambda x: x.isNotNull())).alias("problems")
    )
    return out.where(F.size("problems") > 0)
