"""Reports over the import log (who imported which dataset, and when)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.sources.tables import read_table


def normal_text(col: Column) -> Column:
    """White space trimmed at both ends, lower-cased; other Unicode kept."""
    return F.lower(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""))


def import_activity_by_user(spark: SparkSession, root: str) -> DataFrame:
    """Per user name: imports, datasets touched, first import and last update."""
    log = read_table(spark, root, "import_user").distinct()
    return log.groupBy("username").agg(
        F.count(F.lit(1)).alias("n_imports"),
        F.countDistinct("dataset_name").alias("n_datasets"),
        F.min("import_time").alias("first_import"),
        F.max("last_updated_time").alias("last_update"),
    )


def imports_per_organization(spark: SparkSession, root: str) -> DataFrame:
    """Import log rows per annotator organization, matched by exact user name."""
    log = read_table(spark, root, "import_user").distinct()
    orgs = (
        read_table(spark, root, "annotate_user")
        .select("username", "organization")
        .where(F.col("username").isNotNull() & F.col("organization").isNotNull())
        .distinct()
    )
    joined = log.join(orgs, "username", "left")
    return joined.groupBy("organization").agg(
        F.count(F.lit(1)).alias("n_imports"),
        F.countDistinct("username").alias("n_users"),
    )


def latest_import_per_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Per registered dataset name, its most recent import and who made it.

    Log rows belong to a dataset when the names match after trimming and
    lower-casing.  The latest row is picked by one aggregation over a sort key
    (largest time, then smallest user name, NULLs last), not a window.
    """
    names = read_table(spark, root, "dataset_info").select("data_name").where(F.col("data_name").isNotNull()).distinct()
    log = read_table(spark, root, "import_user").distinct()
    keyed_names = names.withColumn("_k", normal_text(F.col("data_name")))
    keyed_log = log.where(F.col("dataset_name").isNotNull()).withColumn("_k", normal_text(F.col("dataset_name")))
    order = F.struct(
        F.col("import_time").isNull().alias("a"),
        (F.lit(0) - F.unix_micros("import_time")).alias("b"),
        F.col("username").isNull().alias("c"),
        F.col("username").alias("d"),
        F.col("import_time").alias("t"),
    )
    per_name = (
        keyed_names.join(keyed_log, "_k")
        .groupBy("data_name")
        .agg(F.min(order).alias("_best"), F.count(F.lit(1)).alias("n_imports"))
    )
    out = names.join(per_name, "data_name", "left")
    return out.select(
        "data_name",
        F.col("_best.t").alias("last_import"),
        F.col("_best.d").alias("username"),
        F.coalesce(F.col("n_imports"), F.lit(0)).cast("bigint").alias("n_imports"),
    )


def import_log_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Import log rows that cannot be trusted, with every reason that applies."""
    log = read_table(spark, root, "import_user").distinct()
    users = read_table(spark, root, "annotate_user").select(F.col("username").alias("_u")).where(F.col("_u").isNotNull()).distinct()
    names = read_table(spark, root, "dataset_info").select(F.col("data_name").alias("_d")).where(F.col("_d").isNotNull()).distinct()
    joined = log.join(users, F.col("username") == F.col("_u"), "left").join(names, F.col("dataset_name") == F.col("_d"), "left")
    reasons = F.array(
        F.when(F.col("last_updated_time") < F.col("import_time"), F.lit("update_before_import")),
        F.when(F.col("_d").isNull(), F.lit("unknown_dataset")),
        F.when(F.col("_u").isNull(), F.lit("unknown_user")),
    )
    out = joined.select(
        "username", "import_time", "last_updated_time", "dataset_name", F.array_sort(F.filter(reasons, lambda x: x.isNotNull())).alias("reasons")
    )
    return out.where(F.size("reasons") > 0)


def dedup_import_log(spark: SparkSession, root: str) -> DataFrame:
    """One row per (username, dataset_name, import_time), keeping the latest update."""
    log = read_table(spark, root, "import_user")
    return log.groupBy("username", "dataset_name", "import_time").agg(
        F.max("last_updated_time").alias("last_updated_time"),
        F.count(F.lit(1)).alias("n_rows"),
    )
