"""Session-level helpers: the shared work folder, lineage cuts and shipping the package."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which
    every executor can reach.  Only when the session names none (a local run)
    is a fresh local folder made and registered as the checkpoint folder; on a
    cluster that is an error, as executors would write to disks of their own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="curata-work-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique output folder for one run of a job."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code can open the folder."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a result must not be recomputed differently (sampled range
    boundaries, ids) and must survive the loss of an executor.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers.

    Jobs with Python tasks (store listing, media fetch, packing, stateful
    streams) need ``curata`` on the executors.  A zip of the package is written
    on the driver once per application and added with ``addPyFile``, which
    hands it to the executors, as ``--py-files`` would.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="curata-py-"), "curata.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a new folder in the shared work folder and read it back.

    Used for results whose inputs are cached or whose computation has side
    effects, so the caller can release the cache and re-reading the result
    never repeats the work.
    """
    spark = df.sparkSession
    path = run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A :func:`materialize` whose folders are deleted at the end of the block.

    For large intermediate results: write what is needed of them before the end.
    """
    made = []

    def write(df: DataFrame, label: str) -> DataFrame:
        made.append(run_dir(spark, label))
        df.write.parquet(made[-1])
        return spark.read.parquet(made[-1])

    try:
        yield write
    finally:
        for folder in made:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


_CACHED_PLAN_KEY = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def adaptive_cache(spark: SparkSession) -> None:
    """Let adaptive execution coalesce the partitions of persisted frames.

    Jobs that persist intermediate results (extractions, validated batches)
    call this first.  Without it a persisted frame keeps every shuffle
    partition, so small extracted tables are scanned as hundreds of tiny
    tasks.  A value the session sets explicitly is left alone.
    """
    if spark.conf.get(_CACHED_PLAN_KEY, None) is None:
        spark.conf.set(_CACHED_PLAN_KEY, "true")
