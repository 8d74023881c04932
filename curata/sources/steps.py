"""Results of a job's steps that the job finds again when it is restarted."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from curata.sources.store import open_store


def finished(spark: SparkSession, path: str) -> DataFrame | None:
    """What :func:`run_once` wrote under ``path``; None if it never got to the end."""
    from pyarrow import fs as pafs

    fs, base = open_store(path)
    for entry in sorted(fs.get_file_info(pafs.FileSelector(base, allow_not_found=True)), key=lambda entry: entry.path):
        # Spark adds this file when all others are in place.
        if fs.get_file_info(f"{entry.path}/_SUCCESS").type == pafs.FileType.File:
            return spark.read.parquet(f"{path.rstrip('/')}/{posixpath.basename(entry.path)}")
    return None


def run_once(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The result of ``build()``, written under ``path`` by the first call that completes.

    Each attempt writes a folder of its own, so a half-written one is never
    read and nothing has to be removed.
    """
    found = finished(spark, path)
    if found is None:
        build().write.parquet(f"{path.rstrip('/')}/try-{uuid.uuid4().hex[:12]}")
        found = finished(spark, path)
    return found
