"""Object store access from executors.

Objects are named by URIs ``s3a://<bucket>/<key>``.  A store is mounted at a
root folder (any filesystem pyarrow can open: a local or shared path, or a
URI such as ``s3://...``), and object ``s3a://b/k`` lives at ``<root>/b/k``.

Listing runs on executors, one folder level per pass: each pass is a
``mapInArrow`` over the folders found by the previous one, so a store with
millions of objects is listed by many tasks and never by the driver alone.
Unlike Spark's ``binaryFile`` source, the listing keeps empty files and names
that start with ``_`` or ``.``.
"""

from __future__ import annotations

import posixpath

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from curata.functions.uris import S3A, bytes_to_mb
from curata.session import cut_lineage, local_path, ship_package

_ENTRY_SCHEMA = "dir string, path string, is_dir boolean, size_bytes bigint, mtime_us bigint"


def open_store(root: str):
    """``(filesystem, base path)`` for a store root."""
    from pyarrow import fs as pafs

    if root.startswith("file:"):
        return pafs.LocalFileSystem(), posixpath.abspath(local_path(root))
    if "://" in root:
        return pafs.FileSystem.from_uri(root.replace("s3a://", "s3://", 1) if root.startswith("s3a://") else root)
    return pafs.LocalFileSystem(), posixpath.abspath(root)


def uri_to_path(base: str, uri: str) -> str:
    """Store path of an ``s3a://bucket/key`` URI under ``base``.

    A URI that is not the exact address of an object there (``..``, empty or
    leading path parts) raises ``FileNotFoundError``.
    """
    rest = uri[len(S3A):] if uri.startswith(S3A) else uri
    path = posixpath.normpath(posixpath.join(base, rest))
    if path != f"{base.rstrip('/')}/{rest}":
        raise FileNotFoundError(uri)
    return path


def find_object(fs, base: str, uri: str) -> str | None:
    """Path of the object that ``uri`` names; None if there is none."""
    from pyarrow import fs as pafs

    try:
        path = uri_to_path(base, uri)
    except FileNotFoundError:
        return None
    return path if fs.get_file_info(path).type == pafs.FileType.File else None


def stored_sizes(rows: DataFrame, root: str, name: str = "stored_bytes") -> DataFrame:
    """Add the size of the object that each row's ``uri`` names; NULL if there is none."""
    ship_package(rows.sparkSession)

    def run(batches):
        from pyarrow import fs as pafs

        fs, base = open_store(root)
        for batch in batches:
            paths = []
            for uri in batch.column("uri").to_pylist():
                try:
                    paths.append(uri_to_path(base, uri))
                except FileNotFoundError:
                    paths.append(None)
            found = iter(fs.get_file_info([p for p in paths if p is not None]))
            infos = [next(found) if p is not None else None for p in paths]
            sizes = [i.size if i is not None and i.type == pafs.FileType.File else None for i in infos]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sizes, pa.int64())], names=[*batch.schema.names, name])

    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField(name, LongType())]))


def path_to_uri(base: str, path: str) -> str:
    rel = posixpath.relpath(path, base)
    return S3A + rel


def _prefix_dir(prefix: str) -> str:
    """Deepest folder whose contents can hold every URI with this text prefix."""
    rest = prefix[len(S3A):] if prefix.startswith(S3A) else prefix
    return rest.rsplit("/", 1)[0] if "/" in rest else ""


def _list_level(root: str, prefix: str):
    """mapInArrow function: list the folders of one batch, one level deep."""

    def run(batches):
        from pyarrow import fs as pafs

        fs, base = open_store(root)
        for batch in batches:
            out = {"dir": [], "path": [], "is_dir": [], "size_bytes": [], "mtime_us": []}
            for d in batch.column("dir").to_pylist():
                try:
                    infos = fs.get_file_info(pafs.FileSelector(d, recursive=False, allow_not_found=True))
                except (FileNotFoundError, NotADirectoryError):
                    infos = []
                for info in infos:
                    is_dir = info.type == pafs.FileType.Directory
                    uri = path_to_uri(base, info.path) + ("/" if is_dir else "")
                    # prune folders that cannot hold a URI with the prefix
                    if is_dir and not (uri.startswith(prefix) or prefix.startswith(uri)):
                        continue
                    if not is_dir and not uri.startswith(prefix):
                        continue
                    mtime = info.mtime_ns // 1000 if info.mtime_ns is not None else None
                    out["dir"].append(d)
                    out["path"].append(info.path)
                    out["is_dir"].append(is_dir)
                    out["size_bytes"].append(None if is_dir else info.size)
                    out["mtime_us"].append(mtime)
            yield pa.RecordBatch.from_pydict(
                out,
                schema=pa.schema(
                    [("dir", pa.string()), ("path", pa.string()), ("is_dir", pa.bool_()), ("size_bytes", pa.int64()), ("mtime_us", pa.int64())]
                ),
            )

    return run


def list_files(spark: SparkSession, root: str, prefix: str, max_depth: int = 64) -> DataFrame:
    """Every object whose URI starts with ``prefix`` (plain text, not by folder).

    Returns ``file_path`` (the URI), ``file_name`` (text after the last
    ``/``), ``size_bytes``, ``size_mb`` (MiB, half up, 3 decimals) and
    ``last_modified``.  Each pass lists one folder level on executors; the
    files found by each pass are checkpointed with the folder frontier.
    """
    ship_package(spark)
    fs, base = open_store(root)
    start = posixpath.join(base, _prefix_dir(prefix)).rstrip("/") or base
    frontier = spark.createDataFrame([(start,)], "dir string")
    found: list[DataFrame] = []
    for _ in range(max_depth):
        level = frontier.repartition(max(1, spark.sparkContext.defaultParallelism), "dir").mapInArrow(
            _list_level(root, prefix), _ENTRY_SCHEMA
        )
        level = cut_lineage(level)
        found.append(level.where(~F.col("is_dir")))
        frontier = level.where(F.col("is_dir")).select(F.col("path").alias("dir"))
        if frontier.isEmpty():
            break
    else:
        raise ValueError(f"the store under {root} is deeper than {max_depth} folder levels; raise max_depth")
    files = found[0]
    for f in found[1:]:
        files = files.unionByName(f)
    uri = F.concat(F.lit(S3A), F.expr(f"substring(path, {len(base) + 2})"))
    return files.select(
        uri.alias("file_path"),
        F.substring_index(uri, "/", -1).alias("file_name"),
        F.col("size_bytes"),
        bytes_to_mb(F.col("size_bytes")).alias("size_mb"),
        F.timestamp_micros("mtime_us").alias("last_modified"),
    )
