"""Fetching media objects and packing them into ZIP shards, on executors.

Both run as ``mapInArrow`` tasks: every task opens the store itself, reads its
objects in 1 MiB chunks and, when a read breaks, retries up to ``attempts``
times, resuming after the bytes already read.  A missing object is reported
as ``failed`` (or ``missing``) with its error, and so is one that no attempt
can read to its end; neither stops the job.

Both deal objects to tasks by their bytes, so one task never gets far more than another.  When packing,
each task streams one ZIP file, deflated and flat, written under a name that
includes the task attempt and renamed when complete, so a retried or
speculative task never leaves a half-written archive under the final name.
Bytes are never shuffled: only manifest rows move between tasks.
"""

from __future__ import annotations

import hashlib
import re
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.operators.shards import deal_evenly
from curata.session import ship_package
from curata.sources.store import find_object, open_store, stored_sizes, uri_to_path

CHUNK = 1024 * 1024  # read size of one chunk, 1 MiB
ATTEMPTS = 10
SHARD_BYTES = 1 << 30  # media of one task
ENTRY_BYTES = 4096  # what opening an object costs, in bytes read


def _deal(rows: DataFrame, root: str, key: str, most: int, parts: int) -> DataFrame:
    """``rows`` (with ``uri``) dealt to tasks by the bytes of their objects."""
    sized = stored_sizes(rows, root).withColumn("stored_bytes", F.coalesce("stored_bytes", F.lit(0)) + ENTRY_BYTES)
    return deal_evenly(sized, "stored_bytes", [key], most, parts).drop("stored_bytes")


class UnreadableObject(OSError):
    """A stored object that no attempt could read to its end."""


def read_object(fs, path: str, sink, attempts: int = ATTEMPTS, chunk: int = CHUNK) -> tuple[int, int]:
    """Stream an object into ``sink(bytes)``; returns ``(size, attempts used)``.

    A broken read is retried from the byte offset already delivered.  A
    missing object raises ``FileNotFoundError`` at once.
    """
    offset = 0
    last_error: Exception | None = None
    for attempt in range(1, attempts + 1):
        try:
            with fs.open_input_file(path) as f:
                if offset:
                    f.seek(offset)
                while True:
                    data = f.read(chunk)
                    if not data:
                        return offset, attempt
                    sink(data)
                    offset += len(data)
        except FileNotFoundError:
            raise
        except OSError as exc:
            if "not found" in str(exc).lower() or "no such file" in str(exc).lower():
                raise FileNotFoundError(str(exc)) from exc
            last_error = exc
    raise UnreadableObject(f"gave up after {attempts} attempts at byte {offset}: {last_error}")


def _ddl(schema: pa.Schema) -> str:
    names = {pa.string(): "string", pa.int64(): "bigint", pa.int32(): "int", pa.binary(): "binary"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in schema)


_FETCH_SCHEMA = pa.schema(
    [("uri", pa.string()), ("status", pa.string()), ("size_bytes", pa.int64()), ("sha256", pa.string()), ("crc32", pa.int64()), ("attempts", pa.int32()), ("error", pa.string())]
)


_CONTENT_SCHEMA = _FETCH_SCHEMA.append(pa.field("content", pa.binary()))


def _fetch(root: str, attempts: int, with_content: bool):
    schema = _CONTENT_SCHEMA if with_content else _FETCH_SCHEMA

    def run(batches):
        fs, base = open_store(root)
        for batch in batches:
            out = {k: [] for k in schema.names}
            for uri in batch.column("uri").to_pylist():
                sha = hashlib.sha256()
                crc = [0]
                parts = []

                def sink(data, sha=sha, crc=crc, parts=parts):
                    sha.update(data)
                    crc[0] = zlib.crc32(data, crc[0])
                    if with_content:
                        parts.append(data)

                try:
                    size, used = read_object(fs, uri_to_path(base, uri), sink, attempts)
                    row = (uri, "ok", size, sha.hexdigest(), crc[0], used, None, b"".join(parts))
                except FileNotFoundError as exc:
                    row = (uri, "failed", None, None, None, 1, f"not found: {exc}", None)
                except Exception as exc:
                    row = (uri, "failed", None, None, None, attempts, f"{type(exc).__name__}: {exc}", None)
                for k, v in zip(schema.names, row):
                    out[k].append(v)
            yield pa.RecordBatch.from_pydict(out, schema=schema)

    return run


def fetch_blobs(uris: DataFrame, root: str, attempts: int = ATTEMPTS, with_content: bool = False) -> DataFrame:
    """Read every object named in ``uris.uri``; one row per URI.

    Columns: uri, status (``ok``/``failed``), size_bytes, sha256 (lower-case
    hex), crc32, attempts, error, and with ``with_content`` the bytes
    themselves.  By default only digests leave the tasks; ask for the bytes
    only for objects small enough to travel in a row (a binary value holds
    at most 2 GB) and prefer :func:`pack_archives`, which never moves them.
    """
    ship_package(uris.sparkSession)
    schema = _CONTENT_SCHEMA if with_content else _FETCH_SCHEMA
    dealt = _deal(uris.select("uri"), root, "uri", SHARD_BYTES, 4 * uris.sparkSession.sparkContext.defaultParallelism)
    return dealt.mapInArrow(_fetch(root, attempts, with_content), _ddl(schema))


_PACK_SCHEMA = pa.schema(
    [
        ("entry_name", pa.string()),
        ("asset_id", pa.int64()),
        ("uri", pa.string()),
        ("status", pa.string()),
        ("size_bytes", pa.int64()),
        ("crc32", pa.int64()),
        ("sha256", pa.string()),
        ("archive", pa.string()),
        ("error", pa.string()),
    ]
)


def safe_entry_name(name: str) -> str:
    """A flat entry name: no path separators, no ``..`` (same rule as
    :func:`curata.functions.uris.flat_name`, applied again before writing)."""
    name = re.sub(r"\.(?=\.)", "_", re.sub(r"[/\\]", "_", name))
    return name or "_"


def _pack(root: str, out_dir: str, attempts: int):
    def run(batches):
        import posixpath
        import zipfile

        from pyspark import TaskContext

        ctx = TaskContext.get()
        shard = ctx.partitionId() if ctx else 0
        attempt = ctx.taskAttemptId() if ctx else 0
        fs, base = open_store(root)
        out_fs, out_base = open_store(out_dir)
        final = posixpath.join(out_base, f"part-{shard:05d}.zip")
        tmp = posixpath.join(out_base, f".part-{shard:05d}.attempt-{attempt}.zip.tmp")
        stream = None
        zf = None
        rows = {k: [] for k in _PACK_SCHEMA.names}
        try:
            for batch in batches:
                cols = batch.to_pydict()
                for entry, asset_id, uri in zip(cols["entry_name"], cols["asset_id"], cols["uri"]):
                    entry = safe_entry_name(entry)
                    sha = hashlib.sha256()
                    crc = [0]
                    path = find_object(fs, base, uri)
                    if zf is None and path:
                        out_fs.create_dir(out_base, recursive=True)
                        stream = out_fs.open_output_stream(tmp)
                        zf = zipfile.ZipFile(stream, "w", compression=zipfile.ZIP_DEFLATED)
                    if path is None:
                        row = (entry, asset_id, uri, "missing", None, None, None, None, "not found")
                    else:
                        info = zipfile.ZipInfo(entry, date_time=(1980, 1, 1, 0, 0, 0))
                        info.compress_type = zipfile.ZIP_DEFLATED
                        try:
                            with zf.open(info, "w", force_zip64=True) as member:

                                def sink(data, member=member, sha=sha, crc=crc):
                                    member.write(data)
                                    sha.update(data)
                                    crc[0] = zlib.crc32(data, crc[0])

                                size, _ = read_object(fs, path, sink, attempts)
                            row = (entry, asset_id, uri, "packed", size, crc[0], sha.hexdigest(), final, None)
                        except UnreadableObject as broken:
                            # What was written of it stays out of the archive's directory.
                            zf.filelist.remove(info)
                            del zf.NameToInfo[info.filename]
                            row = (entry, asset_id, uri, "failed", None, None, None, None, str(broken))
                    for k, v in zip(_PACK_SCHEMA.names, row):
                        rows[k].append(v)
            if zf is not None:
                zf.close()
                stream.close()
                zf = None
                out_fs.move(tmp, final)
        finally:
            if zf is not None:
                zf.close()
                stream.close()
        yield pa.RecordBatch.from_pydict(rows, schema=_PACK_SCHEMA)

    return run


def pack_archives(
    manifest: DataFrame,
    root: str,
    out_dir: str,
    shards: int | None = None,
    attempts: int = ATTEMPTS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Pack the objects of ``manifest`` (entry_name, asset_id, uri) into ZIP shards.

    Entries are dealt to shards by the bytes of their objects: no shard exceeds
    its even share by more than one object.  There are ``shards`` of them
    (default: the session's parallelism), or more if one would hold over
    ``shard_bytes``; each task writes at most one archive ``part-NNNNN.zip``
    under ``out_dir``.  An object that is not stored is reported as
    ``missing``, one that cannot be read as ``failed``; the archives hold
    exactly the packed entries, and no entries means no archive.  Returns one row per
    entry: entry_name, asset_id, uri, status, size_bytes, crc32, sha256,
    archive, error.
    """
    spark = manifest.sparkSession
    rows = manifest.select("entry_name", F.col("asset_id").cast("bigint"), "uri")
    dealt = _deal(rows, root, "entry_name", shard_bytes, shards or spark.sparkContext.defaultParallelism)
    return dealt.mapInArrow(_pack(root, out_dir, attempts), _ddl(_PACK_SCHEMA))
