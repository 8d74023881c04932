"""Web archives: WARC records written and read by tasks, with an index in URL order.

Each task writes one archive, a gzip member per record, and a run of index
entries sorted by URL key and time.  The runs are merged into one order: every
key range goes to one task, which merges its part of all runs with a tree of
losers.  Reading takes index entries and returns what the archives hold.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curata.llm.texts import text_slices
from curata.operators.shards import deal_evenly
from curata.session import materialize, run_dir, ship_package
from curata.sources.store import open_store

_ORDER = ["url_key", "captured_at", "page_id", "archive", "offset"]
_INDEX = "url_key string, captured_at long, page_id long, archive string, offset long, length long, run int"
_PAGE = "urn:page:"
#: Index entries that one task merges, and compressed bytes that one task reads back.
RANGE_ENTRIES, READ_BYTES = 500_000, 128 << 20


def url_key(url: Column) -> Column:
    """A URL as an index sorts it: host from the right, then path and query, in lower case, without scheme."""
    bare = F.lower(F.regexp_replace(F.coalesce(url, F.lit("")), r"^\w+://|#.*$", ""))
    host = F.regexp_extract(bare, r"^([^/?:]*)", 1)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.substring(bare, F.length(host) + 1, F.length(bare)))


def choose_records(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: of equal payloads of at least so many bytes, the largest ``page_id``; else NULL.

    The page of that id itself has NULL too.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.withColumn("html", payload).withColumn("digest", F.unhex(F.sha1(payload.cast("binary"))))
    keepers = pages.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("keeper"), F.count("*").alias("n"))
    keepers = keepers.where("n > 1").select("digest", "keeper")
    refers_to = F.when((F.octet_length("html") >= min_revisit_bytes) & ~F.col("keeper").eqNullSafe(F.col("page_id")), F.col("keeper"))
    return pages.join(keepers, "digest", "left").withColumn("refers_to", refers_to).drop("digest", "keeper")


def _record(page_id: int | None, url: str | None, html: str, refers_to: int | None, captured_at: int) -> bytes:
    """One WARC record; a revisit keeps the headers of its response, but no payload."""
    payload = html.encode("utf-8", "surrogatepass")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{_PAGE}{'' if page_id is None else page_id}>",
        f"WARC-Date: {datetime.fromtimestamp(captured_at, timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url:
        lines.append(f"WARC-Target-URI: {quote(url, safe='%/:=&?~#+!$,;@()*[]' + chr(39))}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{_PAGE}{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, out: str) -> DataFrame:
    """Write ``page_id``, ``url``, ``html``, ``refers_to`` and ``captured_at`` (seconds) as archives under ``out``.

    Returns the index, in runs.  ``out`` must be reachable from all executors.
    An attempt that fails may leave a file there, which no entry names.
    """
    ship_package(pages.sparkSession)

    def write(batches):
        fs, base = open_store(out)
        fs.create_dir(base, recursive=True)
        context = TaskContext.get()
        archive, entries, offset = f"{context.partitionId():05d}-{context.taskAttemptId()}.warc.gz", [], 0
        with fs.open_output_stream(f"{base}/{archive}", compression=None) as stream:
            for batch in text_slices(batches, "html"):
                for row in batch.to_pylist():
                    member = gzip.compress(_record(row["page_id"], row["url"], row["html"], row["refers_to"], row["captured_at"]), 6, mtime=0)
                    stream.write(member)
                    entries.append((row["url_key"], row["captured_at"], row["page_id"], archive, offset, len(member), context.partitionId()))
                    offset += len(member)
        yield _batch(sorted(entries, key=_key))

    columns = ["page_id", "url", "html", "refers_to", "captured_at", url_key(F.col("url")).alias("url_key")]
    return materialize(pages.select(*columns).mapInArrow(write, _INDEX), "captures")


def _key(entry: tuple) -> tuple:
    return entry[0], entry[1], entry[2] is not None, entry[2] or 0, entry[3], entry[4]


def _batch(entries: list[tuple]) -> pa.RecordBatch:
    names = [part.split()[0] for part in _INDEX.split(", ")]
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int32()]
    columns = zip(*entries) if entries else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def merge_runs(runs: list[Iterator], key) -> Iterator:
    """Merge sorted iterators by a tree of losers: one comparison per level for each item.

    Inner nodes hold the run that lost there, and the overall winner stands
    above; only its path is played again.
    """
    size = len(runs)
    heads = [next(run, None) for run in runs]
    keys = [None if head is None else key(head) for head in heads]

    def beats(a: int, b: int) -> bool:
        return keys[b] is None or (keys[a] is not None and (keys[a], a) < (keys[b], b))

    losers, winners = [0] * size, [0] * size + [*range(size)]
    for node in range(size - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if size > 1 else 0
    while size and keys[best] is not None:
        yield heads[best]
        heads[best] = next(runs[best], None)
        keys[best] = None if heads[best] is None else key(heads[best])
        node = (best + size) // 2
        while node:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def merge_index(captures: DataFrame) -> DataFrame:
    """Index entries in the order of URL key, time and page, over all partitions.

    Each task merges a range of about ``RANGE_ENTRIES`` entries, however long
    the index; a URL of very many captures is split by time and page as well.
    Runs stay in columns, and only the entries next in line are taken out.
    """

    def entries(run: list[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in run:
            for start in range(0, batch.num_rows, 1000):
                yield from zip(*(column.to_pylist() for column in batch.slice(start, 1000).columns))

    def merge(batches):
        runs: dict[int, list[pa.RecordBatch]] = {}
        for batch in batches:
            # Rows come sorted by run.
            of = batch.column("run").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(of)) + 1).tolist(), len(of)]
            for start, end in zip(cuts, cuts[1:]):
                if end > start:
                    runs.setdefault(int(of[start]), []).append(batch.slice(start, end - start))
        held = []
        for entry in merge_runs([entries(run) for run in runs.values()], _key):
            held.append(entry)
            if len(held) == 10_000:
                yield _batch(held)
                held = []
        yield _batch(held)

    ranges = max(captures.sparkSession.sparkContext.defaultParallelism, -(-captures.count() // RANGE_ENTRIES))
    ranged = captures.repartitionByRange(ranges, *_ORDER).sortWithinPartitions("run", *_ORDER)
    return ranged.mapInArrow(merge, _INDEX).drop("run")


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "surrogatepass").split("\r\n")[1:]
    return {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}


def read_archives(index: DataFrame, out: str) -> DataFrame:
    """Read the records that ``index`` names from the archives under ``out``.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``
    and ``refers_to``.  Digests of responses are those of the bytes read; one
    that differs from its header raises an error.  Tasks get about equal
    numbers of bytes to read, ``READ_BYTES`` at most.
    """

    def read(batches):
        fs, base = open_store(out)
        name, file = None, None
        for batch in batches:
            rows = []
            for archive, offset, length in zip(*(batch.column(c).to_pylist() for c in ("archive", "offset", "length"))):
                if archive != name:
                    if file:
                        file.close()
                    name, file = archive, fs.open_input_file(f"{base}/{archive}")
                record = gzip.decompress(file.read_at(length, offset))
                head, _, rest = record.partition(b"\r\n\r\n")
                warc = _headers(head)
                http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
                size, digest = int(_headers(http)["content-length"]), warc["warc-payload-digest"].removeprefix("sha1:")
                refers_to = None
                if warc["warc-type"] == "revisit":
                    refers_to = int(warc["warc-refers-to"][len(_PAGE) + 1 : -1])
                elif (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()) != (size, digest):
                    raise ValueError(f"damaged record in {archive} at {offset}")
                page_id = warc["warc-record-id"][len(_PAGE) + 1 : -1]
                rows.append((int(page_id) if page_id else None, size, digest, warc["warc-type"], refers_to))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 5, kinds)], names=names)
        if file:
            file.close()

    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    places = index.select("archive", "offset", "length")
    placed = deal_evenly(places, "length", ["archive", "offset"], READ_BYTES, index.sparkSession.sparkContext.defaultParallelism)
    placed = placed.sortWithinPartitions("archive", "offset")
    return placed.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_pages(pages: DataFrame, captured_at: Column, min_revisit_bytes: int = 0, out: str | None = None) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``), index them and read them back.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes the one
    with the largest id is a response and the others are revisits of it; all smaller ones are responses.  A
    NULL html is an empty payload; a NULL url leaves the target out; rows that
    repeat the id of a response are responses too; other columns are not used; no pages give
    no records.  ``captured_at`` is in seconds since 1970.  Archives go to ``out``, or to a new folder of the shared
    work folder.  Returns what ``read_archives`` does.
    """
    out = out or run_dir(pages.sparkSession, "archives")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"), F.coalesce(captured_at.cast("long"), F.lit(0)).alias("captured_at"))
    index = materialize(merge_index(write_archives(choose_records(rows, min_revisit_bytes), out)), "index")
    return read_archives(index, out)
