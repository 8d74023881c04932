"""Best-fit packing of tokenized documents into sequences of fixed length.

Documents and gaps are kept sorted by length.  In each superstep all documents
of one length, longest first, go to the smallest gaps that hold them; those
that want the same gap are told apart by their rank; the gaps shrink, and the
next length follows.  Equal documents and equal gaps are interchangeable, so a
superstep needs only their counts: at most one row per length, whatever the
size of the corpus.  Ranking the documents and placing them is spread over all
tasks, and a length that a third of all documents share is no burden.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curata.llm.bpe import TextCodec
from curata.llm.texts import share_file, text_slices
from curata.session import materialize, ship_package


class _WordCodec(TextCodec):
    """Splits texts into words itself and has the tokenizers library merge each word.

    The library's own steps before the merges take most of its time.
    """

    def __init__(self, tokenizer, whole: Callable[[str], bytes]):
        merge = tokenizer.model.tokenize
        super().__init__(tokenizer.to_str(), lambda word: [token.id for token in merge(word)])
        self.whole = whole

    def encode_chunk(self, chunk: str) -> bytes:
        """Ids of text without blanks.

        The library alone splits characters that are not assigned yet, as
        Unicode versions differ in them.
        """
        if not chunk.isascii() and "Cn" in map(unicodedata.category, chunk):
            return self.whole(chunk)
        return super().encode_chunk(chunk)


@lru_cache(maxsize=2)
def _encoder(description: bytes) -> Callable[[str], bytes]:
    """Gives a text's ids as little-endian 32-bit integers; kept by the worker with its caches of words."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(description.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def whole(text: str) -> bytes:
        return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    try:
        return _WordCodec(tokenizer, whole).encode
    except (KeyError, TypeError, ValueError):  # not a tokenizer of lower-case words
        return whole


def cut_pieces(docs: DataFrame, tokenizer_path: str, length: int = 4096, end_id: int = 1, text: str = "text") -> DataFrame:
    """One row per piece of at most ``length`` tokens: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``.

    Every document ends with ``end_id``; only longer ones are cut.  ``task``
    and ``nth`` number the pieces of each length within the task that made
    them, which later gives each its rank.
    """
    spark = docs.sparkSession
    ship_package(spark)
    model = share_file(spark, tokenizer_path)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches):
        encode, task = _encoder(model.value), TaskContext.get().partitionId()
        seen = np.zeros(length + 1, np.int64)
        for batch in text_slices(batches, text, 4 << 20):
            rows = []
            for doc_id, content in zip(batch.column("doc_id").to_pylist(), batch.column(text).to_pylist()):
                ids = (encode(content) if content else b"") + end
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at : at + 4 * length]
                    n = len(part) // 4
                    rows.append((doc_id, piece, at // 4, n, zlib.crc32(part), task, int(seen[n])))
                    seen[n] += 1
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"]
    kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"
    return docs.select(F.col("doc_id").cast("long"), text).mapInArrow(cut, schema)


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place all lengths, longest first, each into the smallest gap that holds it.

    Returns rows (length, first rank, first sequence, pieces per sequence,
    offset): from that rank on, pieces of that length fill sequences from the
    first one on, so many each, starting at the offset.
    """
    placed, gaps, opened = [], [], 0  # gaps: (size, first sequence, sequences), smallest first
    for size in sorted(counts, reverse=True):
        rank, left = 0, counts[size]
        while left:
            at = bisect_left(gaps, (size,))
            if at < len(gaps):
                gap, first, n = gaps.pop(at)
            else:
                gap, first, n = capacity, opened, -(-left // (capacity // size))
                opened += n
            each = gap // size
            full = min(n, left // each)
            rest = left - full * each if full < n else 0
            for begin, many, k in ((first, full, each), (first + full, 1 if rest else 0, rest)):
                if many:
                    placed.append((size, rank, begin, k, capacity - gap))
                    rank += many * k
                    left -= many * k
                    if gap > k * size:
                        insort(gaps, (gap - k * size, begin, many))
            unused = n - full - (1 if rest else 0)
            if unused:
                insort(gaps, (gap, first + n - unused, unused))
    return placed


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 4096, end_id: int = 1, text: str = "text") -> DataFrame:
    """Pack every document into as few sequences of ``length`` tokens as best fit finds.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (tokens of its
    document before it), ``length``, ``ids_crc32`` (of its ids as little-endian
    32-bit integers), ``sequence_id`` and ``offset``.  Pieces fill a sequence
    from offset 0 without gaps.  A NULL or empty text is its end token alone;
    repeated rows are packed each; other columns are not used.  No rows give
    no rows.
    """
    spark = docs.sparkSession
    pieces = materialize(cut_pieces(docs, tokenizer_path, length, end_id, text), "pieces")
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    bases = per_task.select("length", "task", F.coalesce(before, F.lit(0)).alias("base"))
    counts = {row["length"]: row["n"] for row in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = np.array(sorted(best_fit(counts, length)), np.int64).reshape(-1, 5)
    shared = spark.sparkContext.broadcast(plan)

    def place(batches):
        size, first_rank, first, each, offset = shared.value.T
        keys = (size << 48) + first_rank
        for batch in batches:
            n, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(keys, (n << 48) + rank, side="right") - 1
            nth = rank - first_rank[at]
            columns = [pa.array(first[at] + nth // each[at]), pa.array(offset[at] + nth % each[at] * n)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *columns], names=[*batch.schema.names[:5], "sequence_id", "offset"])

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    ranked = pieces.join(bases, ["length", "task"]).select(*columns, (F.col("base") + F.col("nth")).alias("rank"))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return ranked.mapInArrow(place, schema)
