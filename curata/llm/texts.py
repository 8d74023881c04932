"""Helpers of the text operators: shared files, bounded slices and bounded caches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def share_file(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the bytes of a tokenizer file (a few MB), so executors need no copy."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def id_remainder(column: str, modulus: int) -> Column:
    """crc32 of an id's decimal text modulo ``modulus``; a NULL id counts as empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % modulus


def without(df: DataFrame, added: str, text: str = "text", keep_text: bool = True) -> tuple[DataFrame, list[str], StructType]:
    """Prepare a map over texts that adds columns.

    Returns ``df`` without columns that bear one of the ``added`` names, the
    columns to pass on (``text`` only on request, as it is most of the data)
    and the schema of the result.
    """
    new = StructType.fromDDL(added)
    names = {f.name.lower() for f in new} - {text.lower()}
    rest = df.drop(*[c for c in df.columns if c.lower() in names])
    passed = [f for f in rest.schema if keep_text or f.name != text]
    return rest, [f.name for f in passed], StructType([*passed, *new])


def text_slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows whose texts hold about ``max_bytes``.

    A longer text gets a slice of its own, so a task never holds more decoded
    text than one slice.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


class WordCache(dict):
    """Values of recent words, computed when first asked for.

    At most two generations of ``limit`` words are kept, and words longer than
    ``longest`` characters are computed afresh, so memory stays bounded.
    """

    def __init__(self, compute: Callable, limit: int = 300_000, longest: int = 64):
        super().__init__()
        self.compute, self.limit, self.longest, self.older = compute, limit, longest, {}

    def __missing__(self, word):
        value = self.older.get(word)
        if value is None:
            value = self.compute(word)
        if len(word) <= self.longest:
            if len(self) >= self.limit:
                self.older = dict(self)
                self.clear()
            self[word] = value
        return value
