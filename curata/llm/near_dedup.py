"""Near-duplicate documents by b-bit MinHash.

A document is its set of word shingles.  Documents with equal sets are one
node.  Each node has a signature of minima; nodes whose minima agree over a
whole band are candidates.  Only the low bits of each minimum are kept and
packed: counting equal ones, corrected for chance, estimates the similarity
and drops most false candidates before the full sets are compared.

A band's nodes are first compared with one of them, not with each other: each
node with the few most similar of its bands' leaders.  What that links is one
component, and only nodes of different components that look similar are
compared further: pair by pair where a band has few nodes, and in blocks where
it has many, as most of a large group may look alike without being linked.  A
block's sets are compared at once and yield no more links than components.
Every pair that shares a band is compared or already connected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curata.llm.components import connected_components
from curata.llm.texts import WordCache, text_slices
from curata.session import materialize, scratch, ship_package

#: 32 bands of 5 minima: a pair of similarity 0.8 shares no band once in 300,000 times.
BANDS, ROWS, BITS = 32, 5, 4
#: Five standard deviations of the estimate at similarity 0.8.
SLACK = 0.17
#: Bands of more nodes are compared in blocks of about so many nodes and shingles.
CROWD, BLOCK_NODES, BLOCK_SHINGLES = 64, 1024, 1 << 19
_MULTIPLIERS = np.random.default_rng(11).integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None, size: int, of_word: WordCache) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case.  A text with fewer words than ``size`` is one shingle; one
    without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(of_word.__getitem__, words), np.uint64, len(words))
    width = min(size, len(words))
    rolled = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        rolled = _mix(rolled + hashes[k : len(hashes) - width + 1 + k])
    return np.unique(rolled)


def sign(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and packed low bits of a set's minima."""
    minima = np.full(len(_MULTIPLIERS), np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 4096):
        part = shingles[at : at + 4096]
        np.minimum(minima, (_MULTIPLIERS[:, None] * part).min(axis=1), out=minima)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in minima.reshape(BANDS, ROWS).T:
        keys = _mix(keys + column)
    low = ((minima >> np.uint64(40)) & np.uint64((1 << BITS) - 1)).astype(np.uint8)
    return keys.view(np.int64), (low[::2] | (low[1::2] << 4)).view(np.int64)


def _word_hashes() -> WordCache:
    return WordCache(xxhash.xxh3_64_intdigest, 200_000)


def sign_documents(docs: DataFrame, size: int, text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``node`` (a hash of the set), ``bands`` and ``bits`` of every document."""

    def run(batches):
        of_word = _word_hashes()
        for batch in text_slices(batches, text):
            rows = []
            for value in batch.column(text).to_pylist():
                shingles = shingle_set(value, size, of_word)
                if len(shingles):
                    rows.append((len(shingles), xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63), *sign(shingles)))
                else:
                    rows.append((0, None, None, None))
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "n_shingles", "node", "bands", "bits"])

    schema = "doc_id long, n_shingles long, node long, bands array<long>, bits array<long>"
    return docs.select(F.col("doc_id").cast("long"), text).mapInArrow(run, schema)


def node_sets(docs: DataFrame, size: int, text: str = "text") -> DataFrame:
    """``node`` and ``shingles`` of every document that has words."""

    def run(batches):
        of_word = _word_hashes()
        for batch in text_slices(batches, text, 2 << 20):
            sets = [s for s in (shingle_set(t, size, of_word) for t in batch.column(text).to_pylist()) if len(s)]
            nodes = [xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes, pa.int64()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], names=["node", "shingles"]
            )

    return docs.select(text).mapInArrow(run, "node long, shingles array<long>")


def estimate_similarity(a: str, b: str) -> Column:
    """Similarity of two packed signatures, corrected for low bits that agree by chance."""
    unequal = F.lit(0)
    for k in range(BANDS * ROWS * BITS // 64):
        x = F.col(a)[k].bitwiseXOR(F.col(b)[k])
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2)).bitwiseAND(F.lit(0x1111111111111111))
        unequal = unequal + F.bit_count(x)
    return 1 - unequal / (BANDS * ROWS * (1 - 1 / (1 << BITS)))


def look_alike(percent: int) -> Column:
    """Whether a pair (``n_a``, ``bits_a``, ``n_b``, ``bits_b``) may reach the similarity."""
    sizes = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    return sizes & (estimate_similarity("bits_a", "bits_b") >= percent / 100 - SLACK)


def confirm_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``, ...) whose full sets share at least ``percent`` of their union."""
    full = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a")
    full = full.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return full.where(100 * common >= percent * (F.size("set_a") + F.size("set_b") - common)).drop("set_a", "set_b")


def count_common(owners: np.ndarray, shingles: np.ndarray, n: int, rare: int = 16) -> np.ndarray:
    """How many shingles each two of ``n`` sets share, from the sets' elements."""
    order = np.argsort(shingles, kind="stable")
    owners, shingles = owners[order], shingles[order]
    starts = np.flatnonzero(np.r_[True, shingles[1:] != shingles[:-1]])
    held = np.diff(np.r_[starts, len(shingles)])
    common = np.zeros((n, n), np.float32)
    few = np.repeat(held <= rare, held)
    some, of = shingles[few], owners[few]
    for k in range(1, rare):  # holders of a rare shingle stand next to each other
        at = np.flatnonzero(some[k:] == some[:-k])
        np.add.at(common, (of[at], of[at + k]), 1)
    common += common.T
    of, column = owners[~few], np.repeat(np.arange((held > rare).sum()), held[held > rare])
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        low, high = np.searchsorted(column, (first, first + 2048))
        holds = np.zeros((n, 2048), np.float32)
        holds[of[low:high], column[low:high] - first] = 1
        common += holds @ holds.T
    return common


def link_sets(components: np.ndarray, owners: np.ndarray, shingles: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (component, smallest component it reaches) that similar sets make between components."""
    n = len(components)
    sizes = np.bincount(owners, minlength=n)
    linked = (100 + percent) * count_common(owners, shingles, n).astype(np.int64) >= percent * (sizes[:, None] + sizes)
    names, of = np.unique(components, return_inverse=True)
    least = np.arange(len(names))
    while True:
        lower = least.copy()
        np.minimum.at(lower, of, np.where(linked, least[of].astype(np.int32), n).min(axis=1))
        lower = lower[lower]
        if (lower == least).all():
            moved = np.flatnonzero(least != np.arange(len(names)))
            return names[moved], names[least[moved]]
        least = lower


def link_crowds(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (``of_a``, ``of_b``) between components of ``members`` (``band``, ``node``, ``component``, ``n_shingles``).

    A band's nodes are dealt into blocks, and each two blocks are compared in a group of their own.
    """
    needed = F.greatest(F.count("*") / BLOCK_NODES, F.sum("n_shingles") / BLOCK_SHINGLES)
    dealt = members.join(members.groupBy("band").agg(F.ceil(needed).alias("blocks")), "band")
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("node"), "blocks")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "component")

    def link(table: pa.Table) -> pa.Table:
        held = table["shingles"].combine_chunks()
        owners = np.repeat(np.arange(len(held)), pc.list_value_length(held).to_numpy())
        found = link_sets(table["component"].to_numpy(), owners, held.flatten().to_numpy(), percent)
        return pa.table(dict(zip(("of_a", "of_b"), map(pa.array, found))))

    full = dealt.join(sets, "node").select("band", "low", "high", "component", "shingles")
    return full.groupBy("band", "low", "high").applyInArrow(link, "of_a long, of_b long").distinct()


def _side(nodes: DataFrame, name: str, *more: str | Column) -> DataFrame:
    """``nodes`` with their columns named for one side of a pair."""
    return nodes.select(*more, F.col("node").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("bits").alias(f"bits_{name}"))


def link_nodes(nodes: DataFrame, docs: DataFrame, size: int, percent: int, text: str = "text") -> DataFrame:
    """``node`` and ``component`` of every node that shares a band with another."""
    # Sets, bands and pairs are several times the size of the result and go once it is written.
    with scratch(docs.sparkSession) as keep:
        members = nodes.select("node", F.explode("bands").alias("band"))
        # One order of nodes for all bands: those of a large group then share a few leaders.
        crowded = members.groupBy("band").agg(F.count("*").alias("n"), F.min_by("node", F.xxhash64("node")).alias("leader")).where("n > 1")
        members = keep(members.join(crowded, "band").select("band", "node", "leader"), "bands")
        nodes = keep(nodes.join(members.select("node").distinct(), "node", "left_semi"), "nodes")
        # The sets of candidates alone.
        texts = docs.select(F.col("doc_id").cast("long").alias("id"), text).join(nodes.select("doc_id"), F.col("id").eqNullSafe(F.col("doc_id")), "left_semi")
        sets = keep(node_sets(texts, size, text).join(nodes.select("node"), "node", "left_semi").dropDuplicates(["node"]), "sets")

        stars = members.where("node <> leader").select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct()
        stars = stars.join(_side(nodes, "a"), "a").join(_side(nodes, "b"), "b").where(look_alike(percent))
        # At most one leader per band: the list is short.
        nearest = F.sort_array(F.collect_list(F.struct(estimate_similarity("bits_a", "bits_b").alias("estimate"), "a")), asc=False)
        pairs = stars.groupBy("b").agg(F.slice(nearest, 1, 2).alias("nearest")).select("b", F.explode("nearest.a").alias("a"))
        components = connected_components(confirm_links(pairs, sets, percent))

        of = F.coalesce("component", "node")
        labelled = members.select("band", "node").join(components, "node", "left").select("band", "node", of.alias("component"))
        mixed = labelled.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n_members"))
        mixed = mixed.where("low < high").select("band", "n_members")
        mixed = keep(labelled.join(mixed, "band").join(nodes, "node"), "mixed")
        crowds = keep(link_crowds(mixed.where(F.col("n_members") > CROWD), sets, percent), "crowds")
        few = mixed.where(F.col("n_members") <= CROWD)
        one, other = (_side(few, k, "band", F.col("component").alias(f"of_{k}"), F.col("bands").alias(f"bands_{k}")) for k in ("a", "b"))
        # A pair counts in the first band that it shares; if that is a crowded one, it has been compared.
        first = F.array_intersect("bands_a", "bands_b")[0] == one["band"]
        across = one.join(other, (one["band"] == other["band"]) & (F.col("of_a") < F.col("of_b")) & look_alike(percent) & first)
        across = keep(across.select("a", "b", "of_a", "of_b", estimate_similarity("bits_a", "bits_b").alias("estimate")), "across")
        # The likeliest pair of two components first; if it links them, their other pairs need no look.
        likeliest = across.groupBy("of_a", "of_b").agg(F.max_by(F.struct("a", "b"), "estimate").alias("pair")).select("pair.*", "of_a", "of_b")
        joined = keep(confirm_links(likeliest, sets, percent).select("of_a", "of_b"), "joined")
        rest = confirm_links(across.join(joined, ["of_a", "of_b"], "left_anti"), sets, percent).select("of_a", "of_b")
        joined = joined.union(rest).union(crowds).select(F.col("of_a").alias("a"), F.col("of_b").alias("b"))
        merged = connected_components(joined).select(F.col("component").alias("merged"), F.col("node").alias("component"))
        labels = nodes.join(components, "node", "left").select("node", of.alias("component")).join(merged, "component", "left")
        return materialize(labels.select("node", F.coalesce("merged", "component").alias("component")), "components")


def group_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, text: str = "text") -> DataFrame:
    """Components of documents linked by similar shingle sets.

    Two documents are linked when their sets of ``size``-word shingles share at
    least ``percent`` of their union.  Returns one row per input row:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that can be
    reached over links, its own included) and ``kept`` (whether that is its own
    id).  NULL, empty and blank texts have no shingles and are linked with
    nothing; a NULL id is reported as such and never names a component that
    has another id.  Repeated rows are linked with each other; other columns are not
    used; no rows give no rows.
    """
    ship_package(docs.sparkSession)
    signed = materialize(sign_documents(docs, size, text), "signatures")
    nodes = signed.where("node IS NOT NULL").groupBy("node", "n_shingles").agg(
        F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"), F.first("bits").alias("bits")
    )
    nodes = materialize(nodes, "nodes")
    components = link_nodes(nodes, docs, size, percent, text)
    least = nodes.join(components, "node", "left").select("node", "doc_id", F.coalesce("component", "node").alias("component"))
    names = least.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = least.join(names, "component").select("node", "component_id")
    return signed.join(named, "node", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("component_id", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"),
    )
