"""Approximate nearest neighbours by largest inner product, over sharded graphs.

Vectors are dealt to shards of bounded size and similar length, so that a very
long one can't drown the differences between others in rounding.  Each shard links its vectors by
a directed graph: a greedy search from a fixed entry proposes neighbours for a
vector, and pruning keeps those that no kept neighbour already covers, with a
relaxed distance that leaves some long edges.  Queries run a beam search in every
shard in blocks, and the shards' answers are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curata.session import materialize, ship_package

DEGREE, BEAM, RELAXED = 32, 64, 1.2
SHARD_ROWS, BLOCK_ROWS = 8192, 2048


def beam_search(vectors: np.ndarray, graph: np.ndarray, entry: int, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest nodes that a search from ``entry`` finds for each query, and their distances.

    All queries advance together: each expands its nearest open node.  Unused
    places hold node -1.
    """
    n, rows = len(queries), np.arange(len(queries))
    seen = np.zeros((n, len(vectors) + 1), bool)
    seen[:, [entry, -1]] = True
    nodes = np.full((n, beam), -1)
    far = np.full((n, beam), np.inf, np.float32)
    done = np.ones((n, beam), bool)
    nodes[:, 0], done[:, 0] = entry, False
    far[:, 0] = ((queries - vectors[entry]) ** 2).sum(axis=1)
    norms = (vectors**2).sum(axis=1)
    own = (queries**2).sum(axis=1)
    while True:
        best = np.where(done, np.inf, far).argmin(axis=1)
        going = np.flatnonzero(~done[rows, best])
        if not len(going):
            return nodes, far
        best = best[going]
        done[going, best] = True
        near = graph[nodes[going, best]]
        new = ~seen[going[:, None], near]
        seen[going[:, None], near] = True
        distance = norms[near] - 2 * np.einsum("ijk,ik->ij", vectors[near], queries[going]) + own[going, None]
        distance[~new] = np.inf
        all_far = np.concatenate([far[going], distance], axis=1)
        keep = np.argpartition(all_far, beam - 1, axis=1)[:, :beam]
        far[going] = np.take_along_axis(all_far, keep, axis=1)
        nodes[going] = np.take_along_axis(np.concatenate([nodes[going], near], axis=1), keep, axis=1)
        done[going] = np.take_along_axis(np.concatenate([done[going], ~new], axis=1), keep, axis=1)


def prune(vectors: np.ndarray, owners: np.ndarray, proposed: np.ndarray, degree: int, relaxed: float) -> np.ndarray:
    """Choose up to ``degree`` diverse neighbours for each owner from those proposed (-1: none).

    The nearest is kept; what lies much nearer to it than to the owner is
    dropped; and so on.
    """
    if len(owners) > 256:
        return np.concatenate([prune(vectors, owners[k : k + 256], proposed[k : k + 256], degree, relaxed) for k in range(0, len(owners), 256)])
    points = vectors[proposed]
    norms = (points**2).sum(axis=2)
    apart = norms[:, :, None] + norms[:, None] - 2 * points @ points.transpose(0, 2, 1)
    far = ((points - vectors[owners][:, None]) ** 2).sum(axis=2)
    far[(proposed < 0) | (proposed == owners[:, None])] = np.inf
    kept = np.full((len(owners), degree), -1)
    rows = np.arange(len(owners))
    for k in range(degree):
        best = far.argmin(axis=1)
        there = np.isfinite(far[rows, best])
        if not there.any():
            break
        kept[there, k] = proposed[rows, best][there]
        far[relaxed * relaxed * apart[rows, best] <= far] = np.inf
        far[rows, best] = np.inf
    return kept


def build_graph(vectors: np.ndarray, degree: int = DEGREE, beam: int = BEAM, relaxed: float = RELAXED) -> tuple[np.ndarray, int]:
    """Neighbours of every vector (-1: none) and the entry, the vector nearest to the mean.

    Vectors are added in batches that double in size; each searches the graph so far, and its
    neighbours link back.
    """
    n = len(vectors)
    entry = int(((vectors - vectors.mean(axis=0)) ** 2).sum(axis=1).argmin())
    graph = np.full((n + 1, degree), -1)  # the last row is that of node -1
    order = np.random.default_rng(5).permutation(n)
    order = np.append(entry, order[order != entry])
    for relax in (1.0, relaxed):
        at, size = 1, 1
        while at < n:
            batch = order[at : at + size]
            found = beam_search(vectors, graph, entry, vectors[batch], beam)[0]
            # Those of one batch can't find each other yet: each is also offered some of them.
            others = batch[(np.arange(len(batch))[:, None] + np.arange(1, 9)) % len(batch)]
            graph[batch] = prune(vectors, batch, np.concatenate([found, graph[batch], others], axis=1), degree, relax)
            targets, sources = graph[batch].ravel(), np.repeat(batch, degree)
            sources, targets = sources[targets >= 0], targets[targets >= 0]
            by = np.argsort(targets, kind="stable")
            linked, first, count = np.unique(targets[by], return_index=True, return_counts=True)
            back = np.full((len(linked), min(int(count.max()), 4 * degree)), -1)
            for k in range(back.shape[1]):
                has = count > k
                back[has, k] = sources[by][first[has] + k]
            graph[linked] = prune(vectors, linked, np.concatenate([graph[linked], back], axis=1), degree, relax)
            at, size = at + size, min(2 * size, 512)
    return graph, entry


def _usable(vector: Column) -> Column:
    """Whether a vector is set, finite throughout and not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def search_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query row.

    ``vectors`` has ``vec_id`` and ``embedding``.  Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score`` (in double precision); ties go to
    the smaller id, and a row is never its own neighbour.  Vectors that are NULL, zero or
    hold a NULL or non-finite component take no part; only vectors of equal
    length are compared; rows that repeat an id and its vector count once, and rows that share
    an id are no neighbours.  Equal vectors are one node with its smallest ids, so a vector that
    very many rows share costs no more than another.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("asks"))
    rows = rows.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding"))).distinct()
    largest = F.array_max(F.transform("embedding", F.abs))
    rows = materialize(rows.withColumn("size", F.size("embedding")).withColumn("largest", largest), "vectors")
    # k ids besides a query's own are enough for any answer.
    first = F.row_number().over(Window.partitionBy("size", "largest", "embedding").orderBy("vec_id"))
    nodes = rows.withColumn("nth", first).where(F.col("nth") <= k + 1)
    nodes = nodes.groupBy("size", "largest", "embedding").agg(F.sort_array(F.collect_set("vec_id")).alias("ids"))
    # The power of two nearest to a vector's length; vectors of length 1 are in the middle of theirs.
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.pow(x / F.col("largest"), F.lit(2.0)))
    nodes = materialize(nodes.withColumn("power", F.round(F.log2("largest") + F.log2(squares) / 2).cast("long")), "nodes")
    shards = nodes.groupBy("size", "power").agg(F.ceil(F.count("*") / shard_rows).cast("int").alias("shards"))
    blocks = rows.where("asks").groupBy("size").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    dealt = nodes.join(shards, ["size", "power"])
    dealt = dealt.withColumn("shard", F.col("power") * (1 << 32) + F.pmod(F.xxhash64(F.get("ids", F.lit(0))), "shards"))
    dealt = dealt.select("size", "shard", "embedding", "ids")

    def index(keys, table):
        points = _matrix(table["embedding"])
        scaled = points / np.abs(points).max()
        norms = (scaled**2).sum(axis=1)
        # One more component makes all lengths equal, and so the nearest vector that with the largest product.
        lifted = np.column_stack([scaled, np.sqrt(norms.max() - norms)]).astype(np.float32)
        graph, entry = build_graph(lifted)
        blob = [lifted.shape[1], entry, points.tobytes(), lifted.tobytes(), graph.astype(np.int32).tobytes()]
        return pa.table({"size": [keys[0].as_py()], "shard": [keys[1].as_py()], "width": blob[:1], "entry": blob[1:2], "points": blob[2:3], "lifted": blob[3:4], "graph": blob[4:], "ids": [table["ids"].combine_chunks()]}, schema=index_schema)

    index_schema = pa.schema([("size", pa.int32()), ("shard", pa.int64()), ("width", pa.int32()), ("entry", pa.int32()), ("points", pa.binary()), ("lifted", pa.binary()), ("graph", pa.binary()), ("ids", pa.list_(pa.list_(pa.int64())))])
    built = dealt.groupBy("size", "shard").applyInArrow(index, "size int, shard long, width int, entry int, points binary, lifted binary, graph binary, ids array<array<long>>")
    built = materialize(built, "graphs")

    # Blocks of queries, each of which meets every shard of its size.
    asked = rows.where("asks").join(blocks, "size").withColumn("block", F.pmod(F.xxhash64("vec_id", "embedding"), "blocks"))
    asked = asked.groupBy("size", "block").agg(F.collect_list(F.struct("vec_id", "embedding")).alias("queries"))

    def answer(batches):
        for batch in batches:
            for row in batch.to_pylist():
                points = np.frombuffer(row["points"]).reshape(-1, row["size"])
                lifted = np.frombuffer(row["lifted"], np.float32).reshape(-1, row["width"])
                graph = np.frombuffer(row["graph"], np.int32).reshape(-1, DEGREE)
                own = np.array([q["vec_id"] for q in row["queries"]])
                asked_for = np.array([q["embedding"] for q in row["queries"]], np.float64)
                out = []
                for at in range(0, len(own), 512):
                    part = asked_for[at : at + 512]
                    scaled = part / np.abs(part).max(axis=1, keepdims=True)  # a query's length doesn't change the order
                    found = beam_search(lifted, graph, row["entry"], np.column_stack([scaled, np.zeros(len(part))]).astype(np.float32), max(BEAM, 3 * k))[0]
                    scores = np.where(found < 0, -np.inf, np.einsum("ijk,ik->ij", points[found], part))
                    best = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
                    for query, nodes_, of in zip(own[at : at + 512].tolist(), np.take_along_axis(found, best, 1).tolist(), np.take_along_axis(scores, best, 1).tolist()):
                        pairs = [(-s, i) for node, s in zip(nodes_, of) if node >= 0 for i in row["ids"][node] if i != query]
                        out += [(query, i, -s) for s, i in sorted(pairs)[:k]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else ((), (), ()), (pa.int64(), pa.int64(), pa.float64()))], names=["query_id", "vec_id", "score"])

    pairs = asked.join(built, "size").repartition(spark.sparkContext.defaultParallelism * 2, "size", "shard", "block")
    found = pairs.mapInArrow(answer, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows."""
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
