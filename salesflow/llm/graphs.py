"""Nearest neighbours by inner product, from navigable small-world graphs.

Vectors are dealt to shards of bounded size. A shard's graph is layered: each layer
holds a share of the one below, and every node has a fixed number of places for
neighbours, so a layer is one flat array. A search walks from the top layer down to
all vectors and keeps the best it has met; the shards' results are merged.

One more component gives all vectors the same length, which makes the largest inner
product the smallest distance. Equal vectors are one node, whatever their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.llm.storage import written

DEGREE = 16
SHARD_ROWS = 16_384
BREADTH = 160
QUERY_BLOCK = 2048
INDEX = "dims int, shard int, ids binary, vectors binary, layers array<struct<nodes:binary,near:binary>>"


def search_layer(
    points: np.ndarray, near: np.ndarray, queries: np.ndarray, entries: np.ndarray, breadth: int, at_once: int = 4
) -> tuple[np.ndarray, np.ndarray]:
    """The ``breadth`` best nodes met from ``entries`` on, for all queries side by side.

    ``near`` has a row of neighbours for each node, -1 where a place is free.
    Returns nodes (-1: none) and their products, best first.
    """
    n = len(queries)
    rows = np.arange(n)[:, None]
    seen = np.zeros((n, len(points) + 1), bool)  # the last column stands for "none"
    seen[:, -1] = True
    width = max(breadth, entries.shape[1])
    found = np.full((n, width), -1, np.int64)
    found[:, : entries.shape[1]] = entries
    seen[rows, entries] = True
    score = np.full((n, width), -np.inf, np.float32)
    score[:, : entries.shape[1]] = np.where(entries >= 0, np.einsum("qd,qkd->qk", queries, points[entries]), -np.inf)
    done = found < 0
    active = np.arange(n)
    while len(active):
        f, s, d, a = found[active], score[active], done[active], np.arange(len(active))[:, None]
        next_best = np.argsort(np.where(d, np.inf, -s), axis=1, kind="stable")[:, :at_once]
        fresh = ~d[a, next_best]
        going = fresh.any(axis=1)
        if not going.all():
            active = active[going]
            if not len(active):
                break
            f, s, d, next_best, fresh = f[going], s[going], d[going], next_best[going], fresh[going]
            a = np.arange(len(active))[:, None]
        d[a, next_best] = True
        more = near[np.where(fresh, f[a, next_best], -1)].reshape(len(active), -1)
        more[np.repeat(~fresh, near.shape[1], axis=1)] = -1
        more = np.sort(more, axis=1)
        more[:, 1:][more[:, 1:] == more[:, :-1]] = -1
        more[seen[active[:, None], more]] = -1
        seen[active[:, None], more] = True
        gained = np.where(more >= 0, np.einsum("qd,qkd->qk", queries[active], points[more]), -np.inf)
        f, s = np.concatenate([f, more], axis=1), np.concatenate([s, gained], axis=1)
        d = np.concatenate([d, more < 0], axis=1)
        best = np.argsort(-s, axis=1, kind="stable")[:, :width]
        found[active], score[active], done[active] = f[a, best], s[a, best], d[a, best]
    return found, score


def _diverse(points: np.ndarray, nodes: np.ndarray, found: np.ndarray, degree: int) -> np.ndarray:
    """Up to ``degree`` of each node's candidates (best first), each nearer to it than to one chosen before.

    Free places go to the best of the others.
    """
    vectors = points[found]
    own = np.where(found >= 0, np.einsum("nd,nkd->nk", points[nodes], vectors), -np.inf)
    own[found == nodes[:, None]] = -np.inf
    between = vectors @ vectors.transpose(0, 2, 1)
    n, k = found.shape
    chosen, count = np.zeros((n, k), bool), np.zeros(n, int)
    for c in range(k):
        hidden = (chosen & (between[:, c, :] > own[:, c, None])).any(axis=1)
        take = ~hidden & (count < degree) & np.isfinite(own[:, c])
        chosen[:, c] = take
        count += take
    rank = np.where(np.isfinite(own), np.where(chosen, 0, 1), 2)
    order = np.argsort(rank, axis=1, kind="stable")[:, :degree]
    out = np.take_along_axis(np.where(np.isfinite(own), found, -1), order, axis=1)
    return np.pad(out, ((0, 0), (0, degree - out.shape[1])), constant_values=-1)


def build_layer(points: np.ndarray, degree: int, breadth: int = 64) -> np.ndarray:
    """Neighbours of all points; they join in growing batches, each linked to those before and beside it."""
    n = len(points)
    near = np.full((n, degree), -1, np.int64)
    at = 0
    while at < n:
        size = min(n - at, 256 if at == 0 else min(at, 1024))
        new = np.arange(at, at + size)
        beside = points[new] @ points[new].T
        np.fill_diagonal(beside, -np.inf)
        k = min(degree, size - 1)
        found = new[np.argsort(-beside, axis=1)[:, :k]] if k else np.zeros((size, 0), np.int64)
        if at:
            starts = np.tile(np.linspace(0, at - 1, 4).astype(np.int64), (size, 1))
            if at < 4:
                starts = starts[:, :1]
            met, _ = search_layer(points[:at], near[:at], points[new], starts, breadth)
            found = np.concatenate([found, met], axis=1)
        score = np.where(found >= 0, np.einsum("nd,nkd->nk", points[new], points[found]), -np.inf)
        found = np.take_along_axis(found, np.argsort(-score, axis=1, kind="stable"), axis=1)[:, :breadth]
        near[new] = _diverse(points, new, found, degree)
        # Links back: each neighbour chooses anew among its old and its new ones.
        tails, heads = np.repeat(new, degree), near[new].ravel()
        tails, heads = tails[heads >= 0], heads[heads >= 0]
        order = np.argsort(heads, kind="stable")
        tails, heads = tails[order], heads[order]
        hosts, first, count = np.unique(heads, return_index=True, return_counts=True)
        rank = np.arange(len(heads)) - np.repeat(first, count)
        offered = np.full((len(hosts), min(int(count.max(initial=0)), 2 * degree)), -1, np.int64)
        fits = rank < offered.shape[1]
        offered[np.repeat(np.arange(len(hosts)), count)[fits], rank[fits]] = tails[fits]
        both = np.sort(np.concatenate([near[hosts], offered], axis=1), axis=1)
        both[:, 1:][both[:, 1:] == both[:, :-1]] = -1
        score = np.where(both >= 0, np.einsum("nd,nkd->nk", points[hosts], points[both]), -np.inf)
        both = np.take_along_axis(both, np.argsort(-score, axis=1, kind="stable"), axis=1)
        near[hosts] = _diverse(points, hosts, both, degree)
        at += size
    return near


def build_graph(points: np.ndarray, degree: int = DEGREE) -> list[tuple[np.ndarray, np.ndarray]]:
    """Layers from the bottom up: their nodes and flat neighbour arrays.

    Each layer holds every ``degree``-th node of the one below, and neighbours are
    numbered within their layer. Points should come in random order.
    """
    layers, nodes = [], np.arange(len(points))
    while True:
        layers.append((nodes, build_layer(points[nodes], 2 * degree if not layers else degree)))
        if len(nodes) <= 4 * degree:
            return layers
        nodes = nodes[::degree]


def search_graph(points: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]], queries: np.ndarray, breadth: int) -> np.ndarray:
    """The best nodes of the graph for each query, best first."""
    entries = np.tile(np.arange(min(4, len(layers[-1][0]))), (len(queries), 1))
    for k in range(len(layers) - 1, -1, -1):
        nodes, near = layers[k]
        found, _ = search_layer(points[nodes], near, queries, entries, breadth if k == 0 else 8)
        if k:
            step = len(layers[k - 1][0]) and int(nodes[1] // layers[k - 1][0][1]) if len(nodes) > 1 else 1
            entries = np.where(found >= 0, found * step, found[:, :1] * step)
    return found


def _usable(vector: str) -> Column:
    """Vectors without missing or non-finite components that aren't all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def build_index(vectors: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """A stored row for each shard of distinct vectors (id, vector): see INDEX."""
    sizes = {r[0]: (r[1], float(r[2])) for r in vectors.groupBy(F.size("vector")).agg(
        F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    ).collect()}  # a row for each length of vector
    shards = F.lit(1)
    for dims, (n, _) in sizes.items():
        shards = F.when(F.size("vector") == dims, -(-n // shard_rows)).otherwise(shards)
    dealt = vectors.withColumns({"dims": F.size("vector"), "shard": F.pmod(F.xxhash64("id"), shards).cast("int")})

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.iloc[np.random.default_rng(0).permutation(len(rows))] if len(rows) > 1 else rows
        dims, shard = int(rows["dims"].iloc[0]), int(rows["shard"].iloc[0])
        raw = np.array(rows["vector"].tolist(), np.float32)
        layers = build_graph(_level(raw, sizes[dims][1]))
        return pd.DataFrame([{
            "dims": dims, "shard": shard, "ids": rows["id"].to_numpy("<i8").tobytes(), "vectors": raw.tobytes(),
            "layers": [{"nodes": a.astype("<i4").tobytes(), "near": b.astype("<i4").tobytes()} for a, b in layers],
        }])

    return written(dealt.groupBy("dims", "shard").applyInPandas(build, INDEX), "graphs")


def _level(raw: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component that makes all of them equally long."""
    rest = np.sqrt(np.maximum(longest - (raw.astype(np.float64) ** 2).sum(axis=1), 0))
    return np.concatenate([raw, rest[:, None].astype(np.float32)], axis=1)


def search_index(index: DataFrame, queries: DataFrame, k: int, breadth: int = BREADTH) -> DataFrame:
    """The ``k`` best vectors of every shard for each query (id, vector): query, id, score.

    Queries travel to the shards in blocks. Scores are inner products in double precision.
    """
    blocks = (
        queries.withColumns({"dims": F.size("vector"), "block": F.pmod(F.xxhash64("id"), F.lit(max(1, -(-queries.count() // QUERY_BLOCK))))})
        .groupBy("dims", "block")
        .agg(F.collect_list(F.struct("id", "vector")).alias("queries"))
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                ids = np.frombuffer(row["ids"], "<i8")
                raw = np.frombuffer(row["vectors"], np.float32).reshape(len(ids), -1)
                points = _level(raw, float((raw.astype(np.float64) ** 2).sum(axis=1).max()))
                layers = []
                for layer in row["layers"]:
                    nodes = np.frombuffer(layer["nodes"], "<i4").astype(np.int64)
                    layers.append((nodes, np.frombuffer(layer["near"], "<i4").astype(np.int64).reshape(len(nodes), -1)))
                for part in range(0, len(row["queries"]), 256):
                    asked = row["queries"][part : part + 256]
                    wanted = np.array([q["vector"] for q in asked], np.float32)
                    flat = np.concatenate([wanted, np.zeros((len(wanted), 1), np.float32)], axis=1)
                    found = search_graph(points, layers, flat, max(breadth, k))
                    exact = np.einsum("qd,qkd->qk", wanted.astype(np.float64), raw[found].astype(np.float64))
                    exact[found < 0] = -np.inf
                    best = np.lexsort((ids[found], -exact), axis=1)[:, :k]
                    exact, found = np.take_along_axis(exact, best, axis=1), np.take_along_axis(found, best, axis=1)
                    real = found >= 0
                    names = np.repeat(np.array([q["id"] for q in asked], np.int64), real.sum(axis=1))
                    yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(ids[found[real]]), pa.array(exact[real])], ["query", "id", "score"])

    # Each block goes to every shard of its length, so shards are searched in tasks of their own.
    shards = index.groupBy("dims").agg(F.max("shard").alias("last"))
    sent = blocks.join(F.broadcast(shards), "dims").withColumn("shard", F.explode(F.sequence(F.lit(0), "last"))).drop("last")
    return sent.join(index, ["dims", "shard"]).mapInArrow(search, "query long, id long, score double")


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, breadth: int = BREADTH) -> DataFrame:
    """For each query row of (vec_id, embedding) the ``k`` nearest other rows: query_id, rank, vec_id, score.

    Ties go to the smaller vec_id. Rows without a vec_id and vectors that are missing,
    zero or not finite take no part, and vectors of different lengths never meet.
    Of equal vectors the k + 1 smallest ids are candidates: no others can be among
    the nearest. A repeated vec_id with equal vectors counts once.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<float>").alias("vector")).where(_usable("vector") & F.col("vec_id").isNotNull())
    rows = rows.withColumn("vector", F.transform("vector", lambda x: x + F.lit(0.0).cast("float"))).distinct()
    order = Window.partitionBy("vector").orderBy("vec_id")
    members = written(rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1), "vectors")
    nodes = members.where("place = 1").select(F.col("vec_id").alias("id"), "vector")
    alike = members.join(nodes, "vector").select("id", "vec_id")
    queries = rows.where(is_query).join(nodes, "vector").select("id", F.col("vec_id").alias("query_id"), "vector")
    asked = written(queries, "queries")
    found = search_index(build_index(nodes), asked.dropDuplicates(["id"]).select("id", "vector"), k + 1, breadth)

    def best(partition: str, n: int) -> Column:
        return F.row_number().over(Window.partitionBy(partition).orderBy(F.desc("score"), "vec_id")) <= n

    top = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    merged = found.withColumn("place", F.row_number().over(top)).where(F.col("place") <= k + 1).drop("place")
    rows_found = merged.join(alike, "id").select("query", "vec_id", "score").withColumn("kept", best("query", k + 1)).where("kept")
    pairs = asked.select("id", "query_id").join(rows_found, F.col("id") == F.col("query")).where("vec_id != query_id")
    final = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
