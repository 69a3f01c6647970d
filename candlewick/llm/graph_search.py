"""Approximate nearest neighbours by cosine, with one navigable graph per shard.

The vectors are dealt into shards of about ``shard_rows``. Each shard gets a
hierarchical navigable small-world graph, kept as flat arrays of neighbour
numbers: every vertex is in the lowest layer, and each layer above has a random
fraction of the one below. A search descends greedily to the lowest layer and
widens there. The index is a table with one row per shard. Queries travel in
blocks, each block meets every shard's graph once, and the shards' best are
merged into the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush, heapreplace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.session import materialize, ship_package

LINKS = 16
BUILD_WIDTH = 64
QUERY_BLOCK = 1000


class Graph:
    """Navigable small-world graph over unit vectors. ``layers[0]`` has room for
    ``2 * LINKS`` neighbours of every vertex, the layers above for ``LINKS``;
    free places hold -1."""

    def __init__(self, vectors: np.ndarray, layers: np.ndarray, top: np.ndarray):
        self.vectors, self.layers, self.top = vectors, layers, top
        self.entry = int(np.argmax(top)) if len(top) else -1

    @classmethod
    def build(cls, vectors: np.ndarray, seed: int = 0) -> Graph:
        n = len(vectors)
        # A vertex reaches layer l with a chance of LINKS ** -l.
        top = (-np.log(1 - np.random.default_rng(seed).random(n)) / np.log(LINKS)).astype(np.int32)
        graph = cls(vectors, np.full((int(top.max(initial=0)) + 1, n, 2 * LINKS), -1, np.int32), top)
        graph.entry = 0
        for vertex in range(1, n):
            graph._insert(vertex)
        return graph

    def _insert(self, vertex: int) -> None:
        query, level = self.vectors[vertex], int(self.top[vertex])
        highest = int(self.top[self.entry])
        near = [(float(self.vectors[self.entry] @ query), self.entry)]
        for layer in range(highest, -1, -1):
            near = self.search_layer(query, near, BUILD_WIDTH if layer <= level else 1, layer)
            if layer <= level:
                chosen = self._spread([v for _, v in near], np.array([s for s, _ in near]), LINKS)
                self.layers[layer, vertex, :len(chosen)] = chosen
                for other in chosen:
                    self._link(layer, other, vertex)
        if level > highest:
            self.entry = vertex

    def _link(self, layer: int, vertex: int, new: int) -> None:
        most = 2 * LINKS if layer == 0 else LINKS
        row = self.layers[layer, vertex]
        held = int(np.count_nonzero(row >= 0))
        if held < most:
            row[held] = new
            return
        others = np.append(row[:held], new)
        scores = self.vectors[others] @ self.vectors[vertex]
        order = np.argsort(-scores, kind="stable")
        kept = self._spread(others[order].tolist(), scores[order], most)
        row[:] = -1
        row[:len(kept)] = kept

    def _spread(self, candidates: list[int], scores: np.ndarray, most: int) -> list[int]:
        """Up to ``most`` candidates, nearest first, preferring those that are
        nearer to the vertex than to one already chosen, so that links lead in
        different directions."""
        if len(candidates) <= most // 2:
            return candidates
        among = self.vectors[candidates] @ self.vectors[candidates].T
        chosen, passed, covered = [], [], np.full(len(candidates), -2.0, np.float32)
        for i in range(len(candidates)):
            if covered[i] < scores[i]:
                chosen.append(i)
                np.maximum(covered, among[i], out=covered)
                if len(chosen) == most:
                    break
            else:
                passed.append(i)
        return [candidates[i] for i in [*chosen, *passed[:most - len(chosen)]]]

    def search_layer(self, query: np.ndarray, start: list[tuple[float, int]], width: int,
                     layer: int) -> list[tuple[float, int]]:
        """The ``width`` nearest vertices found from ``start``, as (cosine,
        vertex), nearest first."""
        seen = {v for _, v in start}
        open_ = [(-s, v) for s, v in start]
        best = sorted(start)
        open_.sort()
        links, vectors = self.layers[layer], self.vectors
        while open_:
            distance, vertex = heappop(open_)
            if len(best) >= width and -distance < best[0][0]:
                break
            fresh = [v for v in links[vertex].tolist() if v >= 0 and v not in seen]
            if not fresh:
                continue
            seen.update(fresh)
            for score, v in zip((vectors[fresh] @ query).tolist(), fresh):
                if len(best) < width:
                    heappush(best, (score, v))
                    heappush(open_, (-score, v))
                elif score > best[0][0]:
                    heapreplace(best, (score, v))
                    heappush(open_, (-score, v))
        return sorted(best, reverse=True)

    def search(self, query: np.ndarray, width: int) -> list[int]:
        near = [(float(self.vectors[self.entry] @ query), self.entry)]
        for layer in range(int(self.top[self.entry]), -1, -1):
            near = self.search_layer(query, near, 1 if layer else width, layer)
        return [v for _, v in near]


def _usable(vector: Column) -> Column:
    """Vectors with a direction: not null, all components finite, not all zero."""
    doubles = vector.cast("array<double>")
    return (F.coalesce(F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
            & F.exists(doubles, lambda x: x != 0))


def build_index(vectors: DataFrame, shard_rows: int = 8192, id_col: str = "vec_id",
                vector_col: str = "embedding") -> DataFrame:
    """Index every usable vector: one row ``(dimension, shard, ids, positions,
    vectors, top, layers)`` per shard, arrays as raw bytes, written to the
    shared folder. Equal vectors share a vertex. Vectors of different dimension
    never meet."""
    ship_package(vectors.sparkSession)
    rows = vectors.where(_usable(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
        F.size(vector_col).alias("dimension"))
    shards = max(1, -(-rows.count() // shard_rows))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id", kind="stable")
        distinct, positions = np.unique(np.stack(group["vector"].to_numpy()), axis=0, return_inverse=True)
        # In random order, as sorted vectors would make a poorly connected graph.
        order = np.random.default_rng(0).permutation(len(distinct))
        graph = Graph.build(_unit(distinct[order]))
        return pd.DataFrame({
            "dimension": [group["dimension"].iloc[0]], "shard": [group["shard"].iloc[0]],
            "ids": [group["id"].to_numpy(np.int64).tobytes()],
            "positions": [np.argsort(order)[positions.ravel()].astype(np.int32).tobytes()],
            "vectors": [distinct[order].tobytes()], "top": [graph.top.tobytes()], "layers": [graph.layers.tobytes()]})

    # The row number is in the hash so that repeated ids spread too.
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("id", F.monotonically_increasing_id()), F.lit(shards)).cast("int"))
    return materialize(dealt.groupBy("dimension", "shard").applyInPandas(
        build, "dimension int, shard int, ids binary, positions binary, vectors binary, top binary, layers binary"))


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def _cosines(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    return vectors @ query / (np.linalg.norm(vectors, axis=1) * np.linalg.norm(query))


def search_index(index: DataFrame, queries: DataFrame, k: int = 5, width: int = 128, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest indexed vectors of each query, other than its own id.

    Returns ``(query_id, rank, vec_id, score)``, nearest first and ties to the
    smaller id; ``score`` is the cosine in double precision. Queries without a
    direction (null, zero or non-finite vectors) have no rows, those with fewer
    candidates than ``k`` get all of them, and repeated queries are answered
    once. A larger ``width`` finds more of the true neighbours.
    """
    usable = queries.where(_usable(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
        F.size(vector_col).alias("dimension")).dropDuplicates(["id"])
    blocks = max(1, -(-usable.count() // QUERY_BLOCK))
    shards = index.select("dimension", "shard")
    blocked = (usable.groupBy("dimension", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
               .agg(F.collect_list("id").alias("query_ids"), F.flatten(F.collect_list("vector")).alias("queries")))
    meetings = blocked.join(shards, "dimension").join(index, ["dimension", "shard"])

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                yield _search_shard(row, k, width)

    found = (meetings.repartition("shard", "block")
             .mapInPandas(search, "query_id long, vec_id long, score double"))
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _search_shard(row, k: int, width: int) -> pd.DataFrame:
    """The best ``k`` of one shard for a block of queries."""
    ids, positions = np.frombuffer(row.ids, np.int64), np.frombuffer(row.positions, np.int32)
    vectors = np.frombuffer(row.vectors, np.float64).reshape(-1, row.dimension)
    graph = Graph(_unit(vectors), np.frombuffer(row.layers, np.int32).reshape(-1, len(vectors), 2 * LINKS),
                  np.frombuffer(row.top, np.int32))
    order = np.argsort(positions, kind="stable")  # ids ascend within a vertex
    first = np.searchsorted(positions[order], np.arange(len(vectors) + 1))
    queries = np.asarray(row.queries, np.float64).reshape(-1, row.dimension)
    out = []
    for query_id, query, unit in zip(row.query_ids, queries, _unit(queries)):
        near = graph.search(unit, max(width, k + 1))
        scores = _cosines(vectors[near], query)
        # No more than k + 1 ids of a vertex can matter: the smallest, and one that may be the query's own.
        hits = [(-s, int(i)) for v, s in zip(near, scores.tolist())
                for i in ids[order[first[v]:min(first[v + 1], first[v] + k + 1)]] if i != query_id]
        out += [(query_id, i, -s) for s, i in sorted(hits)[:k]]
    return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """Index ``vectors`` and search it for ``queries``; see ``search_index``."""
    return search_index(build_index(vectors, id_col=id_col, vector_col=vector_col), queries, k,
                        id_col=id_col, vector_col=vector_col)
