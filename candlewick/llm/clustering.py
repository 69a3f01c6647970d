"""K-means over whole-number vectors with exact, reproducible arithmetic.

Each vector looks for its nearest centroid with the threshold algorithm. Every
dimension has a list of the centroids sorted by their value there, which is
walked outward from the vector's own value. A centroid met in any list gets its
exact distance. One not met yet is at least as far as the squared steps of all
lists together, so the search stops as soon as that sum exceeds the best exact
distance. Many vectors walk side by side.

A round is one Spark job: tasks add up the vectors of each centroid, and only
these sums reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.session import materialize, ship_package

BLOCK = 4096


class CentroidLists:
    """Centroids sorted by value in every dimension."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.order = np.argsort(centroids, axis=0, kind="stable").T
        self.values = np.take_along_axis(centroids.T, self.order, axis=1)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid of each point (the smaller on ties)
        and the squared distance to it."""
        (dims, k), n = self.order.shape, len(points)
        best, cluster = np.full(n, np.iinfo(np.int64).max), np.zeros(n, np.int32)
        met = np.zeros((n, k), bool)
        above = np.stack([np.searchsorted(self.values[d], points[:, d]) for d in range(dims)], axis=1)
        below, each = above - 1, np.arange(dims)
        active, none = np.arange(n), np.iinfo(np.int64).max
        for _ in range(k):
            here, low, high = points[active], below[active], above[active]
            down = np.where(low >= 0, here - self.values[each, np.maximum(low, 0)], none)
            up = np.where(high < k, self.values[each, np.minimum(high, k - 1)] - here, none)
            goes_down = down <= up
            found = self.order[each, np.where(goes_down, low, high)]
            below[active], above[active] = low - goes_down, high + ~goes_down
            fresh = np.zeros((len(active), k), bool)
            fresh[np.arange(len(active))[:, None], found] = True
            fresh &= ~met[active]
            met[active] |= fresh
            for c in np.flatnonzero(fresh.any(axis=0)).tolist():
                rows = active[fresh[:, c]]
                distance = ((points[rows] - self.centroids[c]) ** 2).sum(axis=1)
                wins = (distance < best[rows]) | ((distance == best[rows]) & (c < cluster[rows]))
                best[rows[wins]], cluster[rows[wins]] = distance[wins], c
            frontier = (np.minimum(down, up) ** 2).sum(axis=1)
            active = active[(frontier <= best[active]) & ~met[active].all(axis=1)]
            if not len(active):
                break
        return cluster, best


def whole_points(vectors: DataFrame, dimension: int = 64, scale: int = 1024, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """``(id, point)``: every component x as the whole number floor(scale * x).

    Vectors of another dimension and those that are null or hold null, NaN or
    infinite components are left out."""
    doubles = F.col(vector_col).cast("array<double>")
    usable = (F.size(vector_col) == dimension) & F.forall(
        doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.coalesce(usable, F.lit(False))).select(
        F.col(id_col).alias("id"), F.transform(doubles, lambda x: F.floor(x * scale)).alias("point"))


def _blocks(batch: pa.RecordBatch, dimension: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    # Squared distances must fit 64 bits.
    most = int((2 ** 62 / dimension) ** 0.5) // 2
    for start in range(0, len(batch), BLOCK):
        rows = batch.slice(start, BLOCK)
        points = rows.column("point").flatten().to_numpy().reshape(-1, dimension)
        if len(points) and (points.max() > most or points.min() < -most):
            raise ValueError(f"components beyond {most} after scaling: use a smaller scale")
        yield rows, points


def _new_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Move every centroid to the floored mean of its points; one without
    points stays."""
    dimension = centroids.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = CentroidLists(centroids)
        for batch in batches:
            for _, block in _blocks(batch, dimension):
                cluster, _ = lists.nearest(block)
                order = np.argsort(cluster, kind="stable")
                found, first, sizes = np.unique(cluster[order], return_index=True, return_counts=True)
                sums = np.add.reduceat(block[order], first, axis=0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found), pa.array(sizes), pa.array(list(sums), pa.list_(pa.int64()))],
                    names=["cluster", "n", "sums"])

    parts = points.mapInArrow(add_up, "cluster int, n long, sums array<long>")
    rows = (parts.select("cluster", "n", F.posexplode("sums").alias("dimension", "part"))
            .groupBy("cluster", "dimension")
            .agg(F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).collect())
    moved = centroids.copy()
    for row in rows:
        moved[row.cluster, row.dimension] = int(row.total) // row.n
    return moved


def cluster_points(points: DataFrame, k: int = 8, rounds: int = 10, seed: str = "3") -> DataFrame:
    """Cluster ``(id, point)`` rows, all points of one dimension, around ``k``
    centroids.

    The points whose ``seed:id`` has the smallest SHA-256 are the first
    centroids, numbered in that order. Returns per row ``id, cluster, distance``
    (squared), ``cluster_inertia`` and ``inertia`` (distances summed over the
    cluster and over all) and ``centroid`` (array<long>). With fewer than ``k``
    points each is a centroid. Null ids come last as centroids, and repeated
    rows each count. No rows give no rows.
    """
    spark = points.sparkSession
    ship_package(spark)
    points = materialize(points.select("id", "point"))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    starts = points.orderBy(drawn.asc_nulls_last(), "point").limit(k).collect()
    result = ("id {}, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"
              .format(points.schema["id"].dataType.simpleString()))
    if not starts:
        return spark.createDataFrame([], result)
    centroids = np.array([row.point for row in starts], np.int64)
    for _ in range(rounds):
        moved = _new_centroids(points, centroids)
        if (moved == centroids).all():  # further rounds would change nothing
            break
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = CentroidLists(centroids)
        for batch in batches:
            for rows, block in _blocks(batch, centroids.shape[1]):
                cluster, distance = lists.nearest(block)
                yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(cluster), pa.array(distance)],
                                                 names=["id", "cluster", "distance"])

    assigned = materialize(points.mapInArrow(
        assign, f"id {points.schema['id'].dataType.simpleString()}, cluster int, distance long"))
    inertia = {row.cluster: row.total for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    # One row per centroid, so never more than k.
    clusters = spark.createDataFrame(
        [(c, total, sum(inertia.values()), centroids[c].tolist()) for c, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return (assigned.join(F.broadcast(clusters), "cluster")
            .select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"))
