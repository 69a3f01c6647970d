"""Exact nearest-pattern search within each pair, in bounded blocks.

Every query (a 12-point vector with a cut-off time) wants the ``k``
patterns of its pair with the smallest squared Euclidean distance among
those available by its cut-off. Emitting every (query, pattern) row pair
would be quadratic per pair, so both sides are cut into time blocks per
pair. Only block pairs that can hold an available
pattern are formed; each block pair meets in one ``cogroup`` task where
NumPy computes the distance matrix and keeps each query's local top ``k``
(with ties). A final ``row_number`` over the few survivors per query gives
the exact global top ``k``, ties broken by the earlier ``window_start``.
No task ever holds more than one block of queries and one of patterns.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.functions.columns import fresh_columns
from candlewick.session import materialize, ship_package

DEFAULT_BLOCK_SECONDS = 7 * 86_400
CELLS = 250_000  # distances computed at once: 2 MB, which stay in a core's cache

_LOCAL_SCHEMA = T.StructType([
    T.StructField("pair", T.StringType()),
    T.StructField("qid", T.LongType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("distance", T.DoubleType()),
])


def local_top_k(k: int, strict: bool):
    """Function for ``applyInPandas`` that keeps the best ``k`` patterns of one
    block, ties included, for each query of another.

    A matrix product gives all distances but for rounding. It leaves few patterns
    per query, whose distances are then summed exactly."""
    def run(q: pd.DataFrame, p: pd.DataFrame) -> pd.DataFrame:
        queries, patterns = _finite(q), _finite(p)
        if not len(queries[0]) or not len(patterns[0]):
            return pd.DataFrame({"pair": np.array([], object), "qid": np.array([], np.int64),
                                 "window_start": pd.to_datetime([], unit="us", utc=True), "distance": np.array([], np.float64)})
        (qv, q_cut, q_id), (pv, p_av, p_ws) = (_in_order(queries, q, "cutoff_us", "qid"), _in_order(patterns, p, "avail_us", "ws_us"))
        side = "left" if strict else "right"
        known = np.searchsorted(p_av, q_cut, side)  # a query's candidates are the first so many patterns
        q_square, p_square = (qv ** 2).sum(axis=1), (pv ** 2).sum(axis=1)
        slack = 1e-9 * (q_square + p_square.max())
        out_q, out_ws, out_d = [], [], []
        step = max(1, CELLS // len(pv))
        for lo in range(0, len(qv), step):
            hi = min(len(qv), lo + step)
            least, most = known[lo], known[hi - 1]
            if most == 0:
                continue
            near = (-2 * qv[lo:hi]) @ pv[:most].T
            near += p_square[:most]
            near += q_square[lo:hi, None]
            near[:, least:][np.arange(least, most) >= known[lo:hi, None]] = np.inf
            limit = np.minimum(_at_least_kth(near, k) + 2 * slack[lo:hi], np.finfo(np.float64).max)
            rows, cols = np.nonzero(near <= limit[:, None])
            # Squared distance summed dimension by dimension, in order.
            d = np.zeros(len(rows))
            for of_queries, of_patterns in zip(qv[lo:hi].T, pv.T):
                d += (of_queries[rows] - of_patterns[cols]) ** 2
            keep = _best_of_each(rows, d, k)
            out_q.append(q_id[lo:hi][rows[keep]])
            out_ws.append(p_ws[cols[keep]])
            out_d.append(d[keep])
        ws = np.concatenate(out_ws) if out_ws else np.array([], dtype=np.int64)
        return pd.DataFrame({
            "pair": q["pair"].iloc[0],
            "qid": np.concatenate(out_q) if out_q else np.array([], dtype=np.int64),
            "window_start": pd.to_datetime(ws, unit="us", utc=True),
            "distance": np.concatenate(out_d) if out_d else np.array([], dtype=np.float64),
        })
    return run


def _finite(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Positions and vectors of the rows that have a distance to others."""
    if frame.empty:
        return np.array([], np.int64), np.empty((0, 0))
    vectors = np.stack(frame["vector"].to_numpy()).astype(np.float64)
    rows = np.flatnonzero(np.isfinite(vectors).all(axis=1))
    return rows, vectors[rows]


def _in_order(finite: tuple[np.ndarray, np.ndarray], frame: pd.DataFrame, time: str, key: str) -> tuple[np.ndarray, ...]:
    """Vectors, times and keys by time."""
    rows, vectors = finite
    times = frame[time].to_numpy(np.int64)[rows]
    order = np.argsort(times, kind="stable")
    return vectors[order], times[order], frame[key].to_numpy(np.int64)[rows[order]]


def _at_least_kth(distances: np.ndarray, k: int) -> np.ndarray:
    """A bound that at least ``k`` distances of each row keep: the ``k``-th
    smallest minimum of groups of columns. Infinite without ``k`` columns."""
    n, width = distances.shape
    if width < k:
        return np.full(n, np.inf)
    size = max(1, min(32, width // (8 * k)))
    groups = width // size
    least = distances[:, :groups * size].reshape(n, size, groups).min(axis=1)
    return np.partition(least, k - 1, axis=1)[:, k - 1]


def _best_of_each(rows: np.ndarray, distances: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` smallest distances of each row, ties included."""
    order = np.lexsort((distances, rows))
    rows, distances = rows[order], distances[order]
    first, last = np.searchsorted(rows, rows, "left"), np.searchsorted(rows, rows, "right") - 1
    return order[distances <= distances[np.minimum(first + k - 1, last)]]


def nearest_patterns(queries: DataFrame, patterns: DataFrame, k: int, strict: bool,
                     block_seconds: int = DEFAULT_BLOCK_SECONDS) -> DataFrame:
    """Top ``k`` patterns per query.

    ``queries``: ``pair``, ``qid`` (unique long), ``cutoff`` (timestamp),
    ``vector``. ``patterns``: ``pair``, ``window_start``, ``available_at``,
    ``vector``. A pattern is a candidate when ``available_at < cutoff``
    (``strict``) or ``<=``. Returns ``pair, qid, window_start, distance,
    rank``.

    Blocks are spans of ``block_seconds`` of the cut-off and availability
    times. For one-minute candles a week-long block holds at most 10,080
    rows per pair, which bounds every task whatever the pair's share of the
    data; only block pairs whose earliest pattern precedes the latest
    cut-off are formed.
    """
    ship_package(queries.sparkSession)
    block_us = block_seconds * 1_000_000
    q = materialize(fresh_columns(queries.select("pair", "qid", "cutoff", "vector"))
                    .withColumn("cutoff_us", F.unix_micros("cutoff"))
                    .withColumn("qblock", F.floor(F.col("cutoff_us") / F.lit(block_us)).cast("long")))
    p = materialize(fresh_columns(patterns.select("pair", "window_start", "available_at", "vector"))
                    .withColumn("avail_us", F.unix_micros("available_at"))
                    .withColumn("ws_us", F.unix_micros("window_start"))
                    .withColumn("pblock", F.floor(F.col("avail_us") / F.lit(block_us)).cast("long")))
    q_blocks = q.groupBy("pair", "qblock").agg(F.max("cutoff_us").alias("_max_cut"))
    p_blocks = p.groupBy("pair", "pblock").agg(F.min("avail_us").alias("_min_av"))
    cond = (F.col("_min_av") < F.col("_max_cut")) if strict else (F.col("_min_av") <= F.col("_max_cut"))
    # Block pairs get fresh column names: they derive from both sides, and
    # joining them back by the original names would be ambiguous.
    block_pairs = materialize(q_blocks.join(p_blocks, "pair").where(cond)
                              .select(F.col("pair").alias("_bp_pair"), F.col("qblock").alias("_bp_q"),
                                      F.col("pblock").alias("_bp_p")))
    left = (q.join(block_pairs, (q["pair"] == block_pairs["_bp_pair"]) & (q["qblock"] == block_pairs["_bp_q"]))
            .select("pair", "qblock", F.col("_bp_p").alias("pblock"), "qid", "cutoff_us", "vector"))
    right = (p.join(block_pairs, (p["pair"] == block_pairs["_bp_pair"]) & (p["pblock"] == block_pairs["_bp_p"]))
             .select("pair", F.col("_bp_q").alias("qblock"), "pblock", "ws_us", "avail_us", "vector"))
    local = (left.groupBy("pair", "qblock", "pblock")
             .cogroup(right.groupBy("pair", "qblock", "pblock"))
             .applyInPandas(local_top_k(k, strict), _LOCAL_SCHEMA))
    w = Window.partitionBy("pair", "qid").orderBy("distance", "window_start")
    return local.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
