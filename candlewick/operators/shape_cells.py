"""Nearest patterns by shape: an inverted file over clustered pattern vectors.

The patterns of a pair are dealt into cells around shape centroids. The number of
cells and the patterns in one both grow with the square root of the pair's
history. Where a query would look into all cells anyway, the history is not dealt
but searched whole, in blocks of time. Elsewhere a query looks into the few cells
nearest to it first. The best found there tell how near a pattern must be to
matter; no pattern of a cell is nearer than its centroid's distance less the
cell's radius. The exact search then looks into the cells that this bound leaves,
the approximate one only where a query has not found enough. All other cells are
never read for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.neighbors import local_top_k, nearest_patterns
from candlewick.session import materialize, ship_package

SAMPLE = 20_000          # patterns that the centroids are fitted on
MOST_LEVELS = 6          # cells per pair: 1, 4, 16, ... 1,024
PART_SECONDS = 90 * 86_400


def fit_centroids(sample: np.ndarray, levels: int, rounds: int = 6) -> list[np.ndarray]:
    """Centroids of the sampled vectors for each level, four times as many as
    for the level before."""
    numbers, found = np.random.default_rng(0), []
    distinct = np.unique(sample, axis=0)
    for level in range(levels):
        centroids = distinct[numbers.permutation(len(distinct))[:4 ** level]]
        for _ in range(rounds):
            nearest = _distances(sample, centroids).argmin(axis=1)
            sums = np.zeros_like(centroids)
            np.add.at(sums, nearest, sample)
            sizes = np.bincount(nearest, minlength=len(centroids))
            centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
        found.append(centroids)
    return found


def _distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squares = (vectors ** 2).sum(axis=1)[:, None] - 2 * vectors @ centroids.T + (centroids ** 2).sum(axis=1)
    return np.sqrt(np.maximum(squares, 0))


def _vectors(frame: pd.DataFrame) -> np.ndarray:
    return np.stack(frame["vector"].to_numpy()).astype(np.float64)


def nearest_by_shape(queries: DataFrame, patterns: DataFrame, k: int, strict: bool, probe: int = 8,
                     exact: bool = True, coarseness: float = 32.0) -> DataFrame:
    """Top ``k`` patterns per query, with the arguments and columns of
    ``nearest_patterns``.

    With ``exact`` the result is the same. Without, a query that finds ``k``
    patterns in its ``probe`` nearest cells is done; the distances are still
    exact, but a nearer pattern elsewhere can be missed. A pair with ``n`` patterns
    has about ``sqrt(n) / coarseness`` cells.
    """
    # The square root of a pair's patterns, in powers of four.
    sizes = materialize(patterns.groupBy("pair").agg(F.count("*").alias("n")).select(
        "pair", F.greatest(F.lit(0), F.least(F.lit(MOST_LEVELS - 1), F.round(F.log(4.0, F.sqrt("n") / coarseness)))).cast("int").alias("level")))
    dealt = F.pow(F.lit(4.0), "level") > probe
    long = sizes.where(dealt)
    highest = long.agg(F.max("level")).first()[0]
    if highest is None:
        return nearest_patterns(queries, patterns, k, strict)
    queries, short = materialize(queries), sizes.where(~dealt).select("pair")
    return _nearest_in_cells(queries, patterns, long, highest + 1, k, strict, probe, exact).unionByName(
        nearest_patterns(queries.join(short, "pair"), patterns.join(short, "pair"), k, strict))


def _nearest_in_cells(queries: DataFrame, patterns: DataFrame, sizes: DataFrame, levels: int, k: int, strict: bool,
                      probe: int, exact: bool) -> DataFrame:
    """``nearest_by_shape`` for the pairs of ``sizes``, whose patterns are dealt into ``4 ** level`` cells."""
    ship_package(queries.sparkSession)
    rows = patterns.join(sizes, "pair").select("pair", "level", "vector", F.unix_micros("available_at").alias("avail_us"),
                                               F.unix_micros("window_start").alias("ws_us"))
    sample = rows.orderBy(F.xxhash64("pair", "ws_us")).limit(SAMPLE).select("vector").toPandas()
    centroids = fit_centroids(_vectors(sample), levels)

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for level, some in frame.groupby("level"):
                away = _distances(_vectors(some), centroids[level])
                yield some.assign(cell=away.argmin(axis=1).astype(np.int32), away=away.min(axis=1))

    cells = materialize(rows.mapInPandas(
        deal, "pair string, vector array<float>, avail_us long, ws_us long, level int, cell int, away double"))
    radii = [np.full(len(c), -1.0) for c in centroids]  # empty cells keep -1
    for row in cells.groupBy("level", "cell").agg(F.max("away").alias("radius")).collect():  # at most one per centroid
        radii[row.level][row.cell] = row.radius

    asked = materialize(queries.select("pair", "qid", F.unix_micros("cutoff").alias("cutoff_us"), "vector").join(sizes, "pair"))

    def visits(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """One row per query and cell to look into. ``reach`` is the distance that a
        pattern must not exceed, null at first."""
        for frame in frames:
            for level, some in frame.groupby("level"):
                away, radius = _distances(_vectors(some), centroids[level]), radii[level]
                order = np.where(radius >= 0, away, np.inf).argsort(axis=1, kind="stable")
                nearest = np.zeros(away.shape, bool)
                np.put_along_axis(nearest, order[:, :probe], True, axis=1)
                reach = some["reach"].to_numpy(np.float64)[:, None]
                # A little slack keeps rounding from hiding a pattern on the edge.
                later = ~nearest & (np.maximum(away - radius - 1e-6, 0) ** 2 <= reach)
                query, cell = np.nonzero(np.where(np.isnan(reach), nearest, later) & (radius >= 0))
                yield some.iloc[query][["pair", "qid", "cutoff_us", "vector"]].assign(
                    cell=cell.astype(np.int32), part=some["cutoff_us"].to_numpy()[query] // (PART_SECONDS * 1_000_000))

    def look(wanted: DataFrame) -> DataFrame:
        met = materialize(wanted.mapInPandas(
            visits, "pair string, qid long, cutoff_us long, vector array<float>, cell int, part long"))
        keys = met.select("pair", "cell", "part").distinct()
        left = met.groupBy("pair", "cell", "part")
        right = cells.select("pair", "cell", "vector", "avail_us", "ws_us").join(keys, ["pair", "cell"])
        right = right.select(F.col("pair").alias("p_pair"), F.col("cell").alias("p_cell"), F.col("part").alias("p_part"),
                             "vector", "avail_us", "ws_us").groupBy("p_pair", "p_cell", "p_part")
        return left.cogroup(right).applyInPandas(
            local_top_k(k, strict), "pair string, qid long, window_start timestamp, distance double")

    first = materialize(_best(look(asked.withColumn("reach", F.lit(None).cast("double"))), k))
    reached = first.groupBy("pair", "qid").agg(F.count("*").alias("n"), F.max("distance").alias("worst"))
    far = F.when(F.coalesce("n", F.lit(0)) < k, F.lit(float("inf"))).otherwise(F.col("worst"))
    again = asked.join(reached, ["pair", "qid"], "left").withColumn("reach", far).drop("n", "worst")
    more = look(again if exact else again.where(F.col("reach") == float("inf")))
    return _best(first.drop("rank").unionByName(more), k)


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("pair", "qid").orderBy("distance", "window_start")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
