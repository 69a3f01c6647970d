"""Connected components of a link table, computed on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links (a, b)``; ``root`` is the
    smallest node that can be reached.

    Alternates the large-star and small-star steps: each hangs a node's larger
    (or smaller) neighbours on its smallest one, until every component is a
    star. Minima are aggregated before they are joined back, so a hub with many
    neighbours is not gathered in one task, and each step is a written table.
    """
    edges = materialize(_larger_first(links.select("a", "b")))
    before = _signature(edges)
    while True:
        edges = materialize(_small_star(materialize(_large_star(edges))))
        after = _signature(edges)
        if after == before:
            roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
        before = after


def _larger_first(edges: DataFrame) -> DataFrame:
    return (edges.where(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("least"))
    least = least.select("hub", F.least("hub", "least").alias("least"))
    upward = edges.select(F.col("b").alias("hub"), F.col("a").alias("other"))
    return _larger_first(upward.join(least, "hub").select(F.col("other").alias("a"), F.col("least").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("least"))
    below = edges.select(F.col("a").alias("hub"), F.col("b").alias("other")).join(least, "hub")
    return _larger_first(below.select(F.col("other").alias("a"), F.col("least").alias("b"))
                         .unionByName(least.select(F.col("hub").alias("a"), F.col("least").alias("b"))))


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
