"""Plan-shaping helpers for expensive column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, *columns: Column) -> DataFrame:
    """Append ``columns`` computed exactly once per row.

    Catalyst freely inlines a projected expression into every later
    use of its alias, and pushes filters below projections by substituting the
    expression. For cheap expressions that is right; for a JSON parse or an
    array aggregate it multiplies the work (a filter on a statistic would
    recompute it, and a lambda over an array would recompute an inlined
    mean for every element). Emitting the values through a one-row
    generator makes them plain columns that later operators only read.
    """
    return df.select("*", F.inline(F.array(F.struct(*columns))))


def fresh_columns(df: DataFrame) -> DataFrame:
    """Re-select every column under its own name, giving new attribute ids.

    Two inputs derived from one table (or from a checkpoint of it, which
    keeps the ids) would otherwise make a join or cogroup between them
    ambiguous.
    """
    return df.select(*[F.col(c).alias(c) for c in df.columns])
