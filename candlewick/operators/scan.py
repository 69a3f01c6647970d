"""Running aggregates over long ordered series without one task per key.

A window partitioned only by a key (a trading pair, a portfolio) sends the
whole key to one task, and a hot key may hold a third of all rows. These
helpers cut each key's series into ordered blocks (for example an hour of
arrival time), aggregate each block, carry the running result of the
earlier blocks in a small table, and finish inside ``(key, block)``
windows. The result is exact and no task holds more than one block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_max_before(df: DataFrame, keys: Sequence[str], block: Column, order: Sequence[Column],
                       value: str, out: str) -> DataFrame:
    """Add ``out``: the largest non-null ``value`` among the rows before each
    row of its key, in ``order``; null when there is none.

    ``block`` must be non-decreasing along ``order`` within a key (such as a
    time bucket of the first ordering column).
    """
    return _running(df, keys, block, order, value, out, "max", inclusive=False)


def running_sum(df: DataFrame, keys: Sequence[str], block: Column, order: Sequence[Column],
                value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows up to and
    including each row, in ``order``."""
    return _running(df, keys, block, order, value, out, "sum", inclusive=True)


def running_count(df: DataFrame, keys: Sequence[str], block: Column, order: Sequence[Column],
                  out: str) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its key."""
    return _running(df.withColumn("_one", F.lit(1)), keys, block, order, "_one", out, "sum",
                    inclusive=True).drop("_one")


def _running(df: DataFrame, keys: Sequence[str], block: Column, order: Sequence[Column],
             value: str, out: str, op: str, inclusive: bool) -> DataFrame:
    agg = {"max": F.max, "sum": F.sum}[op]
    keys = list(keys)
    with_block = df.withColumn("_blk", block)
    totals = with_block.groupBy(*keys, "_blk").agg(agg(value).alias("_blk_total"))
    before_blocks = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, "_blk", agg("_blk_total").over(before_blocks).alias("_carry"))
    frame_end = Window.currentRow if inclusive else -1
    in_block = (Window.partitionBy(*keys, "_blk").orderBy(*order)
                .rowsBetween(Window.unboundedPreceding, frame_end))
    joined = _join_carry(with_block, carry, keys)
    inner = agg(value).over(in_block)
    if op == "max":
        combined = F.greatest(F.col("_carry"), inner)
    else:
        combined = F.coalesce(F.col("_carry"), F.lit(0)) + F.coalesce(inner, F.lit(0))
    return joined.withColumn(out, combined).drop("_blk", "_carry")


def running_max(df: DataFrame, keys: Sequence[str], block: Column, order: Sequence[Column],
                value: str, out: str) -> DataFrame:
    """Add ``out``: the largest ``value`` of the key's rows up to and
    including each row, in ``order``."""
    return _running(df, keys, block, order, value, out, "max", inclusive=True)


def neighbour_row(df: DataFrame, keys: Sequence[str], block: Column, order: Sequence[Column],
                  value: Column, out: str, direction: int) -> DataFrame:
    """Add ``out``: ``value`` of the next (``direction=1``) or previous
    (``-1``) row of the key in ``order``, null at the end.

    Inside a block this is ``lead``/``lag``; across blocks the first (or
    last) row of the neighbouring non-empty block is carried in a small
    per-block table.
    """
    keys = list(keys)
    with_block = df.withColumn("_blk", block).withColumn("_val", value).withColumn("_ord", F.struct(*order))
    if direction == 1:
        edge = with_block.groupBy(*keys, "_blk").agg(F.min_by("_val", "_ord").alias("_edge"))
        w = Window.partitionBy(*keys).orderBy("_blk")
        carry = edge.select(*keys, "_blk", F.lead("_edge").over(w).alias("_carry"))
        inner = F.lead("_val").over(Window.partitionBy(*keys, "_blk").orderBy(*order))
    else:
        edge = with_block.groupBy(*keys, "_blk").agg(F.max_by("_val", "_ord").alias("_edge"))
        w = Window.partitionBy(*keys).orderBy("_blk")
        carry = edge.select(*keys, "_blk", F.lag("_edge").over(w).alias("_carry"))
        inner = F.lag("_val").over(Window.partitionBy(*keys, "_blk").orderBy(*order))
    joined = _join_carry(with_block, carry, keys)
    in_block = Window.partitionBy(*keys, "_blk").orderBy(*order)
    is_edge = (F.row_number().over(in_block.orderBy(*[o.desc() for o in order])) == 1) if direction == 1 \
        else (F.row_number().over(in_block) == 1)
    return (joined.withColumn(out, F.when(is_edge, F.col("_carry")).otherwise(inner))
            .drop("_blk", "_val", "_ord", "_carry"))


def _join_carry(rows: DataFrame, carry: DataFrame, keys: list[str]) -> DataFrame:
    """Attach the carried value of each row's (key, block); keys may be null
    (a null key is a value of its own), so the join is null-safe."""
    renamed = carry.select(*[F.col(k).alias(f"_ck_{i}") for i, k in enumerate(keys)],
                           F.col("_blk").alias("_ck_blk"), F.col("_carry"))
    cond = [rows[k].eqNullSafe(renamed[f"_ck_{i}"]) for i, k in enumerate(keys)]
    cond.append(rows["_blk"] == renamed["_ck_blk"])
    joined = rows.join(renamed, cond, "left")
    return joined.drop(*[f"_ck_{i}" for i in range(len(keys))], "_ck_blk")
