"""OHLC candles from ticks, vendor history and the combined candle table.

One candle operator serves every width and both batch and streaming input:
``groupBy(pair, window)`` with ``min_by``/``max_by`` on an explicit ordering
key. Spark aggregates partially on the map side, so the shuffle carries at
most one row per pair, window and input partition; a hot pair is spread over
its many windows and never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CANDLE_COLUMNS = ["pair", "window_start", "window_end", "open", "high", "low", "close", "tick_count"]


def tick_order_key() -> Column:
    """Order of ticks inside a candle: event time, then sequence with nulls
    first, then arrival id."""
    return F.struct(F.col("event_time"), F.col("sequence").isNotNull(), F.col("sequence"),
                    F.col("arrival_id"))


def candles(ticks: DataFrame, width: str = "1 minute") -> DataFrame:
    """Roll ticks into ``[start, start + width)`` candles aligned to UTC.

    Empty windows give no row. ``tick_count`` counts ticks; the feed carries
    no traded volume.
    """
    key = tick_order_key()
    w = F.window("event_time", width)
    return (ticks.groupBy("pair", w.alias("w"))
            .agg(F.min_by("price", key).alias("open"),
                 F.max("price").alias("high"),
                 F.min("price").alias("low"),
                 F.max_by("price", key).alias("close"),
                 F.count(F.lit(1)).alias("tick_count"))
            .select("pair", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "open", "high", "low", "close", "tick_count"))


def candle_range(candle_table: DataFrame, pair: str, as_of: str, minutes: int = 60) -> DataFrame:
    """One pair's candles with ``as_of - minutes <= window_start <= as_of``;
    ``tick_count`` is shown as ``volume``."""
    end = F.lit(as_of).cast("timestamp")
    start = end - F.expr(f"INTERVAL {int(minutes)} MINUTES")
    return (candle_table
            .where((F.col("pair") == F.lit(pair)) & (F.col("window_start") >= start)
                   & (F.col("window_start") <= end))
            .select("window_start", "open", "high", "low", "close",
                    F.col("tick_count").alias("volume"))
            .orderBy("window_start"))


def recent_candles(candle_table: DataFrame, n: int = 60) -> DataFrame:
    """The newest ``n`` candles of every pair, ``rn`` 1 for the newest.

    ``row_number() <= n`` plans as a ``WindowGroupLimit``, which keeps only
    the first ``n`` rows of each pair before and after the shuffle, so a
    pair with a very long history costs a sort of its own rows only.
    """
    from pyspark.sql import Window
    w = Window.partitionBy("pair").orderBy(F.col("window_start").desc())
    return (candle_table.select("pair", "window_start", "open", "high", "low", "close", "tick_count")
            .withColumn("rn", F.row_number().over(w))
            .where(F.col("rn") <= n))


def combine_live_and_vendor(live: DataFrame, vendor: DataFrame) -> DataFrame:
    """The candle table: live candles plus vendor candles for minutes the
    live feed lacks. Live wins on a shared (pair, minute).

    One union and a first-row-per-key limit (planned as a partial
    ``WindowGroupLimit`` before the shuffle) instead of an anti-join, so
    the live candles, and the raw feed behind them, are computed once.
    """
    from pyspark.sql import Window
    both = (live.select(*CANDLE_COLUMNS, F.lit("live").alias("source"), F.lit(0).alias("_prio"))
            .unionByName(vendor.select(*CANDLE_COLUMNS, F.lit("vendor").alias("source"), F.lit(1).alias("_prio"))))
    first = Window.partitionBy("pair", "window_start").orderBy("_prio")
    return (both.withColumn("_n", F.row_number().over(first)).where(F.col("_n") == 1)
            .drop("_n", "_prio"))
