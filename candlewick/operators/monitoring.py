"""Scraped metric series: dashboard reductions, counter rates, resampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.timefns import MICROS_PER_SECOND
from candlewick.operators.scan import neighbour_row

SERIES = ["metric", "pair", "instance"]


def series_summary(samples: DataFrame) -> DataFrame:
    """Per series: sample count, NaN-free min, max and mean, last value."""
    clean = ~F.isnan(F.col("value"))
    return (samples.groupBy(*SERIES)
            .agg(F.count(F.lit(1)).alias("samples"),
                 F.min(F.when(clean, F.col("value"))).alias("min_value"),
                 F.max(F.when(clean, F.col("value"))).alias("max_value"),
                 F.avg(F.when(clean, F.col("value"))).alias("mean_value"),
                 F.expr("max_by(value, ts) FILTER (WHERE NOT isnan(value))").alias("last_value"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def counter_rate(samples: DataFrame, window_seconds: int = 300, block_seconds: int = 86_400) -> DataFrame:
    """Per-second counter rates that allow for resets.

    A fall in a counter means it restarted, so the increase is the new value
    itself. ``rate_5m`` sums the increases in ``(ts - 300 s, ts]`` over 300 s,
    with no extrapolation to the window edges.

    Series are cut into day blocks: the previous sample comes from a carried
    per-block edge, and each block also receives copies of the rows in the
    last 300 s of the block before it, so the time-range window never spans
    more than one block.
    """
    counters = samples.where(F.col("metric").endswith("_total"))
    block = F.floor(F.unix_micros("ts") / F.lit(block_seconds * MICROS_PER_SECOND)).cast("long")
    prev = neighbour_row(counters, SERIES, block, [F.col("ts")], F.struct(F.col("value"), F.col("ts")), "_p", -1)
    inc = F.when(F.col("value") < F.col("_p.value"), F.col("value")).otherwise(F.col("value") - F.col("_p.value"))
    rows = (prev.where(F.col("_p").isNotNull())
            .withColumn("increase", inc)
            .withColumn("_us", F.unix_micros("ts"))
            .withColumn("rate_per_second",
                        F.col("increase") / ((F.col("_us") - F.unix_micros("_p.ts")) / F.lit(float(MICROS_PER_SECOND))))
            .withColumn("_blk", block))
    span_us = window_seconds * MICROS_PER_SECOND
    block_us = block_seconds * MICROS_PER_SECOND
    near_end = F.col("_us") > (F.col("_blk") + 1) * F.lit(block_us) - F.lit(span_us)
    copies = F.array(F.struct(F.col("_blk").alias("_b"), F.lit(True).alias("_core")),
                     F.when(near_end, F.struct((F.col("_blk") + 1).alias("_b"), F.lit(False).alias("_core"))))
    spread = rows.select("*", F.explode(F.filter(copies, lambda c: c.isNotNull())).alias("_c"))
    span = Window.partitionBy(*SERIES, "_c._b").orderBy("_us").rangeBetween(-span_us + 1, 0)
    return (spread.withColumn("rate_5m", F.sum("increase").over(span) / F.lit(float(window_seconds)))
            .where(F.col("_c._core"))
            .select(*SERIES, "ts", "increase", "rate_per_second", "rate_5m"))


def sample_prices(samples: DataFrame, start: Column, end: Column, step_seconds: int = 60,
                  staleness_seconds: int = 300) -> DataFrame:
    """Last known price per pair on a regular grid, with a staleness limit.

    Each sample is attached to the grid points it can serve, those in
    ``[ts, ts + staleness)``, which are at most staleness/step points; then
    the latest sample per pair and point wins (ties by the larger value).
    This is an exact as-of join with a bounded fan-out and no cross join.
    """
    step = step_seconds * MICROS_PER_SECOND
    stale = staleness_seconds * MICROS_PER_SECOND
    s_us, e_us = F.unix_micros(start), F.unix_micros(end)
    prices = (samples.where((F.col("metric") == "price") & F.col("pair").isNotNull()
                            & (F.col("ts") > start - F.expr(f"INTERVAL {staleness_seconds} SECONDS"))
                            & (F.col("ts") <= end))
              .withColumn("_us", F.unix_micros("ts")))
    # Grid index of the first point at or after ts, and of the last point before ts + staleness.
    first_i = F.greatest(F.lit(0), F.ceil((F.col("_us") - s_us) / F.lit(step)).cast("long"))
    last_i = F.least(F.floor((e_us - s_us) / F.lit(step)).cast("long"),
                     F.ceil((F.col("_us") + F.lit(stale) - s_us) / F.lit(step)).cast("long") - 1)
    # sequence(a, b) counts down when b < a, so an empty span is spelled out.
    span = F.when(last_i >= first_i, F.sequence(first_i, last_i)).otherwise(F.array().cast("array<bigint>"))
    points = prices.withColumn("_i", F.explode(span))
    return (points.withColumn("point", F.timestamp_micros(s_us + F.col("_i") * F.lit(step)))
            .groupBy("pair", "point")
            .agg(F.max_by("value", F.struct("ts", "value")).alias("value")))


def price_trend(sampled: DataFrame, threshold_pct: float = 0.05) -> DataFrame:
    """Trend over a window of grid samples: change, range and direction. The
    percentages are null, and the direction flat, if the first price was 0."""
    per_pair = (sampled.groupBy("pair")
                .agg(F.count(F.lit(1)).alias("_n"),
                     F.min_by("value", "point").alias("first"), F.max_by("value", "point").alias("last"),
                     F.max("value").alias("high"), F.min("value").alias("low"))
                .where(F.col("_n") >= 2))
    change = F.try_divide(F.col("last") - F.col("first"), F.col("first")) * 100
    direction = (F.when(change > threshold_pct, F.lit("rising"))
                 .when(change < -threshold_pct, F.lit("falling")).otherwise(F.lit("flat")))
    return per_pair.select(
        "pair", F.round("last", 2).alias("current"), F.round("first", 2).alias("price_15m_ago"),
        F.round(change, 3).alias("change_pct"), F.round("high", 2).alias("high_15m"),
        F.round("low", 2).alias("low_15m"),
        F.round(F.try_divide(F.col("high") - F.col("low"), F.col("first")) * 100, 3).alias("volatility_pct"),
        direction.alias("direction"))
