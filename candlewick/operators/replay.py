"""Replay schedule: send offsets and progress for archived ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.timefns import floor_to, seconds_between
from candlewick.operators.scan import running_count


def replay_schedule(ticks: DataFrame, speed: float = 60.0, block_seconds: int = 60) -> DataFrame:
    """Order ticks by event time then arrival id and give each its send
    offset ``(t - t0) / speed`` (0 when speed <= 0) and percent progress.

    Positions come from a blocked running count (per minute of event time,
    with a carried count), so the global order never runs in one task;
    only the per-minute counts are ordered together.
    The first time and the total are two scalars of one small aggregate.
    """
    stats = ticks.agg(F.min("event_time").alias("t0"), F.count(F.lit(1)).alias("n")).first()
    t0, n = stats["t0"], stats["n"]
    positioned = running_count(ticks, [], floor_to(F.col("event_time"), block_seconds),
                               [F.col("event_time"), F.col("arrival_id")], "_pos")
    offset = (seconds_between(F.col("event_time"), F.lit(t0)) / F.lit(float(speed))) if speed > 0 else F.lit(0.0)
    return (positioned
            .withColumn("send_offset_seconds", offset.cast("double"))
            .withColumn("progress_pct", F.lit(100.0) * F.col("_pos") / F.lit(max(n, 1)))
            .drop("_pos"))
