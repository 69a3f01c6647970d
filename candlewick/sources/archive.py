"""Day-partitioned tick archive and the replay topic built from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.sources.feed import TICK_COLUMNS

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("arrival_id", T.LongType()),
    T.StructField("pair", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("best_bid", T.DoubleType()),
    T.StructField("best_ask", T.DoubleType()),
    T.StructField("volume_24h", T.DoubleType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("sequence", T.LongType()),
    T.StructField("dt", T.StringType()),
])


def write_archive(ticks: DataFrame, path: str, mode: str = "append") -> None:
    """Append ticks partitioned by UTC day, zstd-compressed, sorted by pair
    and time inside each file so readers can skip row groups.

    Range partitioning on (dt, pair, event_time) samples the data to cut
    balanced tasks, so a busy day or a hot pair is split over many files
    instead of landing in one task.
    """
    (ticks.select(*TICK_COLUMNS)
     .repartitionByRange("dt", "pair", "event_time")
     .sortWithinPartitions("dt", "pair", "event_time")
     .write.mode(mode).partitionBy("dt").option("compression", "zstd").parquet(path))


def read_archive(spark: SparkSession, path: str, day: str | None = None,
                 pairs: Sequence[str] | None = None) -> DataFrame:
    """Archived ticks of one day (partition pruning) and chosen pairs
    (pushed into the scan)."""
    df = spark.read.schema(ARCHIVE_SCHEMA).parquet(path)
    if day is not None:
        df = df.where(F.col("dt") == F.lit(day))
    if pairs:
        df = df.where(F.col("pair").isin(list(pairs)))
    return df


def wire_message(ticks: DataFrame) -> DataFrame:
    """Ticks back in wire format: numbers as numeric strings, time as
    ``yyyy-MM-ddTHH:mm:ss.SSSSSS`` and sequence as an integer; nulls are kept
    as JSON nulls."""
    body = F.struct(
        F.col("pair"),
        F.col("price").cast("string").alias("price"),
        F.col("best_bid").cast("string").alias("best_bid"),
        F.col("best_ask").cast("string").alias("best_ask"),
        F.col("volume_24h").cast("string").alias("volume_24h"),
        F.date_format("event_time", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("time"),
        F.col("sequence"))
    return ticks.withColumn("message", F.to_json(body, {"ignoreNullFields": "false"}))
