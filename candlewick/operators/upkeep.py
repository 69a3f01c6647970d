"""Upkeep of the candle history: missing vendor ranges and late ticks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.timefns import MICROS_PER_SECOND, floor_to, utc_day_string
from candlewick.operators.candles import CANDLE_COLUMNS, candles
from candlewick.operators.scan import running_max_before
from candlewick.session import materialize

MINUTE = 60 * MICROS_PER_SECOND
STORED_CANDLES = ("pair string, window_start timestamp, window_end timestamp, open double, high double, low double, "
                  "close double, tick_count long, day string")


def backfill_plan(responses: DataFrame, fed_pairs: DataFrame, most_minutes: int = 300) -> DataFrame:
    """Vendor requests still needed for a complete history of every pair.

    Every pair of ``responses`` and ``fed_pairs`` needs all minutes between the
    first and the last one ever asked for. A minute is there once a successful
    response covers it, with or without a candle. What is missing is cut into
    ranges of at most ``most_minutes``, each with the number of failed requests
    that overlap it.
    """
    pair = F.upper(F.trim("pair")).alias("pair")
    answered = (F.col("http_status") == 200) & F.try_variant_get(F.try_parse_json("body"), "$", "array<variant>").isNotNull()
    requests = materialize(responses.select(
        "request_id", pair, F.unix_micros("requested_start").alias("start"), F.unix_micros("requested_end").alias("end"),
        F.coalesce(answered, F.lit(False)).alias("answered")))

    def minute(micros: Column) -> Column:
        """Number of the first whole minute at or after a time."""
        return F.ceil(micros / F.lit(MINUTE)).cast("long")

    first, last = requests.agg(minute(F.min("start")), minute(F.max("end"))).first()
    pairs = requests.select("pair").unionByName(fed_pairs.select(pair)).where("pair <> ''").distinct()
    covered = (requests.where(F.col("answered") & (F.col("start") < F.col("end")))
               .select("pair", minute(F.col("start")).alias("from"), minute(F.col("end")).alias("to"))
               # The end of the history closes the last gap of every pair.
               .unionByName(pairs.select("pair", F.lit(last).cast("long").alias("from"), F.lit(last).cast("long").alias("to"))))
    reached = running_max_before(covered.where("pair <> ''"), ["pair"], F.floor(F.col("from") / 14_400), [F.col("from"), F.col("to")],
                                 "to", "reached")
    gaps = (reached.withColumn("gap", F.coalesce("reached", F.lit(first).cast("long"))).where("from > gap")
            .select("pair", F.col("gap").alias("low"), F.col("from").alias("high")))
    starts = F.explode(F.sequence("low", F.col("high") - 1, F.lit(most_minutes).cast("long")))
    pieces = gaps.select("pair", "high", starts.alias("low")).select(
        "pair", "low", F.least("high", F.col("low") + most_minutes).alias("high"))

    # Pieces and failed requests meet in cells of time; the first cell of an overlap counts it.
    cell = most_minutes * MINUTE

    def cells(start: Column, end: Column) -> Column:
        return F.explode(F.sequence(F.floor(start / F.lit(cell)), F.floor((end - 1) / F.lit(cell))))

    failed = requests.where(~F.col("answered") & (F.col("start") < F.col("end"))).select(
        "pair", "start", "end", cells(F.col("start"), F.col("end")).alias("cell"))
    spread = pieces.select("pair", "low", "high", cells(F.col("low") * MINUTE, F.col("high") * MINUTE).alias("cell"))
    overlap = ((F.col("start") < F.col("high") * MINUTE) & (F.col("end") > F.col("low") * MINUTE)
               & (F.col("cell") == F.floor(F.greatest("start", F.col("low") * MINUTE) / F.lit(cell))))
    tries = spread.join(failed, ["pair", "cell"]).where(overlap).groupBy("pair", "low").agg(F.count("*").alias("tries"))
    return pieces.join(tries, ["pair", "low"], "left").select(
        "pair", F.timestamp_micros(F.col("low") * MINUTE).alias("range_start"),
        F.timestamp_micros(F.col("high") * MINUTE).alias("range_end"),
        (F.col("high") - F.col("low")).cast("int").alias("minutes"),
        F.coalesce("tries", F.lit(0).cast("long")).alias("failed_requests"))


def flag_late_ticks(ticks: DataFrame, delay_seconds: int = 5, block_seconds: int = 60) -> DataFrame:
    """Add ``late``: whether a tick's minute had already closed when it arrived.

    A minute closes once any earlier arrival is ``delay_seconds`` past its end.
    The feed is walked in short blocks of arrival time.
    """
    seen = running_max_before(ticks, [], floor_to(F.col("received_at"), block_seconds),
                              [F.col("received_at"), F.col("arrival_id")], "event_time", "newest")
    closed = F.col("newest") - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
    end = floor_to(F.col("event_time"), 60) + F.expr("INTERVAL 60 SECONDS")
    return seen.withColumn("late", F.coalesce(end <= closed, F.lit(False))).drop("newest")


def late_candles(flagged: DataFrame) -> DataFrame:
    """The full candle of every minute that has late ticks, with their number
    and the close that the live candle had (null if there was none)."""
    rows = flagged.withColumn("window_start", floor_to(F.col("event_time"), 60))
    late = rows.where("late").groupBy("pair", "window_start").agg(F.count("*").alias("late_ticks"))
    touched = materialize(rows.join(late.select("pair", "window_start"), ["pair", "window_start"], "left_semi"))
    live = candles(touched.where("NOT late")).select("pair", "window_start", F.col("close").alias("live_close"))
    return (candles(touched).join(late, ["pair", "window_start"]).join(live, ["pair", "window_start"], "left")
            .select(*CANDLE_COLUMNS, "late_ticks", "live_close"))


def write_candles_by_day(table: DataFrame, path: str) -> None:
    """Replace the days of the stored candle table that ``table`` has rows of."""
    (table.select(*CANDLE_COLUMNS, utc_day_string(F.col("window_start")).alias("day"))
     .repartitionByRange("day", "pair", "window_start")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def repair_candles(path: str, corrected: DataFrame) -> None:
    """Put corrected candles into the stored candle table. Only their days are
    rewritten, and the other candles of those days stay as they are."""
    spark = corrected.sparkSession
    days = corrected.select(utc_day_string(F.col("window_start")).alias("day")).distinct()
    stored = spark.read.schema(STORED_CANDLES).parquet(path)
    others = (stored.join(F.broadcast(days), "day", "left_semi")  # one short row per day
              .join(corrected.select("pair", "window_start"), ["pair", "window_start"], "left_anti"))
    # Written elsewhere first: a table cannot be read while it is replaced.
    write_candles_by_day(materialize(others.select(*CANDLE_COLUMNS).unionByName(corrected.select(*CANDLE_COLUMNS))), path)
