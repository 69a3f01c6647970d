"""Landed vendor history: one row per REST response holding candle arrays.

A 200 response's body is a JSON list of ``[epoch_seconds, low, high, open,
close, volume]`` elements, newest first. Error and empty bodies carry no
candles. Overlapping and repeated requests are resolved in ``dedup``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VENDOR_COLUMNS = ["request_id", "pair", "window_start", "window_end", "open", "high", "low", "close",
                  "tick_count"]


def elements(responses: DataFrame) -> DataFrame:
    """Every well-formed element of every 200 response, with its position
    in the body; an element counts when it is an array of six numbers."""
    ok = responses.where((F.col("http_status") == 200) & F.col("body").isNotNull())
    body = F.try_parse_json(F.col("body"))
    elements = F.try_variant_get(body, "$", "array<variant>")
    exploded = ok.select("request_id", "pair", "fetched_at",
                         F.posexplode(elements).alias("pos", "el"))
    nums = [F.try_variant_get(F.col("el"), f"$[{i}]", "double") for i in range(6)]
    is_six_numbers = (F.schema_of_variant(F.col("el")).startswith("ARRAY")
                      & (F.size(F.try_variant_get(F.col("el"), "$", "array<variant>")) == 6))
    for i in range(6):
        t = F.schema_of_variant(F.variant_get(F.col("el"), f"$[{i}]", "variant"))
        is_six_numbers = is_six_numbers & (t.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "DOUBLE", "FLOAT")
                                           | t.startswith("DECIMAL"))
    rows = (exploded.where(is_six_numbers)
            .select("request_id", "pair", "fetched_at", "pos",
                    F.timestamp_micros((nums[0] * 1_000_000).cast("long")).alias("window_start"),
                    nums[1].alias("low"), nums[2].alias("high"), nums[3].alias("open"),
                    nums[4].alias("close")))
    return rows.select("request_id", "pair", "fetched_at", "pos", "window_start",
                       (F.col("window_start") + F.expr("INTERVAL 60 SECONDS")).alias("window_end"),
                       "open", "high", "low", "close", F.lit(1).cast("long").alias("tick_count"))


def normalize(responses: DataFrame) -> DataFrame:
    """One candle row per well-formed element of every 200 response; when
    one body lists an epoch twice only its first occurrence counts.
    ``tick_count`` is 1 and the vendor volume is dropped."""
    first_in_body = Window.partitionBy("request_id", "window_start").orderBy("pos")
    return (elements(responses).withColumn("_n", F.row_number().over(first_in_body)).where(F.col("_n") == 1)
            .drop("_n", "pos"))


def first_fetched(rows: DataFrame) -> DataFrame:
    """One vendor candle per pair and minute: the earliest fetched response
    wins, then the smallest request id, then the first occurrence in its
    body. One window, planned as a partial limit before the shuffle."""
    w = Window.partitionBy("pair", "window_start").orderBy("fetched_at", "request_id", "pos")
    return rows.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).select(*VENDOR_COLUMNS)


def dedup(responses: DataFrame) -> DataFrame:
    """The vendor candles of all responses, one per pair and minute."""
    return first_fetched(elements(responses))
