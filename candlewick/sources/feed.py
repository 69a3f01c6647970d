"""Exchange ticker feed: validation, typing and quarantine of raw messages.

A landed message is ``(arrival_id, received_at, payload)``. ``parse_feed``
reads each payload once and derives every typed field plus ``reason``, the
first rule the message breaks (null for a valid tick). Valid ticks and
rejects are two filters of the same projection, so together they cover the
feed exactly once, in batch and in streaming alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions import jsonfns as J
from candlewick.functions.columns import evaluate_once
from candlewick.functions.timefns import floor_to, parse_iso_utc, utc_day_string

TICK_COLUMNS = ["arrival_id", "pair", "price", "best_bid", "best_ask", "volume_24h",
                "event_time", "sequence", "dt"]

NUMBERS = ["price", "best_bid", "best_ask", "volume_24h"]

# Reasons a feed message is not a valid tick, in the order they are checked.
FEED_REJECT_REASONS = ["bad_json", "not_ticker", "no_pair", "bad_sequence", "bad_time", "bad_price"]


def parse_feed(messages: DataFrame) -> DataFrame:
    """Typed tick columns and the reject ``reason`` for every feed message.

    The steps go through one-row generators: each payload is parsed, each field
    looked up and each number converted exactly once, however often the checks
    below name them and whatever is filtered later."""
    v, sequence = F.col("_v"), F.col("_sequence")
    parsed = messages.select("arrival_id", "received_at", "payload", J.parse_json_object(F.col("payload")).alias("_v"))
    found = evaluate_once(
        parsed, v.isNull().alias("_bad_json"), J.field_text(v, "type").alias("_type"), J.field_text(v, "product_id").alias("pair"),
        J.field_text(v, "time").alias("_time"), J.field(v, "sequence").alias("_sequence"),
        *[J.field_text(v, name).alias(f"_{name}") for name in NUMBERS]).drop("_v")
    typed = evaluate_once(
        found, parse_iso_utc(F.col("_time")).alias("event_time"),
        (J.is_present(sequence) & ~J.is_integer(sequence)).alias("_bad_sequence"),
        F.when(J.is_present(sequence), F.try_variant_get(sequence, "$", "bigint")).alias("sequence"),
        *[J.decimal_text_to_double(F.col(f"_{name}")).alias(name) for name in NUMBERS])
    reason = (F.when(F.col("_bad_json"), F.lit("bad_json"))
              .when(F.col("_type").isNull() | (F.col("_type") != F.lit("ticker")), F.lit("not_ticker"))
              .when(F.col("pair").isNull() | (F.col("pair") == F.lit("")), F.lit("no_pair"))
              .when(F.col("_bad_sequence"), F.lit("bad_sequence"))
              .when(F.col("event_time").isNull(), F.lit("bad_time"))
              .when(F.col("price").isNull(), F.lit("bad_price")))
    return typed.select("arrival_id", "received_at", "payload", reason.alias("reason"), "pair", *NUMBERS, "event_time", "sequence")


def parse_for_storage(messages: DataFrame) -> DataFrame:
    """``parse_feed`` with the payload of rejects alone. It is most of a message,
    and a valid tick is stored without it."""
    return parse_feed(messages).withColumn("payload", F.when(F.col("reason").isNotNull(), F.col("payload")))


def valid_ticks(messages: DataFrame, keep_received_at: bool = False) -> DataFrame:
    """Typed ticks of the valid messages, copies and late arrivals included."""
    parsed = parse_feed(messages).where(F.col("reason").isNull())
    cols = [F.col(c) for c in TICK_COLUMNS if c != "dt"] + [utc_day_string(F.col("event_time")).alias("dt")]
    if keep_received_at:
        cols.append(F.col("received_at"))
    return parsed.select(*cols)


def feed_rejects(messages: DataFrame) -> DataFrame:
    """Every message that is not a valid tick, with the first reason it fails."""
    return (parse_feed(messages).where(F.col("reason").isNotNull())
            .select("arrival_id", "received_at", "reason", "payload"))


def hot_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks for the low-latency log: times cut to milliseconds, no ``dt``."""
    return ticks.select(
        "arrival_id", "pair", "price", "best_bid", "best_ask", "volume_24h",
        F.date_trunc("millisecond", F.col("event_time")).alias("event_time"),
        "sequence")


def quote_spread(ticks: DataFrame) -> DataFrame:
    """Bid-ask spread of every tick; null unless both sides are quoted."""
    return ticks.select("arrival_id", "pair", "event_time", "best_bid", "best_ask",
                        (F.col("best_ask") - F.col("best_bid")).alias("spread"))


def tick_rate(ticks: DataFrame) -> DataFrame:
    """Ticks per pair and event-time minute, with the per-second rate."""
    return (ticks.groupBy("pair", floor_to(F.col("event_time"), 60).alias("minute"))
            .agg(F.count(F.lit(1)).alias("ticks"))
            .withColumn("per_second", F.col("ticks") / F.lit(60.0)))


def normalize_feed(messages: DataFrame, partitions: int = 3) -> DataFrame:
    """Ticker messages as keyed wire ticks for the tick topic.

    Keeps JSON objects of type ``ticker`` whose ``product_id`` is a
    non-empty string, renames it to ``pair`` and keeps seven fields with
    their JSON values unchanged (a quoted sequence stays quoted). The topic
    partition is a stable hash of the pair.
    """
    v = J.parse_json_object(F.col("payload"))
    df = messages.withColumn("_v", v)
    v = F.col("_v")
    pid_is_string = F.schema_of_variant(J.field(v, "product_id")) == F.lit("STRING")
    pair = J.field_text(v, "product_id")
    kept = df.where(v.isNotNull() & (J.field_text(v, "type") == F.lit("ticker"))
                    & pid_is_string & (pair != F.lit("")))

    def raw(name: str) -> Column:
        # The field's JSON value, or JSON null when the source lacks it.
        return F.coalesce(J.field(v, name), F.parse_json(F.lit("null")))

    message = F.to_json(F.struct(
        F.col("_pair_v").alias("pair"), F.col("_seq_v").alias("sequence"),
        F.col("_price_v").alias("price"), F.col("_bid_v").alias("best_bid"),
        F.col("_ask_v").alias("best_ask"), F.col("_vol_v").alias("volume_24h"),
        F.col("_time_v").alias("time")))
    return (kept.select(
        "arrival_id",
        pair.alias("key"),
        J.field(v, "product_id").alias("_pair_v"),
        raw("sequence").alias("_seq_v"), raw("price").alias("_price_v"),
        raw("best_bid").alias("_bid_v"), raw("best_ask").alias("_ask_v"),
        raw("volume_24h").alias("_vol_v"), raw("time").alias("_time_v"))
        .select("arrival_id", "key", message.alias("message"),
                F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int").alias("partition")))
