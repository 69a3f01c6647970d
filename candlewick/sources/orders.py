"""Order topic: validation and quarantine of raw order messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions import jsonfns as J
from candlewick.functions.columns import evaluate_once
from candlewick.functions.timefns import parse_iso_default_utc

ORDER_COLUMNS = ["arrival_id", "received_at", "order_id", "portfolio_id", "pair", "side", "price",
                 "quantity", "signal_similarity", "signal_sentiment", "event_time"]

# Reasons an order message cannot be cleared, in the order they are checked.
ORDER_REJECT_REASONS = ["bad_json", "no_order_id", "no_portfolio", "no_pair", "bad_price",
                        "bad_quantity", "bad_time"]


def parse_orders(messages: DataFrame) -> DataFrame:
    """Typed order fields and the reject ``reason`` for every order message."""
    df = messages.withColumn("_v", J.parse_json_object(F.col("payload")))
    v = F.col("_v")
    order_id = J.field_text(v, "order_id")
    pair = J.field_text(v, "pair")
    event_time = parse_iso_default_utc(J.field_text(v, "time"))

    def holds(check: Column) -> Column:
        """The check, failed where the field is missing."""
        return F.coalesce(check, F.lit(False))

    reason = (F.when(v.isNull(), F.lit("bad_json"))
              .when(~holds((F.schema_of_variant(J.field(v, "order_id")) == F.lit("STRING")) & (order_id != F.lit(""))),
                    F.lit("no_order_id"))
              .when(~holds(J.field_is_integer(v, "portfolio_id")), F.lit("no_portfolio"))
              .when(pair.isNull() | (pair == F.lit("")), F.lit("no_pair"))
              .when(~holds(J.field_is_number(v, "price")), F.lit("bad_price"))
              .when(~holds(J.field_is_number(v, "quantity")), F.lit("bad_quantity"))
              .when(event_time.isNull(), F.lit("bad_time")))
    fields = (
        reason.alias("reason"),
        order_id.alias("order_id"),
        F.try_variant_get(v, "$.portfolio_id", "bigint").alias("portfolio_id"),
        pair.alias("pair"),
        J.field_text(v, "side").alias("side"),
        F.try_variant_get(v, "$.price", "double").alias("price"),
        F.try_variant_get(v, "$.quantity", "double").alias("quantity"),
        F.try_variant_get(v, "$.signal_similarity", "double").alias("signal_similarity"),
        J.field_text(v, "signal_sentiment").alias("signal_sentiment"),
        event_time.alias("event_time"),
    )
    # One-row generator: keeps Catalyst from copying the parse into filters.
    return evaluate_once(df.select("arrival_id", "received_at", "payload", "_v"), *fields).drop("_v")


def valid_orders(messages: DataFrame) -> DataFrame:
    """Every delivery of every valid order, redeliveries included."""
    return parse_orders(messages).where(F.col("reason").isNull()).select(*ORDER_COLUMNS)


def order_rejects(messages: DataFrame) -> DataFrame:
    """Every order message that cannot be cleared, with the first reason."""
    return (parse_orders(messages).where(F.col("reason").isNotNull())
            .select("arrival_id", "received_at", "reason", "payload"))
