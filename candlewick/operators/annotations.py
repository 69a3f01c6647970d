"""One table of tagged text events for dashboards and alerting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def annotation_events(alerts: DataFrame, replies: DataFrame, trades: DataFrame) -> DataFrame:
    """Match alerts, narratives and cleared trades as tagged text events;
    filter by tag with ``array_contains(tags, ...)``."""
    match = alerts.select(
        F.lit("match").alias("kind"),
        F.concat_ws("@", F.col("pair"), F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ss")).alias("source_id"),
        F.col("timestamp").alias("event_time"), "pair",
        F.array(F.lit("match"), F.lower("pair")).alias("tags"),
        F.format_string("%s matches the pattern of %s at similarity %.4f (then %+.4f%%)", F.col("pair"),
                        F.date_format("match_start", "yyyy-MM-dd HH:mm"), F.col("similarity"),
                        F.col("outcome_pct")).alias("text"))
    narrative = replies.where(F.col("reply") != "").select(
        F.lit("narrative").alias("kind"), F.col("reply_id").cast("string").alias("source_id"),
        F.col("completed_at").alias("event_time"), "pair",
        F.array(F.lit("narrative"), F.lower("pair")).alias("tags"),
        F.concat(F.col("pair"), F.lit(": "), F.btrim("reply")).alias("text"))
    trade = trades.select(
        F.lit("trade").alias("kind"), F.col("trade_id").alias("source_id"), "event_time", "pair",
        F.array(F.lit("trade"), F.lower("side"), F.lower("pair")).alias("tags"),
        F.format_string("%s %s %.8f at %.6f (fill %.6f)", F.coalesce("side", F.lit("SELL")), F.col("pair"),
                        F.col("quantity"), F.col("price"), F.col("fill_price")).alias("text"))
    return match.unionByName(narrative).unionByName(trade)
