"""Clearing house and trade ledger.

Orders are cleared with slippage and a fee into trades keyed by order id,
the last delivery winning. Every other ledger view (fills, balance legs,
balances, running balances, audit, round trips) derives from that one trade
table, so a redelivered order can never count twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.timefns import floor_to
from candlewick.operators.scan import neighbour_row, running_sum

# Clearing constants: 0.05% slippage against the trader and a 0.1% fee.
SLIPPAGE = 0.0005
FEE_RATE = 0.001
SEED_USD = 1000.0

TRADE_COLUMNS = ["trade_id", "portfolio_id", "pair", "side", "price", "fill_price", "quantity", "fee",
                 "total_cost", "signal_similarity", "signal_sentiment", "event_time"]


def is_buy(side: Column) -> Column:
    """Only exactly ``BUY`` buys; any other side, null included, sells."""
    return F.coalesce(side == F.lit("BUY"), F.lit(False))


def with_fill(orders: DataFrame) -> DataFrame:
    """Fill price, fee and total cost of each order."""
    buy = is_buy(F.col("side"))
    fill = F.when(buy, F.col("price") * F.lit(1 + SLIPPAGE)).otherwise(F.col("price") * F.lit(1 - SLIPPAGE))
    return (orders.withColumn("fill_price", fill)
            .withColumn("fee", F.col("fill_price") * F.col("quantity") * F.lit(FEE_RATE))
            .withColumn("total_cost", F.when(buy, F.col("fill_price") * F.col("quantity") * F.lit(1 + FEE_RATE))
                        .otherwise(F.col("fill_price") * F.col("quantity") * F.lit(1 - FEE_RATE))))


def fills_log(orders: DataFrame) -> DataFrame:
    """Every cleared delivery, redeliveries included."""
    return (with_fill(orders)
            .select("arrival_id", F.col("order_id").alias("trade_id"), "pair", "side", "fill_price",
                    "quantity", "fee", "event_time"))


def last_deliveries(orders: DataFrame, key: str = "order_id") -> DataFrame:
    """One row per ``key`` from its last delivery (receive time, then landing
    id). Partial aggregation keeps the shuffle to one row per key and map
    partition."""
    return (orders.groupBy(key)
            .agg(F.max_by(F.struct(*[c for c in orders.columns if c != key]),
                          F.struct("received_at", "arrival_id")).alias("o"))
            .select(key, "o.*"))


def clear_orders(orders: DataFrame) -> DataFrame:
    """One trade per order id from its last delivery."""
    return (with_fill(last_deliveries(orders))
            .select(F.col("order_id").alias("trade_id"), *TRADE_COLUMNS[1:]))


def balance_deltas(trades: DataFrame, *keep: str) -> DataFrame:
    """Two signed legs per trade: cash in USD and the asset. Columns named in
    ``keep`` stay beside them."""
    buy = is_buy(F.col("side"))
    cash = F.struct(F.lit("cash").alias("leg"), F.lit("USD").alias("currency"),
                    F.when(buy, -F.col("total_cost")).otherwise(F.col("total_cost")).alias("amount"))
    asset = F.struct(F.lit("asset").alias("leg"), F.replace(F.col("pair"), F.lit("-USD"), F.lit("")).alias("currency"),
                     F.when(buy, F.col("quantity")).otherwise(-F.col("quantity")).alias("amount"))
    return trades.select("portfolio_id", "trade_id", "event_time", *keep, F.inline(F.array(cash, asset)))


def ledger_balances(deltas: DataFrame) -> DataFrame:
    """Seed of 1,000 USD per portfolio with a trade, plus every delta. Every
    trade has a USD leg, so the seed is added to the USD sums."""
    seed = F.when(F.col("currency") == "USD", F.lit(SEED_USD)).otherwise(F.lit(0.0))
    return (deltas.groupBy("portfolio_id", "currency").agg(F.sum("amount").alias("amount"))
            .select("portfolio_id", "currency", (F.col("amount") + seed).alias("amount")))


def balance_history(deltas: DataFrame, block_seconds: int = 86_400) -> DataFrame:
    """Running balance per portfolio and currency after every delta.

    Deltas are ordered by trade time, trade id, then leg (asset before
    cash); USD starts at the seed. Summed per day with a carried total, so a
    busy portfolio is not one task.
    """
    seeded = deltas.withColumn("_start", F.when(F.col("currency") == "USD", F.lit(SEED_USD)).otherwise(F.lit(0.0)))
    run = running_sum(seeded, ["portfolio_id", "currency"], floor_to(F.col("event_time"), block_seconds),
                      [F.col("event_time"), F.col("trade_id"), F.col("leg")], "amount", "_run")
    return run.select("portfolio_id", "currency", "trade_id", "leg", "event_time", "amount",
                      (F.col("_start") + F.col("_run")).alias("balance"))


def trade_audit(trades: DataFrame) -> DataFrame:
    """Per portfolio: counts, total fees and net cash flow (sells minus buys)."""
    buy = is_buy(F.col("side"))
    return (trades.groupBy("portfolio_id")
            .agg(F.count(F.lit(1)).alias("trades"),
                 F.count_if(buy).alias("buys"),
                 F.count_if(~buy).alias("sells"),
                 F.round(F.coalesce(F.sum("fee"), F.lit(0.0)), 2).alias("total_fees"),
                 F.round(F.coalesce(F.sum(F.when(~buy, F.col("total_cost")).otherwise(-F.col("total_cost"))),
                                    F.lit(0.0)), 2).alias("net_pnl")))


def trade_round_trips(trades: DataFrame, block_seconds: int = 86_400) -> DataFrame:
    """Each buy paired with the next trade of its portfolio and pair when
    that trade is a sell; P&L at quoted prices minus both cleared fees.

    The next trade is found within day blocks, with the first trade of the
    following block carried across, so a busy portfolio and pair is never
    one task.
    """
    nxt = neighbour_row(trades, ["portfolio_id", "pair"], floor_to(F.col("event_time"), block_seconds),
                        [F.col("event_time"), F.col("trade_id")],
                        F.struct("trade_id", "event_time", "side", "price", "fee"), "_next", 1)
    paired = nxt.where(is_buy(F.col("side")))
    has_sell = F.col("_next").isNotNull() & ~is_buy(F.col("_next.side"))
    pnl = ((F.col("_next.price") - F.col("price")) * F.col("quantity") - F.col("fee") - F.col("_next.fee"))
    return paired.select(
        "portfolio_id", "pair", F.col("trade_id").alias("buy_trade_id"), F.col("event_time").alias("buy_time"),
        F.when(has_sell, F.col("_next.trade_id")).alias("sell_trade_id"),
        F.when(has_sell, F.col("_next.event_time")).alias("sell_time"),
        "quantity", F.when(has_sell, pnl).otherwise(F.lit(0.0)).alias("pnl"))


def decision_counts(trades: DataFrame) -> DataFrame:
    """Trade counts by pair and side, by side, and overall, as one rollup."""
    side_class = F.when(is_buy(F.col("side")), F.lit("BUY")).otherwise(F.lit("SELL"))
    rolled = (trades.withColumn("side_class", side_class)
              .rollup("side_class", "pair")
              .agg(F.count(F.lit(1)).alias("trades"), F.grouping_id().alias("_g")))
    level = (F.when(F.col("_g") == 0, F.lit("pair_side"))
             .when(F.col("_g") == 1, F.lit("side")).otherwise(F.lit("all")))
    return rolled.select(level.alias("level"), "pair", "side_class", "trades")


def trade_log(trades: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` most recent trades of each portfolio, newest first."""
    w = Window.partitionBy("portfolio_id").orderBy(F.col("event_time").desc(), F.col("trade_id").desc())
    return (trades.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= n)
            .select("portfolio_id", "rn", "trade_id", "pair", "side", "price", "quantity", "event_time"))


def latest_buy_prices(trades: DataFrame) -> DataFrame:
    """Latest buy per portfolio and pair (quoted price, not fill price)."""
    return (trades.where(is_buy(F.col("side")))
            .groupBy("portfolio_id", "pair")
            .agg(F.max_by(F.struct("trade_id", "price", "quantity", "event_time"),
                          F.struct("event_time", "trade_id")).alias("b"))
            .select("portfolio_id", "pair", "b.trade_id", "b.price", "b.quantity", "b.event_time"))
