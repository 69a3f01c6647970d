"""Records held against each other: trades and quotes, vendor and live candles, books and ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.timefns import MICROS_PER_SECOND, floor_to, seconds_between
from candlewick.operators.hindsight import prices_at
from candlewick.operators.ledger import is_buy
from candlewick.operators.scan import running_count, running_sum
from candlewick.session import materialize

MINUTE = 60 * MICROS_PER_SECOND
DUST = 1e-6  # quantities up to this are none


def execution_costs(trades: DataFrame, ticks: DataFrame) -> DataFrame:
    """Every trade beside the bid or ask quoted at its time.

    ``slippage_pct`` is what the quote would have cost against the order's price,
    ``shortfall`` the USD by which clearing was too cheap. Both are null without an
    earlier quote of the pair; a price of 0 has no slippage.
    """
    quotes = ticks.where(F.col("best_bid").isNotNull() & F.col("best_ask").isNotNull()).withColumn("quote_time", F.col("event_time"))
    asked = trades.select("pair", F.col("event_time").alias("at"), "trade_id", "portfolio_id", "side", "price", "fill_price", "quantity")
    met = prices_at(asked, quotes, fields=("quote_time", "best_bid", "best_ask"))
    buy = is_buy(F.col("side"))
    quoted = met.withColumn("quoted_price", F.when(buy, F.col("best_ask")).otherwise(F.col("best_bid")))
    sign = F.when(buy, F.lit(1.0)).otherwise(F.lit(-1.0))
    return quoted.select(
        "trade_id", "portfolio_id", "pair", "side", "price", "fill_price", "quote_time",
        seconds_between(F.col("at"), F.col("quote_time")).alias("quote_age_seconds"), "quoted_price",
        (sign * F.try_divide(F.col("quoted_price") - F.col("price"), F.col("price")) * 100).alias("slippage_pct"),
        (sign * F.col("quantity") * (F.col("quoted_price") - F.col("fill_price"))).alias("shortfall"))


def history_agreement(live: DataFrame, vendor: DataFrame, responses: DataFrame) -> DataFrame:
    """Per pair, how vendor candles agree with the live ones of the same minutes.

    Only minutes that a successful response covers are compared, between the
    pair's first and last live candle.
    """
    answered = (F.col("http_status") == 200) & F.try_variant_get(F.try_parse_json("body"), "$", "array<variant>").isNotNull()

    def minute(time: str) -> Column:
        return F.ceil(F.unix_micros(time) / F.lit(MINUTE)).cast("long")

    covered = (responses.where(answered & (minute("requested_start") < minute("requested_end")))
               .select("pair", F.explode(F.sequence(minute("requested_start"), minute("requested_end") - 1)).alias("m"))
               .distinct().select("pair", F.timestamp_micros(F.col("m") * MINUTE).alias("window_start")))
    both = (live.select("pair", "window_start", F.col("close").alias("live"))
            .unionByName(vendor.select("pair", "window_start", F.struct("low", "high", "close").alias("vendor")),
                         allowMissingColumns=True)
            .groupBy("pair", "window_start").agg(F.max("live").alias("live"), F.max("vendor").alias("vendor")))
    span = live.groupBy("pair").agg(F.min("window_start").alias("first"), F.max("window_start").alias("last"))
    compared = (both.join(covered, ["pair", "window_start"], "left_semi").join(span, "pair")
                .where(F.col("window_start").between(F.col("first"), F.col("last"))))
    has_live, has_vendor = F.col("live").isNotNull(), F.col("vendor").isNotNull()
    apart = F.try_divide(F.col("vendor.close") - F.col("live"), F.col("live")) * 100
    return compared.groupBy("pair").agg(
        F.count_if(has_live & has_vendor).alias("shared"), F.count_if(has_live & ~has_vendor).alias("live_only"),
        F.count_if(~has_live & has_vendor).alias("vendor_only"), F.avg(apart).alias("mean_diff_pct"),
        F.max(F.abs(apart)).alias("largest_diff_pct"),
        F.count_if((F.col("live") < F.col("vendor.low")) | (F.col("live") > F.col("vendor.high"))).alias("outside_range"))


def book_breaks(states: DataFrame, trades: DataFrame) -> DataFrame:
    """Every run of saves at which a portfolio's book and its trades disagreed
    about a pair's quantity.

    ``kind`` tells who held the pair at the first of them: only the trades
    (``ghost_trade``), only the book (``ghost_position``) or both (``quantity``).
    """
    saves = materialize(running_count(
        states.dropDuplicates(["state_id"]).select("portfolio_id", "state_id", "saved_at", "positions"), ["portfolio_id"],
        floor_to(F.col("saved_at"), 86_400), [F.col("saved_at"), F.col("state_id")], "number"))
    entries = saves.select("portfolio_id", "state_id", F.posexplode("positions").alias("place", "p")).where("p.pair IS NOT NULL")
    book = entries.groupBy("portfolio_id", "state_id", F.col("p.pair").alias("pair")).agg(
        F.min_by("p.quantity", "place").alias("book"))
    signed = F.when(is_buy(F.col("side")), F.col("quantity")).otherwise(-F.col("quantity"))
    moves = trades.select("portfolio_id", "pair", F.col("event_time").alias("at"), signed.alias("moved"))
    pairs = book.select("portfolio_id", "pair").union(moves.select("portfolio_id", "pair")).distinct()
    # Every save asks for the ledger's quantity of each pair of its portfolio; at equal times trades come first.
    asked = saves.join(pairs, "portfolio_id").select("portfolio_id", "pair", F.col("saved_at").alias("at"), "state_id", "number")
    walked = running_sum(moves.unionByName(asked, allowMissingColumns=True), ["portfolio_id", "pair"], floor_to(F.col("at"), 86_400),
                         [F.col("at"), F.col("state_id").isNotNull()], "moved", "ledger").where("state_id IS NOT NULL")

    def held(quantity: str) -> Column:
        return F.when(F.col(quantity) > DUST, F.col(quantity)).otherwise(F.lit(0.0))

    apart = (walked.join(book, ["portfolio_id", "state_id", "pair"], "left")
             .select("portfolio_id", "pair", "state_id", "number", "at", held("ledger").alias("ledger"), held("book").alias("book"))
             .withColumn("difference", F.abs(F.col("ledger") - F.col("book"))).where(F.col("difference") > DUST))
    # Consecutive saves keep the same distance to their number among the disagreeing ones.
    run = F.col("number") - F.row_number().over(Window.partitionBy("portfolio_id", "pair").orderBy("number"))
    first = F.min_by(F.struct("state_id", "at", "ledger", "book"), "number")
    breaks = (apart.withColumn("run", run).groupBy("portfolio_id", "pair", "run")
              .agg(first.alias("first"), (F.max("number") + 1).alias("number"), F.count("*").alias("saves"),
                   F.max("difference").alias("largest_difference")))
    kind = (F.when(F.col("first.book") == 0, F.lit("ghost_trade")).when(F.col("first.ledger") == 0, F.lit("ghost_position"))
            .otherwise(F.lit("quantity")))
    after = saves.select("portfolio_id", "number", F.col("saved_at").alias("ended_at"))
    return breaks.join(after, ["portfolio_id", "number"], "left").select(
        "portfolio_id", "pair", F.col("first.state_id").alias("first_state_id"), F.col("first.at").alias("started_at"), "ended_at",
        "saves", "largest_difference", kind.alias("kind"))


def pair_readiness(named: DataFrame, ticks: DataFrame, candles: DataFrame, patterns: DataFrame, narratives: DataFrame) -> DataFrame:
    """Per pair, what it has of everything that trading needs, and the first
    thing that is ``missing``. ``named`` lists pairs that no other input needs to hold."""
    parts = [named.select("pair"), ticks.groupBy("pair").agg(F.max("event_time").alias("last_tick")),
             candles.groupBy("pair").agg(F.count("*").alias("candles")),
             patterns.where("outcome_pct > 0.1").groupBy("pair").agg(F.count("*").alias("winning_patterns")),
             narratives.select("pair", "sentiment")]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    none = F.lit(0).cast("long")
    found = rows.groupBy("pair").agg(
        F.max("last_tick").alias("last_tick"), F.coalesce(F.max("candles"), none).alias("candles"),
        F.coalesce(F.max("winning_patterns"), none).alias("winning_patterns"), F.max("sentiment").alias("sentiment"))
    return found.withColumn("missing", F.when(F.col("last_tick").isNull(), "feed").when(F.col("candles") < 60, "history")
                            .when(F.col("winning_patterns") == 0, "patterns")
                            .when(F.coalesce("sentiment", F.lit("Unknown")) == "Unknown", "commentary"))
