"""Jobs that hold stored records against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import audits as A
from candlewick.operators import hindsight as H
from candlewick.plans import decisions, ledger, ledger_store, market, market_store, monitoring, patterns, portfolio
from candlewick.session import materialize
from candlewick.sources import vendor as V


def execution_costs(spark: SparkSession, root: str) -> DataFrame:
    """Every cleared trade beside the bid or ask quoted at its time."""
    return A.execution_costs(ledger_store.trades(ledger_store.refresh(spark, root)), market.ticks(spark, root))


def history_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Whether vendor history agrees with the live candles, per pair."""
    store = market_store.refresh(spark, root)
    return A.history_agreement(store.read("candles").where("source = 'live'"), V.first_fetched(store.read("vendor")),
                               market.vendor_responses(spark, root))


def book_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which a saved book and the ledger disagreed about a position."""
    return A.book_breaks(portfolio.states(spark, root), ledger_store.trades(ledger_store.refresh(spark, root)))


def gate_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """How the price moved after the entries that each risk gate blocked."""
    return H.gate_outcomes(materialize(decisions.counted_risk_gates(spark, root)))


def pair_readiness(spark: SparkSession, root: str) -> DataFrame:
    """What each pair still lacks before it can trade."""
    replies = monitoring.replies(spark, root)
    named = market.vendor_responses(spark, root).select("pair").union(replies.select("pair")).distinct()
    return A.pair_readiness(named, market.ticks(spark, root), market.candle_table(spark, root), patterns.patterns(spark, root),
                            monitoring.latest_narratives(spark, root))


# DuckDB SQL that states what some of the jobs return; a test compares them.

EXECUTION_COSTS_SQL = "WITH trade AS (" + ledger.ORDER_CLEARING_SQL + "), tick AS (" + market.FEED_INGEST_ARCHIVE_SQL + r"""
), quoted AS (
  SELECT t.trade_id, arg_max(struct_pack(at := k.event_time, bid := k.best_bid, ask := k.best_ask),
                             (k.event_time, k.sequence IS NOT NULL, coalesce(k.sequence, 0), k.arrival_id)) AS q
  FROM trade t JOIN tick k ON k.pair = t.pair AND k.event_time <= t.event_time AND k.best_bid IS NOT NULL AND k.best_ask IS NOT NULL
  GROUP BY t.trade_id
), priced AS (
  SELECT t.*, q.at AS quote_time, coalesce(side = 'BUY', false) AS buy, CASE WHEN coalesce(side = 'BUY', false) THEN q.ask ELSE q.bid END AS quoted_price
  FROM trade t LEFT JOIN quoted USING (trade_id)
)
SELECT trade_id, portfolio_id, pair, side, price, fill_price, quote_time,
       (epoch_us(event_time) - epoch_us(quote_time)) / 1e6 AS quote_age_seconds, quoted_price,
       CASE WHEN price <> 0 THEN (quoted_price - price) / price * 100 * CASE WHEN buy THEN 1 ELSE -1 END END AS slippage_pct,
       quantity * (quoted_price - fill_price) * CASE WHEN buy THEN 1 ELSE -1 END AS shortfall
FROM priced
"""

HISTORY_AGREEMENT_SQL = "WITH live AS (" + market.CANDLES_1M_SQL + "), vendor AS (" + market.VENDOR_CANDLE_DEDUP_SQL + r"""
), both_kinds AS (
  SELECT coalesce(l.pair, v.pair) AS pair, coalesce(l.window_start, v.window_start) AS m, l.close AS l, v.close AS v, v.low, v.high
  FROM live l FULL JOIN vendor v ON v.pair = l.pair AND v.window_start = l.window_start
), span AS (
  SELECT pair, min(window_start) AS first, max(window_start) AS last FROM live GROUP BY pair
), compared AS (
  SELECT b.*, CASE WHEN l <> 0 THEN (v - l) / l * 100 END AS d FROM both_kinds b JOIN span s ON s.pair = b.pair AND m BETWEEN first AND last
  WHERE EXISTS (SELECT 1 FROM vendor_candles r WHERE r.pair = b.pair AND r.http_status = 200 AND r.requested_start <= m
                AND m < r.requested_end AND CASE WHEN json_valid(r.body) THEN json_type(r.body::JSON) = 'ARRAY' END)
)
SELECT pair, count(*) FILTER (WHERE l IS NOT NULL AND v IS NOT NULL) AS shared, count(*) FILTER (WHERE v IS NULL) AS live_only,
       count(*) FILTER (WHERE l IS NULL) AS vendor_only, avg(d) AS mean_diff_pct, max(abs(d)) AS largest_diff_pct,
       count(*) FILTER (WHERE l < low OR l > high) AS outside_range
FROM compared GROUP BY pair
"""

BOOK_BREAKS_SQL = "WITH trade AS (" + ledger.ORDER_CLEARING_SQL + r"""
), saves AS (
  SELECT *, row_number() OVER (PARTITION BY portfolio_id ORDER BY saved_at, state_id) AS number
  FROM (SELECT DISTINCT ON (state_id) * FROM portfolio_states)
), items AS (
  SELECT portfolio_id, state_id, unnest(positions) AS p, generate_subscripts(positions, 1) AS i FROM saves
), book AS (
  SELECT portfolio_id, state_id, p.pair AS pair, arg_min(p.quantity, i) AS quantity FROM items WHERE p.pair IS NOT NULL GROUP BY ALL
), pairs AS (
  SELECT portfolio_id, pair FROM book UNION SELECT portfolio_id, pair FROM trade
), held AS (
  SELECT s.portfolio_id, p.pair, s.state_id, s.saved_at, s.number, coalesce(b.quantity, 0) AS book,
         coalesce((SELECT sum(CASE WHEN coalesce(t.side = 'BUY', false) THEN t.quantity ELSE -t.quantity END) FROM trade t
                   WHERE t.portfolio_id = s.portfolio_id AND t.pair = p.pair AND t.event_time <= s.saved_at), 0) AS ledger
  FROM saves s JOIN pairs p USING (portfolio_id) LEFT JOIN book b ON b.state_id = s.state_id AND b.pair = p.pair
), apart AS (
  SELECT * REPLACE (CASE WHEN book > 1e-6 THEN book ELSE 0 END AS book, CASE WHEN ledger > 1e-6 THEN ledger ELSE 0 END AS ledger) FROM held
), runs AS (
  SELECT *, number - row_number() OVER (PARTITION BY portfolio_id, pair ORDER BY number) AS run FROM apart WHERE abs(book - ledger) > 1e-6
), breaks AS (
  SELECT portfolio_id, pair, arg_min(state_id, number) AS first_state_id, min(saved_at) AS started_at, max(number) + 1 AS next, count(*) AS saves,
         max(abs(book - ledger)) AS largest_difference, arg_min(book, number) AS book, arg_min(ledger, number) AS ledger
  FROM runs GROUP BY portfolio_id, pair, run
)
SELECT b.portfolio_id, b.pair, first_state_id, started_at, s.saved_at AS ended_at, saves, largest_difference,
       CASE WHEN book = 0 THEN 'ghost_trade' WHEN ledger = 0 THEN 'ghost_position' ELSE 'quantity' END AS kind
FROM breaks b LEFT JOIN saves s ON s.portfolio_id = b.portfolio_id AND s.number = b.next
"""
