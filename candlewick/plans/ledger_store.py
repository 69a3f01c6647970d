"""The stored ledger: trades keyed by order, the fill log, rejected orders and balances.

Orders are read and parsed once for all of these tables. A later delivery of an
order replaces its earlier version, whatever day that was on; only the days of
the orders that changed are rewritten. Balances are the sums of what each day
moved, so they follow the trades without adding them all up again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.functions.timefns import utc_day_string
from candlewick.operators import ledger as L
from candlewick.plans import ledger, market, market_store
from candlewick.session import materialize, use_utc
from candlewick.sources import orders as O
from candlewick.sources.day_tables import WHOLE, DayTables
from candlewick.sources.tables import read_landed

SCHEMAS = {
    "trades": "trade_id string, portfolio_id long, pair string, side string, price double, fill_price double, quantity double, "
              "fee double, total_cost double, signal_similarity double, signal_sentiment string, event_time timestamp, "
              "received_at timestamp, arrival_id long",
    "fills": "arrival_id long, trade_id string, pair string, side string, fill_price double, quantity double, fee double, "
             "event_time timestamp",
    "rejects": "arrival_id long, received_at timestamp, reason string, payload string",
    "movements": "portfolio_id long, currency string, amount double",
}
INPUTS = {"order_messages": ("arrival_id", "received_at")}
MOST_PARTS = 32  # parts of a log's day before they are joined into one


def open_store(spark: SparkSession, root: str, path: str | None = None) -> DayTables:
    """The ledger store at ``path``, or else the one kept for ``root``."""
    return DayTables(spark, path or market_store.store_path(spark, root, "ledger"), SCHEMAS)


def land_orders(store: DayTables, messages: DataFrame) -> None:
    """Land order messages as one run. Messages that had landed before change nothing."""
    parsed = materialize(O.parse_orders(messages).withColumn("dt", utc_day_string(F.col("received_at"))))
    received = sorted(row.dt for row in parsed.select("dt").distinct().collect())
    if not received:
        return
    valid = parsed.where("reason IS NULL")
    _append(store, "fills", L.with_fill(valid).withColumnRenamed("order_id", "trade_id"), received)
    _append(store, "rejects", parsed.where("reason IS NOT NULL"), received)
    columns = [*L.TRADE_COLUMNS, "received_at", "arrival_id"]
    new = L.with_fill(L.last_deliveries(valid.select(O.ORDER_COLUMNS))).withColumnRenamed("order_id", "trade_id").select(columns)
    # Earlier versions may be on any day; only ids are read to find them.
    old = materialize(store.read("trades").join(new.select("trade_id"), "trade_id", "left_semi").select(*columns, "dt"))
    current = materialize(L.last_deliveries(old.drop("dt").unionByName(new), "trade_id")
                          .withColumn("dt", utc_day_string(F.col("event_time"))))
    days = sorted(row.dt for row in old.select("dt").union(current.select("dt")).distinct().collect())
    if days:
        kept = (store.read("trades", days[0], days[-1]).where(F.col("dt").isin(days)).drop("landed")
                .join(current.select("trade_id"), "trade_id", "left_anti"))
        whole = F.lit(WHOLE).alias("landed")
        store.replace("trades", kept.unionByName(current).select("*", whole), ["portfolio_id", "event_time"], days)
        moved = L.balance_deltas(store.read("trades", days[0], days[-1]).where(F.col("dt").isin(days)), "dt")
        store.replace("movements", moved.groupBy("dt", "portfolio_id", "currency").agg(F.sum("amount").alias("amount"))
                      .select("*", whole), ["portfolio_id"], days)
    store.commit()


def _append(store: DayTables, log: str, rows: DataFrame, days: list[str]) -> None:
    """Add the rows that a log lacks, as a part of their own. Days with many
    parts are written anew as one."""
    columns = [*(field.split()[0] for field in SCHEMAS[log].split(", ")), "dt"]
    stored = store.read(log, days[0], days[-1]).where(F.col("dt").isin(days)).select(columns)
    new = rows.select(columns).join(stored.select("arrival_id"), "arrival_id", "left_anti").select(columns)
    full = [day for day in days if sum(key[0] == day for key in store.parts[log]) >= MOST_PARTS]
    if full:
        new = new.unionByName(stored.where(F.col("dt").isin(full)))
    store.replace(log, new.withColumn("landed", F.lit(uuid.uuid4().hex)), ["arrival_id"], full)


def refresh(spark: SparkSession, root: str, path: str | None = None) -> DayTables:
    """Land the orders of every date that is new or has grown, date by date."""
    use_utc(spark)
    store = open_store(spark, root, path)
    fresh = market_store.fresh_dates(store, root, INPUTS)
    orders = read_landed(spark, root, "order_messages")
    for date in sorted(fresh):
        market_store.note_landed(store, {date: fresh[date]})
        land_orders(store, orders.where(utc_day_string(F.col("received_at")) == date))
    return store


def stream_orders(messages: DataFrame, store_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the stored ledger current from a stream of order messages. Each
    micro-batch is read once for all tables; a repeated one changes nothing."""
    def run(batch: DataFrame, batch_id: int) -> None:
        land_orders(DayTables(batch.sparkSession, store_path, SCHEMAS), batch)

    writer = messages.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def trades(store: DayTables) -> DataFrame:
    """One cleared trade per order."""
    return store.read("trades").select(L.TRADE_COLUMNS)


def balances(store: DayTables) -> DataFrame:
    """Balance per portfolio and currency, from what each day moved."""
    return L.ledger_balances(store.read("movements"))


def daily_profits(store: DayTables, ticks: DataFrame) -> DataFrame:
    """Each portfolio's profit per pair and day at market prices.

    A row for every day with any trade, from the pair's first trade in the
    portfolio on. ``value`` uses the last price before the day's end; without one
    it is null unless nothing is held, and so are the profits that need it.
    """
    days = sorted(store.days("trades"))
    if not days:
        days = [None]
    buy = L.is_buy(F.col("side"))
    traded = store.read("trades").groupBy("portfolio_id", "pair", "dt").agg(
        F.count("*").alias("trades"), F.sum(F.when(buy, F.col("quantity")).otherwise(-F.col("quantity"))).alias("bought"),
        F.sum(F.when(buy, -F.col("total_cost")).otherwise(F.col("total_cost"))).alias("cash_flow"))
    calendar = F.array(*[F.lit(day) for day in days]).cast("array<string>")  # one entry per day
    every = traded.groupBy("portfolio_id", "pair").agg(F.min("dt").alias("first")).select(
        "portfolio_id", "pair", F.explode(F.filter(calendar, lambda day: day >= F.col("first"))).alias("dt"))
    last = F.max_by("price", F.struct("event_time", F.col("sequence").isNotNull(), "sequence", "arrival_id"))
    closes = ticks.groupBy("pair", "dt").agg(last.alias("price"))
    grid = every.select("pair", "dt").distinct().withColumn("price", F.lit(None).cast("double"))
    upto = Window.partitionBy("pair").orderBy("dt")
    prices = (closes.unionByName(grid).groupBy("pair", "dt").agg(F.max("price").alias("price"))
              .withColumn("price", F.last("price", ignorenulls=True).over(upto)))
    held = Window.partitionBy("portfolio_id", "pair").orderBy("dt")
    rows = (every.join(traded, ["portfolio_id", "pair", "dt"], "left").join(prices, ["pair", "dt"], "left")
            .withColumn("quantity", F.round(F.sum(F.coalesce("bought", F.lit(0.0))).over(held), 8))
            .withColumn("cash_flow", F.coalesce("cash_flow", F.lit(0.0)))
            .withColumn("value", F.when(F.col("quantity") == 0, F.lit(0.0)).otherwise(F.col("quantity") * F.col("price"))))
    before = F.when(F.row_number().over(held) == 1, F.lit(0.0)).otherwise(F.lag("value").over(held))
    return rows.select("portfolio_id", "pair", F.to_date("dt").alias("day"),
                       F.coalesce("trades", F.lit(0).cast("long")).alias("trades"), "quantity", "cash_flow", "price", "value",
                       (F.col("value") - before + F.col("cash_flow")).alias("profit"))


def ledger_store_refresh(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Land new orders date by date and serve daily profits from the stored ledger and ticks."""
    return daily_profits(refresh(spark, root, path), market_store.refresh(spark, root).read("ticks"))


# DuckDB SQL that states the daily profits; a test compares them.
DAILY_PROFITS_SQL = "WITH trade AS (" + ledger.ORDER_CLEARING_SQL + "), tick AS (" + market.FEED_INGEST_ARCHIVE_SQL + r"""
), days AS (
  SELECT DISTINCT CAST(timezone('UTC', event_time) AS DATE) AS day FROM trade
), firsts AS (
  SELECT portfolio_id, pair, CAST(timezone('UTC', min(event_time)) AS DATE) AS first FROM trade GROUP BY ALL
), cells AS (
  SELECT f.portfolio_id, f.pair, d.day, timezone('UTC', CAST(d.day + 1 AS TIMESTAMP)) AS day_end
  FROM firsts f JOIN days d ON d.day >= f.first
), prices AS (
  SELECT c.pair, c.day, arg_max(t.price, (t.event_time, t.sequence IS NOT NULL, coalesce(t.sequence, 0), t.arrival_id)) AS price
  FROM (SELECT DISTINCT pair, day, day_end FROM cells) c JOIN tick t ON t.pair = c.pair AND t.event_time < c.day_end
  GROUP BY ALL
), sums AS (
  SELECT c.portfolio_id, c.pair, c.day,
         count(*) FILTER (WHERE t.event_time >= c.day_end - INTERVAL 1 DAY) AS trades,
         round(sum(CASE WHEN coalesce(t.side = 'BUY', false) THEN t.quantity ELSE -t.quantity END), 8) AS quantity,
         coalesce(sum(CASE WHEN coalesce(t.side = 'BUY', false) THEN -t.total_cost ELSE t.total_cost END)
                    FILTER (WHERE t.event_time >= c.day_end - INTERVAL 1 DAY), 0) AS cash_flow
  FROM cells c JOIN trade t ON t.portfolio_id = c.portfolio_id AND t.pair = c.pair AND t.event_time < c.day_end
  GROUP BY ALL
), valued AS (
  SELECT s.*, p.price, CASE WHEN quantity = 0 THEN 0 ELSE quantity * p.price END AS value
  FROM sums s LEFT JOIN prices p ON p.pair = s.pair AND p.day = s.day
)
SELECT *, value - lag(value, 1, 0) OVER (PARTITION BY portfolio_id, pair ORDER BY day) + cash_flow AS profit FROM valued
"""
