"""Feed, candle, vendor-history and archive jobs."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import candles as C
from candlewick.operators import quotes as Q
from candlewick.operators import upkeep as U
from candlewick.operators.replay import replay_schedule
from candlewick.plans.market_store import refresh
from candlewick.session import checkpoint_root, materialize, use_utc
from candlewick.sources import archive as A
from candlewick.sources import feed as FEED
from candlewick.sources import vendor as V
from candlewick.sources.tables import read_table

DEFAULT_PAIR = "KRX-USD"
DEFAULT_AS_OF = "2026-03-03 12:00:00+00:00"
DEFAULT_DAY = "2026-03-02"


def feed(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "feed_messages")


def ticks(spark: SparkSession, root: str, keep_received_at: bool = False) -> DataFrame:
    """Valid typed ticks of the feed, copies and late arrivals included, from
    the stored tables."""
    return refresh(spark, root).read("ticks").select(*FEED.TICK_COLUMNS, *["received_at"] * keep_received_at)


def feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Feed messages that are not valid ticks, with the first failed rule."""
    return refresh(spark, root).read("rejects").select("arrival_id", "received_at", "reason", "payload")


def feed_normalize(spark: SparkSession, root: str, topic_path: str | None = None) -> DataFrame:
    """Ticker messages as keyed wire ticks, published to the tick topic
    (a folder per topic partition, the key kept with each message)."""
    messages = FEED.normalize_feed(feed(spark, root))
    topic_path = topic_path or f"{checkpoint_root(spark)}/topics/ticks-{uuid.uuid4().hex}"
    messages.write.mode("append").partitionBy("partition").parquet(topic_path)
    return spark.read.parquet(topic_path).select("arrival_id", "key", "message", F.col("partition").cast("int"))


def quote_spread(spark: SparkSession, root: str) -> DataFrame:
    return FEED.quote_spread(ticks(spark, root))


def tick_rate(spark: SparkSession, root: str) -> DataFrame:
    return FEED.tick_rate(ticks(spark, root))


def candles_1m(spark: SparkSession, root: str) -> DataFrame:
    """One-minute OHLC candles per pair from every valid tick."""
    return C.candles(ticks(spark, root), "1 minute")


def append_candles_1m(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Append the one-minute candles to the candle table and read it back."""
    table_path = table_path or f"{checkpoint_root(spark)}/tables/candles-1m-{uuid.uuid4().hex}"
    candles_1m(spark, root).write.mode("append").parquet(table_path)
    return spark.read.parquet(table_path)


def candles_hourly(spark: SparkSession, root: str) -> DataFrame:
    """One-hour OHLC candles per pair from every valid tick."""
    return C.candles(ticks(spark, root), "1 hour")


def sequence_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Valid ticks flagged when their sequence is not above the pair's highest so far."""
    flagged = Q.flag_sequence_duplicates(ticks(spark, root, keep_received_at=True))
    return flagged.select(*Q.DEDUP_COLUMNS)


def accepted_ticks(spark: SparkSession, root: str) -> DataFrame:
    flagged = Q.flag_sequence_duplicates(ticks(spark, root, keep_received_at=True))
    return flagged.where(~F.col("is_duplicate"))


def ingest_counts(spark: SparkSession, root: str) -> DataFrame:
    return Q.ingest_counts(Q.flag_sequence_duplicates(ticks(spark, root, keep_received_at=True)))


def latest_quotes(spark: SparkSession, root: str) -> DataFrame:
    return Q.latest_quotes(accepted_ticks(spark, root))


def feed_freshness(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Lag of each pair's feed behind ``as_of`` (default: the last receive time)."""
    if as_of is None:
        as_of_value = feed(spark, root).agg(F.max("received_at")).first()[0]
        as_of_col = F.lit(as_of_value).cast("timestamp")
    else:
        as_of_col = F.lit(as_of).cast("timestamp")
    return Q.feed_freshness(ticks(spark, root), as_of_col)


def vendor_responses(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "vendor_candles")


def vendor_normalized(spark: SparkSession, root: str) -> DataFrame:
    return V.normalize(vendor_responses(spark, root))


def vendor_candle_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Vendor responses as one-minute candle rows, one per response element."""
    return vendor_normalized(spark, root).select(*V.VENDOR_COLUMNS)


def vendor_candle_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One vendor candle per pair and minute, earliest fetch winning."""
    return V.dedup(vendor_responses(spark, root))


def candle_table(spark: SparkSession, root: str, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """Stored candles: live ones, and vendor history for minutes the feed
    lacks. Only the days asked for are read."""
    return refresh(spark, root).read("candles", first_day, last_day).select(*C.CANDLE_COLUMNS, "source")


def backfill_import(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Import vendor history into the candle table beside the live candles.

    Live and vendor candles are stored under ``source=live`` and
    ``source=vendor``; the vendor import overwrites only its own partition,
    so importing again replaces rather than duplicates it. Reading resolves
    each (pair, minute) to the live candle when there is one.
    """
    table_path = table_path or f"{checkpoint_root(spark)}/tables/candle-table-{uuid.uuid4().hex}"
    write_candle_table_part(candles_1m(spark, root), table_path, "live")
    write_candle_table_part(V.dedup(vendor_responses(spark, root)), table_path, "vendor")
    return read_candle_table(spark, table_path)


def write_candle_table_part(candles: DataFrame, table_path: str, source: str) -> None:
    """Replace one source's partition of the candle table."""
    (candles.select(*C.CANDLE_COLUMNS).withColumn("source", F.lit(source))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("source").parquet(table_path))


def read_candle_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The candle table with live candles winning over vendor ones."""
    table = spark.read.parquet(table_path)
    live = table.where(F.col("source") == "live").drop("source")
    vendor = table.where(F.col("source") == "vendor").drop("source")
    return C.combine_live_and_vendor(live, vendor)


def candle_range(spark: SparkSession, root: str, pair: str = DEFAULT_PAIR, as_of: str = DEFAULT_AS_OF,
                 minutes: int = 60) -> DataFrame:
    """One pair's candles of the last ``minutes`` before ``as_of``, a time with its zone."""
    end = datetime.fromisoformat(as_of).astimezone(timezone.utc)
    start = end - timedelta(minutes=minutes)
    return C.candle_range(candle_table(spark, root, str(start.date()), str(end.date())), pair, as_of, minutes)


def recent_candles(spark: SparkSession, root: str, n: int = 60) -> DataFrame:
    return C.recent_candles(candle_table(spark, root), n)


def archived_ticks(spark: SparkSession, root: str, day: str, pairs: Sequence[str] | None,
                   archive_path: str | None) -> DataFrame:
    """A day's ticks from the archive at ``archive_path``, or else from the stored tables."""
    if archive_path:
        return A.read_archive(spark, archive_path, day, pairs)
    stored = refresh(spark, root).read("ticks", day, day).select(*FEED.TICK_COLUMNS)
    return stored.where(F.col("pair").isin(list(pairs))) if pairs else stored


def replay_candles(spark: SparkSession, root: str, day: str = DEFAULT_DAY,
                   pairs: Sequence[str] | None = None, archive_path: str | None = None,
                   replay_table: str | None = None) -> DataFrame:
    """Candles recomputed from one archived day into a separate replay table."""
    out = replay_table or f"{checkpoint_root(spark)}/replay-candles-{uuid.uuid4().hex}"
    C.candles(archived_ticks(spark, root, day, pairs, archive_path)).write.mode("append").parquet(out)
    return spark.read.parquet(out)


def archive_replay(spark: SparkSession, root: str, day: str = DEFAULT_DAY, pairs: Sequence[str] | None = None,
                   speed: float = 60.0, archive_path: str | None = None) -> DataFrame:
    """A day's archived ticks as keyed wire messages with send offsets and progress."""
    scheduled = replay_schedule(archived_ticks(spark, root, day, pairs, archive_path), speed)
    messages = A.wire_message(scheduled).select("arrival_id", "pair", "send_offset_seconds", "progress_pct", "message")
    topic = f"{checkpoint_root(spark)}/topics/replay-{uuid.uuid4().hex}"
    # The replay topic is keyed by pair: one folder per key.
    messages.write.mode("append").partitionBy("pair").parquet(topic)
    return spark.read.parquet(topic).select("arrival_id", "pair", "send_offset_seconds", "progress_pct", "message")


def backfill_plan(spark: SparkSession, root: str) -> DataFrame:
    """Vendor requests still needed for a complete history of every pair."""
    return U.backfill_plan(vendor_responses(spark, root), ticks(spark, root).select("pair"))


def candle_repair(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Correct the stored candles of minutes that closed before all of their
    ticks had arrived, and list them.

    ``table_path`` is a candle table partitioned by day. Without one, the
    candles as the live feed closed them are stored first.
    """
    arrived = materialize(ticks(spark, root, keep_received_at=True)
                          .select("arrival_id", "received_at", "pair", "price", "event_time", "sequence"))
    flagged = materialize(U.flag_late_ticks(arrived))
    if table_path is None:
        table_path = f"{checkpoint_root(spark)}/tables/live-candles-{uuid.uuid4().hex}"
        U.write_candles_by_day(C.candles(flagged.where("NOT late")), table_path)
    corrected = materialize(U.late_candles(flagged))
    U.repair_candles(table_path, corrected)
    return corrected.select("pair", "window_start", "late_ticks", "live_close", "open", "high", "low", "close", "tick_count")


# DuckDB SQL over the landed tables that states what some of the jobs above
# return; the tests compare the jobs with it.

VALID_TICKS_SQL = r"""
WITH parsed AS (
  SELECT arrival_id, received_at,
         CASE WHEN ltrim(payload) LIKE '{%' AND json_valid(payload) THEN payload::JSON END AS j
  FROM feed_messages
), fields AS (
  SELECT arrival_id, received_at, j,
         json_extract_string(j, '$.type') AS typ,
         json_extract_string(j, '$.product_id') AS pair,
         json_type(j, '$.sequence') AS seq_type,
         json_extract_string(j, '$.time') AS time_text,
         json_extract_string(j, '$.price') AS price_text,
         json_extract_string(j, '$.best_bid') AS bid_text,
         json_extract_string(j, '$.best_ask') AS ask_text,
         json_extract_string(j, '$.volume_24h') AS vol_text
  FROM parsed
), typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(time_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z')
         THEN TRY_CAST(time_text AS TIMESTAMPTZ) END AS event_time,
    CASE WHEN regexp_full_match(price_text, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
         THEN TRY_CAST(price_text AS DOUBLE) END AS price
  FROM fields
), judged AS (
  SELECT *,
    CASE WHEN j IS NULL THEN 'bad_json'
         WHEN typ IS NULL OR typ <> 'ticker' THEN 'not_ticker'
         WHEN pair IS NULL OR pair = '' THEN 'no_pair'
         WHEN seq_type IS NOT NULL AND seq_type <> 'NULL' AND seq_type NOT IN ('UBIGINT', 'BIGINT') THEN 'bad_sequence'
         WHEN event_time IS NULL THEN 'bad_time'
         WHEN price IS NULL THEN 'bad_price' END AS reason
  FROM typed
)
"""

FEED_REJECTS_SQL = VALID_TICKS_SQL + r"""
SELECT m.arrival_id, m.received_at, j.reason, m.payload
FROM judged j JOIN feed_messages m USING (arrival_id)
WHERE j.reason IS NOT NULL
"""

CANDLES_1M_SQL = VALID_TICKS_SQL + r"""
, ticks AS (
  SELECT arrival_id, pair, price, event_time,
         CASE WHEN seq_type IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$.sequence') AS BIGINT) END AS sequence,
         to_timestamp((epoch_us(event_time) // 60000000) * 60) AS window_start
  FROM judged WHERE reason IS NULL
)
SELECT pair, window_start, window_start + INTERVAL 60 SECOND AS window_end,
       arg_min(price, (event_time, sequence IS NOT NULL, coalesce(sequence, 0), arrival_id)) AS open,
       max(price) AS high, min(price) AS low,
       arg_max(price, (event_time, sequence IS NOT NULL, coalesce(sequence, 0), arrival_id)) AS close,
       count(*) AS tick_count
FROM ticks GROUP BY pair, window_start
"""

TICK_RATE_SQL = VALID_TICKS_SQL + r"""
SELECT pair, to_timestamp((epoch_us(event_time) // 60000000) * 60) AS minute, count(*) AS ticks,
       count(*) / 60.0 AS per_second
FROM judged WHERE reason IS NULL GROUP BY ALL
"""



_TICKS_CTE = VALID_TICKS_SQL + r"""
, ticks AS (
  SELECT arrival_id, received_at, pair, price, event_time,
         CASE WHEN bid_text IS NOT NULL AND regexp_full_match(bid_text, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
              THEN TRY_CAST(bid_text AS DOUBLE) END AS best_bid,
         CASE WHEN ask_text IS NOT NULL AND regexp_full_match(ask_text, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
              THEN TRY_CAST(ask_text AS DOUBLE) END AS best_ask,
         CASE WHEN vol_text IS NOT NULL AND regexp_full_match(vol_text, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
              THEN TRY_CAST(vol_text AS DOUBLE) END AS volume_24h,
         CASE WHEN seq_type IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$.sequence') AS BIGINT) END AS sequence
  FROM judged WHERE reason IS NULL
), flagged AS (
  SELECT *, coalesce(sequence <= coalesce(max(sequence) OVER (PARTITION BY pair ORDER BY received_at, arrival_id
                                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1),
                     false) AS is_duplicate
  FROM ticks
)
"""

SEQUENCE_DEDUP_SQL = _TICKS_CTE + r"""
SELECT arrival_id, pair, sequence, event_time, is_duplicate FROM flagged
"""

INGEST_COUNTS_SQL = _TICKS_CTE + r"""
SELECT pair, count(*) AS received, count(*) FILTER (WHERE NOT is_duplicate) AS accepted,
       count(*) FILTER (WHERE is_duplicate) AS duplicates
FROM flagged GROUP BY pair
"""

LATEST_QUOTES_SQL = _TICKS_CTE + r"""
SELECT pair,
       arg_max(price, (received_at, arrival_id)) FILTER (WHERE price IS NOT NULL) AS price,
       arg_max(best_bid, (received_at, arrival_id)) FILTER (WHERE best_bid IS NOT NULL) AS best_bid,
       arg_max(best_ask, (received_at, arrival_id)) FILTER (WHERE best_ask IS NOT NULL) AS best_ask,
       arg_max(volume_24h, (received_at, arrival_id)) FILTER (WHERE volume_24h IS NOT NULL) AS volume_24h,
       arg_max(best_ask - best_bid, (received_at, arrival_id))
         FILTER (WHERE best_bid IS NOT NULL AND best_ask IS NOT NULL) AS spread,
       arg_max(event_time, (received_at, arrival_id)) AS last_event_time
FROM flagged WHERE NOT is_duplicate GROUP BY pair
"""

QUOTE_SPREAD_SQL = _TICKS_CTE + r"""
SELECT arrival_id, pair, event_time, best_bid, best_ask, best_ask - best_bid AS spread FROM ticks
"""

CANDLES_HOURLY_SQL = CANDLES_1M_SQL.replace("60000000) * 60", "3600000000) * 3600").replace(
    "INTERVAL 60 SECOND", "INTERVAL 3600 SECOND")

FEED_FRESHNESS_SQL = _TICKS_CTE + r"""
, cut AS (SELECT max(received_at) AS t FROM feed_messages)
SELECT pair, max(event_time) AS last_event_time,
       (epoch_us((SELECT t FROM cut)) - epoch_us(max(event_time))) / 1e6 AS lag_seconds,
       (epoch_us((SELECT t FROM cut)) - epoch_us(max(event_time))) / 1e6 > 60 AS stale
FROM ticks WHERE event_time <= (SELECT t FROM cut) GROUP BY pair
"""

_VENDOR_ROWS_CTE = r"""
WITH elements AS (
  SELECT v.request_id, v.pair, v.fetched_at, e.pos, e.el
  FROM vendor_candles v,
       LATERAL (SELECT unnest(range(CAST(json_array_length(v.body::JSON) AS BIGINT))) AS pos) p,
       LATERAL (SELECT json_extract(v.body::JSON, '$[' || p.pos || ']') AS el, p.pos AS pos) e
  WHERE v.http_status = 200 AND v.body IS NOT NULL AND json_valid(v.body) AND json_type(v.body::JSON) = 'ARRAY'
), rows AS (
  SELECT request_id, pair, fetched_at, pos,
         to_timestamp(CAST(json_extract(el, '$[0]') AS DOUBLE)) AS window_start,
         CAST(json_extract(el, '$[1]') AS DOUBLE) AS low, CAST(json_extract(el, '$[2]') AS DOUBLE) AS high,
         CAST(json_extract(el, '$[3]') AS DOUBLE) AS open, CAST(json_extract(el, '$[4]') AS DOUBLE) AS close
  FROM elements
  WHERE json_type(el) = 'ARRAY' AND json_array_length(el) = 6
    AND list_bool_and([json_type(el, '$[' || i || ']') IN ('UBIGINT', 'BIGINT', 'DOUBLE') FOR i IN range(6)])
), first_in_body AS (
  SELECT * FROM rows QUALIFY row_number() OVER (PARTITION BY request_id, window_start ORDER BY pos) = 1
)
"""

VENDOR_CANDLE_DEDUP_SQL = _VENDOR_ROWS_CTE + r"""
SELECT request_id, pair, window_start, window_start + INTERVAL 60 SECOND AS window_end, open, high, low, close,
       CAST(1 AS BIGINT) AS tick_count
FROM first_in_body
QUALIFY row_number() OVER (PARTITION BY pair, window_start ORDER BY fetched_at, request_id) = 1
"""

VENDOR_CANDLE_NORMALIZE_SQL = _VENDOR_ROWS_CTE + r"""
SELECT request_id, pair, window_start, window_start + INTERVAL 60 SECOND AS window_end, open, high, low, close,
       CAST(1 AS BIGINT) AS tick_count
FROM first_in_body
"""

BACKFILL_IMPORT_SQL = "WITH live AS (" + CANDLES_1M_SQL + "), vendor AS (" + VENDOR_CANDLE_DEDUP_SQL + r""")
SELECT pair, window_start, window_end, open, high, low, close, tick_count, 'live' AS source FROM live
UNION ALL
SELECT v.pair, v.window_start, v.window_end, v.open, v.high, v.low, v.close, v.tick_count, 'vendor'
FROM vendor v ANTI JOIN live l ON v.pair = l.pair AND v.window_start = l.window_start
"""

RECENT_CANDLES_SQL = "WITH candle_table AS (" + BACKFILL_IMPORT_SQL + r""")
SELECT pair, window_start, open, high, low, close, tick_count,
       CAST(row_number() OVER (PARTITION BY pair ORDER BY window_start DESC) AS INTEGER) AS rn
FROM candle_table QUALIFY rn <= 60
"""

CANDLE_RANGE_SQL = "WITH candle_table AS (" + BACKFILL_IMPORT_SQL + r""")
SELECT window_start, open, high, low, close, tick_count AS volume
FROM candle_table
WHERE pair = 'KRX-USD' AND window_start >= TIMESTAMPTZ '2026-03-03 11:00:00+00'
  AND window_start <= TIMESTAMPTZ '2026-03-03 12:00:00+00'
"""

TRAIN_TEST_SPLIT_SQL = "WITH candle_table AS (" + BACKFILL_IMPORT_SQL + r"""), starts AS (
  SELECT window_start, row_number() OVER (ORDER BY window_start) - 1 AS i FROM (SELECT DISTINCT window_start FROM candle_table)
), cutoff AS (
  SELECT window_start AS c FROM starts WHERE i = (SELECT CAST(floor(count(*) * 0.7) AS BIGINT) FROM starts)
)
SELECT pair, window_start, close, CASE WHEN window_start <= (SELECT c FROM cutoff) THEN 'train' ELSE 'test' END AS split
FROM candle_table
"""

FEED_INGEST_ARCHIVE_SQL = _TICKS_CTE + r"""
SELECT arrival_id, pair, price, best_bid, best_ask, volume_24h, event_time, sequence,
       strftime(timezone('UTC', event_time), '%Y-%m-%d') AS dt
FROM ticks
"""

HOT_TICK_LOG_SQL = _TICKS_CTE + r"""
SELECT arrival_id, pair, price, best_bid, best_ask, volume_24h,
       make_timestamptz((epoch_us(event_time) // 1000) * 1000) AS event_time, sequence
FROM ticks
"""

CANDLE_REPAIR_SQL = _TICKS_CTE + r"""
, seen AS (
  SELECT *, to_timestamp((epoch_us(event_time) // 60000000) * 60) AS window_start,
         (event_time, sequence IS NOT NULL, coalesce(sequence, 0), arrival_id) AS k,
         max(event_time) OVER (ORDER BY received_at, arrival_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM ticks
), marked AS (
  SELECT *, coalesce(window_start + INTERVAL 60 SECOND <= newest - INTERVAL 5 SECOND, false) AS late FROM seen
)
SELECT pair, window_start, count(*) FILTER (WHERE late) AS late_ticks,
       arg_max(price, k) FILTER (WHERE NOT late) AS live_close, arg_min(price, k) AS open, max(price) AS high,
       min(price) AS low, arg_max(price, k) AS close, count(*) AS tick_count
FROM marked GROUP BY pair, window_start HAVING count(*) FILTER (WHERE late) > 0
"""

# Minute by minute: every minute of every pair that no answered request covers.
BACKFILL_PLAN_SQL = VALID_TICKS_SQL + r"""
, requests AS (
  SELECT upper(trim(pair)) AS pair, requested_start AS s, requested_end AS e,
         coalesce(CASE WHEN http_status = 200 AND json_valid(body) THEN json_type(body::JSON) = 'ARRAY' END, false) AS answered
  FROM vendor_candles
), pairs AS (
  SELECT pair FROM requests WHERE pair <> ''
  UNION SELECT upper(trim(pair)) FROM judged WHERE reason IS NULL AND trim(pair) <> ''
), minutes AS (
  SELECT unnest(range(CAST(ceil(epoch_us(min(s)) / 6e7) AS BIGINT), CAST(ceil(epoch_us(max(e)) / 6e7) AS BIGINT))) AS m
  FROM requests
), missing AS (
  SELECT p.pair, m FROM pairs p CROSS JOIN minutes
  WHERE NOT EXISTS (SELECT 1 FROM requests r WHERE r.pair = p.pair AND answered AND s <= to_timestamp(m * 60)
                                                   AND to_timestamp(m * 60) < e)
), islands AS (
  SELECT pair, m, m - row_number() OVER (PARTITION BY pair ORDER BY m) AS island FROM missing
), numbered AS (
  SELECT *, (row_number() OVER (PARTITION BY pair, island ORDER BY m) - 1) // 300 AS piece FROM islands
), pieces AS (
  SELECT pair, to_timestamp(min(m) * 60) AS range_start, to_timestamp((max(m) + 1) * 60) AS range_end,
         CAST(count(*) AS INTEGER) AS minutes
  FROM numbered GROUP BY pair, island, piece
)
SELECT *, (SELECT count(*) FROM requests r WHERE r.pair = p.pair AND NOT answered AND s < range_end AND e > range_start)
            AS failed_requests
FROM pieces p
"""

DAILY_BARS_SQL = "WITH candle_table AS (" + BACKFILL_IMPORT_SQL + "), archive AS (" + FEED_INGEST_ARCHIVE_SQL + r"""
), days AS (
  SELECT *, CAST(timezone('UTC', window_start) AS DATE) AS day FROM candle_table
), archived AS (
  SELECT pair, CAST(dt AS DATE) AS day, count(*) AS n FROM archive GROUP BY ALL
)
SELECT d.pair, d.day, arg_min(open, window_start) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, window_start) AS close, count(*) FILTER (WHERE source = 'live') AS live_candles,
       count(*) FILTER (WHERE source = 'vendor') AS vendor_candles, coalesce(any_value(a.n), 0) AS archived_ticks
FROM days d LEFT JOIN archived a ON a.pair = d.pair AND a.day = d.day GROUP BY d.pair, d.day
"""
