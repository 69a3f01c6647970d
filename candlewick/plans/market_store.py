"""The stored market tables: typed ticks, rejected messages, vendor and combined candles.

Landed messages and vendor responses are parsed once, when they enter the
store; all other jobs read typed rows from it. Inputs land by the UTC date at
which they were received. A run writes the day parts that its inputs belong to,
then computes the candles of these days anew from the stored ticks and vendor
candles. The tables therefore depend on what has landed, not on how it was cut
into runs or how often a run was repeated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.timefns import utc_day_string
from candlewick.operators import candles as C
from candlewick.operators.pattern_index import INDEX_SCHEMAS
from candlewick.session import checkpoint_root, materialize, use_utc
from candlewick.sources import feed as FEED
from candlewick.sources import vendor as V
from candlewick.sources.day_tables import WHOLE, DayTables
from candlewick.sources.tables import read_landed

SCHEMAS = {
    "ticks": "arrival_id long, received_at timestamp, pair string, price double, best_bid double, best_ask double, "
             "volume_24h double, event_time timestamp, sequence long",
    "rejects": "arrival_id long, received_at timestamp, reason string, payload string",
    "vendor": "request_id long, pair string, fetched_at timestamp, pos int, window_start timestamp, window_end timestamp, "
              "open double, high double, low double, close double, tick_count long",
    "candles": "pair string, window_start timestamp, window_end timestamp, open double, high double, low double, "
               "close double, tick_count long, source string",
}
INPUTS = {"feed_messages": ("arrival_id", "received_at"), "vendor_candles": ("request_id", "fetched_at")}


def store_path(spark: SparkSession, root: str, kind: str) -> str:
    """Folder of the store of the landed tables in ``root``: one of its own under
    the folder that ``candlewick.store.dir`` names. Where that is unset, the
    store serves only the running application."""
    base = (spark.conf.get("candlewick.store.dir", None)
            or f"{checkpoint_root(spark)}/stores-{spark.sparkContext.applicationId}")
    return f"{base.rstrip('/')}/{kind}-{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"


def open_store(spark: SparkSession, root: str, path: str | None = None) -> DayTables:
    """The market store at ``path``, or else at its ``store_path``."""
    return DayTables(spark, path or store_path(spark, root, "market"), SCHEMAS)


def refresh(spark: SparkSession, root: str, path: str | None = None, by_date: bool = False,
            after_run: Callable[[DayTables], object] | None = None) -> DayTables:
    """Bring the store up to date and return it; ``after_run`` is called with it after each run.

    Dates whose inputs are new or have grown since they landed are landed; ids
    and times decide this, payloads are not read. With ``by_date`` each date is a
    run of its own, in order, else one run lands them all.
    """
    use_utc(spark)
    store = open_store(spark, root, path)
    fresh = fresh_dates(store, root, INPUTS)
    dates = sorted(fresh)
    for run in ([[date] for date in dates] if by_date else [dates] if dates else []):
        note_landed(store, {date: fresh[date] for date in run})
        land(store, read_landed(spark, root, "feed_messages"), read_landed(spark, root, "vendor_candles"), run)
        if after_run:
            after_run(store)
    return store


def fresh_dates(store: DayTables, root: str, inputs: dict[str, tuple[str, str]]) -> dict[str, dict[str, str]]:
    """The UTC dates whose inputs differ from what has landed, each with a digest
    per input. ``inputs`` names the id and time columns, which are all that is read."""
    seen = [read_landed(store.spark, root, name).select(
        F.lit(name).alias("name"), utc_day_string(F.col(time)).alias("date"), F.xxhash64(key, time).alias("id"))
        for name, (key, time) in inputs.items()]
    fresh: dict[str, dict[str, str]] = {}
    for row in (reduce(DataFrame.unionByName, seen).groupBy("name", "date")
                .agg(F.count("*").alias("n"), F.bit_xor("id").alias("ids")).collect()):
        digest = f"{row.n}:{row.ids}"
        if store.landed.get(row.name, {}).get(row.date) != digest:
            fresh.setdefault(row.date, {})[row.name] = digest
    return fresh


def note_landed(store: DayTables, digests: dict[str, dict[str, str]]) -> None:
    """Remember what has landed; counts with the store's next commit."""
    for date, inputs in digests.items():
        for name, digest in inputs.items():
            store.landed.setdefault(name, {})[date] = digest


def land(store: DayTables, messages: DataFrame, responses: DataFrame, dates: Iterable[str]) -> None:
    """Land what was received on ``dates``, as one run.

    A message or response that had landed before is replaced, never doubled, so
    the inputs may hold all of a date or only what is new.
    """
    dates = sorted(dates)
    parsed = materialize(FEED.parse_for_storage(messages.where(_received(F.col("received_at"), dates)))
                         .withColumn("landed", utc_day_string(F.col("received_at"))))
    ticks = parsed.where("reason IS NULL").withColumn("dt", utc_day_string(F.col("event_time")))
    _replace(store, "ticks", ticks, parsed, "arrival_id", dates, ["pair", "event_time"])
    _replace(store, "rejects", parsed.where("reason IS NOT NULL").withColumn("dt", F.col("landed")), parsed, "arrival_id",
             dates, ["arrival_id"])
    fetched = responses.where(_received(F.col("fetched_at"), dates))
    rows = (V.elements(fetched).withColumn("landed", utc_day_string(F.col("fetched_at")))
            .withColumn("dt", utc_day_string(F.col("window_start"))))
    _replace(store, "vendor", rows, fetched, "request_id", dates, ["pair", "window_start"])
    touched = sorted(store.days("ticks", dates) | store.days("vendor", dates))
    if touched:
        some = F.col("dt").isin(touched)
        live = C.candles(store.read("ticks", touched[0], touched[-1]).where(some))
        vendor = V.first_fetched(store.read("vendor", touched[0], touched[-1]).where(some))
        table = (C.combine_live_and_vendor(live, vendor).withColumn("dt", utc_day_string(F.col("window_start")))
                 .withColumn("landed", F.lit(WHOLE)))
        store.replace("candles", materialize(table), ["pair", "window_start"])
    store.commit()


def _received(time: Column, dates: list[str]) -> Column:
    """Times on one of ``dates``; the outer bounds reach the scan."""
    first, last = F.lit(f"{dates[0]} 00:00:00Z").cast("timestamp"), F.lit(f"{dates[-1]} 00:00:00Z").cast("timestamp")
    return (time >= first) & (time < last + F.expr("INTERVAL 24 HOURS")) & utc_day_string(time).isin(dates)


def _replace(store: DayTables, table: str, rows: DataFrame, landing: DataFrame, key: str, dates: list[str],
             order: list[str]) -> None:
    """Replace the parts that landed on ``dates``: the new rows, and those there
    that did not come from what lands now."""
    days = store.days(table, dates)
    columns = [*(field.split()[0] for field in SCHEMAS[table].split(", ")), "dt", "landed"]
    rows = rows.select(*columns)
    if days:
        stored = store.read(table, min(days), max(days)).where(F.col("landed").isin(dates))
        rows = rows.unionByName(stored.join(landing.select(key).distinct(), key, "left_anti").select(*columns))
    store.replace(table, rows, order)


def pattern_index(store: DayTables) -> DayTables:
    """The pattern index kept beside a market store, as its last refresh left it."""
    return DayTables(store.spark, f"{store.path}-patterns", INDEX_SCHEMAS)


def daily_bars(store: DayTables) -> DataFrame:
    """One row per pair and UTC day with a candle: the day's prices, its candles
    by source, and the stored ticks behind them."""
    live = F.col("source") == "live"
    bars = store.read("candles").groupBy("pair", "dt").agg(
        F.min_by("open", "window_start").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "window_start").alias("close"), F.count_if(live).alias("live_candles"),
        F.count_if(~live).alias("vendor_candles"))
    ticks = store.read("ticks").groupBy("pair", "dt").agg(F.count("*").alias("archived_ticks"))
    return bars.join(ticks, ["pair", "dt"], "left").select(
        "pair", F.to_date("dt").alias("day"), "open", "high", "low", "close", "live_candles", "vendor_candles",
        F.coalesce("archived_ticks", F.lit(0).cast("long")).alias("archived_ticks"))


def market_store_refresh(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Land everything new, date by date, and serve daily bars from the stored tables."""
    return daily_bars(refresh(spark, root, path, by_date=True))
