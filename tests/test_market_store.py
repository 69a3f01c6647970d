"""The stored market tables do not depend on how their inputs were cut into runs."""

import json

import pytest

from candlewick.operators.candles import candles
from candlewick.plans.market_store import SCHEMAS, daily_bars, land, refresh
from candlewick.sources import feed, vendor
from candlewick.sources.day_tables import DayTables
from candlewick.sources.tables import SCHEMAS as INPUTS
from helpers import ticker, ts

DATES = ["2026-03-02", "2026-03-03", "2026-03-04"]


@pytest.fixture(scope="module")
def inputs(spark):
    def message(i, received, pair, price, time):
        return i, ts(received), ticker(pair, price, f"{time}Z", seq=i)

    messages = [
        message(1, "2026-03-02 10:00:01", "A-USD", 1, "2026-03-02T10:00:00"),
        message(2, "2026-03-02 23:59:59", "A-USD", 2, "2026-03-02T23:59:58"),
        (3, ts("2026-03-02 23:59:59"), "{broken"),
        message(4, "2026-03-03 00:00:05", "A-USD", 3, "2026-03-02T23:59:59"),  # late, for the day before
        message(5, "2026-03-03 08:00:00", "B-USD", 4, "2026-03-03T08:00:00"),
        message(6, "2026-03-04 08:00:00", "A-USD", 5, "2026-03-04T08:00:00"),
        message(7, "2026-03-04 08:00:01", "A-USD", 5, "2026-03-04T08:00:00")]

    def response(i, fetched, *elements, status=200):
        start = ts("2026-03-01 00:00:00")
        return i, "A-USD", start, start, ts(fetched), status, json.dumps([list(e) for e in elements])

    minute = int(ts("2026-03-02 10:00:00").timestamp())
    responses = [
        response(1, "2026-03-02 12:00:00", (minute, 7, 9, 8, 8, 1), (minute - 60, 1, 3, 2, 2, 1)),
        response(2, "2026-03-03 12:00:00", (minute - 60, 5, 5, 5, 5, 1), (minute - 86_400, 6, 6, 6, 6, 1)),  # fetched second
        response(3, "2026-03-03 12:00:00", status=500)]
    return (spark.createDataFrame(messages, INPUTS["feed_messages"]),
            spark.createDataFrame(responses, INPUTS["vendor_candles"]))


def contents(store):
    return {name: sorted(map(str, store.read(name).collect())) for name in SCHEMAS}


@pytest.fixture(scope="module")
def at_once(spark, inputs, tmp_path_factory):
    store = DayTables(spark, str(tmp_path_factory.mktemp("store")), SCHEMAS)
    land(store, *inputs, DATES)
    return store


def test_tables_hold_what_the_operators_give(inputs, at_once):
    messages, responses = inputs
    assert at_once.read("ticks").count() == feed.valid_ticks(messages).count() == 6
    assert [r.arrival_id for r in at_once.read("rejects").collect()] == [3]
    stored = at_once.read("candles").select("pair", "window_start", "open", "close", "tick_count", "source")
    live = candles(feed.valid_ticks(messages)).selectExpr("pair", "window_start", "open", "close", "tick_count", "'live'")
    extra = vendor.dedup(responses).selectExpr("pair", "window_start", "open", "close", "tick_count", "'vendor'")
    extra = extra.join(live, ["pair", "window_start"], "left_anti")
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, live.union(extra).collect()))
    bars = {(r.pair, str(r.day)): r for r in daily_bars(at_once).collect()}
    assert len(bars) == 4
    second = bars["A-USD", "2026-03-02"]
    assert (second.open, second.high, second.low, second.close) == (2.0, 3.0, 1.0, 3.0)
    assert (second.live_candles, second.vendor_candles, second.archived_ticks) == (2, 1, 3)


def test_cuts_order_and_repeats_change_nothing(spark, inputs, at_once, tmp_path):
    messages, responses = inputs
    store = DayTables(spark, str(tmp_path / "a"), SCHEMAS)
    none = messages.limit(0), responses.limit(0)
    # The last date first; then parts of dates, each alone in its input; then a repeat.
    land(store, messages, responses, DATES[2:])
    land(store, messages.where("arrival_id % 2 = 0"), none[1], DATES[:2])
    land(store, messages.where("arrival_id % 2 = 1"), responses.where("request_id > 1"), DATES)
    land(store, none[0], responses.where("request_id = 1"), DATES[:1])
    land(store, messages, responses, DATES[1:2])
    assert contents(store) == contents(at_once)
    assert contents(DayTables(spark, store.path, SCHEMAS)) == contents(at_once)


def test_a_run_writes_only_its_days(spark, inputs, tmp_path):
    store = DayTables(spark, str(tmp_path / "a"), SCHEMAS)
    land(store, *inputs, DATES[:2])
    before = dict(store.parts["candles"])
    land(store, *inputs, DATES[2:])
    assert {key: run for key, run in store.parts["candles"].items() if key in before} == before
    assert set(store.parts["candles"]) - set(before) == {("2026-03-04", "all")}


def test_a_failed_run_leaves_no_trace(spark, inputs, at_once, tmp_path, monkeypatch):
    path = str(tmp_path / "a")
    land(DayTables(spark, path, SCHEMAS), *inputs, DATES[:1])
    before = contents(DayTables(spark, path, SCHEMAS))
    broken = DayTables(spark, path, SCHEMAS)
    replace = broken.replace
    monkeypatch.setattr(broken, "replace", lambda table, *rest: 1 / 0 if table == "candles" else replace(table, *rest))
    with pytest.raises(ZeroDivisionError):
        land(broken, *inputs, DATES[1:])
    again = DayTables(spark, path, SCHEMAS)
    assert contents(again) == before
    late = DayTables(spark, path, SCHEMAS)
    land(again, *inputs, DATES[1:])
    assert contents(again) == contents(at_once)
    with pytest.raises(RuntimeError):
        late.commit()


def test_refresh_lands_what_is_new(spark, inputs, at_once, tmp_path):
    messages, responses = inputs
    root, path = str(tmp_path / "root"), str(tmp_path / "store")
    messages.where("arrival_id < 4").write.parquet(f"{root}/feed_messages.parquet")
    responses.write.parquet(f"{root}/vendor_candles.parquet")
    refresh(spark, root, path, by_date=True)
    messages.where("arrival_id >= 4").write.mode("append").parquet(f"{root}/feed_messages.parquet")
    store = refresh(spark, root, path)
    assert contents(store) == contents(at_once)
    assert refresh(spark, root, path).number == store.number  # nothing new, no run
