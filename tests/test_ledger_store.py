"""The stored ledger follows the last delivery of every order, however the orders land."""

import json
import random

import pytest

from candlewick.operators import ledger as L
from candlewick.plans import ledger_store as LS
from candlewick.sources import orders as O
from candlewick.sources.day_tables import DayTables
from candlewick.sources.tables import SCHEMAS as INPUTS
from helpers import ts


@pytest.fixture(scope="module")
def messages(spark):
    def order(i, received, order_id, side, quantity, time, price=100.0, portfolio=1):
        # Made-up orders.
        return i, ts(received), json.dumps({"order_id": order_id, "portfolio_id": portfolio, "pair": "A-USD", "side": side,
                                            "price": price, "quantity": quantity, "time": f"{time}+00:00"})

    rows = [
        order(1, "2026-03-02 10:00:00", "a", "BUY", 2.0, "2026-03-02T10:00:00"),
        order(2, "2026-03-02 11:00:00", "b", "BUY", 1.0, "2026-03-02T11:00:00", portfolio=2),
        (3, ts("2026-03-02 11:00:01"), "{broken"),
        order(4, "2026-03-03 09:00:00", "c", "SELL", 1.5, "2026-03-03T09:00:00"),
        order(5, "2026-03-04 09:00:00", "a", "BUY", 3.0, "2026-03-02T10:00:00"),     # changes an earlier day
        order(6, "2026-03-04 09:30:00", "b", "SELL", 1.0, "2026-03-04T09:30:00", portfolio=2),  # moves to another day
        order(7, "2026-03-04 09:30:01", "c", "SELL", 1.5, "2026-03-03T09:00:00")]
    return spark.createDataFrame(rows, INPUTS["order_messages"])


def check(store, messages):
    valid = O.valid_orders(messages)
    assert sorted(LS.trades(store).collect()) == sorted(L.clear_orders(valid).collect())
    columns = L.fills_log(valid).columns
    assert sorted(store.read("fills").select(columns).collect()) == sorted(L.fills_log(valid).collect())
    assert [r.arrival_id for r in store.read("rejects").collect()] == [
        r.arrival_id for r in O.order_rejects(messages).collect()]
    want = {(r.portfolio_id, r.currency): r.amount for r in L.ledger_balances(L.balance_deltas(L.clear_orders(valid))).collect()}
    assert {(r.portfolio_id, r.currency): r.amount for r in LS.balances(store).collect()} == pytest.approx(want)


def test_any_order_of_runs_gives_the_same_tables(spark, messages, tmp_path, monkeypatch):
    monkeypatch.setattr(LS, "MOST_PARTS", 2)
    store, pick = DayTables(spark, str(tmp_path / "ledger"), LS.SCHEMAS), random.Random(1)
    ids = [5, 1, 2, 3, 4, 6, 7, 2, 5]
    while ids:
        some, ids = ids[:pick.randint(1, 4)], ids[4:] if len(ids) > 4 else []
        LS.land_orders(store, messages.where(f"arrival_id IN ({','.join(map(str, some))})"))
    LS.land_orders(store, messages)
    check(DayTables(spark, store.path, LS.SCHEMAS), messages)
    number = store.number
    LS.land_orders(store, messages.limit(0))
    assert store.number == number


def test_streamed_orders(spark, messages, tmp_path):
    from candlewick.sources.tables import read_table_stream

    root = str(tmp_path / "in")
    for part in ("arrival_id < 4", "arrival_id >= 4"):
        messages.where(part).coalesce(1).write.mode("append").parquet(f"{root}/order_messages.parquet")
        stream = read_table_stream(spark, root, "order_messages", max_files_per_trigger=1)
        LS.stream_orders(stream, str(tmp_path / "ledger"), str(tmp_path / "marks"), {"availableNow": True}).awaitTermination()
    check(DayTables(spark, str(tmp_path / "ledger"), LS.SCHEMAS), messages)


def test_profits_at_market_prices(spark, messages, tmp_path):
    store = DayTables(spark, str(tmp_path / "ledger"), LS.SCHEMAS)
    LS.land_orders(store, messages)
    ticks = spark.createDataFrame(
        [(1, "A-USD", 110.0, ts("2026-03-02 12:00:00"), None, "2026-03-02"), (2, "A-USD", 120.0, ts("2026-03-04 12:00:00"), 1, "2026-03-04"),
         (3, "A-USD", 1.0, ts("2026-03-04 12:00:00"), None, "2026-03-04")],
        "arrival_id long, pair string, price double, event_time timestamp, sequence long, dt string")
    rows = {(r.portfolio_id, str(r.day)): r for r in LS.daily_profits(store, ticks).collect()}
    assert {key: (r.trades, r.quantity, r.price, r.value) for key, r in rows.items()} == {
        (1, "2026-03-02"): (1, 3.0, 110.0, 330.0), (1, "2026-03-03"): (1, 1.5, 110.0, 165.0),
        (1, "2026-03-04"): (0, 1.5, 120.0, 180.0), (2, "2026-03-04"): (1, -1.0, 120.0, -120.0)}
    cost = 3 * 100 * 1.0005 * 1.001
    assert rows[1, "2026-03-02"].profit == pytest.approx(330 - cost)
    assert rows[1, "2026-03-04"].profit == pytest.approx(15)
    assert all(r.profit is None for r in LS.daily_profits(store, ticks.where("price > 115")).collect() if str(r.day) < "2026-03-04")
