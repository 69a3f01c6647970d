import datetime as dt
import json

from candlewick.operators import ledger as L
from candlewick.sources import orders as O
from helpers import feed_frame


def order(oid, side, price, qty, time="2026-03-02T00:00:00+00:00", pid=1, pair="BTC-USD"):
    return json.dumps({"order_id": oid, "portfolio_id": pid, "pair": pair, "side": side, "price": price,
                       "quantity": qty, "signal_similarity": 0.3, "signal_sentiment": "Bullish", "time": time})


def worked_orders(spark, redeliver=False):
    # Made-up orders: BUY 0.5 at 100, then SELL 0.5 at 110.
    payloads = [order("o1", "BUY", 100, 0.5, "2026-03-02T00:00:00"),
                order("o2", "SELL", 110, 0.5, "2026-03-02T00:05:00Z")]
    if redeliver:
        payloads += payloads
    return O.valid_orders(feed_frame(spark, payloads))


def test_clearing_balances_and_audit_worked_case(spark):
    trades = {r.trade_id: r for r in L.clear_orders(worked_orders(spark)).collect()}
    b = trades["o1"]
    assert abs(b.fill_price - 100.05) < 1e-9 and abs(b.fee - 0.050025) < 1e-12
    assert abs(b.total_cost - 50.075025) < 1e-9
    s = trades["o2"]
    assert abs(s.fill_price - 109.945) < 1e-9 and abs(s.total_cost - 54.9175275) < 1e-9
    for redeliver in (False, True):
        t = L.clear_orders(worked_orders(spark, redeliver))
        bal = {r.currency: r.amount for r in L.ledger_balances(L.balance_deltas(t)).collect()}
        assert abs(bal["USD"] - 1004.8425025) < 1e-9 and abs(bal["BTC"]) < 1e-12
        audit = L.trade_audit(t).collect()[0]
        assert (audit.trades, audit.buys, audit.sells, audit.total_fees, audit.net_pnl) == (2, 1, 1, 0.10, 4.84)
        rt = L.trade_round_trips(t).collect()[0]
        assert abs(rt.pnl - 4.8950025) < 1e-9 and rt.sell_trade_id == "o2"
    hist = L.balance_history(L.balance_deltas(L.clear_orders(worked_orders(spark)))).orderBy("event_time", "leg").collect()
    usd = [r.balance for r in hist if r.currency == "USD"]
    assert abs(usd[-1] - 1004.8425025) < 1e-9 and abs(usd[0] - (1000 - 50.075025)) < 1e-9


def test_last_delivery_wins_and_rejects(spark):
    payloads = [order("o1", "BUY", 100, 0.5), order("o1", "BUY", 100, 0.7),
                '{"order_id": "x"', order("", "BUY", 1, 1), json.dumps({"order_id": "o3", "portfolio_id": "1"}),
                order("o4", None, 10, 1), order("o5", "buy", 10, 0),
                json.dumps({"order_id": "o6", "portfolio_id": 1, "pair": "A-USD", "price": None, "quantity": 1,
                            "time": "2026-03-02T00:00:00"}),
                json.dumps({"order_id": "o7", "portfolio_id": 1, "pair": "A-USD", "price": 1, "quantity": "1",
                            "time": "2026-03-02T00:00:00"}),
                order("o8", "BUY", 1, 1, time="yesterday")]
    msgs = feed_frame(spark, payloads)
    rejects = {r.arrival_id: r.reason for r in O.order_rejects(msgs).collect()}
    assert rejects == {2: "bad_json", 3: "no_order_id", 4: "no_portfolio", 7: "bad_price", 8: "bad_quantity",
                       9: "bad_time"}
    trades = {r.trade_id: r for r in L.clear_orders(O.valid_orders(msgs)).collect()}
    assert trades["o1"].quantity == 0.7
    assert abs(trades["o4"].fill_price - 10 * 0.9995) < 1e-12      # null side sells
    assert abs(trades["o5"].fill_price - 10 * 0.9995) < 1e-12      # lower-case side sells
    counts = {(r.level, r.pair, r.side_class): r.trades for r in L.decision_counts(L.clear_orders(O.valid_orders(msgs))).collect()}
    assert counts[("all", None, None)] == 3 and counts[("side", None, "SELL")] == 2


def test_round_trips_across_day_blocks(spark):
    import random
    rng = random.Random(9)
    payloads, t0 = [], dt.datetime(2026, 3, 2, 20, 0)
    for i in range(80):
        t = (t0 + dt.timedelta(minutes=23 * i)).strftime("%Y-%m-%dT%H:%M:%S")
        payloads.append(order(f"o{i:03d}", rng.choice(["BUY", "SELL", "BUY"]), 100 + i, 1.0, t,
                              pair=rng.choice(["A-USD", "B-USD"])))
    trades = L.clear_orders(O.valid_orders(feed_frame(spark, payloads)))
    got = {r.buy_trade_id: r.sell_trade_id for r in L.trade_round_trips(trades, block_seconds=3600).collect()}
    rows = sorted(trades.collect(), key=lambda r: (r.pair, r.event_time, r.trade_id))
    want = {}
    for a, b in zip(rows, rows[1:] + [None]):
        if a.side == "BUY":
            want[a.trade_id] = b.trade_id if b is not None and b.pair == a.pair and b.side != "BUY" else None
    assert got == want


def test_orders_lacking_a_required_field_are_rejected(spark):
    whole = {"order_id": "a", "portfolio_id": 1, "pair": "BTC-USD", "side": "BUY", "price": 10.0, "quantity": 1.0,
             "time": "2026-03-02T00:00:00+00:00"}
    missing = {"order_id": "no_order_id", "portfolio_id": "no_portfolio", "pair": "no_pair", "price": "bad_price",
               "quantity": "bad_quantity", "time": "bad_time"}
    messages = feed_frame(spark, [json.dumps({k: v for k, v in whole.items() if k != gone}) for gone in [*missing, None]])
    reasons = [r.reason for r in O.order_rejects(messages).orderBy("arrival_id").collect()]
    assert reasons == list(missing.values()) and O.valid_orders(messages).count() == 1
