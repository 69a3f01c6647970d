"""Property tests over generated inputs."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from candlewick.operators import candles as C
from candlewick.operators import ledger as L
from candlewick.operators import patterns as PT
from candlewick.sources import feed as FEED
from candlewick.sources import orders as O
from helpers import feed_frame, ticker, ts

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

tick_lists = st.lists(
    st.tuples(st.sampled_from(["A-USD", "B-USD", "c-usd "]), st.integers(0, 7200),
              st.decimals(min_value="0.0001", max_value="99999", places=4), st.one_of(st.none(), st.integers(0, 50))),
    min_size=1, max_size=60)


def frame(spark, ticks):
    t0 = ts("2026-03-02 00:00:00")
    payloads = [ticker(p, str(price), (t0 + dt.timedelta(seconds=s, microseconds=137)).strftime("%Y-%m-%dT%H:%M:%S.%fZ"),
                       seq=q) for p, s, price, q in ticks]
    return feed_frame(spark, payloads)


@SETTINGS
@given(ticks=tick_lists)
def test_candle_laws(spark, ticks):
    valid = FEED.valid_ticks(frame(spark, ticks))
    for width in ("1 minute", "1 hour"):
        rows = C.candles(valid, width).collect()
        assert sum(r.tick_count for r in rows) == len(ticks)
        for r in rows:
            assert r.low <= r.open <= r.high and r.low <= r.close <= r.high


@SETTINGS
@given(scale=st.sampled_from([0.001, 3.0, 1000.0]), seed=st.integers(0, 10_000))
def test_vectors_ignore_price_scale(spark, scale, seed):
    import numpy as np
    rng = np.random.default_rng(seed)
    closes = 50 + np.cumsum(rng.normal(0, 1, 130))
    t0 = ts("2026-03-01 00:00:00")

    def df(values):
        rows = [("P", t0 + dt.timedelta(minutes=i), t0 + dt.timedelta(minutes=i + 1), float(v))
                for i, v in enumerate(values)]
        return spark.createDataFrame(rows, "pair string, window_start timestamp, window_end timestamp, close double")
    a = {r.window_start: r for r in PT.build_patterns(df(closes)).collect()}
    b = {r.window_start: r for r in PT.build_patterns(df(closes * scale)).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert all(abs(x - y) < 1e-4 for x, y in zip(a[k].vector, b[k].vector))
        assert abs(a[k].outcome_pct - b[k].outcome_pct) < 1e-3


@SETTINGS
@given(orders=st.lists(st.tuples(st.sampled_from(["BUY", "SELL", "buy", None]), st.integers(1, 500),
                                 st.integers(1, 9)), min_size=1, max_size=12),
       repeats=st.lists(st.integers(0, 11), max_size=6))
def test_redelivery_changes_no_balance(spark, orders, repeats):
    # Made-up order messages; some are delivered more than once.
    payloads = [json.dumps({"order_id": f"o{i}", "portfolio_id": 1, "pair": "Z-USD", "side": side, "price": price,
                            "quantity": qty, "time": f"2026-03-02T00:{i:02d}:00"})
                for i, (side, price, qty) in enumerate(orders)]
    once = L.ledger_balances(L.balance_deltas(L.clear_orders(O.valid_orders(feed_frame(spark, payloads)))))
    again = payloads + [payloads[i] for i in repeats if i < len(payloads)]
    twice = L.ledger_balances(L.balance_deltas(L.clear_orders(O.valid_orders(feed_frame(spark, again)))))
    a = {r.currency: r.amount for r in once.collect()}
    b = {r.currency: r.amount for r in twice.collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-9 for k in a)
