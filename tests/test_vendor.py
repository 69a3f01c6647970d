import datetime as dt

from candlewick.operators import candles as C
from candlewick.sources import vendor as V
from helpers import naive, ts

RESP = ("request_id long, pair string, requested_start timestamp, requested_end timestamp, fetched_at timestamp, "
        "http_status int, body string")


def test_vendor_rows_and_dedup(spark):
    t = ts("2026-02-27 00:00:00")
    e0 = int(t.timestamp())
    # Made-up vendor responses: newest first, a repeated epoch, junk elements, errors.
    body1 = f"[[{e0 + 60},1,3,2,2.5,9],[{e0},1,2,1.5,1.8,4],[{e0},9,9,9,9,9],[1,2,3],\"x\",[{e0 + 120},1,2,\"a\",1,1]]"
    body2 = f"[[{e0 + 60},5,7,6,6.5,1],[{e0 + 180},1,1,1,1,1]]"
    rows = [(1, "A-USD", t, t, t + dt.timedelta(hours=2), 200, body1),
            (2, "A-USD", t, t, t + dt.timedelta(hours=1), 200, body2),
            (3, "A-USD", t, t, t, 429, '{"message":"Too many requests"}'),
            (4, "A-USD", t, t, t, 500, None)]
    resp = spark.createDataFrame(rows, RESP)
    norm = {(r.request_id, naive(r.window_start)): r for r in V.normalize(resp).collect()}
    assert sorted(norm) == [(1, naive(t)), (1, naive(t) + dt.timedelta(minutes=1)),
                            (2, naive(t) + dt.timedelta(minutes=1)), (2, naive(t) + dt.timedelta(minutes=3))]
    first = norm[(1, naive(t))]
    assert (first.open, first.high, first.low, first.close, first.tick_count) == (1.5, 2.0, 1.0, 1.8, 1)
    dedup = {naive(r.window_start): r.request_id for r in V.dedup(resp).collect()}
    assert dedup == {naive(t): 1, naive(t) + dt.timedelta(minutes=1): 2, naive(t) + dt.timedelta(minutes=3): 2}
    live = spark.createDataFrame([("A-USD", t + dt.timedelta(minutes=1), t + dt.timedelta(minutes=2), 7.0, 7.0, 7.0,
                                   7.0, 3)], "pair string, window_start timestamp, window_end timestamp, open double, "
                                            "high double, low double, close double, tick_count long")
    table = {naive(r.window_start): r.source for r in C.combine_live_and_vendor(live, V.dedup(resp)).collect()}
    assert table == {naive(t): "vendor", naive(t) + dt.timedelta(minutes=1): "live",
                     naive(t) + dt.timedelta(minutes=3): "vendor"}
