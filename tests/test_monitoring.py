import datetime as dt

from pyspark.sql import functions as F
from candlewick.operators import monitoring as M
from helpers import ts

SAMPLE = "metric string, pair string, instance string, ts timestamp, value double"


def test_trend_worked_case_and_staleness(spark):
    t0 = ts("2026-03-03 11:45:00")
    rows = [("price", "A", "i", t0 + dt.timedelta(minutes=m, seconds=5), v)
            for m, v in [(-1, 100.0), (4, 102.0), (9, 99.0), (14, 101.0)]]
    rows.append(("price", "B", "i", t0 - dt.timedelta(minutes=10), 5.0))        # too old for every point
    samples = spark.createDataFrame(rows, SAMPLE)
    grid = M.sample_prices(samples, F.lit(t0), F.lit(t0 + dt.timedelta(minutes=15)))
    pts = {(r.pair, r.point.replace(tzinfo=None)): r.value for r in grid.collect()}
    assert ("B", t0.replace(tzinfo=None)) not in pts
    assert pts[("A", t0.replace(tzinfo=None))] == 100.0
    assert ("A", (t0 + dt.timedelta(minutes=4)).replace(tzinfo=None)) not in pts or pts[("A", (t0 + dt.timedelta(minutes=4)).replace(tzinfo=None))] == 100.0
    trend = M.price_trend(grid).collect()[0]
    assert (trend.change_pct, trend.volatility_pct, trend.direction) == (1.0, 3.0, "rising")


def test_counter_rate_allows_resets(spark):
    t0 = ts("2026-03-02 00:00:00")
    rows = [("x_total", None, "i", t0 + dt.timedelta(seconds=s), v) for s, v in [(0, 10.0), (60, 70.0), (120, 5.0)]]
    got = M.counter_rate(spark.createDataFrame(rows, SAMPLE)).orderBy("ts").collect()
    assert [r.increase for r in got] == [60.0, 5.0]
    assert got[0].rate_per_second == 1.0 and abs(got[1].rate_5m - 65.0 / 300) < 1e-12


def test_series_summary_ignores_nan(spark):
    t0 = ts("2026-03-02 00:00:00")
    rows = [("best_similarity", "A", "i", t0, 0.5), ("best_similarity", "A", "i", t0 + dt.timedelta(seconds=1), float("nan"))]
    r = M.series_summary(spark.createDataFrame(rows, SAMPLE)).collect()[0]
    assert (r.samples, r.min_value, r.max_value, r.last_value) == (2, 0.5, 0.5, 0.5)


def test_counter_rate_blocks_match_plain_windows(spark):
    import random
    rng = random.Random(4)
    t0 = ts("2026-03-02 23:40:00")
    rows, v = [], 0.0
    for i in range(120):
        v = v + rng.randint(0, 5) if rng.random() > 0.05 else 1.0
        rows.append(("c_total", rng.choice(["A", None]), "i", t0 + dt.timedelta(seconds=17 * i + rng.randint(0, 9)), v))
    df = spark.createDataFrame(rows, SAMPLE)
    got = {(r.pair, r.ts): (r.increase, r.rate_per_second, r.rate_5m) for r in M.counter_rate(df, block_seconds=600).collect()}
    by_series = {}
    for r in sorted(rows, key=lambda r: r[3]):
        by_series.setdefault(r[1], []).append(r)
    want = {}
    for pair, rs in by_series.items():
        incs = []
        for prev, cur in zip(rs, rs[1:]):
            inc = cur[4] if cur[4] < prev[4] else cur[4] - prev[4]
            incs.append((cur[3], inc, inc / (cur[3] - prev[3]).total_seconds()))
        for t, inc, rate in incs:
            window = sum(i for t2, i, _ in incs if t - dt.timedelta(seconds=300) < t2 <= t)
            want[(pair, t)] = (inc, rate, window / 300)
    assert {(p, t.replace(tzinfo=None)) for p, t in got} == {(p, t.replace(tzinfo=None)) for p, t in want}
    norm = {(p, t.replace(tzinfo=None)): v for (p, t), v in got.items()}
    for (p, t), (inc, rate, r5) in want.items():
        g = norm[(p, t.replace(tzinfo=None))]
        assert abs(g[0] - inc) < 1e-9 and abs(g[1] - rate) < 1e-9 and abs(g[2] - r5) < 1e-9
