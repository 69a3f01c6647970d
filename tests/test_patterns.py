import datetime as dt

import numpy as np

from candlewick.operators import patterns as PT
from candlewick.operators.neighbors import nearest_patterns
from candlewick.operators.shape_cells import nearest_by_shape
from helpers import ts


def candle_frame(spark, closes, pair="AAA-USD", start="2026-03-01 00:00:00", gap_every=None):
    base = ts(start)
    rows, minute = [], 0
    for i, c in enumerate(closes):
        if gap_every and i and i % gap_every == 0:
            minute += 3          # gaps in time are ignored: windows count rows
        t = base + dt.timedelta(minutes=minute)
        rows.append((pair, t, t + dt.timedelta(minutes=1), float(c)))
        minute += 1
    return spark.createDataFrame(rows, "pair string, window_start timestamp, window_end timestamp, close double")


def test_rising_closes_give_one_pattern(spark):
    rows = PT.build_patterns(candle_frame(spark, range(100, 220), gap_every=17)).collect()
    assert len(rows) == 1
    p = rows[0]
    assert abs(p.mean_price - 129.5) < 1e-9 and abs(p.volatility - 17.260263) < 1e-6
    assert abs(p.vector[0] + 1.593255) < 1e-5 and abs(p.vector[1] + 1.303572) < 1e-5 and abs(p.vector[-1] - 1.593255) < 1e-5
    assert (p.outcome_pct, p.outcome_max_pct, p.outcome_min_pct) == (37.7358, 37.7358, 0.6289)


def test_short_flat_and_zigzag_series(spark):
    assert PT.build_patterns(candle_frame(spark, range(100, 219))).count() == 0
    assert PT.build_patterns(candle_frame(spark, [5.0] * 120)).count() == 0
    zig = PT.build_patterns(candle_frame(spark, [98, 99, 100, 101, 102] * 24)).collect()
    assert len(zig) == 1 and all(v == 0.0 for v in zig[0].vector)


def test_blocked_windows_match_direct_computation(spark):
    rng = np.random.default_rng(3)
    closes = 100 + np.cumsum(rng.normal(0, 1, 700))
    df = candle_frame(spark, closes)
    got = {r.window_start: r for r in PT.build_patterns(df, block_rows=130).collect()}
    full = {r.window_start: r for r in PT.build_patterns(df, block_rows=100_000).collect()}
    assert got.keys() == full.keys() and len(got) == 700 - 119
    starts = sorted(got)
    for e in range(59, 700 - 60):
        w = closes[e - 59:e + 1]
        pts = w.reshape(12, 5).mean(axis=1)
        z = (pts - pts.mean()) / pts.std()
        r = got[starts[e - 59]]
        assert np.allclose(r.vector, z.astype(np.float32), atol=1e-5)
        assert abs(r.outcome_pct - round((closes[e + 60] - closes[e]) / closes[e] * 100, 4)) < 1e-9
        assert r.vector == full[starts[e - 59]].vector


def test_blocked_search_equals_brute_force(spark):
    rng = np.random.default_rng(11)
    base = ts("2026-03-01 00:00:00")
    pats = [("P", base + dt.timedelta(minutes=i), base + dt.timedelta(minutes=i + 60),
             [float(x) for x in rng.normal(size=12).astype(np.float32)]) for i in range(400)]
    qs = [("P", int(j), base + dt.timedelta(minutes=int(m)), [float(x) for x in rng.normal(size=12).astype(np.float32)])
          for j, m in enumerate(rng.integers(0, 500, 120))]
    # A duplicate vector makes a tie that must break by the earlier start.
    pats.append(("P", base + dt.timedelta(minutes=1000), base, pats[5][3]))
    pdf = spark.createDataFrame(pats, "pair string, window_start timestamp, available_at timestamp, vector array<float>")
    qdf = spark.createDataFrame(qs, "pair string, qid long, cutoff timestamp, vector array<float>")
    got = nearest_patterns(qdf, pdf, k=5, strict=True, block_seconds=3600).collect()
    by_q = {}
    for r in got:
        by_q.setdefault(r.qid, []).append((r.rank, r.window_start.replace(tzinfo=None), r.distance))
    for pair, qid, cutoff, vec in qs:
        cands = []
        for _, ws, av, pv in pats:
            if av < cutoff:
                d = sum((float(a) - float(b)) ** 2 for a, b in zip(vec, pv))
                cands.append((d, ws))
        cands.sort()
        want = [(i + 1, ws.replace(tzinfo=None), d) for i, (d, ws) in enumerate(cands[:5])]
        have = sorted(by_q.get(qid, []))
        assert [(a, b) for a, b, _ in have] == [(a, b) for a, b, _ in want]
        assert all(abs(x[2] - y[2]) < 1e-9 for x, y in zip(have, want))


def test_rolling_vectors_equal_array_vectors(spark):
    rng = np.random.default_rng(5)
    closes = list(100 + np.cumsum(rng.normal(0, 0.5, 400))) + [7.0] * 70 + [98, 99, 100, 101, 102] * 14
    numbered = PT.number_rows(candle_frame(spark, closes))
    rolled = {r.rn: r for r in PT.rolling_vectors(numbered, block_rows=150, ahead=0).collect()}
    arrays = {r.rn: r for r in PT.pattern_vectors(PT.with_windows(numbered, ahead=0, block_rows=150)).collect()}
    for rn, a in arrays.items():
        b = rolled[rn]
        assert a.n_back == b.n_back
        if a.n_back < 59:
            continue
        assert a.flat == b.flat, rn
        assert abs(a.mean_price - b.mean_price) < 1e-9 * abs(a.mean_price)
        assert abs(a.volatility - b.volatility) < 1e-9 * max(1.0, a.volatility)
        assert np.allclose(a.vector, b.vector, atol=2e-6)


def test_search_by_shape(spark):
    rng, base = np.random.default_rng(2), ts("2026-03-01 00:00:00")
    # Few kinds of shapes, a pair with little history, and one that only has queries.
    kinds = rng.normal(size=(30, 12))

    def shape():
        return [float(x) for x in (kinds[rng.integers(30)] + rng.normal(0, 0.3, 12)).astype(np.float32)]

    patterns = [(pair, base + dt.timedelta(minutes=i), base + dt.timedelta(minutes=i + 60), shape())
                for pair, n in (("P", 1500), ("Q", 6)) for i in range(n)]
    # A pair that fills few of the cells there are at its size.
    patterns += [("R", base + dt.timedelta(minutes=i), base, [float(i % 3 == j) for j in range(12)]) for i in range(1200)]
    patterns.append(("P", base + dt.timedelta(minutes=1501), base, patterns[5][3]))  # a tie
    queries = [(pair, i, base + dt.timedelta(minutes=int(m)), shape())
               for i, (pair, m) in enumerate(zip("PPPRQ" * 20 + "X", rng.integers(0, 2000, 101)))]
    pdf = spark.createDataFrame(patterns, "pair string, window_start timestamp, available_at timestamp, vector array<float>")
    qdf = spark.createDataFrame(queries, "pair string, qid long, cutoff timestamp, vector array<float>")
    columns = ["pair", "qid", "rank", "window_start", "distance"]
    true = {tuple(r) for r in nearest_patterns(qdf, pdf, k=5, strict=True).select(columns).collect()}
    assert {tuple(r) for r in nearest_by_shape(qdf, pdf, k=5, strict=True, coarseness=2).select(columns).collect()} == true
    found = nearest_by_shape(qdf, pdf, k=5, strict=True, probe=4, exact=False, coarseness=2).select(columns).collect()
    places = {(r.pair, r.qid, r.window_start) for r in found}
    assert len(places) == len(found) == len(true)
    assert len(places & {(p, q, w) for p, q, _, w, _ in true}) >= 0.9 * len(true)
    assert nearest_by_shape(qdf, pdf.limit(0), k=5, strict=True).collect() == []


def test_short_histories_are_searched_without_cells(spark, monkeypatch):
    monkeypatch.setattr("candlewick.operators.shape_cells.fit_centroids", None)  # needed for cells alone
    rng, base = np.random.default_rng(4), ts("2026-03-01 00:00:00")
    # At this size there are four cells, and a query would look into eight.
    rows = [("P", i, base + dt.timedelta(minutes=i), [float(x) for x in rng.normal(size=12)]) for i in range(200)]
    qdf = spark.createDataFrame(rows, "pair string, qid long, cutoff timestamp, vector array<float>")
    pdf = qdf.selectExpr("pair", "cutoff AS window_start", "cutoff + INTERVAL 5 MINUTES AS available_at", "vector")
    found = nearest_by_shape(qdf, pdf, k=3, strict=True, exact=False, coarseness=2)
    assert sorted(found.collect()) == sorted(nearest_patterns(qdf, pdf, k=3, strict=True).collect())
    assert found.count() == 3 * (200 - 8) + 2 + 1
