"""Pattern matches and signals against a direct computation. All prices are made up for the tests."""

import datetime as dt
import tempfile

import numpy as np
import pytest

from candlewick.operators import patterns as PT
from candlewick.operators import signals as SG
from candlewick.operators.strategy import leaderboard
from helpers import naive, ts

BASE = ts("2026-03-01 00:00:00")
ROWS = 260


def minute(i):
    return BASE + dt.timedelta(minutes=i)


@pytest.fixture(scope="module")
def closes():
    rng = np.random.default_rng(21)
    return {pair: 100 + np.cumsum(rng.normal(0, 1, ROWS)) for pair in ("A-USD", "B-USD")}


@pytest.fixture(scope="module")
def table(spark, closes):
    rows = [(pair, minute(i), minute(i + 1), float(c), "live" if i >= 150 else "vendor")
            for pair, series in closes.items() for i, c in enumerate(series)]
    return spark.createDataFrame(
        rows, "pair string, window_start timestamp, window_end timestamp, close double, source string")


def vector(window):
    points = window.reshape(12, 5).mean(axis=1)
    return ((points - points.mean()) / points.std()).astype(np.float32).astype(float)


def known(series):
    """(start, vector, outcome, highest outcome) of every pattern; positions count candles."""
    for last in range(59, len(series) - 60):
        change = (series[last + 1:last + 61] / series[last] - 1) * 100
        yield last - 59, vector(series[last - 59:last + 1]), change[-1], change.max()


def nearest(query, patterns, k):
    ranked = sorted((((query - v) ** 2).sum(), start, outcome, best) for start, v, outcome, best in patterns)
    return ranked[:k]


def expected(series, last, k=5):
    """The matches of the window ending at candle ``last``, among patterns whose outcome was known and positive."""
    usable = [p for p in known(series) if p[0] + 119 <= last and p[2] > 0.1]
    return nearest(vector(series[last - 59:last + 1]), usable, k)


def test_live_matches_and_signals(table, closes):
    queries, matches = SG.live_matches(table, PT.build_patterns(table))
    found = {}
    for r in matches.orderBy("rank").collect():
        found.setdefault((r.pair, naive(r.timestamp)), []).append(r)
    signals = {(r.pair, naive(r.timestamp)): r for r in SG.signal_summary(queries, matches).collect()}
    assert len(signals) == 2 * (ROWS - 150)
    for pair, series in closes.items():
        for last in range(150, ROWS):
            want, key = expected(series, last), (pair, naive(minute(last)))
            got, signal = found.get(key, []), signals[key]
            assert [naive(r.match_start) for r in got] == [naive(minute(start)) for _, start, _, _ in want]
            assert signal.matches == len(want) and signal.price == series[last]
            if want:
                assert abs(signal.similarity - 1 / (1 + want[0][0])) < 1e-4
                assert abs(signal.avg_outcome - np.mean([w[2] for w in want])) < 1e-3
                assert abs(signal.avg_max_outcome - np.mean([w[3] for w in want])) < 1e-3
    assert any(len(m) == 5 for m in found.values())

    best = max(r.similarity for rows in found.values() for r in rows)
    alerts = SG.match_alerts(matches, best).collect()
    assert alerts and all(r.similarity == best for r in alerts)
    for r in SG.latest_signals(SG.signal_summary(queries, matches), matches).collect():
        assert naive(r.timestamp) == naive(minute(ROWS - 1))
        assert [naive(t) for t in r.match_starts] == [naive(minute(w[1])) for w in expected(closes[r.pair], ROWS - 1)]


def test_matches_at_a_time(table, closes):
    rows = SG.match_at(table, PT.build_patterns(table), str(minute(230))).orderBy("pair", "rank").collect()
    for pair, series in closes.items():
        want, got = expected(series, 229), [r for r in rows if r.pair == pair]
        assert [naive(r.window_start) for r in got] == [naive(minute(w[1])) for w in want]
        assert np.allclose([r.distance for r in got], [w[0] for w in want], atol=1e-3)


def test_historical_signals_learn_from_training_candles_alone(table, closes):
    rows = SG.historical_signals(table, minute(159)).collect()
    assert len(rows) == 2 * (ROWS - 160 - 59)
    for r in rows:
        series, last = closes[r.pair], int((naive(r.timestamp) - naive(BASE)).total_seconds() // 60)
        want = nearest(vector(series[last - 59:last + 1]), known(series[:160]), 10)
        assert abs(r.similarity - 1 / (1 + want[0][0])) < 1e-4
        assert abs(r.avg_outcome - np.mean([w[2] for w in want])) < 1e-3


def test_index_is_replaced_as_a_whole(spark, table):
    path = tempfile.mkdtemp(prefix="run-") + "/index"
    patterns = PT.build_patterns(table)
    PT.write_index(patterns, path)
    PT.write_index(patterns.where("pair = 'A-USD'"), path)
    stats = PT.index_stats(spark.read.parquet(path)).collect()
    assert [(r.pair, r.patterns, naive(r.first_start)) for r in stats] == [("A-USD", ROWS - 119, naive(BASE))]


def test_leaderboard_ranks_by_profit_then_id(spark):
    rows = [(i, 0.1, 0.05, 0.0, 1.0, float(p), 0.0, 1) for i, p in enumerate([3, 9, 9, -4, 1], 1)]
    board = leaderboard(spark.createDataFrame(
        rows, "param_id int, enter_similarity double, exit_similarity double, min_outcome_pct double, "
              "min_viability_ratio double, net_pnl double, return_pct double, total_trades long"), top=3, bottom=2).collect()
    assert [(r.board, r.place, r.param_id) for r in board] == [
        ("top", 1, 2), ("top", 2, 3), ("top", 3, 1), ("bottom", 1, 5), ("bottom", 2, 4)]


def test_nearest_patterns_of_large_blocks_take_little_memory():
    import tracemalloc

    import numpy as np
    import pandas as pd
    from candlewick.operators.neighbors import local_top_k

    vectors = np.random.default_rng(0).normal(size=(4000, 12))
    times = np.arange(4000)
    queries = pd.DataFrame({"pair": "A", "qid": times, "cutoff_us": times + 4000, "vector": list(vectors)})
    patterns = pd.DataFrame({"ws_us": times, "avail_us": times, "vector": list(vectors[::-1])})
    tracemalloc.start()
    found = local_top_k(1, strict=True)(queries, patterns)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 4000 and (found["distance"] == 0).all()
    assert peak < 20e6


def test_nearest_patterns_are_those_of_the_exact_distances():
    import numpy as np
    import pandas as pd
    from candlewick.operators import neighbors as N

    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 12)).round(1)
    times = rng.permutation(3000)
    queries = pd.DataFrame({"pair": "A", "qid": np.arange(200), "cutoff_us": times[:200], "vector": list(vectors[:200])})
    patterns = pd.DataFrame({"ws_us": np.arange(3000), "avail_us": times, "vector": list(vectors)})
    patterns.at[7, "vector"] = np.full(12, np.inf)  # has no distance to anything
    found = N.local_top_k(10, strict=True)(queries, patterns)
    for qid, cutoff in enumerate(times[:200]):
        exact = ((vectors - vectors[qid]) ** 2).sum(axis=1)
        exact[(times >= cutoff) | (np.arange(3000) == 7)] = np.inf
        limit = np.sort(exact)[9]
        got = found[found["qid"] == qid]
        starts = got["window_start"].dt.as_unit("us").astype("int64")
        assert np.isin(np.flatnonzero(exact < min(limit, 1e9) - 1e-9), starts).all()
        assert len(got) >= min(10, np.isfinite(exact).sum())


def test_few_patterns_per_query_are_left_for_the_exact_distance():
    import numpy as np
    from candlewick.operators.neighbors import _at_least_kth

    near = np.random.default_rng(3).uniform(size=(200, 3000))
    left = (near <= _at_least_kth(near, 10)[:, None]).sum(axis=1)
    assert left.min() >= 10 and left.mean() < 20
