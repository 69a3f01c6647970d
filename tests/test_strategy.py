import datetime as dt
import math

import numpy as np

from candlewick.operators import strategy as ST
from helpers import ts

SIG = "pair string, timestamp timestamp, price double, similarity double, avg_outcome double, avg_max_outcome double"


def independent_loop(signals, enter=0.20, exit_=0.10, min_out=0.1, viab=1.5):
    """An independent, plain-Python reading of the strategy rules."""
    cash, pos, snap, breaker, day = 1000.0, {}, 1000.0, False, None
    rows, trips, fees, peak, mdd = [], [], 0.0, 1000.0, 0.0
    for pair, t, price, sim, ao, amo in sorted(signals, key=lambda s: (s[1], s[0])):
        if t.date() != day:
            day = t.date()
            snap = cash + sum(q * e for q, e, _ in pos.values())
            breaker = False
        ok = ao > max(min_out, 0)
        viable = amo > 0 and amo >= 0.3 * viab
        action = None
        if pair not in pos and not breaker and sim >= enter and ok and viable:
            if cash >= 50:
                q = 50 / price
                fee = price * 1.0005 * q * 0.001
                cash -= price * 1.0005 * q * 1.001
                pos[pair] = (q, price, fee)
                fees += fee
                action = ("BUY", q)
        elif pair not in pos and sim >= enter and ok:
            action = ("BLOCKED", None)
        elif pair in pos and sim < exit_:
            q, e, bfee = pos.pop(pair)
            fee = price * 0.9995 * q * 0.001
            cash += price * 0.9995 * q * 0.999
            fees += fee
            trips.append((price - e) * q - bfee - fee)
            action = ("SELL", q)
        equity = cash + sum(q * e for q, e, _ in pos.values())
        if action:
            rows.append((t, pair, action[0], price, action[1], cash, equity))
            peak = max(peak, equity)
            mdd = max(mdd, (peak - equity) / peak)
        if equity < 0.98 * snap:
            breaker = True
    last = max(s[1] for s in signals)
    for pair, (q, e, _) in list(pos.items()):
        cash += q * e
        trips.append(0.0)
        rows.append((last, pair, "CLOSE", e, q, cash, cash + sum(q2 * e2 for p2, (q2, e2, _) in pos.items() if p2 != pair and False)))
    return rows, trips, cash, fees, mdd


def test_worked_case(spark):
    t0 = ts("2026-03-02 00:00:00")
    sig = [("A", t0, 100.0, 0.30, 0.5, 0.40), ("A", t0 + dt.timedelta(minutes=1), 100.0, 0.20, 0.5, 1.0),
           ("A", t0 + dt.timedelta(minutes=2), 105.0, 0.10, 0.5, 1.0),
           ("A", t0 + dt.timedelta(minutes=3), 110.0, 0.05, 0.5, 1.0)]
    df = spark.createDataFrame(sig, SIG)
    actions = [r.action for r in ST.simulate(df).orderBy("seq").collect()]
    assert actions == ["BLOCKED", "BUY", "SELL"]
    rep = ST.report(df).collect()[0]
    assert rep.net_pnl == 4.84 and rep.win_rate == 100.0 and rep.sharpe_ratio == 0.0
    trips = ST.round_trips(ST.simulate(df)).collect()
    assert abs(trips[0].pnl - 4.8950025) < 1e-9
    rep2 = ST.report(spark.createDataFrame(sig[:3], SIG)).collect()[0]
    assert rep2.net_pnl == -0.08 and rep2.sells == 1 and rep2.losses == 1


def random_signals(seed, n=400):
    rng = np.random.default_rng(seed)
    t0 = ts("2026-03-02 20:00:00")
    out = []
    for i in range(n):
        out.append((str(rng.choice(["A", "B", "C", "D"])), t0 + dt.timedelta(minutes=int(i // 2) * 3),
                    float(rng.uniform(50, 150)), float(rng.choice([0.0, rng.uniform(0, 0.5)])),
                    float(rng.normal(0.2, 0.3)), float(rng.normal(0.6, 0.5))))
    # One signal per pair and time, as the signal table guarantees.
    seen, uniq = set(), []
    for s in out:
        if (s[0], s[1]) not in seen:
            seen.add((s[0], s[1]))
            uniq.append(s)
    return uniq


def test_kernel_matches_independent_loop(spark):
    for seed in (1, 2):
        sig = random_signals(seed)
        df = spark.createDataFrame(sig, SIG)
        rows, trips, cash, fees, mdd = independent_loop(sig)
        got = ST.simulate(df).orderBy("seq").collect()
        want_actions = [(r[0], r[1], r[2]) for r in rows]
        assert [(g.timestamp.replace(tzinfo=dt.timezone.utc), g.pair, g.action) for g in got] == want_actions
        assert all(abs(g.cash - r[5]) < 1e-9 for g, r in zip(got, rows))
        rep = ST.report(df).collect()[0]
        assert rep.ending_balance == round(cash, 2) and rep.total_fees == round(fees, 2)
        assert rep.max_drawdown_pct == round(mdd * 100, 2)
        x = np.array(trips) / 50
        sharpe = 0.0 if len(x) < 2 or x.std() <= 1e-10 else x.mean() / x.std() * math.sqrt(252)
        assert abs(rep.sharpe_ratio - round(sharpe, 2)) < 1e-9
        assert rep.wins == sum(1 for p in trips if p > 0)


def test_sweep_grid_and_groups_agree(spark):
    grid = ST.parameter_grid()
    assert len(grid) == 528 and grid[0] == (1, 0.10, 0.05, 0.0, 1.0) and grid[-1][0] == 528
    df = spark.createDataFrame(random_signals(5, 200), SIG)
    sub = grid[:40]
    a = {r.param_id: r for r in ST.sweep(df, sub, groups=1).collect()}
    b = {r.param_id: r for r in ST.sweep(df, sub, groups=7).collect()}
    assert a.keys() == b.keys() == {g[0] for g in sub}
    for pid in a:
        assert a[pid].net_pnl == b[pid].net_pnl and a[pid].blocked == b[pid].blocked
    one = ST.report(df, {"enter_similarity": sub[9][1], "exit_similarity": sub[9][2], "min_outcome_pct": sub[9][3],
                         "min_viability_ratio": sub[9][4]}).collect()[0]
    assert one.net_pnl == a[10].net_pnl and one.total_trades == a[10].total_trades


def test_signals_that_no_set_can_act_on_are_passed_over():
    book = ST._Book([(1, 0.20, 0.10, 0.1, 1.5), (2, 0.30, 0.15, 0.0, 1.0)])
    assert not book.idle(0, "A", 0.0, 0.0)                        # the day's first signal sets its opening equity
    book.step("t", 0, "A", 10.0, 0.0, 0.0, 0.0, None)
    assert book.idle(0, "A", 0.05, 0.5) and book.idle(0, "A", 0.5, 0.0)
    assert not book.idle(0, "A", 0.20, 0.05)
    book.step("t", 0, "A", 10.0, 0.3, 0.5, 1.0, None)             # both sets buy
    assert not book.idle(0, "A", 0.12, 0.5) and book.idle(0, "B", 0.12, 0.5) and book.idle(0, "A", 0.17, 0.0)


def test_sets_taken_through_batches_by_themselves_do_the_same():
    import pandas as pd

    grid = ST.parameter_grid()[::9] + [(999, 0.2, 0.5, 0.0, 1.0)]  # the last leaves at signals that it would enter at
    rng = np.random.default_rng(4)
    n = 4000
    signals = pd.DataFrame({
        "grp": 0, "ts_us": np.sort(rng.integers(0, 5 * 86_400_000_000, n)), "pair": [f"P{i}" for i in rng.integers(0, 40, n)],
        "price": rng.uniform(1, 9, n), "similarity": rng.uniform(0, 0.5, n), "avg_outcome": rng.normal(0.1, 0.3, n),
        "avg_max_outcome": rng.uniform(-0.1, 1.5, n)})
    book = ST._Book(grid)
    for s in signals.itertuples():
        if not book.idle(s.ts_us // ST.DAY_US, s.pair, s.similarity, s.avg_outcome):
            book.step(None, s.ts_us // ST.DAY_US, s.pair, s.price, s.similarity, s.avg_outcome, s.avg_max_outcome, None)
    book.close_all(None)
    batches = (signals[i:i + 700] for i in range(0, n, 700))
    found = pd.concat(ST._report_kernel({0: grid})(batches))
    assert found["buys"].min() > 0 and found["blocked"].max() > 0
    pd.testing.assert_frame_equal(found, book.report(), check_exact=True)
