"""Readiness of pairs and outcomes of gates on small worked cases."""

import datetime as dt

from candlewick.operators.audits import execution_costs, pair_readiness
from helpers import ts


def test_readiness_names_the_first_gap(spark):
    def rows(schema, *values):
        return spark.createDataFrame(list(values), schema)

    candles = rows("pair string", *[("A",)] * 60, *[("B",)] * 59, *[("C",)] * 60, *[("D",)] * 60, ("E",))
    found = pair_readiness(
        rows("pair string", ("Z",), ("A",)), rows("pair string, event_time timestamp", *[(p, ts("2026-03-02 00:00:00")) for p in "ABCD"]),
        candles, rows("pair string, outcome_pct double", ("A", 0.2), ("C", 0.1), ("D", 0.2), ("D", 0.3)),
        rows("pair string, sentiment string", ("A", "Neutral"), ("D", "Unknown")))
    assert {r.pair: (r.candles, r.winning_patterns, r.missing) for r in found.collect()} == {
        "A": (60, 1, None), "B": (59, 0, "history"), "C": (60, 0, "patterns"), "D": (60, 2, "commentary"), "E": (1, 0, "feed"),
        "Z": (0, 0, "feed")}


def test_a_dear_quote_shows_as_shortfall(spark):
    trades = spark.createDataFrame([("t", 1, "A", "BUY", 100.0, 100.05, 2.0, ts("2026-03-02 00:01:00"))],
                                   "trade_id string, portfolio_id long, pair string, side string, price double, fill_price double, "
                                   "quantity double, event_time timestamp")
    ticks = spark.createDataFrame([("A", ts("2026-03-02 00:00:30"), 1, 1, 99.9, 100.08), ("A", ts("2026-03-02 00:00:40"), 2, 2, None, 9.0)],
                                  "pair string, event_time timestamp, sequence long, arrival_id long, best_bid double, best_ask double")
    row = execution_costs(trades, ticks).first()
    assert (row.quote_age_seconds, round(row.slippage_pct, 9), round(row.shortfall, 9)) == (30.0, 0.08, 0.06)
