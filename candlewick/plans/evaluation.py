"""Out-of-sample strategy evaluation jobs over the historical signal table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import strategy as ST
from candlewick.plans import patterns
from candlewick.session import materialize

SWEEP_COLUMNS = ["param_id", "enter_similarity", "exit_similarity", "min_outcome_pct", "min_viability_ratio",
                 "net_pnl", "return_pct", "total_trades", "buys", "sells", "blocked", "win_rate", "sharpe_ratio",
                 "max_drawdown_pct", "total_fees"]


def signals(spark: SparkSession, root: str) -> DataFrame:
    """The historical signal table, written once and shared by every run."""
    return materialize(patterns.historical_signals(spark, root))


def strategy_trades(spark: SparkSession, root: str) -> DataFrame:
    return ST.simulate(signals(spark, root)).select("timestamp", "pair", "action", "price", "quantity", "cash",
                                                    "equity")


def evaluation_round_trips(spark: SparkSession, root: str) -> DataFrame:
    return ST.round_trips(ST.simulate(signals(spark, root)))


def strategy_report(spark: SparkSession, root: str) -> DataFrame:
    return ST.report(signals(spark, root))


def evaluation_pair_report(spark: SparkSession, root: str) -> DataFrame:
    sig = signals(spark, root)
    return ST.pair_report(ST.round_trips(ST.simulate(sig)), sig)


def parameter_sweep(spark: SparkSession, root: str) -> DataFrame:
    return ST.sweep(signals(spark, root)).select(*SWEEP_COLUMNS)


def sweep_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return ST.leaderboard(materialize(parameter_sweep(spark, root)))
