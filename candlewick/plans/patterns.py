"""Pattern index, matching and signal jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import commentary as CM
from candlewick.operators import patterns as PT
from candlewick.operators import signals as SG
from candlewick.operators.pattern_index import refresh_index
from candlewick.plans import market, market_store, monitoring
from candlewick.session import checkpoint_root, materialize
from candlewick.sources.day_tables import DayTables

DEFAULT_AS_OF = "2026-03-03 12:00:00+00:00"


def candle_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored candle table that the jobs below share."""
    return market.candle_table(spark, root)


def patterns(spark: SparkSession, root: str) -> DataFrame:
    """Patterns of the whole candle table, with ``outcome_end``, from the stored
    index, which is brought up to date first."""
    store = market_store.refresh(spark, root)
    index = market_store.pattern_index(store)
    refresh_index(index, store)
    return index.read("patterns").select(*PT.PATTERN_COLUMNS, "outcome_end")


def pattern_index_refresh(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Land new inputs date by date and keep the pattern index up to date after
    each run, changing only the patterns that the run's candles touch."""
    def follow(store: DayTables) -> None:
        refresh_index(market_store.pattern_index(store), store)

    store = market_store.refresh(spark, root, path, by_date=True, after_run=follow)
    follow(store)
    return market_store.pattern_index(store).read("patterns").select(*PT.PATTERN_COLUMNS)


def pattern_index_build(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Build the full pattern table and replace the stored index with it."""
    path = path or f"{checkpoint_root(spark)}/tables/patterns-{uuid.uuid4().hex}"
    PT.write_index(materialize(PT.build_patterns(candle_table(spark, root))), path)
    return spark.read.parquet(path).select(*PT.PATTERN_COLUMNS)


def pattern_index_stats(spark: SparkSession, root: str) -> DataFrame:
    return PT.index_stats(patterns(spark, root))


def pattern_matches(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, k: int = 5,
                    min_outcome: float = 0.1) -> DataFrame:
    table = candle_table(spark, root)
    return SG.match_at(table, patterns(spark, root), as_of, k, min_outcome)


def _live(spark: SparkSession, root: str):
    table = candle_table(spark, root)
    queries, matches = SG.live_matches(table, patterns(spark, root))
    return materialize(queries), materialize(matches)


def live_signals(spark: SparkSession, root: str) -> DataFrame:
    """A signal for every live candle (the table form of the signal stream)."""
    queries, matches = _live(spark, root)
    return SG.signal_summary(queries, matches)


def match_alerts(spark: SparkSession, root: str) -> DataFrame:
    _, matches = _live(spark, root)
    return SG.match_alerts(matches)


def latest_signals(spark: SparkSession, root: str) -> DataFrame:
    queries, matches = _live(spark, root)
    return SG.latest_signals(SG.signal_summary(queries, matches), matches)


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    table = candle_table(spark, root)
    return SG.label_split(table, SG.split_cutoff(table))


def historical_signals(spark: SparkSession, root: str) -> DataFrame:
    table = candle_table(spark, root)
    return SG.historical_signals(table, SG.split_cutoff(table), index=patterns(spark, root))


def approx_pattern_matches(spark: SparkSession, root: str) -> DataFrame:
    table = candle_table(spark, root)
    return SG.approx_matches(table, patterns(spark, root))


def build_prompts(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return CM.build_prompts(monitoring.price_trend(spark, root, as_of), pattern_matches(spark, root, as_of))
