"""Metric-series and commentary jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import commentary as CM
from candlewick.operators import monitoring as M
from candlewick.session import use_utc
from candlewick.sources.tables import read_table

DEFAULT_AS_OF = "2026-03-03 12:00:00+00:00"
DEFAULT_START = "2026-03-03 11:45:00+00:00"


def samples(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "metric_samples")


def series_summary(spark: SparkSession, root: str) -> DataFrame:
    return M.series_summary(samples(spark, root))


def counter_rate(spark: SparkSession, root: str) -> DataFrame:
    return M.counter_rate(samples(spark, root))


def sample_prices(spark: SparkSession, root: str, start: str = DEFAULT_START,
                  end: str = DEFAULT_AS_OF) -> DataFrame:
    return M.sample_prices(samples(spark, root), F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp"))


def price_trend(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    end = F.lit(as_of).cast("timestamp")
    sampled = M.sample_prices(samples(spark, root), end - F.expr("INTERVAL 900 SECONDS"), end)
    return M.price_trend(sampled)


def replies(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "narratives")


def extract_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return CM.extract_sentiment(replies(spark, root))


def latest_narratives(spark: SparkSession, root: str) -> DataFrame:
    return CM.latest_narratives(replies(spark, root))


# DuckDB SQL stating what some of the jobs above return; the tests compare
# the jobs with it.

# DuckDB's isnan() does not flag every NaN read from Parquet, so NaN is
# recognised by its text form.
SERIES_SUMMARY_SQL = r"""
SELECT metric, pair, instance, count(*) AS samples,
       min(value) FILTER (WHERE lower(CAST(value AS VARCHAR)) NOT IN ('nan', '-nan')) AS min_value,
       max(value) FILTER (WHERE lower(CAST(value AS VARCHAR)) NOT IN ('nan', '-nan')) AS max_value,
       avg(value) FILTER (WHERE lower(CAST(value AS VARCHAR)) NOT IN ('nan', '-nan')) AS mean_value,
       arg_max(value, ts) FILTER (WHERE lower(CAST(value AS VARCHAR)) NOT IN ('nan', '-nan')) AS last_value,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM metric_samples GROUP BY metric, pair, instance
"""

EXTRACT_SENTIMENT_SQL = r"""
SELECT reply_id, pair, completed_at,
       coalesce(nullif(regexp_extract(reply, 'Sentiment:\s*(Bullish|Bearish|Neutral)', 1), ''), 'Unknown')
         AS sentiment
FROM narratives
"""

LATEST_NARRATIVES_SQL = r"""
SELECT pair, reply_id, completed_at, reply AS narrative,
       coalesce(nullif(regexp_extract(reply, 'Sentiment:\s*(Bullish|Bearish|Neutral)', 1), ''), 'Unknown')
         AS sentiment
FROM narratives
WHERE completed_at IS NOT NULL AND reply IS NOT NULL AND reply <> ''
QUALIFY row_number() OVER (PARTITION BY pair ORDER BY completed_at DESC, reply_id DESC) = 1
"""

COUNTER_RATE_SQL = r"""
WITH c AS (
  SELECT metric, pair, instance, ts, value,
         lag(value) OVER w AS pv, lag(ts) OVER w AS pt
  FROM metric_samples WHERE metric LIKE '%\_total' ESCAPE '\'
  WINDOW w AS (PARTITION BY metric, pair, instance ORDER BY ts)
), inc AS (
  SELECT metric, pair, instance, ts, CASE WHEN value < pv THEN value ELSE value - pv END AS increase,
         (epoch_us(ts) - epoch_us(pt)) / 1e6 AS dt
  FROM c WHERE pv IS NOT NULL
)
SELECT metric, pair, instance, ts, increase, increase / dt AS rate_per_second,
       sum(increase) OVER (PARTITION BY metric, pair, instance ORDER BY epoch_us(ts)
                           RANGE BETWEEN 299999999 PRECEDING AND CURRENT ROW) / 300.0 AS rate_5m
FROM inc
"""
