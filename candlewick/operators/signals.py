"""From nearest patterns to signals: matches, alerts, splits and summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import fresh_columns
from candlewick.operators import patterns as PT
from candlewick.operators.neighbors import nearest_patterns
from candlewick.operators.shape_cells import nearest_by_shape
from candlewick.session import materialize

MATCH_COLUMNS = ["pair", "query_time", "rank", "window_start", "window_end", "similarity", "distance", "volatility",
                 "mean_price", "outcome_pct", "outcome_max_pct", "outcome_min_pct"]


def similarity(distance: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + distance)


def last_windows_at(candle_table: DataFrame, as_of: Column) -> DataFrame:
    """Per pair, the closes of its last 60 candles ending by ``as_of``
    (pairs with fewer give no row). ``row_number() <= 60`` keeps only 60
    rows per pair on each side of the shuffle."""
    w = Window.partitionBy("pair").orderBy(F.col("window_start").desc())
    last = (candle_table.where(F.col("window_end") <= as_of)
            .withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= PT.WINDOW))
    return (last.groupBy("pair")
            .agg(F.sort_array(F.collect_list(F.struct("window_start", "close"))).alias("_c"))
            .where(F.size("_c") == PT.WINDOW)
            .select("pair", F.transform("_c", lambda x: x["close"]).alias("closes")))


def match_at(candle_table: DataFrame, patterns: DataFrame, as_of: str, k: int = 5,
             min_outcome: float = 0.1) -> DataFrame:
    """For every pair, the ``k`` patterns nearest to its last 60 candles
    at ``as_of``, among patterns whose outcome was known by then and beat
    ``min_outcome`` (no filter when it is 0)."""
    as_of_col = F.lit(as_of).cast("timestamp")
    q = PT.pattern_vectors(last_windows_at(candle_table, as_of_col)).where(~F.col("flat"))
    queries = q.select("pair", F.lit(0).cast("long").alias("qid"), as_of_col.alias("cutoff"), "vector")
    cands = patterns.where(F.col("outcome_end") <= as_of_col)
    if min_outcome != 0:
        cands = cands.where(F.col("outcome_pct") > F.lit(min_outcome))
    top = nearest_patterns(queries, cands.withColumnRenamed("outcome_end", "available_at"), k, strict=False)
    meta = fresh_columns(patterns.drop("vector", "outcome_end"))
    return (top.join(meta, ["pair", "window_start"])
            .select("pair", as_of_col.alias("query_time"), F.col("rank").cast("int").alias("rank"),
                    "window_start", "window_end", F.round(similarity(F.col("distance")), 4).alias("similarity"),
                    F.round("distance", 4).alias("distance"), F.round("volatility", 6).alias("volatility"),
                    F.round("mean_price", 2).alias("mean_price"), F.round("outcome_pct", 4).alias("outcome_pct"),
                    F.round("outcome_max_pct", 4).alias("outcome_max_pct"),
                    F.round("outcome_min_pct", 4).alias("outcome_min_pct")))


def candles_behind(candle_table: DataFrame, candles: DataFrame, near: str = "1 day") -> DataFrame:
    """The rows of the candle table that the 60-candle windows ending at
    ``candles`` span: per pair, 59 rows before the first of them up to the last.

    Only rows from ``near`` before the earliest candle on are read, unless a
    pair has fewer than 59 there; older rows are then read for such pairs.
    """
    spans = materialize(candles.groupBy("pair").agg(F.min("window_start").alias("_first"),
                                                    F.max("window_start").alias("_last")))
    edge = F.lit(spans.agg(F.min("_first")).first()[0]).cast("timestamp") - F.expr(f"INTERVAL {near}")
    newest = Window.partitionBy("pair").orderBy(F.desc("window_start"))

    def last_before(rows: DataFrame, some: DataFrame) -> DataFrame:
        return (rows.join(some, "pair").where(F.col("window_start") < F.col("_first"))
                .withColumn("_r", F.row_number().over(newest)).where(F.col("_r") < PT.WINDOW)
                .select(*candle_table.columns))

    recent = candle_table.where(F.col("window_start") >= edge)
    before = materialize(last_before(recent, spans))
    spanned = recent.join(spans, "pair").where(F.col("window_start").between(F.col("_first"), F.col("_last")))
    found = spanned.select(*candle_table.columns).unionByName(before)
    short = spans.join(before.groupBy("pair").agg(F.count("*").alias("_n")), "pair", "left").where(
        F.coalesce("_n", F.lit(0)) < PT.WINDOW - 1).select("pair", "_first")
    if short.isEmpty():
        return found
    return found.unionByName(last_before(candle_table.where(F.col("window_start") < edge), short))


def live_matches(candle_table: DataFrame, patterns: DataFrame, k: int = 5, min_outcome: float = 0.1,
                 live_only: bool = True, block_rows: int = PT.DEFAULT_BLOCK_ROWS,
                 only: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Match every live candle's 60-candle window against the index.

    Returns ``(queries, matches)``: one query row per live candle with 59
    earlier candles (``pair, timestamp, price, flat``), and its ranked
    matches with rounded scores.
    """
    numbered = PT.number_rows(candle_table.select("pair", "window_start", "window_end", "close", "source"))
    windows = PT.rolling_vectors(numbered, ahead=0, block_rows=block_rows).where(F.col("n_back") == PT.WINDOW - 1)
    if live_only:
        windows = windows.where(F.col("source") == "live")
    if only is not None:
        # Restrict the queries to the given (pair, window_start) candles.
        windows = windows.join(fresh_columns(only.select("pair", "window_start")), ["pair", "window_start"], "left_semi")
    qv = windows.select(
        "pair", F.col("window_start").alias("timestamp"), F.col("close").alias("price"),
        F.col("window_end").alias("cutoff"), "vector", "flat",
        F.unix_micros("window_start").alias("qid"))
    cands = patterns.where(F.col("outcome_pct") > F.lit(min_outcome)) if min_outcome != 0 else patterns
    top = nearest_patterns(qv.where(~F.col("flat")), cands.withColumnRenamed("outcome_end", "available_at"), k,
                           strict=False)
    matches = (top.join(fresh_columns(patterns.drop("vector", "outcome_end")), ["pair", "window_start"])
               .select("pair", F.timestamp_micros("qid").alias("timestamp"), F.col("rank").cast("int").alias("rank"),
                       F.col("window_start").alias("match_start"),
                       F.round(similarity(F.col("distance")), 4).alias("similarity"),
                       F.round("outcome_pct", 4).alias("outcome_pct"),
                       F.round("outcome_max_pct", 4).alias("outcome_max_pct")))
    return qv.select("pair", "timestamp", "price", "flat"), matches


def _steady_mean(column: str) -> Column:
    """Mean of a query's few matches, added in order of size, so that its last
    digit does not depend on how the rows arrive."""
    total = F.aggregate(F.sort_array(F.collect_list(column)), F.lit(0.0), lambda total, x: total + x)
    return F.try_divide(total, F.count(column))


def signal_summary(queries: DataFrame, matches: DataFrame) -> DataFrame:
    """One signal per query: best rounded similarity, mean rounded outcomes
    and the number of matches; zeros without matches."""
    agg = (matches.groupBy("pair", "timestamp")
           .agg(F.max(F.when(F.col("rank") == 1, F.col("similarity"))).alias("similarity"),
                _steady_mean("outcome_pct").alias("avg_outcome"), _steady_mean("outcome_max_pct").alias("avg_max_outcome"),
                F.count(F.lit(1)).cast("int").alias("matches")))
    return (queries.join(agg, ["pair", "timestamp"], "left")
            .select("pair", "timestamp", "price",
                    F.coalesce("similarity", F.lit(0.0)).alias("similarity"),
                    F.coalesce("avg_outcome", F.lit(0.0)).alias("avg_outcome"),
                    F.coalesce("avg_max_outcome", F.lit(0.0)).alias("avg_max_outcome"),
                    F.coalesce("matches", F.lit(0)).alias("matches")))


def match_alerts(matches: DataFrame, threshold: float = 0.85) -> DataFrame:
    """Best matches whose rounded similarity reaches the alert threshold."""
    return (matches.where((F.col("rank") == 1) & (F.col("similarity") >= F.lit(threshold)))
            .select("pair", "timestamp", "similarity", "match_start", "outcome_pct", "outcome_max_pct"))


def latest_signals(signals: DataFrame, matches: DataFrame) -> DataFrame:
    """The newest signal per pair with its match starts in rank order."""
    latest = (signals.groupBy("pair")
              .agg(F.max_by(F.struct("timestamp", "price", "similarity", "avg_outcome", "avg_max_outcome"),
                            "timestamp").alias("s"))
              .select("pair", "s.*"))
    starts = (matches.join(latest.select("pair", "timestamp"), ["pair", "timestamp"])
              .groupBy("pair", "timestamp")
              .agg(F.transform(F.sort_array(F.collect_list(F.struct("rank", "match_start"))),
                               lambda x: x["match_start"]).alias("match_starts")))
    return (latest.join(starts, ["pair", "timestamp"], "left")
            .select("pair", "timestamp", "price", "similarity", "avg_outcome", "avg_max_outcome",
                    F.coalesce("match_starts", F.array().cast("array<timestamp>")).alias("match_starts")))


def split_cutoff(candle_table: DataFrame, train_fraction: float = 0.7, bucket_seconds: int = 3600):
    """The distinct candle start at zero-based position ``floor(n * 0.7)``.

    Counts distinct starts per hour (a small table, one row per hour),
    finds the hour holding the position, and sorts only that hour's starts.
    """
    distinct = candle_table.select("window_start").distinct()
    bucket = F.floor(F.unix_micros("window_start") / F.lit(bucket_seconds * 1_000_000)).cast("long")
    counts = sorted((r["b"], r["n"]) for r in
                    distinct.groupBy(bucket.alias("b")).agg(F.count(F.lit(1)).alias("n")).collect())
    n = sum(c for _, c in counts)
    if n == 0:
        return None
    target = int(n * train_fraction)
    seen = 0
    for b, c in counts:
        if seen + c > target:
            starts = sorted(r[0] for r in distinct.where(bucket == F.lit(b)).collect())
            return starts[target - seen]
        seen += c
    return None


def label_split(candle_table: DataFrame, cutoff) -> DataFrame:
    return candle_table.select(
        "pair", "window_start", "close",
        F.when(F.col("window_start") <= F.lit(cutoff), F.lit("train")).otherwise(F.lit("test")).alias("split"))


def historical_signals(candle_table: DataFrame, cutoff, k: int = 10, block_rows: int = PT.DEFAULT_BLOCK_ROWS,
                       index: DataFrame | None = None) -> DataFrame:
    """Point-in-time signals for every test candle from its nearest
    training patterns (built from training candles alone).

    An ``index`` of the whole candle table saves building them: its patterns
    whose outcome was complete by the cutoff are the same."""
    cut = F.lit(cutoff)
    train = candle_table.where(F.col("window_start") <= cut)
    test = candle_table.where(F.col("window_start") > cut)
    if index is None:
        patterns = materialize(PT.build_patterns(train, block_rows=block_rows))
    else:
        patterns = index.where(F.col("outcome_end") - F.expr("INTERVAL 60 SECONDS") <= cut)
    numbered = PT.number_rows(test.select("pair", "window_start", "window_end", "close"))
    windows = PT.rolling_vectors(numbered, ahead=0, block_rows=block_rows).where(F.col("n_back") == PT.WINDOW - 1)
    qv = windows.select(
        "pair", F.col("window_start").alias("timestamp"), F.col("close").alias("price"),
        F.col("window_start").alias("cutoff"), "vector", "flat", F.unix_micros("window_start").alias("qid"))
    top = nearest_patterns(qv.where(~F.col("flat")),
                           patterns.select("pair", "window_start", F.col("window_end").alias("available_at"),
                                           "vector"), k, strict=True)
    agg = (top.join(fresh_columns(patterns.select("pair", "window_start", "outcome_pct", "outcome_max_pct")),
                    ["pair", "window_start"])
           .groupBy("pair", "qid")
           .agg(F.min("distance").alias("_best"), F.avg("outcome_pct").alias("avg_outcome"),
                F.avg("outcome_max_pct").alias("avg_max_outcome")))
    return (qv.join(agg, ["pair", "qid"], "left")
            .select("pair", "timestamp", "price",
                    F.coalesce(similarity(F.col("_best")), F.lit(0.0)).alias("similarity"),
                    F.coalesce("avg_outcome", F.lit(0.0)).alias("avg_outcome"),
                    F.coalesce("avg_max_outcome", F.lit(0.0)).alias("avg_max_outcome")))


def approx_matches(candle_table: DataFrame, patterns: DataFrame, k: int = 10, block_rows: int = PT.DEFAULT_BLOCK_ROWS,
                   probe: int = 8) -> DataFrame:
    """About the ten nearest earlier patterns for every candle's 60-candle window.

    A query looks into the ``probe`` cells of patterns whose shape is nearest to
    its own, so it meets far fewer patterns than there are. Distances are exact.
    """
    numbered = PT.number_rows(candle_table.select("pair", "window_start", "window_end", "close"))
    windows = PT.rolling_vectors(numbered, ahead=0, block_rows=block_rows).where(F.col("n_back") == PT.WINDOW - 1)
    qv = (windows.where(~F.col("flat"))
          .select("pair", F.col("window_start").alias("cutoff"), "vector",
                  F.unix_micros("window_start").alias("qid")))
    top = nearest_by_shape(qv, patterns.select("pair", "window_start", F.col("window_end").alias("available_at"), "vector"),
                           k, strict=True, probe=probe, exact=False)
    return top.select("pair", F.timestamp_micros("qid").alias("query_start"), F.col("rank").cast("int").alias("rank"),
                      "window_start", "distance", similarity(F.col("distance")).alias("similarity"))
