"""Normalised price patterns over 60-candle windows, with forward outcomes.

For closes ``c`` of one pair, ordered by candle start and counted in rows
(gaps in time are ignored), the window ending at row ``e`` is
``c[e-59..e]``. It is dropped when it is flat (deviation under 0.05% of its
mean); otherwise its 60 closes are averaged in groups of 5 into 12 points
and z-scored into a float vector. Forward outcomes look 60 rows ahead.

Long series are never windowed in one task: rows are numbered per pair with
a blocked running count, cut into blocks of ``block_rows`` rows, and each
block is given copies of the 59 rows before it and the 60 rows after it, so
every window is computed inside one ``(pair, block)`` partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import evaluate_once
from candlewick.functions.timefns import floor_to
from candlewick.operators.scan import running_count

WINDOW = 60          # closes per pattern
HORIZON = 60         # rows looked ahead for outcomes
GROUP = 5            # closes averaged into one vector point
POINTS = WINDOW // GROUP
MIN_VOLATILITY_PCT = 0.05
FLAT_STD = 1e-10
DEFAULT_BLOCK_ROWS = 4096

PATTERN_COLUMNS = ["pair", "window_start", "window_end", "vector", "volatility", "mean_price", "outcome_pct",
                   "outcome_max_pct", "outcome_min_pct"]


def number_rows(candles: DataFrame, keys: list[str] | None = None, out: str = "rn") -> DataFrame:
    """1-based position of each candle within its pair by ``window_start``."""
    keys = keys or ["pair"]
    return running_count(candles, keys, floor_to(F.col("window_start"), 86_400), [F.col("window_start")], out)


def with_windows(numbered: DataFrame, back: int = WINDOW - 1, ahead: int = HORIZON,
                 block_rows: int = DEFAULT_BLOCK_ROWS, keys: list[str] | None = None) -> DataFrame:
    """Add, for every candle, the trailing closes and forward outcomes.

    Columns added: ``closes`` (up to ``back + 1`` closes ending at the row),
    ``first_start`` (start of the first candle of that window), ``n_back``
    (rows available behind), ``fwd_close``/``fwd_end`` (close and end of the
    row ``ahead`` rows later), ``fwd_max``/``fwd_min`` (extremes of the next
    ``ahead`` closes) and ``n_ahead`` (rows available ahead, capped).
    """
    keys = keys or ["pair"]
    if block_rows <= max(back, ahead):
        raise ValueError("block_rows must exceed the rows looked back and ahead")
    blk = ((F.col("rn") - 1) / F.lit(block_rows)).cast("long")
    off = (F.col("rn") - 1) % F.lit(block_rows)
    base = numbered.withColumn("_home", blk).withColumn("_off", off)
    # Every row belongs to its home block; copies serve as history for the
    # next block and as look-ahead for the previous one.
    copies = F.array(
        F.struct(F.col("_home").alias("_blk"), F.lit(True).alias("_core")),
        F.when(F.col("_off") >= F.lit(block_rows - back),
               F.struct((F.col("_home") + 1).alias("_blk"), F.lit(False).alias("_core"))),
        F.when((F.col("_off") < F.lit(ahead)) & (F.col("_home") > 0),
               F.struct((F.col("_home") - 1).alias("_blk"), F.lit(False).alias("_core"))))
    spread = (base.withColumn("_c", F.explode(F.filter(copies, lambda x: x.isNotNull())))
              .select("*", "_c._blk", "_c._core").drop("_c", "_home", "_off"))
    w = Window.partitionBy(*keys, "_blk").orderBy("rn")
    trailing = w.rowsBetween(-back, 0)
    following = w.rowsBetween(1, max(ahead, 1))
    out = (spread
           .withColumn("closes", F.collect_list("close").over(trailing))
           .withColumn("first_start", F.first("window_start").over(trailing))
           .withColumn("n_back", F.count(F.lit(1)).over(w.rowsBetween(-back, -1))))
    if ahead > 0:
        out = (out.withColumn("fwd_close", F.lead("close", ahead).over(w))
               .withColumn("fwd_end", F.lead("window_end", ahead).over(w))
               .withColumn("fwd_max", F.max("close").over(following))
               .withColumn("fwd_min", F.min("close").over(following))
               .withColumn("n_ahead", F.count(F.lit(1)).over(following)))
    return out.where(F.col("_core")).drop("_blk", "_core")


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda a, x: a + x)


def _sum_sq_dev(arr: Column, mean_col: str) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda a, x: a + (x - F.col(mean_col)) * (x - F.col(mean_col)))


def pattern_vectors(windows: DataFrame, closes: str = "closes") -> DataFrame:
    """Add ``vector``, ``volatility``, ``mean_price`` and ``flat`` for rows
    whose ``closes`` hold a full window.

    Each statistic is computed once and then read as a plain column; as one
    nested expression the mean would be re-evaluated inside every lambda
    call, and a filter on ``flat`` would re-run the whole chain.
    """
    n = float(WINDOW)
    c = F.col(closes)
    stage1 = evaluate_once(
        windows,
        (_sum(c) / F.lit(n)).alias("mean_price"),
        F.transform(F.sequence(F.lit(0), F.lit(POINTS - 1)),
                    lambda i: _sum(F.slice(c, i * GROUP + 1, GROUP)) / F.lit(float(GROUP))).alias("_pts"))
    stage2 = evaluate_once(
        stage1,
        F.sqrt(_sum_sq_dev(c, "mean_price") / F.lit(n)).alias("_std60"),
        (_sum(F.col("_pts")) / F.lit(float(POINTS))).alias("_m12"))
    stage3 = evaluate_once(
        stage2,
        ((F.col("mean_price") > 0)
         & (F.col("_std60") / F.col("mean_price") * F.lit(100.0) < F.lit(MIN_VOLATILITY_PCT))).alias("flat"),
        F.sqrt(_sum_sq_dev(F.col("_pts"), "_m12") / F.lit(float(POINTS))).alias("volatility"))
    stage4 = evaluate_once(
        stage3,
        F.when(F.col("volatility") < F.lit(FLAT_STD), F.transform("_pts", lambda x: F.lit(0.0).cast("float")))
        .otherwise(F.transform("_pts", lambda x: ((x - F.col("_m12")) / F.col("volatility")).cast("float")))
        .alias("vector"))
    return stage4.drop("_std60", "_pts", "_m12")


def rolling_vectors(numbered: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS, ahead: int = HORIZON,
                    keys: list[str] | None = None) -> DataFrame:
    """Pattern statistics for every row's trailing 60 closes with window
    functions only, plus forward outcomes when ``ahead`` > 0.

    A 5-row rolling sum read at 12 lags gives the 12 points; their mean is
    the window mean, the 60-row sum of squares gives the window deviation,
    and the z-scores are plain arithmetic over the 12 point columns. Every
    expression is code-generated; no array is built per row. Adds
    ``n_back``, ``first_start``, ``mean_price``, ``flat``, ``volatility``,
    ``vector`` and, with ``ahead``, the ``fwd_*`` and ``n_ahead`` columns.
    """
    keys = keys or ["pair"]
    if block_rows <= max(WINDOW - 1, ahead):
        raise ValueError("block_rows must exceed the rows looked back and ahead")
    back = WINDOW - 1
    blk = ((F.col("rn") - 1) / F.lit(block_rows)).cast("long")
    off = (F.col("rn") - 1) % F.lit(block_rows)
    base = numbered.withColumn("_home", blk).withColumn("_off", off)
    copies = F.array(
        F.struct(F.col("_home").alias("_blk"), F.lit(True).alias("_core")),
        F.when(F.col("_off") >= F.lit(block_rows - back),
               F.struct((F.col("_home") + 1).alias("_blk"), F.lit(False).alias("_core"))),
        F.when((F.col("_off") < F.lit(max(ahead, 1))) & (F.col("_home") > 0),
               F.struct((F.col("_home") - 1).alias("_blk"), F.lit(False).alias("_core"))))
    spread = (base.withColumn("_c", F.explode(F.filter(copies, lambda x: x.isNotNull())))
              .select("*", "_c._blk", "_c._core").drop("_c", "_home", "_off"))
    w = Window.partitionBy(*keys, "_blk").orderBy("rn")
    five = spread.withColumn("_s5", F.sum("close").over(w.rowsBetween(-(GROUP - 1), 0)))
    cols = [F.count(F.lit(1)).over(w.rowsBetween(-back, -1)).alias("n_back"),
            F.lag("window_start", back).over(w).alias("first_start"),
            F.sum(F.col("close") * F.col("close")).over(w.rowsBetween(-back, 0)).alias("_ss")]
    cols += [(F.lag("_s5", GROUP * (POINTS - 1 - k)).over(w) / F.lit(float(GROUP))).alias(f"_p{k}")
             for k in range(POINTS)]
    if ahead > 0:
        following = w.rowsBetween(1, ahead)
        cols += [F.lead("close", ahead).over(w).alias("fwd_close"),
                 F.lead("window_end", ahead).over(w).alias("fwd_end"),
                 F.max("close").over(following).alias("fwd_max"),
                 F.min("close").over(following).alias("fwd_min"),
                 F.count(F.lit(1)).over(following).alias("n_ahead")]
    win = five.select("*", *cols).where(F.col("_core")).drop("_blk", "_core", "_s5")
    pts = [F.col(f"_p{k}") for k in range(POINTS)]
    m12 = sum(pts[1:], pts[0]) / F.lit(float(POINTS))
    stats = evaluate_once(win, m12.alias("mean_price"))
    dev = [(p - F.col("mean_price")) * (p - F.col("mean_price")) for p in pts]
    var60 = F.greatest(F.col("_ss") / F.lit(float(WINDOW)) - F.col("mean_price") * F.col("mean_price"), F.lit(0.0))
    stats = evaluate_once(stats, F.sqrt(sum(dev[1:], dev[0]) / F.lit(float(POINTS))).alias("volatility"),
                          F.sqrt(var60).alias("_std60"))
    flat = (F.col("mean_price") > 0) & (F.col("_std60") / F.col("mean_price") * F.lit(100.0)
                                        < F.lit(MIN_VOLATILITY_PCT))
    vector = F.when(F.col("volatility") < F.lit(FLAT_STD), F.array(*[F.lit(0.0).cast("float")] * POINTS)) \
        .otherwise(F.array(*[((p - F.col("mean_price")) / F.col("volatility")).cast("float") for p in pts]))
    return stats.select("*", flat.alias("flat"), vector.alias("vector")).drop("_ss", "_std60",
                                                                             *[f"_p{k}" for k in range(POINTS)])


def build_patterns(candle_table: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Every non-flat 60-candle pattern with 60 rows of future, per pair.

    Output: the pattern columns plus ``outcome_end``, the end of the candle
    60 rows later (when the outcome became known).
    """
    numbered = number_rows(candle_table.select("pair", "window_start", "window_end", "close"))
    full = rolling_vectors(numbered, block_rows=block_rows).where(
        (F.col("n_back") == WINDOW - 1) & (F.col("n_ahead") == HORIZON))
    v = full.where(~F.col("flat"))
    last = F.col("close")

    def change(later: str) -> Column:
        """Change from the last close in percent, null if that was 0."""
        return F.round(F.try_divide(F.col(later) - last, last) * 100, 4)

    return v.select(
        "pair", F.col("first_start").alias("window_start"), "window_end", "vector", "volatility", "mean_price",
        change("fwd_close").alias("outcome_pct"),
        change("fwd_max").alias("outcome_max_pct"),
        change("fwd_min").alias("outcome_min_pct"),
        F.col("fwd_end").alias("outcome_end"))


def index_stats(patterns: DataFrame) -> DataFrame:
    """Pattern count, time covered, mean volatility and outcome per pair."""
    return (patterns.groupBy("pair")
            .agg(F.count(F.lit(1)).alias("patterns"), F.min("window_start").alias("first_start"),
                 F.max("window_end").alias("last_end"), F.avg("volatility").alias("avg_volatility"),
                 F.avg("outcome_pct").alias("avg_outcome_pct")))


def write_index(patterns: DataFrame, path: str) -> None:
    """Replace the pattern table as a whole, partitioned by pair; range
    partitioning keeps a hot pair from being written by one task."""
    (patterns.select(*PATTERN_COLUMNS, "outcome_end").repartitionByRange("pair", "window_start")
     .write.mode("overwrite").partitionBy("pair").parquet(path))
