"""Upkeep of the stored pattern index as candles arrive, change or come in between.

Windows and outcomes count candles, not minutes. A candle that is new or has
another close therefore touches the patterns that end up to 60 candles before it
or 59 after it, and no others, however far apart these candles are in time. A
small table of candle counts per pair and day tells which days hold them. Only
those are computed anew, from the candles that their windows and outcomes span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.timefns import utc_day_string
from candlewick.operators.patterns import HORIZON, WINDOW, build_patterns
from candlewick.session import materialize
from candlewick.sources.day_tables import WHOLE, DayTables

INDEX_SCHEMAS = {
    "patterns": "pair string, window_start timestamp, window_end timestamp, vector array<float>, volatility double, "
                "mean_price double, outcome_pct double, outcome_max_pct double, outcome_min_pct double, outcome_end timestamp",
    "counts": "pair string, n long",
}


def refresh_index(index: DayTables, candles: DayTables) -> bool:
    """Bring the patterns of ``index`` up to date with the stored ``candles``
    and tell whether any had to change.

    The index remembers which version of each day it has seen, so a run that
    stopped is simply repeated. Patterns are stored by the day of their last candle.
    """
    seen = index.landed.get("candles", {})
    runs = {day: run for (day, _), run in candles.parts["candles"].items()}
    days = sorted(day for day, run in runs.items() if seen.get(day) != run)
    if not days:
        return False
    new = candles.read("candles", days[0], days[-1]).where(F.col("dt").isin(days))
    old = candles.read_version("candles", {(day, WHOLE): seen[day] for day in days if day in seen})
    columns = ["pair", "dt", "window_start", "close"]
    changed = materialize(
        new.select(*columns, F.lit(1).alias("side")).unionByName(old.select(*columns, F.lit(-1).alias("side")))
        .groupBy(*columns).agg(F.sum("side").alias("side")).where("side <> 0").select("pair", "dt").distinct())
    anything = not changed.isEmpty()
    if anything:
        index.replace("counts", new.groupBy("pair", "dt").agg(F.count("*").alias("n")).withColumn("landed", F.lit(WHOLE)),
                      ["pair"], days)
        _replace_patterns(index, candles, changed)
    index.landed["candles"] = {**seen, **{day: runs[day] for day in days}}
    index.commit()
    return anything


def _replace_patterns(index: DayTables, candles: DayTables, changed: DataFrame) -> None:
    counted = index.read("counts").select("pair", "dt", "n", F.lit(False).alias("hit"))
    days = (counted.unionByName(changed.select("pair", "dt", F.lit(0).cast("long").alias("n"), F.lit(True).alias("hit")))
            .groupBy("pair", "dt").agg(F.sum("n").alias("n"), F.max("hit").alias("hit")))
    days = _around(days, "hit", HORIZON, WINDOW - 1, "stale")
    days = materialize(_around(days, "stale", WINDOW - 1, HORIZON, "needed").where("needed"))
    stale = days.where("stale").select("pair", "dt")
    touched = sorted(row.dt for row in stale.select("dt").distinct().collect())
    first, last = days.agg(F.min("dt"), F.max("dt")).first()
    rows = candles.read("candles", first, last).join(days.select("pair", "dt"), ["pair", "dt"], "left_semi")
    last_candle = F.col("window_end") - F.expr("INTERVAL 60 SECONDS")
    # Windows across days left out would be wrong; they all end in days that are not stale.
    fresh = materialize(build_patterns(rows).withColumn("dt", utc_day_string(last_candle))
                        .join(stale, ["pair", "dt"], "left_semi"))
    kept = (index.read("patterns", touched[0], touched[-1]).where(F.col("dt").isin(touched))
            .join(stale, ["pair", "dt"], "left_anti").drop("landed"))
    index.replace("patterns", kept.unionByName(fresh).withColumn("landed", F.lit(WHOLE)), ["pair", "window_start"], touched)


def _around(days: DataFrame, flag: str, back: int, ahead: int, out: str) -> DataFrame:
    """Flag the days of a pair that are flagged already or hold one of the
    ``back`` candles before, or the ``ahead`` candles after, a flagged day."""
    order = Window.partitionBy("pair").orderBy("dt")  # a row per day
    upto = days.withColumn("_upto", F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    before = F.col("_upto") - F.col("n")
    edges = upto.select(
        "*", F.min(F.when(F.col(flag), before)).over(order.rowsBetween(1, Window.unboundedFollowing)).alias("_next"),
        F.max(F.when(F.col(flag), F.col("_upto"))).over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("_previous"))
    near = (F.col("_upto") > F.col("_next") - back) | (before < F.col("_previous") + ahead)
    return edges.withColumn(out, F.col(flag) | F.coalesce(near, F.lit(False))).drop("_upto", "_next", "_previous")
