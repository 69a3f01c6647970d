"""Outcomes of matches and decisions, and repairs of the stored candle table, on small worked cases."""

import datetime as dt
from candlewick.operators.candles import candles
from candlewick.operators.upkeep import backfill_plan
from candlewick.plans import market
from helpers import feed_frame, naive, ticker, ts

MINUTE = dt.timedelta(minutes=1)


def test_repair_makes_the_stored_candles_complete(spark, tmp_path):
    def message(pair, price, time):
        return ticker(pair, price, f"2026-03-0{time}Z")

    feed = feed_frame(spark, [
        message("A-USD", 1, "2T23:58:10"), message("B-USD", 7, "2T23:58:20"), message("A-USD", 2, "3T00:00:10"),
        message("A-USD", 3, "2T23:58:30"),   # late for a closed candle
        message("B-USD", 8, "2T23:57:00"),   # late, and alone in its minute
        message("A-USD", 4, "3T00:00:20")])
    feed.write.parquet(str(tmp_path / "feed_messages.parquet"))
    rows = market.candle_repair(spark, str(tmp_path)).orderBy("pair").collect()
    assert [(r.pair, r.late_ticks, r.live_close, r.open, r.close, r.tick_count) for r in rows] == [
        ("A-USD", 1, 1.0, 1.0, 3.0, 2), ("B-USD", 1, None, 8.0, 8.0, 1)]

    stored = str(tmp_path / "candles")
    complete = candles(market.ticks(spark, str(tmp_path)))
    complete.where("close <> 3").selectExpr("*", "string(to_date(window_start)) AS day").write.partitionBy("day").parquet(stored)
    for _ in range(2):  # a second repair changes nothing
        market.candle_repair(spark, str(tmp_path), stored)
        assert sorted(spark.read.parquet(stored).select(complete.columns).collect()) == sorted(complete.collect())


def test_backfill_plan_cuts_gaps_and_counts_failures(spark):
    start = ts("2026-03-02 00:00:00")

    def request(number, pair, first, last, status=200, body="[]"):
        return number, pair, start + first * MINUTE, start + last * MINUTE, start, status, body

    responses = spark.createDataFrame(
        [request(1, "A-USD", 0, 100), request(2, " a-usd", 90, 200), request(3, "A-USD", 200, 500, 500, None),
         request(4, "A-USD", 400, 700, 200, '{"error": 1}'), request(5, "A-USD", 900, 1000)],
        "request_id long, pair string, requested_start timestamp, requested_end timestamp, fetched_at timestamp, "
        "http_status int, body string")
    fed = spark.createDataFrame([("A-USD",), ("NEW-USD",), (" ",)], "pair string")
    rows = backfill_plan(responses, fed).orderBy("pair", "range_start").collect()
    plan = [(r.pair, (naive(r.range_start.astimezone(dt.timezone.utc)) - naive(start)) // MINUTE, r.minutes, r.failed_requests)
            for r in rows]
    assert plan == [("A-USD", 200, 300, 2), ("A-USD", 500, 300, 1), ("A-USD", 800, 100, 0),
                    *[("NEW-USD", first, min(300, 1000 - first), 0) for first in (0, 300, 600, 900)]]
