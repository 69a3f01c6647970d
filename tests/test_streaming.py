import datetime as dt
import os
import random
import tempfile

import pytest

from candlewick.operators import ledger as L
from candlewick.plans import ledger_store as LS
from candlewick.sources import orders as O
from candlewick.sources.day_tables import DayTables
from candlewick.sources.tables import SCHEMAS, read_table_stream
from helpers import  ts
from test_ledger import order

FEED_SCHEMA = SCHEMAS["feed_messages"]


def land(spark, folder, batch_no, rows):
    """Write one landed file of feed messages (one micro-batch)."""
    df = spark.createDataFrame(rows, FEED_SCHEMA)
    df.coalesce(1).write.mode("append").parquet(f"{folder}/part-{batch_no:03d}")


def stream_of(spark, folder):
    return (spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def test_directory_tables_stream_whole_from_a_uri(spark):
    root = tempfile.mkdtemp(prefix="run-")
    rows = [(i, ts("2026-03-02 00:00:00"), "{}") for i in range(5)]
    spark.createDataFrame(rows, FEED_SCHEMA).write.parquet(f"{root}/feed_messages.parquet")
    query = (read_table_stream(spark, f"file://{root}", "feed_messages").writeStream.format("parquet")
             .option("checkpointLocation", f"{root}/ck").trigger(availableNow=True).start(f"{root}/out"))
    query.awaitTermination()
    assert spark.read.parquet(f"{root}/out").count() == 5


def test_balances_follow_redeliveries_across_batches(spark):
    # Made-up orders: o1 comes again with other quantities, at last for another portfolio.
    batches = [[order("o1", "BUY", 100, 0.5), order("o2", "SELL", 110, 0.5)], [order("o1", "BUY", 100, 0.2)],
               [order("o3", "BUY", 5, 2, pid=2, pair="ETH-USD"), order("o1", "BUY", 100, 0.3), order("o1", "BUY", 90, 0.1, pid=3)],
               [order("o3", None, 5, 2, pid=2, pair="ETH-USD")]]
    root, seen = tempfile.mkdtemp(prefix="run-"), []
    for number, payloads in enumerate(batches):
        rows = [(len(seen) + i, ts("2026-03-02 00:00:00"), p) for i, p in enumerate(payloads)]
        seen += rows
        land(spark, f"{root}/in", number, rows)
        LS.stream_orders(stream_of(spark, f"{root}/in"), f"{root}/ledger", f"{root}/ck").awaitTermination()
        trades = L.clear_orders(O.valid_orders(spark.createDataFrame(seen, FEED_SCHEMA)))
        want = {(r.portfolio_id, r.currency): r.amount for r in L.ledger_balances(L.balance_deltas(trades)).collect()}
        got = {(r.portfolio_id, r.currency): r.amount
               for r in LS.balances(DayTables(spark, f"{root}/ledger", LS.SCHEMAS)).collect()}
        assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-9 for k in want)
