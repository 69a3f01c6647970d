"""Landed input tables, always read with an explicit schema.

Each table is one Parquet dataset ``<root>/<name>.parquet``. Reading with a
fixed schema keeps column types stable when files drift, and lets Catalyst
prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POSITION = T.StructType([
    T.StructField("pair", T.StringType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("entry_price", T.DoubleType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "feed_messages": T.StructType([
        T.StructField("arrival_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]),
    "order_messages": T.StructType([
        T.StructField("arrival_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]),
    "vendor_candles": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("pair", T.StringType()),
        T.StructField("requested_start", T.TimestampType()),
        T.StructField("requested_end", T.TimestampType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]),
    "portfolio_states": T.StructType([
        T.StructField("state_id", T.LongType()),
        T.StructField("portfolio_id", T.LongType()),
        T.StructField("saved_at", T.TimestampType()),
        T.StructField("cash_balance", T.DoubleType()),
        T.StructField("trading_enabled", T.BooleanType()),
        T.StructField("circuit_broken", T.BooleanType()),
        T.StructField("daily_equity_snapshot", T.DoubleType()),
        T.StructField("daily_snapshot_date", T.StringType()),
        T.StructField("positions", T.ArrayType(POSITION)),
    ]),
    "control_events": T.StructType([
        T.StructField("command_id", T.LongType()),
        T.StructField("portfolio_id", T.LongType()),
        T.StructField("issued_at", T.TimestampType()),
        T.StructField("method", T.StringType()),
        T.StructField("actor", T.StringType()),
        T.StructField("note", T.StringType()),
    ]),
    "narratives": T.StructType([
        T.StructField("reply_id", T.LongType()),
        T.StructField("pair", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("completed_at", T.TimestampType()),
        T.StructField("model", T.StringType()),
        T.StructField("reply", T.StringType()),
    ]),
    "metric_samples": T.StructType([
        T.StructField("metric", T.StringType()),
        T.StructField("pair", T.StringType()),
        T.StructField("instance", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one landed table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on any file system that Spark can reach."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``read_table``, without rows while nothing of the table has landed."""
    if path_exists(spark, table_path(root, name)):
        return read_table(spark, root, name)
    return spark.createDataFrame([], SCHEMAS[name])


def read_table_stream(spark: SparkSession, root: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a landed table: the files of ``<name>.parquet``.

    The file source watches the table's folder, so new files landing there
    are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(root, name)
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    if where.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(where).isDirectory():
        return reader.parquet(path)
    # A single-file table: watch its folder and keep only that file.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
