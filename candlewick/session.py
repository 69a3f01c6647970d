"""Session helpers shared by every job."""

from __future__ import annotations

import atexit
import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "candlewick", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    Times are UTC, AQE is on so Spark can coalesce small shuffles, convert
    joins to broadcast joins once it has measured a side, and split skewed
    partitions of a join.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Render and parse zone-less timestamps as UTC, as every job assumes."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    On a cluster this is ``spark.checkpoint.dir``, which must name storage
    every executor can reach. Only when it is unset (a local session, as in
    tests) is a fresh local folder created and recorded in the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="candlewick-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a Parquet table in the shared checkpoint
    folder and continue from that table.

    Used at stage boundaries whose result feeds several branches of a plan
    (the candle table, the pattern index, the signal table): without it each
    branch would recompute the whole input chain. The table cuts the
    lineage, survives the loss of the executors that computed it, and later
    stages read only the columns they need.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/stages/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``candlewick`` importable by Python workers, once per context.

    Operators that run Python inside tasks (pandas UDFs, grouped maps,
    stream state functions) need the package on every executor. A zip of it is
    made beside the Spark driver and handed over with ``addPyFile``, which
    serves it to the executors wherever they run.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.TemporaryDirectory(prefix="candlewick-code-")
    atexit.register(folder.cleanup)
    sc.addPyFile(shutil.make_archive(os.path.join(os.path.realpath(folder.name), "candlewick"), "zip",
                                     os.path.dirname(package), os.path.basename(package)))
    _SHIPPED.add(key)
