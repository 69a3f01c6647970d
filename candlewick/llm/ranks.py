"""Gapless numbers within keys, without sorting or gathering a key's rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from candlewick.session import materialize, ship_package


def number_within(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Number the rows of each value of ``key`` (a long without nulls) from 0.

    Returns ``df`` with a column ``rank``, and a table ``(key, part, n)`` of
    counts. Each task numbers its own rows as it writes them; the counts per
    key and task then give every task its first number. A key with a third of
    all rows is spread like any other. There should be few values of ``key``,
    as each task keeps a counter for each.
    """
    ship_package(df.sparkSession)
    at = df.columns.index(key)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), {}
        for batch in batches:
            keys, inverse, sizes = np.unique(batch.column(at).to_numpy(), return_inverse=True, return_counts=True)
            firsts = np.array([seen.get(k, 0) for k in keys.tolist()], np.int64)
            seen.update(zip(keys.tolist(), (firsts + sizes).tolist()))
            order = np.argsort(inverse, kind="stable")
            nth = np.empty(len(order), np.int64)
            nth[order] = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(nth), part)), pa.array(nth + firsts[inverse])],
                names=[*batch.schema.names, "_part", "_nth"])

    schema = StructType([*df.schema.fields, StructField("_part", LongType()), StructField("_nth", LongType())])
    rows = materialize(df.mapInArrow(number, schema))
    counts = materialize(rows.groupBy(F.col(key).alias("_key"), F.col("_part").alias("_from"))
                         .agg(F.count("*").alias("n")))
    earlier = Window.partitionBy("_key").orderBy("_from").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("_key", "_from", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_first"))
    ranked = (rows.join(first, (F.col(key) == F.col("_key")) & (F.col("_part") == F.col("_from")))
              .withColumn("rank", F.col("_first") + F.col("_nth"))
              .drop("_part", "_nth", "_key", "_from", "_first"))
    return ranked, counts.select(F.col("_key").alias(key), F.col("_from").alias("part"), "n")
