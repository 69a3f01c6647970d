"""Stored tables partitioned by day that change together, a run at a time.

A table's rows lie under ``<table>/dt=<day>/landed=<part>/run=<run>``. A run
writes new folders for the day parts that it changes and leaves all others
alone. Nothing it wrote counts until its commit record is there: a small file
that names the current folder of every part of every table. A run that stops
half-way therefore changes nothing and can be repeated, and a reader always sees
the tables as one run left them. There must be one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WHOLE = "all"


class DayTables:
    """The tables in one folder of any file system that Spark can reach.

    ``schemas`` gives each table's columns, without the partition columns that
    every table has: ``dt``, the day as ``yyyy-MM-dd``, and ``landed``, the part
    of the day that is replaced at once (``all`` where a day has one part).
    """

    def __init__(self, spark: SparkSession, path: str, schemas: dict[str, str]):
        self.spark, self.path, self.schemas = spark, path.rstrip("/"), schemas
        folder = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
        self.number, state = self._last_commit()
        #: table -> (day, part) -> run that wrote it
        self.parts = {table: {tuple(key): run for *key, run in state.get("parts", {}).get(table, [])} for table in schemas}
        #: What the input looked like when it was landed, for the jobs that fill the tables.
        self.landed: dict[str, dict[str, str]] = state.get("landed", {})

    def _path(self, name: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")

    def _last_commit(self) -> tuple[int, dict]:
        found = self._files.globStatus(self._path("commits/*.json"))
        names = sorted(status.getPath().getName() for status in found or [])
        if not names:
            return 0, {}
        stream = self._files.open(self._path(f"commits/{names[-1]}"))
        try:
            text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return int(names[-1].removesuffix(".json")), json.loads(text)

    def read(self, table: str, first: str | None = None, last: str | None = None) -> DataFrame:
        """The rows of a table, with ``dt`` and ``landed``. Only the days from
        ``first`` to ``last`` are opened."""
        rows = self._read(table, {(day, part): run for (day, part), run in self.parts[table].items()
                                  if (first is None or day >= first) and (last is None or day <= last)})
        rows = rows if first is None else rows.where(F.col("dt") >= first)
        return rows if last is None else rows.where(F.col("dt") <= last)

    def read_version(self, table: str, parts: dict[tuple[str, str], str]) -> DataFrame:
        """The rows that earlier runs wrote for some day parts; those whose
        files have been cleared away since have none."""
        return self._read(table, {key: run for key, run in parts.items()
                                  if self._files.exists(self._path(self._folder(table, key, run)))})

    @staticmethod
    def _folder(table: str, key: tuple[str, str], run: str) -> str:
        return f"{table}/dt={key[0]}/landed={key[1]}/run={run}"

    def _read(self, table: str, parts: dict[tuple[str, str], str]) -> DataFrame:
        schema = f"{self.schemas[table]}, dt string, landed string, run string"
        folders = [f"{self.path}/{self._folder(table, key, run)}" for key, run in sorted(parts.items())]
        if not folders:
            return self.spark.createDataFrame([], schema).drop("run")
        return self.spark.read.schema(schema).option("basePath", f"{self.path}/{table}").parquet(*folders).drop("run")

    def days(self, table: str, parts: Iterable[str] | None = None) -> set[str]:
        """Days that a table has rows of, of the given parts only."""
        wanted = None if parts is None else set(parts)
        return {day for day, part in self.parts[table] if wanted is None or part in wanted}

    def replace(self, table: str, rows: DataFrame, order: list[str], days: Iterable[str] = ()) -> None:
        """Write ``rows`` as the new content of the day parts that they are in,
        and of all parts of ``days``.

        Tasks get ranges of ``order``, so that a busy day or pair is spread over
        several files and readers can skip row groups. Spark reads ``rows`` twice
        for this, so what is costly to compute should be written first. Counts
        after ``commit``.
        """
        run = uuid.uuid4().hex
        (rows.withColumn("run", F.lit(run)).repartitionByRange("dt", "landed", *order)
         .sortWithinPartitions("dt", "landed", *order)
         .write.mode("append").partitionBy("dt", "landed", "run").option("compression", "zstd")
         .parquet(f"{self.path}/{table}"))
        cleared = set(days)
        self.parts[table] = {key: old for key, old in self.parts[table].items() if key[0] not in cleared}
        for status in self._files.globStatus(self._path(f"{table}/dt=*/landed=*/run={run}")) or []:
            part = status.getPath().getParent()
            self.parts[table][part.getParent().getName()[3:], part.getName()[7:]] = run

    def commit(self) -> None:
        """Make all replaced parts and ``landed`` count at once."""
        state = {"landed": self.landed, "parts": {
            table: [[*key, run] for key, run in sorted(parts.items())] for table, parts in self.parts.items()}}
        written, final = self._path(f"commits/.{uuid.uuid4().hex}"), self._path(f"commits/{self.number + 1:010d}.json")
        stream = self._files.create(written, False)
        try:
            stream.write(json.dumps(state).encode())
        finally:
            stream.close()
        if self._files.exists(final) or not self._files.rename(written, final):
            raise RuntimeError(f"another run has changed {self.path} meanwhile; repeat this one")
        self.number += 1
