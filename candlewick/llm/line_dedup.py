"""Reversible line deduplication with reference counts and cuckoo filters.

The reference table is exact: for every line key, the number of documents that
contain it. Adding documents adds their counts and deleting documents
subtracts them, so either can be undone at any time. Beside it stand cuckoo
filters, one per shard of the key space, over the keys that have reached the
limit. Cuckoo filters can forget entries, so they follow the table in both
directions: ``follow_changes`` brings both up to date with added and deleted
documents, and looks only at the keys of those. The filters are small enough to
send to every task, where they pick out the few lines worth an exact look-up:
only those are shuffled and joined with the table.

A filter holds at most ``MOST_KEYS`` keys. A shard with more has no filter, and
all of its lines are looked up in the table.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from candlewick.session import materialize, ship_package

SHARDS = 256
SLOTS = 4
MOST_BUCKETS = 1 << 15
MOST_KEYS = int(SLOTS * MOST_BUCKETS * 0.9)
MOST_KICKS = 500
BLANK = b" \t\n\x0b\x0c\r"


def line_keys(text: str, min_chars: int = 1) -> tuple[list[str], list[bytes]]:
    """The lines of a text and the key of each: a 128-bit hash of the line
    without surrounding white space and with A-Z in lower case, or an empty
    key if fewer than ``min_chars`` characters remain."""
    import xxhash

    lines, keys = text.split("\n"), []
    for line in text.encode().split(b"\n"):
        plain = line.strip(BLANK).lower()
        short = len(plain) < min_chars or min_chars > 1 and len(plain.decode()) < min_chars
        keys.append(b"" if short else xxhash.xxh3_128_digest(plain))
    return lines, keys


class CuckooFilter:
    """Approximate set of 128-bit keys with deletion: no false negatives, and
    about one false positive in 8,000 look-ups."""

    def __init__(self, buckets: int = 1, table: np.ndarray | None = None):
        self.table = np.zeros((buckets, SLOTS), np.uint16) if table is None else table

    @classmethod
    def of(cls, keys: list[bytes]) -> CuckooFilter | None:
        """A filter of these distinct keys, or None if they are too many."""
        buckets = 1 << max(0, int(np.ceil(np.log2(max(1, len(keys)) / (SLOTS * 0.9)))))
        while buckets <= MOST_BUCKETS:
            made = cls(buckets)
            if all(map(made.add, keys)):
                return made
            buckets *= 2
        return None

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tag and both buckets of each key (rows of two 64-bit words)."""
        tags = (keys[:, 0] >> np.uint64(16)) % np.uint64(65535) + np.uint64(1)
        first = keys[:, 1] & np.uint64(len(self.table) - 1)
        return tags.astype(np.uint16), first.astype(np.int64), self._other(first.astype(np.int64), tags)

    def _other(self, bucket, tag):
        return bucket ^ (np.asarray(tag).astype(np.int64) * 0x5BD1E995 & len(self.table) - 1)

    def add(self, key: bytes) -> bool:
        """Insert a key that is not in the set; False if there was no room."""
        (tag,), (first,), (second,) = self.places(np.frombuffer(key, "<u8").reshape(1, 2))
        for bucket in (first, second):
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = tag
                return True
        bucket = second
        for kick in range(MOST_KICKS):
            slot = kick % SLOTS
            tag, self.table[bucket, slot] = self.table[bucket, slot], tag
            bucket = self._other(bucket, tag)
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = tag
                return True
        return False

    def discard(self, key: bytes) -> None:
        """Remove a key that is in the set."""
        (tag,), (first,), (second,) = self.places(np.frombuffer(key, "<u8").reshape(1, 2))
        for bucket in (first, second):
            held = np.flatnonzero(self.table[bucket] == tag)
            if len(held):
                self.table[bucket, held[0]] = 0
                return

    def contains(self, keys: np.ndarray) -> np.ndarray:
        tags, first, second = self.places(keys)
        return ((self.table[first] == tags[:, None]) | (self.table[second] == tags[:, None])).any(axis=1)


#: The filter of each shard that has frequent keys, or None where they are too many for one.
Filters = dict[int, CuckooFilter | None]


def line_references(docs: DataFrame, min_chars: int = 1, text_col: str = "text") -> DataFrame:
    """Reference table ``(key, docs)`` of a set of documents. Repeats within a
    task are added up before the shuffle."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter[bytes] = Counter()
            for text in batch.column(0):
                seen.update(set(line_keys(text.as_py(), min_chars)[1]))
            del seen[b""]
            yield pa.RecordBatch.from_arrays(
                [pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], names=["key", "docs"])

    return (docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .mapInArrow(count, "key binary, docs long").groupBy("key").agg(F.sum("docs").alias("docs")))


def add_references(table: DataFrame, more: DataFrame) -> DataFrame:
    """The reference table after the documents behind ``more`` were added."""
    return table.unionByName(more).groupBy("key").agg(F.sum("docs").alias("docs"))


def remove_references(table: DataFrame, gone: DataFrame) -> DataFrame:
    """The reference table after documents that it counts were deleted."""
    return add_references(table, gone.withColumn("docs", -F.col("docs"))).where("docs > 0")


def _shard(key: str = "key"):
    return F.conv(F.hex(F.substring(key, 1, 1)), 16, 10).cast("int")


def _fill(keys: DataFrame, fill: Callable[[pd.DataFrame], CuckooFilter | None]) -> Filters:
    """Run ``fill`` on the keys of each shard. Shards with over ``MOST_KEYS`` of
    them are told by their count and get no filter."""
    ship_package(keys.sparkSession)
    sharded = keys.withColumn("shard", _shard())
    counts = {r["shard"]: r["count"] for r in sharded.groupBy("shard").count().collect()}
    fitting = [shard for shard, count in counts.items() if count <= MOST_KEYS]

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        made = fill(rows)
        return pd.DataFrame({"shard": [rows["shard"].iloc[0]], "slots": [made and made.table.tobytes()]})

    made = (sharded.where(F.col("shard").isin(fitting)).groupBy("shard").applyInPandas(run, "shard int, slots binary").collect()
            if fitting else [])
    return dict.fromkeys(counts) | {
        r["shard"]: r["slots"] and CuckooFilter(table=np.frombuffer(r["slots"], np.uint16).reshape(-1, SLOTS).copy()) for r in made}


def build_filters(table: DataFrame, min_docs: int) -> Filters:
    """Filters of the keys in at least ``min_docs`` documents, by shard; at
    most ``SHARDS`` of them, each of bounded size."""
    return _fill(table.where(F.col("docs") >= min_docs).select("key"), lambda rows: CuckooFilter.of(rows["key"].tolist()))


def follow_changes(table: DataFrame, filters: Filters, min_docs: int = 10, added: DataFrame | None = None,
                   deleted: DataFrame | None = None, min_chars: int = 1, text_col: str = "text") -> tuple[DataFrame, Filters]:
    """The reference table and its filters after documents were added and
    deleted, ready for ``drop_repeated_lines``.

    The filters must be those of ``table`` at the same ``min_docs``, and deleted
    documents must be among those that it counts. Only keys that reached the
    limit or fell below it touch a filter. One without room for its new keys is
    built anew from the table. Null and empty texts have no keys and change
    nothing.
    """
    changes = [line_references(docs, min_chars, text_col).withColumn("docs", F.col("docs") * sign)
               for docs, sign in ((added, 1), (deleted, -1)) if docs is not None]
    if not changes:
        return table, filters
    change = materialize(reduce(add_references, changes).where("docs <> 0"))
    after = materialize(add_references(table, change).where("docs > 0"))
    before = F.coalesce(table["docs"], F.lit(0))
    now = before + change["docs"]
    crossed = materialize(change.join(table, "key", "left").where((before >= min_docs) != (now >= min_docs))
                          .select("key", (now >= min_docs).alias("reached")))

    def update(rows: pd.DataFrame) -> CuckooFilter | None:
        held = filters.get(rows["shard"].iloc[0])
        if held is None:
            return None
        held = CuckooFilter(table=held.table.copy())
        for key in rows["key"][~rows["reached"]]:
            held.discard(key)
        return held if all(map(held.add, rows["key"][rows["reached"]])) else None

    updated = _fill(crossed, update)
    outgrown = [shard for shard, held in updated.items() if held is None]
    if outgrown:
        updated |= build_filters(after.where(_shard().isin(outgrown)), min_docs)
    return after, filters | updated


def _candidates(filters: Filters, keys: set[bytes]) -> list[bytes]:
    """Those keys that the filters may hold."""
    by_shard: dict[int, list[bytes]] = {}
    for key in keys:
        if key and key[0] in filters:
            by_shard.setdefault(key[0], []).append(key)
    found = []
    for shard, some in by_shard.items():
        held = filters[shard]
        words = np.frombuffer(b"".join(some), "<u8").reshape(-1, 2)
        found += some if held is None else [k for k, hit in zip(some, held.contains(words)) if hit]
    return found


def drop_repeated_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, table: DataFrame | None = None,
                        filters: Filters | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines whose key occurs in at least ``min_docs``
    documents, in all documents.

    All columns stay; ``n_lines`` (before dropping) and ``n_dropped`` are
    added, and replace columns of those names. The kept lines are joined by
    line breaks. ``table`` is a reference table that covers ``docs``, and
    ``filters`` are those that ``follow_changes`` keeps beside it; what is not
    given is made from ``docs``. Each row counts as a document, also if its
    id or text is repeated. A null text is one empty line, and comes back
    empty; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    table = line_references(docs, min_chars, text_col) if table is None else table
    frequent = materialize(table.where(F.col("docs") >= min_docs))
    sent = spark.sparkContext.broadcast(build_filters(frequent, min_docs) if filters is None else filters)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, found = [], []
            for i, text in enumerate(batch.column(1)):
                hits = _candidates(sent.value, set(line_keys(text.as_py(), min_chars)[1]))
                at += [i] * len(hits)
                found += hits
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), pa.array(found, pa.binary())], names=["id", "key"])

    id_type = docs.schema[id_col].dataType.simpleString()
    candidates = (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
                  .mapInArrow(probe, f"id {id_type}, key binary"))
    repeated = (candidates.join(frequent, "key", "left_semi")
                .groupBy("id").agg(F.collect_set("key").alias("keys")))

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, totals, dropped = [], [], []
            for text, gone in zip(batch.column(1), batch.column(2)):
                lines, keys = line_keys(text.as_py(), min_chars)
                gone = set(gone.as_py() or ())
                kept = [line for line, key in zip(lines, keys) if key not in gone]
                texts.append("\n".join(kept))
                totals.append(len(lines))
                dropped.append(len(lines) - len(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(totals, pa.int64()),
                 pa.array(dropped, pa.int64())], names=["row", "text", "n_lines", "n_dropped"])

    # The other columns travel in one struct, so their names cannot clash with those used here.
    others = [c for c in docs.columns if c not in (text_col, "n_lines", "n_dropped")]
    rows = docs.select(F.struct(*others).alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    joined = rows.join(repeated, rows["row"][id_col].eqNullSafe(repeated["id"]), "left").select("row", "text", "keys")
    schema = StructType([joined.schema["row"], StructField("text", StringType()),
                         StructField("n_lines", LongType()), StructField("n_dropped", LongType())])
    stripped = joined.mapInArrow(strip, schema)
    columns = [F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c)
               for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return stripped.select(*columns, "n_lines", "n_dropped")
