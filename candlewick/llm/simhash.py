"""Near-duplicate documents by SimHash fingerprints.

Equal fingerprints are one entry from the start, so copies cost nothing more.
Fingerprints that differ in at most ``d`` bits agree in at least ``8 - d`` of
their bytes. An inverted index by byte position finds such pairs: its keys
join the bytes of any two of ``d + 2`` groups of positions, of which a pair
must have two intact. (Lists for single bytes would each hold a 256th of the
corpus.) Pairs that meet in a list are counted by the positional bytes they
share, kept at ``8 - d`` or more, and verified bit by bit.

Families of edited copies can fill a list with very many fingerprints. Lists
over ``LONG_LIST`` form no pairs: their fingerprints are linked through every
value within one bit of them, which joins exactly those up to two bits apart
at a fixed cost for each fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.components import connected_components
from candlewick.session import materialize, ship_package

LONG_LIST = 64


def simhash(text: str, words: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of a text's word shingles as a signed number; 0 without words."""
    import xxhash

    found = text.encode().lower().split()  # on bytes both touch ASCII alone
    if not found:
        return 0
    shingles = [b" ".join(found[i:i + words]) for i in range(max(1, len(found) - words + 1))]
    tally = np.zeros(64, np.int64)
    for first in range(0, len(shingles), 1 << 14):
        part = shingles[first:first + (1 << 14)]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, seed) for s in part), "<u8", len(part))
        tally += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * tally > len(shingles), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fingerprint)`` of every row; the fingerprint is a long."""
    ship_package(docs.sparkSession)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [simhash(text.as_py(), words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())],
                                             names=[id_col, "fingerprint"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .mapInArrow(hashed, f"`{id_col}` {id_type}, fingerprint long"))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _index_keys(fingerprint: Column, max_bits: int) -> Column:
    """The fingerprint's keys: two groups of byte positions each."""
    groups = np.array_split(np.arange(8), max_bits + 2)
    masks = [sum(0xFF << 8 * int(p) for p in (*a, *b)) for a, b in combinations(groups, 2)]
    return F.explode(F.array(*[F.struct(F.lit(i).alias("at"), fingerprint.bitwiseAND(F.lit(_signed(m))).alias("bytes"))
                               for i, m in enumerate(masks)]))


def _hubs(fingerprint: Column, max_bits: int) -> Column:
    """Values that fingerprints share exactly when at most ``max_bits`` (1 or 2) differ."""
    bits = [F.lit(_signed(1 << i)) for i in range(64)]
    if max_bits == 1:
        return F.array(*[F.struct(F.lit(i).alias("at"), fingerprint.bitwiseOR(b).alias("value"))
                         for i, b in enumerate(bits)])
    return F.array(*[F.struct(F.lit(0).alias("at"), fingerprint.bitwiseXOR(b).alias("value"))
                     for b in [F.lit(0).cast("long"), *bits]])


def fingerprint_links(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``(a, b)`` between the distinct values of column ``fingerprint``
    that connect exactly those at most ``max_bits`` bits apart, directly or
    through others."""
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    key = Window.partitionBy("key")
    postings = materialize(distinct.select("fingerprint", _index_keys(F.col("fingerprint"), max_bits).alias("key"))
                           .withColumn("n", F.count("*").over(key)).where("n > 1"))

    differing = F.col("a").bitwiseXOR(F.col("b"))
    shared = sum((F.when(differing.bitwiseAND(F.lit(_signed(0xFF << 8 * i))) == 0, 1).otherwise(0) for i in range(8)),
                 F.lit(0))
    lists = (postings.where(F.col("n") <= LONG_LIST).groupBy("key")
             .agg(F.collect_list("fingerprint").alias("members")))
    pairs = (lists.select("members", F.explode("members").alias("a"))
             .select("a", F.explode(F.filter("members", lambda b: b > F.col("a"))).alias("b"))
             .where((shared >= 8 - max_bits) & (F.bit_count(differing) <= max_bits)))

    crowded = postings.where(F.col("n") > LONG_LIST).select("fingerprint").distinct()
    around = crowded.select("fingerprint", F.explode(_hubs(F.col("fingerprint"), max_bits)).alias("hub"))
    least = around.groupBy("hub").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n")).where("n > 1")
    hubs = around.join(least, "hub").select(F.col("fingerprint").alias("a"), "b").where("a <> b")
    return pairs.unionByName(hubs)


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``(id, fingerprint, component_id)`` of every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits belong
    together, also through others; ``component_id`` is the smallest id in
    reach. A text with fewer words than a shingle is one shingle; a null text
    or one without words has fingerprint 0 and is linked like any other.
    Repeated rows stay, rows with a null id are linked but name no component,
    an empty table gives an empty result, and other columns are not read.
    """
    rows = materialize(fingerprints(docs, words, id_col, text_col))
    distinct = materialize(rows.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")))
    roots = materialize(connected_components(fingerprint_links(distinct, max_bits)))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = rooted.join(names, "root").select("fingerprint", "component_id")
    return rows.join(classes, "fingerprint").select(id_col, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """The first row of each group of near-duplicates in ``docs``: the one with
    the smallest id. Ids may be null, which come last, or repeated; every row
    counts by itself."""
    named = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"),
                     F.monotonically_increasing_id().alias("number"))
    # Row numbers hold only for one reading of the table, so they are written down with it.
    rows = materialize(docs.select(F.struct(*docs.columns).alias("row"), named.alias("place")))
    classes = near_duplicates(rows.select("place", F.col("row")[text_col].alias("text")), words, max_bits, "place", "text")
    kept = classes.where(F.col("place.number") == F.col("component_id.number")).select("place.number")
    return rows.join(kept, rows["place.number"] == kept["number"], "left_semi").select("row.*")
