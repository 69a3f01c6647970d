"""Shards of near-equal size by minimax contiguous partition.

Rows with equal texts belong together. A hash of the text puts these groups
into a fixed number of ordered cells, which are the atoms of the partition:
their sizes are a bounded table, whatever the size of the corpus. The smallest
shard capacity that works is found by binary search, each guess being checked
by greedy filling; the cuts are then made under that capacity.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.ranks import number_within
from candlewick.session import materialize

CELL_BITS = 16


def smallest_capacity(ends: np.ndarray, shards: int) -> int:
    """Smallest capacity with which greedy filling needs at most ``shards``
    shards. ``ends`` are the running totals of the ordered sizes."""

    def feasible(capacity: int) -> bool:
        filled = 0
        for _ in range(shards):
            filled = ends[np.searchsorted(ends, filled + capacity, "right") - 1]
            if filled == ends[-1]:
                return True
        return False

    sizes = np.diff(ends, prepend=0)
    low, high = max(int(sizes.max()), -(-int(ends[-1]) // shards)), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if feasible(middle) else (middle + 1, high)
    return low


def partition_contiguous(sizes: np.ndarray, shards: int) -> list[int]:
    """Positions at which shards 1, 2, ... of the ordered sizes begin, such
    that the largest shard is as small as it can be. Within that capacity each
    cut goes where it leaves the shards most even, as far as the remaining
    shards can still take the rest."""
    starts = np.concatenate([[0], np.cumsum(sizes)])
    if not starts[-1]:
        return [len(sizes)] * (shards - 1)
    capacity = smallest_capacity(starts[1:], shards)
    # From the right: the earliest position from which k shards can take the rest.
    earliest = [len(sizes)]
    for _ in range(shards):
        earliest.append(int(np.searchsorted(starts, starts[earliest[-1]] - capacity)))
    cuts = [0]
    for remaining in range(shards - 1, 0, -1):
        filled = starts[cuts[-1]]
        target = filled + (starts[-1] - filled) / (remaining + 1)
        cut = int(np.searchsorted(starts, target))
        if cut and target - starts[cut - 1] <= starts[cut] - target:
            cut -= 1
        most = int(np.searchsorted(starts, filled + capacity, "right")) - 1
        cuts.append(min(max(cut, earliest[remaining], cuts[-1]), most))
    return cuts[1:]


def shard_documents(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, size, text_crc32, shard, slot)`` of every row of ``docs``.

    ``size`` is the UTF-8 length of the text plus 1. The shards' total sizes
    are near equal, rows with equal texts share a shard, and ``slot`` numbers a
    shard's rows from 0. A null text counts as an empty one. Repeated rows
    stay, an empty table gives an empty result, and other columns of ``docs``
    are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = materialize(docs.select(
        F.col(id_col), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - CELL_BITS).alias("cell")))
    sizes = np.zeros(1 << CELL_BITS, np.int64)
    for cell, size in rows.groupBy("cell").agg(F.sum("size").alias("size")).collect():
        sizes[cell] = size
    cuts = partition_contiguous(sizes, shards)
    shard = sum(((F.col("cell") >= cut).cast("long") for cut in cuts), F.lit(0).cast("long"))
    placed, _ = number_within(rows.select(id_col, "size", "text_crc32", shard.alias("shard")), "shard")
    return placed.select(id_col, "size", "text_crc32", F.col("shard").cast("int").alias("shard"),
                         F.col("rank").alias("slot"))
