"""Vector best-fit packing of tokenised documents into training sequences.

A sequence has three capacities: tokens, documents, and attention cost (the
sum of squared piece lengths). A piece's demand on all three follows from its
length alone, so packing needs only the number of pieces of each length: at
most ``max_tokens`` counts, whatever the size of the corpus. ``plan_packing``
runs best fit, longest pieces first, on those counts and places whole runs of
equal pieces at once; the tasks then look up where each piece goes from its
length and its rank among the pieces of that length.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.ranks import number_within
from candlewick.llm.token_counts import byte_alphabet
from candlewick.session import ship_package

WORD_RULE = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass(frozen=True)
class Capacities:
    """What one sequence can hold. Unset limits are those that ``tokens``
    implies, and never bind."""

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None

    def vector(self) -> np.ndarray:
        documents = self.tokens if self.documents is None else self.documents
        attention = self.tokens ** 2 if self.attention is None else self.attention
        if self.tokens < 1 or documents < 1 or attention < self.tokens ** 2:
            raise ValueError("a sequence must have room for one piece of the largest length")
        return np.array([self.tokens, documents, attention], np.float64)


def plan_packing(counts: dict[int, int], capacities: Capacities = Capacities(), rule: str = "norm",
                 weights: tuple[float, float, float] = (1.0, 0.01, 0.01)) -> pd.DataFrame:
    """Place ``counts[length]`` pieces of every length.

    Among the sequences with room in every dimension, ``rule`` picks the one
    with the smallest weighted norm of what stays free ("norm") or the largest
    weighted dot product of demand and free room ("dot"); a new sequence is
    opened only when none has room. Each row places ``pieces`` pieces of
    ``length``, from ``rank`` on, ``each`` to a sequence, side by side from
    ``offset`` on, in consecutive sequences from ``sequence`` on.
    """
    capacity, weight = capacities.vector(), np.array(weights)
    free, runs = np.zeros((0, 3)), np.zeros((0, 2), np.int64)  # room; first sequence and their number
    opened, rows = 0, []
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        demand = np.array([length, 1, length ** 2], np.float64)
        while left:
            fits = np.flatnonzero((free >= demand).all(axis=1))
            if len(fits):
                room = free[fits] / capacity
                if rule == "dot":
                    best = np.argmax(room @ (weight * demand / capacity))
                else:
                    best = np.argmin(((room - demand / capacity) ** 2) @ weight)
                at = fits[best]
            else:
                at = len(free)
                free = np.vstack([free, capacity])
                each = int((capacity // demand).min())
                runs = np.vstack([runs, [opened, max(1, left // each)]])
                opened += max(1, left // each)
            each = min(left, int((free[at] // demand).min()))
            first, number = runs[at]
            used = min(int(number), left // each)
            rows.append((length, rank, used * each, each, int(first), int(capacity[0] - free[at][0])))
            left, rank = left - used * each, rank + used * each
            if used < number:
                free, runs = np.vstack([free, free[at]]), np.vstack([runs, [first + used, number - used]])
            runs[at, 1] = used
            free[at] = free[at] - each * demand
        # Sequences that cannot take even the shortest piece are closed.
        still = free[:, 0] >= 1
        free, runs = free[still], runs[still]
    return pd.DataFrame(rows, columns=["length", "rank", "pieces", "each", "sequence", "offset"], dtype=np.int64)


class TokenIds:
    """Token ids as the tokenizers library gives them for a byte-level BPE
    ``tokenizer.json``, through the faster encoder of tiktoken where it can."""

    def __init__(self, tokenizer_json: str):
        import tiktoken
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer_json)
        back, added = byte_alphabet(), {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {"".join(back[c] for c in t).encode("latin-1"): i
                 for t, i in spec["model"]["vocab"].items() if t not in added}
        self.fast = tiktoken.Encoding("words", pat_str=WORD_RULE, mergeable_ranks=ranks, special_tokens=added)
        self.exact = Tokenizer.from_str(tokenizer_json)

    def __call__(self, text: str) -> np.ndarray:
        try:
            return np.array(self.fast.encode(text, allowed_special="all"), "<u4")
        except ValueError:  # its split rule gives up on extremely long runs of white space
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, "<u4")


@cache
def _token_ids(tokenizer_json: str) -> TokenIds:
    return TokenIds(tokenizer_json)


def tokenised_pieces(docs: DataFrame, tokenizer_path: str, most: int, end_id: int = 0,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise whole texts, end each with ``end_id``, and cut those of over
    ``most`` ids into pieces of ``most``; only the first may be shorter.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        rules = spark.sparkContext.broadcast(file.read())
    columns = ["piece", "start", "length", "ids_crc32"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _token_ids(rules.value)
        for batch in batches:
            at, rows = [], []
            for i, text in enumerate(batch.column(1)):
                ids = np.append(encode(text.as_py()), np.uint32(end_id)).astype("<u4")
                ends = range((len(ids) - 1) % most + 1, len(ids) + 1, most)
                for piece, end in enumerate(ends):
                    start = ends[piece - 1] if piece else 0
                    at.append(i)
                    rows.append((piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            table = np.array(rows, np.int64).reshape(-1, len(columns))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), *(pa.array(c) for c in table.T)],
                names=[id_col, *columns])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .mapInArrow(cut, f"`{id_col}` {id_type}, " + ", ".join(f"{c} long" for c in columns)))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacities: Capacities = Capacities(),
                   rule: str = "norm", end_id: int = 0, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Pack every document into as few sequences as best fit finds.

    Returns one row per piece: ``(id, piece, start, length, ids_crc32,
    sequence_id, offset)``. ``start`` counts the document's ids before the
    piece, ``offset`` is its place in the sequence, where pieces stand without
    gaps. A null or empty text is the end token alone. Repeated rows are
    packed as often as they occur, an empty table gives an empty result, and
    other columns of ``docs`` are not read.
    """
    pieces, per_part = number_within(
        tokenised_pieces(docs, tokenizer_path, capacities.tokens, end_id, id_col, text_col), "length")
    # One count per length: at most capacities.tokens rows.
    counts = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_packing(counts, capacities, rule)
    key = plan["length"].to_numpy() << 44 | plan["rank"].to_numpy()
    order = np.argsort(key)
    lookup = docs.sparkSession.sparkContext.broadcast((key[order], plan.iloc[order].to_numpy()))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, places = lookup.value
        for batch in batches:
            length, rank = batch.column(3).to_numpy(), batch.column(5).to_numpy()
            _, first, _, each, sequence, offset = places[np.searchsorted(keys, length << 44 | rank, "right") - 1].T
            nth = rank - first
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1).cast(pa.int32()), *batch.columns[2:5], pa.array(sequence + nth // each), pa.array(offset + nth % each * length)],
                names=[id_col, "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return pieces.mapInArrow(place, f"`{id_col}` {id_type}, piece int, start long, length long, ids_crc32 long, "
                                    "sequence_id long, offset long")
