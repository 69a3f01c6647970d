"""Byte-level BPE encoding by dynamic programming over byte prefixes.

The BPE encoding of every prefix of a word ends in one particular token, and
that token depends only on the last tokens of shorter prefixes: it is the one
that can stand after the encoding of the rest. A word is therefore described by
one token for each of its bytes. Reading these from the end gives its encoding.

Since an entry never depends on later bytes, text can be appended to a word
without touching the entries there are. ``Encoding.edited`` uses this to encode
a changed text anew only around the change.
"""

from __future__ import annotations

import base64
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from candlewick.llm.merges import Merges
from candlewick.session import ship_package

#: How the vocabulary's texts are split before encoding. A match never depends on text before it.
SPLIT_RULE = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters behind a match that can have decided its end.
LOOKAHEAD = 2
MAX_WORDS = 500_000


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Tokens and their ranks from a file of ``base64 rank`` lines."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


@dataclass
class Encoding:
    """A text, where its words end, and the last token of every byte prefix of
    each word."""

    text: str
    ends: list[int]
    last: list[list[int]]


class PrefixEncoder:
    """Encodes and decodes with one vocabulary of ranked tokens."""

    def __init__(self, ranks: dict[bytes, int], split_rule: str = SPLIT_RULE):
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, self.ranks))
        self.beginnings = {token[:i] for token in self.ranks for i in range(1, len(token) + 1)}
        self.merges = Merges(lambda left, right: self.ranks.get(left + right))
        self.split = regex.compile(split_rule)
        self.words = _Words(self)

    def last_tokens(self, word: bytes, known: list[int] = ()) -> list[int]:
        """The last token of each prefix of ``word``, the first ``len(known)``
        of them being known."""
        text, last = word.decode("latin-1"), [*known, *[-1] * (len(word) - len(known))]
        for start in range(max(0, len(known) - self.longest), len(text)):
            before = self.tokens[last[start - 1]].decode("latin-1") if start else ""
            for end in range(start + 1, len(text) + 1):
                token = text[start:end]
                if token not in self.beginnings:
                    break
                if last[end - 1] < 0 and token in self.ranks and self.merges.stable(before, token):
                    last[end - 1] = self.ranks[token]
            if last[start] < 0:
                raise ValueError(f"the vocabulary cannot spell byte {word[start]}")
        return last

    def ids(self, last: list[int]) -> list[int]:
        """The encoding of a word, read from the end of its last tokens."""
        found, end = [], len(last)
        while end:
            found.append(last[end - 1])
            end -= len(self.tokens[last[end - 1]])
        return found[::-1]

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.words.__getitem__, self.split.findall(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def encoding(self, text: str) -> Encoding:
        """A text's encoding in the form that can be edited."""
        found = list(self.split.finditer(text))
        return Encoding(text, [m.end() for m in found], [self.last_tokens(m.group().encode()) for m in found])

    def edited(self, old: Encoding, start: int, stop: int, new: str) -> Encoding:
        """``old`` with the characters from ``start`` to ``stop`` replaced.

        Words that end before the change stay. Words are split and encoded anew
        from there until a word ends where one did before, beyond the change;
        all that follows stays too. A word that the change cuts keeps the
        entries of its unchanged beginning.
        """
        text, moved = old.text[:start] + new + old.text[stop:], len(new) - (stop - start)
        kept = bisect_right(old.ends, start - LOOKAHEAD)
        at = old.ends[kept - 1] if kept else 0
        ends, last = old.ends[:kept], old.last[:kept]
        first, rest = at, len(old.ends)
        while at < len(text):
            if at - moved >= stop and at >= start + len(new):
                same = bisect_left(old.ends, at - moved)
                if same < len(old.ends) and old.ends[same] == at - moved:
                    rest = same + 1
                    break
            word = self.split.match(text, at)
            known = []
            if at == first and kept < len(old.ends):
                unchanged = min(start, word.end(), old.ends[kept])
                known = old.last[kept][:len(text[at:unchanged].encode())]
            ends.append(word.end())
            last.append(self.last_tokens(word.group().encode(), known))
            at = word.end()
        return Encoding(text, ends + [e + moved for e in old.ends[rest:]], last + old.last[rest:])

    def encoding_ids(self, encoding: Encoding) -> list[int]:
        """The ids of the whole text."""
        return [i for last in encoding.last for i in self.ids(last)]


class _Words(dict):
    """Ids of the words met so far."""

    def __init__(self, encoder: PrefixEncoder):
        self.encoder = encoder

    def __missing__(self, word: str) -> bytes:
        ids = self.encoder.ids(self.encoder.last_tokens(word.encode()))
        found = np.array(ids, "<u4").tobytes()
        if len(word) <= 64:
            if len(self) >= MAX_WORDS:
                self.clear()
            self[word] = found
        return found


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text",
                     id_col: str = "doc_id") -> DataFrame:
    """``(id_col, token_ids)`` for every row: the ids of the whole text as
    little-endian unsigned 32-bit integers. Strings that look like special
    tokens are ordinary text. A null text is an empty one; rows with null or
    repeated ids are encoded like any other."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # one vocabulary, whatever the rows

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PrefixEncoder(shared.value)
        for batch in batches:
            ids = [encoder.encode(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], names=[id_col, "token_ids"])

    rows = docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    return rows.mapInArrow(encode, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, token_ids binary")


def encode_editable(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text",
                    id_col: str = "doc_id") -> DataFrame:
    """``(id_col, text, ends, last)``: encodings as a table that ``edit_documents``
    keeps up to date. ``ends`` holds where words end, ``last`` the last token of
    every byte prefix of each word. A null text is an empty one."""
    fresh = docs.select(
        id_col, F.lit("").alias("text"), F.array().cast("array<int>").alias("ends"),
        F.array().cast("array<array<int>>").alias("last"),
        F.array(F.struct(F.lit(0).alias("start"), F.lit(0).alias("stop"), F.col(text_col).alias("new"))).alias("edits"))
    return _apply_edits(fresh, ranks)


def edit_documents(encoded: DataFrame, edits: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id") -> DataFrame:
    """Apply ``edits`` to the table of ``encode_editable``, encoding anew only
    near them.

    An edit ``(id_col, start, stop, new)`` replaces the characters from ``start``
    to ``stop`` of the document's present text; with both at the end of the text
    it appends. The edits of one document must not overlap. Documents without
    edits stay, edits of unknown documents are ignored, and a null ``new`` deletes.
    """
    listed = edits.groupBy(id_col).agg(F.collect_list(F.struct(
        F.col("start").cast("int").alias("start"), F.col("stop").cast("int").alias("stop"), "new")).alias("edits"))
    return _apply_edits(encoded.select(id_col, "text", "ends", "last").join(listed, id_col, "left"), ranks)


def _apply_edits(rows: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    ship_package(rows.sparkSession)
    shared = rows.sparkSession.sparkContext.broadcast(ranks)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PrefixEncoder(shared.value)
        for batch in batches:
            done = []
            for text, ends, last, edits in zip(*(column.to_pylist() for column in batch.columns[1:])):
                encoding = Encoding(text, ends, last)
                # From the end backwards, so that the places of the others stay true.
                for edit in sorted(edits or [], key=lambda e: (e["start"], e["stop"]), reverse=True):
                    encoding = encoder.edited(encoding, edit["start"], edit["stop"], edit["new"] or "")
                done.append(encoding)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([e.text for e in done], pa.string()),
                 pa.array([e.ends for e in done], pa.list_(pa.int32())),
                 pa.array([e.last for e in done], pa.list_(pa.list_(pa.int32())))],
                names=batch.schema.names[:4])

    return rows.mapInArrow(apply, rows.drop("edits").schema)


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``, the bytes that ``token_ids`` stand for (null for null)."""
    ship_package(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})
    at = encoded.columns.index("token_ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = shared.value
        for batch in batches:
            texts = [None if ids is None else b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))
                     for ids in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, StructType([*encoded.schema.fields, StructField("decoded", BinaryType())]))
