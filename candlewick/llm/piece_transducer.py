"""SentencePiece encoding and decoding as a weighted finite-state transducer.

The transducer is the composition of three parts: the normaliser (spaces
become the word mark, with an optional mark before the text), the pieces, and
byte fallback for characters that no piece covers. Composed with an input it
is a lattice of piece arcs between text positions; the encoding is its
shortest path in the tropical semiring (smallest sum of weights).

* For unigram models an arc weighs the negated score of its piece.
* For BPE models an arc weighs 0 if its piece can follow the piece before it
  (see ``merges``) and infinity if not; exactly one path stays finite.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.merges import Merges
from candlewick.session import ship_package

MARK = "▁"
NORMAL, UNKNOWN, BYTE = 1, 2, 6
UNIGRAM, BPE = 1, 2
UNKNOWN_PENALTY = 10.0
MAX_WORDS = 300_000
INFINITY = float("inf")


class PieceTransducer:
    """Encoder and decoder compiled from a serialised SentencePiece model."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules, kinds = proto.normalizer_spec, {p.type for p in proto.pieces}
        self.bpe = proto.trainer_spec.model_type == BPE
        if proto.trainer_spec.model_type not in (UNIGRAM, BPE) or 4 in kinds or 5 in kinds:
            raise ValueError("only unigram and BPE models without user-defined or unused pieces are supported")
        if rules.precompiled_charsmap or not rules.escape_whitespaces or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("only the identity normaliser with leading word marks is supported")
        self.dummy_prefix, self.squeeze = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == NORMAL}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == UNKNOWN)
        self.worst = min(self.scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.prefixes = {p[:i] for p in self.ids for i in range(1, len(p))}
        self.merges = Merges(lambda a, b: None if (s := self.scores.get(a + b)) is None else -s)
        # Words are independent when no piece has a mark after another character.
        inner = any(MARK in p.lstrip(MARK) for p in self.ids)
        self.word = re.compile(r"[\s\S]+" if inner else f"{MARK}*[^{MARK}]+|{MARK}+")
        self.pairs = {p[i:i + 2] for p in self.ids for i in range(len(p) - 1)}
        self.known: dict[str, bytes] = {}
        self.surface = [self._surface(p) for p in proto.pieces]

    @staticmethod
    def _surface(piece) -> bytes:
        if piece.type == BYTE:
            return bytes([int(piece.piece[3:5], 16)])
        if piece.type == UNKNOWN:
            return " ⁇ ".encode()
        return piece.piece.replace(MARK, " ").encode() if piece.type == NORMAL else b""

    def normalise(self, text: str) -> str:
        if self.squeeze:
            text = re.sub(" +", " ", text.strip(" "))
        if text and self.dummy_prefix:
            text = " " + text
        return text.replace(" ", MARK)

    def weight(self, before: str, piece: str) -> float:
        if self.bpe:
            return 0.0 if self.merges.stable(before, piece) else INFINITY
        return -self.scores.get(piece, self.worst)

    def shortest_path(self, word: str) -> list[str]:
        """Pieces on the cheapest path through the lattice of one word;
        characters without a piece appear as themselves."""
        if self.bpe:
            return self._finite_path(word)
        n = len(word)
        best = [(INFINITY, "")] * (n + 1)
        best[0] = (0.0, "")
        for start in range(n):
            cost, before = best[start]
            for end in range(start + 1, n + 1):
                piece = word[start:end]
                if piece in self.ids or end == start + 1:
                    total = cost + self.weight(before, piece)
                    if total < best[end][0]:
                        best[end] = (total, piece)
                if piece not in self.prefixes:
                    break
        path, at = [], n
        while at:
            path.append(best[at][1])
            at -= len(path[-1])
        return path[::-1]

    def _finite_path(self, word: str) -> list[str]:
        """The only path of finite weight, found depth first, longest arcs
        first. Finite paths to a position all end in the same piece, so a
        position that once led nowhere need not be entered again."""
        path, dead, at, n = [], set(), 0, len(word)
        piece = self._longest(word, 0)
        while at < n:
            before = path[-1] if path else ""
            while piece and (at + len(piece) in dead or self.weight(before, piece)):
                piece = self._shorter(piece)
            if piece:
                path.append(piece)
                at += len(piece)
                piece = self._longest(word, at)
            else:
                dead.add(at)
                piece = path.pop()
                at -= len(piece)
                piece = self._shorter(piece)
        return path

    def _longest(self, word: str, start: int) -> str:
        found, end = word[start:start + 1], start + 1
        piece = found
        while piece in self.prefixes and end < len(word):
            end += 1
            piece = word[start:end]
            if piece in self.ids:
                found = piece
        return found

    def _shorter(self, piece: str) -> str:
        for end in range(len(piece) - 1, 0, -1):
            if end == 1 or piece[:end] in self.ids:
                return piece[:end]
        return ""

    def parts(self, word: str) -> Iterator[str]:
        """Cut a word where no piece has these two characters side by side."""
        first = 0
        for i in range(1, len(word)):
            if word[i - 1:i + 1] not in self.pairs:
                yield word[first:i]
                first = i
        yield word[first:]

    def _word_ids(self, word: str) -> bytes:
        ids = []
        for piece in self.shortest_path(word):
            known = self.ids.get(piece)
            if known is not None:
                ids.append(known)
            elif self.bytes:
                ids += [self.bytes[b] for b in piece.encode()]
            elif not ids or ids[-1] != self.unknown:
                ids.append(self.unknown)
        return np.array(ids, np.int32).tobytes()

    def _known_ids(self, word: str) -> bytes:
        ids = self.known.get(word)
        if ids is None:
            # Runs of characters without piece or bytes form one unknown token, so they stay whole.
            parts = list(self.parts(word)) if self.bytes else [word]
            ids = b"".join(map(self._known_ids, parts)) if len(parts) > 1 else self._word_ids(word)
            if len(word) < 64:
                if len(self.known) >= MAX_WORDS:
                    self.known.clear()
                self.known[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a whole text."""
        return np.frombuffer(b"".join(map(self._known_ids, self.word.findall(self.normalise(text)))), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """Text of a sequence of piece ids."""
        text = b"".join(map(self.surface.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.dummy_prefix and text.startswith(" ") else text


@cache
def _transducer(model: bytes) -> PieceTransducer:
    return PieceTransducer(model)


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, ids, n_tokens, decoded)`` of every row of ``docs``: the piece ids
    of the whole text and the text that they decode to.

    ``model_path`` is a SentencePiece model, readable where the job starts.
    Ids equal those of the sentencepiece library without begin and end tokens.
    A null or empty text has no ids and decodes to the empty text, repeated
    rows stay, an empty table gives an empty result, and other columns of
    ``docs`` are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(model_path, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _transducer(model.value)
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                ids = [transducer.encode(t) for t in batch.column(1).to_pylist()]
                sizes = np.array([len(x) for x in ids], np.int64)
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int32), *ids])),
                     pa.array(sizes), pa.array([transducer.decode(x) for x in ids], pa.string())],
                    names=[id_col, "ids", "n_tokens", "decoded"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .mapInArrow(encode, f"`{id_col}` {id_type}, ids array<int>, n_tokens long, decoded string"))
