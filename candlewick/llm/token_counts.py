"""Exact token counts of whole texts from a compiled finite-state tokenizer.

A byte-level BPE tokenizer is two deterministic transducers in a row. The
first splits text into words (``pretokens``; its chunk state maps compose
through a parallel prefix scan). The second, compiled here, reads the bytes
of a word; each of its transitions is annotated with the number of tokens it
adds to the encoding, so a word's token count is the sum along its path and
no token is ever materialised.

After reading a prefix, what can still matter are the starts of tokens not
yet finished: for every suffix of the prefix that begins some longer token,
the last token before that suffix and the count up to there. These finite
descriptions are the states. They are compiled when a text first needs them,
as regular-expression engines do, and dropped when the table is full.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.merges import Merges
from candlewick.llm.pretokens import SPECIAL_BASE, split_words
from candlewick.session import ship_package

MAX_TRANSITIONS = 500_000
MAX_WORDS = 300_000


def byte_alphabet() -> dict[str, str]:
    """Printable stand-ins of byte-level vocabularies mapped back to bytes (as
    Latin-1 characters): printable bytes stand for themselves, the others
    follow from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): chr(b) for b in plain} | {chr(256 + i): chr(b) for i, b in enumerate(rest)}


class CountingTransducer:
    """Counts the tokens of words for one byte-level BPE vocabulary."""

    def __init__(self, vocabulary: list[str], merges: list[tuple[str, str]]):
        ranks = {pair: i for i, pair in enumerate(merges)}
        self.merges = Merges(lambda left, right: ranks.get((left, right)))
        self.tokens = set(vocabulary)
        self.prefixes = {t[:i] for t in vocabulary for i in range(1, len(t))}
        self._reset()

    def _reset(self) -> None:
        start = (("", "", 0),)
        self.states, self.numbers = [start], {start: 0}
        self.arcs: dict[tuple[int, str], tuple[int, int]] = {}

    def _compile(self, state: int, byte: str) -> tuple[int, int]:
        """Add the transition for ``byte``: the next state and the tokens it emits."""
        pending, total, last = [], None, ""
        for suffix, before, count in self.states[state]:
            longer = suffix + byte
            if total is None and longer in self.tokens and self.merges.stable(before, longer):
                total, last = count + 1, longer
            if longer in self.prefixes:
                pending.append((longer, before, count))
        if total is None:
            raise ValueError(f"the vocabulary lacks the byte {ord(byte)}")
        following = (*((s, b, c - total) for s, b, c in pending), ("", last, 0))
        number = self.numbers.setdefault(following, len(self.states))
        if number == len(self.states):
            self.states.append(following)
        arc = self.arcs[state, byte] = (number, total)
        return arc

    def count(self, word: str) -> int:
        """Tokens of one word, given as Latin-1 characters for its bytes."""
        if len(self.arcs) > MAX_TRANSITIONS:
            self._reset()
        state = total = 0
        arcs = self.arcs
        for byte in word:
            arc = arcs.get((state, byte)) or self._compile(state, byte)
            state = arc[0]
            total += arc[1]
        return total


class TextCounter:
    """Token counts of whole texts, special tokens in them included."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        back = byte_alphabet()

        def plain(token: str) -> str:
            return "".join(back[c] for c in token)

        added = {t["content"] for t in spec["added_tokens"]}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.specials = tuple(sorted(added, key=len, reverse=True))
        self.words = CountingTransducer([plain(t) for t in spec["model"]["vocab"] if t not in added],
                                        [(plain(a), plain(b)) for a, b in pairs])
        self.known: dict[str, int] = {}

    def counts(self, texts: list[str]) -> np.ndarray:
        words, sizes = split_words(texts, self.specials)
        if len(self.known) > MAX_WORDS:
            self.known.clear()
        known, count = self.known, self.words.count
        out = np.empty(len(words) + 1, np.int64)
        out[0] = 0
        for i, word in enumerate(words, 1):
            n = known.get(word)
            if n is None:
                n = 1 if SPECIAL_BASE <= ord(word[0]) < 0xE000 else count(word.encode().decode("latin-1"))
                if len(word) < 64:
                    known[word] = n
            out[i] = n
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return np.diff(np.cumsum(out)[ends])


@cache
def _counter(tokenizer_json: str) -> TextCounter:
    return TextCounter(tokenizer_json)


def text_slices(texts: list[str], most: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``most`` characters, one text at least."""
    first = size = 0
    for i, text in enumerate(texts):
        if i > first and size + len(text) > most:
            yield first, i
            first, size = i, 0
        size += len(text)
    if texts:
        yield first, len(texts)


def token_counts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(id, n_bytes, n_tokens)`` of every row of ``docs``.

    ``tokenizer_path`` is a byte-level BPE ``tokenizer.json``, readable where
    the job starts. Counts equal those of the tokenizers library without begin
    and end tokens; special tokens that stand in a text count as one. A null or
    empty text has 0 bytes and 0 tokens, repeated rows stay, an empty table
    gives an empty result, and other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        rules = spark.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(rules.value)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            counts = [counter.counts(texts[a:b]) for a, b in text_slices(texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))],
                names=[id_col, "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
            .mapInArrow(count, f"`{id_col}` {id_type}, n_bytes long, n_tokens long"))
