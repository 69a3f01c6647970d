"""Token counts, pieces and packing against the tokenizer libraries."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlewick.llm.packing import Capacities, pack_documents, plan_packing
from candlewick.llm.piece_transducer import PieceTransducer, encode_pieces
from candlewick.llm.pretokens import split_words
from candlewick.llm.token_counts import TextCounter, token_counts

BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = ["", " ", "\n\n x", "it's they're 's !'s 'rev", "a  b \n\n c\t\td \t", "<|endoftext|> a<|endoftext|>", "漢字 😀é²½",
       "a" * 5000, " " * 3000 + "x", "\x00\x01", "▁▁x <s> <0x0A>", "The quick brown fox, 1234 jumps.\r\n" * 50]
WORD_RULE = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return lambda text: Tokenizer.from_file(BYTE_BPE).encode(text, add_special_tokens=False).ids


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text("aZé1² \n\t'strevl!漢", max_size=40), max_size=6))
def test_words_follow_the_split_rule(texts):
    import regex

    words, sizes = split_words(texts)
    assert words == [w for t in texts for w in regex.findall(WORD_RULE, t)]
    assert sizes.tolist() == [len(regex.findall(WORD_RULE, t)) for t in texts]


def test_counts_equal_the_library(library):
    counter = TextCounter(open(BYTE_BPE, encoding="utf-8").read())
    assert counter.counts(ODD).tolist() == [len(library(t)) for t in ODD]


def test_pieces_equal_the_library_and_decode():
    import sentencepiece

    known = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    transducer = PieceTransducer(open(PIECES, "rb").read())
    for text in ODD:
        ids = transducer.encode(text)
        assert ids.tolist() == known.encode(text)
        assert transducer.decode(ids) == known.decode(ids.tolist())


def odd_rows(spark, texts):
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(1, None, "x", 1), (1, None, "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, length int")


def test_counts_and_pieces_of_odd_rows(spark, library):
    docs = odd_rows(spark, ODD)
    counts = token_counts(docs, BYTE_BPE).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in counts) == sorted(
        [(i, len(t.encode()), len(library(t))) for i, t in enumerate(ODD)] + [(1, 0, 0)] * 2)
    pieces = encode_pieces(docs, PIECES).collect()
    assert len(pieces) == len(ODD) + 2 and all(len(r.ids) == r.n_tokens for r in pieces)
    assert token_counts(docs.limit(0), BYTE_BPE).count() == encode_pieces(docs.limit(0), PIECES).count() == 0


def test_packing_is_gapless_and_complete(spark, library):
    texts = ODD + ["word " * n for n in range(1, 60)]
    packed = pack_documents(odd_rows(spark, texts), BYTE_BPE, Capacities(tokens=256)).toPandas()
    for i, text in enumerate(texts):
        if i == 1:  # this id is repeated
            continue
        ids, end = np.array([*library(text), 0], "<u4"), 0
        for row in packed[packed.doc_id == i].sort_values("piece").itertuples():
            assert row.start == end and row.ids_crc32 == zlib.crc32(ids[end:end + row.length].tobytes())
            end += row.length
        assert end == len(ids)
    for _, row in packed.sort_values("offset").groupby("sequence_id"):
        assert row.offset.tolist() == [0, *row.length.cumsum()][:-1] and row.length.sum() <= 256
    assert pack_documents(odd_rows(spark, texts).limit(0), BYTE_BPE).count() == 0


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_packing_plan_keeps_every_capacity(rule):
    rng = np.random.default_rng(3)
    counts = {int(n): int(c) for n, c in zip(rng.choice(np.arange(1, 101), 40, False), rng.integers(1, 30, 40))}
    plan = plan_packing(counts, Capacities(tokens=100, documents=5, attention=10_000), rule)
    bins = {}
    for row in plan.itertuples():
        for i in range(row.pieces):
            bins.setdefault(row.sequence + i // row.each, []).append((row.offset + i % row.each * row.length, row.length))
    placed = [n for pieces in bins.values() for _, n in pieces]
    assert {n: placed.count(n) for n in counts} == counts
    for pieces in bins.values():
        assert len(pieces) <= 5 and sum(n for _, n in pieces) <= 100
        assert [at for at, _ in sorted(pieces)] == [sum(n for _, n in sorted(pieces)[:i]) for i in range(len(pieces))]
