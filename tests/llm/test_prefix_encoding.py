"""Prefix encoding against the tokenizer library, and edits against fresh encodings."""

import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from candlewick.llm.prefix_encoding import (SPLIT_RULE, PrefixEncoder, decode_documents, edit_documents,
                                            encode_documents, encode_editable, read_ranks)

PARTS = st.lists(st.sampled_from(["a", "b", "ing", " the", " ", "  ", "\n", "\t", "'", "'re", "'v", "12", "³", "é", "漢", "!", "ß",
                                  "\x00", "😀", "<|endoftext|>", "abc" * 9]), max_size=25).map("".join)


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return read_ranks(file.read())


@pytest.fixture(scope="module")
def encoder(ranks):
    return PrefixEncoder(ranks)


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=SPLIT_RULE, mergeable_ranks=ranks, special_tokens={})


@settings(max_examples=300, deadline=None)
@given(PARTS)
def test_ids_equal_the_library(encoder, library, text):
    ids = encoder.encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
    assert encoder.decode(ids) == text.encode()


@settings(max_examples=300, deadline=None)
@given(PARTS, PARTS, st.data())
def test_an_edit_gives_the_fresh_encoding(encoder, text, new, data):
    start = data.draw(st.integers(0, len(text)))
    stop = data.draw(st.integers(start, len(text)))
    edited = encoder.edited(encoder.encoding(text), start, stop, new)
    assert edited == encoder.encoding(text[:start] + new + text[stop:])


def test_an_edit_touches_only_its_surroundings(encoder):
    text = " word" * 1000
    old, words = encoder.encoding(text), []
    plain = encoder.last_tokens
    try:
        encoder.last_tokens = lambda word, known=(): words.append(word) or plain(word, known)
        encoder.edited(old, 2500, 2501, "x")
        encoder.edited(old, 5000, 5000, "s and more")
    finally:
        del encoder.last_tokens
    assert len(words) < 10


def test_documents_with_odd_rows(spark, ranks, library):
    texts = [(1, "the end", "x"), (1, "the end", "x"), (2, None, "y"), (3, "", "z"), (None, "a" * 30000, "z")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, token_ids string")
    found = decode_documents(encode_documents(docs, ranks), ranks).collect()
    assert [(r.doc_id, np.frombuffer(r.token_ids, "<u4").tolist(), bytes(r.decoded).decode()) for r in found] == [
        (i, library.encode_ordinary(t or ""), t or "") for i, t, _ in texts]
    assert encode_documents(docs.limit(0), ranks).collect() == []


def test_edited_documents(spark, ranks, encoder):
    docs = spark.createDataFrame([(1, "one two three"), (2, None), (3, "stays")], "doc_id long, text string")
    edits = spark.createDataFrame([(1, 0, 3, "four"), (1, 13, 13, "teen!"), (2, 0, 0, "new"), (9, 0, 0, "lost"), (3, 4, 5, None)],
                                  "doc_id long, start int, stop int, new string")
    found = edit_documents(encode_editable(docs, ranks), edits, ranks)
    assert {r.doc_id: r.text for r in found.collect()} == {1: "four two threeteen!", 2: "new", 3: "stay"}
    for row in found.collect():
        fresh = encoder.encoding(row.text)
        assert (row.ends, row["last"]) == (fresh.ends, fresh.last)
