"""I-Match fingerprints against a plain computation, and how they follow edits."""

import random
import re
from math import ceil, log2

import pytest
import xxhash
from pyspark.sql import functions as F

from candlewick.llm.imatch import RATE_SHIFT, SUBSET_SHIFT, SUBSETS, WHOLE_TEXT, fingerprint, lexicon, likeness


def signed(value):
    return value - (1 << 64) if value >> 63 else value


def plain_terms(text):
    words = {w for w in re.split(r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").lower()) if w}
    return sorted(signed(xxhash.xxh64_intdigest(w.encode(), 42)) for w in words)


def chained(values):
    """Hash of a list of numbers, each seeding the next."""
    seed = 42
    for v in values:
        seed = xxhash.xxh64_intdigest((v % (1 << 64)).to_bytes(8, "little"), seed)
    return seed


def plain_fingerprint(text, known):
    every = plain_terms(text)
    kept = [t for t in every if t in known]
    if not kept:
        return {(WHOLE_TEXT << RATE_SHIFT) + (chained(every) >> (64 - RATE_SHIFT))}
    found, rate = set(), max(ceil(log2(len(kept))) - 1, 1)
    for r in (rate, rate + 1):
        groups = {}
        for t in kept:
            groups.setdefault(t % (1 << 64) >> (64 - r), []).append(t)
        found |= {(r << RATE_SHIFT) + (s << SUBSET_SHIFT) + (chained(ts) >> (64 - SUBSET_SHIFT))
                  for s, ts in groups.items() if s < SUBSETS}
    return found


@pytest.fixture(scope="module")
def corpus(spark):
    pick = random.Random(6)
    words = [f"word{i}" for i in range(6000)]
    texts = [" ".join(pick.choices(words, k=pick.choice([3, 40, 400, 3000]))) for _ in range(120)]
    texts += [None, "", "Once", "once", texts[0], " ... "]
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")


def test_fingerprints_equal_a_plain_computation(corpus):
    docs = {r.doc_id: r.text for r in corpus.collect()}
    counts = {}
    for text in docs.values():
        for t in plain_terms(text):
            counts[t] = counts.get(t, 0) + 1
    known = lexicon(corpus, 0.02, 0.3)
    assert known == sorted(t for t, n in counts.items() if max(2, 0.02 * len(docs)) <= n <= 0.3 * len(docs))
    rows = corpus.select("doc_id", fingerprint(F.col("text"), known).alias("f")).collect()
    for row in rows:
        assert len(row.f) <= 2 * SUBSETS
        assert set(row.f) == plain_fingerprint(docs[row.doc_id], set(known)), row.doc_id


def test_half_edited_texts_stay_nearer_than_others(spark, corpus):
    known, pick = lexicon(corpus, 0.02, 0.3), random.Random(2)
    texts = [r.text for r in corpus.where("length(text) > 300").collect()]
    halves = [(a, a[:len(a) // 2] + b[:len(a) - len(a) // 2], b) for a, b in zip(texts, pick.sample(texts, len(texts))) if a != b]
    marks = [fingerprint(F.col(c), known) for c in "abc"]
    rows = spark.createDataFrame(halves, "a string, b string, c string").select(*[m.alias(c) for m, c in zip(marks, "abc")]).select(
        likeness(F.col("a"), F.col("a")).alias("same"), likeness(F.col("a"), F.col("b")).alias("edited"),
        likeness(F.col("a"), F.col("c")).alias("other")).collect()
    assert {r.same for r in rows} == {1.0}
    assert sum(r.edited for r in rows) > 2 * sum(r.other for r in rows)
    assert sum(r.edited > 0 for r in rows) > 0.95 * len(rows)
