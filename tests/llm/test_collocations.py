"""Counting quotient filters against plain counters, phrases against a plain count."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from candlewick.llm import collocations
from candlewick.llm.collocations import top_phrases
from candlewick.llm.counting_filters import CountingFilter, Packing, count_sorted, merge_filters


@pytest.mark.parametrize("bits", [1, 3, 17, 31, 32])
@pytest.mark.parametrize("range_bits", [0, 2])
def test_merged_filters_lose_nothing(bits, range_bits):
    numbers, packing = np.random.default_rng(bits), Packing(bits)
    ids = [numbers.integers(0, min(1 << bits, 30 if i < 3 else 1 << 32), 2000) for i in range(4)]
    high, low = packing.permute(ids)
    assert [part.tolist() for part in packing.restore(high, low)] == [part.tolist() for part in ids]
    counted = Counter()
    shards = [count_sorted(high[part], low[part]) for part in np.array_split(np.arange(2000), 3)]
    for number in range(1 << range_bits):
        filters = []
        for h, l, n in shards:
            inside = (h >> np.uint64(packing.half - range_bits) == number) if range_bits else np.ones(len(h), bool)
            # Counts on both sides of one byte.
            filters.append(CountingFilter.build(packing, range_bits, h[inside], l[inside], n[inside] * 200))
        h, l, n = merge_filters(filters, packing, range_bits, number)
        counted.update(dict(zip(zip(*(part.tolist() for part in packing.restore(h, l))), n.tolist())))
    assert counted == {words: 200 * n for words, n in Counter(zip(*(part.tolist() for part in ids))).items()}


def plain_phrases(rows, min_count, top):
    counts, words = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        found = counts.setdefault(lang, Counter())
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")):
            line = re.findall("[^ \t]+", piece)
            words[lang] += len(line)
            for size in range(1, 5):
                found.update(zip(*(line[i:] for i in range(size))))
    result = []
    for lang, f in counts.items():
        frequent, ranked = [p for p, a in f.items() if len(p) > 1 and a >= min_count], []
        for p in frequent:
            longer = [q for q in frequent if len(q) > len(p) and f" {' '.join(p)} " in f" {' '.join(q)} "]
            if any(100 * f[q] >= 80 * f[p] for q in longer):
                continue
            score, _, l, r = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -f[p], " ".join(p).encode(), l, r))
        result += [(lang, i + 1, p.decode(), -a, l, r, words[lang], -s)
                   for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top])]
    return sorted(result)


def test_phrases_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(collocations, "RANGE_ENTRIES", 500)
    pick = random.Random(3)
    vocabulary = ["New", "york", "of", "the", "the", "a", "été", "漢字", "x-1", "\x00"]
    texts = [(pick.choice(["en", "fr", None, "und"]), "".join(
        pick.choice(vocabulary) + pick.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\r\n"]) for _ in range(pick.randint(0, 40))), 1)
             for _ in range(300)]
    texts += [("en", None, 1), ("xx", "", 1), ("fr", "the " * 3000, 1), ("fr", " rare, words ", 1)]
    docs = spark.createDataFrame(texts, "lang string, text string, n int").repartition(5)
    found = top_phrases(docs, min_count=5, top=60, chunk_words=700)
    assert sorted(map(tuple, found.collect())) == plain_phrases([t[:2] for t in texts], 5, 60)


def test_no_texts(spark):
    docs = spark.createDataFrame([(None, None)], "lang string, text string")
    assert top_phrases(docs).collect() == top_phrases(docs.limit(0)).collect() == []
