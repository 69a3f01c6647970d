"""Line dedup, near-duplicates, licenses, fingerprints, languages, shards and
vector search against brute-force versions. All texts are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from candlewick.llm import line_dedup
from candlewick.llm.components import connected_components
from candlewick.llm.graph_search import build_index, search_index
from candlewick.llm.imatch import fingerprint, lexicon, likeness
from candlewick.llm.languages import UNDETERMINED, fit_languages, identify_languages
from candlewick.llm.licenses import scan_licenses
from candlewick.llm.line_dedup import (CuckooFilter, add_references, build_filters, drop_repeated_lines, follow_changes,
                                       line_keys, line_references, remove_references)
from candlewick.llm.sharding import partition_contiguous, shard_documents
from candlewick.llm.simhash import LONG_LIST, drop_near_duplicates, fingerprint_links, near_duplicates
from pyspark.sql import functions as F

WORDS = "stone river cloud amber field lantern copper violet harbor meadow".split()


def documents(spark, texts):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "k", 7) for i, t in enumerate(texts)], "doc_id long, text string, key string, id int")


def test_repeated_lines_go_everywhere(spark):
    texts = [f"own {i}\n \t SHARED line\x0b\n" for i in range(4)] + ["shared LINE", None, "", "É\né", "x\r\nx"]
    out = {r.doc_id: r for r in drop_repeated_lines(documents(spark, texts), min_docs=4).collect()}
    keys = [{line.strip(" \t\n\x0b\x0c\r").lower() for line in (t or "").split("\n")} for t in texts]
    count = Counter(k for ks in keys for k in ks)
    assert count["shared line"] == 5 and count[""] >= 4  # blank lines have no key and stay
    assert out[0].text == "own 0\n" and (out[0].n_lines, out[0].n_dropped, out[0].key, out[0].id) == (3, 1, "k", 7)
    assert out[4].text == "" and out[4].n_dropped == 1
    assert out[5].text == "" and (out[5].n_lines, out[5].n_dropped) == (1, 0) and out[7].text == "É\né"
    assert drop_repeated_lines(documents(spark, texts).limit(0)).count() == 0


def test_reference_counts_are_reversible(spark):
    old, new = (line_references(documents(spark, t)) for t in (["a\nb\na", "b"], ["b\nc", "c"]))

    def rows(table):
        return sorted((bytes(r.key), r.docs) for r in table.collect())

    both = add_references(old, new)
    assert sorted(n for _, n in rows(both)) == [1, 2, 3]
    assert rows(remove_references(both, new)) == rows(old)
    b = line_keys("b")[1][0]
    filters = build_filters(both, min_docs=3)
    assert filters[b[0]].contains(np.frombuffer(b, "<u8").reshape(1, 2)).all()
    _, filters = follow_changes(both, filters, min_docs=3, deleted=documents(spark, ["b\nc", "c"]))
    assert not filters[b[0]].contains(np.frombuffer(b, "<u8").reshape(1, 2)).any()


@pytest.mark.parametrize("most_keys", [line_dedup.MOST_KEYS, 3])
def test_added_and_deleted_documents_leave_what_a_fresh_run_gives(spark, monkeypatch, most_keys):
    monkeypatch.setattr(line_dedup, "MOST_KEYS", most_keys)  # with 3, most shards do without a filter
    pick = random.Random(3)

    def some(count):
        return ["\n".join(f"Line {pick.randrange(1500)}" for _ in range(60)) for _ in range(count)] + [None, "", " \n"]

    corpus = some(60)
    table = line_references(documents(spark, corpus))
    filters = build_filters(table, min_docs=4)
    for added, gone in ((some(50), 0), ([], 70), (some(20), 30), ([], 0)):
        table, filters = follow_changes(table, filters, 4, documents(spark, added) if added else None,
                                        documents(spark, corpus[:gone]) if gone else None)
        corpus = corpus[gone:] + added
        docs = documents(spark, corpus)
        count = Counter(k for t in corpus for k in {line.strip().lower() for line in (t or "").split("\n")} - {""})
        want = ["\n".join(line for line in (t or "").split("\n") if count[line.strip().lower()] < 4) for t in corpus]
        kept = drop_repeated_lines(docs, 4, table=table, filters=filters)
        assert [r.text for r in kept.orderBy("doc_id").collect()] == want
        assert sorted(table.collect()) == sorted(line_references(docs).collect())
        frequent = [k for k, n in count.items() if n >= 4]
        if most_keys > 3:  # no filter was given up, and each still knows its keys
            keys = [line_keys(k)[1][0] for k in frequent]
            assert keys and all(filters[k[0]].contains(np.frombuffer(k, "<u8").reshape(1, 2)).all() for k in keys)


def test_cuckoo_filter_holds_what_it_was_given():
    rng = random.Random(5)
    keys = [rng.randbytes(16) for _ in range(3000)]
    held = CuckooFilter.of(keys[:2000])
    found = held.contains(np.frombuffer(b"".join(keys), "<u8").reshape(-1, 2))
    assert found[:2000].all() and found[2000:].mean() < 0.01
    for key in keys[:1000]:
        held.discard(key)
    assert held.contains(np.frombuffer(b"".join(keys[1000:2000]), "<u8").reshape(-1, 2)).all()


def components(values, linked):
    roots = {v: v for v in values}
    for a in values:
        for b in values:
            if linked(a, b):
                low, high = sorted((roots[a], roots[b]))
                roots = {v: low if r == high else r for v, r in roots.items()}
    return roots


@pytest.mark.parametrize("family", [10, 3 * LONG_LIST])
def test_links_join_fingerprints_two_bits_apart(spark, family):
    rng = random.Random(family)
    values = set()
    for _ in range(3):  # families of close values, larger than a long list in one case
        center = rng.getrandbits(64)
        values |= {center ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for _ in range(family)}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    table = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    found = {r.node: r.root for r in connected_components(fingerprint_links(table)).collect()}
    want = components(signed, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 2)
    assert {v: found.get(v, v) for v in signed} == want


def test_near_duplicates_of_odd_rows(spark):
    text = " ".join(random.Random(1).choices(WORDS, k=300))
    docs = documents(spark, [text, text.upper(), None, "", " \n", "one", "Two words"])
    groups = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert groups == {0: 0, 1: 0, 2: 2, 3: 2, 4: 2, 5: 5, 6: 6}
    assert sorted(r.doc_id for r in drop_near_duplicates(docs).collect()) == [0, 2, 5, 6]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_one_near_duplicate_stays_whatever_the_ids(spark):
    copied, other = (" ".join(random.Random(i).choices(WORDS, k=300)) for i in (1, 2))
    rows = [(None, copied), (3, copied), (3, copied), (5, copied), (5, other), (None, "one"), (None, "one")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([(3, copied), (5, other), (None, "one")])


def test_licenses_are_found_where_they_stand(spark):
    filler = " ".join(WORDS * 7)
    texts = [filler + " All Rights\nreserved. cc-by", "General public license " * 2, "all rights are reserved",
             filler[:300] + " Released, under the terms of the MIT license", None, "", filler]
    rows = {r.doc_id: r for r in scan_licenses(documents(spark, texts)).collect()}
    phrases = {"cc-by": ["cc", "by"], "gpl": ["general", "public", "license"], "reserved": ["all", "rights", "reserved"]}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        want = {label: at for label, p in phrases.items()
                if (at := [k for k in range(len(words)) if words[k:k + len(p)] == p])}
        assert rows[i].n_words == len(words)
        assert {n.label: sorted(n.places) for n in rows[i].notices or () if n.phrase} == want
    assert "mit" in {n.label for n in rows[3].notices}
    assert scan_licenses(documents(spark, texts).limit(0)).count() == 0


def test_fingerprints_agree_on_equal_texts_and_follow_edits(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.sample([f"{a}{b}" for a in WORDS for b in WORDS], 30)) for _ in range(30)]
    docs = documents(spark, [*texts, texts[0], None, "", "rare"])
    terms = lexicon(docs, 0.05, 0.9)
    marks = {r.doc_id: r.f for r in docs.select("doc_id", fingerprint(F.col("text"), terms).alias("f")).collect()}
    assert marks[0] == marks[30] != marks[1] and marks[31] == marks[32] != marks[33]
    edited = " ".join([*texts[0].split()[:25], *texts[1].split()[:5]])
    near, far = spark.createDataFrame([(texts[0], edited, texts[1])], "a string, b string, c string").select(
        *[likeness(fingerprint(F.col("a"), terms), fingerprint(F.col(c), terms)) for c in "bc"]).first()
    assert 1 > near > far


def test_fingerprints_of_long_texts_follow_edits(spark):
    rng = random.Random(3)
    vocabulary = [f"{a}{b}{i}" for a in WORDS for b in WORDS for i in range(20)]
    rows = []
    for length in (60, 1000):
        text, other = rng.sample(vocabulary, length), rng.sample(vocabulary, length)
        rows.append([" ".join(t) for t in (text, text[:length // 2] + other[:length // 2], other)])
    known = [r.term for r in spark.createDataFrame([(w,) for w in vocabulary], "w string").select(F.xxhash64("w").alias("term")).collect()]
    marks = spark.createDataFrame(rows, "a string, b string, c string").select(
        *[fingerprint(F.col(c), known).alias(c) for c in "abc"]).localCheckpoint()
    for near, far in marks.select(likeness(F.col("a"), F.col("b")), likeness(F.col("a"), F.col("c"))).collect():
        assert near > 0.25 and near > 1.2 * far


def test_languages_of_held_out_texts(spark):
    rng = random.Random(4)
    kinds = {"aa": ["tolo", "mira", "sena", "lumo"], "bb": ["krz", "strwy", "pszcz", "dzwo"]}

    def text(kind):
        return " ".join("".join(rng.choices(kinds[kind], k=2)) for _ in range(30))

    rows = [(i, text(k), k, f"{k}.example.{k}") for i in range(60) for k in kinds]
    columns = "doc_id long, text string, lang string, host string"
    model = fit_languages(spark.createDataFrame(rows[:60], columns))
    odd = [(200, None, None, None), (201, "", "aa", "x"), (202, "12 !?", "bb", None), (203, "qqxj vvkqj " * 20, None, None)]
    found = identify_languages(spark.createDataFrame([*rows[60:], *odd], columns), model, F.col("text"),
                               declared=F.col("lang"), host=F.col("host")).collect()
    assert np.mean([r.language == r.lang for r in found if r.doc_id < 200]) > 0.95
    assert {r.language for r in found if r.doc_id >= 200} == {UNDETERMINED} and len(found) == 64


def test_rare_languages_of_a_large_table_are_known(spark):
    common = spark.range(60000).select("id", F.concat(F.lit("tolo mira sena lumo "), "id").alias("text"), F.lit("aa").alias("lang"))
    rare = spark.createDataFrame([(60000 + i, "krz strwy pszcz dzwo " * 5, "bb") for i in range(3)], "id long, text string, lang string")
    model = fit_languages(common.union(rare), id_col="id")
    assert model.languages == ["aa", "bb", UNDETERMINED]
    assert identify_languages(rare, model, F.col("text")).where("language = 'bb'").count() == 3


def test_shards_are_even_and_keep_equal_texts_together(spark):
    docs = documents(spark, [None, "", *[f"text {i % 300} " * 5 for i in range(400)]])
    rows = shard_documents(docs, shards=8).toPandas()
    assert rows["size"].groupby(rows["shard"]).sum().max() < 1.3 * rows["size"].sum() / 8
    assert rows.groupby("text_crc32")["shard"].nunique().max() == 1
    for _, shard in rows.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert shard_documents(docs.limit(0)).count() == 0


def test_largest_part_is_as_small_as_possible():
    rng = np.random.default_rng(6)
    for _ in range(50):
        sizes = rng.integers(0, 30, rng.integers(1, 9))
        cuts = [0, *partition_contiguous(sizes, 3), len(sizes)]
        largest = max(sizes[a:b].sum() for a, b in zip(cuts, cuts[1:]))
        every = (max(sizes[:a].sum(), sizes[a:b].sum(), sizes[b:].sum())
                 for a in range(len(sizes) + 1) for b in range(a, len(sizes) + 1))
        assert largest == min(every)


def test_vector_search_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(1500, 16))
    vectors[700:720] = vectors[0]  # more copies than are asked for
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [1.0] * 3), (5004, [None] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = search_index(build_index(table, shard_rows=500), table.where("vec_id % 50 = 0 or vec_id >= 5000")).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 1500, 50):
        scores = unit @ unit[query]
        scores[query] = -2
        best = np.lexsort((np.arange(1500), -scores.round(12)))[:5]
        got = found[found.query_id == query].sort_values("rank")
        assert np.allclose(got.score, scores[got.vec_id])
        hits += len({*best} & {*got.vec_id})
    assert hits / 150 >= 0.9 and found[found.query_id == 0].sort_values("rank").vec_id.tolist() == [*range(700, 705)]
    assert set(found.query_id) == set(range(0, 1500, 50))
