"""Phrases whose words stand together more often than their parts suggest.

Only words frequent enough to be part of a phrase get an id. Ids are numbers of
(language, word), so that languages never mix. Texts are first written as codes
of a small word list per chunk of text; the lists, not the texts, are joined with
the corpus-wide ids. Each chunk then counts its word sequences in counting
quotient filters, one for each range of permuted values, and the filters of a
range are merged. No list of words, phrases or counts is ever held whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.counting_filters import CountingFilter, Packing, count_sorted, merge_filters
from candlewick.session import materialize, ship_package

MAX_WORDS = 4
CHUNK_WORDS = 2_000_000
RANGE_ENTRIES = 2_000_000
NO_LANGUAGE = "und"

#: Each byte as the counts see it: A-Z lower-cased, tabs as spaces, and 0xFF, which no text holds, for marks that end a piece.
_BREAK = b"\xff"
_BYTES = bytes.maketrans(bytes(range(65, 91)) + b"\t.,;:!?\n\x0b\x0c\r", bytes(range(97, 123)) + b" " + _BREAK * 10)


class _Codes(dict):
    """Numbers the words of one language from 1 on, in one list for all languages."""

    def __init__(self, lang: str, listed: list[tuple[str, bytes]]):
        super().__init__({_BREAK: 0})
        self.lang, self.listed = lang, listed

    def __missing__(self, word: bytes) -> int:
        self.listed.append((self.lang, word))
        self[word] = len(self.listed)
        return len(self.listed)


def _encode(batches: Iterator[pa.RecordBatch], chunk_words: int) -> Iterator[pa.RecordBatch]:
    """Texts as chunks of word codes, 0 standing between pieces."""
    first, chunk = TaskContext.get().partitionId() << 32, 0

    def row() -> pa.RecordBatch:
        codes = np.concatenate(parts)
        counts = np.bincount(codes, minlength=len(listed) + 1)[1:]
        # Bytes of equal weight stand together, as the upper ones are mostly 0 and compress well.
        planes = codes.view(np.uint8).reshape(-1, 4).T.tobytes()
        langs, words = zip(*listed) if listed else ((), ())
        return pa.RecordBatch.from_arrays(
            [pa.array([first + chunk]), pa.array([langs], pa.list_(pa.string())), pa.array([words], pa.list_(pa.binary())),
             pa.array([counts], pa.list_(pa.int64())), pa.array([planes])],
            names=["chunk", "langs", "words", "counts", "codes"])

    languages, listed, parts, size = {}, [], [], 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = (text.as_py().translate(_BYTES) + _BREAK).replace(_BREAK, b" \xff ").split()
            codes = languages.get(lang)
            if codes is None:
                codes = languages[lang] = _Codes(lang, listed)
            parts.append(np.fromiter(map(codes.__getitem__, words), np.int32, len(words)))
            size += len(words)
            if size >= chunk_words:
                yield row()
                languages, listed, parts, size, chunk = {}, [], [], 0, chunk + 1
    if parts:
        yield row()


def _ranked_ids(words: DataFrame) -> DataFrame:
    """Add ``id``, a dense number from 1 on, without sorting all words in one place."""
    dealt = words.withColumn("_part", F.pmod(F.xxhash64("lang", "word"), F.lit(1024)))
    place = F.row_number().over(Window.partitionBy("_part").orderBy("lang", "word"))
    return dealt.withColumn("id", (place - 1).cast("long") * 1024 + F.col("_part") + 1).drop("_part")


def _count_sequences(chunks: DataFrame, frequent: DataFrame, min_count: int, max_words: int, n_words: int) -> DataFrame:
    """``(words, n)``: sequences of 2 to ``max_words`` word ids that occur at least ``min_count`` times."""
    packing = Packing(max(1, int(frequent.agg(F.max("id")).first()[0] or 1).bit_length()))
    # Ranges grow in number with the text, so that the filters of one always fit a task.
    range_bits = min(packing.half, 30, max(0, (n_words * (max_words - 1) // RANGE_ENTRIES).bit_length()))

    def count(texts: pa.Table, words: pa.Table) -> pa.Table:
        if not len(texts) or not len(words):
            return filters.empty_table()
        codes = np.frombuffer(texts.column("codes")[0].as_py(), np.uint8).reshape(4, -1).T.copy().view(np.int32).ravel()
        known = words.column("code").to_numpy()
        ids = np.zeros(max(codes.max(), known.max()) + 1, np.uint32)
        ids[known] = words.column("id").to_numpy()
        # Zeros, for breaks and rare words, end every sequence.
        line = np.concatenate([ids[codes], np.zeros(max_words, np.uint32)])
        none, found = np.zeros(len(codes), np.uint32), []
        together = line[:len(codes)] > 0
        for size in range(2, max_words + 1):
            together = together & (line[size - 1:size - 1 + len(codes)] > 0)
            found.append(packing.permute([line[i:i + len(codes)][together] if i < size else none[:together.sum()]
                                          for i in range(MAX_WORDS)]))
        high, low, counts = count_sorted(*(np.concatenate(part) for part in zip(*found)))
        ranges = (high >> np.uint64(packing.half - range_bits)).astype(np.int64) if range_bits else np.zeros(len(high), np.int64)
        numbers, starts = np.unique(ranges, return_index=True)
        rows = [CountingFilter.build(packing, range_bits, high[a:b], low[a:b], counts[a:b])
                for a, b in zip(starts, [*starts[1:], len(high)])]
        return pa.Table.from_pylist([{"range": n, **vars(f)} for n, f in zip(numbers.tolist(), rows)], schema=filters)

    filters = pa.schema([("range", pa.int64()), ("n", pa.int64()), ("quotient_bits", pa.int64()), ("slots", pa.binary()),
                         ("remainders", pa.binary()), ("counts", pa.binary()), ("large_counts", pa.list_(pa.int64()))])

    def merge(key: tuple, group: pa.Table) -> pa.Table:
        held = [CountingFilter(**row) for row in group.drop_columns("range").to_pylist()]
        high, low, counts = merge_filters(held, packing, range_bits, key[0].as_py())
        kept = counts >= min_count
        words = np.stack(packing.restore(high[kept], low[kept]), axis=1)
        return pa.table([pa.array([[i for i in row if i] for row in words.tolist()], pa.list_(pa.int64())),
                         pa.array(counts[kept])], names=["words", "n"])

    listed = chunks.select("chunk", F.posexplode(F.arrays_zip("langs", "words")).alias("code", "entry"))
    located = (listed.select("chunk", (F.col("code") + 1).alias("code"), F.col("entry.langs").alias("lang"),
                             F.col("entry.words").alias("word"))
               .join(frequent, ["lang", "word"]).select(F.col("chunk").alias("of_chunk"), "code", "id"))
    counted = chunks.select("chunk", "codes").groupBy("chunk").cogroup(located.groupBy("of_chunk")).applyInArrow(
        count, "range long, n long, quotient_bits long, slots binary, remainders binary, counts binary, "
               "large_counts array<long>")
    return counted.groupBy("range").applyInArrow(merge, "words array<long>, n long")


def score_phrases(phrases: DataFrame, frequent: DataFrame) -> DataFrame:
    """Score every phrase at its weakest cut and drop those that stand mostly
    inside one longer phrase. Returns ``words, a, l, r, score``."""
    parts = materialize(phrases.unionByName(frequent.select(F.array("id").alias("words"), "n")))
    cuts = (phrases.select("words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
            .withColumn("head", F.slice("words", F.lit(1), F.col("k")))
            .withColumn("tail", F.slice("words", F.col("k") + 1, F.size("words"))))
    wide = {c: F.col(c).cast("decimal(20,0)") for c in "alr"}
    weakest = (cuts.join(parts.select(F.col("words").alias("head"), F.col("n").alias("l")), "head")
               .join(parts.select(F.col("words").alias("tail"), F.col("n").alias("r")), "tail")
               .withColumn("score", F.call_function("div", 2_000_000 * wide["a"], wide["l"] + wide["r"]))
               .groupBy("words").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")))
    size = F.size("words")
    inner = (phrases.where(size > 2)
             .select(F.col("n").alias("longer"), "words", F.explode(F.sequence(F.lit(2), size - 1)).alias("m"))
             .select("longer", "words", "m", F.explode(F.sequence(F.lit(1), size - F.col("m") + 1)).alias("start"))
             .groupBy(F.slice("words", F.col("start"), F.col("m")).alias("words")).agg(F.max("longer").alias("longer")))
    kept = weakest.join(inner, "words", "left").where(
        F.col("longer").isNull() | (100 * F.col("longer").cast("decimal(20,0)") < 80 * F.col("cut.a").cast("decimal(20,0)")))
    return kept.select("words", "cut.a", "cut.l", "cut.r", "cut.score")


def top_phrases(docs: DataFrame, min_count: int = 30, max_words: int = MAX_WORDS, top: int = 2000,
                text_col: str = "text", lang_col: str = "lang", chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """The best ``top`` phrases of 2 to ``max_words`` (at most 4) words in each language.

    Marks and line ends cut a text into pieces, spaces and tabs cut these into
    words; A-Z count as lower case. A phrase occurs wherever its words stand
    together within a piece, and needs ``min_count`` occurrences ``a``. Its score
    is 2,000,000 a / (l + r), rounded down, where ``l`` and ``r`` count the parts
    of the cut that scores lowest. Phrases that stand inside one longer phrase
    in 80% of their places are dropped.

    Returns ``lang, rank, phrase, a, l, r, n, score`` with ``n`` words in the
    language; ties go to the larger ``a``, then to the phrase first in byte
    order. A null language is ``und``, null texts have no words, repeated rows
    each count, and a language without phrases has no rows.
    """
    if not 2 <= max_words <= MAX_WORDS:
        raise ValueError(f"phrases have 2 to {MAX_WORDS} words")
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    chunks = materialize(texts.mapInArrow(
        lambda batches: _encode(batches, chunk_words), "chunk long, langs array<string>, words array<binary>, counts array<long>, codes binary"))
    listed = chunks.select(F.explode(F.arrays_zip("langs", "words", "counts")).alias("w"))
    totals = materialize(listed.groupBy(F.col("w.langs").alias("lang")).agg(F.sum("w.counts").alias("total")))
    frequent = materialize(_ranked_ids(
        listed.groupBy(F.col("w.langs").alias("lang"), F.col("w.words").alias("word")).agg(F.sum("w.counts").alias("n"))
        .where(F.col("n") >= min_count)))
    n_words = int(totals.agg(F.sum("total")).first()[0] or 0)
    phrases = materialize(_count_sequences(chunks, frequent, min_count, max_words, n_words))
    scored = score_phrases(phrases, frequent)
    spelled = (scored.select("*", F.posexplode("words").alias("place", "id")).join(frequent.select("id", "lang", "word"), "id")
               .groupBy("words").agg(
                   *(F.first(c).alias(c) for c in ("lang", "a", "l", "r", "score")),
                   F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", F.col("word").cast("string").alias("word")))),
                                            lambda w: w["word"]), " ").alias("phrase")))
    best_first = [F.desc("score"), F.desc("a"), "phrase"]
    # The best of each of 256 parts first, so that no task ranks a whole language.
    some = Window.partitionBy("lang", F.pmod(F.xxhash64("words"), F.lit(256))).orderBy(*best_first)
    leading = spelled.withColumn("_place", F.row_number().over(some)).where(F.col("_place") <= top)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best_first)))
    return (ranked.where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score"))
