"""I-Match document fingerprints.

Very frequent terms say nothing about a document and very rare ones are often
typing errors, so only terms within a band of inverse document frequency
count. Their sorted distinct hashes are hashed again, once for each of a number
of random subsets of the lexicon, so an edit changes some of the hashes and
leaves the others. If a text had very many terms in a subset, any edit would
change it, so longer texts use smaller subsets: those of the two rates at which
they have about one or two terms in each. Two texts are compared at the rates
that both use. A fingerprint never grows beyond ``2 * SUBSETS`` numbers. Everything is
expressed in DataFrame functions.

The band is a share of the documents, which bounds the lexicon: with ``d``
distinct terms in a document on average, at most ``d / min_share`` terms can
occur in ``min_share`` of them, however many documents there are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUBSETS = 128  # at each rate
# A fingerprint's numbers have 32 bits: 5 for the rate, 7 for the subset, 20 for the hash of its terms.
RATE_SHIFT, SUBSET_SHIFT = 27, 20
WHOLE_TEXT = 31  # in place of a rate: a hash of all terms


def terms(text: Column) -> Column:
    """Hashes of the distinct words of a text (runs of characters other than
    ASCII white space and punctuation), without regard to case."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    return F.transform(F.array_remove(F.array_distinct(words), ""), lambda word: F.xxhash64(word))


def lexicon(docs: DataFrame, min_share: float = 0.01, max_share: float = 0.2, text_col: str = "text") -> list[int]:
    """Terms that occur in a share of the documents within the band. Document
    frequencies are counted over all documents."""
    total = docs.count()
    counted = docs.select(F.explode(terms(F.col(text_col))).alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    band = counted.where(F.col("n").between(max(2, min_share * total), max_share * total))
    return sorted(r["term"] for r in band.select("term").collect())


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def fingerprint(text: Column, lexicon: list[int]) -> Column:
    """Fingerprint of a text: for each random subset of the lexicon that the
    text has terms of, a number that joins the subset and the hash of those terms.

    Texts without any term of the lexicon, as very short ones, are hashed over
    all of their terms instead, so equal texts have equal fingerprints and a
    null text that of an empty one.
    """
    def hashes(known: Column, rate: Column) -> Column:
        def subset(term: Column) -> Column:
            # A term's highest bits deal it to one of 2 ** rate subsets, so sorted terms stand together by subset.
            return F.call_function("shiftrightunsigned", term, 64 - rate)

        def joined(kept: Column, starts: Column) -> Column:
            return F.transform(starts, lambda start, i: (
                rate.cast("long") * (1 << RATE_SHIFT) + subset(F.get(kept, start)) * (1 << SUBSET_SHIFT)
                + F.shiftrightunsigned(F.xxhash64(F.slice(
                    kept, start + 1, F.coalesce(F.get(starts, i + 1), F.size(kept)) - start)), 64 - SUBSET_SHIFT)))

        def grouped(kept: Column) -> Column:
            starts = F.filter(F.sequence(F.lit(0), F.size(kept) - 1), lambda at: ~subset(F.get(kept, at)).eqNullSafe(
                subset(F.get(kept, at - 1))))
            return F.when(F.size(kept) > 0, _named(starts, lambda s: joined(kept, s))).otherwise(F.array().cast("array<bigint>"))

        return _named(F.filter(known, lambda term: subset(term) < SUBSETS), grouped)

    def over_lexicon(known: Column) -> Column:
        return _named(F.greatest(F.ceil(F.log2(F.size(known))).cast("int") - 1, F.lit(1)),
                      lambda rate: F.concat(hashes(known, rate), hashes(known, rate + 1)))

    def over_all(every: Column) -> Column:
        return F.array(F.shiftrightunsigned(F.xxhash64(every), 64 - RATE_SHIFT) + F.lit(WHOLE_TEXT << RATE_SHIFT))

    return _named(F.sort_array(terms(text)), lambda every: _named(
        F.filter(every, lambda term: term.isin(lexicon)),
        lambda known: F.when(F.size(known) > 0, over_lexicon(known)).otherwise(over_all(every))))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common terms among all lexicon terms of two texts, from
    their fingerprints: 1 for equal ones, 0 without an equal hash.

    A subset stays free of ``d`` terms with a chance that falls exponentially in
    ``d``. The share of subsets without a differing term, and the share without any
    term, therefore tell how many of all terms differ.
    """
    def rates(numbers: Column) -> Column:
        return F.array_distinct(F.transform(numbers, lambda number: F.shiftright(number, RATE_SHIFT)))

    def estimate(common: Column) -> Column:
        both = F.filter(F.concat(a, b), lambda number: F.array_contains(common, F.shiftright(number, RATE_SHIFT)))
        filled = F.size(F.array_distinct(F.transform(both, lambda number: F.shiftright(number, SUBSET_SHIFT))))
        subsets = F.aggregate(common, F.lit(0.0), lambda total, rate: total + F.least(F.lit(float(SUBSETS)), F.pow(F.lit(2.0), rate)))
        return _named(F.struct(F.size(F.array_intersect(a, b)).alias("equal"), filled.alias("filled"), subsets.alias("all")), share)

    def share(n: Column) -> Column:
        unequal, free = n["filled"] - n["equal"], F.greatest(n["all"] - n["filled"], F.lit(0.5))
        return (F.when(n["equal"] == 0, 0.0).when(unequal == 0, 1.0)
                .otherwise(1 - F.ln(1 - unequal / n["all"]) / F.ln(free / n["all"])))

    return _named(F.array_intersect(rates(a), rates(b)), estimate)
