"""Language identification by Bayesian evidence fusion.

Several kinds of evidence about a document's language are multiplied: the
likelihood of its text under character models, the language its markup
declares, and a prior for its host, which is smoothed towards that of the
host's address suffix, which in turn is smoothed towards that of the corpus.
The priors, and how far declarations can be trusted, come from grouped
aggregation of the text evidence over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.session import materialize, ship_package

FEATURES = 1 << 15
UNDETERMINED = "und"
TEXT_WEIGHT = 0.2  # neighbouring trigrams overlap, so each counts for less than one observation
SMOOTHING = 5.0
# Everything in ASCII but letters separates words.
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def trigrams(text: str) -> np.ndarray:
    """Hashed byte trigrams of a text's letters, without regard to case."""
    letters = b" ".join((text or "").lower().encode().translate(LETTERS).split())
    if not letters:
        return np.zeros(0, np.int64)
    codes = np.frombuffer(b" " + letters + b" ", np.uint8).astype(np.int64)
    return ((codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) * 2654435761 >> 12) % FEATURES


class LanguageModel:
    """Trigram log-probabilities of each language, and even ones for text in none of them."""

    def __init__(self, counts: dict[str, np.ndarray]):
        self.languages = [*sorted(counts), UNDETERMINED]
        table = np.array([counts[name] for name in self.languages[:-1]]).reshape(-1, FEATURES).T
        known = np.log((table + 0.1) / (table.sum(axis=0) + 0.1 * FEATURES))
        self.weights = np.hstack([known, np.full((FEATURES, 1), -np.log(FEATURES))])

    def log_likelihoods(self, text: str) -> np.ndarray:
        return TEXT_WEIGHT * self.weights[trigrams(text)].sum(axis=0)


def fit_languages(labelled: DataFrame, language_rows: int = 4000, id_col: str = "doc_id", text_col: str = "text",
                  language_col: str = "lang") -> LanguageModel:
    """Character models from the labelled rows: all rows of a language that has
    up to ``language_rows``, and about as many of any other, picked by a hash of
    id and text. Rare languages so count in full however large the table is.
    Rows without a label or text are left out."""
    ship_package(labelled.sparkSession)
    usable = labelled.where(F.col(language_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(language_col).alias("language"), F.col(text_col).alias("text"),
        (F.pmod(F.xxhash64(id_col, text_col), F.lit(1 << 30)) / (1 << 30)).alias("draw"))  # even in [0, 1)
    sizes = usable.groupBy("language").agg(F.count("*").alias("n"))  # a row per language

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, text in zip(batch["language"], batch["text"]):
                sums[language] = sums.get(language, 0) + np.bincount(trigrams(text), minlength=FEATURES)
        yield pd.DataFrame([(name, value.tolist()) for name, value in sums.items()], columns=["language", "counts"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"language": rows["language"].iloc[:1], "counts": [np.sum([*rows["counts"]], axis=0).tolist()]})

    picked = (usable.join(F.broadcast(sizes), "language").where(F.col("draw") * F.col("n") < language_rows)
              .select("language", "text"))
    schema = "language string, counts array<long>"
    # One row per language.
    rows = picked.mapInPandas(count, schema).groupBy("language").applyInPandas(add, schema).collect()
    return LanguageModel({r["language"]: np.array(r["counts"]) for r in rows})


def identify_languages(docs: DataFrame, model: LanguageModel, text: Column, declared: Column | None = None,
                       host: Column | None = None) -> DataFrame:
    """``docs`` with ``language`` and ``confidence``, its posterior probability;
    columns of those names are replaced.

    ``declared`` is a language tag from the markup and ``host`` the name of the
    host; its last label is the address suffix. Either may be null. Text that
    fits none of the model's languages, or has no letters, as null and empty
    texts, is ``und``. Repeated rows stay and an empty table gives an empty
    result.
    """
    ship_package(docs.sparkSession)
    shared, names = docs.sparkSession.sparkContext.broadcast(model), model.languages

    @F.pandas_udf("logs array<double>, own array<double>")
    def read(texts: pd.Series) -> pd.DataFrame:
        logs = np.array([shared.value.log_likelihoods(t) for t in texts]).reshape(-1, len(names))
        return pd.DataFrame({"logs": [*logs], "own": [*_shares(logs)]})

    tag = F.lower(F.regexp_extract(declared if declared is not None else F.lit(None).cast("string"), "^[A-Za-z]+", 0))
    place = F.coalesce(host if host is not None else F.lit(None).cast("string"), F.lit(""))
    others = [c for c in docs.columns if c not in ("language", "confidence")]
    scored = docs.select(F.struct(*others).alias("row"), F.when(tag.isin(names[:-1]), tag).alias("tag"),
                         place.alias("host"), read(text).alias("text"))

    # Expected number of documents in each language, per host, per suffix and for each declared tag.
    sums = [F.sum(F.col("text.own")[i]).alias(f"n{i}") for i in range(len(names))]
    totals = [F.sum(f"n{i}").alias(f"n{i}") for i in range(len(names))]
    counts = F.array(*[f"n{i}" for i in range(len(names))])
    hosts = materialize(scored.groupBy("host", "tag").agg(*sums)
                        .withColumn("suffix", F.substring_index("host", ".", -1)))
    corpus = np.array([x or 0.0 for x in hosts.agg(*totals).first()]) + 1
    trust = np.eye(len(names))[:-1] * SMOOTHING + 0.5
    for row in hosts.where("tag is not null").groupBy("tag").agg(*totals).collect():  # a row per language
        trust[names.index(row["tag"])] += row[1:]
    trust = np.log(trust / trust.sum(axis=0))
    suffixes = hosts.groupBy("suffix").agg(*totals).select("suffix", counts.alias("suffix_counts"))
    priors = hosts.groupBy("host", "suffix").agg(*totals).join(suffixes, "suffix").select(
        "host", counts.alias("host_counts"), "suffix_counts")

    @F.pandas_udf("language string, confidence double")
    def fuse(found: pd.DataFrame, host_counts: pd.Series, suffix_counts: pd.Series, tags: pd.Series) -> pd.DataFrame:
        logs, own, of_host, of_suffix = (np.array([*x]).reshape(-1, len(names))
                                         for x in (found["logs"], found["own"], host_counts, suffix_counts))
        # A document is no evidence for its own prior.
        prior = _smoothed(of_host - own, _smoothed(of_suffix - own, corpus / corpus.sum()))
        told = np.array([trust[names.index(t)] if t else np.zeros(len(names)) for t in tags]).reshape(-1, len(names))
        posterior = _shares(logs + np.log(prior) + told)
        language = np.where((logs == 0).all(axis=1), UNDETERMINED, np.array(names)[posterior.argmax(axis=1)])
        return pd.DataFrame({"language": language, "confidence": posterior.max(axis=1)})

    fused = scored.join(priors, "host").select("row", fuse("text", "host_counts", "suffix_counts", "tag").alias("fused"))
    return fused.select(*[F.col("row")[c].alias(c) for c in others], "fused.language", "fused.confidence")


def _shares(logs: np.ndarray) -> np.ndarray:
    """Probabilities, summing to 1 in each row, from their logarithms."""
    raised = np.exp(logs - logs.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def _smoothed(counts: np.ndarray, parent: np.ndarray) -> np.ndarray:
    """Shares of the counts, drawn towards the parent's shares where they are few."""
    counts = np.maximum(counts, 0)
    return (counts + SMOOTHING * parent) / (counts.sum(axis=1, keepdims=True) + SMOOTHING)
