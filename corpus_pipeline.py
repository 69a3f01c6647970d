"""Corpus pipeline: raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. It is
written as a table in the shared folder and read back as the ``docs`` of the
next stage, so a lost executor never costs more than the current stage. All
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.jobs import BYTE_BPE, read_documents, tokenizer_file
from candlewick.llm.languages import UNDETERMINED, fit_languages, identify_languages
from candlewick.llm.line_dedup import drop_repeated_lines
from candlewick.llm.packing import pack_documents
from candlewick.llm.simhash import drop_near_duplicates
from candlewick.session import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in none of the languages that the corpus is labelled
    with, those without any letters included."""
    found = identify_languages(docs, fit_languages(docs), text=F.col("text"), host=F.col("source"))
    return found.where(F.col("language") != UNDETERMINED).select(docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents from all of them, and bring
    ``n_chars`` up to date."""
    kept = drop_repeated_lines(docs, min_docs=10)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return drop_near_duplicates(docs, words=3, max_bits=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 2,048 tokens."""
    return pack_documents(docs, tokenizer_file(BYTE_BPE))


STAGES = [
    ("language", keep_known_languages),
    ("line dedup", drop_common_lines),
    ("near-duplicates", keep_one_of_each),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the documents in ``tables_dir``."""
    docs = read_documents(spark, tables_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir))
    return docs
