"""Corpus jobs over the landed tables, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.clustering import cluster_points, whole_points
from candlewick.llm.collocations import top_phrases
from candlewick.llm.graph_search import nearest_vectors
from candlewick.llm.languages import fit_languages, identify_languages
from candlewick.llm.licenses import scan_licenses
from candlewick.llm.line_dedup import drop_repeated_lines
from candlewick.llm.packing import pack_documents
from candlewick.llm.piece_transducer import encode_pieces
from candlewick.llm.prefix_encoding import decode_documents, encode_documents, read_ranks
from candlewick.llm.sharding import shard_documents
from candlewick.llm.simhash import near_duplicates
from candlewick.llm.token_counts import token_counts

BYTE_BPE = "byte_bpe_50k.json"
BYTE_BPE_RANKS = "byte_bpe_50k.tiktoken"
PIECE_BPE = "piece_bpe_32k.model"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines found in ten or more documents dropped everywhere: counts and a
    digest of the kept text per document."""
    kept = drop_repeated_lines(read_documents(spark, tables_dir).select("doc_id", "text"), min_docs=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, flagging those over 1,024 tokens."""
    counts = token_counts(read_documents(spark, tables_dir), tokenizer_file(BYTE_BPE))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document and the text they decode to."""
    return encode_pieces(read_documents(spark, tables_dir), tokenizer_file(PIECE_BPE))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of at most 2,048 tokens."""
    return pack_documents(read_documents(spark, tables_dir), tokenizer_file(BYTE_BPE))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in every document: where the phrases stand,
    all labels, and how fully the best notice is there."""
    found = scan_licenses(read_documents(spark, tables_dir))
    notices = F.coalesce("notices", F.array().cast(found.schema["notices"].dataType))
    phrases = F.filter(notices, lambda n: n["phrase"])
    places = F.flatten(F.transform(phrases, lambda n: n["places"]))

    def labels(some: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(some, lambda n: n["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"), F.array_max(places).cast("long").alias("last_word"),
        labels(phrases).alias("base_labels"), labels(notices).alias("labels"),
        F.coalesce(F.array_max(F.transform(notices, lambda n: n["containment"])), F.lit(0.0)).alias("score"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every web page from its text, the language its markup
    declares, and its host; the character models come from ``documents``."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    visible = F.regexp_replace("html", r"(?is)<script.*?</script>|<style.*?</style>|<[^>]*>|&[a-z]+;", " ")
    found = identify_languages(
        pages, fit_languages(read_documents(spark, tables_dir)), text=visible,
        declared=F.regexp_extract("html", r"""(?i)<html[^>]*?\slang\s*=\s*["']?([a-z]+)""", 1),
        host=F.lower(F.regexp_extract("url", r"^[A-Za-z]+://(?:[^/@]*@)?([^/:?#]+)", 1)))
    return found.select("page_id", "url", "language", "confidence")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_documents(spark, tables_dir), words=3, max_bits=2)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest embeddings by cosine for every 50th one."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document in one of 16 shards of near-equal size in bytes."""
    return shard_documents(read_documents(spark, tables_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return top_phrases(read_documents(spark, tables_dir))


def document_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    with open(tokenizer_file(BYTE_BPE_RANKS), "rb") as file:
        ranks = read_ranks(file.read())
    decoded = decode_documents(encode_documents(read_documents(spark, tables_dir), ranks), ranks)
    return decoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every 64-component embedding in one of 8 clusters, with the spread of
    each and a digest of its centroid."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    found = cluster_points(whole_points(vectors), k=8, rounds=10)
    return found.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
