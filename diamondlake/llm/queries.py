"""One function per query over a folder of corpus tables: ``(spark, folder) -> DataFrame``.

Tokenizer files are found in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondlake.llm import (
    byte_bpe,
    decontaminate,
    language_model,
    lexical_search,
    near_duplicates,
    nearest,
    passages,
    product_search,
    quality,
    token_files,
    url_filter,
    whitening,
)
from diamondlake.session import scratch_path

# The address rules of the crawl: verdict, host and start of the path.
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
# A document this likely to be good is kept.
QUALITY_THRESHOLD = 0.3


# Texts go to Python workers in batches of about this many bytes, unless the session says otherwise.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 8 << 20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A corpus table. Also bounds the session's batches: 10,000 long texts would fill a worker."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's byte-level BPE ids and decoded bytes."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode(table(spark, folder, "documents").select("doc_id", "text"), ranks)
    decoded = byte_bpe.decode(encoded.select("doc_id", "ids"), ranks)
    return decoded.select(
        "doc_id",
        F.expr("cast(length(ids) / 4 as long)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every row whose vec_id is divisible by 100."""
    vectors = table(spark, folder, "embeddings")
    return nearest.nearest_neighbours(vectors.where(F.col("vec_id") % 100 == 0), vectors)


def fold(column: str, folds: int) -> F.Column:
    """The fold of a document: the crc32 of its id, written as text, by the number of folds."""
    return F.pmod(F.crc32(F.col(column).cast("string")), F.lit(folds))


def quality_model(spark: SparkSession, folder: str) -> quality.QualityModel:
    """The quality model learnt from the labels outside the held-out fifth."""
    labels = table(spark, folder, "labels").where(fold("doc_id", 5) != 0)
    return quality.train(table(spark, folder, "documents"), labels)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    scored = quality.score(documents, quality_model(spark, folder))
    return scored.select(
        "doc_id",
        (fold("doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Position, size and checksum of every document in a token file written for the query."""
    path = scratch_path(spark, "tokens")
    documents = table(spark, folder, "documents")
    token_files.write_token_file(documents, path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_files.read_documents(spark, path).select(
        "doc_id", "start",
        F.expr("cast(length(ids) / 4 as long)").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or by the address models."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "score"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item and the overlap."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.benchmark_overlaps(documents, table(spark, folder, "benchmark"))
    return found.select("doc_id", F.inline("overlaps"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document, over three-word shingles at 85 percent."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), words=3, percent=85)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability by word shares and by partial matching over bytes."""
    held_out = fold("doc_id", 7) == 2
    scored = language_model.document_likelihoods(table(spark, folder, "documents"), ~held_out)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
        "score",
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-byte passages of earlier ones."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    cut = passages.remove_repeated_passages(documents)
    return cut.select(
        "doc_id", "passages.n_bytes", "passages.n_removed", "passages.n_spans",
        F.sha2("passages.kept", 256).alias("kept_sha256"),
    )


def largest_embedding_products(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty highest inner products of every row whose vec_id is divisible by 20."""
    vectors = table(spark, folder, "embeddings")
    return product_search.largest_products(vectors.where(F.col("vec_id") % 20 == 0), vectors)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The four leading whitened components of every embedding."""
    return whitening.whiten(table(spark, folder, "embeddings"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that rank highest for every benchmark item."""
    path = scratch_path(spark, "search-index")
    lexical_search.index_documents(table(spark, folder, "documents"), path)
    return lexical_search.search(spark, path, table(spark, folder, "benchmark"))
