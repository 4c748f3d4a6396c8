"""Prepares a document corpus for language model training, stage by stage.

``run(spark, folder)`` applies the stages to the ``documents`` table of a folder that also
holds ``labels`` and ``benchmark``. Every stage but the last returns the columns of
``documents``; each result is stored and read back before the next stage starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondlake.llm import byte_bpe, decontaminate, near_duplicates, passages, quality, queries
from diamondlake.session import cut_lineage

# Passages this long (in bytes) are kept only in the first document that has them. Any passage
# of over 50 words is: 51 words of one letter and the spaces between them take 101 bytes.
PASSAGE_BYTES = 101


def free_name(docs: DataFrame, name: str) -> str:
    """A column name that the documents do not have yet."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    labels = queries.table(spark, folder, "labels").where(queries.fold("doc_id", 5) != 0)
    output = free_name(docs, "score")
    scored = quality.score(docs, quality.train(docs, labels), output=output)
    return scored.where(F.col(output) >= queries.QUALITY_THRESHOLD).drop(output)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate component."""
    found = near_duplicates.near_duplicates(docs)
    return docs.join(found.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages out of all documents but the first that has them."""
    output = free_name(docs, "cut")
    cut = passages.remove_repeated_passages(
        docs, length=PASSAGE_BYTES, output=output, whole_characters=True
    )
    changed = F.col(f"{output}.n_removed") > 0
    text = F.when(changed, F.col(f"{output}.kept").cast("string")).otherwise(F.col("text"))
    columns = {"text": text, "n_chars": F.when(changed, F.length(text)).otherwise(F.col("n_chars"))}
    return cut.select(*[columns.get(name, F.col(name)).alias(name) for name in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    benchmark = queries.table(spark, folder, "benchmark")
    output = free_name(docs, "leaks")
    found = decontaminate.benchmark_overlaps(docs, benchmark, output=output)
    return found.where(F.size(output) == 0).drop(output)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the remaining texts as packed byte-level BPE ids."""
    encoded = byte_bpe.encode(docs, queries.tokenizer_file("byte_bpe_50k.tiktoken"))
    return encoded.select(
        "doc_id", "lang", "source", F.expr("cast(length(ids) / 4 as long)").alias("n_tokens"), "ids"
    )


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = queries.table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder))
    return docs
