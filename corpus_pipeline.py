"""Prepares the table ``documents`` for training a language model, stage by stage.

Each stage reads all that the one before it kept. Every stage but the last returns documents with
their own columns; the last returns the pieces of packed training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.exact_dedup import drop_duplicates
from strata.llm.jobs import tokenizer_file
from strata.llm.near_dedup import drop_near_duplicates
from strata.llm.packing import pack_documents
from strata.llm.quality_rules import keep_good
from strata.llm.substring_dedup import remove_repeated_passages
from strata.sources.workspace import new_workspace


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return keep_good(docs, lang="lang")


def exact(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the first document of each group of equal texts."""
    return drop_duplicates(docs)


def near(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle=5, percent=80)


def passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages that an earlier document holds; a document keeps what is its own."""
    cut = remove_repeated_passages(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("quality rules", quality),
    ("exact dedup", exact),
    ("near dedup", near),
    ("substring dedup", passages),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to ``<tables_dir>/documents.parquet``; each result is written as a table
    to the shared folder and read again by the next stage."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    root = new_workspace(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        out = stage(spark, docs, tables_dir)
        out.write.parquet(f"{root}/{k}")
        docs = spark.read.schema(out.schema).parquet(f"{root}/{k}")
    return docs
