"""Ready-made corpus jobs over a folder of tables: ``documents`` and ``pages``.

Each job is a function ``(spark, tables_dir) -> DataFrame`` that runs one operator of this package
over a whole table, with whole texts. Vocabulary files are taken from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.byte_bpe import encode_documents
from strata.llm.exact_dedup import exact_duplicates
from strata.llm.language_id import held_out, predict_languages, train_on_documents
from strata.llm.line_dedup import remove_repeated_lines
from strata.llm.near_dedup import near_duplicates
from strata.llm.packing import pack_documents
from strata.llm.quality_rules import with_quality
from strata.llm.source_audit import audit_sources
from strata.llm.substring_dedup import remove_repeated_passages
from strata.llm.subword_lm import score_documents
from strata.llm.token_alignment import align_documents
from strata.llm.url_filter import UrlRule, judge_urls, page_links
from strata.llm.warc import read_archives, write_archives
from strata.sources.workspace import new_workspace

#: Sites and sections of the crawl to take or leave.
URL_RULES = [
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_duplicates(_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model learnt from the labelled ones not held out."""
    docs = _table(spark, tables_dir, "documents")
    out = predict_languages(docs, train_on_documents(docs))
    return out.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "accepted")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records of web archives written from all pages and read back."""
    path = f"{new_workspace(spark, 'archives')}/warc"
    write_archives(_table(spark, tables_dir, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of every document and a digest of the words that are left of it."""
    docs = remove_repeated_passages(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return docs.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's url is allowed or blocked."""
    pages = _table(spark, tables_dir, "pages")
    return judge_urls(pages, page_links(pages), URL_RULES)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one already holds."""
    return remove_repeated_lines(_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "n_lines", "n_removed", "text")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level token counts and digests of every document's ids and of what they decode to."""
    return encode_documents(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"), with_ids=False)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality features of every document and the rules' verdict."""
    docs = with_quality(_table(spark, tables_dir, "documents").select("doc_id", "text", "lang"), lang="lang")
    first = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return docs.select("doc_id", *(f"quality.{x}" for x in first), "quality.n_lines", "quality.n_stop_words", "quality.n_exclaims")


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates(_table(spark, tables_dir, "documents"), shingle=4, percent=80)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of 2048 tokens."""
    return pack_documents(_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document's text is, by a model learnt from six in seven of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    out = score_documents(_table(spark, tables_dir, "documents"), ~held_out, tokenizer_file("piece_bpe_32k.model"))
    return out.withColumn("held_out", ~F.col("train")).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def token_correspondence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document's byte-level tokens line up with its tokens of the piece vocabulary."""
    return align_documents(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that tell each one."""
    return audit_sources(_table(spark, tables_dir, "documents"))
