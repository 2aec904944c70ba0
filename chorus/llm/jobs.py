"""Jobs over a folder of tables: each reads its whole table and returns one operator's full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.llm.contamination import contained_items
from chorus.llm.hard_negatives import hard_negatives
from chorus.llm.language import identified_languages
from chorus.llm.main_text import page_texts
from chorus.llm.mixing import mixed_sources
from chorus.llm.near_duplicates import near_duplicates
from chorus.llm.quality import scored_quality
from chorus.llm.rules import checked_documents
from chorus.llm.secrets import found_secrets
from chorus.llm.shared_passages import without_shared_passages
from chorus.llm.token_alignment import aligned_tokens
from chorus.llm.toxicity import scored_toxicity
from chorus.llm.warc import archived_pages


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by links of at least 80 % of shared two-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"), shingle_words=2, percent=80)


def documents_with_test_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain at least 80 % of the five-word shingles of a benchmark item."""
    return contained_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document at least once, with small sources repeated up to four times."""
    return mixed_sources(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    return scored_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and toxic passages of every document, learnt from the labelled ones."""
    return scored_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def rule_checked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Basic text figures of every document and the verdict of the quality rules."""
    return checked_documents(_table(spark, folder, "documents"))


def documents_without_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document, without passages of 50 words or more that an earlier one has."""
    return without_shared_passages(_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, tokens and keys in every document, also inside encoded parts."""
    return found_secrets(_table(spark, folder, "documents"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return page_texts(_table(spark, folder, "pages"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page, written to a seekable archive and read back."""
    return archived_pages(_table(spark, folder, "pages"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a third of them, by the checksum of the id, teaches nothing and can test the rest."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return identified_languages(_table(spark, folder, "documents"), known=checksum % 3 != 1)


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer overlap in every document."""
    return aligned_tokens(_table(spark, folder, "documents"))


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, compared in steps of 1/256.

    Every seventh row gets the next label, so that the labels aren't simply the clusters.
    """
    rows = _table(spark, folder, "embeddings")

    def steps(x):
        scaled = 256 * x.cast("double")
        return F.when(F.abs(scaled) < 2.0**52, F.floor(scaled).cast("double")).otherwise(scaled)

    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = rows.select("vec_id", label.alias("label"), F.transform("embedding", steps).alias("embedding"))
    return hard_negatives(rows, anchors=F.col("vec_id") % 100 == 0)
