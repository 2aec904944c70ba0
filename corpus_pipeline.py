"""From raw documents to a training mix, in stages that are each written and read again.

Quality filter, removal of shared passages, near-duplicate removal, removal of
documents with benchmark items, and mixing of the sources.  Every stage takes
and returns documents; the last one returns them as often as they are used.

Documents need ``doc_id``, ``text`` and ``source``; other columns stay as they
are, whatever their names.  A document without an id passes every stage that
compares documents.  One with a null or blank text has no copies, passages or
test items, and only the quality model decides on it.  Rows that share an id are
judged together where documents are compared.  Without documents, every stage
returns none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.llm.contamination import without_test_items
from chorus.llm.mixing import mixed_sources
from chorus.llm.near_duplicates import near_duplicates
from chorus.llm.quality import good_documents
from chorus.llm.shared_passages import without_shared_passages
from chorus.llm.stage import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model accepts."""
    return good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def cut_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; a document of which nothing is left goes.

    ``n_chars``, where documents have it, follows the text.
    """
    counted = "_deleted_lines"
    kept = docs.withColumnRenamed("n_deleted_lines", counted)
    cut = without_shared_passages(kept)
    changed = F.col("n_deleted_lines") > 0
    cut = cut.where(~changed | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return cut.drop("n_deleted_lines").withColumnRenamed(counted, "n_deleted_lines").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group linked by at least 80 % of shared two-word shingles."""
    groups = near_duplicates(docs, shingle_words=2, percent=80)
    dropped = groups.where("not kept").select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["_dropped"], "left_anti")


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return without_test_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once, small sources up to four times, with the order to read them in.

    ``epoch`` and ``position`` are added; columns of these names are replaced.
    """
    docs = docs.drop("epoch", "position")
    uses = mixed_sources(docs).select(F.col("doc_id").alias("_used"), "epoch", "position").dropDuplicates(["_used", "epoch"])
    return docs.join(uses, docs["doc_id"].eqNullSafe(uses["_used"])).drop("_used")


STAGES = [
    ("quality filter", keep_good),
    ("shared passages", cut_shared_passages),
    ("near duplicates", keep_one_of_each),
    ("benchmark items", drop_benchmark_items),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
