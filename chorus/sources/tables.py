"""Declared schemas and readers for the landed social-content tables.

Every job reads with an explicit schema: a file whose columns drift fails at
read time instead of producing silently wrong joins downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("hashtags", T.ArrayType(T.StringType())),
])

TRACK_CATALOG = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
    T.StructField("artist", T.StringType()),
    T.StructField("release_year", T.IntegerType()),
])

TRACK_RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("ts_epoch", T.LongType()),
    T.StructField("source", T.StringType()),
])

FRIEND_LISTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("friends", T.ArrayType(T.LongType())),
])

TOPIC_CORPUS = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("text", T.StringType()),
])

CATEGORIZED_POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("category_id", T.IntegerType()),
])

WORD_LISTS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("list", T.StringType()),
    T.StructField("score", T.IntegerType()),
])

MEDIA_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("query_tag", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

IMAGE_FILES = T.StructType([
    T.StructField("image_id", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("content", T.BinaryType()),
])

IMAGE_DESCRIPTORS = T.StructType([
    T.StructField("desc_id", T.LongType()),
    T.StructField("image_id", T.LongType()),
    T.StructField("x", T.FloatType()),
    T.StructField("y", T.FloatType()),
    T.StructField("vec", T.ArrayType(T.FloatType())),
])

MATRIX_ENTRIES = T.StructType([
    T.StructField("matrix", T.StringType()),
    T.StructField("i", T.LongType()),
    T.StructField("j", T.LongType()),
    T.StructField("v", T.DoubleType()),
])

FEATURE_ROWS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("f1", T.DoubleType()),
    T.StructField("f2", T.DoubleType()),
    T.StructField("f3", T.DoubleType()),
    T.StructField("f4", T.DoubleType()),
    T.StructField("outcome", T.StringType()),
])

EXPORT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

PHOTO_FILES = T.StructType([
    T.StructField("photo_id", T.LongType()),
    T.StructField("link", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])

FRIEND_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("friend_id", T.LongType()),
    T.StructField("action", T.StringType()),
])

SCHEMAS = {
    "feed_posts": FEED_POSTS,
    "track_catalog": TRACK_CATALOG,
    "track_ratings": TRACK_RATINGS,
    "friend_lists": FRIEND_LISTS,
    "topic_corpus": TOPIC_CORPUS,
    "categorized_posts": CATEGORIZED_POSTS,
    "word_lists": WORD_LISTS,
    "media_responses": MEDIA_RESPONSES,
    "image_files": IMAGE_FILES,
    "image_descriptors": IMAGE_DESCRIPTORS,
    "matrix_entries": MATRIX_ENTRIES,
    "feature_rows": FEATURE_ROWS,
    "export_lines": EXPORT_LINES,
    "photo_files": PHOTO_FILES,
    "friend_changes": FRIEND_CHANGES,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None,
                      format: str = "parquet") -> DataFrame:
    """Read one landed table as a stream of arriving files, with its declared schema.

    ``root`` may hold the table as a single file (``name.parquet``) or as a
    folder of files landed over time; new files become new micro-batches.
    With ``format="json"`` the table is a folder ``name.json`` of JSON-lines
    files (timestamps as ISO-8601 text); records that do not fit the schema
    are dropped rather than guessed at.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("basePath", root)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if format == "json":
        return reader.option("mode", "DROPMALFORMED").json(f"{root.rstrip('/')}/{name}.jso[n]")
    # A glob keeps the file source happy whether the table is a file or a folder.
    return reader.parquet(f"{root.rstrip('/')}/{name}.parque[t]")
