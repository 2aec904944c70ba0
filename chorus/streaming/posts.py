"""Stream jobs over the post feed, each a batch job applied to the posts a micro-batch changed.

Every job takes the current delivery of the posts that a batch touched, turns
them into output rows, and writes these with one marker row per touched post to
the batch's own folder.  The current output of a post is
what the last batch that changed it wrote, so a post whose newer delivery no
longer qualifies (another language, no tags, neutral) loses its old rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.functions import text as tx
from chorus.operators import posts as po
from chorus.operators import sentiment as se
from chorus.session import run_dir
from chorus.sources.files import path_exists
from chorus.sources.tables import FEED_POSTS
from chorus.streaming.runner import batch_folder, latest_batch_rows, read_batches, run_stream, write_batch

MARKER = "_marker"


def _with_markers(rows: DataFrame, changed: DataFrame) -> DataFrame:
    """Output rows plus one marker row per changed post, so empty results also supersede."""
    markers = changed.select("post_id").withColumn(MARKER, F.lit(True))
    rows = rows.withColumn(MARKER, F.lit(False))
    for c in rows.columns:
        if c not in markers.columns:
            markers = markers.withColumn(c, F.lit(None).cast(rows.schema[c].dataType))
    return rows.unionByName(markers.select(*rows.columns))


def run_post_job(spark: SparkSession, posts: DataFrame, out_dir: str,
                 derive: Callable[[DataFrame], DataFrame], trigger_interval: str | None = None) -> DataFrame:
    """Run ``derive`` (changed posts -> output rows with post_id) over a post stream.

    Returns the current output: for each post, the rows of the last batch
    that changed it.
    """
    changes_dir = f"{out_dir}/changes"
    output_dir = f"{out_dir}/output"

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Stored first: what is derived from it may read it several times.
        write_batch(batch.select(*FEED_POSTS.fieldNames()), changes_dir, batch_id)
        changed = read_batches(spark, batch_folder(changes_dir, batch_id), FEED_POSTS)
        write_batch(_with_markers(derive(changed), changed), output_dir, batch_id)

    # Spark's aggregation state holds the latest delivery of every post and gives those that a batch touched.
    run_stream(po.latest_posts(posts), f"{out_dir}/_checkpoint_latest", handle, output_mode="update",
               trigger_interval=trigger_interval, skip_empty=False)
    if not _has_batches(spark, output_dir):
        empty = derive(spark.createDataFrame([], posts.schema))
        return empty
    written = read_batches(spark, output_dir)
    return (latest_batch_rows(written, ["post_id"])
            .filter(~F.col(MARKER)).drop(MARKER, "batch_id"))


def _has_batches(spark: SparkSession, folder: str) -> bool:
    return path_exists(spark, folder)


def entity_pairs(changed: DataFrame) -> DataFrame:
    """(post_id, tag, 1) for every hashtag entity of English posts; never summed."""
    english = po.filter_language(changed)
    return po.hashtag_entities(english).select("post_id", "tag", F.col("n").cast("int").alias("n"))


def sentiment_rows(word_lists: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Class of English, non-blank posts; neutral and sentence-less posts give no row."""
    def derive(changed: DataFrame) -> DataFrame:
        english = po.filter_language(changed).filter(F.length(F.trim("text")) > 0)
        scored = se.document_sentiment(english.select("post_id", "text"), word_lists)
        return (scored.filter(F.col("sentiment").isNotNull() & (F.col("sentiment") != 2))
                .select("post_id", "sentiment", "sentiment_label"))
    return derive


def mood_rows(model, word_lists: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Topic and sentiment class of English, non-blank posts with a sentence, neutral ones too."""
    def derive(changed: DataFrame) -> DataFrame:
        english = po.filter_language(changed).filter(F.length(F.trim("text")) > 0).select("post_id", "created_at", "text")
        scored = se.document_sentiment(english.select("post_id", "text"), word_lists).filter(F.col("sentiment").isNotNull())
        topics = model.predict(english.select("post_id", "text"), word_lists, "post_id")
        return (english.drop("text").join(scored.select("post_id", "sentiment"), "post_id")
                .join(topics.select("post_id", F.col("prediction").alias("topic")), "post_id"))
    return derive


def topic_moods(current: DataFrame, length: str = "30 seconds", slide: str = "5 seconds") -> DataFrame:
    """Number of posts and their mean sentiment class per window and topic."""
    return (current.groupBy(F.window("created_at", length, slide).alias("w"), "topic")
            .agg(F.count(F.lit(1)).alias("n_posts"), F.avg("sentiment").alias("sentiment"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "topic", "n_posts", "sentiment"))


def topic_rows(model, word_lists: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """English posts classified by a trained topic model: author, cleaned text, category."""
    def derive(changed: DataFrame) -> DataFrame:
        english = po.filter_language(changed).select("post_id", "user_id", "text")
        predicted = model.predict(english, word_lists, "post_id")
        return english.join(predicted, "post_id").select(
            "post_id", "user_id", tx.clean_post_text("text").alias("clean_text"),
            F.col("prediction").alias("category"), tx.category_id("prediction").alias("category_id"))
    return derive


def land_posts(spark: SparkSession, posts: DataFrame, out_dir: str, trigger_interval: str | None = None) -> DataFrame:
    """Upsert a post stream into a target with one current row per post.

    When the available input is drained, the target table is written anew.
    Rerunning over the same input, or restarting after a stop, gives the same
    target.
    """
    current = run_post_job(spark, posts, out_dir, lambda changed: changed, trigger_interval)
    target = f"{run_dir(spark, 'land_posts')}/target"
    current.select(*FEED_POSTS.fieldNames()).write.parquet(target)
    return spark.read.parquet(target)
