"""Stream jobs over the landed tables, each run to the end of the available input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chorus.operators import vision as vi
from chorus.plans import images as image_jobs
from chorus.plans.topics import trained_topic_model
from chorus.session import run_dir, work_dir
from chorus.sources.tables import read_table, read_table_stream
from chorus.streaming import posts as sp
from chorus.streaming.images import run_image_classes

SENTIMENT_TRIGGER = "2 seconds"


def stream_sentiment(spark: SparkSession, root: str, trigger_interval: str | None = SENTIMENT_TRIGGER) -> DataFrame:
    """Sentiment class of every English, non-empty post as it arrives; neutral gives no row."""
    posts = read_table_stream(spark, root, "feed_posts")
    derive = sp.sentiment_rows(read_table(spark, root, "word_lists"))
    return sp.run_post_job(spark, posts, work_dir(spark, "stream_sentiment", root), derive, trigger_interval)


def entity_tag_stream(spark: SparkSession, root: str) -> DataFrame:
    """(tag, 1) pairs from hashtag entities of English posts, written batch by batch."""
    posts = read_table_stream(spark, root, "feed_posts")
    return sp.run_post_job(spark, posts, work_dir(spark, "entity_tag_stream", root), sp.entity_pairs)


def land_post_stream(spark: SparkSession, root: str) -> DataFrame:
    """The raw feed landed as one current row per post."""
    posts = read_table_stream(spark, root, "feed_posts")
    return sp.land_posts(spark, posts, work_dir(spark, "land_post_stream", root))


def live_topic_classification(spark: SparkSession, root: str) -> DataFrame:
    """Arriving English posts classified with the saved topic model into a categorized-posts table."""
    model = trained_topic_model(spark, root)
    posts = read_table_stream(spark, root, "feed_posts")
    derive = sp.topic_rows(model, read_table(spark, root, "word_lists"))
    return sp.run_post_job(spark, posts, work_dir(spark, "live_topic_classification", root), derive)


def topic_mood_stream(spark: SparkSession, root: str) -> DataFrame:
    """Number and mean sentiment of English posts per topic in every 30-second window, kept up by a stream.

    The table of windows is written anew when the available input is drained.
    """
    model = trained_topic_model(spark, root)
    posts = read_table_stream(spark, root, "feed_posts")
    derive = sp.mood_rows(model, read_table(spark, root, "word_lists"))
    current = sp.run_post_job(spark, posts, work_dir(spark, "topic_mood_stream", root), derive)
    target = f"{run_dir(spark, 'topic_mood_stream')}/windows"
    sp.topic_moods(current).write.parquet(target)
    return spark.read.parquet(target)


def stream_image_classes(spark: SparkSession, root: str) -> DataFrame:
    """Each arriving image classified with the saved codebook and image classifier."""
    centres = vi.codebook_array(image_jobs.visual_codebook(spark, root))
    model = image_jobs.image_classifier(spark, root)
    images = read_table_stream(spark, root, "image_files")
    return run_image_classes(spark, images, read_table(spark, root, "image_descriptors"), centres, model,
                             work_dir(spark, "stream_image_classes", root))
