"""Trending hashtags as a continuously updated stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chorus.operators import trends as tr
from chorus.streaming.changes import hour_slot, run_tag_changes
from chorus.streaming.runner import (
    latest_batch_rows,
    read_batches,
    run_stream,
    start_batches,
    write_batch,
)

COUNT_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("tag", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("hour_slot", T.LongType()),
])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("message", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])

RANKING_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("tag", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])


def run_trending(
    spark: SparkSession,
    posts: DataFrame,
    out_dir: str,
    k: int = 5,
    length: str = "30 seconds",
    slide: str = "5 seconds",
    trigger_interval: str | None = None,
) -> DataFrame:
    """Maintain per-window tag counts and publish every touched window's top k.

    A first stream keeps the current delivery of every post and writes its tags,
    and those of a replaced delivery to take them back.  A second one counts
    them per window and tag.  Both keep their state in Spark's state store.  The
    counts that a batch changed are appended to a table; the windows it touched
    are ranked and their rankings appended to another, with an empty marker for
    a window left without tags.  The current ranking of a window is the one
    written by the last batch that touched it.  Late rows need no watermark:
    they change their windows whenever they arrive.
    """
    counts_dir = f"{out_dir}/counts"
    rankings_dir = f"{out_dir}/rankings"
    outbox_dir = f"{out_dir}/outbox"
    start_batches(spark.createDataFrame([], COUNT_SCHEMA).drop("batch_id"), counts_dir, partition_by=["hour_slot"])
    start_batches(spark.createDataFrame([], RANKING_SCHEMA).drop("batch_id"), rankings_dir)
    start_batches(spark.createDataFrame([], MESSAGE_SCHEMA).drop("batch_id"), outbox_dir)

    def publish(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select("w.start", "w.end", "tag", "n").toDF("window_start", "window_end", "tag", "n")
        # Clustered by hour for few files; AQE still splits a burst hour over several tasks.
        write_batch(changed.withColumn("hour_slot", hour_slot("window_start")).hint("rebalance", "hour_slot"),
                    counts_dir, batch_id, partition_by=["hour_slot"])
        counts = read_batches(spark, counts_dir, COUNT_SCHEMA).filter(F.col("batch_id") <= batch_id)
        touched = counts.filter(F.col("batch_id") == batch_id).select("hour_slot", "window_start", "window_end").distinct()
        # The counts are split by hour, so Spark prunes them to the touched hours at run time.
        known = counts.join(touched.select("hour_slot", "window_start"), ["hour_slot", "window_start"], "left_semi")
        ranked = tr.top_tags(_current(known), k).persist()
        emptied = (touched.drop("hour_slot").join(ranked.select("window_start"), "window_start", "left_anti")
                   .select("window_start", "window_end", F.lit(None).cast("int").alias("rank"),
                           F.lit(None).cast("string").alias("tag"), F.lit(None).cast("long").alias("n")))
        write_batch(ranked.unionByName(emptied), rankings_dir, batch_id)
        ranked.unpersist()
        # Each touched window's message goes to the outbox; an emptied window
        # gets a NULL message, which withdraws the one sent before.
        published = read_batches(spark, rankings_dir, RANKING_SCHEMA).filter(F.col("batch_id") == batch_id)
        messages = tr.ranking_messages(published.filter(F.col("rank").isNotNull()))
        withdrawn = (published.filter(F.col("rank").isNull())
                     .select("window_start", F.lit(None).cast("string").alias("message")))
        write_batch(messages.unionByName(withdrawn), outbox_dir, batch_id)

    tags = run_tag_changes(spark, posts, out_dir, trigger_interval)
    counted = tags.groupBy(F.window("created_at", length, slide).alias("w"), "tag").agg(F.sum("sign").alias("n"))
    run_stream(counted, f"{out_dir}/_checkpoint_counts", publish, output_mode="update", trigger_interval=trigger_interval,
               skip_empty=False)
    return current_rankings(spark, rankings_dir)


def _current(counts: DataFrame) -> DataFrame:
    """The last written count of every window and tag, zeros left out."""
    last = counts.groupBy("window_start", "window_end", "tag").agg(F.max_by("n", "batch_id").alias("n"))
    return last.filter(F.col("n") > 0)


def current_messages(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest message of every window that still has tags."""
    sent = read_batches(spark, f"{out_dir}/outbox", MESSAGE_SCHEMA)
    return (latest_batch_rows(sent, ["window_start"]).filter(F.col("message").isNotNull())
            .select("window_start", "message"))


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current count of every (window, tag) the stream has seen, zeros left out."""
    return _current(read_batches(spark, f"{out_dir}/counts", COUNT_SCHEMA))


def current_rankings(spark: SparkSession, rankings_dir: str) -> DataFrame:
    """The published ranking of every window, as of the last batch touching it."""
    published = read_batches(spark, rankings_dir, RANKING_SCHEMA)
    return (latest_batch_rows(published, ["window_start"])
            .filter(F.col("rank").isNotNull())
            .select("window_start", "window_end", "rank", "tag", "n"))
