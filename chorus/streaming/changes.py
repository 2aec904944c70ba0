"""The hashtags that a stream of post deliveries adds and takes back.

A post can arrive again with other content, and the latest-ingested delivery is
the one that counts.  Spark's aggregation state keeps that delivery per post; the
tags it adds, and those of the delivery it replaces, are appended to a table with
the sign 1 or -1, so that sums over the table always count current deliveries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.functions import text as tx
from chorus.operators import posts as po
from chorus.streaming.runner import batch_folder, read_batches, run_stream, start_batches, write_batch

SIGNED_SCHEMA = "post_id long, created_at timestamp, tag string, sign long, batch_id long, hour_slot long"


def hour_slot(time: str | Column) -> Column:
    """Hours since the epoch: tables of tags and counts are split by it."""
    return F.floor(F.unix_seconds(F.col(time) if isinstance(time, str) else time) / 3600).cast("long")


def run_tag_changes(spark: SparkSession, posts: DataFrame, out_dir: str, trigger_interval: str | None = None) -> DataFrame:
    """Take in the deliveries that have arrived and return the table of signed tags as a stream."""
    arrived, target = f"{out_dir}/arrived", f"{out_dir}/tags"
    start_batches(spark.createDataFrame([], SIGNED_SCHEMA).drop("batch_id"), target, partition_by=["hour_slot"])

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Stored first, as it is read several times.
        write_batch(batch.withColumn("tags", tx.text_hashtags("text")).drop("text"), arrived, batch_id)
        touched = spark.read.parquet(batch_folder(arrived, batch_id))
        again = touched.filter("deliveries > 1")
        now = touched.select("post_id", "created_at", F.explode("tags").alias("tag"), F.lit(1).alias("sign"))
        # What the posts had before lies in the hours that their deliveries name.
        hours = again.agg(F.min(hour_slot("earliest")), F.max(hour_slot("latest"))).first()
        if batch_id and hours[0] is not None:
            earlier = read_batches(spark, target, SIGNED_SCHEMA).filter(
                (F.col("batch_id") < batch_id) & F.col("hour_slot").between(*hours))
            before = earlier.join(again.select("post_id"), "post_id", "left_semi")
            now = now.unionByName(before.select("post_id", "created_at", "tag", (-F.col("sign")).alias("sign")))
        changed = now.groupBy("post_id", "created_at", "tag").agg(F.sum("sign").alias("sign")).filter("sign <> 0")
        write_batch(changed.withColumn("hour_slot", hour_slot("created_at")).hint("rebalance", "hour_slot"),
                    target, batch_id, partition_by=["hour_slot"])

    current = po.latest_posts(posts, ["created_at", "text"], totals=[
        ("deliveries", F.count(F.lit(1))), ("earliest", F.min("created_at")), ("latest", F.max("created_at"))])
    run_stream(current, f"{out_dir}/_checkpoint_posts", publish, output_mode="update", trigger_interval=trigger_interval,
               skip_empty=False)
    return spark.readStream.schema(SIGNED_SCHEMA).parquet(target)
