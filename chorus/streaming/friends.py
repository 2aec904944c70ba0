"""The current state of every friendship that a stream of changes touched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.operators.graph import latest_changes
from chorus.streaming.runner import read_batches, run_stream, start_batches, write_batch

LATEST_SCHEMA = "user_a long, user_b long, last struct<changed_at: timestamp, change_id: long, action: string>"


def run_friend_changes(spark: SparkSession, changes: DataFrame, out_dir: str) -> DataFrame:
    """Take in the changes that have arrived and return the latest one of every pair so far.

    Spark's aggregation state holds the latest change of each pair, so late and
    repeated deliveries change nothing.  A replayed batch replaces its own rows.
    """
    target = f"{out_dir}/latest"
    start_batches(spark.createDataFrame([], LATEST_SCHEMA), target)
    run_stream(latest_changes(changes), f"{out_dir}/_checkpoint", lambda batch, batch_id: write_batch(batch, target, batch_id),
               output_mode="update")
    return read_batches(spark, target).groupBy("user_a", "user_b").agg(F.max("last").alias("last"))
