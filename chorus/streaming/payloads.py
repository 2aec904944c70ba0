"""Decoding a stream of base64 payload lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from chorus.operators.payloads import decode_payloads
from chorus.streaming.runner import read_batches, run_stream, write_batch

LINE_SCHEMA = T.StructType([
    T.StructField("image_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("value", T.StringType()),
])


def run_decode_stream(spark: SparkSession, lines_dir: str, out_dir: str) -> DataFrame:
    """Decode landed payload lines batch by batch; lines that are not base64 are dropped."""
    lines = spark.readStream.schema(LINE_SCHEMA).parquet(lines_dir)
    decoded_dir = f"{out_dir}/decoded"

    def decode(batch: DataFrame, batch_id: int) -> None:
        write_batch(decode_payloads(batch).select("image_id", "kind", "content"), decoded_dir, batch_id)

    run_stream(lines, f"{out_dir}/_checkpoint", decode)
    return read_batches(spark, decoded_dir).select("image_id", "kind", "content")
