"""Running and sinking streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from threading import Thread

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chorus.sources.files import stage_done


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch to its own folder; a replay overwrites it."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_folder(root, batch_id))


def start_batches(empty: DataFrame, root: str, partition_by: list[str] | None = None) -> None:
    """Create the table of micro-batches with an empty first folder, unless it is there from an earlier run."""
    if not stage_done(empty.sparkSession, batch_folder(root, -1)):
        write_batch(empty, root, -1, partition_by)


def read_batches(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """All micro-batch folders under ``root`` as one table with a batch_id column."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(root)


def _drain(query: StreamingQuery) -> None:
    try:
        query.processAllAvailable()
    except StreamingQueryException:
        pass  # run_stream raises it from the query itself


def run_stream(
    df: DataFrame,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None] | None = None,
    output_mode: str = "append",
    trigger_interval: str | None = None,
    timeout_sec: float | None = None,
    skip_empty: bool = True,
    sink_path: str | None = None,
    state_partitions: int | None = None,
) -> None:
    """Run a stream to the end of the available input and stop.

    Without ``trigger_interval`` the query uses ``availableNow``: it processes
    everything landed so far in bounded micro-batches and ends.  With an
    interval it runs micro-batches on that cadence until the input is drained
    (or ``timeout_sec`` passes) and is then stopped.  Either way the
    checkpoint lets the next run resume where this one ended.

    ``state_partitions`` is over how many partitions a stream that keeps state
    spreads it; two per core of the cluster unless given.  The first run of a
    checkpoint decides for all later ones.
    """
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if on_batch is not None:
        def handle(batch: DataFrame, batch_id: int) -> None:
            if skip_empty and batch.isEmpty():
                return
            on_batch(batch, batch_id)
        writer = writer.foreachBatch(handle)
    elif sink_path is not None:
        writer = writer.format("parquet").option("path", sink_path)
    else:
        raise ValueError("a stream needs a batch handler or a sink path")
    if trigger_interval:
        writer = writer.trigger(processingTime=trigger_interval)
    else:
        writer = writer.trigger(availableNow=True)
    spark = df.sparkSession
    shuffled = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", state_partitions or 2 * spark.sparkContext.defaultParallelism)
    try:
        query = writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", shuffled)
    try:
        if trigger_interval:
            # On a live feed the input may never be drained, so the wait has its own end.
            drained = Thread(target=_drain, args=(query,), daemon=True)
            drained.start()
            drained.join(timeout_sec)
        else:
            query.awaitTermination(timeout_sec)
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()


def latest_batch_rows(df: DataFrame, key: list[str]) -> DataFrame:
    """Rows of the newest batch_id for each key (the batch that last touched it)."""
    newest = df.groupBy(*key).agg(F.max("batch_id").alias("_newest"))
    return (df.join(newest, key)
            .filter(F.col("batch_id") == F.col("_newest"))
            .drop("_newest"))


def publish(df: DataFrame, sink: str, batch_id: int | None = None) -> None:
    """Send a small result (rankings, messages) to the console or to an outbox table.

    ``sink`` is ``"console"`` or a folder; with a ``batch_id`` the rows go to
    that batch's own folder, so a replayed batch replaces its messages.  The
    console receives every row, one partition at a time.
    """
    if sink == "console":
        for row in df.toLocalIterator():
            print("\t".join("" if v is None else str(v) for v in row))
    elif batch_id is not None:
        write_batch(df, sink, batch_id)
    else:
        df.write.mode("append").parquet(sink)
