"""The trending stream must end with the batch answer, also across a restart."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from chorus.plans import feed, result_sql
from chorus.sources.tables import read_table, read_table_stream
from chorus.streaming.trends import current_messages, run_trending
from tests.conftest import assert_same_rows, duck


def _land_in_slices(spark, root, dest, slices):
    """Land the feed as several files in ingestion order, like arriving deliveries."""
    posts = read_table(spark, root, "feed_posts").withColumn(
        "_slice", F.ntile(slices).over(__import__("pyspark.sql").sql.Window.orderBy("ingested_at")))
    paths = []
    for s in range(1, slices + 1):
        path = os.path.join(dest, "feed_posts.parquet", f"slice={s:03d}")
        posts.filter(F.col("_slice") == s).drop("_slice").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_stream_counts_equal_batch_counts(spark, odd):
    got = feed.windowed_tag_counts_stream(spark, odd)
    assert_same_rows(got, duck(odd, result_sql("windowed_tag_counts")))


def test_a_late_row_still_counts(spark, scratch):
    import datetime as dt

    from chorus.sources.tables import FEED_POSTS
    base = dt.datetime(2026, 3, 2, 12, 0, 0)

    def post(pid, created_s, ingested_s, text):
        # Made-up posts for the test.
        return (pid, base + dt.timedelta(seconds=created_s), base + dt.timedelta(seconds=ingested_s), 1, "a",
                text, "en", 0, [])

    landing = os.path.join(scratch, "landing", "feed_posts.parquet")
    first = [post(1, 3600, 3601, "#x"), post(2, 3602, 3603, "#y #x")]
    late = [post(3, 10, 7200, "#x")]          # written an hour before it lands
    os.makedirs(landing)

    def land(rows, name):
        staged = os.path.join(scratch, "staged", name)
        spark.createDataFrame(rows, FEED_POSTS).coalesce(1).write.parquet(staged)
        for f in os.listdir(staged):
            if f.endswith(".parquet"):
                shutil.copyfile(os.path.join(staged, f), os.path.join(landing, f"{name}-{f}"))

    land(first, "a")
    out = os.path.join(scratch, "out")
    run_trending(spark, read_table_stream(spark, os.path.join(scratch, "landing"), "feed_posts"), out)
    land(late, "b")
    got = run_trending(spark, read_table_stream(spark, os.path.join(scratch, "landing"), "feed_posts"), out)
    early = got.filter(F.col("window_start") < F.lit(base + dt.timedelta(seconds=60))).collect()
    assert len(early) == 6 and all(r.tag == "#x" and r.n == 1 for r in early)
    # Posts at 3600 s and 3602 s share their six windows.
    assert got.filter(F.col("tag") == "#x").count() == 6 + 6


def _replaced_delivery(spark, scratch):
    """A post that lands again in a second run, with other tags and another time of writing; returns its stream's folder."""
    import datetime as dt

    from chorus.sources.tables import FEED_POSTS
    at = dt.datetime(2026, 3, 2, 12, 0, 0)
    hour = dt.timedelta(hours=1)
    # Made-up posts for the test.
    runs = [[(1, at, at, 1, "a", "#x #x #y", "en", 0, []), (2, at, at, 2, "b", "#x", "en", 0, [])],
            [(1, at + hour, at + hour, 1, "a", "#y", "en", 0, []), (2, at, at, 2, "b", "#x", "en", 0, [])]]
    for rows in runs:
        spark.createDataFrame(rows, FEED_POSTS).coalesce(1).write.mode("append").parquet(f"{scratch}/landing/feed_posts.parquet")
        run_trending(spark, read_table_stream(spark, f"{scratch}/landing", "feed_posts"), f"{scratch}/out")
    return f"{scratch}/out"


def test_a_replaced_delivery_is_taken_back_from_the_counts(spark, scratch):
    from chorus.streaming.trends import current_counts
    out = _replaced_delivery(spark, scratch)
    counts = current_counts(spark, out)
    assert {(r.tag, r.n) for r in counts.groupBy("tag").agg(F.sum("n").alias("n")).collect()} == {("#x", 6), ("#y", 6)}
    # Spark's own aggregation keeps the posts, so none is handed to Python.
    kept = spark.read.format("state-metadata").load(f"{out}/_checkpoint_posts")
    assert {row.operatorName for row in kept.collect()} == {"stateStoreSave"}


def test_a_replaced_delivery_is_taken_back_from_rankings_and_messages(spark, scratch):
    from chorus.streaming.trends import current_rankings
    out = _replaced_delivery(spark, scratch)
    ranked = sorted((r.rank, r.tag, r.n) for r in current_rankings(spark, f"{out}/rankings").collect())
    assert ranked == [(1, "#x", 1)] * 6 + [(1, "#y", 1)] * 6
    assert sorted(r.message for r in current_messages(spark, out).collect()) == ["(1,#x)"] * 6 + ["(1,#y)"] * 6
