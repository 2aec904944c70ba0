"""Stream jobs end with the batch answer, also when the feed arrives in slices with restarts."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from chorus.plans import result_sql, streams
from chorus.sources.tables import read_table, read_table_stream
from chorus.streaming import posts as sp
from tests.conftest import assert_same_rows, duck

JOBS = [
    ("stream_sentiment", streams.stream_sentiment),
    ("entity_tag_stream", streams.entity_tag_stream),
    ("land_post_stream", streams.land_post_stream),
    ("live_topic_classification", streams.live_topic_classification),
    ("topic_mood_stream", streams.topic_mood_stream),
]


def _land(spark, root, dest, slices):
    posts = read_table(spark, root, "feed_posts").withColumn(
        "_slice", F.ntile(slices).over(Window.orderBy("ingested_at", "post_id")))
    staged = os.path.join(dest, "staged")
    for s in range(1, slices + 1):
        posts.filter(F.col("_slice") == s).drop("_slice").coalesce(1).write.parquet(f"{staged}/s{s}")
    return staged


def _arrive(staged, landing, upto):
    target = os.path.join(landing, "feed_posts.parquet")
    os.makedirs(target, exist_ok=True)
    for s in range(1, upto + 1):
        for name in os.listdir(f"{staged}/s{s}"):
            if name.endswith(".parquet") and not os.path.exists(f"{target}/s{s:03d}-{name}"):
                shutil.copyfile(f"{staged}/s{s}/{name}", f"{target}/s{s:03d}-{name}")


def test_landing_restart_is_idempotent(spark, odd, scratch):
    staged = _land(spark, odd, scratch, 5)
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    for upto in (2, 5, 5):
        _arrive(staged, landing, upto)
        got = sp.land_posts(spark, read_table_stream(spark, landing, "feed_posts", 1), out)
    assert got.count() == got.select("post_id").distinct().count()
    assert_same_rows(got, duck(odd, result_sql("land_post_stream")))


def test_entity_pairs_retract_replaced_deliveries(spark, odd, scratch):
    staged = _land(spark, odd, scratch, 4)
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    for upto in (1, 4):
        _arrive(staged, landing, upto)
        got = sp.run_post_job(spark, read_table_stream(spark, landing, "feed_posts", 1), out, sp.entity_pairs)
    assert_same_rows(got, duck(odd, result_sql("entity_tag_stream")))


def test_posts_landed_as_json_lines(spark, scratch):
    import json
    folder = os.path.join(scratch, "feed_posts.json")
    os.makedirs(folder)
    # Made-up posts for the test; the second line redelivers post 1 later.
    posts = [
        {"post_id": 1, "created_at": "2026-03-02T00:00:01Z", "ingested_at": "2026-03-02T00:00:02Z", "user_id": 7,
         "user_name": "Ann", "text": "hi #a", "lang": "en", "retweet_count": 0, "hashtags": ["a"]},
        {"post_id": 1, "created_at": "2026-03-02T00:00:01Z", "ingested_at": "2026-03-02T00:05:00Z", "user_id": 7,
         "user_name": "Ann", "text": "hi #a", "lang": "en", "retweet_count": 3, "hashtags": ["a"]},
        {"post_id": 2, "created_at": "2026-03-02T00:00:09Z", "ingested_at": "2026-03-02T00:00:10Z", "user_id": 8,
         "user_name": None, "text": "", "lang": None, "retweet_count": None, "hashtags": None},
    ]
    with open(os.path.join(folder, "part-0.json"), "w") as f:
        f.write("\n".join(json.dumps(p) for p in posts) + "\n{not json\n")
    stream = read_table_stream(spark, scratch, "feed_posts", format="json")
    got = {r.post_id: r.retweet_count for r in sp.land_posts(spark, stream, os.path.join(scratch, "out")).collect()}
    assert got == {1: 3, 2: None}
