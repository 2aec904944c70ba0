"""Hand-worked cases: hashtags, sliding windows and the longest-sentence rule."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from chorus.operators import posts as po
from chorus.operators import sentiment as se
from chorus.operators import trends as tr


def test_hashtags_kept_exactly(spark):
    df = spark.createDataFrame([(1, dt.datetime(2026, 1, 1), "go #a #A #a, # x#b #a")],
                               "post_id long, created_at timestamp, text string")
    got = Counter(r.tag for r in po.hashtag_occurrences(df).collect())
    assert got == Counter({"#a": 2, "#A": 1, "#a,": 1, "#": 1})


def test_one_tag_falls_in_six_windows(spark):
    at = dt.datetime(2026, 1, 1, 0, 0, 30)
    df = spark.createDataFrame([(1, at, "#t")], "post_id long, created_at timestamp, text string")
    counts = tr.windowed_tag_counts(po.hashtag_occurrences(df)).collect()
    starts = sorted((r.window_start - dt.datetime(2026, 1, 1)).seconds for r in counts)
    assert starts == [5, 10, 15, 20, 25, 30] and all(r.n == 1 for r in counts)


def test_longest_sentence_decides_and_the_first_wins_a_tie(spark):
    # Invented lexicon and text: sentences of (length, class) (5, 0), (9, 3), (9, 1).
    words = spark.createDataFrame([("zzz", "opinion", -2), ("up", "opinion", 1), ("dn", "opinion", -1)],
                                  "word string, list string, score int")
    text = "zzz z. up abcdef. dn abcdef."
    doc = spark.createDataFrame([(1, text)], "post_id long, text string")
    sentences = se.sentence_sentiment(doc, words).orderBy("position").collect()
    assert [(r.length, r.sentiment) for r in sentences] == [(5, 0), (9, 3), (9, 1)]
    scored = se.document_sentiment(doc, words).select("sentiment", (F.col("sentiment") + 1.0).alias("rating"))
    row = scored.first()
    assert (row.sentiment, row.rating) == (3, 4.0)
