"""Sliding-window hashtag counts, per-window top-k and ranking messages.

The same functions serve a batch table and a streaming DataFrame: windows are
event-time ``[start, start + length)`` intervals whose starts are multiples of
the slide since the Unix epoch, so each occurrence falls in length/slide
windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def windowed_tag_counts(tags: DataFrame, length: str = "30 seconds", slide: str = "5 seconds",
                        time_col: str = "created_at") -> DataFrame:
    """Occurrences of every tag in every window; only non-zero counts exist.

    One aggregation: Spark expands each row into its windows and combines the
    (window, tag) counts map-side before the shuffle, so the shuffle carries
    at most one row per window and tag per input partition.
    """
    return (tags.groupBy(F.window(time_col, length, slide).alias("w"), "tag")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "tag", "n"))


def top_tags(counts: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent tags of each window; ties by tag in code-point order.

    ``row_number() <= k`` is planned as a window group limit, which keeps only
    k rows per window on each partition before the shuffle.
    """
    order = Window.partitionBy("window_start").orderBy(F.col("n").desc(), F.col("tag").asc())
    return (counts.withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k)
            .select("window_start", "window_end", "rank", "tag", "n"))


def ranking_messages(ranked: DataFrame) -> DataFrame:
    """One message per window: its '(n,tag)' lines in rank order, joined by newlines."""
    line = F.format_string("(%d,%s)", F.col("n"), F.col("tag"))
    lines = F.array_sort(F.collect_list(F.struct(F.col("rank"), line.alias("line"))))
    return (ranked.groupBy("window_start")
            .agg(F.array_join(F.transform(lines, lambda s: s["line"]), "\n").alias("message")))
