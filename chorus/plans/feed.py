"""Jobs over the post feed: filters, hashtags, trends and text cleaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.functions import text as tx
from chorus.operators import posts as po
from chorus.operators import trends as tr
from chorus.session import work_dir
from chorus.sources.tables import read_table, read_table_stream
from chorus.streaming import trends as st

DEFAULT_KEYWORDS = ("music", "vote")


def _posts(spark: SparkSession, root: str, columns: Sequence[str]) -> DataFrame:
    return po.latest_posts(read_table(spark, root, "feed_posts"), columns)


def english_posts(spark: SparkSession, root: str, lang: str = "en") -> DataFrame:
    """Posts written in ``lang`` (exact code match), one row per post."""
    posts = _posts(spark, root, ["post_id", "lang", "text"])
    return po.filter_language(posts, lang).select("post_id", "text")


def retweeted_posts(spark: SparkSession, root: str) -> DataFrame:
    """Posts whose current delivery has been retweeted at least once."""
    posts = _posts(spark, root, ["post_id", "retweet_count"])
    return po.filter_retweeted(posts).select("post_id", "retweet_count")


def non_empty_texts(spark: SparkSession, root: str) -> DataFrame:
    """Text of every post whose text is not the empty string."""
    posts = _posts(spark, root, ["post_id", "text"])
    return po.non_empty_text(posts).select("post_id", "text")


def keyword_posts(spark: SparkSession, root: str, terms: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Posts mentioning any tracked keyword, ignoring case."""
    posts = _posts(spark, root, ["post_id", "text"])
    return po.track_keywords(posts, terms).select("post_id", "text")


def hashtag_occurrences(spark: SparkSession, root: str) -> DataFrame:
    """Every '#' token of every post, exactly as written, in text order."""
    posts = _posts(spark, root, ["post_id", "created_at", "text"])
    return po.hashtag_occurrences(posts).select("post_id", "created_at", "tag")


def tag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Unwindowed occurrence count of every hashtag."""
    posts = _posts(spark, root, ["post_id", "created_at", "text"])
    return po.tag_counts(po.hashtag_occurrences(posts))


def windowed_tag_counts(spark: SparkSession, root: str, length: str = "30 seconds",
                        slide: str = "5 seconds") -> DataFrame:
    """Occurrences of every hashtag in every sliding window over the whole feed."""
    posts = _posts(spark, root, ["post_id", "created_at", "text"])
    return tr.windowed_tag_counts(po.hashtag_occurrences(posts), length, slide)


def trending_hashtags_batch(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Top-k hashtags of every window, computed over the table at rest."""
    return tr.top_tags(windowed_tag_counts(spark, root), k)


def trending_hashtags(spark: SparkSession, root: str, k: int = 5,
                      trigger_interval: str | None = None) -> DataFrame:
    """Top-k hashtags of every window, maintained by a stream over the feed.

    The stream reads ``feed_posts`` as it lands, keeps its state in a
    checkpoint under the shared folder, and publishes each touched window's
    ranking; the result is the current published ranking of every window.
    """
    posts = read_table_stream(spark, root, "feed_posts")
    out_dir = work_dir(spark, "trending_hashtags", root, k)
    return st.run_trending(spark, posts, out_dir, k=k, trigger_interval=trigger_interval)


def windowed_tag_counts_stream(spark: SparkSession, root: str, trigger_interval: str | None = None) -> DataFrame:
    """The per-window tag counts the trending stream maintains, as of the end of the available input.

    Shares its state with ``trending_hashtags``: running either one brings
    both up to date.
    """
    posts = read_table_stream(spark, root, "feed_posts")
    out_dir = work_dir(spark, "trending_hashtags", root, 5)
    st.run_trending(spark, posts, out_dir, trigger_interval=trigger_interval)
    return st.current_counts(spark, out_dir)


def ranking_messages(spark: SparkSession, root: str, trigger_interval: str | None = None) -> DataFrame:
    """One '(count,tag)' message per trending window, as the trending stream publishes them.

    The stream writes each touched window's message to its outbox table on
    every micro-batch; the result is the latest message of every window.
    Shares its state with ``trending_hashtags``.
    """
    posts = read_table_stream(spark, root, "feed_posts")
    out_dir = work_dir(spark, "trending_hashtags", root, 5)
    st.run_trending(spark, posts, out_dir, trigger_interval=trigger_interval)
    return st.current_messages(spark, out_dir)


def cleaned_post_text(spark: SparkSession, root: str) -> DataFrame:
    """Post text and author name reduced to lowercase letters."""
    posts = _posts(spark, root, ["post_id", "text", "user_name"])
    return po.cleaned_text(posts)


def author_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Alphabet position of the first letter of each post's cleaned author name."""
    posts = _posts(spark, root, ["post_id", "user_id", "user_name"])
    return po.author_buckets(posts)


def catalog_genres(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue entries with the genre field split into a clean list."""
    return po.catalog_genres(read_table(spark, root, "track_catalog"))


def genre_tags(spark: SparkSession, root: str) -> DataFrame:
    """Hashtag entities that contain a genre word from the catalogue."""
    posts = _posts(spark, root, ["post_id", "hashtags"])
    entities = posts.select("post_id", F.explode("hashtags").alias("tag"))
    genres = po.genre_words(read_table(spark, root, "track_catalog"))
    return po.filter_tags(entities, genres).select("post_id", "tag")


def hashtag_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Mean lexicon sentiment class of the English posts carrying each hashtag.

    Posts are the current delivery of each English post; a post counts once
    per distinct tag of its text and only when it has a sentiment class
    (neutral included).  One aggregation per tag, combined before the shuffle.
    """
    from chorus.operators import sentiment as se

    posts = po.filter_language(_posts(spark, root, ["post_id", "lang", "text"]))
    scored = se.document_sentiment(posts.select("post_id", "text"), read_table(spark, root, "word_lists"))
    tagged = (scored.filter(F.col("sentiment").isNotNull())
              .select("post_id", "sentiment", F.explode(F.array_distinct(tx.text_hashtags("text"))).alias("tag")))
    return tagged.groupBy("tag").agg(F.count(F.lit(1)).alias("n_posts"),
                                     F.avg("sentiment").alias("mean_sentiment"))


def late_post_report(spark: SparkSession, root: str) -> DataFrame:
    """Per hour of creation, how many posts landed late, and how late.

    Uses the current delivery of each post; lateness is ingested_at minus
    created_at.  The counts show how far back a stream must reach to keep
    every post in its windows.  One aggregation keyed by hour.
    """
    posts = _posts(spark, root, ["post_id", "created_at", "ingested_at"])
    lag = F.unix_micros("ingested_at") - F.unix_micros("created_at")
    hour = F.date_trunc("hour", "created_at")
    return (posts.groupBy(hour.alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_posts"),
                 F.count(F.when(lag > 5_000_000, 1)).alias("later_than_5s"),
                 F.count(F.when(lag > 60_000_000, 1)).alias("later_than_1min"),
                 F.count(F.when(lag > 3_600_000_000, 1)).alias("later_than_1h"),
                 (F.max(lag) / 1e6).alias("max_lag_seconds")))
