"""Operators over the post feed: redelivery merge, filters, hashtags, cleaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.functions import text as tx

#: What decides between deliveries that landed together with equal counts, in every batch and stream job.
TIE_COLUMNS = ("text", "lang", "user_id")


def latest_posts(posts: DataFrame, columns: Sequence[str] | None = None, totals: Sequence[tuple[str, Column]] = ()) -> DataFrame:
    """One row per post_id: the latest-ingested delivery.

    Among deliveries with the same ``ingested_at`` the larger ``retweet_count``
    wins and NULL counts lowest; a tie goes to the larger ``TIE_COLUMNS``, and
    deliveries equal in those too to the larger kept row.  So the result never
    depends on arrival order, and jobs that keep different columns take the same
    text.  This is one aggregation keyed by post_id with a partial (map-side)
    step, so a post redelivered many times is combined before the shuffle;
    ``columns`` limits what travels through it; ``totals`` are names and
    aggregates over all deliveries of a post, given as further columns.
    """
    keep = [c for c in (columns or posts.columns) if c != "post_id"]
    order = F.struct(
        F.col("ingested_at").alias("o1"),
        F.col("retweet_count").isNotNull().alias("o2"),
        F.col("retweet_count").alias("o3"),
        F.struct(*TIE_COLUMNS).alias("tie"),
        F.struct(*[F.col(c) for c in keep if c not in TIE_COLUMNS] or [F.lit(0).alias("_none")]).alias("row"),
    )
    rows = posts.groupBy("post_id").agg(F.max(order).alias("_m"), *[total.alias(name) for name, total in totals])
    return rows.select("post_id", *[F.col(f"_m.{'tie' if c in TIE_COLUMNS else 'row'}.{c}").alias(c) for c in keep],
                       *[name for name, _ in totals])


def filter_language(posts: DataFrame, lang: str = "en") -> DataFrame:
    """Posts whose language code equals ``lang`` exactly; NULL never matches."""
    return posts.filter(F.col("lang") == F.lit(lang))


def filter_retweeted(posts: DataFrame) -> DataFrame:
    """Posts retweeted at least once; a NULL count is not."""
    return posts.filter(F.col("retweet_count") > 0)


def non_empty_text(posts: DataFrame) -> DataFrame:
    """Posts whose text has at least one character (spaces count)."""
    return posts.filter(F.length("text") > 0)


def track_keywords(posts: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Posts with a word equal to any term, ignoring case; no terms keeps all.

    Words are the maximal runs of letters and digits, so '#music' and
    '@music' mention 'music'.
    """
    wanted = sorted({t.strip().lower() for t in terms if t is not None})
    if not wanted:
        return posts
    words = tx.alnum_words("text")
    return posts.filter(F.arrays_overlap(words, F.array(*[F.lit(t) for t in wanted])))


def hashtag_occurrences(posts: DataFrame) -> DataFrame:
    """One row per '#' token of the text, in text order: post_id, created_at, pos, tag."""
    return posts.select(
        "post_id", "created_at", F.posexplode(tx.text_hashtags("text")).alias("pos", "tag")
    )


def tag_counts(tags: DataFrame) -> DataFrame:
    """Unwindowed number of occurrences of every tag."""
    return tags.groupBy("tag").agg(F.count(F.lit(1)).alias("n"))


def hashtag_entities(posts: DataFrame) -> DataFrame:
    """One (tag, 1) row per hashtag entity; never summed."""
    return posts.select("post_id", F.explode("hashtags").alias("tag"), F.lit(1).alias("n"))


def genre_words(catalog: DataFrame) -> DataFrame:
    """Distinct lowercased, trimmed, non-empty pieces of the catalogue's genre field."""
    pieces = F.split(F.lower(F.coalesce(F.col("genres"), F.lit(""))), r"\|")
    return (catalog.select(F.explode(F.transform(pieces, lambda s: F.trim(s))).alias("genre"))
            .filter(F.length("genre") > 0).distinct())


def catalog_genres(catalog: DataFrame) -> DataFrame:
    """Catalogue rows with genres split on '|', trimmed, empty pieces dropped, order kept."""
    pieces = F.transform(F.split(F.coalesce(F.col("genres"), F.lit("")), r"\|"), lambda s: F.trim(s))
    return catalog.select("item_id", "title", F.filter(pieces, lambda s: F.length(s) > 0).alias("genres"))


def filter_tags(tags: DataFrame, genres: DataFrame) -> DataFrame:
    """Tags whose lowercased text contains any genre word.

    Every part of each distinct tag is looked up among the genres, so the work
    follows the tags' lengths, however many genres there are.
    """
    size = F.length("_low")
    starts = F.sequence(F.lit(1), size)
    parts = F.flatten(F.transform(starts, lambda i: F.transform(
        F.sequence(F.lit(1), size - i + 1), lambda n: F.substring(F.col("_low"), i, n))))
    distinct = tags.filter(F.length("tag") > 0).select("tag").distinct().withColumn("_low", F.lower("tag"))
    named = (distinct.select("tag", F.explode(F.array_distinct(parts)).alias("genre"))
             .join(genres, "genre", "left_semi").select("tag").distinct())
    return tags.join(named, "tag", "left_semi").select(tags.columns)


def cleaned_text(posts: DataFrame) -> DataFrame:
    return posts.select(
        "post_id",
        tx.clean_post_text("text").alias("clean_text"),
        tx.clean_name("user_name").alias("clean_name"),
    )


def author_buckets(posts: DataFrame) -> DataFrame:
    """Alphabet position of the first letter of the cleaned author name."""
    cleaned = tx.clean_post_text("user_name")
    return posts.select("post_id", "user_id", tx.initial_bucket(cleaned).alias("bucket"))

