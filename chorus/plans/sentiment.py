"""Sentiment jobs over categorized posts, and ratings derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.functions import text as tx
from chorus.operators import posts as po
from chorus.operators import recommend as rc
from chorus.operators import sentiment as se
from chorus.session import run_dir
from chorus.sources.tables import read_table


def _categorized(spark: SparkSession, root: str) -> DataFrame:
    # Rows sharing a post_id are copies of one post.
    return read_table(spark, root, "categorized_posts").dropDuplicates(["post_id"])


def sentence_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Class 0..4 of every sentence of every categorized post."""
    return se.sentence_sentiment(_categorized(spark, root), read_table(spark, root, "word_lists"))


def document_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Class of the longest sentence of every categorized post, neutral kept."""
    scored = se.document_sentiment(_categorized(spark, root), read_table(spark, root, "word_lists"))
    return scored.select("post_id", "sentiment", "sentiment_label")


def sentiment_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Ratings from posts: author as user, category as item, class + 1 as rating."""
    scored = se.document_sentiment(_categorized(spark, root), read_table(spark, root, "word_lists"))
    return (scored.filter(F.col("category_id").between(1, 5) & F.col("sentiment").isNotNull())
            .select("post_id", "user_id", F.col("category_id").alias("item_id"),
                    tx.sentiment_rating("sentiment").alias("rating")))


def _rank_seen(ratings: DataFrame, user: str, item: str, out: str) -> DataFrame:
    """ALS (rank 12, 20 iterations, reg 0.1) and, per user, the items they rated ranked by score.

    The ranking is stored at ``out`` before the cached ratings are released.
    """
    ratings = ratings.persist()
    try:
        model = rc.fit_als(ratings, 12, 20, 0.1, user_col=user, item_col=item)
        seen = ratings.select(user, item).distinct()
        scored = (rc.score(model, seen).filter(F.col("prediction").isNotNull())
                  .withColumnRenamed("prediction", "score"))
        rc.rank_within(scored, user, "score", item).write.mode("overwrite").parquet(out)
    finally:
        ratings.unpersist()
    return ratings.sparkSession.read.parquet(out)


def sentiment_category_recommender(spark: SparkSession, root: str) -> DataFrame:
    """Per user, the categories they posted in, ranked by ALS affinity from sentiment ratings."""
    ratings = sentiment_ratings(spark, root).select("user_id", "item_id", "rating")
    out = run_dir(spark, "sentiment_category_recommender")
    ranked = _rank_seen(ratings, "user_id", "item_id", f"{out}/scored")
    result = ranked.select("user_id", "rank", F.col("item_id").cast("int").alias("category_id"),
                           tx.category_name("item_id").alias("category"), "score")
    result.write.mode("overwrite").parquet(f"{out}/ranked")
    stored = spark.read.parquet(f"{out}/ranked")
    rc.numbered_list(stored, "user_id", "category").write.mode("overwrite").parquet(f"{out}/outbox")
    return stored


def topic_sentiment_recommender(spark: SparkSession, root: str) -> DataFrame:
    """Feed posts classified by topic and scored by sentiment, then ALS over authors and topics.

    The classified, scored posts are written as a categorized-posts table, the
    hand-over between the classifier and the recommender.
    """
    from chorus.plans.topics import trained_topic_model

    words = read_table(spark, root, "word_lists")
    posts = po.filter_language(
        po.latest_posts(read_table(spark, root, "feed_posts"), ["post_id", "user_id", "lang", "text"]))
    model = trained_topic_model(spark, root)
    topics = model.predict(posts, words, "post_id")
    scored = se.document_sentiment(posts.join(topics, "post_id"), words)
    handover = scored.select("post_id", "user_id", "text", F.col("prediction").alias("category"),
                             tx.category_id("prediction").alias("category_id"), "sentiment")
    out = run_dir(spark, "topic_sentiment_recommender")
    handover.write.mode("overwrite").parquet(f"{out}/categorized_posts")
    stored = spark.read.parquet(f"{out}/categorized_posts")
    ratings = (stored.filter(F.col("sentiment").isNotNull() & F.col("category_id").isNotNull())
               .select("user_id", F.col("category_id").alias("item_id"),
                       tx.sentiment_rating("sentiment").alias("rating")))
    ranked = _rank_seen(ratings, "user_id", "item_id", f"{out}/ranked")
    return ranked.select("user_id", "rank", F.col("item_id").cast("int").alias("category_id"), "score")
