"""Topic features, model and evaluation against their SQL statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chorus.operators import text as tx
from chorus.plans import sentiment, topics

JOBS = [
    ("corpus_tokens", topics.corpus_tokens),
    ("term_frequencies", topics.term_frequencies),
    ("tfidf_weights", topics.tfidf_weights),
    ("l2_normalized_tfidf", topics.l2_normalized_tfidf),
    ("label_index", topics.label_index),
    ("train_topic_classifier", topics.train_topic_classifier),
    ("classify_feed_posts", topics.classify_feed_posts),
    ("author_topic_profile", topics.author_topic_profile),
    ("topic_confusion_matrix", topics.topic_confusion_matrix),
    ("topic_accuracy", topics.topic_accuracy),
    ("topic_class_rates", topics.topic_class_rates),
    ("music_vs_rest_auc", topics.music_vs_rest_auc),
    ("sentence_sentiment", sentiment.sentence_sentiment),
    ("document_sentiment", sentiment.document_sentiment),
    ("sentiment_ratings", sentiment.sentiment_ratings),
]


def test_naive_bayes_hand_case(spark):
    # Class 0: (2,0), (1,1).  Class 1: (1,0) over terms x and y.
    feats = spark.createDataFrame(
        [("d1", "x", 2.0), ("d2", "x", 1.0), ("d2", "y", 1.0), ("d3", "x", 1.0)], ["doc_id", "term", "weight"])
    labels = spark.createDataFrame([("d1", "a"), ("d2", "a"), ("d3", "b")], ["doc_id", "label"])
    model = tx.fit_naive_bayes(feats, labels)
    priors = {r.label: r.prior for r in model.priors.collect()}
    lik = {(r.label, r.term): r.loglik for r in model.likelihoods.collect()}
    import math
    assert priors["a"] == pytest.approx(math.log(3 / 5))
    assert lik[("a", "x")] == pytest.approx(math.log(4 / 6))


def test_idf_hand_case(spark):
    docs = spark.createDataFrame([("1", ["xx"]), ("2", ["xx", "yy"]), ("3", ["xx"])], ["doc_id", "tokens"])
    tf = tx.term_frequencies(docs)
    idf = {r.term: r.idf for r in tx.inverse_document_frequency(tf, docs).collect()}
    import math
    assert idf["xx"] == pytest.approx(0.0)
    assert idf["yy"] == pytest.approx(math.log(2))


def test_holdout_split_is_stable_and_whole(spark, sf_small):
    a = topics.topic_holdout_evaluation(spark, sf_small).first()
    b = topics.topic_holdout_evaluation(spark, sf_small).first()
    assert a == b
    n_docs = spark.read.parquet(f"{sf_small}/topic_corpus.parquet").count()
    assert a.n_train + a.n_test == n_docs


def test_split_ignores_partitioning(spark):
    df = spark.range(1000).withColumn("k", F.col("id").cast("string"))
    one = tx.seeded_split(df.repartition(1), "k").filter("split = 'train'").select("k")
    many = tx.seeded_split(df.repartition(7), "k").filter("split = 'train'").select("k")
    assert sorted(r.k for r in one.collect()) == sorted(r.k for r in many.collect())
