"""Topic jobs: corpus features, the naive Bayes topic model and its evaluation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.operators import metrics as mt
from chorus.operators import posts as po
from chorus.operators import text as tx
from chorus.session import run_dir, work_dir
from chorus.sources.files import input_version, materialize
from chorus.sources.tables import read_table


def corpus_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Clean token list of every labelled training document."""
    docs = read_table(spark, root, "topic_corpus")
    return tx.tokenize(docs, read_table(spark, root, "word_lists")).select("doc_id", "label", "tokens")


def term_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Raw count of every term in every training document."""
    return tx.term_frequencies(corpus_tokens(spark, root))


def tfidf_weights(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF weight of every term in every training document."""
    docs = read_table(spark, root, "topic_corpus")
    tf = term_frequencies(spark, root)
    return tx.tfidf(tf, tx.inverse_document_frequency(tf, docs)).select("doc_id", "term", "tf", "idf", "weight")


def l2_normalized_tfidf(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF weights scaled to unit length per document."""
    return tx.l2_normalize(tfidf_weights(spark, root)).select("doc_id", "term", "norm_weight")


def label_index(spark: SparkSession, root: str) -> DataFrame:
    """Dense numeric ids for the training labels, alphabetical from zero."""
    return tx.index_labels(read_table(spark, root, "topic_corpus"),
                           stage_path=f"{run_dir(spark, 'label_index')}/sorted")


@dataclass
class TopicModel:
    """The fitted topic classifier and the document frequencies it was fitted with."""

    model: tx.NaiveBayesModel
    idf: DataFrame  # term, df, idf

    def features(self, docs: DataFrame, word_lists: DataFrame, doc_col: str, text_col: str = "text") -> DataFrame:
        tokens = tx.tokenize(docs.select(doc_col, text_col), word_lists, text_col)
        return tx.tfidf(tx.term_frequencies(tokens, doc_col), self.idf)

    def predict(self, docs: DataFrame, word_lists: DataFrame, doc_col: str, text_col: str = "text") -> DataFrame:
        return tx.predict(self.features(docs, word_lists, doc_col, text_col), self.model, docs, doc_col)

    def scores(self, docs: DataFrame, word_lists: DataFrame, doc_col: str, text_col: str = "text") -> DataFrame:
        return tx.class_scores(self.features(docs, word_lists, doc_col, text_col), self.model, docs, doc_col)


def fit_topic_model(docs: DataFrame, word_lists: DataFrame) -> TopicModel:
    """Fit naive Bayes (smoothing 1) on TF-IDF features of labelled documents."""
    tokens = tx.tokenize(docs, word_lists)
    tf = tx.term_frequencies(tokens)
    idf = tx.inverse_document_frequency(tf, docs)
    model = tx.fit_naive_bayes(tx.tfidf(tf, idf), docs.select("doc_id", "label"))
    return TopicModel(model, idf)


def trained_topic_model(spark: SparkSession, root: str) -> TopicModel:
    """The topic model of the corpus under ``root``, saved once and reused.

    Three stage tables live in the model folder: term frequencies, document
    frequencies and the model weights.  Each stage is built from the stored
    one before it, so the corpus is tokenized once, and a later job (or a
    rerun) reads the stored model instead of refitting until the input changes.
    """
    folder = work_dir(spark, "topic_model", root, input_version(spark, root, "topic_corpus", "word_lists"))
    docs = read_table(spark, root, "topic_corpus")
    words = read_table(spark, root, "word_lists")
    tf = materialize(spark, f"{folder}/term_frequencies",
                     lambda: tx.term_frequencies(tx.tokenize(docs, words)))
    idf = materialize(spark, f"{folder}/document_frequencies", lambda: tx.inverse_document_frequency(tf, docs))
    weights = materialize(spark, f"{folder}/weights", lambda: tx.fit_naive_bayes(
        tx.tfidf(tf, idf), docs.select("doc_id", "label")).weights())
    return TopicModel(tx.NaiveBayesModel.from_weights(weights), idf)


def train_topic_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Log priors (term NULL) and log likelihoods of the saved topic model."""
    return trained_topic_model(spark, root).model.weights()


def topic_holdout_evaluation(spark: SparkSession, root: str, seed: int = 11) -> DataFrame:
    """Accuracy on a seeded 40% of the corpus of a model fitted on the other 60%."""
    docs = tx.seeded_split(read_table(spark, root, "topic_corpus"), "doc_id", 0.6, seed)
    words = read_table(spark, root, "word_lists")
    train = docs.filter(F.col("split") == "train").drop("split")
    test = docs.filter(F.col("split") == "test").drop("split")
    model = fit_topic_model(train, words)
    predicted = model.predict(test, words, "doc_id").join(test.select("doc_id", "label"), "doc_id")
    n_train = train.agg(F.count(F.lit(1)).alias("n_train"))
    result = predicted.agg(F.count(F.lit(1)).alias("n_test"),
                           F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))
    return n_train.crossJoin(result).select("n_train", "n_test", "accuracy")


def classify_feed_posts(spark: SparkSession, root: str) -> DataFrame:
    """Topic label of every post in the feed, all languages."""
    posts = po.latest_posts(read_table(spark, root, "feed_posts"), ["post_id", "text"])
    model = trained_topic_model(spark, root)
    return model.predict(posts, read_table(spark, root, "word_lists"), "post_id").withColumnRenamed(
        "prediction", "label")


def author_topic_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per author, the number and share of their English posts in each topic."""
    posts = po.filter_language(po.latest_posts(read_table(spark, root, "feed_posts"), ["post_id", "user_id", "lang", "text"]))
    model = trained_topic_model(spark, root)
    topics = model.predict(posts.select("post_id", "text"), read_table(spark, root, "word_lists"), "post_id")
    counts = (posts.select("post_id", "user_id").join(topics, "post_id")
              .groupBy("user_id", F.col("prediction").alias("topic")).agg(F.count(F.lit(1)).alias("n_posts")))
    totals = counts.groupBy("user_id").agg(F.sum("n_posts").alias("_all"))
    return counts.join(totals, "user_id").select("user_id", "topic", "n_posts", (F.col("n_posts") / F.col("_all")).alias("share"))


def _scored_categorized(spark: SparkSession, root: str) -> tuple[DataFrame, TopicModel]:
    model = trained_topic_model(spark, root)
    posts = (read_table(spark, root, "categorized_posts").dropDuplicates(["post_id"])
             .join(model.model.priors.select(F.col("label").alias("category")), "category", "left_semi")
             .select("post_id", "category", "text"))
    return posts, model


def categorized_predictions(spark: SparkSession, root: str) -> DataFrame:
    posts, model = _scored_categorized(spark, root)
    predicted = model.predict(posts, read_table(spark, root, "word_lists"), "post_id")
    return posts.select("post_id", F.col("category").alias("label")).join(predicted, "post_id")


def topic_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Actual by predicted counts on the categorized posts, zero cells included."""
    labels = trained_topic_model(spark, root).model.priors.select("label")
    return mt.confusion_matrix(categorized_predictions(spark, root), labels)


def topic_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Share of categorized posts whose category the topic model predicts."""
    return mt.accuracy(categorized_predictions(spark, root))


def topic_class_rates(spark: SparkSession, root: str) -> DataFrame:
    """One-against-rest true and false positive rates per label."""
    return mt.class_rates(topic_confusion_matrix(spark, root))


def music_vs_rest_auc(spark: SparkSession, root: str, positive: str = "#music") -> DataFrame:
    """ROC and precision-recall areas for one label against the rest, by posterior."""
    posts, model = _scored_categorized(spark, root)
    scores = model.scores(posts, read_table(spark, root, "word_lists"), "post_id")
    prob = tx.posterior(scores, positive, "post_id")
    scored = (prob.join(posts.select("post_id", "category"), "post_id")
              .select(F.col("probability").alias("score"),
                      (F.col("category") == positive).alias("positive")))
    return mt.binary_auc(scored)
