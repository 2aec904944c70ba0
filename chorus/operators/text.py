"""Tokens, term frequencies, TF-IDF and a multinomial naive Bayes topic model.

Features stay in long form (document, term, weight): the vocabulary never has
to fit in one row, and every step is a join or an aggregation that Spark
partitions by term or by document.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chorus.functions import text as tx
from chorus.operators.guards import bounded
from chorus.operators.ordering import number_within

MAX_WORD_LIST = 100_000
MAX_LABELS = 10_000


def stop_words(word_lists: DataFrame) -> DataFrame:
    """One row holding the stop-word set, trimmed and lowercased."""
    words = word_lists.filter(F.col("list") == "stop").select(F.lower(F.trim("word")).alias("word"))
    return bounded(words.agg(F.collect_set("word").alias("_stops")), 1, "stop-word set")


def tokenize(docs: DataFrame, word_lists: DataFrame, text_col: str = "text", min_len: int = 3) -> DataFrame:
    """Adds ``tokens``: lowercase a-z runs of at least ``min_len`` letters, minus stop words.

    Repeats and order are kept; a document without words gets an empty array.
    The stop-word set is one small array joined to every row.
    """
    bounded(word_lists, MAX_WORD_LIST, "word list")
    words = F.filter(tx.letter_words(F.coalesce(F.col(text_col), F.lit(""))), lambda w: F.length(w) >= min_len)
    return (docs.crossJoin(stop_words(word_lists))
            .withColumn("tokens", F.filter(words, lambda w: ~F.array_contains(F.col("_stops"), w)))
            .drop("_stops"))


def term_frequencies(tokens: DataFrame, doc_col: str = "doc_id") -> DataFrame:
    """(doc, term, tf): raw count of each term in each document."""
    return (tokens.select(doc_col, F.explode("tokens").alias("term"))
            .groupBy(doc_col, "term").agg(F.count(F.lit(1)).alias("tf")))


def inverse_document_frequency(tf: DataFrame, docs: DataFrame, doc_col: str = "doc_id") -> DataFrame:
    """(term, df, idf) with idf = ln((N + 1) / (df + 1)); N counts every document."""
    n_docs = docs.agg(F.count(F.lit(1)).alias("_n"))
    return (tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
            .crossJoin(F.broadcast(n_docs))
            .select("term", "df", F.log((F.col("_n") + 1) / (F.col("df") + 1)).alias("idf")))


def tfidf(tf: DataFrame, idf: DataFrame) -> DataFrame:
    """(doc, term, tf, idf, weight); terms unknown to ``idf`` are dropped."""
    return tf.join(idf.select("term", "idf"), "term").withColumn("weight", F.col("tf") * F.col("idf"))


def l2_normalize(weights: DataFrame, doc_col: str = "doc_id", weight_col: str = "weight",
                 out_col: str = "norm_weight") -> DataFrame:
    """Scale each document's weights to unit Euclidean length; all-zero documents stay zero."""
    norms = weights.groupBy(doc_col).agg(F.sqrt(F.sum(F.col(weight_col) * F.col(weight_col))).alias("_norm"))
    return (weights.join(norms, doc_col)
            .withColumn(out_col, F.when(F.col("_norm") > 0, F.col(weight_col) / F.col("_norm"))
                        .otherwise(F.lit(0.0)))
            .drop("_norm"))


def index_labels(docs: DataFrame, label_col: str = "label", stage_path: str | None = None) -> DataFrame:
    """Dense ids 0.. for the distinct labels in code-point order, with document counts.

    With ``stage_path`` the labels are numbered across partitions; without it
    the label set must be small (checked) and one ordered pass numbers it.
    """
    counts = docs.groupBy(label_col).agg(F.count(F.lit(1)).alias("n_docs"))
    if stage_path is not None:
        numbered = number_within(counts.withColumn("_all", F.lit(0)), "_all", [label_col], stage_path, "_pos")
        return numbered.select(label_col, (F.col("_pos") - 1).cast("int").alias("label_id"), "n_docs")
    bounded(counts, MAX_LABELS, "label set")
    order = Window.orderBy(F.col(label_col).asc())
    return counts.withColumn("label_id", (F.row_number().over(order) - 1).cast("int")).select(
        label_col, "label_id", "n_docs")


@dataclass
class NaiveBayesModel:
    """Log priors per label and log likelihoods per (label, term)."""

    priors: DataFrame        # label, prior
    likelihoods: DataFrame   # label, term, loglik

    def weights(self) -> DataFrame:
        """The model as one table: prior rows have a NULL term."""
        return (self.priors.select("label", F.lit(None).cast("string").alias("term"),
                                   F.col("prior").alias("log_weight"))
                .unionByName(self.likelihoods.select("label", "term", F.col("loglik").alias("log_weight"))))

    @staticmethod
    def from_weights(weights: DataFrame) -> "NaiveBayesModel":
        priors = weights.filter(F.col("term").isNull()).select("label", F.col("log_weight").alias("prior"))
        likelihoods = weights.filter(F.col("term").isNotNull()).select(
            "label", "term", F.col("log_weight").alias("loglik"))
        return NaiveBayesModel(priors, likelihoods)


def fit_naive_bayes(features: DataFrame, labels: DataFrame, doc_col: str = "doc_id",
                    smoothing: float = 1.0, vocabulary: DataFrame | None = None) -> NaiveBayesModel:
    """Multinomial naive Bayes over long-form features.

    ``features`` is (doc, term, weight); ``labels`` is (doc, label) for every
    training document, including those without features.  With N documents,
    C labels and vocabulary V: prior = ln((n_c + s) / (N + C s)) and
    loglik = ln((w_ct + s) / (W_c + |V| s)), w_ct summing the weights of c's
    documents.
    """
    per_label = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n_c"))
    label_set = bounded(per_label, MAX_LABELS, "label set")
    totals = per_label.agg(F.sum("n_c").alias("_n"), F.count(F.lit(1)).alias("_c"))
    priors = (label_set.crossJoin(F.broadcast(totals))
              .select("label", F.log((F.col("n_c") + smoothing) /
                                     (F.col("_n") + F.col("_c") * smoothing)).alias("prior")))
    labelled = features.join(labels.select(doc_col, "label"), doc_col)
    w_ct = labelled.groupBy("label", "term").agg(F.sum("weight").alias("w_ct"))
    vocab = (vocabulary if vocabulary is not None else features).select("term").distinct()
    v_size = vocab.agg(F.count(F.lit(1)).alias("_v"))
    w_c = w_ct.groupBy("label").agg(F.sum("w_ct").alias("w_c"))
    # Every (label, term) pair of the vocabulary gets a likelihood, seen or not:
    # the label side is the small, checked label set.
    grid = vocab.crossJoin(label_set.select("label"))
    likelihoods = (grid.join(w_ct, ["label", "term"], "left")
                   .join(F.broadcast(w_c), "label", "left")
                   .crossJoin(F.broadcast(v_size))
                   .select("label", "term",
                           F.log((F.coalesce("w_ct", F.lit(0.0)) + smoothing) /
                                 (F.coalesce("w_c", F.lit(0.0)) + F.col("_v") * smoothing)).alias("loglik")))
    return NaiveBayesModel(priors, likelihoods)


def class_scores(features: DataFrame, model: NaiveBayesModel, docs: DataFrame,
                 doc_col: str = "doc_id") -> DataFrame:
    """(doc, scores): for every document an array of (label, score) in label order.

    A score is the prior plus the sum of weight * loglik.  The model is one row
    per term with a likelihood for each label, so the features are joined once
    and summed once per document.  Sums are of decimals, whose order doesn't
    matter: equal documents score alike however their rows were dealt out.
    """
    bounded(model.priors, MAX_LABELS, "label set")
    priors = sorted((r["label"], r["prior"]) for r in model.priors.collect())
    per_term = model.likelihoods.groupBy("term").agg(
        F.map_from_entries(F.collect_list(F.struct("label", "loglik"))).alias("_logs"))
    sums = features.join(per_term, "term").groupBy(doc_col).agg(*[
        F.sum((F.col("weight") * F.col("_logs")[label]).cast("decimal(28,18)")).alias(f"_s{i}")
        for i, (label, _) in enumerate(priors)])
    scores = [F.struct(F.lit(label).alias("label"), (F.lit(prior) + F.coalesce(F.col(f"_s{i}").cast("double"), F.lit(0.0))).alias("score"))
              for i, (label, prior) in enumerate(priors)]
    return docs.select(doc_col).join(sums, doc_col, "left").select(doc_col, F.array(*scores).alias("scores"))


def predict(features: DataFrame, model: NaiveBayesModel, docs: DataFrame,
            doc_col: str = "doc_id") -> DataFrame:
    """(doc, prediction): the label with the highest score, the alphabetically first on a tie."""
    ranked = F.transform("scores", lambda s: F.struct((-s["score"]).alias("s"), s["label"].alias("l")))
    return class_scores(features, model, docs, doc_col).select(doc_col, F.array_min(ranked)["l"].alias("prediction"))


def posterior(scores: DataFrame, label: str, doc_col: str = "doc_id") -> DataFrame:
    """(doc, probability) of ``label``: exp(s_label) / sum_c exp(s_c), computed stably."""
    own = F.filter("scores", lambda s: s["label"] == label)[0]["score"]
    # Relative to the label's own score, so that a probability near 1 keeps its digits apart from 1.
    others = F.aggregate("scores", F.lit(0.0), lambda total, s: total + F.exp(s["score"] - own))
    return scores.select(doc_col, (1 / others).alias("probability"))


def seeded_split(df: DataFrame, key: str, train_share: float = 0.6, seed: int = 11) -> DataFrame:
    """Adds ``split`` ('train' / 'test') from a hash of the seed and the key.

    Unlike ``randomSplit``, the assignment of a row depends only on its key,
    so it is the same however the data is partitioned or ordered.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key).cast("string")), F.lit(10_000))
    return df.withColumn("split", F.when(bucket < int(train_share * 10_000), "train").otherwise("test"))


