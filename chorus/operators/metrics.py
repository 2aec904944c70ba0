"""Evaluation of classifiers: accuracy, confusion matrix, per-class rates and binary AUC."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n scored rows and the share predicted correctly (NULL when n is 0)."""
    return scored.agg(F.count(F.lit(1)).alias("n"),
                      F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"))


def confusion_matrix(scored: DataFrame, labels: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """(label, prediction, n) for every pair of ``labels`` (one ``label`` column), zero cells included.

    The label set is small: its square is the grid of cells.
    """
    names = labels.select(F.col(labels.columns[0]).alias("label")).distinct()
    cells = names.crossJoin(names.select(F.col("label").alias("prediction")))
    counts = (scored.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction"))
              .agg(F.count(F.lit(1)).alias("n")))
    return (cells.join(counts, ["label", "prediction"], "left")
            .select("label", "prediction", F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def class_rates(cells: DataFrame) -> DataFrame:
    """One-against-rest rates per label from confusion cells; a zero denominator gives NULL."""
    total = cells.agg(F.sum("n").alias("_total"))
    actual = cells.groupBy("label").agg(
        F.sum("n").alias("_actual"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n"))).alias("_tp"))
    predicted = cells.groupBy(F.col("prediction").alias("label")).agg(F.sum("n").alias("_pred"))
    return (actual.join(predicted, "label").crossJoin(total)
            .select("label",
                    F.try_divide(F.col("_tp"), F.col("_actual")).cast("double").alias("tpr"),
                    F.try_divide(F.col("_pred") - F.col("_tp"), F.col("_total") - F.col("_actual"))
                    .cast("double").alias("fpr")))


AUC_SCHEMA = T.StructType([
    T.StructField("auc_roc", T.DoubleType()), T.StructField("auc_pr", T.DoubleType()),
    T.StructField("n_pos", T.LongType()), T.StructField("n_neg", T.LongType()),
])


def binary_auc(scored: DataFrame, score: str = "score", positive: str = "positive") -> DataFrame:
    """One row: areas under the ROC and precision-recall curves, and the class counts.

    ``positive`` is a boolean column.  Spark's evaluator sorts the scores
    across the cluster; without binning the areas are exact, ties counting
    one half on the ROC curve and the precision-recall curve starting at
    recall 0 with the precision of the highest score.  Both areas are NULL
    when a class is missing.
    """
    spark = scored.sparkSession
    data = scored.select(F.col(score).cast("double").alias("rawPrediction"),
                         F.col(positive).cast("double").alias("label")).persist()
    try:
        counts = data.agg(F.sum("label").cast("long").alias("p"), F.count(F.lit(1)).alias("n")).first()
        n_pos = int(counts["p"] or 0)
        n_neg = int(counts["n"]) - n_pos
        roc = pr = None
        if n_pos > 0 and n_neg > 0:
            roc = BinaryClassificationEvaluator(metricName="areaUnderROC", numBins=0).evaluate(data)
            pr = BinaryClassificationEvaluator(metricName="areaUnderPR", numBins=0).evaluate(data)
    finally:
        data.unpersist()
    return spark.createDataFrame([(roc, pr, n_pos, n_neg)], AUC_SCHEMA)
