"""Classifying images as they arrive."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.operators import text as tx
from chorus.operators import vision as vi
from chorus.session import run_dir
from chorus.streaming.runner import read_batches, run_stream, write_batch


def run_image_classes(spark: SparkSession, images: DataFrame, descriptors: DataFrame, centres: np.ndarray,
                      model: tx.NaiveBayesModel, out_dir: str) -> DataFrame:
    """Per micro-batch: drop undecodable files, store the rest by label, predict a class each.

    An arriving image's descriptors come from the descriptor table (a
    stream-static join inside the batch); its visual-word histogram against
    the saved codebook is scored by the saved naive Bayes model.  An image
    without descriptors gets the class with the largest prior.
    """
    received_dir = f"{out_dir}/received"
    predictions_dir = f"{out_dir}/predictions"

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = vi.image_inventory(batch, f"{run_dir(spark, 'arrived_pictures')}/pictures").select("image_id", "decodable")
        good = batch.join(checked.filter("decodable"), "image_id").drop("decodable")
        write_batch(good.select("image_id", "label", "path", "content"), received_dir, batch_id,
                    partition_by=["label"])
        stored = read_batches(spark, received_dir).filter(F.col("batch_id") == batch_id).select("image_id")
        d = descriptors.join(stored, "image_id")
        hist = vi.word_histograms(vi.nearest_words(d, centres))
        features = hist.select("image_id", F.col("word").cast("string").alias("term"),
                               F.col("freq").alias("weight"))
        predicted = tx.predict(features, model, stored, "image_id")
        write_batch(predicted.select("image_id", F.col("prediction").alias("predicted")), predictions_dir, batch_id)

    run_stream(images, f"{out_dir}/_checkpoint", handle)
    return read_batches(spark, predictions_dir).select("image_id", "predicted")
