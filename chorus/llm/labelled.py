"""A bounded sample of labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Every fifth document by the checksum of its id is held out of all training.
FOLDS = 5


def held_out(id_col: str) -> Column:
    """Whether a document is kept for testing; a document without an id is not."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def training_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, id_col: str, text_col: str
) -> DataFrame:
    """(text, label) of at most ``max_rows`` labelled documents that are not held out, drawn by the hash of the id."""
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull() & ~held_out(id_col))
    drawn = (
        known.groupBy(F.col(id_col).alias("_labelled")).agg(F.max(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("_labelled"), "_labelled").limit(max_rows)
    )
    # At most max_rows pairs of numbers, whatever the size of the tables.
    return docs.join(F.broadcast(drawn), docs[id_col] == drawn["_labelled"]).select(
        docs[text_col].cast("string").alias("text"), drawn["label"])
