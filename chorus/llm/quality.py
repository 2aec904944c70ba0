"""Quality of documents: an additive model over figures taken from the whole text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.llm.additive_model import AdditiveModel, fit
from chorus.llm.labelled import held_out, training_texts
from chorus.llm.words import WHITE_SPACE, text_buffers, byte_values, hashed_words

#: Labelled documents to learn from, at most.
MAX_LABELLED = 20_000

FEATURES = (
    "words", "word_length", "distinct_words", "repeated_runs", "distinct_lines", "words_per_line",
    "capitals", "digits", "sentence_marks", "exclamations", "symbols", "other_marks", "beyond_ascii",
)

_KINDS = np.zeros(256, np.int64)
for _kind, _bytes in enumerate(
    (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?", b"!", b"#*$%&|<>", b"\"'()[]{}/\\-_=+@~^`"), start=1
):
    _KINDS[list(_bytes)] = _kind
_KINDS[128:] = 7


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` for each text; null counts as empty."""
    rows = np.zeros((len(texts), len(FEATURES)))
    if not len(texts):
        return rows
    offsets, data = text_buffers(texts)
    for k, words in hashed_words(texts, byte_values(WHITE_SPACE)):
        if not len(words):
            continue
        text = data[offsets[k] : offsets[k + 1]]
        kinds = np.zeros(8)
        for at in range(0, len(text), 1 << 20):
            kinds += np.bincount(_KINDS[text[at : at + (1 << 20)]], minlength=8)
        runs = np.sort(words[:-2] * np.uint64(3) + words[1:-1] * np.uint64(5) + words[2:] * np.uint64(7))
        same = runs[1:] == runs[:-1]
        ordered = np.sort(words)
        distinct = 1 + np.count_nonzero(ordered[1:] != ordered[:-1])
        rows[k, :4] = (np.log1p(len(words)), len(text) / len(words), distinct / len(words),
                       np.count_nonzero(same) / max(1, len(runs)))
        rows[k, 6:] = kinds[1:] / len(text)
        rows[k, 5] = len(words)
    for k, lines in hashed_words(texts, byte_values(b"\n")):
        rows[k, 4] = len(np.unique(lines)) / max(1, len(lines))
        rows[k, 5] /= max(1, len(lines))
    return rows


def fit_quality(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality",
    max_labelled: int = MAX_LABELLED, id_col: str = "doc_id", text_col: str = "text",
) -> AdditiveModel:
    """Learn from at most ``max_labelled`` labelled documents; only their figures come to the driver."""

    def figures(batches):
        for batch in batches:
            found = text_features(batch.column(0))
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.list_(pa.float64())), batch.column(1)],
                                             names=["features", "label"])

    rows = training_texts(docs, labels, label_col, max_labelled, id_col, text_col).mapInArrow(
        figures, "features array<double>, label int").toArrow()
    features = np.array(rows["features"].to_pylist(), dtype=float).reshape(-1, len(FEATURES))
    # The order of rows differs between runs; sums over them must not.
    order = np.lexsort(np.column_stack([features, rows["label"].to_numpy()]).T)
    return fit(features[order], rows["label"].to_numpy()[order].astype(float))


def quality_score(model: AdditiveModel, text: Column) -> Column:
    """The chance (0 to 1) that a text is good, from the text alone."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(text_features(texts)))

    return score(text.cast("string"))


def scored_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.3, label_col: str = "quality",
    max_labelled: int = MAX_LABELLED, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """The id, ``held_out``, ``score`` and ``predicted`` of every document.

    ``predicted`` is 1 for a score of ``threshold`` or more.  Null and empty
    texts are scored like any other, as texts without words.  Unknown labels are
    not learnt from; without any label, every score is one half.
    """
    model = fit_quality(docs, labels, label_col, max_labelled, id_col, text_col)
    scored = docs.select(F.col(id_col), held_out(id_col).alias("held_out"), quality_score(model, F.col(text_col)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, text_col: str = "text", **options) -> DataFrame:
    """``docs`` without those that score below ``threshold``; all columns stay."""
    model = fit_quality(docs, labels, text_col=text_col, **options)
    return docs.where(quality_score(model, F.col(text_col)) >= threshold)
