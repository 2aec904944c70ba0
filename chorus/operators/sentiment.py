"""Lexicon sentiment of sentences and documents.

A sentence's class is the sum of its words' opinion scores clamped to -2..2,
plus 2 (0 very negative .. 4 very positive).  A document takes the class of
its longest sentence, the earliest on a tie.  The lexicon travels as one
small map column, so scoring is row-local: no shuffle, and it runs unchanged
on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.functions import text as tx
from chorus.operators.guards import bounded

MAX_LEXICON = 100_000


def opinion_lexicon(word_lists: DataFrame) -> DataFrame:
    """One row with ``_lexicon``: word (trimmed, lowercased) to its largest score."""
    words = (word_lists.filter(F.col("list") == "opinion")
             .select(F.lower(F.trim("word")).alias("word"), "score")
             .filter(F.col("score").isNotNull())
             .groupBy("word").agg(F.max("score").alias("score")))
    bounded(words, MAX_LEXICON, "opinion lexicon")
    lexicon = words.agg(F.map_from_entries(F.collect_list(F.struct("word", "score"))).alias("_lexicon"))
    return F.broadcast(lexicon)


def _score(sentence: Column) -> Column:
    scores = F.transform(tx.letter_words(sentence),
                         lambda w: F.coalesce(F.try_element_at(F.col("_lexicon"), w), F.lit(0)))
    return F.aggregate(scores, F.lit(0), lambda a, b: a + b)


def _clamp(score: Column) -> Column:
    return (F.least(F.greatest(score, F.lit(-2)), F.lit(2)) + F.lit(2)).cast("int")


def with_lexicon(df: DataFrame, word_lists: DataFrame) -> DataFrame:
    return df.crossJoin(opinion_lexicon(word_lists))


def sentence_sentiment(docs: DataFrame, word_lists: DataFrame, doc_col: str = "post_id",
                       text_col: str = "text") -> DataFrame:
    """(doc, position, sentence, length, score, sentiment) per non-empty sentence."""
    exploded = (with_lexicon(docs, word_lists)
                .select(doc_col, "_lexicon", F.posexplode(tx.sentences(text_col)).alias("pos", "sentence")))
    return exploded.select(
        doc_col,
        (F.col("pos") + 1).cast("int").alias("position"),
        "sentence",
        F.length("sentence").cast("int").alias("length"),
        _score(F.col("sentence")).cast("int").alias("score"),
        _clamp(_score(F.col("sentence"))).alias("sentiment"),
    )


def document_class(text: str | Column) -> Column:
    """Class of the longest sentence (earliest on a tie); NULL without sentences.

    Needs the ``_lexicon`` column of ``with_lexicon`` on the row.
    """
    parts = tx.sentences(text)
    ranked = F.transform(parts, lambda s, i: F.struct(
        F.length(s).alias("len"), (-i).alias("neg_pos"), _clamp(_score(s)).alias("cls")))
    return F.array_max(ranked)["cls"]


def document_sentiment(docs: DataFrame, word_lists: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``sentiment`` (0..4 or NULL) and ``sentiment_label``."""
    return (with_lexicon(docs, word_lists)
            .withColumn("sentiment", document_class(text_col))
            .withColumn("sentiment_label", tx.sentiment_label("sentiment"))
            .drop("_lexicon"))
