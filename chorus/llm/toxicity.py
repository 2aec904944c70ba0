"""Toxic passages: runs of words whose summed log-odds stand out from the rest of the corpus.

Words and their beginnings get log-odds between toxic and other labelled
documents, with a Dirichlet prior from counts over all documents.  A linear
scan finds every maximal run of positive score, in which close repeats of a word
count less and less.  Extreme-value theory says how
often clean text of the same length reaches such a score by chance, and that
gives the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.llm.labelled import held_out, training_texts
from chorus.llm.stage import stored
from chorus.llm.words import byte_values, hashed_stems

#: Labelled documents to learn from, at most.
MAX_LABELLED = 20_000
#: Bytes of the beginnings that count as words of their own, so that inflected forms are met.
STEMS = (4, 5, 6)
#: Log-odds must exceed this many standard deviations.
SURE = 3.0
#: Weight of the corpus in the prior, in documents, and what every word has besides.
PRIOR_DOCS, PRIOR_EACH = 50.0, 0.5
#: Cost of a word without evidence inside a passage.
GAP = 0.1

_LETTERS = byte_values(bytes(b for b in range(128) if not chr(b).isalpha()))


@dataclass
class ToxicWords:
    """Sorted word hashes with their log-odds, and the decay rate of chance scores."""

    hashes: np.ndarray
    weights: np.ndarray
    decay: float

    def of(self, table: np.ndarray) -> np.ndarray:
        """The highest weight among a word and its beginnings, for each word; 0 without evidence."""
        if not len(self.hashes):
            return np.zeros(table.shape[1])
        at = np.minimum(np.searchsorted(self.hashes, table), len(self.hashes) - 1)
        return np.where(self.hashes[at] == table, self.weights[at], 0.0).max(axis=0)


def maximal_runs(places: np.ndarray, scores: np.ndarray, gap: float = GAP) -> list[tuple[int, int, float]]:
    """All maximal scoring runs (first word, last word, score) in one pass.

    ``places`` are the words with positive ``scores``; every other word costs ``gap``.
    """
    runs: list[tuple[int, int, float, float]] = []  # first, last, sum before it, sum with it
    total, next_place = 0.0, 0
    for place, score in zip(places.tolist(), scores.tolist()):
        before = total - gap * (place - next_place)
        total, next_place = before + score, place + 1
        first, low = place, before
        while True:
            k = len(runs) - 1
            while k >= 0 and runs[k][2] >= low:
                k -= 1
            if k < 0 or runs[k][3] >= total:
                runs.append((first, place, low, total))
                break
            first, low = runs[k][0], runs[k][2]
            del runs[k:]
    return [(first, last, high - low) for first, last, low, high in runs]


def damped(places: np.ndarray, words: np.ndarray, weights: np.ndarray, gap: float = GAP) -> tuple[np.ndarray, np.ndarray]:
    """The weights with close repeats counting less, and how many unspent earlier uses each word has.

    A use is spent once the words after it have cost as much as it scored.  Every
    unspent use of the same word halves the weight, so close repeats at most double
    it, and a passage further on scores in full, whatever came before it.
    """
    order = np.lexsort((places, words))
    spans = weights[order] / gap
    groups = np.cumsum(np.append(False, np.diff(words[order]) != 0))
    keys = groups * float(places.max() + spans.max() + 2) + places[order]
    unspent = np.empty(len(words), np.int64)
    unspent[order] = np.arange(len(words)) - np.searchsorted(keys, keys - spans, side="right")
    return weights * 0.5**unspent, unspent


def _scored_words(model: ToxicWords, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """(row, words of the text, places, damped weights, unspent earlier uses) of every text with evidence."""
    lengths = np.zeros(len(texts), np.int64)
    places: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
    for row, table in hashed_stems(texts, _LETTERS, STEMS):
        if table.shape[1]:
            weights = model.of(table)
            at = np.flatnonzero(weights)
            if len(at):
                places.setdefault(row, []).append((at + lengths[row], table[0][at], weights[at]))
            lengths[row] += table.shape[1]
    for row, parts in places.items():
        at, words, weights = (np.concatenate(column) for column in zip(*parts))
        yield row, int(lengths[row]), at, *damped(at, words, weights)


def _document_counts(batches):
    """(hash, toxic, documents): in how many texts of a batch a word or beginning occurs."""
    for batch in batches:
        labels = batch.column(1).to_numpy(zero_copy_only=False)
        for label in (0, 1):
            texts = batch.column(0).filter(pa.array(labels == label))
            seen: dict[int, list[np.ndarray]] = {}
            for row, table in hashed_stems(texts, _LETTERS, STEMS):
                seen.setdefault(row, []).append(np.unique(table))
            if seen:
                found, count = np.unique(np.concatenate([np.unique(np.concatenate(x)) for x in seen.values()]), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(np.full(len(found), label, np.int32)), pa.array(count, pa.int64())],
                    names=["hash", "toxic", "docs"])


def _corpus_counts(wanted: np.ndarray):
    """In how many texts each of the sorted hashes ``wanted`` occurs, and the number of texts and words under 0 and 1."""

    def run(batches):
        count = np.zeros(len(wanted), np.int64)
        texts = words = 0
        for batch in batches:
            texts += len(batch)
            last = np.full(len(wanted), -1, np.int64)
            for row, table in hashed_stems(batch.column(0), _LETTERS, STEMS):
                words += table.shape[1]
                if len(wanted) and table.size:
                    at = np.minimum(np.searchsorted(wanted, table), len(wanted) - 1)
                    hit = np.unique(at[wanted[at] == table])
                    count[hit[last[hit] != row]] += 1
                    last[hit] = row
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(wanted.view(np.int64), [0, 1])), pa.array(np.append(count, [texts, words]))], names=["hash", "docs"])

    return run


def _repeats(model: ToxicWords):
    """How many uses of telling words have no unspent earlier use, and how many have one."""

    def run(batches):
        for batch in batches:
            for *_, unspent in _scored_words(model, batch.column(0)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int((unspent == k).sum())], pa.int64()) for k in (0, 1)], names=["once", "again"])

    return run


def _decay(chances: np.ndarray, weights: np.ndarray, gap: float, repeated: float) -> float:
    """The rate at which chance scores thin out: where the mean of exp(rate * score) is 1.

    A share ``repeated`` of the words is used again close by, which at most doubles their score.
    """
    low, high = 1e-3, 50.0
    for _ in range(60):
        middle = (low + high) / 2
        once, again = (np.exp(np.minimum(middle * n * weights, 700)) for n in (1, 2))
        mean = (chances * ((1 - repeated) * once + repeated * again)).sum() + (1 - chances.sum()) * np.exp(-middle * gap)
        low, high = (middle, high) if mean < 1 else (low, middle)
    return low


def fit_toxic_words(
    docs: DataFrame, labels: DataFrame, label_col: str = "toxic",
    max_labelled: int = MAX_LABELLED, id_col: str = "doc_id", text_col: str = "text",
) -> ToxicWords:
    """Learn weights from at most ``max_labelled`` labelled documents and counts over all documents.

    Equal texts count once.  What comes to the driver is bounded by the words of
    the labelled sample that lean towards toxic documents.
    """
    rows = training_texts(docs, labels, label_col, max_labelled, id_col, text_col)
    rows = stored(rows.groupBy(F.sha2("text", 256).alias("same")).agg(F.first("text").alias("text"), F.max("label").alias("label")).drop("same"), "labelled_texts")
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    toxic_docs, other_docs = sizes.get(1, 0), sizes.get(0, 0)
    counts = rows.mapInArrow(_document_counts, "hash long, toxic int, docs long").where("hash <> 0").groupBy("hash").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("docs")).otherwise(0)).alias("toxic"),
        F.sum(F.when(F.col("toxic") == 0, F.col("docs")).otherwise(0)).alias("other"))
    leaning = counts.where((F.col("toxic") >= 2) & (F.col("toxic") * max(1, other_docs) > 2 * F.col("other") * max(1, toxic_docs))).toArrow()
    if not len(leaning):
        return ToxicWords(np.empty(0, np.uint64), np.empty(0), 1.0)
    hashes = leaning["hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    hashes, toxic, other = hashes[order], leaning["toxic"].to_numpy()[order], leaning["other"].to_numpy()[order]

    corpus = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(
        _corpus_counts(hashes), "hash long, docs long").groupBy("hash").agg(F.sum("docs").alias("docs")).toArrow()
    everywhere = dict(zip(corpus["hash"].to_pylist(), corpus["docs"].to_pylist()))
    texts, words = max(1, everywhere[0]), max(1, everywhere[1])
    share = np.array([everywhere[h] for h in hashes.view(np.int64).tolist()]) / texts
    prior = PRIOR_DOCS * share + PRIOR_EACH
    in_toxic, in_other = (toxic + prior) / (toxic_docs + PRIOR_DOCS), (other + prior) / (other_docs + PRIOR_DOCS)
    log_odds = np.log(in_toxic / in_other)
    sure = log_odds > SURE * np.sqrt(1 / (toxic + prior) + 1 / (other + prior))
    # Chance per word of clean text: documents with the word, over the words of a document.
    # Three more documents are the usual upper bound for a word that was not seen at all.
    chances = (other[sure] + 3) / (other_docs + 3) / (words / texts)
    chances /= max(1.0, 2 * chances.sum())
    model = ToxicWords(hashes[sure], log_odds[sure], 1.0)
    uses = rows.where("label = 0").select("text").mapInArrow(_repeats(model), "once long, again long").agg(
        F.coalesce(F.sum("once"), F.lit(0)).alias("once"), F.coalesce(F.sum("again"), F.lit(0)).alias("again")).first()
    model.decay = _decay(chances, model.weights, GAP, min(1.0, (uses.again + 0.5) / (uses.once + 1)))
    return model


_PASSAGES = "struct<score:double,passages:array<struct<first_word:long,last_word:long,score:double>>>"


def toxic_passages(model: ToxicWords, text: Column) -> Column:
    """A text's score (0 to 1) and its passages that stand out, numbered by word from 0."""
    kind = pa.struct([("score", pa.float64()), ("passages", pa.list_(pa.struct(
        [("first_word", pa.int64()), ("last_word", pa.int64()), ("score", pa.float64())])))])

    @F.arrow_udf(_PASSAGES)
    def scan(texts: pa.Array) -> pa.Array:
        found = [{"score": 0.0, "passages": []} for _ in range(len(texts))]
        for row, length, places, weights, _ in _scored_words(model, texts):
            runs = maximal_runs(places, weights)
            # How far each run exceeds the highest score that chance is expected to reach in this length.
            beyond = [model.decay * score - np.log(length) for _, _, score in runs]
            standing_out = [r for r, b in zip(runs, beyond) if b > 0]
            evidence = sum(b for b in beyond if b > 0) or max(beyond)
            found[row] = {"score": float(np.exp(-np.exp(-max(evidence, -6.0)))),
                          "passages": [dict(zip(("first_word", "last_word", "score"), r)) for r in standing_out]}
        return pa.array(found, kind)

    return scan(text.cast("string"))


def scored_toxicity(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.5, label_col: str = "toxic",
    max_labelled: int = MAX_LABELLED, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """The id, ``held_out``, ``score``, ``predicted`` and ``passages`` of every document.

    ``predicted`` is 1 for a score of ``threshold`` or more.  Null and empty texts
    score 0, as does every text if no labelled document is toxic.
    """
    model = fit_toxic_words(docs, labels, label_col, max_labelled, id_col, text_col)
    scored = docs.select(F.col(id_col), held_out(id_col).alias("held_out"), toxic_passages(model, F.col(text_col)).alias("_found"))
    return scored.select(id_col, "held_out", "_found.score", (F.col("_found.score") >= threshold).cast("int").alias("predicted"),
                         "_found.passages")
