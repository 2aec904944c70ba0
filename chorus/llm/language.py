"""Language of a text by rank-order profiles of its letter sequences.

A profile lists the most frequent sequences of one to three letters, in order.
Each language has one, counted over all texts known to be in it.  A text is in
the language whose profile its own is least out of place with: for every
sequence of the text, the difference between its two ranks, or the length of a
profile where the language doesn't list it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Of texts that are longer, so many characters are counted at a time.
RUN_CHARACTERS = 1 << 20

#: More languages than this are taken for a mistake in the column: their profiles go to every task.
MAX_LANGUAGES = 2_000

UNKNOWN = "und"

_letters = np.empty(0, np.uint32)


def _lower_letters() -> np.ndarray:
    """For every code point its lower-case letter, or 0 if it is no letter."""
    global _letters
    if not len(_letters):
        found = np.zeros(0x110000, np.uint32)
        for code in range(0x110000):
            letter = chr(code)
            if letter.isalpha():
                found[code] = ord(letter.lower()[0])
        _letters = found
    return _letters


def _run_counts(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    letters = _lower_letters()[codes]
    letters = np.concatenate([np.zeros(1, np.uint32), letters, np.zeros(1, np.uint32)]).astype(np.int64)
    # One gap between words, as each word is counted with a gap on either side.
    letters = letters[np.append(True, (letters[1:] != 0) | (letters[:-1] != 0))]
    one, two, three = letters, letters[:-1], letters[:-2]
    pairs = (two << 21) | letters[1:]
    triples = (three << 42) | (letters[1:-1] << 21) | letters[2:]
    return np.unique(np.concatenate([one[one != 0], pairs, triples[letters[1:-1] != 0]]), return_counts=True)


def sequence_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Sequences of one to three letters of the whole text and how often each stands in it.

    Three code points of 21 bits make a sequence's number; 0 stands for the gap at a word's end.
    """
    codes = np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)
    letters = _lower_letters()
    counted, at = [], 0
    while at < len(codes):
        end = at + RUN_CHARACTERS
        while end < len(codes) and letters[codes[end - 1]]:  # a run ends between words
            end += 1
        if letters[codes[at:end]].any():
            counted.append(_run_counts(codes[at:end]))
        at = end
    return _added(counted)


def _added(counted: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    if len(counted) == 1:
        return counted[0]
    if not counted:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    found, place = np.unique(np.concatenate([grams for grams, _ in counted]), return_inverse=True)
    total = np.zeros(len(found), np.int64)
    np.add.at(total, place, np.concatenate([counts for _, counts in counted]))
    return found, total


def _counts_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums per language and sequence over each batch."""
    for batch in batches:
        by_language: dict[str, list] = {}
        sizes: dict[str, int] = {}
        for text, lang in zip(batch["text"], batch["lang"].to_pylist(), strict=True):
            counted = by_language.setdefault(lang, [])
            counted.append(sequence_counts(text.as_py()))
            sizes[lang] = sizes.get(lang, 0) + len(counted[-1][0])
            if sizes[lang] > 1 << 20:
                by_language[lang] = [_added(counted)]
                sizes[lang] = 0
        for lang, counted in by_language.items():
            grams, counts = _added(counted)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], ["lang", "gram", "n"])


def language_profiles(texts: DataFrame, size: int = 400) -> DataFrame:
    """(lang, gram, rank) of each language's ``size`` most frequent sequences, from (text, lang) of all given texts."""
    known = texts.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    counts = known.mapInArrow(_counts_by_language, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size).drop("n")


class _Ranker:
    """Compares texts with all profiles at once."""

    def __init__(self, profiles: list[tuple[str, int, int]], size: int):
        self.size = size
        self.languages = sorted({lang for lang, _, _ in profiles})
        self.grams = np.unique(np.array([gram for _, gram, _ in profiles], np.int64))
        row = {lang: k for k, lang in enumerate(self.languages)}
        # The last column is for sequences that no language lists.
        self.ranks = np.full((len(self.languages), len(self.grams) + 1), -1, np.int32)
        places = np.searchsorted(self.grams, [gram for _, gram, _ in profiles])
        for (lang, _, rank), place in zip(profiles, places, strict=True):
            self.ranks[row[lang], place] = rank

    def language(self, text: str | None) -> tuple[str, float]:
        grams, counts = sequence_counts(text)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        top = grams[np.lexsort((grams, -counts))[: self.size]]
        place = np.searchsorted(self.grams, top)
        place[self.grams[np.minimum(place, len(self.grams) - 1)] != top] = len(self.grams)
        ranks = self.ranks[:, place]
        apart = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(1, len(top) + 1)))
        distance = apart.sum(axis=1) / (self.size * len(top))
        best = int(distance.argmin())
        return self.languages[best], float(1 - min(distance[best], 1.0))


def identified_languages(
    docs: DataFrame, known: Column, size: int = 400, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """(id, held_out, lang_pred, score) of every document.

    Profiles are learnt from the documents for which ``known`` holds; for the
    others ``held_out`` is true.  ``score`` is 1 less the mean distance to the
    chosen profile, as a share of the largest one possible.

    Null texts and texts without a letter are ``und`` with a score of 0, and so
    are all texts if no document has a language to learn from.  Documents whose
    language is null teach nothing.  Of languages at equal distance the first by
    name is chosen.  Repeated rows count as often as they stand there; other
    columns are neither read nor returned.
    """
    docs = docs.select(
        F.col(id_col), F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"),
        F.coalesce(known, F.lit(False)).alias("_known"))
    profiles = [tuple(row) for row in language_profiles(docs.where("_known").select("text", "lang"), size)
                .limit(MAX_LANGUAGES * size + 1).collect()]
    if len(profiles) > MAX_LANGUAGES * size:
        raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} values to learn")

    @F.pandas_udf("lang_pred string, score double")
    def language(texts):
        import pandas as pd

        ranker = _Ranker(profiles, size)
        return pd.DataFrame([ranker.language(text) for text in texts], columns=["lang_pred", "score"])

    scored = docs.withColumn("_found", language("text"))
    return scored.select(F.col(docs.columns[0]), (~F.col("_known")).alias("held_out"), "_found.lang_pred", "_found.score")
