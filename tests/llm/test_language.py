"""Language identification: counts against a plain count, held-out texts, odd rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from chorus.llm import language
from chorus.llm.language import identified_languages, sequence_counts
from tests.conftest import data_dir


def plain_counts(text: str) -> Counter:
    words = "".join(c.lower() if c.isalpha() else " " for c in text).split()
    found = Counter()
    for word in words:
        padded = f" {word} "
        for size in (1, 2, 3):
            found.update(padded[k : k + size] for k in range(len(padded) - size + 1) if padded[k : k + size].strip())
    return found


def spelled(gram: int) -> str:
    codes = [gram >> 42, gram >> 21 & 0x1FFFFF, gram & 0x1FFFFF]
    # A gap is 0; leading zeros of shorter sequences are no gaps.
    return "".join(chr(c) if c else " " for c in codes)


@pytest.mark.parametrize("text", ["Élan vital, ça va?\n\n42 İx", "a", "  a b  ", "日本語 テキスト", "x1y", "Straße ÉÉ", ""])
def test_counts_equal_a_plain_count(text):
    found = Counter()
    for gram, n in zip(*sequence_counts(text), strict=True):
        found[spelled(int(gram)).strip()] += int(n)
    expected = Counter()
    for gram, n in plain_counts(text.replace("İ", "i")).items():
        expected[gram.strip()] += n
    assert found == expected


def test_long_texts_are_counted_in_runs(monkeypatch):
    text = "le chat noir et la souris " * 40
    whole = sequence_counts(text)
    monkeypatch.setattr(language, "RUN_CHARACTERS", 37)
    parts = sequence_counts(text)
    assert [x.tolist() for x in whole] == [x.tolist() for x in parts]


def test_held_out_documents_are_recognised(spark):
    docs = spark.read.parquet(data_dir("sf0.01/documents.parquet"))
    known = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 != 1
    found = identified_languages(docs, known).join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang is not null")
    right, total = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 250 and right / total > 0.98


def test_odd_rows(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "le chat et le chien", "fr"), (3, None, "en"), (4, "", "fr"), (5, "123 !?", "en"),
            (None, "the dog", None), (6, "le chien", None), (6, "le chien", None)]
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, lang string, gram string, score int")
    found = [tuple(row) for row in identified_languages(docs, F.col("doc_id") < 6).collect()]
    assert sorted((str(i), held, lang) for i, held, lang, _ in found) == [
        ("1", False, "en"), ("2", False, "fr"), ("3", False, "und"), ("4", False, "und"), ("5", False, "und"),
        ("6", True, "fr"), ("6", True, "fr"), ("None", True, "en")]
    assert all(0 <= score <= 1 for *_, score in found)
    nothing_known = identified_languages(docs, F.lit(False)).collect()
    assert {(row.lang_pred, row.score) for row in nothing_known} == {("und", 0.0)}
    assert identified_languages(docs.limit(0), F.lit(True)).count() == 0
