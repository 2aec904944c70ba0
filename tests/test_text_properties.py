"""Column expressions against plain-Python statements of the same rules, on generated text."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from chorus.functions import text as tx

PIECES = st.sampled_from(list("ab #xY_.!?\n\t,@é1 ") + ["#a", "x#b", "😀", "  "])
TEXTS = st.lists(st.lists(PIECES, max_size=30).map("".join), min_size=1, max_size=30)


def _hashtags(text):
    return [t for t in text.split(" ") if t.startswith("#")]


def _sentences(text):
    return [p.strip(" ") for p in re.split(r"[.!?\r\n]", text) if p.strip(" ")]


def _words(text):
    return re.findall(r"[a-z]+", text.lower())


@settings(max_examples=8, deadline=None)
@given(TEXTS)
def test_hashtags_sentences_and_words(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    rows = df.select("id", tx.text_hashtags("text").alias("h"), tx.sentences("text").alias("s"),
                     tx.letter_words("text").alias("w"), tx.clean_post_text("text").alias("c")).collect()
    for r in rows:
        t = texts[r.id]
        assert list(r.h) == _hashtags(t)
        assert list(r.s) == _sentences(t)
        assert list(r.w) == _words(t)
        assert r.c == re.sub(r"[^a-zA-Z_ ]", "", t).lower()


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(st.sampled_from(list("aZ_ 1é#")), max_size=8), min_size=1, max_size=20))
def test_initial_bucket(spark, names):
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "id int, name string")
    rows = df.select("id", tx.initial_bucket(tx.clean_post_text("name")).alias("b")).collect()
    for r in rows:
        cleaned = re.sub(r"[^a-zA-Z_ ]", "", names[r.id]).lower()
        want = ord(cleaned[0]) - 96 if cleaned and "a" <= cleaned[0] <= "z" else None
        assert r.b == want
