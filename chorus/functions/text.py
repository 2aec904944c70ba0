"""Text column expressions: cleaning, tokens, hashtags, author buckets, labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentiment class names for classes 0..4.
SENTIMENT_LABELS = ["very negative", "negative", "neutral", "positive", "very positive"]

# Topic labels and their fixed category ids.
CATEGORY_IDS = {"#music": 1, "#movie": 2, "#food": 3, "#politics": 4, "#sport": 5}

# Photo-search tags and their fixed item ids.
MEDIA_TAG_IDS = {"music": 1, "movie": 2, "food": 3, "politics": 4, "sport": 5}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_post_text(text: str | Column) -> Column:
    """Delete everything but ASCII letters, '_' and the space, then lowercase."""
    return F.lower(F.regexp_replace(_col(text), r"[^a-zA-Z_ ]", ""))


def clean_name(name: str | Column) -> Column:
    """Delete everything but ASCII letters, then lowercase."""
    return F.lower(F.regexp_replace(_col(name), r"[^a-zA-Z]", ""))


def clean_caption(caption: str | Column) -> Column:
    """Replace everything but ASCII letters by a space, then lowercase."""
    return F.lower(F.regexp_replace(_col(caption), r"[^a-zA-Z]", " "))


def initial_bucket(cleaned: str | Column) -> Column:
    """Alphabet position 1..26 of the first character; NULL unless it is a-z."""
    c = _col(cleaned)
    return F.when(c.rlike("^[a-z]"), F.ascii(c) - F.lit(96)).cast("int")


def letter_words(text: str | Column) -> Column:
    """Maximal runs of a-z in the lowercased text, in order."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit("[a-z]+"), 0)


def alnum_words(text: str | Column) -> Column:
    """Maximal runs of letters and digits in the lowercased text."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(r"[\p{L}\p{N}]+"), 0)


def text_hashtags(text: str | Column) -> Column:
    """Tokens of the text split on single spaces that start with '#', kept exactly."""
    return F.filter(F.split(_col(text), " "), lambda t: t.startswith("#"))


def sentences(text: str | Column) -> Column:
    """Pieces of the text between '.', '!', '?' and line breaks; trimmed, non-empty."""
    pieces = F.transform(F.split(_col(text), r"[.!?\r\n]"), lambda s: F.trim(s))
    return F.filter(pieces, lambda s: F.length(s) > 0)


def sentiment_label(cls: str | Column) -> Column:
    """0..4 to its class name; anything else is NULL."""
    return F.get(F.array(*[F.lit(x) for x in SENTIMENT_LABELS]), _col(cls))


def sentiment_rating(cls: str | Column) -> Column:
    """Class + 1 as a rating; anything outside 0..4 is 0.0."""
    c = _col(cls)
    return F.when(c.between(0, 4), c.cast("double") + F.lit(1.0)).otherwise(F.lit(0.0))


def map_literal(mapping: dict) -> Column:
    """A small fixed mapping as a MapType literal."""
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def category_id(label: str | Column) -> Column:
    return F.try_element_at(map_literal(CATEGORY_IDS), _col(label)).cast("int")


def category_name(cid: str | Column) -> Column:
    return F.try_element_at(map_literal({v: k for k, v in CATEGORY_IDS.items()}), _col(cid))


def media_tag_id(tag: str | Column) -> Column:
    return F.try_element_at(map_literal(MEDIA_TAG_IDS), _col(tag)).cast("int")


def media_tag_name(item: str | Column) -> Column:
    return F.try_element_at(map_literal({v: k for k, v in MEDIA_TAG_IDS.items()}), _col(item))
