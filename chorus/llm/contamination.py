"""Test items that turn up inside training documents.

An item is short and a document may be long, so their similarity says little;
what counts is the share of the item's shingles that the document contains.
Items are put in partitions by size.  The sketch of an item is its shingles with
the lowest hashes, and each partition sets how many: so many that a document
which contains enough of the item has one of them for certain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from chorus.llm.stage import stored


#: Letters of scripts that put no spaces between words.
_UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def _words(text: str) -> Column:
    """Runs of letters and digits, in lower case; in scripts without spaces, single letters."""
    lower = F.lower(F.coalesce(F.col(text).cast("string"), F.lit("")))
    spaced = F.when(lower.rlike(_UNSPACED), F.regexp_replace(lower, f"({_UNSPACED})", " $1 ")).otherwise(lower)
    return F.array_remove(F.split(spaced, r"[^\p{L}\p{N}]+"), "")


def _starts(size: int) -> Column:
    """Where each shingle of the column ``words`` starts; none if there are fewer words."""
    last = F.size("words") - size + 1
    return F.when(last > 0, F.sequence(F.lit(1), F.greatest(last, F.lit(1)))).otherwise(F.array().cast("array<int>"))


def _hashes(size: int) -> Column:
    return F.transform(_starts(size), lambda i: F.xxhash64(*[F.get("words", i + (k - 1)) for k in range(size)]))


def _shingles(size: int) -> Column:
    return F.transform(_starts(size), lambda i: F.concat_ws(" ", F.slice("words", i, size)))


def _item_shingles(items: DataFrame, size: int, percent: int) -> DataFrame:
    """(item_id, shingle, hash, n_words, n_shingles, in_sketch), one row per distinct shingle of an item.

    An item with fewer than ``size`` words is one shingle of its ``n_words``.
    """
    words = items.select("item_id", _words("text").alias("words")).withColumn("n_words", F.least(F.size("words"), F.lit(size)))
    listed = None
    for n_words in range(1, size + 1):
        part = words.where(F.col("n_words") == n_words).select(
            "item_id", "n_words", F.explode(F.arrays_zip(_shingles(n_words).alias("shingle"), _hashes(n_words).alias("hash"))).alias("s"))
        part = part.select("item_id", "n_words", "s.shingle", "s.hash")
        listed = part if listed is None else listed.unionByName(part)
    listed = listed.distinct()
    sizes = listed.groupBy("item_id").agg(F.count("*").alias("n_shingles"))
    # Partition p holds the items of 2^p to 2^(p+1) - 1 shingles; its largest size sets the sketch.
    largest = F.pow(F.lit(2.0), F.floor(F.log2("n_shingles")) + 1) - 1
    sketch = F.floor(largest * (100 - percent) / 100) + 1
    order = W.partitionBy("item_id").orderBy("hash", "shingle")
    return listed.join(sizes, "item_id").withColumn("in_sketch", F.row_number().over(order) <= sketch)


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Pairs of a document and a test item of which it contains at least ``percent`` % of the shingles.

    Words are runs of letters and digits in lower case, so case, punctuation and
    line breaks don't hide an item.  Returns one row per pair: the document's id,
    ``item_id``, ``n_shingles`` (distinct shingles of the item), ``n_shared``
    (those in the document) and ``containment``.

    An item with fewer words than a shingle is found where all its words follow
    each other; in scripts without spaces, letters count as words.  A text
    without letters or digits and a row without an id match nothing.  Rows that
    share an id count as one document or item.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    tests = items.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("text")).where("item_id is not null")
    wanted = stored(_item_shingles(tests, shingle_words, percent), "item_shingles")
    sketch = stored(wanted.where("in_sketch").select("item_id", "hash"), "item_sketches")

    # At most shingle_words numbers: shorter shingles are made only for items that are so short.
    sizes = sorted(row.n_words for row in wanted.select("n_words").distinct().collect())
    if not sizes:
        sizes = [shingle_words]

    hashed = source.select("id", _words("text").alias("words")).select(
        "id", F.explode(F.concat(*[_hashes(size) for size in sizes])).alias("hash"))
    candidates = stored(hashed.join(sketch, "hash").select("id", "item_id").distinct(), "candidates")

    suspects = source.join(candidates.select("id").distinct(), "id", "left_semi")
    spelled = suspects.select("id", _words("text").alias("words")).select(
        "id", F.explode(F.array_distinct(F.concat(*[_shingles(size) for size in sizes]))).alias("shingle"))
    shared = (
        spelled.join(wanted.select("item_id", "shingle", "n_shingles"), "shingle")
        .groupBy("id", "item_id", "n_shingles").agg(F.countDistinct("shingle").alias("n_shared"))
        .where(F.col("n_shared") * 100 >= F.col("n_shingles") * percent)
    )
    return shared.join(candidates, ["id", "item_id"], "left_semi").select(
        F.col("id").alias(id_col), "item_id", "n_shingles", "n_shared",
        (F.col("n_shared") / F.col("n_shingles")).alias("containment"))


def without_test_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without those that contain a test item; all columns and all other rows stay."""
    found = contained_items(docs, items, id_col=id_col, **options).select(F.col(id_col).alias("_found")).distinct()
    return docs.join(found, docs[id_col] == found["_found"], "left_anti")
