"""Near-duplicate documents by SuperMinHash signatures, banding and exact verification.

Every shingle of a document visits the signature's slots in an order of its own
and offers ``rank + random`` to each.  A slot keeps the least offer.  Since a
later rank can't beat an earlier one, a document is finished as soon as every
slot is below the next rank.  Because the shingles spread over the slots, the
signature varies less than one with independent hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.llm.components import components
from chorus.llm.stage import stored
from chorus.llm.words import WHITE_SPACE, byte_values, hashed_words, mix, shingle_set

#: Slots of a signature, a power of two.
SLOTS = 512
#: Chance of missing a pair that is exactly as similar as asked for.
MISS = 5e-4

_RANK = np.uint64(52)
_STEP = np.uint64(0xD1B54A32D192ED03)
#: Slots go into bands in this order.  A shingle visits the slots in equal steps, so those it
#: wins in a short text are evenly spread and could otherwise touch every band.
_SHUFFLED = np.argsort(mix(np.arange(1, SLOTS + 1, dtype=np.uint64)))


def signature(shingles: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash of a non-empty set of 64-bit hashes."""
    least = np.full(slots, np.iinfo(np.uint64).max, np.uint64)
    last = np.uint64(slots - 1)
    stride = (shingles >> np.uint64(16)) | np.uint64(1)
    block = max(1, 4096 // len(shingles))
    for rank in range(0, slots, block):
        ranks = np.arange(rank, min(slots, rank + block), dtype=np.uint64)[:, None]
        offers = (ranks << _RANK) | (mix(shingles + ranks * _STEP) >> np.uint64(12))
        np.minimum.at(least, ((shingles + stride * ranks) & last).ravel(), offers.ravel())
        if least.max() < (rank + block) << 52:
            break
    return least


def band_rows(similarity: float, slots: int = SLOTS, miss: float = MISS) -> int:
    """Most slots per band for which a pair of this similarity shares a band, but for a chance of ``miss``."""
    fits = [r for r in range(1, 33) if (1 - similarity**r) ** (slots // r) <= miss]
    return max(fits, default=1)


def _digits(slots: np.ndarray) -> np.ndarray:
    """The last four bits of every slot: first all last bits, 64 to a number, then all last but one, and so on."""
    bits = (slots[None, :] >> np.arange(4, dtype=np.uint64)[:, None]).astype(np.uint8) & 1
    return np.packbits(bits, axis=1).view(np.int64).ravel()


def _equal_digits(a: str, b: str) -> Column:
    """In how many slots the columns ``a`` and ``b`` of digits agree."""
    words = SLOTS // 64

    def differ(word: int) -> Column:
        return reduce(Column.bitwiseOR, [F.get(a, F.lit(k)).bitwiseXOR(F.get(b, F.lit(k))) for k in range(word, 4 * words, words)])

    return SLOTS - sum((F.bit_count(differ(word)) for word in range(words)), F.lit(0))


def least_equal(similarity: float, crowded: bool) -> int:
    """Slots that agree in their digits, at least, for a pair of this similarity: 3.5 deviations under the mean.

    With fewer shingles than slots, shingles rarely meet in a slot, and the
    deviation is at most four fifths of that of independent hashes.
    """
    chance = similarity + (1 - similarity) / 16
    deviation = (SLOTS * chance * (1 - chance)) ** 0.5 * (1.0 if crowded else 0.8)
    return int(SLOTS * chance - 3.5 * deviation)


def _bands(slots: np.ndarray, rows: int) -> np.ndarray:
    count = SLOTS // rows
    table = slots[_SHUFFLED[: count * rows]].reshape(count, rows)
    total = np.arange(count, dtype=np.uint64)
    for k in range(rows):
        total = mix(total * _STEP + table[:, k])
    return total.view(np.int64)


def _sketch(size: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = byte_values(WHITE_SPACE)
        for batch in batches:
            counts, low, high, bands, digits = [], [], [], [], []
            for _, words in hashed_words(batch.column(1), values):
                found = shingle_set(words, size)
                counts.append(len(found))
                low.append(int(found.sum(dtype=np.uint64).view(np.int64)))
                high.append(int(mix(found ^ _STEP).sum(dtype=np.uint64).view(np.int64)))
                slots = signature(found) if len(found) else None
                bands.append(None if slots is None else _bands(slots, rows))
                digits.append(None if slots is None else _digits(slots))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(low, pa.int64()),
                 pa.array(high, pa.int64()), pa.array(bands, pa.list_(pa.int64())), pa.array(digits, pa.list_(pa.int64()))],
                names=["id", "n_shingles", "low", "high", "bands", "digits"])

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = byte_values(WHITE_SPACE)
        for batch in batches:
            ids = batch.column(0)
            for first in range(0, len(batch), 512):
                part = batch.column(1).slice(first, 512)
                found = [shingle_set(words, size).view(np.int64) for _, words in hashed_words(part, values)]
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, 512), pa.array(found, pa.list_(pa.int64()))], names=["id", "shingles"])

    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("_b"))
    both = pairs.join(right, "b").join(left, "a")
    fits = (100 * F.least(F.size("_a"), F.size("_b"))) >= percent * F.greatest(F.size("_a"), F.size("_b"))
    shared = F.size(F.array_intersect("_a", "_b"))
    alike = F.when(fits, 100 * shared >= percent * (F.size("_a") + F.size("_b") - shared)).otherwise(False)
    return both.where(alike).select("a", "b").distinct()


def _untested(shared: DataFrame, groups: DataFrame, tested: DataFrame, digits: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a bucket, lie in different groups, have not been compared and look similar enough.

    Signatures are compared first, by a few bits of each slot, so that most
    copies that were edited too much need no exact comparison.  In a bucket, the
    members of its largest group are not paired with each other.
    """
    member = shared.join(groups, shared.id == groups.node, "left").select(
        "bucket", "id", "n", F.coalesce("root", "id").alias("root"))
    sizes = member.groupBy("bucket", "root").agg(F.count("*").alias("size"))
    mixed = sizes.groupBy("bucket").agg(F.max_by("root", "size").alias("main"), F.count("*").alias("groups"))
    member = member.join(mixed.where("groups > 1").drop("groups"), "bucket").join(digits, "id")
    member = stored(member, "mixed_buckets", narrow=True)

    crowded = F.greatest("n", "n2") > SLOTS
    enough = F.when(crowded, least_equal(percent / 100, True)).otherwise(least_equal(percent / 100, False))
    outside = member.where("root <> main").select("bucket", *[F.col(c).alias(f"{c}2") for c in ("id", "n", "root", "digits", "bands")])
    pairs = outside.join(member, "bucket").where(
        (F.col("root") != F.col("root2"))
        & (100 * F.least("n", "n2") >= percent * F.greatest("n", "n2"))
        & (_equal_digits("digits", "digits2") >= enough)
        # A pair that shares several buckets comes from the first of them only.
        & (F.array_min(F.array_intersect("bands", "bands2")) == F.col("bucket")))
    pairs = pairs.select(F.least("id", "id2").alias("a"), F.greatest("id", "id2").alias("b")).distinct()
    return pairs.join(tested, ["a", "b"], "left_anti")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Group documents that are linked by similar texts.

    Words are runs of characters other than ASCII white space, A-Z as a-z.  Two
    documents are linked if their sets of ``shingle_words``-word shingles have
    ``100 * intersection >= percent * union``.  Documents with equal sets are one
    class and are compared once.  Returns one row per input row:

    * the id, under its own name
    * ``n_shingles``: size of the document's set
    * ``component_id``: the smallest id it reaches over links, itself included
    * ``kept``: whether it is that document

    Links are first sought between each bucket's members and its smallest id,
    then between all members of a bucket that are still apart, so a large group
    of copies is not compared pair by pair.  A null or blank text has no
    shingles and no links.  A text with fewer words than a shingle is one
    shingle.  Rows that share an id count as one document.  A row without an id
    is kept and has no component.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = stored(
        source.mapInArrow(
            _sketch(shingle_words, band_rows(percent / 100)),
            "id long, n_shingles long, low long, high long, bands array<long>, digits array<long>"),
        "sketches")
    texts = sketches.where("n_shingles > 0 and id is not null")
    classes = stored(texts.groupBy("low", "high", "n_shingles").agg(F.min("id").alias("first_id")), "classes", narrow=True)
    banded = texts.join(classes.select(F.col("first_id").alias("id")), "id", "left_semi").select(
        "id", F.col("n_shingles").alias("n"), F.explode("bands").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(F.min("id").alias("centre"), F.max("id").alias("other")).where("centre < other")
    shared = stored(banded.join(buckets.drop("other"), "bucket"), "buckets")
    sets = stored(
        source.join(shared.select("id").distinct(), "id", "left_semi").mapInArrow(
            _sets(shingle_words), "id long, shingles array<long>"),
        "shingle_sets")

    first = stored(shared.where("id > centre").select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct(), "pairs", narrow=True)
    groups = components(_confirmed(first, sets, percent))
    rest = _untested(shared, groups, first, texts.select("id", "digits", "bands").dropDuplicates(["id"]), percent)
    more = stored(_confirmed(rest, sets, percent), "more_links", narrow=True)
    if not more.isEmpty():
        groups = components(more.unionByName(groups.select(F.col("root").alias("a"), F.col("node").alias("b"))))

    found = classes.join(groups, classes.first_id == groups.node, "left").select(
        "low", "high", F.col("n_shingles").alias("n"), F.coalesce("root", "first_id").alias("component_id"))
    same = (sketches.low == found.low) & (sketches.high == found.high) & (sketches.n_shingles == found.n)
    component = F.when(sketches.id.isNotNull(), F.coalesce("component_id", "id"))
    return sketches.join(found, same, "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
