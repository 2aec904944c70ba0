"""Passages that documents share: the later document loses them.

A document's lines are read in runs: from each line on, as few lines as have
enough words together.  A run that several documents have is rare enough to
show that they overlap, and it pairs each of them with the first document that
has it.  A patience diff then aligns each pair: shared runs that occur once in
both, in their longest common order, are anchors, and equal lines next to them
join the block.  The later document loses the aligned blocks.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.llm.stage import stored


def line_runs(lines: list[int], words: list[int], min_words: int) -> tuple[list[int], list[int]]:
    """The hash and the end of the shortest run of ``min_words`` words from each line on, while there is one."""
    keys, ends, end, held = [], [], 0, 0
    data = np.array(lines, np.int64)
    for first, own in enumerate(words):
        while held < min_words and end < len(lines):
            held += words[end]
            end += 1
        if held < min_words:
            break
        keys.append(xxhash.xxh3_64_intdigest(data[first:end].tobytes()) - (1 << 63))
        ends.append(end)
        held -= own
    return keys, ends


def _in_common_order(anchors: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest selection of (earlier, later) places that rises in both; ``anchors`` rise in the second."""
    tops: list[int] = []
    pile: list[int] = []
    below: list[int] = []
    for k, (at, _) in enumerate(anchors):
        p = bisect_left(tops, at)
        below.append(pile[p - 1] if p else -1)
        tops[p : p + 1], pile[p : p + 1] = [at], [k]
    chain, k = [], pile[-1] if pile else -1
    while k >= 0:
        chain.append(anchors[k])
        k = below[k]
    return chain[::-1]


def shared_blocks(
    earlier: tuple[list[int], list[int]], later: tuple[list[int], list[int]], min_words: int
) -> list[tuple[int, int]]:
    """Blocks [first, end) of the later document's lines that the earlier one has too.

    Both are given as line hashes and word counts.  Blocks that were moved or
    occur again are found by aligning what is left, until nothing is shared.
    """
    keys_a, _ = line_runs(*earlier, min_words)
    keys_b, ends = line_runs(*later, min_words)
    shared = set(keys_a)
    count_a = Counter(keys_a)
    place = {key: k for k, key in reversed(list(enumerate(keys_a)))}
    left = [k for k, key in enumerate(keys_b) if key in shared]
    taken = np.zeros(len(later[0]), bool)
    while left:
        count_b = Counter(keys_b[k] for k in left)
        once = [k for k in left if count_b[keys_b[k]] == 1 and count_a[keys_b[k]] == 1]
        for a, b in _in_common_order([(place[keys_b[k]], k) for k in once or left]):
            first, end, a_end = b, ends[b], a + ends[b] - b
            while a and first and earlier[0][a - 1] == later[0][first - 1] and not taken[first - 1]:
                a, first = a - 1, first - 1
            while a_end < len(earlier[0]) and end < len(taken) and earlier[0][a_end] == later[0][end] and not taken[end]:
                a_end, end = a_end + 1, end + 1
            taken[first:end] = True
        left = [k for k in left if not taken[k : ends[k]].all()]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], taken, [False]]).astype(np.int8)))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


_LINES = "id long, version long, places array<int>, lines array<long>, words array<int>, keys array<long>"


def _read_lines(min_words: int):
    """The lines of every text that have words: where they are, their hashes and word counts, and the runs' hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: tuple[list, ...] = ([], [], [], [])
            for text in batch.column(2):
                found = [(k, line) for k, line in enumerate((text.as_py() or "").split("\n")) if line and not line.isspace()]
                lines = [xxhash.xxh3_64_intdigest(line.strip().encode()) - (1 << 63) for _, line in found]
                words = [len(line.split()) for _, line in found]
                for column, value in zip(columns, ([k for k, _ in found], lines, words, sorted(set(line_runs(lines, words, min_words)[0])))):
                    column.append(value)
            kinds = (pa.int32(), pa.int64(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array(c, pa.list_(kind)) for c, kind in zip(columns, kinds))],
                names=["id", "version", "places", "lines", "words", "keys"])

    return run


def _align(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                places = row["places"]
                blocks = shared_blocks((row["lines0"], row["words0"]), (row["lines"], row["words"]), min_words)
                if blocks:
                    rows.append({"id": row["id"], "version": row["version"], "blocks": [
                        {"first": places[first], "last": places[end - 1]} for first, end in blocks]})
            kind = pa.schema([("id", pa.int64()), ("version", pa.int64()), ("blocks", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))])
            yield pa.RecordBatch.from_pylist(rows, kind)

    return run


def without_shared_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50
) -> DataFrame:
    """``docs`` without the passages of at least ``min_words`` words that a document with a smaller id has.

    A passage is one or more whole lines; white space around a line and lines
    without words are ignored in the comparison.  The first document keeps its
    passage.  All rows and columns stay.  ``n_deleted_lines``, added or replaced,
    counts lines taken out; a copy of a whole document is left with an empty text.

    Null and empty texts and rows without an id stay as they are.  Rows that
    share an id are not compared with each other.  Each shared run leads to one
    pair per document, so a passage in very many documents costs no more than
    its lines.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(F.col(text_col)).alias("version"), F.col(text_col).cast("string").alias("text"))
    lines = stored(source.where("id is not null").mapInArrow(_read_lines(min_words), _LINES), "lines")
    runs = lines.select("id", "version", F.explode("keys").alias("key"))
    firsts = runs.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").drop("last")
    pairs = stored(runs.join(firsts, "key").where("id > first").select("id", "version", "first").distinct(), "overlaps", narrow=True)

    earlier = lines.select(F.col("id").alias("first"), F.col("lines").alias("lines0"), F.col("words").alias("words0"))
    both = pairs.join(lines.drop("keys"), ["id", "version"]).join(earlier, "first").drop("first")
    blocks = both.mapInArrow(_align(min_words), "id long, version long, blocks array<struct<first:int,last:int>>")
    blocks = blocks.groupBy(F.col("id").alias("_id"), F.col("version").alias("_version")).agg(
        F.array_distinct(F.flatten(F.collect_list("blocks"))).alias("_blocks"))

    cut, whole = blocks["_blocks"], docs[text_col]
    joined = docs.join(blocks, (docs[id_col] == blocks["_id"]) & (F.xxhash64(whole) == blocks["_version"]), "left")
    every = F.split(whole, "\n")
    left = F.filter(every, lambda _, k: ~F.exists(cut, lambda b: k.between(b["first"], b["last"])))
    text = F.when(cut.isNull(), whole).otherwise(F.array_join(left, "\n"))
    deleted = F.when(cut.isNull(), 0).otherwise(F.size(every) - F.size(left))
    return joined.select(
        *[text.alias(c) if c == text_col else docs[c] for c in docs.columns if c != "n_deleted_lines"],
        deleted.alias("n_deleted_lines"))
