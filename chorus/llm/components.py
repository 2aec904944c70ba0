"""Connected components of a large graph: union-find within batches, then star rounds between them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.llm.stage import stored

_LINKS = "a long, b long"


#: Links that one task unites at a time.
BLOCK = 250_000


def _forest(links: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Links from every node to the smallest node that it is connected with."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while (up := parent.setdefault(top, top)) != top:
            top = up
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    for batch in links:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    nodes = [x for x in parent if root(x) != x]
    return pa.RecordBatch.from_arrays(
        [pa.array([root(x) for x in nodes], pa.int64()), pa.array(nodes, pa.int64())], names=["a", "b"])


def _unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The forests of blocks of links."""
    block, size = [], 0
    for batch in batches:
        if size + len(batch) > BLOCK and block:
            yield _forest(block)
            block, size = [], 0
        block.append(batch)
        size += len(batch)
    yield _forest(block)


def _pull(links: DataFrame, upward: bool) -> DataFrame:
    """Link each node's neighbours to the smallest one; only the larger or only the smaller neighbours."""
    if upward:
        sides = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    least = sides.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    near = sides.join(least, "a")
    moved = near.where("b > a") if upward else near.unionByName(least.select("a", F.col("a").alias("b"), "least"))
    return moved.select(F.col("least").alias("a"), "b").where("a < b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is the smallest node it reaches.

    Union-find replaces each block of links by a forest.  If there are several
    blocks, star rounds join their forests until no link changes.  A node with
    very many links costs no more than its links: minima combine before the
    shuffle, and no task holds a component.
    """
    links = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b"), "links", narrow=True)
    blocks = -(-links.count() // BLOCK)
    links = stored(links.coalesce(max(1, blocks)).mapInArrow(_unite, _LINKS).distinct(), "forests", narrow=True)
    settled = blocks <= 1
    while not settled:
        moved = stored(_pull(_pull(links, upward=True), upward=False), "links", narrow=True)
        settled = moved.exceptAll(links).isEmpty() and links.exceptAll(moved).isEmpty()
        links = moved
    return links.select(F.col("b").alias("node"), F.col("a").alias("root")).unionByName(
        links.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct())
