"""Hard negatives: rows of another label that are nearly as similar to an anchor as its positives.

Rows are stored in blocks along a Hilbert curve, so that a block holds vectors
that lie close together, each block with the lowest and highest value per
dimension.  From these follow bounds for the inner product of an anchor with
any row of a block, and only blocks that can hold a result are read and
compared.  Nothing depends on how well the blocks part the data: the results
are exact, only the number of blocks read changes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chorus.llm.stage import stored

#: Rows in a block.
BLOCK_ROWS = 1024

#: So many searches and so many blocks meet when blocks are chosen.
GROUP = 1024

#: The curve runs through this many directions, in which the vectors differ most, each cut into 2^8 steps.
DIRECTIONS, BITS = 8, 8

#: The directions are found on so many rows at most.
FITTED_ROWS = 10_000


def hilbert_positions(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``cells``, whole numbers of ``bits`` bits per dimension.

    For each bit from the highest, the rest of the curve is turned the way its
    part of the cube asks for; what is left is the position in Gray code.
    """
    x = cells.T.astype(np.uint64).copy()
    one = np.uint64(1)
    for bit in range(bits - 1, 0, -1):
        below = (one << np.uint64(bit)) - one
        for axis in x:
            up = (axis >> np.uint64(bit)) & one == 1
            swap = np.where(up, 0, (x[0] ^ axis) & below).astype(np.uint64)
            x[0] ^= np.where(up, below, swap).astype(np.uint64)
            axis ^= swap
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    turn = np.zeros(x.shape[1], np.uint64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> np.uint64(bit)) & one == 1, (one << np.uint64(bit)) - one, 0).astype(np.uint64)
    x ^= turn
    position = np.zeros(x.shape[1], np.uint64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            position = (position << one) | ((axis >> np.uint64(bit)) & one)
    return position


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    """List rows as lines of a matrix; shorter ones are filled up with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (lengths == dims).all():
        return values.reshape(len(lengths), dims)
    lines = np.zeros((len(lengths), dims))
    lines[np.arange(dims) < lengths[:, None]] = values
    return lines


def _positions(vectors: DataFrame, dims: int) -> DataFrame:
    """``vectors`` with the ``position`` of each on the curve."""
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(FITTED_ROWS).select("vector").toArrow()["vector"].combine_chunks()
    sample = _matrix(sample, dims)
    centre = sample.mean(axis=0)
    axes = np.linalg.eigh((sample - centre).T @ (sample - centre))[1][:, ::-1][:, :DIRECTIONS]
    along = (sample - centre) @ axes
    low, high = along.min(axis=0), along.max(axis=0)
    step = np.where(high > low, (high - low) / (1 << BITS), 1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.clip(((_matrix(batch["vector"], dims) - centre) @ axes - low) // step, 0, (1 << BITS) - 1)
            # Signed numbers sort like the positions.
            position = (hilbert_positions(cells) ^ np.uint64(1 << 63)).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(position)], names=[*batch.schema.names, "position"])

    return vectors.mapInArrow(place, "id long, label long, vector array<double>, position long")


def hilbert_blocks(vectors: DataFrame, dims: int) -> DataFrame:
    """Stored blocks of ``vectors`` (id, label, vector): ``low`` and ``high`` per dimension, and the rows as bytes."""
    ordered = _positions(vectors, dims).repartitionByRange("position", "id").sortWithinPartitions("position", "id")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in (*batches, None):
            if batch is not None:
                rest.append(batch)
            if not rest:
                return
            table = pa.Table.from_batches(rest)
            end = len(table) if batch is None else len(table) // BLOCK_ROWS * BLOCK_ROWS
            for row in range(0, end, BLOCK_ROWS):
                part = table.slice(row, min(BLOCK_ROWS, end - row)).combine_chunks()
                lines = _matrix(part["vector"].combine_chunks(), dims)
                yield pa.RecordBatch.from_pylist([{
                    "low": lines.min(axis=0).tolist(), "high": lines.max(axis=0).tolist(), "ids": part["id"].to_numpy().tobytes(),
                    "labels": part["label"].to_numpy().tobytes(), "vectors": lines.tobytes()}], schema=packed)
            rest = table.slice(end).to_batches()

    packed = pa.schema([
        ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64())), ("ids", pa.binary()), ("labels", pa.binary()), ("vectors", pa.binary())])
    blocks = ordered.mapInArrow(pack, "low array<double>, high array<double>, ids binary, labels binary, vectors binary")
    return stored(blocks.withColumn("block", F.monotonically_increasing_id()), "vector_blocks")


def _bounds(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest possible inner product of each query with any vector of each block."""
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


def _compared(searches: DataFrame, blocks: DataFrame, dims: int, same_label: bool, k: int, first_only: bool) -> DataFrame:
    """(search, id, score): the best ``k`` rows for each search in each block that it has to read.

    With ``first_only`` a search reads just one block of each group of blocks:
    the one whose scores lie nearest to the upper end of its window.
    """
    pages = -(-blocks.count() // GROUP)
    shares = -(-searches.count() // GROUP)
    asking = searches.withColumn("page", F.explode(F.sequence(F.lit(0), F.lit(pages - 1)))).withColumn(
        "share", F.pmod(F.xxhash64("search"), F.lit(shares)))
    zones = blocks.select("block", "low", "high", F.pmod(F.xxhash64("block"), F.lit(pages)).alias("page")).withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))

    def choose(asking: pa.Table, zones: pa.Table) -> pa.Table:
        found = []
        if len(asking) and len(zones):
            queries = _matrix(asking["vector"].combine_chunks(), dims)
            least, most = asking["least"].to_numpy(), asking["most"].to_numpy()
            low, high = _bounds(queries, *(_matrix(zones[name].combine_chunks(), dims) for name in ("low", "high")))
            reads = (high >= least[:, None]) & (low <= most[:, None])
            if first_only:
                aim = np.minimum(most, high.max(axis=1))[:, None]
                nearest = np.where(reads, np.abs(low + high - 2 * aim), np.inf).argmin(axis=1)
                reads &= np.arange(len(zones)) == nearest[:, None]
            numbers, labels = asking["search"].to_numpy(), asking["label"].to_numpy()
            for block, rows in zip(zones["block"].to_pylist(), reads.T, strict=True):
                if rows.any():
                    found.append({"chosen": block, "search": numbers[rows].tobytes(), "own": labels[rows].tobytes(),
                                  "least": least[rows].tobytes(), "most": most[rows].tobytes(), "queries": queries[rows].tobytes()})
        return pa.Table.from_pylist(found, schema=visit)

    visit = pa.schema([("chosen", pa.int64()), *[(name, pa.binary()) for name in ("search", "own", "least", "most", "queries")]])
    visits = asking.groupBy("page", "share").cogroup(zones.groupBy("page", "share")).applyInArrow(
        choose, "chosen long, search binary, own binary, least binary, most binary, queries binary")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                numbers, own, ids, labels = (np.frombuffer(batch[name][row].as_py(), np.int64) for name in ("search", "own", "ids", "labels"))
                least, most, queries, vectors = (np.frombuffer(batch[name][row].as_py(), np.float64) for name in ("least", "most", "queries", "vectors"))
                scores = queries.reshape(-1, dims) @ vectors.reshape(-1, dims).T
                fits = (scores >= least[:, None]) & (scores <= most[:, None]) & ((labels == own[:, None]) == same_label)
                if same_label:
                    fits &= ids != numbers[:, None]
                scores[~fits] = -np.inf
                if k < len(ids):
                    fits &= scores >= np.partition(scores, -k, axis=1)[:, -k, None]
                line, place = np.nonzero(fits)
                order = np.lexsort((ids[place], -scores[line, place], line))
                line, place = line[order], place[order]
                best = np.arange(len(line)) - np.searchsorted(line, line) < k
                line, place = line[best], place[best]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers[line]), pa.array(ids[place]), pa.array(scores[line, place])], names=["search", "id", "score"])

    read = visits.join(blocks.select("block", "ids", "labels", "vectors"), F.col("chosen") == F.col("block")).drop("chosen", "block")
    return read.mapInArrow(compare, "search long, id long, score double")


def _best(searches: DataFrame, blocks: DataFrame, dims: int, same_label: bool, k: int) -> DataFrame:
    """(search, id, score, rank) of the best ``k`` rows in each search's window; ties by the smaller id.

    ``searches``: (search, label, vector, least, most).  What the first block
    holds raises the lower end of the window, and with it the bound that other
    blocks must reach.
    """
    order = Window.partitionBy("search").orderBy(F.desc("score"), "id")
    first = _compared(searches, blocks, dims, same_label, k, first_only=True)
    reached = first.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == k).select(
        F.col("search").alias("_search"), F.col("score").alias("_reached"))
    raised = searches.join(reached, F.col("search") == F.col("_search"), "left").withColumn(
        "least", F.greatest("least", "_reached")).drop("_search", "_reached")
    found = _compared(stored(raised, "raised_searches"), blocks, dims, same_label, k, first_only=False)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def hard_negatives(
    rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low_percent: int = 30, high_percent: int = 90,
    id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
) -> DataFrame:
    """The best negatives for each anchor and each of its positives.

    A score is the inner product of two vectors of whole numbers; it is exact up
    to 2^53.  The positives of an anchor, a row for which ``anchors`` holds, are
    the ``positives`` other rows of its label with the highest scores.  The
    negatives for one of them are the first ``negatives`` rows of other labels
    whose score is between ``low_percent`` and ``high_percent`` of the
    positive's.  Higher scores come first, then smaller ids.  An anchor without
    a positive, and a positive without a negative, have no rows.

    Rows without an id or a label, without a vector, or with a component that is
    null, infinite or not a number take no part.  Ids and labels are whole
    numbers.  Vectors shorter than the longest are filled up with zeros.  Of rows
    that share an id, the one with the smallest label, then vector, counts.
    Other columns are not read.
    """
    spark = rows.sparkSession
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = rows.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
    vectors = vectors.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & F.coalesce(finite, F.lit(False)))
    vectors = stored(vectors.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("_row")).select("id", "_row.*"), "vectors")
    dims = vectors.agg(F.max(F.size("vector"))).first()[0]
    if not dims or vectors.where("anchor").isEmpty():
        return spark.createDataFrame([], RESULT)

    blocks = hilbert_blocks(vectors.drop("anchor"), dims)
    everywhere = vectors.where("anchor").select(
        F.col("id").alias("search"), "label", "vector", F.lit(float("-inf")).alias("least"), F.lit(float("inf")).alias("most"))
    same = _best(everywhere, blocks, dims, True, positives).select(
        F.col("search").alias("anchor_id"), F.col("id").alias("positive_id"), F.col("score").cast("long").alias("positive_score"))
    windows = same.where("positive_score >= 0").join(everywhere.select("search", "label", "vector"), F.col("anchor_id") == F.col("search")).select(
        F.monotonically_increasing_id().alias("search"), "label", "vector",
        F.expr(f"cast(({low_percent} * positive_score + 99) div 100 as double)").alias("least"),
        F.expr(f"cast(({high_percent} * positive_score) div 100 as double)").alias("most"),
        "anchor_id", "positive_id", "positive_score")
    windows = stored(windows, "score_windows")
    other = _best(windows.select("search", "label", "vector", "least", "most"), blocks, dims, False, negatives).select(
        F.col("search").alias("_window"), "rank", F.col("id").alias("negative_id"), F.col("score").cast("long").alias("negative_score"))
    return windows.join(other, F.col("search") == F.col("_window")).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
