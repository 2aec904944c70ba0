"""Hard negatives against scoring every pair."""

import numpy as np
from pyspark.sql import functions as F

from chorus.llm import hard_negatives as module
from chorus.llm.hard_negatives import hard_negatives, hilbert_positions

SCHEMA = "vec_id long, label int, embedding array<double>, search string, score int, block int"


def plain(rows, low=30, high=90):
    """Everything from a full table of scores."""
    rows = sorted({r[0]: r for r in sorted(rows, key=lambda r: (r[1], r[2]), reverse=True)}.values())
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    size = max(len(r[2]) for r in rows)
    vectors = np.array([r[2] + [0.0] * (size - len(r[2])) for r in rows])
    found = set()
    for k in np.flatnonzero(ids % 10 == 0):
        scores = vectors @ vectors[k]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[k] and j != k][:5]:
            fits = [j for j in order if labels[j] != labels[k] and low * scores[p] <= 100 * scores[j] <= high * scores[p]]
            found |= {(int(ids[k]), int(ids[p]), rank, int(ids[j]), int(scores[p]), int(scores[j])) for rank, j in enumerate(fits[:10], 1)}
    return found


def run(spark, rows):
    table = spark.createDataFrame([(*row, "x", 1, 2) for row in rows], SCHEMA)
    found = hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found))
    return {tuple(row) for row in found}


def test_curve_visits_every_cell_step_by_step():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    along = cells[np.argsort(hilbert_positions(cells, 3))]
    assert len(set(hilbert_positions(cells, 3).tolist())) == 512
    assert (np.abs(np.diff(along, axis=0)).sum(axis=1) == 1).all()


def test_equals_scoring_all_pairs_with_ties(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_ROWS", 16)
    monkeypatch.setattr(module, "GROUP", 8)
    random = np.random.default_rng(3)
    rows = [(k, int(random.integers(0, 3)), random.integers(-2, 4, 5).astype(float).tolist()) for k in range(400)]
    # A third of the rows are copies of one vector.
    rows = [(k, label, rows[0][2] if k % 3 == 0 else vector) for k, label, vector in rows]
    assert run(spark, rows) == plain(rows)


def test_blocks_out_of_reach_are_not_read(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_ROWS", 50)
    random = np.random.default_rng(4)
    centres = np.eye(8) * 1000
    rows = [(k, k % 2, (centres[k % 8] + random.integers(0, 20, 8)).tolist()) for k in range(800)]
    vectors = spark.createDataFrame([(k, label, v) for k, label, v in rows], "id long, label long, vector array<double>")
    blocks = module.hilbert_blocks(vectors, 8)
    low, high = (np.array([row[0] for row in blocks.select(name).collect()]) for name in ("low", "high"))
    _, most = module._bounds(np.array([rows[0][2]]), low, high)
    assert (most > 900_000).sum() <= len(low) / 3
    assert run(spark, rows[:200]) == plain(rows[:200])


def test_rows_that_take_no_part(spark):
    good = [(k, k % 2, [1.0 + k % 3, 2.0]) for k in range(1, 30)]
    odd = [(None, 1, [1.0, 1.0]), (40, None, [9.0, 9.0]), (50, 1, None), (60, 0, [1.0, None]), (70, 0, [float("nan"), 1.0]),
           (80, 1, [float("inf"), 1.0]), (10, 0, [1.0, 2.0]), (90, 1, []), (31, 0, [5.0])]
    kept = [*good, (10, 0, [1.0, 2.0]), (90, 1, []), (31, 0, [5.0])]
    assert run(spark, good + odd) == plain(kept)
    assert run(spark, [(10, 1, [1.0])]) == set()
    assert run(spark, []) == set()
