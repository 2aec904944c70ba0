"""Clustering: SQL for the exact jobs, brute force for the iterative ones."""

from __future__ import annotations

import numpy as np
import pytest
from chorus.operators.stats import exact_medians


def _brute_lloyd(ids, x, k, metric, centre_of, max_iter=20):
    order = np.argsort(ids)
    centres = x[order[:k]].copy()
    for _ in range(max_iter):
        if metric == "euclidean":
            d = np.sqrt(((x[:, None, :] - centres[None]) ** 2).sum(-1))
        else:
            d = np.abs(x[:, None, :] - centres[None]).sum(-1)
        assign = d.argmin(1)
        new = centres.copy()
        for c in range(k):
            if (assign == c).any():
                new[c] = x[assign == c].mean(0) if centre_of == "mean" else np.median(x[assign == c], 0)
        if np.array_equal(new, centres):
            break
        centres = new
    if metric == "euclidean":
        d = np.sqrt(((x[:, None, :] - centres[None]) ** 2).sum(-1))
    else:
        d = np.abs(x[:, None, :] - centres[None]).sum(-1)
    return d.argmin(1), d.min(1)


def test_exact_medians_with_narrowing(spark):
    rng = np.random.default_rng(3)
    vals = np.concatenate([rng.normal(size=999), np.full(300, 0.25)])
    df = spark.createDataFrame([(1, float(v)) for v in vals], "g int, v double")
    got = exact_medians(df, ["g"], "v").first().median
    assert got == float(np.median(vals))


def test_exact_medians_with_many_equal_values(spark):
    values = {0: [float(k % 2) for k in range(30_000)], 1: [0.0] * 50_001 + [1.0, 2.0], 2: [1.0], 3: [1e308, -1e308, 3.0]}
    df = spark.createDataFrame([(g, v) for g, vs in values.items() for v in vs], "g int, v double")
    assert {r.g: r.median for r in exact_medians(df, ["g"], "v").collect()} == {0: 0.5, 1: 0.0, 2: 1.0, 3: 3.0}
