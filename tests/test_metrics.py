"""Evaluation operators on hand-worked cases."""

from __future__ import annotations

import pytest

from chorus.operators import metrics as mt


def test_binary_auc_hand_case(spark):
    df = spark.createDataFrame([(0.9, True), (0.8, False), (0.7, True), (0.1, False)], "score double, positive boolean")
    r = mt.binary_auc(df).first()
    assert r.auc_roc == pytest.approx(0.75)
    # Points (recall, precision): (0, 1), (.5, 1), (.5, .5), (1, 2/3), (1, .5).
    assert r.auc_pr == pytest.approx(0.5 + 0.5 * (0.5 + 2 / 3) / 2)
    assert (r.n_pos, r.n_neg) == (2, 2)


def test_binary_auc_ties_count_half(spark):
    df = spark.createDataFrame([(0.5, True), (0.5, False)], "score double, positive boolean")
    assert mt.binary_auc(df).first().auc_roc == pytest.approx(0.5)


def test_binary_auc_one_class(spark):
    df = spark.createDataFrame([(0.5, True)], "score double, positive boolean")
    r = mt.binary_auc(df).first()
    assert r.auc_roc is None and r.auc_pr is None


def test_confusion_and_rates(spark):
    scored = spark.createDataFrame([("a", "a"), ("a", "b"), ("b", "b"), ("b", "b")], "label string, prediction string")
    labels = spark.createDataFrame([("a",), ("b",), ("c",)], "label string")
    cells = {(r.label, r.prediction): r.n for r in mt.confusion_matrix(scored, labels).collect()}
    assert len(cells) == 9 and cells[("a", "b")] == 1 and cells[("c", "c")] == 0
    rates = {r.label: (r.tpr, r.fpr) for r in mt.class_rates(mt.confusion_matrix(scored, labels)).collect()}
    assert rates["a"] == (0.5, 0.0) and rates["b"] == (1.0, 0.5) and rates["c"] == (None, 0.0)
    acc = mt.accuracy(scored).first()
    assert (acc.n, acc.accuracy) == (4, 0.75)
