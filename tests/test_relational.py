"""Lookups, prediction alignment and array intersections."""

from __future__ import annotations

from chorus.operators import relational as rl


def test_lookup_with_default(spark):
    df = spark.createDataFrame([(1,), (2,), (9,)], "item_id long")
    dim = spark.createDataFrame([(1, "one"), (2, "two"), (2, "two")], "item_id long, name string")
    got = sorted(map(tuple, rl.lookup(df, dim, "item_id", "name", default="Not found").collect()))
    assert got == [(1, "one"), (2, "two"), (9, "Not found")]


def test_align_and_intersect(spark):
    actual = spark.createDataFrame([(1, 1, 4.0), (1, 2, 3.0)], "user_id long, item_id long, rating double")
    pred = spark.createDataFrame([(1, 1, 3.5), (1, 1, 3.5)], "user_id long, item_id long, prediction double")
    assert rl.align_predictions(actual, pred).count() == 1
    arr = spark.createDataFrame([([3, 1, 2, 2], [2, 3, 3, 5])], "x array<int>, y array<int>")
    assert list(arr.select(rl.sorted_intersection("x", "y").alias("z")).first().z) == [2, 3]


def test_append_and_distinct_keys(spark):
    train = spark.createDataFrame([(1, 10, 4.0)], "user_id long, item_id long, rating double")
    personal = spark.createDataFrame([(0, 10, 5.0), (0, 11, 3.0)], "user_id long, item_id long, rating double")
    both = rl.append_rows(train, personal)
    assert both.count() == 3
    assert sorted(r.item_id for r in rl.distinct_keys(both, ["item_id"]).collect()) == [10, 11]
