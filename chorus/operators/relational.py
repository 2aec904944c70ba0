"""Small relational helpers: lookups, aligned predictions, bag unions and distinct keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup(df: DataFrame, dim: DataFrame, on: str | Sequence[str], value: str, default=None) -> DataFrame:
    """Adds ``value`` from a dimension table (ids to names, names to ids); keys it lacks get ``default``.

    Spark broadcasts the dimension if it is small.
    """
    keys = [on] if isinstance(on, str) else list(on)
    joined = df.join(dim.select(*keys, value).dropDuplicates(keys), keys, "left")
    if default is not None:
        joined = joined.withColumn(value, F.coalesce(F.col(value), F.lit(default)))
    return joined


def align_predictions(actual: DataFrame, predicted: DataFrame, keys: Sequence[str] = ("user_id", "item_id")) -> DataFrame:
    """Actual ratings with their prediction; one prediction per key, unscored keys dropped."""
    one = predicted.groupBy(*keys).agg(F.first("prediction").alias("prediction"))
    return actual.join(one, list(keys))


def append_rows(base: DataFrame, extra: DataFrame) -> DataFrame:
    """Bag union by column name, e.g. personal ratings into a training set."""
    return base.unionByName(extra)


def distinct_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols).distinct()


def sorted_intersection(x: str | Column, y: str | Column) -> Column:
    """Deduplicated, ascending intersection of two arrays."""
    a = F.col(x) if isinstance(x, str) else x
    b = F.col(y) if isinstance(y, str) else y
    return F.array_sort(F.array_intersect(a, b))
