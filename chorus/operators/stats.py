"""Exact medians per group without holding a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.session import ensure_checkpoint_dir

BUCKETS = 1024


def exact_medians(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """(keys..., median) with the mean of the two middle values for an even count.

    Each of a group's two middle ranks has a bracket of its own, which repeated
    equal-width histograms narrow about a thousand-fold per pass until it is a
    single value.  A pass is one aggregation, combined before the shuffle, so
    no task ever holds a group's values; equal values only count up.
    """
    data = df.select(*keys, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    ranks = F.array(F.floor((F.count(F.lit(1)) - 1) / 2), F.floor(F.count(F.lit(1)) / 2))
    state = data.groupBy(*keys).agg(
        F.min("_v").alias("_lo"), F.max("_v").alias("_hi"), F.array_distinct(ranks).alias("_ranks"))
    state = state.select(*keys, F.explode("_ranks").alias("_rank"), "_lo", "_hi", F.lit(0).cast("long").alias("_below"))
    # Each pass's brackets are checkpointed to the shared folder: the loop's
    # lineage stays short and a lost executor does not replay earlier passes.
    ensure_checkpoint_dir(df.sparkSession)
    state = state.checkpoint()
    closed = state.filter("_lo = _hi")
    while not (state := state.filter("_lo < _hi")).isEmpty():
        state = _narrow(data, state, keys).checkpoint()
        closed = closed.unionByName(state.filter("_lo = _hi"))
    return closed.groupBy(*keys).agg(F.avg("_lo").alias("median"))


def _narrow(data: DataFrame, brackets: DataFrame, keys: list[str]) -> DataFrame:
    """Each bracket cut down to the values of the bucket that holds its rank."""
    width = F.greatest(F.col("_hi") / BUCKETS - F.col("_lo") / BUCKETS, F.lit(5e-324))
    bucket = F.least((F.col("_v") - F.col("_lo")) / width, F.lit(BUCKETS - 1.0)).cast("int")
    inside = data.join(brackets, keys).filter(F.col("_v").between(F.col("_lo"), F.col("_hi")))
    counts = inside.groupBy(*keys, "_rank", "_below", bucket.alias("_b")).agg(
        F.count(F.lit(1)).alias("c"), F.min("_v").alias("lo"), F.max("_v").alias("hi"))
    buckets = counts.groupBy(*keys, "_rank", "_below").agg(
        F.array_sort(F.collect_list(F.struct("_b", "c", "lo", "hi"))).alias("_h"))
    # Walk the buckets, at most BUCKETS of them, to the one that holds the rank.
    start = F.struct(F.col("_below").alias("below"), F.lit(None).cast("double").alias("lo"), F.lit(None).cast("double").alias("hi"))

    def step(at, b):
        here = at["lo"].isNull() & (F.col("_rank") < at["below"] + b["c"])
        return F.struct(F.when(at["lo"].isNull() & ~here, at["below"] + b["c"]).otherwise(at["below"]).alias("below"),
                        F.when(here, b["lo"]).otherwise(at["lo"]).alias("lo"),
                        F.when(here, b["hi"]).otherwise(at["hi"]).alias("hi"))

    found = buckets.withColumn("_at", F.aggregate("_h", start, step))
    return found.select(*keys, "_rank", F.col("_at.lo").alias("_lo"), F.col("_at.hi").alias("_hi"), F.col("_at.below").alias("_below"))
