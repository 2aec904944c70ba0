"""Mixing of sources by temperature: small sources are repeated, but not too often.

A source's weight is its share of all tokens raised to an exponent between 0
(all sources alike) and 1 (as they are).  The exponent is found by bisection.
Each source's documents are dealt into blocks; every pass over the source takes
its blocks in a new order, until the source's token budget is spent.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from chorus.llm.stage import stored

#: Halvings of the exponent's range; it is then known to a millionth.
STEPS = 20


def _mix_at(totals: DataFrame, exponent: float, budget: float | None) -> dict[str, float]:
    """What an exponent leads to: the weights' entropy, most passes over a source, their scale, the budget."""
    powered, passes = F.pow("share", F.lit(exponent)), F.pow("share", F.lit(exponent - 1))
    scale, logs, most, least, tokens = totals.agg(
        F.sum(powered), F.sum(powered * F.log("share")), F.max(passes), F.min(passes), F.sum("tokens")).first()
    # Without a budget, the source that is passed over least is taken once in whole.
    spent = budget if budget is not None else tokens * scale / least
    return {"entropy": math.log(scale) - exponent * logs / scale, "passes": spent * most / (tokens * scale),
            "scale": scale, "budget": spent}


def _exponent(totals: DataFrame, budget: float | None, max_passes: float, entropy: float | None) -> float:
    """The exponent that meets the entropy, or else the least one that keeps within ``max_passes``."""
    low, high = 0.0, 1.0

    def flat_enough(exponent: float) -> bool:
        at = _mix_at(totals, exponent, budget)
        return at["entropy"] <= entropy if entropy is not None else at["passes"] <= max_passes

    if flat_enough(low):
        return low
    for _ in range(STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if flat_enough(middle) else (middle, high)
    return high


def mixed_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    max_passes: float = 4.0,
    entropy: float | None = None,
    budget: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """The documents to train on, one row per use: id, source, ``tokens``, ``epoch``, ``position``.

    A document has one token per word and one for its end.  ``entropy`` (natural
    logarithm) sets how even the weights are; without it they are as even as
    possible with no source passed over more than ``max_passes`` times.
    ``budget`` is the number of tokens to take.  Without it, the largest source
    is taken once in whole and the others at least once, so no document is lost.
    With a budget, a source ends with the document that reaches its share.

    Reading in order of ``position`` (0 to 1) meets all sources at their weights
    throughout.  Rows without a source form a source of their own, and empty
    texts count by their end.  A row without an id is used like any other.
    Repeated rows are separate documents.
    """
    words = F.size(F.array_remove(F.split(F.coalesce(F.col(text_col).cast("string"), F.lit("")), r"\s+"), ""))
    sized = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        (words + 1).cast("long").alias("tokens"))
    sized = stored(sized.withColumn("draw", F.xxhash64("id", "tokens", F.lit(seed))), "sized_documents")
    totals = sized.groupBy("source").agg(F.sum("tokens").alias("all_tokens"), F.count("*").alias("docs"))
    whole = sized.agg(F.sum("tokens")).first()[0]
    if whole is None:
        return sized.select(F.col("id").alias(id_col), F.col("source").alias(source_col), "tokens",
                            F.lit(1).alias("epoch"), F.lit(0.0).alias("position"))
    totals = stored(totals.select(
        F.col("source").alias("name"), F.col("all_tokens").alias("tokens"), (F.col("all_tokens") / whole).alias("share"),
        F.ceil(F.sqrt("docs")).alias("blocks")), "source_totals")
    exponent = _exponent(totals, budget, max_passes, entropy)
    at = _mix_at(totals, exponent, budget)
    # Half a token of slack, so that rounding starts no extra pass.
    due = F.pow("share", F.lit(exponent)) * (at["budget"] / at["scale"]) - 0.5
    totals = totals.select("name", "blocks", F.col("tokens").alias("source_tokens"), due.alias("due"))

    placed = sized.join(totals, sized.source.eqNullSafe(totals.name)).drop("name").withColumn(
        "block", F.pmod("draw", "blocks"))
    per_pass = W.partitionBy("source", "epoch").orderBy(F.xxhash64("block", "epoch", F.lit(seed)), "block")
    blocks = (
        placed.groupBy("source", "block", "source_tokens", "due").agg(F.sum("tokens").alias("size"))
        .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.greatest(F.ceil(F.col("due") / F.col("source_tokens")), F.lit(1)).cast("int"))))
        .withColumn("start", F.sum("size").over(per_pass) - F.col("size") + (F.col("epoch") - 1) * F.col("source_tokens"))
        .where(F.col("start") < F.col("due"))
    )
    blocks = stored(blocks.select(
        F.col("source").alias("name"), F.col("block").alias("number"), "epoch", "start",
        (F.col("start") + F.col("size") > F.col("due")).alias("cut")), "block_order")

    same = placed.source.eqNullSafe(blocks.name) & (placed.block == blocks.number)
    used = placed.join(blocks, same)
    within = W.partitionBy("source", "epoch", "block").orderBy(F.xxhash64("draw", "epoch"), "id")
    last = used.where("cut").withColumn(
        "start", F.col("start") + F.sum("tokens").over(within.rowsBetween(W.unboundedPreceding, 0)) - F.col("tokens")
    ).where(F.col("start") < F.col("due"))
    return used.where("not cut").unionByName(last).select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "tokens", "epoch",
        F.least(F.col("start") / F.greatest("due", F.lit(1.0)), F.lit(1.0)).alias("position"))
