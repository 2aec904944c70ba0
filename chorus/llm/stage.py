"""Intermediate tables in the shared folder, so that a lost executor costs one stage at most."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from chorus.session import shared_root


def fresh_folder(spark, name: str) -> str:
    """A new folder name under the shared root; no other run uses it."""
    return f"{shared_root(spark)}/chorus/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, narrow: bool = False) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back, which cuts its lineage.

    ``narrow`` is for tables of a few numbers per document: they are written by
    two tasks per core at most, not as one small file per shuffle partition.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    if narrow:
        df = df.coalesce(2 * spark.sparkContext.defaultParallelism)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
