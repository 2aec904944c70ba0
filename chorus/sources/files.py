"""Stage outputs and the text formats jobs exchange."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def stage_done(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def input_version(spark: SparkSession, root: str, *tables: str) -> str:
    """A checksum of the names, sizes and times of the tables' files: another one once the input has changed."""
    jvm = spark.sparkContext._jvm
    found = []
    for table in tables:
        path = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{table}.parquet")
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        files = fs.listFiles(path, True)
        while files.hasNext():
            file = files.next()
            found.append(f"{file.getPath().getName()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()[:12]


def materialize(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Read a stage's stored output, or build, store and then read it.

    A stage counts as stored only when its ``_SUCCESS`` marker exists, so a
    stage that failed half-way is rebuilt.  Reading back from storage also cuts
    the lineage: later stages start from files, not from a recomputation.
    """
    if not stage_done(spark, path):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
