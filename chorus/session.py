"""Session defaults and shared work folders.

Jobs that cut lineage, keep stream checkpoints or publish tables write under
the shared folder the cluster names in ``spark.checkpoint.dir``.  On a
cluster the setting is required and its absence is an error; only a
single-machine (``local``) session without it gets a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app: str = "chorus", conf: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE and skew handling on."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and published tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
            )
        # A single-machine session: its own machine is the only place tasks run.
        root = tempfile.mkdtemp(prefix="run-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str, source: str, *parameters: object) -> str:
    """A stable folder for one job over one input with these parameters.

    A rerun or a restart after a failure finds its own checkpoints and stage
    outputs there.
    """
    location = source if "://" in source else os.path.abspath(source)
    key = "\n".join([location.rstrip("/"), *map(str, parameters)])
    return f"{shared_root(spark)}/chorus/{job}/{hashlib.sha1(key.encode()).hexdigest()[:12]}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job: what it returns stays readable whatever runs later."""
    return f"{shared_root(spark)}/chorus/{job}/run-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/chorus/_rdd_checkpoints")
