"""Session helpers shared by every job."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; all stored times are UTC instants."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster uses for checkpoints.

    Iterative jobs cut their lineage there. A cluster names the folder in
    ``spark.checkpoint.dir``, as its machines share no local disk. Only a
    session that runs on one machine (``local[...]``) gets a temporary folder
    if none is named.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.match(r"local(\[|$)", sc.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; iterative jobs need a shared checkpoint folder"
            )
        configured = tempfile.mkdtemp(prefix="crowdsift-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def build_session(app_name: str = "crowdsift", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs assume (UTC, adaptive execution)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    return spark


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint folder and read it back.

    This cuts lineage like ``checkpoint()`` and also resets the optimizer's
    size estimates to the real file sizes. Iterative jobs need the latter:
    a checkpointed frame keeps the estimate of the plan it came from, and
    estimates of chained joins multiply, so they would grow without bound
    over the rounds.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def save(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
