"""Session settings and output locations used by the jobs.

All times are UTC, so every job pins ``spark.sql.session.timeZone`` before it
builds a plan.  Jobs that write datasets put them under one output root: the
``candlewatch.output.dir`` setting if present, else a folder under the cluster's
``spark.checkpoint.dir``.  Only a local session with neither setting gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "candlewatch.output.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and return the session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, creating a local one only for a local session without one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="candlewatch-checkpoint-"))
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their datasets."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/candlewatch-output"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder name for one run of ``job`` that no earlier run used."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex}"


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and read it back, so that a lost executor costs a re-read only."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
