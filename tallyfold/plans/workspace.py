"""The shared folder that jobs write intermediate tables, reports and checkpoints to.

On a cluster this is the folder named by ``spark.checkpoint.dir`` (shared
storage every executor can reach). Only a local session without that setting
gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up only for local sessions that lack one."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        base = tempfile.mkdtemp(prefix="tallyfold-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and continue from there.

    Used where several branches of a plan read the same intermediate: the
    branches then scan the checkpoint instead of re-running its lineage, and
    a lost executor does not send the job back to the raw input.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/tallyfold/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once into a new Parquet table in the shared folder and continue from there.

    Like :func:`materialize`, but compressed and read by column: the better
    choice for large intermediates of which later steps need a part.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
