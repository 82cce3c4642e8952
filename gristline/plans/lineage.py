"""Checkpointing and materialisation of intermediate results so they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's checkpoint directory, which all executors share.

    It is configured through `spark.checkpoint.dir`, which may only be left unset in local mode.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="gristline-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory for one run's files."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Write `df` to a reliable checkpoint so that multiple jobs can read it without recomputation."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialise(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to Parquet and read it back. For large tables this uses far less storage than a checkpoint."""
    path = new_work_dir(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
