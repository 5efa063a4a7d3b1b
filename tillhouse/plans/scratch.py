"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

import re
import tempfile
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_checkpointed: WeakSet[DataFrame] = WeakSet()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, setting it on the SparkContext if needed.

    It may be left unconfigured only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a temporary directory on shared storage that is deleted when the application exits."""
    return Folder(spark, get_checkpoint_folder(spark)).create_temporary(prefix).path


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and truncate its lineage, unless it is already checkpointed."""
    if df not in _checkpointed:
        get_checkpoint_folder(df.sparkSession)
        df = df.checkpoint()
        _checkpointed.add(df)
    return df


def checkpoint_as_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` like :func:`checkpoint`, but as Parquet so that later reads benefit from column pruning."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, prefix)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
