"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rollcall.sources.files import HadoopPath

_temp_paths: ContextVar[list[HadoopPath] | None] = ContextVar(
    "temporary_steps", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rollcall-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for a scratch directory."""
    return f"{get_checkpoint_dir(spark)}/rollcall/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so that it is computed once and survives executor loss.

    Unlike a checkpoint, Parquet supports column and partition pruning and gives the planner accurate size statistics.
    The directory is deleted when the enclosing ``temporary_steps`` block exits, or otherwise at application exit.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.partitionBy(*partition_by).parquet(path)
    if (cleanup_paths := _temp_paths.get()) is None:
        HadoopPath(spark, path).remove_at_exit()
    else:
        cleanup_paths.append(HadoopPath(spark, path))
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_steps() -> Iterator[None]:
    """Delete data materialized in the block on exit, so that long-running streams do not accumulate directories."""
    token = _temp_paths.set(cleanup_paths := [])
    try:
        yield
    finally:
        _temp_paths.reset(token)
        for path in cleanup_paths:
            path.remove()
