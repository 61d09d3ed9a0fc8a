"""Scratch space in the shared folder configured by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from coverlake.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a temporary one only in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="coverlake-"))
    return context.getCheckpointDir()


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a new folder path on shared storage, cleaned up on scope or application exit."""
    if scope_folder := _scope_folder.get():
        return f"{scope_folder}/{uuid.uuid4().hex}"
    return files.TemporaryFolder(spark, get_checkpoint_folder(spark)).path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a block's scratch data on exit, so long-running applications don't leak storage."""
    folder = files.TemporaryFolder(spark, get_checkpoint_folder(spark))
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the rows once, write them to scratch space as Parquet and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics for later joins.
    """
    spark = rows.sparkSession
    path = f"{new_scratch_folder(spark)}/rows"
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)
