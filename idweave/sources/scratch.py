"""Intermediate tables stored in the cluster's shared checkpoint directory."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from idweave.sources.filesystem import TemporaryFolder, join_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_staged_in_scope: ContextVar[list[TemporaryFolder]] = ContextVar("staged_in_scope")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="idweave-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared folder that lasts for the application's lifetime and return its path."""
    return TemporaryFolder(spark, _get_checkpoint_dir(spark)).location


def stage(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize a DataFrame as a temporary Parquet table and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike ``checkpoint()``, it
    also allows column pruning downstream and gives Spark accurate size statistics, which
    determine the choice between broadcast and shuffle joins.
    """
    return _write(df, _staged_in_scope.get([]), partition_by)


def staged(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to stage its result and then delete its intermediate staged tables."""

    @wraps(build)
    def build_and_stage(*args, **kwargs) -> DataFrame:
        caller_scope = _staged_in_scope.get([])
        with scratch_scope():
            return _write(build(*args, **kwargs), caller_scope)

    return build_and_stage


def _write(df: DataFrame, scope: list, partition_by: Sequence[str] = ()) -> DataFrame:
    spark = df.sparkSession
    folder = TemporaryFolder(spark, _get_checkpoint_dir(spark))
    scope.append(folder)
    path = join_path(folder.location, "rows")
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables staged in the block on exit, so they do not accumulate in long jobs."""
    folders: list[TemporaryFolder] = []
    token = _staged_in_scope.set(folders)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for folder in folders:
            folder.remove()
