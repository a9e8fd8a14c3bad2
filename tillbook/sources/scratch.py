"""Scratch space in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillbook.session import is_local
from tillbook.sources.files import Folder
from tillbook.sources.parquet import write_parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty temporary directory that lasts until the application exits."""
    return Folder(spark, _shared_root(spark)).make_temporary(
        _unique_folder_name(purpose)
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this block's `materialize` output on exit. Required for long-running jobs."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch space and read it back.

    This truncates the lineage, ensures all downstream readers see the same rows, and gives the
    optimizer accurate size statistics for choosing join strategies.
    """
    root = Folder(df.sparkSession, _shared_root(df.sparkSession))
    name = _unique_folder_name("step")
    temp_dir = root.make_temporary(name)
    if cleanup_stack := _scope.get():
        cleanup_stack.callback(root.remove_temporary, name)
    return write_parquet(df, f"{temp_dir}/rows")


def _unique_folder_name(purpose: str) -> str:
    return f"tillbook-{purpose}-{uuid4().hex}"


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()
