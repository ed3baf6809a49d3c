"""Working directories in the shared storage configured by ``spark.checkpoint.dir``."""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.files import FileSystemClient

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return _get_local_root()


@functools.cache
def _get_local_root() -> str:
    return tempfile.mkdtemp(prefix="riskloom-")


def generate_output_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path for a job that has no configured output directory."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write an intermediate result to shared storage as Parquet and read it back.

    Unlike a cache, it survives executor loss, and each later scan reads only the columns it needs.
    The files are deleted when the application or an enclosing ``short_lived_results`` block exits.
    """
    spark = df.sparkSession
    path, delete_dir = FileSystemClient(spark).new_scratch_folder(
        get_shared_root(spark)
    )
    if cleanup := _cleanup_stack.get():
        cleanup.callback(delete_dir)
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_results() -> Iterator[None]:
    """Delete results materialized in the block on exit, so streams do not leak temporary files."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield
