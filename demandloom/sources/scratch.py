"""Scratch space in the shared folder that ``spark.checkpoint.dir`` names.

Intermediate results are written there instead of being kept on executors, so losing an executor
loses nothing, and later passes read only the columns that they need.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from demandloom.sources.folders import Folder
from demandloom.sources.sizes import register_file_size

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_roots: dict[tuple[str, str], str] = {}
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def stage(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize ``df`` to scratch space and read it back, by default in its own session.

    The files are deleted when the enclosing ``scratch_scope`` exits, or otherwise when the
    application does.
    """
    spark = spark or df.sparkSession
    if scope := _scope.get():
        folder = scope.enter_context(
            Folder(spark, _scratch_root(spark)).temporary_child("stage")
        )
        path = f"{folder}/rows"
    else:
        path = _scratch_path(spark, "stage")
    df.write.parquet(path)
    return register_file_size(
        Folder(spark, path).size(), spark.read.schema(df.schema).parquet(path)
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the data staged within a block or decorated function when it exits.

    Any DataFrame returned from the scope must be backed by stored tables, not staged data.
    """
    with ExitStack() as stack:
        stack.callback(_scope.reset, _scope.set(stack))
        yield


def resolve_output_folder(
    spark: SparkSession, output: str | None, job_name: str
) -> str:
    """Return ``output`` if set, or a scratch folder that is deleted when the application exits."""
    return str(output).rstrip("/") if output else _scratch_path(spark, job_name)


def _scratch_path(spark: SparkSession, prefix: str) -> str:
    return f"{_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def _scratch_root(spark: SparkSession) -> str:
    shared_path = _shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_path)
    if cache_key not in _scratch_roots:
        _scratch_roots[cache_key] = Folder(spark, shared_path).child_until_exit(
            "demandloom"
        )
    return _scratch_roots[cache_key]


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    checkpoint_dir = checkpoint_dir or spark.sparkContext.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise ValueError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )
