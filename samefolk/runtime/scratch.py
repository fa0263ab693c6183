"""Materialize intermediate tables in the cluster's shared folder.

A materialized table survives executor loss, truncates lineage in iterative jobs, and gives the
optimizer accurate size statistics for choosing join strategies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from samefolk.runtime.folders import RunFolderTracker, get_shared_folder, size_in_bytes

T = TypeVar("T")

_SMALL_FILE_COUNT = 64
_active_scope: ContextVar[RunFolderTracker | None] = ContextVar(
    "scratch_scope", default=None
)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables written inside this context when it exits.

    DataFrames read those tables lazily, so save any results before leaving the context.
    """
    tracker = RunFolderTracker(spark)
    token = _active_scope.set(tracker)
    try:
        yield
    finally:
        _active_scope.reset(token)
        tracker.remove_all()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a new path in the shared folder, cleaned up by the active ``scratch_scope``, if any."""
    return (_active_scope.get() or RunFolderTracker(spark)).make(
        get_shared_folder(spark), "scratch-"
    )


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Truncate lineage by writing ``df`` and reading it back in ``spark`` or its own session."""
    spark = spark or df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def repartition_if_few_files(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a saved table with fewer files than cores, ahead of expensive per-row work.

    Spark sizes tasks by bytes, so it would otherwise process such a table in one or two tasks.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys) if len(df.inputFiles()) < parallelism else df
    )


@contextmanager
def scans_of_at_most(spark: SparkSession, n_bytes: int) -> Iterator[None]:
    """Temporarily cap the size of the session's file scan partitions at ``n_bytes``."""
    config_key = "spark.sql.files.maxPartitionBytes"
    original_value = spark.conf.get(config_key)
    if (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            original_value
        )
        <= n_bytes
    ):
        yield
        return
    spark.conf.set(config_key, n_bytes)
    try:
        yield
    finally:
        spark.conf.set(config_key, original_value)


def is_input_smaller_than(df: DataFrame, n_bytes: int) -> bool:
    """Return whether ``df`` is known to read only a few files totalling under ``n_bytes``."""
    files = df.inputFiles()
    sizes = (size_in_bytes(df.sparkSession, unquote(file)) for file in files)
    return 0 < len(files) <= _SMALL_FILE_COUNT and sum(sizes) < n_bytes


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps that submit Spark jobs concurrently, and return their results."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
