"""Folder operations on any file system accessible through the session's Hadoop configuration."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable
from contextlib import closing
from functools import cache

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return f"file:{_create_local_temp_folder()}"


@cache
def _create_local_temp_folder() -> str:
    """Create a per-process temporary folder that is deleted on exit."""
    folder = tempfile.mkdtemp(prefix="samefolk-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_folder_path(spark: SparkSession, label: str, parent: str | None = None) -> str:
    """Return a unique path under ``parent``, which defaults to the shared folder."""
    return f"{parent or get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified path, including its scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to ``folder``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    depth = pattern.count("/") + 1
    matches = [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]
    return sorted("/".join(path.split("/")[-depth:]) for path in matches)


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_atomically(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> None:
    """Call ``write`` to create a file or folder at a hidden path, then rename it to ``path``.

    Readers never see a partial write. Raises ``FileExistsError`` if ``path`` already exists.
    """
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    write(temp_path)
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path) or not file_system.rename(
        _resolve_hadoop_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} was written by another job")


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file using ``write_atomically``."""

    def write(temp_path: str) -> None:
        file_system, hadoop_path = _resolve_hadoop_path(spark, temp_path)
        with closing(file_system.create(hadoop_path)) as stream:
            stream.write(text.encode())

    write_atomically(spark, path, write)


class RunFolderTracker:
    """Track the folders and files created by one run, and allow only those to be deleted."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: set[str] = set()

    def make(self, parent: str, prefix: str) -> str:
        """Register and return a unique path under ``parent`` for the caller to write to."""
        path = f"{parent}/{prefix}{uuid.uuid4().hex}"
        self._made.add(path)
        return path

    def publish_text(self, path: str, text: str) -> None:
        """Write a small text file atomically, and track it only if the write succeeds."""
        publish_text(self._spark, path, text)
        self._made.add(path)

    def holds(self, path: str) -> bool:
        return path in self._made or any(
            path.startswith(f"{tracked_path}/") for tracked_path in self._made
        )

    def remove(self, path: str) -> None:
        if not self.holds(path):
            raise PermissionError(f"{path} was not made by this run")
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, path)
        file_system.delete(hadoop_path, True)
        self._made.discard(path)

    def remove_all(self) -> None:
        for path in sorted(self._made):
            self.remove(path)
