"""Parquet table storage with atomic commits, so readers never see partial writes.

Every write goes to a new folder. A small commit file then lists the folders that make up each
table, so a job that fails at any point leaves the last commit intact::

    <root>/<table>/write=<id>/[<column>=<value>/...]part-*.parquet
    <root>/_commits/<number>.json

A store supports a single writer and any number of concurrent readers. A job that commits often,
such as a streaming query, cleans up its own older commit files.
"""

from __future__ import annotations

import copy
import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from samefolk.runtime import folders
from samefolk.runtime.frames import quoted
from samefolk.runtime.scratch import run_concurrently

Partition = tuple[int, ...]

# Number of writes, each covering the same number of appends, that are compacted into one.
MERGE_FACTOR = 8
# Retain recent commits so that a reader can still open the latest one it just listed.
KEPT_COMMITS = 16


class MissingTable(FileNotFoundError):
    """Raised when the store has no committed table with the given name."""


class SortSpec(NamedTuple):
    """The sort order within each output file, and the Parquet write options.

    If ``file`` is set, each partition gets at most one file per value of it, regardless of size.
    ``is_placed`` means that each file's rows are already in one task, so no shuffle is needed.
    """

    columns: Sequence[str] = ()
    options: Mapping[str, object] = {}
    file: Column | None = None
    is_placed: bool = False


def _parse_partition(folder: str) -> Partition:
    return tuple(int(segment.partition("=")[2]) for segment in folder.split("/")[1:])


def _parse_write_id(folder: str) -> str:
    return folder.partition("/")[0]


def _split_folders(
    table_folders: list[str], only: Iterable[Partition] | None
) -> tuple[list[str], list[str]]:
    """Split folders into those matching a partition prefix in ``only`` (None: all) and the rest."""
    prefixes = {()} if only is None else set(map(tuple, only))
    matched, unmatched = [], []
    for folder in table_folders:
        values = _parse_partition(folder)
        is_match = any(values[:n] in prefixes for n in range(len(values) + 1))
        (matched if is_match else unmatched).append(folder)
    return matched, unmatched


def _repartition_for_write(
    df: DataFrame, partition_by: Sequence[str], single_files: bool, sorting: SortSpec
) -> DataFrame:
    """Colocate each partition's rows so that small partitions don't get one file per task.

    Adaptive query execution splits large partitions across multiple tasks again.
    """
    if sorting.is_placed:
        return df
    if sorting.file is not None:
        return df.repartition(*partition_by, sorting.file)
    if single_files:
        return df.repartition(*partition_by) if partition_by else df.repartition(1)
    return df.hint("rebalance", *partition_by) if partition_by else df


class Store:
    """A set of tables under ``root``, which defaults to a new folder in shared cluster storage.

    Tables can be partitioned by low-cardinality integer columns, such as linkage and party.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = folders.qualify_path(
            spark, root or folders.new_folder_path(spark, "output")
        )
        self._own = folders.RunFolderTracker(spark)
        self._size_of = cache(partial(folders.size_in_bytes, spark))
        self._in_transaction = False
        self._state = {"commit": 0, "batch_id": -1, "tables": {}}
        if last_commit := self._last_commit():
            self._state = json.loads(
                folders.read_text(spark, self._commit_file(last_commit))
            )

    def _commit_file(self, commit_number: int) -> str:
        return f"{self.root}/_commits/{commit_number:010d}.json"

    def _last_commit(self) -> int:
        file_names = folders.find(self.spark, f"{self.root}/_commits", "*.json")
        return int(file_names[-1].removesuffix(".json")) if file_names else 0

    def _commit(self) -> None:
        if self._last_commit() != self._state["commit"]:
            raise FileExistsError(
                f"another job has written to {self.root} in the meantime"
            )
        self._state["commit"] += 1
        self._own.publish_text(
            self._commit_file(self._state["commit"]), json.dumps(self._state)
        )

    def reopen(self) -> Store:
        """Reopen the store at its latest commit, for a later step of the same run."""
        reopened = Store(self.spark, self.root)
        reopened._own = self._own
        return reopened

    @property
    def next_commit(self) -> int:
        return self._state["commit"] + 1

    @property
    def table_names(self) -> list[str]:
        return sorted(self._state["tables"])

    @property
    def written_names(self) -> list[str]:
        """The names of all tables with files in storage, committed or not."""
        return sorted(
            set(map(_parse_write_id, folders.find(self.spark, self.root, "*/write=*")))
        )

    def note(self, name: str) -> dict | None:
        """Return the named metadata entry committed with the tables, if any."""
        return self._state.get("notes", {}).get(name)

    def set_note(self, name: str, metadata: dict) -> None:
        with self.transaction():
            self._state.setdefault("notes", {})[name] = metadata

    @property
    def last_batch(self) -> int:
        """The id of the last committed streaming micro-batch, or -1 if there is none."""
        return self._state["batch_id"]

    @contextmanager
    def transaction(self, batch_id: int | None = None) -> Iterator[None]:
        """Commit all writes in the block atomically. Until then, only this instance sees them."""
        if self._in_transaction:
            yield
            return
        previous_state = copy.deepcopy(self._state)
        self._in_transaction = True
        try:
            if batch_id is not None:
                self._state["batch_id"] = batch_id
            yield
            self._commit()
        except BaseException:
            self._state = previous_state
            raise
        finally:
            self._in_transaction = False
        if self._own.holds(
            expired_file := self._commit_file(self._state["commit"] - KEPT_COMMITS)
        ):
            self._own.remove(expired_file)

    def has(self, name: str) -> bool:
        return name in self._state["tables"]

    def _folders(self, name: str) -> list[str]:
        return self._state["tables"][name]["folders"] if self.has(name) else []

    def locations(
        self, name: str, only: Iterable[Partition] | None = None
    ) -> list[tuple[Partition, str]]:
        """Return the partition values and path of each table folder, filtered by ``only``."""
        selected, _ = _split_folders(self._folders(name), only)
        return [
            (_parse_partition(folder), f"{self.root}/{name}/{folder}")
            for folder in selected
        ]

    def size_in_bytes(self, name: str) -> int:
        """Return the total size of the writes that the table still references."""
        write_ids = set(map(_parse_write_id, self._folders(name)))
        return sum(
            self._size_of(f"{self.root}/{name}/{write_id}") for write_id in write_ids
        )

    def read(self, name: str, only: Iterable[Partition] | None = None) -> DataFrame:
        """Read the table, or the partitions in ``only``, isolated from later writes."""
        if not self.has(name):
            raise MissingTable(f"no table {name!r} has been saved in {self.root}")
        return self._read(name, *_split_folders(self._folders(name), only))

    def _read(self, name: str, selected: list[str], excluded: list[str]) -> DataFrame:
        table = self._state["tables"][name]
        schema = StructType.fromJson(table["schema"]).toNullable()
        if not selected:
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(*null_columns).limit(0)
        # Read a fully selected write through its top-level path, which is cheaper to list.
        partial_writes = {*table["partial"], *map(_parse_write_id, excluded)}
        paths = {
            (
                folder
                if _parse_write_id(folder) in partial_writes
                else _parse_write_id(folder)
            )
            for folder in selected
        }
        base_path = f"{self.root}/{name}"
        reader = self.spark.read.schema(StructType(list(schema)).add("write", "string"))
        df = reader.option("basePath", base_path).parquet(
            *[f"{base_path}/{p}" for p in sorted(paths)]
        )
        return df.selectExpr(*map(quoted, schema.names))

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        only: Iterable[Partition] | None = None,
        single_files: bool = False,
        sorting: SortSpec = SortSpec(),
    ) -> None:
        """Overwrite the whole table, or the partitions in ``only``, with ``df``.

        An entry of ``only`` may be a prefix of the partition values. Large partitions are
        written by multiple tasks unless ``single_files`` is set.
        """
        with self.transaction():
            repartitioned_df = _repartition_for_write(
                df, partition_by, single_files, sorting
            )
            new_folders = self._write(name, repartitioned_df, partition_by, sorting)
            self.drop(name, only)
            table = self._state["tables"].setdefault(
                name, {"folders": [], "partial": []}
            )
            table["schema"] = df.schema.jsonValue()
            table["folders"] += new_folders

    def drop(self, name: str, only: Iterable[Partition] | None = None) -> None:
        """Logically delete all rows, or the partitions in ``only``. No files are deleted."""
        dropped, retained = _split_folders(self._folders(name), only)
        if dropped:
            with self.transaction():
                table = self._state["tables"][name]
                partial_writes = {
                    *table["partial"],
                    *map(_parse_write_id, dropped),
                } & set(map(_parse_write_id, retained))
                table.update(folders=retained, partial=sorted(partial_writes))

    def forget(self, name: str) -> None:
        """Remove a table from the store's metadata. No files are deleted."""
        if self.has(name):
            with self.transaction():
                del self._state["tables"][name]

    def append(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        sorting: SortSpec = SortSpec(),
    ) -> None:
        """Append ``df`` to the table."""
        with self.transaction():
            n_existing = len(self._folders(name))
            self.replace(name, df, partition_by, only=[], sorting=sorting)
            self._count_appends(name, self._folders(name)[n_existing:], 1)

    def _count_appends(self, name: str, new_folders: list[str], n_appends: int) -> None:
        table = self._state["tables"][name]
        live_writes = set(map(_parse_write_id, self._folders(name)))
        append_counts = table.get("appends", {}) | dict.fromkeys(
            map(_parse_write_id, new_folders), n_appends
        )
        table["appends"] = {
            write_id: n
            for write_id, n in append_counts.items()
            if write_id in live_writes
        }

    def merge_appends(
        self,
        name: str,
        merge: Callable[[DataFrame, bool], DataFrame] = lambda df, is_full_table: df,
        sorting: SortSpec = SortSpec(),
    ) -> None:
        """Compact the latest ``MERGE_FACTOR`` writes while they have equal append counts.

        This keeps both the number of writes and the write amplification logarithmic in the
        number of appends. ``merge`` receives the rows to compact and whether they are the whole
        table. Superseded files are retained for active readers until the next compaction.
        """
        while True:
            append_counts = self._state["tables"][name].get("appends", {})
            latest_writes = dict(list(append_counts.items())[-MERGE_FACTOR:])
            to_merge = [
                folder
                for folder in self._folders(name)
                if _parse_write_id(folder) in latest_writes
            ]
            if (
                not to_merge
                or len(latest_writes) < MERGE_FACTOR
                or len(set(latest_writes.values())) > 1
            ):
                return
            self.erase_replaced(name)
            retained = [
                folder
                for folder in self._folders(name)
                if _parse_write_id(folder) not in latest_writes
            ]
            partition_by = [
                segment.partition("=")[0] for segment in to_merge[0].split("/")[1:]
            ]
            merged_df = merge(self._read(name, to_merge, retained), not retained)
            with self.transaction():
                new_folders = self._write(
                    name,
                    merged_df.hint("rebalance", *partition_by),
                    partition_by,
                    sorting,
                )
                self._state["tables"][name]["folders"] = retained + new_folders
                self._count_appends(name, new_folders, sum(latest_writes.values()))

    def save(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the whole table with ``df`` and read it back."""
        self.replace(name, df, partition_by)
        return self.read(name)

    def save_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Call ``save`` for several named tables concurrently, in a single commit."""
        with self.transaction():
            save_tasks = [partial(self.save, name, df) for name, df in tables.items()]
            return dict(zip(tables, run_concurrently(self.spark, *save_tasks)))

    def _write(
        self, name: str, df: DataFrame, partition_by: Sequence[str], sorting: SortSpec
    ) -> list[str]:
        path = self._own.make(f"{self.root}/{name}", "write=")
        write_id = path.rpartition("/")[2]
        if sorting.columns:
            df = df.sortWithinPartitions(*partition_by, *sorting.columns)
        df.write.options(**sorting.options).parquet(
            path, partitionBy=list(partition_by) or None
        )
        if not partition_by:
            return [write_id]
        pattern = "/".join(f"{column}=*" for column in partition_by)
        if not (partitions := folders.find(self.spark, path, pattern)):
            self._own.remove(path)
        return [f"{write_id}/{partition}" for partition in partitions]

    def erase_replaced(self, name: str) -> list[str]:
        """Delete the table's unreferenced folders that were written by this run.

        Folders from earlier runs are never deleted. Their paths are returned so that the storage
        administrator can remove them once no reader needs them.
        """
        if self._in_transaction:
            raise RuntimeError(
                "commit before erasing, or readers would lose the current table"
            )
        base_path = f"{self.root}/{name}"
        live_folders = self._folders(name)
        live_write_depths = {
            _parse_write_id(folder): folder.count("/") for folder in live_folders
        }
        stale_folders = []
        for write_id in folders.find(self.spark, base_path, "write=*"):
            if write_id not in live_write_depths:
                stale_folders.append(write_id)
            elif write_id in self._state["tables"][name]["partial"]:
                existing_folders = folders.find(
                    self.spark,
                    base_path,
                    write_id + "/*=*" * live_write_depths[write_id],
                )
                stale_folders += sorted(set(existing_folders) - set(live_folders))
        remaining_paths = []
        for path in (f"{base_path}/{folder}" for folder in stale_folders):
            if self._own.holds(path):
                self._own.remove(path)
            else:
                remaining_paths.append(path)
        return remaining_paths


def partition_filter(columns: Sequence[str], partitions: Iterable[Partition]) -> Column:
    """Build a predicate for rows whose ``columns`` match one of the given partitions.

    Each column also gets its own predicate, since only those are pushed down to the file scan.
    """
    partition_values = [
        [f"{value:d}" for value in values] for values in sorted(partitions)
    ]
    if not partition_values:
        return lit(False)
    in_list = ", ".join(f"'{'/'.join(values)}'" for values in partition_values)
    predicates = [
        f"{c} IN ({', '.join(dict.fromkeys(vs))})"
        for c, vs in zip(columns, zip(*partition_values))
    ]
    return expr(
        " AND ".join(
            [*predicates, f"concat_ws('/', {', '.join(columns)}) IN ({in_list})"]
        )
    )


def collect_partitions(df: DataFrame, columns: Sequence[str]) -> list[Partition]:
    """Collect the distinct partition values of ``df`` to the driver, one small tuple per folder."""
    return sorted(tuple(row) for row in df.select(*columns).distinct().collect())
