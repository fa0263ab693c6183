"""Persisted tables whose lookup and update costs scale with batch size rather than table size.

Files are organized by key hash; see ``sorted_files``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from samefolk.runtime.frames import union_all
from samefolk.runtime.skew import (
    hot_key_condition,
    hot_keys_if_small,
    shuffle_join,
    spread,
)
from samefolk.sources.sorted_files import (
    HASH,
    bucket_expr,
    get_bucket_count,
    partition_by_file,
    sorting_by_hash,
    seek,
)
from samefolk.sources.store import Store


class LookupTable:
    """An append-only table that is read by key. A key may have many rows."""

    def __init__(self, store: Store, name: str, key: Sequence[str]) -> None:
        self._store = store
        self.name = name
        self._key = list(key)

    def exists(self) -> bool:
        return self._store.has(self.name)

    def add(self, df: DataFrame, n_rows: int = 0) -> None:
        """Append rows. For a large load, pass the approximate row count as ``n_rows``."""
        self._append(df, n_rows, is_placed=False)

    def add_reduced(
        self,
        df: DataFrame,
        n_rows: int,
        reduce: Callable[[DataFrame, list[str]], DataFrame],
    ) -> None:
        """Append ``reduce(df, columns)``, which groups by those columns, using a single shuffle.

        Requires an ``id`` column. Rows with hot keys are reduced map-side and written separately.
        """
        is_hot = hot_key_condition(df, self._key, "id", hot_keys_if_small(df))
        non_hot_df = self._in_buckets(df.filter(f"NOT ({is_hot or False})"), n_rows)
        non_hot_df, (partition_cols, min_tasks, _) = partition_by_file(
            non_hot_df, [n_rows]
        )
        reduced = reduce(
            spread(non_hot_df, min_tasks, *partition_cols),
            [*self._key, *partition_cols],
        )
        with self._store.transaction():
            self._append(reduced.drop(*partition_cols), n_rows, is_placed=True)
            if is_hot is not None:
                self.add(reduce(df.filter(is_hot), self._key))

    def _append(self, df: DataFrame, n_rows: int, is_placed: bool) -> None:
        sort_spec = sorting_by_hash(
            self._key, bloom=bool(self._store.locations(self.name))
        )
        sort_spec = sort_spec._replace(is_placed=is_placed)
        self._store.append(
            self.name, self._in_buckets(df, n_rows), ["bucket"], sort_spec
        )

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return all rows, or only those matching ``keys``."""
        if keys is None:
            return self._store.read(self.name).drop(HASH, "bucket")
        candidates = self.sought(keys)
        matched = shuffle_join(candidates, self._typed(keys), self._key, "left_semi")
        return matched.select(*candidates.columns)

    def sought(self, keys: DataFrame) -> DataFrame:
        """Return a superset of the raw rows for ``keys``. Join to remove the false positives."""
        hashes = self._typed(keys).select(xxhash64(*self._key).alias(HASH))
        return seek(self._store, self.name, hashes).drop(HASH, "bucket")

    def _typed(self, keys: DataFrame) -> DataFrame:
        schema = self._store.read(self.name, []).schema
        return keys.select(
            *[col(name).cast(schema[name].dataType) for name in self._key]
        )

    def compact_if_due(self) -> None:
        """Compact small appends; see ``Store.merge_appends``."""
        self._store.merge_appends(
            self.name, self._merged, sorting_by_hash(self._key, bloom=True)
        )

    def _merged(self, df: DataFrame, is_full_compaction: bool) -> DataFrame:
        return self._in_buckets(df, df.count())

    def _in_buckets(self, df: DataFrame, n_rows: int) -> DataFrame:
        hashed = df.withColumn(HASH, xxhash64(*self._key))
        return hashed.withColumn("bucket", bucket_expr(get_bucket_count(n_rows)))


class KeyedTable(LookupTable):
    """A table that appends upserts as versions, one per commit, and reads the latest per key."""

    def upsert(
        self, df: DataFrame, cleared: DataFrame | None = None, n_rows: int = 0
    ) -> None:
        """Replace all rows for the keys in ``df``, and delete any other keys in ``cleared``."""
        version = f"{self._store.next_commit if self.exists() else 0} AS _version"
        entries = [df.selectExpr("*", version, "true AS _present")]
        if cleared is not None:
            entries.append(cleared.selectExpr(*self._key, version, "false AS _present"))
        self.add(union_all(entries), n_rows)

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, discarding all previous versions."""
        with self._store.transaction():
            self._store.drop(self.name)
            self.add(
                df.selectExpr("*", "0 AS _version", "true AS _present"), df.count()
            )

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return all current rows, or only those matching ``keys``."""
        entries = super().read(keys)
        if len(self._store.locations(self.name)) > 1:
            entries = self._latest(entries)
        return entries.filter("_present").drop("_version", "_present")

    def _latest(self, entries: DataFrame) -> DataFrame:
        max_versions = entries.filter("_version > 0").groupBy(*self._key)
        max_versions = max_versions.agg(F.max("_version").alias("_last"))
        joined = shuffle_join(entries, max_versions, self._key, "left")
        return joined.filter("_version = coalesce(_last, 0)").select(*entries.columns)

    def _merged(self, df: DataFrame, is_full_compaction: bool) -> DataFrame:
        latest = self._latest(df)
        if is_full_compaction:
            latest = latest.filter("_present").withColumn("_version", lit(0))
        return self._in_buckets(latest, df.count())
