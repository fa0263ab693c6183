"""A persisted block index that stores its key configuration, so later runs can update it."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Collection, Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass, replace
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, lower, sort_array, unhex

from samefolk.functions.keys import block_key
from samefolk.operators import blocking
from samefolk.runtime.frames import union_all
from samefolk.runtime.scratch import materialize, scans_of_at_most
from samefolk.runtime.sieve import BY_ID, BloomFilter
from samefolk.runtime.skew import HotKeySketch, hot_keys_if_small, with_group_aggregates
from samefolk.sources import saved
from samefolk.sources.column_types import apply_inferred_types
from samefolk.sources.sorted_files import COPY_TASK_BYTES, HASH, should_copy_unchanged
from samefolk.sources.store import (
    MissingTable,
    Partition,
    Store,
    partition_filter,
    collect_partitions,
)
from samefolk.sources.tables import ATTRIBUTES, CORE_ATTRIBUTES, LINKAGE_KEY, PARTY_KEY
from samefolk.sources.withdrawals import admitted

MATCH_COLUMNS_TABLE = "match_columns"
_LAYOUT_KEY = "index_layout"
_BLOCK_KEY = (*LINKAGE_KEY, *blocking.BLOCK)


def _salt_fingerprint(salt: str | None) -> str | None:
    return (
        salt
        and hashlib.pbkdf2_hmac(
            "sha256", salt.encode(), _LAYOUT_KEY.encode(), 50_000
        ).hex()[:8]
    )


class KeyProfile(NamedTuple):
    """Statistics needed before indexing: record counts per linkage and the hot keys."""

    n_records: list[tuple[int, int]] | None = None
    hot: list[int] | None = None


@dataclass(frozen=True)
class IndexLayout:
    """Blocking key configuration: each key combines ``width`` of the ``columns``.

    Without ``columns``, each linkage uses its own match columns. A hashed index has a
    ``salt_check`` fingerprint to validate the salt in later runs; it reveals no more about the salt
    than any hashed key does. ``by_parties`` optimizes the sort order for requests rather than
    updates; both operations work with either order.
    """

    columns: Sequence[str] | None = None
    width: int = blocking.DEFAULT_WIDTH
    key_mode: str = "strict"
    infer_types: bool = False
    salt_check: str | None = None
    by_parties: bool = False

    def __post_init__(self) -> None:
        object.__setattr__(self, "columns", self.columns and list(self.columns))

    @classmethod
    def of(cls, store: Store) -> IndexLayout | None:
        """Load the index layout from a store, or return ``None`` if it has none."""
        return cls(**metadata) if (metadata := store.note(_LAYOUT_KEY)) else None

    def save(self, store: Store, linkages: DataFrame | None) -> None:
        """Save the layout as store metadata, and the ``match_columns`` of ``linkages`` if given."""
        store.set_note(_LAYOUT_KEY, asdict(self))
        if linkages is not None:
            store.replace(
                MATCH_COLUMNS_TABLE, linkages.select("linkage_id", "match_columns")
            )

    def salted(self, salt: str | None) -> IndexLayout:
        """Return a copy that hashes keys with ``salt``, or uses plaintext keys if it is ``None``."""
        if salt == "":
            raise ValueError("the salt must not be empty")
        return replace(self, salt_check=_salt_fingerprint(salt))

    def keys(
        self, records: DataFrame, linkages: DataFrame | None, salt: str | None
    ) -> DataFrame:
        """Generate the index rows for ``records``, without block statistics."""
        if self.salt_check and self.salt_check != _salt_fingerprint(salt):
            raise ValueError("the index was hashed with another salt")
        if self.infer_types:
            records = apply_inferred_types(records, self.columns, LINKAGE_KEY)
        if self.columns:
            keys_df = blocking.add_blocking_keys(
                records, self.columns, self.width, self.key_mode
            )
        else:
            keys_df = blocking.add_linkage_blocking_keys(
                records, linkages, ATTRIBUTES, self.width
            )
        keys_df = keys_df.select(*saved.MEMBER)
        return blocking.hash_keys(keys_df, salt) if self.salt_check else keys_df

    def write_records(
        self,
        store: Store,
        records: DataFrame,
        only: Collection[Partition] | None = None,
    ) -> KeyProfile | None:
        """Write snapshots, profiling keys in the same pass if they depend only on each record."""
        if self.infer_types or self.salt_check or not self.columns:
            return saved.write_records(store, records, only)
        passes = enumerate(combinations(self.columns, self.width))
        keys = [
            (*LINKAGE_KEY, lit(i), block_key(columns, self.key_mode))
            for i, columns in passes
        ]
        sketch = HotKeySketch(records, keys, *LINKAGE_KEY)
        saved.write_records(store, sketch.rows, only)
        return KeyProfile(sketch.group_sizes(), sketch.hot_digests())


class SavedIndex:
    """A persisted index. Adding keys to a hashed index requires the ``salt`` it was built with."""

    def __init__(self, store: Store, salt: str | None = None) -> None:
        self.store = store
        self.layout = IndexLayout.of(store)
        self._salt = salt
        if self.layout is None:
            raise MissingTable(
                f"no index that can be updated has been saved in {store.root}"
            )

    @classmethod
    def build(
        cls,
        store: Store,
        records: DataFrame,
        layout: IndexLayout,
        linkages: DataFrame | None = None,
        salt: str | None = None,
        linkage_ids: Collection[int] | None = None,
        profile: KeyProfile | None = None,
    ) -> SavedIndex:
        """Index ``records``, overwriting all linkages or those in ``linkage_ids``.

        Keys are hashed if a ``salt`` is given. ``linkages`` provides the ``match_columns`` when the
        layout has no columns. Without a ``profile``, the records are scanned first to compute one.
        Withdrawn parties are excluded.
        """
        layout = layout.salted(salt)
        with store.transaction():
            for table in (saved.INDEX, saved.INDEX_PATCHES):
                store.drop(table, saved.as_partitions(linkage_ids))
                if store.locations(table) and IndexLayout.of(store) != layout:
                    raise ValueError(
                        f"the other linkages in {store.root} are keyed in another way"
                    )
            layout.save(store, linkages)
            if not store.has(saved.SNAPSHOTS):
                store.drop(saved.APPLIED_CHANGES)
            index = cls(store, salt)
            index._rebuild(records, linkage_ids, profile)
        return index

    @classmethod
    def build_with_snapshots(
        cls,
        store: Store,
        records: DataFrame,
        layout: IndexLayout,
        linkages: DataFrame | None = None,
    ) -> SavedIndex:
        """Write ``records`` as snapshots and index them, overwriting all snapshots and indexes."""
        with store.transaction():
            profile = layout.write_records(store, records)
            store.drop(saved.APPLIED_CHANGES)
            return cls.build(
                store, saved.read_records(store), layout, linkages, profile=profile
            )

    @property
    def linkages(self) -> DataFrame | None:
        """Each linkage's ``match_columns``, if they were given."""
        return (
            self.store.read(MATCH_COLUMNS_TABLE)
            if self.store.has(MATCH_COLUMNS_TABLE)
            else None
        )

    def read(self, linkage_ids: Collection[int] | None = None) -> DataFrame:
        return saved.read_index(self.store, linkage_ids)

    def keys(self, records: DataFrame) -> DataFrame:
        """Generate the index rows for ``records``, excluding withdrawn or erased records."""
        return self.batch_keys(admitted(self.store, records))

    def batch_keys(self, records: DataFrame) -> DataFrame:
        """Like ``keys``, for records already filtered by ``admitted``."""
        return self.layout.keys(records, self.linkages, self._salt)

    def patch(self, old_keys: DataFrame, new_keys: DataFrame) -> DataFrame:
        """Replace some records' ``old_keys``, identified by hash, with their ``new_keys``.

        Both inputs have party, id and ``key_hash``. Only blocks whose membership changes are read,
        and only the changed members are written, regardless of block size. Returns those members
        with a ``step`` of 1 (added) or -1 (removed) and their updated block statistics.
        """
        join_keys = [*PARTY_KEY, "id", HASH]
        joined = new_keys.join(
            old_keys.selectExpr(*join_keys, "true AS was_held"), join_keys, "full"
        )
        changes = materialize(joined.filter("was_held IS NULL OR pass_id IS NULL"))
        existing = saved.look_up_keys(self.store, changes)
        existing = existing.join(
            changes.filter("was_held").selectExpr(*join_keys, "-1 AS step"),
            join_keys,
            "left",
        )
        inserts = changes.filter("was_held IS NULL").selectExpr(
            *saved.MEMBER, "1 AS step"
        )
        members = union_all(
            [inserts, existing.select(*saved.MEMBER, "step", "block_size")]
        )
        members = materialize(
            members.fillna(0, "step").withColumn("_present", expr("step >= 0"))
        )

        with_stats = with_group_aggregates(
            members.withColumnRenamed("block_size", "size_before"),
            _BLOCK_KEY,
            hot=hot_keys_if_small(members),
            block_size=expr("count(if(_present, 1, NULL))"),
            origins=expr("collect_set(if(_present, origin, NULL))"),
        )
        # Rewrite former singletons too, since readers skip the partition they are stored in.
        patches = with_stats.filter("step != 0 OR size_before = 1").drop("size_before")
        patches = materialize(patches.withColumn("origins", sort_array("origins")))
        saved.patch_index(self.store, patches)
        return patches.filter("step != 0")

    def fold_patches(self) -> None:
        """Compact patches by rewriting the patched linkages, rebucketed for their current size."""
        linkage_ids = {
            partition[0] for partition, _ in self.store.locations(saved.INDEX_PATCHES)
        }
        n_rows = saved.rows_by_linkage(self._written(linkage_ids))
        members = saved.read_keys(self.store, linkage_ids)
        saved.write_index(
            self.store, members, n_rows, linkage_ids, self.layout.by_parties
        )

    def replace_parties(
        self, parties: Collection[Partition], records: DataFrame | None
    ) -> None:
        """Replace the keys of ``(linkage_id, origin)`` parties with those of ``records``, if any.

        Their linkages are rewritten, so no current file retains an old key. Inferred types depend
        on all of a linkage's values, so such layouts reindex the snapshots; update those first.
        """
        is_replaced = partition_filter(PARTY_KEY, parties)
        stored_keys = self._written({linkage_id for linkage_id, _ in parties})
        new_key_dfs = (
            [] if records is None else [self.keys(records).to(stored_keys.schema)]
        )
        affected_dfs = stored_keys.filter(is_replaced), *(
            [] if records is None else [records]
        )
        linkage_ids = [
            key for (key,) in collect_partitions(union_all(affected_dfs), LINKAGE_KEY)
        ]
        if self.layout.infer_types:
            only = saved.as_partitions(linkage_ids)
            self._rebuild(saved.read_current_records(self.store, only), linkage_ids)
        elif linkage_ids:
            changed_keys = union_all([stored_keys.filter(is_replaced), *new_key_dfs])
            members, unchanged = saved.split_affected_keys(
                self.store, linkage_ids, changed_keys
            )
            retained = members.filter(~is_replaced)
            n_rows = saved.rows_by_linkage(
                union_all([stored_keys.filter(~is_replaced), *new_key_dfs])
            )
            self._write(
                union_all([retained, *new_key_dfs]),
                n_rows,
                linkage_ids,
                copied=unchanged,
            )

    def follow_snapshots(
        self,
        linkage_ids: Collection[int],
        changed_ids: DataFrame,
        profile: KeyProfile | None = None,
    ) -> None:
        """Reindex linkages whose snapshots were replaced and differ only in ``changed_ids``.

        Only the old and new blocks of the changed records are shuffled.
        """
        only = saved.as_partitions(linkage_ids)
        records = saved.read_current_records(self.store, only)
        if self.layout.infer_types or not should_copy_unchanged(
            self.store, saved.INDEX, only
        ):
            return self._rebuild(records, linkage_ids, profile)
        # False positives are harmless: their keys are removed and then regenerated unchanged.
        changed_filter = BloomFilter(changed_ids, BY_ID).kept()
        stored_keys = self._written(linkage_ids)
        new_keys = self.batch_keys(changed_filter.passing(records))
        changed_keys = changed_filter.passing(stored_keys).unionByName(new_keys)
        members, unchanged = saved.split_affected_keys(
            self.store, linkage_ids, changed_keys
        )
        n_rows, hot_keys = self._expected(records, profile)
        self._write(
            changed_filter.others(members).unionByName(new_keys),
            n_rows,
            linkage_ids,
            hot_keys,
            unchanged,
        )

    def drop_erased(
        self, linkage_ids: Collection[int], erased_filter: BloomFilter
    ) -> None:
        """Rewrite linkages without the keys of erased records, all of which match the filter.

        No salt is required. Only the blocks that lose a member are shuffled.
        """
        stored_keys = self._written(linkage_ids)
        members, unchanged = saved.split_affected_keys(
            self.store, linkage_ids, erased_filter.passing(stored_keys)
        )
        retained = admitted(self.store, members)
        retained = retained if unchanged is None else materialize(retained)
        self._write(
            retained, saved.rows_by_linkage(stored_keys), linkage_ids, copied=unchanged
        )

    def _written(self, linkage_ids: Collection[int]) -> DataFrame:
        """Read all members stored in the linkages' files, including those deleted by a patch."""
        tables = [
            table
            for table in (saved.INDEX, saved.INDEX_PATCHES)
            if self.store.has(table)
        ]
        only = saved.as_partitions(linkage_ids)
        return union_all(
            self.store.read(table, only).select(*saved.MEMBER) for table in tables
        )

    def _write(
        self,
        members: DataFrame,
        n_rows: dict[int, int],
        linkage_ids: Collection[int] | None,
        hot_keys: list[int] | None = None,
        copied: DataFrame | None = None,
    ) -> None:
        """Compute block statistics and write the keys in one shuffle.

        Hashed keys are shuffled as binary. The ``copied`` rows of unaffected blocks already have
        their statistics and are written without a shuffle.
        """
        members, partition_spec = saved.partition_by_index_file(members, n_rows)
        if self.layout.salt_check:
            members = members.withColumn("block_key", unhex("block_key"))
        with_stats = blocking.size_blocks(
            members, LINKAGE_KEY, hot_keys, partition_spec
        )
        if self.layout.salt_check:
            with_stats = with_stats.withColumn("block_key", lower(F.hex("block_key")))
        by_parties = self.layout.by_parties
        with ExitStack() as stack:
            if copied is not None:
                stack.enter_context(scans_of_at_most(self.store.spark, COPY_TASK_BYTES))
                with_stats = with_stats.unionByName(copied)
            saved.write_index(
                self.store, with_stats, n_rows, linkage_ids, by_parties, is_placed=True
            )
        self.store.forget(saved.RECORD_KEYS)

    def _rebuild(
        self,
        records: DataFrame,
        linkage_ids: Collection[int] | None,
        profile: KeyProfile | None = None,
    ) -> None:
        n_rows, hot_keys = self._expected(records, profile)
        self._write(self.keys(records), n_rows, linkage_ids, hot_keys)

    def _expected(
        self, records: DataFrame, profile: KeyProfile | None
    ) -> tuple[dict[int, int], list[int] | None]:
        """Return the estimated key count per linkage for ``records``, and the hot keys if known."""
        columns = self.layout.columns or CORE_ATTRIBUTES
        n_passes = max(math.comb(len(columns), self.layout.width), 1)
        record_counts, hot_keys = profile or KeyProfile()
        record_counts = (
            saved.rows_by_linkage(records).items()
            if record_counts is None
            else record_counts
        )
        return {key: n * n_passes for key, n in record_counts}, hot_keys
