"""Atomic updates to a store's snapshots and index: record changes, party overwrites and erasure.

Each update is a single commit and applies to whichever of the two tables exist. Adding records
to a hashed index requires its ``salt``.
"""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, struct

from samefolk.operators.maintenance import (
    VERSION_COLUMNS,
    diff_blocks,
    get_latest_changes,
)
from samefolk.runtime.frames import union_all
from samefolk.runtime.scratch import materialize, scratch_scope, run_concurrently
from samefolk.runtime.sieve import BY_ID, BloomFilter
from samefolk.sources import saved, withdrawals
from samefolk.sources.keyed_tables import KeyedTable, LookupTable
from samefolk.sources.saved_index import SavedIndex
from samefolk.sources.sorted_files import HASH, PAGE_ROWS, should_bloom_filter
from samefolk.sources.store import (
    MissingTable,
    Partition,
    Store,
    partition_filter,
    collect_partitions,
)
from samefolk.sources.tables import LINKAGE_KEY, PARTY_KEY

BLOCK_CHANGES = "block_changes"
RESULT_CHANGES = "result_changes"
BLOCK_CHUNKS = "block_chunks"
# Compact patches into their base table once they exceed both this fraction of it and this size.
FOLD_SHARE = 0.25
FOLD_BYTES = 64 << 20

_RECORD = [*PARTY_KEY, "id"]

log = logging.getLogger(__name__)


def _applied_changes_table(store: Store) -> KeyedTable:
    return KeyedTable(store, saved.APPLIED_CHANGES, ["id"])


def _with_key_hashes(records: DataFrame | None, keys: DataFrame | None) -> DataFrame:
    """Return one row per record with its party and the ``hashes`` of its blocking keys, if any."""
    dfs = [] if keys is None else [keys.select("id", *PARTY_KEY, HASH)]
    if records is not None:
        dfs.append(records.selectExpr("id", *PARTY_KEY, f"bigint(NULL) AS {HASH}"))
    return (
        union_all(dfs).groupBy("id", *PARTY_KEY).agg(collect_list(HASH).alias("hashes"))
    )


def ensure_record_lookup(store: Store) -> KeyedTable:
    """Get or create the lookup table from record id to party and key hashes.

    Changes identify records by id only. The table is built with one full scan, then maintained
    incrementally. Only small batches trigger the build, which is repeated after replacing parties.
    """
    lookup_table = KeyedTable(store, saved.RECORD_KEYS, ["id"])
    if not lookup_table.exists():
        records = (
            saved.read_current_records(store) if store.has(saved.SNAPSHOTS) else None
        )
        keys = (
            saved.with_key_hash(saved.read_keys(store))
            if store.has(saved.INDEX)
            else None
        )
        lookup_table.upsert(
            _with_key_hashes(records, keys),
            n_rows=(keys if records is None else records).count(),
        )
    return lookup_table


def _look_up_records(
    store: Store, batch_df: DataFrame, n_rows: int
) -> tuple[DataFrame, KeyedTable | None]:
    """Return the stored party and key hashes for a batch's ids, and the lookup table if any.

    A batch that would read most pages of the lookup table scans the store instead of building it.
    """
    table_names = [name for name in (saved.SNAPSHOTS, saved.INDEX) if store.has(name)]
    if not store.has(saved.RECORD_KEYS) and any(
        should_bloom_filter(store, name) for name in table_names
    ):
        stored_df = store.read(table_names[0])
        if n_rows * PAGE_ROWS >= stored_df.count():
            ids = batch_df.select(col("id").cast(stored_df.schema["id"].dataType))
            scanned_df = _with_key_hashes(*saved.scan_by_ids(store, ids))
            return (
                materialize(scanned_df.join(ids.hint("merge"), "id", "left_semi")),
                None,
            )
    lookup_table = ensure_record_lookup(store)
    return materialize(lookup_table.read(batch_df)), lookup_table


def validate_record_ids(store: Store) -> None:
    """Raise ``ValueError`` if the store's snapshots don't use the change feed's record ids."""
    if not store.has(saved.SNAPSHOTS):
        return
    if "last_change_id" not in store.read(saved.SNAPSHOTS, []).columns:
        raise ValueError(
            f"the snapshots in {store.root} don't hold whole records under the ids that changes "
            "name; replace a party's records instead"
        )


def apply_changes(store: Store, changes: DataFrame, salt: str | None = None) -> None:
    """Apply changes to a store's snapshots and index, and save the resulting ``block_changes``.

    Once ``ensure_record_lookup`` has run (small batches trigger it), cost scales with the batch,
    not the store. Each record's last change is tracked, so duplicate or stale changes are ignored.
    Changes for withdrawn parties and erased records are skipped and logged in ``refused_changes``.
    """
    validate_record_ids(store)
    has_snapshots = store.has(saved.SNAPSHOTS)
    applied_table = _applied_changes_table(store)
    index = SavedIndex(store, salt) if store.has(saved.INDEX) else None

    def prepare_batch() -> tuple[DataFrame, DataFrame | None]:
        admitted_df = withdrawals.filter_admitted_changes(store, changes)
        applied_df = applied_table.read(admitted_df) if applied_table.exists() else None
        latest_df = materialize(get_latest_changes(admitted_df, applied_df))
        keys = index and materialize(
            saved.with_key_hash(index.batch_keys(latest_df.filter("NOT deleted")))
        )
        return latest_df, keys

    def patch_index() -> None:
        old_keys = existing_df.selectExpr(
            "id", *PARTY_KEY, f"explode(hashes) AS {HASH}"
        )
        store.replace(
            BLOCK_CHANGES, diff_blocks(index.patch(old_keys, keys), LINKAGE_KEY)
        )

    with scratch_scope(store.spark), store.transaction():
        latest_df, keys = prepare_batch()
        if not (n_rows := latest_df.count()) and (
            not index or store.has(BLOCK_CHANGES)
        ):
            store.drop(BLOCK_CHANGES)
            return
        existing_df, lookup_table = _look_up_records(store, latest_df, n_rows)
        upserts_df = latest_df.filter("NOT deleted").withColumn(
            "last_change_id", col("change_id")
        )
        deletes_df = latest_df.filter("deleted")
        run_concurrently(
            store.spark,
            lambda: index and patch_index(),
            lambda: has_snapshots
            and saved.patch_records(store, existing_df, upserts_df),
            lambda: lookup_table
            and lookup_table.upsert(
                _with_key_hashes(upserts_df, keys), deletes_df, n_rows
            ),
            lambda: applied_table.upsert(
                latest_df.select("id", *PARTY_KEY, *VERSION_COLUMNS), n_rows=n_rows
            ),
        )
    _compact_if_due(
        store, index, lookup_table, applied_table, withdrawals.refused_changes(store)
    )


def correct_records(
    store: Store, records: DataFrame, deleted: DataFrame, salt: str | None = None
) -> None:
    """Upsert full ``records``, remove ``deleted`` ones, and save the resulting ``block_changes``.

    Both are keyed by linkage, origin and id, so ids may overlap across parties. Unlike changes,
    they have no timestamp: the last call wins, and within a call deletes take precedence. Deletes
    of unknown records and non-admitted records are ignored. The cost matches ``apply_changes``.
    """
    index, deleted = SavedIndex(store, salt), deleted.select(*_RECORD).dropna()

    def prepare_batch() -> tuple[DataFrame, DataFrame, DataFrame]:
        upserts_df = withdrawals.admitted(store, records, is_batch=True)
        upserts_df = materialize(upserts_df.join(deleted, _RECORD, "left_anti"))
        affected_ids = materialize(
            upserts_df.select(*_RECORD).union(deleted).distinct()
        )
        return (
            upserts_df,
            affected_ids,
            materialize(saved.with_key_hash(index.batch_keys(upserts_df))),
        )

    def patch_index() -> None:
        key_changes = index.patch(
            existing_df.selectExpr(*_RECORD, f"explode(hashes) AS {HASH}"), keys
        )
        key_changes = key_changes.withColumn("id", struct("origin", "id"))
        store.replace(BLOCK_CHANGES, diff_blocks(key_changes, LINKAGE_KEY))

    with scratch_scope(store.spark), store.transaction():
        upserts_df, affected_ids, keys = prepare_batch()
        # The lookup is keyed by id alone, so other parties' rows with the same id are rewritten too.
        lookup_df, lookup_table = _look_up_records(
            store, affected_ids, n_rows := affected_ids.count()
        )
        existing_df, other_parties_df = (
            lookup_df.join(affected_ids, _RECORD, how)
            for how in ("left_semi", "left_anti")
        )
        lookup_updates_df = _with_key_hashes(upserts_df, keys).unionByName(
            other_parties_df
        )
        run_concurrently(
            store.spark,
            patch_index,
            lambda: store.has(saved.SNAPSHOTS)
            and saved.patch_records(store, existing_df, upserts_df),
            lambda: lookup_table
            and lookup_table.upsert(lookup_updates_df, affected_ids, n_rows),
        )
    _compact_if_due(store, index, lookup_table)


def _compact_if_due(
    store: Store, index: SavedIndex | None, *tables: LookupTable | None
) -> None:
    def should_compact(base_table: str, patch_table: str) -> bool:
        patch_bytes = store.size_in_bytes(patch_table)
        return (
            patch_bytes > FOLD_BYTES
            and patch_bytes > FOLD_SHARE * store.size_in_bytes(base_table)
        )

    if should_compact(saved.SNAPSHOTS, saved.SNAPSHOT_PATCHES):
        saved.compact_record_patches(store)
    if should_compact(saved.INDEX, saved.INDEX_PATCHES):
        index.fold_patches()
    saved.merge_patches(store)
    for table in tables:
        if table and table.exists():
            table.compact_if_due()


def _replace(
    store: Store,
    parties: Collection[Partition],
    records: DataFrame | None,
    salt: str | None,
) -> None:
    if store.has(saved.SNAPSHOTS):
        empty_df = store.read(saved.SNAPSHOTS, [])
        saved.write_records(
            store, empty_df if records is None else records.to(empty_df.schema), parties
        )
        records = records and store.read(saved.SNAPSHOTS, parties)
    if store.has(saved.INDEX):
        SavedIndex(store, salt).replace_parties(parties, records)
        saved.update_index_paths(store)


def replace_parties(
    store: Store,
    parties: Collection[Partition],
    records: DataFrame,
    salt: str | None = None,
) -> list[Partition]:
    """Overwrite the data of each ``(linkage_id, origin)`` party with its rows in ``records``.

    Withdrawn parties are rejected and returned.
    """
    rejected = sorted(set(parties) & set(withdrawals.withdrawn(store)))
    for linkage_id, origin in rejected:
        log.warning(
            "party %s has withdrawn from linkage %s and is refused", origin, linkage_id
        )
    if accepted := set(parties) - set(rejected):
        with scratch_scope(store.spark), store.transaction():
            _replace(
                store,
                accepted,
                records.filter(partition_filter(PARTY_KEY, accepted)),
                salt,
            )
    return rejected


def _drop_derived_data(store: Store, linkage_ids: Collection[int]) -> None:
    """Drop derived data that may still contain the values or keys of erased records."""
    saved.revoke_matches(store, linkage_ids)
    store.drop(BLOCK_CHUNKS, saved.as_partitions(linkage_ids))
    store.forget(saved.RECORD_KEYS)
    store.drop(BLOCK_CHANGES)
    store.drop(RESULT_CHANGES)
    if (applied_table := _applied_changes_table(store)).exists():
        applied_table.rewrite(withdrawals.admitted(store, applied_table.read()))


def erase_records(store: Store, record_ids: DataFrame) -> withdrawals.Erasure:
    """Permanently erase individual records, as ``erase_parties`` does for whole parties.

    ``record_ids`` holds the linkage, origin and party-supplied id (not a generated one). Records
    that haven't arrived yet are blocked too. Patches would leave the values in the files, so the
    parties' snapshots and their linkages' indexes are rewritten; batch requests to limit the cost.
    """
    if not (store.has(saved.SNAPSHOTS) or store.has(saved.INDEX)):
        raise MissingTable(
            f"neither snapshots nor an index have been saved in {store.root}"
        )
    with scratch_scope(store.spark):
        record_ids = record_ids.select(*_RECORD).dropna().distinct()
        record_ids = materialize(withdrawals.admitted(store, record_ids, is_batch=True))
        if parties := collect_partitions(record_ids, PARTY_KEY):
            linkage_ids = {linkage_id for linkage_id, _ in parties}
            erased_filter = BloomFilter(record_ids, BY_ID).kept()
            with store.transaction():
                withdrawals.register_erased_records(store, record_ids)
                if store.has(saved.SNAPSHOTS):
                    saved.drop_erased_records(store, parties, erased_filter)
                if store.has(saved.INDEX):
                    SavedIndex(store).drop_erased(linkage_ids, erased_filter)
                    saved.update_index_paths(store)
                _drop_derived_data(store, linkage_ids)
            withdrawals.erased_records(store).compact_if_due()
    return withdrawals.finish_erasure(store)


def erase_parties(store: Store, parties: Collection[Partition]) -> withdrawals.Erasure:
    """Permanently erase parties, and delete the superseded files that this run wrote.

    Their linkages' delivered results and exports are also dropped, and can be requested again.
    Erasure is complete only once no superseded files remain. Repeating it just rechecks this.
    """
    if parties := set(parties) - set(withdrawals.withdrawn(store)):
        linkage_ids = {linkage_id for linkage_id, _ in parties}
        if store.has(saved.SNAPSHOTS):
            records = saved.read_current_records(store, parties)
        else:
            records = (
                saved.read_keys(store, linkage_ids).select(*PARTY_KEY, "id").distinct()
            )
        with scratch_scope(store.spark), store.transaction():
            withdrawals.register_withdrawals(store, parties, records)
            _replace(store, parties, None, None)
            store.drop(saved.MALFORMED, parties)
            _drop_derived_data(store, linkage_ids)
    return withdrawals.finish_erasure(store)
