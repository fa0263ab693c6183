"""Persisted linkage tables: party snapshots, the block index and delivered matches.

Record-level changes are not written in place to the snapshots or index, but appended as *patches*:
rows with a ``_version`` that are either upserts (``_present``) or tombstones. Readers in this
module merge them on read, and overwriting part of a table also drops its patches.
"""

from __future__ import annotations

import logging
import os.path
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, lit, max_by, struct, when

from samefolk.operators.blocking import BLOCK, drop_singleton_blocks
from samefolk.operators.retrieval import (
    filter_blocks,
    build_party_set_filter,
    party_set,
)
from samefolk.runtime import folders
from samefolk.runtime.frames import create_params_df
from samefolk.runtime.sieve import BY_ID, BloomFilter
from samefolk.runtime.skew import PartitionSpec, top_n_per_group, lookup_join
from samefolk.sources.sorted_files import (
    HASH,
    bucket_expr,
    get_bucket_count,
    partition_by_file,
    sorting_by_hash,
    file_number_expr,
    should_copy_unchanged,
    should_bloom_filter,
    seek,
    max_seek_hashes,
)
from samefolk.sources.store import (
    MissingTable,
    Partition,
    SortSpec,
    Store,
    partition_filter,
    collect_partitions,
)
from samefolk.sources.tables import LINKAGE_KEY, PARTY_KEY
from samefolk.sources.withdrawals import admitted, withdrawn

SNAPSHOTS = "snapshots"
SNAPSHOT_PATCHES = "snapshot_patches"
INDEX = "index"
INDEX_PATCHES = "index_patches"
RECORD_KEYS = "record_keys"
APPLIED_CHANGES = "applied_changes"
MATCHES = "matches"
MALFORMED = "malformed_lines"
LINKAGE_STATUS = "linkage_status"
REQUEST_STATUS = "request_status"

MEMBER = (*LINKAGE_KEY, *BLOCK, "origin", "id")
FIGURES = ("block_size", "origins")
_UNIQUE = ("block_key", "id")
_DELIVERED = "delivered"

log = logging.getLogger(__name__)


def as_partitions(ids: Iterable[int] | None) -> list[Partition] | None:
    return None if ids is None else [(value,) for value in ids]


def list_existing_partitions(store: Store, table: str) -> set[Partition]:
    """Return the partitions of a table whose directories exist in storage."""
    return {
        partition
        for partition, path in store.locations(table)
        if folders.exists(store.spark, path)
    }


def _apply_patches(
    df: DataFrame, patches: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    latest = top_n_per_group(
        patches, key_cols, [desc("_version"), desc("_present")], 1, "_place"
    )
    unpatched = df.join(patches, list(key_cols), "left_anti")
    return latest.filter("_present").select(*df.columns).unionByName(unpatched)


def _linkage_or_party_filter(only: Collection[Partition]) -> Column:
    linkages, parties = (
        [partition for partition in only if len(partition) == n] for n in (1, 2)
    )
    return partition_filter(LINKAGE_KEY, linkages) | partition_filter(
        PARTY_KEY, parties
    )


def write_records(
    store: Store, records: DataFrame, only: Collection[Partition] | None = None
) -> None:
    """Write one snapshot per linkage and party, overwriting all snapshots or those in ``only``.

    ``only`` lists ``(linkage_id, origin)`` for single parties and ``(linkage_id,)`` for linkages.
    Withdrawn parties are excluded.
    """
    _replace_records(store, admitted(store, records), only)


def drop_erased_records(
    store: Store, parties: Collection[Partition], erased_filter: BloomFilter
) -> None:
    """Rewrite party snapshots without the erased records, all of which match ``erased_filter``."""
    records = read_current_records(store, parties)
    if store.has(SNAPSHOT_PATCHES) or not should_copy_unchanged(
        store, SNAPSHOTS, parties
    ):
        return write_records(store, records, parties)
    retained = admitted(store, erased_filter.passing(records)).hint(
        "rebalance", *PARTY_KEY
    )
    _replace_records(
        store,
        retained.unionByName(erased_filter.others(records)),
        parties,
        is_placed=True,
    )


def _replace_records(
    store: Store,
    records: DataFrame,
    only: Collection[Partition] | None,
    is_placed: bool = False,
) -> None:
    with store.transaction():
        store.replace(
            SNAPSHOTS, records, PARTY_KEY, only, sorting=SortSpec(is_placed=is_placed)
        )
        store.forget(RECORD_KEYS)
        if only is None:
            store.forget(SNAPSHOT_PATCHES)
        elif store.has(SNAPSHOT_PATCHES):
            store.replace(
                SNAPSHOT_PATCHES,
                store.read(SNAPSHOT_PATCHES).filter(~_linkage_or_party_filter(only)),
            )


def patch_records(store: Store, deletes: DataFrame, upserts: DataFrame) -> None:
    """Append snapshot patches that delete records by party and id, and upsert full records."""
    upserts = upserts.to(store.read(SNAPSHOTS, []).schema).selectExpr(
        "*", "true AS _present"
    )
    patches = upserts.unionByName(
        deletes.selectExpr(*PARTY_KEY, "id", "false AS _present"), True
    )
    patches = patches.hint("rebalance")
    store.append(
        SNAPSHOT_PATCHES, patches.withColumn("_version", lit(store.next_commit))
    )


def _patched_parties(store: Store) -> list[Partition]:
    return (
        collect_partitions(store.read(SNAPSHOT_PATCHES), PARTY_KEY)
        if store.has(SNAPSHOT_PATCHES)
        else []
    )


def compact_record_patches(store: Store) -> None:
    """Rewrite the patched snapshots with their patches applied, then drop the patches."""
    parties = _patched_parties(store)
    with store.transaction():
        store.replace(
            SNAPSHOTS, read_current_records(store, parties), PARTY_KEY, parties
        )
        store.forget(SNAPSHOT_PATCHES)


def read_current_records(
    store: Store, only: Collection[Partition] | None = None
) -> DataFrame:
    """Read the current records of all linkages, or of the linkages and parties in ``only``."""
    records = store.read(SNAPSHOTS, only)
    if not store.has(SNAPSHOT_PATCHES):
        return records
    patches = store.read(SNAPSHOT_PATCHES).filter(
        lit(True) if only is None else _linkage_or_party_filter(only)
    )
    return _apply_patches(records, patches, ["id", *PARTY_KEY])


def read_records(store: Store, parties: Iterable[Partition] | None = None) -> DataFrame:
    """Read all snapshots, or those of the given ``(linkage_id, origin)`` that have not withdrawn.

    A party without a snapshot is skipped with a warning. Raises ``MissingTable`` if that
    skips every remaining party.
    """
    if parties is None:
        return read_current_records(store)
    requested = set(parties) - set(withdrawn(store))
    available = list_existing_partitions(store, SNAPSHOTS) | set(
        _patched_parties(store)
    )
    for linkage_id, origin in sorted(requested - available):
        log.warning("party %s has no snapshot in linkage %s", origin, linkage_id)
    if requested and not requested & available:
        raise MissingTable(f"none of the parties has a snapshot in {store.root}")
    return read_current_records(store, requested & available)


def with_key_hash(keys_df: DataFrame) -> DataFrame:
    """Add the ``key_hash`` column used to bucket and sort blocking keys.

    Block sizing sorts by the same hash, so rows reach the writer almost sorted. To keep the two
    hashes equal, a salted key is hashed in the binary form in which it is shuffled.
    """
    key_bytes = "coalesce(if(octet_length(block_key) = 64, unhex(block_key), NULL), binary(block_key))"
    return keys_df.withColumn(
        HASH, expr(f"xxhash64(bigint(linkage_id), pass_id, {key_bytes})")
    )


def _in_buckets(keys_df: DataFrame, n_rows: Mapping[int, int]) -> DataFrame:
    bucket_counts = {
        linkage_id: get_bucket_count(n) for linkage_id, n in n_rows.items()
    }
    map_entries = ", ".join(
        f"{linkage_id}L, {n}" for linkage_id, n in bucket_counts.items() if n > 1
    )
    n_buckets = expr(
        f"coalesce(map({map_entries})[linkage_id], 1)" if map_entries else "1"
    )
    return with_key_hash(keys_df).withColumn("bucket", bucket_expr(n_buckets))


def partition_by_index_file(
    keys_df: DataFrame, n_rows: Mapping[int, int]
) -> tuple[DataFrame, PartitionSpec]:
    """Return the keys and a partition spec that lets ``write_index`` skip another shuffle."""
    return partition_by_file(_in_buckets(keys_df, n_rows), n_rows.values(), LINKAGE_KEY)


def rows_by_linkage(df: DataFrame) -> dict[int, int]:
    return dict(df.groupBy(*LINKAGE_KEY).count().collect())


def write_index(
    store: Store,
    index: DataFrame,
    n_rows: Mapping[int, int],
    linkage_ids: Collection[int] | None = None,
    by_parties: bool = False,
    is_placed: bool = False,
) -> None:
    """Write one index per linkage, overwriting all indexes or those of ``linkage_ids``.

    ``n_rows`` estimates each linkage's row count. Partitions are ``(linkage_id, is_lone, bucket)``.
    Singleton keys do not form blocks and are stored separately: readers skip them, but a later
    record may match them. Files are sorted by hash, which suits incremental updates. With
    ``by_parties``, they are sorted by party set first, so a request can skip other parties' blocks.
    ``is_placed`` means the rows are already partitioned as ``partition_by_index_file`` specifies.
    """
    only = as_partitions(linkage_ids)
    sort_prefix = {"party_set": party_set()} if by_parties else {}
    df = index.withColumns({"is_lone": expr("int(block_size < 2)"), **sort_prefix})
    partition_cols = (*LINKAGE_KEY, "is_lone", "bucket")
    sort_spec = sorting_by_hash(_UNIQUE, list(sort_prefix))
    file_number = file_number_expr(max(n_rows.values(), default=0), "block_size", "id")
    sort_spec = sort_spec._replace(file=file_number, is_placed=is_placed)
    with store.transaction():
        store.replace(
            INDEX, _in_buckets(df, n_rows), partition_cols, only, sorting=sort_spec
        )
        store.drop(INDEX_PATCHES, only)


def patch_index(store: Store, changes: DataFrame) -> None:
    """Append membership changes, each with its ``_present`` flag and updated block statistics."""
    patches = changes.selectExpr(
        *MEMBER, *FIGURES, "_present", f"{store.next_commit} AS _version"
    )
    patches = _in_buckets(patches, rows_by_linkage(patches))
    sort_spec = sorting_by_hash(_UNIQUE, bloom=True)
    store.append(INDEX_PATCHES, patches, (*LINKAGE_KEY, "bucket"), sort_spec)


def merge_patches(store: Store) -> None:
    """Compact small appends to the patch tables; see ``Store.merge_appends``."""
    if store.has(SNAPSHOT_PATCHES):
        store.merge_appends(SNAPSHOT_PATCHES)
    if store.has(INDEX_PATCHES):
        store.merge_appends(
            INDEX_PATCHES,
            lambda df, is_full_merge: _in_buckets(df, rows_by_linkage(df)),
            sorting_by_hash(_UNIQUE, bloom=True),
        )


def _apply_index_patches(df: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply patches to index rows.

    Block statistics come from the block's latest patch, so unchanged members need no rewrite.
    """
    block_cols = [*LINKAGE_KEY, *BLOCK]
    latest_stats = patches.groupBy(*block_cols).agg(
        max_by(struct(*FIGURES), "_version").alias("now")
    )
    members = lookup_join(
        _apply_patches(df, patches, MEMBER), latest_stats, block_cols, "left"
    )
    return members.selectExpr(
        *MEMBER, *[f"coalesce(now.{c}, {c}) AS {c}" for c in FIGURES]
    )


def _with_patches(
    store: Store, df: DataFrame, only: Collection[Partition] | None
) -> DataFrame:
    """Merge stored patches into index rows, avoiding a shuffle for almost all unpatched blocks."""
    columns = [*MEMBER, *FIGURES]
    if not store.locations(INDEX_PATCHES, only):
        return df.select(*columns)
    patches = store.read(INDEX_PATCHES, only)
    if not should_bloom_filter(store, INDEX):
        return _apply_index_patches(df.select(*columns), patches)
    patch_filter = BloomFilter(patches, HASH)
    patched = _apply_index_patches(patch_filter.passing(df).select(*columns), patches)
    return patched.unionByName(patch_filter.others(df).select(*columns))


def read_keys(store: Store, linkage_ids: Collection[int] | None = None) -> DataFrame:
    """Read the index like ``read_index``, but include singleton keys."""
    only = as_partitions(linkage_ids)
    return _with_patches(store, store.read(INDEX, only), only)


def split_affected_keys(
    store: Store, linkage_ids: Collection[int], changed_keys: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``read_keys`` into members needing new block statistics and any rows to copy unchanged.

    The former cover every block that is patched or has a key in ``changed_keys``, and may include
    others.
    """
    only = as_partitions(linkage_ids)
    if not should_copy_unchanged(store, INDEX, only):
        return read_keys(store, linkage_ids).select(*MEMBER), None
    df = store.read(INDEX, only)
    hashes = with_key_hash(changed_keys).select(HASH)
    patches = (
        store.read(INDEX_PATCHES, only)
        if store.locations(INDEX_PATCHES, only)
        else None
    )
    affected_filter = BloomFilter(
        hashes if patches is None else hashes.union(patches.select(HASH)), HASH
    ).kept()
    members = affected_filter.passing(df).select(*MEMBER)
    members = members if patches is None else _apply_patches(members, patches, MEMBER)
    return members, affected_filter.others(df).select(*MEMBER, *FIGURES)


def look_up_keys(store: Store, lookup_keys: DataFrame) -> DataFrame:
    """Return the ``read_keys`` rows matching ``lookup_keys`` on ``linkage_id`` and ``key_hash``."""
    df = seek(store, INDEX, lookup_keys, LINKAGE_KEY).select(*MEMBER, *FIGURES)
    if store.locations(INDEX_PATCHES):
        df = _apply_index_patches(
            df, seek(store, INDEX_PATCHES, lookup_keys, LINKAGE_KEY)
        )
    join_keys = [*LINKAGE_KEY, HASH]
    return lookup_join(
        with_key_hash(df),
        lookup_keys.select(*join_keys).distinct(),
        join_keys,
        "left_semi",
    )


def scan_by_ids(
    store: Store, ids: DataFrame
) -> tuple[DataFrame | None, DataFrame | None]:
    """Return the current records and keys for ``ids``, with ``None`` for a missing table.

    Both include party and id, and the keys also include ``key_hash``. The results may contain
    Bloom filter false positives; all other rows are dropped before any shuffle.
    """
    id_filter = BloomFilter(ids, BY_ID)

    def read_current(
        table: str, patch_table: str, key_cols: Sequence[str]
    ) -> DataFrame | None:
        if not store.has(table):
            return None
        df = id_filter.passing(store.read(table)).select(*key_cols)
        if not store.locations(patch_table):
            return df
        return _apply_patches(df, id_filter.passing(store.read(patch_table)), key_cols)

    records = read_current(SNAPSHOTS, SNAPSHOT_PATCHES, ["id", *PARTY_KEY])
    return records, read_current(INDEX, INDEX_PATCHES, [HASH, *MEMBER])


def read_candidate_keys(store: Store, lookup_keys: DataFrame) -> DataFrame:
    """Like ``look_up_keys``, but may return extra current rows to avoid a shuffle before a join."""
    if store.locations(INDEX_PATCHES):
        return look_up_keys(store, lookup_keys).drop(HASH)
    return seek(store, INDEX, lookup_keys, LINKAGE_KEY).select(*MEMBER, *FIGURES)


def read_index(store: Store, linkage_ids: Iterable[int] | None = None) -> DataFrame:
    """Read the index of all linkages or the given ones. Raises if no index was ever saved."""
    only = as_partitions(linkage_ids)
    df = _with_patches(store, store.read(INDEX, only).filter("is_lone = 0"), only)
    return drop_singleton_blocks(df) if store.locations(INDEX_PATCHES, only) else df


def read_for_request(
    store: Store, linkage_id: int, left: int, rights: Collection[int]
) -> DataFrame:
    """Read a superset of the linkage's blocks that link ``left`` to any of ``rights``.

    If the index is sorted by party set, other blocks are pruned from the scan. A patch can make a
    block's stored party set stale, so matching patched blocks are looked up by key instead.
    """
    df = store.read(INDEX, [(linkage_id, 0)])
    only = [(linkage_id,)]
    if "party_set" not in df.columns:
        return read_index(store, [linkage_id])
    df = df.filter(build_party_set_filter(df, left, rights)).select(*MEMBER, *FIGURES)
    if not store.locations(INDEX_PATCHES, only):
        return df

    patches = store.read(INDEX_PATCHES, only)
    block_cols = [*LINKAGE_KEY, *BLOCK]
    matching_blocks = (
        filter_blocks(patches, left, rights).select(*block_cols, HASH).distinct()
    )
    if matching_blocks.count() > max_seek_hashes(store, INDEX):
        return read_index(store, [linkage_id])
    patched = lookup_join(
        look_up_keys(store, matching_blocks), matching_blocks, block_cols, "left_semi"
    ).drop(HASH)
    unpatched = lookup_join(
        df, patches.select(*block_cols).distinct(), block_cols, "left_anti"
    )
    return unpatched.unionByName(drop_singleton_blocks(patched))


def get_index_paths(store: Store) -> dict[int, str]:
    """Return each linkage's block directory for external tools. Patches are not included."""
    bucket_paths = defaultdict(list)
    for (linkage_id, is_singleton, _), path in store.locations(INDEX):
        if not is_singleton:
            bucket_paths[linkage_id].append(path)
    return {
        key: os.path.commonprefix(paths).rpartition("/")[0]
        for key, paths in bucket_paths.items()
    }


def update_index_paths(store: Store) -> None:
    """Point the linkage status table, if it exists, at the new directories after an update."""
    if store.has(LINKAGE_STATUS):
        schema = "linkage_id long, index_path string"
        paths = create_params_df(store.spark, get_index_paths(store).items(), schema)
        status = store.read(LINKAGE_STATUS).drop("index_path")
        store.replace(LINKAGE_STATUS, status.join(paths, "linkage_id", "left"))


def write_matches(
    store: Store,
    matches: DataFrame,
    request_ids: Iterable[int] | None = None,
    single_file: bool = False,
    asked: Iterable[Partition] = (),
) -> DataFrame:
    """Deliver each request's rows to a folder of its own, and read them back.

    A result is written in parallel unless ``single_file`` asks for one file per request. ``asked``
    lists ``(request_id, linkage_id)``, so that a withdrawal can tell which results it concerns.
    """
    only = as_partitions(request_ids)
    linkage_by_request = {str(key): value for key, value in asked}
    with store.transaction():
        store.replace(MATCHES, matches, ("request_id",), only, single_files=single_file)
        store.set_note(_DELIVERED, (store.note(_DELIVERED) or {}) | linkage_by_request)
    return store.read(MATCHES, only)


def revoke_matches(store: Store, linkage_ids: Collection[int]) -> None:
    """Drop results of these linkages or of unknown ones, and mark their requests as failed."""
    linkage_by_request = store.note(_DELIVERED) or {}
    affected_linkages = {None, *linkage_ids}
    delivered_ids = [request_id for (request_id,), _ in store.locations(MATCHES)]
    revoked_ids = [
        key
        for key in delivered_ids
        if linkage_by_request.get(str(key)) in affected_linkages
    ]
    store.drop(MATCHES, as_partitions(revoked_ids))
    if revoked_ids and store.has(REQUEST_STATUS):
        failure_values = {
            "status": "FAILED",
            "error_message": "a party has withdrawn",
            "folder": None,
        }
        is_revoked = col("request_id").isin(revoked_ids)
        updates = {
            name: when(is_revoked, v).otherwise(col(name))
            for name, v in failure_values.items()
        }
        store.replace(REQUEST_STATUS, store.read(REQUEST_STATUS).withColumns(updates))
