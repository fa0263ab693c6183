"""Hash-sorted Parquet files, so that a lookup reads one page per key instead of the whole table.

Each table has a ``key_hash`` column, and its last partition column is ``bucket``, which splits the
hash space into equal ranges. Each write picks a power-of-two bucket count n based on its own size
and numbers the buckets from n to 2n - 1, so a bucket number identifies its range. Within a file,
rows are sorted by hash. A lookup prunes to the relevant buckets and pushes the hashes down to
Parquet, which skips row groups by min/max statistics and Bloom filters, then pages by min/max.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from itertools import batched, groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftright, shiftrightunsigned

from samefolk.runtime.frames import any_of, tree_reduce
from samefolk.runtime.scratch import materialize
from samefolk.runtime.sieve import BloomFilter
from samefolk.runtime.skew import PartitionSpec
from samefolk.sources.store import Partition, SortSpec, Store, collect_partitions

HASH = "key_hash"
BUCKET_ROWS = 2_000_000
MAX_BUCKETS = 4096
GROUP_ROWS = 131_072
PAGE_ROWS = 256
# Fixed and per-key cost of a seek, in equivalent bytes scanned. Smaller tables are scanned instead.
SEEK_START_BYTES = 32 << 20
SEEK_BYTES = 4096
# Maximum hashes collected to the driver per lookup. Larger batches scan their buckets instead.
MAX_SOUGHT = 50_000
# Below this size, shuffling a table is faster than building a Bloom filter for it.
SIFT_START_BYTES = 4 << 20
# Input bytes per copy task, small enough to sort the rows without spilling.
COPY_TASK_BYTES = 40 << 20
# Each copy adds a file per partition. At this count, a shuffle compacts them again.
MAX_COPIED_FILES = 4

# Files are hash-partitioned across tasks, so extra tasks are needed to keep collisions rare.
_TASKS_PER_FILE = 8
_HASHES_PER_SCAN = 400
# Longer IN lists are pushed down to Parquet only as a single min/max range.
_HASHES_PER_LIST = 10


def get_bucket_count(n_rows: int) -> int:
    """Return the number of buckets to use for ``n_rows`` rows."""
    return min(
        1 << max(math.ceil(n_rows / BUCKET_ROWS) - 1, 0).bit_length(), MAX_BUCKETS
    )


def bucket_expr(n_buckets: Column | int) -> Column:
    """Return an expression that maps a row's ``key_hash`` to its bucket."""
    offset = shiftright(shiftrightunsigned(HASH, 32) * n_buckets, 32)
    return (offset + n_buckets).cast("int").alias("bucket")


def file_number_expr(n_rows: int, key_rows: str, member: str) -> Column:
    """Return a row's file number within its bucket, for a table of at most ``n_rows`` rows.

    A lookup reads one page per file, so a bucket normally has a single file. A hot key with very
    many ``key_rows`` is split by ``member``; a table that outgrows ``MAX_BUCKETS`` is split by hash.
    """
    n_ranges = math.ceil(n_rows / BUCKET_ROWS)
    skew_salt = f"pmod(xxhash64({member}), {key_rows} DIV {BUCKET_ROWS} + 1)"
    range_index = f"shiftright(shiftrightunsigned({HASH}, 32) * {n_ranges}, 32)"
    return expr(f"{skew_salt} + if(bucket < {MAX_BUCKETS}, 0, {range_index})")


def partition_by_file(
    df: DataFrame, sizes: Collection[int], scope: Sequence[str] = ()
) -> tuple[DataFrame, PartitionSpec]:
    """Add ``_file`` to bucketed rows and return a spec that sends each file's rows to one task.

    ``sizes`` estimates the row count for each value of the leading partition columns ``scope``.
    """
    file_id = col("bucket") + file_number_expr(
        max(sizes, default=0), key_rows="0", member="0"
    )
    min_tasks = sum(sizes) // BUCKET_ROWS * _TASKS_PER_FILE
    # Use a single column: Spark drops a constant scope from a window and would then shuffle again.
    with_file = df.withColumn("_file", F.hash(*scope, file_id))
    return with_file, PartitionSpec(["_file"], min_tasks, BUCKET_ROWS)


def sorting_by_hash(
    unique_cols: Iterable[str], first: Sequence[str] = (), bloom: bool = False
) -> SortSpec:
    """Return the sort spec for ``seek``: ordered by the ``first`` columns, then by hash.

    Dictionary encoding is disabled for the mostly distinct ``unique_cols``, since every lookup
    would have to read the whole dictionary. A Bloom filter is also read whole, so it pays off in
    files that contain few of the requested keys.
    """
    options = {
        f"parquet.enable.dictionary#{name}": False for name in (HASH, *unique_cols)
    }
    # The default codec only compresses repeated sequences, which are rare in hash-ordered keys.
    options["compression"] = "zstd"
    options["parquet.compression.codec.zstd.level"] = 1
    options["parquet.block.row.count.limit"] = GROUP_ROWS
    options["parquet.page.row.count.limit"] = PAGE_ROWS
    if bloom:
        options[f"parquet.bloom.filter.enabled#{HASH}"] = True
        options["parquet.bloom.filter.adaptive.enabled"] = True
        options["parquet.bloom.filter.max.bytes"] = GROUP_ROWS
    return SortSpec((*first, HASH), options)


def max_seek_hashes(store: Store, table: str) -> int:
    """Return the maximum number of hashes for which page seeks are cheaper than a bucket scan."""
    return max(
        min((store.size_in_bytes(table) - SEEK_START_BYTES) // SEEK_BYTES, MAX_SOUGHT),
        0,
    )


def should_bloom_filter(store: Store, table: str) -> bool:
    """Return whether a table is large enough to prefilter with a ``BloomFilter`` before a join."""
    return store.size_in_bytes(table) > SIFT_START_BYTES


def should_copy_unchanged(
    store: Store, table: str, only: Collection[Partition]
) -> bool:
    """Return whether to rewrite partitions by copying their unchanged rows without a shuffle."""
    max_files = MAX_COPIED_FILES * len(store.locations(table, only))
    return (
        should_bloom_filter(store, table)
        and len(store.read(table, only).inputFiles()) < max_files
    )


def seek(
    store: Store, table: str, lookup_keys: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return a superset of the table's rows whose ``key_hash`` is in ``lookup_keys``.

    ``scope`` names the table's leading partition columns, which ``lookup_keys`` must also have.
    """
    partitions_by_bucket = defaultdict(set)
    for partition, _ in store.locations(table):
        partitions_by_bucket[*partition[: len(scope)], partition[-1]].add(partition)
    shifts = range(
        max((bucket.bit_length() for *_, bucket in partitions_by_bucket), default=1)
    )

    def read_buckets(leaf_buckets: Iterable[Partition]) -> DataFrame:
        buckets = {
            (*prefix, bucket >> shift)
            for *prefix, bucket in leaf_buckets
            for shift in shifts
        }
        return store.read(
            table,
            {
                part
                for bucket in buckets
                for part in partitions_by_bucket.get(bucket, ())
            },
        )

    lookup_keys = lookup_keys.select(*scope, bucket_expr(1 << shifts[-1]), HASH)
    max_hashes = max_seek_hashes(store, table)
    if (
        max_hashes > 0
        and len(collected_keys := lookup_keys.distinct().take(max_hashes + 1))
        <= max_hashes
    ):
        scans = [read_buckets([])]
        for _, group in groupby(sorted(collected_keys), lambda row: row[: len(scope)]):
            for chunk in batched(group, _HASHES_PER_SCAN):
                in_lists = batched((f"{row[HASH]}L" for row in chunk), _HASHES_PER_LIST)
                predicate = any_of(
                    [f"{HASH} IN ({', '.join(hashes)})" for hashes in in_lists]
                )
                scans.append(read_buckets(row[:-1] for row in chunk).filter(predicate))
        return materialize(tree_reduce(DataFrame.union, scans))
    is_single_bucket = len(shifts) == 1 and not scope
    df = (
        store.read(table)
        if is_single_bucket
        else read_buckets(collect_partitions(lookup_keys, [*scope, "bucket"]))
    )
    return (
        BloomFilter(lookup_keys, HASH).passing(df)
        if should_bloom_filter(store, table)
        else df
    )
