"""Sharding by best-fit-decreasing bin packing, without splitting groups across shards.

Bin packing is sequential, so it runs in two stages on bounded inputs. First, groups are hashed into
buckets (``lane``), and each bucket is packed into intermediate bins (``crate``) sized at a small
fraction of a shard; an oversized group gets its own bin. Then the intermediate bins, which are far
fewer, are packed into shards by their actual sizes.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, expr, lit, struct, xxhash64

from samefolk.llm.bin_packing import best_fit, even_fit
from samefolk.llm.frames import spread, with_running_total
from samefolk.runtime.scratch import materialize
from samefolk.runtime.skew import lookup_join

# Approximate maximum number of items packed by one task.
LANE_ITEMS = 50_000
CRATES_PER_SHARD = 512
# Balanced shards are packed by a single task, with fewer intermediate bins per shard at high shard
# counts. For more shards than this, specify a capacity instead.
MAX_EVEN_SHARDS = 4096


def _packed(
    items: DataFrame, n_buckets: int, pack_fn: Callable[[list[int]], list[int]]
) -> DataFrame:
    """Assign each ``item, size`` row a hash bucket (``lane``) and a ``bin`` within that bucket."""

    def pack_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by([("size", "descending"), ("item", "ascending")])
        return bucket.append_column(
            "bin", pa.array(pack_fn(bucket["size"].to_pylist()), pa.int64())
        )

    bucketed = items.selectExpr(
        "item", "size", f"pmod(xxhash64(item), {max(n_buckets, 1)}) AS lane"
    )
    schema = "item long, size long, lane long, bin long"
    return materialize(
        spread(bucketed, "lane").groupBy("lane").applyInArrow(pack_bucket, schema)
    )


def _sum_sizes_by(df: DataFrame, key_col: str) -> DataFrame:
    return df.groupBy(col(key_col).alias("item")).agg(F.sum("size").alias("size"))


def _pack_shards(bins: DataFrame, capacity: int) -> DataFrame:
    """Pack bins into few shards, returning ``crate, shard``. Each bucket may underfill one shard."""
    n_buckets = math.ceil(bins.count() / LANE_ITEMS)
    packed = _packed(bins, n_buckets, partial(best_fit, capacity=capacity))
    buckets = packed.groupBy("lane").agg(expr("max(bin) + 1 AS n_bins"))
    buckets = with_running_total(buckets, "first", "n_bins", ["lane"])
    return packed.join(buckets, "lane").selectExpr(
        "item AS crate", "int(first + bin) AS shard"
    )


def _text_crc32() -> Column:
    return crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32")


def shard_documents(
    docs: DataFrame,
    n_shards: int | None = None,
    capacity: int | None = None,
    group_by: Column | str = "text",
) -> DataFrame:
    """Build a shard manifest with ``doc_id, size, text_crc32, shard, slot`` for each row.

    Specify either ``n_shards``, for that many shards of nearly equal size, or ``capacity`` in bytes,
    for a small number of shards of at most that size. A row's size is its text's UTF-8 byte length
    plus 1. Rows with the same ``group_by`` value share a shard, and an oversized group gets its own.
    ``slot`` is a row's 0-based position in its shard, in pseudo-random order. The result is
    deterministic.

    A null text counts as zero bytes, and rows with a null ``group_by`` form one group. Every row gets
    its own slot, including duplicates and rows with a null id. Ties in group size are broken by
    hash. Other columns are ignored, and empty input produces empty output.
    """
    if (n_shards is None) == (capacity is None):
        raise ValueError("name either n_shards or capacity")
    if not (0 < n_shards <= MAX_EVEN_SHARDS if capacity is None else capacity > 0):
        raise ValueError(
            f"capacity must be positive, and n_shards from 1 to {MAX_EVEN_SHARDS}"
        )
    size = expr("coalesce(octet_length(text), 0) + 1L AS size")
    group_key = xxhash64(group_by).alias("group")
    rows = materialize(docs.select("doc_id", size, _text_crc32(), group_key))
    n_rows, total_bytes = rows.selectExpr("count(*)", "coalesce(sum(size), 0)").first()

    if n_shards:
        bin_capacity = total_bytes // min(
            n_shards * CRATES_PER_SHARD, max(LANE_ITEMS, 16 * n_shards)
        )
    else:
        bin_capacity = capacity // CRATES_PER_SHARD
    pack_fn = partial(best_fit, capacity=bin_capacity)
    group_bins = _packed(
        _sum_sizes_by(rows, "group"), math.ceil(n_rows / LANE_ITEMS), pack_fn
    )
    group_bins = group_bins.selectExpr(
        "item AS group", "size", "shiftleft(lane, 32) + bin AS crate"
    )

    if n_shards:
        bin_shards = _packed(
            _sum_sizes_by(group_bins, "crate"), 1, partial(even_fit, n_bins=n_shards)
        )
        bin_shards = bin_shards.selectExpr("item AS crate", "int(bin) AS shard")
    else:
        bin_shards = _pack_shards(_sum_sizes_by(group_bins, "crate"), capacity)
    group_shards = lookup_join(group_bins.drop("size"), bin_shards, ["crate"]).drop(
        "crate"
    )
    sharded = lookup_join(rows, group_shards, ["group"]).drop("group")
    sort_keys = [xxhash64("doc_id"), "doc_id", "text_crc32"]
    return with_running_total(sharded, "slot", lit(1), sort_keys, ["shard"])


def write_shards(docs: DataFrame, manifest: DataFrame, path: str) -> None:
    """Write ``slot`` and a ``document`` struct as Parquet to a new directory, partitioned by shard.

    A large shard is written by several tasks, as files that cover consecutive slot ranges.
    """
    rows = docs.select("doc_id", _text_crc32(), struct("*").alias("document"))
    join_key = struct("doc_id", "text_crc32").alias("key")
    unique_docs = rows.select(join_key, "document").dropDuplicates(["key"])
    sharded = lookup_join(
        manifest.select(join_key, "shard", "slot"), unique_docs, ["key"]
    ).drop("key")
    sorted_docs = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)
