"""DataFrame helpers shared by the corpus operators. All of them run entirely in the JVM."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    spark_partition_id,
    when,
    xxhash64,
)

from samefolk.runtime.frames import quoted
from samefolk.runtime.scratch import materialize
from samefolk.runtime.skew import lookup_join

# Maximum number of 64-bit words (one per row) in a broadcast Bloom filter, regardless of id count.
FILTER_WORDS = 1 << 20
# Above this many ids, the filter's false positive rate exceeds 20%.
FILTER_IDS = 16 * FILTER_WORDS


def with_running_total(
    df: DataFrame,
    output_col: str,
    amount: Column | str,
    order: Sequence[Column | str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the sum of ``amount`` over preceding rows with equal non-null ``keys``.

    Rows are range-partitioned evenly and summed within each partition, then offset by the totals
    of the preceding partitions, so no group has to fit in a single task.
    """

    def sum_preceding(
        value: Column | str,
        partition_by: Sequence[str],
        order_by: Sequence[Column | str],
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(value).over(window), lit(0))

    partitioned_df = df.repartitionByRange(*keys, *order).withColumn(
        "_range", spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df)
    partition_keys = [*keys, "_range"]
    totals = partitioned_df.groupBy(*partition_keys).agg(F.sum(amount).alias("_total"))
    offsets = totals.select(
        *partition_keys, sum_preceding("_total", keys, ["_range"]).alias("_start")
    )
    running_total = col("_start") + sum_preceding(amount, partition_keys, order)
    return partitioned_df.join(offsets, partition_keys).select(
        *df.columns, running_total.alias(output_col)
    )


def hash_sample(df: DataFrame, key: str, n: int) -> DataFrame:
    """Return the ``n`` rows with the smallest hash of ``key``, which must be unique.

    Prefilters to roughly ``2 * n`` rows, since each task would otherwise send its own top ``n``.
    """
    key_hash = xxhash64(key)
    is_candidate = key_hash / 2.0**64 + 0.5 <= (2 * n + 64) / max(df.count(), 1)
    return df.filter(is_candidate).orderBy(key_hash, key).limit(n)


def _id_filter(ids_df: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """Build a single-hash Bloom filter of integer ids, and the join condition that probes it."""
    word = expr(f"pmod(xxhash64(bigint({key})), {FILTER_WORDS})")
    bit = expr(f"shiftleft(1L, pmod(hash(bigint({key})), 64))")
    bitmap = (
        ids_df.groupBy(word.alias("word"))
        .agg(bit_or(bit).alias("bits"))
        .alias("_id_filter")
    )
    is_set = col("_id_filter.bits").bitwiseAND(bit) != 0
    return broadcast(bitmap), (col("_id_filter.word") == word) & is_set


def prefilter_by_ids(df: DataFrame, ids_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is in ``ids_df``, plus false positives, without shuffling ``df``.

    Use this before an exact join to reduce the amount of unmatched text it shuffles.
    """
    return df.join(*_id_filter(ids_df, key), "left_semi")


def anti_join_with_prefilter(
    df: DataFrame, ids_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti join exactly against a materialized ``ids_df``, shuffling only possible matches."""
    if ids_df.count() > FILTER_IDS:
        return df.join(ids_df.select(*keys), [*keys], "left_anti").select(
            *map(quoted, df.columns)
        )
    bitmap, might_contain = _id_filter(ids_df, keys[0])
    false_positives = df.join(bitmap, might_contain, "left_semi").join(
        ids_df.select(*keys), [*keys], "left_anti"
    )
    return df.join(bitmap, might_contain, "left_anti").unionByName(false_positives)


def left_join_with_prefilter(
    df: DataFrame, lookup_df: DataFrame, key: str
) -> DataFrame:
    """Left join to a materialized ``lookup_df``, shuffling only possible matches."""
    if lookup_df.count() > FILTER_IDS:
        return lookup_join(df, lookup_df, [key], "left")
    bitmap, might_contain = _id_filter(lookup_df, f"xxhash64({key})")
    joined_df = lookup_join(
        df.join(bitmap, might_contain, "left_semi"), lookup_df, [key], "left"
    )
    return joined_df.unionByName(
        df.join(bitmap, might_contain, "left_anti"), allowMissingColumns=True
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` for compute-heavy work, with a fixed count so AQE won't coalesce."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def assign_tiles(
    df: DataFrame, keys: Sequence[str], member: str, is_inner: Column
) -> DataFrame:
    """Replicate rows to tiles so that each pair in a group shares one, unless both are inner.

    Inner rows need no comparison with each other. They are hashed by ``member`` into the group's
    ``inner_blocks``, and all other rows into its ``outer_blocks``; a tile is a pair of blocks.
    Adds ``tile`` and ``side``. Two rows in a tile should be compared if their sides sum to 0: the
    sides are -1 and 1, or 0 when a block is paired with itself.
    """
    n_inner = col("inner_blocks")
    n_outer = col("outer_blocks")
    member_hash = xxhash64(member)
    block_id = when(is_inner, n_outer + pmod(member_hash, n_inner)).otherwise(
        pmod(member_hash, n_outer)
    )
    n_tiles = when(is_inner, n_outer).otherwise(n_outer + n_inner).cast("long")
    replicated_df = df.filter(n_outer > 0).withColumn(
        "_other", explode(sequence(lit(0), n_tiles - 1))
    )
    return replicated_df.select(
        xxhash64(*keys, least(block_id, "_other"), greatest(block_id, "_other")).alias(
            "tile"
        ),
        signum(block_id - col("_other")).cast("int").alias("side"),
        *df.columns,
    )
