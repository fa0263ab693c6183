"""Skew-resistant grouping, joining and ranking.

Linkage data is full of hot keys: placeholders, large towns, duplicates. These operators detect hot
keys first and partition their rows differently. Detection never affects results: every row is
processed, and an undetected hot key is simply handled by a single task.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    count,
    desc,
    expr,
    flatten,
    lit,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from samefolk.runtime.frames import quoted, create_params_df, union_all
from samefolk.runtime.scratch import materialize, is_input_smaller_than

HOT_GROUP_ROWS = 5_000
TILE_ROWS = 2_000
# Caps the keys collected and broadcast. Any key past the cap accounts for under 0.01% of the work.
MAX_HOT_KEYS = 10_000
MAX_TILES_PER_SIDE = 1_024
# Sampling fraction used to estimate row counts per key, as a range partitioner does.
PROBE_FRACTION = 0.01
# Smaller inputs, such as micro-batches, can be grouped by a single task, so sampling is skipped.
UNPROBED_BYTES = 8 << 20
# Number of keys a sketch tracks at once. It never misses a key with at least 1/500 of its rows.
SKETCHED_KEYS = 2_000
# Number of narrow rows (a few numeric columns) that one task can sort without spilling.
NARROW_TASK_ROWS = 5_000_000


class PartitionSpec(NamedTuple):
    """Request to co-locate rows by ``columns``, which must be determined by the grouping keys.

    A hot group with more than ``part_rows`` rows is split into parts of about that size.
    """

    columns: Sequence[str]
    min_tasks: int
    part_rows: int


def _digest(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, keys))})"


def _with_digest(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.selectExpr("*", f"{_digest(keys)} AS _digest")


def _sample_condition(member: str) -> str:
    return f"hash({quoted(member)}) < {math.ceil((2 * PROBE_FRACTION - 1) * 2**31)}"


def _probe(df: DataFrame, keys: Sequence[str], member: str) -> DataFrame:
    """Sample key digests using a hash filter that Spark pushes down to the scan."""
    return df.filter(_sample_condition(member)).selectExpr(
        f"{_digest(keys)} AS _digest"
    )


class HotKeySketch:
    """Detect hot keys while ``df`` is written, avoiding a separate scan.

    Each row has an ``id`` and one key per column list in ``keys``. Rows are also counted per value
    of ``group_col``. Write ``self.rows`` once before reading the metrics.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[Sequence[Column | str]], group_col: str
    ) -> None:
        def approx_top_k(values: Column) -> Column:
            return call_function("approx_top_k", values, *[lit(SKETCHED_KEYS)] * 2)

        digests = [when(expr(_sample_condition("id")), xxhash64(*key)) for key in keys]
        key_counts = flatten(array(*map(approx_top_k, digests)))
        hot = F.filter(
            key_counts, lambda key: key["count"] >= HOT_GROUP_ROWS * PROBE_FRACTION
        )
        self._observed = Observation()
        sizes = approx_top_k(col(group_col)).alias("sizes")
        metrics = struct(hot.alias("hot"), sizes, count("*").alias("n_rows"))
        self.rows = df.observe(self._observed, to_json(metrics).alias("figures"))

    @cached_property
    def _figures(self) -> dict:
        # Spark reports no observed metrics for a DataFrame that it knows is empty.
        if not self._observed._jo.getRow().length():
            return {"hot": [], "sizes": [], "n_rows": 0}
        return json.loads(self._observed.get["figures"])

    def hot_digests(self) -> list[int]:
        """Return the hot key digests, to pass as ``hot`` to ``with_group_aggregates``."""
        hottest = sorted(self._figures["hot"], key=lambda entry: -entry["count"])
        return [entry["item"] for entry in hottest if entry.get("item")][:MAX_HOT_KEYS]

    def group_sizes(self) -> list[tuple[int, int]] | None:
        """Return ``(group, row count)`` pairs, or None if there were too many groups to count."""
        sizes = [(entry["item"], entry["count"]) for entry in self._figures["sizes"]]
        return sizes if sum(n for _, n in sizes) == self._figures["n_rows"] else None


def hot_keys_if_small(df: DataFrame) -> list[int] | None:
    """Return an empty list if the input is too small for skew to matter, else None (unknown)."""
    return [] if is_input_smaller_than(df, UNPROBED_BYTES) else None


def hot_key_condition(
    df: DataFrame, keys: Sequence[str], member: str, hot: Sequence[int] | None = None
) -> str | None:
    """Return a SQL predicate matching rows with hot keys, or None if there are no hot keys.

    If ``hot`` does not supply the key digests, they are detected by sampling ``df``.
    """
    if hot is None:
        key_counts = _probe(df, keys, member).groupBy("_digest").count()
        hot_df = key_counts.filter(
            f"count >= {HOT_GROUP_ROWS * PROBE_FRACTION}"
        ).orderBy(desc("count"))
        hot = [row["_digest"] for row in hot_df.take(MAX_HOT_KEYS)]
    return f"{_digest(keys)} IN ({', '.join(map(str, hot))})" if hot else None


def _shuffle_partition_count(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, min_tasks: int, *columns: str) -> DataFrame:
    """Repartition by ``columns``, for work that needs more tasks than its data size suggests."""
    if min_tasks > df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(max(min_tasks, _shuffle_partition_count(df)), *columns)
    return df.repartition(*columns)


def with_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: dict[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add per-group aggregates to rows already partitioned by some of ``keys`` or ``within``."""
    # Sorting by the numeric digest first avoids most string comparisons.
    window = Window.partitionBy(expr(_digest(keys)), *dict.fromkeys([*keys, *within]))
    return df.select(
        "*", *[agg.over(window).alias(name) for name, agg in aggregates.items()]
    )


def _repartition_and_aggregate(
    df: DataFrame, keys: Sequence[str], aggregates: dict[str, Column]
) -> DataFrame:
    return with_window_aggregates(df.repartition(*keys), keys, aggregates)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    member: str = "id",
    hot: Sequence[int] | None = None,
    placement: PartitionSpec | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add per-group aggregates to each row.

    Keys must not be null, and the ``member`` column must vary within a group. Uses one shuffle and
    a window. Hot groups are salted across all tasks; their few totals are computed by partial
    aggregation and broadcast. If ``placement`` is given, the same shuffle also partitions the rows
    for the next step.
    """
    is_hot = hot_key_condition(df, keys, member, hot)
    if is_hot is None:
        if placement is None:
            return _repartition_and_aggregate(df, keys, aggregates)
        partitioned = spread(df, placement.min_tasks, *placement.columns)
        return with_window_aggregates(partitioned, keys, aggregates, placement.columns)

    agg_struct = struct(*[agg.alias(name) for name, agg in aggregates.items()])
    totals = (
        df.filter(is_hot)
        .groupBy(*keys)
        .agg(agg_struct.alias("_totals"), count("*").alias("_n"))
    )
    if placement is None:
        salted = df.withColumn(
            "_salt", expr(f"if({is_hot}, hash({quoted(member)}), 0)")
        )
        windowed = _repartition_and_aggregate(salted, [*keys, "_salt"], aggregates)
        windowed = windowed.join(broadcast(totals), list(keys), "left")
    else:
        salt = f"pmod(xxhash64({quoted(member)}), coalesce(_n, 0) DIV {placement.part_rows} + 1)"
        salted = df.join(broadcast(totals), list(keys), "left")
        salted = salted.withColumn("_salt", expr(salt))
        within = [*placement.columns, "_salt"]
        windowed = with_window_aggregates(
            spread(salted, placement.min_tasks, *within), keys, aggregates, within
        )
    final_exprs = [
        f"if(_totals IS NULL, {name}, _totals.{name}) AS {name}" for name in aggregates
    ]
    return windowed.selectExpr(*map(quoted, df.columns), *final_exprs)


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a lookup ``table`` with few rows per key.

    Spark broadcasts a side that it estimates is small, and otherwise splits skewed partitions. It
    only splits them when both sides come directly from a shuffle and nothing downstream relies on
    the join's partitioning, which an adjacent ``groupBy`` on the same keys would violate. Adding
    the key digest to the join keys keeps both conditions true.
    """
    joined = _with_digest(df, keys).join(
        _with_digest(table, keys), ["_digest", *keys], how
    )
    return joined.drop("_digest")


def shuffle_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``lookup_join`` with no broadcast, for exploded rows whose size Spark underestimates."""
    return lookup_join(df, table.hint("merge"), keys, how)


def split_by_hot_keys(
    keys: Sequence[str], *tables: DataFrame
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Split each table into its non-hot rows, partitioned by key, and its hot rows, if any.

    Requires an ``id`` column. Non-hot rows are shuffled only once, however many aggregations and
    joins on these keys follow. Hot rows are not repartitioned, so they can be reduced map-side.
    """
    all_keys = union_all(table.select(*keys, "id") for table in tables)
    is_hot = hot_key_condition(all_keys, keys, "id", hot_keys_if_small(all_keys))
    non_hot_dfs = [
        table.filter(f"NOT ({is_hot or False})").repartition(*keys) for table in tables
    ]
    return non_hot_dfs, (
        [] if is_hot is None else [table.filter(is_hot) for table in tables]
    )


def join_reduced(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    reduce: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Join ``df`` to ``reduce(table)``, which has few rows per key. Both inputs need an ``id``."""
    (non_hot_df, non_hot_table), hot = split_by_hot_keys(keys, df, table)
    joined = non_hot_df.join(reduce(non_hot_table).hint("merge"), list(keys))
    return (
        joined.unionByName(shuffle_join(hot[0], reduce(hot[1]), keys))
        if hot
        else joined
    )


def _tile_grids(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[tuple[int, int, int]]:
    """Return ``(digest, grid rows, grid columns)`` for each key whose pairs exceed one tile."""
    left_sample = _probe(left, keys, "left_id").selectExpr("*", "1 AS l")
    right_sample = _probe(right, keys, "right_id").selectExpr("*", "0 AS l")
    sizes = (
        left_sample.union(right_sample)
        .groupBy("_digest")
        .agg(
            expr(f"(sum(l) + 1) / {PROBE_FRACTION}D AS n_left"),
            expr(f"(sum(1 - l) + 1) / {PROBE_FRACTION}D AS n_right"),
        )
    )
    hot = sizes.filter(f"n_left * n_right > {TILE_ROWS**2}").orderBy(
        expr("-n_left * n_right")
    )
    return [
        (
            digest,
            *[min(math.ceil(n / TILE_ROWS), MAX_TILES_PER_SIDE) for n in side_counts],
        )
        for digest, *side_counts in hot.take(MAX_HOT_KEYS)
    ]


def _join_in_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    on: Sequence[str],
    min_tasks: int = 0,
) -> DataFrame:
    """Join using ``on`` (``keys``, optionally with ``_digest``), tiling each hot key."""
    grids = _tile_grids(left, right, keys)
    left, right = _with_digest(left, keys), _with_digest(right, keys)
    if grids:
        grid_df = create_params_df(
            left.sparkSession, grids, "_digest long, _rows int, _columns int"
        )

        def assign_tiles(
            side: DataFrame, id_column: str, hash_axis: str, copy_axis: str
        ) -> DataFrame:
            return side.join(broadcast(grid_df), "_digest", "left").selectExpr(
                *map(quoted, side.columns),
                f"int(pmod(xxhash64({id_column}), coalesce({hash_axis}s, 1))) AS {hash_axis}",
                f"explode(sequence(0, coalesce({copy_axis}s, 1) - 1)) AS {copy_axis}",
            )

        left = assign_tiles(left, "left_id", "_row", "_column")
        right = assign_tiles(right, "right_id", "_column", "_row")
        on = [*on, "_row", "_column"]
    if grids or min_tasks > _shuffle_partition_count(left):
        # An explicit partition count stops adaptive query execution from coalescing the tiles.
        n_tasks = max(min_tasks, _shuffle_partition_count(left))
        left, right = (side.repartition(n_tasks, *on) for side in (left, right))
    return left.join(right.hint("merge"), list(on)).drop("_digest", "_row", "_column")


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on keys that may be skewed on both sides. Requires ``left_id``/``right_id``.

    Such a key can have a small input and a huge output, so adaptive query execution misses the
    skew. Its rows are distributed over a grid instead: each left row is replicated across one row
    of tiles and each right row across one column, so every pair is joined in exactly one tile.
    """
    return _join_in_tiles(left, right, keys, ["_digest", *keys])


def tiled_hash_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Like ``tiled_join``, for about ``n_rows`` narrow rows whose first key is already a hash."""
    return _join_in_tiles(left, right, keys, keys, n_rows // NARROW_TASK_ROWS)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based rank in ``rank_col``.

    Spark also applies the limit before the shuffle, so a hot group sends only ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n}")


def with_row_index(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    name: str = "position",
) -> DataFrame:
    """Add a 0-based row index per group, for groups of any size. ``order`` must be a total order.

    Requires an ``id`` column. If any group is hot, rows are range-partitioned evenly and numbered
    within each range, then offset by their group's row count in the preceding ranges.
    """
    if hot_key_condition(df, keys, "id") is None:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return df.withColumn(name, row_number.cast("long") - 1)
    ranges = df.repartitionByRange(*keys, *order).withColumn(
        "_range", spark_partition_id()
    )
    ranges = materialize(ranges)
    range_keys = [*keys, "_range"]
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        ranges.groupBy(*range_keys)
        .count()
        .select(*range_keys, F.sum("count").over(preceding).alias("_at"))
    )
    numbered = ranges.withColumn(
        name, F.row_number().over(Window.partitionBy(*range_keys).orderBy(*order))
    )
    return (
        numbered.join(offsets.filter("_at IS NOT NULL"), range_keys, "left")
        .withColumn(name, expr(f"coalesce(_at, 0) + {name} - 1"))
        .drop("_range", "_at")
    )
