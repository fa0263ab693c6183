"""Exact agreement pattern counts over all left-right pairs, without enumerating the pairs.

The number of pairs matching on at least a given column set is the sum, over that set's keys, of
the left count times the right count. Inclusion-exclusion then gives the number matching on exactly
that set. Counts are decimals because pair counts overflow 64 bits long before record counts do.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    shiftrightunsigned,
)

from samefolk.functions.keys import masked_digest, masked_key, null_mask
from samefolk.operators.blocking import expand_passes, pass_masks_from_width
from samefolk.operators.partners import union_sides
from samefolk.runtime.frames import quoted, union_all
from samefolk.runtime.skew import hot_key_condition, hot_keys_if_small, spread

# Number of keys a single task can aggregate without spilling.
KEYS_PER_TASK = 1_000_000


def _group_passes_by_prefix(passes: Sequence[int]) -> dict[int, list[int]]:
    """Group multi-column passes by the bitmask of their first two columns."""
    passes_by_prefix = defaultdict(list)
    for mask in passes:
        bits = [1 << i for i in range(mask.bit_length()) if mask >> i & 1]
        if len(bits) > 1:
            passes_by_prefix[bits[0] | bits[1]].append(mask)
    return passes_by_prefix


def _build_keys_by_prefix(
    records: DataFrame,
    columns: Sequence[str],
    passes_by_prefix: Mapping[int, list[int]],
) -> list[DataFrame]:
    """Build the keys for all given passes, with a ``_code`` partition hash that equal keys share.

    Each record is shuffled once per prefix with only the required columns, and keys are exploded
    after the shuffle. Rows with a hot ``_code`` are returned in a separate, unshuffled DataFrame.
    """
    prefix_structs = ", ".join(
        f"struct({i} AS _route, {prefix} AS _pair, {reduce(int.__or__, masks)} AS _needed)"
        for i, (prefix, masks) in enumerate(passes_by_prefix.items())
    )
    prefix_rows = records.selectExpr("*", f"inline(array({prefix_structs}))")
    prefix_rows = prefix_rows.filter(col("_pair").bitwiseAND(null_mask(columns)) == 0)
    value_exprs = {
        f"_value{i}": expr(f"if(_needed & {1 << i} = 0, NULL, string({quoted(name)}))")
        for i, name in enumerate(columns)
    }
    value_cols = list(value_exprs)
    partition_key = shiftrightunsigned(masked_digest(value_cols, "_pair"), 40)
    prefix_rows = prefix_rows.withColumns(value_exprs).withColumn(
        "_code", partition_key
    )
    masks = ", ".join(
        f"array({', '.join(map(str, masks))})" for masks in passes_by_prefix.values()
    )

    def explode_keys(df: DataFrame) -> DataFrame:
        df = df.selectExpr("*", f"explode(array({masks})[_route]) AS pass_mask")
        df = df.filter(col("pass_mask").bitwiseAND(null_mask(value_cols)) == 0)
        return df.withColumn("block_key", masked_key(value_cols, "pass_mask"))

    with_row_ids = prefix_rows.withColumn("_number", monotonically_increasing_id())
    is_hot = hot_key_condition(
        with_row_ids, ["_code"], "_number", hot_keys_if_small(records)
    )
    min_tasks = (
        records.count() * sum(map(len, passes_by_prefix.values())) // KEYS_PER_TASK
    )
    non_hot_keys = explode_keys(
        spread(prefix_rows.filter(f"NOT ({is_hot or False})"), min_tasks, "_code")
    )
    return (
        [non_hot_keys]
        if is_hot is None
        else [non_hot_keys, explode_keys(prefix_rows.filter(is_hot))]
    )


def count_pairs_per_pass(
    left: DataFrame,
    right: DataFrame,
    columns: Sequence[str],
    passes: Sequence[int],
    scope: Sequence[str] = (),
    by_origin: bool = False,
) -> DataFrame:
    """Count ``n_pairs`` matching on all columns of each ``pass_mask``, optionally by right origin."""
    group_cols = ["origin"] if by_origin else []
    records = union_sides(left, right, [*group_cols, *scope, *columns])
    passes_by_prefix = _group_passes_by_prefix(passes)

    def count_per_key(keyed: DataFrame, *extra_keys: str) -> DataFrame:
        key_cols = ["block_key", "pass_mask", *scope, *extra_keys]
        key_counts = keyed.groupBy(*key_cols, *group_cols).agg(
            expr("count_if(is_left) AS n_left"),
            expr("count_if(NOT is_left) AS n_right"),
        )
        if by_origin:
            key_counts = key_counts.withColumn(
                "n_left", F.sum("n_left").over(Window.partitionBy(*key_cols))
            )
        return key_counts.select(*group_cols, "pass_mask", "n_left", "n_right")

    if 0 < 2 * len(passes_by_prefix) <= sum(map(len, passes_by_prefix.values())):
        narrow_keys = expand_passes(
            records, columns, [mask for mask in passes if mask.bit_count() < 2]
        )
        wide_counts = [
            count_per_key(keyed, "_code")
            for keyed in _build_keys_by_prefix(records, columns, passes_by_prefix)
        ]
        key_counts = union_all([count_per_key(narrow_keys), *wide_counts])
    else:
        key_counts = count_per_key(expand_passes(records, columns, passes))
    n_pairs = expr("sum(CAST(n_left AS decimal(19)) * n_right) AS n_pairs")
    return (
        key_counts.filter("n_left > 0 AND n_right > 0")
        .groupBy(*group_cols, "pass_mask")
        .agg(n_pairs)
    )


def agreement_patterns(
    left: DataFrame,
    right: DataFrame,
    columns: Sequence[str],
    scope: Sequence[str] = (),
    by_origin: bool = False,
) -> DataFrame:
    """Count ``n_pairs`` for each observed ``agreement`` mask, optionally by right origin."""
    pass_counts = count_pairs_per_pass(
        left, right, columns, pass_masks_from_width(len(columns), 0), scope, by_origin
    )
    return (
        pass_counts.selectExpr("*", "explode(sequence(0, pass_mask)) AS agreement")
        .filter("agreement & pass_mask = agreement")
        .groupBy(*(["origin"] if by_origin else []), "agreement")
        .agg(
            expr(
                "sum(if(bit_count(pass_mask ^ agreement) & 1 = 0, n_pairs, -n_pairs)) AS n_pairs"
            )
        )
        .filter("n_pairs > 0")
    )


def collect_patterns(patterns: DataFrame) -> dict[int, int]:
    """Collect pair counts by agreement mask: one entry per column set, regardless of data size."""
    return {row["agreement"]: int(row["n_pairs"]) for row in patterns.collect()}
