"""An exact similarity join that tolerates an edit distance of one per column.

Two values are called "close" when their Levenshtein distance is 0 or 1.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    expr,
    posexplode,
    xxhash64,
)

from samefolk.functions.compare import matching_columns, pair_column_names
from samefolk.functions.keys import entity_key
from samefolk.operators.pairs import expand_representative_pairs, fetch_pairs
from samefolk.operators.partners import union_sides
from samefolk.runtime.frames import evaluate_once, prefix_columns, quoted
from samefolk.runtime.scratch import materialize, repartition_if_few_files
from samefolk.runtime.skew import shuffle_join, tiled_hash_join, with_group_aggregates

# Cap the number of segments per value so that the cost stays linear in the value's length.
N_SEGMENTS = 32


def _with_signatures(values: DataFrame) -> DataFrame:
    """Explode each ``value`` into signatures such that any two close values share at least one.

    A ``signature`` is a hash of the value with one segment deleted. Segment boundaries are based
    on the longer value of a pair, whose length is either this value's length or one more.
    """
    n_segments = f"greatest(least(size, {N_SEGMENTS}), 1)"
    # With single-character segments, the shorter value has the same signature for every segment.
    last_segment = (
        f"if(size > length(value) AND size <= {N_SEGMENTS}, 0, {n_segments} - 1)"
    )
    prefix = f"left(value, int(size * segment DIV {n_segments}))"
    suffix = f"right(value, int(size - size * (segment + 1) DIV {n_segments}))"
    return (
        values.selectExpr(
            "*", "explode(array(length(value) + 0L, length(value) + 1L)) AS size"
        )
        .selectExpr("*", f"explode(sequence(0, {last_segment})) AS segment")
        .selectExpr(
            *values.columns, f"xxhash64(slot, concat({prefix}, {suffix})) AS signature"
        )
    )


def _first_half_sql(value: str) -> str:
    return f"left({value}, int(length({value}) DIV 2))"


def _half_hashes_sql(col_index: int | str, value: str) -> tuple[str, str]:
    """Return SQL that hashes each half of a value. A single edit leaves one half unchanged."""
    second_half = f"substr({value}, int(length({value}) DIV 2) + 1)"
    return (
        f"xxhash64({col_index}, 0, {_first_half_sql(value)})",
        f"xxhash64({col_index}, 1, {second_half})",
    )


def _sketch_width(n_columns: int) -> int:
    return max(63 // n_columns, 1)


def _sketch(columns: Sequence[str]) -> Column:
    """Build a parity sketch with one bit field per column, in which each character flips one bit."""
    width = _sketch_width(len(columns))

    def bit_field_sql(col_index: int, name: str) -> str:
        char_bit = f"shiftleft(1L, {col_index * width} + pmod(ascii(letter), {width}))"
        parity_bits = f"aggregate(split({quoted(name)}, ''), 0L, (bits, letter) -> bits ^ {char_bit})"
        return f"coalesce({parity_bits}, 0L)"

    return expr(
        " | ".join(
            bit_field_sql(col_index, name) for col_index, name in enumerate(columns)
        )
    )


def _close_columns_upper_bound(n_columns: int) -> Column:
    """Return an upper bound on a pair's close columns, as one edit flips at most two sketch bits."""
    width = _sketch_width(n_columns)
    masks = (
        f"shiftleft({(1 << width) - 1}L, {col_index * width})"
        for col_index in range(n_columns)
    )
    comparisons = (
        f"int(bit_count((left_sketch ^ right_sketch) & {mask}) <= 2)" for mask in masks
    )
    return expr(" + ".join(comparisons))


def _find_close_values(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return one row per pair of close values, hashed as ``code`` (left) and ``other`` (right).

    ``half`` is the hash of the half they share, and ``n_right`` is the right value's row count.
    """
    distinct_values = materialize(
        union_sides(left, right, columns)
        .select(
            "is_left", posexplode(array(*map(quoted, columns))).alias("slot", "value")
        )
        .filter("value IS NOT NULL")
        .groupBy("slot", "value")
        .agg(
            bool_or("is_left").alias("on_left"),
            expr("count_if(NOT is_left) AS n_right"),
        )
    )
    left_signatures = _with_signatures(
        distinct_values.filter("on_left").select("slot", "value")
    )
    right_signatures = _with_signatures(
        distinct_values.filter("n_right > 0").drop("on_left")
    )
    first_half_hash, second_half_hash = _half_hashes_sql("slot", "other")
    output_exprs = [
        "xxhash64(slot, value) AS code",
        "xxhash64(slot, other) AS other",
        f"if(startswith(value, {_first_half_sql('other')}), {first_half_hash}, {second_half_hash}) AS half",
        "n_right",
    ]
    fuzzy_matches = (
        left_signatures.join(
            right_signatures.withColumnRenamed("value", "other").hint("merge"),
            ["signature", "slot"],
        )
        .filter("value != other AND levenshtein(value, other, 1) = 1")
        .selectExpr(*output_exprs)
        .distinct()
    )
    exact_matches = distinct_values.filter("on_left AND n_right > 0").withColumn(
        "other", col("value")
    )
    return materialize(fuzzy_matches.union(exact_matches.selectExpr(*output_exprs)))


def _explode_probe_keys(
    left: DataFrame, close_values: DataFrame, columns: Sequence[str], min_close: int
) -> DataFrame:
    """Explode each left record into one row per join key (``couple``) to probe.

    A key combines a close right value in one column with a shared half in another. A value shares
    at most four distinct halves with all of its close values, so the number of keys grows with
    the close values of one column rather than with the cross product of two.
    """
    record_cols = ["id", "sketch", "values"]
    unpivoted = left.select(
        "id",
        col("_sketch").alias("sketch"),
        F.hash(entity_key(columns)).alias("values"),
        posexplode(array(*map(quoted, columns))).alias("slot", "value"),
    )
    unpivoted = unpivoted.filter("value IS NOT NULL").withColumn(
        "code", xxhash64("slot", "value")
    )
    value_stats = close_values.groupBy("code").agg(
        collect_set("half").alias("halves"), F.sum("n_right").alias("n_right")
    )
    # Columns with no close value are known mismatches and count against the allowed number.
    allowed_mismatches = f"size(options) - {min_close}"
    column_pairs = materialize(
        shuffle_join(unpivoted, value_stats, ["code"])
        .groupBy(*record_cols)
        .agg(
            expr(
                "sort_array(collect_set(struct(n_right, slot, code, halves))) AS options"
            )
        )
        .filter(f"{allowed_mismatches} >= 0")
        .selectExpr("*", f"explode(sequence(0, {allowed_mismatches})) AS i")
        .selectExpr(
            *("id", "sketch", "options[i].code AS code"),
            f"options[2 * ({allowed_mismatches}) + 1 - i].halves AS halves",
        )
    )
    return (
        shuffle_join(column_pairs, close_values.select("code", "other"), ["code"])
        .selectExpr("id", "sketch", "other", "explode(halves) AS half")
        .selectExpr("id", "sketch", "other ^ half AS couple")
    )


def _explode_index_keys(right: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode each right record into join keys (``couple``) of one value and half of another."""
    hash_exprs = [
        f"if({name} IS NULL, NULL, {hash_sql}) AS part_{col_index}_{part}"
        for col_index, name in enumerate(map(quoted, columns))
        for part, hash_sql in enumerate(
            [f"xxhash64({col_index}, {name})", *_half_hashes_sql(col_index, name)]
        )
    ]
    column_pairs = permutations(range(len(columns)), 2)
    join_keys = ", ".join(
        f"part_{a}_0 ^ part_{b}_{half}" for a, b in column_pairs for half in (1, 2)
    )
    return (
        right.selectExpr("id", "_sketch AS sketch", *hash_exprs)
        .selectExpr("id", "sketch", f"explode(array({join_keys})) AS couple")
        .filter("couple IS NOT NULL")
    )


def typo_join(
    left: DataFrame, right: DataFrame, columns: Sequence[str], min_close: int
) -> DataFrame:
    """Return all pairs with at least ``min_close`` columns at Levenshtein distance 0 or 1.

    Close values are first found among the distinct values. If a match allows d mismatched columns,
    then among any d + 1 disjoint column pairs, at least one is close in both columns. Each left
    record forms these column pairs from its most selective columns. The join key combines a right
    value close to the rarer column's value with the unchanged half of the other, so frequent values
    and placeholders generate no candidates on their own. The candidate join carries only ids and
    sketches, and records with identical values are deduplicated before comparison.
    """
    n_columns = len(columns)
    if not n_columns / 2 + 1 <= min_close <= n_columns:
        raise ValueError(
            f"min_close must lie between {n_columns / 2 + 1} and {n_columns}"
        )
    records = union_sides(left, right, ["id", *columns]).withColumn(
        "_values", entity_key(columns)
    )
    records = with_group_aggregates(records, ["is_left", "_values"], _first=F.min("id"))
    records = materialize(
        records.drop("_values").withColumn("_sketch", _sketch(columns))
    )
    left, right = (
        records.filter(f"id = _first AND {side}") for side in ("is_left", "NOT is_left")
    )
    probe_keys = _explode_probe_keys(
        left, _find_close_values(left, right, columns), columns, min_close
    )
    joined = tiled_hash_join(
        prefix_columns(probe_keys, "left_", ["couple"]),
        prefix_columns(_explode_index_keys(right, columns), "right_", ["couple"]),
        ["couple"],
        records.count() * 2 * n_columns * (n_columns - 1),
    )
    candidate_ids = (
        joined.filter(_close_columns_upper_bound(n_columns) >= min_close)
        .select("left_id", "right_id")
        .distinct()
    )
    candidates = fetch_pairs(
        repartition_if_few_files(materialize(candidate_ids), "right_id"), left, right
    )
    pair_cols = pair_column_names(columns)
    is_close_exprs = [
        f"if(levenshtein({quoted(a)}, {quoted(b)}, 1) >= 0, 1, 0)"
        for a, b in zip(*pair_cols)
    ]
    scored = candidates.select(
        "left_id",
        "right_id",
        evaluate_once(expr(" + ".join(is_close_exprs))).alias("close_columns"),
        matching_columns(*pair_cols).alias("equal_columns"),
    )
    pairs = scored.filter(f"close_columns >= {min_close}").distinct()
    return expand_representative_pairs(pairs, records, "_first")
