"""Joins that return matching record pairs, for use when the output must be pairwise.

All are equi-joins on blocking keys, so cost scales with the output size rather than the Cartesian
product of the inputs. Each row has both records' columns, prefixed ``left_`` and ``right_``.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import comb

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    col,
    count,
    expr,
    lead,
    lit,
    pmod,
    shiftright,
)

from samefolk.functions.compare import (
    agreement_mask,
    matching_columns,
    pair_column_names,
    similarity,
)
from samefolk.functions.keys import masked_digest
from samefolk.operators import signatures
from samefolk.operators.blocking import BLOCK, expand_passes, pass_masks_for_widths
from samefolk.operators.prepare import positional_names
from samefolk.runtime.frames import (
    unpivot_attributes,
    evaluate_once,
    prefix_columns,
    quoted,
)
from samefolk.runtime.scratch import materialize, repartition_if_few_files
from samefolk.runtime.skew import (
    lookup_join,
    shuffle_join,
    tiled_hash_join,
    tiled_join,
    with_row_index,
)

# Above either limit, it is cheaper to block on a few narrower hashed passes and verify the pairs.
NARROW_COLUMNS = 10
NARROW_PASSES = 64

# Approximate memory footprint of a full record row, relative to a row of a few numeric columns.
_RECORD_WEIGHT = 5
_SIDES = ("left_", "right_")


def score_pairs(pairs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the ``matching_columns`` and ``similarity`` columns."""
    pair_columns = pair_column_names(columns)
    return pairs.withColumns(
        {
            "matching_columns": matching_columns(*pair_columns),
            "similarity": similarity(*pair_columns),
        }
    )


def filter_pairs(pairs: DataFrame, threshold: float, min_columns: int) -> DataFrame:
    """Keep scored pairs that meet both the similarity ``threshold`` and ``min_columns``."""
    return pairs.filter(
        (col("similarity") >= threshold) & (col("matching_columns") >= min_columns)
    )


def deduplicate_by_first_pass(
    joined: DataFrame, columns: Sequence[str], passes: Sequence[int]
) -> DataFrame:
    """Keep each pair only in the first blocking pass that matches it, and add ``agreement``.

    This deduplicates the pairs without a shuffle.
    """
    pass_id_exprs = [
        f"if(agreement & {mask} = {mask}, {i}, NULL)" for i, mask in enumerate(passes)
    ]
    return (
        joined.withColumn(
            "agreement", evaluate_once(agreement_mask(*pair_column_names(columns)))
        )
        .filter(f"pass_id = coalesce({', '.join([*pass_id_exprs, '-1'])})")
        .drop(*BLOCK, "left_pass_mask", "right_pass_mask")
    )


def _explode_hashed_block_keys(
    records: DataFrame, columns: Sequence[str], passes: Sequence[int]
) -> DataFrame:
    """Emit a row per record and pass. The hashed ``block_key`` mod the pass count is the pass id."""
    column_hashes = {
        f"_code{i}": expr(f"nvl2({quoted(c)}, xxhash64(string({quoted(c)})), NULL)")
        for i, c in enumerate(columns)
    }
    digest = shiftright(
        masked_digest(list(column_hashes), "pass_mask"), len(passes).bit_length()
    )
    key = (digest * len(passes) + col("pass_id")).alias("block_key")
    keyed = expand_passes(
        records.withColumns(column_hashes), list(column_hashes), passes
    )
    return keyed.select(*map(quoted, records.columns), key)


def join_on_passes(
    left: DataFrame, right: DataFrame, columns: Sequence[str], passes: Sequence[int]
) -> DataFrame:
    """Return the distinct pairs that match on all columns of any pass, with their ``agreement``.

    Records are joined on one numeric hash per pass, using enough tasks to sort without spilling.
    The actual values are then compared, so hash collisions cannot produce false matches.
    """
    keyed_sides = (
        prefix_columns(_explode_hashed_block_keys(side, columns, passes), prefix, BLOCK)
        for side, prefix in zip((left, right), _SIDES)
    )
    n_rows = len(passes) * left.select().union(right.select()).count()
    joined = tiled_hash_join(*keyed_sides, ["block_key"], n_rows * _RECORD_WEIGHT)
    joined = joined.withColumn("pass_id", pmod("block_key", lit(max(len(passes), 1))))
    return deduplicate_by_first_pass(joined, columns, passes)


def cross_origin_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    origins: str = "left_origin != right_origin",
) -> DataFrame:
    """Join on ``keys``, keeping pairs whose origins satisfy the SQL predicate ``origins``.

    The right origin is added to the join key, so duplicates within an origin are never paired.
    """
    left = prefix_columns(left, "left_", keys)
    right = prefix_columns(right, "right_", keys)
    right_origins = right.select(*keys, "right_origin").distinct()
    left_with_origins = materialize(
        shuffle_join(left, right_origins, keys).filter(origins)
    )
    return tiled_join(left_with_origins, right, [*keys, "right_origin"])


def wide_similarity_join(
    left: DataFrame,
    right: DataFrame,
    columns: Sequence[str],
    min_score: int,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Run a ``similarity_join`` within ``scope`` on many columns, using ``signatures``.

    Only ids and a short fingerprint of each value are shuffled with the keys. Candidate pairs with
    enough equal fingerprints are joined back to their records and scored on the actual values.
    """
    hash_names = positional_names(len(columns))
    record_key = [*scope, "origin", "id"]
    hashed_sides = [
        materialize(signatures.hash_columns(side, columns, record_key))
        for side in (left, right)
    ]
    passes = signatures.select_cheapest_passes(
        *hashed_sides, hash_names, min_score, scope
    )
    join_keys = ["block_key", *scope]
    n_rows = len(passes) * sum(side.count() for side in hashed_sides)

    def build_join_input(side: DataFrame, prefix: str) -> DataFrame:
        fingerprints = signatures.pack_fingerprints(
            hash_names, is_left=prefix == _SIDES[0]
        )
        exploded = signatures.explode_signatures(
            repartition_if_few_files(side).withColumns(fingerprints), hash_names, passes
        )
        return prefix_columns(
            exploded.select("block_key", *record_key, *fingerprints), prefix, join_keys
        )

    candidates = tiled_hash_join(
        *map(build_join_input, hashed_sides, _SIDES), join_keys, n_rows
    )
    candidates = candidates.filter(
        signatures.count_equal_fingerprints(len(hash_names)) >= min_score
    )
    pairs = candidates.select(
        *scope, "left_origin", "left_id", "right_origin", "right_id"
    )
    pairs = materialize(pairs.distinct())
    for side, prefix in zip((left, right), _SIDES):
        lookup_keys = [*scope, f"{prefix}origin", f"{prefix}id"]
        pairs = lookup_join(pairs, prefix_columns(side, prefix, scope), lookup_keys)
    scored = score_pairs(
        pairs.withColumn("agreement", agreement_mask(*pair_column_names(columns))),
        columns,
    )
    return scored.filter(col("matching_columns") >= min_score)


def similarity_join(
    left: DataFrame, right: DataFrame, columns: Sequence[str], min_score: int
) -> DataFrame:
    """Return all scored pairs matching on at least ``min_score`` columns. Supports 63 columns."""
    if min_score < 1:
        raise ValueError(
            "a minimum of 0 accepts every pair; count them with agreement_patterns"
        )
    if len(columns) > NARROW_COLUMNS or comb(len(columns), min_score) > NARROW_PASSES:
        return wide_similarity_join(left, right, columns, min_score)
    return score_pairs(
        join_on_passes(
            left, right, columns, pass_masks_for_widths(len(columns), min_score)
        ),
        columns,
    )


def swapped_columns_join(
    left: DataFrame,
    right: DataFrame,
    columns: Sequence[str],
    swapped_columns: tuple[str, str],
    min_score: int,
) -> DataFrame:
    """Return pairs that meet ``min_score`` and score higher with two right-side columns swapped."""
    first, second = swapped_columns
    swap_map = {first: second, second: first}
    # The score can only increase if one of the two columns matches after the swap.
    swap_mask = (1 << columns.index(first)) | (1 << columns.index(second))
    passes = [
        mask
        for mask in pass_masks_for_widths(len(columns), min_score)
        if mask & swap_mask
    ]
    pairs = join_on_passes(
        left, right.toDF(*[swap_map.get(c, c) for c in right.columns]), columns, passes
    )
    original_score = matching_columns(
        pair_column_names(columns)[0], [f"right_{swap_map.get(c, c)}" for c in columns]
    )
    return pairs.withColumns(
        {"plain_score": original_score, "swapped_score": bit_count("agreement")}
    ).filter("swapped_score > plain_score")


def fetch_pairs(id_pairs: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    """Join both records' columns on ``left_id`` and ``right_id``, dropping unmatched rows."""
    with_left = lookup_join(id_pairs, prefix_columns(left, "left_"), ["left_id"])
    return lookup_join(with_left, prefix_columns(right, "right_"), ["right_id"])


def expand_representative_pairs(
    pairs: DataFrame, records: DataFrame, representative_col: str
) -> DataFrame:
    """Expand pairs of representatives into pairs of the ``records`` they represent."""
    left_members = records.filter("is_left").selectExpr(
        f"{representative_col} AS _left", "id AS left_id"
    )
    right_members = records.filter("NOT is_left").selectExpr(
        f"{representative_col} AS _right", "id AS right_id"
    )
    representative_pairs = pairs.withColumnsRenamed(
        {"left_id": "_left", "right_id": "_right"}
    )
    left_expanded = materialize(
        lookup_join(left_members, representative_pairs, ["_left"])
    )
    return tiled_join(left_expanded, right_members, ["_right"]).select(*pairs.columns)


def add_frequency_weights(
    pairs: DataFrame, population: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute each scored pair's ``match_weight``: the sum of -log2(frequency) of matching values."""
    value_key = ["attribute_name", "value"]
    values = unpivot_attributes(population, [], columns).filter("value IS NOT NULL")
    totals = values.groupBy("attribute_name").agg(count("*").alias("total"))
    weights = (
        values.groupBy(*value_key)
        .count()
        .filter("count > 1")
        .join(broadcast(totals), "attribute_name")
        .selectExpr(*value_key, "log2(total / count) AS weight")
    )
    pair_key = ["left_id", "right_id", "matching_columns"]
    matching_values = pairs.selectExpr(
        *pair_key,
        *[
            f"if({quoted(left_col)} = {quoted(right_col)}, {quoted(left_col)}, NULL) AS {quoted(c)}"
            for left_col, right_col, c in zip(*pair_column_names(columns), columns)
        ],
    )
    terms = unpivot_attributes(matching_values, pair_key, columns).filter(
        "value IS NOT NULL"
    )
    # Decimal addition is order-independent, so the sum is deterministic across runs.
    match_weight = expr("double(sum(CAST(weight AS decimal(18, 15)))) AS match_weight")
    return shuffle_join(terms, weights, value_key).groupBy(*pair_key).agg(match_weight)


def generate_neighbourhood_pairs(
    records: DataFrame,
    order: Sequence[Column | str],
    reach: int,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Pair records 1 to ``reach`` ``places_apart`` in a total order, the earlier on the left."""
    # Each chunk overlaps the start of the next, so that lead() works across chunk boundaries.
    chunk_size = 256 * reach
    primary_chunk = f"position DIV {chunk_size}"
    overlap_chunk = f"(position - {reach}) DIV {chunk_size}"
    record_columns = [name for name in records.columns if name not in scope]
    chunked = with_row_index(records, scope, order).selectExpr(
        *scope,
        "position",
        f"explode(array_distinct(array({primary_chunk}, {overlap_chunk}))) AS stretch",
        f"struct({', '.join(map(quoted, record_columns))}) AS record",
    )
    window = Window.partitionBy("stretch", *scope).orderBy("position")
    next_records = array(
        *[lead("record", offset).over(window) for offset in range(1, reach + 1)]
    )
    left_names, right_names = pair_column_names(record_columns)
    return (
        chunked.withColumn("later", next_records)
        .filter(f"stretch = {primary_chunk}")
        .selectExpr(*scope, "record", "posexplode(later) AS (gap, neighbour)")
        .filter("neighbour IS NOT NULL")
        .selectExpr(*scope, "gap + 1", "record.*", "neighbour.*")
        .toDF(*scope, "places_apart", *left_names, *right_names)
    )
