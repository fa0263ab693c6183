"""Estimate the size and cost of a linkage from bounded-size sketches, before shuffling any keys."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, theta_sketch_agg

from samefolk.functions.keys import block_key
from samefolk.operators.blocking import pass_masks_for_widths
from samefolk.operators.partners import union_sides
from samefolk.operators.patterns import count_pairs_per_pass
from samefolk.runtime.frames import unpivot_attributes, quoted, create_params_df

# Sketches keep 2 ** 14 entries, for a standard error under 1%.
SKETCH_LOG_SIZE = 14
COUNTERS_PER_RULE = 2**15
# An estimate is accepted when its error tolerance is at least this many standard deviations.
SAFETY_FACTOR = 8


def columns_from_mask(columns: Sequence[str], mask: int) -> list[str]:
    return [name for i, name in enumerate(columns) if mask >> i & 1]


def _digest(columns: Sequence[str]) -> str:
    """Return SQL for a 64-bit hash of the columns, which is null if any of them is null."""
    names = list(map(quoted, columns))
    any_null = " OR ".join(f"{name} IS NULL" for name in names)
    return f"if({any_null}, NULL, xxhash64({', '.join(names)}))"


def estimate_distinct_keys(
    records: DataFrame, columns: Sequence[str], width: int, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the exact ``n_keyed`` count and a HyperLogLog estimate of distinct keys per pass."""
    pass_masks = pass_masks_for_widths(len(columns), width)
    digests = records.selectExpr(
        *scope,
        *[f"{_digest(columns_from_mask(columns, m))} AS key{m}" for m in pass_masks],
    )
    stats_sql = ", ".join(
        f"struct(count(key{m}), hll_sketch_estimate(hll_sketch_agg(key{m}, {SKETCH_LOG_SIZE})))"
        for m in pass_masks
    )
    return (
        digests.groupBy(*scope)
        .agg(expr(f"array({stats_sql}) AS figures"))
        .selectExpr(*scope, "posexplode(figures) AS (pass_id, figure)")
        .selectExpr(
            *scope, "pass_id", "figure.col1 AS n_keyed", "figure.col2 AS est_keys"
        )
    )


def build_identity_sketches(
    records: DataFrame, columns: Sequence[str], scope: Sequence[str]
) -> DataFrame:
    """Build one theta ``sketch`` per party from its distinct identities that have no nulls."""
    identities = records.select(
        *scope, "origin", block_key(columns).alias("identity")
    ).dropna()
    sketch = theta_sketch_agg("identity", SKETCH_LOG_SIZE).alias("sketch")
    return identities.groupBy(*scope, "origin").agg(sketch)


def estimate_sketch_overlaps(sketches: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Estimate the union and intersection sizes of the identities of each pair of parties."""
    other_sketches = sketches.selectExpr(
        *scope, "origin AS other_party", "sketch AS other"
    )
    union_size_sql = (
        f"theta_sketch_estimate(theta_union(sketch, other, {SKETCH_LOG_SIZE}))"
    )
    return (
        sketches.join(other_sketches, list(scope))
        .filter("origin < other_party")
        .selectExpr(
            *scope,
            "origin",
            "other_party",
            f"{union_size_sql} AS est_union",
            "least(theta_sketch_estimate(theta_intersection(sketch, other)), est_union) AS est_shared",
        )
    )


def find_frequent_values(
    records: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Count the values that make up at least ``min_share`` of a column's non-null ``n_values``.

    The first scan keeps ``2 / min_share`` counters per column, which guarantees no false negatives.
    The second counts only those candidates, so the long tail of rare values is never shuffled.
    """
    aliases = [f"c{i}" for i in range(len(columns))]
    frequent_items = (
        records.select(*map(quoted, columns))
        .toDF(*aliases)
        .freqItems(aliases, min_share / 2)
    )
    candidates = unpivot_attributes(
        frequent_items.toDF(*columns), [], columns
    ).selectExpr("attribute_name", "explode(value) AS value", "true AS suspect")
    value_counts = (
        unpivot_attributes(records, [], columns)
        .dropna()
        .join(broadcast(candidates), ["attribute_name", "value"], "left")
        .groupBy("attribute_name", expr("if(suspect, value, NULL) AS frequent_value"))
        .agg(count("*").alias("est_count"))
        .selectExpr(
            "*", "sum(est_count) OVER (PARTITION BY attribute_name) AS n_values"
        )
    )
    return value_counts.filter(
        f"frequent_value IS NOT NULL AND est_count >= n_values * {min_share!r}BD"
    )


def estimate_blocking_costs(
    left: DataFrame,
    right: DataFrame,
    columns: Sequence[str],
    widths: Sequence[int],
    relative_error: float = 0.1,
    error_per_row: float = 0.02,
) -> DataFrame:
    """Estimate the number of candidate pairs from blocking on each combination of columns.

    Each side builds an AMS sketch by adding a random sign per key into a fixed number of counters.
    The inner product of the two sketches is an unbiased estimate of the join size (Alon, Matias and
    Szegedy, 1996), and the counters also bound its variance. A rule falls back to an exact count
    when that bound is too large for the error tolerance.
    """
    rules = pass_masks_for_widths(len(columns), *widths)
    digests_sql = ", ".join(
        f"{mask}, {_digest(columns_from_mask(columns, mask))}" for mask in rules
    )
    sign_sql = "if(digest < 0, -1, 1)"
    estimates = (
        union_sides(left, right, columns)
        .selectExpr(
            "is_left", f"stack({len(rules)}, {digests_sql}) AS (pass_mask, digest)"
        )
        .dropna()
        .groupBy("pass_mask", expr(f"digest & {COUNTERS_PER_RULE - 1}"))
        .agg(
            expr(f"double(sum(if(is_left, {sign_sql}, 0))) AS l"),
            expr(f"double(sum(if(is_left, 0, {sign_sql}))) AS r"),
            count("*").alias("n"),
        )
        .groupBy("pass_mask")
        .agg(
            expr("greatest(sum(l * r), 0) AS pairs"),
            expr(
                f"sqrt(2 * sum(l * l) * sum(r * r) / {COUNTERS_PER_RULE}) AS deviation"
            ),
            F.sum("n").alias("n_rows"),
        )
    )
    costs = dict.fromkeys(rules, 0)
    fallback_rules = []
    for mask, n_pairs, stddev, n_rows in estimates.collect():
        if SAFETY_FACTOR * stddev <= relative_error * n_pairs + error_per_row * n_rows:
            costs[mask] = int(n_pairs)
        else:
            fallback_rules.append(mask)
    if fallback_rules:
        logging.getLogger(__name__).info(
            "%d rules are counted exactly instead", len(fallback_rules)
        )
        costs.update(
            {
                mask: int(n)
                for mask, n in count_pairs_per_pass(
                    left, right, columns, fallback_rules
                ).collect()
            }
        )
    rows = [
        ("+".join(columns_from_mask(columns, mask)), n_pairs)
        for mask, n_pairs in costs.items()
    ]
    return create_params_df(
        left.sparkSession, rows, "rule_columns string, est_pairs long"
    )
