"""Blocking index reports: unmatched records, party overlap, block sizes and key collisions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    desc,
    expr,
    when,
)

from samefolk.functions.keys import null_mask
from samefolk.operators.blocking import (
    BLOCK,
    DEFAULT_WIDTH,
    build_index_from_records,
    add_blocking_keys,
    pass_masks_for_widths,
)
from samefolk.runtime.frames import sum_metrics
from samefolk.runtime.skew import top_n_per_group


def find_unmatched_records(
    records: DataFrame,
    columns: Sequence[str],
    scope: Sequence[str] = (),
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Return the records that have no match in another party, with the ``reason``."""
    record_keys = ["id", *scope, "origin"]
    index_by_record = build_index_from_records(records, columns, scope, width).groupBy(
        *record_keys
    )
    reason = (
        when(len(columns) - bit_count(null_mask(columns)) < width, "too_sparse")
        .when(col("n_parties") == 1, "own_party_only")
        .otherwise("no_match")
    )
    return (
        records.join(
            index_by_record.agg(expr("max(size(origins)) AS n_parties")),
            record_keys,
            "left",
        )
        .filter("n_parties IS NULL OR n_parties = 1")
        .select(*record_keys, reason.alias("reason"))
    )


def compute_party_overlap(
    records: DataFrame, index: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Count how many of each party's records have a match in each ``other_party``."""
    party_keys = [*scope, "origin"]
    match_counts = (
        index.filter("size(origins) > 1")
        .selectExpr(
            *party_keys, "id", "explode(array_remove(origins, origin)) AS other_party"
        )
        .groupBy(*party_keys, "other_party")
        .agg(count_distinct("id").alias("n_matched"))
    )
    party_sizes = records.groupBy(*party_keys).agg(count("*").alias("n_records"))
    other_parties = party_sizes.selectExpr(*scope, "origin AS other_party")
    return (
        party_sizes.join(other_parties, list(scope))
        .filter("origin != other_party")
        .join(match_counts, [*party_keys, "other_party"], "left")
        .fillna(0, "n_matched")
        .selectExpr("*", "n_matched / n_records AS matched_share")
    )


def profile_block_sizes(
    records: DataFrame,
    columns: Sequence[str],
    scope: Sequence[str] = (),
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Count unkeyed records, blocks, block members and candidate pairs for each pass."""
    blocks = (
        add_blocking_keys(records, columns, width)
        .groupBy(*scope, *BLOCK, "origin")
        .count()
        .groupBy(*scope, *BLOCK)
        .agg(
            expr("sum(count) AS n"), expr("sum(count * (count - 1) DIV 2) AS own_pairs")
        )
    )
    pass_stats = blocks.groupBy(*scope, "pass_id").agg(
        expr("-sum(n) AS n_unkeyed"),
        expr("count_if(n > 1) AS n_blocks"),
        expr("sum(if(n > 1, n, 0)) AS n_members"),
        expr("max(if(n > 1, n, 0)) AS max_size"),
        expr("sum(n * (n - 1) DIV 2) AS n_pairs"),
        expr("sum(n * (n - 1) DIV 2 - own_pairs) AS n_cross_pairs"),
    )
    last_pass = len(pass_masks_for_widths(len(columns), width)) - 1
    record_counts = records.groupBy(*scope).count()
    record_counts = record_counts.selectExpr(
        *scope, f"explode(sequence(0, {last_pass})) AS pass_id", "count AS n_unkeyed"
    )
    return sum_metrics([record_counts, pass_stats], [*scope, "pass_id"])


def get_largest_blocks(
    keyed_records: DataFrame, scope: Sequence[str], n: int
) -> DataFrame:
    """Return the ``n`` largest blocks in each scope, with their ``size_rank``."""
    blocks = (
        keyed_records.groupBy(*scope, *BLOCK)
        .agg(
            count("*").alias("block_size"), count_distinct("origin").alias("n_parties")
        )
        .filter("block_size > 1")
    )
    ranked = top_n_per_group(
        blocks, scope, [desc("block_size"), *BLOCK], n, "size_rank"
    )
    return ranked.select(*scope, "size_rank", *BLOCK, "block_size", "n_parties")


def find_key_collisions(
    records: DataFrame,
    columns: Sequence[str],
    scope: Sequence[str] = (),
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Return the records that match another party with ``compat`` keys but not ``strict`` keys."""
    record_keys = ["id", *scope, "origin"]
    compat_matches, strict_matches = (
        build_index_from_records(records, columns, scope, width, mode).filter(
            "size(origins) > 1"
        )
        for mode in ("compat", "strict")
    )
    collisions = (
        compat_matches.join(
            strict_matches.select(*record_keys).distinct().hint("merge"),
            record_keys,
            "left_anti",
        )
        .groupBy(*record_keys)
        .agg(expr("sort_array(collect_list(pass_id)) AS pass_ids"))
    )
    return collisions.join(
        records.select(*record_keys, bit_count(null_mask(columns)).alias("n_null")),
        record_keys,
    )
