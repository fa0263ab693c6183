"""Per-record match statistics, computed without enumerating pairs.

Each record gets a blocking key for every column subset large enough to qualify, and looks up only
the minimum id and record count for each key. Its best partner shares one of its widest matched
keys, and its partner count follows from inclusion-exclusion. Cost is linear in the number of
records, regardless of how many are duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    desc,
    expr,
    lit,
    posexplode,
    shiftrightunsigned,
)

from samefolk.functions.keys import entity_key, masked_digest, masked_subkey, null_mask
from samefolk.operators.blocking import (
    covering_passes,
    expand_passes,
    pass_masks_from_width,
    pass_masks_for_widths,
)
from samefolk.runtime.frames import evaluate_once, quoted
from samefolk.runtime.skew import (
    top_n_per_group,
    hot_key_condition,
    join_reduced,
    hot_keys_if_small,
    with_window_aggregates,
    shuffle_join,
    with_group_aggregates,
)

KEY = ("block_key", "pass_mask")


def explode_qualifying_keys(
    records: DataFrame, columns: Sequence[str], min_score: int
) -> DataFrame:
    """Emit a blocking key per record for every subset of at least ``min_score`` columns."""
    return expand_passes(
        records, columns, pass_masks_from_width(len(columns), min_score)
    )


def union_sides(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Union the ``columns`` of both sides, adding an ``is_left`` flag."""
    quoted_columns = list(map(quoted, columns))
    return left.selectExpr("true AS is_left", *quoted_columns).union(
        right.selectExpr("false AS is_left", *quoted_columns)
    )


def aggregate_keys_by_origin(keyed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the min id (``partner_id``) and count (``n_holders``) per key and ``partner_origin``."""
    return keyed.groupBy(*keys, col("origin").alias("partner_origin")).agg(
        F.min("id").alias("partner_id"), count("*").alias("n_holders")
    )


def join_other_origin_keys(keyed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join each row to the ``aggregate_keys_by_origin`` rows of other origins sharing its key."""
    # This lets both sides reuse one shuffle and sort by the highest-cardinality key first.
    keyed, keys = keyed.filter("origin IS NOT NULL"), keys[::-1]
    joined = join_reduced(
        keyed, keyed, keys, lambda df: aggregate_keys_by_origin(df, keys)
    )
    return joined.filter("partner_origin != origin")


def _build_partner_sum_sql(n_columns: int, min_score: int, value_fn) -> str:
    """Build SQL that sums ``value_fn(score)`` over partners, given one row per shared key.

    A partner matching on m columns is counted under comb(m, w) keys of width w. The
    inclusion-exclusion weights below correct for that overcounting.
    """
    cases = []
    for width in range(min_score, n_columns + 1):
        scores = range(min_score, width + 1)
        weight = sum((-1) ** (width - m) * comb(width, m) * value_fn(m) for m in scores)
        cases.append(f"WHEN {width} THEN {weight}")
    return f"sum(n_holders * CASE width {' '.join(cases)} END)"


def summarize_hits(
    hits: DataFrame, group_cols: Sequence[str], n_columns: int, min_score: int
) -> DataFrame:
    """Aggregate matched keys (``pass_mask``, ``partner_id``, ``n_holders``) to one row per record.

    ``partner_id`` is the best partner: the smallest id among the ``n_tied`` partners with the top
    ``matching_columns`` score. ``n_partners`` and ``total_score`` cover all qualifying partners.
    """
    widths = range(n_columns, min_score - 1, -1)

    def aggregate_at_max_width(agg_func: str, column: str) -> str:
        return f"coalesce({', '.join(f'{agg_func}(if(width = {w}, {column}, NULL))' for w in widths)})"

    return (
        hits.withColumn("width", bit_count("pass_mask"))
        .groupBy(*group_cols)
        .agg(
            expr(f"{aggregate_at_max_width('min', 'partner_id')} AS partner_id"),
            expr("max(width) AS matching_columns"),
            expr(f"{aggregate_at_max_width('sum', 'n_holders')} AS n_tied"),
            expr(
                f"{_build_partner_sum_sql(n_columns, min_score, lambda score: 1)} AS n_partners"
            ),
            expr(
                f"{_build_partner_sum_sql(n_columns, min_score, lambda score: score)} AS total_score"
            ),
        )
    )


def _with_key_aggregates(
    records: DataFrame, columns: Sequence[str], min_score: int, **aggregates: Column
) -> DataFrame:
    """Return ``explode_qualifying_keys`` rows with per-key aggregates, minimizing shuffle volume.

    Every key contains one of a few column pairs, called its *route*. Each record is packed into a
    string and shuffled once per route, partitioned by a hash of that pair's values. Keys are only
    exploded after the shuffle, which moves e.g. four rows instead of sixteen. Rows with a hot
    hash are aggregated by individual key instead.
    """
    routes = covering_passes(range(len(columns)), min_score, 2) if min_score > 1 else []
    passes = pass_masks_from_width(len(columns), min_score)
    passthrough_cols = records.drop(*columns).columns
    if not 0 < 2 * len(routes) <= len(passes):
        explode_keys = explode_qualifying_keys(records, columns, min_score)
        return with_group_aggregates(
            explode_keys.select(*KEY, *passthrough_cols),
            KEY,
            hot=hot_keys_if_small(records),
            **aggregates,
        )
    route_by_mask = {mask: next(r for r in routes if mask & r == r) for mask in passes}
    route_mask_lists = [
        ", ".join(str(mask) for mask in passes if route_by_mask[mask] == r)
        for r in routes
    ]

    def explode_keys(routed: DataFrame) -> DataFrame:
        masks_sql = f"array({', '.join(f'array({mask_list})' for mask_list in route_mask_lists)})"
        rows = routed.selectExpr("*", r"split(_packed, '\\|') AS _values")
        rows = rows.selectExpr(
            "*", f"explode({masks_sql}[int(_code % {len(routes)})]) AS pass_mask"
        )
        key = masked_subkey("_values", len(columns), "pass_mask")
        return rows.withColumn("block_key", evaluate_once(key)).filter(
            "block_key IS NOT NULL"
        )

    string_records = records.withColumns(
        {c: col(quoted(c)).cast("string") for c in columns}
    )
    routed = string_records.withColumn("_packed", entity_key(columns))
    routed = routed.select("*", posexplode(lit(routes)).alias("_route", "_pair"))
    routed = routed.filter(col("_pair").bitwiseAND(null_mask(columns)) == 0)
    partition_key = shiftrightunsigned(masked_digest(columns, "_pair"), 34) * len(
        routes
    ) + col("_route")
    routed = routed.select(*passthrough_cols, "_packed", partition_key.alias("_code"))
    is_hot = hot_key_condition(routed, ["_code"], "id", hot_keys_if_small(records))
    partitioned = explode_keys(
        routed.filter(f"NOT ({is_hot or False})").repartition("_code")
    )
    aggregated = with_window_aggregates(
        partitioned.select(*KEY, *passthrough_cols, "_code"),
        [*KEY, "_code"],
        aggregates,
    )
    if is_hot is None:
        return aggregated.drop("_code")
    hot_aggregated = with_group_aggregates(
        explode_keys(routed.filter(is_hot)).select(*KEY, *passthrough_cols),
        KEY,
        **aggregates,
    )
    return aggregated.drop("_code").unionByName(hot_aggregated)


def find_partner_hits(
    records: DataFrame, candidates: DataFrame, columns: Sequence[str], min_score: int
) -> DataFrame:
    """Return each key a record shares with ``candidates``, with their minimum id and count."""
    return _with_key_aggregates(
        union_sides(candidates, records, ["origin", "id", *columns]),
        columns,
        min_score,
        partner_id=expr("min(if(is_left, id, NULL))"),
        n_holders=expr("sum(int(is_left))"),
    ).filter("NOT is_left AND n_holders > 0")


def partner_summary(
    records: DataFrame, candidates: DataFrame, columns: Sequence[str], min_score: int
) -> DataFrame:
    """Return the ``summarize_hits`` row for each record with a partner in ``candidates``."""
    hits = find_partner_hits(records, candidates, columns, min_score)
    return summarize_hits(hits, ["id", "origin"], len(columns), min_score)


def _find_duplicate_keys(
    records: DataFrame, columns: Sequence[str], min_score: int, scope: Sequence[str]
) -> DataFrame:
    """Return the rows of keys shared by multiple records, with ``first_id`` and ``block_size``."""
    keyed = explode_qualifying_keys(records, columns, min_score).selectExpr(
        *scope, *KEY, "id"
    )
    with_block_stats = with_group_aggregates(
        keyed, [*scope, *KEY], first_id=F.min("id"), block_size=count("*")
    )
    return with_block_stats.filter("block_size > 1")


def summarize_duplicates(
    records: DataFrame,
    columns: Sequence[str],
    min_score: int,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return the ``summarize_hits`` row for each record with a duplicate in the same table."""
    # Emit hits in both directions between the block's first record and each other member.
    hits = (
        _find_duplicate_keys(records, columns, min_score, scope)
        .filter("id != first_id")
        .selectExpr(
            "pass_mask",
            "stack(2, id, first_id, block_size - 1, first_id, id, 1L) AS (id, partner_id, n_holders)",
        )
    )
    return summarize_hits(hits, ["id"], len(columns), min_score)


def find_earlier_duplicates(
    records: DataFrame,
    columns: Sequence[str],
    min_score: int,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Find records that match one with a smaller id; ``duplicate_of`` is the smallest such id."""
    return (
        _find_duplicate_keys(records, columns, min_score, scope)
        .filter("first_id < id")
        .groupBy("id")
        .agg(expr("min(struct(first_id, -bit_count(pass_mask) AS score)) AS earliest"))
        .selectExpr(
            "id",
            "earliest.first_id AS duplicate_of",
            "-earliest.score AS matching_columns",
        )
    )


def find_top_partners(
    records: DataFrame,
    candidates: DataFrame,
    columns: Sequence[str],
    min_score: int,
    n: int,
) -> DataFrame:
    """Return each record's top ``n`` partners per candidate origin, breaking ties by smallest id.

    Only the first ``n`` candidates per key and origin are considered. The result is still exact:
    any later candidate is outranked by ``n`` others that match on at least the same columns.
    """

    def limit_candidates_per_key(df: DataFrame) -> DataFrame:
        df = df.selectExpr(*KEY, "origin AS partner_origin", "id AS partner_id")
        return top_n_per_group(df, [*KEY, "partner_origin"], ["partner_id"], n, "place")

    keyed_sides = (
        explode_qualifying_keys(side, columns, min_score).selectExpr(
            *KEY, "origin", "id"
        )
        for side in (records, candidates)
    )
    scored = (
        join_reduced(*keyed_sides, KEY, limit_candidates_per_key)
        .repartition("id")
        .groupBy("id", "origin", "partner_origin", "partner_id")
        .agg(expr("max(bit_count(pass_mask)) AS matching_columns"))
    )
    order = [desc("matching_columns"), "partner_id"]
    return top_n_per_group(
        scored, ["id", "origin", "partner_origin"], order, n, "candidate_rank"
    )


def _widened(
    hashed_keys: DataFrame, record_key: Sequence[str], n_columns: int, width: int
) -> DataFrame:
    """Derive the keys of ``width`` or more columns from hashed keys of exactly ``width`` columns.

    Records match on a column set if and only if they share the keys of passes that cover it.
    """
    pass_ids = {
        mask: i for i, mask in enumerate(pass_masks_for_widths(n_columns, width))
    }

    def build_key_sql(mask: int) -> str:
        bits = [1 << i for i in range(n_columns) if mask >> i & 1]
        offsets = [*range(0, len(bits) - width, width), len(bits) - width]
        parts = [
            f"hashes[{pass_ids[sum(bits[offset : offset + width])]}]"
            for offset in offsets
        ]
        return f"struct(concat({', '.join(parts)}) AS block_key, {mask} AS pass_mask)"

    hash_map_sql = (
        "map_from_entries(collect_list(struct(pass_id, unhex(left(block_key, 32)))))"
    )
    keys_sql = f"inline(array({', '.join(map(build_key_sql, pass_masks_from_width(n_columns, width)))}))"
    records = hashed_keys.groupBy(*record_key).agg(expr(hash_map_sql).alias("hashes"))
    return records.selectExpr(*record_key, keys_sql).filter("block_key IS NOT NULL")


def find_best_partner_by_origin(
    hashed_keys: DataFrame,
    candidates: DataFrame,
    n_columns: int,
    width: int,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Find each record's best partner per candidate origin, using only hashed keys.

    Returns ``scope``, ``id``, ``partner_origin``, ``partner_id`` and ``matching_columns``. Ties are
    broken by smallest id. ``candidates`` only needs the keys that also appear in ``hashed_keys``.
    """
    query_keys = _widened(hashed_keys, [*scope, "id"], n_columns, width)
    candidate_keys = _widened(candidates, [*scope, "origin", "id"], n_columns, width)
    hits = shuffle_join(
        query_keys,
        aggregate_keys_by_origin(candidate_keys, [*scope, *KEY]),
        [*scope, *KEY],
    )
    best_match = expr(
        "min(struct(-bit_count(pass_mask) AS minus_score, partner_id)) AS best"
    )
    group_cols = [*scope, "id", "partner_origin"]
    score_sql = "-best.minus_score AS matching_columns"
    return (
        hits.groupBy(*group_cols)
        .agg(best_match)
        .selectExpr(*group_cols, "best.partner_id", score_sql)
    )
