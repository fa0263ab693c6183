"""One-to-one matching of left and right records. Ids must be 64-bit and unique across both sides.

Candidate pairs are never enumerated. They are represented as blocks: within a block, any left
record can match any right record at the block's ``score``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    lit,
    xxhash64,
)

from samefolk.operators import kernels
from samefolk.operators.components import (
    solve_per_component,
    split_by_component_size,
    with_components,
)
from samefolk.operators.partners import KEY, union_sides, explode_qualifying_keys
from samefolk.runtime.frames import union_all
from samefolk.runtime.scratch import materialize
from samefolk.runtime.skew import (
    top_n_per_group,
    lookup_join,
    with_group_aggregates,
    with_row_index,
)

# Keep removing forced pairs while each iteration shrinks large components by at least this ratio.
WORTHWHILE_SHRINKING = 0.1

_BLOCK = ("anchor", "pass_mask", "right_origin")
_RECORD = ("id", "right_origin")
_CHOSEN = ("left_id", "right_id", "matching_columns")


def _find_shared_blocks(
    left: DataFrame, right: DataFrame, columns: Sequence[str], min_score: int
) -> DataFrame:
    """Return the members of blocks with records on both sides, separately for each right origin.

    A block is dropped if its members agree on additional columns and so form a higher-scoring one.
    """
    records = union_sides(left, right, ["origin", "id", *columns])
    members = with_group_aggregates(
        explode_qualifying_keys(records, columns, min_score).selectExpr(
            *KEY, "is_left", "origin", "id"
        ),
        KEY,
        n=count("*"),
        anchor=expr("min(if(is_left, id, NULL))"),
        origins=expr("collect_set(if(is_left, NULL, origin))"),
    )
    is_dominated = "o.n = b.n AND o.pass_mask != b.pass_mask AND o.pass_mask & b.pass_mask = b.pass_mask"
    return (
        members.filter("anchor IS NOT NULL AND size(origins) > 0")
        .groupBy("id", "is_left", "origin")
        .agg(expr("collect_list(struct(pass_mask, anchor, n, origins)) AS blocks"))
        .selectExpr(
            "*", f"inline(filter(blocks, b -> NOT exists(blocks, o -> {is_dominated})))"
        )
        .selectExpr(
            "explode(if(is_left, origins, array(origin))) AS right_origin",
            *("pass_mask", "anchor", "is_left", "id"),
            "bit_count(pass_mask) AS score",
        )
    )


def _split_single_left_groups(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split members into groups with exactly one left record and all other groups."""
    group_keys = ["component", "right_origin"]
    has_single_left = expr("min(id) = max(id) AS is_simple")
    groups = members.filter("is_left").groupBy(*group_keys).agg(has_single_left)
    members = materialize(lookup_join(members, groups, group_keys))
    return tuple(
        members.filter(f"is_simple = {flag}").drop("is_simple")
        for flag in (True, False)
    )


def _select_best_matches(single_left: DataFrame) -> DataFrame:
    """Match each group's only left record to its top-scoring right record (smallest id on ties)."""
    candidates = single_left.filter("NOT is_left").groupBy(
        col("anchor").alias("left_id"), "right_origin"
    )
    return candidates.agg(
        expr("min(struct(-score, id)).id AS right_id"),
        F.max("score").alias("matching_columns"),
    )


def _with_partner_bounds(members: DataFrame) -> DataFrame:
    """Add each member's ``position`` on its side of the block and bounds on its partner's id.

    An *exclusive* member (``is_loyal``) belongs to only one block. Each exclusive member ranked
    before a record consumes one partner, which gives the lower bound, ``best``. Exclusive partners
    can't be matched in other blocks, which gives the upper bound, ``worst``. A null bound means no
    partner.
    """
    side_keys = [*_BLOCK, "is_left"]
    is_exclusive = count("*").over(Window.partitionBy(*_RECORD)) == 1
    ranked = with_row_index(
        members.withColumn("is_loyal", is_exclusive), side_keys, ["id"]
    )
    ranked = materialize(
        with_row_index(ranked, [*side_keys, "is_loyal"], ["id"], "among_alike")
    )
    opposite_side = ranked.withColumn("is_left", expr("NOT is_left"))
    lower_bounds = opposite_side.selectExpr(
        *side_keys, "position AS loyal_ahead", "id AS best"
    )
    upper_bounds = opposite_side.filter("is_loyal").selectExpr(
        *side_keys, "among_alike AS position", "id AS worst"
    )
    return materialize(
        ranked.withColumn(
            "loyal_ahead", expr("if(is_loyal, among_alike, position - among_alike)")
        )
        .join(lower_bounds, [*side_keys, "loyal_ahead"], "left")
        .join(upper_bounds, [*side_keys, "position"], "left")
    )


def _resolve_forced_greedy_pairs(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the pairs forced by greedy order and the viable members, given equal-score blocks.

    Each block pairs its left and right records in id order, stopping at the first pair where either
    record could get a partner with a smaller id in another block. A record is pruned from a block
    if its best case there is worse than its worst case in another, so that it no longer stalls
    that block.
    """
    record_window = Window.partitionBy(*_RECORD)
    candidates = _with_partner_bounds(members).withColumns(
        {
            "rival": array_min(
                array_remove(collect_list("best").over(record_window), col("best"))
            ),
            "assured": F.min("worst").over(record_window),
        }
    )
    join_keys = [*_BLOCK, "score", "position"]
    left_members = candidates.filter("is_left").selectExpr(
        *join_keys, "id AS left_id", "rival AS other_right"
    )
    right_members = candidates.filter("NOT is_left").selectExpr(
        *join_keys, "id AS right_id", "rival AS other_left"
    )
    first_conflict = expr(
        "min(if(other_right < right_id OR other_left < left_id, position, NULL))"
    )
    pairs = (
        with_group_aggregates(
            materialize(left_members.join(right_members, join_keys)),
            _BLOCK,
            "left_id",
            contested=first_conflict,
        )
        .filter("contested IS NULL OR position < contested")
        .selectExpr("left_id", "right_origin", "right_id", "score AS matching_columns")
    )
    return (
        materialize(pairs),
        candidates.filter("best <= coalesce(assured, best)").select(*members.columns),
    )


def _filter_unmatched_members(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the unmatched members of blocks that still have unmatched records on both sides."""
    matched_ids = pairs.selectExpr(
        "right_origin", "explode(array(left_id, right_id)) AS id"
    )
    unmatched = materialize(members.join(matched_ids, list(_RECORD), "left_anti"))
    flagged = with_group_aggregates(
        unmatched, _BLOCK, all_left=F.min("is_left"), any_left=F.max("is_left")
    )
    return materialize(
        flagged.filter("any_left AND NOT all_left").select(*unmatched.columns)
    )


def match_greedily(
    left: DataFrame, right: DataFrame, columns: Sequence[str], min_score: int
) -> DataFrame:
    """Greedily match records one-to-one for each right origin.

    Pairs are ordered by descending score, then left id and right id. A pair is accepted if both of
    its records are still unmatched.
    """
    members = with_components(_find_shared_blocks(left, right, columns, min_score))
    single_left, members = _split_single_left_groups(members)
    sort_keys = ["right_origin", "-score", "is_left", "id", "pass_mask", "anchor"]
    origin_type = right.schema["origin"].dataType.simpleString()
    schema = (
        f"left_id long, right_origin {origin_type}, right_id long, matching_columns int"
    )
    matches = [_select_best_matches(single_left)]
    while True:
        small, large = split_by_component_size(members)
        matches.append(
            solve_per_component(small, sort_keys, kernels.pair_best_first, schema)
        )
        if large is None:
            return union_all(matches)
        top_score = large.agg(F.max("score")).first()[0]
        pairs, viable = _resolve_forced_greedy_pairs(
            large.filter(f"score = {top_score}")
        )
        matches.append(pairs)
        members = _filter_unmatched_members(
            viable.unionByName(large.filter(f"score < {top_score}")), pairs
        )


def _filter_tight_members(members: DataFrame, state: DataFrame) -> DataFrame:
    """Return the members on tight edges: eligible pairs whose prices sum to the block's score."""
    with_min_prices = with_group_aggregates(
        members.join(state.select("id", "price", "mate"), "id"),
        _BLOCK,
        low_left=expr("min(if(is_left, price, NULL))"),
        low_right=expr("min(if(is_left, NULL, price))"),
    )
    tight = with_min_prices.filter(
        "low_left + low_right = score AND price = if(is_left, low_left, low_right)"
    )
    return materialize(tight.select(*_BLOCK, "is_left", "id", "mate"))


def _distribute_right_records(
    frontier_members: DataFrame, unvisited_right: DataFrame
) -> DataFrame:
    """Assign each block's right records round-robin to searches that reach it, unmatched first."""
    reachable_right = materialize(
        lookup_join(unvisited_right, frontier_members.groupBy(*_BLOCK).count(), _BLOCK)
    )
    frontier_members = with_row_index(frontier_members, _BLOCK, ["id"])
    unvisited_right = with_row_index(reachable_right, _BLOCK, ["mate", "id"])
    assignments = unvisited_right.selectExpr(
        *_BLOCK, "position % count AS position", "id AS right_id", "mate"
    )
    extended_paths = lookup_join(
        assignments, frontier_members, [*_BLOCK, "position"]
    ).selectExpr(
        "right_id",
        "mate",
        "start",
        "array_append(path, struct(id AS left_id, right_id)) AS path",
    )
    return top_n_per_group(
        extended_paths, ["right_id"], [xxhash64("path"), "path"], 1, "place"
    ).drop("place")


def _find_augmenting_paths(
    tight: DataFrame, state: DataFrame
) -> tuple[DataFrame | None, DataFrame]:
    """Run a breadth-first search along alternating paths from all unmatched left records at once.

    Returns the new pairs on vertex-disjoint augmenting paths (or None) and the visited ids.
    """
    empty_path = "CAST(array() AS array<struct<left_id long, right_id long>>) AS path"
    frontier = state.filter("is_left AND mate IS NULL").selectExpr(
        "id", "id AS start", empty_path
    )
    visited = [frontier.select("id")]
    completed_paths = []
    while True:
        frontier_members = (
            tight.filter("is_left").select(*_BLOCK, "id").join(frontier, "id")
        )
        unvisited_right = tight.filter("NOT is_left").join(
            union_all(visited), "id", "left_anti"
        )
        frontier_members = materialize(
            lookup_join(
                frontier_members, unvisited_right.select(*_BLOCK).distinct(), _BLOCK
            )
        )
        if frontier_members.isEmpty():
            break
        extended_paths = materialize(
            _distribute_right_records(frontier_members, unvisited_right)
        )
        visited.append(
            extended_paths.selectExpr("explode(array(right_id, mate)) AS id")
        )
        completed_paths.append(extended_paths.filter("mate IS NULL"))
        active_paths = lookup_join(
            extended_paths,
            completed_paths[-1].select("start").distinct(),
            ["start"],
            "left_anti",
        )
        frontier = active_paths.selectExpr("mate AS id", "start", "path")
    if not completed_paths or union_all(completed_paths).isEmpty():
        return None, union_all(visited)
    disjoint_paths = top_n_per_group(
        union_all(completed_paths), ["start"], ["right_id"], 1, "place"
    )
    return disjoint_paths.selectExpr("inline(path)"), union_all(visited)


def _pair_by_prices(members: DataFrame, top_score: int) -> DataFrame:
    """Find a maximum-weight matching by running the Hungarian algorithm as Spark jobs.

    Each record has a price (dual variable), and the prices of a candidate pair sum to at least its
    score. Only tight pairs, where the sum equals the score, can be matched. When no augmenting path
    of tight pairs exists, prices decrease for visited left records and increase for visited right
    records. Once all unmatched records have a price of zero, the total score equals the total
    price, which is an upper bound for any matching.
    """
    state = members.selectExpr(
        "is_left", "id", f"if(is_left, {top_score}, 0) AS price", "bigint(NULL) AS mate"
    )
    state = materialize(state.distinct())
    unmatched_left_price = top_score
    while unmatched_left_price:
        pairs, visited = _find_augmenting_paths(
            _filter_tight_members(members, state), state
        )
        if pairs is None:
            joined = state.join(visited.withColumn("step", lit(1)), "id", "left")
            update = {"price": expr("price + coalesce(if(is_left, -step, step), 0)")}
            unmatched_left_price -= 1
        else:
            new_mates = pairs.selectExpr(
                "stack(2, left_id, right_id, right_id, left_id) AS (id, new)"
            )
            joined = state.join(new_mates, "id", "left")
            update = {"mate": coalesce("new", "mate")}
        state = materialize(joined.withColumns(update).select(*state.columns))

    right_prices = state.filter("NOT is_left").selectExpr(
        "id AS right_id", "price AS right_price"
    )
    left_records = state.filter("is_left").withColumnRenamed("mate", "right_id")
    return left_records.join(right_prices, "right_id").selectExpr(
        "id AS left_id", "right_id", "price + right_price AS matching_columns"
    )


def _find_forced_pairs(members: DataFrame) -> DataFrame:
    """Return pairs that can all be matched together without lowering the optimal total score.

    An *exclusive* member (``is_loyal``) belongs to only one block. Two exclusive members of a block
    can safely be paired, because their alternative partners can be paired with each other. If one
    side has enough exclusive members to cover the entire opposite side, one is available for every
    opposite record that has no higher score in another block. Exclusive members beyond the size of
    the opposite side are never needed and are returned with a null partner.
    """
    record_window = Window.partitionBy(*_RECORD)
    flags = {
        "is_loyal": count("*").over(record_window) == 1,
        "is_best": F.max("score").over(record_window) == col("score"),
    }
    with_counts = with_group_aggregates(
        materialize(members.withColumns(flags)),
        _BLOCK,
        n_left=count_if("is_left"),
        n_right=expr("count_if(NOT is_left)"),
        loyal_left=expr("count_if(is_loyal AND is_left)"),
        loyal_right=expr("count_if(is_loyal AND NOT is_left)"),
    )
    has_guaranteed_partner = "if(is_left, loyal_right >= n_left, loyal_left >= n_right)"
    eligible = with_counts.filter(f"is_loyal OR is_best AND {has_guaranteed_partner}")
    eligible = materialize(top_n_per_group(eligible, _RECORD, _BLOCK, 1, "place"))
    ranked = with_row_index(eligible, [*_BLOCK, "is_left"], [desc("is_loyal"), "id"])
    pairs = ranked.groupBy(*_BLOCK, "position").agg(
        expr("max(if(is_left, id, NULL)) AS left_id"),
        expr("max(if(is_left, NULL, id)) AS right_id"),
        expr("max(score) AS matching_columns"),
        expr("count(*) = 2 OR position >= min(least(n_left, n_right)) AS is_settled"),
    )
    return pairs.filter("is_settled").select("right_origin", *_CHOSEN)


def _relabel_blocks_and_components(members: DataFrame) -> DataFrame:
    """Recompute block anchors and component labels from the remaining members."""
    with_anchors = with_group_aggregates(
        members, _BLOCK, first=expr("min(if(is_left, id, NULL))")
    )
    return with_components(
        with_anchors.withColumn("anchor", col("first")).drop("first", "component")
    )


def _match_small_components(members: DataFrame) -> DataFrame:
    return solve_per_component(
        members,
        ["is_left", "id", "score", "pass_mask", "anchor"],
        kernels.pair_optimally,
        "left_id long, right_id long, matching_columns int, group_id long, group_total long",
    )


def _match_large_components(members: DataFrame, top_score: int) -> DataFrame:
    """Match large components by repeatedly removing forced pairs to split them into small ones.

    Falls back to the distributed Hungarian algorithm once the remainder stops shrinking enough.
    """
    matches, large = [], members
    while large is not None:
        n_before = large.count()
        matches.append(materialize(_find_forced_pairs(large)))
        small, large = split_by_component_size(
            _relabel_blocks_and_components(
                _filter_unmatched_members(large, matches[-1])
            )
        )
        matches.append(_match_small_components(small))
        if large is not None and large.count() > (1 - WORTHWHILE_SHRINKING) * n_before:
            matches.append(_pair_by_prices(large, top_score))
            break

    pairs = union_all(df.select(*_CHOSEN) for df in matches).dropna()
    left_records = (
        members.filter("is_left").selectExpr("component", "id AS left_id").distinct()
    )
    left_records = materialize(left_records.join(pairs, "left_id", "left"))
    aggregates = {
        "group_id": F.min("left_id"),
        "group_total": F.sum("matching_columns"),
    }
    return with_group_aggregates(
        left_records, ["component"], "left_id", **aggregates
    ).drop("component")


def match_optimally(
    left: DataFrame, right: DataFrame, columns: Sequence[str], min_score: int
) -> DataFrame:
    """Return the one-to-one matching with the highest total score, pooling all right origins.

    Every left record with a candidate pair gets a row, with nulls if it is unmatched. ``group_id``
    is the smallest left id in its connected component, and ``group_total`` is that component's
    total score.
    """
    pooled_right = right.withColumn("origin", lit(0))
    members = with_components(
        _find_shared_blocks(left, pooled_right, columns, min_score)
    )
    single_left, members = _split_single_left_groups(members)
    group_exprs = "left_id AS group_id", "bigint(matching_columns) AS group_total"
    single_left_matches = _select_best_matches(single_left).selectExpr(
        "* EXCEPT (right_origin)", *group_exprs
    )
    small, large = split_by_component_size(members)
    large_matches = (
        [] if large is None else [_match_large_components(large, len(columns))]
    )
    return union_all(
        [single_left_matches, _match_small_components(small), *large_matches]
    )
