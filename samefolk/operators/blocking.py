"""Blocking: group records that have equal values in a subset of their columns.

A *pass* is a subset of columns, encoded as a bit mask. A *block* is the set of records with the
same key in a pass. With strict keys, two records share a block in some width-k pass if and only
if they match on at least k columns.

An *index* has one row per block member, along with the block's ``block_size`` and ``origins``,
so consumers never need to load a whole block into memory.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    lit,
    row_number,
    size,
    sort_array,
)

from samefolk.functions.keys import (
    block_key,
    split_key_values,
    masked_key,
    null_mask,
    salted_hash,
)
from samefolk.operators.prepare import map_attribute_positions
from samefolk.runtime.frames import quoted
from samefolk.runtime.skew import (
    PartitionSpec,
    hot_keys_if_small,
    lookup_join,
    with_group_aggregates,
    with_row_index,
)

BLOCK = ("pass_id", "block_key")
DEFAULT_WIDTH = 3
# Each record gets one key per pass, so configurations that need more passes are rejected.
MAX_PASSES = 1024
MAX_COLUMNS = 31
CHUNK_MEMBERS = 1_000

_RECORDS = "transform(sort_array(members), m -> struct(m.origin AS origin, m.id AS id)) AS records"


def pass_masks_for_widths(n_columns: int, *widths: int) -> list[int]:
    """Return a mask per column combination of each width, in lexicographic order (123, 124...)."""
    if n_columns > MAX_COLUMNS:
        raise ValueError(
            f"at most {MAX_COLUMNS} match columns are supported, not {n_columns}"
        )
    if not all(0 <= width <= n_columns for width in widths):
        raise ValueError(
            f"a pass cannot use {max(widths, key=abs)} of {n_columns} columns"
        )
    if (n_passes := sum(math.comb(n_columns, width) for width in widths)) > MAX_PASSES:
        raise ValueError(
            f"these settings need {n_passes} passes; the limit is {MAX_PASSES}"
        )
    subsets = (
        subset for width in widths for subset in combinations(range(n_columns), width)
    )
    return [sum(1 << i for i in subset) for subset in subsets]


def pass_masks_from_width(n_columns: int, min_width: int) -> list[int]:
    """Return the masks of all passes with at least ``min_width`` columns."""
    return pass_masks_for_widths(
        n_columns, min_width, *range(min_width + 1, n_columns + 1)
    )


def covering_passes(
    ranked_columns: Sequence[int], min_score: int, width: int
) -> list[int] | None:
    """Return a small set of ``width``-column passes such that any ``min_score`` columns cover one.

    ``ranked_columns`` is ordered from most to least selective. The least selective columns may be
    dropped, and the rest are assigned round-robin to groups, with each pass drawn from one group.
    By the pigeonhole principle, any ``min_score`` columns include at least ``width`` from the same
    group, even if they include all dropped columns. Returns None if ``MAX_PASSES`` is exceeded.
    """
    n_groups, n_dropped = (
        divmod(min_score - 1, width - 1) if width > 1 else (1, min_score - 1)
    )
    groups = [
        ranked_columns[start : len(ranked_columns) - n_dropped : n_groups]
        for start in range(n_groups)
    ]
    if sum(math.comb(len(group), width) for group in groups) > MAX_PASSES:
        return None
    subsets = (subset for group in groups for subset in combinations(group, width))
    return [sum(1 << i for i in subset) for subset in subsets]


def expand_passes(
    records: DataFrame,
    columns: Sequence[str],
    pass_masks: Sequence[int],
    key_mode: str = "strict",
) -> DataFrame:
    """Explode records to one row per pass, adding ``pass_id``, ``pass_mask`` and ``block_key``.

    With strict keys, a record is excluded from any pass in which one of its key columns is null.
    """
    masks_sql = f"CAST(array({', '.join(map(str, pass_masks))}) AS array<int>)"
    keyed = records.withColumn("_nulls", null_mask(columns)).selectExpr(
        "*", f"posexplode({masks_sql}) AS (pass_id, pass_mask)"
    )
    if key_mode == "strict":
        keyed = keyed.filter("pass_mask & _nulls = 0")
    return keyed.withColumn(
        "block_key", masked_key(columns, "pass_mask", key_mode)
    ).drop("_nulls")


def add_blocking_keys(
    records: DataFrame,
    columns: Sequence[str],
    width: int = DEFAULT_WIDTH,
    key_mode: str = "strict",
) -> DataFrame:
    """Apply ``expand_passes`` to every combination of ``width`` columns."""
    if width < 1:
        raise ValueError(f"a pass needs at least one column, not {width}")
    return expand_passes(
        records, columns, pass_masks_for_widths(len(columns), width), key_mode
    )


def add_linkage_blocking_keys(
    records: DataFrame,
    linkages: DataFrame,
    attributes: Sequence[str],
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Build strict blocking keys from each linkage's match columns, which may vary in number."""
    if width < 1:
        raise ValueError(f"a pass needs at least one column, not {width}")
    slots = map_attribute_positions(linkages, attributes)
    key_cols = [f"p{i}" for i in range(width)]
    for prev_col, key_col in zip([-1, *key_cols], key_cols):
        slots = slots.selectExpr(
            "*", f"posexplode(slots) AS ({key_col}, {key_col}_slot)"
        )
        slots = slots.filter(f"{key_col} > {prev_col}")
    pass_id = row_number().over(Window.partitionBy("linkage_id").orderBy(*key_cols)) - 1
    passes = slots.select(
        "linkage_id", pass_id.alias("pass_id"), *[f"{c}_slot" for c in key_cols]
    )

    values = records.withColumn("_values", array(*map(quoted, attributes)))
    key_values = lookup_join(values, passes, ["linkage_id"]).withColumns(
        {key_col: expr(f"get(_values, {key_col}_slot)") for key_col in key_cols}
    )
    return key_values.dropna(subset=key_cols).select(
        "linkage_id", "origin", "id", "pass_id", block_key(key_cols).alias("block_key")
    )


def hash_keys(keyed: DataFrame, salt: str) -> DataFrame:
    """Replace each block key with its salted hash so it contains no raw attribute values."""
    return keyed.withColumn("block_key", salted_hash(col("block_key"), salt))


def size_blocks(
    keyed: DataFrame,
    scope: Sequence[str] = (),
    hot: Sequence[int] | None = None,
    placement: PartitionSpec | None = None,
) -> DataFrame:
    """Build an index from keyed records, including singleton blocks.

    Pass the hot key digests as ``hot`` if a ``HotKeySketch`` has already detected them.
    """
    member_cols = [*scope, *BLOCK, "origin", "id"]
    partition_cols = (
        [name for name in placement.columns if name not in member_cols]
        if placement
        else []
    )
    index = with_group_aggregates(
        keyed.selectExpr(*member_cols, *partition_cols),
        [*scope, *BLOCK],
        hot=hot_keys_if_small(keyed) if hot is None else hot,
        placement=placement,
        block_size=count("*"),
        origins=collect_set("origin"),
    )
    return index.drop(*partition_cols).withColumn("origins", sort_array("origins"))


def drop_singleton_blocks(blocks: DataFrame) -> DataFrame:
    """Keep blocks with at least two records, even if they all come from the same party."""
    return blocks.filter("block_size > 1")


def build_index_from_keys(keyed: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Build an index from keyed records, using a single shuffle for all passes."""
    return drop_singleton_blocks(size_blocks(keyed, scope))


def build_index_from_records(
    records: DataFrame,
    columns: Sequence[str],
    scope: Sequence[str] = (),
    width: int = DEFAULT_WIDTH,
    key_mode: str = "strict",
) -> DataFrame:
    """Build an index by blocking on every combination of ``width`` of the given ``columns``."""
    return build_index_from_keys(
        add_blocking_keys(records, columns, width, key_mode), scope
    )


def group_blocks(index: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return one row per block, with its members in ``records``, ordered by id.

    Intended for inspection: each block must fit in one row. Use ``chunk_blocks`` for large blocks.
    """
    # collect_list sorts the rows, which is fastest with the highest-cardinality key first.
    blocks = index.groupBy("block_key", "pass_id", *scope).agg(
        expr("collect_list(struct(id, origin)) AS members")
    )
    return blocks.selectExpr(
        *scope,
        *BLOCK,
        _RECORDS,
        "bigint(size(members)) AS block_size",
        "sort_array(array_distinct(members.origin)) AS origins",
    )


def list_blocks(
    index: DataFrame, scope: Sequence[str] = (), width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Return the key values, ``record_ids`` and ``n_parties`` of each block in a strict index."""
    return group_blocks(index, scope).select(
        *scope,
        "pass_id",
        *split_key_values("block_key", width),
        expr("records.id AS record_ids"),
        expr("bigint(size(origins)) AS n_parties"),
    )


def chunk_blocks(
    index: DataFrame, scope: Sequence[str] = (), max_members: int = CHUNK_MEMBERS
) -> DataFrame:
    """Group members like ``group_blocks``, but with at most ``max_members`` per row.

    A block's ``n_chunks`` rows list its members in order when sorted by the zero-based
    ``chunk_no``. Each row has the ``block_size`` and ``origins`` of the whole block. Row indexes
    are computed only for multi-chunk blocks, and that work is distributed across tasks.
    """
    if max_members < 1:
        raise ValueError(f"a chunk holds at least one member, not {max_members}")
    is_large = col("block_size") > max_members
    numbered = with_row_index(
        index.filter(is_large), [*scope, *BLOCK], ["id", "origin"]
    )
    members = numbered.unionByName(
        index.filter(~is_large).withColumn("position", lit(0))
    )
    chunk_no = expr(f"position DIV {max_members:d} AS chunk_no")
    chunks = members.groupBy(
        "block_key", "pass_id", *scope, chunk_no, "block_size", "origins"
    )
    return chunks.agg(expr("collect_list(struct(id, origin)) AS members")).selectExpr(
        *scope,
        *BLOCK,
        "chunk_no",
        f"(block_size - 1) DIV {max_members:d} + 1 AS n_chunks",
        _RECORDS,
        "block_size",
        "origins",
    )


def find_incomplete_blocks(chunks: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the exported blocks that have missing or duplicate chunks."""
    blocks = chunks.groupBy(*scope, *BLOCK, "n_chunks", "block_size").agg(
        count_distinct("chunk_no").alias("n_found"),
        F.sum(size("records")).alias("n_members"),
    )
    return blocks.filter("n_found != n_chunks OR n_members != block_size")


def explode_members(blocks: DataFrame) -> DataFrame:
    """Explode the output of ``group_blocks`` or ``chunk_blocks`` back into an index."""
    return blocks.selectExpr("*", "inline(records)").drop(
        "records", "chunk_no", "n_chunks"
    )


def assign_block_anchors(
    keyed: DataFrame,
    scope: Sequence[str] = (),
    keep: Sequence[str] = (),
    with_size: bool = False,
) -> DataFrame:
    """Return the members of non-singleton blocks, with the block's minimum id as ``anchor``.

    ``pass_id`` and ``anchor`` uniquely identify a block, so the block key is not needed.
    """
    members = with_group_aggregates(
        keyed.selectExpr(*scope, *BLOCK, "id", *keep),
        [*scope, *BLOCK],
        hot=hot_keys_if_small(keyed),
        block_size=count("*"),
        anchor=F.min("id"),
    )
    size_cols = ["block_size"] if with_size else []
    return drop_singleton_blocks(members).selectExpr(
        "id", "pass_id", "anchor", *keep, *size_cols
    )


def build_anchor_edges(members: DataFrame) -> DataFrame:
    """Link members to their anchor, so a block needs one edge per member instead of per pair."""
    return members.filter("id != anchor").select("id", "anchor")
