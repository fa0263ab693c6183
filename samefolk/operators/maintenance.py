"""Incrementally maintain records and their index as records change and parties join or leave.

A *change* carries a full record, or ``deleted``, for an ``id`` that is unique across all parties.
Changes are ordered by ``changed_at`` and then ``change_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, struct

from samefolk.operators.blocking import BLOCK
from samefolk.runtime.frames import sum_metrics
from samefolk.runtime.skew import top_n_per_group, lookup_join

VERSION_COLUMNS = ("changed_at", "change_id")


def get_latest_changes(
    changes: DataFrame, applied: DataFrame | None = None, scope: Sequence[str] = ()
) -> DataFrame:
    """Return each record's latest change, unless ``applied`` has the same or a later version.

    With a ``scope``, records are keyed by ``id`` together with the scope columns.
    """
    record_keys = ["id", *scope]
    latest = top_n_per_group(
        changes, record_keys, [desc(c) for c in VERSION_COLUMNS], 1, "place"
    ).drop("place")
    if applied is None:
        return latest
    version_sql = f"struct({', '.join(VERSION_COLUMNS)})"
    with_applied_version = latest.join(
        applied.selectExpr(*record_keys, f"{version_sql} AS known"), record_keys, "left"
    )
    return with_applied_version.filter(f"known IS NULL OR known < {version_sql}").drop(
        "known"
    )


def apply_changes(records: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes to ``records``, given at most one change per id."""
    unchanged = records.join(latest_changes, "id", "left_anti")
    return unchanged.unionByName(
        latest_changes.filter("NOT deleted").select(*records.columns)
    )


def diff_blocks(member_deltas: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return blocks whose membership changed, given ``step`` (1 or -1) and new ``block_size``."""
    block_keys = [*scope, *BLOCK]
    group_keys = [*block_keys, "size_after"]
    deltas = member_deltas.selectExpr(
        *block_keys, "block_size AS size_after", "id", "step"
    )
    net_changes = sum_metrics([deltas], [*group_keys, "id"]).selectExpr(
        *group_keys, "int(step > 0) AS n_joined", "int(step < 0) AS n_left"
    )
    return (
        sum_metrics([net_changes], group_keys)
        .withColumn("size_before", expr("size_after - n_joined + n_left"))
        .filter("n_joined + n_left > 0 AND greatest(size_before, size_after) > 1")
        .selectExpr(
            *block_keys,
            """CASE WHEN size_before < 2 THEN 'added' WHEN size_after < 2 THEN 'removed'
                    ELSE 'changed' END AS change_kind""",
            *("size_before", "size_after", "n_joined", "n_left"),
        )
    )


def diff_rows(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the row diff from ``old`` to ``new``: ``key``, ``change_kind`` and the new values.

    Each row is ``added``, ``removed`` or ``changed``. The comparison is null-safe.
    """
    values = struct(*[name for name in new.columns if name not in key])
    before = old.select(*key, values.alias("old"))
    after = new.select(*key, values.alias("new"))
    change_kind_sql = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    changed_rows = before.join(after, list(key), "full").filter("NOT old <=> new")
    return changed_rows.selectExpr(*key, f"{change_kind_sql} AS change_kind", "new.*")


def find_lost_links(
    index: DataFrame, removed_parties: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Find remaining records that match a removed party, with ``lost_parties, still_linked``."""
    removed_by_scope = removed_parties.groupBy(*scope).agg(
        expr("sort_array(collect_set(origin)) AS leaving")
    )
    return (
        lookup_join(index.filter("size(origins) > 1"), removed_by_scope, scope)
        .filter("NOT array_contains(leaving, origin)")
        .groupBy("id", "origin", *scope, "leaving")
        .agg(expr("flatten(collect_set(origins)) AS met"))
        .filter("arrays_overlap(met, leaving)")
        .selectExpr(
            *scope,
            "origin",
            "id",
            "array_intersect(leaving, met) AS lost_parties",
            "size(array_except(met, leaving)) > 1 AS still_linked",
        )
    )
