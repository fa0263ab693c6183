"""Find holders that share two items without generating every item pair per holder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from samefolk.runtime.scratch import materialize
from samefolk.runtime.skew import shuffle_join, with_group_aggregates


def find_four_cycles(
    holdings: DataFrame, holder: str, item: str, scope: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Find all 4-cycles (two holders sharing two items). ``holdings`` must be deduplicated.

    Each cycle is found from its highest-degree vertex (Chiba and Nishizeki, 1985): an edge is only
    joined to other edges on its lower-degree endpoint, so neither a holder of many items nor an
    item with many holders causes quadratic work. Returns one DataFrame per type of start vertex:

    * ``item``, ``other``, ``holder``: the holder is one of several that have both items;
    * ``holder``, ``other``, ``item``: the item is one of several that both holders have.

    In both, ``first`` is the smallest of the shared holders or items.
    """
    edges = with_group_aggregates(
        holdings, [*scope, item], holder, n_holders=count("*")
    ).filter("n_holders > 1")
    edges = with_group_aggregates(
        materialize(edges), [*scope, holder], item, n_items=count("*")
    )
    edges = materialize(edges.filter("n_items > 1"))

    def find_cycles_from(
        start_col: str, degree_col: str, middle_col: str, degree_filter: str
    ) -> DataFrame:
        other_edges = edges.selectExpr(
            *scope, middle_col, f"{start_col} AS other", f"{degree_col} AS other_busy"
        )
        paths = (
            shuffle_join(edges.filter(degree_filter), other_edges, [*scope, middle_col])
            .filter(
                f"other_busy < {degree_col} OR other_busy = {degree_col} AND other < {start_col}"
            )
            .select(*scope, start_col, "other", middle_col)
        )
        paths_with_counts = with_group_aggregates(
            paths,
            [*scope, start_col, "other"],
            middle_col,
            n=count("*"),
            first=F.min(middle_col),
        )
        return paths_with_counts.filter("n > 1").drop("n")

    return (
        find_cycles_from(item, "n_holders", holder, "n_holders >= n_items"),
        find_cycles_from(holder, "n_items", item, "n_items > n_holders"),
    )


def find_cooccurring_items(
    holdings: DataFrame, holder: str, item: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the item pairs ``a`` < ``b`` shared by two or more holders, with ``n_holders``."""
    item_cycles, holder_cycles = find_four_cycles(holdings, holder, item, scope)
    shared_items = holder_cycles.drop("first")
    other_shared_items = shared_items.withColumnRenamed(item, "b")
    pair_holders = item_cycles.selectExpr(
        *scope, f"least({item}, other) AS a", f"greatest({item}, other) AS b", holder
    ).union(
        shuffle_join(shared_items, other_shared_items, [*scope, holder, "other"])
        .filter(f"{item} < b")
        .selectExpr(*scope, item, "b", f"explode(array({holder}, other))")
    )
    return pair_holders.groupBy(*scope, "a", "b").agg(
        count_distinct(holder).alias("n_holders")
    )
