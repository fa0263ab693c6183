"""Connected components, and helpers for processing each component independently.

Nodes are 64-bit ids that are unique across all origins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from samefolk.operators import kernels
from samefolk.operators.blocking import build_anchor_edges
from samefolk.runtime.scratch import materialize
from samefolk.runtime.skew import lookup_join

# Maximum number of edges a task contracts in one batch.
EDGES_IN_MEMORY = 2_000_000
# Maximum number of block membership rows per component that a single task may hold.
COMPONENT_ROWS = 500_000


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each value of ``column`` that is an ``id`` in ``components`` with its component."""
    joined = lookup_join(df, components.toDF(column, "_merged"), [column], "left")
    return joined.withColumn(column, coalesce("_merged", column)).select(*df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node ``id`` in a two-column edge list to its ``component``'s minimum node id.

    Each iteration partitions the edges by one endpoint and contracts them within each task. If a
    node gets different roots in different tasks, edges between those roots are emitted, and only
    these pass to the next iteration. The first iteration partitions by the first endpoint; later
    ones choose the endpoint by a reseeded hash, so the graph shrinks geometrically regardless of
    its diameter. The edges of high-degree nodes are spread across tasks. Once the remaining edges
    fit in memory, they are contracted in a single task.
    """
    contract = partial(kernels.contract_edges, max_edges=EDGES_IN_MEMORY)
    # Sort the edges so that a retried task contracts the same batches.
    partitioned = (
        edges.toDF("a", "b").hint("rebalance", "a").sortWithinPartitions("a", "b")
    )
    step_labels = []
    for step in count():
        contracted = partitioned.mapInArrow(contract, "id long, root long").groupBy(
            "id"
        )
        roots = materialize(
            contracted.agg(expr("sort_array(collect_set(root)) AS roots"))
        )
        step_labels.append(roots.selectExpr("id", "roots[0] AS component"))
        root_edges = roots.selectExpr(
            "roots[0] AS a", "explode(slice(roots, 2, size(roots))) AS b"
        )
        if not (n_edges := root_edges.count()):
            break
        sort_keys = [
            expr(f"greatest(xxhash64(a, {step}), xxhash64(b, {step}))"),
            "a",
            "b",
        ]
        root_edges = (
            root_edges.repartitionByRange(*sort_keys)
            if n_edges > EDGES_IN_MEMORY
            else root_edges.coalesce(1)
        )
        partitioned = root_edges.sortWithinPartitions(*sort_keys)

    labels = reduce(
        lambda acc, earlier: relabel(earlier, "component", acc), reversed(step_labels)
    )
    return materialize(labels) if step else labels


def label_components(
    records: DataFrame, edges: DataFrame, output_col: str = "cluster_id"
) -> DataFrame:
    """Add each record's component as ``output_col``. Records without edges use their own id."""
    labelled = records.join(connected_components(edges), "id", "left")
    return labelled.withColumn(output_col, coalesce("component", "id")).drop(
        "component"
    )


def with_components(members: DataFrame) -> DataFrame:
    """Add ``component`` to block members, which must have ``id`` and ``anchor`` columns."""
    members = materialize(members)
    return members.join(connected_components(build_anchor_edges(members)), "id")


def split_by_component_size(members: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into components that fit in one task and larger ones (None if there are none).

    Sequential algorithms, such as processing records in id order, need one distributed iteration
    per edge in the longest chain. Small components avoid this by using ``solve_per_component``.
    Large components run distributed iterations until the remainder fits in one task.
    """
    sizes = members.groupBy("component").count()
    large = materialize(sizes.where(f"count > {COMPONENT_ROWS}"))
    if large.isEmpty():
        return members, None
    small = lookup_join(members, large, ["component"], "left_anti")
    return small, materialize(lookup_join(members, large, ["component"], "left_semi"))


def solve_per_component(
    small: DataFrame,
    columns: Sequence[str],
    solve: Callable[[list[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Run ``solve`` on each small component's sorted rows, selected by the SQL in ``columns``."""
    output_schema = StructType.fromDDL(schema)
    solve_partition = partial(
        kernels.solve_components, solve=solve, schema=to_arrow_schema(output_schema)
    )
    partitioned = small.selectExpr("component", *columns).repartition("component")
    return partitioned.sortWithinPartitions("component").mapInArrow(
        solve_partition, output_schema
    )
