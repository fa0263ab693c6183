"""Near-duplicate detection for embeddings, using collision-counting LSH on sorted projections.

Vectors are projected onto random directions and sorted along each. Two vectors collide on a
projection if one lies in a window centred on the other. Similar vectors collide on most projections
and unrelated ones on few, so cosine similarity is computed only for pairs with enough collisions.
The collision threshold is derived from the target recall using the binomial distribution.

Collisions are counted in tiles of bounded size, which return one row per matched vector, never
pairs. A single window covers a third of all unrelated vectors, so vectors are first bucketed into
cells by their interval on several projections, and each tile reads from one cell. Bucketing runs
for several rounds. The number of projections per round (possibly zero) depends on a label's size
and dispersion, and the number of rounds depends on the target recall.

Bucketing cannot split a dense cluster of near duplicates, so these clusters are first detected from
a sample. Vectors within half the threshold angle of a cluster's centroid all match each other, so
their edges are counted without pairwise comparison.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit, size

from samefolk.llm.collisions import CollisionCounting
from samefolk.llm.frames import hash_sample, assign_tiles, spread
from samefolk.llm.vectors import (
    IS_VALID_EMBEDDING,
    as_lists,
    as_matrix,
    l2_normalize,
    deduplicate_by_id,
)
from samefolk.operators.components import connected_components, relabel
from samefolk.operators.kernels import contract_edges
from samefolk.runtime.scratch import materialize
from samefolk.runtime.skew import lookup_join

# Sample size for dense cluster detection, and the minimum sampled vectors per cluster. Together
# they bound the number of clusters. Detection affects performance but never drops a match.
VECTOR_SAMPLE_SIZE = 2048
MIN_DENSE_CLUSTER_SIZE = 16
# Number of projections used to estimate a label's dispersion. Also affects performance only.
N_SPREAD_PROJECTIONS = 8

_GROUP_KEYS = ["label", "width"]


def _find_dense_centroids(
    distinct_df: DataFrame, threshold: float
) -> list[tuple[object, np.ndarray]]:
    """Return the label and normalized centroid of each dense cluster found in a sample."""
    samples_by_group = defaultdict(list)
    centroids = []
    for row in hash_sample(distinct_df, "first", VECTOR_SAMPLE_SIZE).collect():
        samples_by_group[row["label"], row["width"]].append(row["embedding"])
    for (label, _), vectors in samples_by_group.items():
        unit_vectors = l2_normalize(np.array(vectors))
        is_similar = unit_vectors @ unit_vectors.T >= threshold
        while (
            in_cluster := is_similar[is_similar.sum(axis=1).argmax()].copy()
        ).sum() >= MIN_DENSE_CLUSTER_SIZE:
            centroids.append(
                (
                    label,
                    l2_normalize(unit_vectors[in_cluster].sum(axis=0, keepdims=True))[
                        0
                    ],
                )
            )
            is_similar[in_cluster] = is_similar[:, in_cluster] = False
    return centroids


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], *key_cols: str
) -> Iterator[tuple[list, pa.RecordBatch]]:
    """Group each batch by the numeric ``key_cols``, yielding ``(key, rows)`` for each group."""
    for batch in batches:
        keys = np.column_stack([batch[name].to_numpy() for name in key_cols])
        for key in np.unique(keys, axis=0).tolist():
            yield key, batch.filter((keys == key).all(axis=1))


def _tag_dense_clusters(
    batches: Iterator[pa.RecordBatch], method: CollisionCounting, centres: list[tuple]
) -> Iterator[pa.RecordBatch]:
    """Add each vector's dense cluster id (``crowd``, or -1) and first projections (``places``).

    ``is_loose`` is true unless the vector is in its label's largest cluster, which is listed first.
    """
    min_cosine = math.cos(math.acos(method.threshold) / 2) + 1e-9
    for (width,), batch in _split_batches_by_key(batches, "width"):
        unit_vectors = l2_normalize(as_matrix(batch["embedding"]))
        labels = batch["label"].to_numpy(zero_copy_only=False)
        cluster_ids, largest_ids = np.full((2, len(batch)), -1)
        for cluster_id, (label, centroid) in enumerate(centres):
            if len(centroid) == width:
                largest_ids[(largest_ids < 0) & (labels == label)] = cluster_id
                cluster_ids[
                    (cluster_ids < 0)
                    & (labels == label)
                    & (unit_vectors @ centroid > min_cosine)
                ] = cluster_id
        batch = batch.append_column("crowd", pa.array(cluster_ids))
        batch = batch.append_column(
            "is_loose", pa.array((cluster_ids < 0) | (cluster_ids != largest_ids))
        )
        yield batch.append_column(
            "places",
            as_lists(unit_vectors @ method.lines(width)[:N_SPREAD_PROJECTIONS].T),
        )


def _assign_cells(
    batches: Iterator[pa.RecordBatch], method: CollisionCounting
) -> Iterator[pa.RecordBatch]:
    """Add ``cells``, each vector's LSH cell in every bucketing round."""
    for (_, n_loose, distance_x100), batch in _split_batches_by_key(
        batches, "width", "n_loose", "hundredths"
    ):
        depth = method.depth(n_loose, distance_x100 / 100)
        n_cells = method.n_cells(n_loose)
        cells = method.cells(
            l2_normalize(as_matrix(batch["embedding"])), depth, n_cells
        )
        yield batch.append_column("cells", as_lists(cells))


def _pair_cosines(unit_vectors: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the cosine similarity of each row pair ``(a[i], b[i])``. ``a`` must be sorted."""
    rows, starts = np.unique(a, return_index=True)
    cosines = [
        unit_vectors[others] @ unit_vectors[row]
        for row, others in zip(rows, np.split(b, starts[1:]))
    ]
    return np.concatenate([np.empty(0), *cosines])


def _link_tile(tile: pa.Table, method: CollisionCounting) -> pa.Table:
    """Return each matched vector's root (smallest reachable id) and degree within a tile."""
    ids, sides, n_copies = (
        tile[name].to_numpy() for name in ("first", "side", "n_copies")
    )
    unit_vectors = l2_normalize(as_matrix(tile["embedding"]))
    cluster_ids = tile["crowd"].to_numpy()
    left = np.flatnonzero(sides <= 0)
    right = np.flatnonzero(sides >= 0)

    a, b = method.candidates(unit_vectors[left], unit_vectors[right])
    a, b = left[a], right[b]
    should_compare = ((a < b) | (sides[a] != 0)) & (
        (cluster_ids[a] != cluster_ids[b]) | (cluster_ids[a] < 0)
    )
    a, b = a[should_compare], b[should_compare]
    # Count each pair only in the first round in which it shares a cell.
    for cells in as_matrix(tile["earlier_cells"]).T:
        in_different_cells = cells[a] != cells[b]
        a = a[in_different_cells]
        b = b[in_different_cells]
    is_similar = _pair_cosines(unit_vectors, a, b) >= method.threshold
    a, b = a[is_similar], b[is_similar]
    if not len(a):
        return pa.table([a, a, a], ["id", "root", "n_links"])

    degrees = np.bincount(np.r_[a, b], n_copies[np.r_[b, a]], len(ids)).astype(np.int64)
    (roots,) = contract_edges([pa.record_batch({"a": ids[a], "b": ids[b]})], len(a))
    degrees_by_id = degrees[np.argsort(ids)]
    return pa.table(roots).append_column("n_links", [degrees_by_id[degrees_by_id > 0]])


def _with_lsh_cells(distinct_df: DataFrame, method: CollisionCounting) -> DataFrame:
    """Add ``crowd`` and ``cells``, dropping vectors that are alone in their label and width."""
    tag_clusters = partial(
        _tag_dense_clusters,
        method=method,
        centres=_find_dense_centroids(distinct_df, method.threshold),
    )
    tag_schema = "crowd long, is_loose boolean, places array<double>"
    tagged_df = distinct_df.mapInArrow(
        tag_clusters, f"{distinct_df.schema.toDDL()}, {tag_schema}"
    )

    # Labels that fit in one block share bucketing parameters, so a task can batch many of them.
    n_projections = min(N_SPREAD_PROJECTIONS, method.n_lines)
    block_rows = method.block_rows
    variance = " + ".join(
        f"var_pop(places[{i}]) FILTER (WHERE is_loose)" for i in range(n_projections)
    )
    rms_distance = f"if(count_if(is_loose) > {block_rows}, sqrt(2 * ({variance}) / {n_projections}), 0)"
    group_stats = tagged_df.groupBy(*_GROUP_KEYS).agg(
        count("*").alias("n"),
        expr(f"ceil(count_if(is_loose) / {block_rows}) * {block_rows} AS n_loose"),
        expr(f"bigint(100 * {rms_distance}) AS hundredths"),
    )
    group_stats = materialize(group_stats.filter("n > 1").drop("n"))
    with_stats_df = lookup_join(
        tagged_df.drop("is_loose", "places"), group_stats, _GROUP_KEYS
    )
    schema = f"{with_stats_df.schema.toDDL()}, cells array<int>"
    return with_stats_df.mapInArrow(partial(_assign_cells, method=method), schema)


def _build_tiles(bucketed_df: DataFrame, block_rows: int) -> DataFrame:
    """Split each cell into tiles, skipping pairs within the cell's largest dense cluster."""
    cell_keys = [*_GROUP_KEYS, "deal", "cell"]
    members = bucketed_df.selectExpr("*", "posexplode(cells) AS (deal, cell)")
    cluster_sizes = (
        members.groupBy(*cell_keys, "crowd")
        .count()
        .selectExpr("*", "if(crowd < 0, 0, count) AS n")
    )
    cell_stats = cluster_sizes.groupBy(*cell_keys).agg(
        expr("max(struct(n, crowd)).crowd AS largest"),
        expr(f"ceil(max(n) / {block_rows}) AS inner_blocks"),
        expr(f"ceil((sum(count) - max(n)) / {block_rows}) AS outer_blocks"),
        F.sum("count").alias("n_members"),
    )
    cell_stats = cell_stats.filter("n_members > 1")
    members = members.withColumn("earlier_cells", expr("slice(cells, 1, deal)")).drop(
        "cells"
    )
    is_inner = expr("crowd = largest AND crowd >= 0")
    tiles = assign_tiles(
        lookup_join(members, cell_stats, cell_keys), cell_keys, "first", is_inner
    )
    return tiles.select(
        "tile", "side", "first", "n_copies", "crowd", "embedding", "earlier_cells"
    )


def _dense_cluster_links(bucketed_df: DataFrame) -> DataFrame:
    """Return the equivalent of ``_link_tile`` output for the pairs within each dense cluster."""
    members = bucketed_df.filter("crowd >= 0")
    aggs = F.min("first").alias("root"), F.sum("n_copies").alias("n")
    cluster_stats = broadcast(members.groupBy("crowd").agg(*aggs))
    return members.join(cluster_stats, "crowd").selectExpr(
        "first", "root", "n - n_copies"
    )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    method: CollisionCounting = CollisionCounting(),
    within: str | None = "label",
) -> DataFrame:
    """Match vectors with the same ``within`` value by double-precision cosine similarity.

    Returns ``vec_id, n_links, component_id, kept`` for every vector. ``n_links`` is its number of
    direct matches. ``component_id`` is the smallest id in its connected component, and the vector
    with that id is kept.

    A vector has no matches if it is null or zero, has a null or non-finite element, or has a null
    in ``within``. Vectors of different dimensions are not compared. Exact duplicates match each
    other and are compared with other vectors only once. Rows with a null id are dropped, and
    duplicate ids resolve to the greatest row. Other columns are ignored, and empty input gives
    empty output.
    """
    label = col(within) if within else lit(0)
    df = vectors.select("vec_id", "embedding", label.alias("label"))
    df = deduplicate_by_id(df, "embedding", "label")
    df = materialize(
        df.withColumn("is_usable", expr(f"label IS NOT NULL AND {IS_VALID_EMBEDDING}"))
    )
    valid_df = df.filter("is_usable")
    dedup_keys = ["label", "embedding"]

    aggs = F.min("vec_id").alias("first"), count("*").alias("n_copies")
    distinct_df = (
        valid_df.groupBy(*dedup_keys).agg(*aggs).withColumn("width", size("embedding"))
    )
    distinct_df = materialize(distinct_df)
    bucketed_df = materialize(_with_lsh_cells(distinct_df, method))
    tiles = spread(_build_tiles(bucketed_df, method.block_rows), "tile").groupBy("tile")
    schema = "id long, root long, n_links long"
    links = materialize(
        tiles.applyInArrow(lambda tile: _link_tile(tile, method), schema)
    )
    links = links.union(_dense_cluster_links(bucketed_df))

    exact_duplicates = lookup_join(
        valid_df, distinct_df.filter("n_copies > 1"), dedup_keys
    )
    report = df.select("vec_id").join(exact_duplicates, "vec_id", "left")
    report = report.selectExpr("vec_id", "coalesce(first, vec_id) AS id", "n_copies")
    degrees = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    report = lookup_join(report, degrees, ["id"], "left")
    return relabel(
        report, "id", connected_components(links.select("id", "root"))
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) + coalesce(n_copies - 1, 0) AS n_links",
        "id AS component_id",
        "vec_id = id AS kept",
    )
