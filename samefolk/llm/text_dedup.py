"""Detect near-duplicate texts with b-bit MinHash, verifying every edge on the full shingle sets.

1. Deduplicate texts with identical shingle sets, keeping the smallest ID.
2. Assign the remaining texts to one LSH bucket per band, and compare each with the most similar
   leaders (representatives) of its buckets. This connects a cluster of any size with linear work.
3. Prune hot buckets, where a template or passage shared by many different texts leaves many
   components. Count each member's shingles and drop those with too many unshared shingles to reach
   the similarity threshold. Compare the rest with the member that has the fewest.
4. Search buckets that still span multiple components for the remaining edges, in tiles of bounded
   size. Pairs within a bucket's largest component cannot change the result and are never generated.

The resulting connected components match those of an all-pairs comparison within every bucket,
without capping bucket sizes or materializing the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, octet_length

from samefolk.llm.frames import (
    prefilter_by_ids,
    assign_tiles,
    spread,
    anti_join_with_prefilter,
)
from samefolk.llm.hashing import concat_ranges, slice_batches
from samefolk.llm.signatures import BitMinHash, shingle_sets
from samefolk.llm.vectors import as_lists, as_matrix
from samefolk.operators.components import connected_components, relabel
from samefolk.runtime.scratch import materialize
from samefolk.runtime.skew import (
    top_n_per_group,
    lookup_join,
    shuffle_join,
    with_group_aggregates,
)

# Target block size within a bucket. Each document counts as its text size plus a fixed overhead.
BLOCK_BYTES = 4 << 20
DOCUMENT_BYTES = 4 << 10
# Leaders compared per document. This only affects performance: step 4 finds any missed edges.
LEADERS_TRIED = 2
# Buckets with more components than this are hot. Pruning is cheaper than tiling and loses no edges.
CROWD = 256

_SKETCHES = (
    "doc_id long, load long, n_shingles long, fingerprint binary, signature array<long>, "
    "bands array<long>"
)
_LINKS = "doc_id long, other_id long"


def _sketch(
    batches: Iterator[pa.RecordBatch], method: BitMinHash
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        shingles, offsets = shingle_sets(batch["text"], method.shingle_words)
        signatures, bands = method.sketch(shingles, offsets)
        doc_shingles = np.split(shingles, offsets[1:-1])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "load": batch["load"],
                "n_shingles": np.diff(offsets),
                "fingerprint": [
                    blake2b(hashes, digest_size=16).digest() for hashes in doc_shingles
                ],
                "signature": as_lists(signatures),
                "bands": as_lists(bands),
            }
        )


def _compute_shingles(
    batches: Iterator[pa.RecordBatch], method: BitMinHash
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        shingles, offsets = shingle_sets(batch["text"], method.shingle_words)
        doc_shingles = pa.ListArray.from_arrays(
            offsets.astype(np.int32), shingles.view(np.int64)
        )
        with_counts = batch.select(["doc_id", "component"]).append_column(
            "n", pa.array(np.diff(offsets))
        )
        yield with_counts.append_column("shingles", doc_shingles)


def _verify_pairs(
    batches: Iterator[pa.RecordBatch], method: BitMinHash
) -> Iterator[pa.RecordBatch]:
    def shingle_texts(texts: pa.Array) -> list[np.ndarray]:
        shingles, offsets = shingle_sets(texts, method.shingle_words)
        return np.split(shingles, offsets[1:-1])

    for batch in slice_batches(batches, "text", "other_text"):
        pairs = zip(shingle_texts(batch["text"]), shingle_texts(batch["other_text"]))
        counts = [(len(np.intersect1d(a, b, True)), len(a) + len(b)) for a, b in pairs]
        yield batch.select(["doc_id", "other_id"]).filter(
            method.is_near(*np.array(counts).T)
        )


def _link_tile(tile: pa.Table, method: BitMinHash) -> pa.Table:
    """Return enough verified edges to connect all components in a tile that share near-duplicates."""
    ids = tile["doc_id"].to_numpy()
    sides = tile["side"].to_numpy()
    components = tile["component"].to_numpy().copy()
    signatures = as_matrix(tile["signature"])
    shingles, offsets = shingle_sets(
        tile["text"].combine_chunks(), method.shingle_words
    )
    vocabulary, codes = np.unique(shingles, return_inverse=True)
    sizes = np.diff(offsets)
    in_current_row = np.zeros(len(vocabulary), bool)

    edges = []
    for row in np.flatnonzero(sides <= 0):
        is_eligible = sides > 0 if sides[row] else ids > ids[row]
        candidates = np.flatnonzero(is_eligible & (components != components[row]))
        estimates = method.estimate(signatures[row], signatures[candidates])
        candidates = candidates[estimates >= method.lowest_estimate]
        if not len(candidates):
            continue
        row_codes = codes[offsets[row] : offsets[row + 1]]
        lengths = sizes[candidates]
        in_current_row[row_codes] = True
        hits = in_current_row[codes[concat_ranges(offsets[candidates], lengths)]]
        in_current_row[row_codes] = False
        n_shared = np.add.reduceat(hits, np.cumsum(lengths) - lengths, dtype=np.int64)
        matches = candidates[method.is_near(n_shared, lengths + len(row_codes))]
        matched_components, first_idx = np.unique(
            components[matches], return_index=True
        )
        edges += [(ids[row], other_id) for other_id in ids[matches[first_idx]]]
        components[np.isin(components, matched_components)] = components[row]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["doc_id", "other_id"]
    )


def _with_text(df: DataFrame, texts: DataFrame) -> DataFrame:
    return shuffle_join(df, prefilter_by_ids(texts, df, "doc_id"), ["doc_id"])


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return ``bucket, doc_id, leader`` for each member of a bucket with multiple documents."""
    members = sketches.selectExpr("explode(bands) AS bucket", "doc_id")
    aggregates = {"leader": F.min("doc_id"), "last": F.max("doc_id")}
    members = with_group_aggregates(members, ["bucket"], "doc_id", **aggregates)
    return members.filter("leader < last").drop("last")


def _link_to_leaders(
    members: DataFrame, sketches: DataFrame, texts: DataFrame, method: BitMinHash
) -> DataFrame:
    signatures = sketches.select("doc_id", "signature")
    pairs = (
        members.filter("doc_id != leader")
        .selectExpr("doc_id", "leader AS other_id")
        .distinct()
    )
    pairs = lookup_join(pairs, signatures.toDF("other_id", "other"), ["other_id"])
    pairs = pairs.join(signatures, "doc_id").select(
        "doc_id",
        "other_id",
        method.estimate_column("signature", "other").alias("estimate"),
    )
    candidates = pairs.filter(col("estimate") >= method.lowest_estimate)
    top_pairs = top_n_per_group(
        candidates, ["doc_id"], [desc("estimate"), "other_id"], LEADERS_TRIED, "nth"
    )
    top_pairs = materialize(top_pairs.select("doc_id", "other_id"))
    leader_texts = prefilter_by_ids(
        texts.toDF("other_id", "other_text"), top_pairs, "other_id"
    )
    text_pairs = shuffle_join(_with_text(top_pairs, texts), leader_texts, ["other_id"])
    return text_pairs.mapInArrow(partial(_verify_pairs, method=method), _LINKS)


def _with_signature_and_component(
    members: DataFrame, sketches: DataFrame, components: DataFrame
) -> DataFrame:
    """Add each member's ``load``, ``signature`` and current ``component``."""
    singletons = sketches.selectExpr(
        "doc_id", "load", "signature", "doc_id AS component"
    )
    return members.drop("leader").join(
        relabel(singletons, "component", components), "doc_id"
    )


def _find_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return buckets spanning multiple components, with the ``largest`` component and block counts."""
    component_loads = members.groupBy("bucket", "component").agg(
        F.sum("load").alias("load")
    )
    buckets = component_loads.groupBy("bucket").agg(
        expr("count(*) AS n_components"),
        expr("max(struct(load, component)).component AS largest"),
        expr(f"ceil(max(load) / {BLOCK_BYTES}) AS inner_blocks"),
        expr(f"ceil((sum(load) - max(load)) / {BLOCK_BYTES}) AS outer_blocks"),
    )
    return materialize(buckets.filter("n_components > 1"))


def _count_shared_shingles(
    members: DataFrame, texts: DataFrame, method: BitMinHash
) -> DataFrame:
    """Count each text's shingles that are shared with other components (``n_common``) or not (``n_own``).

    Texts with no shared shingles are omitted. For an ID with multiple rows, ``n_common`` is an upper
    bound and ``n_own`` a lower bound.
    """
    docs = _with_text(
        materialize(members.select("doc_id", "component").distinct()), texts
    )
    schema = "doc_id long, component long, n long, shingles array<long>"
    doc_shingles = materialize(
        docs.mapInArrow(partial(_compute_shingles, method=method), schema)
    )
    exploded = doc_shingles.selectExpr(
        "doc_id", "component", "n", "explode(shingles) AS shingle"
    )
    shingle_flags = exploded.groupBy("shingle").agg(
        expr("min(component) < max(component) AS is_common")
    )
    shared_shingles = materialize(shingle_flags.filter("is_common").select("shingle"))
    aggregates = count("*").alias("n_common"), expr(
        "greatest(min(n) - count(*), 0) AS n_own"
    )
    return materialize(
        lookup_join(exploded, shared_shingles, ["shingle"])
        .groupBy("doc_id")
        .agg(*aggregates)
    )


def _prune_bucket_members(
    hot_members: DataFrame, texts: DataFrame, method: BitMinHash
) -> DataFrame:
    """Return ``bucket, doc_id, leader`` for members that could match a text in another component.

    For two texts in different components, the intersection is at most one text's shared shingles,
    while the union includes all of that text's shingles plus the other's unshared ones. The leader
    has the fewest unshared shingles, so it gives an upper bound on a member's Jaccard similarity.
    """
    counts = _count_shared_shingles(hot_members, texts, method)
    with_counts = hot_members.select("bucket", "doc_id").join(counts, "doc_id")
    leaders = with_counts.groupBy("bucket").agg(
        expr("min(struct(n_own, doc_id)) AS leader")
    )
    max_jaccard = expr("n_common / (n_common + n_own + leader.n_own)")
    candidates = lookup_join(with_counts, leaders, ["bucket"]).filter(
        max_jaccard > method.threshold - 1e-6
    )
    return materialize(
        candidates.selectExpr("bucket", "doc_id", "leader.doc_id AS leader")
    )


def _remaining_links(
    mixed: DataFrame, texts: DataFrame, method: BitMinHash
) -> DataFrame:
    """Return edges between members of the same bucket that belong to different components."""
    tiles = assign_tiles(mixed, ["bucket"], "doc_id", expr("component = largest"))
    tiles = spread(
        tiles.select("tile", "side", "doc_id", "component", "signature"), "tile"
    )

    # Only join in the text for rows with a similar signature on the opposite side of the tile.
    join_condition = expr(
        "a.tile = b.tile AND a.side + b.side = 0"
        " AND a.component != b.component AND a.doc_id != b.doc_id"
    )
    is_similar = (
        method.estimate_column("a.signature", "b.signature") >= method.lowest_estimate
    )
    candidates = tiles.alias("a").join(
        tiles.hint("merge").alias("b"), join_condition & is_similar, "left_semi"
    )
    candidates = spread(_with_text(materialize(candidates), texts), "tile")
    return candidates.groupBy("tile").applyInArrow(
        lambda tile: _link_tile(tile, method), _LINKS
    )


def _find_duplicate_components(
    members: DataFrame, sketches: DataFrame, texts: DataFrame, method: BitMinHash
) -> DataFrame:
    """Return ``id, component`` for texts that have a near-duplicate in one of their buckets."""
    components = connected_components(
        _link_to_leaders(members, sketches, texts, method)
    )
    buckets = _find_multi_component_buckets(
        _with_signature_and_component(members, sketches, components)
    )

    hot_buckets = buckets.filter(f"n_components > {CROWD}")
    if not hot_buckets.isEmpty():
        hot_members, other_members = (
            lookup_join(members, hot_buckets, ["bucket"], how)
            for how in ("semi", "anti")
        )
        candidates = _prune_bucket_members(
            _with_signature_and_component(hot_members, sketches, components),
            texts,
            method,
        )
        edges = _link_to_leaders(candidates, sketches, texts, method)
        components = connected_components(components.union(edges))
        members = other_members.unionByName(candidates)
        buckets = _find_multi_component_buckets(
            _with_signature_and_component(members, sketches, components)
        )

    unresolved = _with_signature_and_component(
        lookup_join(members, buckets, ["bucket"]), sketches, components
    )
    edges = materialize(_remaining_links(unresolved, texts, method))
    return connected_components(components.union(edges))


def find_near_duplicate_texts(
    docs: DataFrame, method: BitMinHash = BitMinHash()
) -> DataFrame:
    """Cluster documents into connected components of near-duplicates.

    Returns ``doc_id, n_shingles, component_id, kept`` for every document. ``component_id`` is the
    smallest ID in the component, and that document is marked as ``kept``.

    Texts that are null or have no words never match, not even each other. Texts are never truncated.
    Rows with a null ID are dropped. Rows that share an ID are reported separately, and a match on
    any of them applies to that ID. Other columns are ignored, and empty input produces empty output.
    """
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text").filter(
        "doc_id IS NOT NULL"
    )
    with_load = texts.withColumn(
        "load", octet_length("text").cast("long") + DOCUMENT_BYTES
    )
    sketches = materialize(
        with_load.mapInArrow(partial(_sketch, method=method), _SKETCHES)
    )

    non_empty = sketches.filter("n_shingles > 0")
    id_bounds = F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    canonical_ids = (
        non_empty.groupBy("fingerprint")
        .agg(*id_bounds)
        .filter("first < last")
        .drop("last")
    )
    exact_duplicates = lookup_join(
        non_empty.select("doc_id", "fingerprint"), canonical_ids, ["fingerprint"]
    )
    exact_duplicates = materialize(exact_duplicates.filter("doc_id != first"))
    deduplicated = anti_join_with_prefilter(
        non_empty, exact_duplicates, ["doc_id", "fingerprint"]
    )

    components = _find_duplicate_components(
        materialize(_find_shared_buckets(deduplicated)), non_empty, texts, method
    )
    report = sketches.join(exact_duplicates, ["doc_id", "fingerprint"], "left")
    report = report.selectExpr(
        "doc_id", "n_shingles", "coalesce(first, doc_id) AS component_id"
    )
    report = relabel(report, "component_id", components)
    return report.withColumn("kept", col("doc_id") == col("component_id"))


def drop_near_duplicates(
    docs: DataFrame, method: BitMinHash = BitMinHash()
) -> DataFrame:
    """Drop the duplicates identified by ``find_near_duplicate_texts``, leaving other rows unchanged."""
    duplicate_ids = (
        find_near_duplicate_texts(docs, method).filter("NOT kept").select("doc_id")
    )
    return anti_join_with_prefilter(docs, materialize(duplicate_ids), ["doc_id"])
