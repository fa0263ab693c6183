from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from samefolk.llm import neighbours, queries
from samefolk.llm.collisions import CollisionCounting
from samefolk.llm.embedding_dedup import find_near_duplicate_vectors
from samefolk.llm.neighbours import IndexSegment, build_index, load_index
from samefolk.llm.vectors import as_lists, l2_normalize
from samefolk.runtime.scratch import scratch_scope
from tests.llm.corpus import connected_components, table, with_conflicting_columns
from tests.support.tables import read_rows

VECTOR_DIM = 24
INVALID_VECTORS = [
    None,
    [],
    [0.0] * VECTOR_DIM,
    *([value] + [1.0] * 23 for value in (None, np.nan, -np.inf)),
]


def clustered_vectors():
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((150, VECTOR_DIM))
    cluster_ids = np.r_[np.zeros(150, int), rng.integers(0, 150, 400)]
    noise = rng.uniform(0.1, 0.35, (550, 1)) * rng.standard_normal((550, VECTOR_DIM))
    vectors = (centres[cluster_ids] + noise).astype(np.float32)
    vectors *= rng.lognormal(0, 0.5, (550, 1)).astype(np.float32)
    return [*vectors.tolist(), *[vectors[3].tolist()] * 30]


@pytest.mark.parametrize("block_rows", [1024, 100, 16])
def test_degrees_and_components_match_brute_force(spark, block_rows):
    valid_rows = [(i, v, int(i % 9 == 0)) for i, v in enumerate(clustered_vectors())]
    singletons = (
        [(v, 0) for v in INVALID_VECTORS * 2]
        + [(valid_rows[1][1], None)] * 2
        + [([1.0, 2.0], 0)]
    )
    rows = valid_rows + [(1000 + i, *row) for i, row in enumerate(singletons)]
    unit_vectors = l2_normalize(np.array([vector for _, vector, _ in valid_rows]))
    is_similar = unit_vectors @ unit_vectors.T >= 0.93
    same_label_pairs = [
        (a[0], b[0]) for a, b in combinations(valid_rows, 2) if a[2] == b[2]
    ]
    edges = [pair for pair in same_label_pairs if is_similar[pair]]
    degrees = Counter(node for edge in edges for node in edge)
    roots = connected_components([row[0] for row in rows], edges)

    vectors = with_conflicting_columns(
        table(spark, [*rows, rows[5], (None, *rows[5][1:])], "embeddings")
    )
    actual = find_near_duplicate_vectors(
        vectors, CollisionCounting(block_rows=block_rows)
    ).collect()
    assert sorted(actual) == [
        (i, degrees[i], root, i == root) for i, root in roots.items()
    ]


@pytest.mark.parametrize("noise", [0, 0.1])
def test_clusters_duplicate_heavy_label_without_all_pairs_comparison(spark, noise):
    element_sql = f"if(id % 10 = 0, hash(id, i), hash(-1, i) + {noise}D * hash(id, i))"
    embedding_sql = (
        f"transform(sequence(1, 48), i -> float({element_sql})) AS embedding"
    )
    vectors = spark.range(200_000).selectExpr(
        "id AS vec_id", embedding_sql, "0 AS label"
    )
    actual = (
        find_near_duplicate_vectors(vectors)
        .groupBy("n_links", "kept")
        .count()
        .collect()
    )
    assert sorted(actual) == [
        (0, True, 20_000),
        (179_999, False, 179_999),
        (179_999, True, 1),
    ]


def test_lsh_meets_target_recall_at_similarity_threshold():
    lsh = CollisionCounting(recall=0.98)
    rng = np.random.default_rng(1)
    a, other = (l2_normalize(rng.standard_normal((3000, 64))) for _ in range(2))
    orthogonal = l2_normalize(other - a * (a * other).sum(axis=1, keepdims=True))
    b = 0.93 * a + np.sqrt(1 - 0.93**2) * orthogonal
    is_candidate = np.zeros((3000, 3000), bool)
    is_candidate[lsh.candidates(a, b)] = True
    shares_cell = (lsh.cells(a, 10, 2**30) == lsh.cells(b, 10, 2**30)).any(axis=1)
    assert (is_candidate.diagonal() & shares_cell).mean() >= 0.975
    assert is_candidate.mean() < 0.001


@pytest.mark.parametrize(
    "n_queries, n_others", [(0, 5), (5, 0), (1, 1), (70, 64), (200, 333)]
)
@pytest.mark.parametrize("n_lines", [8, 27, 48])
def test_candidates_are_pairs_meeting_min_collisions(n_queries, n_others, n_lines):
    lsh = CollisionCounting(n_lines=n_lines)
    unit_vectors = l2_normalize(np.random.default_rng(2).standard_normal((533, 4)))
    queries = unit_vectors[:n_queries]
    others = unit_vectors[200 : 200 + n_others]
    projected_distances = np.abs((queries[:, None] - others) @ lsh.lines(4).T)
    collision_counts = (projected_distances <= lsh.reach * lsh.distance).sum(axis=2)
    expected = np.nonzero(collision_counts >= lsh.min_collisions)
    assert np.array_equal(lsh.candidates(queries, others), expected)


def off_centre_vectors(n):
    """Generate unit vectors where unrelated pairs have a cosine similarity of about 0.7."""
    noise = l2_normalize(np.random.default_rng(3).standard_normal((n, 64)))
    return l2_normalize(np.sqrt(0.7) * np.eye(64)[0] + np.sqrt(0.3) * noise)


def test_partitioning_separates_off_centre_vectors():
    lsh, n = CollisionCounting(), 1_000_000
    depth = lsh.depth(n, np.sqrt(0.6))
    cells = lsh.cells(off_centre_vectors(2000), depth, lsh.n_cells(n))
    sizes = np.concatenate([np.bincount(cell_ids) for cell_ids in cells.T])
    assert (sizes * (sizes - 1)).sum() / (2000 * 1999) < 0.4


def test_partitioned_off_centre_vectors_match_brute_force(spark):
    unit_vectors = off_centre_vectors(3000)
    lsh = CollisionCounting(threshold=0.99, block_rows=64)
    unit_vectors[:300] = l2_normalize(
        unit_vectors[300:600] + 0.17 * (unit_vectors[600:900] - unit_vectors[900:1200])
    )
    assert lsh.depth(len(unit_vectors), np.sqrt(0.6)) > 1
    vectors = spark.createDataFrame(
        list(enumerate(unit_vectors.tolist())), ["vec_id", "embedding"]
    )
    actual = sorted(find_near_duplicate_vectors(vectors, lsh, within=None).collect())
    degrees = (unit_vectors @ unit_vectors.T >= 0.99).sum(axis=1) - 1
    assert [
        row.n_links for row in actual
    ] == degrees.tolist() and 100 < degrees.sum() < 600


def test_inverted_index_computes_spearman_footrule():
    pivots = np.array(
        [np.random.default_rng(n).permutation(30)[:6] for n in range(50)], np.int16
    )
    columns = {
        "vec_id": np.arange(50),
        "embedding": as_lists(pivots),
        "pivots": as_lists(pivots),
    }
    ranks = np.full((50, 30), 6)
    np.put_along_axis(ranks, pivots, np.arange(6), axis=1)
    expected = np.abs(ranks - ranks[7]).sum(axis=1)
    assert (
        IndexSegment(pa.table(columns), 30).footrule(pivots[7]).tolist()
        == expected.tolist()
    )


def compute_recall(results, vectors, query_ids, k):
    """Return recall@k, and assert each query's result count, order and scores."""
    rows_by_query, n_hits = defaultdict(list), 0
    for row in sorted(results):
        rows_by_query[row.query_id].append(row)
    assert set(rows_by_query) == set(query_ids)
    for query_id, rows in rows_by_query.items():
        exact_scores = {
            i: np.dot(v, vectors[query_id]) for i, v in vectors.items() if i != query_id
        }
        assert [row.rank for row in rows] == list(
            range(1, min(k, len(exact_scores)) + 1)
        )
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert [r.score for r in rows] == pytest.approx(
            [exact_scores[r.vec_id] for r in rows], rel=1e-12
        )
        top_k_ids = sorted(exact_scores, key=lambda i: (-exact_scores[i], i))[:k]
        n_hits += len({row.vec_id for row in rows} & set(top_k_ids))
    return n_hits / len(results)


def test_nearest_neighbours_job_meets_target_recall(spark, medium_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(medium_dir, "embeddings")
    }
    results = queries.nearest_neighbours(spark, medium_dir).collect()
    assert (
        compute_recall(results, vectors, [i for i in vectors if i % 20 == 0], 20)
        >= 0.95
    )


def test_recall_holds_beyond_calibration_sample_with_duplicates_and_varying_norms(
    spark,
):
    vectors = dict(enumerate(clustered_vectors()))
    edge_cases = [
        (1000 + i, vector) for i, vector in enumerate([*INVALID_VECTORS, [1.0, 2.0]])
    ]
    embeddings = [*vectors.items(), *edge_cases, (7, vectors[7]), (None, vectors[7])]
    embeddings = with_conflicting_columns(table(spark, embeddings, "embeddings"))
    index = build_index(embeddings, n_pivots=128, n_listed=16, segment_rows=150)
    assert [part.rows.count() for part in index.parts.values()] == [1, len(vectors)]
    results = index.search(embeddings, k=5, calibration_queries=60).collect()
    assert compute_recall(results, vectors, vectors, 5) >= 0.93


def test_search_supports_mixed_dimensions(spark):
    rng = np.random.default_rng(4)
    low_dim, high_dim = (
        dict(zip(ids, rng.standard_normal((len(ids), dim)).astype(np.float32).tolist()))
        for ids, dim in [(range(51), 8), (range(51, 100), 16)]
    )
    embeddings = table(spark, (low_dim | high_dim).items(), "embeddings")
    results = (
        build_index(embeddings).search(embeddings.filter("vec_id % 20 = 0")).collect()
    )
    for vectors, query_ids in [(low_dim, [0, 20, 40]), (high_dim, [60, 80])]:
        assert (
            compute_recall(
                [r for r in results if r.query_id in vectors], vectors, query_ids, 20
            )
            >= 0.9
        )


def test_clustered_queries_probe_few_segments(spark, caplog):
    rng = np.random.default_rng(2)
    centres = l2_normalize(rng.standard_normal((60, VECTOR_DIM)))
    points = centres[np.arange(3000) % 60] + 0.05 * rng.standard_normal(
        (3000, VECTOR_DIM)
    )
    vectors = dict(enumerate(l2_normalize(points).astype(np.float32).tolist()))
    embeddings = table(spark, vectors.items(), "embeddings")
    index = build_index(embeddings, n_pivots=256, n_listed=16, segment_rows=100).parts[
        VECTOR_DIM
    ]
    with caplog.at_level("INFO", neighbours.__name__):
        results = index.search(embeddings.filter("vec_id % 13 = 0"), k=10).collect()
    assert compute_recall(results, vectors, range(0, 3000, 13), 10) >= 0.95

    [(probe_depth, _)] = [
        entry.args for entry in caplog.records if entry.name == neighbours.__name__
    ]
    assert (
        index.visits(index.rows, probe_depth).count()
        < 0.3 * index.visits(index.rows).count()
    )


def test_query_with_too_few_results_probes_all_segments(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_calibrate", lambda truth, recall: (1, 1.0))
    points = (
        np.random.default_rng(3).standard_normal((30, VECTOR_DIM)).astype(np.float32)
    )
    vectors = dict(enumerate(points.tolist()))
    embeddings = table(spark, vectors.items(), "embeddings")
    results = build_index(embeddings, segment_rows=4).search(embeddings, k=6).collect()
    assert compute_recall(results, vectors, vectors, 6) == 1


@pytest.mark.parametrize("n_vectors", [0, 200])
def test_reloaded_index_returns_same_results(spark, tmp_path, n_vectors):
    embeddings = table(spark, enumerate(clustered_vectors()[:n_vectors]), "embeddings")
    with scratch_scope(spark):
        index = build_index(embeddings, n_pivots=32, n_listed=8, segment_rows=50)
        expected = sorted(index.search(embeddings, k=3).collect())
        index.save(str(tmp_path))
    assert len(expected) == 3 * n_vectors
    assert (
        sorted(load_index(spark, str(tmp_path)).search(embeddings, k=3).collect())
        == expected
    )


@pytest.mark.parametrize("n_vectors", [1, 2, 6])
def test_returns_all_candidates_when_fewer_than_k_and_breaks_ties_by_id(
    spark, n_vectors
):
    embeddings = table(spark, [(i, [1.0, 2.0]) for i in range(n_vectors)], "embeddings")
    results = build_index(embeddings).search(embeddings.filter("vec_id = 0")).collect()
    assert sorted(results) == [(0, i, i, 5.0) for i in range(1, n_vectors)]
