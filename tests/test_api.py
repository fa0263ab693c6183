"""Tests for the DataFrame API using hand-written party records."""

import pytest
from pyspark.sql.functions import lit

import samefolk
from samefolk import BlockIndex, MatchingConfig
from samefolk.operators import blocking, buckets, prepare
from samefolk.plans import steps
from tests.support import parties
from tests.support.parties import COLUMNS
from tests.support.tables import to_multiset, read_rows


@pytest.fixture(scope="module")
def spellings(spark):
    return parties.tables(spark, parties.SPELLINGS)


@pytest.fixture(scope="module")
def traps(spark):
    return parties.tables(spark, parties.EDGE_CASES)


@pytest.fixture(scope="module")
def datasets(spellings):
    left_df, *right_dfs = (df.drop("number") for df in spellings.values())
    return left_df, right_dfs


def members(block_index, left_party, right_parties, reach="block"):
    rows = samefolk.request_matches(
        block_index, left_party, right_parties, reach
    ).collect()
    return " ".join(sorted(f"{row.origin}:{row.id}" for row in rows))


def shape(block_index):
    sizes = [row.block_size for row in block_index.blocks.collect()]
    return len(sizes), sum(sizes), max(sizes)


def test_unrequested_parties_are_returned_only_with_block_reach(spellings):
    block_index = samefolk.build_index(spellings, COLUMNS, id_column="number")
    assert shape(block_index) == (30, 64, 3)
    assert members(block_index, 1, {2}) == "1:0 1:2 1:3 2:0 2:2 2:3 3:1"
    assert members(block_index, 1, {2}, "requested") == "1:0 1:2 1:3 2:0 2:2 2:3"
    assert members(block_index, 1, {2, 3}) == "1:0 1:2 1:3 1:4 2:0 2:2 2:3 3:0 3:1 3:2"


@pytest.mark.parametrize(
    ("key_mode", "expected_shape", "expected"),
    [
        ("strict", (13, 28, 4), "1:6 1:7 1:8 2:6 2:7 3:7"),
        (
            "compat",
            (17, 36, 4),
            "1:0 1:1 1:2 1:3 1:6 1:7 1:8 2:0 2:1 2:2 2:3 2:6 2:7 3:7",
        ),
    ],
)
def test_key_modes_on_saved_index(
    spark, traps, tmp_path, key_mode, expected_shape, expected
):
    samefolk.build_index(traps, COLUMNS, key_mode=key_mode, id_column="number").save(
        str(tmp_path)
    )
    block_index = BlockIndex.load(spark, str(tmp_path))
    assert shape(block_index) == expected_shape
    assert members(block_index, 1, {2}) == expected
    assert members(block_index, 1, {3}) == "1:7 1:8 2:7 3:7"
    assert members(block_index, 1, {4}) == ""


def test_exploded_blocks_match_index(traps):
    block_index = samefolk.build_index(traps, COLUMNS)
    assert to_multiset(
        blocking.explode_members(block_index.blocks).select(*block_index.index.columns)
    ) == to_multiset(block_index.index)


def test_results_without_ids_preserve_duplicates(spellings):
    matches_df = samefolk.request_matches(
        samefolk.build_index(spellings, COLUMNS), 1, {2}, keep_ids=False
    )
    assert matches_df.columns == ["c1", "c2", "c3", "c4", "c5"]
    assert to_multiset(matches_df)["Peter", "Brown", "Pine", "Volos", "pilot"] == 2


def test_hashed_index_returns_same_matches_without_storing_plaintext(traps, tmp_path):
    # The salts are dummy test values.
    saved_index = samefolk.build_hashed_index(traps, COLUMNS, "pepper", "number").save(
        str(tmp_path)
    )
    other_index = samefolk.build_hashed_index(traps, COLUMNS, "nutmeg", "number")
    assert saved_index.records is None
    assert (
        members(saved_index, 1, {2})
        == members(other_index, 1, {2})
        == "1:6 1:7 1:8 2:6 2:7 3:7"
    )
    assert saved_index.index.filter("NOT block_key RLIKE '^[0-9a-f]{64}$'").isEmpty()
    assert saved_index.index.join(other_index.index, "block_key").isEmpty()


def test_types_are_widened_only_with_keep_types(spark):
    tables = {
        1: spark.sql("SELECT 1 AS n, 5 AS size"),
        2: spark.sql("SELECT 1 AS n, 5.0D AS size"),
    }
    assert samefolk.build_index(tables, ["size"], 1, id_column="n").index.isEmpty()
    assert (
        samefolk.build_index(
            tables, ["size"], 1, id_column="n", keep_types=True
        ).index.count()
        == 2
    )


@pytest.mark.parametrize(
    "settings",
    [
        {"columns": []},
        {"columns": "town"},
        {"width": 0},
        {"width": 6},
        {"key_mode": "loose"},
        {"columns": COLUMNS * 4, "width": 9},
    ],
)
def test_rejects_invalid_index_settings(spellings, settings):
    with pytest.raises(ValueError):
        samefolk.build_index(
            spellings, **{"columns": COLUMNS, "id_column": "number", **settings}
        )


def test_rejects_duplicate_and_null_ids(traps):
    with pytest.raises(ValueError, match="origin 1 has a missing or repeated id"):
        samefolk.build_index(traps, COLUMNS, id_column="entity")
    null_id_df = traps[4].withColumn("number", lit(None).cast("string"))
    with pytest.raises(ValueError, match="origin 2 has a missing or repeated id"):
        samefolk.resolve_entities(traps[1], [null_id_df])


def test_rejects_single_party_index(spellings):
    with pytest.raises(ValueError):
        samefolk.build_index({1: spellings[1]}, COLUMNS)


@pytest.mark.parametrize(
    ("left", "rights"), [(1, set()), (1, {1, 2}), (1, {9}), (9, {1})]
)
def test_rejects_invalid_requests(spellings, left, rights):
    with pytest.raises(ValueError):
        samefolk.request_matches(BlockIndex((1, 2), spellings[1], None), left, rights)


def test_resolves_all_phonetic_variants(datasets):
    resolution = samefolk.resolve_entities(*datasets)
    assert tuple(resolution.metrics.first()) == (7, 7, 0, 0, 1.0, 1.0, 1.0, 5)
    bucket = resolution.buckets.filter("bucket_id = '1'").first()
    assert (bucket.origins, bucket.bucket_size, bucket.avg_similarity) == (
        [1, 2, 3],
        3,
        0.9,
    )
    assert tuple(
        buckets.bucket_statistics(resolution.buckets).first()
    ) == pytest.approx((5, 2, 3, 2.4, 0.84))


@pytest.mark.parametrize("strategy", ["max_similarity", "threshold"])
def test_misses_one_pair_without_phonetic_encoding(datasets, strategy):
    metrics = samefolk.resolve_entities(
        *datasets, MatchingConfig(phonetic=False, strategy=strategy)
    ).metrics.first()
    assert (metrics.precision, metrics.recall) == (1, 6 / 7)


def test_zero_threshold_assigns_every_record(datasets):
    assert (
        samefolk.resolve_entities(*datasets, MatchingConfig(0, 0)).assignments.count()
        == 12
    )


def test_presets(datasets):
    true_positives = (
        samefolk.compare_presets(*datasets).select("preset", "tp").collect()
    )
    assert dict(true_positives) == {"conservative": 6, "balanced": 7, "liberal": 7}


@pytest.mark.parametrize(
    "settings",
    [
        {"threshold": -0.1},
        {"threshold": 1.1},
        {"threshold": float("nan")},
        {"min_columns": -1},
        {"strategy": "first"},
    ],
)
def test_rejects_invalid_matching_settings(settings):
    with pytest.raises(ValueError):
        MatchingConfig(**settings)


@pytest.mark.parametrize(
    ("threshold", "min_columns", "n_columns", "expected"),
    [(0.6, 3, 5, 3), (0.61, 3, 5, 4), (0.2, 4, 5, 4), (0.28, 1, 25, 7)],
)
def test_min_score_satisfies_threshold_and_min_columns(
    threshold, min_columns, n_columns, expected
):
    assert MatchingConfig(threshold, min_columns).min_score(n_columns) == expected


def test_sampling_is_deterministic_by_key(spark):
    entities_df = spark.range(10_000).selectExpr("string(id) AS entity_ref")
    sample = to_multiset(prepare.sample_records(entities_df, 0.1, 42))
    assert len(sample) == 984
    assert (
        to_multiset(prepare.sample_records(entities_df.repartition(3), 0.1, 42))
        == sample
    )
    assert prepare.sample_records(entities_df, 1, 42).count() == 10_000


def test_generated_ids_are_unique_and_stable(spark, awkward_dir):
    with_ids_df = steps.assign_ids(spark, awkward_dir)
    input_rows = [
        list(row.values())[1:] for row in read_rows(awkward_dir, "study_records")
    ]
    assert to_multiset(with_ids_df.drop("id")) == to_multiset(input_rows)
    assert with_ids_df.select("id").distinct().count() == len(input_rows)
    assert to_multiset(with_ids_df.repartition(5)) == to_multiset(with_ids_df)
