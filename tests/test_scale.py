"""Query plan scalability: few shuffles, no Cartesian products, hot keys spread across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import count, desc, expr, row_number, spark_partition_id

from samefolk.operators import blocking, buckets, cooccurrence, pairs, patterns
from samefolk.plans import cleaning, experiments, index_reports, requests, resolution
from samefolk.runtime import skew
from samefolk.sources.tables import CORE_ATTRIBUTES, party_records
from tests.support.tables import to_multiset

N_ROWS = 150_000


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_fraction(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def unmerged(spark):
    """Return a session with AQE coalescing disabled, so small shuffles behave like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def make_skewed_rows(spark, n_rows=N_ROWS):
    return spark.range(0, n_rows, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, -1, id DIV 4) AS key"
    )


def make_duplicate_records(spark, origin, start_id):
    attribute_exprs = [f"'same' AS {name}" for name in CORE_ATTRIBUTES]
    return spark.range(start_id, start_id + N_ROWS).selectExpr(
        f"{origin} AS origin", "id", *attribute_exprs
    )


def test_index_build_uses_one_pruned_scan_and_one_shuffle(spark, awkward_dir):
    plan = get_executed_plan(
        blocking.build_index_from_records(
            party_records(spark, awkward_dir), CORE_ATTRIBUTES
        )
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "remarks" not in plan


@pytest.mark.parametrize(
    "job",
    [
        resolution.similarity_join,
        resolution.all_pairs_agreement,
        resolution.dataset_overlap_patterns,
        experiments.compare_presets,
        experiments.sampled_experiment,
        experiments.blocking_pass_quality,
        requests.count_matches_by_party,
        index_reports.party_overlap_matrix,
    ],
)
def test_matching_avoids_cartesian_products_and_python_udfs(spark, awkward_dir, job):
    plan = get_executed_plan(job(spark, awkward_dir))
    assert not any(
        operator in plan for operator in ("Cartesian", "NestedLoop", "Python", "Arrow")
    )


def test_normalization_does_not_shuffle(spark, awkward_dir):
    plan = get_executed_plan(cleaning.normalize_records(spark, awkward_dir))
    assert not any(operator in plan for operator in ("Aggregate", "Exchange", "Join"))


def test_group_aggregates_spread_hot_key_across_partitions(unmerged):
    with_counts = skew.with_group_aggregates(
        make_skewed_rows(unmerged), ["key"], n=count("*")
    )
    assert to_multiset(
        with_counts.filter("n > 4").groupBy("key", "n").count()
    ) == to_multiset([(-1, N_ROWS // 3, N_ROWS // 3)])
    assert with_counts.count() == N_ROWS
    assert max_partition_fraction(with_counts.filter("n > 0")) < 0.15


def test_tiled_join_spreads_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "TILE_ROWS", 300)
    df = make_skewed_rows(spark, 9_000).filter("key = -1")
    joined = skew.tiled_join(
        df.toDF("left_id", "key"), df.toDF("right_id", "key"), ["key"]
    )
    assert to_multiset(joined.groupBy("left_id").count().select("count")) == {
        (3_000,): 3_000
    }
    assert max_partition_fraction(joined) < 0.3


def test_lookup_join_adjacent_to_aggregate_allows_aqe_skew_split(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "10k")
    df = make_skewed_rows(session)
    joined = skew.lookup_join(df, df.groupBy("key").count(), ["key"])
    aggregated = joined.groupBy("key").agg(expr("sum(id + count)"))
    aggregated.collect()
    assert "skew=true" in get_executed_plan(aggregated)


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    plan = get_executed_plan(
        skew.top_n_per_group(make_skewed_rows(spark), ["key"], ["id"], 3, "place")
    )
    assert plan.rindex("WindowGroupLimit") > plan.index("Exchange")


def test_row_index_is_contiguous_across_range_partitions(unmerged):
    df = make_skewed_rows(unmerged, 30_000)
    expected = df.withColumn(
        "position", row_number().over(Window.partitionBy("key").orderBy(desc("id"))) - 1
    )
    assert to_multiset(
        skew.with_row_index(df, ["key"], [desc("id")]).select(*expected.columns)
    ) == to_multiset(expected)


def test_neighbourhood_pairs_span_partition_boundaries(unmerged):
    actual = pairs.generate_neighbourhood_pairs(
        unmerged.range(3_000).selectExpr("1 AS scope", "id"), ["id"], 2, ["scope"]
    )
    expected = [
        (1, offset, i, i + offset)
        for i in range(3_000)
        for offset in (1, 2)
        if i + offset < 3_000
    ]
    assert to_multiset(actual) == to_multiset(expected)


def test_matching_duplicate_records_avoids_pair_explosion(spark):
    left = make_duplicate_records(spark, 1, 0)
    right = make_duplicate_records(spark, 2, N_ROWS)
    best_matches = buckets.assign_best(left, right, CORE_ATTRIBUTES, 3)
    assert to_multiset(
        best_matches.groupBy("left_id", "n_tied").count()
    ) == to_multiset([(0, N_ROWS, N_ROWS)])
    assert patterns.collect_patterns(
        patterns.agreement_patterns(left, right, CORE_ATTRIBUTES)
    ) == {31: N_ROWS**2}
    assert pairs.cross_origin_join(left, left, CORE_ATTRIBUTES).count() == 0


def test_cooccurrence_avoids_pair_explosion_on_hot_key(spark):
    hot_key_df = spark.range(N_ROWS).selectExpr("-1L AS holder", "id AS item")
    uniform_df = spark.range(N_ROWS).selectExpr("id DIV 2 AS holder", "id AS item")
    item_pairs = cooccurrence.find_cooccurring_items(
        hot_key_df.union(uniform_df), "holder", "item"
    )
    assert to_multiset(
        item_pairs.groupBy(expr("b - a"), "n_holders").count()
    ) == to_multiset([(1, 2, N_ROWS // 2)])
