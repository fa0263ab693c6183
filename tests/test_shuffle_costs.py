"""Matching shuffles little more than its input size. All records are synthetic."""

import pytest
from pyspark.sql.functions import col, lit
from samefolk.operators import clustering, pairs, partners, patterns, typos
from tests.support.metrics import measured
from tests.support.tables import to_multiset


@pytest.fixture
def shuffling(spark):
    """Return a session with auto-broadcast disabled, so small joins shuffle like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def total_bytes_written(metrics):
    return metrics["shuffleWriteBytes"] + metrics["outputBytes"]


def test_typo_join_avoids_cross_product_of_similar_values(shuffling):
    # Each value has about 100 near matches that differ only in the last character.
    prefix = "repeat(char(65 + pmod(hash(id, '{0}'), 20)), 3)"
    suffix = "pmod(hash('{0}', id), 100)"
    exprs = [
        f"concat({prefix}, char(150 + {suffix})) AS {{0}}".format(name)
        for name in "abcde"
    ]
    records = shuffling.range(4000).selectExpr("id", *exprs)
    left = records.filter("id < 1000")
    right = records.withColumn("id", -col("id"))
    with measured(shuffling) as metrics:
        actual = to_multiset(
            typos.typo_join(left, right, "abcde", 4).select("left_id", "right_id")
        )
    prefixes = [[value[0] for value in row[1:]] for row in sorted(records.collect())]
    assert actual == to_multiset(
        (i, -j)
        for i, a in enumerate(prefixes[:1000])
        for j, b in enumerate(prefixes)
        if (a[0] == b[0] or a[1] == b[1]) and sum(map(str.__eq__, a, b)) >= 4
    )
    assert total_bytes_written(metrics) < 100e6


def test_cross_origin_key_join_avoids_extra_shuffle(shuffling):
    keys_df = shuffling.range(4000).selectExpr(
        "id", "id % 2 AS origin", "id DIV 2 AS key"
    )
    with measured(shuffling) as metrics:
        actual = to_multiset(
            partners.join_other_origin_keys(keys_df, ["key"]).select("id", "partner_id")
        )
    assert actual == to_multiset((i, i ^ 1) for i in range(4000))
    assert metrics["shuffleWriteRecords"] < 2.1 * 4000


def test_wide_similarity_join_keeps_shuffle_payload_small(shuffling):
    columns = [f"part{i}" for i in range(20)]
    exprs = [f"pmod(hash(id, '{name}'), 50) AS {name}" for name in columns]
    records = shuffling.range(10_000).selectExpr("1 AS origin", "id", *exprs)
    shuffling.conf.set("spark.sql.shuffle.partitions", "64")
    with measured(shuffling) as metrics:
        actual = to_multiset(
            pairs.wide_similarity_join(records, records, columns, 12).select(
                "left_id", "right_id"
            )
        )
    assert actual == to_multiset((i, i) for i in range(10_000))
    assert metrics["shuffleWriteBytes"] < 20_000 * 1500


def test_agreement_patterns_shuffle_under_half_a_row_per_record_and_pattern(shuffling):
    exprs = [f"string(hash(id, '{name}')) AS {name}" for name in "abcde"]
    left = shuffling.range(2000).selectExpr(*exprs)
    right = left.withColumn("b", lit("other"))
    with measured(shuffling) as metrics:
        actual = patterns.collect_patterns(
            patterns.agreement_patterns(left, right, "abcde")
        )
    assert actual == {0b11101: 2000, 0: 2000 * 1999}
    assert metrics["shuffleWriteRecords"] < 4000 * 16


def test_find_top_partners_shuffles_keys_once(shuffling):
    exprs = [f"string(hash(id, '{name}')) AS {name}" for name in "abcde"]
    records = shuffling.range(2000).selectExpr("id", "2 AS origin", *exprs)
    with measured(shuffling) as metrics:
        actual = partners.find_top_partners(
            records.filter("id < 10"), records, "abcde", 2, 3
        )
        assert to_multiset(actual.select("id", "partner_id")) == to_multiset(
            (i, i) for i in range(10)
        )
    assert metrics["shuffleWriteRecords"] < 1.1 * 2000 * 26


def test_build_master_records_shuffles_each_record_once(shuffling):
    exprs = [f"concat('{name}', id DIV 2) AS {name}" for name in "abcde"]
    records = shuffling.range(2000).selectExpr("id", "id DIV 2 AS cluster_id", *exprs)
    with measured(shuffling) as metrics:
        actual = to_multiset(
            clustering.build_master_records(records, "abcde", recency=None)
        )
    assert actual == to_multiset(
        (i, 2, *[f"{name}{i}" for name in "abcde"]) for i in range(1000)
    )
    assert metrics["shuffleWriteRecords"] < 1.1 * 2000
