"""Cost tests for generating record pairs and training on them. All records are synthetic."""

import numpy as np
from pyspark.sql.functions import lit, spark_partition_id
from samefolk.operators import pairs
from samefolk.runtime import skew
from samefolk.sources.tables import CORE_ATTRIBUTES
from tests.support.metrics import measured
from tests.support.tables import to_multiset
from tests.test_update_costs import make_person_records


def make_left_and_right(spark, n_records):
    records = make_person_records(spark, n_records)
    return records.filter("id % 2 = 0"), records.filter("id % 2 = 1")


def test_similarity_join_scales_tasks_with_input_and_shuffles_once(spark, monkeypatch):
    monkeypatch.setattr(skew, "NARROW_TASK_ROWS", 5_000)
    matches = pairs.similarity_join(
        *make_left_and_right(spark, 4_000), CORE_ATTRIBUTES, 3
    )
    with measured(spark) as metrics:
        rows = matches.select("left_id", "right_id", spark_partition_id()).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (i, i + 1) for i in range(0, 4_000, 2)
    )
    assert len({row[2] for row in rows}) == 40
    assert metrics["shuffleWriteRecords"] == 40_000


def test_hash_collisions_do_not_add_or_duplicate_pairs(spark, monkeypatch):
    monkeypatch.setattr(pairs, "masked_digest", lambda columns, mask: lit(-(2**63)))
    matches = pairs.similarity_join(*make_left_and_right(spark, 40), CORE_ATTRIBUTES, 3)
    assert to_multiset(matches.select("left_id", "right_id")) == to_multiset(
        (i, i + 1) for i in range(0, 40, 2)
    )
