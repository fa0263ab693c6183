"""Large batches are processed without collecting them to the driver or shuffling the store."""

import pytest

from samefolk import Store
from samefolk.runtime import sieve
from samefolk.sources.keyed_tables import LookupTable
from tests.support.metrics import measured
from tests.support.tables import to_multiset


@pytest.mark.parametrize("max_rows", [1, sieve.MAX_ROWS])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_rows
):
    monkeypatch.setattr(sieve, "MAX_ROWS", max_rows)
    df = spark.range(20_000).selectExpr("id", "xxhash64(id) AS code")
    bloom_filter = sieve.BloomFilter(df.filter("id < 1000"), "code")
    positives = to_multiset(bloom_filter.passing(df))
    negatives = to_multiset(bloom_filter.others(df))
    assert positives + negatives == to_multiset(df)
    assert min(negatives)[0] >= 1000
    assert max_rows == 1 or len(positives) < 1400


def test_scan_lookup_shuffles_small_fraction_of_table(spark, tmp_path):
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    store = Store(spark, str(tmp_path))
    table = LookupTable(store, "values", ["id"])
    df = spark.range(100_000).selectExpr("id", "sha2(string(id), 256) AS value")
    table.add(df)
    with measured(spark) as metrics:
        assert to_multiset(table.read(spark.range(1000))) == to_multiset(
            df.filter("id < 1000")
        )
    assert metrics["shuffleWriteBytes"] < store.size_in_bytes("values") / 10
