from collections import Counter
from itertools import combinations

from pyspark.sql.functions import col, desc

from samefolk.llm import frames
from tests.llm.corpus import table, with_conflicting_columns


def test_running_total_spans_range_partitions_of_large_group(spark):
    df = spark.range(3000).selectExpr(
        "id", "if(id % 10 < 8, 0, id % 7) AS g", "id % 5 AS n"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        actual = frames.with_running_total(
            df, "before", "n", [desc("id")], ["g"]
        ).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    totals = Counter()
    assert len(actual) == 3000
    for row in sorted(actual, reverse=True):
        assert row["before"] == totals[row["g"]]
        totals[row["g"]] += row["n"]


def test_anti_join_is_exact_despite_prefilter_false_positives(spark, monkeypatch):
    monkeypatch.setattr(frames, "FILTER_WORDS", 2)
    df = with_conflicting_columns(
        table(spark, [(None,), *[(i,) for i in range(300)]], "doc_id int")
    )
    ids = table(spark, [(i,) for i in range(0, 300, 3)], "doc_id long")
    candidate_ids = {
        row["doc_id"] for row in frames.prefilter_by_ids(df, ids, "doc_id").collect()
    }
    assert candidate_ids > set(range(0, 300, 3))
    unmatched = frames.anti_join_with_prefilter(df, ids, ["doc_id"])
    assert unmatched.columns == df.columns
    expected = [None, *(i for i in range(300) if i % 3)]
    assert Counter(row["doc_id"] for row in unmatched.collect()) == Counter(expected)


def test_tiles_cover_each_pair_once_excluding_inner_pairs(spark):
    df = spark.range(20).selectExpr(
        "id", "0 AS g", "3 AS outer_blocks", "2 AS inner_blocks"
    )
    tiled_rows = frames.assign_tiles(df, ["g"], "id", col("id") >= 12).collect()
    pair_counts = Counter(
        tuple(sorted((a["id"], b["id"])))
        for a, b in combinations(tiled_rows, 2)
        if a["tile"] == b["tile"] and a["side"] + b["side"] == 0
    )
    assert pair_counts == Counter(
        pair for pair in combinations(range(20), 2) if pair[0] < 12
    )
