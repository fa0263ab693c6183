from collections import Counter

import numpy as np
import pytest

from samefolk.llm import queries
from samefolk.llm.mixing import mix_sources, stored_row_order
from tests.llm.corpus import (
    generate_text,
    table,
    with_conflicting_columns,
    words,
    write_corpus,
)


def redistributed_targets(sizes):
    """Compute the target size of each source, cycling through weights 1, 2 and 3.

    Targets are capped at three times the source size, with the excess redistributed to the rest.
    """
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: i % 3 + 1 for i, name in enumerate(names)}
    targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            name for name in weights if scale * weights[name] > 3 * sizes[name]
        ]
        if not capped_sources:
            return targets | {name: scale * weight for name, weight in weights.items()}
        for name in capped_sources:
            targets[name] = 3 * sizes[name]
            del weights[name]


def test_job_meets_redistributed_targets(spark, tmp_path):
    sources = (
        ["hot"] * 150 + ["b"] * 30 + ["", "Z", "é", "￿", "😀", None] * 3 + ["rare"]
    )
    rows = [
        (i, generate_text(i, 1 + i % 23), "en", source)
        for i, source in enumerate(sources)
    ]
    rows += [(900, None, None, "blank"), (901, " \n", None, "b")]
    rows += [(902, generate_text(1, 3000), "en", "hot")]
    data_dir = write_corpus(tmp_path, documents=rows)
    actual = {
        row.doc_id: row for row in queries.curriculum_mix(spark, data_dir).collect()
    }
    assert len(actual) == len(rows)

    sizes = Counter()
    sampled_sizes = Counter()
    n_truncated = Counter()
    for doc_id, text, _, source in rows:
        size = len(words(text))
        assert actual[doc_id].size == size
        assert 0 <= actual[doc_id].taken <= 3 * size
        sizes[source] += size
        sampled_sizes[source] += actual[doc_id].taken
        n_truncated[source] += actual[doc_id].taken not in (0, size, 2 * size, 3 * size)
    targets = redistributed_targets(sizes)
    assert targets["rare"] == sampled_sizes["rare"] == 3 * sizes["rare"]
    for doc_id, _, _, source in rows:
        assert actual[doc_id].source_size == sizes[source]
        assert actual[doc_id].target == pytest.approx(targets[source])
        assert (
            abs(sampled_sizes[source] - targets[source]) <= 0.5
            and n_truncated[source] <= 1
        )
    assert set(queries.curriculum_mix(spark, data_dir).collect()) == set(
        actual.values()
    )


def test_cumulative_source_counts_follow_schedule_integral(spark):
    schedules = {"early": (2, 0, 0), None: (0, 2, 0), "late": (0, 0, 2)}
    rows = [(i, "one two", "en", [*schedules, "unnamed"][i % 4]) for i in range(1600)]
    draws = mix_sources(table(spark, rows, "documents"), schedules).draws.collect()
    draws.sort(key=lambda draw: draw.position)
    assert [draw.position for draw in draws] == list(range(0, 3200, 2))
    assert [draw.progress for draw in draws] == sorted(draw.progress for draw in draws)

    progress = (np.arange(1600) + 0.5) / 1600
    for source, schedule in schedules.items():
        expected = np.cumsum(np.interp(progress, [0, 0.5, 1], schedule)) / 2
        assert (
            np.abs(
                np.cumsum([draw.source == source for draw in draws]) - expected
            ).max()
            < 2
        )


def test_breaks_ties_by_id_and_truncates_only_last_draws(spark):
    text = " é\tone\n" + "word " * 5000
    docs = table(spark, [(2, text, "en", "a"), (1, text, "en", "b")], "documents")
    for cut_last, last_text in [(True, text[: 7 + 5 * 3499 - 1]), (False, text)]:
        ordered = mix_sources(docs, [(1,)], 1.7, cut_last=cut_last).in_training_order(
            docs
        )
        expected = [(1, text), (2, text), (1, last_text), (2, last_text)]
        assert [row[:2] for row in ordered.collect()] == expected


def test_training_order_is_preserved_after_parquet_round_trip(spark, tmp_path):
    rows = [(i, generate_text(i, 8), "en", "ab"[i % 5 == 0]) for i in range(200)]
    docs = with_conflicting_columns(
        table(spark, [*rows, rows[0], (None, "no id", "en", "a")], "documents")
    )
    mixture = mix_sources(docs, [(1, 3), (3, 1)])
    ordered = mixture.in_training_order(docs)
    assert ordered.columns == docs.columns
    ordered.write.option("maxRecordsPerFile", 17).parquet(str(tmp_path / "mix"))

    stored = spark.read.parquet(str(tmp_path / "mix"))
    actual = [
        row[1]
        for row in sorted(stored.select(stored_row_order(stored), "doc_id").collect())
    ]
    sampled_ids = [row.doc_id for row in mixture.draws.orderBy("position").collect()]
    assert actual == [
        doc_id for doc_id in sampled_ids for _ in range(2 if doc_id == 0 else 1)
    ]
    assert max(Counter(sampled_ids).values()) == 3

    compacted = mixture.in_training_order(docs, "seen_before").repartition(2, "text")
    assert [
        row[1] for row in sorted(compacted.select("seen_before", "doc_id").collect())
    ] == actual


@pytest.mark.parametrize("schedules", [[], [()], [(1, -1)], {"a": (float("nan"),)}])
def test_rejects_invalid_schedules(spark, schedules):
    with pytest.raises(ValueError):
        mix_sources(table(spark, [], "documents"), schedules)
