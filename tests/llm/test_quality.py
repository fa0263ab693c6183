import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr

from samefolk.llm import quality, queries
from samefolk.llm.tables import read_table
from tests.llm.corpus import generate_text, table, with_conflicting_columns


def ngrams(text):
    tokens = re.findall(r"\w+|[^\w\s]+", text or "")
    unigrams = [
        token if token != prev else "″" for prev, token in zip([None, *tokens], tokens)
    ]
    return [*unigrams, *zip([None, *unigrams], unigrams)]


def test_weights_match_unhashed_ngram_reference(spark):
    texts = [
        None,
        "",
        "la la la la!!",
        "Été, été",
        *(generate_text(n, 12, 9) for n in range(30)),
    ]
    docs = table(spark, enumerate(texts), "documents")
    actual = quality.resample_documents(
        docs, docs.filter("doc_id >= 20"), n_buckets=1 << 20
    )
    raw_counts, target_counts = (
        Counter(g for t in subset for g in ngrams(t)) for subset in (texts, texts[20:])
    )
    target_fraction = target_counts.total() / raw_counts.total()
    log_ratio = {
        g: math.log((target_counts[g] + 10) / (raw_counts[g] * target_fraction + 10))
        for g in raw_counts
    }
    doc_log_ratios = [[log_ratio[g] for g in ngrams(text)] for text in texts]
    expected = [
        2 * quality.STANDARD_TOKENS * np.mean(ratios or 0) for ratios in doc_log_ratios
    ]
    assert [row.log_weight for row in sorted(actual.collect())] == pytest.approx(
        expected
    )


def test_sampling_is_proportional_to_weights(spark):
    weights = spark.range(60_000).selectExpr(
        "id AS doc_id", "ln(1 + id % 3) AS log_weight"
    )
    sampled = quality.gumbel_top_k(weights, 1800).filter("kept").collect()
    assert sorted(row.draw for row in sampled) == list(range(1800))
    counts_by_weight = np.bincount([row.doc_id % 3 for row in sampled])
    assert counts_by_weight == pytest.approx([300, 600, 900], rel=0.12)
    resampled = (
        quality.gumbel_top_k(weights.repartition(5), 1800).filter("kept").collect()
    )
    assert set(resampled) == set(sampled)


def test_gumbel_top_k_matches_reference_and_breaks_ties_by_id(spark):
    log_weight = "if(id % 10 = 0, -1e300, -id / 3) AS log_weight"
    weights = spark.range(300).selectExpr(
        "id AS doc_id", log_weight, "xxhash64(id, 5) AS lot"
    )
    gumbel_scores = {
        doc_id: weight / 8
        - math.log(-math.log(((hash_value % 2**64 >> 12) + 0.5) / 2**52))
        for doc_id, weight, hash_value in weights.collect()
    }
    ranked_ids = sorted(
        gumbel_scores, key=lambda doc_id: (-gumbel_scores[doc_id], doc_id)
    )
    actual = quality.gumbel_top_k(weights, 100, seed=5, temperature=8)
    expected = [(rank, doc_id, rank < 100) for rank, doc_id in enumerate(ranked_ids)]
    assert sorted(actual.select("draw", "doc_id", "kept").collect()) == expected


def test_different_seeds_produce_different_samples_of_same_size(spark, medium_dir):
    samples = [
        queries.quality_sample(spark, medium_dir, seed=n).filter("kept") for n in (0, 1)
    ]
    first_ids, second_ids = (
        {row.doc_id for row in sample.collect()} for sample in samples
    )
    assert first_ids != second_ids and len(first_ids) == len(second_ids)
    assert (
        queries.quality_sample(spark, medium_dir, share=0.25).filter("kept").count()
        == 250
    )


@pytest.mark.parametrize("temperature", [1, queries.SAMPLING_TEMPERATURE])
def test_predicts_held_out_labels(spark, medium_dir, temperature):
    docs, labels = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    target = quality.select_high_quality_docs(docs, labels.filter("doc_id % 2 = 0"))
    scored = quality.resample_documents(docs, target, temperature=temperature)
    scored = scored.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    retention_rates = dict(
        scored.groupBy("quality").agg(expr("avg(int(kept))")).collect()
    )
    assert retention_rates[1] >= 0.97
    assert retention_rates[0] <= 0.15


def test_filtering_keeps_prose_and_all_columns(spark):
    clean = [generate_text(n, 150) for n in range(60)] + [generate_text(0, 40_000)]
    noisy = [generate_text(n, 900).upper().replace(" ", "!! ") for n in range(10)] + [
        "bade " * 500
    ]
    rows = [*enumerate(clean + noisy), (3, clean[3]), (None, clean[0])]
    docs = with_conflicting_columns(table(spark, rows, "documents"))
    positive_labels = [(n, 1) for n in range(40, 61)]
    labels = table(spark, [(None, 1), (62, None), (63, 0), *positive_labels], "labels")
    filtered = quality.filter_by_resampling(
        docs, quality.select_high_quality_docs(docs, labels)
    )
    assert filtered.columns == docs.columns
    assert Counter(row.doc_id for row in filtered.collect()) == Counter(
        [*range(61), 3, None]
    )
    assert quality.filter_by_resampling(docs, docs.limit(0)).count() == len(rows)
