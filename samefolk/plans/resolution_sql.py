"""Reference SQL for the entity resolution jobs."""

from samefolk.plans.common_sql import (
    PHONETIC_RECORDS,
    best,
    study_pairs_sql,
    unpivot_sql,
)
from samefolk.sources.tables import CORE_ATTRIBUTES

BEST_PHONETIC_MATCHES = best(study_pairs_sql(PHONETIC_RECORDS))
ALL_PHONETIC_MATCHES = f"(FROM {study_pairs_sql(PHONETIC_RECORDS)} WHERE score >= 3)"
_ASSIGNED_ENTITIES = "list_sort(list(right_id) || [left_id]) AS assigned_entities"

RESOLVE_ENTITIES = f"""
SELECT left_id AS bucket_id, {_ASSIGNED_ENTITIES}, list_sort(list(DISTINCT right_origin) || [1]) AS origins,
       count(*) + 1 AS bucket_size, avg(score / 5) AS avg_similarity
FROM {BEST_PHONETIC_MATCHES} GROUP BY left_id"""

THRESHOLD_BUCKETS = f"""
SELECT left_id AS bucket_id, {_ASSIGNED_ENTITIES}, count(*) + 1 AS bucket_size, avg(score / 5) AS avg_similarity,
       count(*) FILTER (n > 1) AS n_shared
FROM (SELECT *, count(*) OVER (PARTITION BY right_id) AS n FROM {ALL_PHONETIC_MATCHES}) GROUP BY left_id"""

BUCKET_STATISTICS = " UNION ALL ".join(
    f"""SELECT '{strategy}' AS strategy, count(*) AS n_buckets, min(size) AS min_size, max(size) AS max_size,
               avg(size) AS mean_size, avg(similarity) AS mean_similarity
        FROM (SELECT count(*) + 1 AS size, avg(score / 5) AS similarity FROM {pairs} GROUP BY left_id)"""
    for strategy, pairs in (
        ("max_similarity", BEST_PHONETIC_MATCHES),
        ("threshold", ALL_PHONETIC_MATCHES),
    )
)

DATASET_OVERLAP_PATTERNS = f"""
SELECT found_in, count(*) AS n_left, count(*) / sum(count(*)) OVER () AS left_share
FROM (SELECT coalesce(array_to_string(list(DISTINCT right_origin ORDER BY right_origin), ','), '') AS found_in
      FROM study_records LEFT JOIN {BEST_PHONETIC_MATCHES} ON left_id = record_id WHERE dataset = 1 GROUP BY record_id)
GROUP BY found_in"""

ALL_PAIRS_AGREEMENT = f"""
SELECT right_origin AS dataset, agreement, score AS matching_columns, score / 5 AS similarity, count(*) AS n_pairs
FROM {study_pairs_sql()} GROUP BY ALL"""

SIMILARITY_JOIN = f"""
SELECT left_id, right_id, right_origin, score AS matching_columns, score / 5 AS similarity
FROM {study_pairs_sql()} WHERE score >= 3"""

ASSIGN_BEST_BUCKET = f"""
WITH tied AS (SELECT *, count(*) OVER (PARTITION BY right_id, score) AS n FROM {study_pairs_sql()} WHERE score >= 2)
SELECT record_id AS right_id, left_id AS bucket_id, score AS matching_columns, coalesce(n, 0) AS n_tied
FROM study_records LEFT JOIN {best("tied", 2)} ON right_id = record_id WHERE dataset != 1"""

TOP_CANDIDATES = f"""
SELECT left_id, right_origin,
       (row_number() OVER (PARTITION BY left_id, right_origin ORDER BY score DESC, right_id))::INT AS candidate_rank,
       right_id, score AS matching_columns
FROM {study_pairs_sql()} WHERE score >= 2 QUALIFY candidate_rank <= 3"""

FREQUENCY_WEIGHTED_SCORES = f"""
WITH weighted AS (
    SELECT record_id, attribute_name, value,
           log2(count(*) OVER (PARTITION BY attribute_name)
                / count(*) OVER (PARTITION BY attribute_name, value)) AS bits
    FROM {unpivot_sql("study_records", CORE_ATTRIBUTES)} WHERE value IS NOT NULL),
pairs AS MATERIALIZED ({SIMILARITY_JOIN})
SELECT left_id, right_id, matching_columns, sum(if(a.value = b.value, a.bits, 0)) AS match_weight
FROM pairs JOIN weighted a ON a.record_id = left_id
JOIN weighted b ON b.record_id = right_id AND a.attribute_name = b.attribute_name GROUP BY ALL"""
