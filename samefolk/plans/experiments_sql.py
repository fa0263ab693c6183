"""Reference SQL for the experiment jobs."""

from itertools import combinations

from samefolk.plans.common_sql import (
    PHONETIC_RECORDS,
    best,
    quality,
    ratio,
    study_pairs_sql,
)

SAMPLE_PREDICATE = "md5('42:' || entity_ref) < '1999999a'"


def confusion_metrics_sql(pairs: str, min_score: int = 3) -> str:
    """Build a one-row subquery of confusion counts and quality metrics for best-match assignment."""
    return f"""(
        SELECT ground_truth, tp, found - tp AS fp, ground_truth - tp AS fn,
               {quality("tp", "found", "ground_truth")}, n_buckets
        FROM (SELECT count(*) AS ground_truth FROM {pairs} WHERE is_true),
             (SELECT count(*) AS found, count(*) FILTER (is_true) AS tp, count(DISTINCT left_id) AS n_buckets
              FROM {best(pairs, min_score)}))"""


TWO_DATASET_EXPERIMENT = (
    f"FROM {confusion_metrics_sql(study_pairs_sql(PHONETIC_RECORDS, '= 2'))}"
)

SAMPLED_EXPERIMENT = f"""
WITH drawn AS (FROM {PHONETIC_RECORDS} WHERE {SAMPLE_PREDICATE})
SELECT * EXCLUDE (n_buckets)
FROM (SELECT count(*) FILTER (dataset = 1) AS n_left, count(*) FILTER (dataset = 2) AS n_right FROM drawn),
     {confusion_metrics_sql(study_pairs_sql("drawn", "= 2"))}"""

MULTI_DATASET_EXPERIMENT = f"""
WITH scopes AS (SELECT DISTINCT dataset::VARCHAR AS origin FROM study_records WHERE dataset != 1 UNION SELECT 'all'),
assigned AS MATERIALIZED {best(study_pairs_sql(PHONETIC_RECORDS))},
truth AS MATERIALIZED (FROM {study_pairs_sql()} WHERE is_true),
counts AS (
    SELECT origin, count(left_id) AS n_pairs, count(DISTINCT left_id) AS n_left, count(*) FILTER (is_true) AS tp,
           (SELECT count(*) FROM truth WHERE origin IN (truth.right_origin::VARCHAR, 'all')) AS ground_truth,
           coalesce(avg(score / 5), 0) AS avg_similarity
    FROM scopes LEFT JOIN assigned ON origin IN (right_origin::VARCHAR, 'all') GROUP BY origin)
SELECT *, {quality("tp", "n_pairs", "ground_truth")} FROM counts"""

COMPARE_PRESETS = " UNION ALL ".join(
    f"""SELECT '{preset}' AS preset, {min_score} / 5 AS threshold, {min_score} AS min_columns, * EXCLUDE (ground_truth, n_buckets)
        FROM {confusion_metrics_sql(study_pairs_sql(PHONETIC_RECORDS, "= 2"), min_score)}"""
    for preset, min_score in (("conservative", 4), ("balanced", 3), ("liberal", 2))
)

GROUND_TRUTH_PAIRS = f"""
SELECT left_id, right_id, right_origin, entity_ref, score AS matching_columns
FROM {study_pairs_sql()} JOIN study_records ON record_id = left_id WHERE is_true"""

MATCH_ERRORS = f"""
WITH assigned AS MATERIALIZED {best(study_pairs_sql(PHONETIC_RECORDS))}
SELECT left_id, right_id, if(is_true IS NULL, 'unlabelled', 'false_match') AS error_kind, score AS matching_columns
FROM assigned WHERE is_true IS NOT TRUE
UNION ALL
SELECT left_id, right_id, if(score < 3, 'below_threshold', 'outscored'), score
FROM {study_pairs_sql(PHONETIC_RECORDS)} ANTI JOIN assigned USING (left_id, right_id) WHERE is_true"""

THRESHOLD_SWEEP = " UNION ALL ".join(
    f"""SELECT {phonetic} AS phonetic, min_columns, n_pairs, tp, {quality("tp", "n_pairs", "truth")}
        FROM (SELECT min_columns, coalesce(sum(n) FILTER (score >= min_columns), 0)::BIGINT AS n_pairs,
                     coalesce(sum(n) FILTER (score >= min_columns AND is_true), 0)::BIGINT AS tp,
                     sum(n) FILTER (is_true) AS truth
              FROM (SELECT unnest([1, 2, 3, 4, 5]) AS min_columns)
              LEFT JOIN (SELECT score, is_true, count(*) AS n FROM {study_pairs_sql(table)} GROUP BY ALL) ON true
              GROUP BY ALL)"""
    for phonetic, table in (("false", "study_records"), ("true", PHONETIC_RECORDS))
)

_PASS_LIKE_PATTERNS = [
    "".join("1" if i in key_positions else "_" for i in range(5))
    for key_positions in combinations(range(5), 3)
]
_MATCHING_PASS_IDS = (
    f"[i - 1 FOR i IN range(1, 11) IF agreement LIKE {_PASS_LIKE_PATTERNS}[i]]"
)

BLOCKING_PASS_QUALITY = f"""
WITH kinds AS (
    SELECT {_MATCHING_PASS_IDS} AS found_by, is_true, n
    FROM (SELECT agreement, is_true, count(*) AS n FROM {study_pairs_sql()} GROUP BY ALL))
SELECT pass_id, coalesce(sum(n) FILTER (pass_id IN found_by), 0)::BIGINT AS n_candidates,
       coalesce(sum(n) FILTER (pass_id IN found_by AND is_true), 0)::BIGINT AS n_true,
       coalesce(sum(n) FILTER (found_by = [pass_id] AND is_true), 0)::BIGINT AS n_only_here,
       {ratio("n_true", "n_candidates")} AS pair_quality,
       {ratio("n_true", "sum(n) FILTER (is_true)")} AS pair_completeness,
       {ratio("n_candidates", "sum(n)")} AS compared_share
FROM (SELECT range::INT AS pass_id FROM range(10)) LEFT JOIN kinds ON true GROUP BY pass_id"""

SELECT_BLOCKING_PASSES = f"""
WITH RECURSIVE truth AS MATERIALIZED (SELECT {_MATCHING_PASS_IDS} AS found_by FROM {study_pairs_sql()} WHERE is_true),
picks AS (
    SELECT []::BIGINT[] AS picked, 0::BIGINT AS new_pairs
    UNION ALL
    (SELECT picked || [range], count(*) FILTER (range IN found_by AND NOT list_has_any(found_by, picked)) AS gain
     FROM picks JOIN range(10) ON range NOT IN picked LEFT JOIN truth ON true
     GROUP BY picked, range ORDER BY gain DESC, range LIMIT 1))
SELECT len(picked)::INT AS pick_no, picked[-1]::INT AS pass_id, new_pairs,
       {ratio("sum(new_pairs) OVER (ORDER BY len(picked))", "(SELECT count(*) FROM truth)")} AS recall
FROM picks WHERE picked != []"""
