"""Reference SQL for the individual pipeline steps."""

from samefolk.plans.common_sql import (
    CORE_COLUMNS_SQL,
    PHONETIC_RECORDS,
    non_null_passes_sql,
    score,
    study_pairs_sql,
)
from samefolk.plans.experiments_sql import SAMPLE_PREDICATE, confusion_metrics_sql
from samefolk.plans.fuzzy_sql import LISTED_PAIRS
from samefolk.plans.record_index_sql import STRICT_KEY
from samefolk.plans.resolution_sql import ALL_PHONETIC_MATCHES, BEST_PHONETIC_MATCHES
from samefolk.sources.tables import CORE_ATTRIBUTES

_POSITIONAL_ALIASES = ", ".join(
    f"{name} AS c{i}" for i, name in enumerate(CORE_ATTRIBUTES, start=1)
)

SELECT_MATCH_COLUMNS = (
    f"SELECT record_id AS id, {_POSITIONAL_ALIASES} FROM party_records"
)

STANDARDIZE_SCHEMA = """
SELECT p_partkey::VARCHAR AS id, p_name AS c1, p_brand AS c2, p_type AS c3, p_size::VARCHAR AS c4,
       replace(p_retailprice::VARCHAR, 'nan', 'NaN') AS c5
FROM part"""

UNION_PARTIES = f"SELECT dataset::BIGINT AS origin, record_id AS id, {_POSITIONAL_ALIASES} FROM study_records"

SAMPLE_RECORDS = f"FROM study_records WHERE {SAMPLE_PREDICATE}"

BLOCK_KEY = f"""
SELECT record_id, if(v1 || v2 || v3 IS NULL, NULL, {STRICT_KEY}) AS strict_key, concat_ws('_', v1, v2, v3) AS compat_key
FROM (SELECT record_id, given_name AS v1, family_name AS v2, birth_date AS v3 FROM party_records)"""

EXPAND_PASSES = f"""
SELECT dataset AS origin, record_id AS id, pass_id, {STRICT_KEY} AS block_key FROM {non_null_passes_sql("study_records")}"""


def _index(keyed_query: str, block_columns: str) -> str:
    return f"""
        SELECT {block_columns}, origin, id, block_size, origins FROM ({keyed_query})
        JOIN (SELECT {block_columns}, count(*) AS block_size, list(DISTINCT origin ORDER BY origin) AS origins
              FROM ({keyed_query}) GROUP BY ALL) USING ({block_columns})
        WHERE block_size > 1"""


DROP_SINGLETON_BLOCKS = _index(EXPAND_PASSES, "pass_id, block_key")

BUILD_INDEX = f"""
SELECT pass_id, block_key, list({{'origin': origin::BIGINT, 'id': id}} ORDER BY id) AS records, block_size,
       origins::BIGINT[] AS origins
FROM ({DROP_SINGLETON_BLOCKS}) GROUP BY ALL"""

FILTER_BLOCKS = f"FROM ({DROP_SINGLETON_BLOCKS}) WHERE 1 IN origins AND list_has_any(origins, [2, 3])"

COUNT_BY_ORIGIN = f"SELECT origin, count(DISTINCT id) AS n_records FROM ({FILTER_BLOCKS}) GROUP BY ALL"

REQUEST_MATCHES = f"""
FROM ({UNION_PARTIES})
WHERE id IN (SELECT unnest([left_id, right_id]) FROM {study_pairs_sql(right="IN (2, 3)")} WHERE score >= 3)"""

REQUEST_FROM_KEPT_INDEX = REQUEST_MATCHES

_CORRECTED_RECORDS = f"""(
    SELECT party_id AS origin, record_id AS id, {CORE_COLUMNS_SQL}
    FROM party_records ANTI JOIN record_changes USING (party_id, record_id)
    UNION ALL
    SELECT party_id, record_id, {CORE_COLUMNS_SQL}
    FROM (FROM record_changes
          QUALIFY row_number() OVER (PARTITION BY party_id, record_id ORDER BY changed_at DESC, change_id DESC) = 1)
    WHERE NOT deleted)"""

CORRECT_KEPT_INDEX = f"""
WITH corrected AS MATERIALIZED {_CORRECTED_RECORDS}
{_index(f"SELECT *, {STRICT_KEY} AS block_key FROM {non_null_passes_sql('corrected')}", "pass_id, block_key")}"""

WRITE_RECORDS = f"""
SELECT linkage_id, party_id AS origin, record_id AS id, {CORE_COLUMNS_SQL}
FROM party_records SEMI JOIN (FROM participants WHERE accepted) USING (linkage_id, party_id)"""

WRITE_INDEX = _index(
    f"SELECT *, party_id AS origin, record_id AS id, {STRICT_KEY} AS block_key FROM {non_null_passes_sql('party_records')}",
    "linkage_id, pass_id, block_key",
)

FILTER_PAIRS = f"""
SELECT review_id, is_match, {score()} AS matching_columns, {score()} / 5 AS similarity
FROM {LISTED_PAIRS} WHERE matching_columns >= 3"""

_ASSIGNMENT_COLUMNS = "left_id, right_origin, right_id, score AS matching_columns, score / 5 AS similarity"

ASSIGN_BEST = f"SELECT {_ASSIGNMENT_COLUMNS} FROM {BEST_PHONETIC_MATCHES}"

ASSIGN_ALL = f"SELECT {_ASSIGNMENT_COLUMNS} FROM {ALL_PHONETIC_MATCHES}"

CROSS_DATASET_STATISTICS = f"""
SELECT right_origin, count(*) AS n_pairs, count(DISTINCT left_id) AS n_left, avg(score / 5) AS avg_similarity
FROM {BEST_PHONETIC_MATCHES} GROUP BY ALL"""

QUALITY_METRICS = f"SELECT * EXCLUDE (ground_truth, n_buckets) FROM {confusion_metrics_sql(study_pairs_sql(PHONETIC_RECORDS))}"
