"""Reference SQL for the blocking index reports."""

from samefolk.plans.common_sql import (
    CORE_COLUMNS_SQL,
    non_null_passes_sql,
    matches,
    expand_passes_sql,
)

_CROSS_PARTY_MATCHES = f"(FROM {matches()} WHERE party_id != other_party)"
_CONCATENATED_KEYS = f"(SELECT *, concat_ws('_', v1, v2, v3) AS block_key FROM {expand_passes_sql('party_records')})"

UNMATCHED_RECORDS = f"""
SELECT record_id, linkage_id, party_id,
       CASE WHEN list_count([{CORE_COLUMNS_SQL}]) < 3 THEN 'too_sparse'
            WHEN record_id IN (SELECT record_id FROM {matches()}) THEN 'own_party_only'
            ELSE 'no_match' END AS reason
FROM party_records ANTI JOIN {_CROSS_PARTY_MATCHES} USING (record_id)"""

PARTY_OVERLAP_MATRIX = f"""
WITH sizes AS (SELECT linkage_id, party_id, count(*) AS n_records FROM party_records GROUP BY ALL)
SELECT linkage_id, party_id, other_party, n_records, count(DISTINCT record_id) AS n_matched,
       count(DISTINCT record_id) / n_records AS matched_share
FROM sizes JOIN (SELECT linkage_id, party_id AS other_party FROM sizes) USING (linkage_id)
LEFT JOIN {_CROSS_PARTY_MATCHES} USING (linkage_id, party_id, other_party)
WHERE party_id != other_party GROUP BY linkage_id, party_id, other_party, n_records"""

BLOCK_SIZE_PROFILE = f"""
SELECT linkage_id, pass_id, count(*) FILTER (n IS NULL) AS n_unkeyed,
       count(DISTINCT (v1, v2, v3)) FILTER (n > 1) AS n_blocks, count(*) FILTER (n > 1) AS n_members,
       coalesce(max(n) FILTER (n > 1), 0) AS max_size, coalesce(sum(n - 1) // 2, 0)::BIGINT AS n_pairs,
       coalesce(sum(n - own) // 2, 0)::BIGINT AS n_cross_pairs
FROM {expand_passes_sql("party_records")} LEFT JOIN (
    SELECT record_id, pass_id, count(*) OVER (PARTITION BY linkage_id, pass_id, v1, v2, v3) AS n,
           count(*) OVER (PARTITION BY linkage_id, pass_id, v1, v2, v3, party_id) AS own
    FROM {non_null_passes_sql("party_records")}) USING (record_id, pass_id)
GROUP BY ALL"""

HOT_BLOCKS = f"""
SELECT linkage_id, (row_number() OVER (
           PARTITION BY linkage_id ORDER BY count(*) DESC, pass_id, block_key))::INT AS size_rank,
       pass_id, block_key, count(*) AS block_size, count(DISTINCT party_id) AS n_parties
FROM {_CONCATENATED_KEYS} GROUP BY linkage_id, pass_id, block_key HAVING count(*) > 1 QUALIFY size_rank <= 20"""

KEY_COLLISION_AUDIT = f"""
WITH colliding AS (
    SELECT a.record_id, list(DISTINCT pass_id ORDER BY pass_id) AS pass_ids
    FROM {_CONCATENATED_KEYS} a JOIN {_CONCATENATED_KEYS} b USING (linkage_id, pass_id, block_key)
    WHERE a.party_id != b.party_id GROUP BY ALL)
SELECT record_id, linkage_id, pass_ids, (5 - list_count([{CORE_COLUMNS_SQL}]))::INT AS n_null
FROM colliding JOIN party_records USING (record_id) ANTI JOIN {_CROSS_PARTY_MATCHES} USING (record_id)"""
