"""Reference SQL for the maintenance jobs, expressed as full rebuilds."""

from samefolk.plans.common_sql import (
    CHANGED_RECORDS,
    apply_changes_sql,
    non_null_passes_sql,
    matches,
)
from samefolk.plans.record_index_sql import hashed_blocks_sql
from samefolk.plans.upload_index_sql import SNAPSHOTS, nested_blocks_sql

MERGE_RECORD_CHANGES = f"FROM {CHANGED_RECORDS}"

REFRESH_INDEX = f"""
WITH changed AS MATERIALIZED {CHANGED_RECORDS}
SELECT linkage_id, pass_id, v1, v2, v3,
       CASE WHEN count(a.party_id) < 2 THEN 'added' WHEN count(b.party_id) < 2 THEN 'removed'
            ELSE 'changed' END AS change_kind,
       count(a.party_id) AS size_before, count(b.party_id) AS size_after,
       count(*) - count(a.party_id) AS n_joined, count(*) - count(b.party_id) AS n_left
FROM {non_null_passes_sql("party_records")} a FULL JOIN {non_null_passes_sql("changed")} b USING (linkage_id, pass_id, v1, v2, v3, record_id)
GROUP BY linkage_id, pass_id, v1, v2, v3
HAVING n_joined + n_left > 0 AND (size_before > 1 OR size_after > 1)"""

_UPDATED_INDEX_MEMBERS = f"""
members AS {non_null_passes_sql("changed")},
blocks AS (
    SELECT linkage_id, pass_id, v1, v2, v3, count(*) AS block_size,
           list(DISTINCT party_id ORDER BY party_id) AS origins
    FROM members GROUP BY ALL HAVING block_size > 1)
SELECT linkage_id, pass_id, v1, v2, v3, party_id, record_id, block_size, origins
FROM members NATURAL JOIN blocks"""

PATCH_INDEX_DAILY = (
    f"WITH changed AS MATERIALIZED {CHANGED_RECORDS}, {_UPDATED_INDEX_MEMBERS}"
)

ERASE_DELETED_RECORDS = f"""
WITH gone AS (FROM record_changes WHERE deleted),
staying AS (FROM party_records ANTI JOIN gone USING (linkage_id, party_id, record_id)),
admitted AS (FROM record_changes ANTI JOIN gone USING (linkage_id, party_id, record_id)),
changed AS MATERIALIZED {apply_changes_sql("staying", "admitted")}, {_UPDATED_INDEX_MEMBERS}"""

ADD_PARTY_TO_INDEX = f"""
WITH newcomers AS (
    SELECT linkage_id, first(party_id ORDER BY joined_at DESC, party_id DESC) AS newcomer
    FROM participants WHERE accepted GROUP BY ALL)
SELECT linkage_id, pass_id, v1, v2, v3, count(*) FILTER (party_id != newcomer) AS n_earlier,
       list(record_id ORDER BY record_id) FILTER (party_id = newcomer) AS new_ids
FROM {non_null_passes_sql("party_records")} JOIN newcomers USING (linkage_id)
GROUP BY ALL HAVING count(*) > 1 AND count(*) > n_earlier"""

WITHDRAW_PARTIES = f"""
WITH gone AS (SELECT DISTINCT linkage_id, party_id FROM participants WHERE NOT accepted),
links AS (
    SELECT m.*, g.party_id IS NOT NULL AS lost
    FROM (FROM {matches()} ANTI JOIN gone USING (linkage_id, party_id)) m
    LEFT JOIN gone g ON g.linkage_id = m.linkage_id AND g.party_id = m.other_party)
SELECT record_id, linkage_id, list(DISTINCT other_party ORDER BY other_party) FILTER (lost) AS lost_parties,
       bool_or(NOT lost AND other_party != party_id) AS still_linked
FROM links GROUP BY ALL HAVING bool_or(lost)"""

ENFORCE_WITHDRAWALS = f"""
WITH gone AS (SELECT DISTINCT linkage_id, party_id, true AS withdrawn FROM participants WHERE NOT accepted),
staying AS (FROM party_records ANTI JOIN gone USING (linkage_id, party_id)),
admitted AS (FROM record_changes ANTI JOIN gone USING (linkage_id, party_id)),
remaining AS MATERIALIZED {apply_changes_sql("staying", "admitted")},
facts AS (
    SELECT linkage_id, party_id, 'supplied' AS kind, record_id AS id FROM party_records
    UNION SELECT linkage_id, party_id, 'change', change_id FROM record_changes
    UNION SELECT linkage_id, party_id, 'invited', 0 FROM participants
    UNION SELECT linkage_id, party_id, 'saved', record_id FROM remaining
    UNION SELECT linkage_id, party_id, 'indexed', record_id FROM {matches("remaining")})
SELECT linkage_id, party_id, gone.withdrawn IS NOT NULL AS withdrawn,
       count(gone.withdrawn) FILTER (kind = 'supplied') AS n_erased,
       count(gone.withdrawn) FILTER (kind = 'change') AS n_refused,
       count(*) FILTER (kind = 'saved') AS n_records, count(*) FILTER (kind = 'indexed') AS n_indexed
FROM facts LEFT JOIN gone USING (linkage_id, party_id) GROUP BY ALL"""

MAINTAIN_HASHED_INDEX = f"""
WITH remaining AS MATERIALIZED (
    FROM {CHANGED_RECORDS}
    ANTI JOIN (FROM participants WHERE NOT accepted) USING (linkage_id, party_id))
{hashed_blocks_sql("remaining")}"""

UPDATE_UPLOAD_INDEX = f"""
WITH {SNAPSHOTS},
leavers AS (
    SELECT linkage_id, first(party_id ORDER BY joined_at, party_id) AS origin
    FROM participants GROUP BY linkage_id HAVING count(DISTINCT party_id) > 2),
remaining AS (FROM snapshots ANTI JOIN leavers USING (linkage_id, origin))
FROM {nested_blocks_sql("remaining")}"""
