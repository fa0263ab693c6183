"""Reference SQL for the match request jobs."""

from samefolk.plans.common_sql import (
    MATCH_VALUES,
    NAMED_PARTIES,
    POSITIONAL_COLUMNS,
    non_null_passes_sql,
    matches,
)
from samefolk.plans.upload_index_sql import SNAPSHOTS, nested_blocks_sql

_REQUEST_VERDICT_CTES = """
named AS (
    SELECT *, coalesce((SELECT list(DISTINCT party_id ORDER BY party_id) FROM request_parties p
                        WHERE p.request_id = r.request_id), []) AS right_parties,
              coalesce((SELECT list(party_id) FROM participants p WHERE p.linkage_id = r.linkage_id), []) AS invited
    FROM match_requests r),
verdicts AS (
    SELECT *, CASE WHEN right_parties = [] THEN 'no_right_party'
                   WHEN left_party IN right_parties THEN 'self_match'
                   WHEN linkage_id NOT IN (SELECT linkage_id FROM linkages) THEN 'unknown_linkage'
                   WHEN NOT list_has_all(invited, right_parties) THEN 'not_participant'
                   WHEN earliest != request_id THEN 'repeated' ELSE 'accepted' END AS verdict
    FROM (SELECT *, first_value(request_id) OVER (
              PARTITION BY linkage_id, left_party, right_parties ORDER BY created_at, request_id) AS earliest
          FROM named))"""

VALIDATE_MATCH_REQUESTS = f"""
WITH {_REQUEST_VERDICT_CTES}
SELECT request_id, right_parties, verdict, if(verdict = 'repeated', earliest, NULL) AS repeat_of FROM verdicts"""

ANSWER_MATCH_REQUESTS = f"""
WITH {SNAPSHOTS}, {_REQUEST_VERDICT_CTES},
members AS (
    SELECT request_id, linkage_id, unnest(records, recursive := true)
    FROM verdicts JOIN {nested_blocks_sql("snapshots")} USING (linkage_id)
    WHERE verdict = 'accepted' AND left_party IN origins AND list_has_any(origins, right_parties))
SELECT request_id, c1, c2, c3, c4, c5
FROM (SELECT DISTINCT * FROM members) JOIN snapshots USING (linkage_id, origin, id)"""

ANSWER_REQUESTS_HASHED = f"""
SELECT request_id, record_id, list(DISTINCT right_party ORDER BY right_party) AS matched_parties
FROM {matches(MATCH_VALUES, columns=POSITIONAL_COLUMNS)} JOIN {NAMED_PARTIES} USING (linkage_id)
WHERE party_id = left_party AND other_party = right_party GROUP BY ALL"""

NAMED_PARTY_PREDICATE = """(party_id = left_party AND other_party = right_party
                    OR party_id = right_party AND other_party = left_party)"""


def named_party_results_sql(relation: str) -> str:
    return f"""
    SELECT request_id, record_id, party_id AS origin, c1, c2, c3, c4, c5
    FROM (SELECT DISTINCT request_id, record_id
          FROM {matches(relation, columns=POSITIONAL_COLUMNS)} JOIN {NAMED_PARTIES} USING (linkage_id)
          WHERE {NAMED_PARTY_PREDICATE})
    JOIN {relation} USING (record_id)"""


ANSWER_REQUESTS_NAMED_PARTIES = named_party_results_sql(MATCH_VALUES)

BLOCK_MEMBERS = f"""(
    SELECT *, list(party_id) OVER block AS parties, count(*) OVER block AS block_size
    FROM {non_null_passes_sql("party_records")} WINDOW block AS (PARTITION BY linkage_id, pass_id, v1, v2, v3))"""

COUNT_MATCHES_BY_PARTY = f"""
WITH requests AS (
    SELECT request_id, linkage_id, left_party, list(right_party) AS rights FROM {NAMED_PARTIES} GROUP BY ALL)
SELECT request_id, party_id,
       CASE WHEN party_id = left_party THEN 'left' WHEN party_id IN rights THEN 'right'
            ELSE 'unnamed' END AS party_role,
       count(DISTINCT record_id) AS n_records
FROM {BLOCK_MEMBERS} JOIN requests USING (linkage_id)
WHERE left_party IN parties AND list_has_any(parties, rights) GROUP BY ALL"""

RECORDS_SHARED_WITH_ALL = f"""
SELECT request_id, record_id, list(partner ORDER BY right_party) AS partner_ids
FROM (SELECT request_id, record_id, right_party, min(other_id) AS partner
      FROM {matches()} JOIN {NAMED_PARTIES} USING (linkage_id)
      WHERE party_id = left_party AND other_party = right_party GROUP BY ALL)
JOIN (SELECT request_id, count(*) AS n_named FROM {NAMED_PARTIES} GROUP BY ALL) USING (request_id)
GROUP BY ALL HAVING count(*) = min(n_named)"""
