"""Reference SQL for a full refresh: compute the old and new results from scratch and diff them."""

from samefolk.plans.common_sql import CHANGED_RECORDS, MATCH_VALUES, match_values_sql
from samefolk.plans.requests_sql import named_party_results_sql

REPLACE_LINKAGE_DATA = f"""
WITH delivered AS MATERIALIZED {match_values_sql(CHANGED_RECORDS)}
SELECT request_id, record_id,
       CASE WHEN a.origin IS NULL THEN 'added' WHEN b.origin IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       b.origin, b.c1, b.c2, b.c3, b.c4, b.c5
FROM ({named_party_results_sql(MATCH_VALUES)}) a
FULL JOIN ({named_party_results_sql("delivered")}) b USING (request_id, record_id)
WHERE (a.origin, a.c1, a.c2, a.c3, a.c4, a.c5) IS DISTINCT FROM (b.origin, b.c1, b.c2, b.c3, b.c4, b.c5)"""
