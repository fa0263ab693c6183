"""Reference SQL for the streaming jobs' final results, as batch queries over the entire input."""

from samefolk.plans.common_sql import (
    ALL_COLUMNS_SQL,
    LATEST_CHANGES,
    NAMED_PARTIES,
    clusters,
    non_null_passes_sql,
    matches,
    score,
)
from samefolk.plans.domains_sql import WATCHLIST, WATCHLIST_SCORE
from samefolk.plans.record_index_sql import MEMBER_AGGREGATES
from samefolk.plans.requests_sql import NAMED_PARTY_PREDICATE
from samefolk.plans.uploads_sql import FILE_KEY_COLUMNS, SPLIT_LINES

_ARRIVALS = "(SELECT DISTINCT * FROM record_changes WHERE NOT deleted)"
_ON_TIME_ARRIVALS = f"(FROM {_ARRIVALS} WHERE epoch_us(arrived_at) - epoch_us(changed_at) BETWEEN 0 AND 48 * 3600e6)"
_CURRENT_RECORDS = f"(FROM {LATEST_CHANGES} WHERE NOT deleted)"
_STORED_MATCHES = f"""(
    SELECT change_id, b.record_id AS best_id, b.party_id AS best_party, {score()} AS matching_columns
    FROM {_ARRIVALS} a JOIN party_records b USING (linkage_id)
    WHERE a.party_id != b.party_id AND matching_columns >= 3
    QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY matching_columns DESC, best_id) = 1)"""

STREAM_INGEST_UPLOADS = f"""
WITH {SPLIT_LINES}
SELECT linkage_id, party_id, count(DISTINCT file_name) FILTER (file_format = 'csv') AS n_files,
       count(DISTINCT file_name) FILTER (file_format != 'csv') AS n_refused,
       count(fields) AS n_records, count(body.line) - count(fields) AS n_malformed
FROM lines LEFT JOIN (FROM split WHERE file_format = 'csv' AND line_no > 0) body USING ({FILE_KEY_COLUMNS}, file_format, line_no)
GROUP BY ALL"""

STREAM_MATCH_ARRIVALS = f"""
SELECT change_id, best_id, best_party, matching_columns
FROM {_ARRIVALS} LEFT JOIN {_STORED_MATCHES} USING (change_id)"""

STREAM_PAIR_ARRIVALS = f"""
SELECT a.change_id AS first_change, b.change_id AS second_change, linkage_id, {score()} AS matching_columns
FROM {_ON_TIME_ARRIVALS} a JOIN {_ON_TIME_ARRIVALS} b USING (linkage_id)
WHERE first_change < second_change AND a.party_id != b.party_id AND matching_columns >= 3
      AND abs(epoch_us(a.changed_at) - epoch_us(b.changed_at)) <= 24 * 3600e6"""

STREAM_UPSERT_SNAPSHOTS = f"SELECT record_id, change_id, linkage_id, party_id, {ALL_COLUMNS_SQL} FROM {_CURRENT_RECORDS}"

STREAM_BLOCK_INDEX = f"""
SELECT linkage_id, pass_id, v1, v2, v3, {MEMBER_AGGREGATES} FROM {non_null_passes_sql(_CURRENT_RECORDS)} GROUP BY ALL HAVING count(*) > 1"""

STREAM_DAILY_MATCH_RATE = f"""
SELECT linkage_id, make_timestamp(epoch_us(changed_at))::DATE AS change_day, count(*) AS n_arrivals,
       count(best_id) AS n_matched, count(best_id) / count(*) AS match_rate
FROM {_ON_TIME_ARRIVALS} LEFT JOIN {_STORED_MATCHES} USING (change_id) GROUP BY ALL"""

STREAM_WATCHLIST_ALERTS = f"""
SELECT record_id, entry_id, first(change_id ORDER BY changed_at, change_id) AS first_change, count(*) AS n_hits
FROM {_ARRIVALS} a, {WATCHLIST} b WHERE listed_at <= changed_at AND {WATCHLIST_SCORE} >= 3 GROUP BY ALL"""

STREAM_ANSWER_REQUESTS = f"""
SELECT request_id, count(DISTINCT record_id) FILTER (party_id = left_party) AS n_left,
       count(DISTINCT record_id) FILTER (party_id != left_party) AS n_right
FROM match_requests LEFT JOIN (
    SELECT request_id, record_id, party_id FROM {matches()} JOIN {NAMED_PARTIES} USING (linkage_id)
    WHERE {NAMED_PARTY_PREDICATE}) USING (request_id)
GROUP BY ALL"""

STREAM_ENTITY_CLUSTERS = f"""
SELECT record_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM {clusters(_ARRIVALS)}"""
