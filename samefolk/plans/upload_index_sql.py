"""Reference SQL for the jobs that build indexes from uploads."""

from samefolk.operators.blocking import CHUNK_MEMBERS
from samefolk.plans.common_sql import POSITIONAL_COLUMNS, expand_passes_sql
from samefolk.plans.uploads_sql import CHECKED_FILES, FILE_KEY_COLUMNS

_MATCH_VALUE_COLUMNS = ", ".join(
    f"nullif(fields[list_position(names, lower(match_columns[{i}]))], '') AS c{i}"
    for i in range(1, 6)
)

SNAPSHOTS = f"""{CHECKED_FILES},
outcomes AS (
    SELECT linkage_id, match_columns,
           CASE WHEN NOT (SELECT count(*) > 1 AND bool_and(accepted) FROM participants p
                          WHERE p.linkage_id = l.linkage_id) THEN 'PENDING'
                WHEN len(match_columns) != 5 OR NOT sound THEN 'FAILED' ELSE 'COMPLETED' END AS status
    FROM linkages l
    JOIN (SELECT linkage_id, bool_and(verdict = 'ok') AS sound FROM files GROUP BY ALL) USING (linkage_id)),
first_ids AS (
    SELECT {FILE_KEY_COLUMNS}, sum(max(line_no)) OVER (PARTITION BY linkage_id, party_id ORDER BY file_name)
                   - max(line_no) AS first_id
    FROM upload_lines GROUP BY {FILE_KEY_COLUMNS}),
snapshots AS MATERIALIZED (
    SELECT linkage_id, party_id AS origin, file_name, line_no, (first_id + line_no - 1)::BIGINT AS id, {_MATCH_VALUE_COLUMNS}
    FROM split JOIN headers USING ({FILE_KEY_COLUMNS}) JOIN first_ids USING ({FILE_KEY_COLUMNS}) JOIN outcomes USING (linkage_id)
    WHERE status = 'COMPLETED' AND line_no > 0 AND fields IS NOT NULL)"""


def nested_blocks_sql(table: str) -> str:
    return f"""(
        SELECT linkage_id, pass_id, concat_ws('_', v1, v2, v3) AS block_key,
               list({{'origin': origin, 'id': id}} ORDER BY id, origin) AS records,
               count(*) AS block_size, list(DISTINCT origin ORDER BY origin) AS origins
        FROM {expand_passes_sql(table, POSITIONAL_COLUMNS)} GROUP BY ALL HAVING count(*) > 1)"""


INGEST_PARTY_UPLOADS = f"WITH {SNAPSHOTS} FROM snapshots"

BUILD_BLOCK_INDEX = f"WITH {SNAPSHOTS} FROM {nested_blocks_sql('snapshots')}"

EXPLODE_MEMBERS = f"""
WITH {SNAPSHOTS}
SELECT linkage_id, pass_id, concat_ws('_', v1, v2, v3) AS block_key,
       count(*) OVER (PARTITION BY linkage_id, pass_id, block_key) AS block_size,
       origin, id, file_name, line_no
FROM {expand_passes_sql("snapshots", POSITIONAL_COLUMNS)} QUALIFY block_size > 1"""

EXPORT_BLOCK_CHUNKS = f"""
WITH {SNAPSHOTS},
blocks AS (SELECT *, (block_size - 1) // {CHUNK_MEMBERS} + 1 AS n_chunks FROM {nested_blocks_sql("snapshots")})
SELECT linkage_id, pass_id, block_key, chunk_no, n_chunks,
       records[chunk_no * {CHUNK_MEMBERS} + 1:(chunk_no + 1) * {CHUNK_MEMBERS}] AS records, block_size, origins
FROM (SELECT *, unnest(range(n_chunks)) AS chunk_no FROM blocks)"""

# The report returned by resume_index_builds, excluding its free-text error messages.
BUILD_COUNTS = f"""
WITH {SNAPSHOTS}, blocks AS {nested_blocks_sql("snapshots")}
SELECT linkage_id, status,
       (SELECT count(*) FROM snapshots s WHERE s.linkage_id = o.linkage_id) AS n_records,
       (SELECT count(*) FROM blocks b WHERE b.linkage_id = o.linkage_id) AS n_blocks,
       (SELECT count(DISTINCT member) FROM (SELECT linkage_id, unnest(records) AS member FROM blocks) m
        WHERE m.linkage_id = o.linkage_id) AS n_indexed
FROM outcomes o"""
