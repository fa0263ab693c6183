"""Reference SQL for the blocking indexes built from party record tables."""

from samefolk.config import PUBLIC_SALT
from samefolk.plans.common_sql import (
    ALL_COLUMNS_SQL,
    MATCH_VALUES,
    POSITIONAL_COLUMNS,
    non_null_passes_sql,
    match_values_sql,
    matches,
)
from samefolk.sources.tables import ATTRIBUTES

STRICT_KEY = "array_to_string([replace(replace(v, '%', '%25'), '|', '%7C') FOR v IN [v1, v2, v3]], '|')"
MEMBER_AGGREGATES = "list(record_id ORDER BY record_id) AS record_ids, count(DISTINCT party_id) AS n_parties"

BUILD_STRICT_INDEX = f"""
WITH places AS (
    SELECT linkage_id, generate_subscripts(match_columns, 1) AS place,
           list_position({list(ATTRIBUTES)}, unnest(match_columns)) AS slot FROM linkages),
triples AS (
    SELECT linkage_id, a.slot AS i, b.slot AS j, c.slot AS k,
           (row_number() OVER (PARTITION BY linkage_id ORDER BY a.place, b.place, c.place) - 1)::INT AS pass_id
    FROM places a JOIN places b USING (linkage_id) JOIN places c USING (linkage_id)
    WHERE a.place < b.place AND b.place < c.place)
SELECT linkage_id, pass_id, v[i] AS v1, v[j] AS v2, v[k] AS v3, {MEMBER_AGGREGATES}
FROM (SELECT *, [{ALL_COLUMNS_SQL}] AS v FROM party_records) JOIN triples USING (linkage_id)
WHERE v1 IS NOT NULL AND v2 IS NOT NULL AND v3 IS NOT NULL
GROUP BY ALL HAVING count(*) > 1"""


def hashed_blocks_sql(table: str) -> str:
    return f"""
    SELECT linkage_id, pass_id, min(record_id) AS first_id,
           sha256('{len(PUBLIC_SALT)}:{PUBLIC_SALT}' || min({STRICT_KEY})) AS key_hash, {MEMBER_AGGREGATES}
    FROM {non_null_passes_sql(match_values_sql(table), POSITIONAL_COLUMNS)}
    GROUP BY linkage_id, pass_id, v1, v2, v3 HAVING count(*) > 1"""


BUILD_HASHED_INDEX = hashed_blocks_sql("party_records")

PROBE_HASHED_INDEX = f"""
SELECT record_id, linkage_id, other_party, other_id AS best_id, score AS matching_columns
FROM {matches(MATCH_VALUES, columns=POSITIONAL_COLUMNS)} JOIN linkages USING (linkage_id)
WHERE party_id = created_by AND other_party != created_by
QUALIFY row_number() OVER (PARTITION BY record_id, other_party ORDER BY score DESC, other_id) = 1"""
