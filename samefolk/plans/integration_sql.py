"""Reference SQL for building master records from raw party uploads."""

from samefolk.plans.cleaning_sql import normalize_records_sql
from samefolk.plans.common_sql import clusters, unpivot_sql
from samefolk.plans.uploads_sql import (
    FILE_KEY_COLUMNS,
    LINES_WITH_HEADERS,
    named_fields_sql,
)
from samefolk.sources.tables import ATTRIBUTES, CORE_ATTRIBUTES

_SURVIVORSHIP_COLUMNS = ", ".join(
    f"first(value ORDER BY n DESC, value) FILTER (attribute_name = '{name}') AS {name}"
    for name in CORE_ATTRIBUTES
)

INTEGRATE_CUSTOMER_UPLOADS = f"""
WITH {LINES_WITH_HEADERS},
standards AS (SELECT map(list(spelling), list(standard)) AS known FROM spellings WHERE kind = 'header'),
uploaded AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY {FILE_KEY_COLUMNS}, line_no) AS record_id, {FILE_KEY_COLUMNS}, line_no,
           {named_fields_sql(ATTRIBUTES)}
    FROM (SELECT * REPLACE ([coalesce(known[n], n) FOR n IN names] AS names) FROM named, standards)),
cleaned AS MATERIALIZED (
    SELECT linkage_id, party_id, c.* REPLACE (c.birth_date::VARCHAR AS birth_date)
    FROM ({normalize_records_sql("uploaded")}) c JOIN uploaded USING (record_id)),
members AS MATERIALIZED (FROM cleaned JOIN {clusters("cleaned", 4)} USING (record_id)),
votes AS (
    SELECT cluster_id, attribute_name, value, count(*) AS n
    FROM {unpivot_sql("members", CORE_ATTRIBUTES)} WHERE value IS NOT NULL GROUP BY ALL),
sizes AS (
    SELECT cluster_id, count(*) AS n_records, count(DISTINCT party_id) AS n_parties
    FROM members GROUP BY ALL),
masters AS (
    SELECT {FILE_KEY_COLUMNS}, line_no, n_records, n_parties, {_SURVIVORSHIP_COLUMNS}
    FROM sizes JOIN uploaded ON record_id = cluster_id LEFT JOIN votes USING (cluster_id)
    GROUP BY ALL)
SELECT * REPLACE (birth_date::DATE AS birth_date) FROM masters"""
