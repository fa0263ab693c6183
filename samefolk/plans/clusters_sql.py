"""Reference SQL queries for the clustering jobs."""

from samefolk.plans.common_sql import (
    CHANGED_RECORDS,
    clusters,
    matches,
    ratio,
    unpivot_sql,
)
from samefolk.sources.tables import ATTRIBUTES

ENTITY_CLUSTERS = f"""
SELECT record_id, cluster_id, count(*) OVER entity AS cluster_size, count(DISTINCT party_id) OVER entity AS n_parties
FROM party_records JOIN {clusters()} USING (record_id) WINDOW entity AS (PARTITION BY cluster_id)"""

_SURVIVORSHIP_COLUMNS = ", ".join(
    f"first(value ORDER BY n DESC, latest DESC NULLS LAST, value) FILTER (attribute_name = '{name}') AS {name}"
    for name in ATTRIBUTES
)

GOLDEN_RECORDS = f"""
WITH members AS MATERIALIZED (FROM party_records JOIN {clusters(min_score=4)} USING (record_id)),
votes AS (
    SELECT cluster_id, attribute_name, value, count(*) AS n, max(updated_at) AS latest
    FROM {unpivot_sql("members", ATTRIBUTES)} WHERE value != '' GROUP BY ALL)
SELECT cluster_id, linkage_id, n_records, {_SURVIVORSHIP_COLUMNS}
FROM (SELECT cluster_id, linkage_id, count(*) AS n_records FROM members GROUP BY ALL)
LEFT JOIN votes USING (cluster_id) GROUP BY ALL"""

_SINGLE_LINKAGE_RECORDS = (
    "(SELECT *, 0 AS linkage_id, dataset AS party_id FROM study_records)"
)

CLUSTER_QUALITY = " UNION ALL ".join(
    f"""SELECT {n} AS min_columns, count(DISTINCT cluster_id) AS n_clusters, coalesce(max(size), 0) AS max_size,
               coalesce(avg(overlap / in_cluster) FILTER (labelled), 0) AS bcubed_precision,
               coalesce(avg(overlap / in_entity) FILTER (labelled), 0) AS bcubed_recall,
               {ratio("sum(overlap - 1) FILTER (labelled)", "sum(in_cluster - 1) FILTER (labelled)")} AS pair_precision,
               {ratio("sum(overlap - 1) FILTER (labelled)", "sum(in_entity - 1) FILTER (labelled)")} AS pair_recall
        FROM (SELECT cluster_id, entity_ref IS NOT NULL AS labelled, count(*) OVER (PARTITION BY cluster_id) AS size,
                     count(entity_ref) OVER (PARTITION BY cluster_id) AS in_cluster,
                     count(*) OVER (PARTITION BY entity_ref) AS in_entity,
                     count(*) OVER (PARTITION BY cluster_id, entity_ref) AS overlap
              FROM study_records
              JOIN {clusters(_SINGLE_LINKAGE_RECORDS, n)} USING (record_id))"""
    for n in (3, 4, 5)
)

LINK_CHAIN_DISTANCE = f"""
WITH RECURSIVE links AS MATERIALIZED {matches()},
reached(record_id, hops, source_id) USING KEY (record_id) AS (
    SELECT record_id, 0, record_id FROM party_records JOIN linkages USING (linkage_id) WHERE party_id = created_by
    UNION ALL
    SELECT other_id, min(hops) + 1, min(source_id) FROM reached JOIN links USING (record_id)
    WHERE other_id NOT IN (SELECT record_id FROM recurring.reached) GROUP BY other_id)
FROM reached"""

CLUSTER_LINEAGE = f"""
WITH changed AS MATERIALIZED {CHANGED_RECORDS}
SELECT min(record_id) AS first_id, a.cluster_id AS old_cluster, b.cluster_id AS new_cluster, count(*) AS n_records
FROM {clusters()} a FULL JOIN {clusters("changed")} b USING (record_id) GROUP BY ALL"""
