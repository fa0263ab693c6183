"""Reference SQL for ``approx_frequent_values``, the only estimation job with an exact result."""

from samefolk.plans.common_sql import unpivot_sql
from samefolk.sources.tables import ATTRIBUTES

APPROX_FREQUENT_VALUES = f"""
SELECT attribute_name, value AS frequent_value, count(*) AS est_count,
       (sum(count(*)) OVER (PARTITION BY attribute_name))::BIGINT AS n_values
FROM {unpivot_sql("party_records", ATTRIBUTES)} WHERE value IS NOT NULL
GROUP BY attribute_name, value QUALIFY est_count * 200 >= n_values"""
