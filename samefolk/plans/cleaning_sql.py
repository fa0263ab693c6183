"""Reference SQL queries for the cleaning jobs."""

from samefolk.plans.common_sql import (
    CORE_COLUMNS_SQL,
    matches,
    soundex_sql,
    unpivot_sql,
)
from samefolk.sources.tables import ATTRIBUTES

PHONETIC_ENCODE_RECORDS = f"""
SELECT record_id, {soundex_sql("given_name")} AS given_code, {soundex_sql("family_name")} AS family_code,
       {soundex_sql("town")} AS town_code
FROM party_records"""

ENTITY_KEY = f"array_to_string([coalesce(replace(replace(v, '%', '%25'), '|', '%7C'), '%00') FOR v IN [{CORE_COLUMNS_SQL}]], '|')"

ENTITY_SIGNATURES = f"""
SELECT record_id, {ENTITY_KEY} AS entity_key, count(*) OVER same AS n_same,
       count(DISTINCT dataset) OVER same AS n_datasets, min(record_id) OVER same AS first_id
FROM study_records WINDOW same AS (PARTITION BY {CORE_COLUMNS_SQL})"""


def _normalize_text_sql(column: str) -> str:
    normalized = rf"trim(regexp_replace(lower(strip_accents({column})), '[^\p{{L}}\p{{Nd}}]+', ' ', 'g'))"
    return f"if({normalized} IN ('', 'unknown', 'n a'), NULL, {normalized}) AS {column}"


def normalize_records_sql(table: str) -> str:
    return rf"""
WITH folded AS (
    SELECT record_id, {", ".join(map(_normalize_text_sql, ("given_name", "family_name", "street", "town")))},
           CASE WHEN regexp_full_match(birth_date, '\d{{4}}-\d\d-\d\d') THEN try_strptime(birth_date, '%Y-%m-%d')
                WHEN regexp_full_match(birth_date, '\d\d/\d\d/\d{{4}}') THEN try_strptime(birth_date, '%d/%m/%Y')
                WHEN regexp_full_match(birth_date, '\d{{8}}') THEN try_strptime(birth_date, '%Y%m%d')
           END::DATE AS born,
           nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone,
           if(len(string_split(email, '@')) = 2, trim(lower(email), ' '), NULL) AS email
    FROM {table}),
streets AS (
    SELECT record_id, string_agg(coalesce(standard, word), ' ' ORDER BY place) AS standard_street
    FROM (SELECT record_id, unnest(string_split(street, ' ')) AS word,
                 generate_subscripts(string_split(street, ' '), 1) AS place FROM folded)
    LEFT JOIN spellings ON kind = 'street' AND spelling = word GROUP BY ALL)
SELECT record_id, coalesce(standard, given_name) AS given_name, family_name,
       if(born > DATE '1900-01-01', born, NULL) AS birth_date, standard_street AS street, town, phone, email
FROM folded LEFT JOIN streets USING (record_id) LEFT JOIN spellings ON kind = 'given_name' AND spelling = given_name"""


NORMALIZE_RECORDS = normalize_records_sql("party_records")

PROFILE_MATCH_COLUMNS = f"""
SELECT linkage_id, party_id, attribute_name, sum(n)::BIGINT AS n_records,
       sum(if(value IS NULL, n, 0))::BIGINT AS n_null, count(value) AS n_distinct,
       first(value ORDER BY value IS NULL, n DESC, value) AS top_value,
       max(if(value IS NULL, 0, n)) AS top_count, max(length(value))::INT AS max_length
FROM (SELECT linkage_id, party_id, attribute_name, value, count(*) AS n
      FROM {unpivot_sql("party_records", ATTRIBUTES)} GROUP BY ALL)
GROUP BY ALL"""

DEDUPE_WITHIN_PARTY = f"""
SELECT record_id, min(other_id) AS duplicate_of, arg_min(score, other_id) AS matching_columns
FROM {matches(min_score=4)} WHERE party_id = other_party AND other_id < record_id GROUP BY ALL"""
