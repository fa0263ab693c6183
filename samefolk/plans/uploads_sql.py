"""Reference SQL for the upload jobs."""

from samefolk.plans.common_sql import parse_iso_date_sql
from samefolk.sources.tables import ATTRIBUTES

FILE_KEY_COLUMNS = "linkage_id, party_id, file_name"
_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'

SPLIT_LINES = f"""
lines AS (
    SELECT {FILE_KEY_COLUMNS}, line_no, regexp_extract(lower(file_name), '[.]([^.]*)$', 1) AS file_format,
           if(line_no = 0 AND starts_with(line_text, chr(65279)), line_text[2:], line_text) AS line
    FROM upload_lines),
split AS (
    SELECT *, if(regexp_full_match(line || ',', '(({_CSV_FIELD_PATTERN}),)+'),
                 [if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)
                  FOR f IN regexp_extract_all(line || ',', '({_CSV_FIELD_PATTERN}),', 1)], NULL) AS fields
    FROM lines WHERE replace(line, ' ', '') != ''),
headers AS (SELECT {FILE_KEY_COLUMNS}, [lower(f) FOR f IN fields] AS names FROM split WHERE line_no = 0)"""

CHECKED_FILES = f"""{SPLIT_LINES},
files AS (
    SELECT {FILE_KEY_COLUMNS}, n_lines, size_bytes,
           coalesce([c FOR c IN match_columns IF list_position(names, lower(c)) IS NULL], []) AS missing_columns,
           CASE WHEN size_bytes > 52428800 THEN 'too_large'
                WHEN NOT regexp_matches(lower(file_name), '[.](csv|json|xlsx|parquet|txt)$') THEN 'bad_extension'
                WHEN len(missing_columns) > 0 THEN 'missing_columns' ELSE 'ok' END AS verdict
    FROM (SELECT {FILE_KEY_COLUMNS}, count(*) AS n_lines, sum(strlen(line_text) + 1)::BIGINT AS size_bytes
          FROM upload_lines GROUP BY ALL)
    LEFT JOIN headers USING ({FILE_KEY_COLUMNS}) LEFT JOIN linkages USING (linkage_id))"""


def named_fields_sql(columns) -> str:
    return ", ".join(
        f"nullif(fields[list_position(names, '{c}')], '') AS {c}" for c in columns
    )


VALIDATE_UPLOADS = f"WITH {CHECKED_FILES} FROM files"

LINES_WITH_HEADERS = rf"""{SPLIT_LINES},
delimited AS (
    SELECT * REPLACE (if(file_format = 'txt', string_split(line, chr(9)), fields) AS fields)
    FROM split WHERE file_format IN ('csv', 'txt')),
objects AS MATERIALIZED (
    FROM lines WHERE file_format = 'json' AND json_valid(line) AND regexp_matches(line, '^\s*[{{]')),
named AS (
    SELECT {FILE_KEY_COLUMNS}, line_no, file_format, fields, names
    FROM delimited
    LEFT JOIN (SELECT {FILE_KEY_COLUMNS}, [lower(f) FOR f IN fields] AS names FROM delimited WHERE line_no = 0) USING ({FILE_KEY_COLUMNS})
    WHERE line_no > 0 AND fields IS NOT NULL
    UNION ALL
    SELECT {FILE_KEY_COLUMNS}, line_no, file_format, line ->> '$.*', [lower(k) FOR k IN json_keys(line)] FROM objects)"""

READ_MIXED_FORMAT_UPLOADS = f"""
WITH {LINES_WITH_HEADERS}
SELECT {FILE_KEY_COLUMNS}, line_no, file_format, {named_fields_sql(ATTRIBUTES[:6])} FROM named"""

LIST_REJECTED_LINES = rf"""
WITH {LINES_WITH_HEADERS},
judged AS (
    SELECT {FILE_KEY_COLUMNS}, line_no, n_fields, n_expected,
           CASE WHEN file_format NOT IN ('csv', 'txt', 'json') THEN 'unsupported_type'
                WHEN replace(line, ' ', '') = '' THEN 'blank'
                WHEN file_format = 'json' THEN if(is_object, NULL, 'bad_json')
                WHEN n_expected IS NULL THEN 'no_header' WHEN n_fields IS NULL THEN 'bad_quoting'
                WHEN n_fields < n_expected THEN 'too_few_fields'
                WHEN n_fields > n_expected THEN 'too_many_fields' END AS reason
    FROM lines
    LEFT JOIN (SELECT {FILE_KEY_COLUMNS}, line_no, true AS is_object FROM objects) USING ({FILE_KEY_COLUMNS}, line_no)
    LEFT JOIN (SELECT {FILE_KEY_COLUMNS}, line_no, len(fields)::INT AS n_fields FROM delimited) USING ({FILE_KEY_COLUMNS}, line_no)
    LEFT JOIN (SELECT {FILE_KEY_COLUMNS}, len(fields)::INT AS n_expected FROM delimited WHERE line_no = 0) USING ({FILE_KEY_COLUMNS})
    WHERE line_no != 0 OR file_format NOT IN ('csv', 'txt'))
SELECT {FILE_KEY_COLUMNS}, line_no, line_text, reason, if(reason LIKE 'too%', n_fields, NULL) AS n_fields,
       if(reason LIKE 'too%', n_expected, NULL) AS n_expected
FROM judged JOIN upload_lines USING ({FILE_KEY_COLUMNS}, line_no) WHERE reason IS NOT NULL"""

STANDARDIZE_UPLOAD_SCHEMAS = f"""
WITH {SPLIT_LINES},
renamed AS (
    SELECT {FILE_KEY_COLUMNS}, list(coalesce(standard, name) ORDER BY place) AS names
    FROM (SELECT {FILE_KEY_COLUMNS}, unnest(names) AS name, generate_subscripts(names, 1) AS place FROM headers)
    LEFT JOIN spellings ON kind = 'header' AND spelling = name GROUP BY ALL)
SELECT {FILE_KEY_COLUMNS}, line_no, {named_fields_sql(ATTRIBUTES)}
FROM split LEFT JOIN renamed USING ({FILE_KEY_COLUMNS})
WHERE file_format = 'csv' AND line_no > 0 AND fields IS NOT NULL"""

INFER_UPLOAD_TYPES = rf"""
WITH {SPLIT_LINES},
cells AS (
    SELECT {FILE_KEY_COLUMNS}, line_no, unnest(fields) AS v, generate_subscripts(fields, 1)::INT AS column_no
    FROM split WHERE file_format = 'csv'),
filled AS (SELECT *, regexp_full_match(v, '[+-]?\d+') AS whole FROM cells WHERE line_no > 0 AND v != '')
SELECT {FILE_KEY_COLUMNS}, column_no, column_name,
       CASE WHEN count(v) = 0 THEN 'string'
            WHEN bool_and(whole AND try_cast(v AS INT) IS NOT NULL) THEN 'int'
            WHEN bool_and(whole AND try_cast(v AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(v, '[+-]?(\d+[.]?\d*|[.]\d+)([eE][+-]?\d+)?')) THEN 'double'
            WHEN bool_and({parse_iso_date_sql("v")} IS NOT NULL) THEN 'date'
            WHEN bool_and(lower(v) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS inferred_type,
       count(v) AS n_values, count(*) FILTER (regexp_full_match(v, '0\d+')) AS n_leading_zero
FROM (SELECT {FILE_KEY_COLUMNS}, column_no, v AS column_name FROM cells WHERE line_no = 0)
LEFT JOIN filled USING ({FILE_KEY_COLUMNS}, column_no) GROUP BY {FILE_KEY_COLUMNS}, column_no, column_name"""

READ_HEADERLESS_DATASETS = """
SELECT dataset AS origin, nullif(entity_ref, '') AS id, nullif(given_name, '') AS a1,
       nullif(family_name, '') AS a2, nullif(birth_date, '') AS a3, nullif(street, '') AS a4,
       nullif(town, '') AS a5
FROM study_records"""
