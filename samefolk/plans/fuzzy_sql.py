"""Reference SQL for the fuzzy matching jobs that have exact results."""

from samefolk.functions.parts import FIELD_PART_PATTERNS
from samefolk.plans.common_sql import parse_iso_date_sql, score
from samefolk.sources.tables import CORE_ATTRIBUTES


def _within_one_edit_sql(a: str, b: str) -> str:
    """Build an expression that is 1 if ``a`` and ``b`` are at most one edit apart, otherwise 0.

    DuckDB's ``levenshtein`` counts bytes, so it is only a prefilter for the character-level check.
    """
    edit_checks = f"""[{a}[:i - 1] = {b}[:i - 1] AND ({a}[i + 1:] IN ({b}[i + 1:], {b}[i:]) OR {a}[i:] = {b}[i + 1:])
                 FOR i IN range(1, length({a}) + 2)]"""
    return f"""CASE WHEN {a} = {b} THEN 1 WHEN abs(length({a}) - length({b})) > 1 THEN 0
                    WHEN levenshtein({a}, {b}) <= 4 THEN list_bool_or({edit_checks})::INT ELSE 0 END"""


# Prefilter: a single edit preserves the first or last character unless the value is very short.
_FIRST_OR_LAST_CHAR_SCORE = " + ".join(
    f"if(a.{c}[1] = b.{c}[1] OR a.{c}[-1] = b.{c}[-1] OR length(a.{c}) < 2, 1, 0)"
    for c in CORE_ATTRIBUTES
)

TYPO_TOLERANT_JOIN = f"""
WITH lowered AS (
    SELECT record_id, dataset, {", ".join(f"lower({c}) AS {c}" for c in CORE_ATTRIBUTES)} FROM study_records),
likely AS MATERIALIZED (
    SELECT a, b FROM lowered a, lowered b WHERE a.dataset = 1 AND b.dataset != 1 AND {_FIRST_OR_LAST_CHAR_SCORE} >= 4)
SELECT a.record_id AS left_id, b.record_id AS right_id,
       {" + ".join(_within_one_edit_sql(f"a.{c}", f"b.{c}") for c in CORE_ATTRIBUTES)} AS close_columns,
       {score()} AS equal_columns
FROM likely WHERE close_columns >= 4"""

SWAPPED_NAME_MATCHES = f"""
SELECT a.record_id AS left_id, b.record_id AS right_id, {score()} AS plain_score,
       {score(CORE_ATTRIBUTES[2:])} + if(a.given_name = b.family_name, 1, 0)
           + if(a.family_name = b.given_name, 1, 0) AS swapped_score
FROM study_records a, study_records b
WHERE a.dataset = 1 AND b.dataset != 1 AND swapped_score >= 3 AND swapped_score > plain_score"""

SORTED_NEIGHBOURHOOD_PAIRS = f"""
WITH placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY linkage_id ORDER BY lower(family_name), lower(given_name), birth_date, record_id) AS place
    FROM party_records WHERE family_name IS NOT NULL)
SELECT a.record_id AS first_id, b.record_id AS second_id, (b.place - a.place)::INT AS places_apart,
       {score()} AS matching_columns
FROM placed a JOIN placed b USING (linkage_id)
WHERE places_apart BETWEEN 1 AND 4 AND a.party_id != b.party_id"""


def _edit_distance_sql(column: str) -> str:
    """Build a character-level edit distance by mapping each distinct character to one byte."""
    alphabet = f"list_sort(list_distinct(string_split(a.{column} || b.{column}, '')))"
    ascii_range = "array_to_string([chr(i::INT) FOR i IN range(1, 128)], '')"
    ascii_values = [
        f"translate({side}.{column}, array_to_string({alphabet}, ''), {ascii_range})"
        for side in "ab"
    ]
    return f"levenshtein({', '.join(ascii_values)})::INT"


LISTED_PAIRS = "reviewed_pairs JOIN party_records a ON a.record_id = left_id JOIN party_records b ON b.record_id = right_id"

SCORE_LISTED_PAIRS = f"""
SELECT review_id, {score()} AS matching_columns, {score()} / 5 AS similarity,
       {_edit_distance_sql("given_name")} AS given_distance, {_edit_distance_sql("family_name")} AS family_distance,
       {_edit_distance_sql("street")} AS street_distance,
       abs({parse_iso_date_sql("a.birth_date")} - {parse_iso_date_sql("b.birth_date")})::INT AS days_apart
FROM {LISTED_PAIRS}"""

_FIELD_PART_COLUMNS = ", ".join(
    f"nullif(regexp_extract(lower({attribute}), '{pattern}', 1), '') AS {name}"
    for name, (attribute, pattern) in FIELD_PART_PATTERNS.items()
)

MATCH_ON_FIELD_PARTS = f"""
WITH parts AS MATERIALIZED (
    SELECT linkage_id, party_id, record_id, party_id = created_by AS is_founder, {_FIELD_PART_COLUMNS}
    FROM party_records JOIN linkages USING (linkage_id))
SELECT linkage_id, a.record_id AS left_id, b.record_id AS right_id, b.party_id AS right_origin,
       {score(FIELD_PART_PATTERNS)} AS matching_parts,
       {" || ".join(f"if(a.{name} = b.{name}, '1', '0')" for name in FIELD_PART_PATTERNS)} AS agreement
FROM parts a JOIN parts b USING (linkage_id)
WHERE a.is_founder AND NOT b.is_founder AND matching_parts >= 12"""
