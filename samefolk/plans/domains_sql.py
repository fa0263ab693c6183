"""Reference SQL for the domain-specific jobs."""

from samefolk.plans.common_sql import connected_components_sql, score
from samefolk.plans.domains import PRODUCT_ATTRIBUTES
from samefolk.sources.tables import CORE_ATTRIBUTES

RULE_CASCADE_MATCH = f"""
WITH cleaned AS (
    SELECT record_id, linkage_id, party_id, nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone,
           {", ".join(f"nullif(trim(lower({c}), ' '), '') AS {c}" for c in (*CORE_ATTRIBUTES, "email"))}
    FROM party_records),
met AS (
    SELECT a.record_id, b.record_id AS partner,
           CASE WHEN a.email = b.email AND contains(a.email, '@') THEN 1
                WHEN {score(("phone", "family_name"))} = 2 THEN 2
                WHEN {score(("given_name", "family_name", "birth_date"))} = 3 THEN 3
                WHEN {score(("given_name", "family_name", "street", "town"))} = 4 THEN 4 END AS strength
    FROM cleaned a JOIN cleaned b USING (linkage_id) WHERE a.party_id != b.party_id AND strength IS NOT NULL
    QUALIFY strength = min(strength) OVER (PARTITION BY a.record_id))
SELECT record_id, ['email', 'phone', 'name_birth', 'name_address'][strength] AS rule_name,
       min(partner) AS partner_id, count(partner) AS n_partners
FROM party_records LEFT JOIN met USING (record_id) GROUP BY ALL"""

_FAMILY_NAME_MATCHES = "coalesce(lower(a.family_name) = lower(b.family_name), false)"
_ALIAS_MATCHES = "coalesce(list_contains(b.lower_aliases, lower(a.family_name)), false)"
WATCHLIST = (
    "(SELECT *, [lower(name) FOR name IN aliases] AS lower_aliases FROM watchlist)"
)
WATCHLIST_SCORE = f"({_FAMILY_NAME_MATCHES} OR {_ALIAS_MATCHES})::INT + " + " + ".join(
    f"if(lower(a.{c}) = lower(b.{c}), 1, 0)"
    for c in CORE_ATTRIBUTES
    if c != "family_name"
)

SCREEN_WATCHLIST = f"""
SELECT record_id, entry_id, {WATCHLIST_SCORE} AS matching_columns, {_ALIAS_MATCHES} AND NOT {_FAMILY_NAME_MATCHES} AS by_alias
FROM party_records a, {WATCHLIST} b WHERE matching_columns >= 3"""

DEDUPE_PRODUCT_CATALOG = f"""
WITH priced AS (SELECT * REPLACE (if(isnan(p_retailprice), NULL, p_retailprice) AS p_retailprice) FROM part),
pairs AS (
    SELECT a.p_partkey, b.p_partkey AS other, {score(PRODUCT_ATTRIBUTES)} AS score
    FROM priced a, priced b WHERE a.p_partkey != b.p_partkey AND score >= 3)
SELECT p_partkey, count(other) AS n_matches, first(other ORDER BY score DESC, other) AS best_partkey,
       max(score) AS matching_columns
FROM part LEFT JOIN pairs USING (p_partkey) GROUP BY ALL"""

_WORD_PATTERN = r"'[\p{L}\p{Nd}]+'"

LINK_CITATIONS = f"""
WITH entries AS (
    SELECT citation_id, provider, pub_year, list_distinct(regexp_extract_all(lower(title), {_WORD_PATTERN})) AS words,
           unnest(list_distinct([regexp_extract_all(lower(name), {_WORD_PATTERN})[-1] FOR name IN authors])) AS surname
    FROM citations)
SELECT a.citation_id AS left_id, b.citation_id AS right_id,
       len(list_intersect(a.words, b.words)) / len(list_distinct(a.words || b.words)) AS title_similarity,
       count(*)::INT AS shared_surnames
FROM entries a JOIN entries b USING (surname)
WHERE left_id < right_id AND a.provider != b.provider AND len(a.words) > 0 AND title_similarity >= 0.8
      AND coalesce(abs(a.pub_year - b.pub_year), 0) <= 1
GROUP BY ALL"""

AUTHOR_CLUSTERS = f"""
WITH mentions AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY citation_id, name_key) AS record_id
    FROM (SELECT DISTINCT citation_id, words[1][1] || ' ' || words[-1] AS name_key
          FROM (SELECT citation_id, regexp_extract_all(lower(unnest(authors)), {_WORD_PATTERN}) AS words FROM citations)
          WHERE len(words) > 0)),
coauthored AS (
    SELECT a.record_id, b.record_id AS other_id FROM mentions a JOIN mentions b USING (name_key)
    QUALIFY count(*) OVER (PARTITION BY a.citation_id, b.citation_id) > 1)
SELECT citation_id, name_key, min(citation_id) OVER person AS first_citation, count(*) OVER person AS n_mentions
FROM mentions JOIN {connected_components_sql("mentions", "coauthored")} USING (record_id)
WINDOW person AS (PARTITION BY cluster_id)"""
