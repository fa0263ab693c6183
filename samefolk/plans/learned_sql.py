"""Reference SQL for the learning jobs whose results can be reproduced exactly."""

from samefolk.plans.common_sql import study_pairs_sql, unpivot_sql
from samefolk.sources.tables import CORE_ATTRIBUTES

_ATTRIBUTE_POSITIONS = f"(SELECT unnest({list(CORE_ATTRIBUTES)}) AS attribute_name, unnest(range(1, 6)) AS i)"

SUPERVISED_MATCH_WEIGHTS = f"""
SELECT attribute_name,
       (coalesce(sum(n) FILTER (same AND agreement[i] = '1'), 0) + 1) / (coalesce(sum(n) FILTER (same), 0) + 2) AS m,
       (coalesce(sum(n) FILTER (NOT same AND agreement[i] = '1'), 0) + 1)
           / (coalesce(sum(n) FILTER (NOT same), 0) + 2) AS u,
       log2(m / u) AS agree_weight, log2((1 - m) / (1 - u)) AS disagree_weight
FROM {_ATTRIBUTE_POSITIONS}
LEFT JOIN (SELECT agreement, is_true IS TRUE AS same, count(*) AS n FROM {study_pairs_sql()} GROUP BY ALL) ON true
GROUP BY attribute_name"""


def _clamp_probability_sql(value: str) -> str:
    return f"least(greatest({value}, 1e-12), 1 - 1e-12)"


def _agreement_probabilities_sql(weight: str) -> str:
    probabilities = (
        f"sum(if(agreement[{i}] = '1', {weight}, 0)) / sum({weight})"
        for i in range(1, 6)
    )
    return f"[{', '.join(map(_clamp_probability_sql, probabilities))}]"


_LIKELIHOODS = """
    share * list_product([if(agreement[i] = '1', m[i], 1 - m[i]) FOR i IN range(1, 6)]) AS yes,
    (1 - share) * list_product([if(agreement[i] = '1', u[i], 1 - u[i]) FOR i IN range(1, 6)]) AS nay"""

_EM_FIT_CTES = f"""
WITH RECURSIVE patterns AS MATERIALIZED (SELECT agreement, count(*) AS n FROM {study_pairs_sql()} GROUP BY ALL),
fits AS (
    SELECT 0 AS step, 1e-3 AS share, [9e-1 FOR i IN range(5)] AS m, [1e-2 FOR i IN range(5)] AS u
    UNION ALL
    SELECT step + 1, {_clamp_probability_sql("sum(n * yes / (yes + nay)) / sum(n)")},
           {_agreement_probabilities_sql("n * yes / (yes + nay)")}, {_agreement_probabilities_sql("n * nay / (yes + nay)")}
    FROM (SELECT step, agreement, n, {_LIKELIHOODS} FROM fits, patterns WHERE step < 50) GROUP BY step),
fitted AS (FROM fits WHERE step = 50)"""

UNSUPERVISED_MATCH_WEIGHTS = f"""{_EM_FIT_CTES}
SELECT attribute_name, m[i] AS m, u[i] AS u, share AS match_share FROM fitted, {_ATTRIBUTE_POSITIONS}"""

PROBABILISTIC_LINKAGE = f"""{_EM_FIT_CTES},
chances AS MATERIALIZED (SELECT agreement, {_LIKELIHOODS}, yes / (yes + nay) AS probability FROM fitted, patterns)
SELECT left_id, right_id, probability, if(probability >= 0.99, 'match', 'review') AS decision
FROM {study_pairs_sql()} JOIN chances USING (agreement) WHERE probability >= 0.5"""

LEARN_SPELLING_VARIANTS = f"""
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY attribute_name, value) AS n
    FROM (SELECT DISTINCT attribute_name, entity_ref, trim(lower(value), ' ') AS value
          FROM {unpivot_sql("study_records", ("given_name", "family_name", "town"))} WHERE entity_ref IS NOT NULL)
    WHERE value != '')
SELECT attribute_name, a.value AS value_a, b.value AS value_b, count(*) AS n_entities,
       count(*) / min(least(a.n, b.n)) AS confidence
FROM held a JOIN held b USING (attribute_name, entity_ref) WHERE a.value < b.value
GROUP BY ALL HAVING count(*) > 1"""
