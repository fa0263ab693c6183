"""SQL fragments shared by the jobs' reference queries.

The queries use the DuckDB dialect and are used to validate job output on small datasets. They
implement the definitions by brute force, comparing every pair, and are not meant to scale.
"""

from itertools import combinations

from samefolk.sources.tables import ATTRIBUTES, CORE_ATTRIBUTES

CORE_COLUMNS_SQL = ", ".join(CORE_ATTRIBUTES)
ALL_COLUMNS_SQL = ", ".join(ATTRIBUTES)
POSITIONAL_COLUMNS = ("c1", "c2", "c3", "c4", "c5")


def score(columns=CORE_ATTRIBUTES) -> str:
    """Return SQL that counts the equal columns of rows ``a`` and ``b``."""
    return "(" + " + ".join(f"if(a.{c} = b.{c}, 1, 0)" for c in columns) + ")"


def ratio(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)::DOUBLE"


def quality(tp: str, n_predicted: str, n_actual: str) -> str:
    precision = ratio(tp, n_predicted)
    recall = ratio(tp, n_actual)
    f1_score = ratio(f"2 * {precision} * {recall}", f"{precision} + {recall}")
    return f'{precision} AS "precision", {recall} AS recall, {f1_score} AS f1_score'


def soundex_sql(text: str) -> str:
    letters = f"regexp_replace(regexp_replace({text}[2:], '[HWhw]', '', 'g'), '[^A-Za-z]', 'A', 'g')"
    digits = f"translate(upper({text}[1] || {letters}), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', '01230120022455012623010202')"
    collapsed = rf"regexp_replace({digits}, '(1)1+|(2)2+|(3)3+|(4)4+|(5)5+|(6)6+', '\1\2\3\4\5\6', 'g')"
    code = f"upper({text}[1]) || rpad(replace(substr({collapsed}, 2), '0', ''), 3, '0')"
    return f"if(regexp_matches({text}, '^[A-Za-z]'), {code}, {text})"


def parse_iso_date_sql(text: str) -> str:
    is_iso_format = (
        rf"regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') AND {text} >= '0001'"
    )
    return f"if({is_iso_format}, try_cast({text} AS DATE), NULL)"


def expand_passes_sql(table: str, columns=CORE_ATTRIBUTES) -> str:
    """Repeat each row per three-column blocking pass, adding ``pass_id`` and ``v1`` to ``v3``."""
    return (
        "("
        + " UNION ALL ".join(
            f"SELECT *, {i} AS pass_id, {a} AS v1, {b} AS v2, {c} AS v3 FROM {table}"
            for i, (a, b, c) in enumerate(combinations(columns, 3))
        )
        + ")"
    )


def non_null_passes_sql(table: str, columns=CORE_ATTRIBUTES) -> str:
    """Like ``expand_passes_sql``, but drop rows with a null in any of the pass's columns."""
    return f"(FROM {expand_passes_sql(table, columns)} WHERE v1 IS NOT NULL AND v2 IS NOT NULL AND v3 IS NOT NULL)"


def unpivot_sql(table: str, columns) -> str:
    """Unpivot ``columns`` into ``attribute_name`` and ``value``, keeping the original columns."""
    selects = (
        f"SELECT *, '{c}' AS attribute_name, {c} AS value FROM {table}" for c in columns
    )
    return "(" + " UNION ALL ".join(selects) + ")"


def matches(
    table: str = "party_records", min_score: int = 3, columns=CORE_ATTRIBUTES
) -> str:
    """Select all ordered pairs of matching records within the same linkage."""
    return f"""(
        SELECT a.linkage_id, a.record_id, a.party_id, b.record_id AS other_id,
               b.party_id AS other_party, {score(columns)} AS score
        FROM {table} a JOIN {table} b ON a.linkage_id = b.linkage_id
        WHERE a.record_id != b.record_id AND {score(columns)} >= {min_score})"""


def connected_components_sql(nodes: str, edges: str) -> str:
    """Label each ``record_id`` in ``nodes`` with the ``cluster_id`` of its connected component.

    ``edges`` must contain each (``record_id``, ``other_id``) edge in both directions.
    """
    return f"""(
        WITH RECURSIVE links AS MATERIALIZED (SELECT DISTINCT record_id, other_id FROM {edges}),
        reach AS (
            SELECT record_id, record_id AS start FROM {nodes}
            UNION
            SELECT other_id, start FROM reach JOIN links USING (record_id) WHERE start < other_id)
        SELECT record_id, min(start) AS cluster_id FROM reach GROUP BY ALL)"""


def clusters(table: str = "party_records", min_score: int = 3) -> str:
    return connected_components_sql(table, matches(table, min_score))


def study_pairs_sql(table: str = "study_records", right: str = "!= 1") -> str:
    """Cross join dataset 1 with the datasets that satisfy the ``right`` condition."""
    agreement = " || ".join(f"if(a.{c} = b.{c}, '1', '0')" for c in CORE_ATTRIBUTES)
    return f"""(
        SELECT a.record_id AS left_id, b.record_id AS right_id, b.dataset AS right_origin,
               a.entity_ref = b.entity_ref AS is_true, {score()} AS score, {agreement} AS agreement
        FROM {table} a, {table} b WHERE a.dataset = 1 AND b.dataset {right})"""


def best(pairs: str, min_score: int = 3) -> str:
    """Select the highest-scoring pair for each right record."""
    return f"""(FROM {pairs} WHERE score >= {min_score}
                QUALIFY row_number() OVER (PARTITION BY right_id ORDER BY score DESC, left_id) = 1)"""


def match_values_sql(table: str) -> str:
    """Select records from linkages with five match columns, aliasing those as ``c1`` to ``c5``."""
    position_template = f"list_position({list(ATTRIBUTES)}, match_columns[{{}}])"
    values = ", ".join(
        f"[{ALL_COLUMNS_SQL}][{position_template.format(i)}] AS c{i}"
        for i in range(1, 6)
    )
    return f"""(SELECT record_id, linkage_id, party_id, {values}
                FROM {table} JOIN linkages USING (linkage_id) WHERE len(match_columns) = 5)"""


PHONETIC_RECORDS = f"""(SELECT record_id, dataset, entity_ref, {", ".join(f"{soundex_sql(c)} AS {c}" for c in CORE_ATTRIBUTES)}
              FROM study_records)"""

MATCH_VALUES = match_values_sql("party_records")

NAMED_PARTIES = """(
    SELECT DISTINCT request_id, linkage_id, left_party, party_id AS right_party
    FROM match_requests JOIN request_parties USING (request_id) WHERE party_id != left_party)"""


def latest_changes_sql(changes: str = "record_changes") -> str:
    return f"""(FROM {changes}
        QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY changed_at DESC, change_id DESC) = 1)"""


def apply_changes_sql(
    records: str = "party_records", changes: str = "record_changes"
) -> str:
    return f"""(
        SELECT record_id, linkage_id, party_id, {ALL_COLUMNS_SQL}, NULL::BIGINT AS last_change_id
        FROM {records} ANTI JOIN {changes} USING (record_id)
        UNION ALL
        SELECT record_id, linkage_id, party_id, {ALL_COLUMNS_SQL}, change_id
        FROM {latest_changes_sql(changes)} WHERE NOT deleted)"""


LATEST_CHANGES = latest_changes_sql()

CHANGED_RECORDS = apply_changes_sql()
