"""Tests against hand-computed results, independent of any SQL. All personal data is synthetic."""

from datetime import date, timedelta

import pytest

import samefolk
from samefolk.plans import clusters, domains, resolution, uploads
from tests.support.awkward import START
from tests.support.tables import to_multiset, write_tables

SPELLINGS = [
    ("given_name", "liz", "elizabeth"),
    ("street", "st", "street"),
    ("header", "surname", "family_name"),
]


def lines(files):
    return [
        (1, *file_key, *line)
        for file_key, texts in files.items()
        for line in enumerate(texts)
    ]


def test_json_numbers_preserve_original_text(spark, tmp_path):
    json_lines = [
        '{"birth_date": 19800101.0, "postcode":12345678901234567890.5, "town": 1e400}',
        r'{"given_name": "7 \"of\" 9\\", "street": [1.50,"2"], "town": -0, "postcode": true}',
        '{"postcode": 007}',
        '{12: "key"}',
    ]
    data_dir = write_tables(tmp_path, upload_lines=lines({(2, "a.json"): json_lines}))
    records = uploads.read_mixed_format_uploads(spark, data_dir)
    assert [row[3:] for row in sorted(records.collect())] == [
        (0, "json", None, None, "19800101.0", None, "1e400", "12345678901234567890.5"),
        (1, "json", '7 "of" 9\\', None, None, '[1.50,"2"]', "-0", "true"),
    ]


def test_infers_upload_column_types(spark, tmp_path):
    csv_lines = ["a,b,c,d,e", "007,3000000000,1.5,2024-02-29,true", "8,1,2,,no"]
    data_dir = write_tables(tmp_path, upload_lines=lines({(2, "a.csv"): csv_lines}))
    assert [
        row[4:] for row in sorted(uploads.infer_upload_types(spark, data_dir).collect())
    ] == [
        ("a", "int", 2, 1),
        ("b", "bigint", 2, 0),
        ("c", "double", 2, 0),
        ("d", "date", 1, 0),
        ("e", "string", 2, 0),
    ]


def test_builds_master_records(spark, tmp_path):
    next_day = START + timedelta(days=1)
    records = [
        (1, 1, 1, *"abcd", "old", "1", "", None, None, START),
        (2, 1, 2, *"abcd", "new", "1", "5", None, None, next_day),
        (3, 1, 3, *"abcd", None, "2", "", None, None, next_day),
        (4, 2, 1, *"abcd"),
    ]
    master_records = clusters.golden_records(
        spark, write_tables(tmp_path, party_records=records)
    )
    assert sorted(master_records.collect()) == [
        (1, 1, 3, *"abcd", "new", "1", "5", None),
        (4, 2, 1, *"abcd", *[None] * 4),
    ]


def test_rule_cascade_uses_highest_priority_match(spark, tmp_path):
    records = [
        (1, 1, 1, "Ann", "Lee", "1980", None, None, None, "12-3", " A@x"),
        (2, 1, 2, "Bo", "LEE", None, None, None, None, "123", "none"),
        (3, 1, 2, None, None, None, None, None, None, None, "a@X"),
        (4, 1, 3, "ann", "lee ", "1980", None, None, None, None, "none"),
        (5, 2, 2, "Ann", "Lee", "1980"),
    ]
    matches = domains.rule_cascade_match(
        spark, write_tables(tmp_path, party_records=records)
    )
    assert sorted(matches.collect()) == [
        (1, "email", 3, 1),
        (2, "phone", 1, 1),
        (3, "email", 1, 1),
        (4, "name_birth", 1, 1),
        (5, None, None, 0),
    ]


def test_watchlist_screening_deduplicates_aliases(spark, tmp_path):
    watchlist = [
        (7, "ANN", "Lee", "1980", None, "Ely", ["Kim", "lee", None, "kim"], START)
    ]
    records = [
        (1, 1, 1, "Ann", "Kim", "1980"),
        (2, 1, 1, "Ann", "Lee", "1980", None, "ely"),
        (3, 1, 1, "Ann", "Kim", None, None, " Ely"),
    ]
    data_dir = write_tables(tmp_path, party_records=records, watchlist=watchlist)
    hits = domains.screen_watchlist(spark, data_dir)
    assert to_multiset(hits) == to_multiset([(1, 7, 3, True), (2, 7, 4, False)])


def test_links_citations(spark, tmp_path):
    citations = [
        (1, "a", "On linking many records", ["A. Lee", "B Kim"], None, 2000),
        (
            2,
            "b",
            "RECORDS: on linking, many more",
            ["Ann LEE", "Kim", None],
            None,
            2001,
        ),
        (3, "c", "On linking many records", ["Lee"], None, 2002),
        (4, "c", "On linking many records", ["Wu"], None, None),
    ]
    links = domains.link_citations(spark, write_tables(tmp_path, citations=citations))
    assert to_multiset(links) == to_multiset([(1, 2, 0.8, 2), (2, 3, 0.8, 1)])


STUDY = [
    (1, "A", "Ann", "Lee", "1980", "1 Oak", "Ely"),
    (1, None, "Bo", "Kim", "1990", "2 Elm", "Rye"),
    (1, "B", "Bo", "Kim", "1990", "2 Elm", "Rye"),
    *[(2, "A", "Anne", "Lee", "1980", "9 Ash", "Ely")] * 2,
    (3, "B", "Bo", "Kim", "1990", None, None),
    (3, None, "Cy", None, None, None, None),
]


def test_resolves_rows_without_ids(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, study_records=[(n, *row) for n, row in enumerate(STUDY)]
    )
    rows = resolution.resolve_without_ids(
        spark, data_dir, str(tmp_path / "out")
    ).collect()
    expected = [
        *[(None, None, 0)] * 3,
        *[("A", 4, 1)] * 2,
        (None, 3, 2),
        (None, None, 0),
    ]
    assert to_multiset((*r[1:8], *r[9:]) for r in rows) == to_multiset(
        (*a, *b) for a, b in zip(STUDY, expected)
    )
    rows_by_id = {row.row_id: row for row in rows}
    assert len(rows_by_id) == len(STUDY)
    assert all(rows_by_id[row.bucket_id][4:6] == row[4:6] for row in rows if row.n_tied)
    buckets_df = samefolk.Store(spark, str(tmp_path / "out")).read("buckets")
    assert {row.bucket_id for row in buckets_df.collect()} == {
        row.bucket_id for row in rows
    } - {None}


def test_api_generates_ids_when_enabled(spark):
    schema = "ref string, a string, b string, c string, d string, e string"
    left_df, *right_dfs = (
        spark.createDataFrame([row[1:] for row in STUDY if row[0] == n], schema)
        for n in (1, 2, 3)
    )
    result = samefolk.resolve_entities(left_df, right_dfs, generate_ids=True)
    assert (
        result.records.select("id").distinct().count(),
        result.assignments.count(),
    ) == (7, 3)
    presets = samefolk.compare_presets(left_df, right_dfs[:1], generate_ids=True)
    assert to_multiset(presets.select("tp", "fp", "fn")) == {(2, 0, 0): 3}
