"""Every input line is classified as a header, record or reject. Malformed lines are synthetic."""

from samefolk import Store, read_checked, resolve_files
from samefolk.cli import main
from samefolk.plans import uploads
from tests.support.tables import to_multiset, read_rows

FILES = {
    "one/people.CSV": [
        "\N{BYTE ORDER MARK}Name,town",
        "Ann,Ely",
        "",
        "Bo",
        "Cy,Rye,",
        '"Di,Rye',
        '"E ""x""",',
        "Name,town",
    ],
    "two/people.CSV": ['"name,town', "Fay,Ely", "  "],
    "two/a+b 1.txt": ["town\tname", 'Ely\t"Gus', "Ely"],
    "two/people.json": [
        '{"NAME": "Hal", "town": 1.50}',
        '{"name": "Ida"',
        '{"name": 01}',
        "[]",
    ],
    "two/people.xls": ["name"],
}


def write(folder, files):
    for name, lines in files.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_text("\r\n".join(lines) + "\r\n", encoding="utf-8")


def collect_with_relative_paths(df, folder):
    return sorted((row[0].partition(f"{folder}/")[2], *row[1:]) for row in df.collect())


def test_read_checked_splits_records_and_rejects_for_all_formats(spark, tmp_path):
    write(tmp_path, FILES)
    result = read_checked(spark, f"{tmp_path}/*", ["name", "Town"])
    assert collect_with_relative_paths(result.records, tmp_path) == [
        ("one/people.CSV", 1, "Ann", "Ely"),
        ("one/people.CSV", 6, 'E "x"', None),
        ("one/people.CSV", 7, "Name", "town"),
        ("two/a+b 1.txt", 1, '"Gus', "Ely"),
        ("two/people.json", 0, "Hal", "1.50"),
    ]
    assert collect_with_relative_paths(result.rejects, tmp_path) == [
        ("one/people.CSV", 2, "", "blank", None, None),
        ("one/people.CSV", 3, "Bo", "too_few_fields", 1, 2),
        ("one/people.CSV", 4, "Cy,Rye,", "too_many_fields", 3, 2),
        ("one/people.CSV", 5, '"Di,Rye', "bad_quoting", None, None),
        ("two/a+b 1.txt", 2, "Ely", "too_few_fields", 1, 2),
        ("two/people.CSV", 1, "Fay,Ely", "no_header", None, None),
        ("two/people.CSV", 2, "  ", "blank", None, None),
        ("two/people.json", 1, '{"name": "Ida"', "bad_json", None, None),
        ("two/people.json", 2, '{"name": 01}', "bad_json", None, None),
        ("two/people.json", 3, "[]", "bad_json", None, None),
        ("two/people.xls", 0, "name", "unsupported_type", None, None),
    ]
    assert collect_with_relative_paths(result.report, tmp_path)[0] == (
        "one/people.CSV",
        8,
        1,
        3,
        4,
    )


def test_cli_check_validates_headerless_files(spark, tmp_path):
    write(
        tmp_path, {"set.dat": ["1,a,b,c,d,e", "2,a,b", '3,"a,b",,,,', "4,a,b,c,d,e,f"]}
    )
    main(["check", f"{tmp_path}/set.dat", "--output", f"{tmp_path}/out"])
    store = Store(spark, f"{tmp_path}/out")
    assert to_multiset(store.read("records").select("id", "a1")) == to_multiset(
        [("1", "a"), ("3", "a,b")]
    )
    assert to_multiset(
        store.read("rejects").select("line_no", "n_fields")
    ) == to_multiset([(1, 3), (3, 7)])


def test_strict_mode_rejects_truncated_lines(spark, tmp_path):
    write(
        tmp_path, {"left.csv": ["1,a,b,c,d,e"], "right.csv": ["1,a,b,c,d,x", "2,a,b,c"]}
    )
    paths = f"{tmp_path}/left.csv", [f"{tmp_path}/right.csv"], f"{tmp_path}/out"
    assert resolve_files(spark, *paths, strict=True).records.count() == 2
    assert Store(spark, paths[2]).read("rejects").first().line_text == "2,a,b,c"


def test_reads_multiline_values(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'name,note,town\nAnn,"two\nlines",Ely\nBo,cut\nCy,x,y,z\n'
    )
    result = read_checked(spark, f"{tmp_path}/a.csv", ["name", "note"], multi_line=True)
    assert collect_with_relative_paths(result.records, tmp_path) == [
        ("a.csv", "Ann", "two\nlines")
    ]
    assert to_multiset(result.rejects.select("line_text")) == to_multiset(
        [("Bo,cut",), ("Cy,x,y,z",)]
    )


def test_line_counts_reconcile_for_every_upload(spark, awkward_dir, tmp_path):
    rejects = uploads.list_rejected_lines(spark, awkward_dir, str(tmp_path)).collect()
    store = Store(spark, str(tmp_path))
    report = store.read("report").collect()
    records = store.read("records").collect()
    line_counts = to_multiset(
        list(row.values())[:3] for row in read_rows(awkward_dir, "upload_lines")
    )
    assert {
        row[:3]: row.n_headers + row.n_records + row.n_rejects for row in report
    } == line_counts
    for rows, count_column in [(rejects, "n_rejects"), (records, "n_records")]:
        assert to_multiset(row[:3] for row in rows) == {
            r[:3]: r[count_column] for r in report if r[count_column]
        }
