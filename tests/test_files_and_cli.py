"""Tests for the file readers and the CLI. All test data is synthetic."""

import pytest

from samefolk import Store, read_csv, read_dataset
from samefolk.cli import get_jobs, main
from samefolk.sources.files import read_upload_lines
from tests.support import parties
from tests.support.tables import to_multiset

RECORD_BY_FORMAT = {
    "a.CSV": 'name,code\n"Ann ""A"", Lee",00123\n',
    "b.txt": 'name\tcode\nAnn "A", Lee\t00123\n',
    "c.Json": '{"name": "Ann \\"A\\", Lee", "code": "00123"}\n',
}


def write_text_file(folder, name, text):
    (folder / name).write_text(text)
    return str(folder / name)


@pytest.mark.parametrize("name", RECORD_BY_FORMAT)
def test_infers_format_from_extension(spark, tmp_path, name):
    df = read_dataset(spark, write_text_file(tmp_path, name, RECORD_BY_FORMAT[name]))
    assert to_multiset(df.select("name", "code")) == to_multiset(
        [('Ann "A", Lee', "00123")]
    )


def test_rejects_unsupported_extension(spark):
    with pytest.raises(ValueError):
        read_dataset(spark, "members.xlsx")


def test_type_inference_strips_leading_zeros(spark, tmp_path):
    assert (
        read_csv(
            spark,
            write_text_file(tmp_path, "a.csv", RECORD_BY_FORMAT["a.CSV"]),
            infer_types=True,
        )
        .first()
        .code
        == 123
    )


def test_header_only_file_returns_no_rows(spark, tmp_path):
    df = read_csv(spark, write_text_file(tmp_path, "a.csv", "name,code\n"))
    assert (df.columns, df.count()) == (["name", "code"], 0)


def test_preserves_line_numbers_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    file_names = {1: "big a+b.csv", 2: "small.csv"}
    lines = {1: [f"line {i}" if i % 7 else "" for i in range(400)], 2: ["only"]}
    paths = {
        party: write_text_file(tmp_path, name, "\n".join(lines[party]) + "\n")
        for party, name in file_names.items()
    }
    expected = [
        (9, party, name, *line)
        for party, name in file_names.items()
        for line in enumerate(lines[party])
    ]
    assert to_multiset(read_upload_lines(session, 9, paths)) == to_multiset(expected)


def write_party_files(folder, start_column, header):
    """Write one CSV file per sample party, with the columns from ``start_column`` onward."""
    rows = [line.split(",") for line in parties.SPELLINGS.split()]
    lines_by_party = {
        party: [",".join(row[start_column:]) for row in rows if row[0] == party]
        for party in "123"
    }
    return {
        party: write_text_file(folder, f"{party}.csv", "\n".join(header + lines))
        for party, lines in lines_by_party.items()
    }


def test_index_and_request(spark, tmp_path):
    paths = write_party_files(tmp_path, 3, [",".join(parties.COLUMNS)])
    index_path = str(tmp_path / "index")
    result_path = str(tmp_path / "result")
    party_args = [f"--party={party}={path}" for party, path in paths.items()]
    main(["index", *party_args, "--columns", *parties.COLUMNS, "--output", index_path])
    main(
        [
            "request",
            "--index",
            index_path,
            "--left",
            "1",
            "--right",
            "2",
            "--result",
            result_path,
        ]
    )
    assert to_multiset(spark.read.parquet(result_path).select("origin")) == {
        (1,): 3,
        (2,): 3,
    }


def test_resolve_headerless_files(spark, tmp_path):
    left_path, *right_paths = write_party_files(tmp_path, 2, []).values()
    main(
        [
            "resolve",
            "--left",
            left_path,
            "--right",
            *right_paths,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    store = Store(spark, str(tmp_path / "out"))
    assert store.read("metrics").first().f1_score == 1
    assert (store.read("records").count(), store.read("buckets").count()) == (18, 5)


def test_run_passes_settings_to_job(spark, awkward_dir, tmp_path):
    result_path = str(tmp_path / "result")
    main(
        [
            "run",
            "assign_best",
            "--data",
            awkward_dir,
            "--set",
            "threshold=1",
            "--result",
            result_path,
        ]
    )
    assert set(
        to_multiset(spark.read.parquet(result_path).select("matching_columns"))
    ) == {(5,)}


@pytest.mark.parametrize(
    "arguments",
    [
        ["nothing"],
        ["hot_blocks", "--set", "n=3"],
        ["assign_best", "--set", "threshold=2"],
    ],
)
def test_run_rejects_invalid_arguments(spark, awkward_dir, arguments, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["run", *arguments, "--data", awkward_dir])
    assert "samefolk: " in capsys.readouterr().err


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(get_jobs())
    assert all(description.endswith(".") for description in descriptions.values())
