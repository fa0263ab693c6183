import base64
import gzip
import hashlib
import io
import random

import pytest

from samefolk.llm import queries, warc
from samefolk.llm.warc_format import (
    CorruptRecordError,
    iter_gzip_members,
    pack_record,
    unpack_record,
)
from tests.llm.corpus import (
    generate_text,
    table,
    with_conflicting_columns,
    write_corpus,
)

PAGES = [
    (5, "http://example.org/a", "<p>é😀</p>"),
    (-2, "http://example.org/a b\r\nWARC-Type: injected", "<p>é😀</p>"),
    (3, None, None),
    (4, "", ""),
    (
        6,
        "http://example.org/ü",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00\x1f",
    ),
    (7, "http://example.org/long", generate_text(0, 300_000)),
    *[
        (100 + n, f"http://example.org/{n}", generate_text(max(n, 40), 200))
        for n in range(90)
    ],
]


def test_archived_pages_job_reports_written_records(spark, tmp_path):
    first_id_by_payload, expected = {}, []
    for page_id, _, html in sorted(PAGES):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append((page_id, len(payload), digest, *type_and_ref))
    actual = queries.archived_pages(spark, write_corpus(tmp_path, pages=PAGES))
    assert sorted(actual.collect()) == expected


def test_payloads_round_trip(spark, tmp_path):
    archive_dir = tmp_path / "my archives"
    rows = [*PAGES, PAGES[0], PAGES[1]]
    pages = with_conflicting_columns(
        table(spark, [*rows, (None, "http://example.org/", "no id")], "pages")
    )
    config = warc.ArchiveConfig(min_revisit_bytes=1, file_bytes=5000)
    files = warc.write_archives(pages, str(archive_dir), config).collect()
    assert len(files) > 6 and sum(file.n_records for file in files) == len(rows)
    assert sum(file.n_bytes for file in files) == sum(
        f.stat().st_size for f in archive_dir.iterdir()
    )

    records = warc.restore_payloads(
        warc.read_archives(warc.list_archives(spark, str(archive_dir)))
    )
    records = records.withColumn("page_id", warc.parse_page_id("record_id")).collect()
    expected = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    assert sorted((row.page_id, row.payload) for row in records) == sorted(expected)
    by_id = {row.page_id: row for row in records}
    assert [by_id[n].record_type for n in (-2, 3, 4, 5)] == ["response"] * 3 + [
        "revisit"
    ]
    assert by_id[-2].url == "http://example.org/a%20b%0D%0AWARC-Type:%20injected"
    for row in records:
        member = (archive_dir / row.path.rpartition("/")[2]).read_bytes()[row.offset :][
            : row.length
        ]
        assert row.record_id.encode() in gzip.decompress(member)
    with pytest.raises(FileExistsError):
        warc.write_archives(pages, str(archive_dir))


def test_reports_corrupt_records_and_reads_valid_ones(spark, tmp_path):
    # These synthetic test records are intentionally corrupted.
    noise = random.Random(0).randbytes(50_000)
    valid = pack_record({"WARC-Type": "resource"}, b"some text" + noise, 6)
    bad_digest = gzip.compress(
        gzip.decompress(valid).replace(b"some text", b"same text")
    )
    bad_length = gzip.compress(gzip.decompress(valid).replace(b"some text", b"text"))
    bit_flipped = valid[:900] + bytes([valid[900] ^ 1]) + valid[901:]
    parts = [
        valid,
        bad_digest,
        bad_length,
        bit_flipped,
        valid,
        b"litter",
        gzip.compress(b"?"),
    ]
    parts += [valid, valid[:-9]]
    (tmp_path / "damaged.warc.gz").write_bytes(b"".join(parts))

    records = sorted(
        warc.read_archives(warc.list_archives(spark, str(tmp_path))).collect()
    )
    assert [row.length for row in records] == list(map(len, parts))
    assert [row.error is None for row in records] == [part == valid for part in parts]
    assert {row.payload for row in records} == {None, b"some text" + noise}


def test_parses_records_from_other_writers():
    def build_record(digest):
        header = f"WARC/1.0\r\nwarc-type: response\r\nWARC-Payload-Digest:\r\n sha256:{digest}\r\n"
        header += "Content-Type: application/http; msgtype=response\r\nContent-Length: 021\r\n\r\n"
        return f"{header}HTTP/1.0 200 OK\r\n\r\nhi\r\n\r\n".encode()

    content = build_record(hashlib.sha256(b"hi").hexdigest())
    ((_, _, decompressed),) = iter_gzip_members(io.BytesIO(gzip.compress(content)))
    assert unpack_record(decompressed)[2] == b"hi"
    with pytest.raises(CorruptRecordError, match="payload-digest"):
        unpack_record(build_record("0" * 64))


def test_write_fails_fast_on_hadoop_only_filesystem(spark, tmp_path):
    mount_key = "fs.viewfs.mounttable.trial.link./archives"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    with pytest.raises(ValueError, match="can't reach viewfs:"):
        warc.write_archives(table(spark, [], "pages"), "viewfs://trial/archives/new")
