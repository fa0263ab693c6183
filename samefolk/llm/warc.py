"""Write web pages to WARC archives and read archives into a DataFrame.

Each task writes its own archives. Each archive is read sequentially by a single task, which buffers
only a few records at a time. Folders can be on any file system accessible to both Spark and
PyArrow, such as HDFS, S3 or a shared mount.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_extract, sha1, unhex, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from samefolk.llm.frames import anti_join_with_prefilter
from samefolk.llm.hashing import slice_batches
from samefolk.llm.warc_format import (
    CorruptRecordError,
    base32,
    iter_gzip_members,
    labelled_digest,
    pack_record,
    unpack_record,
)
from samefolk.runtime import folders
from samefolk.runtime.scratch import materialize
from samefolk.runtime.skew import lookup_join

MAX_READ_TASKS = 100_000

_BUFFER_BYTES = 4 << 20
_RECORD_ID_TEMPLATE = "<urn:crawl:{crawl}:page:{page_id}>"
# Profile URI that the WARC spec defines for revisits with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
_HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "url": "warc-target-uri",
    "date": "warc-date",
    "payload_digest": "warc-payload-digest",
}


@dataclass(frozen=True)
class ArchiveConfig:
    """Settings for writing WARC archives.

    ``crawl`` makes record ids unique across archives, and ``date`` is the crawl timestamp.
    Payloads of at least ``min_revisit_bytes`` are deduplicated. The writer rolls over to a new file
    once the current one reaches ``file_bytes``. ``level`` is the gzip compression level.
    """

    crawl: str = "default"
    date: str = "1970-01-01T00:00:00Z"
    min_revisit_bytes: int = 0
    file_bytes: int = 1 << 30
    level: int = 1


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow file system and a path within it."""
    if path.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), re.sub("^file:/*", "/", path)
    return pyarrow.fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), "/:@"))


def _check_path_accessible(path: str) -> None:
    """Fail fast if tasks will not be able to open the path with PyArrow."""
    try:
        file_system, location = _resolve_filesystem(path)
        file_system.get_file_info(location)
    except (OSError, pa.ArrowException) as error:
        raise ValueError(
            f"archives are opened by PyArrow, which can't reach {path}; "
            "it knows neither Hadoop's own file systems nor the session's credentials"
        ) from error


def _build_gzip_member(page: dict, archiving: ArchiveConfig) -> bytes:
    format_record_id = partial(_RECORD_ID_TEMPLATE.format, crawl=archiving.crawl)
    url = re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"] or "about:blank"
    )
    is_revisit = page["first"] is not None
    payload = page["payload"] or b""
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": format_record_id(page_id=page["page_id"]),
        "WARC-Date": archiving.date,
        "WARC-Target-URI": url,
        "Content-Type": "application/http;msgtype=response",
    }
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = format_record_id(page_id=page["first"])
        headers["WARC-Payload-Digest"] = f"sha1:{base32(page['sha1'])}"
    else:
        headers["WARC-Payload-Digest"] = labelled_digest(payload)
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {page['n_bytes']}\r\n\r\n"
    )
    return pack_record(headers, http_headers.encode() + payload, archiving.level)


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, archiving: ArchiveConfig
) -> Iterator[pa.RecordBatch]:
    """Write a partition's archives, renaming each from a temporary path once it is complete.

    Retries are idempotent: a rerun task writes the same files.
    """
    pages = (
        page
        for batch in slice_batches(batches, "payload")
        for page in batch.to_pylist()
    )
    members = (_build_gzip_member(page, archiving) for page in pages)
    file_system, location = _resolve_filesystem(folder)
    for file_index, first_member in enumerate(members):
        name = f"part-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
        temp_path = f"{location}/.draft-{uuid.uuid4().hex}"
        n_records = 0
        n_bytes = 0
        file_system.create_dir(location)
        with file_system.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
            for member in chain([first_member], members):
                n_records, n_bytes = n_records + 1, n_bytes + stream.write(member)
                if n_bytes >= archiving.file_bytes:
                    break
        file_system.move(temp_path, f"{location}/{name}")
        row = {"path": f"{folder}/{name}", "n_records": n_records, "n_bytes": n_bytes}
        yield pa.RecordBatch.from_pylist([row])


def write_archives(
    pages: DataFrame, folder: str, archiving: ArchiveConfig = ArchiveConfig()
) -> DataFrame:
    """Write one WARC record per ``page_id, url, html`` row to a new folder.

    Returns ``path, n_records, n_bytes`` for each file written. Among pages with identical payloads,
    the one with the smallest id becomes a response record. The others become header-only revisit
    records that refer to it.

    Null html is treated as empty, and html is never truncated, even if it exceeds the target file
    size. A null or empty url becomes ``about:blank``, and spaces and control characters in urls are
    percent-encoded. Rows with a null id are dropped, and duplicate rows produce duplicate records.
    Other columns are ignored. Empty input produces no files.
    """
    folder = folders.qualify_path(pages.sparkSession, folder)
    _check_path_accessible(folder)
    if folders.exists(pages.sparkSession, folder):
        raise FileExistsError(f"{folder} exists already")
    rows = pages.where("page_id IS NOT NULL")
    rows = rows.selectExpr("page_id", "url", "binary(coalesce(html, '')) AS payload")
    # SHA-1 collisions can be crafted, so duplicate payloads must also match on a second hash.
    rows = rows.withColumns(
        {"n_bytes": F.length("payload"), "hash": xxhash64("payload")}
    )
    digests = rows.where(col("n_bytes") >= archiving.min_revisit_bytes)
    digests = materialize(
        digests.withColumn("sha1", unhex(sha1("payload"))).drop("payload")
    )

    id_bounds = F.min("page_id").alias("first"), F.max("page_id").alias("last")
    originals = (
        digests.groupBy("sha1", "hash")
        .agg(*id_bounds)
        .where("first < last")
        .drop("last")
    )
    revisits = materialize(
        lookup_join(digests, originals, ["sha1", "hash"]).where("page_id != first")
    )
    responses = anti_join_with_prefilter(rows, revisits, ["page_id", "hash"])

    records = responses.unionByName(revisits, allowMissingColumns=True)
    records = records.sortWithinPartitions("page_id", "hash", "url").drop("hash")
    write_partition = partial(_write_files, folder=folder, archiving=archiving)
    return materialize(
        records.mapInArrow(write_partition, "path string, n_records long, n_bytes long")
    )


def _parse_record(content: bytes | CorruptRecordError) -> dict:
    if isinstance(content, CorruptRecordError):
        return {"error": str(content)}
    try:
        headers, http_headers, payload = unpack_record(content)
    except CorruptRecordError as error:
        return {"error": str(error)}
    row = {column: headers.get(name) for column, name in _HEADER_COLUMNS.items()}
    if row["record_type"] != "revisit":
        return {**row, "payload": payload, "payload_bytes": len(payload)}
    length_match = re.fullmatch("[0-9]{1,18}", http_headers.get("content-length", ""))
    return {**row, "payload_bytes": length_match and int(length_match[0])}


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        file_system, location = _resolve_filesystem(path)
        with io.BufferedReader(
            file_system.open_input_file(location), _BUFFER_BYTES
        ) as stream:
            for offset, length, content in iter_gzip_members(stream):
                rows.append(
                    dict(
                        _parse_record(content), path=path, offset=offset, length=length
                    )
                )
                n_bytes += length + len(rows[-1].get("payload", b""))
                if n_bytes >= _BUFFER_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.warc.gz`` file under a folder."""
    _check_path_accessible(folders.qualify_path(spark, folder))
    options = {"pathGlobFilter": "*.warc.gz", "recursiveFileLookup": "true"}
    return spark.read.load(folder, "binaryFile", **options).select("path")


def read_archives(files: DataFrame) -> DataFrame:
    """Read the archives listed in the ``path`` column of ``files``, returning one row per record.

    Each row has the record's location (``path, offset, length``), its headers (``record_type,
    record_id, refers_to, url, date, payload_digest``), its verified ``payload`` and the size in
    ``payload_bytes``. A revisit has a null payload and takes its size from the HTTP Content-Length.
    A corrupt record has only its location and an ``error``, and subsequent records are still read.
    Paths are deduplicated, and null paths are ignored.
    """
    paths = files.select("path").dropna().distinct()
    paths = paths.repartition(min(max(paths.count(), 1), MAX_READ_TASKS))
    return paths.mapInArrow(_read_files, from_arrow_schema(_RECORD_SCHEMA))


def restore_payloads(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload from the record it refers to, or null if that is missing."""
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = records.where(~is_revisit)
    payloads = originals.selectExpr("record_id AS refers_to", "payload").dropDuplicates(
        ["refers_to"]
    )
    revisits = records.where(is_revisit).drop("payload")
    return originals.unionByName(lookup_join(revisits, payloads, ["refers_to"], "left"))


def parse_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a ``write_archives`` record id, or null for any other format."""
    return regexp_extract(record_id, r":page:(-?[0-9]+)>$", 1).try_cast("long")
