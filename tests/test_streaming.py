"""Streaming results do not depend on input order or on where a query is interrupted."""

import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from samefolk import Store
from samefolk.operators.blocking import list_blocks
from samefolk.plans import streams_sql
from samefolk.streaming.current import CurrentIndex
from samefolk.streaming.uploads import UploadIngestion
from tests.support.awkward import START
from tests.support.tables import to_multiset, read_rows, sql_multiset, write_rows


def test_streaming_index_survives_compaction(spark, awkward_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("samefolk.sources.store.MERGE_FACTOR", 2)
    monkeypatch.setattr("samefolk.sources.sorted_files.BUCKET_ROWS", 100)
    changes = [tuple(row.values()) for row in read_rows(awkward_dir, "record_changes")]
    for part in range(3):
        write_rows(
            tmp_path / "in" / f"{part}.parquet", "record_changes", changes[part::3]
        )
    job = CurrentIndex(Store(spark, str(tmp_path / "out")))
    query = job.start(str(tmp_path / "in"), max_files=1, processingTime="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.store.last_batch == 2
    expected = sql_multiset(awkward_dir, streams_sql.STREAM_BLOCK_INDEX)
    assert to_multiset(list_blocks(job.result(), ["linkage_id"])) == expected


class FailsBeforeCommit(UploadIngestion):
    def process(self, batch):
        super().process(batch)
        raise RuntimeError("power cut")


class FailsAfterCommit(UploadIngestion):
    def write_batch(self, batch, batch_id):
        super().write_batch(batch, batch_id)
        raise RuntimeError("power cut")


@pytest.mark.parametrize("stopping", [FailsBeforeCommit, FailsAfterCommit])
def test_restarted_stream_ingests_each_file_exactly_once(
    spark, awkward_dir, tmp_path, stopping
):
    landing_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    lines = [tuple(row.values()) for row in read_rows(awkward_dir, "upload_lines")]
    write_rows(
        landing_dir / "first.parquet",
        "upload_lines",
        [line for line in lines if line[2] == "a.csv"],
    )
    with pytest.raises(StreamingQueryException, match="power cut"):
        stopping(Store(spark, output_dir)).drain(str(landing_dir))

    write_rows(
        landing_dir / "second.parquet",
        "upload_lines",
        [line for line in lines if line[2] != "a.csv"],
    )
    job = UploadIngestion(Store(spark, output_dir))
    summary = job.drain(str(landing_dir)).collect()
    assert to_multiset(summary) == sql_multiset(
        awkward_dir, streams_sql.STREAM_INGEST_UPLOADS
    )
    assert job.store.read("records").count() == sum(row.n_records for row in summary)
    assert job.store.read("malformed_lines").count() == sum(
        row.n_malformed for row in summary
    )


def make_change(change_id, party_id, event_hour, arrival_hour):
    timestamps = (START + timedelta(hours=hour) for hour in (event_hour, arrival_hour))
    return (change_id, change_id, 1, party_id, False, *"abcdefgh", *timestamps)
