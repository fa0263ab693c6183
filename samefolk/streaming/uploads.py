"""Streaming ingestion of uploaded files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from samefolk.runtime.frames import sum_metrics
from samefolk.runtime.scratch import run_concurrently
from samefolk.sources import uploads
from samefolk.sources.tables import ATTRIBUTES
from samefolk.streaming.job import StreamJob

_PARTY_KEY = ("linkage_id", "party_id")


class UploadIngestion(StreamJob):
    """Appends CSV uploads to each party's ``records`` and tracks per-party metrics in ``account``.

    All lines of an upload must arrive in the same micro-batch. Lines with invalid quoting are
    quarantined in ``malformed_lines``.
    """

    feed = "upload_lines"

    def process(self, batch: DataFrame) -> None:
        parsed_lines = uploads.parse_csv_lines(uploads.filter_by_format(batch, "csv"))
        data_lines = parsed_lines.filter("line_no > 0")
        records = uploads.read_by_header(
            parsed_lines, uploads.extract_headers(parsed_lines), ATTRIBUTES
        )
        run_concurrently(
            self.spark,
            partial(self.store.append, "records", records, _PARTY_KEY),
            partial(
                self.store.append,
                "malformed_lines",
                uploads.malformed_lines(data_lines),
            ),
            partial(
                self.store.replace, "account", self._new_account(batch, data_lines)
            ),
        )

    def _new_account(self, batch: DataFrame, data_lines: DataFrame) -> DataFrame:
        files = batch.select(*uploads.FILE_KEY).distinct()
        counts = [
            files.withColumn("is_read", uploads.file_format() == "csv").selectExpr(
                *_PARTY_KEY, "int(is_read) AS n_files", "int(NOT is_read) AS n_refused"
            ),
            data_lines.selectExpr(
                *_PARTY_KEY,
                "int(fields IS NOT NULL) AS n_records",
                "int(fields IS NULL) AS n_malformed",
            ),
        ]
        previous_counts = [self.result()] if self.store.has("account") else []
        return sum_metrics([*counts, *previous_counts], _PARTY_KEY)

    def result(self) -> DataFrame:
        return self.store.read("account")
