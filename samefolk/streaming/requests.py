"""Streaming job that serves match requests."""

from __future__ import annotations

from pyspark.sql import DataFrame

from samefolk.operators.retrieval import (
    select_requested_members,
    get_unvalidated_requests,
)
from samefolk.runtime.frames import sum_metrics
from samefolk.sources import saved
from samefolk.sources.saved_index import IndexLayout, SavedIndex
from samefolk.sources.store import Store, collect_partitions
from samefolk.sources.tables import CORE_ATTRIBUTES, LINKAGE_KEY
from samefolk.streaming.job import StreamJob


class RequestService(StreamJob):
    """Writes each request's matched records using an index persisted before the stream starts.

    ``answers`` holds per-request counts of matched records for the requester and requested parties.
    """

    feed = "match_requests"

    def __init__(
        self, store: Store, stored_records: DataFrame, request_parties: DataFrame
    ) -> None:
        super().__init__(store)
        self._request_parties = request_parties
        if not store.has(saved.INDEX):
            SavedIndex.build(store, stored_records, IndexLayout(CORE_ATTRIBUTES))

    def process(self, batch: DataFrame) -> None:
        request_keys = collect_partitions(batch, ["request_id", "linkage_id"])
        index = saved.read_index(
            self.store, {linkage_id for _, linkage_id in request_keys}
        )
        members = select_requested_members(
            index, get_unvalidated_requests(batch, self._request_parties), LINKAGE_KEY
        )
        matches = saved.write_matches(
            self.store,
            members.selectExpr(
                "request_id", "origin AS party_id", "id AS record_id", "party_role"
            ),
            [request_id for request_id, _ in request_keys],
            asked=request_keys,
        )
        counts = matches.selectExpr(
            "request_id",
            "int(party_role = 'left') AS n_left",
            "int(party_role = 'right') AS n_right",
        )
        self.store.append(
            "answers", sum_metrics([batch.select("request_id"), counts], ["request_id"])
        )

    def result(self) -> DataFrame:
        return self.store.read("answers")
