"""Streaming jobs that maintain records, the blocking index and clusters from a change feed.

All jobs tolerate out-of-order changes, and none drops late data.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from samefolk.operators.blocking import (
    BLOCK,
    DEFAULT_WIDTH,
    drop_singleton_blocks,
    add_blocking_keys,
    size_blocks,
)
from samefolk.operators.components import connected_components
from samefolk.operators.maintenance import get_latest_changes
from samefolk.runtime.frames import union_all
from samefolk.runtime.scratch import materialize, run_concurrently
from samefolk.runtime.skew import shuffle_join, with_group_aggregates
from samefolk.sources import withdrawals
from samefolk.sources.keyed_tables import KeyedTable, LookupTable
from samefolk.sources.store import Partition, Store
from samefolk.sources.tables import CORE_ATTRIBUTES, LINKAGE_KEY, to_record_columns
from samefolk.streaming.job import StreamJob

_BLOCK_KEY = (*LINKAGE_KEY, *BLOCK)


class CurrentRecords(StreamJob):
    """Upserts the latest change for each record into ``records``.

    Deletes are retained as tombstones so that an older change cannot restore the record.
    """

    feed = "record_changes"

    def __init__(self, store: Store) -> None:
        super().__init__(store)
        self._records = self.table(KeyedTable, "records", ["id"])
        self.table(LookupTable, withdrawals.REFUSED_CHANGES, ["change_id"])

    def admit(self, stream: DataFrame) -> DataFrame:
        return to_record_columns(stream).drop("arrived_at")

    def process(self, batch: DataFrame) -> None:
        batch = withdrawals.filter_admitted_changes(self.store, batch)
        self._records.upsert(get_latest_changes(batch, self._known(batch)))

    def withdraw(self, parties: Collection[Partition]) -> withdrawals.Erasure:
        """Erase the given ``(linkage_id, origin)`` parties and reject their future changes.

        Stop the stream first. Landed files belong to the feed and are neither deleted nor listed.
        """
        if parties := set(parties) - set(withdrawals.withdrawn(self.store)):
            with self.store.transaction():
                withdrawals.register_withdrawals(self.store, parties, self.records())
                self._erase_withdrawn()
        return withdrawals.finish_erasure(self.store)

    def _erase_withdrawn(self) -> None:
        self._records.rewrite(withdrawals.admitted(self.store, self._records.read()))

    def _known(self, changes: DataFrame) -> DataFrame | None:
        return self._records.read(changes) if self._records.exists() else None

    def records(self) -> DataFrame:
        """Return the current records, excluding tombstones."""
        return self._records.read().filter("NOT deleted")

    def result(self) -> DataFrame:
        return self.records()


class CurrentIndex(CurrentRecords):
    """Maintains the records and their blocking ``index``, rewriting only affected blocks.

    The stored table includes singleton blocks because a later record may match them.
    """

    def __init__(self, store: Store, width: int = DEFAULT_WIDTH) -> None:
        super().__init__(store)
        self._width = width
        self._index = self.table(KeyedTable, "index", _BLOCK_KEY)

    def process(self, batch: DataFrame) -> None:
        batch = withdrawals.filter_admitted_changes(self.store, batch)
        existing = self._known(batch)
        latest = materialize(get_latest_changes(batch, existing))
        members, affected_keys = self._keys(latest), None
        if existing is not None:
            superseded = self._keys(existing.join(latest, "id", "left_semi"))
            affected_keys = materialize(
                members.union(superseded).select(*_BLOCK_KEY).distinct()
            )
            unchanged = self._index.read(affected_keys).join(latest, "id", "left_anti")
            members = materialize(members.union(unchanged.select(*members.columns)))
        run_concurrently(
            self.spark,
            lambda: self._records.upsert(latest),
            lambda: self._index.upsert(
                size_blocks(members, LINKAGE_KEY), cleared=affected_keys
            ),
        )

    def _erase_withdrawn(self) -> None:
        super()._erase_withdrawn()
        self._index.rewrite(size_blocks(self._keys(self._records.read()), LINKAGE_KEY))

    def _keys(self, changes: DataFrame) -> DataFrame:
        keyed = add_blocking_keys(
            changes.filter("NOT deleted"), CORE_ATTRIBUTES, self._width
        )
        return keyed.select(*_BLOCK_KEY, "origin", "id")

    def result(self) -> DataFrame:
        return drop_singleton_blocks(self._index.read())


class IncrementalClusters(StreamJob):
    """Maintains each record's entity in ``clusters``, matching on current and historical values.

    ``anchors`` stores one representative record per blocking key. Each batch is linked to these
    anchors, and only the affected clusters are merged and rewritten. ``members`` maps a cluster to
    its records. A cluster merged into another leaves stale rows there, but its id is never looked
    up again.
    """

    feed = "record_changes"

    def __init__(self, store: Store, min_score: int = DEFAULT_WIDTH) -> None:
        super().__init__(store)
        self._min_score = min_score
        self._clusters = self.table(KeyedTable, "clusters", ["id"])
        self._members = self.table(LookupTable, "members", ["cluster_id"])
        self._anchors = self.table(LookupTable, "anchors", _BLOCK_KEY)

    def admit(self, stream: DataFrame) -> DataFrame:
        return to_record_columns(stream.filter("NOT deleted")).select(
            *LINKAGE_KEY, "id", *CORE_ATTRIBUTES
        )

    def _links(self, batch: DataFrame) -> DataFrame:
        """Return edges from batch records to their keys' anchors, saving anchors for new keys."""
        keyed = add_blocking_keys(batch, CORE_ATTRIBUTES, self._min_score)
        member_dfs = [keyed.selectExpr(*_BLOCK_KEY, "id", "false AS old").distinct()]
        if self._anchors.exists():
            member_dfs.append(
                materialize(self._anchors.read(keyed)).withColumn("old", lit(True))
            )
        members = with_group_aggregates(
            union_all(member_dfs), _BLOCK_KEY, anchor=F.min("id"), seen=F.max("old")
        )
        members = materialize(members.filter("id != anchor OR NOT seen"))
        self._anchors.add(
            members.filter("id = anchor").select(*_BLOCK_KEY, "id").distinct()
        )
        return members.filter("id != anchor").select("id", "anchor")

    def process(self, batch: DataFrame) -> None:
        edges = self._links(batch).union(batch.select("id", "id"))
        if not self._clusters.exists():
            self._place(connected_components(edges))
            return
        existing_assignments = materialize(
            self._clusters.read(edges.selectExpr("explode(array(id, anchor)) AS id"))
        )
        components = connected_components(edges.union(existing_assignments))
        batch_assignments = shuffle_join(
            components, batch.select("id"), ["id"], "left_semi"
        )
        new_assignments = shuffle_join(
            batch_assignments, existing_assignments, ["id"], "left_anti"
        )
        id_mapping = components.filter("id != component").toDF(
            "cluster_id", "component"
        )
        existing_cluster_ids = existing_assignments.select("cluster_id").distinct()
        id_mapping = materialize(
            shuffle_join(id_mapping, existing_cluster_ids, ["cluster_id"])
        )
        reassigned = shuffle_join(
            self._members.sought(id_mapping), id_mapping, ["cluster_id"]
        )
        self._place(new_assignments.union(reassigned.select("id", "component")))

    def _place(self, records: DataFrame) -> None:
        assignments = materialize(records.toDF("id", "cluster_id"))
        run_concurrently(
            self.spark,
            lambda: self._clusters.upsert(assignments),
            lambda: self._members.add(assignments),
        )

    def result(self) -> DataFrame:
        return self._clusters.read()
