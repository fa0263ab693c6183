"""Tombstones for withdrawn parties and erased records, and checks for physical deletion.

Tombstones are written in the commit that erases the data. Every later write checks them, so
neither a replayed delivery nor a rebuild can restore a party or a record.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from samefolk.runtime.frames import quoted, create_params_df, union_all
from samefolk.sources.keyed_tables import LookupTable
from samefolk.sources.store import Partition, Store, partition_filter
from samefolk.sources.tables import PARTY_KEY

TO_ERASE = "to_erase"
REFUSED_CHANGES = "refused_changes"
ERASED_RECORDS = "erased_records"
# These tables contain no record values or blocking keys, so old versions are safe to retain.
_ERASURE_EXEMPT_TABLES = (
    *(TO_ERASE, REFUSED_CHANGES, ERASED_RECORDS),
    *("linkage_status", "request_status", "match_columns"),
)
_WITHDRAWN_KEY = "withdrawn"
_ERASED_RECORD_KEY = (*PARTY_KEY, "erased_id")


class UnfinishedErasure(RuntimeError):
    """Raised when the tables are up to date but superseded ``paths`` remain in storage."""

    def __init__(self, paths: Sequence[str]) -> None:
        super().__init__(
            f"{len(paths)} replaced folders of earlier runs remain, such as {paths[0]}; "
            "remove them, and run this again"
        )
        self.paths = paths


@dataclass(frozen=True)
class Erasure:
    """The result of deleting superseded data. ``left_behind`` lists the folders that remain."""

    left_behind: tuple[str, ...]

    @property
    def is_finished(self) -> bool:
        return not self.left_behind

    def check(self) -> None:
        """Raise ``UnfinishedErasure`` if any superseded folders remain."""
        if self.left_behind:
            raise UnfinishedErasure(self.left_behind)


def leftovers(store: Store, spared: Collection[str] = ()) -> tuple[str, ...]:
    """Delete superseded folders written by this run, and return those written by other runs.

    Storage is listed directly, so uncommitted output from interrupted runs is included. The library
    never deletes data written by an earlier run; that is left to the storage administrator.
    """
    table_names = [
        name
        for name in store.written_names
        if name not in (*_ERASURE_EXEMPT_TABLES, *spared)
    ]
    return tuple(path for name in table_names for path in store.erase_replaced(name))


def finish_erasure(store: Store, spared: Collection[str] = ()) -> Erasure:
    """Run ``leftovers``, save the remaining paths to the ``to_erase`` table, and return them."""
    paths = leftovers(store, spared)
    if paths or store.has(TO_ERASE):
        store.replace(
            TO_ERASE, create_params_df(store.spark, zip(paths), "path string")
        )
    return Erasure(paths)


def withdrawn(store: Store) -> dict[Partition, int]:
    """Map each withdrawn ``(linkage_id, origin)`` to its number of erased records."""
    entries = (store.note(_WITHDRAWN_KEY) or {}).get("parties", ())
    return {(linkage_id, origin): n_erased for linkage_id, origin, n_erased in entries}


def _save_withdrawals(store: Store, erased_counts: Mapping[Partition, int]) -> None:
    store.set_note(
        _WITHDRAWN_KEY,
        {"parties": sorted([*party, n] for party, n in erased_counts.items())},
    )


def register_withdrawals(
    store: Store, parties: Collection[Partition], records: DataFrame
) -> None:
    """Mark parties as withdrawn, with record counts. Callers must erase them in the same commit."""
    count_rows = (
        records.filter(partition_filter(PARTY_KEY, parties))
        .groupBy(*PARTY_KEY)
        .count()
        .collect()
    )
    erased_counts = dict.fromkeys(parties, 0) | {
        (linkage_id, origin): n for linkage_id, origin, n in count_rows
    }
    _save_withdrawals(store, erased_counts | withdrawn(store))


def readmit(store: Store, parties: Collection[Partition]) -> None:
    """Allow parties that have renewed consent to deliver again. Erased data is not restored."""
    _save_withdrawals(
        store,
        {party: n for party, n in withdrawn(store).items() if party not in parties},
    )


def erased_records(store: Store) -> LookupTable:
    """Return the tombstone table of individually erased records. Ids are stored as strings."""
    return LookupTable(store, ERASED_RECORDS, _ERASED_RECORD_KEY)


def _with_erased_id(df: DataFrame) -> DataFrame:
    return df.withColumn("erased_id", df["id"].cast("string"))


def _join_erased(df: DataFrame, erased_df: DataFrame, how: str) -> DataFrame:
    return (
        _with_erased_id(df)
        .join(erased_df, list(_ERASED_RECORD_KEY), how)
        .select(*map(quoted, df.columns))
    )


def register_erased_records(store: Store, records: DataFrame) -> None:
    """Tombstone records by linkage, origin and id. Callers must erase them in the same commit."""
    erased_records(store).add(
        _with_erased_id(records).select(*_ERASED_RECORD_KEY), records.count()
    )


def admitted(store: Store, df: DataFrame, is_batch: bool = False) -> DataFrame:
    """Filter out rows that belong to withdrawn parties or erased records.

    If ``is_batch`` is set, only the ids in ``df`` are looked up in the tombstone table.
    """
    if parties := withdrawn(store):
        df = df.filter(~partition_filter(PARTY_KEY, parties))
    if (erased_table := erased_records(store)).exists():
        df = _join_erased(
            df,
            erased_table.read(_with_erased_id(df) if is_batch else None),
            "left_anti",
        )
    return df


def refused_changes(store: Store) -> LookupTable:
    """Return the table of rejected changes, with their ``change_id``, linkage and origin."""
    return LookupTable(store, REFUSED_CHANGES, ["change_id"])


def filter_admitted_changes(store: Store, changes: DataFrame) -> DataFrame:
    """Return the ``admitted`` changes, and log each rejected one once, even if it is redelivered."""
    refused_dfs = []
    if parties := withdrawn(store):
        refused_dfs.append(changes.filter(partition_filter(PARTY_KEY, parties)))
        changes = changes.filter(~partition_filter(PARTY_KEY, parties))
    if erased_records(store).exists():
        erased_df = erased_records(store).read(_with_erased_id(changes))
        refused_dfs.append(_join_erased(changes, erased_df, "left_semi"))
        changes = _join_erased(changes, erased_df, "left_anti")
    if refused_dfs:
        refused_table = refused_changes(store)
        refused_df = union_all(refused_dfs).select("change_id", *PARTY_KEY).distinct()
        if refused_table.exists():
            refused_df = refused_df.join(
                refused_table.read(refused_df), "change_id", "left_anti"
            )
        refused_table.add(refused_df)
    return changes
