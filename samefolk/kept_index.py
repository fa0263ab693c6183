"""A persistent index over user tables that supports queries, probes and incremental updates."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from samefolk.operators import blocking, prepare, retrieval
from samefolk.runtime.frames import quoted, create_params_df
from samefolk.runtime.scratch import scratch_scope
from samefolk.sources import saved, updates, withdrawals
from samefolk.sources.probes import Probe
from samefolk.sources.saved_index import IndexLayout, SavedIndex
from samefolk.sources.store import MissingTable, Store, collect_partitions

# The index uses the same storage format as the built-in jobs, with a single linkage.
_LINKAGE_ID = 0
_MEMBERS_TABLE = "members"


def _with_linkage_id(records: DataFrame) -> DataFrame:
    return records.select(lit(_LINKAGE_ID).cast("long").alias("linkage_id"), "*")


def _select_party_ids(party: int, table: DataFrame, id_column: str) -> DataFrame:
    return prepare.tag_origin(table.selectExpr(f"{quoted(id_column)} AS id"), party)


def _build_linkage_table(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    schema = "linkage_id long, match_columns array<string>"
    return create_params_df(spark, [(_LINKAGE_ID, list(columns))], schema)


def _check_generated_ids_allowed(store: Store) -> None:
    if withdrawals.erased_records(store).exists():
        raise ValueError(
            "erased records are kept out by their ids, so tables need their own"
        )


def make_probe(
    table: DataFrame,
    columns: Sequence[str],
    salt: str,
    id_column: str,
    width: int = blocking.DEFAULT_WIDTH,
) -> Probe:
    """Reduce a table to its ids and salted key hashes, for ``KeptIndex.probe``."""
    records = _with_linkage_id(
        prepare.prepare_party_records({0: table}, columns, id_column)
    )
    layout = IndexLayout(prepare.positional_names(len(columns)), width)
    return Probe.of(
        records, layout, _build_linkage_table(table.sparkSession, columns), salt
    )


class KeptIndex:
    """An index written by ``BlockIndex.save``.

    Each update is a single commit and produces the same result as a full rebuild.
    """

    def __init__(self, store: Store) -> None:
        if store.note(_MEMBERS_TABLE) is None:
            raise MissingTable(
                f"no index of parties' tables has been saved in {store.root}"
            )
        self.store = store

    @classmethod
    def create(
        cls,
        store: Store,
        parties: Collection[int],
        records: DataFrame,
        columns: Sequence[str],
        layout: IndexLayout,
        salt: str | None = None,
        keep_types: bool = False,
        own_ids: bool = True,
    ) -> KeptIndex:
        """Index the parties' records, overwriting any existing index. Hashed if ``salt`` is set."""
        records = _with_linkage_id(records)
        linkages = _build_linkage_table(store.spark, columns)
        metadata = {"parties": list(parties), "keep_types": keep_types}
        if not own_ids:
            _check_generated_ids_allowed(store)
        with store.transaction():
            store.set_note(
                _MEMBERS_TABLE,
                metadata | {"with_own_ids": list(parties) if own_ids else []},
            )
            if salt is None:
                SavedIndex.build_with_snapshots(store, records, layout, linkages)
            else:
                store.forget(saved.SNAPSHOTS)
                SavedIndex.build(store, records, layout, linkages, salt)
        return cls(store)

    @property
    def parties(self) -> tuple[int, ...]:
        registered = self.store.note(_MEMBERS_TABLE)["parties"]
        withdrawn = withdrawals.withdrawn(self.store)
        return tuple(
            party for party in registered if (_LINKAGE_ID, party) not in withdrawn
        )

    @property
    def columns(self) -> list[str]:
        """The names of the match columns in the parties' source tables."""
        return SavedIndex(self.store).linkages.first()["match_columns"]

    @property
    def index(self) -> DataFrame:
        return saved.read_index(self.store).drop("linkage_id")

    @property
    def records(self) -> DataFrame | None:
        """The records of all parties, or ``None`` for a hashed index."""
        has_snapshots = self.store.has(saved.SNAPSHOTS)
        return (
            saved.read_records(self.store).drop("linkage_id") if has_snapshots else None
        )

    @property
    def blocks(self) -> DataFrame:
        """The index with one row per block."""
        return blocking.group_blocks(self.index)

    def linking(self, left: int, rights: Collection[int]) -> DataFrame:
        """Return the index rows for a linkage request. Most other rows are pruned at read time."""
        index = saved.read_for_request(self.store, _LINKAGE_ID, left, rights)
        return retrieval.filter_blocks(index, left, rights).drop("linkage_id")

    def probe(self, probe: Probe) -> DataFrame:
        """Find the best match per party in a hashed index for each ``make_probe`` record.

        Returns ``id, other_party, best_id, matching_columns``. The index is not modified.
        """
        return probe.against(self.store).drop("linkage_id")

    def add_party(
        self,
        party: int,
        table: DataFrame,
        id_column: str | None = None,
        salt: str | None = None,
    ) -> None:
        """Index a party's table, replacing its existing records. Other parties' ids are unchanged.

        A hashed index requires ``id_column`` and its ``salt``. A removed party is rejected.
        """
        metadata = self.store.note(_MEMBERS_TABLE)
        layout = IndexLayout.of(self.store)
        if (_LINKAGE_ID, party) in withdrawals.withdrawn(self.store):
            raise ValueError(
                f"party {party} has withdrawn; readmit it first if it has agreed anew"
            )
        if metadata["keep_types"]:
            raise ValueError(
                "types that were widened over all parties take a rebuild to add one"
            )
        if layout.salt_check and id_column is None:
            raise ValueError(
                "a hashed index keeps no records, so it needs the party's own ids"
            )
        if id_column is None:
            _check_generated_ids_allowed(self.store)
        with scratch_scope(self.store.spark), self.store.transaction():
            records = self._as_saved(
                prepare.prepare_party_records({party: table}, self.columns, id_column)
            )
            updates.replace_parties(self.store, [(_LINKAGE_ID, party)], records, salt)
            parties = list(dict.fromkeys([*metadata["parties"], party]))
            own_id_parties = [
                other for other in metadata.get("with_own_ids", ()) if other != party
            ]
            own_id_parties += [] if id_column is None else [party]
            self.store.set_note(
                _MEMBERS_TABLE,
                metadata | {"parties": parties, "with_own_ids": own_id_parties},
            )

    def update_party(
        self,
        party: int,
        id_column: str,
        changed: DataFrame | None = None,
        deleted: DataFrame | None = None,
        salt: str | None = None,
    ) -> DataFrame:
        """Upsert a party's ``changed`` rows and delete the rows whose ids are in ``deleted``.

        The party's other records are unchanged. See ``correct`` for the return value and cost.
        """
        records = changed and prepare.prepare_party_records(
            {party: changed}, self.columns, id_column
        )
        return self.correct(
            records, deleted and _select_party_ids(party, deleted, id_column), salt
        )

    def correct(
        self,
        records: DataFrame | None,
        deleted: DataFrame | None = None,
        salt: str | None = None,
    ) -> DataFrame:
        """Upsert and delete records across parties; return the added, changed and removed blocks.

        ``records`` holds complete records from ``prepare.prepare_party_records``, and ``deleted``
        has ``origin`` and ``id``. A record in both is deleted. Only changes to block membership
        are written, so a deleted record can be reinserted and its old values remain in the files.
        Use ``erase_records`` to remove one permanently. A hashed index requires its ``salt``.
        """
        if self.store.note(_MEMBERS_TABLE)["keep_types"]:
            raise ValueError(
                "types that were widened over all parties take a rebuild to update"
            )
        null_exprs = [
            f"string(NULL) AS {name}" for name in IndexLayout.of(self.store).columns
        ]
        empty_df = self.store.read(saved.INDEX, []).selectExpr(
            "origin", "id", *null_exprs
        )
        records = self._as_saved((records or empty_df).select(*empty_df.columns))
        deleted = self._as_saved((deleted or empty_df).select("origin", "id"))
        origins = records.select("origin").union(deleted.select("origin"))
        self._check_own_ids(
            {party for (party,) in collect_partitions(origins, ["origin"])}
        )
        updates.correct_records(self.store, records, deleted, salt)
        return self.store.read(updates.BLOCK_CHANGES).drop("linkage_id")

    def erase_records(
        self, party: int, id_column: str, ids_df: DataFrame
    ) -> withdrawals.Erasure:
        """Permanently erase a party's records with ids in ``ids_df`` and block their reinsertion.

        The result lists the files from earlier runs that still contain them.
        """
        self._check_own_ids({party})
        return updates.erase_records(
            self.store, self._as_saved(_select_party_ids(party, ids_df, id_column))
        )

    def remove_party(self, party: int) -> withdrawals.Erasure:
        """Permanently erase a party. The result lists earlier runs' files that still contain it."""
        if party not in self.store.note(_MEMBERS_TABLE)["parties"]:
            raise ValueError(f"party {party} is not in the index")
        return updates.erase_parties(self.store, [(_LINKAGE_ID, party)])

    def readmit(self, party: int) -> None:
        """Allow a removed party to be added again."""
        withdrawals.readmit(self.store, [(_LINKAGE_ID, party)])

    def _as_saved(self, records: DataFrame) -> DataFrame:
        schema = self.store.read(saved.INDEX, []).schema
        casts = {
            name: col(name).cast(schema[name].dataType) for name in ("origin", "id")
        }
        return _with_linkage_id(records).withColumns(casts)

    def _check_own_ids(self, parties: set[int]) -> None:
        metadata = self.store.note(_MEMBERS_TABLE)
        if unknown_parties := sorted(parties - set(metadata["parties"])):
            raise ValueError(f"parties {unknown_parties} are not in the index")
        if generated_id_parties := sorted(
            parties - set(metadata.get("with_own_ids", ()))
        ):
            raise ValueError(
                f"parties {generated_id_parties} gave no ids of their own to name records by"
            )
