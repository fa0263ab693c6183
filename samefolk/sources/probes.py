"""Probes: a party's ids and hashed keys, matched against an index without being added to it."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from samefolk.operators.partners import find_best_partner_by_origin
from samefolk.sources import saved
from samefolk.sources.saved_index import MATCH_COLUMNS_TABLE, IndexLayout, SavedIndex
from samefolk.sources.store import Store
from samefolk.sources.tables import LINKAGE_KEY

_PROBE_KEYS_TABLE = "probe_keys"


@dataclass(frozen=True)
class Probe:
    """Hashed ``keys`` (``linkage_id, pass_id, block_key, id``) and the config that built them."""

    keys: DataFrame
    layout: IndexLayout
    linkages: DataFrame

    @classmethod
    def of(
        cls, records: DataFrame, layout: IndexLayout, linkages: DataFrame, salt: str
    ) -> Probe:
        """Hash a party's records. This is the only step with access to raw values or the salt."""
        layout = layout.salted(salt or "")
        return cls(
            layout.keys(records, linkages, salt).drop("origin"), layout, linkages
        )

    def save(self, path: str | None = None) -> str:
        """Save the probe for sharing with the index owner, and return its directory."""
        store = Store(self.keys.sparkSession, path)
        if store.has(saved.INDEX):
            raise ValueError(
                f"{store.root} holds an index; a probe needs a folder of its own"
            )
        with store.transaction():
            self.layout.save(store, self.linkages)
            store.replace(_PROBE_KEYS_TABLE, self.keys)
        return store.root

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Probe:
        store = Store(spark, path)
        return cls(
            store.read(_PROBE_KEYS_TABLE),
            IndexLayout.of(store),
            store.read(MATCH_COLUMNS_TABLE),
        )

    def _n_columns(self, index: SavedIndex) -> int:
        """Return the number of match columns, raising if the index was keyed differently."""
        if self.layout.salt_check != index.layout.salt_check:
            raise ValueError(
                f"the index in {index.store.root} has another salt, or none"
            )
        probe_linkages = self.linkages.select("linkage_id", "match_columns")
        layouts_match = (
            replace(self.layout, by_parties=index.layout.by_parties) == index.layout
        )
        if not layouts_match or not probe_linkages.subtract(index.linkages).isEmpty():
            raise ValueError(
                f"the index in {index.store.root} has other passes than the probe"
            )
        sizes = probe_linkages.select(size("match_columns")).distinct().take(2) or [
            [self.layout.width]
        ]
        if len(sizes) > 1:
            raise ValueError(
                "the linkages of one probe need equally many match columns"
            )
        return sizes[0][0]

    def against(self, store: Store) -> DataFrame:
        """Find each record's best match per party in a store's hashed index, without modifying it.

        Returns ``linkage_id, id, other_party, best_id, matching_columns``; ties go to the smaller
        id. Raises ``ValueError`` if the probe's salt, columns or width differ from the index's.
        """
        n_columns = self._n_columns(SavedIndex(store))
        candidates = saved.read_candidate_keys(store, saved.with_key_hash(self.keys))
        best_matches = find_best_partner_by_origin(
            self.keys, candidates, n_columns, self.layout.width, LINKAGE_KEY
        )
        return best_matches.toDF(
            *LINKAGE_KEY, "id", "other_party", "best_id", "matching_columns"
        )
