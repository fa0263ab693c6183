"""Public DataFrame API for multi-party blocking and score-based entity resolution."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from samefolk.config import BALANCED_PRESET, PRESETS, MatchingConfig
from samefolk.kept_index import KeptIndex
from samefolk.operators import blocking, buckets, evaluation, prepare, retrieval
from samefolk.runtime.frames import union_all
from samefolk.runtime.scratch import materialize, scratch_scope
from samefolk.sources.files import headerless_columns, read_headerless_csv
from samefolk.sources.rejects import read_checked
from samefolk.sources.saved_index import IndexLayout
from samefolk.sources.store import Store


@dataclass(frozen=True)
class BlockIndex:
    """All parties' ``records`` and their blocking ``keys``. A hashed index has no records."""

    parties: tuple[int, ...]
    keys: DataFrame
    records: DataFrame | None
    _keep: Callable[[Store], KeptIndex] | None = field(default=None, repr=False)

    @cached_property
    def index(self) -> DataFrame:
        """The index with one row per block member."""
        return blocking.build_index_from_keys(self.keys)

    @property
    def blocks(self) -> DataFrame:
        """The index with one row per block."""
        return blocking.group_blocks(self.index)

    def linking(self, left_party: int, right_parties: Collection[int]) -> DataFrame:
        """Filter the index to blocks that link ``left_party`` to any of ``right_parties``."""
        return retrieval.filter_blocks(self.index, left_party, right_parties)

    def save(self, path: str) -> KeptIndex:
        """Save the index to ``path`` for queries, probes and updates, overwriting any old one."""
        return self._keep(Store(self.keys.sparkSession, path))

    @staticmethod
    def load(spark: SparkSession, path: str) -> KeptIndex:
        return KeptIndex(Store(spark, path))


def _build_block_index(
    parties: Mapping[int, DataFrame],
    columns: Sequence[str],
    id_column: str | None,
    width: int,
    key_mode: str = "strict",
    keep_types: bool = False,
    salt: str | None = None,
) -> BlockIndex:
    if len(parties) < 2 or not all(isinstance(origin, int) for origin in parties):
        raise ValueError(
            "a linkage needs two or more parties, identified by whole numbers"
        )
    records = prepare.prepare_party_records(parties, columns, id_column, keep_types)
    layout = IndexLayout(records.columns[2:], width, key_mode, by_parties=True)
    keys = blocking.add_blocking_keys(records, layout.columns, width, key_mode)

    def save_index(store: Store) -> KeptIndex:
        has_source_ids = id_column is not None
        return KeptIndex.create(
            store, parties, records, columns, layout, salt, keep_types, has_source_ids
        )

    if salt is None:
        return BlockIndex(tuple(parties), keys, records, save_index)
    return BlockIndex(tuple(parties), blocking.hash_keys(keys, salt), None, save_index)


def build_index(
    parties: Mapping[int, DataFrame],
    columns: Sequence[str],
    width: int = blocking.DEFAULT_WIDTH,
    key_mode: str = "strict",
    id_column: str | None = None,
    keep_types: bool = False,
) -> BlockIndex:
    """Build a blocking index on every combination of ``width`` of the match ``columns``.

    ``id_column`` must be unique within each party; if omitted, ids are generated. ``keep_types``
    widens the parties' columns to a common type before values are compared as strings.
    """
    return _build_block_index(parties, columns, id_column, width, key_mode, keep_types)


def build_hashed_index(
    parties: Mapping[int, DataFrame],
    columns: Sequence[str],
    salt: str,
    id_column: str,
    width: int = blocking.DEFAULT_WIDTH,
) -> BlockIndex:
    """Build an index of parties, source ids and salted key hashes, with no attribute values."""
    return _build_block_index(parties, columns, id_column, width, salt=salt or "")


def request_matches(
    index: BlockIndex | KeptIndex,
    left_party: int,
    right_parties: Collection[int],
    reach: str = "requested",
    keep_ids: bool = True,
) -> DataFrame:
    """Return the records in blocks that link ``left_party`` to any of ``right_parties``.

    ``reach="block"`` also returns block members from other parties. If ``keep_ids`` is false, only
    attribute values are returned. A hashed index returns only ``origin`` and ``id``.
    """
    retrieval.check_reach(reach)
    if not right_parties or left_party in right_parties:
        raise ValueError("name at least one right party, and not the left party itself")
    if unknown := sorted({left_party, *right_parties} - set(index.parties)):
        raise ValueError(f"parties {unknown} are not in the index")
    if index.records is None and not keep_ids:
        raise ValueError("a hashed index can only answer with ids")

    filtered_index = index.linking(left_party, right_parties)
    if reach == "requested":
        filtered_index = retrieval.filter_origin(
            filtered_index, {left_party, *right_parties}
        )
    members = retrieval.get_distinct_members(filtered_index)
    if index.records is None:
        return members
    matches = retrieval.fetch_records(index.records, members)
    return matches if keep_ids else matches.drop("origin", "id")


@dataclass(frozen=True)
class Resolution:
    """Entity resolution output: flat ``assignments``, ``buckets`` and one row of ``metrics``."""

    assignments: DataFrame
    buckets: DataFrame
    metrics: DataFrame
    records: DataFrame | None = None

    def save(self, store: Store) -> Resolution:
        """Save all tables in a single commit and read them back."""
        tables = {name: df for name, df in vars(self).items() if df is not None}
        return Resolution(**store.save_all(**tables))


def resolve_records(
    left: DataFrame,
    right: DataFrame,
    columns: Sequence[str],
    config: MatchingConfig = BALANCED_PRESET,
    left_origin: int = 1,
) -> Resolution:
    """Score and match records that have an ``origin``, an ``id`` and an ``entity_ref`` label."""
    assignments = materialize(
        buckets.assign(left, right, columns, config, with_ties=True)
    )
    return Resolution(
        assignments,
        buckets.build_buckets(assignments, left_origin, len(columns)),
        evaluation.evaluate(assignments, left, right),
    )


def label_datasets(
    left: DataFrame, right_dfs: Sequence[DataFrame], generate_ids: bool = False
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return labelled left records, labelled right records and the match column names.

    Columns are aligned by position and take the left dataset's names. The first column identifies
    the entity: it is the ground-truth label for evaluation and is never used for matching. It also
    serves as the record id; set ``generate_ids`` if it can contain duplicates or nulls within a
    dataset. Origins are numbered from 1.
    """
    if not right_dfs or any(
        len(right.columns) != len(left.columns) for right in right_dfs
    ):
        raise ValueError(
            "give one or more right datasets with as many columns as the left one"
        )
    columns = left.columns[1:]
    tagged_dfs = [
        prepare.tag_origin(dataset.toDF("id", *columns), origin)
        for origin, dataset in enumerate([left, *right_dfs], start=1)
    ]
    records = prepare.union_parties(tagged_dfs).withColumn(evaluation.LABEL, col("id"))
    records = (
        prepare.assign_ids(records.drop("id"))
        if generate_ids
        else prepare.check_ids(records)
    )
    return records.filter("origin = 1"), records.filter("origin > 1"), columns


def resolve_entities(
    left: DataFrame,
    right_dfs: Sequence[DataFrame],
    config: MatchingConfig = BALANCED_PRESET,
    generate_ids: bool = False,
) -> Resolution:
    """Match one dataset against others and group the matches into buckets.

    See ``label_datasets`` for the input format. The result's ``records`` maps each row to its id.
    """
    left, right, columns = label_datasets(left, right_dfs, generate_ids)
    return replace(
        resolve_records(left, right, columns, config), records=left.union(right)
    )


def resolve_files(
    spark: SparkSession,
    left_path: str,
    right_paths: Sequence[str],
    output_dir: str | None = None,
    config: MatchingConfig = BALANCED_PRESET,
    strict: bool = False,
) -> Resolution:
    """Match headerless CSV datasets (an entity id and five attributes) and save the result.

    Each line is a separate record, whose generated id is saved in the ``records`` table. If
    ``strict`` is set, lines without exactly six well-formed fields go to ``rejects`` instead.
    """
    store = Store(spark, output_dir)
    paths = (left_path, *right_paths)
    with scratch_scope(spark), store.transaction():
        if strict:
            validation_results = [read_checked(spark, path) for path in paths]
            store.replace(
                "rejects", union_all(result.rejects for result in validation_results)
            )
            left, *right_dfs = (
                result.records.select(*headerless_columns())
                for result in validation_results
            )
        else:
            store.forget("rejects")
            left, *right_dfs = (read_headerless_csv(spark, path) for path in paths)
        return resolve_entities(left, right_dfs, config, True).save(store)


def compare_presets(
    left: DataFrame,
    right_dfs: Sequence[DataFrame],
    presets: Mapping[str, MatchingConfig] = PRESETS,
    generate_ids: bool = False,
) -> DataFrame:
    """Evaluate ``resolve_entities`` under each preset, using a single matching pass."""
    return evaluation.compare_presets(
        *label_datasets(left, right_dfs, generate_ids), presets
    )
