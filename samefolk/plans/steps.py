"""The individual steps of block matching and scored matching, exposed as standalone jobs.

They return the intermediate results of the full pipelines, which helps when debugging an
unexpected or missing match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from samefolk import api
from samefolk.config import BALANCED_PRESET, MatchingConfig
from samefolk.functions import keys, metrics
from samefolk.kept_index import KeptIndex
from samefolk.operators import blocking, buckets, evaluation, pairs, prepare, retrieval
from samefolk.operators.maintenance import get_latest_changes
from samefolk.runtime.folders import new_folder_path
from samefolk.runtime.scratch import materialize, scratch_scope
from samefolk.sources import saved
from samefolk.sources.saved_index import IndexLayout, SavedIndex
from samefolk.sources.store import Store, collect_partitions
from samefolk.sources.tables import (
    CORE_ATTRIBUTES,
    IDENTITY_ATTRIBUTES,
    LEFT_DATASET,
    LINKAGE_KEY,
    to_record_columns,
    party_records,
    read_table,
    record_changes,
    study_records,
    read_study_sides,
)

_RECORD_COLUMNS = ("origin", "id", *CORE_ATTRIBUTES)
RIGHT_DATASETS = (2, 3)


def _load_datasets(spark: SparkSession, data_dir: str) -> dict[int, DataFrame]:
    """Load each labelled dataset as a separate party's DataFrame, which may be empty."""
    df = read_table(spark, data_dir, "study_records")
    dataset_ids = {
        LEFT_DATASET,
        *RIGHT_DATASETS,
        *[n for (n,) in collect_partitions(df, ["dataset"])],
    }
    return {n: df.filter(f"dataset = {n}").drop("dataset") for n in sorted(dataset_ids)}


def _build_study_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocking.build_index_from_records(
        study_records(spark, data_dir), CORE_ATTRIBUTES
    )


def select_match_columns(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = CORE_ATTRIBUTES
) -> DataFrame:
    """Select the id and match columns of the parties' records, using positional column names."""
    return prepare.select_match_columns(
        read_table(spark, data_dir, "party_records"), columns, "record_id"
    )


def standardize_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the product catalogue to the standard matching schema of positional string columns."""
    df = read_table(spark, data_dir, "part")
    target_names = ["id", *prepare.positional_names(len(df.columns) - 1)]
    return prepare.standardize_schema(df, dict(zip(df.columns, target_names)))


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate surrogate ids for the labelled records, as is done for tables without ids."""
    return prepare.assign_ids(
        read_table(spark, data_dir, "study_records").drop("record_id")
    )


def union_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each dataset's match columns with its origin and union the datasets."""
    return prepare.union_parties(
        prepare.tag_origin(
            prepare.select_match_columns(df, CORE_ATTRIBUTES, "record_id"), origin
        )
        for origin, df in _load_datasets(spark, data_dir).items()
    )


def sample_records(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Draw a deterministic entity-level sample from the labelled datasets."""
    return prepare.sample_records(
        read_table(spark, data_dir, "study_records"), fraction, seed
    )


def block_key(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = IDENTITY_ATTRIBUTES
) -> DataFrame:
    """Compute each record's blocking key for one pass in both key modes."""
    key_columns = [
        keys.block_key(columns, mode).alias(f"{mode}_key") for mode in keys.KEY_MODES
    ]
    return read_table(spark, data_dir, "party_records").select(
        "record_id", *key_columns
    )


def expand_passes(
    spark: SparkSession, data_dir: str, key_mode: str = "strict"
) -> DataFrame:
    """Generate one blocking key per labelled record and pass."""
    keyed_df = blocking.add_blocking_keys(
        study_records(spark, data_dir), CORE_ATTRIBUTES, key_mode=key_mode
    )
    return keyed_df.select("origin", "id", *blocking.BLOCK)


def drop_singleton_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index: the members of all blocks with at least two labelled records."""
    return _build_study_index(spark, data_dir)


def build_index(
    spark: SparkSession, data_dir: str, key_mode: str = "strict"
) -> DataFrame:
    """Index the labelled datasets as separate parties and return the blocks."""
    return api.build_index(
        _load_datasets(spark, data_dir),
        CORE_ATTRIBUTES,
        key_mode=key_mode,
        id_column="record_id",
    ).blocks


def filter_blocks(
    spark: SparkSession,
    data_dir: str,
    left: int = LEFT_DATASET,
    rights: Sequence[int] = RIGHT_DATASETS,
) -> DataFrame:
    """Filter the index to blocks that link the left dataset to any of the right datasets."""
    return retrieval.filter_blocks(_build_study_index(spark, data_dir), left, rights)


def count_by_origin(
    spark: SparkSession,
    data_dir: str,
    left: int = LEFT_DATASET,
    rights: Sequence[int] = RIGHT_DATASETS,
) -> DataFrame:
    """Count each dataset's distinct records in the blocks that a request selects."""
    return retrieval.count_by_origin(
        retrieval.get_distinct_members(filter_blocks(spark, data_dir, left, rights))
    )


def request_matches(
    spark: SparkSession,
    data_dir: str,
    left: int = LEFT_DATASET,
    rights: Sequence[int] = RIGHT_DATASETS,
    reach: str = "requested",
) -> DataFrame:
    """Return the records that link the left dataset to any of the right datasets."""
    index = api.build_index(
        _load_datasets(spark, data_dir), CORE_ATTRIBUTES, id_column="record_id"
    )
    return api.request_matches(index, left, rights, reach)


def request_from_kept_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    left: int = LEFT_DATASET,
    rights: Sequence[int] = RIGHT_DATASETS,
) -> DataFrame:
    """Persist an index of the other datasets, add the left dataset and run its match request.

    The request reads only the blocks that contain its parties.
    """
    datasets = _load_datasets(spark, data_dir)
    left_df = datasets.pop(left)
    index_dir = output_dir or new_folder_path(spark, "output")
    persisted_index = api.build_index(
        datasets, CORE_ATTRIBUTES, id_column="record_id"
    ).save(index_dir)
    persisted_index.add_party(left, left_df, "record_id")
    return api.request_matches(persisted_index, left, rights)


def correct_kept_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Persist one index of all parties' records and apply each party's latest upserts and deletes.

    A party's changes affect only its own records, even if other parties use the same ids. Returns
    the members of the updated index.
    """
    column_names = prepare.positional_names(len(CORE_ATTRIBUTES))
    column_mapping = dict(zip(CORE_ATTRIBUTES, column_names))
    records = (
        party_records(spark, data_dir)
        .select(*_RECORD_COLUMNS)
        .withColumnsRenamed(column_mapping)
    )
    changes = record_changes(spark, data_dir).withColumnsRenamed(column_mapping)
    origins = records.select("origin").union(changes.select("origin"))
    parties = [party for (party,) in collect_partitions(origins, ["origin"])]
    layout = IndexLayout(column_names, by_parties=True)
    persisted_index = KeptIndex.create(
        Store(spark, output_dir), parties, records, CORE_ATTRIBUTES, layout
    )
    with scratch_scope(spark):
        latest_changes = materialize(get_latest_changes(changes, scope=["origin"]))
        persisted_index.correct(
            latest_changes.filter("NOT deleted").select(*records.columns),
            latest_changes.filter("deleted"),
        )
    return persisted_index.index


def write_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a snapshot per linkage and party, and read back those of participants that accepted."""
    store = Store(spark, output_dir)
    saved.write_records(
        store, party_records(spark, data_dir).select(*LINKAGE_KEY, *_RECORD_COLUMNS)
    )
    accepted = to_record_columns(read_table(spark, data_dir, "participants")).filter(
        "accepted"
    )
    return saved.read_records(
        store, collect_partitions(accepted, [*LINKAGE_KEY, "origin"])
    )


def write_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each linkage's index on the core attributes and read it back."""
    store = Store(spark, output_dir)
    records = party_records(spark, data_dir)
    return SavedIndex.build(store, records, IndexLayout(CORE_ATTRIBUTES)).read()


def filter_pairs(
    spark: SparkSession, data_dir: str, threshold: float = 0.6, min_columns: int = 3
) -> DataFrame:
    """Score the reviewed pairs and keep those that meet ``threshold`` and ``min_columns``."""
    records = party_records(spark, data_dir)
    reviewed_pairs = pairs.fetch_pairs(
        read_table(spark, data_dir, "reviewed_pairs"), records, records
    )
    accepted = pairs.filter_pairs(
        pairs.score_pairs(reviewed_pairs, CORE_ATTRIBUTES), threshold, min_columns
    )
    return accepted.select("review_id", "is_match", "matching_columns", "similarity")


def assign_best(
    spark: SparkSession, data_dir: str, config: MatchingConfig = BALANCED_PRESET
) -> DataFrame:
    """Assign each right record to the most similar left record."""
    return buckets.assign(*read_study_sides(spark, data_dir), CORE_ATTRIBUTES, config)


def assign_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each right record to every left record that meets the similarity threshold."""
    return assign_best(spark, data_dir, MatchingConfig(strategy="threshold"))


def cross_dataset_statistics(
    spark: SparkSession, data_dir: str, config: MatchingConfig = BALANCED_PRESET
) -> DataFrame:
    """Summarize the assignments per right dataset. Does not require ground-truth labels."""
    return buckets.cross_dataset_statistics(
        assign_best(spark, data_dir, config), len(CORE_ATTRIBUTES)
    )


def quality_metrics(
    spark: SparkSession, data_dir: str, config: MatchingConfig = BALANCED_PRESET
) -> DataFrame:
    """Compute pairwise TP, FP and FN counts, precision, recall and F1 across all datasets."""
    counts = evaluation.compute_confusion_counts(
        assign_best(spark, data_dir, config), *read_study_sides(spark, data_dir)
    )
    return counts.select("tp", "fp", "fn", *metrics.quality_metrics())
