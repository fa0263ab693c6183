"""Build persisted snapshots and a block index for each linkage from the parties' CSV uploads.

All linkages are built together, in two steps that commit separately. The ``linkage_status`` table
tracks the state of each linkage: ``PENDING`` while parties are missing, ``FAILED`` with an
``error_message``, ``RUNNING`` once the snapshots for ``parties`` are saved, and ``COMPLETED``
with its ``index_path``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr

from samefolk.operators import blocking
from samefolk.operators.blocking import BLOCK, group_blocks
from samefolk.operators.retrieval import get_distinct_members
from samefolk.runtime.frames import sum_metrics, create_params_df
from samefolk.runtime.scratch import materialize, scratch_scope, run_concurrently
from samefolk.runtime.skew import lookup_join
from samefolk.sources import saved, uploads
from samefolk.sources.prepared import MATCH_COLUMNS
from samefolk.sources.saved_index import IndexLayout, KeyProfile, SavedIndex
from samefolk.sources.store import Partition, Store, partition_filter
from samefolk.sources.tables import LINKAGE_KEY, read_table, upload_lines
from samefolk.sources.updates import BLOCK_CHUNKS
from samefolk.sources.withdrawals import withdrawn

STATUS_TABLE = saved.LINKAGE_STATUS
_KEY_PROFILE_TABLE = "key_profile"
_PARTY_KEY_COLUMNS = ("linkage_id", "party_id")
_STATUS_SCHEMA = "linkage_id long, status string, error_message string, parties array<long>, index_path string"

log = logging.getLogger(__name__)


class BuildProgress(NamedTuple):
    """A linkage's build status and the parties whose files have been ingested."""

    status: str = "PENDING"
    error_message: str | None = None
    parties: Sequence[int] = ()


def _read_progress(store: Store) -> dict[int, BuildProgress]:
    rows = store.read(STATUS_TABLE).collect() if store.has(STATUS_TABLE) else []
    return {
        key: BuildProgress(status, error, tuple(parties))
        for key, status, error, parties, _ in rows
    }


def _write_progress(store: Store, progress: dict[int, BuildProgress]) -> None:
    index_paths = saved.get_index_paths(store)
    rows = [
        (key, *state, index_paths.get(key)) for key, state in sorted(progress.items())
    ]
    store.replace(STATUS_TABLE, create_params_df(store.spark, rows, _STATUS_SCHEMA))


def _check_linkage_readiness(
    files_df: DataFrame, linkages: DataFrame, participants: DataFrame
) -> DataFrame:
    """Return the consent status, validation error and uploaders of each linkage that has files."""
    first_error_sql = "min(if(verdict = 'ok', NULL, concat(file_name, ' of party ', party_id, ': ', verdict)))"
    errors_df = files_df.groupBy("linkage_id").agg(
        expr(f"{first_error_sql} AS fault"), collect_set("party_id").alias("senders")
    )
    consent_df = participants.groupBy("linkage_id").agg(
        expr("count(*) > 1 AND bool_and(accepted) AS agreed")
    )
    n_columns = len(MATCH_COLUMNS)
    return (
        linkages.join(errors_df, "linkage_id")
        .join(consent_df, "linkage_id", "left")
        .selectExpr(
            "linkage_id",
            "agreed IS TRUE AS agreed",
            f"""if(size(match_columns) = {n_columns}, fault,
               concat('needs {n_columns} match columns, not ', size(match_columns))) AS fault""",
            "senders",
        )
    )


def _assign_file_id_ranges(files_df: DataFrame) -> DataFrame:
    """Assign each file an ID range within its party, so that record IDs are deterministic."""
    running_total = F.sum("last_line").over(
        Window.partitionBy("linkage_id", "party_id").orderBy("file_name")
    )
    return files_df.select(
        *uploads.FILE_KEY,
        "positions",
        (running_total - col("last_line")).alias("first_id"),
    )


class IndexBuilder:
    """Build snapshots and block indexes in a store, for one linkage or all that have uploads."""

    def __init__(
        self,
        store: Store,
        lines_df: DataFrame,
        linkages: DataFrame,
        participants: DataFrame,
        infer_types: bool = False,
        max_bytes: int = uploads.MAX_UPLOAD_BYTES,
    ) -> None:
        self.store = store
        self._lines = lines_df
        self._linkages = linkages
        self._participants = participants
        self._max_bytes = max_bytes
        self._layout = IndexLayout(
            MATCH_COLUMNS, key_mode="compat", infer_types=infer_types, by_parties=True
        )
        self._errors: list[Exception] = []
        self._status = _read_progress(store)

    @classmethod
    def from_tables(
        cls,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        linkage_id: int | None = None,
        **options,
    ) -> IndexBuilder:
        lines_df = upload_lines(spark, data_dir)
        if linkage_id is not None:
            lines_df = lines_df.filter(col("linkage_id") == linkage_id)
        tables = [
            read_table(spark, data_dir, name) for name in ("linkages", "participants")
        ]
        return cls(Store(spark, output_dir), lines_df, *tables, **options)

    def run(self, without: Collection[Partition] = ()) -> None:
        """Rebuild and overwrite the snapshots and indexes, excluding the parties in ``without``."""
        self.ingest(without=without)
        self.index()
        self.raise_errors()

    def resume(self) -> None:
        """Run the steps that a previous run left incomplete or failed on."""
        self.ingest(only_missing=True)
        self.index()

    def raise_errors(self) -> None:
        """Raise if Spark failed on any linkage, so partial results aren't mistaken as complete."""
        if self._errors:
            raise ExceptionGroup(
                f"some linkages failed; see the table {STATUS_TABLE}", self._errors
            )

    def ingest(
        self,
        party_id: int | None = None,
        without: Collection[Partition] = (),
        only_missing: bool = False,
    ) -> None:
        """Validate the linkages and save snapshots of the valid ones, optionally for one party.

        ``only_missing`` skips linkages for which every party's files have already been ingested.
        """
        with scratch_scope(self.store.spark):
            files_df, readiness_rows = self._check(self._lines)
            ready, rejected = {}, {}
            for linkage_id, agreed, error, uploaders in readiness_rows:
                previous_state = self._status.get(linkage_id)
                ingested = set(previous_state.parties if previous_state else ())
                state = BuildProgress("FAILED", error) if agreed else BuildProgress()
                if only_missing and ingested >= set(uploaders):
                    continue
                if agreed and not error:
                    parties = (
                        set(uploaders)
                        if party_id is None
                        else ingested | {party_id} & set(uploaders)
                    )
                    parties = sorted(
                        p for p in parties if (linkage_id, p) not in without
                    )
                    ready[linkage_id] = BuildProgress("RUNNING", None, parties)
                elif previous_state != state:
                    rejected[linkage_id] = state
            self._set_aside(rejected)

            def save_snapshots(linkage_ids: list[int]) -> None:
                # The old index references IDs in the old snapshots, so drop it in the same commit.
                self.store.drop(saved.INDEX, saved.as_partitions(linkage_ids))
                party_filter = () if party_id is None else (party_id,)
                replaced_partitions = [
                    (linkage_id, *party_filter) for linkage_id in linkage_ids
                ]
                parties = [
                    (i, party)
                    for i in linkage_ids
                    for party in party_filter or ready[i].parties
                ]
                records_df, malformed_df = self._parse(files_df, parties)
                profile, _ = run_concurrently(
                    self.store.spark,
                    lambda: self._layout.write_records(
                        self.store, records_df, replaced_partitions
                    ),
                    lambda: self.store.replace(
                        saved.MALFORMED,
                        malformed_df,
                        _PARTY_KEY_COLUMNS,
                        replaced_partitions,
                    ),
                )
                profiled_ids = linkage_ids if profile and not party_filter else []
                self.store.set_note(
                    _KEY_PROFILE_TABLE,
                    {"linkage_ids": profiled_ids, "profile": profile},
                )

            if ready or not self.store.has(saved.SNAPSHOTS):
                self._advance(ready, save_snapshots)

    def index(self) -> None:
        """Build the index from the saved snapshots of each ``RUNNING`` linkage."""
        target_states = {
            linkage_id: state._replace(status="COMPLETED")
            for linkage_id, state in self._status.items()
            if state.status == "RUNNING"
        }
        if target_states or not self.store.has(saved.INDEX):
            self._advance(target_states, self._save_index)

    def take_in(
        self, parties: Collection[Partition]
    ) -> tuple[list[Partition], DataFrame]:
        """Return the given parties that can be added to a completed index, and their records.

        Also marks them as ingested and saves their malformed lines, so call it in a transaction.
        """
        files_df, readiness_rows = self._check(
            self._lines.filter(partition_filter(_PARTY_KEY_COLUMNS, parties))
        )
        parties_by_linkage = {}
        for linkage_id, agreed, error, uploaders in readiness_rows:
            late_parties = {
                party for party in uploaders if (linkage_id, party) in parties
            }
            if (
                late_parties
                and self._status.get(linkage_id, BuildProgress()).status == "COMPLETED"
            ):
                if agreed and not error:
                    parties_by_linkage[linkage_id] = late_parties
                else:
                    log.warning(
                        "linkage %s stays as it is: %s",
                        linkage_id,
                        error or "not agreed",
                    )
        accepted = [
            (linkage_id, party)
            for linkage_id, late_parties in parties_by_linkage.items()
            for party in late_parties
        ]
        records_df, malformed_df = self._parse(files_df, accepted)
        self.store.replace(saved.MALFORMED, malformed_df, _PARTY_KEY_COLUMNS, accepted)
        self._record(
            {
                key: self._status[key]._replace(
                    parties=sorted({*self._status[key].parties, *late_parties})
                )
                for key, late_parties in parties_by_linkage.items()
            }
        )
        return accepted, records_df

    def _check(self, lines_df: DataFrame) -> tuple[DataFrame, list]:
        """Return the validated files and one ``_check_linkage_readiness`` row per linkage."""
        files_df = materialize(
            uploads.validate_files(lines_df, self._linkages, self._max_bytes)
        )
        return (
            files_df,
            _check_linkage_readiness(
                files_df, self._linkages, self._participants
            ).collect(),
        )

    def _advance(
        self, target_states: dict[int, BuildProgress], step: Callable[[list[int]], None]
    ) -> None:
        """Commit a step for all linkages at once. On error, bisect to isolate the failing ones."""
        try:
            with self.store.transaction():
                step(list(target_states))
                self._record(target_states)
        except (PySparkException, Py4JJavaError) as error:
            if not target_states:
                raise
            log.exception("the build failed for linkages %s", list(target_states))
            if len(target_states) == 1:
                self._errors.append(error)
                message = str(error).strip().partition("\n")[0]
                self._set_aside(
                    dict.fromkeys(target_states, BuildProgress("FAILED", message))
                )
                return
            entries = list(target_states.items())
            self._advance(dict(entries[::2]), step)
            self._advance(dict(entries[1::2]), step)

    def _set_aside(self, states: dict[int, BuildProgress]) -> None:
        """Record why these linkages can't be built, and drop their stale snapshots and indexes."""
        if not states:
            return
        with self.store.transaction():
            for table in (saved.SNAPSHOTS, saved.INDEX):
                self.store.drop(table, saved.as_partitions(states))
            self._record(states)

    def _record(self, states: dict[int, BuildProgress]) -> None:
        _write_progress(self.store, self._status | states)
        self._status |= states

    def _parse(
        self, files_df: DataFrame, parties: list[Partition]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the records and malformed lines of the given parties, excluding withdrawn ones."""
        parties = set(parties) - set(withdrawn(self.store))
        parsed_df = uploads.parse_csv_lines(
            self._lines.filter(partition_filter(_PARTY_KEY_COLUMNS, parties))
        )
        records_df = lookup_join(
            uploads.data_lines(parsed_df),
            _assign_file_id_ranges(files_df),
            uploads.FILE_KEY,
        ).select(
            "linkage_id",
            expr("party_id AS origin"),
            "file_name",
            "line_no",
            expr("first_id + line_no - 1 AS id"),
            *uploads.extract_fields(MATCH_COLUMNS),
        )
        return records_df, uploads.malformed_lines(parsed_df)

    def _save_index(self, linkage_ids: list[int]) -> None:
        records_df = self.store.read(saved.SNAPSHOTS, saved.as_partitions(linkage_ids))
        metadata = self.store.note(_KEY_PROFILE_TABLE)
        profile = None
        if (
            metadata
            and metadata["profile"]
            and set(linkage_ids) <= set(metadata["linkage_ids"])
        ):
            profile = KeyProfile(*metadata["profile"])
        SavedIndex.build(
            self.store, records_df, self._layout, None, None, linkage_ids, profile
        )


def build_report(store: Store) -> DataFrame:
    """Return each linkage's status, with record and block counts computed from the saved data."""
    records_df = saved.read_records(store)
    index_df = saved.read_index(store)
    indexed_df = get_distinct_members(index_df, LINKAGE_KEY).join(
        records_df, [*LINKAGE_KEY, "origin", "id"], "left_semi"
    )
    dfs_by_metric = {
        "n_records": records_df,
        "n_blocks": index_df.select(*LINKAGE_KEY, *BLOCK).distinct(),
        "n_indexed": indexed_df,
    }
    counts_df = sum_metrics(
        [
            df.selectExpr(*LINKAGE_KEY, f"1 AS {name}")
            for name, df in dfs_by_metric.items()
        ],
        LINKAGE_KEY,
    )
    report_df = store.read(STATUS_TABLE).join(counts_df, "linkage_id", "left").fillna(0)
    return report_df.select("linkage_id", "status", *dfs_by_metric, "error_message")


def trace_member_lineage(blocks_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return one row per member of nested blocks or a flat index, with its source file and line."""
    members_df = (
        blocking.explode_members(blocks_df)
        if "records" in blocks_df.columns
        else blocks_df
    )
    return members_df.join(records_df, [*LINKAGE_KEY, "origin", "id"]).select(
        *LINKAGE_KEY, *BLOCK, "block_size", "origin", "id", "file_name", "line_no"
    )


def ingest_party_uploads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    linkage_id: int | None = None,
    party_id: int | None = None,
) -> DataFrame:
    """Read the CSV uploads of valid linkages and save a snapshot of match values per party.

    If ``linkage_id`` or ``party_id`` is given, only the matching snapshots are replaced. Lines with
    invalid quoting are written to ``malformed_lines``.
    """
    builder = IndexBuilder.from_tables(spark, data_dir, output_dir, linkage_id)
    builder.ingest(party_id=party_id)
    builder.raise_errors()
    return saved.read_records(builder.store)


def build_block_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    linkage_id: int | None = None,
    infer_types: bool = False,
    max_bytes: int = uploads.MAX_UPLOAD_BYTES,
) -> DataFrame:
    """Save snapshots and a three-of-five index for one or all linkages, and return the blocks."""
    builder = IndexBuilder.from_tables(
        spark,
        data_dir,
        output_dir,
        linkage_id,
        infer_types=infer_types,
        max_bytes=max_bytes,
    )
    builder.run()
    return group_blocks(saved.read_index(builder.store), LINKAGE_KEY)


def build_index_inferred_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the index on each party's inferred column types, so that 00123 and 123 share a key."""
    return build_block_index(spark, data_dir, output_dir, infer_types=True)


def _get_or_build_store(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Store:
    builder = IndexBuilder.from_tables(spark, data_dir, output_dir)
    if not builder.store.has(saved.INDEX):
        builder.run()
    return builder.store


def explode_members(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the members of every block in an upload index, each with its source line.

    Reads the output of ``build_block_index`` from ``output_dir``, building it first if missing. For
    nested blocks, whether whole or chunked, use ``trace_member_lineage``.
    """
    store = _get_or_build_store(spark, data_dir, output_dir)
    return trace_member_lineage(saved.read_index(store), saved.read_records(store))


def export_block_chunks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_members: int = blocking.CHUNK_MEMBERS,
) -> DataFrame:
    """Export the index with nested members, splitting large blocks into chunks to bound row size.

    Reads the index in ``output_dir``, building it from uploads if missing. Saves ``block_chunks``.
    """
    store = _get_or_build_store(spark, data_dir, output_dir)
    with scratch_scope(spark):
        chunks_df = blocking.chunk_blocks(
            saved.read_index(store), LINKAGE_KEY, max_members
        )
        return store.save(BLOCK_CHUNKS, chunks_df, LINKAGE_KEY)


def resume_index_builds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resume interrupted builds in ``output_dir`` and return a status report for every linkage.

    If no build was started there, an initial run saves only the snapshots. The resumed run relies
    solely on the state that the initial run persisted.
    """
    initial_builder = IndexBuilder.from_tables(spark, data_dir, output_dir)
    infer_types = (IndexLayout.of(initial_builder.store) or IndexLayout()).infer_types
    if not initial_builder.store.has(STATUS_TABLE):
        initial_builder.ingest()
    resumed_builder = IndexBuilder.from_tables(
        spark, data_dir, initial_builder.store.root, infer_types=infer_types
    )
    resumed_builder.resume()
    return build_report(resumed_builder.store)
