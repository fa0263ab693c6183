"""Full refresh for parties that resend their entire dataset without change tracking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, sha2, substring, unhex

from samefolk.functions.keys import entity_key
from samefolk.operators.maintenance import apply_changes, get_latest_changes, diff_rows
from samefolk.operators.prepare import select_linkage_match_values
from samefolk.operators.retrieval import ASKED
from samefolk.plans.requests import (
    NAMED_PARTY_LAYOUT,
    save_named_party_results,
    compute_named_party_results,
)
from samefolk.runtime.frames import sum_metrics
from samefolk.runtime.scratch import materialize, scratch_scope
from samefolk.sources import saved
from samefolk.sources.prepared import (
    MATCH_COLUMNS,
    read_match_values,
    read_submitted_requests,
)
from samefolk.sources.saved_index import IndexLayout, SavedIndex
from samefolk.sources.store import Store, partition_filter, collect_partitions
from samefolk.sources.tables import (
    ATTRIBUTES,
    LINKAGE_KEY,
    PARTY_KEY,
    party_records,
    read_table,
    record_changes,
)
from samefolk.sources.updates import BLOCK_CHUNKS, RESULT_CHANGES
from samefolk.sources.withdrawals import Erasure, admitted, finish_erasure


def _find_changed_ids(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    """Return the linkage and id of rows whose counts differ, comparing rows by a 128-bit hash."""

    def hash_rows(records: DataFrame, sign: int) -> DataFrame:
        digest = unhex(substring(sha2(entity_key(sorted(records.columns)), 256), 1, 32))
        return records.select(
            *LINKAGE_KEY, "id", digest.alias("digest"), lit(sign).alias("step")
        )

    # Shuffle first: old and new rows are in separate partitions, so map-side aggregation wastes memory.
    deltas = hash_rows(new_df, 1).union(hash_rows(old_df, -1)).repartition("digest")
    return (
        sum_metrics([deltas], [*LINKAGE_KEY, "id", "digest"])
        .filter("step != 0")
        .select(*LINKAGE_KEY, "id")
    )


def replace_store_data(
    store: Store, records: DataFrame, requests: DataFrame
) -> Erasure:
    """Replace the store's data with ``records`` and recompute the results of ``requests``.

    Snapshots, index, results and the ``result_changes`` table are committed in one transaction.
    Files of unchanged linkages and unchanged results are not rewritten. The returned ``Erasure``
    reports which superseded files from earlier runs remain.
    """
    if IndexLayout.of(store) != NAMED_PARTY_LAYOUT or not store.has(saved.MATCHES):
        raise ValueError(
            f"{store.root} doesn't hold what answer_requests_named_parties saves"
        )
    with scratch_scope(store.spark), store.transaction():
        records, old_records = materialize(
            admitted(store, records)
        ), saved.read_records(store)
        changed_ids = materialize(_find_changed_ids(records, old_records))
        if partitions := collect_partitions(changed_ids, LINKAGE_KEY):
            profile = NAMED_PARTY_LAYOUT.write_records(
                store,
                records.filter(partition_filter(LINKAGE_KEY, partitions)),
                partitions,
            )
            SavedIndex(store).follow_snapshots(
                [key for (key,) in partitions], changed_ids, profile
            )
            store.drop(BLOCK_CHUNKS, partitions)

        results = materialize(compute_named_party_results(store, requests))
        changes = diff_rows(
            store.read(saved.MATCHES), results, ["request_id", "record_id"]
        )
        changed_requests = requests.join(
            store.save(RESULT_CHANGES, changes), "request_id", "left_semi"
        )
        request_ids = [
            key
            for (key,) in collect_partitions(store.read(RESULT_CHANGES), ["request_id"])
        ]
        results = results.filter(col("request_id").isin(request_ids))
        saved.write_matches(
            store,
            results,
            request_ids,
            asked=collect_partitions(changed_requests, ASKED),
        )
    # If no result changed, the previous diff contains no stale data and need not be erased.
    return finish_erasure(store, spared=() if request_ids else [RESULT_CHANGES])


def replace_linkage_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh snapshots, index and results from the parties' current data and return the diff.

    Uses the output of ``answer_requests_named_parties`` in ``output_dir``, creating it if missing.
    The current data is the records with all changes applied. Each returned row is marked as
    ``added``, ``removed`` or ``changed`` in a request's result and carries its new values. Raises
    ``UnfinishedErasure`` if superseded files from an earlier run remain; the diff is then
    available in ``result_changes``.
    """
    store = Store(spark, output_dir)
    requests = read_submitted_requests(spark, data_dir)
    if not store.has(saved.INDEX):
        save_named_party_results(store, read_match_values(spark, data_dir), requests)
    base_records = party_records(spark, data_dir).select("id", *PARTY_KEY, *ATTRIBUTES)
    current_records = apply_changes(
        base_records, get_latest_changes(record_changes(spark, data_dir))
    )
    linkages = read_table(spark, data_dir, "linkages")
    records = select_linkage_match_values(
        current_records, linkages, ATTRIBUTES, len(MATCH_COLUMNS)
    )
    replace_store_data(store, records, requests).check()
    return store.read(RESULT_CHANGES)
