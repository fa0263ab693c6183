"""Jobs that process the parties' match requests. All requests share a single index scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from samefolk.config import salt_or_default
from samefolk.operators import retrieval
from samefolk.operators.blocking import build_index_from_records, add_blocking_keys
from samefolk.plans.record_index import save_hashed_index
from samefolk.plans.upload_index import STATUS_TABLE, IndexBuilder
from samefolk.runtime.frames import create_params_df
from samefolk.runtime.scratch import materialize
from samefolk.sources import saved
from samefolk.sources.prepared import (
    MATCH_COLUMNS,
    read_match_values,
    read_submitted_requests,
)
from samefolk.sources.saved import REQUEST_STATUS
from samefolk.sources.saved_index import IndexLayout, SavedIndex
from samefolk.sources.store import Partition, Store
from samefolk.sources.tables import (
    CORE_ATTRIBUTES,
    LINKAGE_KEY,
    to_table_columns,
    party_records,
    read_table,
)

NAMED_PARTY_LAYOUT = IndexLayout(MATCH_COLUMNS, by_parties=True)


def _load_validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    table_names = ("match_requests", "request_parties", "linkages", "participants")
    return retrieval.validate_requests(
        *[read_table(spark, data_dir, name) for name in table_names]
    )


def validate_match_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each submitted request without reading any records."""
    return _load_validated_requests(spark, data_dir).select(
        "request_id", "right_parties", "verdict", "repeat_of"
    )


def _with_error_messages(requests: DataFrame, index_store: Store) -> DataFrame:
    """Add an ``error_message`` to accepted requests whose linkage has no index or snapshots."""
    registered_partitions = {values for values, _ in index_store.locations(saved.INDEX)}
    ids_missing_index = [
        values[0]
        for values in registered_partitions
        - saved.list_existing_partitions(index_store, saved.INDEX)
    ]
    ids_with_snapshots = [
        values[0]
        for values in saved.list_existing_partitions(index_store, saved.SNAPSHOTS)
    ]
    linkage_col = col("linkage_id")
    error = (
        when(col("verdict") != "accepted", None)
        .when(
            expr("NOT status <=> 'COMPLETED'") | linkage_col.isin(ids_missing_index),
            "the linkage has no index",
        )
        .when(
            ~linkage_col.isin(set(ids_with_snapshots)), "the linkage has no snapshots"
        )
    )
    build_status = index_store.read(STATUS_TABLE).select("linkage_id", "status")
    return requests.join(build_status, "linkage_id", "left").withColumn(
        "error_message", error
    )


def _fetch_block_members(
    index_store: Store,
    requests: DataFrame,
    request_keys: list[Partition],
    participants: DataFrame,
) -> DataFrame:
    """Return the match values of all members of the saved blocks that each request selects."""
    linkage_ids = {linkage_id for _, linkage_id in request_keys}
    participants = participants.filter(col("linkage_id").isin(linkage_ids))
    participant_keys = [
        tuple(row) for row in participants.select("linkage_id", "party_id").collect()
    ]
    snapshot_keys = [
        key
        for key, _ in index_store.locations(saved.SNAPSHOTS)
        if key[0] in linkage_ids
    ]
    if len(request_keys) == 1:
        request = requests.select("linkage_id", "left_party", "right_parties").first()
        index = saved.read_for_request(index_store, *request)
    else:
        index = saved.read_index(index_store, linkage_ids)
    members = retrieval.select_requested_members(
        index, requests, LINKAGE_KEY, reach="block"
    )
    records = saved.read_records(index_store, participant_keys + snapshot_keys)
    return retrieval.fetch_records(records, members, LINKAGE_KEY).select(
        "request_id", *MATCH_COLUMNS
    )


def _upsert_request_status(store: Store, requests: DataFrame) -> None:
    """Upsert each request's status and output folder, preserving the rows of other requests."""
    location_rows = [(*values, path) for values, path in store.locations(saved.MATCHES)]
    output_folders = create_params_df(
        store.spark, location_rows, "request_id long, folder string"
    )
    status = requests.join(output_folders, "request_id", "left").selectExpr(
        "request_id",
        """CASE WHEN verdict != 'accepted' THEN 'REFUSED'
                WHEN error_message IS NOT NULL THEN 'FAILED'
                ELSE 'COMPLETED' END AS status""",
        "coalesce(error_message, nullif(verdict, 'accepted')) AS error_message",
        "folder",
    )
    if store.has(REQUEST_STATUS):
        unchanged_status = store.read(REQUEST_STATUS).join(
            requests, "request_id", "left_anti"
        )
        status = status.unionByName(unchanged_status)
    store.replace(REQUEST_STATUS, status)


def answer_match_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    index_dir: str | None = None,
    request_id: int | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write the match values of all members of the blocks that each accepted request selects.

    Reads the output of ``build_block_index`` from ``index_dir``, or builds it if none is given.
    Each result is written to its own folder, without party or record ids. The ``request_status``
    table records the folder or the error.
    """
    if index_dir is None:
        builder = IndexBuilder.from_tables(spark, data_dir, output_dir)
        builder.run()
        index_dir = output_dir = builder.store.root
    index_store = Store(spark, index_dir)
    requests = _load_validated_requests(spark, data_dir)
    if request_id is not None:
        requests = requests.filter(col("request_id") == request_id)
    requests = materialize(_with_error_messages(requests, index_store))
    valid_requests = requests.filter("verdict = 'accepted' AND error_message IS NULL")
    request_keys = valid_requests.select(*retrieval.ASKED).collect()
    matches = _fetch_block_members(
        index_store,
        valid_requests,
        request_keys,
        read_table(spark, data_dir, "participants"),
    )

    store = Store(spark, output_dir)
    request_ids = None if request_id is None else [request_id]
    with store.transaction():
        results = saved.write_matches(
            store, matches, request_ids, single_file, request_keys
        )
        _upsert_request_status(store, requests)
    return results


def compute_named_party_results(store: Store, requests: DataFrame) -> DataFrame:
    """Return the ids and values of stored matching records, limited to each request's parties."""
    members = retrieval.select_requested_members(
        saved.read_index(store), requests, LINKAGE_KEY
    )
    matches = retrieval.fetch_records(saved.read_records(store), members, LINKAGE_KEY)
    return matches.selectExpr("request_id", "id AS record_id", "origin", *MATCH_COLUMNS)


def save_named_party_results(
    store: Store, records: DataFrame, requests: DataFrame
) -> DataFrame:
    """Save snapshots, index and the output of ``compute_named_party_results`` in one commit."""
    with store.transaction():
        SavedIndex.build_with_snapshots(store, records, NAMED_PARTY_LAYOUT)
        request_keys = requests.select(*retrieval.ASKED).collect()
        return saved.write_matches(
            store, compute_named_party_results(store, requests), asked=request_keys
        )


def answer_requests_named_parties(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return matching ids and values per request, exposing no data from parties it doesn't name."""
    records = read_match_values(spark, data_dir)
    requests = read_submitted_requests(spark, data_dir)
    return save_named_party_results(Store(spark, output_dir), records, requests)


def answer_requests_hashed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    salt: str | None = None,
) -> DataFrame:
    """Return each requester's own records that match a named party, using only hashed keys."""
    store = Store(spark, output_dir)
    linkages = read_table(spark, data_dir, "linkages")
    salt = salt_or_default(salt, output_dir)
    index = save_hashed_index(store, party_records(spark, data_dir), linkages, salt)
    requests = read_submitted_requests(spark, data_dir)
    members = retrieval.select_requested_members(index, requests, LINKAGE_KEY)
    requester_matches = members.filter("party_role = 'left'").selectExpr(
        "request_id", "id AS record_id", "matched_parties"
    )
    return saved.write_matches(
        store, requester_matches, asked=requests.select(*retrieval.ASKED).collect()
    )


def count_matches_by_party(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records per request and party that block-level retrieval would return."""
    index = build_index_from_records(
        party_records(spark, data_dir), CORE_ATTRIBUTES, LINKAGE_KEY
    )
    members = retrieval.select_requested_members(
        index, read_submitted_requests(spark, data_dir), LINKAGE_KEY, "block"
    )
    counts = retrieval.count_by_origin(members, ["request_id", "party_role"])
    return to_table_columns(counts).select(
        "request_id", "party_id", "party_role", "n_records"
    )


def records_shared_with_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each requester's records that have a match in every named party."""
    keyed_df = add_blocking_keys(party_records(spark, data_dir), CORE_ATTRIBUTES)
    return to_table_columns(
        retrieval.find_records_matching_all_parties(
            keyed_df, read_submitted_requests(spark, data_dir), LINKAGE_KEY
        )
    )
