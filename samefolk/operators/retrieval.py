"""Query a blocking index for the records that link one party to others.

A request has a ``request_id``, a requesting ``left_party`` and the target ``right_parties``. It
selects the blocks that contain records from both the left party and at least one right party.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_overlap,
    col,
    collect_set,
    count,
    expr,
    lit,
)

from samefolk.operators.blocking import BLOCK
from samefolk.operators.partners import join_other_origin_keys
from samefolk.runtime.frames import any_of
from samefolk.runtime.skew import lookup_join, with_group_aggregates

ASKED = ("request_id", "linkage_id")
# Which records a request returns: only those of the parties involved, or entire blocks.
REACHES = ("requested", "block")
# Limits on the party sets collected to the driver, and on the range predicates in one filter.
MAX_PARTY_SETS = 10_000
MAX_RANGES = 128

# Prime, so that evenly spaced party ids map to different bits.
_PARTY_BITS = 61


def check_reach(reach: str) -> None:
    if reach not in REACHES:
        raise ValueError(f"reach must be one of {REACHES}, not {reach!r}")


def filter_blocks(
    index: DataFrame, left: int, right_parties: Collection[int]
) -> DataFrame:
    """Filter the index to blocks containing the ``left`` party and any of ``right_parties``."""
    right_array = lit(sorted(right_parties)).cast(
        index.schema["origins"].dataType.simpleString()
    )
    return index.filter(
        array_contains("origins", left) & arrays_overlap("origins", right_array)
    )


def party_set() -> Column:
    """Encode a block's ``origins`` as a bitmask, or 0 if it has only one origin.

    Unlike an array, a number supports file sorting and data skipping. Parties may share a bit.
    """
    bit_sql = f"shiftleft(1L, int(pmod(party, {_PARTY_BITS})))"
    mask_sql = f"aggregate(origins, 0L, (code, party) -> code | {bit_sql})"
    return expr(f"if(size(origins) < 2, 0L, {mask_sql})")


def build_party_set_filter(
    index: DataFrame, left: int, right_parties: Collection[int]
) -> Column:
    """Build a ``party_set`` range predicate covering all blocks that ``filter_blocks`` selects."""
    left_mask = 1 << left % _PARTY_BITS
    right_mask = sum({1 << right % _PARTY_BITS for right in right_parties})
    party_sets = (
        index.filter(f"party_set >= {left_mask}").select("party_set").distinct()
    )
    masks = sorted(mask for (mask,) in party_sets.take(MAX_PARTY_SETS + 1))
    grouped_masks = groupby(
        masks, lambda mask: bool(mask & left_mask and mask & right_mask)
    )
    runs = [list(run) for is_match, run in grouped_masks if is_match]
    if len(masks) > MAX_PARTY_SETS or len(runs) > MAX_RANGES:
        return col("party_set") >= left_mask
    return any_of([f"party_set BETWEEN {run[0]}L AND {run[-1]}L" for run in runs])


def filter_origin(members: DataFrame, origins: Collection[int]) -> DataFrame:
    """Keep the members that belong to the given parties."""
    return members.filter(col("origin").isin(list(origins)))


def get_distinct_members(index: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return one row per record, deduplicated across blocks."""
    return index.select(*scope, "origin", "id").distinct()


def count_by_origin(members: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Count the members of each party."""
    return members.groupBy(*scope, "origin").agg(count("*").alias("n_records"))


def fetch_records(
    records: DataFrame, members: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Join members to their full records, using a single join for all parties."""
    return members.join(records, [*scope, "origin", "id"])


def with_right_parties(requests: DataFrame, request_parties: DataFrame) -> DataFrame:
    """Add each request's distinct ``right_parties``, sorted ascending."""
    parties_by_request = request_parties.groupBy("request_id").agg(
        expr("sort_array(collect_set(party_id)) AS right_parties")
    )
    parties_or_empty = expr("coalesce(right_parties, array())")
    return requests.join(parties_by_request, "request_id", "left").withColumn(
        "right_parties", parties_or_empty
    )


def get_unvalidated_requests(
    requests: DataFrame, request_parties: DataFrame
) -> DataFrame:
    """Return all requests without validation, removing ``left_party`` from ``right_parties``."""
    other_parties = expr("array_remove(right_parties, left_party)")
    return with_right_parties(requests, request_parties).withColumn(
        "right_parties", other_parties
    )


def validate_requests(
    requests: DataFrame,
    request_parties: DataFrame,
    linkages: DataFrame,
    participants: DataFrame,
) -> DataFrame:
    """Add ``right_parties``, a validation ``verdict`` and, for duplicate requests, ``repeat_of``."""
    linkage_participants = (
        linkages.join(participants, "linkage_id", "left")
        .groupBy("linkage_id")
        .agg(collect_set("party_id").alias("invited"))
    )
    with_earliest = with_group_aggregates(
        with_right_parties(requests, request_parties),
        ["linkage_id", "left_party", "right_parties"],
        member="request_id",
        earliest=expr("min(struct(created_at, request_id))"),
    )
    verdict_sql = """CASE WHEN size(right_parties) = 0 THEN 'no_right_party'
                      WHEN array_contains(right_parties, left_party) THEN 'self_match'
                      WHEN invited IS NULL THEN 'unknown_linkage'
                      WHEN size(array_except(right_parties, invited)) > 0 THEN 'not_participant'
                      WHEN earliest.request_id != request_id THEN 'repeated'
                      ELSE 'accepted' END"""
    return (
        lookup_join(with_earliest, linkage_participants, ["linkage_id"], "left")
        .withColumn("verdict", expr(verdict_sql))
        .withColumn(
            "repeat_of", expr("if(verdict = 'repeated', earliest.request_id, NULL)")
        )
        .drop("invited", "earliest")
    )


def select_requested_members(
    index: DataFrame,
    requests: DataFrame,
    scope: Sequence[str],
    reach: str = "requested",
) -> DataFrame:
    """Return one row per request and member of its selected blocks, using a single index scan.

    ``party_role`` is ``left``, ``right`` or ``unnamed``. ``matched_parties`` lists the request's
    right parties that share a block with the member.
    """
    check_reach(reach)
    # Pre-aggregate each record to the distinct party sets of its blocks: at most one per pass.
    records = (
        index.filter("size(origins) > 1")
        .groupBy("id", "origin", *scope)
        .agg(collect_set("origins").alias("met"))
    )
    request_records = lookup_join(
        records,
        requests.select("request_id", *scope, "left_party", "right_parties"),
        scope,
    )
    members = request_records.filter(
        "exists(met, o -> array_contains(o, left_party) AND arrays_overlap(o, right_parties))"
    ).selectExpr(
        "request_id",
        *scope,
        "origin",
        "id",
        """CASE WHEN origin = left_party THEN 'left'
                WHEN array_contains(right_parties, origin) THEN 'right'
                ELSE 'unnamed' END AS party_role""",
        "array_intersect(right_parties, flatten(met)) AS matched_parties",
    )
    return members if reach == "block" else members.filter("party_role != 'unnamed'")


def find_records_matching_all_parties(
    keyed: DataFrame, requests: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Find left-party records that match every right party, with the smallest ``partner_ids``."""
    record_key = ["id", "left_party", *scope]
    partners = (
        join_other_origin_keys(
            keyed.selectExpr(*scope, *BLOCK, "origin", "id"), [*scope, *BLOCK]
        )
        .withColumnRenamed("origin", "left_party")
        .groupBy(*record_key, "partner_origin")
        .agg(F.min("partner_id").alias("partner_id"))
        .groupBy(*record_key)
        .agg(
            expr(
                "map_from_entries(collect_list(struct(partner_origin, partner_id))) AS partners"
            )
        )
    )
    return (
        lookup_join(
            partners, requests.filter("size(right_parties) > 0"), [*scope, "left_party"]
        )
        .filter("size(array_except(right_parties, map_keys(partners))) = 0")
        .selectExpr(
            "request_id",
            "id",
            "transform(right_parties, party -> partners[party]) AS partner_ids",
        )
    )
