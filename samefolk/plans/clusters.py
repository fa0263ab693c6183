"""Entity resolution jobs: clustering, master records and one-to-one assignment."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from samefolk.operators import assignment, bridges, clustering, constraints
from samefolk.operators.maintenance import apply_changes, get_latest_changes
from samefolk.operators.pooling import compute_merge_closure
from samefolk.runtime.frames import union_all
from samefolk.runtime.scratch import materialize, scratch_scope, run_concurrently
from samefolk.runtime.skew import lookup_join
from samefolk.sources.store import Store
from samefolk.sources.tables import (
    ATTRIBUTES,
    CORE_ATTRIBUTES,
    LINKAGE_KEY,
    to_table_columns,
    party_records,
    read_table,
    record_changes,
    study_records,
    read_study_sides,
)


def entity_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_columns: int = 3,
) -> DataFrame:
    """Assign each record a cross-party entity id by transitive matching and save ``clusters``."""
    records = party_records(spark, data_dir)
    with scratch_scope(spark):
        clustered = clustering.assign_transitive_clusters(
            records, CORE_ATTRIBUTES, min_columns, LINKAGE_KEY
        )
        clustered = materialize(
            clustered.selectExpr("id AS record_id", "origin", "cluster_id")
        )
        sizes = clustered.groupBy("cluster_id").agg(
            count("*").alias("cluster_size"),
            count_distinct("origin").alias("n_parties"),
        )
        clusters = lookup_join(clustered, sizes, ["cluster_id"]).select(
            "record_id", *sizes.columns
        )
        return Store(spark, output_dir).save("clusters", clusters)


def apply_review_verdicts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_columns: int = 3,
) -> DataFrame:
    """Apply review verdicts to the clusters, merging confirmed pairs and splitting rejected ones.

    Only the latest verdict for each pair is used. Saves ``clusters`` and ``overruled_pairs``, the
    confirmed pairs that had to be split because of conflicting verdicts.
    """
    records = party_records(spark, data_dir)
    store = Store(spark, output_dir)
    with scratch_scope(spark):
        reviews = read_table(spark, data_dir, "reviewed_pairs")
        verdicts = materialize(
            constraints.get_latest_verdicts(reviews, records, LINKAGE_KEY)
        )
        clustered = constraints.build_reviewed_clusters(
            records, verdicts, CORE_ATTRIBUTES, min_columns, LINKAGE_KEY
        )
        clustered = materialize(clustered)
        return store.save_all(
            clusters=to_table_columns(clustering.with_cluster_size(clustered)),
            overruled_pairs=constraints.find_conflicting_confirmations(
                verdicts, clustered
            ),
        )["clusters"]


def golden_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_columns: int = 4,
) -> DataFrame:
    """Merge each entity's records by majority vote and save ``masters`` and ``record_masters``."""
    records = party_records(spark, data_dir)
    with scratch_scope(spark):
        clustered = clustering.assign_transitive_clusters(
            records, CORE_ATTRIBUTES, min_columns, LINKAGE_KEY
        )
        tables = Store(spark, output_dir).save_all(
            masters=clustering.build_master_records(clustered, ATTRIBUTES, LINKAGE_KEY),
            record_masters=clustered.selectExpr("id AS record_id", "cluster_id"),
        )
    return tables["masters"]


def cluster_weak_links(
    spark: SparkSession, data_dir: str, min_columns: int = 3
) -> DataFrame:
    """Find bridges: matches whose removal would split a cluster, which may indicate false merges."""
    return bridges.find_weak_links(
        party_records(spark, data_dir), CORE_ATTRIBUTES, min_columns, LINKAGE_KEY
    )


def cluster_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate transitive clusters against the ground truth at thresholds of 3, 4 and 5 columns."""
    records = study_records(spark, data_dir)

    def evaluate_threshold(min_columns: int) -> DataFrame:
        clustered = clustering.assign_transitive_clusters(
            records, CORE_ATTRIBUTES, min_columns
        )
        return clustering.evaluate_clusters(clustered).selectExpr(
            f"{min_columns} AS min_columns", "*"
        )

    return union_all(
        run_concurrently(spark, *[partial(evaluate_threshold, n) for n in (3, 4, 5)])
    )


def centre_clusters(
    spark: SparkSession, data_dir: str, min_columns: int = 3
) -> DataFrame:
    """Build clusters whose members all match their centre, avoiding false merges from chaining."""
    clustered = clustering.assign_centre_clusters(
        party_records(spark, data_dir), CORE_ATTRIBUTES, min_columns, LINKAGE_KEY
    )
    return to_table_columns(
        clustering.with_cluster_size(materialize(clustered), "centre_id")
    )


def match_merge_closure(
    spark: SparkSession, data_dir: str, min_columns: int = 4
) -> DataFrame:
    """Merge matching records and rematch on the merged values to find links missed pairwise."""
    records = study_records(spark, data_dir).select("id", *CORE_ATTRIBUTES)
    groups = compute_merge_closure(records, CORE_ATTRIBUTES, min_columns).select(
        "id", "cluster_id"
    )
    return clustering.with_cluster_size(groups).toDF(
        "record_id", "group_id", "group_size"
    )


def one_to_one_assignment(
    spark: SparkSession, data_dir: str, min_columns: int = 3
) -> DataFrame:
    """Match records greedily by descending score, allowing each at most one match per dataset."""
    pairs = assignment.match_greedily(
        *read_study_sides(spark, data_dir), CORE_ATTRIBUTES, min_columns
    )
    return pairs.select("right_id", "left_id", "right_origin", "matching_columns")


def optimal_assignment(
    spark: SparkSession, data_dir: str, right_dataset: int = 2, min_columns: int = 3
) -> DataFrame:
    """Match two datasets one-to-one, maximizing the total number of equal columns."""
    return assignment.match_optimally(
        *read_study_sides(spark, data_dir, right_dataset), CORE_ATTRIBUTES, min_columns
    )


def link_chain_distance(
    spark: SparkSession, data_dir: str, min_columns: int = 3
) -> DataFrame:
    """Compute each record's hop distance in the match graph to the linkage creator's records."""
    creators = read_table(spark, data_dir, "linkages").select(
        "linkage_id", "created_by"
    )
    records = lookup_join(party_records(spark, data_dir), creators, LINKAGE_KEY)
    records = records.withColumn("is_source", expr("origin = created_by"))
    return to_table_columns(
        clustering.compute_hop_distances(
            records, CORE_ATTRIBUTES, min_columns, LINKAGE_KEY
        )
    )


def cluster_lineage(
    spark: SparkSession, data_dir: str, min_columns: int = 3
) -> DataFrame:
    """Map old cluster ids to new ones after applying record changes, so ids can be carried over.

    The mapping shows which clusters were merged, split, created or deleted.
    """
    old_records = party_records(spark, data_dir).select(
        "id", *LINKAGE_KEY, *CORE_ATTRIBUTES
    )
    new_records = materialize(
        apply_changes(old_records, get_latest_changes(record_changes(spark, data_dir)))
    )

    def assign_cluster_ids(records: DataFrame, output_col: str) -> DataFrame:
        clustered = clustering.assign_transitive_clusters(
            records, CORE_ATTRIBUTES, min_columns, LINKAGE_KEY
        )
        return clustered.selectExpr("id", f"cluster_id AS {output_col}")

    old_clusters, new_clusters = run_concurrently(
        spark,
        partial(assign_cluster_ids, old_records, "old_cluster"),
        partial(assign_cluster_ids, new_records, "new_cluster"),
    )
    return (
        old_clusters.join(new_clusters, "id", "full")
        .groupBy("old_cluster", "new_cluster")
        .agg(F.min("id").alias("first_id"), count("*").alias("n_records"))
        .select("first_id", "old_cluster", "new_cluster", "n_records")
    )
