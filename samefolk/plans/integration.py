"""End-to-end pipeline that builds one cleaned master record per customer from raw party uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, to_date

from samefolk.operators import cleaning, clustering
from samefolk.operators.prepare import assign_ids
from samefolk.runtime.scratch import materialize, scratch_scope
from samefolk.runtime.skew import lookup_join
from samefolk.sources import uploads
from samefolk.sources.store import Store
from samefolk.sources.tables import (
    CORE_ATTRIBUTES,
    LINKAGE_KEY,
    read_table,
    upload_lines,
)


def integrate_customer_uploads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_columns: int = 4,
) -> DataFrame:
    """Parse uploads with any line format and header, then clean, link and merge them by customer.

    Each master record is keyed by the customer's first source line and takes the most frequent
    value of each attribute. Saves ``masters``, ``line_masters`` (the mapping from each source line
    to its master record), ``refused_files`` and ``malformed_lines``.
    """
    lines = upload_lines(spark, data_dir)
    spellings = read_table(spark, data_dir, "spellings")
    parsed, malformed = uploads.read_lines(
        lines, CORE_ATTRIBUTES, spellings.filter("kind = 'header'")
    )
    with scratch_scope(spark):
        records = assign_ids(
            cleaning.clean_records(parsed, CORE_ATTRIBUTES, spellings, uploads.LINE_KEY)
        )
        records = records.withColumn("birth_date", col("birth_date").cast("string"))
        clustered = materialize(
            clustering.assign_transitive_clusters(
                records, CORE_ATTRIBUTES, min_columns, LINKAGE_KEY
            )
        )
        customers = clustered.groupBy("cluster_id").agg(
            expr("min(struct(party_id, file_name, line_no)) AS master"),
            expr("bigint(size(collect_set(party_id))) AS n_parties"),
        )
        masters = clustering.build_master_records(
            clustered, CORE_ATTRIBUTES, LINKAGE_KEY, recency=None
        )
        masters = masters.join(customers, "cluster_id").select(
            *LINKAGE_KEY, "master.*", "n_records", "n_parties", *CORE_ATTRIBUTES
        )
        lineage = lookup_join(clustered, customers, ["cluster_id"])
        tables = Store(spark, output_dir).save_all(
            masters=masters.withColumn("birth_date", to_date("birth_date")),
            line_masters=lineage.select(*uploads.LINE_KEY, "master"),
            refused_files=uploads.refused_files(lines),
            malformed_lines=malformed,
        )
    return tables["masters"]
