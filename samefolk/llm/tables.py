"""Input tables for the corpus jobs, stored as one Parquet table per name in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in ``SCHEMAS``. Its actual schema may have wider types and extra columns."""
    if name not in SCHEMAS:
        raise ValueError(f"the table must be one of {sorted(SCHEMAS)}, not {name!r}")
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
