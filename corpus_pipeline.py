"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the Parquet table written by the
previous stage and ``sf_dir`` contains the ``documents`` and ``labels`` tables. All stages except
the last preserve their input columns, including extra ones. Empty input produces empty output,
texts are never truncated, and ties are broken by the smaller id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from samefolk.llm.mixing import mix_sources, stored_row_order
from samefolk.llm.packing import pack_documents
from samefolk.llm.pii import mask_pii
from samefolk.llm.quality import filter_by_resampling, select_high_quality_docs
from samefolk.llm.queries import CURRICULUM, TOKENIZER_FILE
from samefolk.llm.secret_scan import mask_secrets
from samefolk.llm.stages import run_stages
from samefolk.llm.tables import read_table
from samefolk.llm.text_dedup import drop_near_duplicates
from samefolk.llm.tokens import tokenizer_path
from samefolk.sources.store import Store


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by resampling towards those labelled high quality.

    If no document is labelled high quality, all rows are kept. Rows with a null id are always
    kept, and rows with the same id are kept or dropped together.
    """
    return filter_by_resampling(
        docs, select_high_quality_docs(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster, plus rows with no words or a null id."""
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and PII, then recompute ``n_chars``. Null text stays null."""
    return mask_pii(mask_secrets(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_by_curriculum(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0 to 3 times according to the curriculum, in training order.

    Rows with no words or a null id are excluded. A null source is treated as a separate source.
    """
    return mix_sources(docs, CURRICULUM).in_training_order(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences in file order, or in id order if ``docs`` is not file-backed.

    ``position`` distinguishes repeats of the same document. Null text yields only the end token.
    """
    packed_df = pack_documents(
        docs, tokenizer_path(TOKENIZER_FILE), order=stored_row_order(docs)
    )
    return packed_df.withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("pii", mask_personal_data),
    ("mixing", mix_by_curriculum),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each output to Parquet and reading it back.

    Tables are written to ``work_dir``, from which an interrupted run can be resumed, or to the
    shared directory by default.
    """
    return run_stages(Store(spark, work_dir), STAGES, sf_dir)
