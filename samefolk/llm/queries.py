"""Predefined corpus jobs. Each takes ``(spark, data_dir)`` and reports on an entire table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    assert_true,
    coalesce,
    col,
    concat_ws,
    crc32,
    isnull,
    lit,
    regexp_replace,
    sha2,
    size,
    substring_index,
    trim,
)

from samefolk.llm import piece_table, pii, secret_scan, warc
from samefolk.llm.embedding_dedup import find_near_duplicate_vectors
from samefolk.llm.infill import FillInMiddle
from samefolk.llm.mixing import mix_sources
from samefolk.llm.neighbours import build_index
from samefolk.llm.packing import pack_documents
from samefolk.llm.quality import select_high_quality_docs, resample_documents
from samefolk.llm.sharding import shard_documents
from samefolk.llm.spans import Rule, format_spans, sort_by
from samefolk.llm.spelling import find_spelling_variants
from samefolk.llm.substring_dedup import remove_repeats
from samefolk.llm.tables import read_table
from samefolk.llm.text_dedup import find_near_duplicate_texts
from samefolk.llm.tokens import tokenizer_path
from samefolk.runtime.folders import new_folder_path

TOKENIZER_FILE = "word_bpe_49k.json"
# Source weights cycle through 1, 2 and 3, averaged over training. They diverge as it progresses.
CURRICULUM = ((1.5, 0.5), (2.0, 2.0), (2.5, 3.5))
# Scales each log weight down to that of four tokens, so that borderline documents can be sampled.
SAMPLING_TEMPERATURE = 32
N_SHARDS = 8
N_NEIGHBOURS = 20
QUERY_INTERVAL = 20


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = pack_documents(docs, tokenizer_path(TOKENIZER_FILE, tokenizer_dir))
    crc = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset"
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and first position in the training mixture."""
    mixture = mix_sources(
        read_table(spark, data_dir, "documents"), CURRICULUM, cut_last=True
    )
    sample_stats = mixture.draws.groupBy("doc_id").agg(
        F.sum("size").alias("taken"), F.min("position").alias("first_position")
    )
    return mixture.documents.join(sample_stats, "doc_id", "left").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "coalesce(taken, 0) AS taken",
        "first_position",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges and connected component at cosine similarity 0.93, per label."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def _build_span_report(
    findings: DataFrame,
    column: str,
    rules: Sequence[Rule],
    sort_key: Callable[[Column], tuple],
) -> DataFrame:
    """Return each document's match count per rule, a hash of all rule matches, and all findings."""

    def count_matches(kind: str) -> Column:
        return size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")

    sorted_findings = findings.select(
        "doc_id", sort_by(col(column), sort_key).alias("found")
    )
    return sorted_findings.withColumn(
        "base", F.filter("found", lambda span: span["by_rule"])
    ).select(
        "doc_id",
        *[count_matches(rule.kind).alias(f"n_{rule.kind}") for rule in rules],
        sha2(format_spans(col("base")), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, sorted by start then kind, without their values."""
    kinds = lit([*(rule.kind for rule in secret_scan.RULES), "entropy"])
    return _build_span_report(
        secret_scan.scan_secrets(read_table(spark, data_dir, "documents")),
        "secrets",
        secret_scan.RULES,
        lambda span: (span["start"], array_position(kinds, span["kind"])),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size. Identical texts share a shard."""
    manifest = shard_documents(read_table(spark, data_dir, "documents"), N_SHARDS)
    law_expr = "'bytes' AS law"
    grown_shard_expr = "int(NULL) AS grown_shard"
    return manifest.selectExpr(
        "doc_id", "size", "text_crc32", law_expr, "shard", "slot", grown_shard_expr
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th vector, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_INTERVAL == 0)
    return build_index(vectors).search(queries, N_NEIGHBOURS)


def quality_sample(
    spark: SparkSession, data_dir: str, share: float | None = None, seed: int = 0
) -> DataFrame:
    """Weight each document against those labelled high quality, and report whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    target_docs = select_high_quality_docs(docs, read_table(spark, data_dir, "labels"))
    return resample_documents(
        docs, target_docs, seed=seed, share=share, temperature=SAMPLING_TEMPERATURE
    )


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, sorted by kind then start, without their values."""
    kinds = lit(list(pii.PII_KINDS))
    return _build_span_report(
        pii.find_pii(read_table(spark, data_dir, "documents")),
        "pii",
        pii.RULES,
        lambda span: (array_position(kinds, span["kind"]), span["start"]),
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.75 on 5-word shingles."""
    return find_near_duplicate_texts(read_table(spark, data_dir, "documents"))


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC to ``output_dir`` or the shared folder, and read the records back."""
    pages = read_table(spark, data_dir, "pages")
    files = warc.write_archives(pages, output_dir or new_folder_path(spark, "archives"))
    assert_no_error = assert_true(
        isnull("error"), concat_ws(": ", "path", "error")
    ).isNull()
    return (
        warc.read_archives(files)
        .filter(assert_no_error)
        .select(
            warc.parse_page_id("record_id").alias("page_id"),
            "payload_bytes",
            substring_index("payload_digest", ":", -1).alias("payload_digest"),
            "record_type",
            warc.parse_page_id("refers_to").alias("refers_to"),
        )
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 35-word passages; report words removed and a hash of each remaining text."""
    deduplicated = remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = trim(regexp_replace("text", r"\s{2,}+|[\x09-\x0D]", " "))
    digest = sha2(coalesce(normalized_text, lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def word_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each long word in the documents to the common spelling it is a variant of."""
    return find_spelling_variants(read_table(spark, data_dir, "documents"))


def infill_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle splits, with hashes of its output and restored text."""
    fim = FillInMiddle()
    examples = fim.transform(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    output = col("output")
    return piece_table.with_hashes(
        examples,
        output_sha256=(col("pieces"), *fim.buffers("text")),
        restored_sha256=(fim.restored_pieces(output, col("form")), output),
    ).drop("text", "pieces", "output")


JOBS = (
    packed_pieces,
    curriculum_mix,
    embedding_duplicates,
    secret_report,
    shard_manifest,
    nearest_neighbours,
    quality_sample,
    pii_report,
    text_duplicates,
    archived_pages,
    repeated_passages,
    word_variants,
    infill_examples,
)
