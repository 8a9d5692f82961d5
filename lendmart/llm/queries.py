"""Queries that run each operator on a full table in a data directory and return flat, easily compared results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, crc32, lower, lpad, sha2, size

from lendmart.llm import (
    decontamination,
    packing,
    pii,
    quality,
    secret_scan,
    simhash,
    token_files,
    toxicity,
)
from lendmart.llm.corpus import text_or_empty
from lendmart.llm.spans import sort_by_start, format_findings, replacement_edits
from lendmart.llm.token_counts import count_tokens
from lendmart.sources.storage import make_unique_path, get_shared_dir
from lendmart.sources.tables import read_table_with_inferred_schema

STORED_END_ID = 2
TOXIC_FROM = 0.7


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_with_inferred_schema(spark, data_dir, "documents")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of known-pattern matches, and all spans by kind, then start."""
    findings_df = pii.find_personal_data(read_documents(spark, data_dir))
    return _build_span_report(
        findings_df, pii.SEED_KINDS, concat("known", "discovered")
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of known-pattern matches, and all spans by start, then kind."""
    findings_df = secret_scan.find_secrets(read_documents(spark, data_dir))
    return _build_span_report(
        findings_df,
        secret_scan.KNOWN_KINDS,
        sort_by_start(concat("known", "discovered")),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count before and after redacting PII that matches known patterns."""
    counts_df = count_tokens(
        read_documents(spark, data_dir),
        replacement_edits(pii.seed_findings(text_or_empty())),
    )
    return counts_df.selectExpr(
        "doc_id",
        "n_tokens_before AS n_tokens",
        "n_edits",
        "n_tokens AS n_tokens_redacted",
        "reencoded_chars",
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk when packed into 2048-token sequences."""
    return packing.pack_documents(read_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality signals and its keep/drop decision, with a confidence score and reasons."""
    signal_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored_df = quality.score_quality(read_documents(spark, data_dir))
    return scored_df.select(
        "doc_id", *signal_columns, "base_failed", "kept", "quality", "objections"
    )


def token_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, under the shared directory by default, and read its entries back."""
    output_dir = output_dir or make_unique_path(get_shared_dir(spark), "token_store")
    token_files.write_token_store(
        read_documents(spark, data_dir), output_dir, STORED_END_ID
    )
    return token_files.read_token_store(spark, output_dir, with_ids=False)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the minimum id in its near-duplicate group."""
    groups_df = simhash.group_near_duplicates(read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which one."""
    benchmark_df = read_table_with_inferred_schema(spark, data_dir, "benchmark")
    return decontamination.flag_contaminated(
        read_documents(spark, data_dir), benchmark_df
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with one third of the labels held out, then score every document."""
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs = read_documents(spark, data_dir)
    model = toxicity.train_toxicity(
        docs,
        read_table_with_inferred_schema(spark, data_dir, "labels").filter(~is_held_out),
    )
    predicted = (col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def _build_span_report(
    findings_df: DataFrame, kinds: Sequence[str], all_spans: Column
) -> DataFrame:
    def count_findings(kind: str) -> Column:
        return (
            size(F.filter("known", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return findings_df.select(
        "doc_id",
        *map(count_findings, kinds),
        sha2(format_findings(col("known")), 256).alias("base_sha256"),
        format_findings(all_spans).alias("spans"),
        size("discovered").cast("long").alias("n_discovered"),
    )
