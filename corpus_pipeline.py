"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's full output and the data directory. All stages except the last
preserve the ``documents`` schema. The first stage drops null and empty texts and the second drops duplicate rows; extra
columns and nulls in other columns pass through. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from lendmart.llm import decontamination, packing, pii, quality, simhash
from lendmart.session import session_builder
from lendmart.sources.storage import make_unique_path, get_shared_dir
from lendmart.sources.tables import read_table_with_inferred_schema


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the baseline check and are likely high quality according to the rule votes."""
    return quality.drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster. Texts with no words form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in the data directory."""
    return decontamination.drop_contaminated(
        docs, read_table_with_inferred_schema(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if present. Preserves all rows and null texts."""
    redacted = pii.redact_personal_data(docs)
    return (
        redacted.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence of at most 2048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the packing plan.

    Each stage is checkpointed as Parquet to ``<output_dir>/<stage>``, by default in the cluster's shared directory,
    so executor loss only reruns tasks of the current stage. ``personal_data`` contains the texts the plan refers to.
    """
    output_dir = output_dir or make_unique_path(get_shared_dir(spark), "corpus")
    docs = read_table_with_inferred_schema(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{name}", compression="zstd")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for each stage's result")
    arguments = parser.parse_args()
    run(session_builder().getOrCreate(), arguments.data, arguments.output).show()
