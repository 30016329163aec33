"""Turn raw documents into packed training sequences: filter, deduplicate, pseudonymise, mix and pack.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Its result is written as
Parquet and read back, so losing an executor only requires recomputing part of one stage.

Every stage treats null as a regular id, language or source value, reads texts of any length without truncation, and
returns empty output for empty input. Extra columns pass through the first four stages regardless of their names.
Duplicate rows are preserved, except by the deduplication stage, which keeps one of them.

Run it as `spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR`.
"""

from __future__ import annotations

import sys
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from stallwatch.llm import queries
from stallwatch.llm.jaccard import JaccardJoinConfig, drop_near_duplicates
from stallwatch.llm.mixing import apply_mix
from stallwatch.llm.pii import pseudonymise_text
from stallwatch.llm.quality import filter_by_quality
from stallwatch.session import build_session
from stallwatch.sources.outputs import Outputs
from stallwatch.workspace import enable_local_folder_fallback

# For local runs only. On a cluster, set spark.checkpoint.dir to a shared directory.
enable_local_folder_fallback(tempfile.mkdtemp)


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars`, if present, after a stage has modified the text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return filter_by_quality(docs, queries.get_quality_vocabulary_paths())


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of exact and near duplicates. Texts with no words are never duplicates."""
    return drop_near_duplicates(docs, JaccardJoinConfig(width=5, percent=80))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms. No rows are dropped, and null text stays null."""
    return _refresh_char_counts(
        docs.withColumn(
            "text",
            pseudonymise_text(col("text"), queries.get_pseudonym_secret(spark))["text"],
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, truncate or drop documents to meet each source's target word count. Texts with no words are dropped."""
    return _refresh_char_counts(apply_mix(docs, queries.plan_training_mix(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including repeats, a position in a training sequence. Null text is treated as empty."""
    return queries.build_packing_manifest(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate),
    ("pii_pseudonyms", replace_personal_data),
    ("source_mix", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on `documents`, write each result to `<stage>.parquet`, and return the final result."""
    outputs = Outputs(spark, output_dir)
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = outputs.write_parquet(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    run_pipeline(build_session(), *sys.argv[1:]).show()
