"""Jobs that run the operators with production settings on a directory of `<table>.parquet` tables."""

from __future__ import annotations

import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length, size

from stallwatch.llm.embeddings import CosineSearchConfig, cluster_embeddings
from stallwatch.llm.extraction import extract_main_text
from stallwatch.llm.jaccard import JaccardJoinConfig, cluster_near_duplicates
from stallwatch.llm.licences import scan_licences, build_standard_catalogue
from stallwatch.llm.mixing import plan_mix, round_robin_weights
from stallwatch.llm.packing import pack_pieces, tokenise_and_chunk
from stallwatch.llm.pii import pseudonymise_documents
from stallwatch.llm.quality import evaluate_quality
from stallwatch.llm.sharding import assign_shards, shard_for_key
from stallwatch.llm.vocabulary import vocabulary_path

QUALITY_VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
TRAINING_VOCABULARY = "word_bpe_49k.json"
SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT_ID = 1
SHARD_COUNT = 8

SECRET_CONFIG_KEY = "spark.stallwatch.pseudonym.secret"
_DEMO_SECRET = "not a secret"

log = logging.getLogger(__name__)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `pages` or `embeddings` table."""
    return spark.read.parquet(posixpath.join(data_dir, f"{table_name}.parquet"))


def get_quality_vocabulary_paths() -> list[str]:
    """Return the paths of the vocabularies used for quality evaluation."""
    return list(map(vocabulary_path, QUALITY_VOCABULARIES))


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the pseudonymisation secret from the session config, falling back to a public demo value."""
    if secret := spark.conf.get(SECRET_CONFIG_KEY, None):
        return secret
    log.warning(
        "%s is not set, so anyone can undo these pseudonyms.", SECRET_CONFIG_KEY
    )
    return _DEMO_SECRET


def plan_training_mix(docs_df: DataFrame) -> DataFrame:
    """Plan a mix 1.5 times the corpus size, with round-robin source weights of 5, 2 and 1 and at most two epochs."""
    return plan_mix(docs_df, round_robin_weights([5, 2, 1]), volume=1.5, max_epochs=2)


def build_packing_manifest(docs_df: DataFrame) -> DataFrame:
    """Return each document chunk's position in the training sequences, replacing its token ids with a checksum."""
    chunks_df = tokenise_and_chunk(
        docs_df,
        vocabulary_path(TRAINING_VOCABULARY),
        SEQUENCE_LENGTH,
        END_OF_DOCUMENT_ID,
    )
    return pack_pieces(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    return plan_training_mix(read_corpus_table(spark, data_dir, "documents"))


def pii_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the PII in each document and report the replacements."""
    docs_df = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymise_documents(docs_df, get_pseudonym_secret(spark)).withColumn(
        "n_replaced", size("replacements").cast("long")
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def jump_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an eight-shard manifest of each document's size, checksum, position and shard after resharding to nine."""
    content = coalesce("text", lit("")).cast("binary")
    manifest_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return assign_shards(manifest_df, SHARD_COUNT).withColumn(
        "grown_shard", shard_for_key(col("doc_id"), SHARD_COUNT + 1)
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document and report the terms of the most restrictive one."""
    return scan_licences(
        read_corpus_table(spark, data_dir, "documents"), build_standard_catalogue(spark)
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules."""
    return evaluate_quality(
        read_corpus_table(spark, data_dir, "documents"), get_quality_vocabulary_paths()
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard similarity threshold of 0.85."""
    return cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"),
        JaccardJoinConfig(width=4, percent=85),
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document, or each chunk of a long one, in packed sequences of 4,096 tokens."""
    return build_packing_manifest(read_corpus_table(spark, data_dir, "documents"))


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and cluster, using a cosine similarity threshold of 0.9."""
    return cluster_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), CosineSearchConfig(cosine=0.9)
    )
