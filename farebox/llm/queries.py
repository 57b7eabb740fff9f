"""The jobs of this subpackage over a folder of tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import (
    decontaminate,
    language_id,
    near_duplicates,
    packing,
    quality,
    quality_rules,
    repeated_passages,
    resampling,
    ring_sharding,
    source_audit,
    url_filter,
    vector_search,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: doc_id, n_shingles, component_id, kept."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document's text stands in a benchmark item."""
    return decontaminate.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_file())


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 100-byte strings that occurred before, as sizes and a digest."""
    return repeated_passages.without_repeats(_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    found = language_id.identify_language(_table(spark, data_dir, "documents"), tokenizer_file())
    return found.drop("lettered")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards whose row counts differ by one at most."""
    placed = ring_sharding.assign_shards(_table(spark, data_dir, "documents"), shards=8)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


# Which hosts and paths are taken or left without looking further.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL allowed or blocked, by the rules or by the character models they train."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one."""
    return vector_search.nearest_neighbours(_table(spark, data_dir, "embeddings"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fit for training every document is."""
    return quality.score_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn because they resemble the benchmark texts, and how much every other one does."""
    return resampling.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def documents_by_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document judged by fixed limits and by a classifier that learns from the judged ones."""
    judged = quality_rules.apply_quality_rules(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return judged.select("doc_id", *quality_rules.COUNTS, "base_failed", "kept", "probability")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that set each apart."""
    return source_audit.audit_sources(_table(spark, data_dir, "documents"))
