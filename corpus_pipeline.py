"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept (doc_id, text, lang,
source, n_chars) and returns them in the same columns; the last returns the
place of every document in the training sequences. Stages meet in Parquet
tables, so a lost executor costs at most the stage at hand; once a stage is
done, the tables before its own are deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.decontaminate import contamination
from farebox.llm.language_id import identify_language
from farebox.llm.near_duplicates import near_duplicates
from farebox.llm.packing import pack_documents
from farebox.llm.queries import tokenizer_file
from farebox.llm.repeated_passages import without_repeats
from farebox.llm.tables import delete_tables, noted_tables, stored


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter of any language; others stay even if no document tells its language."""
    return _without(docs, identify_language(docs, tokenizer_file()).where("NOT lettered"))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    return _without(docs, near_duplicates(docs).where("NOT kept"))


def passages_once(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages of 100 bytes and more that occurred before; a character cut in two goes whole."""
    left = without_repeats(docs, whole_characters=True)
    left = left.select("document.*", F.col("kept").cast("string").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
    return left.select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    return _without(docs, contamination(docs, benchmark).where("contaminated"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents in training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("language identification", known_language),
    ("near duplicates", one_of_near_duplicates),
    ("repeated passages", passages_once),
    ("benchmark decontamination", without_benchmarks),
    ("sequence packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    with noted_tables() as written:
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
            delete_tables(spark, written, keep=1)
    return docs
