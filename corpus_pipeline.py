"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns those it
keeps, with the same columns; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.llm import decontamination, language_id, line_dedup, near_dedup, packing
from churnlens.session import work_path
from churnlens.sources.tables import read_table


def keep_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters or in none of the labelled languages."""
    return language_id.drop_unidentified(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete passages that stand in an earlier document, and documents that held nothing else."""
    return line_dedup.drop_repeated_lines(docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with benchmark passages."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return packing.pack_into_sequences(docs)


STAGES = [
    ("language identification", keep_languages),
    ("line deduplication", dedup_lines),
    ("near-duplicate removal", dedup_documents),
    ("benchmark decontamination", decontaminate),
    ("sequence packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` table; each one's result is stored in the shared work folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, f"pipeline/{name.replace(' ', '-')}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
