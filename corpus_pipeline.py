"""Turn raw documents into packed training sequences, in five stages.

Each stage takes the documents that the one before it kept. Its result is written to the
session's shared folder and read again, so a lost executor never sets back an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardpulse.llm.common import stored
from cardpulse.llm.decontamination import without_contaminated
from cardpulse.llm.lines import drop_repeated_lines
from cardpulse.llm.packing import pack_documents
from cardpulse.llm.quality import keep_good_documents
from cardpulse.llm.simhash import one_of_each_group
from cardpulse.llm.tokens import vocabulary_path
from cardpulse.tables import read_table


def quality_filter(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    return keep_good_documents(docs, read_table(spark, tables_dir, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that stand in earlier documents or lines."""
    return drop_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return one_of_each_group(docs)


def benchmark_filter(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain benchmark passages."""
    return without_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def sequence_packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences: one row per piece."""
    return pack_documents(docs, vocabulary_path())


STAGES = [
    ("quality filter", quality_filter),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("benchmark filter", benchmark_filter),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
