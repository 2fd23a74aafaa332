"""From raw documents to training sequences: filter, dedupe, mix and pack a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.exact_dedup import drop_copies
from tidewater.llm.frames import saved, table
from tidewater.llm.mixing import mixed
from tidewater.llm.near_dedup import drop_near_copies
from tidewater.llm.packing import pack
from tidewater.llm.quality import keep_good


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the classifier, learned from the labels, finds poor."""
    return keep_good(docs, table(spark, data_dir, "labels"))


def exact_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of documents that differ in white space only."""
    return drop_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of near copies."""
    return drop_near_copies(docs)


def mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop and repeat documents until the sources have their target shares."""
    return mixed(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack(docs)


STAGES = [
    ("quality", quality),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of ``<data_dir>/documents.parquet``; each stage starts from the last one's files."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
