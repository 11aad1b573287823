"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before kept, as a table, and returns the next table.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from strata.llm import exact_dedup, mixing, near_dedup, packing, quality_rules
from strata.llm.tables import saved


def quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves, or lie far outside their language and source."""
    return quality_rules.drop_rejected(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat and drop documents so that the sources have their target weights."""
    return mixing.mixed(docs)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Turn documents into token ids, each piece with its place in a training sequence."""
    return packing.pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")


STAGES = [
    ("quality rules", quality),
    ("exact dedup", exact_copies),
    ("near dedup", near_copies),
    ("mix sources", mix),
    ("pack sequences", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``source_dir``, each one's result written and read again."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
