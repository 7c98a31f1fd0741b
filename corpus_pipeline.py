"""From raw documents to token ids: filter, deduplicate, decontaminate, mix and encode.

Each stage takes the session, the documents that the stage before it kept and
the folder of the tables.  Its result is written before the next stage reads
it, so a lost executor costs one stage at most, and removed once the next
result is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.llm import decontamination, mixing, quality, simhash, tokens
from emberline.sources.tables import Scratch, input_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    # Short documents are worth keeping; the ratios tell the bad ones among them.
    return quality.good_documents(docs, min_words=1)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return simhash.without_near_duplicates(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return decontamination.without_leaks(docs, input_table(spark, tables_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mixing.mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return tokens.tokenized(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark leaks", benchmark_leaks),
    ("source mix", source_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the index of the token files."""
    scratch = Scratch(spark, "corpus")
    docs = input_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        before, docs = docs, scratch.store(stage(spark, docs, tables_dir))
        scratch.drop(*[before] if id(before) in scratch.made else [])
    return docs
