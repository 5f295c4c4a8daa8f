"""Prepares a text corpus for training, stage by stage.

Every stage takes the documents that its predecessor kept and writes its result
to the shared folder, so a failed run loses one stage and none keeps its input in
memory.  All stages but the last return the columns of ``documents``; the last
returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cartwheel.llm import byte_bpe, decontaminate, near_dedup, quality_rules, secret_scan
from cartwheel.llm.common import stored


def good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return near_dedup.keep_one_of_each_group(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no benchmark passage."""
    return decontaminate.without_benchmark_passages(
        docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def masked_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked."""
    return secret_scan.mask_secrets(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document."""
    return byte_bpe.encoded(docs, os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS))


STAGES = [
    ("quality rules", good_text),
    ("near-duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("secret scan", masked_secrets),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
