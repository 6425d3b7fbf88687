"""From raw documents to token files, stage by stage.

Each stage takes the documents that the one before it kept and returns a
DataFrame, which is stored as Parquet and read again for the next stage.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.llm.decontamination import without_leaks
from lineworks.llm.mixing import mixed_documents
from lineworks.llm.near_dedup import one_of_each_group
from lineworks.llm.quality_rules import passing
from lineworks.llm.token_files import encoded
from lineworks.session import build_session, materialize


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that break no quality rule."""
    return passing(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return without_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document, those of rarer sources up to twice."""
    return mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files, and where each document lies in them."""
    return encoded(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mixing", mixture),
    ("token files", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(build_session(), sys.argv[1]).orderBy(F.col("start")).write.parquet(sys.argv[2])
