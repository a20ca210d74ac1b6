"""Prepares the documents of a folder for training: quality, near-duplicates, benchmarks, privacy, packing.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written as Parquet and read
again as the next stage's documents. All but the last return the columns of `documents`.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdsift.llm import benchmark_overlap, harmonic_packing, near_documents, pseudonyms, quality, tables
from crowdsift.session import checkpoint_dir


def accept_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that a classifier fitted on the labels accepts; all of them if there is nothing to learn."""
    model = quality.train(docs, labels)
    if not model.weights.any():
        return docs
    return quality.with_scores(docs, model, "_score").where(F.col("_score") >= quality.ACCEPT).drop("_score")


def accept_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the quality classifier accepts."""
    return accept_documents(docs, tables.read(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose 5-word shingles overlap to 80 %."""
    return near_documents.keep_one_of_each_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that don't hold benchmark items."""
    return benchmark_overlap.without_benchmark(docs, tables.read(spark, folder, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put pseudonyms in place of personal data."""
    return pseudonyms.replace_personal_data(docs, pseudonyms.session_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens."""
    return harmonic_packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], harmonic_packing.VOCABULARY))


STAGES = [
    ("quality", accept_quality),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_passages),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = tables.read(spark, folder, "documents")
    target = f"{checkpoint_dir(spark).rstrip('/')}/pipeline/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
