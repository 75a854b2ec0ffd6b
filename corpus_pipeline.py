"""Turn raw documents into training tokens.

The stages drop toxic documents, exact copies and near copies, mix the sources to their target
weights and encode what is left. Each stage's result is stored before the next one reads it, so
a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from burnwatch.llm import bpe, exact_dedup, mixing, near_dedup, toxicity
from burnwatch.llm.jobs import TOXIC_FROM, documents
from burnwatch.session import new_workspace
from burnwatch.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model learnt from all labels does not find toxic."""
    return toxicity.drop_toxic(docs, read_table(spark, data_dir, "labels"), TOXIC_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that is equal but for white space."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of all sources at their weights; those taken twice come twice."""
    return mixing.take_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the last one's stored result."""
    folder = new_workspace(spark, "corpus")
    docs = documents(spark, data_dir)
    for i, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"stage-{i}.parquet")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
