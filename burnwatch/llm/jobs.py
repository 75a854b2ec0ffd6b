"""Corpus jobs over stored tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

Models are learnt from part of the labelled documents, chosen by a checksum of the document id,
so that the rest can measure them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from burnwatch.llm import (bpe, exact_dedup, language, license_scan, mixing, near_dedup,
                           near_vectors, repeated_passages, secret_scan, sharding, toxicity)
from burnwatch.sources.tables import read_table

TOXIC_FROM = 0.3                # score from which a text counts as toxic

EXACT_COPIES_SQL = """
WITH texts AS (
  SELECT doc_id, length(coalesce(text, '')) AS size,
         sha256(regexp_replace(coalesce(text, ''), '[\\x20\\x09-\\x0D]', '', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id, first_value(doc_id) OVER best AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER best AS kept, text_sha256
FROM texts WINDOW best AS (PARTITION BY text_sha256 ORDER BY size DESC, doc_id)
"""


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def held_out(id_col: str, parts: int, part: int):
    """Whether the CRC-32 of an id, written as text, leaves ``part`` when divided."""
    return F.crc32(F.col(id_col).cast("string")) % parts == part


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every text, to mask them before training."""
    return secret_scan.scan_secrets(documents(spark, data_dir))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies of another but for white space, and which one stays."""
    return exact_dedup.find_copies(documents(spark, data_dir))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 0.8 of their word shingles in order."""
    return near_dedup.group_near_copies(documents(spark, data_dir))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a training mix takes from every document."""
    return mixing.mix(documents(spark, data_dir))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices that documents carry."""
    return license_scan.scan_licenses(documents(spark, data_dir))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every text without passages of 400 bytes that repeat in the corpus."""
    return repeated_passages.remove_repeats(documents(spark, data_dir))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and checksums of every text's ids and decoded text."""
    return bpe.encode_documents(documents(spark, data_dir), with_ids=False)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every text, by a model learnt from two thirds of the labelled documents."""
    found = language.identify_languages(documents(spark, data_dir),
                                        allowed=lambda c: ~held_out(c, 3, 1))
    return found.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every text, by a model learnt from three quarters of the labels."""
    found = toxicity.score_documents(documents(spark, data_dir),
                                     read_table(spark, data_dir, "labels"),
                                     allowed=lambda c: ~held_out(c, 4, 2))
    return found.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score",
                        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def vector_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of one label that nearly coincide, and which one of each group stays."""
    return near_vectors.link_vectors(read_table(spark, data_dir, "embeddings"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and place of every document, and where it would move if there were one more."""
    return sharding.assign_shards(documents(spark, data_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
