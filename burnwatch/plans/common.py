"""Shared inputs of the jobs: stored tables and the arrival order of survey lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from burnwatch.sources.tables import read_table


def survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "survey_responses")


def uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "upload_objects")


def employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "conformed_employees")


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_registry")


def topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_messages")


ARRIVAL_ORDER = ["_modified_at", "source_file", "line_no"]


def with_arrival(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Survey lines with ``_modified_at``, the modification time of their export.

    Arrival order is (_modified_at, source_file, line_no). The listing has one row per
    object; an export holding a large share of all lines is joined through a bounded
    broadcast of its listing row, the rest through an ordinary join.
    """
    from burnwatch.operators.skew import split_join
    times = listing.select(F.col("object_key").alias("source_file"),
                           F.col("modified_at").alias("_modified_at"))
    return split_join(lines, times, "source_file", "left").select(*lines.columns, "_modified_at")


def arrival_key() -> F.Column:
    return F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
