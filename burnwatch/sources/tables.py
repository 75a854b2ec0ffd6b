"""Stored tables kept as one Parquet dataset per table under a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A whole stored table, in no defined order. Filters and projections applied later
    are pushed into the Parquet scan by the optimizer."""
    return spark.read.parquet(table_path(data_dir, name))
