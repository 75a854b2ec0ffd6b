"""Erasing all that is stored about employees who asked for it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from burnwatch.functions import payload as pl
from burnwatch.functions.flags import strip_blanks
from burnwatch.functions.literals import with_json
from burnwatch.operators.columns import whole_number
from burnwatch.session import materialize
from burnwatch.sources.tables import read_table, table_path

# Tables whose rows name an employee, and the added columns that hold the ids.
PERSONAL = {"survey_responses": ["_id"], "conformed_employees": ["_id"],
            "topic_messages": ["_id", "_inner_id"], "prediction_log": ["_id", "_inner_id"]}
VERSIONS = "prediction_versions"


def with_ids(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A stored table with the employee ids that each row names, in the columns of ``PERSONAL``."""
    rows = read_table(spark, data_dir, table)
    if table == "survey_responses":
        return rows.withColumn("_id", F.col("EmployeeID"))
    if table == "conformed_employees":
        return rows.withColumn("_id", F.col("id_funcionario"))
    if table == "topic_messages":
        pl.allow_repeated_keys(spark)
        rows = rows.withColumns({"_id": whole_number(strip_blanks(F.col("message_key"))),
                                 "_text": F.col("payload").cast("string")})
    else:
        rows = with_json(rows.withColumn("_id", F.col("id_funcionario")), "raw_features", "_text", "_was_json")
    inner = F.when(pl.is_object(F.col("_json"), F.col("_text")),
                   pl.as_integral(F.variant_get("_json", "$.id_funcionario", "variant")))
    return rows.withColumn("_json", pl.payload_json(F.col("_text"))).withColumn("_inner_id", inner)


def named_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id_funcionario`` of every employee that some stored row names."""
    ids = [with_ids(spark, data_dir, table).select(F.explode(F.array(*columns)).alias("id_funcionario"))
           for table, columns in PERSONAL.items()]
    return reduce(DataFrame.union, ids).where("id_funcionario IS NOT NULL").distinct()


def erase(spark: SparkSession, data_dir: str, requests: DataFrame, out_dir: str) -> DataFrame:
    """Write the five tables that hold personal data to ``out_dir`` without the rows about the
    employees in ``requests`` (``id_funcionario``), and count the rows of each before and after.

    A row is about an employee if its id column, message key, payload or logged features name the
    employee. Records of which model made a prediction go with the prediction. The stored tables
    stay as they are, so a run that fails is simply repeated; the caller puts the new ones in place.
    """
    requests = materialize(requests.select(F.col("id_funcionario").cast("bigint").alias("_asked"))
                           .where("_asked IS NOT NULL").distinct())
    for table, columns in PERSONAL.items():
        rows = with_ids(spark, data_dir, table)
        for c in columns:
            rows = rows.join(requests, F.col(c) == F.col("_asked"), "left_anti")
        rows.select(*read_table(spark, data_dir, table).columns).write.parquet(table_path(out_dir, table))

    named = with_ids(spark, data_dir, "prediction_log").select(
        F.col("id_pred").alias("_erased"), F.explode(F.array(*PERSONAL["prediction_log"])).alias("_named"))
    erased = named.join(requests, F.col("_named") == F.col("_asked"), "left_semi")
    (read_table(spark, data_dir, VERSIONS).join(erased, F.col("id_pred") == F.col("_erased"), "left_anti")
     .write.parquet(table_path(out_dir, VERSIONS)))

    counts = []
    for table in [*PERSONAL, VERSIONS]:
        before = read_table(spark, data_dir, table).count()
        left = read_table(spark, out_dir, table).count()
        counts.append((table, before, before - left, left))
    return spark.createDataFrame(
        counts, "table_name string, rows_before bigint, rows_removed bigint, rows_left bigint")
