"""Loads of landed files: survey exports into the three employee tables, and predictions files
into the stored predictions."""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, functions as F

from burnwatch.operators.columns import require_key, require_types, typed
from burnwatch.plans import batch
from burnwatch.sinks.tables import Warehouse
from burnwatch.sources.files import FILE, LINE, scan_csv_by_header
from burnwatch.sources.listing import last_segment
from burnwatch.specs import (PREDICTION_COLUMNS, PREDICTION_DDL, SILVER_TYPES, SURVEY_COLUMNS,
                             SURVEY_TO_SILVER)

EXPORT_TYPES = {c: SILVER_TYPES[SURVEY_TO_SILVER[c]] for c in SURVEY_COLUMNS}

PREDICTIONS, LOADED_FILES = "predictions", "loaded_files"
FILE_TYPES = {"id_funcionario": "bigint", "prediction": "int", "probability": "double",
              "raw_features": "string", "predicted_at": "timestamp_ntz"}
# Ids of a predictions file start at the epoch seconds of its name times this.
IDS_PER_FILE = 1 << 32


def name_below(root: str, path: Column) -> Column:
    """A file's name below ``root``, from the path that Spark reports, where some characters are
    written as %XX."""
    plain = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    root = urlparse(root).path.rstrip("/") + "/"
    return F.substring(plain, F.instr(plain, root) + len(root), F.length(plain))


def load_exports(wh: Warehouse, listing: DataFrame, root: str) -> dict:
    """Load the survey exports that ``listing`` (``object_key``, ``modified_at``) names below
    ``root`` into bronze, silver and gold.

    Bronze takes every line as text. Silver takes each new employee's first line in order of
    arrival, typed; an export that lacks a column gives NULL. A line without employee id, or a
    value that does not fit its column, rejects the load before any table changes. Returns rows
    offered and inserted per table.
    """
    keys = [r[0] for r in listing.select("object_key").distinct().collect()]
    scanned = scan_csv_by_header(wh.spark, [f"{root.rstrip('/')}/{k}" for k in keys], SURVEY_COLUMNS)
    staged = wh.scratch("exports")
    scanned.select(*SURVEY_COLUMNS, name_below(root, F.col(FILE)).alias("source_file"),
                   F.col(LINE).alias("line_no")).write.parquet(staged)
    lines = wh.spark.read.parquet(staged)
    require_key(lines, ["EmployeeID"])
    require_types(lines, EXPORT_TYPES)
    n = batch.ingest_bronze(wh, lines)
    fitting = lines.select(*[typed(F.col(c), t).alias(c) for c, t in EXPORT_TYPES.items()],
                           "source_file", "line_no")
    _, silver = batch.load_silver(wh, fitting, listing)
    _, gold = batch.load_gold(wh, wh.read(batch.SILVER))
    return {"bronze": {"offered": n, "inserted": n}, "silver": silver, "gold": gold}


def load_prediction_files(wh: Warehouse, files: list[str]) -> int:
    """Load those of ``files`` (paths ending in ``predictions_<epoch seconds>.csv``) that were not
    loaded before into the predictions table; returns how many.

    New ids lie in a range that belongs to the file's time, so they rise from file to file
    whatever the order of loading, and a late file changes nothing stored. The list of loaded
    files is written last: a load that broke off is repeated in full and replaces what it left.
    """
    wh.create_declared(PREDICTIONS, PREDICTION_DDL + ", file string", partitioned_by="file")
    wh.create_declared(LOADED_FILES, "file string, first_id bigint, last_id bigint, rows bigint")
    spark = wh.spark
    offered = spark.createDataFrame([(f,) for f in files], "path string").withColumn(
        "file", last_segment(F.col("path")))
    new = [r.path for r in offered.join(wh.read(LOADED_FILES), "file", "left_anti").collect()]
    if not new:
        return 0
    lines = scan_csv_by_header(spark, new, list(FILE_TYPES))
    staged = wh.scratch("predictions")
    lines.withColumn("file", last_segment(F.col(FILE))).write.parquet(staged)
    lines = spark.read.parquet(staged)
    require_types(lines, FILE_TYPES)
    seconds = F.regexp_extract("file", r"_([0-9]+)\.csv$", 1).cast("long")
    rows = lines.select(
        (seconds * IDS_PER_FILE + F.col(LINE) % IDS_PER_FILE).alias("id_pred"),
        *[typed(F.col(c), t).alias(c) for c, t in FILE_TYPES.items()], "file")
    wh.replace_partitions(PREDICTIONS, rows.repartition("file"))
    ranges = rows.groupBy("file").agg(F.min("id_pred").alias("first_id"), F.max("id_pred").alias(
        "last_id"), F.count(F.lit(1)).alias("rows"))
    # Files without a line are done, too.
    done = spark.createDataFrame([(f,) for f in new], "path string").select(
        last_segment(F.col("path")).alias("file"))
    wh.append(LOADED_FILES, done.join(ranges, "file", "left"))
    return len(new)


def stored_predictions(wh: Warehouse) -> DataFrame:
    return wh.read(PREDICTIONS).select(*PREDICTION_COLUMNS)
