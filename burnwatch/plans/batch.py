"""Batch loads: survey export -> raw (bronze) -> conformed (silver) -> analytic (gold),
plus the training extract, CSV export, table creation and file selection jobs.

Tables live in a :class:`burnwatch.sinks.tables.Warehouse` of the run. Jobs that start
from a stored table seed it from the given data folder, then load into it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from burnwatch.operators.columns import rename_present, require_key
from burnwatch.plans import common
from burnwatch.sinks.files import write_csv
from burnwatch.sinks.tables import Warehouse
from burnwatch.sources.files import scan_csv, scan_with_fallback as _fallback
from burnwatch.sources.listing import csv_exports, latest_by_name, latest_csv
from burnwatch.sources.tables import read_table
from burnwatch.specs import (GOLD_COLUMNS, GOLD_DDL, GOLD_TYPES, SILVER_COLUMNS,
                             SILVER_DDL, SILVER_KEY, SILVER_SCHEMA, SURVEY_COLUMNS,
                             SURVEY_PREFIX, SURVEY_TO_SILVER)

BRONZE, SILVER, GOLD = "bronze_employees", "silver_employees", "gold_employees"


# -- building blocks ------------------------------------------------------------------------

def export_lines(lines: DataFrame, object_key: str) -> DataFrame:
    """The lines of one landed export (survey rows with that source file)."""
    return lines.where(F.col("source_file") == object_key)


def ingest_bronze(wh: Warehouse, lines: DataFrame) -> int:
    """Append an export's lines unchanged to bronze, creating it from the first load's
    names and widened types. A rerun appends the same lines again."""
    wh.create_inferred(BRONZE, lines)
    n = lines.count()
    wh.append(BRONZE, lines)
    return n


def conform_to_silver(bronze_lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Bronze lines renamed to the silver names, with the arrival-order columns."""
    ordered = common.with_arrival(bronze_lines, listing)
    return rename_present(ordered, SURVEY_TO_SILVER)


def load_silver(wh: Warehouse, bronze_lines: DataFrame, listing: DataFrame) -> tuple[DataFrame, dict]:
    """Insert, for each employee not yet in silver, their first line in arrival order.
    A NULL employee id rejects the load before anything is written."""
    wh.create_declared(SILVER, SILVER_DDL, key=[SILVER_KEY])
    conformed = conform_to_silver(bronze_lines, listing)
    incoming = conformed.select(*SILVER_COLUMNS, *common.ARRIVAL_ORDER)
    inserted, counts = wh.insert_if_absent(SILVER, incoming, [SILVER_KEY],
                                           order=common.ARRIVAL_ORDER)
    return inserted, counts


def gold_rows(silver: DataFrame) -> DataFrame:
    """The 14 gold columns of silver rows, label as double; no aggregation or filter."""
    return silver.select([F.col(c).cast(GOLD_TYPES[c]).alias(c) for c in GOLD_COLUMNS])


def load_gold(wh: Warehouse, silver: DataFrame) -> tuple[DataFrame | None, dict]:
    """Insert silver employees not yet in gold. Empty silver stops without writing (the
    gold table is not even created) and returns no rows."""
    if silver.isEmpty():
        return None, {"offered": 0, "inserted": 0}
    wh.create_declared(GOLD, GOLD_DDL, key=[SILVER_KEY])
    return wh.insert_if_absent(GOLD, gold_rows(silver), [SILVER_KEY])


def _gold_or_empty(wh: Warehouse) -> DataFrame:
    if wh.exists(GOLD):
        return wh.read(GOLD)
    return wh.spark.createDataFrame([], GOLD_DDL)


def seed_silver(wh: Warehouse, stored: DataFrame) -> None:
    """Create silver and copy the stored conformed rows into it."""
    wh.create_declared(SILVER, SILVER_DDL, key=[SILVER_KEY])
    wh.append(SILVER, stored)


# -- jobs -----------------------------------------------------------------------------------

def bronze_ingest(spark: SparkSession, data_dir: str, prefix: str = SURVEY_PREFIX) -> DataFrame:
    """Ingest the newest CSV export under ``prefix`` twice into an empty bronze table and
    return bronze (two copies of every line). No matching export leaves no rows."""
    wh = Warehouse(spark, "bronze")
    listing = common.uploads(spark, data_dir)
    try:
        key = latest_csv(listing, prefix).first()["object_key"]
    except FileNotFoundError:
        return common.survey(spark, data_dir).limit(0)
    lines = export_lines(common.survey(spark, data_dir), key)
    ingest_bronze(wh, lines)
    ingest_bronze(wh, lines)
    return wh.read(BRONZE)


def silver_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every bronze line into the stored silver table (insert if absent, first line
    per employee in arrival order), record rows offered and inserted in the runs table, and
    return silver after the load."""
    wh = Warehouse(spark, "silver")
    seed_silver(wh, common.employees(spark, data_dir))
    _, counts = load_silver(wh, common.survey(spark, data_dir), common.uploads(spark, data_dir))
    wh.record_run(uuid.uuid4().hex, {"silver": (counts["offered"], counts["inserted"])})
    return wh.read(SILVER)


def gold_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the gold table from stored silver into an empty gold table; rows offered and
    inserted go to the runs table. Empty silver writes nothing and gives no rows."""
    wh = Warehouse(spark, "gold")
    _, counts = load_gold(wh, common.employees(spark, data_dir))
    wh.record_run(uuid.uuid4().hex, {"gold": (counts["offered"], counts["inserted"])})
    return _gold_or_empty(wh)


def refresh(spark: SparkSession, data_dir: str, wh: Warehouse,
            prefix: str | None = SURVEY_PREFIX) -> dict:
    """Bronze, silver and gold loads for every landed export; row counts per stage are
    recorded in the runs table. Loading all exports' lines in one job and then keeping the
    first line per employee in arrival order gives the same silver table as loading the
    exports one by one in arrival order with insert-if-absent."""
    lines = common.survey(spark, data_dir)
    listing = common.uploads(spark, data_dir)
    if prefix is not None:
        exports = csv_exports(listing, prefix).select(F.col("object_key").alias("source_file"))
        lines = lines.join(exports, "source_file", "left_semi").select(*lines.columns)
    require_key(lines, ["EmployeeID"])
    seed_silver(wh, common.employees(spark, data_dir))
    bronze_n = ingest_bronze(wh, lines)
    _, silver_counts = load_silver(wh, wh.read(BRONZE), listing)
    silver = wh.read(SILVER)
    _, gold_counts = load_gold(wh, silver)
    counts = {"bronze": (bronze_n, bronze_n),
              "silver": (silver_counts["offered"], silver_counts["inserted"]),
              "gold": (gold_counts["offered"], gold_counts["inserted"])}
    wh.record_run(uuid.uuid4().hex, counts)
    return counts


def survey_batch_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end refresh over every landed export; returns the gold table."""
    wh = Warehouse(spark, "refresh")
    refresh(spark, data_dir, wh)
    return _gold_or_empty(wh)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows offered to and inserted into bronze, silver and gold by one refresh of every
    survey line, read back from the runs table."""
    wh = Warehouse(spark, "summary")
    refresh(spark, data_dir, wh, prefix=None)
    return wh.read("runs").select("stage", "rows_offered", "rows_inserted")


def training_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export stored silver to a CSV folder with a header and read it back with the
    declared silver types. Empty silver writes nothing."""
    silver = common.employees(spark, data_dir)
    if silver.isEmpty():
        return spark.createDataFrame([], SILVER_SCHEMA)
    wh = Warehouse(spark, "extract")
    path = wh.scratch("training_extract")
    write_csv(silver, path)
    return scan_csv(spark, path, schema=SILVER_SCHEMA)


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored prediction table to CSV and read it back with its declared types."""
    preds = common.predictions(spark, data_dir)
    schema = preds.schema
    wh = Warehouse(spark, "export")
    path = wh.scratch("predictions_csv")
    if preds.isEmpty():
        return preds.limit(0)
    write_csv(preds, path)
    return scan_csv(spark, path, schema=schema)


def create_table_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create raw bronze from the export's names and widened types; return its columns.
    A second call leaves the table as it is."""
    wh = Warehouse(spark, "ddl")
    frame = common.survey(spark, data_dir)
    wh.create_inferred(BRONZE, frame)
    wh.create_inferred(BRONZE, frame.select(F.lit(1).alias("other")))
    return wh.describe(BRONZE).drop("nullable")


def create_table_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create silver with its declared schema and key and store the conformed employees; a
    second creation leaves the table and its rows as they are. Returns its columns."""
    wh = Warehouse(spark, "ddl")
    seed_silver(wh, common.employees(spark, data_dir))
    wh.create_declared(SILVER, "other bigint", key=["other"])
    return wh.describe(SILVER)


def append_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append survey rows without SalaryRange and line_no, columns reversed, to an empty
    table with the survey schema; omitted columns come back NULL."""
    wh = Warehouse(spark, "append")
    s = common.survey(spark, data_dir)
    wh.create_inferred("survey_copy", s)
    incoming = s.drop("SalaryRange", "line_no")
    wh.append("survey_copy", incoming.select(*reversed(incoming.columns)))
    return wh.read("survey_copy")


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert conformed survey lines whose employee is not stored; returns only the rows
    inserted (the first line per new employee in arrival order)."""
    wh = Warehouse(spark, "insert")
    seed_silver(wh, common.employees(spark, data_dir))
    inserted, _ = load_silver(wh, common.survey(spark, data_dir), common.uploads(spark, data_dir))
    return inserted


def _default_export(listing: DataFrame, lines: DataFrame, prefix: str) -> str | None:
    keys = lines.select(F.col("source_file").alias("object_key")).distinct()
    row = (csv_exports(listing, prefix).join(keys, "object_key", "left_semi")
           .agg(F.min("object_key")).first())
    return row[0]


def scan_survey_csv(spark: SparkSession, data_dir: str, object_key: str | None = None,
                    prefix: str = SURVEY_PREFIX) -> DataFrame:
    """The lines of one named export as landed; by default the first export by key."""
    lines = common.survey(spark, data_dir)
    key = object_key or _default_export(common.uploads(spark, data_dir), lines, prefix)
    return export_lines(lines, key or "").select(*SURVEY_COLUMNS, "line_no")


def latest_survey_file(spark: SparkSession, data_dir: str,
                       prefix: str = SURVEY_PREFIX) -> DataFrame:
    """The most recently modified CSV export under ``prefix`` (error when none)."""
    return latest_csv(common.uploads(spark, data_dir), prefix)


def latest_predictions_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported predictions file whose name sorts last (empty when none)."""
    return latest_by_name(common.uploads(spark, data_dir))


def scan_with_fallback(spark: SparkSession, data_dir: str,
                       extract_path: str | None = None) -> DataFrame:
    """Training input: the CSV extract if readable, else stored silver, else empty."""
    path = extract_path or f"{data_dir.rstrip('/')}/_extracts/silver_csv"
    return _fallback(spark, [lambda: scan_csv(spark, path, schema=SILVER_SCHEMA).select("*"),
                             lambda: read_table(spark, data_dir, "conformed_employees")],
                     SILVER_SCHEMA)


# -- the same results stated as SQL (DuckDB, tables as views under their names) ------------

_SILVER_SELECT = ", ".join(f"{e} AS {s}" for e, s in zip(SURVEY_COLUMNS, SILVER_COLUMNS))

# First line per new employee, in arrival order.
INSERT_IF_ABSENT_SQL = f"""
SELECT * EXCLUDE (rn, modified_at, source_file, line_no) FROM (
  SELECT {_SILVER_SELECT}, u.modified_at, s.source_file, s.line_no,
         row_number() OVER (PARTITION BY s.EmployeeID
                            ORDER BY u.modified_at NULLS FIRST, s.source_file, s.line_no) AS rn
  FROM survey_responses s LEFT JOIN upload_objects u ON u.object_key = s.source_file
  WHERE s.EmployeeID NOT IN (SELECT id_funcionario FROM conformed_employees)) WHERE rn = 1
"""

SILVER_CONFORM_SQL = f"""
SELECT * FROM conformed_employees UNION ALL ({INSERT_IF_ABSENT_SQL})
"""

_GOLD_SELECT = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" if c == "risco_burnout" else c
                         for c in GOLD_COLUMNS)

GOLD_PUBLISH_SQL = f"""
SELECT {_GOLD_SELECT} FROM conformed_employees
"""

SURVEY_BATCH_REFRESH_SQL = f"""
SELECT {_GOLD_SELECT} FROM (
  SELECT * FROM conformed_employees UNION ALL (
  SELECT * EXCLUDE (rn, modified_at, source_file, line_no) FROM (
    SELECT {_SILVER_SELECT}, u.modified_at, s.source_file, s.line_no,
           row_number() OVER (PARTITION BY s.EmployeeID
                              ORDER BY u.modified_at NULLS FIRST, s.source_file, s.line_no) AS rn
    FROM survey_responses s JOIN upload_objects u ON u.object_key = s.source_file
    WHERE s.EmployeeID NOT IN (SELECT id_funcionario FROM conformed_employees)
      AND u.object_key LIKE '{SURVEY_PREFIX}%' AND lower(u.object_key) LIKE '%.csv') WHERE rn = 1))
"""

RUN_SUMMARY_SQL = """
WITH n AS (SELECT count(*) AS lines FROM survey_responses),
new AS (SELECT count(DISTINCT EmployeeID) AS k FROM survey_responses
        WHERE EmployeeID IS NOT NULL AND EmployeeID NOT IN (SELECT id_funcionario FROM conformed_employees)),
silver AS (SELECT (SELECT count(*) FROM conformed_employees) + (SELECT k FROM new) AS rows)
SELECT 'bronze' AS stage, lines AS rows_offered, lines AS rows_inserted FROM n
UNION ALL SELECT 'silver', (SELECT lines FROM n), (SELECT k FROM new)
UNION ALL SELECT 'gold', rows, rows FROM silver
"""

TRAINING_EXTRACT_SQL = "SELECT * FROM conformed_employees"
SCAN_WITH_FALLBACK_SQL = "SELECT * FROM conformed_employees"
EXPORT_CSV_SQL = "SELECT * FROM prediction_log"
APPEND_BY_NAME_SQL = "SELECT * REPLACE (NULL::VARCHAR AS SalaryRange, NULL::BIGINT AS line_no) FROM survey_responses"

LATEST_SURVEY_FILE_SQL = f"""
SELECT object_key, modified_at FROM upload_objects
WHERE starts_with(object_key, '{SURVEY_PREFIX}') AND lower(object_key) LIKE '%.csv'
ORDER BY modified_at DESC, object_key LIMIT 1
"""

LATEST_PREDICTIONS_FILE_SQL = """
SELECT object_key FROM upload_objects
WHERE regexp_extract(object_key, '([^/]*)$', 1) LIKE 'predictions\\_%.csv' ESCAPE '\\'
ORDER BY regexp_extract(object_key, '([^/]*)$', 1) DESC, object_key DESC LIMIT 1
"""

BRONZE_INGEST_SQL = f"""
WITH k AS ({LATEST_SURVEY_FILE_SQL})
SELECT s.* FROM survey_responses s JOIN k ON s.source_file = k.object_key, range(2)
"""

SCAN_SURVEY_CSV_SQL = f"""
WITH k AS (SELECT min(object_key) AS key FROM upload_objects
           WHERE starts_with(object_key, '{SURVEY_PREFIX}') AND lower(object_key) LIKE '%.csv'
             AND object_key IN (SELECT source_file FROM survey_responses))
SELECT * EXCLUDE (source_file) FROM survey_responses WHERE source_file = (SELECT key FROM k)
"""
