"""Stored Parquet tables in a job's own database, with keyed and append-only loads.

Each :class:`Warehouse` is a Spark database located in a fresh folder under the shared
checkpoint root, so tables written by one run never collide with another's.

Keyed loads ("insert if absent") are an anti-join against the stored keys followed by an
append. They are safe for one writer at a time; a rerun repairs a partial write and adds
nothing once complete. Stored rows are never changed.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from burnwatch.functions import ntz_literal, utc_now
from burnwatch.session import new_workspace

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FLOATING = (T.FloatType, T.DoubleType)


def widened_type(dt: T.DataType) -> str:
    """Storage type of an inferred column: integers -> bigint, floats -> double, booleans,
    dates and timestamps kept (timestamps without zone), everything else -> string."""
    if isinstance(dt, _INTEGRAL):
        return "bigint"
    if isinstance(dt, _FLOATING):
        return "double"
    if isinstance(dt, T.BooleanType):
        return "boolean"
    if isinstance(dt, T.DateType):
        return "date"
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return "timestamp_ntz"
    return "string"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class Warehouse:
    """A database of Parquet tables in its own folder under the checkpoint root."""

    def __init__(self, spark: SparkSession, label: str = "run", location: str | None = None):
        self.spark = spark
        self.location = location or new_workspace(spark, label)
        self.database = f"bw_{label}_{uuid.uuid4().hex[:10]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} "
                  f"LOCATION '{self.location}'")

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def scratch(self, label: str) -> str:
        return os.path.join(self.location, "_scratch", f"{label}-{uuid.uuid4().hex[:8]}")

    # -- creation -------------------------------------------------------------------------

    def create_declared(self, table: str, ddl: str, key: list[str] | None = None,
                        partitioned_by: str | None = None) -> bool:
        """Create ``table`` from a declared schema if absent. Returns True when created.

        The key is recorded as a table property and enforced by :meth:`append` and
        :meth:`insert_if_absent`.
        """
        if self.exists(table):
            return False
        props = f" TBLPROPERTIES ('primary_key' = '{','.join(key)}')" if key else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({ddl}) USING parquet"
                       + (f" PARTITIONED BY ({partitioned_by})" if partitioned_by else "") + props)
        return True

    def create_inferred(self, table: str, df: DataFrame) -> bool:
        """Create a keyless ``table`` from ``df``'s names and widened types, if absent."""
        ddl = ", ".join(f"{_quote(f.name)} {widened_type(f.dataType)}" for f in df.schema.fields)
        return self.create_declared(table, ddl)

    def key_of(self, table: str) -> list[str]:
        props = {r["key"]: r["value"] for r in
                 self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)}").collect()}
        k = props.get("primary_key")
        return k.split(",") if k else []

    def describe(self, table: str) -> DataFrame:
        """One row per column: position (from 1), column_name, data_type, nullable."""
        key = set(self.key_of(table))
        rows = [(i + 1, f.name, f.dataType.simpleString(), f.name not in key)
                for i, f in enumerate(self.read(table).schema.fields)]
        return self.spark.createDataFrame(
            rows, "position int, column_name string, data_type string, nullable boolean")

    # -- loads ----------------------------------------------------------------------------

    def aligned(self, table: str, df: DataFrame) -> DataFrame:
        """``df`` matched to ``table`` by exact column name: omitted columns become typed
        NULLs; a column the table lacks raises before anything is written."""
        target = self.read(table).schema
        names = [f.name for f in target.fields]
        unknown = [c for c in df.columns if c not in names]
        if unknown:
            raise ValueError(f"columns not in {table}: {unknown}")
        present = set(df.columns)
        return df.select([
            (F.col(_quote(f.name)) if f.name in present else F.lit(None))
            .cast(f.dataType).alias(f.name) for f in target.fields])

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df`` by column name as one write job (all files or none are committed).

        A keyed table takes no row whose key is NULL, repeated or already stored: the load is
        then rejected before anything is written.
        """
        from burnwatch.operators.columns import RepeatedKeyError, require_key

        rows, key = self.aligned(table, df), self.key_of(table)
        if key:
            require_key(rows, key)
            keys = rows.select(*key).union(self.read(table).select(*key))
            if not keys.groupBy(*key).count().where("count > 1").isEmpty():
                raise RepeatedKeyError(f"repeated {key}; load into {table} rejected")
        self._insert(table, rows)

    def _insert(self, table: str, rows: DataFrame) -> None:
        rows.write.insertInto(self.name(table))

    def replace_partitions(self, table: str, df: DataFrame) -> None:
        """Write ``df`` in place of the partitions that it has rows of; others stay."""
        (self.aligned(table, df).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").insertInto(self.name(table)))

    def insert_if_absent(self, table: str, df: DataFrame, key: list[str],
                         order: list | None = None) -> tuple[DataFrame, dict]:
        """Insert the rows of ``df`` whose key is not stored yet; stored rows never change.

        Among incoming rows with the same key the first by ``order`` wins (without an order
        the incoming keys must already be unique). A NULL key rejects the whole load before
        anything is written. Returns the inserted rows (read back from their staged copy)
        and the counts ``{"offered", "inserted"}``.
        """
        from burnwatch.operators.dedupe import first_per_key
        from burnwatch.operators.columns import require_key

        offered = require_key(df, key)
        incoming = df
        if order:
            helpers = [o for o in order if isinstance(o, str) and o not in key]
            incoming = first_per_key(df, key, order).drop(*helpers)
        stored_keys = self.read(table).select(*key)
        delta = incoming.join(stored_keys, on=key, how="left_anti")
        staged = self.scratch(f"{table}-insert")
        delta.write.parquet(staged)
        new_rows = self.spark.read.parquet(staged)
        inserted = new_rows.count()  # answered from the staged files' footers
        self._insert(table, self.aligned(table, new_rows))
        return new_rows, {"offered": offered, "inserted": inserted}

    # -- run log --------------------------------------------------------------------------

    RUNS_DDL = ("run_id string, stage string, rows_offered bigint, rows_inserted bigint, "
                "recorded_at timestamp_ntz")

    def record_run(self, run_id: str, counts: dict[str, tuple[int, int]]) -> None:
        """Append one row per stage with rows offered and rows inserted to the runs table."""
        self.create_declared("runs", self.RUNS_DDL)
        rows = [(run_id, stage, int(o), int(i)) for stage, (o, i) in counts.items()]
        df = (self.spark.createDataFrame(
            rows, "run_id string, stage string, rows_offered bigint, rows_inserted bigint")
            .withColumn("recorded_at", ntz_literal(utc_now())))
        self.append("runs", df)
