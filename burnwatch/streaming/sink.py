"""The stored prediction table as a replay-safe append target.

Rows are stored in a Parquet folder partitioned by ``batch``. Writing a batch overwrites
only that batch's partition (dynamic partition overwrite), so a batch that is written again
after a failure replaces its first attempt. New ids continue above the largest id of the
batches before it, so a replay gets the same ids. The largest id of every batch is also
kept in a one-row-per-batch side folder, so finding the next id never rescans the table.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from burnwatch.functions import utc_now
from burnwatch.session import new_workspace
from burnwatch.specs import PREDICTION_COLUMNS, PREDICTION_DDL

BASE_BATCH = -1


class PredictionTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @classmethod
    def seeded(cls, spark: SparkSession, stored: DataFrame | None, label: str) -> "PredictionTable":
        """A new table in a fresh folder of the work area, holding ``stored`` rows."""
        path = os.path.join(new_workspace(spark, label), "predictions")
        table = cls(spark, path)
        base = stored if stored is not None else spark.createDataFrame([], PREDICTION_DDL)
        table._write(base.select(*PREDICTION_COLUMNS), BASE_BATCH)
        return table

    @property
    def _ids_path(self) -> str:
        return self.path.rstrip("/") + "_max_ids"

    def _write(self, rows: DataFrame, batch_id: int, at_least: int = 0) -> None:
        """Overwrite batch ``batch_id`` with ``rows`` and record its largest id, or
        ``at_least`` if it has no rows."""
        (rows.withColumn("batch", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(self.path))
        max_id = (self.read_batches().where(F.col("batch") == batch_id)
                  .agg(F.max("id_pred")).first()[0])
        (self.spark.createDataFrame([(max_id or at_least, batch_id)], "max_id bigint, batch bigint")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(self._ids_path))

    def read(self) -> DataFrame:
        return self.read_batches().select(*PREDICTION_COLUMNS)

    def read_batches(self) -> DataFrame:
        # The declared schema also reads a table that has no rows, and so no files, yet.
        return self.spark.read.schema(PREDICTION_DDL + ", batch bigint").parquet(self.path)

    def max_id_before(self, batch_id: int) -> int:
        r = (self.spark.read.parquet(self._ids_path).where(F.col("batch") < batch_id)
             .agg(F.max("max_id")).first()[0])
        return int(r or 0)

    def write_batch(self, scored: DataFrame, batch_id: int, at: dt.datetime | None = None) -> None:
        """Store scored messages (see ``plans.scoring.score_messages``) as batch
        ``batch_id`` with ids above all earlier batches and one batch time."""
        from burnwatch.plans.scoring import prediction_rows
        base = self.max_id_before(batch_id)
        self._write(prediction_rows(scored, at or utc_now(), base), batch_id, at_least=base)
