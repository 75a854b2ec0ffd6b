"""Rules of stored tables, CSV text and first runs, on rows made up for the tests."""

import pytest
from pyspark.sql import functions as F

from burnwatch.functions.payload import decoded_columns, with_parsed
from burnwatch.operators.columns import NullKeyError, RepeatedKeyError
from burnwatch.operators.features import HOURS, standard_scaled
from burnwatch.sinks.files import write_csv
from burnwatch.sinks.tables import Warehouse
from burnwatch.sources.files import scan_csv
from burnwatch.streaming.sink import PredictionTable


def test_keyed_append_rejects_null_and_repeated_keys(spark):
    table = Warehouse(spark, "keys")
    table.create_declared("t", "id bigint, x string", key=["id"])
    table.append("t", spark.createDataFrame([(1, "a"), (2, "b")], "id long, x string"))
    for rows, error in [([(None, "c")], NullKeyError), ([(3, "c"), (3, "d")], RepeatedKeyError),
                        ([(2, "e")], RepeatedKeyError)]:
        with pytest.raises(error):
            table.append("t", spark.createDataFrame(rows, "id long, x string"))
    assert sorted(map(tuple, table.read("t").collect())) == [(1, "a"), (2, "b")]


def test_csv_keeps_text_that_reads_like_the_null_marker(spark, tmp_path):
    texts = ["\\N", "\\\\N", None, "", "N", "\\n", " x "]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, `a.b` string")
    write_csv(df, str(tmp_path / "out"))
    read = scan_csv(spark, str(tmp_path / "out"), df.schema)
    assert [r[1] for r in sorted(map(tuple, read.collect()))] == texts


def test_first_run_starts_from_an_empty_prediction_table(spark):
    from burnwatch.specs import PREDICTION_DDL
    for stored in (None, spark.createDataFrame([], PREDICTION_DDL)):
        table = PredictionTable.seeded(spark, stored, "first")
        assert table.read().count() == 0 and table.max_id_before(1) == 0


def test_scaling_no_rows_gives_no_rows(spark):
    assert standard_scaled(spark.createDataFrame([], f"id_funcionario long, {HOURS} long")).count() == 0


def test_last_value_of_a_repeated_payload_key_counts(spark):
    df = spark.createDataFrame([('{"WorkHoursPerWeek": 1, "WorkHoursPerWeek": 2}',)], "t string")
    parsed = with_parsed(df.select(F.col("t").cast("binary").alias("payload")))
    row = parsed.select([c.alias(n) for n, c in decoded_columns(F.col("payload")).items()]).first()
    assert row.valid and row.hours == 2
