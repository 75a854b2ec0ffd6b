"""Table creation and keyed loads, CSV round trips and file selection, on rows built here."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from burnwatch.operators.columns import NullKeyError
from burnwatch.sinks.files import write_csv
from burnwatch.sinks.tables import Warehouse
from burnwatch.sources.files import scan_csv, scan_with_fallback


def test_insert_if_absent_keeps_stored_rows_and_is_idempotent(spark):
    wh = Warehouse(spark, "t")
    wh.create_declared("s", "k bigint, v string", key=["k"])
    wh.append("s", spark.createDataFrame([(1, "a")], "k bigint, v string"))
    incoming = spark.createDataFrame([(1, "b", 1), (2, "c", 1), (2, "d", 2)], "k bigint, v string, o int")
    new, counts = wh.insert_if_absent("s", incoming, ["k"], order=["o"])
    assert sorted(map(tuple, new.collect())) == [(2, "c")]
    assert counts == {"offered": 3, "inserted": 1}
    again, counts2 = wh.insert_if_absent("s", incoming, ["k"], order=["o"])
    assert again.count() == 0 and counts2["inserted"] == 0
    assert sorted(map(tuple, wh.read("s").collect())) == [(1, "a"), (2, "c")]


def test_null_key_writes_nothing(spark):
    wh = Warehouse(spark, "t")
    wh.create_declared("s", "k bigint, v string", key=["k"])
    with pytest.raises(NullKeyError):
        wh.insert_if_absent("s", spark.createDataFrame([(None, "x"), (3, "y")], "k bigint, v string"), ["k"])
    assert wh.read("s").count() == 0


def test_append_by_name_rules(spark):
    wh = Warehouse(spark, "t")
    wh.create_declared("s", "a bigint, b string, c double")
    wh.append("s", spark.createDataFrame([("x", 1)], "b string, a bigint"))
    assert [tuple(r) for r in wh.read("s").collect()] == [(1, "x", None)]
    with pytest.raises(ValueError):
        wh.append("s", spark.createDataFrame([(1, 2)], "a bigint, zz int"))
    assert wh.read("s").count() == 1
    assert not wh.create_declared("s", "other int")
    assert [r["column_name"] for r in wh.describe("s").collect()] == ["a", "b", "c"]


def test_create_inferred_widens_types(spark):
    wh = Warehouse(spark, "t")
    df = spark.createDataFrame([(1, 1.5, True, dt.date(2025, 1, 1), "x")],
                               "i int, f float, b boolean, d date, s string").withColumn(
        "dec", F.lit(1.25).cast("decimal(5,2)"))
    wh.create_inferred("raw", df)
    types = [r["data_type"] for r in wh.describe("raw").orderBy("position").collect()]
    assert types == ["bigint", "double", "boolean", "date", "string", "string"]


def _norm(rows):
    return sorted((tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in rows),
                  key=lambda r: r[0])


def test_csv_round_trip_keeps_odd_text(spark, tmp_path):
    # Made-up values with separators, quotes, accents, blanks, empty text and NULLs.
    rows = [(1, 'a,b "quoted"', " padded ", dt.datetime(2025, 1, 2, 3, 4, 5, 123456), float("nan")),
            (2, "", None, None, 1.5), (3, "ação\nnova linha", "{'k': None}", dt.datetime(2026, 1, 1), None)]
    schema = "id bigint, t string, u string, ts timestamp_ntz, x double"
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "out")
    write_csv(df, path)
    back = scan_csv(spark, path, schema=df.schema)
    assert _norm(back.collect()) == _norm(df.collect())


def test_fallback_order(spark, tmp_path):
    missing = str(tmp_path / "missing")
    df = spark.createDataFrame([(1,)], "a bigint")
    got = scan_with_fallback(spark, [lambda: spark.read.parquet(missing), lambda: df], df.schema)
    assert got.count() == 1
    empty = scan_with_fallback(spark, [lambda: spark.read.parquet(missing)], df.schema)
    assert empty.count() == 0 and empty.schema == df.schema


def test_gold_stops_on_empty_silver(spark):
    from burnwatch.plans.batch import GOLD, load_gold
    from burnwatch.specs import SILVER_SCHEMA
    wh = Warehouse(spark, "t")
    rows, counts = load_gold(wh, spark.createDataFrame([], SILVER_SCHEMA))
    assert rows is None and counts == {"offered": 0, "inserted": 0}
    assert not wh.exists(GOLD)


def test_scale_conf_sizes_partitions():
    from burnwatch.session import scale_conf
    small = scale_conf(10 << 20)
    assert small["spark.sql.shuffle.partitions"] == "200"
    big = scale_conf(100 << 40)
    assert big["spark.sql.shuffle.partitions"] == str((100 << 40) // (256 << 20))
    assert int(big["spark.sql.files.maxPartitionBytes"]) == 256 << 20
    mid = scale_conf(1 << 40)
    assert mid["spark.sql.shuffle.partitions"] == str((1 << 40) // (256 << 20))


def test_streams_side_by_side_store_progress_the_quick_way(spark):
    from burnwatch.streaming.jobs import CHECKPOINT_FILES, QUICK_FILES, side_by_side
    seen = []

    def job(stream, out, checkpoint):
        seen.append(spark.conf.get(CHECKPOINT_FILES, None))
    side_by_side(job, [spark.range(1)], "out", "cp")
    assert spark.conf.get(CHECKPOINT_FILES, None) is None
    spark.conf.set(CHECKPOINT_FILES, "chosen.by.the.Session")
    try:
        side_by_side(job, [spark.range(1)], "out", "cp")
        assert spark.conf.get(CHECKPOINT_FILES) == "chosen.by.the.Session"
    finally:
        spark.conf.unset(CHECKPOINT_FILES)
    assert seen == [QUICK_FILES, "chosen.by.the.Session"]
