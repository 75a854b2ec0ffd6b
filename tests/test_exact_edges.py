"""Cases at the edge of what inputs may hold: exact decile positions, NULL groups, empty and
damaged sources, and payloads that only look like JSON numbers or objects."""

import json
from datetime import datetime, timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from burnwatch.functions import epoch_micros
from burnwatch.functions.payload import as_number, payload_json
from burnwatch.operators.evaluation import roc_auc
from burnwatch.operators.ordering import running_totals
from burnwatch.operators.quantiles import DECILE_PROBS, exact_quantiles
from burnwatch.sources.files import readable


@pytest.mark.parametrize("n", [91, 171, 181])
def test_decile_edges_equal_exact_fractions(spark, n):
    got = exact_quantiles(spark.range(n).select(F.col("id").cast("double").alias("x")), "x",
                          DECILE_PROBS)
    assert got == [float(Fraction(i, 10) * (n - 1)) for i in range(11)]


def test_running_totals_keep_null_groups(spark):
    df = spark.createDataFrame([(None, 1.0, 2), (None, 2.0, 3), ("a", 1.0, 5)],
                               "g string, x double, v int")
    got = running_totals(df, "x", {"total": "v"}, partition=["g"], rows_per_range=1)
    assert sorted((r.g or "", r.total) for r in got.collect()) == [("", 2), ("", 5), ("a", 5)]


def test_roc_area_of_nothing_counts_zero(spark):
    row = roc_auc(spark.createDataFrame([], "score double, pos long, neg long, n long")).first()
    assert (row.positives, row.negatives, row.auc) == (0, 0, None)


def test_damaged_file_is_not_readable(spark, tmp_path):
    (tmp_path / "t.parquet").write_bytes(b"PAR1 this is made up for the test PAR1")
    assert readable(lambda: spark.read.parquet(str(tmp_path / "t.parquet"))) is None


def test_payloads_must_be_one_json_value(spark):
    # Made-up payloads, deliberately malformed.
    texts = ['{"a": 40}', '{"a": 40} trailing', '{"a": 40}] x', '{"a": 1}, {"a": 2}', '', 'null',
             '{"a": "NaN"}', '{"a": "40d"}', '{"a": " 4.5 "}', '{"a": 4e1}']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    value = payload_json(F.col("t").cast("binary"))
    rows = df.select("i", value.isNotNull().alias("ok"),
                     as_number(F.try_variant_get(value, "$.a", "variant")).alias("a")).orderBy("i").collect()
    def valid(t):
        try:
            json.loads(t)
            return True
        except ValueError:
            return False
    assert [r.ok for r in rows] == [valid(t) for t in texts]
    assert [r.a for r in rows] == [40, None, None, None, None, None, None, None, 4.5, 40]


def test_times_do_not_depend_on_the_session_zone(spark):
    # 02:15 on that day does not exist in Lisbon, nor does midnight in 2018 in São Paulo.
    times = [datetime(2026, 3, 29, 1, 15, 41, 972254), datetime(2018, 11, 4, 0, 30), datetime(1969, 12, 31, 23, 59, 59, 999999),
             datetime(2026, 10, 25, 1, 30)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "Europe/Lisbon", "America/Sao_Paulo"):
            spark.conf.set("spark.sql.session.timeZone", name)
            df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
            assert [r[0] for r in df.select(epoch_micros(F.col("t"))).collect()] == [
                (t - datetime(1970, 1, 1)) // timedelta(microseconds=1) for t in times]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
