"""Small hand-checked cases for the column expressions and operators, including odd rows
(NULLs, NaN, ties, repeated keys) built here."""

import math

import pytest
from pyspark.sql import Window, functions as F

from burnwatch.functions.bands import sleep_band
from burnwatch.functions.flags import normalize_flag
from burnwatch.functions.payload import decoded_columns, snapshot_json, with_parsed
from burnwatch.operators import evaluation as ev
from burnwatch.operators.columns import (NullKeyError, cast_best_effort, cast_report,
                                         rename_present, require_key)
from burnwatch.operators.dedupe import first_per_key
from burnwatch.operators.ordering import numbered, running_totals
from burnwatch.operators.quantiles import exact_median, exact_quantiles, quantile_bin, risk_decile


def test_flag_normalisation(spark):
    vals = ["Sim", "yes", "Não", "Nao", "no", None, "1", "Yes", " yes ", "SIM", "0", "talvez", "N/A", ""]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(normalize_flag(F.col("v"))).collect()]
    assert got == [1, 1, 0, 0, 0, 0, 1, 1, 1, 1, 0, None, None, None]


def test_sleep_band_edges_and_median(spark):
    df = spark.createDataFrame([(5.0,), (6.0,), (8.0,), (9.0,), (None,), (float("nan"),)], "x double")
    assert exact_median(df, "x") == 7.0
    got = [r[0] for r in df.select(sleep_band(F.coalesce(
        F.when(~F.isnan("x"), F.col("x")), F.lit(7.0)))).collect()]
    assert got == ["<6", "<6", "6-8", ">8", "6-8", "6-8"]


def test_exact_quantiles_match_linear_interpolation(spark):
    import numpy as np
    xs = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0, 5.0, 3.0, 5.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    probs = [i / 10 for i in range(11)]
    got = exact_quantiles(df, "x", probs)
    want = np.quantile(np.array(xs), probs, method="linear")
    assert all(abs(a - b) < 1e-12 for a, b in zip(got, want))


@pytest.mark.parametrize("rows_per_range", [1, 3, 1000])
def test_running_totals_equal_plain_window(spark, rows_per_range):
    data = [(g, float(i * 7 % 23), i % 5) for g in (0, 1) for i in range(60)]
    df = spark.createDataFrame(data, "g int, x double, v int").dropDuplicates(["g", "x"])
    got = running_totals(df, "x", {"cum": "v"}, partition=["g"], rows_per_range=rows_per_range,
                         row_number="rn")
    w = Window.partitionBy("g").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("g", "x", F.sum("v").over(w).alias("cum"), F.count(F.lit(1)).over(w).alias("rn"))
    assert sorted(got.select("g", "x", "cum", "rn").collect()) == sorted(want.collect())


def test_numbered_is_a_permutation_with_ties(spark):
    df = spark.createDataFrame([(i % 7,) for i in range(100)], "k long")
    got = numbered(df, "k", out="rn", rows_per_range=9)
    assert sorted(r[0] for r in got.select("rn").collect()) == list(range(1, 101))


def _bins(spark, scores):
    df = spark.createDataFrame([(float(s),) for s in scores], "score double")
    counts = ev.counts_from(df.withColumn("label", F.lit(0)))
    edges = ev.decile_edges(counts)
    return [r[0] for r in df.select(risk_decile(quantile_bin(F.col("score"), edges or []))).collect()]


def test_deciles_even_spread(spark):
    d = _bins(spark, [i / 32 for i in range(1, 21)])
    assert sorted(d) == sorted([k for k in range(1, 11) for _ in range(2)])


def test_deciles_ties_share_a_bin(spark):
    d = _bins(spark, [0.25] * 6 + [0.75] * 4)
    assert sorted(d) == [9] * 4 + [10] * 6


def test_deciles_constant_score_is_null(spark):
    assert _bins(spark, [0.5] * 5) == [None] * 5


EIGHT = [(1, .9), (1, .8), (0, .8), (1, .5), (0, .4), (0, .3), (0, .2), (1, .1)]


def _eight(spark):
    return spark.createDataFrame(EIGHT, "label int, score double")


def test_auc_with_ties(spark):
    r = ev.roc_auc(ev.counts_from(_eight(spark))).first()
    assert (r["positives"], r["negatives"]) == (4, 4)
    assert abs(r["auc"] - 0.65625) < 1e-12


def test_auc_null_when_class_absent(spark):
    df = spark.createDataFrame([(1, .3), (1, .4)], "label int, score double")
    assert ev.roc_auc(ev.counts_from(df)).first()["auc"] is None


def test_roc_curve_thinning(spark):
    curve = ev.roc_curve(ev.counts_from(_eight(spark))).orderBy("point").collect()
    pts = [(round(r["fpr"] * 4), round(r["tpr"] * 4)) for r in curve]
    assert pts == [(0, 0), (0, 1), (1, 2), (1, 3), (4, 3), (4, 4)]
    assert math.isinf(curve[0]["threshold"])
    assert [r["point"] for r in curve] == list(range(6))


def test_confusion_and_report(spark):
    df = _eight(spark).select("label", "score", (F.col("score") >= 0.5).cast("int").alias("pred"))
    conf = df.agg(*[F.count_if((F.col("label") == a) & (F.col("pred") == b)).alias(n)
                    for a, b, n in [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]])
    assert tuple(conf.first()) == (3, 1, 1, 3)
    rep = {r["class"]: r for r in ev.classification_report(conf).collect()}
    for c in ("0", "1", "macro avg", "weighted avg"):
        assert abs(rep[c]["precision"] - 0.75) < 1e-12 and abs(rep[c]["f1_score"] - 0.75) < 1e-12
    assert rep["accuracy"]["precision"] is None and rep["accuracy"]["support"] == 8


def test_report_zero_division_counts_as_zero(spark):
    conf = spark.createDataFrame([(5, 0, 3, 0)], "tn long, fp long, fn long, tp long")
    rep = {r["class"]: r for r in ev.classification_report(conf).collect()}
    assert rep["1"]["precision"] == 0.0 and rep["1"]["f1_score"] == 0.0


def test_first_per_key_follows_order_and_null_group(spark):
    df = spark.createDataFrame([(1, "b", 2), (1, "a", 1), (None, "x", 5), (None, "y", 3), (2, "c", 9)],
                               "k long, v string, o int")
    got = sorted((r["k"] or -1, r["v"]) for r in first_per_key(df, ["k"], ["o"]).collect())
    assert got == [(-1, "y"), (1, "a"), (2, "c")]


def test_cast_best_effort_per_column(spark):
    df = spark.createDataFrame([("1", "1"), ("2", "oops"), (None, "3")], "x string, y string")
    rep = {c: (t, f) for c, t, f in cast_report(df, {"x": "bigint", "y": "bigint", "z": "bigint"})}
    assert rep == {"x": ("bigint", 0), "y": ("string", 1)}
    out = cast_best_effort(df, {"x": "bigint", "y": "bigint"})
    assert dict(out.dtypes) == {"x": "bigint", "y": "string"}


def test_rename_present_never_chains(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, x int")
    out = rename_present(df, {"a": "b", "b": "c", "X": "y", "missing": "z"})
    assert out.columns == ["b", "c", "x"]
    assert tuple(out.first()) == (1, 2, 3)


def test_null_key_rejected(spark):
    df = spark.createDataFrame([(1,), (None,)], "k long")
    with pytest.raises(NullKeyError):
        require_key(df, ["k"])


# Payloads made up for the test: a valid object, text, an array, a lone invalid byte.
PAYLOADS = [b'{"WorkHoursPerWeek": "40.0", "horas_sono": 5, "Gender": "F", "CommuteTime": "Curto", '
            b'"HasMentalHealthSupport": " Sim ", "id_funcionario": "12"}',
            b"oops", b"[1]", b"\xff", b"", b"null",
            b'{"horas_trabalhadas_semana": 41, "WorkHoursPerWeek": null, "tempo_deslocamento": 30.0,'
            b' "possui_apoio_saude_mental": "talvez", "id_funcionario": 7.5}']


def test_payload_decoding(spark):
    df = with_parsed(spark.createDataFrame([(p,) for p in PAYLOADS], "payload binary"))
    cols = decoded_columns(F.col("payload"))
    rows = df.select(*[c.alias(n) for n, c in cols.items()]).collect()
    assert [r["valid"] for r in rows] == [True, False, False, False, False, False, True]
    a = rows[0]
    assert (a["hours"], a["sleep_hours"], a["gender"], a["commute_text"], a["support"],
            a["id_funcionario"]) == (40.0, 5.0, "F", "Curto", 1, 12)
    assert rows[3]["raw_message"] == "�"
    g = rows[6]
    assert (g["hours"], g["commute_minutes"], g["support"], g["id_funcionario"]) == (41.0, 30.0, None, None)
    snap = df.select(snapshot_json()).collect()
    import json
    s0 = json.loads(snap[0][0])
    assert set(s0) == {"id_funcionario", "WorkHoursPerWeek", "SleepHours", "Gender", "CommuteTime",
                       "HasMentalHealthSupport"}
    assert s0["HasMentalHealthSupport"] == 1 and s0["SleepHours"] == 5
    assert snap[1][0] is None and json.loads(snap[6][0])["HasMentalHealthSupport"] is None


def test_split_join_equals_plain_join_with_a_hot_key(spark):
    from burnwatch.operators.skew import hot_keys, split_join
    big = spark.createDataFrame([(1, i) for i in range(300)] + [(k, 0) for k in range(2, 50)]
                                + [(None, 7)], "k long, v int")
    small = spark.createDataFrame([(k, f"s{k}") for k in range(1, 40)], "k long, s string")
    assert hot_keys(big, "k", max_hot_keys=10) == [1]
    for how in ("inner", "left"):
        got = split_join(big, small, "k", how, max_hot_keys=10)
        want = big.join(small, "k", how)
        assert sorted(got.collect(), key=repr) == sorted(want.select(*got.columns).collect(), key=repr)
