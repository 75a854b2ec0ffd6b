"""Property checks with generated inputs: exact quantiles, ROC area and running totals
against brute-force versions, and stratified-split laws."""

import numpy as np
from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import Window, functions as F

from burnwatch.operators import evaluation as ev
from burnwatch.operators.ordering import running_totals
from burnwatch.operators.quantiles import exact_quantiles
from burnwatch.operators.split import class_quotas, stratified_split

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

# Scores drawn from a small grid so that ties are common.
scores = st.lists(st.integers(0, 12).map(lambda i: i / 12), min_size=1, max_size=40)


@SETTINGS
@given(xs=scores)
def test_exact_quantiles_equal_numpy(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    probs = [i / 10 for i in range(11)]
    got = exact_quantiles(df, "x", probs)
    want = np.quantile(np.array(xs), probs, method="linear")
    assert np.allclose(got, want, rtol=0, atol=1e-12)


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 1), st.integers(0, 12).map(lambda i: i / 12)),
                     min_size=1, max_size=40))
def test_auc_equals_pair_count(spark, rows):
    df = spark.createDataFrame(rows, "label int, score double")
    r = ev.roc_auc(ev.counts_from(df)).first()
    pos = [s for lab, s in rows if lab == 1]
    neg = [s for lab, s in rows if lab == 0]
    assert (r["positives"], r["negatives"]) == (len(pos), len(neg))
    if not pos or not neg:
        assert r["auc"] is None
    else:
        good = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
        assert abs(r["auc"] - good / (len(pos) * len(neg))) < 1e-12


@SETTINGS
@given(vals=st.lists(st.tuples(st.integers(0, 2), st.integers(-5, 5)), min_size=1, max_size=50),
       per_range=st.integers(1, 7))
def test_running_totals_any_range_count(spark, vals, per_range):
    df = spark.createDataFrame([(g, float(i), v) for i, (g, v) in enumerate(vals)],
                               "g int, x double, v int")
    got = running_totals(df, "x", {"cum": "v"}, partition=["g"], descending=True,
                         rows_per_range=per_range)
    w = Window.partitionBy("g").orderBy(F.col("x").desc()).rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("g", "x", "v", F.sum("v").over(w).alias("cum"))
    assert sorted(got.select("g", "x", "v", "cum").collect()) == sorted(want.collect())


@SETTINGS
@given(n0=st.integers(2, 30), n1=st.integers(2, 30), seed=st.integers(0, 1000))
def test_split_laws(spark, n0, n1, seed):
    rows = [(i, 0) for i in range(n0)] + [(1000 + i, 1) for i in range(n1)]
    df = spark.createDataFrame(rows, "k long, y int")
    a = {r["k"]: r["is_test"] for r in stratified_split(df, "k", "y", 0.3, seed).collect()}
    b = {r["k"]: r["is_test"] for r in stratified_split(df.repartition(4), "k", "y", 0.3, seed).collect()}
    assert a == b and set(a) == {k for k, _ in rows}
    quota = class_quotas({0: n0, 1: n1}, 0.3)
    assert sum(a[k] for k in range(n0)) == quota[0]
    assert sum(a[1000 + i] for i in range(n1)) == quota[1]
