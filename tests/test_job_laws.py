"""Jobs without an exact SQL statement, checked against brute-force versions or their laws
on the stored tables."""

import math
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from burnwatch.plans import batch, common, conform, evaluation
from burnwatch.specs import SILVER_COLUMNS, SILVER_TYPES, SURVEY_COLUMNS


def _fails(v, target):
    if v is None:
        return False
    if isinstance(v, str):
        t = v.strip()
        pat = r"[+-]?[0-9]+" if target == "bigint" else r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"
        if not re.fullmatch(pat, t):
            return True
        return target == "bigint" and not (-2 ** 63 <= int(t) < 2 ** 63)
    if isinstance(v, float) and target == "bigint":
        return math.isnan(v) or v != math.floor(v)
    return False


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_cast_best_effort_brute_force(spark, request, folder):
    d = request.getfixturevalue(folder)
    table = pq.read_table(f"{d}/survey_responses.parquet").to_pydict()
    got = {r["column_name"]: (r["result_type"], r["failed"])
           for r in conform.cast_best_effort(spark, d).collect()}
    types = dict(common.survey(spark, d).dtypes)
    for col, target in conform.EXPORT_CASTS.items():
        if col not in table:
            assert col not in got
            continue
        failed = sum(_fails(v, target) for v in table[col])
        assert got[col] == (target if failed == 0 else types[col], failed), col


def test_approx_median_law(spark, sf001):
    e = common.employees(spark, sf001)
    known = sorted(r[0] for r in e.select("horas_sono").collect()
                   if r[0] is not None and not math.isnan(r[0]))
    out = conform.approx_median_impute(spark, sf001).collect()
    fills = {r["horas_sono"] for r in out if r["imputed"]}
    assert len(fills) == 1
    m = fills.pop()
    n = len(known)
    lo = sum(1 for k in known if k < m)
    hi = sum(1 for k in known if k <= m)
    assert lo - 0.01 * n <= n / 2 <= hi + 0.01 * n


def test_approx_deciles_laws(spark, sf001):
    t = evaluation.approx_risk_deciles(spark, sf001).orderBy("Decil").collect()
    exact = evaluation.roc_auc(spark, sf001).first()
    assert sum(r["Pessoas"] for r in t) == exact["positives"] + exact["negatives"]
    assert sum(r["Casos"] for r in t) == exact["positives"]
    for a, b in zip(t, t[1:]):
        assert a["Min_Score"] > b["Max_Score"]


def test_created_tables_describe_their_schemas(spark, sf001):
    inferred = batch.create_table_inferred(spark, sf001).orderBy("position").collect()
    assert [r["column_name"] for r in inferred] == SURVEY_COLUMNS + ["source_file", "line_no"]
    declared = batch.create_table_declared(spark, sf001).orderBy("position").collect()
    assert [(r["column_name"], r["data_type"]) for r in declared] == \
        [(c, SILVER_TYPES[c]) for c in SILVER_COLUMNS]
    assert [r["nullable"] for r in declared] == [False] + [True] * 24


def test_bronze_ingest_appends_twice(spark, sf001):
    b = batch.bronze_ingest(spark, sf001)
    key = batch.latest_survey_file(spark, sf001).first()["object_key"]
    lines = common.survey(spark, sf001).where(F.col("source_file") == key)
    assert b.count() == 2 * lines.count()
    assert b.exceptAll(lines.unionAll(lines)).count() == 0
