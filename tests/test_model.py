"""The penalised logistic fit against an independent Newton solver, the stratified split's
laws, and scoring with fixed registry parameters against a plain-Python computation."""

import math
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from burnwatch.functions.scoring import ModelParams
from burnwatch.operators.columns import GuardError
from burnwatch.operators.features import fit_feature_space, prepare_with_median
from burnwatch.operators.logistic import fit_penalised_logistic
from burnwatch.operators.split import class_quotas, stratified_split
from burnwatch.plans import common
from burnwatch.plans.scoring import score_prepared
from burnwatch.plans.training import train_from_extract
from burnwatch.sinks.files import write_csv


def newton(X, y, iters=100):
    """Minimise 1/2 |theta|^2 + sum log(1 + exp(-s (theta . [x, 1]))) with s = 2y - 1."""
    Z = np.hstack([X, np.ones((X.shape[0], 1))])
    s = 2 * y - 1
    th = np.zeros(Z.shape[1])
    for _ in range(iters):
        m = s * (Z @ th)
        p = 1 / (1 + np.exp(m))
        g = th - Z.T @ (s * p)
        H = np.eye(len(th)) + (Z * (p * (1 - p))[:, None]).T @ Z
        step = np.linalg.solve(H, g)
        th -= step
        if np.abs(step).max() < 1e-13:
            break
    return th[:-1], th[-1]


def test_fit_matches_newton_on_stored_employees(spark, sf001):
    prepared, _ = prepare_with_median(common.employees(spark, sf001))
    space = fit_feature_space(prepared)
    rows = prepared.select(space.vector().alias("features"), F.col("Burnout").alias("label"))
    w, b = fit_penalised_logistic(rows)
    data = rows.collect()
    X = np.array([r["features"] for r in data])
    y = np.array([r["label"] for r in data], dtype=float)
    w2, b2 = newton(X, y)
    assert abs(b - b2) < 1e-5
    assert np.abs(np.array(w) - w2).max() < 1e-5


def known(x):
    return x is not None and x == x


@pytest.mark.parametrize("absent", [["tempo_deslocamento"], ["horas_trabalhadas_semana", "genero"]])
def test_training_from_an_extract_uses_the_columns_it_has(spark, odd, tmp_path, absent):
    stored = common.employees(spark, odd).drop(*absent)
    write_csv(stored, str(tmp_path / "extract"))
    rows = [r.asDict() for r in stored.collect()]
    median = statistics.median(r["horas_sono"] for r in rows if known(r["horas_sono"]))
    flags = {None: "0", "sim": "1", "yes": "1", "1": "1", "não": "0", "nao": "0", "no": "0", "0": "0"}
    kept = []
    for r in rows:
        sleep, support = r["horas_sono"] if known(r["horas_sono"]) else median, r["possui_apoio_saude_mental"]
        x = {"SleepHours": "<6" if sleep <= 6 else "6-8" if sleep <= 8 else ">8",
             "HasMentalHealthSupport": flags.get(support and support.strip().lower())}
        x |= {model: r[name] for model, name in (("WorkHoursPerWeek", "horas_trabalhadas_semana"),
              ("Gender", "genero"), ("CommuteTime", "tempo_deslocamento")) if name in r}
        if r["risco_burnout"] in (0, 1) and all(map(known, x.values())):
            kept.append((x, r["risco_burnout"]))
    slots = sorted({(f, str(v)) for x, _ in kept for f, v in x.items() if f != "WorkHoursPerWeek"})
    X = np.array([[str(x[f]) == v for f, v in slots] for x, _ in kept], dtype=float)
    if "WorkHoursPerWeek" in kept[0][0]:
        hours = np.array([x["WorkHoursPerWeek"] for x, _ in kept], dtype=float)
        slots, X = slots + [("WorkHoursPerWeek", None)], np.column_stack([X, (hours - hours.mean()) / hours.std()])
    w, b = newton(X, np.array([y for _, y in kept], dtype=float))
    found = {(r.feature, r.level): r.weight for r in train_from_extract(spark, str(tmp_path / "extract")).collect()}
    assert found == pytest.approx({("intercept", None): b, **dict(zip(slots, w))}, abs=1e-5)


def test_training_needs_labels_and_ten_rows(spark, odd, tmp_path):
    stored = common.employees(spark, odd)
    write_csv(stored.drop("risco_burnout"), str(tmp_path / "unlabelled"))
    write_csv(stored.limit(9), str(tmp_path / "short"))
    for name in ("unlabelled", "short"):
        with pytest.raises(GuardError):
            train_from_extract(spark, str(tmp_path / name))


def test_fit_small_odd_input(spark):
    # Made-up rows: one feature column constant, repeated identical rows, odd counts.
    data = [([1.0, 0.0], 1), ([1.0, 0.0], 1), ([1.0, 0.0], 0), ([0.5, 1.0], 0), ([0.5, 1.0], 0),
            ([-1.0, 1.0], 1), ([2.0, 0.0], 0)]
    df = spark.createDataFrame(data, "features array<double>, label int")
    w, b = fit_penalised_logistic(df)
    w2, b2 = newton(np.array([d[0] for d in data]), np.array([d[1] for d in data], dtype=float))
    assert abs(b - b2) < 1e-5 and np.abs(np.array(w) - w2).max() < 1e-5


def test_split_quotas_and_partition_independence(spark, sf001):
    prepared, _ = prepare_with_median(common.employees(spark, sf001))
    a = stratified_split(prepared, "id_funcionario", "Burnout", 0.3, 42)
    b = stratified_split(prepared.repartition(3), "id_funcionario", "Burnout", 0.3, 42)
    ta = {r[0] for r in a.where("is_test").select("id_funcionario").collect()}
    tb = {r[0] for r in b.where("is_test").select("id_funcionario").collect()}
    assert ta == tb
    counts = {r[0]: r[1] for r in prepared.groupBy("Burnout").count().collect()}
    quota = class_quotas(counts, 0.3)
    got = {r[0]: r[1] for r in a.where("is_test").groupBy("Burnout").count().collect()}
    assert got == quota
    assert sum(quota.values()) == math.ceil(0.3 * sum(counts.values()) - 1e-9)


def test_class_quotas_largest_remainder():
    assert class_quotas({0: 7, 1: 3}, 0.3) == {0: 2, 1: 1}
    assert class_quotas({0: 5, 1: 5}, 0.3) == {0: 2, 1: 1}
    assert sum(class_quotas({0: 697, 1: 3}, 0.3).values()) == 210


def test_scoring_matches_python(spark):
    params = ModelParams("m", 1, -0.5, 40.0, 0.0, 7.0, (
        ("WorkHoursPerWeek", None, 0.1), ("SleepHours", "<6", 0.3), ("Gender", "F", -0.2),
        ("CommuteTime", "30.0", 0.05), ("CommuteTime", "Curto", 0.7),
        ("HasMentalHealthSupport", "1", 0.4)))
    rows = [(1, 45, "<6", "F", 30.0, 1), (2, 38, "6-8", "X", 15.0, 0), (3, None, "<6", "F", 30.0, 1)]
    df = spark.createDataFrame(rows, "id long, WorkHoursPerWeek long, SleepHours string, "
                                     "Gender string, CommuteTime double, HasMentalHealthSupport int")
    got = {r["id"]: r["probability"] for r in score_prepared(df, params).collect()}

    def p(z):
        return 1 / (1 + math.exp(-z))
    assert abs(got[1] - p(-0.5 + 0.1 * 5 / 1.0 + 0.3 - 0.2 + 0.05 + 0.4)) < 1e-12
    assert abs(got[2] - p(-0.5 + 0.1 * -2)) < 1e-12
    assert got[3] is None
