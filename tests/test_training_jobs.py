"""Training jobs end to end: run figures, publication as the next version, and scoring
with the published version."""

import math

from pyspark.sql import functions as F

from burnwatch.functions.scoring import latest_model
from burnwatch.plans import common, training
from burnwatch.sinks.tables import Warehouse


def test_train_evaluate_figures(spark, sf001):
    n = training.prepare_features(spark, sf001).count()
    r = training.train_evaluate(spark, sf001).first()
    assert (r["test_size"], r["random_state"]) == (0.3, 42)
    assert r["n_test"] == math.ceil(3 * n / 10) and r["n_train"] + r["n_test"] == n
    assert 0.0 <= r["roc_auc"] <= 1.0


def test_train_run_publishes_next_version(spark, sf001):
    wh = Warehouse(spark, "t")
    run = training.train_run(spark, sf001, wh)
    stored = common.registry(spark, sf001)
    top = stored.where(F.col("model_name") == "burnout_model").agg(F.max("version")).first()[0]
    published = latest_model(wh.read("model_registry"))
    assert published.version == top + 1 == run["params"].version
    assert wh.read("model_registry").count() == stored.count() + 1
    runs = wh.read("training_runs").collect()
    assert len(runs) == 1 and runs[0]["model_version"] == published.version
    deciles = run["deciles"].collect()
    assert sum(d["Pessoas"] for d in deciles) == runs[0]["n_test"]


def test_fit_coefficients_cover_every_slot(spark, sf001):
    coef = training.fit_logistic(spark, sf001).collect()
    feats = {(r["feature"], r["level"]) for r in coef}
    assert ("intercept", None) in feats and ("WorkHoursPerWeek", None) in feats
    hot = training.one_hot_encode(spark, sf001).first()["onehot"]
    assert len(coef) == 2 + len(hot)
