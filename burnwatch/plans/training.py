"""Training: prepared features, stratified split, scaling, one-hot vectors, the penalised
logistic fit, hold-out evaluation and publication of the model as a registry version.

A published model is one row of the model registry (intercept, hours scaling, sleep median
and one weight per feature level), so batch and stream scoring use the same parameters.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from burnwatch.functions import ntz_literal, utc_now
from burnwatch.functions.scoring import ModelParams, threshold_label
from burnwatch.operators import evaluation as ev
from burnwatch.operators.features import (FeatureSpace, fit_feature_space, prepare_present,
                                          prepare_with_median, require_training_rows,
                                          standard_scaled)
from burnwatch.operators.logistic import fit_penalised_logistic
from burnwatch.operators.split import stratified_split as split_rows
from burnwatch.plans import common
from burnwatch.plans.scoring import score_prepared
from burnwatch.session import materialize
from burnwatch.sinks.files import write_csv
from burnwatch.sinks.tables import Warehouse
from burnwatch.sources.files import scan_csv_as
from burnwatch.specs import COMMUTE, DEFAULT_MODEL, HOURS, LABEL, REGISTRY_DDL, SILVER_TYPES

TEST_SIZE = 0.3
RANDOM_STATE = 42


def _prepared(spark, data_dir) -> tuple[DataFrame, float | None]:
    return prepare_with_median(common.employees(spark, data_dir))


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five model features and the label per complete employee; fails under 10 rows."""
    prepared, _ = _prepared(spark, data_dir)
    require_training_rows(prepared)
    return prepared


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 70/30 split of prepared employees with exact class quotas."""
    prepared, _ = _prepared(spark, data_dir)
    out = split_rows(prepared, "id_funcionario", LABEL, TEST_SIZE, RANDOM_STATE)
    return out.select("id_funcionario", F.col(LABEL).cast("bigint").alias("label"), "is_test")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly hours centred and scaled by mean and population sd of prepared employees."""
    prepared, _ = _prepared(spark, data_dir)
    return standard_scaled(prepared)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot blocks of band, gender, commute and flag, one slot per sorted category."""
    prepared, _ = _prepared(spark, data_dir)
    space = fit_feature_space(prepared)
    return prepared.select("id_funcionario", space.onehot().alias("onehot"))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense model input: scaled hours followed by the one-hot blocks."""
    prepared, _ = _prepared(spark, data_dir)
    space = fit_feature_space(prepared)
    return prepared.select("id_funcionario", F.col(LABEL).cast("bigint").alias("label"),
                           space.vector().alias("features"))


def _level_text(feature: str, value) -> str:
    if feature == COMMUTE and isinstance(value, float):
        return repr(float(value))
    return str(value)


def fit_model(prepared: DataFrame, sleep_median: float | None, model_name: str = DEFAULT_MODEL,
              version: int = 0, test_size: float = TEST_SIZE,
              random_state: int = RANDOM_STATE, space: FeatureSpace | None = None,
              weight: str | None = None) -> tuple[ModelParams, FeatureSpace]:
    """Fit scaling, vocabularies and the penalised logistic regression on ``prepared``. A given
    ``space`` is used as it is; with ``weight``, each row stands for that many equal ones."""
    space = space or fit_feature_space(prepared)
    rows = prepared.select(space.vector().alias("features"), F.col(LABEL).alias("label"),
                           *([weight] if weight else []))
    w, b = fit_penalised_logistic(rows, weight=weight)
    slots = [(f, _level_text(f, v)) for f, v in space.slots()]
    if space.hours_mean is not None:
        slots.insert(0, (HOURS, None))
    weights = tuple((f, level, wi) for (f, level), wi in zip(slots, w))
    return ModelParams(model_name, version, b, space.hours_mean or 0.0, space.hours_sd,
                       sleep_median, weights), space


def coefficients(spark: SparkSession, params: ModelParams) -> DataFrame:
    """``feature``, ``level`` and ``weight`` of the intercept and of every weight."""
    return spark.createDataFrame([("intercept", None, params.intercept), *params.weights],
                                 "feature string, level string, weight double")


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the penalised logistic regression over all prepared employees."""
    prepared, med = _prepared(spark, data_dir)
    require_training_rows(prepared)
    params, _ = fit_model(prepared, med)
    return coefficients(spark, params)


def train_from_extract(spark: SparkSession, path: str) -> DataFrame:
    """Coefficients of a model learnt from a CSV extract of stored employees, by the model
    features whose columns the extract has. Fails without labels or under 10 complete rows."""
    prepared, median = prepare_present(scan_csv_as(spark, path, SILVER_TYPES))
    prepared = materialize(prepared)
    require_training_rows(prepared)
    params, _ = fit_model(prepared, median)
    return coefficients(spark, params)


# -- model registry -------------------------------------------------------------------------

def publish(wh: Warehouse, base_registry: DataFrame | None, params: ModelParams,
            run_id: str, test_size: float, random_state: int) -> ModelParams:
    """Append ``params`` as the next version of its name to the run's registry table (seeded
    from ``base_registry``); returns the published parameters with their version."""
    if not wh.exists("model_registry"):
        wh.create_declared("model_registry", REGISTRY_DDL)
        if base_registry is not None:
            wh.append("model_registry", base_registry)
    reg = wh.read("model_registry")
    top = reg.where(F.col("model_name") == params.model_name).agg(F.max("version")).first()[0]
    version = int(top or 0) + 1
    row = [(params.model_name, version, run_id, test_size, random_state, params.hours_mean,
            params.hours_sd, params.sleep_median, params.intercept,
            [{"feature": f, "level": lvl, "weight": w} for f, lvl, w in params.weights])]
    df = wh.spark.createDataFrame(
        row, "model_name string, version bigint, run_id string, test_size double, "
             "random_state bigint, hours_mean double, hours_sd double, sleep_median double, "
             "intercept double, weights array<struct<feature:string,level:string,weight:double>>"
    ).withColumn("created_at", ntz_literal(utc_now()))
    wh.append("model_registry", df)
    return ModelParams(params.model_name, version, params.intercept, params.hours_mean,
                       params.hours_sd, params.sleep_median, params.weights)


def publish_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on all prepared employees and publish as the next burnout_model version;
    returns the registry after publication."""
    prepared, med = _prepared(spark, data_dir)
    require_training_rows(prepared)
    params, _ = fit_model(prepared, med)
    wh = Warehouse(spark, "registry")
    publish(wh, common.registry(spark, data_dir), params, uuid.uuid4().hex, TEST_SIZE,
            RANDOM_STATE)
    return wh.read("model_registry")


# -- train and evaluate ---------------------------------------------------------------------

RUNS_DDL = ("run_id string, test_size double, random_state bigint, n_train bigint, "
            "n_test bigint, roc_auc double, model_version bigint, recorded_at timestamp_ntz")


def train_run(spark: SparkSession, data_dir: str, wh: Warehouse,
              test_size: float = TEST_SIZE, random_state: int = RANDOM_STATE) -> dict:
    """Split, fit on the training rows, evaluate on the held-out rows, write the reports,
    publish the model and record the run. Returns the run's figures and tables."""
    prepared, med = _prepared(spark, data_dir)
    require_training_rows(prepared)
    split_path = wh.scratch("split")
    split_rows(prepared, "id_funcionario", LABEL, test_size, random_state).write.parquet(split_path)
    split = spark.read.parquet(split_path)
    train = split.where(~F.col("is_test")).drop("is_test")
    test = split.where(F.col("is_test")).drop("is_test")
    params, _ = fit_model(train, med, test_size=test_size, random_state=random_state)

    scored = score_prepared(test, params).select(
        F.col(LABEL).alias("label"), F.col("probability").alias("score"),
        threshold_label(F.col("probability")).alias("pred"))
    scored_path = wh.scratch("test_scores")
    scored.write.parquet(scored_path)
    scored = spark.read.parquet(scored_path)

    counts = materialize(ev.counts_from(scored))
    auc_row = ev.roc_auc(counts).first()
    conf = scored.agg(*[
        F.count_if((F.col("label") == lab) & (F.col("pred") == p)).alias(n)
        for lab, p, n in [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]])
    deciles = ev.decile_rates(ev.decile_table(counts, ev.decile_edges(counts)))
    # The report and the decile table have a handful of rows and go to one file each; the
    # ROC curve has one point per distinct held-out score and is written in parallel.
    write_csv(ev.classification_report(conf).coalesce(1), wh.scratch("classification_report"))
    write_csv(deciles.coalesce(1), wh.scratch("deciles"))
    write_csv(ev.roc_curve(counts), wh.scratch("roc_curve"))

    run_id = uuid.uuid4().hex
    published = publish(wh, common.registry(spark, data_dir), params, run_id, test_size,
                        random_state)
    n_test = test.count()
    n_train = train.count()
    auc = auc_row["auc"]
    wh.create_declared("training_runs", RUNS_DDL)
    wh.append("training_runs", spark.createDataFrame(
        [(run_id, float(test_size), int(random_state), n_train, n_test,
          None if auc is None or math.isnan(auc) else float(auc), published.version)],
        "run_id string, test_size double, random_state bigint, n_train bigint, n_test bigint, "
        "roc_auc double, model_version bigint").withColumn("recorded_at", ntz_literal(utc_now())))
    return {"run_id": run_id, "deciles": deciles, "params": published}


def train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """One training run; returns its row of the training runs table."""
    wh = Warehouse(spark, "train")
    train_run(spark, data_dir, wh)
    return wh.read("training_runs").select("test_size", "random_state", "n_train", "n_test",
                                           "roc_auc")


def notebook_decile_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk deciles of the held-out rows of a training run, sorted from decile 1, with
    burnout rate and share of people per decile."""
    wh = Warehouse(spark, "notebook")
    run = train_run(spark, data_dir, wh)
    return run["deciles"].orderBy("Decil")


# -- the same results stated as SQL (DuckDB, tables as views under their names) ------------

PREPARE_FEATURES_SQL = """
WITH med AS (SELECT quantile_cont(horas_sono, 0.5) AS m FROM conformed_employees
             WHERE horas_sono IS NOT NULL AND NOT isnan(horas_sono)),
f AS (SELECT id_funcionario, horas_trabalhadas_semana AS WorkHoursPerWeek,
        coalesce(CASE WHEN isnan(horas_sono) THEN NULL ELSE horas_sono END, (SELECT m FROM med)) AS s,
        genero AS Gender, tempo_deslocamento AS CommuteTime,
        CASE WHEN possui_apoio_saude_mental IS NULL THEN 0
             WHEN lower(regexp_replace(possui_apoio_saude_mental, '^\\s+|\\s+$', '', 'g')) IN ('sim','yes','1') THEN 1
             WHEN lower(regexp_replace(possui_apoio_saude_mental, '^\\s+|\\s+$', '', 'g')) IN ('não','nao','no','0') THEN 0
        END AS HasMentalHealthSupport, CAST(risco_burnout AS INTEGER) AS Burnout
      FROM conformed_employees)
SELECT id_funcionario, WorkHoursPerWeek,
       CASE WHEN s <= 6 THEN '<6' WHEN s <= 8 THEN '6-8' ELSE '>8' END AS SleepHours,
       Gender, CommuteTime, HasMentalHealthSupport::INTEGER AS HasMentalHealthSupport, Burnout
FROM f WHERE WorkHoursPerWeek IS NOT NULL AND s IS NOT NULL AND Gender IS NOT NULL
  AND CommuteTime IS NOT NULL AND NOT isnan(CommuteTime) AND HasMentalHealthSupport IS NOT NULL
  AND Burnout IS NOT NULL
"""

STANDARD_SCALE_SQL = f"""
WITH p AS ({PREPARE_FEATURES_SQL}),
st AS (SELECT avg(WorkHoursPerWeek) AS m, stddev_pop(WorkHoursPerWeek) AS sd FROM p)
SELECT id_funcionario, WorkHoursPerWeek AS hours,
       (WorkHoursPerWeek - m) / CASE WHEN sd = 0 THEN 1 ELSE sd END AS scaled FROM p, st
"""
