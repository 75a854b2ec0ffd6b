"""Analytic reports over the stored employee, survey and prediction tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from burnwatch.functions.bands import nan_to_null
from burnwatch.functions.literals import with_json
from burnwatch.operators.evaluation import roc_auc, score_counts
from burnwatch.operators.features import prepare_with_median
from burnwatch.operators.skew import split_join
from burnwatch.plans import common
from burnwatch.sources.tables import read_table
from burnwatch.specs import LABEL, SILVER_COLUMNS, SLEEP, SURVEY_COLUMNS


def sleep_band_burnout_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared employees and burnout cases per sleep band (missing sleep takes the exact
    median before banding)."""
    prepared, _ = prepare_with_median(common.employees(spark, data_dir))
    return (prepared.groupBy(F.col(SLEEP).alias("band"))
            .agg(F.count(F.lit(1)).alias("employees"),
                 F.count_if(F.col(LABEL) == 1).alias("cases")))


def burnout_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees, labelled employees, cases and rate (percent) per department and
    remote-work mode, values exactly as stored."""
    e = common.employees(spark, data_dir)
    return (e.groupBy("departamento", "trabalho_remoto")
            .agg(F.count(F.lit(1)).alias("employees"),
                 F.count("risco_burnout").alias("labelled"),
                 F.count_if(F.col("risco_burnout") == 1).alias("cases"))
            .withColumn("rate", F.when(F.col("labelled") > 0,
                                       F.lit(100.0) * F.col("cases") / F.col("labelled"))))


def _latest_predictions(p: DataFrame) -> DataFrame:
    """Per employee: the latest prediction (greatest predicted_at, then id_pred) and the
    number of predictions. ``max_by`` is a partial aggregate, so an employee holding a
    large share of all rows is reduced inside each map task."""
    latest = F.max_by(F.struct("id_pred", "predicted_at", "probability", "prediction"),
                      F.struct("predicted_at", "id_pred"))
    return (p.where(F.col("id_funcionario").isNotNull())
            .groupBy("id_funcionario")
            .agg(latest.alias("_l"), F.count(F.lit(1)).alias("n_predictions"))
            .select("id_funcionario", "_l.id_pred", "_l.predicted_at", "_l.probability",
                    "_l.prediction", "n_predictions"))


def latest_prediction_per_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest stored prediction of each employee and how many predictions they have."""
    return _latest_predictions(common.predictions(spark, data_dir))


def employee_risk_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stored employee: gold attributes plus the latest prediction, if any."""
    e = common.employees(spark, data_dir).select(
        "id_funcionario", "departamento", "pais", "trabalho_remoto",
        F.col("risco_burnout").cast("double").alias("risco_burnout"))
    latest = _latest_predictions(common.predictions(spark, data_dir)).select(
        "id_funcionario", "predicted_at", "probability", "prediction")
    return e.join(latest, "id_funcionario", "left")


def prediction_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of predicted_at: predictions, failed, distinct employees, mean probability
    and the share predicted at risk among rows with a prediction."""
    p = common.predictions(spark, data_dir)
    return (p.groupBy(F.to_date("predicted_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("predictions"),
                 F.count_if(F.col("probability").isNull()).alias("failed"),
                 F.count_distinct("id_funcionario").alias("employees"),
                 F.avg("probability").alias("mean_probability"),
                 F.try_divide(F.count_if(F.col("prediction") == 1).cast("double"),
                              F.count("prediction").cast("double")).alias("at_risk_share")))


def monthly_logged_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of logged scores against stored labels, per calendar month."""
    p = common.predictions(spark, data_dir).withColumn(
        "month", F.trunc("predicted_at", "month"))
    counts = score_counts(p, common.employees(spark, data_dir), by=["month"])
    return roc_auc(counts, by=["month"])


def retraining_trigger(spark: SparkSession, data_dir: str, max_drop: float = 0.05) -> DataFrame:
    """Monthly ROC area of each model version's logged scores beside that of its first month
    that has one; ``retrain`` once it has dropped by more than ``max_drop``."""
    versions = read_table(spark, data_dir, "prediction_versions").where("model_version IS NOT NULL")
    scored = (common.predictions(spark, data_dir).where(~F.isnan("probability"))
              .join(versions.select("id_pred", "model_name", "model_version"), "id_pred")
              .withColumn("month", F.trunc("predicted_at", "month")))
    by = ["model_name", "model_version", "month"]
    labelled = common.employees(spark, data_dir).where(F.col("risco_burnout").isin(0, 1))
    months = roc_auc(score_counts(scored, labelled, by=by), by=by)
    version = (Window.partitionBy("model_name", "model_version").orderBy("month")
               .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    drop = F.round(F.col("baseline_auc") - F.col("auc"), 9)
    return (months.withColumn("baseline_auc", F.first("auc", ignorenulls=True).over(version))
            .withColumn("retrain", F.coalesce(drop > max_drop, F.lit(False))))


def current_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees whose newest prediction is at risk: since when without interruption, and on
    how many predictions that rests. Failed predictions interrupt nothing."""
    logged = (common.predictions(spark, data_dir)
              .where(F.col("id_funcionario").isNotNull() & F.col("prediction").isNotNull())
              .select("id_funcionario", "prediction", "probability",
                      F.struct("predicted_at", "id_pred").alias("place")))
    ends = logged.groupBy("id_funcionario").agg(
        F.max_by("prediction", "place").alias("newest"),
        F.max(F.when(F.col("prediction") != 1, F.col("place"))).alias("cleared"))
    alerts = ends.where("newest = 1").select("id_funcionario", "cleared")
    run = split_join(logged, alerts, "id_funcionario").where("cleared IS NULL OR place > cleared")
    return run.groupBy("id_funcionario").agg(
        F.min("place")["predicted_at"].alias("at_risk_since"),
        F.max("place")["predicted_at"].alias("last_predicted_at"),
        F.max_by("probability", "place").alias("last_probability"),
        F.count(F.lit(1)).alias("warnings"))


def stale_silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored employees whose newest survey line differs from their silver row: lines per
    employee and the number of differing columns (NULL equals NULL, NaN counts as NULL)."""
    s = common.with_arrival(common.survey(spark, data_dir), common.uploads(spark, data_dir))
    e = common.employees(spark, data_dir)
    # Reduce to one row per employee first (partial aggregation collapses an id that
    # answers very often inside each task), so the join with silver is one-to-one.
    newest = F.max_by(F.struct(*SURVEY_COLUMNS[1:]), common.arrival_key())
    last = (s.where(F.col("EmployeeID").isNotNull()).groupBy("EmployeeID")
            .agg(newest.alias("_new"), F.count(F.lit(1)).alias("lines")))
    j = last.join(e, last["EmployeeID"] == e["id_funcionario"])
    types = dict(e.dtypes)
    diffs = []
    for eng, por in zip(SURVEY_COLUMNS[1:], SILVER_COLUMNS[1:]):
        a, b = F.col(f"_new.{eng}"), F.col(por)
        if types[por] in ("double", "float"):
            a, b = nan_to_null(a), nan_to_null(b)
        diffs.append((~a.eqNullSafe(b)).cast("int"))
    differing = sum(diffs[1:], diffs[0])
    return (j.select("id_funcionario", "lines", differing.cast("int").alias("differing"))
            .where(F.col("differing") > 0))


def _line_fingerprint(cols: list[str], seed: int) -> F.Column:
    """64-bit hash of a line with explicit NULL markers, so NULLs in different columns
    cannot cancel out."""
    parts = []
    for c in ["line_no"] + cols:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.xxhash64(F.lit(seed), *parts)


def reupload_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports equal to an earlier export (same lines, line by line, in all 25 columns):
    object_key, duplicate_of (the earliest equal export) and lines.

    Each export gets an order-independent fingerprint (line count and two sums of 64-bit
    line hashes). Exports with equal fingerprints are compared, exactly and line by line,
    only with the earliest export of their fingerprint group, so no pairs within a group
    are formed.
    """
    s = common.survey(spark, data_dir)
    listing = common.uploads(spark, data_dir).select(
        F.col("object_key").alias("source_file"), "modified_at")
    cols = SURVEY_COLUMNS
    fp = (s.groupBy("source_file")
          .agg(F.count(F.lit(1)).alias("lines"),
               F.sum(_line_fingerprint(cols, 1).cast("decimal(38,0)")).alias("h1"),
               F.sum(_line_fingerprint(cols, 2).cast("decimal(38,0)")).alias("h2"))
          .join(listing, "source_file", "left"))
    leader = (fp.groupBy("lines", "h1", "h2")
              .agg(F.min_by("source_file", F.struct("modified_at", "source_file")).alias("leader"),
                   F.count(F.lit(1)).alias("copies"))
              .where(F.col("copies") > 1))
    cand = (fp.join(leader, ["lines", "h1", "h2"])
            .where(F.col("source_file") != F.col("leader"))
            .select("source_file", "leader", "lines"))
    # Exact check: every distinct line (with its multiplicity) of the candidate must match
    # a line of its leader with the same line_no and values.
    keyed = [F.col(c) for c in ["line_no"] + cols]
    norm = [(F.when(~F.isnan(c), c) if t in ("double", "float") else c)
            for c, t in zip(keyed, [dict(s.dtypes)[n] for n in ["line_no"] + cols])]
    marks = [F.isnan(c) if dict(s.dtypes)[n] in ("double", "float") else F.lit(False)
             for c, n in zip(keyed, ["line_no"] + cols)]
    distinct_lines = (s.select("source_file", *[n.alias(f"c{i}") for i, n in enumerate(norm)],
                               *[m.alias(f"m{i}") for i, m in enumerate(marks)])
                      .groupBy("source_file", *[f"c{i}" for i in range(len(norm))],
                               *[f"m{i}" for i in range(len(marks))])
                      .agg(F.count(F.lit(1)).alias("k")))
    mine = distinct_lines.join(cand.select("source_file", "leader"), "source_file")
    n_cols = len(norm)
    theirs = distinct_lines.select(
        F.col("source_file").alias("leader_file"), F.col("k").alias("k_leader"),
        *[F.col(f"c{i}").alias(f"d{i}") for i in range(n_cols)],
        *[F.col(f"m{i}").alias(f"n{i}") for i in range(n_cols)])
    cond = [F.col("leader") == F.col("leader_file"), F.col("k") == F.col("k_leader")]
    for i in range(n_cols):
        cond.append(F.col(f"c{i}").eqNullSafe(F.col(f"d{i}")))
        cond.append(F.col(f"m{i}") == F.col(f"n{i}"))
    matched = (mine.join(theirs, cond, "left_semi")
               .groupBy("source_file").agg(F.sum("k").alias("matched")))
    return (cand.join(matched, "source_file")
            .where(F.col("matched") == F.col("lines"))
            .select(F.col("source_file").alias("object_key"),
                    F.col("leader").alias("duplicate_of"), "lines"))


# -- snapshot repair --------------------------------------------------------------------------

def repair_raw_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature snapshots as valid JSON: JSON text is kept (was_json true); Python-style dict text
    is converted; anything else gives NULL."""
    stored = common.predictions(spark, data_dir).where(F.col("raw_features").isNotNull())
    return with_json(stored, "raw_features", "features_json").select(
        "id_pred", "was_json", "features_json")


# -- the same results stated as SQL (DuckDB, tables as views under their names) ------------

# Sleep-band counts of prepared employees.
SLEEP_BAND_BURNOUT_COUNTS_SQL = """
WITH med AS (SELECT quantile_cont(horas_sono, 0.5) AS m FROM conformed_employees
             WHERE horas_sono IS NOT NULL AND NOT isnan(horas_sono)),
prep AS (
  SELECT coalesce(CASE WHEN isnan(horas_sono) THEN NULL ELSE horas_sono END, (SELECT m FROM med)) AS s,
         risco_burnout
  FROM conformed_employees
  WHERE horas_trabalhadas_semana IS NOT NULL AND genero IS NOT NULL
    AND tempo_deslocamento IS NOT NULL AND NOT isnan(tempo_deslocamento)
    AND risco_burnout IS NOT NULL
    AND (possui_apoio_saude_mental IS NULL OR
         lower(regexp_replace(possui_apoio_saude_mental, '^\\s+|\\s+$', '', 'g'))
           IN ('sim','yes','1','não','nao','no','0')))
SELECT CASE WHEN s <= 6 THEN '<6' WHEN s <= 8 THEN '6-8' ELSE '>8' END AS band,
       count(*) AS employees, count(*) FILTER (WHERE risco_burnout = 1) AS cases
FROM prep WHERE s IS NOT NULL GROUP BY 1
"""

# Burnout rate per department and remote-work mode.
BURNOUT_RATE_BY_SEGMENT_SQL = """
SELECT departamento, trabalho_remoto, count(*) AS employees, count(risco_burnout) AS labelled,
       count(*) FILTER (WHERE risco_burnout = 1) AS cases,
       CASE WHEN count(risco_burnout) > 0
            THEN 100.0 * count(*) FILTER (WHERE risco_burnout = 1) / count(risco_burnout) END AS rate
FROM conformed_employees GROUP BY 1, 2
"""

# Latest prediction per employee.
LATEST_PREDICTION_PER_EMPLOYEE_SQL = """
SELECT id_funcionario, id_pred, predicted_at, probability, prediction, n_predictions FROM (
  SELECT *, count(*) OVER (PARTITION BY id_funcionario) AS n_predictions,
         row_number() OVER (PARTITION BY id_funcionario ORDER BY predicted_at DESC, id_pred DESC) AS rn
  FROM prediction_log WHERE id_funcionario IS NOT NULL) WHERE rn = 1
"""

# Stored employees with their latest prediction.
EMPLOYEE_RISK_VIEW_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_funcionario
                                              ORDER BY predicted_at DESC, id_pred DESC) AS rn
                 FROM prediction_log WHERE id_funcionario IS NOT NULL) WHERE rn = 1)
SELECT e.id_funcionario, e.departamento, e.pais, e.trabalho_remoto,
       CAST(e.risco_burnout AS DOUBLE) AS risco_burnout, l.predicted_at, l.probability, l.prediction
FROM conformed_employees e LEFT JOIN latest l USING (id_funcionario)
"""

# Daily prediction volume and level.
PREDICTION_DAILY_TREND_SQL = """
SELECT CAST(predicted_at AS DATE) AS day, count(*) AS predictions,
       count(*) FILTER (WHERE probability IS NULL) AS failed,
       count(DISTINCT id_funcionario) AS employees, avg(probability) AS mean_probability,
       CASE WHEN count(prediction) > 0
            THEN count(*) FILTER (WHERE prediction = 1) / count(prediction) END AS at_risk_share
FROM prediction_log GROUP BY 1
"""

# Pairwise ROC area per month.
MONTHLY_LOGGED_AUC_SQL = """
WITH ev AS (
  SELECT date_trunc('month', p.predicted_at)::DATE AS month, p.probability AS score,
         e.risco_burnout AS label
  FROM prediction_log p JOIN conformed_employees e USING (id_funcionario)
  WHERE p.probability IS NOT NULL AND e.risco_burnout IS NOT NULL),
c AS (SELECT month, score, count(*) FILTER (WHERE label = 1) AS pos,
             count(*) FILTER (WHERE label <> 1) AS neg FROM ev GROUP BY 1, 2),
r AS (SELECT *, sum(neg) OVER (PARTITION BY month ORDER BY score
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below FROM c)
SELECT month, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (coalesce(below, 0) + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM r GROUP BY month
"""

# Monthly ROC area per model version against the version's first one.
RETRAINING_TRIGGER_SQL = """
WITH ev AS (
  SELECT v.model_name, v.model_version, date_trunc('month', p.predicted_at)::DATE AS month,
         p.probability AS score, e.risco_burnout AS label
  FROM prediction_log p JOIN prediction_versions v USING (id_pred)
  JOIN conformed_employees e USING (id_funcionario)
  WHERE NOT isnan(p.probability) AND v.model_version IS NOT NULL AND e.risco_burnout IN (0, 1)),
c AS (SELECT model_name, model_version, month, score, count(*) FILTER (WHERE label = 1) AS pos,
             count(*) FILTER (WHERE label = 0) AS neg FROM ev GROUP BY ALL),
r AS (SELECT *, sum(neg) OVER (PARTITION BY model_name, model_version, month ORDER BY score
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below FROM c),
m AS (SELECT model_name, model_version, month, CAST(sum(pos) AS BIGINT) AS positives,
             CAST(sum(neg) AS BIGINT) AS negatives,
             CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                  THEN sum(pos * (coalesce(below, 0) + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
      FROM r GROUP BY ALL),
b AS (SELECT model_name, model_version, arg_min(auc, month) FILTER (WHERE auc IS NOT NULL) AS baseline_auc
      FROM m GROUP BY ALL)
SELECT m.*, b.baseline_auc, coalesce(round(b.baseline_auc - m.auc, 9) > 0.05, false) AS retrain
FROM m JOIN b ON m.model_version = b.model_version AND m.model_name IS NOT DISTINCT FROM b.model_name
"""

# Unbroken series of at-risk predictions up to each employee's newest one.
CURRENT_RISK_ALERTS_SQL = """
WITH p AS (
  SELECT *, sum(CASE WHEN prediction <> 1 THEN 1 ELSE 0 END) OVER (
              PARTITION BY id_funcionario ORDER BY predicted_at DESC, id_pred DESC) AS later_clear
  FROM prediction_log WHERE id_funcionario IS NOT NULL AND prediction IS NOT NULL)
SELECT id_funcionario, min(predicted_at) AS at_risk_since, max(predicted_at) AS last_predicted_at,
       arg_max(probability, (predicted_at, id_pred)) AS last_probability, count(*) AS warnings
FROM p WHERE later_clear = 0 GROUP BY id_funcionario
"""

# Employees whose newest survey line differs from silver.
STALE_SILVER_ROWS_SQL = """
WITH s AS (SELECT r.*, u.modified_at FROM survey_responses r
           LEFT JOIN upload_objects u ON u.object_key = r.source_file),
n AS (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY EmployeeID) AS lines,
        row_number() OVER (PARTITION BY EmployeeID
                           ORDER BY modified_at DESC NULLS LAST, source_file DESC, line_no DESC) AS rn
      FROM s WHERE EmployeeID IS NOT NULL) WHERE rn = 1)
SELECT e.id_funcionario, n.lines, CAST(
    (n.Age IS DISTINCT FROM e.idade)::INT + (n.Gender IS DISTINCT FROM e.genero)::INT
  + (n.Country IS DISTINCT FROM e.pais)::INT + (n.JobRole IS DISTINCT FROM e.cargo)::INT
  + (n.Department IS DISTINCT FROM e.departamento)::INT
  + (n.YearsAtCompany IS DISTINCT FROM e.anos_na_empresa)::INT
  + (n.WorkHoursPerWeek IS DISTINCT FROM e.horas_trabalhadas_semana)::INT
  + (n.RemoteWork IS DISTINCT FROM e.trabalho_remoto)::INT
  + (nullif_nan(n.BurnoutLevel) IS DISTINCT FROM nullif_nan(e.nivel_estresse_burnout))::INT
  + (nullif_nan(n.JobSatisfaction) IS DISTINCT FROM nullif_nan(e.satisfacao_trabalho))::INT
  + (nullif_nan(n.StressLevel) IS DISTINCT FROM nullif_nan(e.nivel_estresse))::INT
  + (nullif_nan(n.ProductivityScore) IS DISTINCT FROM nullif_nan(e.pontuacao_produtividade))::INT
  + (nullif_nan(n.SleepHours) IS DISTINCT FROM nullif_nan(e.horas_sono))::INT
  + (nullif_nan(n.PhysicalActivityHrs) IS DISTINCT FROM nullif_nan(e.horas_atividade_fisica))::INT
  + (nullif_nan(n.CommuteTime) IS DISTINCT FROM nullif_nan(e.tempo_deslocamento))::INT
  + (n.HasMentalHealthSupport IS DISTINCT FROM e.possui_apoio_saude_mental)::INT
  + (nullif_nan(n.ManagerSupportScore) IS DISTINCT FROM nullif_nan(e.pontuacao_suporte_gestor))::INT
  + (n.HasTherapyAccess IS DISTINCT FROM e.possui_acesso_terapia)::INT
  + (n.MentalHealthDaysOff IS DISTINCT FROM e.dias_afastamento_saude_mental)::INT
  + (n.SalaryRange IS DISTINCT FROM e.faixa_salarial)::INT
  + (nullif_nan(n.WorkLifeBalanceScore) IS DISTINCT FROM nullif_nan(e.pontuacao_equilibrio_vida_trabalho))::INT
  + (n.TeamSize IS DISTINCT FROM e.tamanho_equipe)::INT
  + (nullif_nan(n.CareerGrowthScore) IS DISTINCT FROM nullif_nan(e.pontuacao_crescimento_carreira))::INT
  + (n.BurnoutRisk IS DISTINCT FROM e.risco_burnout)::INT AS INTEGER) AS differing
FROM n JOIN conformed_employees e ON e.id_funcionario = n.EmployeeID
WHERE differing > 0
"""

STALE_SILVER_ROWS_SQL = re.sub(r"nullif_nan\(([^()]+)\)",
                               r"(CASE WHEN isnan(\1) THEN NULL ELSE \1 END)", STALE_SILVER_ROWS_SQL)

# Re-uploaded exports, compared line by line with every earlier export.
REUPLOAD_DUPLICATES_SQL = """
WITH ex AS (SELECT source_file, count(*) AS lines FROM survey_responses GROUP BY 1),
ord AS (SELECT ex.*, u.modified_at FROM ex LEFT JOIN upload_objects u ON u.object_key = ex.source_file),
pairs AS (SELECT a.source_file AS later, b.source_file AS earlier, a.lines, b.modified_at AS b_t
          FROM ord a JOIN ord b ON a.lines = b.lines AND a.source_file <> b.source_file
           AND (b.modified_at < a.modified_at OR (b.modified_at = a.modified_at AND b.source_file < a.source_file))),
lines AS (SELECT source_file, line_no, md5(to_json(list_value(
            EmployeeID::VARCHAR, Age::VARCHAR, Gender, Country, JobRole, Department, YearsAtCompany::VARCHAR,
            WorkHoursPerWeek::VARCHAR, RemoteWork, BurnoutLevel::VARCHAR, JobSatisfaction::VARCHAR,
            StressLevel::VARCHAR, ProductivityScore::VARCHAR, SleepHours::VARCHAR, PhysicalActivityHrs::VARCHAR,
            CommuteTime::VARCHAR, HasMentalHealthSupport, ManagerSupportScore::VARCHAR, HasTherapyAccess,
            MentalHealthDaysOff::VARCHAR, SalaryRange, WorkLifeBalanceScore::VARCHAR, TeamSize::VARCHAR,
            CareerGrowthScore::VARCHAR, BurnoutRisk::VARCHAR))) AS h FROM survey_responses),
agg AS (SELECT source_file, list(line_no::VARCHAR || ':' || h ORDER BY line_no, h) AS sig FROM lines GROUP BY 1),
eq AS (SELECT p.later, p.earlier, p.lines, p.b_t FROM pairs p
       JOIN agg a ON a.source_file = p.later JOIN agg b ON b.source_file = p.earlier WHERE a.sig = b.sig)
SELECT later AS object_key, arg_min(earlier, (b_t, earlier)) AS duplicate_of, any_value(lines) AS lines
FROM eq GROUP BY later
"""


# -- data-quality and coverage reports -------------------------------------------------------

# Plausible working ages; answers outside are counted as impossible.
MIN_AGE, MAX_AGE = 16, 100


def export_quality_report(spark: SparkSession, data_dir: str, min_age: int = MIN_AGE,
                          max_age: int = MAX_AGE) -> DataFrame:
    """Per landed survey export: its modification time, lines, distinct employees and the
    counts of dirty values the conforming steps meet (missing employee ids, unrecognised
    support answers, NaN or missing sleep hours, ages outside [min_age, max_age])."""
    from burnwatch.functions.flags import flag_recognised
    s = common.survey(spark, data_dir)
    listing = common.uploads(spark, data_dir).select(
        F.col("object_key").alias("source_file"), "modified_at")
    sleep = F.col("SleepHours")
    per_file = s.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("EmployeeID").alias("employees"),
        F.count_if(F.col("EmployeeID").isNull()).alias("null_employee_ids"),
        F.count_if(~flag_recognised(F.col("HasMentalHealthSupport"))).alias("unrecognised_flags"),
        F.count_if(F.isnan(sleep)).alias("nan_sleep"),
        F.count_if(sleep.isNull()).alias("missing_sleep"),
        F.count_if((F.col("Age") < min_age) | (F.col("Age") > max_age)).alias("impossible_ages"))
    return per_file.join(listing, "source_file", "left").select(
        F.col("source_file").alias("object_key"), "modified_at", "lines", "employees",
        "null_employee_ids", "unrecognised_flags", "nan_sleep", "missing_sleep", "impossible_ages")


def label_coverage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of predicted_at: predictions, scored ones (with a probability), those
    naming an employee, and those whose employee has a stored burnout label, with the
    labelled share of scored predictions: how much of each month's evaluation rests on
    labels. Predictions are counted per (month, employee) before the label join."""
    p = common.predictions(spark, data_dir)
    per = (p.groupBy(F.trunc("predicted_at", "month").alias("month"), "id_funcionario")
           .agg(F.count(F.lit(1)).alias("n"), F.count("probability").alias("scored")))
    labelled_ids = common.employees(spark, data_dir).where(
        F.col("risco_burnout").isNotNull()).select("id_funcionario", F.lit(True).alias("_lab"))
    j = per.join(labelled_ids, "id_funcionario", "left")
    out = j.groupBy("month").agg(
        F.sum("n").alias("predictions"), F.sum("scored").alias("scored"),
        F.sum(F.when(F.col("id_funcionario").isNotNull(), F.col("n")).otherwise(0)).alias("with_employee"),
        F.sum(F.when(F.col("_lab"), F.col("scored")).otherwise(0)).alias("labelled"))
    return out.select("month", *[F.col(c).cast("bigint").alias(c) for c in
                                 ("predictions", "scored", "with_employee", "labelled")],
                      F.when(F.col("scored") > 0, F.col("labelled") / F.col("scored"))
                      .alias("labelled_share"))


EXPORT_QUALITY_REPORT_SQL = """
SELECT s.source_file AS object_key, any_value(u.modified_at) AS modified_at, count(*) AS lines,
       count(DISTINCT EmployeeID) AS employees,
       count(*) FILTER (WHERE EmployeeID IS NULL) AS null_employee_ids,
       count(*) FILTER (WHERE HasMentalHealthSupport IS NOT NULL AND
         lower(regexp_replace(HasMentalHealthSupport, '^\\s+|\\s+$', '', 'g'))
           NOT IN ('sim','yes','1','não','nao','no','0')) AS unrecognised_flags,
       count(*) FILTER (WHERE isnan(SleepHours)) AS nan_sleep,
       count(*) FILTER (WHERE SleepHours IS NULL) AS missing_sleep,
       count(*) FILTER (WHERE Age < 16 OR Age > 100) AS impossible_ages
FROM survey_responses s LEFT JOIN upload_objects u ON u.object_key = s.source_file
GROUP BY s.source_file
"""

LABEL_COVERAGE_BY_MONTH_SQL = """
SELECT date_trunc('month', p.predicted_at)::DATE AS month, count(*) AS predictions,
       count(p.probability) AS scored, count(p.id_funcionario) AS with_employee,
       count(p.probability) FILTER (WHERE e.id_funcionario IS NOT NULL) AS labelled,
       CASE WHEN count(p.probability) > 0
            THEN count(p.probability) FILTER (WHERE e.id_funcionario IS NOT NULL) / count(p.probability) END
         AS labelled_share
FROM prediction_log p
LEFT JOIN (SELECT id_funcionario FROM conformed_employees WHERE risco_burnout IS NOT NULL) e
  USING (id_funcionario)
GROUP BY 1
"""


def prediction_drift_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ISO week of predicted_at and per department and remote-work mode of the stored
    employee: scored predictions, mean probability and the share predicted at risk, to spot
    drift by segment. Predictions are reduced per (week, employee) before the join with the
    employee attributes, so an employee with very many predictions is one row per week."""
    day = F.to_date("predicted_at")
    monday = F.date_sub(day, (F.dayofweek(day) + F.lit(5)) % F.lit(7))
    p = (common.predictions(spark, data_dir).where(F.col("probability").isNotNull())
         .groupBy(monday.alias("week"), "id_funcionario")
         .agg(F.count(F.lit(1)).alias("n"), F.sum("probability").alias("p_sum"),
              F.count_if(F.col("prediction") == 1).alias("at_risk"),
              F.count("prediction").alias("with_class")))
    e = common.employees(spark, data_dir).select("id_funcionario", "departamento", "trabalho_remoto")
    return (p.join(e, "id_funcionario")
            .groupBy("week", "departamento", "trabalho_remoto")
            .agg(F.sum("n").alias("predictions"),
                 (F.sum("p_sum") / F.sum("n")).alias("mean_probability"),
                 F.try_divide(F.sum("at_risk").cast("double"), F.sum("with_class").cast("double"))
                 .alias("at_risk_share")))


PREDICTION_DRIFT_BY_SEGMENT_SQL = """
SELECT CAST(date_trunc('week', p.predicted_at) AS DATE) AS week, e.departamento, e.trabalho_remoto,
       count(*) AS predictions, avg(p.probability) AS mean_probability,
       CASE WHEN count(p.prediction) > 0
            THEN count(*) FILTER (WHERE p.prediction = 1) / count(p.prediction) END AS at_risk_share
FROM prediction_log p JOIN conformed_employees e USING (id_funcionario)
WHERE p.probability IS NOT NULL
GROUP BY 1, 2, 3
"""
