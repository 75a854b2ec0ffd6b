"""Conforming steps as standalone jobs: renaming, aliasing, casts, selection, guards,
first-wins deduplication, imputation, banding and flag normalisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from burnwatch.functions.bands import nan_to_null, sleep_band
from burnwatch.functions.flags import normalize_flag
from burnwatch.operators.columns import (alias_if_absent, cast_report, drop_incomplete,
                                         key_counts, rename_present, select_present)
from burnwatch.operators.dedupe import first_per_key
from burnwatch.operators.features import guard_training
from burnwatch.operators.quantiles import approx_median, exact_median
from burnwatch.plans import common
from burnwatch.specs import MODEL_ALIASES, SURVEY_TO_SILVER


def rename_present_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey export columns under their conformed Portuguese names."""
    return rename_present(common.survey(spark, data_dir), SURVEY_TO_SILVER)


def alias_model_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored employees with the model's feature and label names copied in."""
    e = alias_if_absent(common.employees(spark, data_dir), MODEL_ALIASES)
    return e.select("id_funcionario", *MODEL_ALIASES.values())


# Casts applied to a raw export before conforming.
EXPORT_CASTS = {
    "Age": "bigint", "WorkHoursPerWeek": "bigint", "TeamSize": "bigint",
    "MentalHealthDaysOff": "bigint", "BurnoutRisk": "bigint",
    "HasMentalHealthSupport": "bigint", "HasTherapyAccess": "bigint",
    "SalaryRange": "bigint", "Headcount": "bigint",
    "SleepHours": "double", "CommuteTime": "double", "BurnoutLevel": "double",
}


def cast_best_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed column present: the type it gets (target unless a value fails) and the
    number of failing values, from one aggregate pass over the export."""
    rows = cast_report(common.survey(spark, data_dir), EXPORT_CASTS)
    return spark.createDataFrame(rows, "column_name string, result_type string, failed bigint")


PREDICTION_EXPORT_COLUMNS = ["id_funcionario", "prediction", "probability", "model_version",
                             "raw_features", "predicted_at"]


def select_present_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listed prediction columns that exist, in list order."""
    return select_present(common.predictions(spark, data_dir), PREDICTION_EXPORT_COLUMNS)


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees with all model inputs and the label present (NaN counts as missing)."""
    cols = ["horas_trabalhadas_semana", "horas_sono", "genero", "tempo_deslocamento",
            "possui_apoio_saude_mental", "risco_burnout"]
    return drop_incomplete(common.employees(spark, data_dir).select("id_funcionario", *cols), cols)


def require_employee_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, lines without an employee id, and whether a keyed load may proceed."""
    n, nulls = key_counts(common.survey(spark, data_dir), ["EmployeeID"])
    return spark.createDataFrame([(n, nulls, nulls == 0)],
                                 "lines bigint, null_keys bigint, accepted boolean")


def guard_training_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether training may run: a label column and at least 10 complete rows."""
    g = guard_training(common.employees(spark, data_dir))
    return spark.createDataFrame(
        [(g["rows"], g["has_label"], g["complete_rows"], g["proceed"])],
        "rows bigint, has_label boolean, complete_rows bigint, proceed boolean")


def dedupe_first_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """First survey line per employee in arrival order (export time, file, line)."""
    s = common.with_arrival(common.survey(spark, data_dir), common.uploads(spark, data_dir))
    first = first_per_key(s, ["EmployeeID"], common.ARRIVAL_ORDER)
    return first.drop("_modified_at")


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sleep hours with NULL/NaN replaced by the exact median of the known values."""
    e = common.employees(spark, data_dir)
    med = exact_median(e, "horas_sono")
    return _imputed(e, med)


def approx_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sleep hours with NULL/NaN replaced by an approximate median (rank error <= 1%)."""
    e = common.employees(spark, data_dir)
    return _imputed(e, approx_median(e, "horas_sono", accuracy=10_000))


def _imputed(e: DataFrame, med: float | None) -> DataFrame:
    known = nan_to_null(F.col("horas_sono"))
    return e.select("id_funcionario",
                    F.coalesce(known, F.lit(med).cast("double")).alias("horas_sono"),
                    (known.isNull() & F.lit(med is not None)).alias("imputed"))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five stored employees with the smallest keys, all columns (a top-5 report)."""
    return common.employees(spark, data_dir).orderBy("id_funcionario").limit(5)


def sleep_band_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee's sleep hours and band; missing sleep gives a NULL band."""
    e = common.employees(spark, data_dir)
    return e.select("id_funcionario", "horas_sono", sleep_band(F.col("horas_sono")).alias("band"))


def normalize_flag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw support answer with its flag, validity and number of lines."""
    s = common.survey(spark, data_dir)
    raw = F.col("HasMentalHealthSupport")
    counts = s.groupBy(raw.alias("raw_value")).agg(F.count(F.lit(1)).alias("lines"))
    flag = normalize_flag(F.col("raw_value"), missing_as=0)
    return counts.select("raw_value", flag.alias("flag"), flag.isNotNull().alias("valid"), "lines")


def skipped_existing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming employees already stored in silver, with how many lines the load skips.
    Lines are counted per id before the join, so a heavily repeated id is one row."""
    s = common.survey(spark, data_dir)
    per_id = (s.where(F.col("EmployeeID").isNotNull()).groupBy("EmployeeID")
              .agg(F.count(F.lit(1)).alias("incoming_lines")))
    keys = common.employees(spark, data_dir).select(F.col("id_funcionario").alias("EmployeeID"))
    return (per_id.join(keys, "EmployeeID", "left_semi")
            .select(F.col("EmployeeID").alias("id_funcionario"), "incoming_lines"))


# -- the same results stated as SQL (DuckDB, tables as views under their names) ------------

# Trimmed, lower-cased support answer.
_FLAG_TEXT = "lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"


def _flag_sql(c: str) -> str:
    t = _FLAG_TEXT.format(c=c)
    return (f"CASE WHEN {c} IS NULL THEN 0 WHEN {t} IN ('sim','yes','1') THEN 1 "
            f"WHEN {t} IN ('não','nao','no','0') THEN 0 END")


NORMALIZE_FLAG_SQL = f"""
SELECT HasMentalHealthSupport AS raw_value, ({_flag_sql('HasMentalHealthSupport')})::INTEGER AS flag,
       ({_flag_sql('HasMentalHealthSupport')}) IS NOT NULL AS valid, count(*) AS lines
FROM survey_responses GROUP BY 1
"""

SLEEP_BAND_SQL = """
SELECT id_funcionario, horas_sono,
       CASE WHEN horas_sono IS NULL OR isnan(horas_sono) THEN NULL WHEN horas_sono <= 6 THEN '<6'
            WHEN horas_sono <= 8 THEN '6-8' ELSE '>8' END AS band
FROM conformed_employees
"""

IMPUTE_MEDIAN_SQL = """
WITH med AS (SELECT quantile_cont(horas_sono, 0.5) AS m FROM conformed_employees
             WHERE horas_sono IS NOT NULL AND NOT isnan(horas_sono))
SELECT id_funcionario,
       coalesce(CASE WHEN isnan(horas_sono) THEN NULL ELSE horas_sono END, (SELECT m FROM med)) AS horas_sono,
       (horas_sono IS NULL OR isnan(horas_sono)) AND (SELECT m FROM med) IS NOT NULL AS imputed
FROM conformed_employees
"""

DROP_INCOMPLETE_ROWS_SQL = """
SELECT id_funcionario, horas_trabalhadas_semana, horas_sono, genero, tempo_deslocamento,
       possui_apoio_saude_mental, risco_burnout
FROM conformed_employees
WHERE horas_trabalhadas_semana IS NOT NULL AND horas_sono IS NOT NULL AND NOT isnan(horas_sono)
  AND genero IS NOT NULL AND tempo_deslocamento IS NOT NULL AND NOT isnan(tempo_deslocamento)
  AND possui_apoio_saude_mental IS NOT NULL AND risco_burnout IS NOT NULL
"""

ALIAS_MODEL_NAMES_SQL = """
SELECT id_funcionario, horas_trabalhadas_semana AS WorkHoursPerWeek, horas_sono AS SleepHours,
       genero AS Gender, tempo_deslocamento AS CommuteTime,
       possui_apoio_saude_mental AS HasMentalHealthSupport, risco_burnout AS Burnout
FROM conformed_employees
"""

RENAME_PRESENT_COLUMNS_SQL = """
SELECT EmployeeID AS id_funcionario, Age AS idade, Gender AS genero, Country AS pais, JobRole AS cargo,
       Department AS departamento, YearsAtCompany AS anos_na_empresa,
       WorkHoursPerWeek AS horas_trabalhadas_semana, RemoteWork AS trabalho_remoto,
       BurnoutLevel AS nivel_estresse_burnout, JobSatisfaction AS satisfacao_trabalho,
       StressLevel AS nivel_estresse, ProductivityScore AS pontuacao_produtividade,
       SleepHours AS horas_sono, PhysicalActivityHrs AS horas_atividade_fisica,
       CommuteTime AS tempo_deslocamento, HasMentalHealthSupport AS possui_apoio_saude_mental,
       ManagerSupportScore AS pontuacao_suporte_gestor, HasTherapyAccess AS possui_acesso_terapia,
       MentalHealthDaysOff AS dias_afastamento_saude_mental, SalaryRange AS faixa_salarial,
       WorkLifeBalanceScore AS pontuacao_equilibrio_vida_trabalho, TeamSize AS tamanho_equipe,
       CareerGrowthScore AS pontuacao_crescimento_carreira, BurnoutRisk AS risco_burnout,
       source_file, line_no
FROM survey_responses
"""

SELECT_PRESENT_COLUMNS_SQL = """
SELECT id_funcionario, prediction, probability, raw_features, predicted_at FROM prediction_log
"""

PREVIEW_ROWS_SQL = """
SELECT * FROM conformed_employees ORDER BY id_funcionario LIMIT 5
"""

SKIPPED_EXISTING_KEYS_SQL = """
SELECT s.EmployeeID AS id_funcionario, count(*) AS incoming_lines
FROM survey_responses s WHERE s.EmployeeID IN (SELECT id_funcionario FROM conformed_employees)
GROUP BY 1
"""

DEDUPE_FIRST_WINS_SQL = """
SELECT * EXCLUDE (modified_at, rn) FROM (
  SELECT s.*, u.modified_at,
         row_number() OVER (PARTITION BY s.EmployeeID
                            ORDER BY u.modified_at NULLS FIRST, s.source_file, s.line_no) AS rn
  FROM survey_responses s LEFT JOIN upload_objects u ON u.object_key = s.source_file) WHERE rn = 1
"""

REQUIRE_EMPLOYEE_KEY_SQL = """
SELECT count(*) AS lines, count(*) FILTER (WHERE EmployeeID IS NULL) AS null_keys,
       count(*) FILTER (WHERE EmployeeID IS NULL) = 0 AS accepted
FROM survey_responses
"""

GUARD_TRAINING_INPUT_SQL = f"""
WITH c AS (SELECT count(*) AS rows,
  count(*) FILTER (WHERE horas_trabalhadas_semana IS NOT NULL AND genero IS NOT NULL
    AND tempo_deslocamento IS NOT NULL AND NOT isnan(tempo_deslocamento) AND risco_burnout IS NOT NULL
    AND ({_flag_sql('possui_apoio_saude_mental')}) IS NOT NULL) AS complete_rows
  FROM conformed_employees)
SELECT rows, true AS has_label, complete_rows, complete_rows >= 10 AS proceed FROM c
"""
