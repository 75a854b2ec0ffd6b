"""Survey answers over time: each employee's history, and what came after a prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from burnwatch.operators.dedupe import first_per_key
from burnwatch.operators.following import with_next
from burnwatch.operators.ordering import ROWS_PER_RANGE
from burnwatch.plans import common
from burnwatch.session import materialize
from burnwatch.specs import SURVEY_COLUMNS


def listed_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey lines of exports that the landing area lists, with the time of their export."""
    return common.with_arrival(common.survey(spark, data_dir), common.uploads(spark, data_dir)).where(
        F.col("_modified_at").isNotNull())


def single_answers(lines: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` and ``valid_from``, the time, of one answer per employee and time.

    Lines that repeat an earlier line in all 25 columns are left out; of an employee's others at
    one time the last to arrive counts.
    """
    first = lines.groupBy(*SURVEY_COLUMNS).agg(F.min(common.arrival_key()).alias("_arrival"))
    return (first.groupBy("EmployeeID", F.col("_arrival._modified_at").alias("valid_from"))
            .agg(F.max_by(F.struct(*columns), "_arrival").alias("_answer"))
            .select("_answer.*", "valid_from"))


def employee_answer_history(spark: SparkSession, data_dir: str,
                            rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Every answer that an employee gave, with the period in which it was the newest one.

    Lines that repeat an earlier line in all 25 columns, as exports uploaded twice do, count
    once; of several answers at one time the last to arrive counts. ``valid_to`` is when the
    employee's next answer came, NULL for the current one.
    """
    lines = listed_answers(spark, data_dir).where(F.col("EmployeeID").isNotNull())
    rows = materialize(single_answers(lines, SURVEY_COLUMNS))
    events = rows.select("EmployeeID", F.col("valid_from").alias("valid_to"))
    return with_next(rows, events, "EmployeeID", "valid_from", "valid_to",
                     rows_per_range=rows_per_range).select(
        *SURVEY_COLUMNS, "valid_from", F.col("next.valid_to").alias("valid_to"))


def prediction_outcomes(spark: SparkSession, data_dir: str,
                        rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Each stored prediction with the burnout answer that its employee gave next, and when.

    Of answers at one time the first by file and line counts. Both columns are NULL where no
    answer followed.
    """
    answers = listed_answers(spark, data_dir).where(
        F.col("BurnoutRisk").isNotNull() & F.col("EmployeeID").isNotNull())
    answers = first_per_key(
        answers.select(F.col("EmployeeID").alias("id_funcionario"), F.col("_modified_at").alias(
            "answered_at"), F.col("BurnoutRisk").alias("outcome"), "source_file", "line_no"),
        ["id_funcionario", "answered_at"], ["source_file", "line_no"]).drop("source_file", "line_no")
    stored = common.predictions(spark, data_dir).select(
        "id_pred", "id_funcionario", "predicted_at", "probability", "prediction")
    return with_next(stored, answers, "id_funcionario", "predicted_at", "answered_at",
                     rows_per_range=rows_per_range).select(*stored.columns, "next.*")


def warning_lead_time(spark: SparkSession, data_dir: str,
                      rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """For each burnout onset, an answer with burnout after one without, how many predictions
    were stored for the employee in between, how many of them warned, and the first that did."""
    lines = listed_answers(spark, data_dir).where(
        F.col("EmployeeID").isNotNull() & F.col("BurnoutRisk").isin(0, 1))
    answers = materialize(single_answers(lines, ["EmployeeID", "BurnoutRisk"]))
    events = answers.select("EmployeeID", F.col("valid_from").alias("onset_at"), "BurnoutRisk")
    healthy = answers.where("BurnoutRisk = 0").select("EmployeeID", F.col("valid_from").alias("healthy_at"))
    onsets = materialize(
        with_next(healthy, events, "EmployeeID", "healthy_at", "onset_at", rows_per_range=rows_per_range)
        .where("next.BurnoutRisk = 1").select("EmployeeID", "healthy_at", "next.onset_at"))
    stored = common.predictions(spark, data_dir).where("prediction IS NOT NULL").select(
        F.col("id_funcionario").alias("EmployeeID"), "predicted_at", "prediction")
    warned = F.col("prediction") == 1
    # Healthy and burnout answers alternate, so a prediction lies in one such span at most.
    counted = (with_next(stored, onsets, "EmployeeID", "predicted_at", "onset_at", rows_per_range=rows_per_range)
               .where("predicted_at > next.healthy_at")
               .groupBy("EmployeeID", F.col("next.onset_at").alias("onset_at"))
               .agg(F.count(F.lit(1)).alias("predictions"), F.count_if(warned).alias("warnings"),
                    F.min(F.when(warned, F.col("predicted_at"))).alias("first_warning_at")))
    return onsets.join(counted, ["EmployeeID", "onset_at"], "left").select(
        "EmployeeID", "healthy_at", "onset_at", F.coalesce("predictions", F.lit(0)).alias("predictions"),
        F.coalesce("warnings", F.lit(0)).alias("warnings"), "first_warning_at")


# -- the same results stated as SQL (DuckDB, tables as views under their names) ------------

_COLUMNS = ", ".join(SURVEY_COLUMNS)

EMPLOYEE_ANSWER_HISTORY_SQL = f"""
WITH lines AS (
  SELECT s.*, u.modified_at FROM survey_responses s JOIN upload_objects u ON u.object_key = s.source_file
  WHERE EmployeeID IS NOT NULL),
firsts AS (SELECT * FROM lines QUALIFY row_number() OVER (
  PARTITION BY {_COLUMNS} ORDER BY modified_at, source_file, line_no) = 1),
answers AS (SELECT * FROM firsts QUALIFY row_number() OVER (
  PARTITION BY EmployeeID, modified_at ORDER BY source_file DESC, line_no DESC) = 1)
SELECT {_COLUMNS}, modified_at AS valid_from,
       lead(modified_at) OVER (PARTITION BY EmployeeID ORDER BY modified_at) AS valid_to
FROM answers
"""

PREDICTION_OUTCOMES_SQL = """
WITH answers AS (
  SELECT EmployeeID, u.modified_at AS answered_at, BurnoutRisk AS outcome
  FROM survey_responses s JOIN upload_objects u ON u.object_key = s.source_file
  WHERE BurnoutRisk IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY EmployeeID, u.modified_at ORDER BY source_file, line_no) = 1)
SELECT id_pred, id_funcionario, predicted_at, probability, prediction, answered_at, outcome
FROM prediction_log p ASOF LEFT JOIN answers a
  ON p.id_funcionario = a.EmployeeID AND p.predicted_at < a.answered_at
"""

WARNING_LEAD_TIME_SQL = f"""
WITH lines AS (
  SELECT s.*, u.modified_at FROM survey_responses s JOIN upload_objects u ON u.object_key = s.source_file
  WHERE EmployeeID IS NOT NULL AND BurnoutRisk IN (0, 1)),
firsts AS (SELECT * FROM lines QUALIFY row_number() OVER (
  PARTITION BY {_COLUMNS} ORDER BY modified_at, source_file, line_no) = 1),
answers AS (SELECT * FROM firsts QUALIFY row_number() OVER (
  PARTITION BY EmployeeID, modified_at ORDER BY source_file DESC, line_no DESC) = 1),
steps AS (SELECT EmployeeID, BurnoutRisk AS risk, modified_at AS onset_at, lag(modified_at) OVER w AS healthy_at,
                 lag(BurnoutRisk) OVER w AS before
          FROM answers WINDOW w AS (PARTITION BY EmployeeID ORDER BY modified_at))
SELECT EmployeeID, healthy_at, onset_at, count(prediction) AS predictions,
       count(*) FILTER (WHERE prediction = 1) AS warnings,
       min(predicted_at) FILTER (WHERE prediction = 1) AS first_warning_at
FROM steps LEFT JOIN prediction_log p ON p.id_funcionario = EmployeeID AND prediction IS NOT NULL
  AND predicted_at > healthy_at AND predicted_at < onset_at
WHERE before = 0 AND risk = 1 GROUP BY 1, 2, 3
"""
