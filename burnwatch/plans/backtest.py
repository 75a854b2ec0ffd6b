"""How well the burnout model would have predicted each month from the months before it."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, functions as F

from burnwatch.functions.bands import nan_to_null, sleep_band
from burnwatch.functions.flags import normalize_flag
from burnwatch.operators import evaluation as ev
from burnwatch.operators.features import FeatureSpace, fit_feature_space
from burnwatch.operators.quantiles import exact_quantiles
from burnwatch.plans.history import listed_answers
from burnwatch.plans.scoring import score_prepared
from burnwatch.plans.training import fit_model
from burnwatch.session import materialize
from burnwatch.specs import (COMMUTE, GENDER, HOURS, LABEL, SLEEP, SLEEP_BANDS, SLEEP_TOP_BAND, SUPPORT,
                             SURVEY_COLUMNS)

MODELS_AT_ONCE = 4
RESULT_DDL = "month date, n_train bigint, n_test bigint, auc double"


def monthly_answers(lines: DataFrame) -> DataFrame:
    """Survey answers as model features with their number ``n`` per month. Lines equal in all 25
    columns count once, in the month in which they first came."""
    first = lines.groupBy(*SURVEY_COLUMNS).agg(F.min("_modified_at").alias("_at"))
    return first.groupBy(
        F.trunc(F.to_date("_at"), "month").alias("month"), HOURS, nan_to_null(F.col("SleepHours")).alias("_sleep"),
        GENDER, nan_to_null(F.col("CommuteTime")).alias(COMMUTE),
        normalize_flag(F.col("HasMentalHealthSupport"), missing_as=0).alias(SUPPORT),
        F.col("BurnoutRisk").cast("int").alias(LABEL)).agg(F.count(F.lit(1)).alias("n"))


def month_sums(usable: DataFrame) -> list:
    """Per month in order: answers, those with burnout, and the sums of hours and squared hours.
    One row per month reaches the driver."""
    hours = F.col(HOURS).cast("decimal(19,0)")
    return usable.groupBy("month").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col(LABEL) == 1, F.col("n")).otherwise(0)).alias("cases"),
        F.sum(hours * F.col("n")).alias("hours"), F.sum(hours * hours * F.col("n")).alias("squares"),
    ).orderBy("month").collect()


def backtest_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of survey answers, the ROC area of a model that learnt from all earlier months,
    with the answers it learnt from and those it scored.

    Answers count that have weekly hours, gender, commute, a recognised support answer and a label.
    Missing sleep hours take the median of all earlier answers. Months before both labels were seen
    have no row; ``auc`` is NULL for a month with one label only. Several models are fitted at once,
    since a single fit over the reduced answers leaves most of a cluster idle.
    """
    answers = materialize(monthly_answers(listed_answers(spark, data_dir)))
    usable = materialize(
        answers.dropna(subset=[HOURS, GENDER, COMMUTE, SUPPORT]).where(F.col(LABEL).isin(0, 1))
        .groupBy("month", HOURS, sleep_band(F.col("_sleep")).alias(SLEEP), GENDER, COMMUTE, SUPPORT, LABEL)
        .agg(F.sum("n").alias("n")))
    months = month_sums(usable)
    # A slot whose value did not occur in the earlier months gets weight 0.
    vocab = {**fit_feature_space(usable).vocab, SLEEP: [b for _, b in SLEEP_BANDS] + [SLEEP_TOP_BAND]}

    def scored(month, n: int, hours: int, squares: int) -> DataFrame:
        earlier = F.col("month") < F.lit(month)
        median = exact_quantiles(answers.where(earlier), "_sleep", [0.5], weight="n")
        filled = usable.withColumn(SLEEP, F.coalesce(SLEEP, sleep_band(F.lit(median and median[0]))))
        space = FeatureSpace(hours / n, math.sqrt(n * squares - hours * hours) / n, vocab)
        params, _ = fit_model(filled.where(earlier), median and median[0], space=space, weight="n")
        return score_prepared(filled.where(F.col("month") == F.lit(month)), params).select(
            "month", F.lit(n).cast("bigint").alias("n_train"), F.col("probability").alias("score"),
            F.col(LABEL).alias("label"), "n")

    before = accumulate([[int(x) for x in m[1:]] for m in months], lambda a, b: [x + y for x, y in zip(a, b)])
    tasks = [(m["month"], n, hours, squares) for m, (n, cases, hours, squares) in zip(months[1:], before)
             if 0 < cases < n]
    if not tasks:
        return spark.createDataFrame([], RESULT_DDL)
    with ThreadPoolExecutor(MODELS_AT_ONCE) as pool:
        parts = list(pool.map(lambda task: scored(*task), tasks))
    counts = materialize(ev.counts_from(reduce(DataFrame.unionByName, parts), ["month", "n_train"], weight="n"))
    return ev.roc_auc(counts, ["month", "n_train"]).select(
        "month", "n_train", (F.col("positives") + F.col("negatives")).alias("n_test"), "auc")
