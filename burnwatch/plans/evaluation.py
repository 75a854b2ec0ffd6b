"""Evaluation of logged predictions against stored burnout labels: ROC area and curve,
confusion counts, classification report, quantile bins and risk-decile tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from burnwatch.functions.scoring import threshold_label
from burnwatch.operators import evaluation as ev
from burnwatch.operators.quantiles import (DECILE_PROBS, approx_quantiles, quantile_bin,
                                           risk_decile)
from burnwatch.plans import common
from burnwatch.session import materialize


def _counts(spark, data_dir) -> DataFrame:
    return ev.score_counts(common.predictions(spark, data_dir), common.employees(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of logged scores (ties count one half)."""
    return ev.roc_auc(_counts(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points from high to low score, thinned of collinear interior points."""
    return ev.roc_curve(_counts(spark, data_dir))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2x2 confusion matrix at threshold 0.5."""
    return ev.confusion_counts(ev.confusion_row(common.predictions(spark, data_dir),
                                                common.employees(spark, data_dir)))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy and averages."""
    return ev.classification_report(ev.confusion_row(common.predictions(spark, data_dir),
                                                     common.employees(spark, data_dir)))


def _edges(counts: DataFrame):
    return ev.decile_edges(counts)


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluation rows, stored so that the labels are joined once for all that reads them."""
    return materialize(ev.evaluation_rows(common.predictions(spark, data_dir), common.employees(spark, data_dir))
                       .select("id_pred", "label", "score"))


def _binned(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _rows(spark, data_dir)
    edges = _edges(materialize(ev.counts_from(rows)))
    return rows.withColumn("bin", quantile_bin(F.col("score"), edges or []))


def quantile_bin_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each evaluation row's right-closed quantile bin (0 = lowest scores)."""
    return _binned(spark, data_dir).select("id_pred", "score", "bin")


def risk_decile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each evaluation row's risk decile (1 = highest scores)."""
    return _binned(spark, data_dir).select("id_pred", "label", "score", risk_decile(F.col("bin")).alias("decile"))


def decile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """People, cases and score range per risk decile."""
    counts = _counts(spark, data_dir)
    return ev.decile_table(counts, _edges(counts))


def decile_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decile table with burnout rate and share of people, in percent."""
    counts = _counts(spark, data_dir)
    return ev.decile_rates(ev.decile_table(counts, _edges(counts)))


def decile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decile table sorted from decile 1, five presentation columns."""
    counts = _counts(spark, data_dir)
    return ev.decile_report(ev.decile_table(counts, _edges(counts)))


def approx_risk_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decile table from approximate quantile edges (rank error about 1e-5 of N). Rows are counted
    by decile at once, without the exact table of all scores."""
    rows = _rows(spark, data_dir)
    edges = approx_quantiles(rows, "score", DECILE_PROBS, accuracy=100_000)
    case = (F.col("label") == 1).cast("long")
    return ev.decile_table(rows.select("score", F.lit(1).alias("n"), case.alias("pos")), edges)


def threshold_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored probabilities turned into 0/1 at 0.5 and checked against the stored class."""
    p = common.predictions(spark, data_dir).where(F.col("probability").isNotNull())
    pred = threshold_label(F.col("probability"))
    return p.select("id_pred", "probability", pred.alias("predicted"),
                    F.coalesce(pred == F.col("prediction"), F.lit(False)).alias("agrees"))


# -- the same results stated as SQL (DuckDB, tables as views under their names) ------------

# Logged predictions with their employee's stored label.
EVALUATION_ROWS_SQL = """
SELECT p.id_pred, p.probability AS score, e.risco_burnout AS label
FROM prediction_log p JOIN conformed_employees e USING (id_funcionario)
WHERE p.probability IS NOT NULL AND e.risco_burnout IS NOT NULL
"""

# Exact ROC area of logged scores.
ROC_AUC_SQL = f"""
WITH ev AS ({EVALUATION_ROWS_SQL}),
c AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
      FROM ev GROUP BY 1),
r AS (SELECT *, sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below FROM c)
SELECT CAST(coalesce(sum(pos), 0) AS BIGINT) AS positives, CAST(coalesce(sum(neg), 0) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (coalesce(below, 0) + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM r
"""

# Confusion matrix at threshold 0.5.
CONFUSION_COUNTS_SQL = f"""
WITH ev AS ({EVALUATION_ROWS_SQL}),
cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) t(label, predicted))
SELECT c.label, c.predicted,
       (SELECT count(*) FROM ev WHERE (ev.label = 1) = (c.label = 1)
          AND CAST(ev.score >= 0.5 AS INTEGER) = c.predicted) AS rows
FROM cells c
"""

# Classification report at threshold 0.5.
CLASSIFICATION_REPORT_SQL = f"""
WITH ev AS ({EVALUATION_ROWS_SQL}),
m AS (SELECT count(*) FILTER (WHERE label <> 1 AND score < 0.5) AS tn,
             count(*) FILTER (WHERE label <> 1 AND score >= 0.5) AS fp,
             count(*) FILTER (WHERE label = 1 AND score < 0.5) AS fn,
             count(*) FILTER (WHERE label = 1 AND score >= 0.5) AS tp FROM ev),
r AS (SELECT *, coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0,
             coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1,
             tn + fp AS s0, tp + fn AS s1, tn + fp + fn + tp AS n FROM m),
f AS (SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0,
             coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1,
             coalesce(s0 / nullif(n, 0), 0) AS w0, coalesce(s1 / nullif(n, 0), 0) AS w1 FROM r)
SELECT '0' AS class, p0 AS precision, r0 AS recall, f0 AS f1_score, s0 AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, coalesce((tp + tn) / nullif(n, 0), 0), n FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT 'weighted avg', p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f0 * w0 + f1 * w1, n FROM f
"""

# Deciles of logged scores: exact interpolated edges, right-closed bins, 10 - bin.
RISK_DECILE_SQL = f"""
WITH ev AS ({EVALUATION_ROWS_SQL}),
q AS (SELECT list_distinct(quantile_cont(score, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0])) AS e FROM ev)
SELECT id_pred, label, score,
       CASE WHEN len(e) >= 2 THEN 10 - greatest(len(list_filter(e, lambda x: x < score)) - 1, 0) END::INTEGER AS decile
FROM ev, q
"""

QUANTILE_BIN_SQL = f"""
SELECT id_pred, score, (10 - decile)::INTEGER AS bin FROM ({RISK_DECILE_SQL})
"""

DECILE_SUMMARY_SQL = f"""
SELECT decile AS Decil, count(*) AS Pessoas, CAST(sum(label) AS BIGINT) AS Casos,
       min(score) AS Min_Score, max(score) AS Max_Score
FROM ({RISK_DECILE_SQL}) WHERE decile IS NOT NULL GROUP BY 1
"""

DECILE_RATES_SQL = f"""
SELECT *, 100.0 * Casos / Pessoas AS Taxa_Burnout, 100.0 * Pessoas / sum(Pessoas) OVER () AS Pct_Pessoas
FROM ({DECILE_SUMMARY_SQL})
"""

DECILE_REPORT_SQL = f"""
SELECT Decil, Min_Score, Max_Score, Pessoas, Casos FROM ({DECILE_SUMMARY_SQL}) ORDER BY Decil
"""

# Stored probabilities at threshold 0.5 against the stored class.
THRESHOLD_LABEL_SQL = """
SELECT id_pred, probability, CAST(probability >= 0.5 AS INTEGER) AS predicted,
       coalesce(CAST(probability >= 0.5 AS INTEGER) = prediction, false) AS agrees
FROM prediction_log WHERE probability IS NOT NULL
"""

# ROC points, thinned of collinear interior points, after the origin.
ROC_CURVE_SQL = f"""
WITH ev AS ({EVALUATION_ROWS_SQL}),
tot AS (SELECT count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label <> 1) AS N FROM ev),
c AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
      FROM ev GROUP BY 1),
cum AS (SELECT score, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, row_number() OVER w AS idx
        FROM c WINDOW w AS (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
nb AS (SELECT *, lag(tp) OVER o AS tp0, lag(fp) OVER o AS fp0, lead(tp) OVER o AS tp2, lead(fp) OVER o AS fp2
       FROM cum WINDOW o AS (ORDER BY idx)),
kept AS (SELECT * FROM nb WHERE tp0 IS NULL OR tp2 IS NULL OR NOT (tp - tp0 = tp2 - tp AND fp - fp0 = fp2 - fp)),
pts AS (SELECT 0 AS point, 'Infinity'::DOUBLE AS threshold, 0.0 AS fpr, 0.0 AS tpr
        UNION ALL
        SELECT row_number() OVER (ORDER BY idx), score, fp / N, tp / P FROM kept, tot)
SELECT point::INTEGER AS point, threshold, fpr::DOUBLE AS fpr, tpr::DOUBLE AS tpr FROM pts, tot
WHERE tot.P > 0 AND tot.N > 0
"""
