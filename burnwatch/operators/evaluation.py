"""Model evaluation over scored rows: ROC area and curve, confusion counts,
classification report and risk-decile tables.

Scored rows are reduced early to counts per distinct (score, label): every metric here is
a function of those counts, so repeated scores and employees with very many predictions
collapse in partial aggregates before any shuffle, and global orderings run over distinct
scores with :func:`burnwatch.operators.ordering.running_totals`.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

from burnwatch.functions.scoring import THRESHOLD
from burnwatch.session import materialize
from burnwatch.operators.ordering import numbered, running_totals
from burnwatch.operators.quantiles import (DECILE_PROBS, exact_quantiles, quantile_bin,
                                           risk_decile)
from burnwatch.operators.skew import split_join


# -- evaluation rows ------------------------------------------------------------------------

def labels_of(employees: DataFrame) -> DataFrame:
    """(id_funcionario, label) of stored employees with a known burnout label."""
    return (employees.where(F.col("risco_burnout").isNotNull())
            .select("id_funcionario", F.col("risco_burnout").alias("label")))


def evaluation_rows(predictions: DataFrame, employees: DataFrame) -> DataFrame:
    """Logged predictions with a probability, joined to their employee's stored label:
    id_pred, id_funcionario, predicted_at, score, label. Every prediction counts. An
    employee holding a large share of all predictions is joined through a bounded
    broadcast of the hot employees' labels (:func:`burnwatch.operators.skew.split_join`)."""
    rows = (predictions.where(F.col("probability").isNotNull())
            .select("id_pred", "id_funcionario", "predicted_at",
                    F.col("probability").alias("score")))
    return split_join(rows, labels_of(employees), "id_funcionario")


def score_counts(predictions: DataFrame, employees: DataFrame, by: list = ()) -> DataFrame:
    """Per (by..., score): ``pos`` and ``neg`` rows and ``n`` = pos + neg.

    Predictions are first counted per (employee, by..., score), so an employee with a large
    share of all predictions sends few rows through the join with the labels.
    """
    by = list(by)
    names = [c if isinstance(c, str) else c._jc.toString() for c in by]
    pre = (predictions.where(F.col("probability").isNotNull())
           .groupBy("id_funcionario", *by, F.col("probability").alias("score"))
           .agg(F.count(F.lit(1)).alias("_n")))
    j = pre.join(labels_of(employees), "id_funcionario")
    return materialize(counts_from(j, names, weight="_n"))


def counts_from(rows: DataFrame, by: list[str] = (), score: str = "score", label: str = "label",
                weight: str | None = None) -> DataFrame:
    """Reduce (by..., score, label[, weight]) rows to per-score ``pos``, ``neg``, ``n``."""
    w = F.col(weight) if weight else F.lit(1)
    return (rows.groupBy(*by, F.col(score).alias("score"))
            .agg(F.sum(F.when(F.col(label) == 1, w).otherwise(0)).cast("bigint").alias("pos"),
                 F.sum(F.when(F.col(label) == 1, 0).otherwise(w)).cast("bigint").alias("neg"))
            .withColumn("n", F.col("pos") + F.col("neg")))


# -- ROC area ---------------------------------------------------------------------------------

def roc_auc(counts: DataFrame, by: list[str] = ()) -> DataFrame:
    """Exact ROC area per group from per-score counts: the share of positive-negative pairs
    ranked correctly, ties counting one half. Columns: by..., positives, negatives, auc
    (NULL when a class is absent)."""
    by = list(by)
    cum = running_totals(counts, "score", {"_cneg": "neg"}, partition=by)
    pairs = F.col("pos").cast("double") * (
        (F.col("_cneg") - F.col("neg")).cast("double") + F.col("neg").cast("double") / 2)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    agg = cum.groupBy(*by).agg(total("pos").alias("positives"), total("neg").alias("negatives"),
                               F.sum(pairs).alias("_good"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_good") / (F.col("positives").cast("double")
                                   * F.col("negatives").cast("double")))
    return agg.select(*by, "positives", "negatives", auc.alias("auc"))


# -- ROC curve --------------------------------------------------------------------------------

def roc_curve(counts: DataFrame) -> DataFrame:
    """ROC points, one per distinct score from high to low, thinned of collinear interior
    points, after an origin point with threshold +Infinity.

    Columns: point, threshold, fpr, tpr. Empty when a class is absent.
    """
    tot = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.count(F.lit(1)).alias("K")).first()
    P, N, K = int(tot["P"] or 0), int(tot["N"] or 0), int(tot["K"] or 0)
    spark = counts.sparkSession
    schema = "point int, threshold double, fpr double, tpr double"
    if P == 0 or N == 0:
        return spark.createDataFrame([], schema)
    cum = running_totals(counts, "score", {"tp": "pos", "fp": "neg"}, descending=True,
                         n_rows=K, row_number="idx")
    pts = cum.select("idx", "score", "tp", "fp")
    prev = pts.select((F.col("idx") + 1).alias("idx"), F.col("tp").alias("tp_prev"),
                      F.col("fp").alias("fp_prev"))
    nxt = pts.select((F.col("idx") - 1).alias("idx"), F.col("tp").alias("tp_next"),
                     F.col("fp").alias("fp_next"))
    j = pts.join(prev, "idx", "left").join(nxt, "idx", "left")
    interior = F.col("tp_prev").isNotNull() & F.col("tp_next").isNotNull()
    collinear = ((F.col("tp") - F.col("tp_prev")) == (F.col("tp_next") - F.col("tp"))) & \
                ((F.col("fp") - F.col("fp_prev")) == (F.col("fp_next") - F.col("fp")))
    kept = j.where(~(interior & collinear)).select("idx", "score", "tp", "fp")
    n_kept = kept.count()
    kept = numbered(kept, "idx", out="point", n_rows=n_kept)
    origin = spark.createDataFrame([(0, math.inf, 0.0, 0.0)], schema)
    curve = kept.select(F.col("point").cast("int"), F.col("score").alias("threshold"),
                        (F.col("fp") / F.lit(float(N))).alias("fpr"),
                        (F.col("tp") / F.lit(float(P))).alias("tpr"))
    return origin.unionByName(curve)


# -- confusion counts and classification report ----------------------------------------------

def confusion_row(predictions: DataFrame, employees: DataFrame,
                  threshold: float = THRESHOLD) -> DataFrame:
    """One row with tn, fp, fn, tp of predictions at ``threshold`` (>= predicts 1)."""
    pre = (predictions.where(F.col("probability").isNotNull())
           .groupBy("id_funcionario", (F.col("probability") >= threshold).cast("int").alias("pred"))
           .agg(F.count(F.lit(1)).alias("_n"))
           .join(labels_of(employees), "id_funcionario"))
    pos = F.col("label") == 1

    def cell(lab, pred):
        return F.coalesce(F.sum(F.when(lab & (F.col("pred") == pred), F.col("_n"))), F.lit(0)) \
            .cast("bigint")
    return pre.agg(cell(~pos, 0).alias("tn"), cell(~pos, 1).alias("fp"),
                   cell(pos, 0).alias("fn"), cell(pos, 1).alias("tp"))


def confusion_counts(conf: DataFrame) -> DataFrame:
    """The four (label, predicted) cells with their rows, zero when empty."""
    return conf.select(F.inline(F.array(
        *[F.struct(F.lit(lab).alias("label"), F.lit(pred).alias("predicted"),
                   F.col(c).alias("rows"))
          for lab, pred, c in [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]])))


def _ratio(a, b):
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def classification_report(conf: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted averages;
    any 0/0 counts as 0."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    s0, s1 = tn + fp, fn + tp
    total = s0 + s1
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, s0)
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, s1)
    f0, f1 = _ratio(2 * p0 * r0, p0 + r0), _ratio(2 * p1 * r1, p1 + r1)
    acc = _ratio(tp + tn, total)
    w0, w1 = _ratio(s0, total), _ratio(s1, total)

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("class"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1_score"),
                        s.cast("bigint").alias("support"))
    none = F.lit(None).cast("double")
    return conf.select(F.inline(F.array(
        row("0", p0, r0, f0, s0), row("1", p1, r1, f1, s1),
        row("accuracy", none, none, acc, total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total),
        row("weighted avg", p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f0 * w0 + f1 * w1, total))))


# -- risk deciles -----------------------------------------------------------------------------

def decile_edges(counts: DataFrame) -> list[float] | None:
    """Exact 0, 0.1, ..., 1.0 quantiles of all scores (each score counted ``n`` times)."""
    return exact_quantiles(counts, "score", DECILE_PROBS, weight="n")


def decile_table(counts: DataFrame, edges: list[float] | None) -> DataFrame:
    """Per non-NULL decile: Decil, Pessoas (rows), Casos (positives), Min_Score, Max_Score."""
    d = risk_decile(quantile_bin(F.col("score"), edges or []))
    return (counts.withColumn("Decil", d).where(F.col("Decil").isNotNull())
            .groupBy("Decil")
            .agg(F.sum("n").cast("bigint").alias("Pessoas"),
                 F.sum("pos").cast("bigint").alias("Casos"),
                 F.min("score").alias("Min_Score"), F.max("score").alias("Max_Score")))


def decile_rates(table: DataFrame) -> DataFrame:
    """Adds Taxa_Burnout = 100*Casos/Pessoas and Pct_Pessoas = 100*Pessoas/all people (the
    table has at most ten rows, so the total is a single small aggregate)."""
    from pyspark.sql import Window
    total = F.sum("Pessoas").over(Window.partitionBy())
    return table.select("*", (F.lit(100.0) * F.col("Casos") / F.col("Pessoas")).alias("Taxa_Burnout"),
                        (F.lit(100.0) * F.col("Pessoas") / total).alias("Pct_Pessoas"))


def decile_report(table: DataFrame) -> DataFrame:
    """Deciles ascending (1 = highest risk) with Decil, Min_Score, Max_Score, Pessoas, Casos."""
    return table.orderBy("Decil").select("Decil", "Min_Score", "Max_Score", "Pessoas", "Casos")
