"""L2-penalised logistic regression whose intercept is penalised like a weight.

Objective: 1/2 (|w|^2 + b^2) + C * sum_i log(1 + exp(-y_i (w.x_i + b))), C = 1.

MLlib never penalises its intercept, so the intercept is fitted as the weight of a
constant column with ``fitIntercept=False``. MLlib ignores constant columns, so that column
is made non-constant by mirroring about half of the rows: the logistic loss is unchanged by
(x, y) -> (-x, 1 - y). With weights ``w`` and ``regParam = 1 / (C * sum w)`` MLlib's mean
loss plus penalty is the objective above divided by ``sum w``.

Before fitting, rows are reduced to distinct (feature vector, label) with a count used as
the instance weight: the model inputs are one scaled number and one-hot blocks, so the
reduced table is bounded by the feature domain, not by the number of rows.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, functions as F

from burnwatch.session import materialize


def fit_penalised_logistic(rows: DataFrame, features: str = "features", label: str = "label",
                           C: float = 1.0, tol: float = 1e-10, max_iter: int = 1000,
                           weight: str | None = None) -> tuple[list[float], float]:
    """Fit on ``rows`` (array<double> features, 0/1 label). Returns (weights, intercept). With
    ``weight``, each row stands for that whole number of equal ones."""
    n = F.sum(weight) if weight else F.count(F.lit(1))
    compact = materialize(rows.groupBy(features, label).agg(n.alias("_n")))
    total, n_distinct = compact.agg(F.sum("_n"), F.count(F.lit(1))).first()
    if not total:
        raise ValueError("no rows to fit")
    with_one = F.concat(F.col(features), F.array(F.lit(1.0)))
    # Odd counts leave one row over; a hash of the row decides which side it goes to.
    extra = ((F.col("_n") % 2 == 1) & (F.abs(F.xxhash64(features, label)) % 2 == 0)).cast("long")
    kept_n = F.floor(F.col("_n") / 2) + extra
    staged = compact.withColumn("_k", kept_n)
    keep = staged.select(with_one.alias("_x"), F.col(label).cast("double").alias("_y"),
                         F.col("_k").cast("double").alias("_w"))
    mirror = staged.select(F.transform(with_one, lambda v: -v).alias("_x"),
                           (F.lit(1.0) - F.col(label).cast("double")).alias("_y"),
                           (F.col("_n") - F.col("_k")).cast("double").alias("_w"))
    # The reduced table is small: a few partitions keep each L-BFGS pass to a few tasks.
    parts = n_distinct // 50_000 + 1
    data = keep.unionByName(mirror).where(F.col("_w") > 0).select(
        array_to_vector("_x").alias("_v"), "_y", "_w").coalesce(parts)
    lr = LogisticRegression(featuresCol="_v", labelCol="_y", weightCol="_w",
                            fitIntercept=False, standardization=False, elasticNetParam=0.0,
                            regParam=1.0 / (C * float(total)), tol=tol, maxIter=max_iter)
    model = lr.fit(data)
    coef = [float(v) for v in model.coefficients.toArray()]
    return coef[:-1], coef[-1]
