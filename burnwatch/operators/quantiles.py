"""Exact and approximate quantiles, quantile bins and risk deciles.

Exact quantiles are computed from order statistics: the column is first reduced to its
distinct values with counts (a partial aggregate, so heavily repeated values collapse before
the shuffle), running counts over the distinct values come from
:func:`burnwatch.operators.ordering.running_totals`, and only the few values at the wanted
ranks reach the driver. No task ever holds the whole column, unlike ``percentile``.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, functions as F

from burnwatch.operators.ordering import running_totals
from burnwatch.session import materialize

# Quantile probabilities of decile edges: 0, 0.1, ..., 1.0.
DECILE_PROBS = [i / 10 for i in range(11)]


def order_statistics(df: DataFrame, col: str, ranks: list[int],
                     weight: str | None = None) -> dict[int, float]:
    """Values at the given 0-based ranks of the ascending non-NULL values of ``col``; with
    ``weight``, each row stands for that many copies of its value."""
    ranks = sorted(set(ranks))
    if not ranks:
        return {}
    w = F.sum(F.col(weight)) if weight else F.count(F.lit(1))
    counts = materialize(df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_v")).agg(
        w.cast("bigint").alias("_c")))
    n_distinct = counts.count()
    cum = running_totals(counts, "_v", {"_cum": "_c"}, n_rows=n_distinct)
    lo = F.col("_cum") - F.col("_c")
    hit = F.lit(False)
    for r in ranks:
        hit = hit | ((lo <= F.lit(r)) & (F.col("_cum") > F.lit(r)))
    rows = cum.where(hit).select("_v", (F.col("_cum") - F.col("_c")).alias("_lo"), "_cum").collect()
    out = {}
    for r in ranks:
        for row in rows:
            if row["_lo"] <= r < row["_cum"]:
                out[r] = float(row["_v"])
                break
    return out


def exact_quantiles(df: DataFrame, col: str, probs: list[float],
                    n: int | None = None, weight: str | None = None) -> list[float] | None:
    """Quantiles at ``probs`` interpolated linearly between the two nearest order
    statistics (position ``p * (n - 1)``); None when there is no non-NULL value."""
    if n is None:
        known = df.where(F.col(col).isNotNull())
        n = int(known.agg(F.sum(weight)).first()[0] or 0) if weight else known.count()
    if n == 0:
        return None
    need = {}
    for p in probs:
        # As a fraction, 0.7 * 90 is exactly 63; a floating-point product falls just below.
        pos = Fraction(p).limit_denominator(1_000_000) * (n - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        need[p] = (pos, lo, hi)
    stats = order_statistics(df, col, [r for _, lo, hi in need.values() for r in (lo, hi)],
                             weight)
    out = []
    for p in probs:
        pos, lo, hi = need[p]
        a, b = stats[lo], stats[hi]
        out.append(a if lo == hi or a == b else a + (b - a) * float(pos - lo))
    return out


def exact_median(df: DataFrame, col: str) -> float | None:
    """Exact median of the non-NULL, non-NaN values (mean of the two middle values)."""
    known = df.select(F.col(col).cast("double").alias("_x")).where(
        F.col("_x").isNotNull() & ~F.isnan("_x"))
    q = exact_quantiles(known, "_x", [0.5])
    return None if q is None else q[0]


def approx_quantiles(df: DataFrame, col: str, probs: list[float],
                     accuracy: int = 100_000) -> list[float] | None:
    """Quantiles from Spark's approximate summary (relative rank error about
    1/accuracy); the 0 and 1 quantiles are the exact minimum and maximum."""
    x = F.col(col).cast("double")
    r = df.where(x.isNotNull() & ~F.isnan(x)).agg(
        F.percentile_approx(x, probs, accuracy).alias("q"), F.min(x).alias("lo"),
        F.max(x).alias("hi")).first()
    if r["q"] is None:
        return None
    q = [float(v) for v in r["q"]]
    return [r["lo"] if p == 0 else r["hi"] if p == 1 else v for p, v in zip(probs, q)]


def approx_median(df: DataFrame, col: str, accuracy: int = 10_000) -> float | None:
    """A known value whose rank is within about n/accuracy of the middle."""
    x = F.col(col).cast("double")
    r = df.where(x.isNotNull() & ~F.isnan(x)).agg(F.percentile_approx(x, 0.5, accuracy)).first()
    return None if r[0] is None else float(r[0])


def distinct_edges(edges: list[float] | None) -> list[float]:
    return sorted(set(edges)) if edges else []


def quantile_bin(x: Column, edges: list[float]) -> Column:
    """Right-closed bin from 0: (number of distinct edges below x) - 1, at least 0, so the
    minimum is in bin 0 and ties share a bin. NULL with fewer than two distinct edges."""
    e = distinct_edges(edges)
    if len(e) < 2:
        return F.lit(None).cast("int")
    below = None
    for v in e:
        t = (x > F.lit(v)).cast("int")
        below = t if below is None else below + t
    return F.when(x.isNotNull(), F.greatest(below - F.lit(1), F.lit(0)).cast("int"))


def risk_decile(bin_col: Column, q: int = 10) -> Column:
    """Reverse bins so that 1 is the highest-risk group: ``q - bin``."""
    return (F.lit(q) - bin_col).cast("int")
