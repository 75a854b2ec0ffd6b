"""Seeded stratified train/test split with exact class quotas.

Rows are ordered within their class by a hash of (seed, key), so membership depends only on
the seed and the keys, never on partitioning. Class test quotas follow the largest-remainder
rule: ``n_test = ceil(test_size * n)`` and each class gets ``floor(n_test * rows / n)``,
the remaining test rows going to the classes with the largest fractional remainders (ties
to the larger class, then the smaller label).
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, functions as F

from burnwatch.operators.columns import GuardError
from burnwatch.operators.ordering import numbered


def hash_order(seed: int, key: Column) -> Column:
    """A 60-bit integer from md5('seed:key'), uniform over keys."""
    h = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(h, 1, 15), 16, 10).cast("bigint")


def class_quotas(class_rows: dict, test_size: float) -> dict:
    n = sum(class_rows.values())
    n_test = math.ceil(Fraction(str(test_size)) * n)
    exact = {c: Fraction(n_test * k, n) for c, k in class_rows.items()}
    quota = {c: math.floor(v) for c, v in exact.items()}
    left = n_test - sum(quota.values())
    order = sorted(class_rows, key=lambda c: (-(exact[c] - quota[c]), -class_rows[c], c))
    for c in order[:left]:
        quota[c] += 1
    return quota


def stratified_split(df: DataFrame, key: str, label: str, test_size: float = 0.3,
                     seed: int = 42) -> DataFrame:
    """Adds boolean ``is_test``. Raises when a class has a single row."""
    counts = {r[0]: int(r[1]) for r in df.groupBy(label).count().collect()}
    if any(v < 2 for v in counts.values()):
        raise GuardError(f"a class has a single row: {counts}")
    quota = class_quotas(counts, test_size)
    ordered = df.withColumn("_h", hash_order(seed, F.col(key)))
    ranked = numbered(ordered, "_h", out="_rank", partition=[label], tiebreak=[key],
                      n_rows=sum(counts.values()))
    q = None
    for c, v in quota.items():
        q = F.when(F.col(label) == F.lit(c), F.lit(v)) if q is None else q.when(
            F.col(label) == F.lit(c), F.lit(v))
    return ranked.withColumn("is_test", F.col("_rank") <= q).drop("_h", "_rank")
