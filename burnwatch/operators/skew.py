"""Joins that stay balanced when one key holds a large share of the rows.

A many-to-one join (many rows per key on the large side, at most one on the small side)
sends every row of a key to one task. Keys holding at least ``1 / max_hot_keys`` of the
large side are found with a partial aggregate; there are at most ``max_hot_keys`` of them,
so their rows of the small side form a table of proven bounded size that is broadcast,
while the remaining keys join through an ordinary shuffle in which no key dominates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from burnwatch.session import materialize

MAX_HOT_KEYS = 1000


def hot_keys(big: DataFrame, key: str, max_hot_keys: int = MAX_HOT_KEYS) -> list:
    """Keys of ``big`` holding at least 1/max_hot_keys of its rows (at most max_hot_keys
    values, so they can be brought to the driver)."""
    per_key = materialize(big.groupBy(key).agg(F.count(F.lit(1)).alias("_n")))
    total = per_key.agg(F.sum("_n")).first()[0]
    if not total:
        return []
    threshold = max(2, -(-total // max_hot_keys))
    rows = per_key.where((F.col("_n") >= threshold) & F.col(key).isNotNull()).collect()
    return [r[key] for r in rows]


def split_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner",
               max_hot_keys: int = MAX_HOT_KEYS) -> DataFrame:
    """``big.join(small, key, how)`` for a ``small`` side with at most one row per key,
    with the hot keys of ``big`` joined against a broadcast of their (bounded) rows."""
    hot = hot_keys(big, key, max_hot_keys)
    if not hot:
        return big.join(small, key, how)
    is_hot = F.col(key).isin(hot)
    hot_small = small.where(is_hot)  # at most len(hot) rows: one per hot key
    hot_part = big.where(is_hot).join(F.broadcast(hot_small), key, how)
    cold_part = big.where(~is_hot | F.col(key).isNull()).join(small.where(~is_hot), key, how)
    return hot_part.unionByName(cold_part)
