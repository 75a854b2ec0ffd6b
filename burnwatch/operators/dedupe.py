"""First-wins deduplication by key under an explicit arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def first_per_key(df: DataFrame, key: list[str], order: list) -> DataFrame:
    """For each key, the row that comes first by ``order`` (columns or names, ascending).

    Implemented as ``min_by`` over a struct of the row: the aggregate is partial, so each
    map task collapses its rows per key before the shuffle and a key shared by a large share
    of all rows still sends one row per task, not all of its rows to one task.
    """
    cols = df.columns
    ordering = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    packed = F.struct(*[F.col(f"`{c}`") for c in cols])
    return (df.groupBy(*key)
            .agg(F.min_by(packed, ordering).alias("_row"))
            .select([F.col("_row").getField(c).alias(c) for c in cols]))
