"""Running totals and row numbers in a global order, without a single-task window.

A window ordered over a whole table (no PARTITION BY) runs in one task. Here the table is
cut into ranges of the ordering column (cut points from ``approx_percentile``, applied with
MLlib's binary-search ``Bucketizer``); each range is ordered by its own window task, and the
totals of earlier ranges are added as an offset. The offsets come from a table with one row
per (group, range), itself small, joined back on (group, range). The result equals the
plain window for any number of ranges.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window, functions as F

from burnwatch.session import materialize

BUCKET = "_range"
ROWS_PER_RANGE = 2_000_000


def range_count(n_rows: int, rows_per_range: int = ROWS_PER_RANGE) -> int:
    return max(1, math.ceil(n_rows / max(1, rows_per_range)))


def with_ranges(df: DataFrame, order_col: str, n_ranges: int) -> DataFrame:
    """Add ``_range``: ranges of ``order_col`` numbered in ascending order."""
    if n_ranges <= 1:
        return df.withColumn(BUCKET, F.lit(0.0))
    probs = [i / n_ranges for i in range(1, n_ranges)]
    acc = max(10_000, 20 * n_ranges)
    cuts = df.agg(F.percentile_approx(F.col(order_col).cast("double"), probs, acc)).first()[0]
    cuts = sorted({float(c) for c in (cuts or []) if c is not None and not math.isnan(c)})
    splits = [-math.inf] + [c for c in cuts if math.isfinite(c)] + [math.inf]
    tmp = "_order_double"
    out = Bucketizer(splits=splits, inputCol=tmp, outputCol=BUCKET, handleInvalid="keep") \
        .transform(df.withColumn(tmp, F.col(order_col).cast("double")))
    return out.drop(tmp)


def running_totals(df: DataFrame, order: str, sums: dict[str, str], partition: list[str] = (),
                   descending: bool = False, tiebreak: list[str] = (),
                   n_rows: int | None = None, rows_per_range: int = ROWS_PER_RANGE,
                   row_number: str | None = None) -> DataFrame:
    """Add inclusive running sums ``sums = {output: input column}`` in the order of
    ``order`` (then ``tiebreak``) within each ``partition`` group; optionally a 1-based
    ``row_number`` column in the same order.
    """
    partition = list(partition)
    if n_rows is None:
        n_rows = df.count()
    k = range_count(n_rows, rows_per_range)
    b = with_ranges(df, order, k)
    vals = dict(sums)
    if row_number:
        b = b.withColumn("_one", F.lit(1))
        vals[row_number] = "_one"

    totals = b.groupBy(*partition, BUCKET).agg(
        *[F.sum(F.col(src)).alias(f"_t_{out}") for out, src in vals.items()])
    rng = F.col(BUCKET).desc() if descending else F.col(BUCKET).asc()
    before = Window.partitionBy(*partition).orderBy(rng).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*partition, BUCKET, *[
        F.coalesce(F.sum(f"_t_{out}").over(before), F.lit(0)).alias(f"_o_{out}") for out in vals])

    ordering = [F.col(order).desc() if descending else F.col(order).asc()]
    ordering += [F.col(t).desc() if descending else F.col(t).asc() for t in tiebreak]
    w = (Window.partitionBy(*partition, BUCKET).orderBy(*ordering)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inner = b.select("*", *[F.sum(F.col(src)).over(w).alias(f"_in_{out}")
                            for out, src in vals.items()])
    # Groups may be NULL, so keys are compared null-safely.
    keys = [*partition, BUCKET]
    offsets = offsets.withColumnsRenamed({k: f"_k_{k}" for k in keys})
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys))
    joined = inner.join(offsets, same).drop(*(f"_k_{k}" for k in keys))
    outs = {out: F.col(f"_in_{out}") + F.col(f"_o_{out}") for out in vals}
    res = joined.withColumns(outs)
    drop = [BUCKET] + [f"_in_{o}" for o in vals] + [f"_o_{o}" for o in vals]
    if row_number:
        drop.append("_one")
    return res.drop(*drop)


def numbered(df: DataFrame, order: str, out: str = "row_number", partition: list[str] = (),
             descending: bool = False, tiebreak: list[str] = (), n_rows: int | None = None,
             rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add a 1-based row number in a global order (per ``partition`` group)."""
    return running_totals(df, order, {}, partition, descending, tiebreak, n_rows,
                          rows_per_range, row_number=out)


def with_position(df: DataFrame, out: str = "position") -> DataFrame:
    """Add each row's place, from 0 and without gaps, in the order in which rows lie in ``df``.

    The rows are stored first, so their order is fixed. Each partition counts its own rows; the
    counts before it, one number per partition, are the offset. Nothing is sorted or shuffled.
    """
    stored = materialize(df)
    in_partition = F.monotonically_increasing_id()       # partition << 33 | row
    part = F.shiftright(in_partition, 33)
    counts = dict(stored.groupBy(part).agg(F.count(F.lit(1))).collect())
    if not counts:
        return stored.withColumn(out, F.lit(0).cast("long"))
    parts = sorted(counts)
    offsets = list(accumulate((counts[p] for p in parts), initial=0))
    table = df.sparkSession.createDataFrame(
        [(p, o - (p << 33)) for p, o in zip(parts, offsets)], "_part long, _offset long")
    return (stored.withColumn("_row", in_partition)
            .join(F.broadcast(table), F.shiftright("_row", 33) == F.col("_part"))
            .withColumn(out, F.col("_row") + F.col("_offset"))
            .drop("_row", "_part", "_offset"))
