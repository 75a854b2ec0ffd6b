"""For each row, the next later event of the same key.

Both tables are merged and ordered by time within key and time range, and the next event is
carried backwards through them. What crosses the border of a range is one event per key and
range. A key that holds a large share of all rows is thus spread over as many tasks as there are
ranges, and no row is paired with more than one event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from burnwatch.functions import epoch_micros
from burnwatch.operators.ordering import BUCKET, ROWS_PER_RANGE, range_count, with_ranges
from burnwatch.session import materialize


def with_next(rows: DataFrame, events: DataFrame, key: str, time: str, event_time: str,
              out: str = "next", rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """``rows`` and, as struct ``out``, the event with the same ``key`` and the earliest
    ``event_time`` strictly after ``time``; NULL where there is none or the key is NULL.

    ``events`` has at most one row per key and time. ``rows`` and ``events`` may be one table.
    """
    fields = [c for c in events.columns if c != key]
    kept = F.struct(*[F.col(f"`{c}`") for c in rows.columns])
    event = F.struct(*fields)
    both = rows.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), epoch_micros(F.col(time)).alias("_at"), kept.alias("_row"),
        F.lit(None).cast(events.select(event.alias("e")).schema["e"].dataType).alias("_event"))
    both = both.unionByName(events.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), epoch_micros(F.col(event_time)).alias("_at"), event.alias("_event")),
        allowMissingColumns=True)
    both = materialize(both)
    ranges = range_count(both.count(), rows_per_range)
    both = with_ranges(both, "_at", ranges)

    # Backwards in time; of equal times, rows come before events, which are not later.
    back = (Window.partitionBy("_key", BUCKET).orderBy(F.col("_at").desc(), F.col("_event").isNotNull())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = both.withColumn("_found", F.last("_event", ignorenulls=True).over(back)).where(
        F.col("_row").isNotNull())
    if ranges > 1:
        later = (Window.partitionBy("_key").orderBy(F.col(BUCKET).desc())
                 .rowsBetween(Window.unboundedPreceding, -1))
        borders = (both.groupBy("_key", BUCKET)
                   .agg(F.min_by("_event", F.when(F.col("_event").isNotNull(), F.col("_at"))).alias("_first"))
                   .select("_key", BUCKET, F.last("_first", ignorenulls=True).over(later).alias("_beyond")))
        found = found.join(borders, ["_key", BUCKET]).withColumn("_found", F.coalesce("_found", "_beyond"))
    found = found.select("_row.*", F.col("_found").alias(out))
    return found.unionByName(rows.where(F.col(key).isNull()), allowMissingColumns=True)
