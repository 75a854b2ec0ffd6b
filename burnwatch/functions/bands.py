"""Sleep-hour bands and NaN handling."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from burnwatch.specs import SLEEP_BANDS, SLEEP_TOP_BAND


def nan_to_null(c: Column) -> Column:
    """NULL where a floating value is NaN, as missing-value logic expects."""
    return F.when(~F.isnan(c), c)


def sleep_band(c: Column) -> Column:
    """'<6' up to and including 6, '6-8' up to and including 8, '>8' above; NULL stays NULL.

    The edges are right-closed, unlike MLlib's Bucketizer.
    """
    x = nan_to_null(c.cast("double"))
    out = None
    for edge, label in SLEEP_BANDS:
        out = (F.when(x <= edge, label) if out is None else out.when(x <= edge, label))
    return out.when(x > SLEEP_BANDS[-1][0], SLEEP_TOP_BAND)
