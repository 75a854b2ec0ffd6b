"""Column expressions: everything here returns a ``Column`` evaluated inside the JVM."""


import datetime as _dt

from pyspark.sql import Column as _Column, functions as _F


def utc_now() -> _dt.datetime:
    """The current UTC time without zone, truncated to microseconds."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def ntz_literal(at: _dt.datetime) -> _Column:
    """A zone-less timestamp literal, independent of the session and process time zones."""
    return _F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")


def epoch_seconds(at: _dt.datetime) -> int:
    """Whole seconds since 1970-01-01 of a zone-less UTC time."""
    return int((at - _dt.datetime(1970, 1, 1)).total_seconds() // 1)


def epoch_micros(time: _Column) -> _Column:
    """Microseconds since 1970 of a zone-less time. ``timestampdiff`` would read it in the session's
    time zone, where some times do not exist."""
    days = _F.date_diff(_F.to_date(time), _F.lit("1970-01-01").cast("date")).cast("long")
    seconds = _F.date_part(_F.lit("SECOND"), time)          # with its fraction
    return ((days * 1_440 + _F.hour(time) * 60 + _F.minute(time)) * 60_000_000
            + (seconds * 1_000_000).cast("long"))
