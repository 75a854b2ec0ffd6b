"""Yes/no answers of the mental-health-support question."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from burnwatch.specs import FLAG_FALSE, FLAG_TRUE


# White space removed around answers: ASCII blanks and controls plus common Unicode spaces.
BLANKS = " \t\n\r\f\v\u00a0\u2000\u2001\u2002\u2003\u2009\u200a\u202f\u205f\u3000"


def strip_blanks(c: Column) -> Column:
    """Remove leading and trailing white space (not only the space character)."""
    return F.btrim(c, F.lit(BLANKS))


def flag_text(c: Column) -> Column:
    """Trimmed, lower-cased answer text."""
    return F.lower(strip_blanks(c.cast("string")))


def normalize_flag(c: Column, missing_as: int | None = 0) -> Column:
    """1 for sim/yes/1, 0 for não/nao/no/0, ``missing_as`` for NULL, NULL for anything else."""
    t = flag_text(c)
    return (F.when(c.isNull(), F.lit(missing_as).cast("int"))
            .when(t.isin(FLAG_TRUE), F.lit(1))
            .when(t.isin(FLAG_FALSE), F.lit(0))
            .otherwise(F.lit(None).cast("int")))


def flag_recognised(c: Column) -> Column:
    """True when the answer is NULL or one of the recognised yes/no texts."""
    return c.isNull() | flag_text(c).isin(FLAG_TRUE + FLAG_FALSE)
