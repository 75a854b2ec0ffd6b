"""Column-level operators: renaming, aliasing, best-effort casts, selection and guards."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T



def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def rename_present(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename the mapped columns that exist (exact, case-sensitive names), each once and
    never chained; other columns keep their names and positions."""
    return df.select([F.col(_q(c)).alias(mapping.get(c, c)) for c in df.columns])


def alias_if_absent(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Copy each source column under its target name unless the target already exists."""
    adds = {dst: F.col(_q(src)) for src, dst in mapping.items()
            if src in df.columns and dst not in df.columns}
    return df.withColumns(adds) if adds else df


def select_present(df: DataFrame, names: list[str]) -> DataFrame:
    """The listed columns that exist, in list order."""
    return df.select([_q(c) for c in names if c in df.columns])


def default_missing(df: DataFrame, defaults: dict) -> DataFrame:
    """Add each absent column with its default expression; existing columns are untouched."""
    adds = {c: e for c, e in defaults.items() if c not in df.columns}
    return df.withColumns(adds) if adds else df


def drop_incomplete(df: DataFrame, subset: list[str]) -> DataFrame:
    """Drop rows with a NULL (or NaN) in any of ``subset``."""
    return df.dropna(subset=subset)


# -- best-effort casts ----------------------------------------------------------------------

_INT_TEXT = r"^[+-]?[0-9]+$"
_DEC_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
_TYPES = {"bigint": T.LongType(), "double": T.DoubleType(), "int": T.IntegerType(),
          "string": T.StringType()}


def cast_failure(col: str, source: T.DataType, target: str):
    """Expression true when a non-NULL value cannot be converted exactly to ``target``."""
    c = F.col(_q(col))
    tgt = _TYPES[target]
    if source == tgt:
        return F.lit(False)
    if isinstance(source, T.StringType):
        t = F.regexp_replace(c, r"^\s+|\s+$", "")
        if target in ("bigint", "int"):
            ok = t.rlike(_INT_TEXT) & t.try_cast(target).isNotNull()
        elif target == "double":
            ok = t.rlike(_DEC_TEXT)
        else:
            ok = F.lit(True)
    elif isinstance(source, (T.DoubleType, T.FloatType)) and target in ("bigint", "int"):
        d = c.cast("double")
        ok = (~F.isnan(d)) & (d == F.floor(d)) & d.try_cast(target).isNotNull()
    elif isinstance(source, (T.LongType, T.IntegerType)) and target == "double":
        ok = F.abs(c) <= F.lit(2 ** 53)
    elif target == "string":
        ok = F.lit(True)
    else:
        ok = c.try_cast(target).isNotNull()
    return c.isNotNull() & ~ok


def cast_report(df: DataFrame, casts: dict[str, str]) -> list[tuple[str, str, int]]:
    """For each listed column present: (name, resulting type, failing values), from one
    aggregate pass. A column with any failure keeps its original type."""
    present = [(c, t) for c, t in casts.items() if c in df.columns]
    if not present:
        return []
    types = {f.name: f.dataType for f in df.schema.fields}
    row = df.agg(*[F.count_if(cast_failure(c, types[c], t)).alias(f"f{i}")
                   for i, (c, t) in enumerate(present)]).first()
    out = []
    for i, (c, t) in enumerate(present):
        failed = int(row[f"f{i}"])
        out.append((c, t if failed == 0 else types[c].simpleString(), failed))
    return out


def cast_best_effort(df: DataFrame, casts: dict[str, str]) -> DataFrame:
    """Cast each listed column that exists; a column with any failing value keeps its
    original type entirely (success is decided per column over all rows)."""
    report = {c: t for c, t, _ in cast_report(df, casts)}
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return df.select([
        (F.col(_q(c)) if report.get(c, types[c]) == types[c]
         else F.regexp_replace(F.col(_q(c)), r"^\s+|\s+$", "").cast(report[c])
         if types[c] == "string" else F.col(_q(c)).cast(report[c])).alias(c)
        for c in df.columns])


# -- text to types --------------------------------------------------------------------------

WHOLE = r"^\s*[+-]?[0-9]+(\.0*)?\s*$"
NUMBER = r"(?i)^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?\s*$"
NO_NUMBER = r"(?i)^\s*(nan|[+-]?inf(inity)?)\s*$"


def whole_number(text):
    """Text such as ``40``, ``-3`` or ``40.0`` as bigint, exact for all of its range; NULL for
    any other text."""
    digits = F.btrim(F.regexp_replace(text, r"\.0*\s*$", ""), F.lit(" \t\n\r"))
    return F.when(text.rlike(WHOLE), digits.try_cast("bigint"))


def typed(text, target: str):
    """Text as ``bigint``, ``int``, ``double``, ``timestamp_ntz`` or ``string``; NULL where it
    does not fit."""
    if target in ("bigint", "int"):
        return whole_number(text).try_cast(target)
    if target == "timestamp_ntz":
        return text.try_cast(target)
    if target == "double":
        return F.when(text.rlike(NUMBER) | text.rlike(NO_NUMBER), text.try_cast("double"))
    return text


class MisfitError(ValueError):
    """A load met values that do not fit their columns; nothing was written."""


def require_types(df: DataFrame, types: dict[str, str]) -> None:
    """Raise :class:`MisfitError` when a text column of ``df`` holds a value that does not fit its
    type. One pass over the rows."""
    row = df.agg(*[F.count_if(F.col(_q(c)).isNotNull() & typed(F.col(_q(c)), t).isNull()).alias(
        f"f{i}") for i, (c, t) in enumerate(types.items())]).first()
    wrong = {c: n for c, n in zip(types, row) if n}
    if wrong:
        raise MisfitError(f"values that do not fit, by column: {wrong}; load rejected")


# -- guards ---------------------------------------------------------------------------------

class NullKeyError(ValueError):
    """A keyed load met a NULL key; nothing was written."""


class RepeatedKeyError(ValueError):
    """An append met a key twice; nothing was written."""


class GuardError(ValueError):
    """Input does not allow the stage to run."""


def key_counts(df: DataFrame, key: list[str]) -> tuple[int, int]:
    """(rows, rows with a NULL in any key column) in one aggregate pass."""
    null_any = F.lit(False)
    for k in key:
        null_any = null_any | F.col(_q(k)).isNull()
    r = df.agg(F.count(F.lit(1)).alias("n"), F.count_if(null_any).alias("nulls")).first()
    return int(r["n"]), int(r["nulls"])


def require_key(df: DataFrame, key: list[str]) -> int:
    """Raise :class:`NullKeyError` when any key is NULL; returns the row count."""
    n, nulls = key_counts(df, key)
    if nulls:
        raise NullKeyError(f"{nulls} of {n} rows have a NULL {key}; load rejected")
    return n
