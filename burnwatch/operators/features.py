"""Model features of stored employees: preparation, scaling, one-hot blocks, vectors.

Learned state (sleep median, hours scaling, category vocabularies) is a handful of numbers
and category lists computed by Spark aggregates; it reaches the driver as fitted
parameters, never as rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from burnwatch.functions.bands import nan_to_null, sleep_band
from burnwatch.functions.flags import normalize_flag
from burnwatch.operators.columns import GuardError
from burnwatch.operators.quantiles import exact_median
from burnwatch.specs import COMMUTE, GENDER, HOURS, LABEL, SLEEP, SUPPORT

CATEGORICAL = [SLEEP, GENDER, COMMUTE, SUPPORT]
MIN_TRAINING_ROWS = 10
# The stored column that each model feature is made of.
STORED = {HOURS: "horas_trabalhadas_semana", SLEEP: "horas_sono", GENDER: "genero",
          COMMUTE: "tempo_deslocamento", SUPPORT: "possui_apoio_saude_mental"}


def flag_and_band(employees: DataFrame, sleep_median: float | None) -> DataFrame:
    """Adds ``_flag`` (1/0, NULL when unrecognised) and ``_band`` (sleep band after
    filling NULL/NaN sleep with ``sleep_median``)."""
    sleep = F.coalesce(nan_to_null(F.col("horas_sono")), F.lit(sleep_median).cast("double"))
    return employees.withColumns({
        "_flag": normalize_flag(F.col("possui_apoio_saude_mental"), missing_as=0),
        "_band": sleep_band(sleep)})


def complete(df: DataFrame) -> Column:
    """Row has hours, gender, commute (not NaN), label and a recognised flag."""
    return (F.col("horas_trabalhadas_semana").isNotNull() & F.col("genero").isNotNull()
            & nan_to_null(F.col("tempo_deslocamento")).isNotNull()
            & F.col("risco_burnout").isNotNull() & F.col("_flag").isNotNull())


def prepare(employees: DataFrame, sleep_median: float | None) -> DataFrame:
    """Five model features and the label, one row per complete employee:
    id_funcionario, WorkHoursPerWeek, SleepHours (band), Gender, CommuteTime,
    HasMentalHealthSupport, Burnout."""
    fb = flag_and_band(employees, sleep_median)
    return (fb.where(complete(fb) & F.col("_band").isNotNull())
            .select("id_funcionario",
                    F.col("horas_trabalhadas_semana").alias(HOURS),
                    F.col("_band").alias(SLEEP),
                    F.col("genero").alias(GENDER),
                    F.col("tempo_deslocamento").alias(COMMUTE),
                    F.col("_flag").cast("int").alias(SUPPORT),
                    F.col("risco_burnout").cast("int").alias(LABEL)))


def prepare_present(extract: DataFrame) -> tuple[DataFrame, float | None]:
    """The label and those model features whose stored column ``extract`` has, and the median of
    known sleep hours. Rows that lack one of them, or have a label other than 0 and 1, are left
    out. An extract without labels, or without any feature, raises an error."""
    present = [f for f, stored in STORED.items() if stored in extract.columns]
    if "risco_burnout" not in extract.columns or not present:
        raise GuardError("the extract has no label column 'risco_burnout' or no model feature")
    median = exact_median(extract, STORED[SLEEP]) if SLEEP in present else None
    filled = F.coalesce(nan_to_null(F.col(STORED[SLEEP])), F.lit(median).cast("double"))
    made = {SLEEP: sleep_band(filled), SUPPORT: normalize_flag(F.col(STORED[SUPPORT]), missing_as=0),
            COMMUTE: nan_to_null(F.col(STORED[COMMUTE]))}
    rows = extract.where(F.col("risco_burnout").isin(0, 1)).select(
        *[made.get(f, F.col(STORED[f])).alias(f) for f in present],
        F.col("risco_burnout").cast("int").alias(LABEL))
    return rows.dropna(subset=present), median


def prepare_with_median(employees: DataFrame) -> tuple[DataFrame, float | None]:
    """:func:`prepare` with the exact median of known sleep hours over all employees."""
    med = exact_median(employees, "horas_sono")
    return prepare(employees, med), med


def guard_training(employees: DataFrame, prepared: DataFrame | None = None) -> dict:
    """rows, has_label, complete_rows and proceed (label present and >= 10 complete rows)."""
    has_label = "risco_burnout" in employees.columns
    if has_label:
        fb = flag_and_band(employees, 0.0)
        r = fb.agg(F.count(F.lit(1)).alias("n"), F.count_if(complete(fb)).alias("c")).first()
        rows, n_complete = int(r["n"]), int(r["c"])
    else:
        rows, n_complete = employees.count(), 0
    return {"rows": rows, "has_label": has_label, "complete_rows": n_complete,
            "proceed": has_label and n_complete >= MIN_TRAINING_ROWS}


def require_training_rows(prepared: DataFrame) -> int:
    n = prepared.count()
    if n < MIN_TRAINING_ROWS:
        raise GuardError(f"only {n} complete rows; training needs {MIN_TRAINING_ROWS}")
    return n


@dataclass
class FeatureSpace:
    """Fitted preprocessing: hours scaling and the sorted category list of each block. Without
    hours among the features ``hours_mean`` is None and vectors start with the blocks."""
    hours_mean: float | None
    hours_sd: float
    vocab: dict  # feature -> sorted list of categories

    @property
    def scale(self) -> float:
        return self.hours_sd if self.hours_sd else 1.0

    def slots(self) -> list[tuple[str, object]]:
        """(feature, level) of every vector slot after the scaled hours."""
        return [(f, v) for f in CATEGORICAL for v in self.vocab.get(f, ())]

    def scaled_hours(self) -> Column:
        return (F.col(HOURS).cast("double") - F.lit(self.hours_mean)) / F.lit(self.scale)

    def onehot(self) -> Column:
        """array<int>: one slot per category, 1 in the row's slot; unseen values give 0s."""
        cells = [F.coalesce((F.col(f) == F.lit(v)).cast("int"), F.lit(0))
                 for f, v in self.slots()]
        return F.array(*cells) if cells else F.array().cast("array<int>")

    def vector(self) -> Column:
        """array<double>: scaled hours followed by the one-hot blocks."""
        cells = ([] if self.hours_mean is None else [self.scaled_hours()]) + [
            F.coalesce((F.col(f) == F.lit(v)).cast("double"), F.lit(0.0)) for f, v in self.slots()]
        return F.array(*cells)


def _sort_key(v):
    return (0, v) if isinstance(v, (int, float)) else (1, v)


def fit_feature_space(prepared: DataFrame) -> FeatureSpace:
    """Mean and population sd of hours plus the sorted categories of each block, for the features
    that ``prepared`` has, from one aggregate pass (the category sets are the vocabularies, small
    by nature)."""
    with_hours = HOURS in prepared.columns
    blocks = [f for f in CATEGORICAL if f in prepared.columns]
    hours = F.col(HOURS).cast("double") if with_hours else F.lit(None).cast("double")
    r = prepared.agg(F.avg(hours).alias("m"), F.stddev_pop(hours).alias("s"),
                     *[F.collect_set(f).alias(f) for f in blocks]).first()
    vocab = {f: sorted((v for v in r[f] if v is not None), key=_sort_key) for f in blocks}
    return FeatureSpace(float(r["m"] or 0.0) if with_hours else None, float(r["s"] or 0.0), vocab)


def standard_scaled(prepared: DataFrame) -> DataFrame:
    """id_funcionario, hours and (hours - mean) / population sd (sd 0 counts as 1)."""
    r = prepared.agg(F.avg(F.col(HOURS).cast("double")).alias("m"),
                     F.stddev_pop(F.col(HOURS).cast("double")).alias("s")).first()
    sd = float(r["s"] or 0.0) or 1.0
    return prepared.select("id_funcionario", F.col(HOURS).alias("hours"),
                           ((F.col(HOURS).cast("double") - F.lit(float(r["m"] or 0.0))) / F.lit(sd))
                           .alias("scaled"))
