"""Logistic scoring with published model parameters, as one JVM-side expression.

A published model is one row of the model registry: intercept, the scaling of weekly hours
(``hours_mean``, ``hours_sd``), the sleep median used for missing sleep, and one weight per
feature level. Scoring a row is

    z = intercept + w_hours * (hours - hours_mean) / sd          (sd 0 counts as 1)
        + weight(SleepHours band) + weight(Gender) + weight(CommuteTime) + weight(flag)
    probability = 1 / (1 + exp(-z)),   prediction = probability >= 0.5

where a level with no weight adds 0. Rows without hours or with an unrecognised flag are
not scored. The parameters are small (tens of weights) and reach the driver once.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, functions as F

from burnwatch.functions.bands import nan_to_null, sleep_band
from burnwatch.specs import COMMUTE, DEFAULT_MODEL, GENDER, HOURS, SLEEP, SUPPORT

THRESHOLD = 0.5


@dataclass(frozen=True)
class ModelParams:
    model_name: str
    version: int
    intercept: float
    hours_mean: float
    hours_sd: float
    sleep_median: float | None
    weights: tuple = field(default=())  # (feature, level, weight)

    @classmethod
    def from_row(cls, r) -> "ModelParams":
        ws = tuple((w["feature"], w["level"], float(w["weight"])) for w in (r["weights"] or []))
        return cls(r["model_name"], int(r["version"]), float(r["intercept"]),
                   float(r["hours_mean"]), float(r["hours_sd"]),
                   None if r["sleep_median"] is None else float(r["sleep_median"]), ws)

    def level_weights(self, feature: str) -> dict[str, float]:
        out: dict[str, float] = {}
        for f, lvl, w in self.weights:
            if f == feature and lvl is not None:
                out[lvl] = out.get(lvl, 0.0) + w
        return out

    def hours_weight(self) -> float:
        return sum(w for f, lvl, w in self.weights if f == HOURS and lvl is None)

    @property
    def scale(self) -> float:
        return self.hours_sd if self.hours_sd not in (0.0, None) else 1.0


def _lookup(weights: dict, key: Column, key_type: str = "string") -> Column:
    if not weights:
        return F.lit(0.0)
    m = F.create_map(*chain.from_iterable(
        (F.lit(k).cast(key_type), F.lit(float(v))) for k, v in weights.items()))
    return F.coalesce(F.try_element_at(m, key), F.lit(0.0))


def as_float(text: str) -> float | None:
    try:
        return float(text)
    except ValueError:
        return None


def commute_weight(params: ModelParams, minutes: Column, text: Column | None = None) -> Column:
    """Weight of the CommuteTime level equal as a number to ``minutes``, else equal as text."""
    numeric: dict[float, float] = {}
    for lvl, w in params.level_weights(COMMUTE).items():
        x = as_float(lvl)
        if x is not None and x == x:
            numeric[x] = numeric.get(x, 0.0) + w
    by_number = _lookup(numeric, minutes, "double")
    if text is None:
        return by_number
    by_text = _lookup(params.level_weights(COMMUTE), text)
    return F.when(minutes.isNotNull(), by_number).otherwise(by_text)


def band_with_median(params: ModelParams, sleep_hours: Column,
                     sleep_text: Column | None = None) -> Column:
    """Band of numeric sleep; band text passes through; missing sleep takes the median."""
    s = nan_to_null(sleep_hours.cast("double"))
    filled = F.coalesce(s, F.lit(params.sleep_median).cast("double"))
    if sleep_text is None:
        return sleep_band(filled)
    return F.when(s.isNotNull(), sleep_band(s)).when(sleep_text.isNotNull(), sleep_text) \
        .otherwise(sleep_band(filled))


def terms(params: ModelParams, hours: Column, band: Column, gender: Column,
          commute_w: Column, flag: Column) -> dict[str, Column]:
    """What each model feature adds to the log-odds."""
    return {HOURS: F.lit(params.hours_weight()) * (hours.cast("double") - F.lit(params.hours_mean))
                   / F.lit(params.scale),
            SLEEP: _lookup(params.level_weights(SLEEP), band),
            GENDER: _lookup(params.level_weights(GENDER), gender),
            COMMUTE: commute_w,
            SUPPORT: _lookup(params.level_weights(SUPPORT), flag.cast("string"))}


def probability(params: ModelParams, hours: Column, band: Column, gender: Column,
                commute_w: Column, flag: Column) -> Column:
    """Class-1 probability, NULL when hours are missing or the flag is unrecognised."""
    z = sum(terms(params, hours, band, gender, commute_w, flag).values(), F.lit(params.intercept))
    return F.when(hours.isNotNull() & flag.isNotNull(), F.lit(1.0) / (F.lit(1.0) + F.exp(-z)))


def threshold_label(p: Column, threshold: float = THRESHOLD) -> Column:
    """1 when the probability is at least the threshold (0.5 itself gives 1), else 0."""
    return F.when(p.isNotNull(), (p >= F.lit(threshold)).cast("int"))


def latest_model(registry: DataFrame, model_name: str = DEFAULT_MODEL) -> ModelParams:
    """The registry row of ``model_name`` with the highest version."""
    rows = (registry.where(F.col("model_name") == model_name)
            .orderBy(F.col("version").desc()).limit(1).collect())
    if not rows:
        raise LookupError(f"no registered version of {model_name!r}")
    return ModelParams.from_row(rows[0])


def all_models(registry: DataFrame) -> list[ModelParams]:
    """Every registered version, once each (the registry is small and does not grow)."""
    rows = registry.dropDuplicates(["model_name", "version"]).collect()
    return sorted((ModelParams.from_row(r) for r in rows), key=lambda m: (m.model_name, m.version))
