"""How far the answers that arrive have moved from the employees the model learns from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from burnwatch.functions import payload as pl
from burnwatch.functions.bands import nan_to_null, sleep_band
from burnwatch.functions.flags import normalize_flag
from burnwatch.operators.dedupe import first_per_key
from burnwatch.operators.ordering import running_totals
from burnwatch.plans import common
from burnwatch.session import materialize
from burnwatch.specs import (COMMUTE, GENDER, HOURS, SLEEP, SLEEP_BANDS, SLEEP_TOP_BAND, SUPPORT)

BANDS = [band for _, band in SLEEP_BANDS] + [SLEEP_TOP_BAND]


def feature_values(values: dict[str, tuple[Column | None, Column | None]]) -> Column:
    """An array with one (feature, number, text) per model feature; both are NULL where the
    feature is missing."""
    none = F.lit(None)
    return F.array(*[F.struct(F.lit(feature).alias("feature"),
                              (none if number is None else number).cast("double").alias("number"),
                              (none if text is None else text).cast("string").alias("text"))
                     for feature, (number, text) in values.items()])


def support_answer(text: Column) -> Column:
    """1 or 0 for a recognised answer, also one written as a number such as ``1.0``."""
    number = F.when(text.rlike(pl.NUMBER), text.try_cast("double"))
    return F.coalesce(normalize_flag(text, missing_as=None), F.when(number.isin(0.0, 1.0), number.cast("int")))


def stored_features() -> Column:
    return feature_values({
        HOURS: (F.col("horas_trabalhadas_semana"), None),
        SLEEP: (None, sleep_band(F.col("horas_sono"))),
        GENDER: (None, F.col("genero")),
        COMMUTE: (nan_to_null(F.col("tempo_deslocamento")), None),
        SUPPORT: (support_answer(F.col("possui_apoio_saude_mental")), None)})


def with_sent_features(messages: DataFrame) -> DataFrame:
    """Add the parsed payload's validity and ``features``. Values that several expressions use are
    columns of their own, so that each is read once."""
    read = pl.with_parsed(messages).withColumns({
        "_sleep": pl.as_number(F.col("_sleep_v")), "_band": pl.exact_text(F.col("_sleep_v")),
        "_minutes": pl.as_number(F.col("_commute_v")), "_support": pl.as_text(F.col("_support_v"))})
    band, minutes = F.col("_band"), F.col("_minutes")
    return read.withColumn("features", feature_values({
        HOURS: (pl.as_number(F.col("_hours_v")), None),
        SLEEP: (None, F.coalesce(sleep_band(F.col("_sleep")), F.when(band.isin(BANDS), band))),
        GENDER: (None, pl.exact_text(F.col("_gender_v"))),
        COMMUTE: (minutes, F.when(minutes.isNull(), pl.exact_text(F.col("_commute_v")))),
        SUPPORT: (support_answer(F.col("_support")), None)}))


def value_counts(rows: DataFrame, by: list[str] = ()) -> DataFrame:
    """Rows per value of each feature, from the ``features`` array of every row."""
    return materialize(rows.select(*by, F.inline("features")).groupBy(*by, "feature", "number", "text")
                       .agg(F.count(F.lit(1)).alias("n")))


def share_distance(sent: DataFrame, stored: DataFrame) -> DataFrame:
    """Half the summed absolute differences of all values' shares, which equals the summed excess
    of the values that are more frequent in ``sent``."""
    same = (F.col("s.feature") == F.col("m.feature")) & F.col("s.number").eqNullSafe(
        F.col("m.number")) & F.col("s.text").eqNullSafe(F.col("m.text"))
    excess = (F.col("m.n") / F.col("m.known")
              - F.coalesce(F.col("s.n"), F.lit(0)) / F.col("m.stored_known"))
    return (sent.alias("m").join(stored.alias("s"), same, "left")
            .groupBy("m.month", "m.feature")
            .agg(F.sum(F.when(excess > 0, excess).when(excess <= 0, 0.0)).alias("distance")))


def cumulative_distance(sent: DataFrame, stored: DataFrame) -> DataFrame:
    """Greatest difference of the cumulative shares of ``sent`` and ``stored`` numbers.

    Between two neighbouring values of ``sent`` its share stands still while the other one grows,
    so the greatest difference lies at, or just before, a value of ``sent``.
    """
    grid = (stored.select("number", F.col("n").alias("s"))
            .unionByName(sent.select("number", F.lit(0).cast("bigint").alias("s")))
            .groupBy("number").agg(F.sum("s").alias("s")))
    grid = running_totals(materialize(grid), "number", {"s_until": "s"}).select("number", "s", "s_until")
    own = running_totals(sent, "number", {"until": "n"}, partition=["month"])
    at = F.abs(F.col("until") / F.col("known") - F.col("s_until") / F.col("stored_known"))
    before = F.abs((F.col("until") - F.col("n")) / F.col("known")
                   - (F.col("s_until") - F.col("s")) / F.col("stored_known"))
    return own.join(grid, "number").groupBy("month", "feature").agg(
        F.max(F.greatest(at, before)).alias("distance"))


def feature_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of publication and model feature: messages, how many lack the feature, and how
    far its known values are from those of stored employees, from 0 (alike) to 1.

    For weekly hours this is the greatest difference of the cumulative shares, for the others half
    the summed differences of each value's share. It is NULL where one side knows no value. A
    message that was delivered again counts as first delivered.
    """
    decoded = with_sent_features(common.topic(spark, data_dir)).select(
        "message_id", "redelivery_count", F.trunc(F.to_date("publish_time"), "month").alias("month"),
        F.col(pl.VALID).alias("valid"), "features")
    counted = first_per_key(decoded, ["message_id"], ["redelivery_count"]).where("valid AND month IS NOT NULL")
    sent = value_counts(counted, ["month"])
    stored = value_counts(common.employees(spark, data_dir).select(stored_features().alias("features")))

    is_known = F.col("number").isNotNull() | F.col("text").isNotNull()
    known = F.sum(F.when(is_known, F.col("n")))
    totals = materialize(
        sent.groupBy("month", "feature").agg(F.sum("n").alias("messages"), known.alias("known"))
        .join(stored.groupBy("feature").agg(known.alias("stored_known")), "feature", "left"))
    values, stored = sent.where(is_known).join(totals, ["month", "feature"]), stored.where(is_known)
    hours = F.col("feature") == HOURS
    distances = share_distance(values.where(~hours), stored.where(~hours)).unionByName(
        cumulative_distance(materialize(values.where(hours)), stored.where(hours)))
    return totals.join(distances, ["month", "feature"], "left").select(
        "month", "feature", "messages",
        (F.col("messages") - F.coalesce("known", F.lit(0))).alias("missing"), "distance")
