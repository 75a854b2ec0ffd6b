"""Scoring stored employees and topic messages with published registry models, and the
message-handling steps of the scoring service (decoding, snapshots, ids, batch time)."""

from __future__ import annotations

import datetime as dt


from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from burnwatch.functions import epoch_seconds, ntz_literal, utc_now
from burnwatch.functions import payload as pl
from burnwatch.functions.bands import nan_to_null
from burnwatch.functions.flags import normalize_flag, strip_blanks
from burnwatch.functions.literals import with_json
from burnwatch.functions.scoring import (ModelParams, all_models, as_float, band_with_median,
                                         commute_weight, latest_model, probability,
                                         terms, threshold_label)
from burnwatch.operators import evaluation as ev
from burnwatch.operators.ordering import with_position
from burnwatch.plans import common
from burnwatch.session import materialize
from burnwatch.sources.files import scan_jsonl_tolerant
from burnwatch.specs import COMMUTE, GENDER, HOURS, SLEEP, SUPPORT


# -- employees ------------------------------------------------------------------------------

def employee_inputs(params: ModelParams) -> list[Column]:
    """Hours, sleep band, gender, commute weight and support flag of a stored employee row."""
    flag = normalize_flag(F.col("possui_apoio_saude_mental"), missing_as=0)
    band = band_with_median(params, F.col("horas_sono"))
    cw = commute_weight(params, nan_to_null(F.col("tempo_deslocamento")))
    return [F.col("horas_trabalhadas_semana"), band, F.col("genero"), cw, flag]


def employee_probability(params: ModelParams) -> Column:
    """Class-1 probability of a stored employee row under ``params``."""
    return probability(params, *employee_inputs(params))


def score_prepared(prepared: DataFrame, params: ModelParams) -> DataFrame:
    """Adds ``probability`` to prepared feature rows (band already computed)."""
    cw = commute_weight(params, F.col(COMMUTE).cast("double"))
    p = probability(params, F.col(HOURS), F.col(SLEEP), F.col(GENDER), cw, F.col(SUPPORT))
    return prepared.withColumn("probability", p)


def score_with_latest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored employee scored by the newest burnout_model version."""
    params = latest_model(common.registry(spark, data_dir))
    p = employee_probability(params)
    return common.employees(spark, data_dir).select(
        "id_funcionario", F.lit(params.version).cast("bigint").alias("version"),
        p.alias("probability"), threshold_label(p).alias("prediction"))


def explain_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each model feature raises or lowers a stored employee's log-odds of burnout
    against the average employee, under the newest model; one row per employee and feature.

    ``position`` 1 is the employee's largest contribution. Employees that cannot be scored are
    left out, also of the average.
    """
    params = latest_model(common.registry(spark, data_dir))
    inputs = employee_inputs(params)
    hours, flag = inputs[0], inputs[-1]
    parts = terms(params, *inputs)
    rows = common.employees(spark, data_dir).where(hours.isNotNull() & flag.isNotNull()).select(
        "id_funcionario", *[part.alias(name) for name, part in parts.items()])
    mean = rows.agg(*[F.avg(name).alias(name) for name in parts]).first()
    # Adding 0 turns a rounded -0.0 into 0.0, so that equal contributions print alike.
    change = {name: F.round(F.col(name) - F.lit(mean[name]).cast("double"), 9) + F.lit(0.0)
              for name in parts}
    ranked = F.array_sort(F.array(*[F.struct((-c).alias("below"), F.lit(name).alias("feature"),
                                             c.alias("contribution")) for name, c in change.items()]))
    return (rows.select("id_funcionario", F.posexplode(ranked).alias("place", "part"))
            .select("id_funcionario", "part.feature", "part.contribution",
                    (F.col("place") + 1).alias("position")))


def _scored_by_every_model(spark, data_dir) -> DataFrame:
    """One row per employee and registered version. The registry is small and fixed, so
    each version becomes one expression and rows are expanded in place, without a join."""
    models = all_models(common.registry(spark, data_dir))
    per_model = [F.struct(F.lit(m.model_name).alias("model_name"),
                          F.lit(m.version).cast("bigint").alias("version"),
                          employee_probability(m).alias("probability")) for m in models]
    e = common.employees(spark, data_dir)
    return e.select("id_funcionario", "risco_burnout",
                    F.inline(F.array(*per_model)))


def score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored employee scored by every registered model version."""
    s = _scored_by_every_model(spark, data_dir)
    return s.select("id_funcionario", "model_name", "version", "probability",
                    threshold_label(F.col("probability")).alias("prediction"))


def model_version_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of every registered version on stored labels; NULL for a version that has
    scored no employee of either label."""
    s = _scored_by_every_model(spark, data_dir).where(
        F.col("probability").isNotNull() & F.col("risco_burnout").isNotNull())
    counts = materialize(ev.counts_from(s, by=["model_name", "version"], score="probability",
                                        label="risco_burnout"))
    areas = ev.roc_auc(counts, by=["model_name", "version"])
    versions = common.registry(spark, data_dir).select("model_name", "version").distinct()
    return versions.join(areas, ["model_name", "version"], "left").fillna(
        0, ["positives", "negatives"]).select(*areas.columns)


def survey_risk_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk deciles of all stored employees scored by the newest model, with rates."""
    params = latest_model(common.registry(spark, data_dir))
    e = common.employees(spark, data_dir).select(
        employee_probability(params).alias("score"), F.col("risco_burnout").alias("label"))
    counts = materialize(
        ev.counts_from(e.where(F.col("score").isNotNull() & F.col("label").isNotNull())))
    table = ev.decile_table(counts, ev.decile_edges(counts))
    return table.withColumn("Taxa_Burnout", F.lit(100.0) * F.col("Casos") / F.col("Pessoas"))


# -- messages -------------------------------------------------------------------------------

def decode(messages: DataFrame) -> DataFrame:
    """message_id, redelivery_count and the decoded features of each message."""
    cols = pl.decoded_columns(F.col("payload"))
    return pl.with_parsed(messages).select("message_id", "redelivery_count",
                                           *[c.alias(n) for n, c in cols.items()])


def decode_messages_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored topic payloads decoded into typed features; invalid payloads kept raw."""
    return decode(common.topic(spark, data_dir))


def message_probability(params: ModelParams, d: str = "") -> Column:
    """Probability of a decoded message (columns of :func:`decode`)."""
    band = band_with_median(params, F.col("sleep_hours"), F.col("sleep_text"))
    cw = commute_weight(params, F.col("commute_minutes"), F.col("commute_text"))
    p = probability(params, F.col("hours"), band, F.col("gender"), cw, F.col("support"))
    return F.when(F.col("valid"), p)


MESSAGE_IDS = ("message_id", "redelivery_count")


def score_messages(messages: DataFrame, params: ModelParams, keep: list[str] = (),
                   ids: tuple = MESSAGE_IDS) -> DataFrame:
    """One output row per message: ids, id_funcionario, probability, prediction and the
    JSON snapshot of its normalised fields (``raw_features``)."""
    cols = pl.decoded_columns(F.col("payload"))
    d = pl.with_parsed(messages).select(
        *ids, *keep, *[c.alias(n) for n, c in cols.items()],
        pl.snapshot_json().alias("raw_features"))
    p = message_probability(params)
    return d.select(*ids, *keep, "id_funcionario",
                    p.alias("probability"), threshold_label(p).alias("prediction"),
                    "raw_features", "valid", "hours", "support")


MISSING_INSTANCES = "request has no 'instances' list"


def answer_requests(requests: DataFrame, params: ModelParams, key: str = "request_id",
                    body: str = "body") -> DataFrame:
    """Answer JSON scoring requests ``{"instances": [{...}, ...]}``: per request, parallel
    lists of predictions and probabilities in instance order (NULL elements for instances
    that cannot be scored), or only an error text when the body has no instances list.

    Instances are exploded with their position and scored where they are; only
    (position, prediction, probability) triples are gathered back per request."""
    pl.allow_repeated_keys(requests.sparkSession)
    inst = F.try_variant_get(pl.payload_json(F.col(body)), "$.instances", "array<variant>")
    tagged = requests.select(key, inst.alias("_inst"))
    items = (tagged.where(F.col("_inst").isNotNull())
             .select(key, F.posexplode("_inst").alias("pos", "_item"))
             .select(key, "pos", F.to_json("_item").cast("binary").alias("payload")))
    scored = score_messages(items, params, ids=(key, "pos"))
    item = F.struct("pos", "prediction", "probability")
    answered = (scored.groupBy(key).agg(F.array_sort(F.collect_list(item)).alias("_i"))
                .select(key, F.transform("_i", lambda x: x["prediction"]).alias("predictions"),
                        F.transform("_i", lambda x: x["probability"]).alias("probabilities"),
                        F.lit(None).cast("string").alias("error")))
    empty = (tagged.where(F.col("_inst").isNotNull() & (F.size("_inst") == 0))
             .select(key, F.array().cast("array<int>").alias("predictions"),
                     F.array().cast("array<double>").alias("probabilities"),
                     F.lit(None).cast("string").alias("error")))
    failed = tagged.where(F.col("_inst").isNull()).select(
        key, F.lit(None).cast("array<int>").alias("predictions"),
        F.lit(None).cast("array<double>").alias("probabilities"),
        F.lit(MISSING_INSTANCES).alias("error"))
    return answered.unionByName(empty).unionByName(failed)


def predict_message_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message scored by the newest burnout_model, one output row per message."""
    params = latest_model(common.registry(spark, data_dir))
    s = score_messages(common.topic(spark, data_dir), params)
    return s.select("message_id", "redelivery_count", "id_funcionario", "probability",
                    "prediction")


def score_keep_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per message: whether it was scored, the reason when not, and its probability."""
    params = latest_model(common.registry(spark, data_dir))
    s = score_messages(common.topic(spark, data_dir), params)
    reason = (F.when(~F.col("valid"), "bad_payload")
              .when(F.col("hours").isNull(), "missing_hours")
              .when(F.col("support").isNull(), "bad_flag"))
    return s.select("message_id", "redelivery_count", reason.isNull().alias("scored"),
                    reason.alias("reason"), "probability")


def score_lines(spark: SparkSession, folder: str, params: ModelParams) -> DataFrame:
    """Score a folder of JSON lines: one row per ``line``, with ``probability`` and
    ``prediction``. A line that is no JSON object is kept, without outer blanks, as ``raw``."""
    lines = scan_jsonl_tolerant(spark, folder).select("line", F.col("line").cast("binary").alias(
        "payload"))
    return score_messages(lines, params, ids=("line",)).select(
        "line", F.when(~F.col("valid"), strip_blanks(F.col("line"))).alias("raw"),
        "probability", "prediction")


def with_snapshot_probability(predictions: DataFrame, params: ModelParams, out: str) -> DataFrame:
    """Add the probability of stored model features (``raw_features``), given as JSON or as Python
    dict text. NULL for other text, without numeric hours, or where the support flag is neither 1
    nor 0."""
    parsed = with_json(predictions, "raw_features", "_json", "_was_json").withColumn(
        "_v", pl.payload_json(F.col("_json")))
    names = {"_hours": HOURS, "_sleep": SLEEP, "_gender": GENDER, "_commute": COMMUTE,
             "_support": SUPPORT}
    fields = parsed.withColumns({c: F.when(pl.is_object(F.col("_v"), F.col("_json")), pl.field(
        F.col("_v"), name)) for c, name in names.items()})
    values = fields.withColumns({f"{c}_number": pl.as_number(F.col(c)) for c in names})
    text = lambda c: F.when(F.col(f"{c}_number").isNull(), pl.as_text(F.col(c)))
    flag = F.col("_support_number")
    p = probability(params, F.col("_hours_number"),
                    band_with_median(params, F.col("_sleep_number"), text("_sleep")),
                    pl.as_text(F.col("_gender")),
                    commute_weight(params, F.col("_commute_number"), text("_commute")),
                    F.when(flag.isin(0.0, 1.0), flag.cast("int")))
    return values.select(*predictions.columns, p.alias(out))


def retry_failed(predictions: DataFrame, params: ModelParams) -> DataFrame:
    """Stored predictions in which those without a probability are scored from their features.
    All other rows, and those that cannot be scored, stay as they are."""
    failed = F.when(F.col("probability").isNull(), F.col("raw_features"))
    scored = with_snapshot_probability(
        predictions.withColumns({"_stored": F.col("raw_features"), "raw_features": failed}), params, "_new")
    new = F.col("_new")
    changed = {"raw_features": F.col("_stored"), "probability": F.coalesce("probability", new),
               "prediction": F.when(new.isNotNull(), threshold_label(new)).otherwise(F.col("prediction"))}
    return scored.select([changed.get(c, F.col(c)).alias(c) for c in predictions.columns])


def retry_failed_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored predictions after scoring failed ones again with the newest model."""
    return retry_failed(common.predictions(spark, data_dir),
                        latest_model(common.registry(spark, data_dir)))


def unknown_feature_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature values of stored employees for which the newest model has no weight, and how many
    employees have each. The model scores such a value as if it did not matter."""
    params = latest_model(common.registry(spark, data_dir))
    answer = F.col("possui_apoio_saude_mental")
    flag = F.coalesce(normalize_flag(answer, missing_as=0).cast("string"), answer)
    none, minutes = F.lit(None), nan_to_null(F.col("tempo_deslocamento"))
    values = F.array(*[F.struct(F.lit(feature).alias("feature"), text.cast("string").alias("text_value"),
                                number.cast("double").alias("number_value"))
                       for feature, text, number in (
                           (GENDER, F.col("genero"), none), (COMMUTE, none, minutes),
                           (SLEEP, band_with_median(params, F.col("horas_sono")), none),
                           (SUPPORT, flag, none))])
    known = F.lit(False)
    for feature in (GENDER, COMMUTE, SLEEP, SUPPORT):
        levels = list(params.level_weights(feature))
        if feature == COMMUTE:
            same = F.col("number_value").isin([x for x in map(as_float, levels) if x is not None])
        else:
            same = F.col("text_value").isin(levels)
        known = known | ((F.col("feature") == feature) & same)
    return (common.employees(spark, data_dir).select(F.inline(values))
            .where(F.coalesce("text_value", F.col("number_value").cast("string")).isNotNull())
            .groupBy("feature", "text_value", "number_value")
            .agg(F.count(F.lit(1)).alias("employees"))
            .where(~F.coalesce(known, F.lit(False))))


def row_snapshot_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON snapshot of each decodable message's normalised model fields."""
    t = pl.with_parsed(common.topic(spark, data_dir))
    return t.where(F.col(pl.VALID)).select("message_id", "redelivery_count",
                                           pl.snapshot_json().alias("snapshot"))


def batch_time(at: dt.datetime | None = None) -> Column:
    """One zone-less UTC time for a whole batch (the current time unless given), fixed on
    the driver so that every row and every retried task sees the same value."""
    return ntz_literal(at or utc_now())


def output_name(at: dt.datetime) -> str:
    """'predictions_<epoch seconds>.csv' for a batch time."""
    return f"predictions_{epoch_seconds(at)}.csv"


def stamp_batch_time(spark: SparkSession, data_dir: str,
                     at: dt.datetime | None = None) -> DataFrame:
    """Every message of a batch stamped with one batch time and the batch output name."""
    at = at or utc_now()
    return common.topic(spark, data_dir).select("message_id", "redelivery_count",
                                                batch_time(at).alias("predicted_at"),
                                                F.lit(output_name(at)).alias("output_name"))


def with_new_ids(batch: DataFrame, stored_max: int) -> DataFrame:
    """Adds ``id_pred`` = stored_max + 1 ... stored_max + n, in the order in which rows lie."""
    return with_position(batch, "_place").withColumn(
        "id_pred", (F.lit(stored_max + 1) + F.col("_place")).cast("bigint")).drop("_place")


def stored_max_id(predictions: DataFrame) -> int:
    return int(predictions.agg(F.max("id_pred")).first()[0] or 0)


def assign_prediction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """New prediction ids continuing above the largest stored id, one per message row."""
    m = stored_max_id(common.predictions(spark, data_dir))
    t = common.topic(spark, data_dir).select("message_id", "redelivery_count")
    return with_new_ids(t, m).select("message_id", "redelivery_count", "id_pred")


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring requests, one per topic and publish day, answered with parallel lists of
    predictions and probabilities in instance order (message_id, redelivery_count).

    Instances are scored where they are; only (position, prediction, probability) triples
    are gathered per request, which is the size of the response itself."""
    params = latest_model(common.registry(spark, data_dir))
    t = common.topic(spark, data_dir).withColumn("day", F.to_date("publish_time"))
    s = score_messages(t, params, keep=["topic", "day"]).where(F.col("valid"))
    item = F.struct("message_id", "redelivery_count", "prediction", "probability")
    grouped = s.groupBy("topic", "day").agg(F.array_sort(F.collect_list(item)).alias("_i"))
    return grouped.select("topic", "day",
                          F.transform("_i", lambda x: x["prediction"]).alias("predictions"),
                          F.transform("_i", lambda x: x["probability"]).alias("probabilities"),
                          F.lit(None).cast("string").alias("error"))


def dedupe_redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per message id: the delivery with the smallest redelivery count."""
    from burnwatch.operators.dedupe import first_per_key
    t = common.topic(spark, data_dir)
    return first_per_key(t, ["message_id"], ["redelivery_count"])


def prediction_rows(scored: DataFrame, at: dt.datetime | None, stored_max: int) -> DataFrame:
    """Scored messages as rows of the stored prediction table with new ids and one time."""
    with_ids = with_new_ids(scored, stored_max)
    return with_ids.select("id_pred", "id_funcionario", "prediction", "probability",
                           "raw_features", batch_time(at).alias("predicted_at"))


def save_predictions_batch(spark: SparkSession, data_dir: str,
                           at: dt.datetime | None = None) -> DataFrame:
    """Append every message, scored by the newest model, to a copy of the stored
    prediction table under new ids, as one batch; a replay of the batch replaces its first
    attempt instead of adding to it. Returns the whole table."""
    from burnwatch.streaming.sink import PredictionTable
    params = latest_model(common.registry(spark, data_dir))
    table = PredictionTable.seeded(spark, common.predictions(spark, data_dir), "save")
    scored = score_messages(common.topic(spark, data_dir), params)
    table.write_batch(scored, batch_id=1, at=at)
    return table.read()


# -- the same results stated as SQL (DuckDB, tables as views under their names) ------------

_SUPPORT_FLAG_SQL = """CASE WHEN possui_apoio_saude_mental IS NULL THEN '0'
  WHEN lower(regexp_replace(possui_apoio_saude_mental, '^\\s+|\\s+$', '', 'g')) IN ('sim','yes','1') THEN '1'
  WHEN lower(regexp_replace(possui_apoio_saude_mental, '^\\s+|\\s+$', '', 'g')) IN ('não','nao','no','0') THEN '0'
  END"""

# Every employee scored by every registered model row (the registry is a handful of rows).
_EMPLOYEE_SCORES_SQL = f"""
WITH m AS (SELECT DISTINCT ON (model_name, version) * FROM model_registry),
w AS (SELECT model_name, version, unnest(weights, recursive := true) FROM m),
f AS (SELECT e.id_funcionario, e.risco_burnout, e.horas_trabalhadas_semana AS h, e.genero,
             CASE WHEN isnan(e.tempo_deslocamento) THEN NULL ELSE e.tempo_deslocamento END AS c,
             {_SUPPORT_FLAG_SQL} AS flag,
             m.model_name, m.version, m.intercept, m.hours_mean,
             CASE WHEN m.hours_sd = 0 THEN 1 ELSE m.hours_sd END AS sd,
             coalesce(CASE WHEN isnan(e.horas_sono) THEN NULL ELSE e.horas_sono END, m.sleep_median) AS s
      FROM conformed_employees e CROSS JOIN m),
b AS (SELECT *, CASE WHEN s <= 6 THEN '<6' WHEN s <= 8 THEN '6-8' WHEN s > 8 THEN '>8' END AS band FROM f),
z AS (SELECT b.*, intercept
  + coalesce((SELECT sum(weight) FROM w WHERE w.model_name = b.model_name AND w.version = b.version
              AND feature = 'WorkHoursPerWeek' AND level IS NULL), 0) * (h - hours_mean) / sd
  + coalesce((SELECT sum(weight) FROM w WHERE w.model_name = b.model_name AND w.version = b.version
              AND feature = 'SleepHours' AND level = band), 0)
  + coalesce((SELECT sum(weight) FROM w WHERE w.model_name = b.model_name AND w.version = b.version
              AND feature = 'Gender' AND level = genero), 0)
  + coalesce((SELECT sum(weight) FROM w WHERE w.model_name = b.model_name AND w.version = b.version
              AND feature = 'CommuteTime' AND TRY_CAST(level AS DOUBLE) = c), 0)
  + coalesce((SELECT sum(weight) FROM w WHERE w.model_name = b.model_name AND w.version = b.version
              AND feature = 'HasMentalHealthSupport' AND level = flag), 0) AS z FROM b)
SELECT id_funcionario, risco_burnout, model_name, version,
       CASE WHEN h IS NOT NULL AND flag IS NOT NULL THEN 1 / (1 + exp(-z)) END AS probability
FROM z
"""

SCORE_ROWS_SQL = f"""
SELECT id_funcionario, model_name, version, probability,
       CAST(probability >= 0.5 AS INTEGER) AS prediction
FROM ({_EMPLOYEE_SCORES_SQL})
"""

_LATEST = ("(SELECT max(version) FROM model_registry WHERE model_name = 'burnout_model')")

SCORE_WITH_LATEST_MODEL_SQL = f"""
SELECT id_funcionario, version, probability, CAST(probability >= 0.5 AS INTEGER) AS prediction
FROM ({_EMPLOYEE_SCORES_SQL}) WHERE model_name = 'burnout_model' AND version = {_LATEST}
"""

# One row per scorable employee and model feature; r tells repeated employee rows apart.
EXPLAIN_RISK_SCORES_SQL = f"""
WITH m AS (SELECT DISTINCT ON (version) * FROM model_registry
           WHERE model_name = 'burnout_model' AND version = {_LATEST}),
w AS (SELECT unnest(weights, recursive := true) FROM m),
f AS (SELECT row_number() OVER () AS r, id_funcionario, genero, {_SUPPORT_FLAG_SQL} AS flag,
             (horas_trabalhadas_semana - hours_mean) / CASE WHEN hours_sd = 0 THEN 1 ELSE hours_sd END AS h,
             tempo_deslocamento AS c,
             coalesce(CASE WHEN isnan(horas_sono) THEN NULL ELSE horas_sono END, sleep_median) AS s
      FROM conformed_employees, m),
v AS (SELECT r, id_funcionario, unnest([
        {{'feature': 'WorkHoursPerWeek', 'level': NULL, 'number': NULL, 'factor': h}},
        {{'feature': 'SleepHours', 'level': CASE WHEN s <= 6 THEN '<6' WHEN s <= 8 THEN '6-8' WHEN s > 8 THEN '>8' END,
          'number': NULL, 'factor': 1}},
        {{'feature': 'Gender', 'level': genero, 'number': NULL, 'factor': 1}},
        {{'feature': 'CommuteTime', 'level': NULL, 'number': c, 'factor': 1}},
        {{'feature': 'HasMentalHealthSupport', 'level': flag, 'number': NULL, 'factor': 1}}], recursive := true)
      FROM f WHERE h IS NOT NULL AND flag IS NOT NULL),
t AS (SELECT r, id_funcionario, v.feature, any_value(factor) * coalesce(sum(weight), 0) AS term
      FROM v LEFT JOIN w ON w.feature = v.feature AND CASE v.feature
        WHEN 'WorkHoursPerWeek' THEN w.level IS NULL WHEN 'CommuteTime' THEN TRY_CAST(w.level AS DOUBLE) = number
        ELSE w.level = v.level END
      GROUP BY ALL),
d AS (SELECT r, id_funcionario, feature, round(term - avg(term) OVER (PARTITION BY feature), 9) AS contribution FROM t)
SELECT id_funcionario, feature, contribution, CAST(row_number() OVER (
  PARTITION BY r ORDER BY contribution DESC, feature) AS INTEGER) AS position FROM d
"""

MODEL_VERSION_AUC_SQL = f"""
WITH s AS (SELECT * FROM ({_EMPLOYEE_SCORES_SQL})
           WHERE probability IS NOT NULL AND risco_burnout IS NOT NULL),
c AS (SELECT model_name, version, probability AS score, count(*) FILTER (WHERE risco_burnout = 1) AS pos,
             count(*) FILTER (WHERE risco_burnout <> 1) AS neg FROM s GROUP BY 1, 2, 3),
r AS (SELECT *, sum(neg) OVER (PARTITION BY model_name, version ORDER BY score
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below FROM c)
SELECT model_name, version, CAST(coalesce(sum(pos), 0) AS BIGINT) AS positives,
       CAST(coalesce(sum(neg), 0) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (coalesce(below, 0) + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM (SELECT DISTINCT model_name, version FROM model_registry) LEFT JOIN r USING (model_name, version)
GROUP BY 1, 2
"""

SURVEY_RISK_DECILES_SQL = f"""
WITH s AS (SELECT probability AS score, risco_burnout AS label FROM ({_EMPLOYEE_SCORES_SQL})
           WHERE model_name = 'burnout_model' AND version = {_LATEST}
             AND probability IS NOT NULL AND risco_burnout IS NOT NULL),
q AS (SELECT list_distinct(quantile_cont(score, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0])) AS e FROM s),
d AS (SELECT score, label, CASE WHEN len(e) >= 2
        THEN 10 - greatest(len(list_filter(e, lambda x: x < score)) - 1, 0) END::INTEGER AS decile FROM s, q)
SELECT decile AS Decil, count(*) AS Pessoas, CAST(sum(label) AS BIGINT) AS Casos, min(score) AS Min_Score,
       max(score) AS Max_Score, 100.0 * sum(label) / count(*) AS Taxa_Burnout
FROM d WHERE decile IS NOT NULL GROUP BY 1
"""

DEDUPE_REDELIVERED_MESSAGES_SQL = """
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY redelivery_count) AS rn
                            FROM topic_messages) WHERE rn = 1
"""

STAMP_BATCH_TIME_SQL = """
SELECT message_id, redelivery_count, TIMESTAMP '2026-12-01 00:00:00' AS predicted_at,
       'predictions_' || epoch(TIMESTAMP '2026-12-01 00:00:00')::BIGINT || '.csv' AS output_name
FROM topic_messages
"""

UNKNOWN_FEATURE_VALUES_SQL = f"""
WITH m AS (SELECT * FROM model_registry WHERE model_name = 'burnout_model' AND version = {_LATEST} LIMIT 1),
w AS (SELECT unnest(weights, recursive := true) FROM m),
e AS (SELECT genero, CASE WHEN isnan(tempo_deslocamento) THEN NULL ELSE tempo_deslocamento END AS c,
             coalesce(CASE WHEN isnan(horas_sono) THEN NULL ELSE horas_sono END, sleep_median) AS s,
             coalesce({_SUPPORT_FLAG_SQL}, possui_apoio_saude_mental) AS flag
      FROM conformed_employees, m),
v AS (SELECT 'Gender' AS feature, genero AS text_value, NULL::DOUBLE AS number_value FROM e WHERE genero IS NOT NULL
  UNION ALL SELECT 'CommuteTime', NULL, c FROM e WHERE c IS NOT NULL
  UNION ALL SELECT 'SleepHours', CASE WHEN s <= 6 THEN '<6' WHEN s <= 8 THEN '6-8' ELSE '>8' END, NULL FROM e
  UNION ALL SELECT 'HasMentalHealthSupport', flag, NULL FROM e)
SELECT feature, text_value, number_value, count(*) AS employees FROM v
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.feature = v.feature AND w.level IS NOT NULL
                  AND (w.level = v.text_value OR TRY_CAST(w.level AS DOUBLE) = v.number_value))
GROUP BY 1, 2, 3
"""
