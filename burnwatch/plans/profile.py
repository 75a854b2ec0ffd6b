"""One current profile per employee from everything that is known about them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from burnwatch.functions import payload as pl
from burnwatch.functions.bands import nan_to_null
from burnwatch.operators.dedupe import first_per_key
from burnwatch.plans import common
from burnwatch.plans.history import listed_answers
from burnwatch.specs import MODEL_ALIASES, SILVER_TYPES, SURVEY_TO_SILVER

ATTRIBUTES = ["genero", "pais", "cargo", "departamento", "horas_trabalhadas_semana", "horas_sono",
              "tempo_deslocamento", "possui_apoio_saude_mental", "nivel_estresse", "satisfacao_trabalho"]

# When and where a value was given. Compared field by field, with NULL first, so that stored rows
# are older than all answers, and of answers at one time messages are newer than survey lines.
ORIGIN = {"at": "timestamp_ntz", "by_message": "boolean", "message_id": "bigint",
          "source_file": "string", "line_no": "bigint"}


def origin(**fields: Column) -> Column:
    return F.struct(*[fields.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in ORIGIN.items()])


def sent_value(v: Column, attribute: str) -> Column:
    """An attribute's value in a parsed payload, under its model name if it is known there; NULL
    where the value is not of the attribute's type."""
    def typed(name: str) -> Column:
        x = F.variant_get(v, f"$.{name}", "variant")
        if attribute == "possui_apoio_saude_mental":
            number = F.when(F.schema_of_variant(x) != "STRING", pl.as_number(x))
            return F.coalesce(pl.exact_text(x), F.when(number == 1, "1").when(number == 0, "0"))
        return {"string": pl.exact_text, "bigint": pl.as_integral, "double": pl.as_number}[
            SILVER_TYPES[attribute]](x)

    names = [MODEL_ALIASES[attribute]] if attribute in MODEL_ALIASES else []
    return F.coalesce(*[typed(name) for name in [*names, attribute]])


def sent_answers(messages: DataFrame) -> DataFrame:
    """``id_funcionario``, the attributes and ``origin`` of each message that names an employee. A
    message that was delivered again counts as first delivered."""
    pl.allow_repeated_keys(messages.sparkSession)
    v = F.col("_v")
    read = (messages.withColumn("_v", pl.payload_json(F.col("payload")))
            .where("message_id IS NOT NULL").select(
        "message_id", "redelivery_count",
        F.when(pl.is_object(v, F.col("payload").cast("string")), pl.as_integral(
            F.variant_get(v, "$.id_funcionario", "variant"))).alias("id_funcionario"),
        *[sent_value(v, a).alias(a) for a in ATTRIBUTES],
        origin(at=F.coalesce(pl.submitted_at(v), "publish_time"), by_message=F.lit(True),
               message_id=F.col("message_id")).alias("origin")))
    return first_per_key(read, ["message_id"], ["redelivery_count"]).drop("message_id", "redelivery_count")


def current_employee_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee with the newest known value of each attribute and the time of their newest
    answer, from stored employees, survey exports and topic messages.

    Each attribute is taken on its own, so an answer that leaves one out does not erase it.
    """
    stored = common.employees(spark, data_dir).select("id_funcionario", *ATTRIBUTES, origin().alias("origin"))
    survey_names = {silver: name for name, silver in SURVEY_TO_SILVER.items()}
    lines = listed_answers(spark, data_dir).select(
        *[F.col(survey_names[a]).alias(a) for a in ["id_funcionario", *ATTRIBUTES]],
        origin(at=F.col("_modified_at"), by_message=F.lit(False), source_file=F.col("source_file"),
               line_no=F.col("line_no")).alias("origin"))
    known = stored.unionByName(lines).unionByName(sent_answers(common.topic(spark, data_dir))).where(
        "id_funcionario IS NOT NULL")

    def newest(attribute: str) -> Column:
        x = F.col(attribute)
        x = nan_to_null(x) if SILVER_TYPES[attribute] == "double" else x
        return F.max(F.when(x.isNotNull(), F.struct("origin", x.alias("value"))))["value"].alias(attribute)

    return known.groupBy("id_funcionario").agg(
        *[newest(a) for a in ATTRIBUTES], F.max("origin.at").alias("last_answer_at"))
