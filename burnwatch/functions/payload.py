"""Decoding of survey-answer message payloads.

A payload is normally a UTF-8 JSON object carrying the model features under their model
names (``WorkHoursPerWeek`` ...) or their conformed names (``horas_trabalhadas_semana`` ...),
sometimes both. Everything here is a JVM-side expression over the binary payload: the text
is validated as UTF-8, parsed once into a VARIANT, and fields are read from the variant.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from burnwatch.functions.flags import normalize_flag, strip_blanks
from burnwatch.operators.columns import whole_number

NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
SUBMITTED = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z$"
LAST_ITEM = "end of payload"


def payload_text(payload: Column) -> Column:
    """Payload bytes as text, invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def utf8_ok(payload: Column) -> Column:
    return F.try_validate_utf8(payload.cast("string")).isNotNull()


def payload_json(payload: Column) -> Column:
    """The payload parsed as a VARIANT; SQL NULL when it is not UTF-8 JSON."""
    # The parser stops after the first complete value and ignores what follows, so the payload
    # is parsed as the first item of a list whose last item must follow it.
    items = F.try_parse_json(F.concat(F.lit("["), payload.cast("string"), F.lit(f',"{LAST_ITEM}"]')))
    complete = ((F.try_variant_get(items, "$[1]", "string") == LAST_ITEM)
                & F.try_variant_get(items, "$[2]", "variant").isNull())
    return F.when(utf8_ok(payload) & complete, F.try_variant_get(items, "$[0]", "variant"))


def is_object(v: Column, text: Column | None = None) -> Column:
    """True when the parsed value is a JSON object. Given the payload ``text`` it is a
    cheap test of the first non-blank character of text that parsed."""
    if text is not None:
        return F.coalesce(v.isNotNull() & F.btrim(text, F.lit(" \t\n\r")).startswith("{"),
                          F.lit(False))
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def field(v: Column, *keys: str) -> Column:
    """First of ``keys`` present with a non-null value, as a VARIANT (NULL when none)."""
    out = None
    for k in keys:
        x = F.variant_get(v, f"$.{k}", "variant")
        x = F.when(x.isNotNull() & ~F.is_variant_null(x), x)
        out = x if out is None else F.coalesce(out, x)
    return out


def as_text(x: Column) -> Column:
    """A variant value as text: strings unquoted, numbers in decimal form."""
    return F.variant_get(x, "$", "string")


def exact_text(x: Column) -> Column:
    """The text of a JSON string as it is; NULL for any other value."""
    return F.when(F.schema_of_variant(x) == "STRING", as_text(x))


def submitted_at(v: Column) -> Column:
    """When the answer in a parsed payload was submitted (UTC); NULL unless it names a real time."""
    text = exact_text(F.variant_get(v, "$.submitted_at", "variant"))
    return F.when(text.rlike(SUBMITTED), F.rtrim(text, F.lit("Z")).try_cast("timestamp_ntz"))


def as_number(x: Column) -> Column:
    """A JSON number, or text holding a number after trimming; NULL otherwise. The cast alone
    would also take text such as ``NaN`` or ``40d``."""
    text = as_text(x)
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def as_integral(x: Column) -> Column:
    """An integral number or integral text as bigint; NULL otherwise."""
    text = strip_blanks(as_text(x))
    # A large JSON number may come in exponent form, which text must not.
    number = F.when(F.schema_of_variant(x) != "STRING", text.try_cast("decimal(38,10)"))
    return F.coalesce(whole_number(text),
                      F.when(number == F.floor(number), number.try_cast("bigint")))


def allow_repeated_keys(spark) -> None:
    """Let JSON objects repeat a key, of which the last value counts. This is a setting of the
    session, so every job that parses payloads calls it."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


PARSED = "_payload_json"
VALID = "_payload_valid"
_FIELDS = {  # picked value (model name first) -> source keys
    "_hours_v": ("WorkHoursPerWeek", "horas_trabalhadas_semana"),
    "_sleep_v": ("SleepHours", "horas_sono"),
    "_gender_v": ("Gender", "genero"),
    "_commute_v": ("CommuteTime", "tempo_deslocamento"),
    "_support_v": ("HasMentalHealthSupport", "possui_apoio_saude_mental"),
    "_id_v": ("id_funcionario",),
}


def with_parsed(messages, payload: str = "payload"):
    """Adds the parsed payload (VARIANT), its validity and the picked feature values as
    columns, in two projections, so that each row is parsed once, the object test runs
    once and every feature below reads the same picked value."""
    allow_repeated_keys(messages.sparkSession)
    parsed = messages.withColumn(PARSED, payload_json(F.col(payload)))
    v = F.col(PARSED)
    return parsed.withColumns({VALID: is_object(v, F.col(payload).cast("string")),
                               **{name: field(v, *keys) for name, keys in _FIELDS.items()}})


def decoded_columns(payload: Column) -> dict[str, Column]:
    """Typed model features of a message prepared by :func:`with_parsed`, as named columns.

    ``valid`` is true for UTF-8 JSON objects. Numbers and numeric text give ``hours``,
    ``sleep_hours`` and ``commute_minutes``; other text gives ``sleep_text`` and
    ``commute_text``. ``support`` is 1/0, 0 when missing, NULL when unrecognised.
    """
    valid = F.col(VALID)
    sleep, commute = F.col("_sleep_v"), F.col("_commute_v")
    sleep_num, commute_num = as_number(sleep), as_number(commute)

    def on(c: Column) -> Column:
        return F.when(valid, c)

    return {
        "valid": valid,
        "raw_message": F.when(~valid, payload_text(payload)),
        "id_funcionario": on(as_integral(F.col("_id_v"))),
        "hours": on(as_number(F.col("_hours_v"))),
        "sleep_hours": on(sleep_num),
        "sleep_text": on(F.when(sleep_num.isNull(), as_text(sleep))),
        "gender": on(as_text(F.col("_gender_v"))),
        "commute_minutes": on(commute_num),
        "commute_text": on(F.when(commute_num.isNull(), as_text(commute))),
        "support": on(normalize_flag(as_text(F.col("_support_v")), missing_as=0)),
    }


def snapshot_json() -> Column:
    """JSON object text of the normalised model fields of a message prepared by
    :func:`with_parsed`: values as sent, NULLs written out; NULL for invalid payloads."""
    support = normalize_flag(as_text(F.col("_support_v")), missing_as=0)
    st = F.struct(
        F.variant_get(F.col(PARSED), "$.id_funcionario", "variant").alias("id_funcionario"),
        F.col("_hours_v").alias("WorkHoursPerWeek"),
        F.col("_sleep_v").alias("SleepHours"),
        F.col("_gender_v").alias("Gender"),
        F.col("_commute_v").alias("CommuteTime"),
        support.alias("HasMentalHealthSupport"),
    )
    return F.when(F.col(VALID), F.to_json(st, {"ignoreNullFields": "false"}))
