"""Names, types and vocabularies of the burnout-risk data model.

The survey export keeps its English column names; the conformed ("silver") table uses
Portuguese names. The two lists map onto each other position by position.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {"bigint": T.LongType(), "double": T.DoubleType(), "string": T.StringType(),
          "int": T.IntegerType(), "boolean": T.BooleanType(),
          "timestamp_ntz": T.TimestampNTZType()}

# The 25 survey-export columns, in export order.
SURVEY_COLUMNS = [
    "EmployeeID", "Age", "Gender", "Country", "JobRole", "Department", "YearsAtCompany",
    "WorkHoursPerWeek", "RemoteWork", "BurnoutLevel", "JobSatisfaction", "StressLevel",
    "ProductivityScore", "SleepHours", "PhysicalActivityHrs", "CommuteTime",
    "HasMentalHealthSupport", "ManagerSupportScore", "HasTherapyAccess", "MentalHealthDaysOff",
    "SalaryRange", "WorkLifeBalanceScore", "TeamSize", "CareerGrowthScore", "BurnoutRisk",
]

# The 25 conformed (silver) columns, in the same order as SURVEY_COLUMNS.
SILVER_COLUMNS = [
    "id_funcionario", "idade", "genero", "pais", "cargo", "departamento", "anos_na_empresa",
    "horas_trabalhadas_semana", "trabalho_remoto", "nivel_estresse_burnout",
    "satisfacao_trabalho", "nivel_estresse", "pontuacao_produtividade", "horas_sono",
    "horas_atividade_fisica", "tempo_deslocamento", "possui_apoio_saude_mental",
    "pontuacao_suporte_gestor", "possui_acesso_terapia", "dias_afastamento_saude_mental",
    "faixa_salarial", "pontuacao_equilibrio_vida_trabalho", "tamanho_equipe",
    "pontuacao_crescimento_carreira", "risco_burnout",
]

SURVEY_TO_SILVER = dict(zip(SURVEY_COLUMNS, SILVER_COLUMNS))

# Declared silver types, in SILVER_COLUMNS order.
_SILVER_TYPES = [
    "bigint", "bigint", "string", "string", "string", "string", "bigint", "bigint", "string",
    "double", "double", "double", "double", "double", "double", "double", "string", "double",
    "string", "bigint", "string", "double", "bigint", "double", "bigint",
]
SILVER_TYPES = dict(zip(SILVER_COLUMNS, _SILVER_TYPES))
SILVER_KEY = "id_funcionario"
SILVER_SCHEMA = T.StructType(
    [T.StructField(c, _TYPES[t], c != SILVER_KEY)
     for c, t in zip(SILVER_COLUMNS, _SILVER_TYPES)]
)
SILVER_DDL = ", ".join(f"{c} {t}" for c, t in zip(SILVER_COLUMNS, _SILVER_TYPES))

# Gold keeps 14 silver columns; the label becomes a double.
GOLD_COLUMNS = [
    "id_funcionario", "idade", "genero", "pais", "cargo", "departamento", "anos_na_empresa",
    "horas_trabalhadas_semana", "trabalho_remoto", "tempo_deslocamento",
    "possui_apoio_saude_mental", "faixa_salarial", "tamanho_equipe", "risco_burnout",
]
GOLD_TYPES = {c: ("double" if c == "risco_burnout" else SILVER_TYPES[c]) for c in GOLD_COLUMNS}
GOLD_DDL = ", ".join(f"{c} {GOLD_TYPES[c]}" for c in GOLD_COLUMNS)

# Model feature names and the silver columns they are copied from.
MODEL_ALIASES = {
    "horas_trabalhadas_semana": "WorkHoursPerWeek",
    "horas_sono": "SleepHours",
    "genero": "Gender",
    "tempo_deslocamento": "CommuteTime",
    "possui_apoio_saude_mental": "HasMentalHealthSupport",
    "risco_burnout": "Burnout",
}
HOURS, SLEEP, GENDER, COMMUTE, SUPPORT, LABEL = (
    "WorkHoursPerWeek", "SleepHours", "Gender", "CommuteTime", "HasMentalHealthSupport", "Burnout")

# Answers of the yes/no support question, compared after trimming and lower-casing.
FLAG_TRUE = ["sim", "yes", "1"]
FLAG_FALSE = ["não", "nao", "no", "0"]

# Sleep bands: (-inf, 6] -> '<6', (6, 8] -> '6-8', (8, inf) -> '>8'.
SLEEP_BANDS = [(6.0, "<6"), (8.0, "6-8")]
SLEEP_TOP_BAND = ">8"

# Stored prediction table.
PREDICTION_DDL = ("id_pred bigint, id_funcionario bigint, prediction int, probability double, "
                  "raw_features string, predicted_at timestamp_ntz")
PREDICTION_COLUMNS = ["id_pred", "id_funcionario", "prediction", "probability",
                      "raw_features", "predicted_at"]

# Topic message layout as a consumer receives it.
TOPIC_DDL = ("message_id bigint, topic string, message_key string, publish_time timestamp_ntz, "
             "redelivery_count int, payload binary")

# Registry of published scoring models.
REGISTRY_DDL = ("model_name string, version bigint, run_id string, created_at timestamp_ntz, "
                "test_size double, random_state bigint, hours_mean double, hours_sd double, "
                "sleep_median double, intercept double, "
                "weights array<struct<feature:string,level:string,weight:double>>")
DEFAULT_MODEL = "burnout_model"

# Landing area of survey exports.
SURVEY_PREFIX = "landing/surveys/"
