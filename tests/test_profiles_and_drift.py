"""Profiles, feature drift, erasure and the backtest against plain-Python readings of the tables."""

import ast
import json
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from burnwatch.plans.backtest import backtest_by_month
from burnwatch.plans.drift import feature_drift_by_month
from burnwatch.plans.erasure import PERSONAL, VERSIONS, erase
from burnwatch.plans.profile import ATTRIBUTES, current_employee_profile
from burnwatch.specs import SURVEY_COLUMNS, SURVEY_TO_SILVER
from tests.compare import rows_of
from tests.test_model import newton

FEATURES = {"WorkHoursPerWeek": "horas_trabalhadas_semana", "SleepHours": "horas_sono", "Gender": "genero",
            "CommuteTime": "tempo_deslocamento", "HasMentalHealthSupport": "possui_apoio_saude_mental"}
FLAGS = {"sim": 1, "yes": 1, "1": 1, "não": 0, "nao": 0, "no": 0, "0": 0}


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def parsed(payload):
    try:
        value = json.loads(payload.decode("utf-8"))
    except (AttributeError, UnicodeDecodeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def number(x):
    if isinstance(x, bool) or x is None:
        return None
    try:
        x = float(x)
    except (TypeError, ValueError):
        return None
    return x if x == x else None


def whole(x):
    x = number(x)
    return int(x) if x is not None and x.is_integer() else None


def first_deliveries(folder):
    best = {}
    for r in table(folder, "topic_messages"):
        old = best.get(r["message_id"])
        if old is None or r["redelivery_count"] < old["redelivery_count"]:
            best[r["message_id"]] = r
    return [(r, o) for r in best.values() if (o := parsed(r["payload"])) is not None]


def band(hours):
    return "<6" if hours <= 6 else "6-8" if hours <= 8 else ">8"


def feature(name, x):
    n, text = number(x), x if isinstance(x, str) else None
    if name == "Gender":
        return text
    if name == "SleepHours":
        return band(n) if n is not None else text if text in ("<6", "6-8", ">8") else None
    if name == "HasMentalHealthSupport":
        return n if n in (0, 1) else FLAGS.get(text.strip().lower()) if text else None
    return n if n is not None or name == "WorkHoursPerWeek" else text


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_drift_matches_python(spark, request, folder):
    d = request.getfixturevalue(folder)
    sent, stored = defaultdict(list), defaultdict(list)
    for r, o in first_deliveries(d):
        for f, silver in FEATURES.items():
            x = o.get(f) if o.get(f) is not None else o.get(silver)
            sent[r["publish_time"].date().replace(day=1), f].append(feature(f, x))
    for r in table(d, "conformed_employees"):
        for f, silver in FEATURES.items():
            stored[f].append(feature(f, r[silver]))
    want = []
    for (month, f), values in sent.items():
        a, b = [Counter(v for v in xs if v is not None) for xs in (values, stored[f])]
        n, m = sum(a.values()), sum(b.values())
        if f == "WorkHoursPerWeek":
            x, y = np.array(sorted(a.elements())), np.array(sorted(b.elements()))
            grid = np.union1d(x, y)
            distance = np.abs(np.searchsorted(x, grid, "right") / n - np.searchsorted(y, grid, "right") / m).max()
        else:
            distance = sum(abs(a[v] / n - b[v] / m) for v in a.keys() | b.keys()) / 2
        want.append((month, f, len(values), len(values) - n, float(distance)))
    assert rows_of(feature_drift_by_month(spark, d).collect(), 8) == rows_of(want, 8)


def sent_attribute(o, silver):
    names = [f for f, s in FEATURES.items() if s == silver] + [silver]
    for x in map(o.get, names):
        if silver in ("horas_trabalhadas_semana",):
            x = whole(x)
        elif silver in ("horas_sono", "tempo_deslocamento", "nivel_estresse", "satisfacao_trabalho"):
            x = number(x)
        elif silver == "possui_apoio_saude_mental" and not isinstance(x, str):
            x = {0: "0", 1: "1"}.get(number(x))
        elif not isinstance(x, str):
            x = None
        if x is not None:
            return x


def sent_time(o, r):
    text = o.get("submitted_at")
    try:
        return datetime.fromisoformat(text.removesuffix("Z")) if text.endswith("Z") else r["publish_time"]
    except (AttributeError, ValueError):
        return r["publish_time"]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_profile_matches_python(spark, request, folder):
    d = request.getfixturevalue(folder)
    listed = {r["object_key"]: r["modified_at"] for r in table(d, "upload_objects")}
    silver_to_survey = {s: c for c, s in SURVEY_TO_SILVER.items()}
    known = [(r["id_funcionario"], (datetime.min,), [r[a] for a in ATTRIBUTES])
             for r in table(d, "conformed_employees")]
    for r in table(d, "survey_responses"):
        if listed.get(r["source_file"]) is not None:
            known.append((r["EmployeeID"], (listed[r["source_file"]], 0, r["source_file"], r["line_no"]),
                          [r[silver_to_survey[a]] for a in ATTRIBUTES]))
    for r, o in first_deliveries(d):
        known.append((whole(o.get("id_funcionario")), (sent_time(o, r), 1, r["message_id"]),
                      [sent_attribute(o, a) for a in ATTRIBUTES]))
    want = {}
    for employee, at, values in sorted((k for k in known if k[0] is not None), key=lambda k: k[1]):
        row = want.setdefault(employee, [None] * (len(ATTRIBUTES) + 1))
        for i, x in enumerate(values):
            if x is not None and x == x:
                row[i] = x
        row[-1] = at[0] if len(at) > 1 else None
    got = current_employee_profile(spark, d).select("id_funcionario", *ATTRIBUTES, "last_answer_at").collect()
    assert rows_of(got) == rows_of([(k, *v) for k, v in want.items()])


def logged_id(text):
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        try:
            value = ast.literal_eval(text)
        except (TypeError, ValueError, SyntaxError):
            value = None
    return whole(value.get("id_funcionario")) if isinstance(value, dict) else None


def test_erasure_removes_every_mention_and_nothing_else(spark, odd, tmp_path):
    def asked(x):
        return x is not None and x % 50 == 17

    gone = {r["id_pred"] for r in table(odd, "prediction_log")
            if asked(r["id_funcionario"]) or asked(logged_id(r["raw_features"]))}
    about = {"survey_responses": lambda r: asked(r["EmployeeID"]),
             "conformed_employees": lambda r: asked(r["id_funcionario"]),
             "topic_messages": lambda r: asked(whole(r["message_key"])) or asked(
                 whole((parsed(r["payload"]) or {}).get("id_funcionario"))),
             "prediction_log": lambda r: asked(r["id_funcionario"]) or asked(logged_id(r["raw_features"])),
             VERSIONS: lambda r: r["id_pred"] in gone}
    requests = spark.range(20_000_000).where("id % 50 = 17").withColumnRenamed("id", "id_funcionario")
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    counts = {r["table_name"]: tuple(r)[1:] for r in erase(spark, odd, requests, first).collect()}
    assert set(counts) == {*PERSONAL, VERSIONS}
    for name, is_about in about.items():
        rows = table(odd, name)
        kept = [r for r in rows if not is_about(r)]
        assert counts[name] == (len(rows), len(rows) - len(kept), len(kept)) and len(kept) < len(rows)
        left = spark.read.parquet(f"{first}/{name}.parquet")
        assert rows_of(left.collect()) == rows_of([r.values() for r in kept])
    again = erase(spark, first, requests, second).collect()
    assert all(r["rows_removed"] == 0 for r in again)


def test_backtest_matches_newton(spark, sf001, tmp_path):
    """The answers are dealt to exports of four months, so that several models are fitted."""
    listing, survey = table(sf001, "upload_objects")[:4], table(sf001, "survey_responses")
    for i, r in enumerate(listing):
        r["modified_at"] = datetime(2026, 1, 15) + timedelta(days=30 * i)
    for r in survey:
        r["source_file"] = listing[r["line_no"] % 4]["object_key"]
    for name, rows in (("upload_objects", listing), ("survey_responses", survey)):
        schema = pq.read_schema(f"{sf001}/{name}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema), tmp_path / f"{name}.parquet")

    month_of = {r["object_key"]: r["modified_at"].date().replace(day=1) for r in listing}
    lines = {}
    for r in survey:
        key = tuple("nan" if r[c] != r[c] else r[c] for c in SURVEY_COLUMNS)
        month = month_of[r["source_file"]]
        if key not in lines or month < lines[key][0]:
            lines[key] = (month, r)
    lines = list(lines.values())

    def flag(text):
        return 0 if text is None else FLAGS.get(text.strip().lower())

    usable = [(m, r) for m, r in lines if r["WorkHoursPerWeek"] is not None and r["Gender"] is not None
              and number(r["CommuteTime"]) is not None and flag(r["HasMentalHealthSupport"]) is not None
              and r["BurnoutRisk"] in (0, 1)]
    want = []
    for month in sorted({m for m, _ in usable})[1:]:
        median = float(np.median([r["SleepHours"] for m, r in lines if m < month and number(r["SleepHours"]) is not None]))
        train, test = [r for m, r in usable if m < month], [r for m, r in usable if m == month]
        values = [lambda r: band(median if number(r["SleepHours"]) is None else r["SleepHours"]),
                  lambda r: r["Gender"], lambda r: r["CommuteTime"], lambda r: flag(r["HasMentalHealthSupport"])]
        slots = [(f, v) for f in values for v in sorted({f(r) for r in train})]
        hours = np.array([r["WorkHoursPerWeek"] for r in train], float)

        def vectors(rows):
            return np.array([[(r["WorkHoursPerWeek"] - hours.mean()) / hours.std()] + [float(f(r) == v) for f, v in slots]
                             for r in rows])

        w, b = newton(vectors(train), np.array([r["BurnoutRisk"] for r in train], float))
        score, label = vectors(test) @ w + b, np.array([r["BurnoutRisk"] for r in test])
        gap = np.round(score[label == 1][:, None] - score[label == 0][None, :], 9)
        want.append((month, len(train), len(test), float(((gap > 0) + (gap == 0) / 2).mean())))
    got = sorted(tuple(r) for r in backtest_by_month(spark, str(tmp_path)).collect())
    assert [r[:3] for r in got] == [r[:3] for r in want] and len(want) == 3
    assert np.allclose([r[3] for r in got], [r[3] for r in want], atol=1e-5)
