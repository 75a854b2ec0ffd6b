"""Scoring requests, tolerant JSON lines, JSON-lines writing and default columns, on rows
built here."""

import json
import math

from pyspark.sql import functions as F

from burnwatch.functions.scoring import ModelParams
from burnwatch.operators.columns import default_missing
from burnwatch.plans.scoring import MISSING_INSTANCES, answer_requests
from burnwatch.sinks.files import write_jsonl
from burnwatch.sources.files import scan_jsonl_tolerant

PARAMS = ModelParams("m", 1, -0.5, 40.0, 5.0, 7.0, (
    ("WorkHoursPerWeek", None, 0.2), ("SleepHours", "<6", 0.3), ("Gender", "F", -0.2),
    ("CommuteTime", "Curto", 0.7), ("HasMentalHealthSupport", "1", 0.4)))


def _p(z):
    return 1 / (1 + math.exp(-z))


def test_answer_requests(spark):
    # Made-up request bodies: two instances, an empty list, no list, and text that is not JSON.
    bodies = [
        (1, json.dumps({"instances": [
            {"WorkHoursPerWeek": 45, "SleepHours": "<6", "Gender": "F", "CommuteTime": "Curto",
             "HasMentalHealthSupport": 1},
            {"WorkHoursPerWeek": None, "SleepHours": "6-8"}]})),
        (2, json.dumps({"instances": []})),
        (3, "{}"),
        (4, "not json"),
    ]
    df = spark.createDataFrame(bodies, "request_id long, body string")
    got = {r["request_id"]: r for r in answer_requests(df, PARAMS).collect()}
    r1 = got[1]
    assert r1["predictions"] == [1, None] and r1["error"] is None
    assert abs(r1["probabilities"][0] - _p(-0.5 + 0.2 + 0.3 - 0.2 + 0.7 + 0.4)) < 1e-12
    assert r1["probabilities"][1] is None
    assert got[2]["predictions"] == [] and got[2]["error"] is None
    for k in (3, 4):
        assert got[k]["predictions"] is None and got[k]["error"] == MISSING_INSTANCES


def test_jsonl_round_trip_keeps_bad_lines(spark, tmp_path):
    # Made-up lines: objects, a scalar, a broken line and an empty line.
    lines = ['{"a": 1, "b": "ção"}', "7", "{broken", "", '{"a": null}']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    path = str(tmp_path / "jsonl")
    write_jsonl(df, path)
    back = scan_jsonl_tolerant(spark, path)
    rows = back.collect()
    assert sorted(r["line"] for r in rows) == sorted(lines)
    bad = {r["line"] for r in rows if r["value"] is None}
    assert bad == {"{broken", ""}


def test_default_missing_adds_only_absent(spark):
    df = spark.createDataFrame([(1, None)], "a long, b string")
    out = default_missing(df, {"b": F.lit("x"), "c": F.lit(None).cast("bigint")})
    assert out.columns == ["a", "b", "c"]
    assert tuple(out.first()) == (1, None, None)
