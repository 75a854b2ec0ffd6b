"""Loads of landed files, on files made up for the tests."""

import ast
import json
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from burnwatch.functions.payload import as_integral, payload_json
from burnwatch.functions.scoring import ModelParams
from burnwatch.operators.columns import MisfitError, NullKeyError
from burnwatch.plans import batch, landing, scoring
from burnwatch.session import new_workspace
from burnwatch.sinks.files import write_csv_files
from burnwatch.sinks.tables import Warehouse
from burnwatch.sources.files import scan_csv_by_header
from burnwatch.specs import PREDICTION_DDL

ODD_TEXTS = ["01", "a,b", 'say "hi"', "line\nbreak", "both\r\nends", "lone\rreturn", "  blanks ", "", None,
             "\\N", "\\\\N", "Operações", "'single'", "back\\slash", '"', "NaN", "null", "#x"]


def test_texts_and_names_survive_files(spark):
    root = new_workspace(spark, "names")
    rows = [(f"in/{'b c+d%' if i % 2 else 'é'} 1.csv", i, t) for i, t in enumerate(ODD_TEXTS)]
    write_csv_files(spark.createDataFrame(rows, "file string, n long, t string"), root, "file", ["n"])
    paths = [f"{root}/{name}" for name in {r[0] for r in rows}]
    found = scan_csv_by_header(spark, paths, ["t", "n", "absent"]).withColumn(
        "name", landing.name_below(root, F.col("_file"))).orderBy("name", "_line").collect()
    assert [(r.name, int(r.n), r.t, r.absent) for r in found] == [
        (*r, None) for r in sorted(rows, key=lambda r: (r[0], r[1]))]


def exports(spark, files: dict[str, str]):
    root = new_workspace(spark, "exports")
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "w", newline="") as f:
            f.write(text)
    times = [(name, datetime(2026, 1, 1 + i)) for i, name in enumerate(files)]
    return root, spark.createDataFrame(times, "object_key string, modified_at timestamp_ntz")


def test_exports_with_different_columns_load_together(spark):
    root, listing = exports(spark, {
        "s/1.csv": "Gender,EmployeeID,Age,JobRole\nF,1,30.0,01\nM,2,,x\n",
        "s/2.csv": "EmployeeID,TeamSize,Extra,SleepHours\n2,9,?,1\n3,7,?,NaN\n3,8,?,6.5\n"})
    wh = Warehouse(spark, "test")
    first = landing.load_exports(wh, listing, root)
    assert first["silver"] == {"offered": 5, "inserted": 3}
    silver = {r.id_funcionario: r for r in wh.read(batch.SILVER).collect()}
    assert (silver[1].genero, silver[1].idade, silver[1].cargo, silver[1].tamanho_equipe) == ("F", 30, "01", None)
    assert silver[2].genero == "M" and silver[2].tamanho_equipe is None
    assert silver[3].tamanho_equipe == 7 and silver[3].horas_sono != silver[3].horas_sono
    assert landing.load_exports(wh, listing, root)["silver"]["inserted"] == 0
    assert wh.read(batch.SILVER).count() == 3 == wh.read(batch.GOLD).count()
    assert wh.read(batch.BRONZE).count() == 10


def test_headers_of_many_files_take_few_reads(spark, monkeypatch):
    from pyspark.sql import DataFrameReader
    texts = {f"{i}.csv": f"a,b\n{i},x\n" for i in range(20)} | {
        "swapped.csv": "b,a\nx,20\n", "blank.csv": "\nb,a\nx,21\n", "long.csv": '"c\nd",a,b\n?,22,x\n',
        "long2.csv": '"c\ne",b,a\n?,x,23\n', "empty.csv": ""}
    root, _ = exports(spark, texts)
    reads, csv = [], DataFrameReader.csv
    monkeypatch.setattr(DataFrameReader, "csv", lambda self, path, *a, **k: reads.append(path) or csv(self, path, *a, **k))
    found = scan_csv_by_header(spark, [f"{root}/{name}" for name in texts], ["a", "b"]).collect()
    assert sorted((int(r.a), r.b) for r in found) == [(i, "x") for i in range(24)]
    assert len(reads) < 15


@pytest.mark.parametrize("lines, error", [
    ("4,30\n,31\n", NullKeyError), ("4,thirty\n", MisfitError), ("4,30.5\n", MisfitError),
    ("4,9223372036854775808\n", MisfitError), ("4d,30\n", MisfitError)])
def test_bad_values_reject_a_load(spark, lines, error):
    root, listing = exports(spark, {"a.csv": "EmployeeID,Age\n1,2\n", "b.csv": "EmployeeID,Age\n" + lines.replace("\n,", "\n\\N,")})
    wh = Warehouse(spark, "test")
    with pytest.raises(error):
        landing.load_exports(wh, listing, root)
    assert not wh.exists(batch.SILVER) and not wh.exists(batch.BRONZE)


def test_late_predictions_files_leave_stored_rows_alone(spark):
    root = new_workspace(spark, "files")
    header = "probability,prediction,raw_features,predicted_at\n"
    row = '0.25,0,"{""a"": 1}",2026-01-02 03:04:05.000006\n'
    names = [f"{root}/predictions_{s}.csv" for s in (1_000, 2_000, 3_000)]
    os.makedirs(root)
    for name, n in zip(names, (2, 3, 0)):
        with open(name, "w") as f:
            f.write(header + row * n)
    wh = Warehouse(spark, "test")
    assert landing.load_prediction_files(wh, names[1:]) == 2
    before = landing.stored_predictions(wh).collect()
    assert landing.load_prediction_files(wh, names) == 1 and landing.load_prediction_files(wh, names) == 0
    after = landing.stored_predictions(wh).collect()
    late = [r for r in after if r not in before]
    assert len(before) == 3 and len(late) == 2 and len({r.id_pred for r in after}) == 5
    assert max(r.id_pred for r in late) < min(r.id_pred for r in before)
    assert after[0].predicted_at == datetime(2026, 1, 2, 3, 4, 5, 6) and after[0].raw_features == '{"a": 1}'


LITERALS = [str(d) for d in (
    {"a": None, "b": True, "c": -1.5, "d": 10 ** 18}, {"it's": 'a "b" \\ \' c'}, {"x": "é\n\t\x07\xa0\u2028"},
    {"x": "a: {b}, 'c'"}, {"path": "C:\\new\\x41"}, {}, {"a": "', 'b': '"}, {"a": 1e-7})]


def test_only_integers_become_ids(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    cases = {'"12d"': None, '"7f"': None, '"9007199254740993.0"': 9007199254740993, "12": 12, "12.0": 12,
             "1.5": None, '" 7 "': 7, "1e9": 10 ** 9, '"1e3"': None, "true": None, '""': None, "null": None,
             "9223372036854775807": 2 ** 63 - 1, "9223372036854775808": None, '"-3"': -3}
    found = spark.createDataFrame([(t,) for t in cases], "t string").select(
        "t", as_integral(payload_json(F.col("t"))).alias("n")).collect()
    assert {r.t: r.n for r in found} == cases


def test_retry_scores_only_failed_rows(spark):
    model = ModelParams("m", 1, 0.5, 40.0, 0.0, 7.0, (
        ("WorkHoursPerWeek", None, 0.1), ("SleepHours", "6-8", 1.0), ("Gender", "F", 2.0),
        ("CommuteTime", "30.0", 4.0), ("HasMentalHealthSupport", "1", 8.0)))
    full = {"WorkHoursPerWeek": "40", "SleepHours": None, "Gender": "F", "CommuteTime": 30, "HasMentalHealthSupport": 1}
    texts = [str(full), json.dumps(full), json.dumps(full | {"HasMentalHealthSupport": None}),
             json.dumps(full | {"WorkHoursPerWeek": "40h"}), "{", None]
    rows = [(i, None, None, None, t, None) for i, t in enumerate(texts)] + [(9, 1, 0, 0.9, texts[0], None)]
    found = {r.id_pred: r for r in scoring.retry_failed(spark.createDataFrame(rows, PREDICTION_DDL), model).collect()}
    assert [found[i].prediction for i in range(6)] == [1, 1, None, None, None, None]
    assert abs(found[0].probability - 0.9999998) < 1e-6 and found[0].probability == found[1].probability
    assert (found[9].prediction, found[9].probability) == (0, 0.9) and found[0].raw_features == texts[0]
