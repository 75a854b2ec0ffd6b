"""Message decoding, scoring and snapshots against a plain-Python reading of every stored
payload (json module semantics), on the sf0.01 and odd tables."""

import json
import math
from collections import Counter

import pyarrow.parquet as pq
import pytest

from burnwatch.plans import common, scoring


def _num(x):
    if isinstance(x, bool):
        return None
    if isinstance(x, (int, float)):
        return float(x)
    if isinstance(x, str):
        try:
            return float(x.strip())
        except ValueError:
            return None
    return None


def _pick(o, a, b):
    v = o.get(a)
    return v if v is not None else o.get(b)


def _flag(x):
    if x is None:
        return 0
    if isinstance(x, (int, float)) and not isinstance(x, bool):
        return 1 if x == 1 else 0 if x == 0 else None
    s = str(x).strip().lower()
    return 1 if s in ("sim", "yes", "1") else 0 if s in ("não", "nao", "no", "0") else None


def _id(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return int(v) if v.is_integer() else None
    if isinstance(v, str):
        try:
            f = float(v.strip())
        except ValueError:
            return None
        return int(f) if f.is_integer() else None
    return None


def _objects(data_dir):
    out = []
    for r in pq.read_table(f"{data_dir}/topic_messages.parquet").to_pylist():
        try:
            o = json.loads(r["payload"].decode("utf-8"))
        except (UnicodeDecodeError, ValueError):
            o = None
        out.append((r, o if isinstance(o, dict) else None))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_decode_matches_python(spark, request, folder):
    d = request.getfixturevalue(folder)
    want = Counter()
    for r, o in _objects(d):
        key = (r["message_id"], r["redelivery_count"])
        if o is None:
            want[key + (False, None, None, None)] += 1
        else:
            want[key + (True, _id(o.get("id_funcionario")),
                        _num(_pick(o, "WorkHoursPerWeek", "horas_trabalhadas_semana")),
                        _flag(_pick(o, "HasMentalHealthSupport", "possui_apoio_saude_mental")))] += 1
    got = Counter((r["message_id"], r["redelivery_count"], r["valid"], r["id_funcionario"], r["hours"],
                   r["support"]) for r in scoring.decode_messages_tolerant(spark, d).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_scores_and_snapshots_match_python(spark, request, folder):
    d = request.getfixturevalue(folder)
    reg = [r for r in common.registry(spark, d).collect() if r["model_name"] == "burnout_model"]
    m = max(reg, key=lambda r: r["version"])
    w = {}
    for x in m["weights"]:
        w[(x["feature"], x["level"])] = w.get((x["feature"], x["level"]), 0.0) + x["weight"]
    sd = m["hours_sd"] or 1.0

    def prob(o):
        h = _num(_pick(o, "WorkHoursPerWeek", "horas_trabalhadas_semana"))
        f = _flag(_pick(o, "HasMentalHealthSupport", "possui_apoio_saude_mental"))
        if h is None or f is None:
            return None
        s = _pick(o, "SleepHours", "horas_sono")
        sn = _num(s)
        if sn is not None and not math.isnan(sn):
            band = "<6" if sn <= 6 else "6-8" if sn <= 8 else ">8"
        elif s is not None:
            band = str(s)
        else:
            x = m["sleep_median"]
            band = "<6" if x <= 6 else "6-8" if x <= 8 else ">8"
        g = _pick(o, "Gender", "genero")
        c = _pick(o, "CommuteTime", "tempo_deslocamento")
        cn = _num(c)
        cw = 0.0
        for (feat, lvl), wt in w.items():
            if feat != "CommuteTime":
                continue
            if cn is not None:
                try:
                    if float(lvl) == cn:
                        cw += wt
                except ValueError:
                    pass
            elif c is not None and lvl == str(c):
                cw += wt
        z = (m["intercept"] + w.get(("WorkHoursPerWeek", None), 0.0) * (h - m["hours_mean"]) / sd
             + w.get(("SleepHours", band), 0.0) + w.get(("Gender", g if isinstance(g, str) else None), 0.0)
             + cw + w.get(("HasMentalHealthSupport", str(f)), 0.0))
        return 1 / (1 + math.exp(-z))

    want = Counter()
    snaps = Counter()
    for r, o in _objects(d):
        p = None if o is None else prob(o)
        want[(r["message_id"], r["redelivery_count"], None if p is None else round(p, 12))] += 1
        if o is not None:
            snap = {"id_funcionario": o.get("id_funcionario"),
                    "WorkHoursPerWeek": _pick(o, "WorkHoursPerWeek", "horas_trabalhadas_semana"),
                    "SleepHours": _pick(o, "SleepHours", "horas_sono"),
                    "Gender": _pick(o, "Gender", "genero"),
                    "CommuteTime": _pick(o, "CommuteTime", "tempo_deslocamento"),
                    "HasMentalHealthSupport": _flag(_pick(o, "HasMentalHealthSupport",
                                                          "possui_apoio_saude_mental"))}
            snaps[(r["message_id"], r["redelivery_count"], json.dumps(snap, sort_keys=True))] += 1
    got = Counter((r["message_id"], r["redelivery_count"],
                   None if r["probability"] is None else round(r["probability"], 12))
                  for r in scoring.score_keep_failures(spark, d).collect())
    assert got == want

    def canon(text):
        v = json.loads(text)
        return json.dumps({k: (float(x) if isinstance(x, (int, float)) and not isinstance(x, bool)
                               and k not in ("HasMentalHealthSupport", "id_funcionario") else x)
                           for k, x in v.items()}, sort_keys=True)
    got_s = Counter((r["message_id"], r["redelivery_count"], canon(r["snapshot"]))
                    for r in scoring.row_snapshot_json(spark, d).collect())
    want_s = Counter((a, b, canon(s)) for (a, b, s), n in snaps.items() for _ in range(n))
    assert got_s == want_s
