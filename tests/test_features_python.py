"""One-hot blocks, feature vectors and scoring requests against plain-Python versions built
from the same stored rows."""

import datetime as dt
import json
from collections import defaultdict

import pyarrow.parquet as pq

from burnwatch.plans import scoring, training


def _key(v):
    return (0, v) if isinstance(v, (int, float)) else (1, v)


def test_onehot_and_vectors_match_python(spark, sf001):
    prep = training.prepare_features(spark, sf001).collect()
    blocks = ["SleepHours", "Gender", "CommuteTime", "HasMentalHealthSupport"]
    vocab = {b: sorted({r[b] for r in prep}, key=_key) for b in blocks}
    hours = [r["WorkHoursPerWeek"] for r in prep]
    mean = sum(hours) / len(hours)
    sd = (sum((h - mean) ** 2 for h in hours) / len(hours)) ** 0.5 or 1.0
    want_hot = {r["id_funcionario"]: [int(r[b] == v) for b in blocks for v in vocab[b]] for r in prep}
    got_hot = {r["id_funcionario"]: r["onehot"] for r in training.one_hot_encode(spark, sf001).collect()}
    assert got_hot == want_hot
    got_vec = {r["id_funcionario"]: r["features"] for r in training.assemble_features(spark, sf001).collect()}
    for r in prep:
        v = got_vec[r["id_funcionario"]]
        assert abs(v[0] - (r["WorkHoursPerWeek"] - mean) / sd) < 1e-9
        assert v[1:] == [float(x) for x in want_hot[r["id_funcionario"]]]


def test_score_requests_are_ordered_message_scores(spark, sf001):
    per_msg = {(r["message_id"], r["redelivery_count"]): r
               for r in scoring.score_keep_failures(spark, sf001).collect()}
    rows = pq.read_table(f"{sf001}/topic_messages.parquet").to_pylist()
    want = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["message_id"], r["redelivery_count"])):
        try:
            ok = isinstance(json.loads(r["payload"].decode("utf-8")), dict)
        except (UnicodeDecodeError, ValueError):
            ok = False
        if ok:
            p = per_msg[(r["message_id"], r["redelivery_count"])]["probability"]
            want[(r["topic"], r["publish_time"].date())].append(p)
    got = {(r["topic"], r["day"]): r for r in scoring.score_requests(spark, sf001).collect()}
    assert set(got) == set(want)
    for k, probs in want.items():
        assert got[k]["probabilities"] == probs
        assert got[k]["predictions"] == [None if p is None else int(p >= 0.5) for p in probs]
        assert got[k]["error"] is None
    assert all(isinstance(k[1], dt.date) for k in got)
