"""The stability index of features against a plain computation on made-up rows."""

from __future__ import annotations

import math
import random

from salesflow.plans.analysis import LEAST_SHARE, feature_drift


def plain(old: list, new: list) -> float:
    known = sorted(round(v, 6) for v in old if v is not None)
    edges = {known[math.ceil(k * len(known) / 10) - 1] for k in range(1, 10)} if known else set()
    place = lambda v: None if v is None else sum(e < round(v, 6) for e in edges)
    total = 0.0
    for b in {place(v) for v in old + new}:
        t, s = (max(sum(place(v) == b for v in rows) / len(rows), LEAST_SHARE) for rows in (old, new))
        total += (s - t) * math.log(s / t)
    return total


def test_drift_equals_a_plain_computation(spark):
    pick = random.Random(3)
    old = [(pick.gauss(0, 1), pick.choice([0.0, 0.0, 0.0, 1.0]), None, pick.choice([None, 2.0, 3.0])) for _ in range(203)]
    new = [(pick.gauss(1, 1), pick.choice([0.0, 1.0, 7.0]), 1.0, pick.choice([2.0, 5.0])) for _ in range(97)]
    schema = "a double, b double, c double, d double"
    frames = [spark.createDataFrame(rows, schema) for rows in (old, new)]
    got = {r["feature"]: r for r in feature_drift(*frames, list("abcd")).collect()}
    for k, name in enumerate("abcd"):
        columns = [[r[k] for r in rows] for rows in (old, new)]
        assert math.isclose(got[name]["psi"], plain(*columns), abs_tol=1e-9)
        shares = [sum(v is None for v in c) / len(c) for c in columns]
        assert [got[name]["training_null_share"], got[name]["scoring_null_share"]] == shares
    same = feature_drift(frames[0], frames[0], list("abcd")).collect()
    assert all(r["psi"] == 0 for r in same)
