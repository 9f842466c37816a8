"""Treatment response and adjusted persistence against plain versions. All rows are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from small_registry import TARGET, write_registry

from cohortflow.operators import response as rs
from cohortflow.plans import outcome_jobs as oj

MEASURES = rs.JOINTS + rs.OTHERS


def _answers(now, base, percent, others, at_least):
    """The responses that are possible for any values of the missing measures."""
    def improved(m):
        if now[m] is None or base[m] is None:
            return (0, 1)
        return (int(base[m] > 0 and 100 * now[m] <= (100 - percent) * base[m]),)
    found = {int(all(x[:2]) and sum(x[2:]) >= at_least)
             for x in itertools.product(*map(improved, (*rs.JOINTS, *others)))}
    return found.pop() if len(found) == 1 else None


def test_response_is_null_only_where_missing_values_decide(spark):
    rng, rows = random.Random(4), []
    for i in range(300):
        for n in (2, 1, 3):
            day = dt.date(2020, 1, 1 if n < 3 else 20)
            rows.append((i, day, dt.date(2020, 1, 1), n, 3, *(rng.choice([None, 0, 10, 20, 40]) if rng.random() < .3
                                                          else rng.choice([10, 20, 50]) // (1 + 2 * (n == 3)) for _ in MEASURES)))
    schema = "id bigint, visitdate date, base_visit date, indexn int, index_total int, " + ", ".join(
        f"{m} int" for m in MEASURES)
    out = rs.acr_response(spark.createDataFrame(rows, schema)).collect()
    assert len(out) == 900
    first = {r[0]: dict(zip(MEASURES, r[5:])) for r in rows if r[3] == 1}
    seen = set()
    for r in out:
        assert {m: r[f"base_{m}"] for m in MEASURES} == first[r.id]
        for p in rs.PERCENTS:
            assert r[f"acr{p}"] == _answers(r.asDict(), first[r.id], p, rs.OTHERS, 3)
            assert r[f"macr{p}"] == _answers(r.asDict(), first[r.id], p, rs.OTHERS[:-1], 2)
        seen.add(r.acr20)
    assert seen == {0, 1, None}


def test_logistic_fit_has_no_slope_left(spark):
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.integers(0, 300, 400), rng.integers(0, 2, 400)]).astype(float)
    y = rng.random(400) < 1 / (1 + np.exp(2 - x[:, 0] / 100 - x[:, 1]))
    rows = spark.createDataFrame([(*map(float, a), bool(b)) for a, b in zip(x, y)], "a double, b double, y boolean")
    start, slopes = oj.logistic(rows, F.col("y"), ("a", "b"))
    rest = 1 / (1 + np.exp(-start - x @ slopes)) - y
    assert abs(rest.sum()) < 1e-6
    assert np.abs(rest @ x + slopes).max() < 1e-5
    alone = oj.logistic(rows.where("y").withColumn("b", F.lit(1.0)).union(rows.where("NOT y").withColumn("b", F.lit(0.0))),
                        F.col("y"), ("a", "b"))
    assert all(map(math.isfinite, (alone[0], *alone[1])))


def test_weighted_persistence_against_a_loop(spark):
    rng = random.Random(6)
    rows = [(d, rng.randint(0, 9), rng.random() < .5, rng.random()) for d in ("a", "b") for _ in range(30)]
    rows += [("a", 12, True, .5), ("a", 12, True, .3)]
    got = {(r.druggrp, r.day): tuple(r)[2:] for r in oj.weighted_persistence(
        spark.createDataFrame(rows, "druggrp string, day int, event boolean, weight double")).collect()}
    expected = {}
    for drug in ("a", "b"):
        survival = 1.0
        for day in sorted({r[1] for r in rows if r[0] == drug and r[2]}):
            at_risk = sum(r[3] for r in rows if r[0] == drug and r[1] >= day)
            events = sum(r[3] for r in rows if r[0] == drug and r[1] == day and r[2])
            survival *= 1 - events / at_risk
            expected[drug, day] = (at_risk, events, survival if survival >= 1e-9 else 0.0)
    assert got.keys() == expected.keys() and got["a", 12][2] == 0
    assert all(got[k] == pytest.approx(expected[k]) for k in got)


def test_histories_and_balance_are_stored(spark, tmp_path):
    root, out = write_registry(spark, str(tmp_path / "in")), str(tmp_path / "out")
    result = oj.adjusted_persistence_job(spark, root, TARGET, "gamma", out=out)
    assert {r.druggrp for r in result.collect()} == {TARGET}
    patients = {(r.druggrp, r.id): r for r in spark.read.parquet(f"{out}/patients").collect()}
    assert set(patients) == {*((TARGET, i) for i in (1, 2, 3, 4, 6, 7)), ("gamma", 1), ("gamma", 7)}
    six = patients[TARGET, 6]
    assert [six[c] for c in oj.HISTORY] == [5, 1, 1, 0, 1] and (six.day, six.event) == (0, True)
    for (drug, _), r in patients.items():
        assert r.weight == pytest.approx(1 - r.probability if drug == TARGET else r.probability)
    assert spark.read.parquet(f"{out}/balance").count() == 2 * len(oj.HISTORY)
    assert oj.adjusted_persistence_job(spark, root, TARGET, "nobody", out=out).count() == 0
