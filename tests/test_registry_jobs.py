"""Skin-registry cuts, intake, drugs taken at visits, persistence tests and label reports."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from frames import drug_frame, frame, visits_frame
from pyspark.sql import functions as F

from cohortflow.operators.compare import label_conflicts
from cohortflow.operators.labels import label_drug_reasons
from cohortflow.operators.therapy import first_stop, prior_therapy
from cohortflow.plans import analysis_jobs as an
from cohortflow.plans import cohort_jobs as cj
from cohortflow.plans import event_log as ev
from cohortflow.plans.intake_jobs import registry_intake_job
from cohortflow.sources.schemas import DRUG_EVENTS, VALUE_LABELS
from cohortflow.sources.tables import read_table


def day(n: int) -> dt.date:
    return dt.date(2020, 1, 1) + dt.timedelta(n)


def _rows(df):
    return sorted(map(str, df.select(sorted(df.columns)).collect()))


def _write(df, root, name):
    df.write.parquet(f"{root}/{name}.parquet")


def test_skin_registry_cut_ignores_later_deliveries(spark, data_root, tmp_path):
    root, cut = os.path.join(data_root, "sf0.01"), dt.date(2024, 3, 5)
    for name in ("visits", "drug_events", "drug_lookup"):
        table = read_table(spark, root, name)
        _write(table if name == "drug_lookup" else table.where(F.col("cut_date") <= F.lit(cut)), tmp_path, name)
    store = str(tmp_path / "store")
    built = ev.event_log_monthly_cut_build_job(spark, root, store=store)
    alone = ev.event_log_cohort(spark, str(tmp_path)).drop("visit_seq").withColumn("cut_date", F.lit(cut))
    expected = _rows(alone)
    assert expected and _rows(built) == expected
    assert _rows(spark.table("etanovept_base_visit")) == expected
    other = ev.event_log_monthly_cut_build_job(spark, root, as_of="2024-02-01", store=store)
    assert {r[0] for r in other.select("cut_date").distinct().collect()} == {dt.date(2024, 2, 5)}
    assert _rows(ev.event_log_monthly_cut_build_job(spark, root, store=store)) == expected


def test_intake_splits_every_row_and_keeps_cohorts(spark, tmp_path):
    nobody, root, out = None, str(tmp_path / "in"), str(tmp_path / "out")
    cut = {"cut_date": day(0), "loaded_at": dt.datetime(2020, 1, 1)}
    _write(visits_frame(spark, [
        {"visit_seq": 1, "id": 1, "visitdate": day(0), **cut},
        {"visit_seq": 2, "id": nobody, "visitdate": None, **cut},
        {"visit_seq": 3, "id": 1, "visitdate": day(0), **cut}]), root, "visits")
    _write(drug_frame(spark, [
        {"drug_seq": 1, "id": 1, "generic_stop_date": day(3), **cut},
        {"drug_seq": 2, "id": 1, "generic_key": "upadinib", **cut},
        {"drug_seq": 3, "id": nobody, "generic_start_date": day(3), **cut}]), root, "drug_exposures")
    event = {"event_id": 1, "id": 1, "drugdate": "2020-02-30", **cut}
    _write(frame(spark, [event, event, {"event_id": 2, "id": 1, "drugdate": " 2020/2/3", **cut}],
                 DRUG_EVENTS), root, "drug_events")
    got = {(r.source, r.row_id): r.reasons for r in registry_intake_job(spark, root, out).collect()}
    assert got == {("visits", 2): ["no_date", "null_id"], ("drug_exposures", 2): ["no_date"],
                   ("drug_exposures", 3): ["null_id"], ("drug_events", 1): ["no_date"]}
    for name, usable, aside in (("visits", 2, 1), ("drug_exposures", 1, 2), ("drug_events", 1, 2)):
        kept = read_table(spark, f"{out}/usable", name)
        back = read_table(spark, f"{out}/set_aside", name)
        assert (kept.count(), back.count()) == (usable, aside)
        assert _rows(kept.union(back)) == _rows(read_table(spark, root, name))


def test_cohorts_of_usable_rows_equal_those_of_all(spark, data_root, tmp_path):
    root, out = os.path.join(data_root, "sf0.01"), str(tmp_path / "out")
    assert registry_intake_job(spark, root, out).count() > 0
    both = [cj.exposure_cohort(read_table(spark, r, "visits"), read_table(spark, r, "drug_exposures"))
            for r in (root, f"{out}/usable")]
    assert _rows(both[0]) == _rows(both[1])


def test_drugs_in_use_at_visits(spark):
    cohort = spark.createDataFrame(
        [(1, day(0), 1, 3, day(0)), (1, day(10), 2, 3, day(0)), (1, day(20), 3, 3, day(0)), (2, day(5), 1, 1, day(5))],
        "id bigint, visitdate date, indexn int, index_total int, base_visit date")
    drug = drug_frame(spark, [
        {"drug_seq": i, "id": p, "generic_key": k, "generic_start_date": a, "generic_stop_date": b}
        for i, (p, k, a, b) in enumerate([
            (1, " Zeta ", day(0), None), (1, "zeta", day(0), day(20)),     # one course, its stop typed once
            (1, "alpha", day(-5), day(10)), (1, "alpha", day(10), None),       # stopped and restarted on a visit day
            (1, "UPADINIB", day(0), None), (1, None, day(0), None), (1, "late", day(21), None),
            (None, "beta", day(0), None), (3, "beta", day(0), None)])])
    got = {(r.id, r.visitdate): (r.drugs_in_use, r.base_drugs_in_use)
           for r in an.drugs_in_use(cohort, drug, "upadinib").collect()}
    assert got == {(1, day(0)): (["alpha", "zeta"],) * 2, (1, day(10)): (["alpha", "zeta"],) * 2,
                   (1, day(20)): (["alpha"], ["alpha", "zeta"]), (2, day(5)): ([], [])}


def test_log_rank_against_a_plain_loop(spark):
    patients = [(d, (i * 7 + len(d)) % 11, int(i % 3 > 0)) for d, size in (("a", 20), ("bb", 13), ("ccc", 1))
                for i in range(size)]
    times = spark.createDataFrame([(d, t, s, t) for d, t, s in patients],
                                  "druggrp string, days_to_stop int, stopped int, last_fu_days int")
    got = {r.druggrp: r for r in an.log_rank(an.stops_per_day(times, ("druggrp",)), "a", ["bb", "ccc", "none"]).collect()}
    assert set(got) == {"bb", "ccc"}
    for other, row in got.items():
        both = [p for p in patients if p[0] in ("a", other)]
        expected = variance = 0.0
        for t in {p[1] for p in both if p[2]}:
            n, m = (sum(p[1] >= t for p in both if p[0] in who) for who in (("a", other), (other,)))
            d = sum(p[1] == t and p[2] for p in both)
            expected += d * m / n
            variance += d * (m / n) * (1 - m / n) * (n - d) / (n - 1) if n > 1 else 0
        stops = sum(p[2] for p in both if p[0] == other)
        assert (row.n_patients, row.n_stops) == (sum(p[0] == other for p in both), stops)
        assert (row.n_expected, row.variance) == pytest.approx((expected, variance))
        assert row.chi_square == pytest.approx((stops - expected) ** 2 / variance)


@pytest.fixture
def labelled_drug(spark):
    labels = frame(spark, [
        {"var_name": "reason", "var_label": "Reason", "code": 1, "code_label": "no effect"},
        {"var_name": "reason_category", "var_label": "Kind", "code": 2, "code_label": "safety"}], VALUE_LABELS)
    return label_drug_reasons(drug_frame(spark, []), labels)


def test_steps_carry_labels(spark, labelled_drug):
    visits = spark.createDataFrame([], "id bigint, visitdate date, init_date date, base_visit date")
    prior = prior_therapy(visits, labelled_drug).schema
    assert prior["base_prev_reason_2"].metadata == {"label": "Reason", "labels": {"1": "no effect"}}
    stop = first_stop(visits, labelled_drug).schema
    assert stop["stop_reason_3_category"].metadata == {
        "label": "First stop reason 3 category for initiator, from stop visit forward", "labels": {"2": "safety"}}
    assert not first_stop(visits, drug_frame(spark, [])).schema["stop_reason_3"].metadata


def test_label_conflicts(spark, labelled_drug):
    plain = drug_frame(spark, [])
    assert label_conflicts(spark, labelled_drug, labelled_drug).count() == 0
    got = label_conflicts(spark, labelled_drug.select("id", "reason_1"), plain).collect()
    assert sorted(map(tuple, got)) == [("reason_1", "1", "no effect", None), ("reason_1", "description", "Reason", None)]
