"""Edge cases of single steps on rows built in the test."""

from __future__ import annotations

import datetime as dt

from frames import drug_frame, visits_frame
from pyspark.sql import functions as F

from cohortflow.operators.baseline import baseline_cohort, clean_visits
from cohortflow.operators.recode import classify_drugs, event_dates
from cohortflow.operators.therapy import attach_first_stop, first_stop_events, prior_therapy

D = dt.date


def test_clean_visits_drops_nulls_and_copies(spark):
    rows = [
        {"visit_seq": 1, "id": 1, "visitdate": D(2020, 1, 1), "indexn": 1, "index_total": 2},
        {"visit_seq": 5, "id": 1, "visitdate": D(2020, 1, 1), "indexn": 1, "index_total": 2},
        {"visit_seq": 2, "id": 1, "visitdate": D(2020, 1, 1), "indexn": 2, "index_total": 2},
        {"visit_seq": 3, "id": None, "visitdate": D(2020, 1, 1), "indexn": 1, "index_total": 1},
        {"visit_seq": 4, "id": 2, "visitdate": None, "indexn": 1, "index_total": 1},
    ]
    got = sorted(tuple(r) for r in clean_visits(visits_frame(spark, rows)).collect())
    assert got == [(1, D(2020, 1, 1), 1, 2, 1), (1, D(2020, 1, 1), 2, 2, 2)]


def test_zero_cutoff_keeps_same_month_visit(spark):
    visits = visits_frame(spark, [
        {"visit_seq": 1, "id": 1, "visitdate": D(2020, 3, 5), "indexn": 1, "index_total": 1},
    ])
    drug = drug_frame(spark, [
        {"drug_seq": 1, "id": 1, "generic_key": "alpha", "drug_category": 250,
         "init_generic": 1, "generic_start_date": D(2020, 3, 15)},
    ])
    got = baseline_cohort(visits, drug, "alpha", 0).collect()
    assert [r["base_visit"] for r in got] == [D(2020, 3, 5)]


def test_prior_null_key_tie_goes_to_named_drug(spark):
    visits = visits_frame(spark, [
        {"visit_seq": 1, "id": 1, "visitdate": D(2020, 3, 15), "indexn": 1, "index_total": 1},
    ])
    drug = drug_frame(spark, [
        {"drug_seq": 1, "id": 1, "generic_key": None, "drug_category": 250,
         "init_generic": 1, "generic_start_date": D(2019, 1, 1)},
        {"drug_seq": 2, "id": 1, "generic_key": "beta", "drug_category": 250,
         "init_generic": 1, "generic_start_date": D(2019, 1, 1)},
        {"drug_seq": 3, "id": 1, "generic_key": "alpha", "drug_category": 250,
         "init_generic": 1, "generic_start_date": D(2020, 3, 15)},
    ])
    cohort = prior_therapy(baseline_cohort(visits, drug, "alpha"), drug)
    assert [r["base_prev_generic"] for r in cohort.collect()] == ["beta"]


def test_first_stop_null_date_and_null_id_rows(spark):
    rows = spark.createDataFrame(
        [(1, D(2020, 1, 1), 1), (1, D(2020, 6, 1), 2), (1, None, 3), (None, D(2020, 6, 1), 4)],
        "id long, visitdate date, visit_seq long",
    )
    drug = drug_frame(spark, [
        {"drug_seq": 1, "id": 1, "generic_key": "alpha", "drug_category": 250,
         "generic_stop_date": D(2020, 5, 1), "reason_1": 10},
    ])
    out = attach_first_stop(rows, first_stop_events(drug, ["alpha"]))
    got = {r["visit_seq"]: (r["has_stop"], r["cumstop"], r["stop_reason_1"])
           for r in out.collect()}
    assert got == {1: (0, 0, None), 2: (1, 1, 10), 3: (0, 1, 10), 4: (0, 0, None)}


def test_classify_drugs_and_event_dates(spark):
    lookup = spark.createDataFrame([("humira", 250, "tnf"), ("mtx", 100, "conv")],
                                   "drug_name string, drug_category int, drug_class string")
    events = spark.createDataFrame(
        [(" Humira ", "2020-01-05", None, 0), ("mtx", "2020/2/3", 1, None),
         ("unknown", "junk", None, None), (None, "2020-01-05", 0, 0)],
        "drugkey string, drugdate string, st int, stp int",
    )
    out = event_dates(classify_drugs(events, lookup)).orderBy(F.col("drugkey").asc_nulls_last())
    got = [(r["drug_category"], r["drug_start_date"], r["drug_stop_date"]) for r in out.collect()]
    assert got == [
        (250, None, D(2020, 1, 5)),
        (100, D(2020, 2, 3), None),
        (999, None, None),
        (999, D(2020, 1, 5), D(2020, 1, 5)),
    ]
