from __future__ import annotations

from frames import drug_frame, visits_frame
from worked_example import DRUG_CSV, EXPECTED_CSV, VISITS_CSV, parse_csv

from cohortflow.operators.baseline import baseline_cohort
from cohortflow.operators.followup import DEFAULT_WINDOWS, followup_visits
from cohortflow.operators.therapy import first_stop, first_switch, prior_therapy
from cohortflow.plans.pipelines import initiator_cohort

EXPECTED = parse_csv(EXPECTED_CSV)
COLUMNS = list(EXPECTED[0].keys())


def _rows(df):
    return sorted(
        (tuple(r[c] for c in COLUMNS) for r in df.select(*COLUMNS).collect()),
        key=lambda t: tuple((x is None, x) for x in t),
    )


def _expected():
    return sorted((tuple(r[c] for c in COLUMNS) for r in EXPECTED),
                  key=lambda t: tuple((x is None, x) for x in t))


def test_steps_one_by_one(spark):
    visits = visits_frame(spark, parse_csv(VISITS_CSV))
    drug = drug_frame(spark, parse_csv(DRUG_CSV))
    cohort = baseline_cohort(visits, drug, "alpha", 183)
    cohort = prior_therapy(cohort, drug)
    cohort = first_stop(cohort, drug, ["alpha"])
    cohort = first_switch(cohort, drug)
    cohort = followup_visits(cohort, DEFAULT_WINDOWS)
    assert _rows(cohort) == _expected()


def test_chained_pipeline(spark):
    visits = visits_frame(spark, parse_csv(VISITS_CSV))
    drug = drug_frame(spark, parse_csv(DRUG_CSV))
    cohort = initiator_cohort(visits, drug, "alpha", windows=DEFAULT_WINDOWS)
    assert _rows(cohort) == _expected()


def test_stacked_targets_match_single(spark):
    visits = visits_frame(spark, parse_csv(VISITS_CSV))
    drug = drug_frame(spark, parse_csv(DRUG_CSV))
    stacked = initiator_cohort(visits, drug, ["alpha", "beta"], windows=DEFAULT_WINDOWS)
    alone = initiator_cohort(visits, drug, "alpha", windows=DEFAULT_WINDOWS)
    assert _rows(stacked.where("druggrp = 'alpha'")) == _rows(alone)
    beta = initiator_cohort(visits, drug, "beta", windows=DEFAULT_WINDOWS)
    assert _rows(stacked.where("druggrp = 'beta'")) == _rows(beta)
