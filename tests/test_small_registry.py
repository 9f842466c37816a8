"""Whole jobs on a few hand-made patients, with the rows that the rules call for."""

from __future__ import annotations

import pytest
from small_registry import TARGET, day, write_registry
from worked_example import EXPECTED_CSV, parse_csv

from cohortflow.operators.compare import compare_schemas, with_subject_id
from cohortflow.plans import analysis_jobs as an
from cohortflow.plans import cohort_jobs as cj
from cohortflow.plans import event_log as ev
from cohortflow.plans import outcome_jobs as oj
from cohortflow.plans import qc_jobs as qc
from cohortflow.plans import steps as st

COHORT = parse_csv(EXPECTED_CSV.replace("alpha", TARGET))


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_registry(spark, str(tmp_path_factory.mktemp("registry")))


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def _same(df, columns, expected):
    got = [tuple(float(round(x, 9)) if isinstance(x, float) else x for x in r)
           for r in df.select(*columns.split()).collect()]
    assert _sorted(got) == _sorted(expected)


STEPS = {
    "event_to_visit": ("id stop_date visit_date n_same_day", [
        (1, day("2020-07-01"), day("2020-07-20"), 1), (3, day("2020-11-15"), None, 0),
        (6, day("2018-06-01"), day("2020-01-15"), 1), (7, day("2020-06-01"), day("2020-06-01"), 2)]),
    # A restart under another spelling is no switch; of two drugs started on one day the first by name counts.
    "next_different_drug": ("id stop_date switchname switch_start_date", [
        (1, day("2020-07-01"), "gamma", day("2020-08-15")), (6, day("2018-06-01"), "beta", day("2020-01-15")),
        (7, day("2020-06-01"), "beta", day("2020-06-01"))]),
    "followup_candidates": ("id fu_days fu_grp", [
        *((i, d, 6) for i, days in ((1, (138, 187, 230)), (2, (178, 188)), (3, (106, 184, 245)), (6, (107, 183)),
                                    (7, (138, 138, 183))) for d in days),
        (1, 361, 12), (4, 547, 18), (4, 730, 24)]),
    "followup_pick": ("id fu_grp indexn fu_days n_candidates stop_days", [
        (1, 6, 4, 187, 3, 168), (1, 12, 6, 361, 1, 168), (2, 6, 4, 188, 2, None), (3, 6, 4, 184, 3, None),
        (4, 18, 2, 547, 1, None), (4, 24, 3, 730, 1, None), (6, 6, 2, 107, 2, -593), (7, 6, 2, 138, 3, 138)]),
    "ever_flag": ("visit_seq ever_initiated", [
        (n, int(n not in {1, 7, 11, 16, 19, 28, 29, 31, 32})) for n in range(1, 33)]),
    "first_stop_any_drug": ("id indexn has_stop cumstop first_stop_date stop_reason_1 stop_reason_2", [
        *((1, n, int(n == 2), 1, day("2019-11-01"), None, 2) for n in (2, 3, 4, 5, 6)),
        *((i, n, 0, 0, None, None, None) for i, some in ((2, (2, 3, 4)), (3, (2, 3, 4, 5)), (4, (1, 2, 3)))
          for n in some),
        *((6, n, int(n == 1), 1, day("2018-06-01"), 7, None) for n in (1, 2, 3)), (7, 1, 0, 0, None, None, None),
        *((7, n, int(n < 4), 1, day("2020-06-01"), None, None) for n in (2, 3, 4))]),
}


@pytest.mark.parametrize("name", STEPS)
def test_steps(spark, root, name):
    _same(getattr(st, f"{name}_job")(spark, root), *STEPS[name])


JOBS = {
    "switch_matrix": (an, "druggrp switchname n_patients", [(TARGET, "gamma", 1), (TARGET, "beta", 2)]),
    "prior_therapy_counts": (an, "base_prev_generic n_patients n_same_drug", [("beta", 2, 0), (None, 3, 0), (TARGET, 1, 1)]),
    "stop_reason_summary": (an, "stop_reason_1_category stop_reason_1 category_name n_patients", [
        (2, 3, "safety", 1), (2, 7, "safety", 1), (None, None, None, 1)]),
    "followup_completeness": (an, "fu_grp n_cohort n_with_visit n_on_drug n_switched share_with_visit", [
        (6, 6, 5, 2, 2, 0.833333333), (12, 6, 1, 0, 1, 0.166666667), (18, 6, 1, 1, 0, 0.166666667),
        (24, 6, 1, 1, 0, 0.166666667)]),
    "time_to_first_stop": (an, "id stopped days_to_stop days_to_stop_visit last_fu_days", [
        (1, 1, 168, 187, 361), (2, 0, None, None, 188), (3, 0, None, None, 245), (4, 0, None, None, 730),
        (6, 1, -593, 0, 183), (7, 1, 138, 138, 183)]),
    "time_to_first_switch": (an, "id switched switchname days_to_switch days_stop_to_switch", [
        (1, 1, "gamma", 213, 45), (6, 1, "beta", 0, 593), (7, 1, "beta", 138, 0),
        *((i, 0, None, None, None) for i in (2, 3, 4))]),
    "new_users_by_month": (an, "key_std month n_new_users", [
        (k, day(f"{m}-01"), n) for k, m, n in [
            (TARGET, "2020-01", 3), (TARGET, "2020-03", 2), (TARGET, "2020-07", 2), ("beta", "2019-03", 1),
            ("beta", "2019-06", 1), ("beta", "2020-01", 2), ("beta", "2020-06", 1), ("gamma", "2019-06", 1),
            ("gamma", "2020-06", 1), ("gamma", "2020-08", 1), ("conv", "2019-12", 1)]]),
    "cutoff_sensitivity": (an, "cutoff_days n_patients n_rows n_tier_1 n_tier_2 n_tier_3", [
        *((c, 5, 19, 3, 2, 0) for c in (0, 30, 91)), (183, 6, 22, 3, 2, 1), (365, 7, 24, 3, 2, 2)]),
    "followup_wide": (an, "id visit_6 visit_12 visit_18 visit_24 on_drug_6 on_drug_12 on_drug_18 on_drug_24", [
        (1, day("2020-07-20"), day("2021-01-10"), None, None, 0, 0, None, None),
        (2, day("2020-09-19"), *[None] * 3, 1, *[None] * 3), (3, day("2020-09-01"), *[None] * 3, 1, *[None] * 3),
        (4, None, None, day("2021-12-31"), day("2022-07-02"), None, None, 1, 1),
        (6, day("2020-05-01"), *[None] * 3, 0, *[None] * 3), (7, day("2020-06-01"), *[None] * 3, 0, *[None] * 3)]),
    "persistence_curve": (an, "day n_at_risk n_events n_censored survival", [
        (0, 6, 1, 0, 0.833333333), (138, 5, 1, 0, 0.666666667), (168, 4, 1, 0, 0.5)]),
    "stop_time_quantiles_approx": (an, "druggrp q days n_stopped", [
        (TARGET, 0.5, 138, 3), (TARGET, 0.75, 168, 3), (TARGET, 0.9, 168, 3)]),
    "patients_per_drug_approx": (an, "key_std n_patients_est n_rows", [
        (TARGET, 7.0, 27), ("beta", 5.0, 14), ("gamma", 3.0, 6), ("conv", 2.0, 3)]),
    "stop_reason_incidence": (oj, "day cause n_events incidence", [
        (d, c, int(c == now), share) for d, now, shares in (
            (0, "safety", (0.0, 0.166666667, 0.0, 0.0)), (138, "unknown", (0.0, 0.166666667, 0.0, 0.166666667)),
            (168, "safety", (0.0, 0.333333333, 0.0, 0.166666667)))
        for c, share in zip(oj.CAUSES, shares)]),
    "cohort_profile": (qc, "metric n", [
        ("initiating", 7), ("cohort", 6), ("cohort_rows", 22), ("tier_1", 3), ("tier_2", 2), ("tier_3", 1),
        ("with_prior_key", 3), ("stop_mapped", 3), ("stop_hidden", 1), ("stop_before_init", 1), ("switch_mapped", 3),
        ("fu_6", 5), ("fu_12", 1), ("fu_18", 1), ("fu_24", 1)]),
    "visit_quality_report": (qc, "check n", [
        ("rows", 32), ("null_id", 1), ("null_visitdate", 1), ("repeated_copy", 1), ("same_day_groups", 1),
        ("index_beyond_total", 1), ("delivered_before_visit", 0)]),
    "drug_row_quality_report": (qc, "check n", [
        ("rows", 23), ("null_id", 1), ("null_key", 1), ("null_start", 1), ("stop_before_start", 1),
        ("unknown_name", 2), ("null_category", 1), ("odd_reason_code", 1), ("category_disagrees", 1)]),
    "unmatched_drug_names": (ev, "source key_std n_rows n_patients", [
        ("drug_exposures", "conv", 2, 2), ("drug_events", "conv", 1, 1)]),
    "reason_crosstab": (ev, "reason1 reason1_3cat n", [
        (None, None, 20), (3, 2, 1), (4, 9, 1), (5, 9, 1), (7, 2, 1), (10, 1, 2), (13, 1, 1), (14, 1, 1)]),
}


@pytest.mark.parametrize("name", JOBS)
def test_jobs(spark, root, name):
    module, columns, expected = JOBS[name]
    _same(getattr(module, f"{name}_job")(spark, root), columns, expected)


def test_snapshot_holds_what_was_delivered_by_the_cut(spark, root):
    _same(cj.snapshot_scan_job(spark, root, as_of="2020-03-15"), "visit_seq",
          [(n,) for n in (1, 2, 11, 16, 19, 21, 24, 28, 29, 30, 31, 32)])


def test_late_deliveries(spark, root):
    report = qc.late_arrival_report_job(spark, root).where("cut_date IN ('2020-03-01', '2020-11-01')")
    _same(report, "cut_date n_rows n_late n_null_date registries", [
        (day("2020-03-01"), 5, 1, 1, ["PSO", "RA"]), (day("2020-11-01"), 1, 0, 0, ["RA"])])


def test_late_visit_changes_the_earlier_choice(spark, root):
    changes = cj.cut_to_cut_changes_job(spark, root, "2020-10-01", "2020-11-01")
    _same(changes, "id visitdate change changed_columns", [
        (2, day("2020-09-09"), "changed", ["fu_grp"]), (2, day("2020-09-19"), "added", [])])


def _event_log_rows():
    """The same cohort, but the prior drug's stop is an episode of its own, with its own reasons."""
    return [{**r, "base_prev_reason_1": None} if r["id"] == 1 else r for r in COHORT]


def test_event_log_chain(spark, root, tmp_path):
    columns = list(COHORT[0])
    cohort = ev.event_log_initiator_cohort_job(spark, root, TARGET, out=str(tmp_path / "out"))
    _same(cohort, " ".join(columns), [tuple(r.values()) for r in _event_log_rows()])
    for job, last in ((ev.event_log_baseline_cohort_job, "base_visit"),
                      (ev.event_log_prior_therapy_job, "base_prev_reason_2"),
                      (ev.event_log_first_stop_job, "stop_reason_1")):
        some = columns[:columns.index(last) + 1]
        _same(job(spark, root, TARGET), " ".join(some), [tuple(r[c] for c in some) for r in _event_log_rows()])


def test_recoded_events(spark, root, tmp_path):
    recoded = ev.event_log_recode_job(spark, root, out=str(tmp_path / "out")).where("event_id IN (10, 30, 41)")
    first = (10, 380, 1, 2, "effectiveness", day("2019-03-01"), day("2019-03-01"), None)
    _same(recoded, "event_id drug_category reason1_3cat reason2_3cat reason1_3cat_f drug_date drug_start_date "
          "drug_stop_date", [first, first, (30, 999, None, None, None, day("2019-12-01"), day("2019-12-01"), None),
                             (41, 250, 2, None, "safety", day("2020-07-01"), None, day("2020-07-01"))])


def test_broken_laws_are_listed(spark, root):
    cohort = cj.exposure_cohort(*(cj.read_table(spark, root, n) for n in ("visits", "drug_exposures")))
    assert qc.cohort_law_violations(cohort).count() == 0
    broken = cohort.selectExpr(*[c for c in cohort.columns if c not in ("cumstop", "fu_grp", "base_visit")],
                               "IF(id = 1 AND indexn = 6, 0, cumstop) AS cumstop",
                               "IF(id = 2 AND indexn = 3, 6, fu_grp) AS fu_grp",
                               "IF(id = 3 AND indexn = 2, DATE'2020-04-01', base_visit) AS base_visit")
    _same(qc.cohort_law_violations(broken), "id indexn law", [
        (1, 6, "flag_falls"), (1, 6, "switch_without_stop"), (1, 6, "masked_shown"), (2, 3, "two_picks"),
        (2, 4, "two_picks"), (3, 2, "before_baseline")])


def test_schema_report_and_subject_ids(spark):
    master = spark.createDataFrame([], "id bigint, a int, b string, c date, only_new int")
    using = spark.createDataFrame([(5, 1.0, 2, None, "x")], "subject_number bigint, a double, b int, c date, old string")
    named = with_subject_id(using)
    assert named.columns == ["id", *using.columns] and named.first().id == 5
    assert with_subject_id(named) is named
    _same(compare_schemas(spark, master, named), "column_name master_type using_type conflict", [
        ("id", "bigint", "bigint", None), ("a", "int", "double", "width"), ("b", "string", "int", "kind"),
        ("c", "date", "date", None), ("only_new", "int", None, "missing_in_using"),
        ("subject_number", None, "bigint", "missing_in_master"), ("old", None, "string", "missing_in_master")])
