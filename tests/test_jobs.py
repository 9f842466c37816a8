"""Jobs over the smallest registry tables: stores, labels, comparisons and plans."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cohortflow.operators.compare import compare_keys, compare_values
from cohortflow.plans import cohort_jobs as cj
from cohortflow.plans import qc_jobs as qc
from cohortflow.plans.pipelines import initiator_cohort
from cohortflow.sources.tables import read_table


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.001")


def _canon(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x))
                                                                      for x in t))


def test_labels_survive_round_trip(spark, root, tmp_path):
    back = cj.labelled_roundtrip_job(spark, root, out=str(tmp_path / "labelled"))
    meta = back.schema["stop_reason_2_category"].metadata
    assert meta["label"] == "First stop reason 2 category for initiator, from stop visit forward"
    assert meta["labels"]["1"] == "effectiveness"
    assert back.schema["base_prev_reason_1"].metadata["label"] == "Reason for stopping or changing"
    assert back.count() == cj.exposure_cohort(read_table(spark, root, "visits"),
                                              read_table(spark, root, "drug_exposures")).count()


def test_incremental_refresh_equals_monthly_build(spark, root, tmp_path):
    store = str(tmp_path / "monthly")
    cj.monthly_cut_cohort_build_job(spark, root, as_of="2024-02-15", store=store)
    refreshed = cj.incremental_cohort_refresh_job(spark, root, store=store)
    rebuilt = cj.monthly_cut_cohort_build_job(spark, root, as_of="2024-03-15",
                                              store=str(tmp_path / "fresh"))
    assert _canon(refreshed) == _canon(rebuilt)
    again = cj.incremental_cohort_refresh_job(spark, root, store=store)
    assert _canon(again) == _canon(rebuilt)


def test_backfill_resumes_without_doubling(spark, root, tmp_path):
    store = str(tmp_path / "history")
    first = cj.cohort_history_backfill_job(spark, root, store=store, cuts_per_job=40)
    second = cj.cohort_history_backfill_job(spark, root, store=store, cuts_per_job=40)
    assert first.count() == second.count()
    visits = read_table(spark, root, "visits")
    drug = read_table(spark, root, "drug_exposures")
    import datetime as dt
    cut = dt.date(2023, 6, 1)
    assert _canon(first.where(F.col("cut_date") == F.lit(cut))) == _canon(
        cj.cut_cohort(visits, drug, cut))


def test_compare_finds_planted_differences(spark, root):
    visits = read_table(spark, root, "visits")
    drug = read_table(spark, root, "drug_exposures")
    master = cj.exposure_cohort(visits, drug)
    key = F.xxhash64("id", "visitdate") % 7 == 0
    planted = master.withColumn("cumstop", F.when(key, 1 - F.col("cumstop"))
                                .otherwise(F.col("cumstop")))
    expected = master.join(planted.select("id", "visitdate", "indexn", "index_total",
                                          F.col("cumstop").alias("p")),
                           ["id", "visitdate", "indexn", "index_total"])
    unique = master.groupBy("id", "druggrp", "visitdate").count().where("count = 1")
    n_diff = expected.join(unique, ["id", "druggrp", "visitdate"]).where(
        F.col("cumstop") != F.col("p")).count()
    rows = {r["column_name"]: r for r in compare_values(spark, master, planted).collect()}
    assert rows["cumstop"]["n_differ"] == n_diff
    assert rows["has_stop"]["n_differ"] == 0
    keys = {r["side"]: r for r in compare_keys(master, planted).collect()}
    assert keys["master"]["n_only_here"] == 0 and keys["using"]["n_only_here"] == 0


def test_cohort_keeps_its_laws(spark, root):
    visits = read_table(spark, root, "visits")
    drug = read_table(spark, root, "drug_exposures")
    assert qc.cohort_law_violations(cj.exposure_cohort(visits, drug)).count() == 0


def test_chain_plan_is_distributed(spark, root):
    visits = read_table(spark, root, "visits")
    drug = read_table(spark, root, "drug_exposures")
    plan = initiator_cohort(visits, drug, "upadinib")._jdf.queryExecution().executedPlan()
    text = plan.toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoop"):
        assert bad not in text
    assert "SinglePartition" not in text
    scan = [line for line in text.splitlines() if "FileScan parquet" in line and "visits" in line]
    assert scan and all("comment" not in line for line in text.splitlines()
                        if "FileScan" in line)


def test_results_do_not_depend_on_partitioning(spark, root):
    visits = read_table(spark, root, "visits")
    drug = read_table(spark, root, "drug_exposures")
    a = cj.exposure_cohort(visits, drug)
    b = cj.exposure_cohort(visits.repartition(3, "visitdate"), drug.repartition(5))
    assert _canon(a) == _canon(b)
