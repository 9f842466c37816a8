"""Stored results belong to their inputs, are replaced as a whole, and hold no rows of unknown patients."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cohortflow.functions.dates import parse_date
from cohortflow.plans import cohort_jobs as cj
from cohortflow.plans import sequence_jobs as sq
from cohortflow.sources.sinks import write_table
from cohortflow.sources.tables import read_table


def _rows(df):
    return sorted(map(str, df.select(sorted(df.columns)).collect()))


def test_refresh_of_two_inputs_in_one_session(spark, data_root, tmp_path):
    for sf in ("sf0.001", "sf0.01"):
        root = os.path.join(data_root, sf)
        refreshed = _rows(cj.incremental_cohort_refresh_job(spark, root))
        built = cj.monthly_cut_cohort_build_job(spark, root, as_of="2024-03-15", store=str(tmp_path / sf))
        assert refreshed == _rows(built)


def test_refresh_from_a_cut_without_a_cohort(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.001")
    got = cj.incremental_cohort_refresh_job(spark, root, from_cut="2014-12-01", to_cut="2024-03-01",
                                            store=str(tmp_path / "a"))
    built = cj.monthly_cut_cohort_build_job(spark, root, as_of="2024-03-15", store=str(tmp_path / "b"))
    assert _rows(got) == _rows(built)


def test_empty_rebuild_leaves_no_old_rows(spark, data_root, tmp_path):
    root, store, cut = os.path.join(data_root, "sf0.001"), str(tmp_path / "s"), dt.date(2024, 3, 1)
    cj.monthly_cut_cohort_build_job(spark, root, store=store)
    assert cj.stored_cut(spark, store, cut, cj.TARGET).count() > 0
    empty = cj.cut_cohort(read_table(spark, root, "visits").limit(0), read_table(spark, root, "drug_exposures"), cut)
    cj.write_cut(empty, store, cut, cj.TARGET)
    assert cj.stored_cut(spark, store, cut, cj.TARGET).count() == 0
    assert cj.stored_cut(spark, store, dt.date(2020, 1, 1), cj.TARGET) is None


def test_cuts_side_by_side_ignore_rows_without_a_patient(spark, data_root):
    root, cuts = os.path.join(data_root, "sf0.001"), [dt.date(2026, 11, 1), dt.date(2026, 12, 1)]
    visits, drug = read_table(spark, root, "visits"), read_table(spark, root, "drug_exposures")
    some = cj.exposure_cohort(visits, drug).select("id").first()["id"]
    nobody = F.lit(None).cast("bigint")
    visits = visits.union(visits.where(F.col("id") == some).withColumn("id", nobody))
    drug = drug.union(drug.where(F.col("id") == some).withColumn("id", nobody))
    both = cj.cohorts_for_cuts(visits, drug, cuts).cache()
    for cut in cuts:
        assert _rows(both.where(F.col("cut_date") == F.lit(cut))) == _rows(cj.cut_cohort(visits, drug, cut))


def test_patients_are_repeated_only_for_cuts_with_new_rows(spark):
    day = dt.date(2024, 1, 1)
    tables = [spark.createDataFrame(rows, "id bigint, cut_date date") for rows in (
        [(1, day), (2, day), (None, day)], [(1, day), (2, dt.date(2024, 6, 5)), (2, dt.date(2025, 1, 2))])]
    first, second = cj.rows_per_cut(tables, cj.month_starts(day, dt.date(2024, 12, 1)))
    july = (dt.date(2024, 7, 1), dt.date(2024, 12, 1), 2)
    assert sorted(tuple(r.id) for r in first.collect()) == [
        (day, dt.date(2024, 6, 1), 2), (day, dt.date(2024, 12, 1), 1), july]
    assert sorted(tuple(r.id) for r in second.collect()) == [(day, dt.date(2024, 12, 1), 1), july]


def test_parts_of_the_stop_risk_features_are_kept(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    features = sq.baseline_features(read_table(spark, root, "visits"), read_table(spark, root, "drug_exposures"))
    assert features.count() == features.select("id").distinct().count() > 0
    plan = features._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Sort" not in plan


@pytest.mark.parametrize("text, day", [
    ("\t2020-01-02", dt.date(2020, 1, 2)), ("2020/1/2\n", dt.date(2020, 1, 2)),
    (" 2020-01-02", dt.date(2020, 1, 2)), ("0000-01-01", None), ("2020-02-30", None),
])
def test_dates_with_odd_space_and_year_zero(spark, text, day):
    assert spark.createDataFrame([(text,)], "t string").select(parse_date("t")).first()[0] == day


def test_first_line_ends_with_the_cohort_switch(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    visits, drug = read_table(spark, root, "visits"), read_table(spark, root, "drug_exposures")
    switched = cj.exposure_cohort(visits, drug).where("cumswitch = 1").select("id", "switchname").distinct()
    first = sq.treatment_lines(visits, drug, cj.TARGET).where("line = 1").select("id", "next_drug")
    both = switched.join(first, "id").collect()
    assert both and all(r.switchname == r.next_drug for r in both)


def test_stop_risk_is_learned_from_known_outcomes(spark):
    rows = [(i, dt.date(2020, 1, 1), [1.0 if i % 3 == 0 else 0.0, None][i % 5 == 0], *[float(i % 3 == 0)] * 10)
            for i in range(400)]
    names = ["id", "init_date", "label", *sq.FEATURES]
    schema = ", ".join(["id bigint", "init_date date", *(f"{n} double" for n in names[2:])])
    got = sq.stop_within_year_scores(spark.createDataFrame(rows, schema)).collect()
    assert len(got) == 400
    assert all((r.score > 0.5) == (r.id % 3 == 0) for r in got)
    assert all((r.stopped_within_year is None) == (r.id % 5 == 0) for r in got)


def _replace(df, root, name):
    """Write a table over itself, as a corrected delivery does."""
    df.checkpoint().write.mode("overwrite").parquet(f"{root}/{name}.parquet")


def test_changed_tables_are_built_again(spark, data_root, tmp_path):
    root, store, history = (str(tmp_path / n) for n in ("in", "store", "history"))
    given = os.path.join(data_root, "sf0.001")
    for name in ("visits", "drug_exposures"):
        _replace(read_table(spark, given, name).where("id % 3 = 0"), root, name)
    first = _rows(cj.incremental_cohort_refresh_job(spark, root, store=store))
    last = dt.date(2016, 3, 1)
    few = [t.where(F.col("cut_date") <= F.lit(last)) for t in
           (read_table(spark, given, "visits"), read_table(spark, given, "drug_exposures"))]
    for name in ("visits", "drug_exposures"):
        _replace(read_table(spark, given, name), root, name)
    refreshed = _rows(cj.incremental_cohort_refresh_job(spark, root, store=store))
    built = _rows(cj.monthly_cut_cohort_build_job(spark, root, store=str(tmp_path / "other")))
    assert refreshed == built and len(first) < len(built)
    for name, table in zip(("visits", "drug_exposures"), few):
        _replace(table.where("id % 3 = 0"), root, name)
    cj.cohort_history_backfill_job(spark, root, store=history)
    for name, table in zip(("visits", "drug_exposures"), few):
        _replace(table, root, name)
    again = cj.cohort_history_backfill_job(spark, root, store=history)
    assert _rows(again.where(F.col("cut_date") == F.lit(last))) == _rows(cj.cut_cohort(*few, last))


def test_later_deliveries_leave_a_cut_as_recorded(spark, data_root):
    tables = [read_table(spark, os.path.join(data_root, "sf0.001"), n) for n in ("visits", "drug_exposures")]
    cut = dt.date(2024, 2, 1)
    before = [t.where(F.col("cut_date") <= F.lit(cut)) for t in tables]
    assert cj.cut_digests(*tables, [cut]) == cj.cut_digests(*before, [cut])
    assert cj.cut_digests(*tables, [cut]) != cj.cut_digests(before[0].where("visit_seq <> 1"), before[1], [cut])


@pytest.mark.parametrize("target", ["a+b", "50% a/b", "çé [x]", "plain"])
def test_both_writers_share_a_folder(spark, data_root, tmp_path, target):
    root, store, cut = os.path.join(data_root, "sf0.001"), str(tmp_path / "s"), dt.date(2024, 3, 1)
    cohort = cj.cut_cohort(read_table(spark, root, "visits"), read_table(spark, root, "drug_exposures"), cut)
    cohort = cohort.withColumn("druggrp", F.lit(target)).checkpoint()
    cj.write_cuts(cohort, store, [cut], target)
    cj.write_cut(cohort, store, cut, target)
    assert _rows(cj.read_store(spark, store)) == _rows(cohort)


def test_files_of_a_sorted_table_do_not_overlap(spark, tmp_path):
    rows = spark.range(0, 3000).selectExpr("(id * 7919) % 500 AS id", "id % 2 AS part", "id AS day").repartition(6)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_table(rows, str(tmp_path / "t"), partition_by=("part",), sort_by=("id", "day"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    stored = spark.read.parquet(str(tmp_path / "t"))
    assert stored.count() == 3000
    files = stored.groupBy("part", "_metadata.file_path").agg(F.min("id").alias("lo"), F.max("id").alias("hi"))
    spans = sorted((r.part, r.lo, r.hi) for r in files.collect())
    assert len(spans) > 4
    assert all(a[0] != b[0] or a[2] < b[1] for a, b in zip(spans, spans[1:]))
    order = stored.select("_metadata.file_path", "_metadata.row_index", "id", "day").orderBy("file_path", "row_index")
    found = [tuple(r) for r in order.collect()]
    assert all(a[0] != b[0] or a[2:] <= b[2:] for a, b in zip(found, found[1:]))
