"""Streaming jobs over two deliveries with a restart in between, against the batch jobs. All rows are made up."""

from __future__ import annotations

import pytest
from small_registry import TARGET, write_registry

from cohortflow.plans import event_log as ev
from cohortflow.plans import qc_jobs as qc
from cohortflow.sources.tables import read_table
from cohortflow.streaming import jobs as sj


def _rows(df):
    return sorted(map(str, df.select(sorted(df.columns)).collect()))


@pytest.fixture
def deliveries(spark, tmp_path):
    """A registry with half of one table delivered, and a function that delivers the rest."""
    whole = write_registry(spark, str(tmp_path / "whole"))

    def start(name, first):
        root = str(tmp_path / name)
        for other in {"visits", "drug_events", "drug_lookup"} - {name}:
            read_table(spark, whole, other).write.parquet(f"{root}/{other}.parquet")
        table = read_table(spark, whole, name)

        def deliver(rows):
            rows.coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")

        deliver(table.where(first))
        return root, whole, lambda: deliver(table.where(f"NOT ({first})"))
    return start


def test_each_event_is_stored_once(spark, deliveries, tmp_path):
    root, whole, rest = deliveries("drug_events", "event_id < 100")
    out = str(tmp_path / "out")
    assert sj.stream_dedup_events(spark, root, out=out).count() == 11
    rest()
    # The first event comes once more with a later delivery.
    read_table(spark, whole, "drug_events").where("event_id = 10").limit(1).write.mode("append").parquet(
        f"{root}/drug_events.parquet")
    for _ in range(2):
        assert _rows(sj.stream_dedup_events(spark, root, out=out)) == _rows(
            read_table(spark, whole, "drug_events").distinct())


def test_new_users_move_to_an_earlier_month(spark, deliveries, tmp_path):
    # Patient 4 starts the target on 2020-07-02 and again on 2021-05-01; the later start arrives first.
    root, whole, rest = deliveries("drug_events", "event_id <> 110")
    out = str(tmp_path / "out")
    before = {tuple(r) for r in sj.stream_new_users(spark, root, out=out).collect()}
    assert any(str(m) == "2021-05-01" for _, m, _ in before)
    rest()
    after = {(k, str(m)): n for k, m, n in sj.stream_new_users(spark, root, out=out).collect()}
    assert (TARGET, "2021-05-01") not in after and after[TARGET, "2020-07-01"] == 2
    assert sum(after.values()) == 16


def test_quality_report_counts_copies_across_deliveries(spark, deliveries, tmp_path):
    root, whole, rest = deliveries("visits", "visit_seq < 26")
    out = str(tmp_path / "out")
    sj.stream_visit_quality(spark, root, out=out)
    rest()
    assert _rows(sj.stream_visit_quality(spark, root, out=out)) == _rows(
        qc.visit_quality_report_job(spark, whole, out=str(tmp_path / "batch")))


def test_cohort_follows_late_events(spark, deliveries, tmp_path):
    # The stop and the switch of patient 1 and the initiation of patient 4 arrive later.
    root, whole, rest = deliveries("drug_events", "event_id NOT IN (41, 60, 110)")
    out = str(tmp_path / "out")
    first = sj.stream_event_log_cohort(spark, root, TARGET, out=out)
    batch = ev.event_log_cohort(spark, root, TARGET).drop("visit_seq")
    assert _rows(first) == _rows(batch)
    before = _rows(first)
    rest()
    for _ in range(2):
        after = _rows(sj.stream_event_log_cohort(spark, root, TARGET, out=out))
        assert after == _rows(ev.event_log_cohort(spark, whole, TARGET).drop("visit_seq")) != before


def test_new_users_are_counted_by_many_tasks(spark):
    firsts = spark.range(400).selectExpr("concat('drug', id % 40) AS key_std", "date'2024-01-05' AS first_start")
    counts = sj.monthly_counts(firsts)
    assert counts.rdd.getNumPartitions() == 1
    assert "Coalesce" not in counts._jdf.queryExecution().executedPlan().toString()
    assert {r.n_new_users for r in counts.collect()} == {10} and counts.count() == 40
