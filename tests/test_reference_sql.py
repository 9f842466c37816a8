"""The Spark jobs agree with the reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from cohortflow.plans import cohort_jobs as cj
from cohortflow.plans import event_log as ev
from cohortflow.plans import steps as st
from cohortflow.plans.reference_sql import ORACLE_SQL

JOBS = {
    "exposure_initiator_cohort": lambda s, r: cj.exposure_cohort(
        cj.read_table(s, r, "visits"), cj.read_table(s, r, "drug_exposures")),
    "followup_visits": st.followup_visits_job,
    "first_switch": st.first_switch_job,
    "first_stop": st.first_stop_job,
    "prior_therapy": st.prior_therapy_job,
    "baseline_cohort": st.baseline_cohort_job,
    "baseline_visit": st.baseline_visit_job,
    "clean_visits": st.clean_visits_job,
    "first_initiation": st.first_initiation_job,
    "collapse_episodes": st.collapse_episodes_job,
    "prior_episode_asof": st.prior_episode_asof_job,
    "first_stop_event": st.first_stop_event_job,
    "classify_reasons": ev.classify_reasons_job,
    "normalise_drug_keys": ev.normalise_drug_keys_job,
    "classify_drugs": ev.classify_drugs_job,
}
TABLES = ("visits", "drug_exposures", "drug_events", "drug_lookup", "legacy_cohort",
          "value_labels")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _canon(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    root = os.path.join(data_root, folder)
    got = JOBS[name](spark, root)
    con = duck(root)
    rel = con.sql(ORACLE_SQL[name])
    assert got.columns == rel.columns
    expected = _canon(rel.fetchall())
    actual = _canon(got.collect())
    assert len(actual) == len(expected)
    assert actual == expected
