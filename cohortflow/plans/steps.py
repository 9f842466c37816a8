"""Jobs for the single cohort steps and their building blocks.

Each job takes a session and the folder holding the registry tables, reads
the tables it needs with their declared schemas, and returns a lazy
DataFrame. They are the entry points an analyst uses to inspect one step of
the joint-registry cohort (target drug ``upadinib`` by default) on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.operators import baseline as base
from cohortflow.operators import followup as fu
from cohortflow.operators import therapy as th
from cohortflow.plans.pipelines import COHORT_OUTPUT, initiator_cohort
from cohortflow.sources.tables import read_table

TARGET = "upadinib"
CUTOFF_DAYS = 183
KEY = ["id", "visitdate", "indexn", "index_total"]
# Month 6 widened to day 300, so that it overlaps month 12.
OVERLAP_WINDOWS = ((6, 91, 300, 183), (12, 275, 457, 365), (18, 458, 638, 548),
                   (24, 639, 819, 730))


def _tables(spark: SparkSession, root: str):
    return read_table(spark, root, "visits"), read_table(spark, root, "drug_exposures")


def clean_visits_job(spark: SparkSession, root: str) -> DataFrame:
    """Visits with a usable key and date, repeated deliveries removed."""
    return base.clean_visits(read_table(spark, root, "visits")).select(*KEY, "visit_seq")


def first_initiation_job(spark: SparkSession, root: str, target: str = TARGET) -> DataFrame:
    """Earliest initiation of the target per patient."""
    inits = base.first_initiations(read_table(spark, root, "drug_exposures"), [target])
    return inits.select("id", F.col("druggrp").alias("generic_key"), "init_date")


def baseline_visit_job(spark: SparkSession, root: str, target: str = TARGET,
                       cutoff_days: int = CUTOFF_DAYS) -> DataFrame:
    """Baseline visit of each initiation, with the tier and gap that decided it."""
    visits, drug = _tables(spark, root)
    inits = base.first_initiations(drug, [target])
    picked = base.baseline_visits(base.clean_visits(visits), inits, cutoff_days)
    return picked.select("id", "init_date", "base_visit", "tier", "gap")


def baseline_cohort_job(spark: SparkSession, root: str, target: str = TARGET,
                        cutoff_days: int = CUTOFF_DAYS) -> DataFrame:
    """Visits from baseline on for initiators of the target."""
    visits, drug = _tables(spark, root)
    return base.baseline_cohort(visits, drug, target, cutoff_days).select(*base.COHORT_COLUMNS)


def collapse_episodes_job(spark: SparkSession, root: str) -> DataFrame:
    """Eligible drug episodes with their last non-null reasons."""
    return th.collapse_episodes(read_table(spark, root, "drug_exposures"))


def prior_episode_asof_job(spark: SparkSession, root: str, target: str = TARGET) -> DataFrame:
    """Latest eligible episode started strictly before each patient's initiation."""
    drug = read_table(spark, root, "drug_exposures")
    anchors = base.first_initiations(drug, [target]).select("id", "init_date")
    return th.prior_episode_asof(anchors, th.collapse_episodes(drug)).select(
        "id", "init_date", "prev_generic", "prev_start_date",
        *th.REASON_COLS, *th.REASON_CATEGORY_COLS,
    )


def prior_therapy_job(spark: SparkSession, root: str, target: str = TARGET) -> DataFrame:
    """Baseline cohort with the prior eligible episode attached."""
    visits, drug = _tables(spark, root)
    cohort = initiator_cohort(visits, drug, target, through="prior")
    return cohort.select(*COHORT_OUTPUT[:14])


def first_stop_event_job(spark: SparkSession, root: str, target: str = TARGET) -> DataFrame:
    """The whole row of each patient's earliest stop of the target."""
    stops = th.first_stop_events(read_table(spark, root, "drug_exposures"), [target])
    return stops.select(
        "id", "drug_seq", F.col("stop_date").alias("generic_stop_date"),
        *th.REASON_COLS, *th.REASON_CATEGORY_COLS,
    )


def first_stop_job(spark: SparkSession, root: str, target: str = TARGET) -> DataFrame:
    """Cohort through the first stop of the target."""
    visits, drug = _tables(spark, root)
    return initiator_cohort(visits, drug, target, through="stop").select(*COHORT_OUTPUT[:23])


def first_stop_any_drug_job(spark: SparkSession, root: str, target: str = TARGET) -> DataFrame:
    """First stop of any drug mapped onto the baseline cohort."""
    visits, drug = _tables(spark, root)
    cohort = base.baseline_cohort(visits, drug, target, CUTOFF_DAYS)
    out = th.first_stop(cohort, drug, None)
    return out.select(*base.COHORT_COLUMNS, *th.STOP_COLUMNS)


def event_to_visit_job(spark: SparkSession, root: str, target: str = TARGET) -> DataFrame:
    """Each patient's first stop matched to the first clean visit on or after it."""
    visits, drug = _tables(spark, root)
    stops = th.first_stop_events(drug, [target]).select("id", "stop_date")
    cv = base.clean_visits(visits).select(F.col("id").alias("_vid"), "visitdate")
    j = stops.join(cv, (stops["id"] == cv["_vid"]) & (cv["visitdate"] >= stops["stop_date"]),
                   "left")
    j = j.withColumn("visit_date", F.min("visitdate").over(Window.partitionBy("id")))
    return j.groupBy("id", "stop_date", "visit_date").agg(
        F.count(F.when(F.col("visitdate") == F.col("visit_date"), 1)).alias("n_same_day")
    )


def carry_forward_job(spark: SparkSession, root: str, target: str = TARGET) -> DataFrame:
    """First-stop fields on every clean visit from the stop visit on, null before."""
    visits, drug = _tables(spark, root)
    cv = base.clean_visits(visits)
    out = th.attach_first_stop(cv, th.first_stop_events(drug, [target]))
    return out.select(*KEY, "first_stop_date", "stop_reason_1", "stop_reason_1_category")


def ever_flag_job(spark: SparkSession, root: str, target: str = TARGET) -> DataFrame:
    """Running has-initiated flag over the raw visits rows.

    Rows without a patient cannot have an event and get 0 without entering
    a window, so they never pile up in one task.
    """
    visits, drug = _tables(spark, root)
    inits = base.first_initiations(drug, [target]).select("id", "init_date")
    cols = ["visit_seq", "id", "visitdate"]
    keyed = visits.where(F.col("id").isNotNull()).select(*cols).join(inits, "id", "left")
    _, _, since = th.map_event_to_visits(keyed, "init_date", ["id"])
    flagged = keyed.select(*cols, since.cast("int").alias("ever_initiated"))
    orphans = visits.where(F.col("id").isNull()).select(
        *cols, F.lit(0).alias("ever_initiated")
    )
    return flagged.unionByName(orphans)


def next_different_drug_job(spark: SparkSession, root: str, target: str = TARGET) -> DataFrame:
    """First different eligible drug started on or after each first stop of the target."""
    drug = read_table(spark, root, "drug_exposures")
    ctx = th.first_stop_events(drug, [target]).select(
        "id", "stop_date", F.lit(target).alias("druggrp")
    )
    return th.next_different_drug(ctx, th.switch_candidates(drug)).select(
        "id", "stop_date", "switchname", "switch_start_date"
    )


def first_switch_job(spark: SparkSession, root: str, target: str = TARGET) -> DataFrame:
    """Cohort through the first switch."""
    visits, drug = _tables(spark, root)
    return initiator_cohort(visits, drug, target, through="switch").select(*COHORT_OUTPUT[:27])


def followup_visits_job(spark: SparkSession, root: str, target: str = TARGET) -> DataFrame:
    """All five steps with the default follow-up windows."""
    visits, drug = _tables(spark, root)
    cohort = initiator_cohort(visits, drug, target, windows=fu.DEFAULT_WINDOWS)
    return cohort.select(*COHORT_OUTPUT)


def followup_overlap_job(spark: SparkSession, root: str, target: str = TARGET) -> DataFrame:
    """Follow-up choice with a widened month 6 window; a row chosen twice comes out twice."""
    visits, drug = _tables(spark, root)
    cohort = base.baseline_cohort(visits, drug, target, CUTOFF_DAYS)
    cohort = th.first_stop(cohort, drug, [target])
    out = fu.followup_overlap(cohort, OVERLAP_WINDOWS)
    return out.select(*KEY, "init_date", "first_stop_date", "fu_days", "fu_grp")


def followup_candidates_job(spark: SparkSession, root: str, target: str = TARGET) -> DataFrame:
    """Cohort rows matched to the follow-up windows holding their day offset."""
    visits, drug = _tables(spark, root)
    cohort = base.baseline_cohort(visits, drug, target, CUTOFF_DAYS)
    return fu.followup_candidates(cohort).select(*KEY, "fu_days", "fu_grp")


def followup_pick_job(spark: SparkSession, root: str, target: str = TARGET) -> DataFrame:
    """One chosen visit per patient and follow-up window, with its candidate count."""
    visits, drug = _tables(spark, root)
    cohort = base.baseline_cohort(visits, drug, target, CUTOFF_DAYS)
    cohort = th.first_stop(cohort, drug, [target])
    picks = fu.followup_picks(cohort)
    return picks.select("id", "fu_grp", "visitdate", "indexn", "index_total", "fu_days",
                        "n_candidates", "stop_days")
