"""Jobs of the skin registry, whose drug data is an event log, and the recoding checks.

The event log is recoded first (drug categories from the name lookup,
reason categories, parsed dates, start and stop dates from the markers);
the cohort chain then runs on it with :data:`EVENT_LOG_ROLES`. The default
target drug is ``etanovept``; the skin registry also counts PDE4 (380) and
TYK2 (395) inhibitors as eligible prior and switch drugs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.codes import category_name, reason_category
from cohortflow.functions.dates import parse_date
from cohortflow.functions.keys import normalise_key
from cohortflow.operators import baseline as base
from cohortflow.operators.recode import (
    classify_drugs,
    drug_lookup_by_name,
    event_dates,
    recode_event_log,
)
from cohortflow.plans.cohort_jobs import publish_cut
from cohortflow.plans.pipelines import COHORT_OUTPUT, EVENT_LOG_ROLES, initiator_cohort
from cohortflow.sources.schemas import DRUG_EVENTS
from cohortflow.sources.sinks import table_location, write_table
from cohortflow.sources.tables import CUT_DAY, cut_date_for, read_table, snapshot

TARGET = "etanovept"
ELIGIBLE = (250, 390, 380, 395)
RECODED_COLUMNS = (
    *DRUG_EVENTS.fieldNames(), "drug_category", "reason1_3cat", "reason2_3cat", "reason3_3cat",
    "reason1_3cat_f", "reason2_3cat_f", "reason3_3cat_f", "drug_date", "drug_start_date",
    "drug_stop_date",
)


def recoded_events(spark: SparkSession, root: str) -> DataFrame:
    """The recoded event log, computed from the tables (not stored)."""
    events = read_table(spark, root, "drug_events")
    return recode_event_log(events, read_table(spark, root, "drug_lookup"))


def event_log_recode_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Recode the event log and store it as a table; returns the stored rows."""
    out = out or table_location(spark, "drug_events_recoded", root)
    write_table(recoded_events(spark, root).select(*RECODED_COLUMNS), out)
    return spark.read.parquet(out).select(*RECODED_COLUMNS)


def event_log_cohort(spark: SparkSession, root: str, target: str = TARGET,
                     through: str = "followup") -> DataFrame:
    """The skin-registry cohort chain on the recoded event log."""
    visits = read_table(spark, root, "visits")
    return initiator_cohort(visits, recoded_events(spark, root), target, roles=EVENT_LOG_ROLES,
                            eligible_categories=ELIGIBLE, through=through)


def event_log_initiator_cohort_job(spark: SparkSession, root: str, target: str = TARGET,
                                   out: str | None = None) -> DataFrame:
    """All five steps on the event log, stored sorted by patient and visit date."""
    out = out or table_location(spark, f"{target}_event_log_cohort", root)
    write_table(event_log_cohort(spark, root, target).select(*COHORT_OUTPUT), out,
                sort_by=("id", "visitdate"))
    return spark.read.parquet(out).select(*COHORT_OUTPUT)


def event_log_monthly_cut_build_job(
    spark: SparkSession, root: str, as_of: str = "2024-03-15", cut_day: int = CUT_DAY["PSO"],
    target: str = TARGET, store: str | None = None,
) -> DataFrame:
    """Build the event-log cohort on the cut chosen by ``as_of`` and store it, replacing that cut.

    Visits and events delivered after the cut are not read, whatever they are about.
    """
    cut = cut_date_for(as_of, cut_day)
    visits = snapshot(read_table(spark, root, "visits"), cut)
    events = recode_event_log(snapshot(read_table(spark, root, "drug_events"), cut),
                              read_table(spark, root, "drug_lookup"))
    cohort = initiator_cohort(visits, events, target, roles=EVENT_LOG_ROLES,
                              eligible_categories=ELIGIBLE)
    store = store or table_location(spark, "event_log_monthly_cohort", root)
    return publish_cut(spark, cohort.select(*COHORT_OUTPUT), store, cut, target)


def event_log_baseline_cohort_job(spark: SparkSession, root: str,
                                  target: str = TARGET) -> DataFrame:
    """Baseline cohort from initiation events; no lookup needed."""
    visits = read_table(spark, root, "visits")
    events = event_dates(read_table(spark, root, "drug_events"))
    cohort = base.baseline_cohort(visits, events, target, 183, generic_key_col="drugkey",
                                  init_generic_col="init", generic_start_date_col="drug_date")
    return cohort.select(*base.COHORT_COLUMNS)


def event_log_prior_therapy_job(spark: SparkSession, root: str,
                                target: str = TARGET) -> DataFrame:
    """Event-log cohort with the prior eligible episode, any dated event counting."""
    return event_log_cohort(spark, root, target, "prior").select(*COHORT_OUTPUT[:14])


def event_log_first_stop_job(spark: SparkSession, root: str, target: str = TARGET) -> DataFrame:
    """Event-log cohort through the first stop event of the target."""
    return event_log_cohort(spark, root, target, "stop").select(*COHORT_OUTPUT[:23])


def classify_drugs_job(spark: SparkSession, root: str) -> DataFrame:
    """Category of each raw event-log drug name, with its row count.

    Rows are counted per raw name first (map-side), so the lookup join
    sees one row per name however hot a name is.
    """
    counts = read_table(spark, root, "drug_events").groupBy("drugkey").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    out = classify_drugs(counts, read_table(spark, root, "drug_lookup"))
    return out.select("drugkey", "drug_category", "n_rows")


def classify_reasons_job(spark: SparkSession, root: str) -> DataFrame:
    """Every reason code of the event log with its category and use count."""
    events = read_table(spark, root, "drug_events")
    codes = events.select(F.explode(F.array("reason1", "reason2", "reason3")).alias("code"))
    counts = codes.groupBy("code").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select("code", reason_category("code").alias("category"), "n_rows")


def decode_categories_job(spark: SparkSession, root: str) -> DataFrame:
    """Names of the reason categories found in the exposure rows."""
    counts = read_table(spark, root, "drug_exposures").groupBy("reason_1_category").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    return counts.select("reason_1_category",
                         category_name("reason_1_category").alias("category_name"), "n_rows")


def event_dates_job(spark: SparkSession, root: str) -> DataFrame:
    """Start and stop dates of the event-log rows from their markers."""
    out = event_dates(read_table(spark, root, "drug_events"))
    return out.select("event_id", "st", "stp", "drug_start_date", "drug_stop_date")


def parse_dates_job(spark: SparkSession, root: str) -> DataFrame:
    """Typed event dates turned into dates."""
    events = read_table(spark, root, "drug_events")
    return events.select("event_id", "drugdate", parse_date("drugdate").alias("drug_date"))


def normalise_drug_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Normalised form of each raw exposure drug name, with its row count."""
    counts = read_table(spark, root, "drug_exposures").groupBy("generic_key").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    return counts.select("generic_key", normalise_key("generic_key").alias("key_std"), "n_rows")


def reason_crosstab_job(spark: SparkSession, root: str) -> DataFrame:
    """Counts of first reason by derived category, to check the recode."""
    events = read_table(spark, root, "drug_events")
    return (
        events.select("reason1", reason_category("reason1").alias("reason1_3cat"))
        .groupBy("reason1", "reason1_3cat")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def drug_names(spark: SparkSession, root: str) -> DataFrame:
    """``(source, key_std, id)`` of every named row of both drug tables."""
    exposures = read_table(spark, root, "drug_exposures").select(
        F.lit("drug_exposures").alias("source"), normalise_key("generic_key").alias("key_std"),
        "id",
    )
    events = read_table(spark, root, "drug_events").select(
        F.lit("drug_events").alias("source"), normalise_key("drugkey").alias("key_std"), "id"
    )
    return exposures.unionByName(events).where(F.col("key_std").isNotNull())


def unmatched_drug_names_job(spark: SparkSession, root: str) -> DataFrame:
    """Names in either drug table that the lookup does not know."""
    names = drug_lookup_by_name(read_table(spark, root, "drug_lookup"))
    rows = drug_names(spark, root)
    unknown = rows.join(names, rows["key_std"] == names["_name_std"], "left_anti")
    return unknown.groupBy("source", "key_std").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("id").alias("n_patients")
    )
