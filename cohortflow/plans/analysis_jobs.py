"""Analysis tables built on the cohorts.

Most of these reduce the visit-level cohort to one row per patient first
(the cohort is partitioned by ``id``, so this needs no shuffle) and then
aggregate the patients. Estimates use Spark's sketches: HyperLogLog++ for
distinct patients and the Greenwald-Khanna summary behind
``percentile_approx`` for quantiles, both merged map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.functions.codes import category_name
from cohortflow.functions.keys import normalise_key
from cohortflow.operators import baseline as base
from cohortflow.plans.cohort_jobs import TARGET, all_drug_cohorts, eligible_targets, exposure_cohort
from cohortflow.plans.event_log import drug_names
from cohortflow.plans.pipelines import initiator_cohort
from cohortflow.sources.tables import read_table

LABELS = (6, 12, 18, 24)
CUTOFFS = (0, 30, 91, 183, 365)


def _cohort(spark: SparkSession, root: str, target: str = TARGET) -> DataFrame:
    visits = read_table(spark, root, "visits")
    drug = read_table(spark, root, "drug_exposures")
    return exposure_cohort(visits, drug, target)


def switch_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    """Patients by target drug and the (raw) drug they switched to."""
    rows = all_drug_cohorts(spark, root).where(F.col("cumswitch") == 1)
    return rows.groupBy("druggrp", "switchname").agg(F.countDistinct("id").alias("n_patients"))


def prior_therapy_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Initiators by target drug and the eligible drug they had before."""
    per_patient = all_drug_cohorts(spark, root).select(
        "druggrp", "id", "base_prev_generic"
    ).distinct()
    return per_patient.groupBy("druggrp", "base_prev_generic").agg(
        F.count(F.lit(1)).alias("n_patients"),
        F.count_if(F.col("base_prev_generic") == F.col("druggrp")).alias("n_same_drug"),
    )


def stop_reason_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Initiators by first stop reason and its category."""
    stopped = _cohort(spark, root).where(F.col("cumstop") == 1).select(
        "id", "stop_reason_1_category", "stop_reason_1"
    ).distinct()
    out = stopped.groupBy("stop_reason_1_category", "stop_reason_1").agg(
        F.count(F.lit(1)).alias("n_patients")
    )
    return out.select("stop_reason_1_category", "stop_reason_1",
                      category_name("stop_reason_1_category").alias("category_name"),
                      "n_patients")


def _per_patient(cohort: DataFrame, by: tuple[str, ...] = ("id",), **more: Column) -> DataFrame:
    """One row per cohort patient with what the follow-up tables need, and ``more`` aggregates."""
    pick = {g: F.col("fu_grp") == g for g in LABELS}
    return cohort.groupBy(*by).agg(
        F.min("init_date").alias("init_date"),
        F.min("base_visit").alias("base_visit"),
        F.max("cumstop").alias("stopped"),
        F.max("cumswitch").alias("switched"),
        F.min("first_stop_date").alias("first_stop_date"),
        F.max(F.when(F.col("has_stop") == 1, F.col("fu_days"))).alias("stop_visit_days"),
        F.max("fu_days").alias("last_fu_days"),
        F.min("switch_start_date").alias("switch_start_date"),
        F.max(F.when(F.col("cumswitch") == 1, F.col("switchname"))).alias("switchname"),
        *[F.max(F.when(p, F.col("visitdate"))).alias(f"visit_{g}") for g, p in pick.items()],
        *[F.max(F.when(p, 1 - F.col("cumstop"))).alias(f"on_drug_{g}") for g, p in pick.items()],
        *[F.max(F.when(p, F.col("cumswitch"))).alias(f"switched_{g}") for g, p in pick.items()],
        *[value.alias(name) for name, value in more.items()],
    )


def followup_completeness_job(spark: SparkSession, root: str) -> DataFrame:
    """Per follow-up window: patients with a chosen visit, still on drug, or switched."""
    pp = _per_patient(_cohort(spark, root))
    agg = pp.agg(
        F.count(F.lit(1)).alias("n_cohort"),
        *[F.count(f"visit_{g}").alias(f"v{g}") for g in LABELS],
        *[F.count_if(F.col(f"on_drug_{g}") == 1).alias(f"o{g}") for g in LABELS],
        *[F.count_if(F.col(f"switched_{g}") == 1).alias(f"s{g}") for g in LABELS],
    )
    rows = F.array(*[
        F.struct(F.lit(g).alias("fu_grp"), F.col("n_cohort"), F.col(f"v{g}").alias("n_with_visit"),
                 F.col(f"o{g}").alias("n_on_drug"), F.col(f"s{g}").alias("n_switched"))
        for g in LABELS
    ])
    out = agg.select(F.inline(rows))
    return out.select(
        "fu_grp", "n_cohort", "n_with_visit", "n_on_drug", "n_switched",
        F.when(F.col("n_cohort") > 0, F.col("n_with_visit") / F.col("n_cohort"))
        .alias("share_with_visit"),
    )


def time_to_first_stop(cohort: DataFrame, by: tuple[str, ...] = ("id",), **more: Column) -> DataFrame:
    """Days to each patient's visible first stop, or follow-up length; ``more`` adds aggregates of their rows."""
    pp = _per_patient(cohort, by, **more)
    stopped = F.col("stopped") == 1
    return pp.select(
        *by, "init_date",
        F.col("stopped").cast("int").alias("stopped"),
        F.when(stopped, F.datediff("first_stop_date", "init_date")).alias("days_to_stop"),
        F.when(stopped, F.col("stop_visit_days")).alias("days_to_stop_visit"),
        F.col("last_fu_days").alias("last_fu_days"), *more,
    )


def time_to_first_stop_job(spark: SparkSession, root: str) -> DataFrame:
    """Per patient: days to the visible first stop and its visit, or follow-up length."""
    return time_to_first_stop(_cohort(spark, root))


def time_to_first_switch_job(spark: SparkSession, root: str) -> DataFrame:
    """Per patient: days to the visible first switch and the drug switched to."""
    pp = _per_patient(_cohort(spark, root))
    switched = F.col("switched") == 1
    return pp.select(
        "id", "init_date",
        F.col("switched").cast("int").alias("switched"),
        F.when(switched, F.col("switchname")).alias("switchname"),
        F.when(switched, F.datediff("switch_start_date", "init_date")).alias("days_to_switch"),
        F.when(switched, F.datediff("switch_start_date", "first_stop_date"))
        .alias("days_stop_to_switch"),
    )


def first_initiation_months(rows: DataFrame, key_col: str, date_col: str) -> DataFrame:
    """New users per normalised drug and calendar month of first initiation."""
    firsts = rows.select(
        "id", normalise_key(key_col).alias("key_std"), F.col(date_col).alias("start")
    ).groupBy("id", "key_std").agg(F.min("start").alias("first_start"))
    return firsts.groupBy(
        "key_std", F.trunc("first_start", "month").alias("month")
    ).agg(F.count(F.lit(1)).alias("n_new_users"))


def new_users_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    """New users of each drug per calendar month in the joint registry."""
    drug = read_table(spark, root, "drug_exposures").where(
        (F.col("init_generic") == 1) & F.col("id").isNotNull()
        & F.col("generic_key").isNotNull() & F.col("generic_start_date").isNotNull()
    )
    return first_initiation_months(drug, "generic_key", "generic_start_date")


def cutoff_sensitivity_job(spark: SparkSession, root: str, target: str = TARGET,
                           cutoffs=CUTOFFS) -> DataFrame:
    """Cohort size under several baseline cutoffs, in one pass over the ranked visits."""
    visits = read_table(spark, root, "visits")
    drug = read_table(spark, root, "drug_exposures")
    joined = base.clean_visits(visits).join(base.first_initiations(drug, [target]), "id")
    w = Window.partitionBy("id")
    ranked = joined.select(
        "id", "visitdate",
        *[F.min(base.baseline_rank(F.col("visitdate"), F.col("init_date"), c)).over(w)
          .alias(f"best_{c}") for c in cutoffs],
    )
    pp = ranked.groupBy("id").agg(
        *[F.min(f"best_{c}.tier").alias(f"tier_{c}") for c in cutoffs],
        *[F.count_if(F.col("visitdate") >= F.date_from_unix_date(-F.col(f"best_{c}.neg_day")))
          .alias(f"rows_{c}") for c in cutoffs],
    )
    agg = pp.agg(
        *[F.count(f"tier_{c}").alias(f"p{c}") for c in cutoffs],
        *[F.sum(f"rows_{c}").alias(f"r{c}") for c in cutoffs],
        *[F.count_if(F.col(f"tier_{c}") == t).alias(f"t{t}_{c}") for c in cutoffs
          for t in (1, 2, 3)],
    )
    rows = F.array(*[
        F.struct(F.lit(c).alias("cutoff_days"), F.col(f"p{c}").alias("n_patients"),
                 F.coalesce(F.col(f"r{c}"), F.lit(0)).cast("long").alias("n_rows"),
                 *[F.col(f"t{t}_{c}").alias(f"n_tier_{t}") for t in (1, 2, 3)])
        for c in cutoffs
    ])
    return agg.select(F.inline(rows))


def followup_wide_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per patient with the chosen follow-up visits side by side."""
    pp = _per_patient(_cohort(spark, root))
    return pp.select(
        "id", "init_date", "base_visit",
        *[F.col(f"visit_{g}") for g in LABELS],
        *[F.col(f"on_drug_{g}").cast("int") for g in LABELS],
    )


def until_stop(times: DataFrame, *keep: str) -> DataFrame:
    """Per patient the day of the stop (``event``) or, without one, of the last visit."""
    stopped = F.col("stopped") == 1
    return times.select(
        *keep,
        F.when(stopped, F.greatest(F.col("days_to_stop"), F.lit(0)))
        .otherwise(F.greatest(F.col("last_fu_days"), F.lit(0))).alias("day"),
        stopped.alias("event"),
    )


def stops_per_day(times: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Patients per day of their stop or, without one, of their last visit."""
    return until_stop(times, *by).groupBy(*by, "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("event").alias("n_events"),
        F.count_if(~F.col("event")).alias("n_censored"),
    )


def survival_per_day(per_day: DataFrame) -> DataFrame:
    """Days with a stop, with the patients still at risk and the product-limit estimate.

    The ordered running sums run over one row per distinct day of follow-up - a table
    bounded by the span of the data's dates, not by the number of patients.
    """
    later = Window.orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, 0)
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = per_day.withColumn("n_at_risk", F.sum("n").over(later))
    events = at_risk.where(F.col("n_events") > 0).withColumn(
        "_step", F.log(1 - F.col("n_events") / F.col("n_at_risk"))
    )
    everyone_stopped = F.max(F.col("n_events") == F.col("n_at_risk")).over(upto)
    survival = F.when(everyone_stopped, F.lit(0.0)).otherwise(F.exp(F.sum("_step").over(upto)))
    return events.withColumn("survival", survival).drop("_step")


def persistence_curve(times: DataFrame) -> DataFrame:
    """Product-limit (Kaplan-Meier) estimate from ``time_to_first_stop`` rows."""
    return survival_per_day(stops_per_day(times)).select(
        "day", F.col("n_at_risk").cast("long"), "n_events", "n_censored", "survival",
    )


def persistence_curve_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated share still on the target drug by day since initiation."""
    return persistence_curve(time_to_first_stop(_cohort(spark, root)))


def log_rank(per_day: DataFrame, target: str, others: list[str]) -> DataFrame:
    """Log-rank test of each drug in ``others`` against ``target``.

    ``per_day`` comes from :func:`stops_per_day` by ``druggrp``. The target's days
    are repeated once per other drug, so every pair is a group of its own, with
    one row per distinct day however many patients there are.
    """
    own = per_day.where(F.col("druggrp").isin(*others)).select(
        "druggrp", "day", "n", "n_events", F.col("n").alias("own_n"), F.col("n_events").alias("own_events"))
    against = per_day.where(F.col("druggrp") == target).select(
        F.explode(F.array(*map(F.lit, others)).cast("array<string>")).alias("druggrp"), "day", "n", "n_events",
        F.lit(0).alias("own_n"), F.lit(0).alias("own_events"))
    sums = ("n", "n_events", "own_n", "own_events")
    days = own.unionByName(against).groupBy("druggrp", "day").agg(*[F.sum(c).alias(c) for c in sums])
    later = Window.partitionBy("druggrp").orderBy(F.col("day").desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    at_risk = days.select(
        "druggrp", "own_n", "own_events", F.col("n_events").alias("d"),
        F.sum("n").over(later).alias("at_risk"),
        (F.sum("own_n").over(later) / F.sum("n").over(later)).alias("share"),
    )
    d, n, share = F.col("d"), F.col("at_risk"), F.col("share")
    spread = F.when(n > 1, d * share * (1 - share) * (n - d) / (n - 1)).otherwise(0.0)
    pairs = at_risk.groupBy("druggrp").agg(
        F.sum("own_n").alias("n_patients"), F.sum("own_events").alias("n_stops"),
        F.sum(d * share).alias("n_expected"), F.sum(spread).alias("variance"),
    ).where(F.col("n_patients") > 0)
    gap = F.col("n_stops") - F.col("n_expected")
    return pairs.withColumn("chi_square", F.when(F.col("variance") > 0, gap * gap / F.col("variance")))


def persistence_comparison_job(spark: SparkSession, root: str, target: str = TARGET) -> DataFrame:
    """How long patients stay on each eligible drug, compared with the target."""
    by = ("druggrp", "id")
    per_day = stops_per_day(time_to_first_stop(all_drug_cohorts(spark, root), by), ("druggrp",))
    names = eligible_targets(read_table(spark, root, "drug_lookup"))
    return log_rank(per_day, target, [n for n in names if n != target])


def drugs_in_use(cohort: DataFrame, drug: DataFrame, target: str) -> DataFrame:
    """Other drugs each patient takes on each visit day and on the baseline visit.

    A course is one drug of one patient from one start date to its earliest stop,
    or without end. It counts on a day from its start to the day before its stop.
    """
    courses = drug.select(
        F.col("id").alias("_id"), normalise_key("generic_key").alias("drug"),
        F.col("generic_start_date").alias("start"), F.col("generic_stop_date").alias("stop"),
    ).where(F.col("_id").isNotNull() & F.col("start").isNotNull() & (F.col("drug") != target))
    courses = courses.groupBy("_id", "drug", "start").agg(F.min("stop").alias("stop"))
    day = F.col("visitdate")
    taking = (F.col("id") == F.col("_id")) & (F.col("start") <= day) & (
        F.col("stop").isNull() | (F.col("stop") > day))
    key = ["id", "visitdate", "indexn", "index_total"]
    visits = cohort.join(courses, taking, "left").groupBy(*key, "base_visit").agg(
        F.array_sort(F.collect_set("drug")).alias("drugs_in_use"))
    at_base = F.max(F.when(day == F.col("base_visit"), F.col("drugs_in_use")))
    return visits.select(
        *key, "drugs_in_use", at_base.over(Window.partitionBy("id")).alias("base_drugs_in_use"))


def concomitant_therapy_job(spark: SparkSession, root: str, target: str = TARGET) -> DataFrame:
    """The cohort's visits with the other drugs in use then and at baseline."""
    drug = read_table(spark, root, "drug_exposures")
    cohort = initiator_cohort(read_table(spark, root, "visits"), drug, target, through="baseline")
    return drugs_in_use(cohort, drug, target)


def patients_per_drug_approx_job(spark: SparkSession, root: str,
                                 rsd: float = 0.01) -> DataFrame:
    """Estimated distinct patients and exact rows per normalised drug name."""
    rows = drug_names(spark, root).where(F.col("id").isNotNull())
    return rows.groupBy("key_std").agg(
        F.approx_count_distinct("id", rsd).cast("double").alias("n_patients_est"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def stop_time_quantiles_approx_job(spark: SparkSession, root: str,
                                   quantiles=(0.5, 0.75, 0.9),
                                   accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of days to the visible first stop, per target."""
    stopped = all_drug_cohorts(spark, root).where(F.col("cumstop") == 1).groupBy(
        "druggrp", "id"
    ).agg(F.min(F.datediff("first_stop_date", "init_date")).alias("days"))
    agg = stopped.groupBy("druggrp").agg(
        F.percentile_approx("days", list(quantiles), accuracy).alias("qs"),
        F.count(F.lit(1)).alias("n_stopped"),
    )
    out = agg.select(
        "druggrp", "n_stopped",
        F.posexplode(F.col("qs")).alias("i", "days"),
    )
    qs = F.array(*[F.lit(q) for q in quantiles])
    return out.select("druggrp", F.element_at(qs, F.col("i") + 1).alias("q"),
                      F.col("days").cast("int"), "n_stopped")
