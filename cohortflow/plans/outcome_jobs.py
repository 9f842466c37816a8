"""Why and how soon patients leave a drug: competing reasons, and a rival drug under equal histories.

* :func:`stop_reason_incidence_job` - chance of having stopped by each day, by reason.
* :func:`adjusted_persistence_job` - how long patients stay on two drugs, each patient
  weighted so that both groups have the same baseline history on average.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.functions.codes import category_name
from cohortflow.plans.analysis_jobs import survival_per_day, time_to_first_stop, until_stop
from cohortflow.plans.cohort_jobs import TARGET, exposure_cohort
from cohortflow.plans.pipelines import initiator_cohort
from cohortflow.sources.sinks import shared_dir, table_location, write_table
from cohortflow.sources.tables import read_table

CAUSES = ("effectiveness", "safety", "other", "unknown")
RIVAL = "tofacinib"
FIRST_YEAR = 2015
NO_SURVIVAL = 1e-9
HISTORY = ("start_year", "visit_number", "had_drug", "left_for_effect", "left_for_safety")


def stop_reason_incidence(cohort: DataFrame) -> DataFrame:
    """(day, cause, n_events, incidence) for every day with a stop and every cause.

    Patients who stopped for one reason can no longer stop for another, so each stop adds the
    share of patients still on the drug just before it. On any day the causes'
    incidences and the share still on the drug add up to 1.
    """
    category = F.max(F.when(F.col("cumstop") == 1, F.col("stop_reason_1_category")))
    times = until_stop(time_to_first_stop(cohort, category=category), "category")
    cause = F.coalesce(category_name("category"), F.lit("unknown"))
    days = survival_per_day(times.groupBy("day").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("event").alias("n_events"),
        *[F.count_if(F.col("event") & (cause == c)).alias(c) for c in CAUSES]))
    # One row per distinct day of follow-up, however many patients there are.
    order = Window.orderBy("day")
    before = F.coalesce(F.lag("survival").over(order), F.lit(1.0))
    steps = days.withColumn("_share", before / F.col("n_at_risk"))
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    rows = [F.struct(F.lit(c).alias("cause"), F.col(c).alias("n_events"),
                     F.sum(F.col("_share") * F.col(c)).over(upto).alias("incidence")) for c in CAUSES]
    return steps.select("day", F.array(*rows).alias("_rows")).select("day", F.inline("_rows"))


def stop_reason_incidence_job(spark: SparkSession, root: str, target: str = TARGET) -> DataFrame:
    """Chance of having stopped the target by each day since initiation, by reason."""
    return stop_reason_incidence(exposure_cohort(
        read_table(spark, root, "visits"), read_table(spark, root, "drug_exposures"), target))


def patient_histories(cohort: DataFrame) -> DataFrame:
    """Per drug and patient of stacked cohorts: day of stop or last visit, and the history before the drug."""
    at_base = F.col("visitdate") == F.col("base_visit")
    reason = F.max("base_prev_reason_1_category")
    history = {
        "start_year": F.year(F.min("init_date")) - FIRST_YEAR,
        "visit_number": F.min(F.when(at_base, F.col("indexn"))),
        "had_drug": F.max(F.col("base_prev_generic").isNotNull()),
        "left_for_effect": F.coalesce(reason == 1, F.lit(False)),
        "left_for_safety": F.coalesce(reason == 2, F.lit(False)),
    }
    times = time_to_first_stop(cohort, ("druggrp", "id"), **{n: c.cast("double") for n, c in history.items()})
    return until_stop(times, "druggrp", "id", *HISTORY)


def logistic(rows: DataFrame, outcome: Column, features: tuple[str, ...], penalty: float = 1.0,
             rounds: int = 50) -> tuple[float, list[float]]:
    """Intercept and coefficients with the least log loss plus half ``penalty`` times their squares.

    Newton steps, halved while they don't help. Each takes one aggregate over the
    distinct feature rows, so its result has a fixed size whatever the number of patients.
    """
    shared_dir(rows.sparkSession)
    counts = rows.groupBy(*features, outcome.cast("double").alias("_y")).agg(
        F.count(F.lit(1)).alias("_n")).checkpoint()
    x = [F.lit(1.0), *map(F.col, features)]
    pairs = [(i, j) for i in range(len(x)) for j in range(i, len(x))]

    def slopes(at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        line = sum((float(b) * c for b, c in zip(at, x)), F.lit(0.0))
        p = 1 / (1 + F.exp(-line))
        loss = F.greatest(line, F.lit(0.0)) + F.log1p(F.exp(-F.abs(line))) - F.col("_y") * line
        sums = counts.agg(*[F.sum(F.col("_n") * v) for v in (
            loss, *[(p - F.col("_y")) * c for c in x], *[p * (1 - p) * x[i] * x[j] for i, j in pairs])]).first()
        ridge = penalty * np.array([0.0] + [1.0] * len(features))
        curve = np.zeros((len(x), len(x)))
        for (i, j), value in zip(pairs, sums[1 + len(x):]):
            curve[i, j] = curve[j, i] = value
        return (sums[0] + (ridge * at * at).sum() / 2, np.array(sums[1:1 + len(x)]) + ridge * at,
                curve + np.diag(ridge))

    at = np.zeros(len(x))
    loss, slope, curve = slopes(at)
    for _ in range(rounds):
        step = np.linalg.solve(curve, slope)
        if step @ slope <= 1e-16 * (1 + loss):
            break
        following = slopes(at - step)
        while following[0] > loss + 1e-12 * (1 + loss):
            step = step / 2
            following = slopes(at - step)
        at, (loss, slope, curve) = at - step, following
    return float(at[0]), at[1:].tolist()


def weighted_patients(patients: DataFrame, target: str) -> DataFrame:
    """Add each patient's ``probability`` of the target and a weight: the probability of the other drug.

    These weights make the groups' mean histories agree, and count those patients most who
    could have had either drug.
    """
    ours = F.col("druggrp") == target
    start, slopes = logistic(patients, ours, HISTORY)
    line = sum((b * F.col(c) for b, c in zip(slopes, HISTORY)), F.lit(start))
    p = 1 / (1 + F.exp(-line))
    return patients.withColumn("probability", p).withColumn("weight", F.when(ours, 1 - p).otherwise(p))


def history_balance(patients: DataFrame) -> DataFrame:
    """Mean of each history item per drug, before and after weighting."""
    w = F.col("weight")
    rows = [F.struct(F.lit(c).alias("item"), F.avg(c).alias("mean"),
                     (F.sum(w * F.col(c)) / F.sum(w)).alias("weighted_mean")) for c in HISTORY]
    return patients.groupBy("druggrp").agg(F.array(*rows).alias("_rows")).select("druggrp", F.inline("_rows"))


def weighted_persistence(patients: DataFrame) -> DataFrame:
    """(druggrp, day, at_risk, events, survival): product-limit estimate of weighted patients, per drug."""
    days = patients.groupBy("druggrp", "day").agg(
        F.sum("weight").alias("n"), F.sum(F.when(F.col("event"), F.col("weight"))).alias("events"))
    each = Window.partitionBy("druggrp")
    later = each.orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, 0)
    upto = each.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    stops = days.withColumn("at_risk", F.sum("n").over(later)).where(F.col("events").isNotNull())
    # A last day on which all stop leaves a remainder of rounding; the logarithm needs it to be positive.
    left = F.greatest(1 - F.col("events") / F.col("at_risk"), F.lit(1e-300))
    survival = F.exp(F.sum(F.log(left)).over(upto))
    return stops.select("druggrp", "day", "at_risk", "events",
                        F.when(survival < NO_SURVIVAL, 0.0).otherwise(survival).alias("survival"))


def adjusted_persistence_job(spark: SparkSession, root: str, target: str = TARGET, rival: str = RIVAL,
                             out: str | None = None) -> DataFrame:
    """How long patients stay on the target and on a rival, histories balanced.

    Stores each patient's probability and weight under ``patients`` and the
    histories' means before and after weighting under ``balance``.
    """
    out = out or table_location(spark, f"{target}_against_{rival}", root)
    cohort = initiator_cohort(read_table(spark, root, "visits"), read_table(spark, root, "drug_exposures"),
                              [target, rival])
    shared_dir(spark)
    patients = patient_histories(cohort).checkpoint()
    if patients.select("druggrp").distinct().count() < 2:
        return weighted_persistence(patients.limit(0).withColumn("weight", F.lit(0.0)))
    write_table(weighted_patients(patients, target), f"{out}/patients", sort_by=("id", "druggrp"))
    weighted = spark.read.parquet(f"{out}/patients")
    write_table(history_balance(weighted).coalesce(1), f"{out}/balance")
    return weighted_persistence(weighted)
