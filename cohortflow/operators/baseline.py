"""Step 1: first initiation of a target drug and the baseline visit.

A patient enters the cohort of a target drug at their first initiation of
it. The baseline visit is the visit that best stands for the start:

* tier 1 - a visit on the initiation day (gap 0);
* tier 2 - a visit in the same calendar year and month, before or after,
  with no cutoff (gap = absolute day difference);
* tier 3 - a visit in an earlier month at most ``cutoff_days`` before
  (gap = days before).

The lowest tier wins, then the smallest gap, then the later date. Patients
without an initiation or without a ranked visit drop out; the cohort is the
patient's visits from the baseline visit on.

Everything is keyed by patient: visits are shuffled once on ``id``, the
initiations are aggregated map-side and shuffled on ``id``, and the baseline
choice is a window over the joined rows on the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.dates import as_date
from cohortflow.operators.checks import require_columns

VISIT_KEY = ("id", "visitdate", "indexn", "index_total")
COHORT_COLUMNS = ("id", "visitdate", "init_date", "base_visit", "indexn", "index_total", "druggrp")


def clean_visits(
    visits: DataFrame,
    id_col: str = "id",
    visitdate_col: str = "visitdate",
    indexn_col: str = "indexn",
    index_total_col: str = "index_total",
    order_col: str = "visit_seq",
) -> DataFrame:
    """Distinct visits with a usable patient and date.

    Output columns ``id, visitdate, indexn, index_total, visit_seq``; one row
    per distinct ``(id, visitdate, indexn, index_total)``, re-delivered copies
    collapsed, same-day visits with different numbers kept apart.
    ``visit_seq`` is the smallest source order among the copies, the
    tie-break for every later step. The result is hash-partitioned by ``id``
    so that the joins and windows of the following steps need no new
    exchange.
    """
    require_columns(
        visits,
        {
            "id": (id_col, "key"),
            "visit date": (visitdate_col, "date"),
            "visit number": (indexn_col, "number"),
            "visit count": (index_total_col, "number"),
            "visit order": (order_col, "order"),
        },
        "clean_visits",
    )
    dtype = visits.schema[visitdate_col].dataType
    v = visits.select(
        F.col(id_col).alias("id"),
        as_date(dtype, visitdate_col).alias("visitdate"),
        F.col(indexn_col).alias("indexn"),
        F.col(index_total_col).alias("index_total"),
        F.col(order_col).alias("visit_seq"),
    ).where(F.col("id").isNotNull() & F.col("visitdate").isNotNull())
    return (
        v.repartition("id")
        .groupBy(*VISIT_KEY)
        .agg(F.min("visit_seq").alias("visit_seq"))
    )


def first_initiations(
    drug: DataFrame,
    targets: Sequence[str],
    id_col: str = "id",
    generic_key_col: str = "generic_key",
    init_generic_col: str = "init_generic",
    generic_start_date_col: str = "generic_start_date",
) -> DataFrame:
    """Earliest initiation per patient of each target key.

    Keys match exactly: case and white space matter. Output ``id, druggrp,
    init_date``: one row per patient and target key they initiated.
    """
    require_columns(
        drug,
        {
            "id": (id_col, "key"),
            "drug key": (generic_key_col, "text"),
            "initiation flag": (init_generic_col, "number"),
            "start date": (generic_start_date_col, "date"),
        },
        "first_initiations",
    )
    dtype = drug.schema[generic_start_date_col].dataType
    rows = drug.select(
        F.col(id_col).alias("id"),
        F.col(generic_key_col).alias("druggrp"),
        F.col(init_generic_col).alias("flag"),
        as_date(dtype, generic_start_date_col).alias("start"),
    ).where(
        (F.col("flag") == 1)
        & F.col("druggrp").isin(*targets)
        & F.col("id").isNotNull()
        & F.col("start").isNotNull()
    )
    # Initiation rows are a small share of the drug rows: shuffle them on
    # ``id`` directly, so the join with the visits needs no second exchange.
    return rows.repartition("id").groupBy("id", "druggrp").agg(F.min("start").alias("init_date"))


def baseline_rank(visitdate: Column, init_date: Column, cutoff_days: int) -> Column:
    """``struct(tier, gap, neg_day)`` of a visit for an initiation, null if unranked.

    The smallest struct is the baseline visit; ``neg_day`` (minus the epoch
    day) makes the later date win a tie on tier and gap.
    """
    gap = F.datediff(init_date, visitdate)
    same_month = F.trunc(visitdate, "month") == F.trunc(init_date, "month")
    tier = (
        F.when(visitdate == init_date, F.lit(1))
        .when(same_month, F.lit(2))
        .when((visitdate < init_date) & (gap <= F.lit(cutoff_days)), F.lit(3))
    )
    return F.when(
        tier.isNotNull(),
        F.struct(
            tier.alias("tier"),
            F.abs(gap).alias("gap"),
            (-F.unix_date(visitdate)).alias("neg_day"),
        ),
    )


def baseline_visits(
    visits_clean: DataFrame, initiations: DataFrame, cutoff_days: int = 183
) -> DataFrame:
    """One row per initiation with a ranked visit: ``base_visit``, ``tier``, ``gap``."""
    joined = visits_clean.join(initiations, "id")
    best = F.min(baseline_rank(F.col("visitdate"), F.col("init_date"), cutoff_days))
    return (
        joined.groupBy("id", "druggrp", "init_date")
        .agg(best.alias("best"))
        .where(F.col("best").isNotNull())
        .select(
            "id",
            "druggrp",
            "init_date",
            F.date_from_unix_date(-F.col("best.neg_day")).alias("base_visit"),
            F.col("best.tier").alias("tier"),
            F.col("best.gap").alias("gap"),
        )
    )


def baseline_cohort(
    visits: DataFrame,
    drug: DataFrame,
    target: str | Sequence[str],
    baseline_cutoff_days: int = 183,
    id_col: str = "id",
    visitdate_col: str = "visitdate",
    indexn_col: str = "indexn",
    index_total_col: str = "index_total",
    visit_order_col: str = "visit_seq",
    generic_key_col: str = "generic_key",
    init_generic_col: str = "init_generic",
    generic_start_date_col: str = "generic_start_date",
) -> DataFrame:
    """Visits from the baseline visit on, for initiators of ``target``.

    ``target`` is one key or a list of keys; with several, each key is its
    own cohort (``druggrp`` tells them apart) and later steps must group by
    ``("id", "druggrp")``. Output columns are :data:`COHORT_COLUMNS` plus
    ``visit_seq``, the visit order that later steps use to break ties.
    """
    targets = [target] if isinstance(target, str) else list(target)
    cv = clean_visits(visits, id_col, visitdate_col, indexn_col, index_total_col,
                      visit_order_col)
    inits = first_initiations(drug, targets, id_col, generic_key_col, init_generic_col,
                              generic_start_date_col)
    return cohort_from_initiations(cv, inits, baseline_cutoff_days)


def cohort_from_initiations(
    visits_clean: DataFrame, initiations: DataFrame, cutoff_days: int = 183
) -> DataFrame:
    """Cohort rows from clean visits and ``(id, druggrp, init_date)`` initiations."""
    joined = visits_clean.join(initiations, "id")
    w = Window.partitionBy("id", "druggrp")
    best = F.min(baseline_rank(F.col("visitdate"), F.col("init_date"), cutoff_days)).over(w)
    return (
        joined.withColumn("base_visit", F.date_from_unix_date(-best["neg_day"]))
        .where(F.col("visitdate") >= F.col("base_visit"))
        .select(*COHORT_COLUMNS, "visit_seq")
    )
