"""Treatment response from disease measures: ACR20, 50 and 70, and their modified forms.

A patient responds when tender and swollen joint counts and enough of the other
measures have improved by 20, 50 or 70 percent since baseline. The modified form does
without the laboratory value, so it needs one improved measure less.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.operators.checks import refuse_existing

JOINTS = ("tender", "swollen")
OTHERS = ("pain", "patient_global", "physician_global", "haq", "crp")
LABORATORY = "crp"
PERCENTS = (20, 50, 70)


def improved(now: Column, base: Column, percent: int) -> Column:
    """Whether a measure fell by ``percent`` since baseline; null if either value is missing."""
    return F.when(now.isNotNull() & base.isNotNull(), (base > 0) & (100 * now <= (100 - percent) * base))


def responds(joints: Sequence[Column], others: Sequence[Column], at_least: int) -> Column:
    """1 if all joint counts and ``at_least`` of the others improved, 0 if not, null if missing ones decide."""

    def holds(unknown: bool) -> Column:
        known = [[F.coalesce(c, F.lit(unknown)) for c in group] for group in (joints, others)]
        enough = sum((c.cast("int") for c in known[1]), F.lit(0)) >= at_least
        return F.array(*known[0], enough)

    surely, maybe = (F.forall(holds(unknown), lambda c: c) for unknown in (False, True))
    return F.when(surely == maybe, surely.cast("int"))


def baseline_measures(cohort: DataFrame, measures: Sequence[str], by: Sequence[str] = ("id",)) -> DataFrame:
    """Add ``base_<measure>``: its value on the baseline visit, the first by visit number if there are several."""
    refuse_existing(cohort, [f"base_{m}" for m in measures], "baseline measures")
    row = F.struct("indexn", "index_total", F.struct(*measures).alias("measures"))
    first = F.min(F.when(F.col("visitdate") == F.col("base_visit"), row)).over(Window.partitionBy(*by))
    return cohort.withColumn("_first", first).select(
        *cohort.columns, *[F.col(f"_first.measures.{m}").alias(f"base_{m}") for m in measures])


def acr_response(cohort: DataFrame, by: Sequence[str] = ("id",)) -> DataFrame:
    """Add baseline values and ``acr20`` to ``macr70`` to a cohort that has the seven measures."""
    out = baseline_measures(cohort, JOINTS + OTHERS, by)
    better = {(m, p): improved(F.col(m), F.col(f"base_{m}"), p) for m in JOINTS + OTHERS for p in PERCENTS}
    clinical = [m for m in OTHERS if m != LABORATORY]
    return out.select("*", *[
        responds([better[m, p] for m in JOINTS], [better[m, p] for m in others], at_least).alias(f"{name}{p}")
        for name, others, at_least in (("acr", OTHERS, 3), ("macr", clinical, 2)) for p in PERCENTS])
