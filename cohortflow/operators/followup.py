"""Step 5: the visits that stand for the 6, 12, 18 and 24 month follow-ups.

Each follow-up window is an inclusive range of days since initiation with a
target day. Per patient and window, among the visits in the window:

* the patient's first stop ``S`` (least non-null ``first_stop_date``, in days
  since the initiation date of the patient's first row) is before the
  window - the first visit;
* ``S`` is inside the window - the first visit on or after ``S``, else the
  last visit before it;
* there is no stop, or it is after the window - the visit nearest the
  target day, ties to the later visit.

All three rules reduce to one ascending sort key per visit (``(0, day,
seq)``, ``(1, -day, -seq)`` or ``(|fu_days - target|, -day, -seq)``), so a
window's choice is the row whose key equals the patient's minimum: one
``min`` per window inside a single window aggregate over the patient, with
no per-patient callback and no join back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.operators.checks import refuse_existing, require_columns

# (label, first day, last day, target day), inclusive bounds.
DEFAULT_WINDOWS = ((6, 91, 274, 183), (12, 275, 457, 365), (18, 458, 638, 548), (24, 639, 819, 730))
# The windows the registry jobs pass: day 274 belongs to month 12.
SCRIPT_WINDOWS = ((6, 91, 273, 183), (12, 274, 457, 365), (18, 458, 638, 548), (24, 639, 819, 730))


def windows_overlap(windows: Sequence[tuple[int, int, int, int]]) -> bool:
    spans = sorted((lo, hi) for _, lo, hi, _ in windows)
    return any(spans[i + 1][0] <= spans[i][1] for i in range(len(spans) - 1))


def _pick_key(fu_days: Column, stop_days: Column, day: Column, seq: Column, lo: int, hi: int,
              target: int) -> Column:
    """Sort key of a candidate visit in window ``[lo, hi]``; null outside it."""
    forward = F.struct(F.lit(0).alias("k"), day.alias("d"), seq.alias("s"))
    backward = F.struct(F.lit(1).alias("k"), (-day).alias("d"), (-seq).alias("s"))
    nearest = F.struct(F.abs(fu_days - F.lit(target)).alias("k"), (-day).alias("d"),
                       (-seq).alias("s"))
    stop_before = stop_days < F.lit(lo)
    stop_inside = stop_days.between(lo, hi)
    key = (
        F.when(stop_before, forward)
        .when(stop_inside & (fu_days >= stop_days), forward)
        .when(stop_inside, backward)
        .otherwise(nearest)
    )
    return F.when(fu_days.between(lo, hi), key)


def followup_choices(
    df: DataFrame,
    windows: Sequence[tuple[int, int, int, int]] = DEFAULT_WINDOWS,
    by: Sequence[str] = ("id",),
    visitdate_col: str = "visitdate",
    init_date_col: str = "init_date",
    stop_date_col: str = "first_stop_date",
    visit_order_col: str = "visit_seq",
) -> DataFrame:
    """Add ``fu_days``, ``_stop_days`` and per window ``_pick_<label>`` / ``_n_<label>``.

    ``_pick_<label>`` is true on the row the window chooses, ``_n_<label>``
    counts the window's candidate rows of the patient.
    """
    require_columns(
        df,
        {
            "visit date": (visitdate_col, "date"),
            "init date": (init_date_col, "date"),
            "stop date": (stop_date_col, "date"),
            "visit order": (visit_order_col, "order"),
        },
        "followup",
    )
    refuse_existing(df, ["fu_days", "fu_grp"], "followup")
    w = Window.partitionBy(*by)
    visit, seq = F.col(visitdate_col), F.col(visit_order_col)
    first_init = F.min_by(
        F.col(init_date_col), F.struct(visit.isNull(), visit, seq)
    ).over(w)
    stop = F.min(F.col(stop_date_col)).over(w)
    out = df.withColumns(
        {
            "fu_days": F.datediff(visit, F.col(init_date_col)),
            "_stop_days": F.datediff(stop, first_init),
            "_day": F.unix_date(visit),
        }
    )
    keys = {
        label: _pick_key(F.col("fu_days"), F.col("_stop_days"), F.col("_day"), seq, lo, hi, t)
        for label, lo, hi, t in windows
    }
    out = out.withColumns({f"_key_{label}": k for label, k in keys.items()})
    out = out.withColumns(
        {
            **{f"_best_{label}": F.min(f"_key_{label}").over(w) for label in keys},
            **{f"_n_{label}": F.count(f"_key_{label}").over(w) for label in keys},
        }
    )
    out = out.withColumns(
        {
            f"_pick_{label}": F.coalesce(F.col(f"_key_{label}") == F.col(f"_best_{label}"),
                                         F.lit(False))
            for label in keys
        }
    )
    return out.drop("_day", *[f"_key_{label}" for label in keys],
                    *[f"_best_{label}" for label in keys])


def followup_visits(
    visit_df: DataFrame,
    windows: Sequence[tuple[int, int, int, int]] = DEFAULT_WINDOWS,
    by: Sequence[str] = ("id",),
    **roles,
) -> DataFrame:
    """Input plus ``fu_days`` (may be negative) and ``fu_grp`` (null unless chosen).

    With disjoint windows each input row appears once. Overlapping windows
    can choose one row twice; then the row appears once per window, as in
    :func:`followup_overlap`.
    """
    if windows_overlap(windows):
        return followup_overlap(visit_df, windows, by, **roles)
    picked = followup_choices(visit_df, windows, by, **roles)
    fu_grp = F.lit(None).cast("int")
    for label, *_ in reversed(list(windows)):
        fu_grp = F.when(F.col(f"_pick_{label}"), F.lit(label)).otherwise(fu_grp)
    return picked.select(*visit_df.columns, "fu_days", fu_grp.alias("fu_grp"))


def followup_overlap(
    visit_df: DataFrame,
    windows: Sequence[tuple[int, int, int, int]] = DEFAULT_WINDOWS,
    by: Sequence[str] = ("id",),
    **roles,
) -> DataFrame:
    """One row per input row and per window that chose it; unchosen rows once with null."""
    picked = followup_choices(visit_df, windows, by, **roles)
    labels = F.array_compact(
        F.array(*[F.when(F.col(f"_pick_{label}"), F.lit(label)) for label, *_ in windows])
    )
    return picked.select(
        *visit_df.columns, "fu_days", F.explode_outer(labels).alias("fu_grp")
    )


def followup_picks(
    visit_df: DataFrame,
    windows: Sequence[tuple[int, int, int, int]] = DEFAULT_WINDOWS,
    by: Sequence[str] = ("id",),
    **roles,
) -> DataFrame:
    """One row per patient and window with a candidate: the chosen row's columns,
    ``fu_days``, ``fu_grp``, ``n_candidates`` and ``stop_days``."""
    picked = followup_choices(visit_df, windows, by, **roles)
    labels = F.array_compact(
        F.array(*[F.when(F.col(f"_pick_{label}"), F.lit(label)) for label, *_ in windows])
    )
    exploded = picked.select("*", F.explode(labels).alias("fu_grp"))
    n = F.lit(None).cast("long")
    for label, *_ in windows:
        n = F.when(F.col("fu_grp") == label, F.col(f"_n_{label}")).otherwise(n)
    return exploded.select(
        *visit_df.columns,
        "fu_days",
        "fu_grp",
        n.alias("n_candidates"),
        F.col("_stop_days").alias("stop_days"),
    )


def followup_candidates(
    visit_df: DataFrame,
    windows: Sequence[tuple[int, int, int, int]] = DEFAULT_WINDOWS,
    visitdate_col: str = "visitdate",
    init_date_col: str = "init_date",
) -> DataFrame:
    """Range match of visits to windows: one row per row and window holding its ``fu_days``."""
    fu = F.datediff(F.col(visitdate_col), F.col(init_date_col))
    hits = F.array_compact(
        F.array(*[F.when(fu.between(lo, hi), F.lit(label)) for label, lo, hi, _ in windows])
    )
    return visit_df.select("*", fu.alias("fu_days"), F.explode(hits).alias("fu_grp"))
