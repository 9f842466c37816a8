"""The five cohort steps chained into one lazy plan.

``initiator_cohort`` builds the visit-level analysis table of a target drug:
baseline visit, prior therapy, first stop, first switch and follow-up
visits. The steps are the operators of :mod:`cohortflow.operators`; the
chain differs from calling them one after another only in where the
per-patient facts come from. Every drug-side fact (initiation, prior
episode, first stop, first switch) is reduced to one row per patient from
the drug rows alone and joined onto the cohort once, and everything that
depends on the patient's visits is a window over the same ``id``
partitioning. So the visits are shuffled once, each drug-side fact once, and
the cohort is never recomputed for a second branch of the plan.

The same chain runs on exposure rows (start/stop per row) and on an event
log (one date per row plus markers) through :class:`DrugRoles`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.operators.baseline import (
    clean_visits,
    cohort_from_initiations,
    first_initiations,
)
from cohortflow.operators.checks import require_columns
from cohortflow.operators.followup import SCRIPT_WINDOWS, followup_visits
from cohortflow.operators.labels import carry_reason_labels
from cohortflow.operators.therapy import (
    ELIGIBLE_CATEGORIES,
    REASON_CATEGORY_COLS,
    REASON_COLS,
    attach_first_stop,
    attach_first_switch,
    attach_prior,
    collapse_episodes,
    first_stop_events,
    next_different_drug,
    prior_episode_asof,
    switch_candidates,
)

COHORT_OUTPUT = (
    "id", "visitdate", "init_date", "base_visit", "indexn", "index_total", "druggrp",
    "base_prev_generic", "base_prev_reason_1", "base_prev_reason_2", "base_prev_reason_3",
    "base_prev_reason_1_category", "base_prev_reason_2_category", "base_prev_reason_3_category",
    "has_stop", "cumstop", "first_stop_date", "stop_reason_1", "stop_reason_2", "stop_reason_3",
    "stop_reason_1_category", "stop_reason_2_category", "stop_reason_3_category",
    "first_switch", "switchname", "switch_start_date", "cumswitch", "fu_days", "fu_grp",
)


@dataclass(frozen=True)
class DrugRoles:
    """Which drug-table column plays which role in the chain.

    ``init_start_col`` dates initiations (step 1), ``episode_start_col``
    dates prior episodes (step 2), ``stop_col`` the stops (step 3) and
    ``switch_start_col`` the switch starts (step 4).
    """

    id_col: str = "id"
    key_col: str = "generic_key"
    init_col: str = "init_generic"
    init_start_col: str = "generic_start_date"
    episode_start_col: str = "generic_start_date"
    stop_col: str = "generic_stop_date"
    switch_start_col: str = "generic_start_date"
    category_col: str = "drug_category"
    reason_cols: tuple[str, ...] = REASON_COLS
    reason_category_cols: tuple[str, ...] = REASON_CATEGORY_COLS
    order_col: str = "drug_seq"

    def check(self, drug: DataFrame) -> None:
        roles = {
            "id": (self.id_col, "key"),
            "drug key": (self.key_col, "text"),
            "initiation flag": (self.init_col, "number"),
            "initiation date": (self.init_start_col, "date"),
            "episode date": (self.episode_start_col, "date"),
            "stop date": (self.stop_col, "date"),
            "switch start": (self.switch_start_col, "date"),
            "category": (self.category_col, "number"),
            "order": (self.order_col, "order"),
        }
        roles.update({f"reason {i + 1}": (c, "number") for i, c in enumerate(self.reason_cols)})
        roles.update(
            {f"reason {i + 1} category": (c, "number")
             for i, c in enumerate(self.reason_category_cols)}
        )
        require_columns(drug, roles, "drug table")


# Exposure rows: one row per drug course segment with start and stop.
EXPOSURE_ROLES = DrugRoles()

# Recoded event log: steps 1 and 2 date every event by its own date, so a
# stop event can be the prior episode; steps 3 and 4 use the marker dates.
EVENT_LOG_ROLES = DrugRoles(
    key_col="drugkey",
    init_col="init",
    init_start_col="drug_date",
    episode_start_col="drug_date",
    stop_col="drug_stop_date",
    switch_start_col="drug_start_date",
    reason_cols=("reason1", "reason2", "reason3"),
    reason_category_cols=("reason1_3cat", "reason2_3cat", "reason3_3cat"),
    order_col="event_id",
)

STEPS = ("baseline", "prior", "stop", "switch", "followup")

VISIT_ROLES = {
    "id": ("id", "key"),
    "visit date": ("visitdate", "date"),
    "visit number": ("indexn", "number"),
    "visit count": ("index_total", "number"),
    "visit order": ("visit_seq", "order"),
}


def initiator_cohort(
    visits: DataFrame,
    drug: DataFrame,
    target: str | Sequence[str],
    roles: DrugRoles = EXPOSURE_ROLES,
    baseline_cutoff_days: int = 183,
    eligible_categories: Sequence[int] = ELIGIBLE_CATEGORIES,
    windows: Sequence[tuple[int, int, int, int]] = SCRIPT_WINDOWS,
    through: str = "followup",
) -> DataFrame:
    """Visit-level analysis table for one target drug, or several stacked.

    With one target, stops of that key count and steps group by patient.
    With a list of targets each is computed as if alone - its own
    initiation, stops of its own key, switches away from it - and
    ``druggrp`` tells the stacked cohorts apart. Columns are
    :data:`COHORT_OUTPUT` plus ``visit_seq``, the visit order. ``through``
    stops the chain early: ``"baseline"``, ``"prior"``, ``"stop"`` or
    ``"switch"`` return the columns up to that step (plus ``visit_seq``).
    """
    if through not in STEPS:
        raise ValueError(f"through must be one of {STEPS}, got {through!r}")
    require_columns(visits, VISIT_ROLES, "visits table")
    roles.check(drug)
    targets = [target] if isinstance(target, str) else list(dict.fromkeys(target))
    stacked = not isinstance(target, str)
    by = ("id", "druggrp") if stacked else ("id",)

    visits_clean = clean_visits(visits)
    inits = first_initiations(drug, targets, roles.id_col, roles.key_col, roles.init_col,
                              roles.init_start_col)
    cohort = cohort_from_initiations(visits_clean, inits, baseline_cutoff_days)
    if through == "baseline":
        return cohort

    episodes = collapse_episodes(
        drug, eligible_categories, roles.id_col, roles.key_col, roles.episode_start_col,
        roles.category_col, roles.reason_cols, roles.reason_category_cols, roles.order_col,
    )
    anchors = inits.select(*by, "init_date")
    prior = prior_episode_asof(anchors, episodes, by, anchors_distinct=True)
    labels = (drug, roles.reason_cols, roles.reason_category_cols)
    cohort = carry_reason_labels(attach_prior(cohort, prior, by), *labels)
    if through == "prior":
        return cohort

    stops = first_stop_events(
        drug, targets, roles.id_col, roles.key_col, roles.stop_col, roles.reason_cols,
        roles.reason_category_cols, roles.order_col, per_key=stacked,
    )
    cohort = carry_reason_labels(attach_first_stop(cohort, stops, by), *labels)
    if through == "stop":
        return cohort

    context = stops if stacked else stops.withColumn("druggrp", F.lit(targets[0]))
    candidates = switch_candidates(
        drug, eligible_categories, roles.id_col, roles.key_col, roles.switch_start_col,
        roles.category_col, roles.order_col,
    )
    context = context.select(*dict.fromkeys([*by, "stop_date", "druggrp"]))
    switches = next_different_drug(context, candidates, by)
    cohort = attach_first_switch(cohort, switches, by, require_visible_stop=True)
    if through == "switch":
        return cohort

    cohort = followup_visits(cohort, windows, by)
    return cohort.select(*COHORT_OUTPUT, "visit_seq")
