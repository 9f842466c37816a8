"""Steps 2 to 4: prior therapy, first stop and first switch.

Each step reduces the drug rows to at most one fact per patient (or per
patient and target drug) first, and only then meets the visit-level cohort:

* prior therapy - drug episodes, collapsed, then a backward as-of match to
  the initiation date;
* first stop - the earliest stop row, then a forward as-of match to the
  first visit on or after it;
* first switch - the first different eligible drug started on or after the
  visible stop, then the same forward match.

The forward match and the carried-forward flags are window aggregates over
the patient's rows, so the cohort is read once per step and keeps its
partitioning on ``id``. The as-of matches are equi-joins on ``id`` with the
date condition as a join residual, followed by a partial/final aggregate
that keeps one row per anchor; their size is linear in each patient's drug
history, never pairwise over visits.

``by`` names the grouping of cohort rows: ``("id",)`` for the cohort of a
single target drug, ``("id", "druggrp")`` when the cohorts of several
target drugs are stacked, so that each target is computed as if alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.codes import REASON_CATEGORY_COLS, REASON_COLS
from cohortflow.functions.dates import as_date
from cohortflow.functions.keys import normalise_key
from cohortflow.operators.checks import refuse_existing, require_columns
from cohortflow.operators.labels import carry_reason_labels

ELIGIBLE_CATEGORIES = (250, 390)

PRIOR_COLUMNS = (
    "base_prev_generic",
    *(f"base_prev_{r}" for r in REASON_COLS),
    *(f"base_prev_{r}" for r in REASON_CATEGORY_COLS),
)
STOP_COLUMNS = (
    "has_stop",
    "cumstop",
    "first_stop_date",
    *(f"stop_{r}" for r in REASON_COLS),
    *(f"stop_{r}" for r in REASON_CATEGORY_COLS),
)
SWITCH_COLUMNS = ("first_switch", "switchname", "switch_start_date", "cumswitch")


def _date(df: DataFrame, name: str):
    return as_date(df.schema[name].dataType, name)


def _reason_roles(reason_cols, reason_category_cols) -> dict:
    roles = {f"reason {i + 1}": (c, "number") for i, c in enumerate(reason_cols)}
    roles.update(
        {f"reason {i + 1} category": (c, "number") for i, c in enumerate(reason_category_cols)}
    )
    return roles


def _reasons(reason_cols, reason_category_cols):
    """Source reason columns renamed to the canonical ``reason_k[_category]``."""
    return [F.col(c).alias(REASON_COLS[i]) for i, c in enumerate(reason_cols)] + [
        F.col(c).alias(REASON_CATEGORY_COLS[i]) for i, c in enumerate(reason_category_cols)
    ]


# --------------------------------------------------------------------------- prior therapy


def collapse_episodes(
    drug: DataFrame,
    eligible_categories: Sequence[int] = ELIGIBLE_CATEGORIES,
    id_col: str = "id",
    generic_key_col: str = "generic_key",
    generic_start_date_col: str = "generic_start_date",
    drug_category_col: str = "drug_category",
    reason_cols: Sequence[str] = REASON_COLS,
    reason_category_cols: Sequence[str] = REASON_CATEGORY_COLS,
    drug_order_col: str = "drug_seq",
) -> DataFrame:
    """One row per eligible drug episode ``(id, generic_key, generic_start_date)``.

    A course can be spread over several rows. The episode's category is that
    of its last row in source order, and each reason field separately takes
    its last non-null value, so one episode can mix rows. A null key is an
    episode of its own. The drug rows are shuffled on ``id`` only, so the
    as-of match that follows reuses the partitioning.
    """
    require_columns(
        drug,
        {
            "id": (id_col, "key"),
            "drug key": (generic_key_col, "text"),
            "start date": (generic_start_date_col, "date"),
            "category": (drug_category_col, "number"),
            "order": (drug_order_col, "order"),
            **_reason_roles(reason_cols, reason_category_cols),
        },
        "collapse_episodes",
    )
    rows = drug.select(
        F.col(id_col).alias("id"),
        F.col(generic_key_col).alias("generic_key"),
        _date(drug, generic_start_date_col).alias("generic_start_date"),
        F.col(drug_category_col).alias("drug_category"),
        F.col(drug_order_col).alias("seq"),
        *_reasons(reason_cols, reason_category_cols),
    ).where(
        F.col("id").isNotNull()
        & F.col("generic_start_date").isNotNull()
        & F.col("drug_category").isin(*eligible_categories)
    )
    last_non_null = [
        F.max_by(c, F.when(F.col(c).isNotNull(), F.col("seq"))).alias(c)
        for c in (*REASON_COLS, *REASON_CATEGORY_COLS)
    ]
    return (
        rows.repartition("id")
        .groupBy("id", "generic_key", "generic_start_date")
        .agg(
            F.max_by("drug_category", "seq").alias("drug_category"),
            *last_non_null,
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def _reason_args(roles: dict) -> dict:
    return {k: v for k, v in roles.items() if k in ("reason_cols", "reason_category_cols")}


def prior_episode_asof(
    anchors: DataFrame, episodes: DataFrame, by: Sequence[str] = ("id",),
    anchors_distinct: bool = False,
) -> DataFrame:
    """Backward, strict, unbounded as-of match of each anchor to an episode.

    ``anchors`` has ``by`` and ``init_date``; ``episodes`` comes from
    :func:`collapse_episodes`. For each anchor the episode of the same ``id``
    with the greatest start strictly before ``init_date`` wins; ties on the
    start go to the smallest key in byte order, a null key last. There is no
    look-back limit; the episode need not have stopped and may be the target
    drug itself. Every anchor appears once, with nulls when nothing matches.
    ``anchors_distinct`` says the anchors are already one row each, which
    spares a shuffle.
    """
    keys = list(dict.fromkeys([*by, "init_date"]))
    a = anchors.select(*keys)
    if not anchors_distinct:
        a = a.distinct()
    e = episodes.select(
        F.col("id").alias("_eid"),
        F.struct(
            (-F.unix_date("generic_start_date")).alias("neg_start"),
            F.col("generic_key").isNull().alias("key_is_null"),
            F.col("generic_key").alias("key"),
            F.col("generic_start_date").alias("start"),
            *[F.col(c) for c in (*REASON_COLS, *REASON_CATEGORY_COLS)],
        ).alias("ep"),
    )
    matched = a.join(
        e,
        (a["id"] == e["_eid"]) & (e["ep.start"] < a["init_date"]),
        "left",
    )
    best = matched.groupBy(*keys).agg(F.min("ep").alias("ep"))
    return best.select(
        *keys,
        F.col("ep.key").alias("prev_generic"),
        F.col("ep.start").alias("prev_start_date"),
        *[F.col(f"ep.{c}").alias(c) for c in (*REASON_COLS, *REASON_CATEGORY_COLS)],
    )


def attach_prior(cohort: DataFrame, prior: DataFrame, by: Sequence[str] = ("id",)) -> DataFrame:
    """Left-join a :func:`prior_episode_asof` result as the ``base_prev_*`` columns."""
    refuse_existing(cohort, PRIOR_COLUMNS, "prior_therapy")
    keys = list(dict.fromkeys([*by, "init_date"]))
    facts = prior.select(
        *keys,
        F.col("prev_generic").alias("base_prev_generic"),
        *[F.col(c).alias(f"base_prev_{c}") for c in (*REASON_COLS, *REASON_CATEGORY_COLS)],
    )
    return cohort.join(facts, keys, "left").select(*cohort.columns, *PRIOR_COLUMNS)


def prior_therapy(
    base_visit_df: DataFrame,
    drug: DataFrame,
    eligible_categories: Sequence[int] = ELIGIBLE_CATEGORIES,
    by: Sequence[str] = ("id",),
    anchors: DataFrame | None = None,
    **roles,
) -> DataFrame:
    """Step 2: the latest eligible episode started before initiation, per cohort row.

    ``roles`` are :func:`collapse_episodes`' column arguments. ``anchors``
    (``by`` plus ``init_date``) may be given when the initiations are at
    hand, which spares a second pass over the cohort.
    """
    require_columns(base_visit_df, {"init date": ("init_date", "date")}, "prior_therapy")
    refuse_existing(base_visit_df, PRIOR_COLUMNS, "prior_therapy")
    episodes = collapse_episodes(drug, eligible_categories, **roles)
    if anchors is None:
        anchors = base_visit_df
    out = attach_prior(base_visit_df, prior_episode_asof(anchors, episodes, by), by)
    return carry_reason_labels(out, drug, **_reason_args(roles))


# --------------------------------------------------------------------------- first stop


def first_stop_events(
    drug: DataFrame,
    target_generic_keys: Sequence[str] | None,
    id_col: str = "id",
    generic_key_col: str = "generic_key",
    generic_stop_date_col: str = "generic_stop_date",
    reason_cols: Sequence[str] = REASON_COLS,
    reason_category_cols: Sequence[str] = REASON_CATEGORY_COLS,
    drug_order_col: str = "drug_seq",
    per_key: bool = False,
) -> DataFrame:
    """The whole row of each patient's earliest stop.

    Stops are rows with a patient and a stop date, limited to
    ``target_generic_keys`` (exact match) unless that is ``None``, when a
    stop of any drug counts; an empty list gives no stops. The earliest stop
    date wins, then the smallest source order, and all six reasons come from
    that row, nulls included. The stop is never compared with an initiation.
    With ``per_key`` the result has one row per patient and key, the key
    named ``druggrp``, for stacked cohorts of several targets.

    Output: ``id`` (and ``druggrp``), ``stop_date``, ``drug_seq`` and the
    six canonical reason columns.
    """
    require_columns(
        drug,
        {
            "id": (id_col, "key"),
            "drug key": (generic_key_col, "text"),
            "stop date": (generic_stop_date_col, "date"),
            "order": (drug_order_col, "order"),
            **_reason_roles(reason_cols, reason_category_cols),
        },
        "first_stop_events",
    )
    rows = drug.select(
        F.col(id_col).alias("id"),
        F.col(generic_key_col).alias("druggrp"),
        _date(drug, generic_stop_date_col).alias("stop_date"),
        F.col(drug_order_col).alias("drug_seq"),
        *_reasons(reason_cols, reason_category_cols),
    ).where(F.col("id").isNotNull() & F.col("stop_date").isNotNull())
    if target_generic_keys is not None:
        keys = list(target_generic_keys)
        rows = rows.where(F.col("druggrp").isin(*keys) if keys else F.lit(False))
    group = ["id", "druggrp"] if per_key else ["id"]
    payload = ("stop_date", "drug_seq", *REASON_COLS, *REASON_CATEGORY_COLS)
    first = rows.groupBy(*group).agg(F.min(F.struct(*payload)).alias("s"))
    return first.select(*group, *[F.col(f"s.{c}").alias(c) for c in payload])


def map_event_to_visits(
    df: DataFrame, event_col: str, by: Sequence[str], visitdate_col: str = "visitdate"
):
    """Forward as-of match of a per-patient event date to the patient's visits.

    Returns ``(event_visit, hit, since)`` columns: the earliest visit date on
    or after the event (null when none), whether the row is on that date,
    and whether the row is on or after it. Rows with a null visit date sort
    last, so they count as after the event visit.
    """
    w = Window.partitionBy(*by)
    visit = F.col(visitdate_col)
    event_visit = F.min(F.when(visit >= F.col(event_col), visit)).over(w)
    hit = F.coalesce(visit == event_visit, F.lit(False))
    since = event_visit.isNotNull() & (visit.isNull() | (visit >= event_visit))
    return event_visit, hit, since


def attach_first_stop(cohort: DataFrame, stops: DataFrame, by: Sequence[str] = ("id",)) -> DataFrame:
    """Mark the stop visit and carry the stop date and reasons forward from it.

    ``has_stop`` is 1 on every row on the stop visit's date; ``cumstop`` is
    1 from it on; the date and reasons show only where ``cumstop`` is 1, so a
    stop after the last visit leaves no trace. No row is added or dropped.
    """
    refuse_existing(cohort, STOP_COLUMNS, "first_stop")
    payload = ("stop_date", *REASON_COLS, *REASON_CATEGORY_COLS)
    facts = stops.select(*by, *[F.col(c).alias(f"_s_{c}") for c in payload])
    j = cohort.join(facts, list(by), "left")
    _, hit, since = map_event_to_visits(j, "_s_stop_date", by)
    j = j.withColumns({"_hit": hit, "_since": since})
    shown = {f"stop_{c}": F.when(F.col("_since"), F.col(f"_s_{c}")) for c in (*REASON_COLS,
                                                                         *REASON_CATEGORY_COLS)}
    return j.select(
        *cohort.columns,
        F.col("_hit").cast("int").alias("has_stop"),
        F.col("_since").cast("int").alias("cumstop"),
        F.when(F.col("_since"), F.col("_s_stop_date")).alias("first_stop_date"),
        *[v.alias(k) for k, v in shown.items()],
    )


def first_stop(
    visit_df: DataFrame,
    drug: DataFrame,
    target_generic_keys: Sequence[str] | None = None,
    by: Sequence[str] = ("id",),
    **roles,
) -> DataFrame:
    """Step 3: first stop mapped to its visit and carried forward.

    With ``target_generic_keys=None`` a stop of any drug counts. A stop from
    an earlier course of the drug, before the initiation, counts too, so a
    patient can show as stopped from the baseline row on.
    """
    require_columns(visit_df, {"visit date": ("visitdate", "date")}, "first_stop")
    refuse_existing(visit_df, STOP_COLUMNS, "first_stop")
    per_key = "druggrp" in by
    stops = first_stop_events(drug, target_generic_keys, per_key=per_key, **roles)
    return carry_reason_labels(attach_first_stop(visit_df, stops, by), drug, **_reason_args(roles))


# --------------------------------------------------------------------------- first switch


def switch_candidates(
    drug: DataFrame,
    eligible_categories: Sequence[int] = ELIGIBLE_CATEGORIES,
    id_col: str = "id",
    generic_key_col: str = "generic_key",
    generic_start_date_col: str = "generic_start_date",
    drug_category_col: str = "drug_category",
    drug_order_col: str = "drug_seq",
) -> DataFrame:
    """Eligible drug starts that could be a switch: ``id, key, key_std, start, seq``."""
    require_columns(
        drug,
        {
            "id": (id_col, "key"),
            "drug key": (generic_key_col, "text"),
            "start date": (generic_start_date_col, "date"),
            "category": (drug_category_col, "number"),
            "order": (drug_order_col, "order"),
        },
        "switch_candidates",
    )
    return drug.select(
        F.col(id_col).alias("id"),
        F.col(generic_key_col).alias("key"),
        normalise_key(generic_key_col).alias("key_std"),
        _date(drug, generic_start_date_col).alias("start"),
        F.col(drug_order_col).alias("seq"),
        F.col(drug_category_col).alias("category"),
    ).where(
        F.col("id").isNotNull()
        & F.col("key").isNotNull()
        & F.col("start").isNotNull()
        & F.col("category").isin(*eligible_categories)
    ).drop("category")


def next_different_drug(
    context: DataFrame, candidates: DataFrame, by: Sequence[str] = ("id",)
) -> DataFrame:
    """Forward as-of match with a key inequality.

    ``context`` holds ``by``, ``stop_date`` and ``druggrp``. The switch is
    the candidate of the same patient started on or after the stop whose
    normalised key differs from the normalised ``druggrp``: the earliest
    start, then the smallest normalised key, then the smallest source order.
    A restart of the same drug is skipped and does not block a later switch.
    Output ``by, stop_date, switchname`` (raw key) ``, switch_start_date``;
    patients without a candidate are absent.
    """
    ctx = context.select(*by, "stop_date", normalise_key("druggrp").alias("_grp_std"))
    c = candidates.select(
        F.col("id").alias("_cid"),
        F.struct("start", "key_std", "seq", "key").alias("cand"),
    )
    j = ctx.join(
        c,
        (ctx["id"] == c["_cid"])
        & (c["cand.start"] >= ctx["stop_date"])
        & (c["cand.key_std"] != ctx["_grp_std"]),
        "inner",
    )
    best = j.groupBy(*by, "stop_date").agg(F.min("cand").alias("cand"))
    return best.select(
        *by,
        "stop_date",
        F.col("cand.key").alias("switchname"),
        F.col("cand.start").alias("switch_start_date"),
    )


def switch_context(cohort: DataFrame, by: Sequence[str] = ("id",)) -> DataFrame:
    """Stop date and drug from each patient's first row with a visible stop."""
    ok = (
        F.col("id").isNotNull()
        & F.col("visitdate").isNotNull()
        & F.col("first_stop_date").isNotNull()
        & F.col("druggrp").isNotNull()
    )
    first = F.min(F.when(ok, F.struct("visitdate", "visit_seq", "first_stop_date", "druggrp")))
    return (
        cohort.groupBy(*by)
        .agg(first.alias("c"))
        .where(F.col("c").isNotNull())
        .select(*by, F.col("c.first_stop_date").alias("stop_date"),
                F.col("c.druggrp").alias("druggrp"))
    )


def attach_first_switch(
    cohort: DataFrame,
    switches: DataFrame,
    by: Sequence[str] = ("id",),
    require_visible_stop: bool = False,
) -> DataFrame:
    """Map the switch to the first visit on or after its start and carry it forward.

    With ``require_visible_stop`` the switch counts only for patients whose
    stop is visible (some row has ``cumstop = 1``); this lets a chain compute
    switches from the stop rows directly instead of from the cohort.
    """
    refuse_existing(cohort, SWITCH_COLUMNS, "first_switch")
    facts = switches.select(
        *by,
        F.col("switchname").alias("_w_name"),
        F.col("switch_start_date").alias("_w_start"),
    )
    j = cohort.join(facts, list(by), "left")
    if require_visible_stop:
        visible = F.max("cumstop").over(Window.partitionBy(*by)) == 1
        j = j.withColumn("_w_start", F.when(visible, F.col("_w_start")))
    _, hit, since = map_event_to_visits(j, "_w_start", by)
    j = j.withColumns({"_hit": hit, "_since": since})
    return j.select(
        *cohort.columns,
        F.col("_hit").cast("int").alias("first_switch"),
        F.when(F.col("_since"), F.col("_w_name")).alias("switchname"),
        F.when(F.col("_since"), F.col("_w_start")).alias("switch_start_date"),
        F.col("_since").cast("int").alias("cumswitch"),
    )


def first_switch(
    visit_df: DataFrame,
    drug: DataFrame,
    eligible_categories: Sequence[int] = ELIGIBLE_CATEGORIES,
    by: Sequence[str] = ("id",),
    **roles,
) -> DataFrame:
    """Step 4: first different eligible drug started on or after the visible stop.

    The context is each patient's first row with a visible stop; without
    one there is no switch. Keys are compared trimmed and lower-cased, but
    ``switchname`` is the raw key. There is no maximum gap; a drug added
    before the stop is not a switch.
    """
    require_columns(
        visit_df,
        {"first stop date": ("first_stop_date", "date"), "drug group": ("druggrp", "text")},
        "first_switch",
    )
    refuse_existing(visit_df, SWITCH_COLUMNS, "first_switch")
    cands = switch_candidates(drug, eligible_categories, **roles)
    switches = next_different_drug(switch_context(visit_df, by), cands, by)
    return attach_first_switch(visit_df, switches, by)
