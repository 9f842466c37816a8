"""Reference SQL of the queries, for checking the Spark plans against DuckDB.

The SQL runs over views named like the tables (``visits``,
``drug_exposures``, ...). It states each rule literally - joins, filters and
``row_number`` over an explicit ordering - and shares none of the Spark
side's shortcuts (struct keys, fused facts, window tricks), so agreement is
evidence that both say the same thing.
"""

from __future__ import annotations

# Leading or trailing white space, Unicode included, in RE2 syntax.
_EDGE_SPACE = r"^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$"


def _norm(expr: str) -> str:
    return f"lower(regexp_replace({expr}, '{_EDGE_SPACE}', '', 'g'))"


def _windows_sql(windows) -> str:
    return " UNION ALL ".join(
        f"SELECT {label} AS label, {lo} AS lo, {hi} AS hi, {t} AS target"
        for label, lo, hi, t in windows
    )


DEFAULT_WINDOWS = ((6, 91, 274, 183), (12, 275, 457, 365), (18, 458, 638, 548), (24, 639, 819, 730))
SCRIPT_WINDOWS = ((6, 91, 273, 183), (12, 274, 457, 365), (18, 458, 638, 548), (24, 639, 819, 730))


def exposure_chain(target: str = "upadinib", cutoff: int = 183, cats: str = "250, 390",
                   windows=SCRIPT_WINDOWS) -> str:
    """CTEs of the five steps on ``visits`` and ``drug_exposures``."""
    return f"""
WITH cv AS (
  SELECT id, visitdate, indexn, index_total, min(visit_seq) AS visit_seq
  FROM visits WHERE id IS NOT NULL AND visitdate IS NOT NULL
  GROUP BY id, visitdate, indexn, index_total
),
inits AS (
  SELECT id, min(generic_start_date) AS init_date FROM drug_exposures
  WHERE init_generic = 1 AND generic_key = '{target}' AND id IS NOT NULL
    AND generic_start_date IS NOT NULL
  GROUP BY id
),
ranked AS (
  SELECT cv.*, i.init_date,
    CASE WHEN cv.visitdate = i.init_date THEN 1
         WHEN year(cv.visitdate) = year(i.init_date)
              AND month(cv.visitdate) = month(i.init_date) THEN 2
         WHEN cv.visitdate < i.init_date AND i.init_date - cv.visitdate <= {cutoff} THEN 3
    END AS tier,
    abs(i.init_date - cv.visitdate) AS gap
  FROM cv JOIN inits i ON cv.id = i.id
),
base AS (
  SELECT id, init_date, visitdate AS base_visit, tier, gap FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY tier, gap, visitdate DESC) AS rn
    FROM ranked WHERE tier IS NOT NULL
  ) WHERE rn = 1
),
cohort AS (
  SELECT r.id, r.visitdate, b.init_date, b.base_visit, r.indexn, r.index_total,
         '{target}' AS druggrp, r.visit_seq
  FROM ranked r JOIN base b ON r.id = b.id
  WHERE r.visitdate >= b.base_visit
),
ep_rows AS (
  SELECT * FROM drug_exposures
  WHERE id IS NOT NULL AND generic_start_date IS NOT NULL AND drug_category IN ({cats})
),
episodes AS (
  SELECT id, generic_key, generic_start_date,
    arg_max(drug_category, drug_seq) AS drug_category,
    arg_max(reason_1, drug_seq) FILTER (WHERE reason_1 IS NOT NULL) AS reason_1,
    arg_max(reason_2, drug_seq) FILTER (WHERE reason_2 IS NOT NULL) AS reason_2,
    arg_max(reason_3, drug_seq) FILTER (WHERE reason_3 IS NOT NULL) AS reason_3,
    arg_max(reason_1_category, drug_seq) FILTER (WHERE reason_1_category IS NOT NULL)
      AS reason_1_category,
    arg_max(reason_2_category, drug_seq) FILTER (WHERE reason_2_category IS NOT NULL)
      AS reason_2_category,
    arg_max(reason_3_category, drug_seq) FILTER (WHERE reason_3_category IS NOT NULL)
      AS reason_3_category,
    count(*) AS n_rows
  FROM ep_rows GROUP BY id, generic_key, generic_start_date
),
prior AS (
  SELECT * FROM (
    SELECT i.id, i.init_date, e.generic_key AS prev_generic, e.generic_start_date AS prev_start_date,
      e.reason_1, e.reason_2, e.reason_3, e.reason_1_category, e.reason_2_category,
      e.reason_3_category,
      row_number() OVER (PARTITION BY i.id
                         ORDER BY e.generic_start_date DESC, e.generic_key ASC NULLS LAST) AS rn
    FROM inits i JOIN episodes e ON e.id = i.id AND e.generic_start_date < i.init_date
  ) WHERE rn = 1
),
stop AS (
  SELECT * FROM (
    SELECT id, drug_seq, generic_stop_date AS stop_date, reason_1, reason_2, reason_3,
      reason_1_category, reason_2_category, reason_3_category,
      row_number() OVER (PARTITION BY id ORDER BY generic_stop_date, drug_seq) AS rn
    FROM drug_exposures
    WHERE id IS NOT NULL AND generic_stop_date IS NOT NULL AND generic_key = '{target}'
  ) WHERE rn = 1
),
stop_visit AS (
  SELECT c.id, min(c.visitdate) AS stop_visit
  FROM cohort c JOIN stop s ON c.id = s.id WHERE c.visitdate >= s.stop_date GROUP BY c.id
),
switch AS (
  SELECT * FROM (
    SELECT s.id, d.generic_key AS switchname, d.generic_start_date AS switch_start_date,
      row_number() OVER (PARTITION BY s.id
        ORDER BY d.generic_start_date, {_norm('d.generic_key')}, d.drug_seq) AS rn
    FROM stop s JOIN stop_visit v ON s.id = v.id
    JOIN drug_exposures d ON d.id = s.id AND d.generic_start_date >= s.stop_date
    WHERE d.generic_key IS NOT NULL AND d.drug_category IN ({cats})
      AND {_norm('d.generic_key')} <> {_norm(f"'{target}'")}
  ) WHERE rn = 1
),
switch_visit AS (
  SELECT c.id, min(c.visitdate) AS switch_visit
  FROM cohort c JOIN switch w ON c.id = w.id
  WHERE c.visitdate >= w.switch_start_date GROUP BY c.id
),
stepped AS (
  SELECT c.*,
    p.prev_generic AS base_prev_generic,
    p.reason_1 AS base_prev_reason_1, p.reason_2 AS base_prev_reason_2,
    p.reason_3 AS base_prev_reason_3, p.reason_1_category AS base_prev_reason_1_category,
    p.reason_2_category AS base_prev_reason_2_category,
    p.reason_3_category AS base_prev_reason_3_category,
    CASE WHEN c.visitdate = sv.stop_visit THEN 1 ELSE 0 END AS has_stop,
    CASE WHEN c.visitdate >= sv.stop_visit THEN 1 ELSE 0 END AS cumstop,
    CASE WHEN c.visitdate >= sv.stop_visit THEN s.stop_date END AS first_stop_date,
    CASE WHEN c.visitdate >= sv.stop_visit THEN s.reason_1 END AS stop_reason_1,
    CASE WHEN c.visitdate >= sv.stop_visit THEN s.reason_2 END AS stop_reason_2,
    CASE WHEN c.visitdate >= sv.stop_visit THEN s.reason_3 END AS stop_reason_3,
    CASE WHEN c.visitdate >= sv.stop_visit THEN s.reason_1_category END AS stop_reason_1_category,
    CASE WHEN c.visitdate >= sv.stop_visit THEN s.reason_2_category END AS stop_reason_2_category,
    CASE WHEN c.visitdate >= sv.stop_visit THEN s.reason_3_category END AS stop_reason_3_category,
    CASE WHEN c.visitdate = wv.switch_visit THEN 1 ELSE 0 END AS first_switch,
    CASE WHEN c.visitdate >= wv.switch_visit THEN w.switchname END AS switchname,
    CASE WHEN c.visitdate >= wv.switch_visit THEN w.switch_start_date END AS switch_start_date,
    CASE WHEN c.visitdate >= wv.switch_visit THEN 1 ELSE 0 END AS cumswitch,
    CAST(c.visitdate - c.init_date AS INTEGER) AS fu_days,
    CASE WHEN sv.stop_visit IS NOT NULL THEN s.stop_date - c.init_date END AS stop_days
  FROM cohort c
  LEFT JOIN prior p ON c.id = p.id
  LEFT JOIN stop s ON c.id = s.id
  LEFT JOIN stop_visit sv ON c.id = sv.id
  LEFT JOIN switch w ON c.id = w.id
  LEFT JOIN switch_visit wv ON c.id = wv.id
),
fu_windows AS ({_windows_sql(windows)}),
candidates AS (
  SELECT s.id, s.visitdate, s.visit_seq, s.fu_days, w.label, w.target,
    CASE WHEN s.stop_days IS NOT NULL AND s.stop_days < w.lo THEN 'first'
         WHEN s.stop_days BETWEEN w.lo AND w.hi AND s.fu_days >= s.stop_days THEN 'after'
         WHEN s.stop_days BETWEEN w.lo AND w.hi THEN 'before'
         ELSE 'near' END AS rule
  FROM stepped s JOIN fu_windows w ON s.fu_days BETWEEN w.lo AND w.hi
),
picks AS (
  SELECT id, visit_seq, label FROM (
    SELECT *, row_number() OVER (PARTITION BY id, label ORDER BY
      CASE WHEN rule IN ('first', 'after') THEN 0 WHEN rule = 'before' THEN 1 ELSE 2 END,
      CASE WHEN rule = 'near' THEN abs(fu_days - target) END,
      CASE WHEN rule IN ('first', 'after') THEN visitdate END ASC,
      CASE WHEN rule IN ('first', 'after') THEN visit_seq END ASC,
      visitdate DESC, visit_seq DESC) AS rn
    FROM candidates
  ) WHERE rn = 1
),
final AS (
  SELECT s.*, p.label AS fu_grp FROM stepped s
  LEFT JOIN picks p ON s.id = p.id AND s.visit_seq = p.visit_seq
)
"""


COHORT_COLS = (
    "id, visitdate, init_date, base_visit, indexn, index_total, druggrp, base_prev_generic, "
    "base_prev_reason_1, base_prev_reason_2, base_prev_reason_3, base_prev_reason_1_category, "
    "base_prev_reason_2_category, base_prev_reason_3_category, has_stop, cumstop, "
    "first_stop_date, stop_reason_1, stop_reason_2, stop_reason_3, stop_reason_1_category, "
    "stop_reason_2_category, stop_reason_3_category, first_switch, switchname, "
    "switch_start_date, cumswitch, fu_days, fu_grp"
)
_COLS = [c.strip() for c in COHORT_COLS.split(",")]

EXPOSURE_INITIATOR_COHORT_SQL = exposure_chain() + f"SELECT {COHORT_COLS} FROM final"
FOLLOWUP_VISITS_SQL = exposure_chain(windows=DEFAULT_WINDOWS) + f"SELECT {COHORT_COLS} FROM final"
FIRST_SWITCH_SQL = exposure_chain() + f"SELECT {', '.join(_COLS[:27])} FROM final"
FIRST_STOP_SQL = exposure_chain() + f"SELECT {', '.join(_COLS[:23])} FROM final"
PRIOR_THERAPY_SQL = exposure_chain() + f"SELECT {', '.join(_COLS[:14])} FROM final"
BASELINE_COHORT_SQL = exposure_chain() + f"SELECT {', '.join(_COLS[:7])} FROM cohort"
BASELINE_VISIT_SQL = exposure_chain() + "SELECT id, init_date, base_visit, tier, gap FROM base"
CLEAN_VISITS_SQL = exposure_chain() + "SELECT id, visitdate, indexn, index_total, visit_seq FROM cv"
FIRST_INITIATION_SQL = (
    exposure_chain() + "SELECT id, 'upadinib' AS generic_key, init_date FROM inits"
)
COLLAPSE_EPISODES_SQL = exposure_chain() + "SELECT * FROM episodes"
PRIOR_EPISODE_ASOF_SQL = exposure_chain() + """
SELECT i.id, i.init_date, p.prev_generic, p.prev_start_date, p.reason_1, p.reason_2, p.reason_3,
  p.reason_1_category, p.reason_2_category, p.reason_3_category
FROM inits i LEFT JOIN prior p ON i.id = p.id"""
FIRST_STOP_EVENT_SQL = exposure_chain() + """
SELECT id, drug_seq, stop_date AS generic_stop_date, reason_1, reason_2, reason_3,
  reason_1_category, reason_2_category, reason_3_category FROM stop"""

CLASSIFY_REASONS_SQL = """
SELECT code,
  CASE WHEN code IS NULL THEN NULL WHEN code IN (10, 13, 14, 15, 16) THEN 1
       WHEN code IN (1, 2, 3, 7, 18, 19, 20) THEN 2 ELSE 9 END AS category,
  count(*) AS n_rows
FROM (SELECT reason1 AS code FROM drug_events UNION ALL SELECT reason2 FROM drug_events
      UNION ALL SELECT reason3 FROM drug_events)
GROUP BY code"""

NORMALISE_DRUG_KEYS_SQL = f"""
SELECT generic_key, {_norm('generic_key')} AS key_std, count(*) AS n_rows
FROM drug_exposures GROUP BY generic_key"""

CLASSIFY_DRUGS_SQL = f"""
SELECT e.drugkey, coalesce(min(l.drug_category), 999) AS drug_category,
  count(*) AS n_rows
FROM drug_events e LEFT JOIN drug_lookup l ON {_norm('e.drugkey')} = l.drug_name
GROUP BY e.drugkey"""

ORACLE_SQL: dict[str, str] = {
    "exposure_initiator_cohort": EXPOSURE_INITIATOR_COHORT_SQL,
    "followup_visits": FOLLOWUP_VISITS_SQL,
    "first_switch": FIRST_SWITCH_SQL,
    "first_stop": FIRST_STOP_SQL,
    "prior_therapy": PRIOR_THERAPY_SQL,
    "baseline_cohort": BASELINE_COHORT_SQL,
    "baseline_visit": BASELINE_VISIT_SQL,
    "clean_visits": CLEAN_VISITS_SQL,
    "first_initiation": FIRST_INITIATION_SQL,
    "collapse_episodes": COLLAPSE_EPISODES_SQL,
    "prior_episode_asof": PRIOR_EPISODE_ASOF_SQL,
    "first_stop_event": FIRST_STOP_EVENT_SQL,
    "classify_reasons": CLASSIFY_REASONS_SQL,
    "normalise_drug_keys": NORMALISE_DRUG_KEYS_SQL,
    "classify_drugs": CLASSIFY_DRUGS_SQL,
}
