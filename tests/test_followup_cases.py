"""Follow-up choice, one rule per case: visits as days since initiation."""

from __future__ import annotations

import datetime as dt

import pytest

from cohortflow.operators.followup import (
    DEFAULT_WINDOWS,
    SCRIPT_WINDOWS,
    followup_overlap,
    followup_visits,
)

INIT = dt.date(2020, 1, 1)
WIDE_6 = ((6, 91, 300, 183), (12, 275, 457, 365), (18, 458, 638, 548), (24, 639, 819, 730))

CASES = [
    ("one candidate", [100], 200, [6]),
    ("rule 1a", [100, 150, 200], 150, [None, 6, None]),
    ("rule 1b", [100, 183, 250], 190, [None, None, 6]),
    ("rule 1c", [100, 183, 200], 260, [None, None, 6]),
    ("rule 2", [100, 183], 30, [6, None]),
    ("rule 3 late stop", [100, 190], 400, [None, 6]),
    ("rule 3 tie", [178, 188], None, [None, 6]),
    ("same day no stop", [183, 183], None, [None, 6]),
    ("same day stop on it", [183, 183], 183, [6, None]),
    ("bounds", [90, 91, 275, 819, 820], None, [None, 6, 12, 24, None]),
    ("day 274 defaults", [274], None, [6]),
    ("no candidate", [10], None, [None]),
]


def _frame(spark, days, stop):
    rows = [
        (1, INIT + dt.timedelta(days=d), INIT, INIT + dt.timedelta(days=stop) if stop is not None
         else None, i + 1)
        for i, d in enumerate(days)
    ]
    return spark.createDataFrame(
        rows, "id long, visitdate date, init_date date, first_stop_date date, visit_seq long"
    )


@pytest.mark.parametrize("name,days,stop,expected", CASES, ids=[c[0] for c in CASES])
def test_followup_rule(spark, name, days, stop, expected):
    out = followup_visits(_frame(spark, days, stop), DEFAULT_WINDOWS)
    got = [r["fu_grp"] for r in out.orderBy("visit_seq").collect()]
    assert got == expected


def test_day_274_with_script_windows(spark):
    out = followup_visits(_frame(spark, [274], None), SCRIPT_WINDOWS)
    assert [r["fu_grp"] for r in out.collect()] == [12]


def test_overlapping_windows_emit_a_row_per_window(spark):
    out = followup_overlap(_frame(spark, [280], None), WIDE_6)
    assert sorted(r["fu_grp"] for r in out.collect()) == [6, 12]
