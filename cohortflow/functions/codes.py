"""Reason code dictionaries.

Stop and switch reasons are coded 1 to 20 in both registries. For analysis
they are grouped into three categories; the groups below are the registry's
own definition.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The drug table's reason columns and the categories derived from them.
REASON_COLS = ("reason_1", "reason_2", "reason_3")
REASON_CATEGORY_COLS = ("reason_1_category", "reason_2_category", "reason_3_category")

# Reason codes that mean the drug did not work well enough.
EFFECTIVENESS_CODES = (10, 13, 14, 15, 16)
# Reason codes that mean a safety problem.
SAFETY_CODES = (1, 2, 3, 7, 18, 19, 20)

EFFECTIVENESS, SAFETY, OTHER = 1, 2, 9

# Category code to name.
CATEGORY_NAMES = {EFFECTIVENESS: "effectiveness", SAFETY: "safety", OTHER: "other"}


def reason_category(c: Column | str) -> Column:
    """Three-way category of a reason code: 1, 2, 9, or null for null."""
    col = F.col(c) if isinstance(c, str) else c
    return (
        F.when(col.isNull(), F.lit(None).cast("int"))
        .when(col.isin(*EFFECTIVENESS_CODES), F.lit(EFFECTIVENESS))
        .when(col.isin(*SAFETY_CODES), F.lit(SAFETY))
        .otherwise(F.lit(OTHER))
    )


def category_name(c: Column | str, names: dict[int, str] | None = None) -> Column:
    """Name of a category code; unlisted codes and null give null."""
    col = F.col(c) if isinstance(c, str) else c
    names = CATEGORY_NAMES if names is None else names
    out = F.lit(None).cast("string")
    for code, name in sorted(names.items(), reverse=True):
        out = F.when(col == F.lit(code), F.lit(name)).otherwise(out)
    return out
