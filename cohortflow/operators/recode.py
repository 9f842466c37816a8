"""Recoding of the drug event log.

The skin registry delivers drugs as an event log: one typed date per row and
start / stop markers, with drug names as typed. Before the cohort steps can
run on it, each row gets the drug category from the name lookup, the
three-way category of each reason, a parsed date, and start and stop dates
from the markers. All of it is a projection plus one join to the fixed
lookup table, broadcast after its size is checked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.codes import category_name, reason_category
from cohortflow.functions.dates import parse_date
from cohortflow.functions.keys import normalise_key
from cohortflow.operators.checks import refuse_existing, require_columns

UNKNOWN_CATEGORY = 999


def drug_lookup_by_name(
    lookup: DataFrame, name_col: str = "drug_name", category_col: str = "drug_category"
) -> DataFrame:
    """``(_name_std, _lookup_category)``: one row per normalised lookup name."""
    return (
        lookup.select(
            normalise_key(name_col).alias("_name_std"),
            F.col(category_col).alias("_lookup_category"),
        )
        .where(F.col("_name_std").isNotNull())
        .groupBy("_name_std")
        .agg(F.min("_lookup_category").alias("_lookup_category"))
    )


def classify_drugs(
    df: DataFrame,
    lookup: DataFrame,
    key_col: str = "drugkey",
    out_col: str = "drug_category",
    name_col: str = "drug_name",
    category_col: str = "drug_category",
    default: int = UNKNOWN_CATEGORY,
) -> DataFrame:
    """Add ``out_col``: the lookup category of the normalised key, ``default`` if none.

    Case and surrounding white space never matter; misspellings do, and a
    null key gets ``default``.
    """
    require_columns(df, {"drug key": (key_col, "text")}, "classify_drugs")
    refuse_existing(df, [out_col], "classify_drugs")
    names = drug_lookup_by_name(lookup, name_col, category_col)
    keyed = df.withColumn("_key_std", normalise_key(key_col))
    joined = keyed.join(names, keyed["_key_std"] == names["_name_std"], "left")
    return joined.select(
        *df.columns,
        F.coalesce(F.col("_lookup_category"), F.lit(default)).alias(out_col),
    )


def event_dates(
    df: DataFrame,
    date_col: str = "drugdate",
    start_marker_col: str = "st",
    stop_marker_col: str = "stp",
) -> DataFrame:
    """Add ``drug_date`` (parsed), ``drug_start_date`` and ``drug_stop_date``.

    Any non-null marker counts, 0 included: ``st = 0`` still marks a start.
    """
    refuse_existing(df, ["drug_date", "drug_start_date", "drug_stop_date"], "event_dates")
    d = parse_date(date_col)
    return df.withColumns(
        {
            "drug_date": d,
            "drug_start_date": F.when(F.col(start_marker_col).isNotNull(), d),
            "drug_stop_date": F.when(F.col(stop_marker_col).isNotNull(), d),
        }
    )


def recode_event_log(
    events: DataFrame,
    lookup: DataFrame,
    key_col: str = "drugkey",
    date_col: str = "drugdate",
    reason_cols: Sequence[str] = ("reason1", "reason2", "reason3"),
    start_marker_col: str = "st",
    stop_marker_col: str = "stp",
) -> DataFrame:
    """The event log with drug and reason categories and derived dates.

    Every input row and column passes unchanged (double-loaded copies
    included); added are ``drug_category``, ``<reason>_3cat``,
    ``<reason>_3cat_f`` (category names), ``drug_date``,
    ``drug_start_date`` and ``drug_stop_date``.
    """
    require_columns(
        events,
        {
            "drug key": (key_col, "text"),
            "event date": (date_col, "date"),
            "start marker": (start_marker_col, "number"),
            "stop marker": (stop_marker_col, "number"),
            **{f"reason {i + 1}": (c, "number") for i, c in enumerate(reason_cols)},
        },
        "recode_event_log",
    )
    out = classify_drugs(events, lookup, key_col)
    out = out.withColumns({f"{c}_3cat": reason_category(c) for c in reason_cols})
    out = out.withColumns({f"{c}_3cat_f": category_name(f"{c}_3cat") for c in reason_cols})
    return event_dates(out, date_col, start_marker_col, stop_marker_col)
