"""Reading registry tables and monthly data cuts.

Each registry delivers a monthly extract. A cut holds every row whose
``cut_date`` is on or before it, so a snapshot is a plain filter on
``cut_date``; against a table partitioned by ``cut_date`` Catalyst turns it
into partition pruning, and against flat Parquet it is pushed to the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.sources.schemas import SCHEMAS

# Day of the month on which each registry cuts its extract.
CUT_DAY = {"RA": 1, "PSO": 5}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one registry table under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def cut_date_for(as_of: dt.date | str, cut_day: int) -> dt.date:
    """The monthly cut that an as-of date selects: ``cut_day`` of its month.

    The as-of date is an argument, never the clock, so a rerun of a past
    month sees exactly the rows it saw then.
    """
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    if not 1 <= cut_day <= 28:
        raise ValueError(f"cut_day must be between 1 and 28, got {cut_day}")
    return dt.date(as_of.year, as_of.month, cut_day)


def cut_date_column(as_of: Column, cut_day: int) -> Column:
    """Column form of :func:`cut_date_for`."""
    return F.make_date(F.year(as_of), F.month(as_of), F.lit(cut_day))


def snapshot(df: DataFrame, cut: dt.date | str, cut_col: str = "cut_date") -> DataFrame:
    """Rows of ``df`` as they stood in the cut ``cut`` (delivered on or before it)."""
    if isinstance(cut, str):
        cut = dt.date.fromisoformat(cut)
    return df.where(F.col(cut_col) <= F.lit(cut))


def delivered_between(
    df: DataFrame, after: dt.date | str, upto: dt.date | str, cut_col: str = "cut_date"
) -> DataFrame:
    """Rows delivered by a cut later than ``after`` and on or before ``upto``."""
    after = dt.date.fromisoformat(after) if isinstance(after, str) else after
    upto = dt.date.fromisoformat(upto) if isinstance(upto, str) else upto
    return df.where((F.col(cut_col) > F.lit(after)) & (F.col(cut_col) <= F.lit(upto)))


def snapshot_scan(
    spark: SparkSession, root: str, name: str, as_of: dt.date | str, cut_day: int
) -> DataFrame:
    """Load table ``name`` as it stood in the cut chosen by ``as_of`` and ``cut_day``."""
    return snapshot(read_table(spark, root, name), cut_date_for(as_of, cut_day))
