"""Date coercion for dates typed as text.

Registry exports carry event dates as free text: ISO ``YYYY-MM-DD``, slashed
``YYYY/M/D``, ISO with a time of day, padded with spaces, partial, or junk.
:func:`parse_date` accepts either separator (one kind per value), ignores
whatever follows the day, and gives null for anything else, including
impossible calendar days. It is a pure column expression, so it stays inside
whole-stage code generation and never raises.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.functions.keys import EDGE_SPACE

# Leading year, month and day, with the same separator twice.
DATE_PREFIX = r"^(\d{4})([-/])(\d{1,2})\2(\d{1,2})"


def parse_date(c: Column | str) -> Column:
    """Coerce a date, timestamp or date text column to ``DateType``."""
    col = F.col(c) if isinstance(c, str) else c
    text = F.regexp_replace(col.cast(T.StringType()), EDGE_SPACE, "")
    year = F.regexp_extract(text, DATE_PREFIX, 1)
    month = F.regexp_extract(text, DATE_PREFIX, 3)
    day = F.regexp_extract(text, DATE_PREFIX, 4)
    iso = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when((year != "") & (year != "0000"), iso.try_cast(T.DateType()))


def as_date(df_type: T.DataType, c: Column | str) -> Column:
    """Cast temporal columns directly and parse text ones."""
    col = F.col(c) if isinstance(c, str) else c
    if isinstance(df_type, T.DateType):
        return col
    if isinstance(df_type, (T.TimestampType, T.TimestampNTZType)):
        return col.cast(T.DateType())
    return parse_date(col)
