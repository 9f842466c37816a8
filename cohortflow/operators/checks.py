"""Checks run on the driver before any job starts.

Steps bind columns to roles by name. A misspelt or mistyped column should
fail at once with a clear message, not as an analysis error deep inside a
chained plan, and a step must never silently overwrite a column it adds.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import types as T

KINDS: dict[str, tuple[type, ...]] = {
    "key": (T.LongType, T.IntegerType, T.ShortType, T.StringType, T.StructType),
    "date": (T.DateType, T.TimestampType, T.TimestampNTZType, T.StringType),
    "text": (T.StringType,),
    "number": (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DoubleType, T.FloatType,
               T.DecimalType),
    "order": (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DateType, T.TimestampType),
    "any": (T.DataType,),
}


def require_columns(df: DataFrame, roles: Mapping[str, tuple[str, str]], what: str) -> None:
    """Check that each role's column exists in ``df`` with a usable type.

    ``roles`` maps a role name to ``(column, kind)``; kinds are listed in
    :data:`KINDS`.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for role, (column, kind) in roles.items():
        if column not in fields:
            problems.append(f"{role}: column {column!r} is missing")
        elif not isinstance(fields[column], KINDS[kind]):
            problems.append(
                f"{role}: column {column!r} has type {fields[column].simpleString()}, "
                f"expected {kind}"
            )
    if problems:
        raise ValueError(f"{what}: " + "; ".join(problems))


def refuse_existing(df: DataFrame, names: Iterable[str], what: str) -> None:
    """Fail when a column the step adds is already present in its input."""
    clash = [n for n in names if n in df.columns]
    if clash:
        raise ValueError(f"{what}: input already has output column(s) {clash}")
