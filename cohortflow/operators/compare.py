"""Comparison of two cohorts for quality control.

A new cohort ("master") is compared with an earlier analysis file
("using") on the key ``(id, druggrp, visitdate)``. The reports are small
tables: one row per side for the keys, one row per column for the schemas
and for the value mismatches. The schema and label comparisons run on Spark's driver
over the two ``StructType``s; the data comparison is one join of the two sides on
the key after each side has kept only keys that occur once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.functions.labels import column_labels

COMPARE_KEY = ("id", "druggrp", "visitdate")

_NUMBER = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
           T.DecimalType)
_DATE = (T.DateType, T.TimestampType, T.TimestampNTZType)


def type_kind(dtype: T.DataType) -> str:
    """``text``, ``number``, ``date`` or ``other``."""
    if isinstance(dtype, T.StringType):
        return "text"
    if isinstance(dtype, _NUMBER):
        return "number"
    if isinstance(dtype, _DATE):
        return "date"
    return "other"


def with_subject_id(df: DataFrame, subject_col: str = "subject_number") -> DataFrame:
    """Give a comparison file an ``id`` column from ``subject_col`` when it has none."""
    if "id" in df.columns:
        return df
    return df.select(F.col(subject_col).alias("id"), *df.columns)


def schema_report(master: DataFrame, using: DataFrame) -> list[dict]:
    """One entry per column name on either side, with its type on each side."""
    m = {f.name: f.dataType for f in master.schema.fields}
    u = {f.name: f.dataType for f in using.schema.fields}
    names = list(m) + [n for n in u if n not in m]
    out = []
    for name in names:
        mt, ut = m.get(name), u.get(name)
        if mt is None:
            conflict = "missing_in_master"
        elif ut is None:
            conflict = "missing_in_using"
        elif mt == ut:
            conflict = None
        elif type_kind(mt) != type_kind(ut):
            conflict = "kind"
        elif type_kind(mt) == "number":
            conflict = "width"
        else:
            conflict = "kind"
        out.append({
            "column_name": name,
            "master_type": mt.simpleString() if mt is not None else None,
            "using_type": ut.simpleString() if ut is not None else None,
            "conflict": conflict,
        })
    return out


SCHEMA_REPORT_SCHEMA = "column_name string, master_type string, using_type string, conflict string"


def compare_schemas(spark: SparkSession, master: DataFrame, using: DataFrame) -> DataFrame:
    return spark.createDataFrame(schema_report(master, using), SCHEMA_REPORT_SCHEMA)


def label_conflicts(spark: SparkSession, master: DataFrame, using: DataFrame) -> DataFrame:
    """Descriptions and code texts that differ between columns both sides have.

    One row per column and label item: ``description`` or the code as text. A
    side without the item shows null; data values play no part.
    """
    def items(df: DataFrame, name: str) -> dict[str, str]:
        meta = column_labels(df, name)
        label = {"description": meta["label"]} if meta.get("label") is not None else {}
        return {**meta.get("labels", {}), **label}

    rows = []
    for name in master.columns:
        if name in using.columns:
            m, u = items(master, name), items(using, name)
            rows += [(name, i, m.get(i), u.get(i)) for i in sorted({*m, *u}) if m.get(i) != u.get(i)]
    return spark.createDataFrame(
        rows, "column_name string, item string, master_text string, using_text string")


def compare_keys(master: DataFrame, using: DataFrame,
                 key: Sequence[str] = COMPARE_KEY) -> DataFrame:
    """Rows, distinct keys, repeated keys and one-sided keys of each side."""
    key = list(key)
    a = master.groupBy(*key).agg(F.count(F.lit(1)).alias("n_a"))
    b = using.groupBy(*key).agg(F.count(F.lit(1)).alias("n_b"))
    j = a.join(b, key, "full_outer")
    totals = j.agg(
        F.sum("n_a").alias("rows_a"), F.count("n_a").alias("keys_a"),
        F.count_if(F.col("n_a") > 1).alias("dup_a"),
        F.count_if(F.col("n_a").isNotNull() & F.col("n_b").isNull()).alias("only_a"),
        F.sum("n_b").alias("rows_b"), F.count("n_b").alias("keys_b"),
        F.count_if(F.col("n_b") > 1).alias("dup_b"),
        F.count_if(F.col("n_b").isNotNull() & F.col("n_a").isNull()).alias("only_b"),
    )
    sides = F.array(
        F.struct(F.lit("master").alias("side"), F.col("rows_a").alias("n_rows"),
                 F.col("keys_a").alias("n_keys"), F.col("dup_a").alias("n_dup_keys"),
                 F.col("only_a").alias("n_only_here")),
        F.struct(F.lit("using").alias("side"), F.col("rows_b").alias("n_rows"),
                 F.col("keys_b").alias("n_keys"), F.col("dup_b").alias("n_dup_keys"),
                 F.col("only_b").alias("n_only_here")),
    )
    out = totals.select(F.inline(sides))
    return out.select(
        "side",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.col("n_keys").cast("long"), F.col("n_dup_keys").cast("long"),
        F.col("n_only_here").cast("long"),
    )


def _unique_keys(df: DataFrame, key: list[str]) -> DataFrame:
    n = F.count(F.lit(1)).over(Window.partitionBy(*key))
    return df.withColumn("_n_key", n).where(F.col("_n_key") == 1).drop("_n_key")


def compare_values(
    spark: SparkSession, master: DataFrame, using: DataFrame,
    key: Sequence[str] = COMPARE_KEY, ignore: Sequence[str] = ("subject_number",),
) -> DataFrame:
    """Per-column mismatch counts over keys found exactly once on each side.

    Null equals null and differs from any value; numbers compare by value
    whatever their width. ``n_differ`` is null when the column is on one
    side only or its kinds conflict.
    """
    key = list(key)
    report = {r["column_name"]: r for r in schema_report(master, using)}
    skip = set(key) | set(ignore)
    names = [n for n in report if n not in skip]
    m_types = {f.name: f.dataType for f in master.schema.fields}
    u_types = {f.name: f.dataType for f in using.schema.fields}

    def kinds_conflict(n: str) -> bool:
        return n in m_types and n in u_types and type_kind(m_types[n]) != type_kind(u_types[n])

    shared = [n for n in names if n in m_types and n in u_types and not kinds_conflict(n)]

    def comparable(df: DataFrame, side: str) -> DataFrame:
        cols = []
        for n in shared:
            c = F.col(n)
            if type_kind(m_types[n]) == "number" and m_types[n] != u_types[n]:
                c = c.cast("double")
            cols.append(c.alias(f"{side}_{n}"))
        return _unique_keys(df, key).select(*key, *cols)

    j = comparable(master, "m").join(comparable(using, "u"), key, "inner")
    counts = j.agg(
        F.count(F.lit(1)).alias("_matched"),
        *[F.count_if(~F.col(f"m_{n}").eqNullSafe(F.col(f"u_{n}"))).alias(f"d_{i}")
          for i, n in enumerate(shared)],
    )
    entries = [
        F.struct(
            F.lit(n).alias("column_name"),
            F.lit(report[n]["master_type"] is not None).alias("in_master"),
            F.lit(report[n]["using_type"] is not None).alias("in_using"),
            F.lit(kinds_conflict(n)).alias("type_conflict"),
            F.col("_matched").cast("long").alias("n_matched"),
            (F.col(f"d_{shared.index(n)}") if n in shared else F.lit(None))
            .cast("long").alias("n_differ"),
        )
        for n in names
    ]
    if not entries:
        return spark.createDataFrame(
            [], "column_name string, in_master boolean, in_using boolean, "
                "type_conflict boolean, n_matched bigint, n_differ bigint")
    return counts.select(F.inline(F.array(*entries)))
