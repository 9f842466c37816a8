"""Scalar functions: date parsing, key normalisation, reason codes, view names."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cohortflow.functions.codes import category_name, reason_category
from cohortflow.functions.dates import parse_date
from cohortflow.functions.keys import normalise_key, view_name


def _one(spark, expr, values, dtype):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_parse_date_forms(spark):
    values = ["2020-01-05", "2020/1/5", "2020-01-05 13:45:00", " 2020-01-05", "2020-05",
              "unknown", "", "  ", None, "2021-02-30", "2019-13-01", "00/00/0000", "n/a",
              "2020-01/05"]
    got = _one(spark, parse_date, values, "string")
    d = dt.date(2020, 1, 5)
    assert got == [d, d, d, d, None, None, None, None, None, None, None, None, None, None]


def test_normalise_key_trims_unicode_space(spark):
    values = [" Upadinib\t", " methozan", "UPADINIB", "adavumab biosimilar (novara) ",
              None, "up adinib"]
    got = _one(spark, normalise_key, values, "string")
    assert got == ["upadinib", "methozan", "upadinib", "adavumab biosimilar (novara)", None,
                   "up adinib"]
    twice = _one(spark, lambda c: normalise_key(normalise_key(c)), values, "string")
    assert twice == got


def test_reason_category(spark):
    got = _one(spark, reason_category, [10, 7, 4, 21, None, 0, 99, 13, 20], "int")
    assert got == [1, 2, 9, 9, None, 9, 9, 1, 2]


def test_category_name(spark):
    got = _one(spark, category_name, [1, 2, 9, 3, None], "int")
    assert got == ["effectiveness", "safety", "other", None, None]


def test_view_name(spark):
    got = _one(spark, view_name, ["adavumab biosimilar (novara)", "upadinib", "a-b/c"], "string")
    assert got == ["adavumab_biosimilar__novara__base_visit", "upadinib_base_visit",
                   "a_b_c_base_visit"]
