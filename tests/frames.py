"""Building small DataFrames with the registry schemas for tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortflow.sources.schemas import DRUG_EXPOSURES, VISITS


def frame(spark: SparkSession, rows: list[dict], schema) -> DataFrame:
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def visits_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return frame(spark, rows, VISITS)


def drug_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    from cohortflow.functions.codes import EFFECTIVENESS_CODES, SAFETY_CODES

    def cat(code):
        if code is None:
            return None
        return 1 if code in EFFECTIVENESS_CODES else 2 if code in SAFETY_CODES else 9

    out = []
    for r in rows:
        r = dict(r)
        for k in (1, 2, 3):
            r[f"reason_{k}_category"] = cat(r.get(f"reason_{k}"))
        out.append(r)
    return frame(spark, out, DRUG_EXPOSURES)
