"""Taking in the registries' deliveries.

Rows without a patient or without a date can't take part in cohort building.
They are set aside with their reasons, to be sent back, and all other rows are
stored unchanged. The folder of usable tables has the layout the cohort jobs read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.dates import parse_date
from cohortflow.sources.sinks import table_location, write_table
from cohortflow.sources.tables import read_table, table_path


def row_dates() -> dict[str, tuple[str, Column]]:
    """Per source table: its row id and the date without which a row is of no use."""
    return {
        "visits": ("visit_seq", F.col("visitdate")),
        "drug_exposures": ("drug_seq", F.coalesce("generic_start_date", "generic_stop_date")),
        "drug_events": ("event_id", parse_date("drugdate")),
    }


def faults(date: Column) -> Column:
    """Why a row can't be used, in ascending order; empty for usable rows."""
    return F.array_compact(F.array(
        F.when(date.isNull(), "no_date"), F.when(F.col("id").isNull(), "null_id")))


def registry_intake_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store usable and set-aside rows of every source table; return those set aside.

    ``out/usable`` and ``out/set_aside`` hold one table per source, the latter with
    the column ``reasons``. A double-loaded event is returned once and stored as delivered.
    """
    out = out or table_location(spark, "intake", root)
    returned = []
    for source, (row_id, date) in row_dates().items():
        rows = read_table(spark, root, source).withColumn("reasons", faults(date))
        write_table(rows.where(F.size("reasons") == 0).drop("reasons"), table_path(f"{out}/usable", source))
        aside = table_path(f"{out}/set_aside", source)
        write_table(rows.where(F.size("reasons") > 0), aside)
        returned.append(spark.read.schema(rows.schema).parquet(aside).select(
            F.lit(source).alias("source"), F.col(row_id).cast("long").alias("row_id"), "cut_date",
            "reasons").dropDuplicates(["row_id"]))
    return reduce(DataFrame.unionByName, returned)
