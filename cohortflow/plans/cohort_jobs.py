"""Jobs that build, store and refresh the joint-registry cohort.

* :func:`exposure_initiator_cohort_job` - the five steps for one target,
  stored sorted by patient and visit date.
* :func:`all_drug_initiator_cohorts_job` - every eligible target in one
  stacked plan, stored partitioned by ``druggrp``.
* :func:`monthly_cut_cohort_build_job` - the cohort on the data cut chosen by
  an as-of date, stored partitioned by ``cut_date`` and ``druggrp``;
  rerunning a month replaces only that month.
* :func:`incremental_cohort_refresh_job` - brings the stored cohort to the
  next cut by rebuilding only the patients the new deliveries touch.
* :func:`cohort_history_backfill_job` - every past cut, one after another,
  resuming after the last stored cut.
* :func:`cut_to_cut_changes_job` - rows added, removed or changed between
  two cuts.

Every step groups by patient, so a patient's rows depend only on that
patient's own visits and drug rows. That is what makes the incremental
refresh exact: untouched patients keep their rows.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.functions.keys import view_name
from cohortflow.operators.labels import label_drug_reasons, reason_label_table
from cohortflow.plans.pipelines import COHORT_OUTPUT, EXPOSURE_ROLES, VISIT_ROLES, initiator_cohort
from cohortflow.sources.sinks import shared_dir, table_location, write_table
from cohortflow.sources.tables import (
    CUT_DAY,
    cut_date_for,
    delivered_between,
    read_table,
    snapshot,
)

TARGET = "upadinib"
TARGET_CATEGORIES = (250, 390)
KEY = ["id", "visitdate", "indexn", "index_total"]


def _cohort_schema(extra: tuple[T.StructField, ...] = ()) -> T.StructType:
    types = {
        "id": T.LongType(), "indexn": T.IntegerType(), "index_total": T.IntegerType(),
        "druggrp": T.StringType(), "base_prev_generic": T.StringType(),
        "switchname": T.StringType(),
    }
    dates = {"visitdate", "init_date", "base_visit", "first_stop_date", "switch_start_date"}
    fields = []
    for name in COHORT_OUTPUT:
        if name in types:
            fields.append(T.StructField(name, types[name]))
        elif name in dates:
            fields.append(T.StructField(name, T.DateType()))
        else:
            fields.append(T.StructField(name, T.IntegerType()))
    return T.StructType(fields + list(extra))


COHORT_SCHEMA = _cohort_schema()
CUT_COHORT_SCHEMA = _cohort_schema((T.StructField("cut_date", T.DateType()),))


def exposure_cohort(visits: DataFrame, drug: DataFrame, target: str = TARGET) -> DataFrame:
    """The joint-registry chain with the registry jobs' settings."""
    return initiator_cohort(visits, drug, target).select(*COHORT_OUTPUT)


def exposure_initiator_cohort_job(spark: SparkSession, root: str, target: str = TARGET,
                                  out: str | None = None) -> DataFrame:
    """Build the cohort of ``target``, store it sorted by id and visit date, return it."""
    visits = read_table(spark, root, "visits")
    drug = read_table(spark, root, "drug_exposures")
    out = out or table_location(spark, f"{target}_cohort", root)
    write_table(exposure_cohort(visits, drug, target), out, sort_by=("id", "visitdate"))
    return spark.read.schema(COHORT_SCHEMA).parquet(out)


def eligible_targets(lookup: DataFrame, categories=TARGET_CATEGORIES) -> list[str]:
    """Names of the lookup's drugs in the target categories (a small fixed list)."""
    rows = (
        lookup.where(F.col("drug_category").isin(*categories))
        .select("drug_name").distinct().orderBy("drug_name").collect()
    )
    return [r["drug_name"] for r in rows]


def all_drug_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Stacked cohorts of every eligible target, computed in one plan."""
    visits = read_table(spark, root, "visits")
    drug = read_table(spark, root, "drug_exposures")
    targets = eligible_targets(read_table(spark, root, "drug_lookup"))
    return initiator_cohort(visits, drug, targets).select(*COHORT_OUTPUT)


def all_drug_initiator_cohorts_job(spark: SparkSession, root: str,
                                   out: str | None = None) -> DataFrame:
    """Store the stacked cohorts partitioned by ``druggrp`` and return them."""
    out = out or table_location(spark, "all_drug_cohorts", root)
    write_table(all_drug_cohorts(spark, root), out, partition_by=("druggrp",),
                sort_by=("id", "visitdate"))
    return spark.read.schema(COHORT_SCHEMA).parquet(out).select(*COHORT_OUTPUT)


# --------------------------------------------------------------------------- monthly cuts


def cut_cohort(visits: DataFrame, drug: DataFrame, cut: dt.date, target: str = TARGET) -> DataFrame:
    """Cohort on the snapshot of both tables for ``cut``, tagged with ``cut_date``."""
    cohort = exposure_cohort(snapshot(visits, cut), snapshot(drug, cut), target)
    return cohort.withColumn("cut_date", F.lit(cut))


def _store(spark: SparkSession, root: str, store: str | None) -> str:
    return store or table_location(spark, "monthly_cohort", root)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(CUT_COHORT_SCHEMA).parquet(store).select(*COHORT_OUTPUT, "cut_date")


def stored_cut(spark: SparkSession, store: str, cut: dt.date, target: str) -> DataFrame | None:
    """The stored rows of one cut and target, maybe none, or None when that cut isn't stored."""
    try:
        schema = T.StructType([f for f in COHORT_SCHEMA.fields if f.name != "druggrp"])
        rows = spark.read.schema(schema).parquet(_cut_folder(store, cut, target))
        return rows.withColumn("druggrp", F.lit(target)).withColumn("cut_date", F.lit(cut)).select(
            *COHORT_OUTPUT, "cut_date")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


# The characters that Spark writes as %XX in the names of partition folders.
ESCAPED = {*map(chr, range(1, 32)), *"\"#%'*/:=?\\{[]^\x7f"}


def _cut_folder(store: str, cut: dt.date, target: str) -> str:
    """The partition folder of one cut and target, named as Spark names it."""
    name = "".join(f"%{ord(c):02X}" if c in ESCAPED else c for c in target)
    return f"{store}/cut_date={cut}/druggrp={name}"


def write_cut(df: DataFrame, store: str, cut: dt.date, target: str) -> None:
    """Replace the stored rows of one cut and target, also by none; others are untouched."""
    write_table(df.drop("cut_date", "druggrp"), _cut_folder(store, cut, target),
                sort_by=("id", "visitdate"))


def each_cut(df: DataFrame) -> DataFrame:
    """Rows that hold from ``cut_date`` to ``last_cut``, once for every monthly cut between."""
    months = F.sequence("cut_date", "last_cut", F.expr("INTERVAL 1 MONTH"))
    return df.withColumn("cut_date", F.explode(months)).drop("last_cut")


def write_cuts(df: DataFrame, store: str, cuts: list[dt.date], target: str) -> None:
    """Replace the stored rows of several cuts of one target in one job.

    Rows with a ``last_cut`` are stored for every cut up to it. They are repeated only
    once they are in order, so what is kept and shuffled does not grow with the number of cuts.
    """
    df = df.checkpoint()
    if "last_cut" not in df.columns:
        df = df.withColumn("last_cut", F.col("cut_date"))
    each_cut(df.repartitionByRange("id")).sortWithinPartitions(
        "cut_date", "druggrp", "id", "visitdate").write.mode("overwrite").partitionBy(
        "cut_date", "druggrp").option("partitionOverwriteMode", "dynamic").parquet(store)
    filled = {r[0] for r in each_cut(df.select("cut_date", "last_cut").distinct()).distinct().collect()}
    for cut in cuts:
        if cut not in filled:
            write_cut(df.drop("last_cut").limit(0), store, cut, target)


def publish_cut(spark: SparkSession, cohort: DataFrame, store: str, cut: dt.date,
                target: str) -> DataFrame:
    """Store a cut's cohort, replacing that cut only, and publish it as the target's view."""
    write_cut(cohort, store, cut, target)
    stored = read_store(spark, store).where(
        (F.col("cut_date") == F.lit(cut)) & (F.col("druggrp") == F.lit(target))
    )
    name = spark.range(1).select(view_name(F.lit(target))).first()[0]
    stored.createOrReplaceTempView(name)
    return stored


def monthly_cut_cohort_build_job(
    spark: SparkSession, root: str, as_of: str = "2024-03-15", cut_day: int = CUT_DAY["RA"],
    target: str = TARGET, store: str | None = None,
) -> DataFrame:
    """Build the cohort on the cut chosen by ``as_of`` and store it, replacing that cut."""
    cut = cut_date_for(as_of, cut_day)
    visits = read_table(spark, root, "visits")
    drug = read_table(spark, root, "drug_exposures")
    store = _store(spark, root, store)
    stored = publish_cut(spark, cut_cohort(visits, drug, cut, target), store, cut, target)
    record_cuts(spark, store, target, cut_digests(visits, drug, [cut]))
    return stored


def cut_digests(visits: DataFrame, drug: DataFrame, cuts: list[dt.date]) -> dict[dt.date, str]:
    """For each cut a digest of the rows delivered by it, in the columns that cohorts are made of.

    Rows are summed up per delivery day in one pass over each table, so later
    deliveries leave a cut's digest alone, and changed, added or removed rows don't.
    """
    used = {visits: [c for c, _ in VISIT_ROLES.values()],
            drug: sorted({c for f in astuple(EXPOSURE_ROLES) for c in ([f] if isinstance(f, str) else f)})}
    days = []
    for table, columns in used.items():
        total = F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))
        days.append(table.groupBy("cut_date").agg(F.count("*").alias("n"), total.alias("total")).collect())
    return {cut: "/".join(f"{sum(r.n for r in part)}:{sum(int(r.total) for r in part)}" for part in
                          ([r for r in table if r.cut_date and r.cut_date <= cut] for table in days))
            for cut in cuts}


def recorded_cuts(spark: SparkSession, store: str) -> dict[tuple[str, str], str]:
    """The digest of the inputs that each stored target and cut was last built from."""
    try:
        entries = [json.loads(r[0]) for r in spark.read.text(f"{store}_progress").collect()]
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return {}
        raise
    entries.sort(key=lambda e: e["at"])
    return {(e["target"], cut): digest for e in entries for cut, digest in e["cuts"].items()}


def record_cuts(spark: SparkSession, store: str, target: str, cuts: dict[dt.date, str]) -> None:
    """Note that cuts are stored and what they were built from, as one more small file of a log."""
    entry = {"at": time.time_ns(), "target": target, "cuts": {str(c): d for c, d in cuts.items()}}
    spark.createDataFrame([(json.dumps(entry),)], "value string").coalesce(1).write.mode("append").text(
        f"{store}_progress")


def incremental_cohort_refresh_job(
    spark: SparkSession, root: str, from_cut: str = "2024-02-01", to_cut: str = "2024-03-01",
    target: str = TARGET, store: str | None = None,
) -> DataFrame:
    """Bring the stored cohort from cut ``from_cut`` to ``to_cut``.

    Only patients with rows delivered after ``from_cut`` (up to ``to_cut``)
    are rebuilt, on the ``to_cut`` snapshot; every other patient keeps the
    stored rows. The merged cut is written as its own partition, replacing
    any earlier attempt, and then recorded as applied, so a restart after a
    stop redoes the same write and never doubles or loses a row. A stored cut
    counts only if it was built from the rows that the tables hold today.
    """
    start, end = dt.date.fromisoformat(from_cut), dt.date.fromisoformat(to_cut)
    store = _store(spark, root, store)
    visits = read_table(spark, root, "visits")
    drug = read_table(spark, root, "drug_exposures")
    known, now = recorded_cuts(spark, store), cut_digests(visits, drug, [start, end])
    if known.get((target, str(end))) != now[end]:
        stored = stored_cut(spark, store, start, target)
        if stored is None or known.get((target, str(start))) != now[start]:
            write_cut(cut_cohort(visits, drug, start, target), store, start, target)
            record_cuts(spark, store, target, {start: now[start]})
            stored = stored_cut(spark, store, start, target)
        touched = (
            delivered_between(visits, start, end).select("id")
            .unionByName(delivered_between(drug, start, end).select("id"))
            .where(F.col("id").isNotNull()).distinct()
        )
        v = snapshot(visits, end).join(touched, "id", "left_semi")
        d = snapshot(drug, end).join(touched, "id", "left_semi")
        rebuilt = exposure_cohort(v, d, target).withColumn("cut_date", F.lit(end))
        kept = stored.join(touched, "id", "left_anti").withColumn("cut_date", F.lit(end))
        shared_dir(spark)
        merged = kept.unionByName(rebuilt).checkpoint()
        write_cut(merged, store, end, target)
        record_cuts(spark, store, target, {end: now[end]})
    return read_store(spark, store).where(
        (F.col("cut_date") == F.lit(end)) & (F.col("druggrp") == F.lit(target))
    )


def month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    """Day 1 of every month from ``first``'s month to ``last``'s month, inclusive."""
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        out.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def rows_per_cut(tables: list[DataFrame], cuts: list[dt.date]) -> list[DataFrame]:
    """Each table's rows repeated for every cut in ``cuts`` that brings its patient new rows.

    A row belongs to every cut on or after its own ``cut_date``, but a patient's
    cohort rows change only with a cut that delivers rows of theirs. The patient key becomes
    the struct ``(cut_date, last_cut, id)``, so the cohort steps, which group by patient, compute
    the cohorts of all these cuts side by side in one plan, each as if alone; each holds until
    ``last_cut``, the cut before the patient's next new rows. Rows without a patient are left out.
    """
    lo, hi = F.lit(min(cuts)), F.lit(max(cuts))
    first = F.when(F.dayofmonth("cut_date") == 1, F.col("cut_date")).otherwise(
        F.add_months(F.trunc("cut_date", "month"), 1)
    )
    tables = [t.where(F.col("id").isNotNull()).withColumn("_from", F.greatest(first, lo)).where(F.col("_from") <= hi)
              for t in tables]
    starts = tables[0].select("id", "_from")
    for t in tables[1:]:
        starts = starts.unionByName(t.select("id", "_from"))
    starts = starts.groupBy("id").agg(F.sort_array(F.collect_set("_from")).alias("_starts")).select(
        "id", F.transform("_starts", lambda start, i: F.struct(
            start.alias("cut_date"),
            F.coalesce(F.add_months(F.get("_starts", i + 1), -1), hi).alias("last_cut"))).alias("_cuts"))
    return [
        t.join(starts, "id")
        .withColumn("_cut", F.explode(F.filter("_cuts", lambda cut: cut["cut_date"] >= F.col("_from"))))
        .withColumn("id", F.struct("_cut.cut_date", "_cut.last_cut", "id")).select(*t.drop("_from").columns)
        for t in tables
    ]


def changed_cohorts(visits: DataFrame, drug: DataFrame, cuts: list[dt.date],
                    target: str = TARGET) -> DataFrame:
    """The cohorts of ``cuts`` (consecutive months), each row with the ``cut_date`` and ``last_cut`` it holds for.

    Only patients who ever initiated the target can have rows, so only theirs are repeated.
    """
    starters = drug.where((F.col("init_generic") == 1) & (F.col("generic_key") == target)).select("id").distinct()
    cohort = exposure_cohort(*rows_per_cut([t.join(starters, "id", "left_semi") for t in (visits, drug)], cuts), target)
    return cohort.withColumns({"cut_date": F.col("id.cut_date"), "last_cut": F.col("id.last_cut"),
                               "id": F.col("id.id")})


def cohorts_for_cuts(visits: DataFrame, drug: DataFrame, cuts: list[dt.date],
                     target: str = TARGET) -> DataFrame:
    """The cohort of every cut in ``cuts`` (consecutive months), with ``cut_date``."""
    return each_cut(changed_cohorts(visits, drug, cuts, target))


def cohort_history_backfill_job(
    spark: SparkSession, root: str, target: str = TARGET, store: str | None = None,
    cuts_per_job: int = 12,
) -> DataFrame:
    """Store the cohort of every monthly cut, resuming after the last stored cut.

    Cuts run from the earliest to the latest ``cut_date`` of either table.
    Each cut reads only rows delivered by it and replaces its own partition.
    Cuts are built ``cuts_per_job`` consecutive months per job, in order; a
    cut is recorded as done only after its write, so a restart resumes at
    the first cut not recorded, or recorded for rows that have changed since.
    """
    store = store or table_location(spark, "cohort_history", root)
    visits = read_table(spark, root, "visits")
    drug = read_table(spark, root, "drug_exposures")
    bounds = (
        visits.select("cut_date").unionByName(drug.select("cut_date"))
        .agg(F.min("cut_date").alias("lo"), F.max("cut_date").alias("hi")).first()
    )
    if bounds["lo"] is not None:
        now = cut_digests(visits, drug, month_starts(bounds["lo"], bounds["hi"]))
        known = recorded_cuts(spark, store)
        batch: list[dt.date] = []
        for cut in [c for c in now if known.get((target, str(c))) != now[c]]:
            if batch and (len(batch) == cuts_per_job or month_starts(batch[-1], cut)[1:] != [cut]):
                _backfill_batch(spark, visits, drug, {c: now[c] for c in batch}, target, store)
                batch = []
            batch.append(cut)
        if batch:
            _backfill_batch(spark, visits, drug, {c: now[c] for c in batch}, target, store)
    try:
        return read_store(spark, store).where(F.col("druggrp") == F.lit(target))
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], CUT_COHORT_SCHEMA)


def _backfill_batch(spark, visits, drug, cuts, target, store) -> None:
    shared_dir(spark)
    write_cuts(changed_cohorts(visits, drug, list(cuts), target), store, list(cuts), target)
    record_cuts(spark, store, target, cuts)


def cut_to_cut_changes_job(
    spark: SparkSession, root: str, earlier: str = "2024-02-01", later: str = "2024-03-01",
    target: str = TARGET,
) -> DataFrame:
    """Cohort rows added, removed or changed between two cuts, by visit key.

    Both cuts are built in one plan and matched with a full outer join on
    the visit key; ``cut_date`` is ignored and null equals null.
    """
    visits = read_table(spark, root, "visits")
    drug = read_table(spark, root, "drug_exposures")
    a = exposure_cohort(snapshot(visits, dt.date.fromisoformat(earlier)),
                        snapshot(drug, dt.date.fromisoformat(earlier)), target)
    b = exposure_cohort(snapshot(visits, dt.date.fromisoformat(later)),
                        snapshot(drug, dt.date.fromisoformat(later)), target)
    values = [c for c in COHORT_OUTPUT if c not in KEY]
    a = a.select(*KEY, F.struct(*values).alias("a"))
    b = b.select(*KEY, F.struct(*values).alias("b"))
    j = a.join(b, KEY, "full_outer")
    differing = F.array_compact(
        F.array(*[F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c))
                  for c in sorted(values)])
    )
    change = (
        F.when(F.col("a").isNull(), F.lit("added"))
        .when(F.col("b").isNull(), F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    out = j.select(
        *KEY, change.alias("change"),
        F.when(F.col("a").isNull() | F.col("b").isNull(), F.array().cast("array<string>"))
        .otherwise(differing).alias("changed_columns"),
    )
    return out.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))


# --------------------------------------------------------------------------- labels and names


def labelled_roundtrip_job(spark: SparkSession, root: str, target: str = TARGET,
                           out: str | None = None) -> DataFrame:
    """Store the labelled cohort, read it back, and check labels and rows survived."""
    visits = read_table(spark, root, "visits")
    drug = read_table(spark, root, "drug_exposures")
    drug = label_drug_reasons(drug, read_table(spark, root, "value_labels"))
    labelled = exposure_cohort(visits, drug, target)
    out = out or table_location(spark, f"{target}_labelled_cohort", root)
    write_table(labelled, out, sort_by=("id", "visitdate"))
    back = spark.read.parquet(out).select(*COHORT_OUTPUT)
    lost = [
        f.name for f in labelled.schema.fields
        if (f.metadata or {}).get("labels") and back.schema[f.name].metadata != f.metadata
    ]
    if lost:
        raise RuntimeError(f"labels did not survive the round trip: {lost}")
    if [f.dataType for f in back.schema.fields] != [f.dataType for f in labelled.schema.fields]:
        raise RuntimeError("column types changed in the round trip")
    value = F.xxhash64(*COHORT_OUTPUT).cast("decimal(38,0)")
    sums = [df.agg(F.count("*"), F.sum(value)).first() for df in (labelled, back)]
    if sums[0] != sums[1]:
        raise RuntimeError("values changed in the round trip")
    return back


def reason_labels_job(spark: SparkSession, root: str) -> DataFrame:
    """Descriptions and code dictionaries of the cohort's twelve reason columns."""
    return reason_label_table(spark, read_table(spark, root, "value_labels"))


def cohort_view_name_job(spark: SparkSession, root: str) -> DataFrame:
    """Name under which each lookup drug's cohort would be published."""
    lookup = read_table(spark, root, "drug_lookup")
    return lookup.select("drug_name", view_name("drug_name").alias("view_name"))


def snapshot_scan_job(spark: SparkSession, root: str, as_of: str = "2024-03-15",
                      cut_day: int = CUT_DAY["RA"]) -> DataFrame:
    """Visits as they stood in the cut chosen by ``as_of`` and ``cut_day``."""
    return snapshot(read_table(spark, root, "visits"), cut_date_for(as_of, cut_day))
