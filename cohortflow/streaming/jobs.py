"""Structured Streaming jobs over the registries' delivery files.

Deliveries land as Parquet files; each job reads them with the declared
schema, keeps its state in the checkpoint (or in the tables it writes), and
can be stopped and restarted at any point without losing or doubling rows:

* :func:`stream_dedup_events` - each event stored once; the dedup state is
  the streaming ``dropDuplicates`` state, the sink the exactly-once file sink.
* :func:`stream_new_users` - first initiation per patient and drug kept as
  streaming aggregation state; each batch recounts the monthly new users
  from it, so a late event that moves a first initiation earlier moves the
  patient to the earlier month.
* :func:`stream_visit_quality` - the visits validation report; copies and
  same-day visits are counted from the per-visit aggregation state, so they
  are found even when they arrive in different batches.
* :func:`stream_event_log_cohort` - the skin-registry cohort revised batch
  by batch: the patients touched by a batch are rebuilt from all their
  events so far and replace their earlier rows.

``trigger_once=True`` (the default for the registered jobs) processes what
has landed and stops, like a scheduled run; ``False`` keeps the query
running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.dates import parse_date
from cohortflow.functions.keys import normalise_key
from cohortflow.operators.recode import recode_event_log
from cohortflow.plans.event_log import ELIGIBLE, TARGET
from cohortflow.plans.pipelines import COHORT_OUTPUT, EVENT_LOG_ROLES, initiator_cohort
from cohortflow.sources.schemas import SCHEMAS
from cohortflow.sources.sinks import table_location
from cohortflow.sources.tables import read_table, table_path

QUALITY_CHECKS = ("rows", "null_id", "null_visitdate", "repeated_copy", "same_day_groups",
                  "index_beyond_total", "delivered_before_visit")


def delivery_glob(root: str, name: str) -> str:
    """A glob matching the delivery file(s) of table ``name`` under ``root``.

    The streaming file source wants a folder or a glob; a glob that matches
    the table's own path works for a single file and for a folder of files.
    """
    path = table_path(root, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_deliveries(spark: SparkSession, root: str, name: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(delivery_glob(root, name))


def _run(writer, trigger_once: bool):
    query = writer.trigger(availableNow=True).start() if trigger_once else writer.start()
    if trigger_once:
        query.awaitTermination()
    return query


def _versions(spark: SparkSession, folder: str) -> list[int]:
    """Batch versions written under ``folder`` (subfolders ``v=<batch>`` with a ``_SUCCESS``)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(
                status.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def latest_version(spark: SparkSession, folder: str, before: int | None = None) -> int | None:
    vs = [v for v in _versions(spark, folder) if before is None or v < before]
    return vs[-1] if vs else None


# --------------------------------------------------------------------------- dedup


def stream_dedup_events(spark: SparkSession, root: str, out: str | None = None,
                        trigger_once: bool = True) -> DataFrame:
    """Store each event of the drug event log once; returns the stored rows."""
    out = out or table_location(spark, "drug_events_once", root)
    events = read_deliveries(spark, root, "drug_events")
    writer = (
        events.dropDuplicates(["event_id"])
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{out}_checkpoint")
        .option("path", out)
        .outputMode("append")
    )
    _run(writer, trigger_once)
    return spark.read.schema(SCHEMAS["drug_events"]).parquet(out)


# --------------------------------------------------------------------------- new users


def monthly_counts(firsts: DataFrame) -> DataFrame:
    """New users per drug and month of ``firsts`` (key_std, first_start), in one partition.

    The few counts are shuffled there; ``coalesce`` would make one task merge
    the counts of all others, with memory for each of them.
    """
    return firsts.groupBy("key_std", F.trunc("first_start", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_new_users")).repartition(1)


def stream_new_users(spark: SparkSession, root: str, out: str | None = None,
                     trigger_once: bool = True) -> DataFrame:
    """Monthly new users per drug in the skin registry, kept current as events arrive."""
    out = out or table_location(spark, "new_users_stream", root)
    events = read_deliveries(spark, root, "drug_events")
    starts = events.select(
        "id", normalise_key("drugkey").alias("key_std"), parse_date("drugdate").alias("start")
    ).where(
        (F.col("init") == 1) & F.col("st").isNotNull() & F.col("id").isNotNull()
        & F.col("key_std").isNotNull() & F.col("start").isNotNull()
    )
    firsts = starts.groupBy("id", "key_std").agg(F.min("start").alias("first_start"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        monthly_counts(batch).write.mode("overwrite").parquet(f"{out}/v={batch_id}")

    writer = (
        firsts.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{out}_checkpoint")
        .foreachBatch(publish)
    )
    _run(writer, trigger_once)
    return _read_latest(spark, out, "key_std string, month date, n_new_users bigint")


def _read_latest(spark: SparkSession, out: str, schema: str) -> DataFrame:
    v = latest_version(spark, out)
    if v is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{out}/v={v}")


# --------------------------------------------------------------------------- visit quality


def stream_visit_quality(spark: SparkSession, root: str, out: str | None = None,
                         trigger_once: bool = True) -> DataFrame:
    """The visits validation report, kept current as visit deliveries arrive."""
    out = out or table_location(spark, "visit_quality_stream", root)
    visits = read_deliveries(spark, root, "visits")
    groups = visits.groupBy("id", "visitdate", "indexn", "index_total").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_if(F.col("indexn") > F.col("index_total")).alias("beyond"),
        F.count_if(F.col("cut_date") < F.col("visitdate")).alias("early"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        usable = F.col("id").isNotNull() & F.col("visitdate").isNotNull()
        per_day = batch.where(usable).groupBy("id", "visitdate").agg(
            F.sum(F.col("copies") - 1).alias("extra"), F.count(F.lit(1)).alias("visits")
        )
        rows = batch.agg(
            F.sum("copies").alias("rows"),
            F.sum(F.when(F.col("id").isNull(), F.col("copies"))).alias("null_id"),
            F.sum(F.when(F.col("visitdate").isNull(), F.col("copies"))).alias("null_visitdate"),
            F.sum("beyond").alias("index_beyond_total"),
            F.sum("early").alias("delivered_before_visit"),
        )
        day = per_day.agg(
            F.sum("extra").alias("repeated_copy"),
            F.count_if(F.col("visits") >= 2).alias("same_day_groups"),
        )
        report = rows.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("check"), F.coalesce(F.col(c), F.lit(0)).cast("long")
                     .alias("n"))
            for c in ("rows", "null_id", "null_visitdate", "index_beyond_total",
                      "delivered_before_visit")
        ]))).unionByName(day.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("check"), F.coalesce(F.col(c), F.lit(0)).cast("long")
                     .alias("n"))
            for c in ("repeated_copy", "same_day_groups")
        ]))))
        report.coalesce(1).write.mode("overwrite").parquet(f"{out}/v={batch_id}")

    writer = (
        groups.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{out}_checkpoint")
        .foreachBatch(publish)
    )
    _run(writer, trigger_once)
    return _read_latest(spark, out, "check string, n bigint")


# --------------------------------------------------------------------------- cohort


def stream_event_log_cohort(spark: SparkSession, root: str, target: str = TARGET,
                            out: str | None = None, trigger_once: bool = True) -> DataFrame:
    """The skin-registry cohort, revised patient by patient as events arrive.

    Each batch appends its not-yet-seen events to the stored log, rebuilds
    the cohort of every patient the batch touches from that patient's whole
    stored log, and writes a new cohort version: the previous version
    without those patients, plus their rebuilt rows. A replayed batch
    rewrites the same version from the same inputs, so a restart neither
    loses nor doubles rows.
    """
    out = out or table_location(spark, f"{target}_event_log_stream", root)
    log_path, cohort_path = f"{out}/events", f"{out}/cohort"
    visits = read_table(spark, root, "visits")
    lookup = read_table(spark, root, "drug_lookup")
    schema = SCHEMAS["drug_events"]

    def revise(batch: DataFrame, batch_id: int) -> None:
        batch = batch.dropDuplicates(["event_id"]).checkpoint()
        stored_log = _read_or_empty(spark, log_path, schema)
        fresh = batch.join(stored_log.select("event_id"), "event_id", "left_anti")
        fresh.write.mode("append").parquet(log_path)
        touched = batch.where(F.col("id").isNotNull()).select("id").distinct()
        log = spark.read.schema(schema).parquet(log_path).dropDuplicates(["event_id"])
        events = recode_event_log(log.join(touched, "id", "left_semi"), lookup)
        rebuilt = initiator_cohort(
            visits.join(touched, "id", "left_semi"), events, target, roles=EVENT_LOG_ROLES,
            eligible_categories=ELIGIBLE,
        ).select(*COHORT_OUTPUT)
        prev = latest_version(spark, cohort_path, before=batch_id)
        if prev is None:
            merged = rebuilt
        else:
            kept = spark.read.parquet(f"{cohort_path}/v={prev}").join(touched, "id", "left_anti")
            merged = kept.unionByName(rebuilt)
        merged.sortWithinPartitions("id", "visitdate").write.mode("overwrite").parquet(
            f"{cohort_path}/v={batch_id}")

    writer = (
        read_deliveries(spark, root, "drug_events").writeStream
        .option("checkpointLocation", f"{out}_checkpoint")
        .foreachBatch(revise)
    )
    _run(writer, trigger_once)
    v = latest_version(spark, cohort_path)
    if v is None:
        return initiator_cohort(visits.limit(0), recode_event_log(
            spark.createDataFrame([], schema), lookup), target, roles=EVENT_LOG_ROLES,
            eligible_categories=ELIGIBLE).select(*COHORT_OUTPUT)
    return spark.read.parquet(f"{cohort_path}/v={v}").select(*COHORT_OUTPUT)


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    if _exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
