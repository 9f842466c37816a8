"""Quality-control jobs: validation of the raw tables and checks of the cohort.

The raw-table reports count rows that break an expectation before any
cohort is built; the cohort reports compare the new cohort with the earlier
analysis file, summarise it, and list rows that break a law the cohort must
keep. Each report is one or two aggregations, exploded into one row per
check at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.functions.codes import reason_category
from cohortflow.functions.keys import normalise_key
from cohortflow.operators import baseline as base
from cohortflow.operators import therapy as th
from cohortflow.operators.compare import (
    compare_keys,
    compare_schemas,
    compare_values,
    with_subject_id,
)
from cohortflow.operators.recode import drug_lookup_by_name
from cohortflow.plans.cohort_jobs import TARGET, exposure_cohort
from cohortflow.plans.pipelines import initiator_cohort
from cohortflow.sources.sinks import shared_dir, table_location, write_table
from cohortflow.sources.tables import read_table

KEY = ["id", "visitdate", "indexn", "index_total"]


def _checks(row_df: DataFrame, names: list[str]) -> DataFrame:
    """One ``(check, n)`` row per column of a one-row aggregate."""
    entries = F.array(*[
        F.struct(F.lit(n).alias("check"), F.coalesce(F.col(n), F.lit(0)).cast("long").alias("n"))
        for n in names
    ])
    return row_df.select(F.inline(entries))


def _pair(spark: SparkSession, root: str, target: str = TARGET):
    visits = read_table(spark, root, "visits")
    drug = read_table(spark, root, "drug_exposures")
    master = exposure_cohort(visits, drug, target)
    using = with_subject_id(read_table(spark, root, "legacy_cohort"))
    return master, using


def subject_id_fallback_job(spark: SparkSession, root: str) -> DataFrame:
    """The earlier analysis file with ``id`` taken from ``subject_number``."""
    return with_subject_id(read_table(spark, root, "legacy_cohort"))


def compare_keys_job(spark: SparkSession, root: str) -> DataFrame:
    master, using = _pair(spark, root)
    return compare_keys(master, using)


def compare_values_job(spark: SparkSession, root: str) -> DataFrame:
    master, using = _pair(spark, root)
    return compare_values(spark, master, using)


def compare_schemas_job(spark: SparkSession, root: str) -> DataFrame:
    master, using = _pair(spark, root)
    return compare_schemas(spark, master, using)


def cohort_qc_against_legacy_job(spark: SparkSession, root: str,
                                 out: str | None = None) -> DataFrame:
    """Compare the new cohort with the earlier file; store the three reports.

    The master cohort is built once and checkpointed, so the three reports
    read it instead of rebuilding it.
    """
    master, using = _pair(spark, root)
    shared_dir(spark)
    master = master.checkpoint()
    out = out or table_location(spark, "qc_against_legacy", root)
    write_table(compare_keys(master, using).coalesce(1), f"{out}/keys")
    write_table(compare_schemas(spark, master, using).coalesce(1), f"{out}/schemas")
    write_table(compare_values(spark, master, using).coalesce(1), f"{out}/values")
    return spark.read.parquet(f"{out}/values")


def visit_quality_counts(visits: DataFrame) -> DataFrame:
    """The visits validation report as ``(check, n)`` rows."""
    rows = visits.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("id").isNull()).alias("null_id"),
        F.count_if(F.col("visitdate").isNull()).alias("null_visitdate"),
        F.count_if(F.col("indexn") > F.col("index_total")).alias("index_beyond_total"),
        F.count_if(F.col("cut_date") < F.col("visitdate")).alias("delivered_before_visit"),
    )
    distinct_visits = (
        visits.where(F.col("id").isNotNull() & F.col("visitdate").isNotNull())
        .repartition("id")
        .groupBy(*KEY).agg(F.count(F.lit(1)).alias("copies"))
    )
    per_day = distinct_visits.groupBy("id", "visitdate").agg(
        F.sum(F.col("copies") - 1).alias("extra"), F.count(F.lit(1)).alias("visits")
    )
    groups = per_day.agg(
        F.sum("extra").alias("repeated_copy"),
        F.count_if(F.col("visits") >= 2).alias("same_day_groups"),
    )
    return _checks(rows, ["rows", "null_id", "null_visitdate"]).unionByName(
        _checks(groups, ["repeated_copy", "same_day_groups"])
    ).unionByName(_checks(rows, ["index_beyond_total", "delivered_before_visit"]))


def visit_quality_report_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validation counts of the raw visits table, stored beside the run's cohort."""
    report = visit_quality_counts(read_table(spark, root, "visits"))
    out = out or table_location(spark, "visit_quality_report", root)
    write_table(report.coalesce(1), out)
    return spark.read.parquet(out)


def drug_row_quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Validation counts of the raw drug exposure rows."""
    drug = read_table(spark, root, "drug_exposures")
    names = drug_lookup_by_name(read_table(spark, root, "drug_lookup"))
    keyed = drug.withColumn("_key_std", normalise_key("generic_key"))
    j = keyed.join(names, keyed["_key_std"] == names["_name_std"], "left")
    reasons = [F.col(f"reason_{k}") for k in (1, 2, 3)]
    odd = F.lit(False)
    disagrees = F.lit(False)
    for k, r in enumerate(reasons, start=1):
        odd = odd | F.coalesce(r.isNotNull() & ~r.between(1, 20), F.lit(False))
        cat = F.col(f"reason_{k}_category")
        disagrees = disagrees | F.coalesce(
            r.isNotNull() & cat.isNotNull() & (cat != reason_category(r)), F.lit(False)
        )
    agg = j.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("id").isNull()).alias("null_id"),
        F.count_if(F.col("generic_key").isNull()).alias("null_key"),
        F.count_if(F.col("generic_start_date").isNull()).alias("null_start"),
        F.count_if(F.col("generic_stop_date") < F.col("generic_start_date"))
        .alias("stop_before_start"),
        F.count_if(F.col("generic_key").isNotNull() & F.col("_name_std").isNull())
        .alias("unknown_name"),
        F.count_if(F.col("drug_category").isNull()).alias("null_category"),
        F.count_if(odd).alias("odd_reason_code"),
        F.count_if(disagrees).alias("category_disagrees"),
    )
    return _checks(agg, ["rows", "null_id", "null_key", "null_start", "stop_before_start",
                         "unknown_name", "null_category", "odd_reason_code",
                         "category_disagrees"])


def late_arrival_report_job(spark: SparkSession, root: str, late_days: int = 90) -> DataFrame:
    """Rows each monthly cut delivered, how many were late, and from which registries."""
    visits = read_table(spark, root, "visits")
    return visits.groupBy("cut_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.datediff("cut_date", "visitdate") > late_days).alias("n_late"),
        F.count_if(F.col("visitdate").isNull()).alias("n_null_date"),
        F.array_sort(F.collect_set("registry")).alias("registries"),
    )


def cohort_profile_job(spark: SparkSession, root: str, target: str = TARGET) -> DataFrame:
    """Summary counts of the joint-registry cohort, one row per metric.

    The cohort is reduced to one row per patient and joined, on ``id``, to
    the initiations, baseline tiers and stop rows; one aggregate then gives
    every metric.
    """
    visits = read_table(spark, root, "visits")
    drug = read_table(spark, root, "drug_exposures")
    cohort = initiator_cohort(visits, drug, target)
    per_patient = cohort.groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.col("base_prev_generic").isNotNull()).alias("prior"),
        F.max("cumstop").alias("stopped"),
        F.max("cumswitch").alias("switched"),
        F.max(F.col("first_stop_date") < F.col("init_date")).alias("stop_before_init"),
        *[F.count_if(F.col("fu_grp") == g).alias(f"fu_{g}") for g in (6, 12, 18, 24)],
    )
    inits = base.first_initiations(drug, [target]).select("id")
    tiers = base.baseline_visits(base.clean_visits(visits), base.first_initiations(drug, [target]))
    stops = th.first_stop_events(drug, [target]).select("id", F.lit(True).alias("has_event"))
    j = (
        inits.join(per_patient, "id", "left")
        .join(tiers.select("id", "tier"), "id", "left")
        .join(stops, "id", "left")
    )
    in_cohort = F.col("rows").isNotNull()
    agg = j.agg(
        F.count(F.lit(1)).alias("initiating"),
        F.count_if(in_cohort).alias("cohort"),
        F.sum("rows").alias("cohort_rows"),
        *[F.count_if(in_cohort & (F.col("tier") == t)).alias(f"tier_{t}") for t in (1, 2, 3)],
        F.count_if(in_cohort & F.col("prior")).alias("with_prior_key"),
        F.count_if(F.col("stopped") == 1).alias("stop_mapped"),
        F.count_if(in_cohort & F.col("has_event") & (F.col("stopped") == 0)).alias("stop_hidden"),
        F.count_if(F.col("stop_before_init")).alias("stop_before_init"),
        F.count_if(F.col("switched") == 1).alias("switch_mapped"),
        *[F.sum(f"fu_{g}").alias(f"fu_{g}") for g in (6, 12, 18, 24)],
    )
    names = ["initiating", "cohort", "cohort_rows", "tier_1", "tier_2", "tier_3",
             "with_prior_key", "stop_mapped", "stop_hidden", "stop_before_init", "switch_mapped",
             "fu_6", "fu_12", "fu_18", "fu_24"]
    return _checks(agg, names).select(F.col("check").alias("metric"), "n")


def cohort_law_violations(cohort: DataFrame) -> DataFrame:
    """Rows of a cohort that break one of its laws, one row per row and law."""
    day = F.unix_date("visitdate")
    earlier = Window.partitionBy("id").orderBy(day).rangeBetween(Window.unboundedPreceding, -1)
    pick = Window.partitionBy("id", "fu_grp")
    laws = {
        "flag_falls": ((F.col("cumstop") == 0) & (F.max("cumstop").over(earlier) == 1))
        | ((F.col("cumswitch") == 0) & (F.max("cumswitch").over(earlier) == 1)),
        "switch_without_stop": F.col("cumswitch") > F.col("cumstop"),
        "two_picks": F.col("fu_grp").isNotNull() & (F.count(F.lit(1)).over(pick) > 1),
        "before_baseline": F.col("visitdate") < F.col("base_visit"),
        "masked_shown": ((F.col("cumstop") == 0) & F.col("first_stop_date").isNotNull())
        | ((F.col("cumswitch") == 0)
           & (F.col("switchname").isNotNull() | F.col("switch_start_date").isNotNull())),
    }
    flagged = cohort.select(
        *KEY,
        F.array_compact(F.array(*[
            F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in laws.items()
        ])).alias("laws"),
    )
    return flagged.select(*KEY, F.explode("laws").alias("law"))


def cohort_law_violations_job(spark: SparkSession, root: str, target: str = TARGET) -> DataFrame:
    visits = read_table(spark, root, "visits")
    drug = read_table(spark, root, "drug_exposures")
    return cohort_law_violations(exposure_cohort(visits, drug, target))
