"""Lines of therapy and a stop-risk model, built on the joint-registry cohort.

Lines of therapy repeat the first-stop and first-switch rules from each new
drug: line 1 is the target from its initiation; its first stop (the cohort's
rule: earliest stop of the target, visible only when a visit follows it)
opens the search for the next line, the first different eligible drug
started on or after that stop; that drug's own first stop on or after its
start opens the search for line 3, and so on. Each line must start from a
drug row later in (start, normalised key, source order) than the row of the
line before, so the sequence always moves forward and ends.

The frontier (one row per patient still on an open line) is joined to the
patient's stop and start rows once per line; the loop runs on the driver
but every step is a distributed join and aggregate keyed by ``id``, and
each line's frontier is checkpointed so the lineage stays short.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.keys import normalise_key
from cohortflow.operators import baseline as base
from cohortflow.operators import therapy as th
from cohortflow.plans.analysis_jobs import time_to_first_stop
from cohortflow.plans.cohort_jobs import TARGET, exposure_cohort
from cohortflow.sources.sinks import shared_dir
from cohortflow.sources.tables import read_table


def treatment_lines(visits: DataFrame, drug: DataFrame, target: str = TARGET,
                    eligible_categories=th.ELIGIBLE_CATEGORIES) -> DataFrame:
    """One row per patient and line: ``id, line, drug, key_std, line_start, stop_date,
    next_drug, next_start``."""
    spark = drug.sparkSession
    shared_dir(spark)
    cohort_patients = base.baseline_visits(
        base.clean_visits(visits), base.first_initiations(drug, [target])
    ).select("id", "init_date")
    last_visit = base.clean_visits(visits).groupBy("id").agg(
        F.max("visitdate").alias("last_visit")
    )
    rows = drug.select(
        "id",
        F.col("generic_key").alias("key"),
        normalise_key("generic_key").alias("key_std"),
        F.col("generic_start_date").alias("start"),
        F.col("generic_stop_date").alias("stop"),
        F.col("drug_seq").alias("seq"),
        F.col("drug_category").alias("category"),
    ).where(F.col("id").isNotNull()).join(last_visit, "id")
    stops = rows.where(F.col("stop").isNotNull()).select(
        F.col("id").alias("_sid"), F.col("key").alias("s_key"),
        F.col("key_std").alias("s_key_std"), "stop", F.col("seq").alias("s_seq"), "last_visit",
    )
    starts = rows.where(
        F.col("key").isNotNull() & F.col("start").isNotNull()
        & F.col("category").isin(*eligible_categories)
    ).select(F.col("id").alias("_cid"), F.col("key").alias("c_key"),
             F.col("key_std").alias("c_key_std"), F.col("start").alias("c_start"),
             F.col("seq").alias("c_seq"), F.col("last_visit").alias("c_last"))

    # Line 1: the target from its first initiation, its stop by the cohort's rule.
    init_rows = drug.where(
        (F.col("init_generic") == 1) & (F.col("generic_key") == target)
    ).select("id", F.col("generic_start_date").alias("line_start"), F.col("drug_seq"))
    first_row = init_rows.join(cohort_patients, "id").where(
        F.col("line_start") == F.col("init_date")
    ).groupBy("id").agg(F.min("drug_seq").alias("row_seq"))
    frontier = cohort_patients.join(first_row, "id").select(
        "id", F.lit(1).alias("line"), F.lit(target).alias("drug"),
        normalise_key(F.lit(target)).alias("key_std"),
        F.col("init_date").alias("line_start"), "row_seq",
    )
    lines = []
    while True:
        frontier = frontier.checkpoint()
        if frontier.limit(1).count() == 0:
            break
        # The line's first stop: line 1 by the exact target key at any date,
        # later lines by their normalised key on or after the line start.
        stop_match = frontier.join(
            stops,
            (frontier["id"] == stops["_sid"])
            & F.when(frontier["line"] == 1, stops["s_key"] == frontier["drug"])
            .otherwise((stops["s_key_std"] == frontier["key_std"])
                       & (stops["stop"] >= frontier["line_start"])),
            "left",
        ).groupBy("id", "line", "drug", "key_std", "line_start", "row_seq").agg(
            F.min(F.struct("stop", "s_seq", "last_visit")).alias("s")
        )
        stopped = stop_match.select(
            "id", "line", "drug", "key_std", "line_start", "row_seq",
            F.when(F.col("s.stop") <= F.col("s.last_visit"), F.col("s.stop")).alias("stop_date"),
        )
        nxt = stopped.join(
            starts,
            (stopped["id"] == starts["_cid"])
            & (starts["c_start"] >= stopped["stop_date"])
            & (starts["c_start"] <= starts["c_last"])
            & (starts["c_key_std"] != stopped["key_std"])
            & ((stopped["line"] == 1)
               | (F.struct(starts["c_start"], starts["c_seq"])
                  > F.struct(stopped["line_start"], stopped["row_seq"]))),
            "left",
        ).groupBy("id", "line", "drug", "key_std", "line_start", "row_seq", "stop_date").agg(
            F.min(F.struct(F.col("c_start").alias("start"), F.col("c_key_std").alias("k"),
                           F.col("c_seq").alias("seq"), F.col("c_key").alias("key"))).alias("n")
        )
        done = nxt.select(
            "id", "line", "drug", "key_std", "line_start", "stop_date",
            F.col("n.key").alias("next_drug"), F.col("n.start").alias("next_start"),
            F.col("n.seq").alias("next_seq"),
        ).checkpoint()
        lines.append(done.drop("next_seq"))
        frontier = done.where(F.col("next_drug").isNotNull()).select(
            "id", (F.col("line") + 1).alias("line"), F.col("next_drug").alias("drug"),
            normalise_key("next_drug").alias("key_std"),
            F.col("next_start").alias("line_start"), F.col("next_seq").alias("row_seq"),
        )
    out = lines[0]
    for more in lines[1:]:
        out = out.unionByName(more)
    return out


def treatment_sequence_job(spark: SparkSession, root: str, target: str = TARGET) -> DataFrame:
    """Lines of therapy of every cohort patient of ``target``."""
    return treatment_lines(read_table(spark, root, "visits"),
                           read_table(spark, root, "drug_exposures"), target)


# --------------------------------------------------------------------------- stop-risk model

FEATURES = ("has_prior", "prior_is_target", "prior_effectiveness", "prior_safety",
            "n_prior_episodes", "n_visits_before", "history_days", "base_tier", "base_gap",
            "init_year")


def baseline_features(visits: DataFrame, drug: DataFrame, target: str = TARGET) -> DataFrame:
    """Per cohort patient: what is known at initiation, and whether a visible
    first stop followed within 365 days (``label``), null while follow-up is too short to tell.

    Each part is computed and kept by itself, one row per patient: in one plan, a task would
    hold the sorted rows of all parts at once, and every pass of the model would repeat them.
    """
    shared_dir(visits.sparkSession)
    outcomes = time_to_first_stop(
        exposure_cohort(visits, drug, target), prior=F.max("base_prev_generic"),
        prior_category=F.max("base_prev_reason_1_category"),
    ).select(
        "id", "init_date", "prior", "prior_category",
        F.when((F.col("stopped") == 1) & F.col("days_to_stop").between(0, 365), 1.0)
        .when((F.col("stopped") == 1) | (F.col("last_fu_days") >= 365), 0.0).alias("label"),
    ).where(F.col("id").isNotNull()).checkpoint()
    inits = base.first_initiations(drug, [target]).checkpoint()
    tiers = base.baseline_visits(base.clean_visits(visits), inits).select("id", "tier", "gap")
    history = base.clean_visits(visits).join(inits.select("id", "init_date"), "id").groupBy(
        "id").agg(
        F.count_if(F.col("visitdate") < F.col("init_date")).alias("n_visits_before"),
        F.max(F.datediff("init_date", "visitdate")).alias("history_days"),
    )
    episodes = th.collapse_episodes(drug).join(inits.select("id", "init_date"), "id").groupBy(
        "id").agg(F.count_if(F.col("generic_start_date") < F.col("init_date"))
                  .alias("n_prior_episodes"))
    j = outcomes
    for part in (tiers, history, episodes):
        j = j.join(part.checkpoint(), "id", "left")
    return j.select(
        "id", "init_date", "label",
        F.col("prior").isNotNull().cast("double").alias("has_prior"),
        F.coalesce(F.col("prior") == F.lit(target), F.lit(False)).cast("double")
        .alias("prior_is_target"),
        F.coalesce(F.col("prior_category") == 1, F.lit(False)).cast("double")
        .alias("prior_effectiveness"),
        F.coalesce(F.col("prior_category") == 2, F.lit(False)).cast("double")
        .alias("prior_safety"),
        F.coalesce(F.col("n_prior_episodes"), F.lit(0)).cast("double").alias("n_prior_episodes"),
        F.coalesce(F.col("n_visits_before"), F.lit(0)).cast("double").alias("n_visits_before"),
        F.greatest(F.coalesce(F.col("history_days"), F.lit(0)), F.lit(0)).cast("double")
        .alias("history_days"),
        F.col("tier").cast("double").alias("base_tier"),
        F.col("gap").cast("double").alias("base_gap"),
        F.year("init_date").cast("double").alias("init_year"),
    ).checkpoint()


def stop_risk_pipeline() -> Pipeline:
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50,
                               regParam=0.01, standardization=True)
    return Pipeline(stages=[assembler, model])


def stop_within_year_scores(features: DataFrame) -> DataFrame:
    """Score ``features`` by logistic models that never saw the patient they score.

    Patients are dealt to two halves by a hash of the id; each half is scored by
    the model of the other's patients with a known outcome. A half whose
    other half lacks one of the outcomes gets its share of stops as the score.
    """
    half = F.pmod(F.xxhash64("id"), F.lit(2))
    scored = []
    for k in (0, 1):
        train = features.where((half != k) & F.col("label").isNotNull())
        facts = train.agg(F.countDistinct("label"), F.avg("label")).first()
        rest = features.where(half == k)
        score = F.lit(facts[1]).cast("double")
        if facts[0] == 2:
            rest = stop_risk_pipeline().fit(train).transform(rest)
            score = vector_to_array("probability")[1]
        scored.append(rest.select("id", "init_date", F.col("label").cast("int").alias("stopped_within_year"),
                                  score.alias("score")))
    return scored[0].unionByName(scored[1])


def stop_within_year_model_job(spark: SparkSession, root: str, target: str = TARGET) -> DataFrame:
    """Score every initiator's chance of a visible first stop within a year."""
    feats = baseline_features(read_table(spark, root, "visits"),
                              read_table(spark, root, "drug_exposures"), target)
    return stop_within_year_scores(feats)
