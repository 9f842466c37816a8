"""Declared schemas of the registry tables.

Tables are always read with these schemas, so a file whose columns drifted
fails at the scan instead of deep inside a cohort step, and Parquet column
pruning sees exactly the columns each step asks for.
"""

from __future__ import annotations

from pyspark.sql import types as T

VISITS = T.StructType(
    [
        T.StructField("visit_seq", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("visitdate", T.DateType()),
        T.StructField("indexn", T.IntegerType()),
        T.StructField("index_total", T.IntegerType()),
        T.StructField("registry", T.StringType()),
        T.StructField("site_id", T.IntegerType()),
        T.StructField("cut_date", T.DateType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

DRUG_EXPOSURES = T.StructType(
    [
        T.StructField("drug_seq", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("generic_key", T.StringType()),
        T.StructField("drug_category", T.IntegerType()),
        T.StructField("init_generic", T.IntegerType()),
        T.StructField("generic_start_date", T.DateType()),
        T.StructField("generic_stop_date", T.DateType()),
        T.StructField("reason_1", T.IntegerType()),
        T.StructField("reason_2", T.IntegerType()),
        T.StructField("reason_3", T.IntegerType()),
        T.StructField("reason_1_category", T.IntegerType()),
        T.StructField("reason_2_category", T.IntegerType()),
        T.StructField("reason_3_category", T.IntegerType()),
        T.StructField("dose", T.StringType()),
        T.StructField("comment", T.StringType()),
        T.StructField("cut_date", T.DateType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

DRUG_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("drugkey", T.StringType()),
        T.StructField("drugdate", T.StringType()),
        T.StructField("init", T.IntegerType()),
        T.StructField("st", T.IntegerType()),
        T.StructField("stp", T.IntegerType()),
        T.StructField("reason1", T.IntegerType()),
        T.StructField("reason2", T.IntegerType()),
        T.StructField("reason3", T.IntegerType()),
        T.StructField("cut_date", T.DateType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

LEGACY_COHORT = T.StructType(
    [
        T.StructField("subject_number", T.LongType()),
        T.StructField("druggrp", T.StringType()),
        T.StructField("visitdate", T.DateType()),
        T.StructField("init_date", T.DateType()),
        T.StructField("base_visit", T.DateType()),
        T.StructField("base_prev_generic", T.StringType()),
        T.StructField("has_stop", T.IntegerType()),
        T.StructField("cumstop", T.IntegerType()),
        T.StructField("first_stop_date", T.DateType()),
        T.StructField("stop_reason_1", T.DoubleType()),
        T.StructField("first_switch", T.IntegerType()),
        T.StructField("switchname", T.StringType()),
        T.StructField("switch_start_date", T.DateType()),
        T.StructField("cumswitch", T.IntegerType()),
        T.StructField("fu_days", T.IntegerType()),
        T.StructField("fu_grp", T.StringType()),
    ]
)

DRUG_LOOKUP = T.StructType(
    [
        T.StructField("drug_name", T.StringType()),
        T.StructField("drug_category", T.IntegerType()),
        T.StructField("drug_class", T.StringType()),
    ]
)

VALUE_LABELS = T.StructType(
    [
        T.StructField("var_name", T.StringType()),
        T.StructField("code", T.IntegerType()),
        T.StructField("code_label", T.StringType()),
        T.StructField("var_label", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "visits": VISITS,
    "drug_exposures": DRUG_EXPOSURES,
    "drug_events": DRUG_EVENTS,
    "legacy_cohort": LEGACY_COHORT,
    "drug_lookup": DRUG_LOOKUP,
    "value_labels": VALUE_LABELS,
}
