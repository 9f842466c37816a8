"""Code dictionaries and descriptions for the cohort's reason columns.

The label table holds, per variable, its description and the text of each
code. The cohort carries twelve reason columns: the prior drug's reasons
keep the source description, the first-stop reasons get a description that
says they are shown from the stop visit forward. The labels are set on the drug
table's reason columns and the cohort steps carry them on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.codes import REASON_CATEGORY_COLS, REASON_COLS
from cohortflow.functions.labels import column_labels, copy_labels, with_labels


def labelled_reason_columns() -> list[tuple[str, str, str | None]]:
    """``(column, var_name, fixed description or None)`` of the twelve reason columns."""
    out = []
    for prefix in ("base_prev", "stop"):
        for k in (1, 2, 3):
            for suffix, var in (("", "reason"), ("_category", "reason_category")):
                label = None
                if prefix == "stop":
                    kind = f"{k} category" if suffix else f"{k}"
                    label = f"First stop reason {kind} for initiator, from stop visit forward"
                out.append((f"{prefix}_reason_{k}{suffix}", var, label))
    return out


def _dictionaries(value_labels: DataFrame) -> DataFrame:
    """One row per labelled variable: ``var_name, var_label, labels``."""
    return value_labels.groupBy("var_name").agg(
        F.min("var_label").alias("var_label"),
        F.map_from_entries(
            F.array_sort(F.collect_set(F.struct(F.col("code").cast("string"), "code_label")))
        ).alias("labels"),
    )


def reason_label_table(spark: SparkSession, value_labels: DataFrame) -> DataFrame:
    """One row per labelled cohort column: ``column_name, label, labels``."""
    columns = spark.createDataFrame(
        labelled_reason_columns(), "column_name string, var_name string, fixed_label string"
    )
    joined = columns.join(_dictionaries(value_labels), "var_name", "left")
    return joined.select(
        "column_name",
        F.coalesce("fixed_label", "var_label").alias("label"),
        "labels",
    )


def label_drug_reasons(drug: DataFrame, value_labels: DataFrame,
                       reason_cols: Sequence[str] = REASON_COLS,
                       reason_category_cols: Sequence[str] = REASON_CATEGORY_COLS) -> DataFrame:
    """Set description and code dictionary on the drug table's reason columns.

    Metadata lives in the schema, so the two dictionaries are read on Spark's
    driver; they hold one entry per reason code.
    """
    columns = {"reason": reason_cols, "reason_category": reason_category_cols}
    wanted = _dictionaries(value_labels.where(F.col("var_name").isin(*columns)))
    for row in wanted.collect():
        for name in columns[row["var_name"]]:
            drug = with_labels(drug, name, row["var_label"], row["labels"])
    return drug


def carry_reason_labels(cohort: DataFrame, drug: DataFrame,
                        reason_cols: Sequence[str] = REASON_COLS,
                        reason_category_cols: Sequence[str] = REASON_CATEGORY_COLS) -> DataFrame:
    """Copy the labels of the drug table's reason columns to the cohort columns made from them.

    First-stop columns get their own description. Columns whose source has no
    labels, or that the cohort does not have, are left alone.
    """
    sources = [c for pair in zip(reason_cols, reason_category_cols) for c in pair] * 2
    for (name, _, label), source in zip(labelled_reason_columns(), sources):
        if name in cohort.columns and column_labels(drug, source):
            cohort = copy_labels(cohort, drug, {name: source})
            if label:
                cohort = with_labels(cohort, name, label)
    return cohort
