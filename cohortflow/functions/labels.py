"""Column labels: a description and a code dictionary per column.

Labels travel as ``StructField.metadata`` (``{"label": ..., "labels":
{code: text}}``), which Parquet keeps across a write and read. Expressions
such as ``when`` or aggregates drop metadata, so steps attach labels last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def column_labels(df: DataFrame, name: str) -> dict:
    """The label metadata of column ``name`` (empty when it has none)."""
    meta = df.schema[name].metadata or {}
    return {k: meta[k] for k in ("label", "labels") if k in meta}


def with_labels(
    df: DataFrame, name: str, label: str | None = None, labels: dict | None = None
) -> DataFrame:
    """Set the description and code dictionary of column ``name``."""
    meta = dict(df.schema[name].metadata or {})
    if label is not None:
        meta["label"] = label
    if labels is not None:
        meta["labels"] = {str(k): v for k, v in labels.items()}
    return df.withMetadata(name, meta)


def copy_labels(df: DataFrame, source: DataFrame, pairs: dict[str, str]) -> DataFrame:
    """Copy labels from ``source`` columns to ``df`` columns (``{target: source}``)."""
    for target, src in pairs.items():
        if src in source.columns:
            meta = column_labels(source, src)
            if meta:
                df = df.withMetadata(target, {**(df.schema[target].metadata or {}), **meta})
    return df
