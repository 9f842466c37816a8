"""Prepares a document table for language-model training, stage by stage.

Low-rated and toxic documents go, one document of each group of similar texts
stays, passages that an earlier document has are cut out, and what is left is packed
into training sequences. Each stage takes the documents that the one before it
kept; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortflow.llm import jaccard_join, ordinal_quality, packing, passages, toxic_kernel
from cohortflow.llm.words import checkpointed
from cohortflow.sources.tables import table_path


def _labels(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "labels"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that likely have more than the lowest grade."""
    return ordinal_quality.keep_good(docs, ordinal_quality.train_quality(docs, _labels(spark, sf_dir)))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a toxic sentence."""
    return toxic_kernel.keep_clean(docs, toxic_kernel.train_toxicity(docs, _labels(spark, sf_dir)))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar texts, the one with the smallest id."""
    return jaccard_join.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has."""
    return passages.cut_passages(docs, checkpointed(passages.repeated_passages(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of text in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("similar", keep_one_of_similar),
    ("passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES[:-1]:
        docs = checkpointed(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
