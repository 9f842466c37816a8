"""Jobs that apply the text operators to the tables under a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm import (bit_slices, context_mixing, fertility, jaccard_join, ordinal_quality, packing,
                            pair_tree_bpe, passages, posting_lists, sphere_clusters, switch_field, toxic_kernel)
from cohortflow.sources.tables import table_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def id_bucket(buckets: int) -> Column:
    """The remainder of a checksum of the id, which says what a row may be used for."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(buckets))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade and tail probability of every document, learned from the quality ratings."""
    docs = _table(spark, root, "documents")
    model = ordinal_quality.train_quality(docs, _table(spark, root, "labels"))
    return ordinal_quality.rate_quality(docs, model)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of the training buckets."""
    docs = _table(spark, root, "documents")
    learn = _table(spark, root, "labels").where(id_bucket(5) != 0)
    scored = toxic_kernel.score_toxicity(docs, toxic_kernel.train_toxicity(docs, learn))
    return scored.select("doc_id", (id_bucket(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_fertility(spark: SparkSession, root: str) -> DataFrame:
    """Word, line and token figures of every document and whether they pass the rules."""
    return fertility.judge_fertility(_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the languages of the training buckets."""
    docs = _table(spark, root, "documents")
    model = switch_field.train_languages(docs.where(id_bucket(5) != 0))
    found = switch_field.identify_languages(docs, model)
    return found.select("doc_id", (id_bucket(5) == 0).alias("held_out"), "lang_pred", "score", "second_lang",
                        "n_switches")


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a model of the training buckets."""
    scored = context_mixing.score_texts(_table(spark, root, "documents"), id_bucket(7) != 2)
    return scored.select("doc_id", (id_bucket(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score", "bits_per_byte")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages that documents share with earlier ones."""
    return passages.repeated_passages(_table(spark, root, "documents"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of what they decode to."""
    return pair_tree_bpe.encode_digests(_table(spark, root, "documents"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of similar texts that every document belongs to."""
    return jaccard_join.link_similar(_table(spark, root, "documents"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in sequences of fixed length."""
    return packing.pack_documents(_table(spark, root, "documents"))


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth one."""
    vectors = _table(spark, root, "embeddings")
    return posting_lists.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def largest_products(spark: SparkSession, root: str) -> DataFrame:
    """The ten vectors with the largest whole-number inner product of every hundredth one."""
    vectors = _table(spark, root, "embeddings")
    return bit_slices.top_products(vectors, vectors.where("vec_id % 100 = 0"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The centroid cluster of every vector."""
    return sphere_clusters.centroid_clusters(_table(spark, root, "embeddings"))
