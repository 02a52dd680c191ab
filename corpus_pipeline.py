"""Prepares a text corpus for training a language model, in five stages.

Poor texts go first, then all but one of each group of near copies, then
documents that contain benchmark items. Credentials are blotted out of the
rest, which ends as piece ids. Every stage is a function of (spark, docs,
tables_dir); all but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    benchmark_leaks,
    gram_join,
    quality,
    queries,
    secret_scan,
    sentence_pieces,
    storage,
)


def drop_poor_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from ``labels``."""
    model = queries.quality_model(spark, tables_dir)
    return docs.where(quality.quality_score(F.col("text"), model) >= 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near copies.

    Repeated rows go too. Rows without a doc_id belong to no group and stay.
    """
    groups = gram_join.gram_components(docs)
    copies = groups.where("component_id <> doc_id").select("doc_id").distinct()
    kept = docs.where("doc_id IS NOT NULL").join(copies, "doc_id", "left_anti")
    kept = kept.dropDuplicates(["doc_id", "text"]).select(docs.columns)
    return kept.unionAll(docs.where("doc_id IS NULL"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any item of ``benchmark``."""
    items = queries.benchmark_items(spark, tables_dir)
    return docs.where(benchmark_leaks.leaks_nothing(F.col("text"), items))


def blot_out_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with a mark in place of each credential in their text."""
    clean = docs.withColumn("text", secret_scan.redacted(F.col("text")))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """(doc_id, ids, round_trip, parity): each document as piece ids."""
    return sentence_pieces.encode_documents(docs, sentence_pieces.default_model_path())


STAGES = [
    ("quality", drop_poor_texts),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", blot_out_secrets),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = storage.written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
