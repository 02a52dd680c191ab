"""The operators applied to the stored tables, each as (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    benchmark_leaks,
    collocations,
    filter_audit,
    gram_join,
    language_model,
    learning,
    neighbour_search,
    quality,
    repeated_text,
    secret_scan,
    sentence_pieces,
    toxicity,
    vector_search,
)

# Labelled documents per class from which the classifiers learn.
QUALITY_SAMPLE = 1500
TOXICITY_SAMPLE = 4000


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _quality_held_out():
    return learning.fold(F.col("doc_id"), 3) == 1


def quality_model(spark: SparkSession, tables_dir: str) -> quality.QualityModel:
    """Learned from the stored labels; fold 1 of 3 is never learned from."""
    sample = learning.labelled_sample(
        _table(spark, tables_dir, "documents"),
        _table(spark, tables_dir, "labels"),
        "quality",
        ~_quality_held_out(),
        QUALITY_SAMPLE,
    )
    return quality.fit_quality(sample)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality probability of every document."""
    score = quality.quality_score(F.col("text"), quality_model(spark, tables_dir))
    return _scored(_table(spark, tables_dir, "documents"), _quality_held_out(), score)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity probability of every document; fold 0 of 5 is never learned from."""
    documents = _table(spark, tables_dir, "documents")
    held_out = learning.fold(F.col("doc_id"), 5) == 0
    sample = learning.labelled_sample(
        documents, _table(spark, tables_dir, "labels"), "toxic", ~held_out, TOXICITY_SAMPLE
    )
    score = toxicity.toxicity_score(F.col("text"), toxicity.fit_toxicity(sample))
    return _scored(documents, held_out, score)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts and spans by kind, and a digest.

    ``base_sha256`` covers the spans found by wording alone, ``spans`` also
    those confirmed by structure, both as kind:start:end joined by commas.
    """
    found = (
        _table(spark, tables_dir, "documents")
        .select("doc_id", secret_scan.secret_spans(F.col("text")).alias("found"))
        .select("*", F.expr("filter(found, x -> x.kind in ('assign', 'access', 'hex'))").alias("base"))
    )

    def listed(spans: str):
        return F.expr(f"array_join(transform({spans}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')")

    def count(kind: str):
        return F.expr(f"bigint(size(filter(base, x -> x.kind = '{kind}')))").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(listed("base"), 256).alias("base_sha256"),
        listed("found").alias("spans"),
    )


def document_pieces(
    spark: SparkSession, tables_dir: str, model_path: str | None = None
) -> DataFrame:
    """Every document as piece ids, decoded again and held against the original."""
    model_path = model_path or sentence_pieces.default_model_path()
    encoded = sentence_pieces.encode_documents(_table(spark, tables_dir, "documents"), model_path)
    return encoded.select("doc_id", F.size("ids").alias("n_pieces"), "ids", "round_trip", "parity")


def document_likelihood(
    spark: SparkSession, tables_dir: str, model_path: str | None = None
) -> DataFrame:
    """Log10 probability of every document; fold 2 of 7 is never learned from."""
    model_path = model_path or sentence_pieces.default_model_path()
    held_out = learning.fold(F.col("doc_id"), 7) == 2
    scored = language_model.score_documents(
        _table(spark, tables_dir, "documents"), ~held_out, model_path
    )
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def _scored(documents: DataFrame, held_out, score) -> DataFrame:
    scored = documents.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents sharing 85 in 100 of their four-word sequences."""
    return gram_join.gram_components(_table(spark, tables_dir, "documents"), 4, 85)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best inner products of every twentieth vector with all others."""
    vectors = _table(spark, tables_dir, "embeddings").select(
        "vec_id", vector_search.whole_components(F.col("embedding"), 64).alias("values")
    )
    return vector_search.top_k(vectors, vectors.where("vec_id % 20 = 0"), 20)


def benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored items. They have no answers of their own, so all of an item's
    text is its question: one changed word then weighs the same anywhere."""
    return _table(spark, tables_dir, "benchmark").select(
        "item_id", F.col("text").alias("question"), F.lit(None).cast("string").alias("answer")
    )


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return benchmark_leaks.find_leaks(
        _table(spark, tables_dir, "documents"), benchmark_items(spark, tables_dir)
    )


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an
    earlier document has, as counts and a digest."""
    cut = repeated_text.remove_repeats(_table(spark, tables_dir, "documents"), 50)
    return cut.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About the 10 nearest vectors of every hundredth, by Euclidean distance."""
    vectors = _table(spark, tables_dir, "embeddings").select(
        "vec_id", neighbour_search.usable_vector(F.col("embedding")).alias("values")
    )
    return neighbour_search.nearest(vectors, vectors.where("vec_id % 100 = 0"), 10)


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language that are least likely to be chance."""
    return collocations.collocations(_table(spark, tables_dir, "documents"))


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five common filters remove from each source, in every order."""
    return filter_audit.audit_filters(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    )
