"""Labelled samples, held-out folds and the calibration shared by the scorers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: Column, folds: int) -> Column:
    """The fold of a row: crc32 of its key as text, modulo ``folds``."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    label: str,
    usable: Column,
    per_class: int,
    max_chars: int = 200_000,
) -> DataFrame:
    """Up to ``per_class`` labelled documents of each class, as (doc_id, text,
    label, weight).

    The rows are chosen by a hash of their id from the label table alone, so
    the choice is repeatable and only ``2 * per_class`` ids meet the texts.
    Documents without text or longer than ``max_chars`` teach nothing here;
    with both parameters the sample's size is bounded. A document labelled
    more than once counts once, with its highest label. ``weight`` is the
    number of labelled documents that a row stands for, so weighted rows keep
    the shares that the classes have in the whole table.
    """
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & usable)
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
        .withColumn("draw", F.xxhash64("doc_id"))
    )
    totals = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    chosen = None
    for value in (0, 1):
        part = known.where(F.col("label") == value).orderBy("draw", "doc_id").limit(per_class)
        part = part.withColumn("weight", F.lit(max(1.0, totals.get(value, 0) / per_class)))
        chosen = part if chosen is None else chosen.unionAll(part)
    texts = documents.select("doc_id", "text").where(
        F.col("text").isNotNull() & (F.length("text") <= max_chars)
    )
    # At most 2 * per_class narrow rows: bounded whatever the table sizes.
    return texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label", "weight")


def fit_logistic(
    x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-2
) -> tuple[float, float]:
    """Intercept and slope of P(y=1) over one feature, by Newton's method.

    Rows count by their share of the summed ``weight``. With a single class, or none, the
    slope is 0 and the intercept is the smoothed log-odds of that class.
    """
    weight = weight * (len(y) / max(weight.sum(), 1e-9))
    positive, negative = float(weight @ y), float(weight @ (1 - y))
    start = float(np.log((positive + 0.5) / (negative + 0.5)))
    if not positive or not negative:
        return start, 0.0
    centre, spread = float(x.mean()), float(x.std()) or 1.0
    design = np.column_stack([np.ones(len(x)), (x - centre) / spread])
    weights = np.array([start, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        gradient = design.T @ (weight * (y - p)) - ridge * np.array([0.0, weights[1]])
        curvature = (design * (weight * p * (1 - p))[:, None]).T @ design
        curvature += np.diag([1e-9, ridge])
        step = np.clip(np.linalg.solve(curvature, gradient), -3, 3)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0] - weights[1] * centre / spread), float(weights[1] / spread)


def probability(intercept: float, slope: float, x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(intercept + slope * x, -30, 30)))
