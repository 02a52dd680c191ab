"""Exact top-k search by inner product, pruned by vector length.

Vectors are processed from the longest to the shortest. All are rotated so
that their first components carry most of the weight; the product of those
components plus the product of the remaining lengths (Cauchy-Schwarz) bounds
a score. Only pairs whose bound reaches the query's k-th best score so far
are multiplied out, in whole numbers. Nothing is approximate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import written

# Vectors from which the rotation is learned; any rotation gives right results.
ROTATION_SAMPLE = 5_000
# The longest vectors of all give every query its first lower bound.
HEAD = 2_048
# Queries that travel with the tasks at a time, and vectors compared at a time.
QUERY_BLOCK = 8_192
VECTOR_BLOCK = 1_024
# Share of the squared lengths that the first rotated components must carry.
LEADING_SHARE = 0.8


def whole_components(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component; null for a vector that is null or
    holds a null or a number that is not finite."""
    usable = F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    )
    return F.when(
        usable, F.transform(vector, lambda x: F.floor(scale * x.cast("double")).cast("long"))
    )


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors end in zeros."""
    lengths = column.value_lengths().to_numpy(False)
    rows = np.zeros((len(column), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(False)
    return rows


class Rotation:
    """An orthogonal map after which the first ``leading`` components weigh most."""

    def __init__(self, sample: np.ndarray) -> None:
        sample = sample.astype(float)
        power, axes = np.linalg.eigh(sample.T @ sample)
        self.axes = axes[:, ::-1]
        share = np.cumsum(power[::-1]) / max(power.sum(), 1e-9)
        self.leading = min(len(power), int(np.searchsorted(share, LEADING_SHARE)) + 1)

    def split(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leading components, and the length of the rest."""
        turned = rows @ self.axes
        return turned[:, : self.leading], np.linalg.norm(turned[:, self.leading :], axis=1)


class Best:
    """The k best (score, id) of each query, the smaller id first among equals."""

    def __init__(self, queries: int, k: int) -> None:
        self.k = k
        self.least = np.full(queries, -np.inf)
        self.query = np.empty(0, np.int64)
        self.ids = np.empty(0, np.int64)
        self.scores = np.empty(0, np.int64)

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        query, ids, scores = (
            np.concatenate(pair)
            for pair in ((self.query, query), (self.ids, ids), (self.scores, scores))
        )
        order = np.lexsort((ids, -scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        last = place == self.k - 1
        self.least[query[last]] = np.maximum(self.least[query[last]], scores[last])
        kept = place < self.k
        self.query, self.ids, self.scores = query[kept], ids[kept], scores[kept]


class QueryBlock:
    """Queries in memory, compared with vectors that come longest first."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, rotation: Rotation) -> None:
        self.ids, self.rows, self.rotation = ids, rows, rotation
        self.lengths = np.linalg.norm(rows.astype(float), axis=1)
        self.first, self.rest = rotation.split(rows)

    def compare(self, best: Best, ids: np.ndarray, rows: np.ndarray) -> None:
        length = np.linalg.norm(rows.astype(float), axis=1).max(initial=0.0)
        # Rounding must not hide a pair whose bound is exactly the score.
        slack = 1e-9 * self.lengths * length + 1e-6
        needed = best.least - slack
        open_queries = np.flatnonzero(self.lengths * length >= needed)
        if not len(open_queries):
            return
        first, rest = self.rotation.split(rows)
        for start in range(0, len(open_queries), 1024):
            own = open_queries[start : start + 1024]
            bound = self.first[own] @ first.T + np.outer(self.rest[own], rest)
            bound[self.ids[own][:, None] == ids] = -np.inf
            query, vector = np.nonzero((bound >= needed[own][:, None]) & (bound > -np.inf))
            for at in range(0, len(query), 200_000):
                q, v = own[query[at : at + 200_000]], vector[at : at + 200_000]
                scores = np.einsum("ij,ij->i", self.rows[q], rows[v])
                good = scores >= best.least[q]
                best.add(q[good], ids[v[good]], scores[good])


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of ``vectors`` for each query, as (query_id, rank,
    vec_id, score), equal scores by the smaller vec_id.

    Both tables have vec_id and ``values``, an array of whole numbers; scores
    are exact while they fit 64 bits. Rows without an id or values take no
    part. Every row is a candidate, repeated rows repeatedly, except for
    queries of its own vec_id. Of several queries with one id the greatest
    array counts. Shorter vectors count as ending in zeros. Queries travel to
    the vectors in blocks of about QUERY_BLOCK, so no vector is ever shuffled.
    """
    usable = "vec_id IS NOT NULL AND values IS NOT NULL"
    columns = [F.col("vec_id").cast("long").alias("vec_id"), F.col("values")]
    length = F.aggregate("values", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    sorted_vectors = vectors.where(usable).select(*columns, length.alias("length"))
    # Each task's rows descend by length; no order across tasks is needed.
    stored = written(sorted_vectors.sortWithinPartitions(F.desc("length")), "vectors")
    asked = queries.where(usable).select(*columns).groupBy("vec_id").agg(F.max("values").alias("values"))
    asked = written(asked, "queries")
    number, widest = asked.agg(F.count("*"), F.max(F.size("values"))).first()
    width = max(widest or 0, stored.agg(F.max(F.size("values"))).first()[0] or 0, 1)

    def gathered(frame: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        table = frame.select("vec_id", "values").toArrow().combine_chunks()
        if not table.num_rows:
            return np.empty(0, np.int64), np.empty((0, width), np.int64)
        return table["vec_id"].to_numpy(), _matrix(table["values"].combine_chunks(), width)

    sample = stored.orderBy(F.xxhash64("vec_id"), "vec_id").limit(ROTATION_SAMPLE)
    rotation = Rotation(gathered(sample)[1])
    head_ids, head = gathered(stored.orderBy(F.desc("length"), "vec_id").limit(HEAD))

    def search(block: QueryBlock, least: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = Best(len(block.ids), k)
            best.least = least.copy()
            for batch in batches:
                for start in range(0, batch.num_rows, VECTOR_BLOCK):
                    part = batch.slice(start, VECTOR_BLOCK)
                    block.compare(best, part.column(0).to_numpy(), _matrix(part.column(1), width))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (block.ids[best.query], best.ids, best.scores)],
                ["query_id", "vec_id", "score"],
            )

        return run

    found = None
    blocks = max(1, -(-number // QUERY_BLOCK))
    for one in range(blocks):
        ids, rows = gathered(asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == one))
        block = QueryBlock(ids, rows, rotation)
        first = Best(len(ids), k)
        for start in range(0, len(head), VECTOR_BLOCK):
            block.compare(first, head_ids[start : start + VECTOR_BLOCK], head[start : start + VECTOR_BLOCK])
        part = stored.select("vec_id", "values").mapInArrow(
            search(block, first.least), "query_id long, vec_id long, score long"
        )
        found = part if found is None else found.unionAll(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
