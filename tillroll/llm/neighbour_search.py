"""Approximate nearest neighbours by learned partitions.

A graph of nearest neighbours over a bounded sample is cut into parts of about
equal size, so that few neighbours are separated. A small network learns from
it which part a vector's neighbours lie in. It gives every stored vector its
part and sends a query to the parts most probable for it, as many as vectors
left out of the fit needed. There the distances are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import written

# Vectors from which parts and network are learned; an eighth is held out.
SAMPLE = 16_384
# Neighbours of each sampled vector in the graph.
GRAPH_DEGREE = 10
# Sampled vectors per part, and parts at most.
PART_SIZE, MOST_PARTS = 256, 64
HIDDEN = 128
# Share of true neighbours whose parts held-out queries must visit.
WANTED_RECALL = 0.97
# Vectors and queries that one group of the search holds or streams.
VECTOR_SLICE, QUERY_BLOCK = 65_536, 262_144
# Distances that a task computes at a time.
DISTANCES = 2_000_000


def usable_vector(vector: Column) -> Column:
    """The vector as doubles; null if it is null, zero, or holds a null or a
    number that is not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite & F.exists(vector, lambda x: x != 0), vector.cast("array<double>"))


def _rows(column: pa.Array, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors end in zeros."""
    lengths = column.value_lengths().to_numpy(False)
    rows = np.zeros((len(column), width))
    rows[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(False)
    return rows


def nearest_rows(queries: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` nearest rows of each query, in blocks."""
    k = min(k, len(rows))
    found = np.empty((len(queries), k), np.int64)
    squares = (rows**2).sum(1)
    step = max(1, DISTANCES // max(1, len(rows)))
    for at in range(0, len(queries), step):
        distance = squares - 2 * queries[at : at + step] @ rows.T
        found[at : at + step] = np.argpartition(distance, k - 1, axis=1)[:, :k]
    return found


def cut_graph(rows: np.ndarray, neighbours: np.ndarray, parts: int) -> np.ndarray:
    """A part for each row, none over 5% larger than the mean, few edges cut.

    Starts from halves along the widest direction, halved again; then rows
    move to the part that most of their neighbours are in while it has room.
    """
    label = np.zeros(len(rows), np.int64)
    for level in range(parts.bit_length() - 1):
        for part in range(2**level):
            own = np.flatnonzero(label == part)
            centred = rows[own] - rows[own].mean(0)
            along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
            label[own[np.argsort(along, kind="stable")[len(own) // 2 :]]] += 2**level
    source = np.repeat(np.arange(len(rows)), neighbours.shape[1])
    ends = np.concatenate([source, neighbours.ravel()]), np.concatenate([neighbours.ravel(), source])
    room = int(np.ceil(1.05 * len(rows) / parts))
    draw = np.random.default_rng(0)
    for _ in range(50):
        votes = np.bincount(ends[0] * parts + label[ends[1]], minlength=len(rows) * parts)
        votes = votes.reshape(len(rows), parts)
        wanted = votes.argmax(1)
        gain = votes.max(1) - votes[np.arange(len(rows)), label]
        # Half of them at a time, or neighbours would change places for ever.
        movers = np.flatnonzero((gain > 0) & (draw.random(len(rows)) < 0.5))
        movers = movers[np.lexsort((-gain[movers], wanted[movers]))]
        target = wanted[movers]
        place = np.arange(len(movers)) - np.searchsorted(target, target)
        movers = movers[place < room - np.bincount(label, minlength=parts)[target]]
        if not len(movers):
            break
        label[movers] = wanted[movers]
    return label


class Router:
    """The network, and the probability that a query's parts must add up to."""

    def __init__(self, sample: np.ndarray, k: int) -> None:
        draw = np.random.default_rng(0)
        held_out, rows = np.split(sample, [len(sample) // 8])
        self.parts = 1 << max(0, min(MOST_PARTS, len(rows) // PART_SIZE).bit_length() - 1)
        self.reach = 1.0
        if self.parts == 1:
            return
        self.centre, self.scale = rows.mean(0), rows.std() or 1.0
        neighbours = nearest_rows(rows, rows, GRAPH_DEGREE + 1)
        label = cut_graph(rows, neighbours, self.parts)
        places = np.arange(len(rows))[:, None] * self.parts + label[neighbours]
        target = np.bincount(places.ravel(), minlength=len(rows) * self.parts)
        target = target.reshape(len(rows), self.parts) / neighbours.shape[1]
        width = rows.shape[1]
        self.weights = [
            draw.normal(0, (2 / width) ** 0.5, (width, HIDDEN)),
            np.zeros(HIDDEN),
            draw.normal(0, HIDDEN**-0.5, (HIDDEN, self.parts)),
            np.zeros(self.parts),
        ]
        self._learn(rows, target, draw)
        self.reach = self._needed(held_out, rows, k)

    def _learn(self, rows: np.ndarray, target: np.ndarray, draw: np.random.Generator) -> None:
        """Adam on the cross entropy with the neighbours' parts."""
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        step, epochs = 0, 20
        for epoch in range(epochs):
            for own in np.array_split(draw.permutation(len(rows)), max(1, len(rows) // 256)):
                step += 1
                x = (rows[own] - self.centre) / self.scale
                hidden = np.maximum(x @ self.weights[0] + self.weights[1], 0)
                error = (self._softmax(hidden) - target[own]) / len(own)
                back = (error @ self.weights[2].T) * (hidden > 0)
                slopes = [x.T @ back, back.sum(0), hidden.T @ error, error.sum(0)]
                rate = 3e-3 * (1 - epoch / epochs) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
                for weight, slope, (mean, square) in zip(self.weights, slopes, moments):
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope**2 - square)
                    weight -= rate * (mean / (np.sqrt(square) + 1e-8) + 1e-3 * weight)

    def _softmax(self, hidden: np.ndarray) -> np.ndarray:
        raised = hidden @ self.weights[2] + self.weights[3]
        raised = np.exp(raised - raised.max(1, keepdims=True))
        return raised / raised.sum(1, keepdims=True)

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        if self.parts == 1:
            return np.ones((len(rows), 1))
        x = (rows - self.centre) / self.scale
        return self._softmax(np.maximum(x @ self.weights[0] + self.weights[1], 0))

    @staticmethod
    def _before(chances: np.ndarray) -> np.ndarray:
        """The probability of all parts more probable than each."""
        order = np.argsort(-chances, axis=1, kind="stable")
        ranked = np.take_along_axis(chances, order, 1)
        before = np.empty_like(chances)
        np.put_along_axis(before, order, np.cumsum(ranked, 1) - ranked, 1)
        return before

    def _needed(self, queries: np.ndarray, rows: np.ndarray, k: int) -> float:
        home = self.probabilities(rows).argmax(1)[nearest_rows(queries, rows, k)]
        before = np.take_along_axis(self._before(self.probabilities(queries)), home, 1)
        return float(np.quantile(before, WANTED_RECALL))

    def home(self, rows: np.ndarray) -> np.ndarray:
        return self.probabilities(rows).argmax(1)

    def visits(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query's place and a part to search for it."""
        return np.nonzero(self._before(self.probabilities(rows)) <= self.reach)


def _with_parts(vectors: DataFrame, router: Router, width: int, visited: bool) -> DataFrame:
    """Each vector with its part, or each query with every part to visit."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _rows(batch.column(1), width)
            own, part = router.visits(rows) if visited else (np.arange(len(rows)), router.home(rows))
            yield pa.RecordBatch.from_arrays(
                [*batch.take(pa.array(own)).columns, pa.array(part.astype(np.int32))],
                ["vec_id", "values", "part"],
            )

    return vectors.mapInArrow(assign, "vec_id long, values array<double>, part int")


def _nearest_in_groups(k: int, width: int):
    """Searches groups that come one after the other, vectors before queries."""

    def compare(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray):
        squares = (rows**2).sum(1)
        step = max(1, DISTANCES // len(rows))
        for at in range(0, len(queries), step):
            asked, own = queries[at : at + step], query_ids[at : at + step]
            length = (asked**2).sum(1)[:, None]
            distance = length - 2 * asked @ rows.T + squares
            distance[own[:, None] == ids] = np.inf
            last = min(k, len(rows)) - 1
            # Rounding must not part equal distances: those are settled below.
            bound = np.partition(distance, last, axis=1)[:, last, None] + 1e-9 * (length + squares.max())
            query, row = np.nonzero((distance <= bound) & (distance < np.inf))
            exact = np.sqrt(((asked[query] - rows[row]) ** 2).sum(1))
            order = np.lexsort((ids[row], exact, query))
            query, row, exact = query[order], row[order], exact[order]
            kept = np.arange(len(query)) - np.searchsorted(query, query) < k
            yield pa.RecordBatch.from_arrays(
                [pa.array(own[query[kept]]), pa.array(ids[row[kept]]), pa.array(exact[kept])],
                ["query_id", "vec_id", "score"],
            )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held, ids, rows = None, [], None, None
        for batch in batches:
            key = batch.column(0).to_numpy() * 2 + batch.column(1).to_numpy()
            starts = np.flatnonzero(np.diff(key, prepend=-1))
            for start, stop in zip(starts, [*starts[1:], len(key)]):
                part = batch.slice(start, stop - start)
                own, asks = divmod(int(key[start]), 2)
                if own != group:
                    group, held, rows = own, [], None
                if not asks:
                    held.append((part.column(2).to_numpy(), _rows(part.column(3), width)))
                    continue
                if held and rows is None:
                    ids, rows = (np.concatenate(side) for side in zip(*held))
                if rows is not None:
                    yield from compare(ids, rows, part.column(2).to_numpy(), _rows(part.column(3), width))

    return search


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """About the ``k`` rows of ``vectors`` nearest to each query by Euclidean
    distance, as (query_id, rank, vec_id, score), ties by the smaller vec_id.

    Both tables have vec_id and ``values``, as ``usable_vector`` gives them.
    Rows without an id or values take no part. Every other row is indexed and
    a candidate, except for queries of its own vec_id; a repeated row counts
    once. Of equal vectors only the k + 1 smallest ids can be among the
    nearest, so the others rest. Shorter vectors count as ending in zeros.
    Without vectors or queries there are no rows.
    """
    def complete(frame: DataFrame) -> DataFrame:
        return frame.where("vec_id IS NOT NULL AND values IS NOT NULL").select(
            F.col("vec_id").cast("long").alias("vec_id"), "values"
        )

    # Dense, so that a repeated row takes no other vector's place.
    copy = F.dense_rank().over(Window.partitionBy("values").orderBy("vec_id"))
    distinct = complete(vectors).withColumn("copy", copy).where(F.col("copy") <= k + 1)
    stored = written(distinct.select("vec_id", "values"), "vectors")
    asked = complete(queries)
    width = max([1, *(f.agg(F.max(F.size("values"))).first()[0] or 0 for f in (stored, asked))])
    sample = stored.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("values").toArrow()
    router = Router(_rows(sample["values"].combine_chunks(), width), k)

    indexed = written(_with_parts(stored, router, width, False), "indexed-vectors")
    visits = written(_with_parts(asked, router, width, True), "routed-queries")

    def pieces(frame: DataFrame, size: int, name: str) -> DataFrame:
        """At most MOST_PARTS rows: into how many pieces each part is cut."""
        return F.broadcast(frame.groupBy("part").agg(F.ceil(F.count("*") / size).alias(name)))

    cut = pieces(indexed, VECTOR_SLICE, "slices").join(pieces(visits, QUERY_BLOCK, "blocks"), "part")
    drawn = F.xxhash64("vec_id")

    def placed(frame: DataFrame, asks: int, own: str, other: str) -> DataFrame:
        """Each row at one of its own pieces, beside all pieces of the other side."""
        mine = F.pmod(drawn, F.col(own)).alias(own)
        others = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other)
        cells = frame.join(F.broadcast(cut), "part").select("part", "vec_id", "values", mine, others)
        place = (F.col("part") * 2**24 + F.col("slices")) * 2**24 + F.col("blocks")
        return cells.select(place.alias("place"), F.lit(asks).cast("long").alias("asks"), "vec_id", "values")

    both = placed(indexed, 0, "slices", "blocks").unionAll(placed(visits, 1, "blocks", "slices"))
    found = (
        both.repartition("place")
        .sortWithinPartitions("place", "asks")
        .mapInArrow(_nearest_in_groups(k, width), "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
