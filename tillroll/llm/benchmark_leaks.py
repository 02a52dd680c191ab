"""Documents that contain items of a benchmark.

The items form an inverted index with BM25 weights; every passage of every
document is a query against it. An item's score is the share of its own best
score that the passage reaches, so one threshold suits all items. As in
block-max WAND, a passage must have one of an item's heaviest terms, then the
best weights within a block of items must add up to the threshold; only then
are the block's items scored. Each hit is verified by the wording of the
item's question and answer.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import text_slices

K1, B = 1.2, 0.75
# Share of an item's own score from which a passage is looked at closely.
THRESHOLD = 0.6
# Items whose best weights stand together in the index.
BLOCK = 8
SHINGLE = 5
OVERLAP = 0.8
# An index travels with the tasks; larger benchmarks are searched in parts.
INDEX_WORDS = 200_000
WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def sequences(words: list[str], size: int) -> set[tuple[str, ...]]:
    """All stretches of ``size`` words; none for a size of 0."""
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1) if size}


def share(part: set, whole: set) -> float:
    """How much of ``part`` is in ``whole``; an empty part is there entirely."""
    return len(part & whole) / len(part) if part else 1.0


class BenchmarkIndex:
    """An inverted index of (item_id, question, answer) rows."""

    def __init__(self, items: list[tuple[int, str | None, str | None]]) -> None:
        words = [(i, words_of(q), words_of(a)) for i, q, a in items]
        words = [item for item in words if item[1] or item[2]]
        self.item_ids = [item[0] for item in words]
        # A question of fewer than five words is one sequence.
        sizes = [min(SHINGLE, len(q)) for _, q, _ in words]
        self.wording = [
            (size, sequences(q, size), set(a)) for size, (_, q, a) in zip(sizes, words, strict=True)
        ]
        counts = [Counter(q + a) for _, q, a in words]
        lengths = [sum(count.values()) for count in counts]
        #: Passages are twice as long and start that far apart, so each
        #: occurrence of an item lies within one of them.
        self.step = max([1, *lengths])
        found_in = Counter(chain.from_iterable(counts))
        self.terms = {term: number for number, term in enumerate(found_in, 1)}
        shape = len(counts), max([1, *map(len, counts)])
        self.item_terms, self.weights = np.zeros(shape, np.int32), np.zeros(shape, np.float32)
        #: For each block of items, a term's best weight in it.
        self.best = np.zeros((len(self.terms) + 1, -(-len(counts) // BLOCK)), np.float32)
        self.heavy = np.zeros(len(self.terms) + 1, bool)
        mean = sum(lengths) / max(1, len(lengths))
        for item, (count, length) in enumerate(zip(counts, lengths, strict=True)):
            weights = {}
            for term, times in count.items():
                rarity = log(1 + (len(counts) - found_in[term] + 0.5) / (found_in[term] + 0.5))
                weights[term] = rarity * times / (times + K1 * (1 - B + B * length / mean))
            total = rest = sum(weights.values())
            for place, term in enumerate(sorted(weights, key=lambda t: (-weights[t], t))):
                number, weight = self.terms[term], weights[term] / total
                self.item_terms[item, place], self.weights[item, place] = number, weight
                block = item // BLOCK
                self.best[number, block] = max(self.best[number, block], weight)
                # Without these terms the others can't reach the threshold.
                self.heavy[number] |= rest >= (THRESHOLD - 1e-4) * total
                rest -= weights[term]

    def search(self, texts: list[str | None]) -> Iterator[tuple[int, int, float, float, float]]:
        """(text, item, score, question overlap, answer overlap) of each leak."""
        words = [words_of(text) for text in texts]
        ends = np.cumsum([len(own) for own in words], dtype=np.int64)
        if not len(ends) or not ends[-1] or not self.item_ids:
            return
        terms = np.fromiter(
            map(self.terms.get, chain.from_iterable(words), repeat(0)), np.int32, ends[-1]
        )
        starts = np.concatenate([[0], ends[:-1]])
        # Passages are numbered through all texts.
        first = np.concatenate([[0], np.cumsum((ends - starts) // self.step + 1)])
        heavy = np.flatnonzero(self.heavy[terms])
        text = np.searchsorted(ends, heavy, "right")
        place = (heavy - starts[text]) // self.step
        passage = first[text] + place
        passages = np.unique(np.concatenate([passage, passage[place > 0] - 1]))
        text = np.searchsorted(first, passages, "right") - 1
        begin = starts[text] + (passages - first[text]) * self.step
        together = max(1, 2_000_000 // (2 * self.step * self.best.shape[1] + len(self.terms)))
        leaks = {}
        for at in range(0, len(passages), together):
            part = slice(at, at + together)
            for row, item, score in self._score(terms, begin[part], ends[text[part]]):
                own, start = int(text[at + row]), int(begin[at + row] - starts[text[at + row]])
                said = words[own][start : start + 2 * self.step]
                size, question, answer = self.wording[item]
                overlaps = share(question, sequences(said, size)), share(answer, set(said))
                if min(overlaps) >= OVERLAP:
                    leaks[own, item] = max(leaks.get((own, item), (0.0,)), (score, *overlaps))
        for (own, item), found in sorted(leaks.items()):
            yield own, self.item_ids[item], *found

    def _score(
        self, terms: np.ndarray, begin: np.ndarray, end: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """(passage, item, score) of the items that reach the threshold."""
        places = begin[:, None] + np.arange(2 * self.step)
        own = np.where(places < end[:, None], terms[np.minimum(places, len(terms) - 1)], 0)
        own.sort(axis=1)
        own[:, 1:][own[:, 1:] == own[:, :-1]] = 0  # each term counts once
        row, block = np.nonzero(self.best[own].sum(axis=1) >= THRESHOLD - 1e-4)
        present = np.zeros((len(own), len(self.terms) + 1), bool)
        present[np.arange(len(own))[:, None], own] = True
        item = block[:, None] * BLOCK + np.arange(BLOCK)
        row, item = np.repeat(row, BLOCK), item.ravel()
        row, item = row[item < len(self.item_ids)], item[item < len(self.item_ids)]
        size = max(1, 4_000_000 // self.item_terms.shape[1])
        for at in range(0, len(row), size):
            r, i = row[at : at + size], item[at : at + size]
            score = (self.weights[i] * present[r[:, None], self.item_terms[i]]).sum(axis=1)
            for hit in np.flatnonzero(score >= THRESHOLD):
                yield int(r[hit]), int(i[hit]), float(score[hit])


def benchmark_indexes(items: DataFrame) -> Iterator[BenchmarkIndex]:
    """Indexes of bounded size that together hold all ``items``.

    Items (item_id, question, answer) come in order of length, so those of one
    index need passages of similar length. Empty items are left out.
    """
    part, longest = [], 0
    length = F.length(F.concat_ws(" ", "question", "answer"))
    for row in items.select("item_id", "question", "answer").orderBy(length, "item_id").toLocalIterator():
        longest = max(longest, len(words_of(row["question"])) + len(words_of(row["answer"])))
        if part and longest * (len(part) + 1) > INDEX_WORDS:
            yield BenchmarkIndex(part)
            part = []
        part.append(tuple(row))
    yield BenchmarkIndex(part)


def find_leaks(documents: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, score, question_overlap, answer_overlap) per leak.

    A document leaks an item if one passage has at least 80% of the question's
    five-word sequences and 80% of the answer's words. Case and punctuation
    don't matter. Null and empty texts leak nothing, repeated rows repeat
    their leaks, and an item without an answer is judged by its question.
    """
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    names = ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"]
    kinds = [pa.int64()] * 2 + [pa.float64()] * 3

    def search(index: BenchmarkIndex):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in text_slices(batches, 4_000_000):
                ids, texts = (column.to_pylist() for column in part.columns)
                rows = [(ids[row], *found) for row, *found in index.search(texts)]
                columns = zip(*rows, strict=True) if rows else [[]] * len(names)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names
                )

        return run

    found = None
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    for index in benchmark_indexes(items):
        part = texts.mapInArrow(search(index), schema)
        found = part if found is None else found.unionAll(part)
    return found


def leaks_nothing(text: Column, items: DataFrame) -> Column:
    """Whether a text contains none of the ``items``; true for a null text."""

    def clean(index: BenchmarkIndex) -> Column:
        @F.pandas_udf("boolean")
        def check(texts: pd.Series) -> pd.Series:
            result = np.ones(len(texts), bool)
            rows = texts.tolist()
            for row in range(len(rows)):
                result[row] = next(index.search(rows[row : row + 1]), None) is None
            return pd.Series(result)

        return check(text)

    result = F.lit(True)
    for index in benchmark_indexes(items):
        result = result & clean(index)
    return result
