"""Document probability under a subword model, over all segmentations.

The pieces come from an existing vocabulary; their probabilities from how
often each occurs in the training texts. A word can be cut into pieces in
many ways, and its probability is the sum over all of them, found by a
forward recursion over the lattice of pieces. A text's probability is the
product over its words and one end mark.

Every distinct word is scored once. Frequent words reach the documents as a
table of bounded size; all others are joined by word.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import sentence_pieces
from tillroll.llm.batches import handing_back, text_slices
from tillroll.llm.storage import written

LOG_10 = log(10)
# Words that travel with the tasks: those that make up at least one in so many
# of all words, so there can't be more of them, and none longer than this.
FREQUENT_SHARE = 500_000
FREQUENT_BYTES = 64


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A to Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().split()


def count_words(documents: DataFrame, training: Column) -> DataFrame:
    """(word, trained, total): occurrences in training texts and in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained, total = Counter(), Counter()

        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(list(total), pa.binary()),
                    pa.array([trained[w] for w in total], pa.int64()),
                    pa.array(list(total.values()), pa.int64()),
                ],
                ["word", "trained", "total"],
            )

        for batch in batches:
            for text, learn in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = words_of(text)
                total.update(words)
                if learn:
                    trained.update(words)
                if len(total) > 300_000:
                    yield table()
                    trained, total = Counter(), Counter()
        if total:
            yield table()

    return (
        documents.select("text", F.coalesce(training, F.lit(False)).alias("learn"))
        .mapInArrow(handing_back(count), "word binary, trained long, total long")
        .groupBy("word")
        .agg(F.sum("trained").alias("trained"), F.sum("total").alias("total"))
    )


@dataclass(frozen=True)
class PieceLattice:
    """Natural-log probability of each piece, and of the end of a text."""

    pieces: dict[str, float]
    end: float
    longest: int

    def word(self, word: bytes) -> float:
        """Log10 probability of a word, summed over all ways to cut it.

        Characters that no piece has are spelled in bytes.
        """
        text = sentence_pieces.SPACE + word.decode("utf-8", "replace")
        pieces, longest = self.pieces, self.longest
        forward = [0.0]
        for end in range(1, len(text) + 1):
            terms = [
                forward[start] + pieces[piece]
                for start in range(max(0, end - longest), end)
                if (piece := text[start:end]) in pieces
            ]
            if text[end - 1] not in pieces:
                spelled = sum(pieces[f"<0x{b:02X}>"] for b in text[end - 1].encode())
                terms.append(forward[end - 1] + spelled)
            most = max(terms)
            forward.append(
                most if len(terms) == 1 else most + log(sum(exp(t - most) for t in terms))
            )
        return forward[-1] / LOG_10


def fit_lattice(counts: DataFrame, texts: int, model_path: str) -> PieceLattice:
    """Piece probabilities from the training words' usual segmentation.

    ``texts`` is the number of training texts, each with one end mark. Every
    piece counts half an occurrence more, so none is impossible. The driver
    gathers one number per piece of the vocabulary.
    """
    with open(model_path, "rb") as file:
        content = file.read()
    model = sentence_pieces.read_model(content)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = sentence_pieces.WordEncoder(content)
        seen = np.zeros(len(model.pieces))
        for batch in batches:
            words = [sentence_pieces.SPACE + w.decode("utf-8", "replace") for w in batch["word"]]
            ids = [array("i", own) for own in encoder.segment(words)]
            weights = np.repeat(batch["trained"].to_numpy(), [len(own) for own in ids])
            joined = np.frombuffer(b"".join(own.tobytes() for own in ids), np.int32)
            seen += np.bincount(joined, weights, len(seen))
        used = np.flatnonzero(seen)
        yield pd.DataFrame({"piece": used, "n": seen[used].astype("int64")})

    rows = (
        counts.where("trained > 0")
        .select("word", "trained")
        .mapInPandas(handing_back(count), "piece long, n long")
        .groupBy("piece")
        .agg(F.sum("n").alias("n"))
        .collect()
    )
    seen = np.full(len(model.pieces), 0.5)
    for row in rows:
        seen[row["piece"]] += row["n"]
    all_seen = log(seen.sum() + texts + 0.5)
    usable = {1, sentence_pieces.USER_DEFINED, sentence_pieces.BYTE}
    pieces = {
        piece: log(n) - all_seen
        for piece, n, kind in zip(model.pieces, seen, model.kinds, strict=True)
        if kind in usable
    }
    for byte in range(256):  # a vocabulary without them still spells every text
        pieces.setdefault(f"<0x{byte:02X}>", log(0.5) - all_seen)
    return PieceLattice(pieces, log(texts + 0.5) - all_seen, max(map(len, pieces)))


def score_documents(documents: DataFrame, training: Column, model_path: str) -> DataFrame:
    """Log10 probability of every text under the lattice and a word model.

    Learns from the rows where ``training`` holds. One row per input row:
    doc_id, n_tokens (words and the end mark), n_known (those seen in
    training), train_tokens, base_score (words counted with one added) and
    score (the lattice). A null text is empty: only its end mark counts.
    """
    counts = written(count_words(documents, training), "word-counts")
    texts = documents.where(training).count()
    total = counts.agg(
        F.coalesce(F.sum("trained"), F.lit(0)),
        F.count(F.when(F.col("trained") > 0, 1)),
        F.coalesce(F.sum("total"), F.lit(0)),
    ).first()
    train_tokens, distinct = total[0] + texts, total[1] + (texts > 0)
    lattice = fit_lattice(counts, texts, model_path)

    @F.pandas_udf("double")
    def lattice_score(words: pd.Series) -> pd.Series:
        return words.map(lattice.word).astype(float)

    often = (
        counts.where(F.length("word") <= FREQUENT_BYTES)
        .where(F.col("total") >= total[2] / FREQUENT_SHARE)
        .select("word", "trained")
        .toArrow()
    )
    frequent = often["word"].combine_chunks()
    trained = often["trained"].to_numpy()
    scores = np.array([lattice.word(word) for word in frequent.to_pylist()])
    names = ["row", "doc_id", "word", "times", "n_tokens", "n_known", "counts", "score"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row of sums for a text's frequent words, one per other word."""
        number = {word: i for i, word in enumerate(frequent.to_pylist())}
        logs = np.log10(trained + 1.0)
        for part in text_slices(batches, 2_000_000):
            sums, rest, times, sizes = [], [], [], []
            for text in part.column(2).to_pylist():
                words = words_of(text)
                found = np.fromiter((number.get(w, -1) for w in words), np.int64, len(words))
                others = Counter(w for w, i in zip(words, found.tolist(), strict=True) if i < 0)
                found = found[found >= 0]
                sums.append(
                    (
                        len(words) + 1,
                        int((trained[found] > 0).sum()) + (texts > 0),
                        float(logs[found].sum() + np.log10(texts + 1.0)),
                        float(scores[found].sum() + lattice.end / LOG_10),
                    )
                )
                rest += others
                times += others.values()
                sizes.append(len(others))
            own = part.select([0, 1])
            # A word never starts with a space: this key meets no other and
            # spreads the rows of sums over all tasks.
            keys = [b" %d" % row for row in own.column(0).to_pylist()]
            ones, zeros = np.ones(len(keys), np.int64), np.zeros(len(rest))
            columns = [*own.columns, keys, ones, *(np.array(c) for c in zip(*sums, strict=True))]
            yield pa.RecordBatch.from_arrays(_columns(columns), names)
            if rest:
                own = own.take(pa.array(np.repeat(np.arange(len(sizes)), sizes)))
                yield pa.RecordBatch.from_arrays(
                    _columns([*own.columns, rest, times, zeros, zeros, zeros, zeros]), names
                )

    parts = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text"
    ).mapInArrow(
        handing_back(look_up),
        "row long, doc_id long, word binary, times long, n_tokens long, n_known long, "
        "counts double, score double",
    )
    rare = counts.select(
        "word", F.col("trained").alias("c"), lattice_score("word").alias("word_score")
    )
    times = F.col("times")
    sums = (
        parts.join(rare, "word", "left")
        .groupBy("row")
        .agg(
            F.first("doc_id").alias("doc_id"),
            F.max("n_tokens").alias("n_tokens"),
            F.sum(F.col("n_known") + F.when(F.col("c") > 0, times).otherwise(0)).alias("n_known"),
            F.sum(
                F.col("counts") + F.coalesce(times * F.log10(F.col("c") + 1), F.lit(0.0))
            ).alias("counts"),
            F.sum(
                F.col("score") + F.coalesce(times * F.col("word_score"), F.lit(0.0))
            ).alias("score"),
        )
    )
    scale = float(np.log10(train_tokens + distinct + 1))
    return sums.select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("counts") - F.col("n_tokens") * scale).alias("base_score"),
        "score",
    )


def _columns(columns: list) -> list[pa.Array]:
    kinds = [pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3, pa.float64(), pa.float64()]
    return [
        c.cast(kind) if isinstance(c, pa.Array) else pa.array(c).cast(kind)
        for c, kind in zip(columns, kinds, strict=True)
    ]
