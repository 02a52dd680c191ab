"""Near duplicates by the Jaccard similarity of their word n-grams.

All n-grams stand in one global order, frequent ones last. Two sets that are
similar enough share some of their first n-grams in that order, which gives
the candidate pairs. Short marks of each set rule out most pairs that are not
similar. For the rest the n-grams are cut into fragments: a pair's overlap is
counted fragment by fragment and summed.

Texts with the same set are one class from the start. First each class meets
only a few random others that share an n-gram with it, and is compared with the
closest of them, which ties most of a large group of near copies together. The
full search afterwards leaves out pairs already in one component and begins with
the closest of the others, so such a group is never compared pair by pair. The
components are those of comparing every pair; the links themselves are not all
found, so neither they nor their number can be had.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.batches import bit_filter, handing_back, text_slices
from tillroll.llm.components import connected_components
from tillroll.llm.storage import dropped, written

FRAGMENTS = 4
# Searches among random others before the full search.
PARTNER_SEARCHES = 1
# The closest of those others that a text is compared with. With one each, a
# group of near copies would fall into several components.
PARTNERS = 2
# Candidates a text may have on average for all to be compared at once.
FEW_CANDIDATES = 8
# Size of the filter by which tasks pick the documents in candidate pairs.
FILTER_BITS = 1 << 26
# N-grams ordered by their frequency; the others count as equally rare. Any
# choice gives the same result, a better one fewer candidates.
ORDERED_GRAMS = 100_000
# Bytes of text whose words a task holds at once.
SLICE_BYTES = 2_000_000
_MIX = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def gram_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """Sorted distinct n-gram hashes of each text.

    Words lie between ASCII white space, A to Z in lower case. A text with
    fewer than ``words`` words has its whole sequence as one n-gram; without
    words the set is empty. Hashes have 64 bits.
    """
    split = [(text or "").encode("utf-8", "replace").lower().split() for text in texts]
    flat = np.fromiter((w for own in split for w in own), object, sum(map(len, split)))
    hashes = pd.util.hash_array(flat, categorize=False) if len(flat) else np.empty(0, np.uint64)
    sets, start = [], 0
    for own in split:
        part = hashes[start : start + len(own)]
        start += len(own)
        n = min(words, len(own))
        grams = np.full(len(own) - n + 1 if n else 0, n, np.uint64)
        for shift in range(n):
            grams = (grams ^ part[shift : len(part) - n + 1 + shift]) * np.uint64(_MIX[0])
            grams ^= grams >> np.uint64(29)
        grams = grams * np.uint64(_MIX[1])
        sets.append(np.unique((grams ^ (grams >> np.uint64(32))).view(np.int64)))
    return sets


def _digest(grams: np.ndarray) -> int:
    return int.from_bytes(blake2b(grams, digest_size=8).digest(), "little", signed=True)


def _marks(grams: np.ndarray) -> np.ndarray:
    """Bits, 512 or more and at least twice as many as n-grams, each saying
    whether an odd number of n-grams falls on it.

    Two sets differ in at least as many n-grams as their marks in bits. Both
    halves of the marks combined by exclusive or are the marks of half the length.
    """
    bits = 512
    while bits < 2 * len(grams):
        bits *= 2
    odd = np.bincount(grams & (bits - 1), minlength=bits).astype(np.uint8) & 1
    return np.packbits(odd).view(np.int64)


def frequent_grams(documents: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """N-grams found in many texts and roughly how often, sorted by n-gram.

    Each task reports what it meets at least four times within a stretch of
    texts. The driver gets at most ORDERED_GRAMS numbers of each kind.
    """

    def counted(sets: list[np.ndarray]) -> pa.RecordBatch:
        grams, n = np.unique(np.concatenate(sets), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(grams[n > 3]), pa.array(n[n > 3])], ["gram", "n"])

    def often(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Words take far more memory than n-grams, so few texts are split at a time.
        sets, size = [], 0
        for part in text_slices(batches, SLICE_BYTES):
            sets += gram_sets(part.column(0).to_pylist(), words)
            size += part.column(0).nbytes
            if size > 16_000_000:
                yield counted(sets)
                sets, size = [], 0
        if sets:
            yield counted(sets)

    rows = (
        documents.select("text")
        .mapInArrow(handing_back(often), "gram long, n long")
        .groupBy("gram")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "gram")
        .limit(ORDERED_GRAMS)
        .toPandas()
        .sort_values("gram")
    )
    return rows["gram"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)


def gram_prefixes(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """(doc_id, n, text, marks, first): size, digest and marks of each text's
    set, and the first n-grams of it that a similar set must share one of."""
    grams, counts = frequent_grams(documents, words)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, SLICE_BYTES):
            sets = gram_sets(part.column(1).to_pylist(), words)
            first = []
            for own in sets:
                keep = len(own) - -(-percent * len(own) // 100) + 1 if len(own) else 0
                if len(grams):
                    at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
                    often = np.where(grams[at] == own, counts[at], 0)
                    own = own[np.argsort(often, kind="stable")]
                first.append(own[:keep])
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    pa.array([len(own) for own in sets], pa.int64()),
                    pa.array([_digest(own) for own in sets], pa.int64()),
                    pa.array([_marks(own) for own in sets], pa.list_(pa.int64())),
                    pa.array(first, pa.list_(pa.int64())),
                ],
                ["doc_id", "n", "text", "marks", "first"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        handing_back(prefixes), "doc_id long, n long, text long, marks array<long>, first array<long>"
    )


def _differing(a: Column, b: Column) -> Column:
    """In how many bits two marks differ, the longer being halved once if need be."""

    def as_long_as(marks: Column, other: Column) -> Column:
        half = (F.size(marks) / 2).cast("int")
        folded = F.zip_with(F.slice(marks, 1, half), F.slice(marks, half + 1, half), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(marks) > F.size(other), folded).otherwise(marks)

    a, b = as_long_as(a, b), as_long_as(b, a)
    bits = F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    total = F.aggregate(bits, F.lit(0), lambda x, y: x + y)
    return F.when(F.size(a) == F.size(b), total).otherwise(0)


def similar_pairs(pairs: DataFrame, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets are similar enough.

    Overlaps are counted per fragment of the n-gram order and then summed.
    Where a doc_id has several texts, each counts for itself.
    """
    pairs = pairs.select("a", "b").distinct()
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)).alias("place")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    wanted = bit_filter(ids.select(place), FILTER_BITS)

    def cut_sets(part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        bounds = np.linspace(-(2.0**63), 2.0**63, FRAGMENTS + 1)[1:-1].astype(np.int64)
        ids, texts = (column.to_pylist() for column in part.columns)
        rows = [
            (doc_id, _digest(own), len(own), number, piece)
            for doc_id, own in zip(ids, gram_sets(texts, words), strict=True)
            for number, piece in enumerate(np.split(own, np.searchsorted(own, bounds)))
            if len(piece)
        ]
        if rows:
            columns = list(zip(*rows, strict=True))
            kinds = (*[pa.int64()] * 3, pa.int32(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)],
                ["doc_id", "text", "n", "fragment", "grams"],
            )

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(wanted, np.uint8)
        for batch in batches:
            place = batch.column(0).to_numpy()
            found = np.flatnonzero(bits[place >> 3] >> (place & 7).astype(np.uint8) & 1)
            chosen = batch.select(["doc_id", "text"]).take(pa.array(found))
            for part in text_slices([chosen], SLICE_BYTES):
                yield from cut_sets(part)

    cut = (
        documents.select(F.col("doc_id").cast("long"), "text")
        .where("doc_id IS NOT NULL")
        .select(place, "doc_id", "text")
        .mapInArrow(handing_back(fragments), "doc_id long, text long, n long, fragment int, grams array<long>")
    )
    cut = written(cut, "gram-fragments")
    left, right = (
        cut.select(
            "fragment",
            F.col("doc_id").alias(side),
            *(F.col(c).alias(f"{side}_{c}") for c in ("text", "n", "grams")),
        )
        for side in ("a", "b")
    )
    texts = ["a", "b", "a_text", "b_text", "a_n", "b_n"]
    common, sizes = F.col("common"), F.col("a_n") + F.col("b_n")
    found = (
        pairs.join(left, "a")
        .join(right, ["b", "fragment"])
        .select(*texts, "fragment", F.size(F.array_intersect("a_grams", "b_grams")).alias("m"))
        .groupBy(*texts, "fragment")  # repeated rows count once
        .agg(F.max("m").alias("m"))
        .groupBy(*texts)
        .agg(F.sum("m").alias("common"))
        .where(100 * common >= percent * (sizes - common))
        .select("a", "b")
        .distinct()
    )
    found = written(found, "similar-pairs")
    dropped(cut)
    return found


def gram_components(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group near duplicates: (doc_id, n_shingles, component_id), a row per row.

    Two texts link when their n-gram sets have a Jaccard similarity of at
    least ``percent`` hundredths; ``component_id`` is the smallest doc_id
    reachable by links. It tells the group, not which of its texts link. Null and
    empty texts link with nothing. Rows sharing
    a doc_id count as one document with several texts; a row without a doc_id
    links with nothing and has no component.
    """
    sets = written(gram_prefixes(documents, words, percent), "gram-prefixes")
    usable = sets.where("n > 0 AND doc_id IS NOT NULL")
    classes = usable.groupBy("text").agg(F.min("doc_id").alias("doc_id"), F.first("marks").alias("marks"))
    copies = usable.select("text", F.col("doc_id").alias("b")).join(classes.drop("marks"), "text")
    copies = copies.select(F.col("doc_id").alias("a"), "b").where("a <> b").distinct()

    # Most n-grams occur in one text only. The others are found in one shuffle
    # of narrow rows, and only they meet the marks.
    entries = usable.select("text", "n", F.posexplode("first").alias("at", "gram"))
    # Not even a set of the same size could be similar and share it this late.
    leads = F.col("at") <= F.col("n") - F.ceil(F.lit(2 * percent) * F.col("n") / (100 + percent))
    same = Window.partitionBy("gram")
    entries = (
        entries.select(
            "*",
            F.min("text").over(same).alias("x"),
            F.max("text").over(same).alias("y"),
            F.max(leads).over(same).alias("leads"),
        )
        .where("x <> y AND leads")
        .select("gram", "text", "n", "at")
        .distinct()
    )
    entries = written(entries, "shared-grams")
    marks = written(classes.join(entries.select("text").distinct(), "text"), "gram-marks")

    # A pair's first common n-gram leaves room for enough others in both sets.
    size = F.col("a_n") + F.col("b_n")
    need = F.ceil(F.lit(percent) * size / (100 + percent))
    possible = (F.col("a_at") <= F.col("a_n") - need) & (F.col("b_at") <= F.col("b_n") - need)
    columns = ("text", "n", "at", "component")

    def sided(side: str) -> list[str]:
        return [f"{side}_{name}" for name in columns]

    def close(pairs: DataFrame) -> DataFrame:
        """(a, b, differing): the documents of those pairs of texts whose marks
        don't differ in more places than the sets may."""
        pairs = pairs.where(possible).select("a_text", "b_text", "a_n", "b_n").distinct()
        for side in ("a", "b"):
            own = marks.toDF(f"{side}_text", side, f"{side}_marks")
            pairs = pairs.join(own, f"{side}_text")
        pairs = pairs.withColumn("differing", _differing(F.col("a_marks"), F.col("b_marks")))
        return pairs.where(F.col("differing") <= size - 2 * need).select("a", "b", "differing")

    links = written(copies, "gram-links")
    own = marks.select("text", F.col("doc_id").alias("component"))
    placed = written(entries.join(own, "text").select("gram", *columns), "mixed")
    for search in range(PARTNER_SEARCHES):
        # The texts of each n-gram stand in a random order, in which neighbours meet.
        order = Window.partitionBy("gram").orderBy(F.xxhash64("text", "gram", F.lit(search)), "text")
        pairs = placed.select(F.lag(F.struct(*columns)).over(order).alias("other"), *columns)
        pairs = pairs.where("component <> other.component").select("other.*", *columns)
        pairs = written(close(pairs.toDF(*sided("a"), *sided("b"))), "gram-pairs")
        both = pairs.unionAll(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "differing"))
        rank = F.row_number().over(Window.partitionBy("b").orderBy("differing", "a"))
        closest = both.withColumn("rank", rank).where(F.col("rank") <= PARTNERS)
        closest = closest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        found = similar_pairs(closest, documents, words, percent)
        last, groups = links, connected_components(links.unionByName(found))
        dropped(pairs, placed, last, found)
        # From now on only n-grams that several components have.
        own = marks.join(groups, marks.doc_id == groups.node, "left")
        own = own.select("text", F.coalesce("component", "doc_id").alias("component"))
        same = Window.partitionBy("gram")
        placed = entries.join(own, "text").select(
            "gram", *columns, F.min("component").over(same).alias("x"), F.max("component").over(same).alias("y")
        )
        placed = written(placed.where("x <> y").drop("x", "y"), "mixed")
        # The components stand for all links found so far.
        links = groups.toDF("a", "b")

    # Every other pair that could be similar, between components only.
    left, right = (placed.select("gram", *columns).toDF("gram", *sided(side)) for side in ("a", "b"))
    across = left.join(right, "gram").where("a_text < b_text AND a_component <> b_component")
    across = written(close(across).distinct(), "gram-pairs")
    dropped(placed, entries, marks)
    # Where texts have many candidates, the closest come first, since their links
    # put most of the others into one component.
    closest = 1
    while True:
        size, texts = across.agg(F.count("*"), F.countDistinct("b")).first()
        rank = F.row_number().over(Window.partitionBy("b").orderBy("differing", "a"))
        ranked = across.withColumn("rank", rank)
        if size <= FEW_CANDIDATES * texts:
            closest = size
        found = similar_pairs(ranked.where(F.col("rank") <= closest), documents, words, percent)
        last, groups = links, connected_components(links.unionByName(found))
        dropped(last, found)
        links = groups.toDF("a", "b")
        if closest >= size:
            break
        rest = ranked.where(F.col("rank") > closest).drop("rank")
        for side in ("a", "b"):
            own = groups.toDF(side, f"{side}_component")
            rest = rest.join(own, side, "left")
        apart = F.coalesce("a_component", "a") != F.coalesce("b_component", "b")
        last, across = across, written(rest.where(apart).select("a", "b", "differing"), "gram-pairs")
        dropped(last)
        closest *= 4
    dropped(across)
    return sets.join(groups, sets.doc_id == groups.node, "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.coalesce("component", "doc_id").alias("component_id"),
    )
