"""Phrases of two and three words that occur together more than by chance.

Most phrases are too rare to matter. A first reading finds them: it counts
hashes of phrases, packed as arrays, and keeps those that reach the threshold
in a filter of bounded size. The second reading counts the others exactly, in
a HAT-trie: a shallow trie over word ids whose leaves are hash containers. A
word leads to the container of everything that follows it; a container that
grows too large bursts into one per second word. When a task's trie is full,
whole subtrees leave it as sorted runs, the largest first. A run travels as
packed arrays to the partition of its phrases' first two words, where the runs
of all tasks are merged.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.batches import bit_filter, handing_back, text_slices
from tillroll.llm.storage import written

# A container with more phrases than this bursts.
BURST = 4_096
# Phrases that a task's trie holds before subtrees leave it: some 75 MB.
TRIE_PHRASES = 500_000
# Distinct words that a task numbers before it starts anew.
NUMBERED_WORDS = 400_000
# Bytes of text that are cut into words at a time.
BLOCK = 1 << 21
# Hashes that a task holds before it hands them on.
HELD_HASHES = 3_000_000
# Bytes of text whose hashes one group adds up.
TEXT_PER_GROUP = 1 << 21
# Bytes of text whose runs are merged in one group.
TEXT_PER_MERGE = 1 << 23
# Bits of the filter per frequent phrase, and at most (64 MB).
BITS_EACH, MOST_BITS = 16, 2**29
# The phrases of one language are ranked in so many parts first.
RANKED_PARTS = 64

RUNS = "part int, lang string, words int, phrases binary, counts binary"
COUNTS = "lang string, words int, phrase string, n long"

# Whatever ends a piece becomes a full stop, a tab becomes a space.
_MARKS = bytes.maketrans(b",;:!?\n\x0b\x0c\r\t", b"." * 9 + b" ")
_BREAK = 0
_ODD = np.uint64(0x9E3779B97F4A7C15)


class WordIds(dict):
    """Numbers words as they come and hashes each once; 0 is the end of a piece."""

    def __init__(self, lang: str) -> None:
        super().__init__({b".": _BREAK})
        self.hashes = array("Q", [0])
        self.seed = xxhash.xxh32_intdigest(lang)

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.hashes.append(xxhash.xxh64_intdigest(word, self.seed))
        return number


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * _ODD
    return hashes ^ (hashes >> np.uint64(29))


def _phrases(ids: WordIds, last: np.ndarray, block: bytes):
    """The ids of a block after the two before it, and for one to three words
    which places end a phrase and the phrases' hashes."""
    split = block.replace(b".", b" . ").split()
    new = np.concatenate([last, np.fromiter(map(ids.__getitem__, split), np.int64, len(split))])
    a, b, c = new[:-2], new[1:-1], new[2:]
    one = c != _BREAK
    two = one & (b != _BREAK)
    ends = one, two, two & (a != _BREAK)
    word = np.frombuffer(ids.hashes, np.uint64)[new]
    hashes, found = word[2:], []
    for words, own in enumerate(ends, 1):
        if words > 1:
            hashes = _mixed(hashes) + word[3 - words : len(word) + 1 - words]
        found.append((own, _mixed(hashes[own])))
    return new, found


class PhraseTrie:
    """Counts of phrases, as tries over the ids of their words.

    ``roots`` maps a first word to a container, whose keys hold the second
    and third word (0: none), or, once burst, to containers by second word.
    """

    def __init__(self) -> None:
        self.roots: dict[int, Counter | dict[int, Counter]] = {}
        self.sizes: dict[int, int] = {}
        self.phrases = 0

    def add(self, first: np.ndarray, rest: np.ndarray) -> None:
        """Count phrases given by their first words and packed later words."""
        order = np.lexsort((rest, first))
        first, rest = first[order], rest[order]
        starts = np.flatnonzero(np.diff(first, prepend=-1))
        words, rest = first[starts].tolist(), rest.tolist()
        starts = [*starts.tolist(), len(rest)]
        for at, word in enumerate(words):
            self._count(word, rest[starts[at] : starts[at + 1]])

    def _count(self, word: int, rest: list[int]) -> None:
        node = self.roots.get(word)
        if node is None:
            node = self.roots[word] = Counter()
        before = self.sizes.get(word, 0)
        if isinstance(node, Counter):
            node.update(rest)
            after = len(node)
            if after > BURST:
                self.roots[word] = burst = {}
                for key, n in node.items():
                    burst.setdefault(key >> 32, Counter())[key] = n
        else:
            after, start = before, 0
            while start < len(rest):
                second, stop = rest[start] >> 32, start + 1
                while stop < len(rest) and rest[stop] >> 32 == second:
                    stop += 1
                leaf = node.setdefault(second, Counter())
                after -= len(leaf)
                leaf.update(rest[start:stop])
                after += len(leaf)
                start = stop
        self.sizes[word] = after
        self.phrases += after - before

    def leave(self, keep: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Take whole subtrees out, the largest first, until ``keep`` phrases
        are left; each run is sorted: (first words, packed later words, counts)."""
        run, held = [], 0
        for word in sorted(self.sizes, key=self.sizes.get, reverse=True):
            if self.phrases <= keep:
                break
            node = self.roots.pop(word)
            size = self.sizes.pop(word)
            self.phrases -= size
            run.append((word, node))
            held += size
            if held >= TRIE_PHRASES // 2:
                yield self._sorted(run, held)
                run, held = [], 0
        if run:
            yield self._sorted(run, held)

    @staticmethod
    def _sorted(run: list, held: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        first, rest, counts = (np.empty(held, np.int64) for _ in range(3))
        at = 0
        for word, node in run:
            for leaf in [node] if isinstance(node, Counter) else node.values():
                end = at + len(leaf)
                first[at:end] = word
                rest[at:end] = np.fromiter(leaf.keys(), np.int64, len(leaf))
                counts[at:end] = np.fromiter(leaf.values(), np.int64, len(leaf))
                at = end
        order = np.lexsort((rest, first))
        return first[order], rest[order], counts[order]


def _blocks(data: bytes) -> Iterator[bytes]:
    """The text in blocks that end between two words."""
    start = 0
    while start < len(data):
        stop = start + BLOCK
        while stop < len(data) and data[stop - 1] not in b" .":
            ends = [at for at in (data.find(b" ", stop), data.find(b".", stop)) if at >= 0]
            stop = min(ends) + 1 if ends else len(data)
        yield data[start:stop]
        start = stop


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts of one language after the other, joined between two pieces."""
    for part in text_slices(batches, BLOCK):
        langs = part.column(0).dictionary_encode()
        for at, lang in enumerate(langs.dictionary.to_pylist()):
            own = part.column(1).filter(pc.equal(langs.indices, at))
            yield lang, b".".join(own.cast(pa.binary()).fill_null(b"").to_pylist())


def _hash_counts(groups: int, least: int):
    """Tasks that count phrases by hash: (part, the hashes' lower halves, counts)."""

    def handed_on(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        hashes, counts = np.unique(np.concatenate(held), return_counts=True)
        # Whatever reaches the threshold in one task has reached it for all.
        counts = np.minimum(counts, least).astype(np.uint32)
        low = hashes.astype(np.uint32)
        part = (hashes >> np.uint64(32)).astype(np.int32)
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        bounds = list(zip(starts.tolist(), [*starts[1:].tolist(), len(part)]))
        for at in range(0, len(bounds), 1_000):
            own = bounds[at : at + 1_000]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(part[[start for start, _ in own]]),
                    pa.array([low[start:stop].tobytes() for start, stop in own]),
                    pa.array([counts[start:stop].tobytes() for start, stop in own]),
                ],
                ["part", "hashes", "counts"],
            )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, ids = [], 0, {}
        for lang, text in _by_language(batches):
            last = np.zeros(2, np.int64)
            for block in _blocks(text.lower().translate(_MARKS)):
                if lang not in ids or sum(map(len, ids.values())) > NUMBERED_WORDS:
                    # Only hashes count here: words may get new numbers, but
                    # the two before this block must keep theirs.
                    known = ids.get(lang)
                    ids = {lang: WordIds(lang)} if known else ids | {lang: WordIds(lang)}
                    last = _carried(known, ids[lang], last)
                new, found = _phrases(ids[lang], last, block)
                last = new[-2:]
                for _, hashes in found:
                    part = (hashes >> np.uint64(32)) % np.uint64(groups)
                    held.append(part << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF))
                    size += len(hashes)
                if size > HELD_HASHES:
                    yield from handed_on(held)
                    held, size = [], 0
        if held:
            yield from handed_on(held)

    return count


def _carried(known: WordIds | None, ids: WordIds, last: np.ndarray) -> np.ndarray:
    """Word ids in another numbering."""
    if known is None or not last.any():
        return last
    spelled = list(known)
    return np.array([ids[spelled[i]] for i in last.tolist()])


def _spots(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Two places of each hash in the filter."""
    return tuple((h % np.uint64(bits)).astype(np.int64) for h in (_mixed(hashes), _mixed(~hashes)))


def _often(least: int):
    """The hashes of one part that all tasks together counted ``least`` times."""

    def add_up(table: pa.Table) -> pa.Table:
        hashes, counts = (
            np.frombuffer(b"".join(table[name].to_pylist()), np.uint32) for name in ("hashes", "counts")
        )
        order = np.argsort(hashes)
        hashes, counts = hashes[order], counts[order]
        starts = np.flatnonzero(np.diff(hashes.astype(np.int64), prepend=-1))
        often = hashes[starts[np.add.reduceat(counts.astype(np.int64), starts) >= least]]
        part = int(table["part"][0].as_py()) << 32
        return pa.table({"hash": pa.array(often.astype(np.int64) + part)})

    return add_up


class Frequent:
    """A filter that lets every frequent phrase through, and few others."""

    def __init__(self, texts: DataFrame, groups: int, least: int) -> None:
        self.groups = groups
        hashed = texts.mapInArrow(handing_back(_hash_counts(groups, least)), "part int, hashes binary, counts binary")
        often = written(hashed.groupBy("part").applyInArrow(_often(least), "hash long"), "frequent")
        self.bits = min(MOST_BITS, 2 ** math.ceil(math.log2(BITS_EACH * often.count() + 2**15)))
        bits = self.bits

        def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                spots = _spots(batch.column(0).to_numpy().astype(np.uint64), bits)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(spots))], ["place"])

        self.filter = np.frombuffer(bit_filter(often.mapInArrow(places, "place long"), bits), np.uint8)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        part = (hashes >> np.uint64(32)) % np.uint64(self.groups)
        hit = np.ones(len(hashes), np.uint8)
        for spot in _spots(part << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF), self.bits):
            hit &= self.filter[spot >> 3] >> (spot & 7).astype(np.uint8)
        return (hit & 1).astype(bool)


class LanguageCounts:
    """The phrases that one task has met in one language and that may be frequent."""

    def __init__(self, lang: str, frequent: Frequent | None, parts: int) -> None:
        self.lang, self.frequent, self.parts = lang, frequent, parts
        self.start_anew()

    def start_anew(self) -> None:
        self.ids, self.trie, self.total = WordIds(self.lang), PhraseTrie(), 0

    def add(self, text: bytes) -> Iterator[pa.RecordBatch]:
        last = np.zeros(2, np.int64)
        for block in _blocks(text.lower().translate(_MARKS)):
            ids, found = _phrases(self.ids, last, block)
            self.total += len(found[0][1])
            first, rest = [], []
            for words, (ends, hashes) in enumerate(found, 1):
                own = np.flatnonzero(ends)
                if self.frequent:
                    own = own[self.frequent.passes(hashes)]
                first.append(ids[own + 3 - words])
                second = ids[own + 4 - words] if words > 1 else 0 * own
                rest.append(second << 32 | (ids[own + 2] if words > 2 else 0))
            self.trie.add(np.concatenate(first), np.concatenate(rest))
            last = ids[-2:]
            if self.trie.phrases > TRIE_PHRASES:
                yield from self._runs(TRIE_PHRASES // 2)
            if len(self.ids) > NUMBERED_WORDS:
                known = self.ids
                yield from self.finish()
                last = _carried(known, self.ids, last)

    def _runs(self, keep: int) -> Iterator[pa.RecordBatch]:
        spelled = pa.array(list(self.ids), pa.binary())
        hashes = np.frombuffer(self.ids.hashes, np.uint64)
        for first, rest, counts in self.trie.leave(keep):
            second, third = rest >> 32, rest & 0xFFFFFFFF
            length = 1 + (second > 0) + (third > 0)
            part = (_mixed(_mixed(hashes[first]) + hashes[second]) % np.uint64(self.parts)).astype(np.int32)
            order = np.lexsort((length, part))
            for words in (1, 2, 3):
                own = order[length[order] == words]
                ids = [pa.array(place[own]) for place in (first, second, third)[:words]]
                phrases = pc.binary_join_element_wise(*[spelled.take(i) for i in ids], b" ")
                yield self._batch(words, part[own], phrases, counts[own])

    def _batch(self, words: int, part: np.ndarray, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
        """One row per part: no word holds a line end, so one parts two phrases."""
        starts = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
        number = len(starts) - 1
        packed = pc.binary_join(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), phrases), b"\n")
        return pa.RecordBatch.from_arrays(
            [
                pa.array(part[starts[:-1]]),
                pa.array([self.lang] * number, pa.string()),
                pa.array([words] * number, pa.int32()),
                packed,
                pa.array([counts[a:b].tobytes() for a, b in zip(starts, starts[1:])], pa.binary()),
            ],
            ["part", "lang", "words", "phrases", "counts"],
        )

    def finish(self) -> Iterator[pa.RecordBatch]:
        """Everything still held; a row of 0 words tells how many words there were."""
        yield from self._runs(0)
        yield self._batch(0, np.zeros(1, np.int32), pa.array([b""]), np.array([self.total]))
        self.start_anew()


def _count_texts(frequent: Frequent | None, parts: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, LanguageCounts] = {}
        for lang, text in _by_language(batches):
            if lang not in held:
                held[lang] = LanguageCounts(lang, frequent, parts)
            yield from held[lang].add(text)
            # All languages of a task share the room of one trie.
            while sum(c.trie.phrases for c in held.values()) > TRIE_PHRASES or (
                sum(len(c.ids) for c in held.values()) > NUMBERED_WORDS
            ):
                largest = max(held, key=lambda name: held[name].trie.phrases + len(held[name].ids))
                yield from held.pop(largest).finish()
        for counts in held.values():
            yield from counts.finish()

    return count


def _merge_runs(least: int):
    """The phrases of one part that all tasks together met ``least`` times."""

    def merge(runs: pa.Table) -> pa.Table:
        phrases = pc.split_pattern(runs["phrases"].combine_chunks(), b"\n")
        row = pc.list_parent_indices(phrases)
        found = pa.table(
            {
                "lang": runs["lang"].combine_chunks().dictionary_encode().take(row),
                "words": runs["words"].take(row),
                "phrase": phrases.flatten(),
                "n": np.frombuffer(b"".join(runs["counts"].to_pylist()), np.int64),
            }
        )
        merged = found.group_by(["lang", "words", "phrase"]).aggregate([("n", "sum")])
        merged = merged.filter(pc.or_(pc.greater_equal(merged["n_sum"], least), pc.equal(merged["words"], 0)))
        return pa.table(
            {
                "lang": merged["lang"].cast(pa.string()),
                "words": merged["words"],
                "phrase": merged["phrase"].cast(pa.string()),
                "n": merged["n_sum"],
            }
        )

    return merge


def phrase_counts(documents: DataFrame, least: int) -> DataFrame:
    """(lang, words, phrase, n): what occurs ``least`` times or more, of one to
    three words, and per language a row of 0 words with the count of all words."""
    texts = documents.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text"
    )
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    frequent = Frequent(texts, min(2**31 - 1, 256 + size // TEXT_PER_GROUP), least)
    runs = texts.mapInArrow(handing_back(_count_texts(frequent, 16 + size // TEXT_PER_MERGE)), RUNS)
    return runs.groupBy("part").applyInArrow(_merge_runs(least), COUNTS)


def collocations(documents: DataFrame, least: int = 10, top: int = 2_000) -> DataFrame:
    """The ``top`` phrases of each language (null: und), as (lang, rank, phrase,
    a, l, r, n, score).

    Case of A to Z doesn't matter; phrases end at ``.,;:!?`` and line ends. A
    phrase occurs ``a`` times, at least ``least``. It is cut where its parts,
    which occur ``l`` and ``r`` times, explain it best; the score is
    floor(1000000 * a * a / (l * r)), in whole numbers. ``n`` counts all words
    of the language. A pair goes if half its occurrences or more lie within
    one longer phrase. Ties in the score go to the greater ``a``, then to the
    first phrase in byte order.

    Null and empty texts have no words, repeated rows count each time, and
    very long texts are counted whole, in blocks. Without documents there are
    no rows. Columns other than lang and text don't matter.
    """
    counted = written(phrase_counts(documents, least), "phrase-counts")
    found = counted.where("words > 1").select("lang", "words", "phrase", F.col("n").alias("a"))

    # A pair of three words' phrase that holds half of the pair or more.
    inner = found.where("words = 3").select(
        "lang",
        "a",
        F.explode(
            F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2))
        ).alias("phrase"),
    )
    held = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = found.join(held, ["lang", "phrase"], "left").where(
        "longer IS NULL OR 100 * longer < 50 * a"
    )

    parts = counted.where("words BETWEEN 1 AND 2")
    left = parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    right = parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    cuts = kept.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut",
        F.expr("substring_index(phrase, ' ', cut)").alias("first"),
        F.expr("substring_index(phrase, ' ', cut - words)").alias("rest"),
    )
    # Twenty digits each: the products stay exact.
    whole = {name: f"CAST({name} AS DECIMAL(19, 0))" for name in "alr"}
    score = F.expr(f"(1000000BD * {whole['a']} * {whole['a']}) div ({whole['l']} * {whole['r']})")
    scored = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).withColumn("score", score)
    best = scored.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("best")
    )
    scores = best.select("lang", "phrase", "a", "best.l", "best.r", "best.score")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))
    # At most RANKED_PARTS * top rows of a language reach the last ranking.
    first = scores.withColumn("place", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order)))
    ranked = first.where(F.col("place") <= top).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    )
    total = counted.where("words = 0").select("lang", "n")
    return (
        ranked.where(F.col("rank") <= top)
        .join(total, "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )
