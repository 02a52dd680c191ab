"""Removes text that an earlier document already has, to the byte.

Every byte covered by a string of ``length`` bytes that also starts in a
document with a smaller doc_id goes. The strings are found by sorting
suffixes as the difference-cover algorithm does, with a sample of positions
chosen by content: each string of that length contains its sampled position,
at the same place wherever the string occurs. Only samples that several texts
share matter. Around these, every triple of eight-byte words gets a name,
strings are sorted by the name of their triples' names, and neighbours that
are equal tell which document had a string first.

A sample that very many texts share would bring all of them together. Its
strings are therefore dealt out one by one, by their whole content, after each
slice of texts has kept the earliest document of each.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import bit_filter, handing_back, text_slices
from tillroll.llm.storage import written

# Bytes of a sample; the strings must be longer.
SAMPLE = 24
# Text per group of samples counted together, per group of strings compared
# together, and per local pass.
SAMPLED_BYTES = 64 << 20
COMPARED_BYTES = 1 << 20
SLICE_BYTES = 2 << 20
# Size of the filter by which tasks pick shared samples. Samples that pass by
# chance cost time, not correctness.
FILTER_BITS = 1 << 27
# Places from which a sample's strings are dealt out singly, the size of the
# filter by which tasks know such samples, and the strings dealt out together.
COMMON = 1 << 14
COMMON_BITS = 1 << 24
DEALT_STRINGS = 1 << 17
# Places of a sample within a slice are counted in steps of this size.
COUNTED = 8
PART = 1 << 15
# Bytes of text whose samples are in memory at a time: eight bytes for each.
SAMPLED_TOGETHER = 1 << 18
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one number."""
    words = np.empty(max(len(data) - 7, 0), np.uint64)
    for shift in range(min(8, len(words))):
        count = (len(data) - shift) // 8
        words[shift::8] = np.frombuffer(data, np.uint64, count, shift)
    return words


def _least_samples(data: np.ndarray, length: int) -> np.ndarray:
    """The least mixed sample within each string of ``length`` bytes."""
    mixed = _words(data)
    for step in (8, 8):  # 8 bytes, then 16, then 24
        mixed = (mixed[:-step] * _MIX) ^ (mixed[step:] + (mixed[:-step] >> np.uint64(31)))
    mixed *= _MIX
    mixed ^= mixed >> np.uint64(32)
    reach, width = 1, length - SAMPLE + 1
    while 2 * reach <= width:
        mixed = np.minimum(mixed[:-reach], mixed[reach:])
        reach *= 2
    return np.minimum(mixed[: reach - width], mixed[width - reach :]) if width > reach else mixed


def string_samples(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each run of strings with one sample: text, first start and sample."""
    found, begin, size = [], 0, 0
    for end, text in enumerate(texts, 1):
        size += len(text)
        if size >= SAMPLED_TOGETHER or end == len(texts):
            text, start, samples = _samples_of(texts[begin:end], length)
            found.append((text + begin, start, samples))
            begin, size = end, 0
    return tuple(map(np.concatenate, zip(*found))) if found else _samples_of([], length)


def _samples_of(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array([len(text) for text in texts])
    joined = np.frombuffer(b"".join(texts), np.uint8)
    if len(joined) < length:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    # Parts that fit a processor's cache.
    mixed = np.concatenate(
        [
            _least_samples(joined[at : at + PART + length - 1], length)
            for at in range(0, len(joined) - length + 1, PART)
        ]
    )
    ends = np.cumsum(sizes)
    valid = np.zeros(len(joined) + 1, np.int8)
    whole = sizes >= length
    valid[(ends - sizes)[whole]] += 1
    valid[(ends - length + 1)[whole]] -= 1
    valid = np.cumsum(valid[: len(mixed)]).astype(bool)
    new = np.ones(len(mixed), bool)
    new[1:] = (mixed[1:] != mixed[:-1]) | ~valid[:-1]
    starts = np.flatnonzero(new & valid)
    text = np.searchsorted(ends, starts, "right")
    return text, starts - (ends - sizes)[text], mixed[starts]


def _place(samples: np.ndarray) -> np.ndarray:
    return (samples >> np.uint64(1)).astype(np.int64) & (FILTER_BITS - 1)


def _group(samples: np.ndarray, groups: int) -> np.ndarray:
    return ((samples >> np.uint64(33)) % np.uint64(groups)).astype(np.int32)


def shared_samples(texts: DataFrame, length: int, groups: int) -> bytes:
    """A filter with the samples that several texts have, followed by one with
    the samples that have about ``COMMON`` places or more."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, SLICE_BYTES):
            text, _, samples = string_samples(part.column(0).to_pylist(), length)
            order = np.lexsort((text, samples))
            text, samples = text[order], samples[order]
            first = np.flatnonzero(np.append(True, samples[1:] != samples[:-1])[: len(samples)])
            last = np.append(first[1:], len(samples))[: len(first)] - 1
            # Half of each sample travels; its last bit says whether several
            # texts of this slice have it.
            half = (samples[first] & np.uint64(0xFFFFFFFE)).astype(np.uint32)
            half |= (text[first] != text[last]).astype(np.uint32)
            group = _group(samples[first], groups)
            order = np.argsort(group, kind="stable")
            cuts = np.searchsorted(group[order], np.arange(groups + 1))
            half = half[order]
            steps = ((last - first + 1) // COUNTED)[order]
            more = np.repeat(half, steps)
            ends = np.append(0, np.cumsum(steps))[cuts]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.arange(groups, dtype=np.int32)),
                    pa.array([half[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)]),
                    pa.array([more[a:b].tobytes() for a, b in zip(ends, ends[1:], strict=False)]),
                ],
                ["group", "samples", "more"],
            )

    def shared(table: pa.Table) -> pa.Table:
        half = np.frombuffer(b"".join(table.column("samples").to_pylist()), np.uint32)
        half = np.sort(half)
        again = np.zeros(len(half), bool)
        again[1:] = half[1:] >> 1 == half[:-1] >> 1
        places = np.unique(half[again | (half & 1 > 0)] >> 1) & (FILTER_BITS - 1)
        first = np.flatnonzero(~again)
        known, counts = half[first] >> 1, np.diff(np.append(first, len(half)))
        more = np.frombuffer(b"".join(table.column("more").to_pylist()), np.uint32) >> 1
        more, steps = np.unique(more, return_counts=True)
        counts[np.searchsorted(known, more)] += COUNTED * steps
        common = FILTER_BITS + (known[counts >= COMMON].astype(np.int64) & (COMMON_BITS - 1))
        return pa.table({"place": pa.array(np.append(places.astype(np.int64), common))})

    places = (
        texts.select("text")
        .mapInArrow(handing_back(listed), "group int, samples binary, more binary")
        .groupBy("group")
        .applyInArrow(shared, "place long")
    )
    return bit_filter(places, FILTER_BITS + COMMON_BITS)


def dealt_strings(
    stretches: list[tuple[int, int, int, bytes]], length: int, ids: np.ndarray, groups: int
) -> tuple[list[np.ndarray], list[bytes | None], list[bytes | None]]:
    """The strings of (text, start, strings, content) stretches, one by one, as
    columns [group, text, start, strings], others and content.

    Equal strings are in one group. Only the earliest document brings a string
    there, once per text, with its other starts in ``others``; later documents
    of the list have runs without content.
    """
    text, start, strings = (np.array(column, np.int64) for column in list(zip(*stretches))[:3])
    held = np.frombuffer(b"".join(content for *_, content in stretches), np.uint8)
    row = np.repeat(np.arange(len(strings)), strings)
    step = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
    begin = np.cumsum(strings + length - 1) - strings - length + 1
    windows = np.lib.stride_tricks.sliding_window_view(held, length)[begin[row] + step]
    different, name = np.unique(windows.view(f"V{length}").ravel(), return_inverse=True)
    text, start = text[row], start[row] + step
    earliest = np.full(len(different), np.iinfo(np.int64).max)
    np.minimum.at(earliest, name, ids[text])

    brought = np.flatnonzero(ids[text] == earliest[name])
    brought = brought[np.lexsort((start[brought], text[brought], name[brought]))]
    new = (np.diff(name[brought], prepend=-1) != 0) | (np.diff(text[brought], prepend=-1) != 0)
    edges = np.append(np.flatnonzero(new), len(brought))
    own, more = brought[edges[:-1]], start[brought]
    content = different[name[own]].tolist()
    others = [more[a + 1 : b].tobytes() if b - a > 1 else None for a, b in zip(edges[:-1], edges[1:])]
    group = np.fromiter(map(crc32, content), np.int64, len(content)) % groups

    later = np.append(np.append(0, earliest[name] < ids[text]), 0)
    # A run ends with its stretch.
    later_row = np.append(np.append(-1, row), -1)
    begins = np.flatnonzero((later[1:-1] > 0) & ((later[:-2] == 0) | (later_row[:-2] != row)))
    ends = np.flatnonzero((later[1:-1] > 0) & ((later[2:] == 0) | (later_row[2:] != row)))
    known = (ids[text[begins]] + start[begins]) % groups, text[begins], start[begins], ends - begins + 1
    single = group, text[own], start[own], np.ones(len(own), np.int64)
    nothing = [None] * len(begins)
    return [np.append(a, b) for a, b in zip(single, known)], others + nothing, content + nothing


def shared_stretches(texts: DataFrame, length: int, size: int) -> DataFrame:
    """Runs of strings around shared samples: (group, doc_id, version, start,
    strings, others, content).

    ``size`` is the number of bytes in all texts. Where a whole stretch occurs
    in an earlier document of the same slice, there is nothing to compare: its
    content is null, and it is in any group. ``others`` has further starts of
    the same content in the text, as 64-bit numbers.
    """
    wanted = shared_samples(texts, length, 16 + size // SAMPLED_BYTES)
    groups = 16 + size // COMPARED_BYTES
    names = ["group", "doc_id", "version", "start", "strings", "others", "content"]
    kinds = [pa.int32(), *[pa.int64()] * 4, *[pa.binary()] * 2]

    def dealt_batch(dealt: list, ids: list[int], versions: list[int]) -> pa.RecordBatch:
        ids, versions = np.array(ids, np.int64), np.array(versions, np.int64)
        (group, text, start, strings), others, content = dealt_strings(dealt, length, ids, groups)
        columns = (group, ids[text], versions[text], start, strings, others, content)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names
        )

    def batch_of(rows: list[list]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names
        )

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(wanted, np.uint8)
        for part in text_slices(batches, SLICE_BYTES):
            ids, versions, contents = (column.to_pylist() for column in part.columns)
            text, start, samples = string_samples(contents, length)
            sizes = np.array([len(content) for content in contents])
            after = np.append(start[1:], 0)[: len(start)]
            last = np.append(text[1:] != text[:-1], True)[: len(start)]
            strings = np.where(last, sizes[text] - length + 1, after) - start
            place = _place(samples)
            kept = np.flatnonzero(bits[place >> 3] >> (place & 7).astype(np.uint8) & 1)
            place = FILTER_BITS + (place[kept] & (COMMON_BITS - 1))
            common = bits[place >> 3] >> (place & 7).astype(np.uint8) & 1
            runs = [
                (t, a, n, g, c, contents[t][a : a + n + length - 1])
                for t, a, n, g, c in zip(
                    *(c[kept].tolist() for c in (text, start, strings)),
                    _group(samples[kept], groups).tolist(),
                    common.tolist(),
                    strict=True,
                )
            ]
            earliest: dict[bytes, int] = {}
            for t, _, _, _, _, content in runs:
                if ids[t] < earliest.get(content, ids[t] + 1):
                    earliest[content] = ids[t]
            rows, open_text, stop = [], -1, -1
            dealt, waiting = [], 0
            for t, a, n, g, c, content in runs:
                if earliest[content] == ids[t]:
                    open_text = -1
                    if not c:
                        rows.append([g, ids[t], versions[t], a, n, None, content])
                        continue
                    for at in range(0, n, DEALT_STRINGS):
                        own = min(n - at, DEALT_STRINGS)
                        if waiting + own > DEALT_STRINGS:
                            yield dealt_batch(dealt, ids, versions)
                            dealt, waiting = [], 0
                        dealt.append((t, a + at, own, content[at : at + own + length - 1]))
                        waiting += own
                elif open_text == t and stop == a:
                    rows[-1][4] += n
                    stop = a + n
                else:
                    rows.append([(ids[t] + a) % groups, ids[t], versions[t], a, n, None, None])
                    open_text, stop = t, a + n
            yield batch_of(rows)
            if dealt:
                yield dealt_batch(dealt, ids, versions)

    return texts.select("doc_id", "version", "text").mapInArrow(
        handing_back(find),
        "group int, doc_id long, version long, start long, strings long, others binary, content binary",
    )


def later_strings(table: pa.Table, length: int) -> pa.Table:
    """(doc_id, version, start, strings): runs of strings of a group that also
    start in a document with a smaller id."""
    table = table.select(["doc_id", "version", "start", "strings", "others", "content"])
    known = table.filter(pc.field("content").is_null()).drop(["others", "content"])
    table = table.filter(pc.field("content").is_valid())
    strings = table.column("strings").to_numpy()
    lengths = strings + length - 1
    begin = np.cumsum(lengths) - lengths
    words = _words(np.frombuffer(b"".join([*table.column("content").to_pylist(), bytes(32)]), np.uint8))
    row = np.repeat(np.arange(len(strings)), strings)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
    at = begin[row] + offset

    def named(first: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
        name = first * _MIX
        for part in (second, third):
            name ^= name >> np.uint64(29)
            name ^= part
            name *= _MIX
        return name

    triples = named(words[:-16], words[8:-8], words[16:])
    # A triple covers 24 bytes, so three of them cover the string.
    name = named(*(triples[at + step] for step in (0, min(24, length - 24), length - 24)))
    doc_id = table.column("doc_id").to_numpy()[row]
    order = np.lexsort((doc_id, name))
    sorted_at = at[order]
    same = np.ones(len(order), bool)
    same[:1] = False
    for place in {*range(0, length - 8, 8), length - 8}:
        own = words[sorted_at + place]
        same[1:] &= own[1:] == own[:-1]
    first = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
    later = np.zeros(len(order), bool)
    later[order] = doc_id[order] > doc_id[order][first]
    edge = np.ones(len(later), bool)
    edge[1:] = ~later[:-1] | (row[1:] != row[:-1])
    heads = np.flatnonzero(later & edge)
    run = np.cumsum(later & edge)[later] - 1
    found = pa.table(
        {
            "doc_id": table.column("doc_id").take(pa.array(row[heads])),
            "version": table.column("version").take(pa.array(row[heads])),
            "start": table.column("start").to_numpy()[row[heads]] + offset[heads],
            "strings": np.bincount(run, minlength=len(heads)).astype(np.int64),
        }
    )
    # What holds for a content's first start in a text holds for its others.
    others = table.select(["doc_id", "version", "others"]).take(pa.array(row[heads]))
    begins, strings = offset[heads], found.column("strings").to_numpy()
    repeated = np.flatnonzero(others.column("others").is_valid().to_numpy())
    others = others.take(pa.array(repeated))
    starts = [np.frombuffer(own, np.int64) for own in others.column("others").to_pylist()]
    times = np.array([len(own) for own in starts], np.int64)
    which = pa.array(np.repeat(np.arange(len(times)), times))
    again = pa.table(
        {
            "doc_id": others.column("doc_id").take(which),
            "version": others.column("version").take(which),
            "start": np.concatenate([np.empty(0, np.int64), *starts]) + np.repeat(begins[repeated], times),
            "strings": np.repeat(strings[repeated], times),
        }
    )
    return pa.concat_tables([found, again, known.cast(found.schema)])


def remove_repeats(documents: DataFrame, length: int = 50) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) per document.

    ``kept`` has the UTF-8 bytes that are left, joined; they may start or end
    within a character. ``n_spans`` counts the stretches removed. Strings are
    judged on the texts as they come. A null text is empty. Rows sharing a
    doc_id are one document with several texts. A row without a doc_id is
    kept whole, and no text is removed for its sake. Other columns are
    dropped. ``length`` is from 25 to 72 bytes.
    """
    if not SAMPLE < length <= 72:
        raise ValueError(f"length must be from {SAMPLE + 1} to 72, not {length}")
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = documents.select(
        F.col("doc_id").cast("long"), F.xxhash64(text).alias("version"), text.cast("binary").alias("text")
    )
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    found = shared_stretches(texts.where("doc_id IS NOT NULL"), length, total)
    later = found.groupBy("group").applyInArrow(
        lambda table: later_strings(table, length),
        "doc_id long, version long, start long, strings long",
    )
    runs = later.groupBy("doc_id", "version")
    runs = written(runs.agg(F.collect_list(F.struct("start", "strings")).alias("runs")), "runs")
    # Only texts that may lose something have to meet their runs.
    place = F.pmod(F.xxhash64("doc_id", "version"), F.lit(FILTER_BITS)).alias("place")
    wanted = bit_filter(runs.select(place), FILTER_BITS)

    @F.pandas_udf("boolean")
    def loses(column: pd.Series) -> pd.Series:
        places = column.to_numpy()
        bits = np.frombuffer(wanted, np.uint8)[places // 8]
        return pd.Series((bits >> places % 8) & 1 > 0)

    texts = texts.withColumn("loses", loses(place))
    joined = texts.where("loses").join(runs, ["doc_id", "version"], "left")
    columns = ["doc_id", "runs", "text"]
    whole = texts.where("NOT loses").withColumn("runs", F.lit(None).cast(runs.schema["runs"].dataType))
    joined = joined.select(columns).unionAll(whole.select(columns))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, SLICE_BYTES):
            rows = []
            for doc_id, found, content in zip(*(c.to_pylist() for c in part.columns), strict=True):
                kept, end, spans = [], 0, 0
                for start, stop in sorted(
                    (run["start"], run["start"] + run["strings"] + length - 1) for run in found or ()
                ):
                    if start > end or not spans:
                        kept.append(content[end:start])
                        spans += 1
                    end = max(end, stop)
                left = b"".join([*kept, content[end:]])
                rows.append((doc_id, len(content), len(content) - len(left), spans, left))
            kinds = [*[pa.int64()] * 4, pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return joined.mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
