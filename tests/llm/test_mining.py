"""Filter audit, phrase mining and neighbour search against brute force.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from tillroll.llm import collocations, filter_audit, neighbour_search, repeated_text, secret_scan

DOCUMENTS = "doc_id long, text string, lang string, source string, part string, n long, fails string"


def made_up_documents() -> list[tuple]:
    draw = random.Random(5)
    words = "river Stone lamp # winter copper SAIL hollow bread, signal. meadow iron".split()
    texts = [" ".join(draw.choice(words) for _ in range(draw.choice([3, 150, 260]))) for _ in range(40)]
    varied = " ".join(f"word{i}" for i in range(300))
    texts += [texts[0]] * 15 + [None, "", None, "\t \n", varied, varied, "ÀÉ" * 40, "long " * 200_000]
    return [
        (i, text, draw.choice(["en", "de", None]), draw.choice(["web", "", None]), "x", 1, "A")
        for i, text in enumerate(texts)
    ]


def audited_by_hand(documents: list[tuple], labels: dict[int, tuple[int, int]]) -> set[tuple]:
    parts, first = defaultdict(list), {}
    for doc_id, text, _, source, *_ in sorted(documents):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": re.search("[#$%&*|]", text) is not None,
            "E": first.setdefault(text, doc_id) != doc_id,
        }
        parts[source or ""].append(({f for f in fails if fails[f]}, labels.get(doc_id, (0, 0))))
    rows = []
    for part, own in parts.items():
        removed_by = Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                removed_by[part, f] += len(gone)
                failing = sum(f in d[0] for d in own)
                rows.append(
                    (part, "".join(order), step, len(left), len(gone), failing - len(gone),
                     sum(d[0] == {f} for d in own), sum(d[1][0] == 1 for d in gone),
                     sum(d[1][1] == 1 for d in gone))
                )
        rows = [r if len(r) > 9 or r[0] != part else (*r, removed_by[part, r[1][r[2] - 1]]) for r in rows]
    return set(rows)


def test_filters_are_audited_in_every_order(spark):
    documents = made_up_documents()
    labels = {i: (i % 2, int(i % 7 == 0)) for i in range(0, 60, 3)}
    rows = [(i, *label) for i, label in labels.items()] + [(3, None, None), (None, 1, 1)]
    got = filter_audit.audit_filters(
        spark.createDataFrame(documents, DOCUMENTS).repartition(5),
        spark.createDataFrame(rows, "doc_id long, quality int, toxic int"),
    )
    assert {tuple(r) for r in got.collect()} == audited_by_hand(documents, labels)


def test_repeats_need_a_smaller_id(spark):
    rows = [(1, "a"), (1, "a"), (2, "a"), (None, "a"), (None, "b"), (None, "b"), (3, None), (4, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    failed = filter_audit.failed_filters(frame, {}, "E", {"own": F.col("text")})
    got = Counter((r["doc_id"], r["own"], r["fails"]) for r in failed.collect())
    assert got == Counter(
        [(1, "a", ""), (1, "a", ""), (2, "a", "E"), (None, "a", "E"), (None, "b", ""), (None, "b", ""),
         (3, None, ""), (4, "", "E")]
    )


def test_no_documents_have_no_parts(spark):
    documents = spark.createDataFrame([], DOCUMENTS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(documents, labels).count() == 0


def phrases_by_hand(texts: list[tuple[str | None, str | None]]) -> dict[str, Counter]:
    counts = defaultdict(Counter)
    for lang, text in texts:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"][0, ""] += len(words)
            for k in (1, 2, 3):
                for at in range(len(words) - k + 1):
                    counts[lang or "und"][k, " ".join(words[at : at + k])] += 1
    return counts


def collocations_by_hand(texts, least: int, top: int) -> set[tuple]:
    rows = []
    for lang, counts in phrases_by_hand(texts).items():
        found = {p: a for (k, p), a in counts.items() if k > 1 and a >= least}
        inside = {
            part
            for phrase, a in found.items()
            for words in [phrase.split(" ")]
            for part in (" ".join(words[:-1]), " ".join(words[1:]))
            if len(words) == 3 and 100 * a >= 50 * found[part]
        }
        ranked = []
        for phrase in found.keys() - inside:
            words, a = phrase.split(" "), found[phrase]
            cuts = []
            for k in range(1, len(words)):
                left, right = counts[k, " ".join(words[:k])], counts[len(words) - k, " ".join(words[k:])]
                cuts.append((1000000 * a * a // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            ranked.append((-score, -a, phrase.encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, counts[0, ""], -score))
    return set(rows)


@pytest.mark.parametrize("top", [15, 2000])
def test_phrases_match_a_plain_count(spark, top):
    documents = made_up_documents()
    got = collocations.collocations(spark.createDataFrame(documents, DOCUMENTS).repartition(5), top=top)
    assert {tuple(r) for r in got.collect()} == collocations_by_hand(
        [(d[2], d[1]) for d in documents], 10, top
    )


def test_no_documents_have_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_full_tries_lose_no_phrase(monkeypatch):
    """Tiny limits: containers burst, subtrees leave, words are numbered anew."""
    for name, value in {"BLOCK": 300, "TRIE_PHRASES": 50, "NUMBERED_WORDS": 30, "BURST": 5}.items():
        monkeypatch.setattr(collocations, name, value)
    draw = random.Random(1)
    signs = ["a", "b ", "C ", "dd ", "é. ", " ", "\t", "!", "\r\n", "\x00 "]
    texts = ["".join(draw.choice([*signs, f"x{draw.randrange(40)} "]) for _ in range(draw.randrange(600)))
             for _ in range(60)] + [None, "", "z" * 1000]
    langs = [draw.choice(["en", "de"]) for _ in texts]
    batch = pa.RecordBatch.from_arrays([pa.array(langs), pa.array(texts)], ["lang", "text"])
    got = defaultdict(Counter)
    runs = pa.Table.from_batches(collocations._count_texts(None, 7)(iter([batch])))
    for part in range(7):
        own = runs.filter(pc.equal(runs["part"], part))
        for row in collocations._merge_runs(1)(own).to_pylist():
            got[row["lang"]][row["words"], row["phrase"]] += row["n"]
    assert got == phrases_by_hand(list(zip(langs, texts)))


def vectors_frame(spark, rows: list[tuple]):
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, part int, place long")
    return frame.select("vec_id", neighbour_search.usable_vector(F.col("embedding")).alias("values"), "part")


def neighbours_by_hand(rows: list[tuple], every: int, k: int) -> dict[int, list[tuple]]:
    ids = np.array([r[0] for r in rows])
    vectors = np.array([r[1] for r in rows])
    best = {}
    for at in np.flatnonzero(ids % every == 0):
        distance = np.sqrt(((vectors - vectors[at]) ** 2).sum(1))
        order = [j for j in np.lexsort((ids, distance)) if ids[j] != ids[at]][:k]
        best[int(ids[at])] = [(int(ids[j]), float(distance[j])) for j in order]
    return best


def test_learned_parts_find_most_neighbours(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(40, 16))
    rows = [(i, (centres[i % 40] + 0.4 * draw.normal(size=16)).tolist(), 1, 1) for i in range(6000)]
    rows += [(i, [0.5] * 16, 1, 1) for i in range(6000, 6400)]  # one vector 400 times
    vectors = vectors_frame(spark, rows)
    got = defaultdict(list)
    for r in neighbour_search.nearest(vectors, vectors.where("vec_id % 50 = 0"), 10).collect():
        got[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    want = neighbours_by_hand(rows, 50, 10)
    assert got.keys() == want.keys()
    hits = sum(len({v for _, v, _ in got[q]} & {v for v, _ in want[q]}) for q in want)
    assert hits >= 0.9 * sum(map(len, want.values()))
    for query, found in got.items():
        found.sort()
        assert [rank for rank, _, _ in found] == list(range(1, 11))
        assert [(s, v) for _, v, s in found] == sorted((s, v) for _, v, s in found)
        for _, vec_id, score in found:
            assert score == pytest.approx(np.linalg.norm(np.subtract(rows[query][1], rows[vec_id][1])))
    # Equal distances: the smallest ids, without the query's own.
    assert [v for _, v, _ in got[6000]] == list(range(6001, 6011))


def test_network_separates_few_neighbours():
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(64, 16))
    rows = centres[draw.integers(0, 64, 6000)] + 0.2 * draw.normal(size=(6000, 16))
    router = neighbour_search.Router(rows, 10)
    visits = len(router.visits(rows[:500])[0]) / 500
    assert router.parts == 16 and visits < 5
    assert np.bincount(router.home(rows), minlength=16).max() < 3 * len(rows) / 16


def test_unusable_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(100, [1.0, 0.0], 1, 1), (1, [2.0, 0.0], 1, 1), (1, [2.0, 0.0], 1, 1), (2, None, 1, 1),
            (3, [0.0, 0.0], 1, 1), (4, [nan, 1.0], 1, 1), (5, [1.0, None], 1, 1), (6, [inf, 1.0], 1, 1),
            (None, [1.0, 0.0], 1, 1), (7, [], 1, 1), (200, [3.0], 1, 1), (300, None, 1, 1)]
    vectors = vectors_frame(spark, rows)
    got = neighbour_search.nearest(vectors, vectors.where("vec_id % 100 = 0"), 10)
    assert sorted(tuple(r) for r in got.collect()) == [
        (100, 1, 1, 1.0), (100, 2, 200, 2.0), (200, 1, 1, 1.0), (200, 2, 100, 2.0)
    ]
    assert neighbour_search.nearest(vectors.limit(0), vectors.limit(0), 10).count() == 0


def test_common_strings_are_dealt_out_once_by_the_earliest_document():
    draw = random.Random(2)
    ids = np.array([7, 3, 9, 3, 5])
    texts = [bytes(draw.choice(b"ab\0") for _ in range(60)) for _ in ids]
    length, stretches, places = 4, [], set()
    for text, data in enumerate(texts):
        for start in (0, 20, 28):  # the last two touch
            strings = 8
            stretches.append((text, start, strings, data[start : start + strings + length - 1]))
            places |= {(text, start + at) for at in range(strings)}

    def string(text, start):
        return texts[text][start : start + length]

    earliest = {}
    for text, start in places:
        earliest[string(text, start)] = min(ids[text], earliest.get(string(text, start), 99))
    columns, others, contents = repeated_text.dealt_strings(stretches, length, ids, 1000)
    brought, later, groups = [], [], defaultdict(set)
    for group, text, start, strings, more, content in zip(*(c.tolist() for c in columns), others, contents):
        if content is None:
            later += [(text, start + at) for at in range(strings)]
            continue
        starts = [start, *np.frombuffer(more or b"", np.int64).tolist()]
        assert strings == 1 and {string(text, at) for at in starts} == {content}
        brought += [(text, at) for at in starts]
        groups[content].add(group)
    first = {(text, start) for text, start in places if ids[text] == earliest[string(text, start)]}
    assert sorted(brought) == sorted(first)
    assert sorted(later) == sorted(places - first)
    assert all(len(found) == 1 for found in groups.values())


def test_an_open_key_line_costs_no_memory():
    """Made up: the first line of a key, with a very long text after it."""
    text = "-----BEGIN PRIVATE KEY-----\n" + "river stone - lamp " * 300_000
    tracemalloc.start()
    assert secret_scan.find_secrets(text) == []
    assert tracemalloc.get_traced_memory()[1] < len(text)
    tracemalloc.stop()
