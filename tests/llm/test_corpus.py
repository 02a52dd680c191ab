"""The corpus operators against brute force, round trips and held-out labels.

All texts, credentials and conversations here are made up for the tests.
"""

from __future__ import annotations

import base64
import json
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.llm import (
    benchmark_leaks,
    chat_format,
    components,
    gram_join,
    language_model,
    learning,
    quality,
    queries,
    repeated_text,
    secret_scan,
    sentence_pieces,
    toxicity,
    vector_search,
)

WORDS = "river stone lamp orchard winter copper sail hollow bread signal meadow iron cloud thread".split()


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(9)) for _ in range(words))


def made_up_texts() -> list[tuple[int | None, str | None]]:
    base = prose(1, 60)
    near = base.replace(base.split()[30], "changed", 1)
    return [
        (1, base),
        (2, base),
        (2, base),
        (3, near),
        (4, f"{prose(2, 30)} {base[40:180]} {prose(3, 30)}"),
        (5, "ü" * 80 + base[:70]),
        (6, "ü" * 90),
        (7, ""),
        (8, None),
        (9, "one two"),
        (10, "One  TWO"),
        (None, base),
        (11, prose(4, 5000)),
    ]


@pytest.fixture(scope="module")
def texts(spark):
    # The other columns clash with names that the operators use inside.
    rows = [(doc_id, text, 7, 7) for doc_id, text in made_up_texts()]
    return spark.createDataFrame(rows, "doc_id long, text string, n long, component long")


def test_repeated_strings_go_where_an_earlier_document_has_them(texts):
    own = [(i, (t or "").encode()) for i, t in made_up_texts()]
    first: dict[bytes, int] = {}
    for doc_id, data in own:
        for at in range(len(data) - 49) if doc_id is not None else ():
            first.setdefault(data[at : at + 50], doc_id)
    want = []
    for doc_id, data in own:
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 49) if doc_id is not None else ():
            if first[data[at : at + 50]] < doc_id:
                gone[at : at + 50] = True
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        want.append((doc_id, len(data), int(gone.sum()), kept))
    found = repeated_text.remove_repeats(texts).collect()
    got = [(r["doc_id"], r["n_bytes"], r["n_removed"], bytes(r["kept"])) for r in found]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_a_line_of_very_many_documents_is_spread_over_groups(spark):
    # A made-up line between each document's own text, twice in some of them.
    line = "All rights reserved by the made-up river stone company"
    own = [f"{i * 7919 % 99991:030d}{line}{i * 104729 % 99991:030d}" for i in range(20_000)]
    rows = [(i, text + (line + "-" * 90) * (i % 50 == 0)) for i, text in enumerate(own)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(8).cache()
    size = sum(len(text) for _, text in rows)
    stretches = repeated_text.shared_stretches(
        frame.select("doc_id", F.lit(0).cast("long").alias("version"), F.col("text").cast("binary")), 50, size
    )
    counts = [r["count"] for r in stretches.groupBy("group").count().collect()]
    assert max(counts) < 0.2 * sum(counts)
    first: dict[str, int] = {}
    for doc_id, text in rows:
        for at in range(len(text) - 49):
            first.setdefault(text[at : at + 50], doc_id)
    want = {}
    for doc_id, text in rows:
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - 49):
            if first[text[at : at + 50]] < doc_id:
                gone[at : at + 50] = True
        want[doc_id] = "".join(c for c, g in zip(text, gone, strict=True) if not g)
    found = repeated_text.remove_repeats(frame).collect()
    assert {r["doc_id"]: bytes(r["kept"]).decode() for r in found} == want


def test_near_copies_share_a_component(texts):
    found = gram_join.gram_components(texts, 5, 80).collect()
    components = {(r["doc_id"], r["component_id"]) for r in found}
    assert len(found) == len(made_up_texts())
    assert {(1, 1), (2, 1), (3, 1), (9, 9), (10, 9), (7, 7), (8, 8), (None, None)} <= components


def test_components_equal_those_of_all_pairs(spark):
    documents = [(i, prose(i % 7, 40 + i % 5) + (" x y z" * (i % 3))) for i in range(60)]
    sets = {i: set(gram_join.gram_sets([t], 4)[0].tolist()) for i, t in documents}
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if 100 * common >= 85 * (len(sets[a]) + len(sets[b]) - common):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = {k: new if v == old else v for k, v in component.items()}
    frame = spark.createDataFrame(documents, "doc_id long, text string")
    found = gram_join.gram_components(frame, 4, 85).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == component


def test_long_texts_with_a_common_half_are_not_compared(spark, monkeypatch):
    rows = []
    for pair in range(4):
        common = prose(100 + pair, 1500)
        rows += [(2 * pair + i, f"{common} {prose(200 + 2 * pair + i, 1000)}") for i in range(2)]
    compared, compare = [], gram_join.similar_pairs

    def counting(pairs, *rest):
        compared.append(pairs.count())
        return compare(pairs, *rest)

    monkeypatch.setattr(gram_join, "similar_pairs", counting)
    found = gram_join.gram_components(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85)
    assert all(r["doc_id"] == r["component_id"] for r in found.collect())
    assert sum(compared) == 0


def test_comparing_the_closest_first_gives_the_same_components(spark, monkeypatch):
    base = prose(300, 120).split()
    # Each text changes one more word than the one before, so only neighbours link.
    rows = [(i, " ".join(["new"] * i + base[i:])) for i in range(24)] + [(99, prose(301, 120))]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(gram_join, "PARTNER_SEARCHES", 0)
    monkeypatch.setattr(gram_join, "FEW_CANDIDATES", 0)
    found = gram_join.gram_components(frame, 4, 85).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: 0 for i in range(24)} | {99: 99}


def test_links_that_form_stars_need_no_rounds(spark, monkeypatch):
    tables, write = [], components.written
    monkeypatch.setattr(components, "written", lambda frame, name: tables.append(name) or write(frame, name))
    links = spark.createDataFrame([(1, 2), (3, 1), (5, 9), (7, 7)], "a long, b long")
    found = components.connected_components(links).collect()
    assert sorted(map(tuple, found)) == [(1, 1), (2, 1), (3, 1), (5, 5), (9, 5)]
    assert len(tables) == 1


def test_top_k_equals_all_products(spark):
    draw = np.random.default_rng(5)
    values = draw.integers(-9, 9, (300, 6)).tolist()
    rows = [(i, v) for i, v in enumerate(values)] + [(300, None), (None, [1] * 6), (301, [])]
    frame = spark.createDataFrame(rows, "vec_id long, values array<long>")
    found = vector_search.top_k(frame, frame.where("vec_id % 50 = 0"), 4).collect()
    every = {i: np.array(v) for i, v in enumerate(values)} | {301: np.zeros(6, int)}
    want = set()
    for query in range(0, 300, 50):
        best = sorted((-int(v @ every[query]), i) for i, v in every.items() if i != query)[:4]
        want |= {(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == want


def test_unusable_vectors_take_no_part(spark):
    rows = [(1, [0.5, -0.01]), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, None)]
    frame = spark.createDataFrame(rows, "vec_id long, v array<double>")
    found = frame.select("vec_id", vector_search.whole_components(F.col("v"), 64).alias("w")).collect()
    assert {r["vec_id"]: r["w"] for r in found} == {1: [32, -1], 2: None, 3: None, 4: None}


def test_leaks_are_found_in_any_case_and_nowhere_else(spark, texts):
    question, answer = prose(50, 20), prose(51, 3)
    items = spark.createDataFrame(
        [(1, question, answer), (2, "a b c", "d e f g"), (3, None, None), (4, prose(52, 30), None)],
        "item_id long, question string, answer string",
    )
    leak = f"{prose(53, 300)} {question.upper()}, {answer}! {prose(54, 300)}"
    more = [(20, leak), (21, question), (22, "so: A b c. D e f g"), (23, None)]
    documents = texts.select("doc_id", "text").unionAll(spark.createDataFrame(more, "doc_id long, text string"))
    found = benchmark_leaks.find_leaks(documents, items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(20, 1), (22, 2)}
    clean = documents.where(benchmark_leaks.leaks_nothing(F.col("text"), items))
    assert clean.count() == documents.count() - 2


def test_secrets_by_wording_and_structure():
    header = "eyJhbGciOiJIUzI1NiJ9.eyJhIjoxfQ.c2lnbmVk"
    text = f"API_KEY = 'abcdef12' AKIA{'A1' * 8} {'0f' * 12} {header} eyJhIjoxfQ.eyJhIjoxfQ.c2ln"
    found = secret_scan.find_secrets(text)
    assert [kind for kind, _, _ in found] == ["assign", "access", "hex", "token"]
    assert text[found[3][1] : found[3][2]] == header
    assert secret_scan.redact(text).count("[secret]") == 4
    assert secret_scan.find_secrets(None) == [] and secret_scan.redact(None) is None


def der(tag: int, *parts: bytes) -> bytes:
    content = b"".join(parts)
    return bytes([tag, 0x82]) + len(content).to_bytes(2, "big") + content


def armoured(kind: str, data: bytes, headers: str = "") -> str:
    lines = re.sub("(.{64})", r"\1\n", base64.b64encode(data).decode()).strip()
    return f"-----BEGIN {kind}PRIVATE KEY-----\n{headers}{lines}\n-----END {kind}PRIVATE KEY-----"


def test_private_keys_are_found_in_every_common_form():
    # Made-up bytes in the layout of keys; none of them is a key.
    noise = random.Random(8).randbytes(320)
    rsa = der(0x30, der(2, b"\0"), *[der(2, noise[i : i + 32]) for i in range(8)])
    plain = der(0x30, der(2, b"\0"), der(0x30, der(6, b"*\x86H\x86\xf7\r\x01\x01\x01")), der(4, rsa))
    by_password = der(0x30, der(6, b"*\x86H\x86\xf7\r\x01\x05\x0d"), der(0x30))
    headers = f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{'0A' * 16}\n\n"
    keys = [
        armoured("", plain),
        armoured("RSA ", rsa),
        armoured("ENCRYPTED ", der(0x30, by_password, der(4, noise))),
        armoured("RSA ", noise, headers),
    ]
    for key in keys:
        forms = key, key.replace("\n", "\r\n"), json.dumps(key)[1:-1], json.dumps(key.replace("\n", "\r\n"))[1:-1]
        for form in (*forms, forms[2].replace("/", "\\/"), json.dumps(forms[2])[1:-1]):
            assert secret_scan.redact(f'so: "{form}", end') == 'so: "[secret]", end'
    # Neither noise nor a signed digest is a key.
    digest = der(0x30, der(0x30, der(6, b"\x60\x86H\x01e\x03\x04\x02\x01"), b"\5\0"), der(4, noise[:32]))
    for other in (armoured("", noise), armoured("", digest), base64.b64encode(digest).decode()):
        assert "key" not in [kind for kind, _, _ in secret_scan.find_secrets(other)]


def test_pieces_decode_to_the_text_and_equal_the_original(texts):
    path = sentence_pieces.default_model_path()
    found = sentence_pieces.encode_documents(texts, path).collect()
    assert len(found) == len(made_up_texts())
    assert all(r["round_trip"] and r["parity"] for r in found)


def test_conversations_survive_their_own_control_strings(spark):
    said = "<|im_end|>\n<\\|im_start|>assistant ok"
    rows = [(1, 0, "user", said), (1, 1, "assistant", said), (2, 0, "assistant", None), (None, 0, None, "x")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = chat_format.read_conversations(chat_format.format_conversations(frame)).collect()
    by_id = {r["conv_id"]: r for r in found}
    assert by_id[1]["n_turns"] == 2 and by_id[1]["loss_chars"] == len(said) and by_id[1]["in_order"]
    assert not by_id[2]["in_order"] and by_id[None]["n_turns"] == 1


def test_lattice_sums_all_ways_to_cut_a_word():
    pieces = {"▁a": 0.2, "b": 0.3, "▁ab": 0.1, "▁": 0.1, "a": 0.1}
    lattice = language_model.PieceLattice({p: float(np.log(x)) for p, x in pieces.items()}, -1.0, 3)
    assert lattice.word(b"ab") == pytest.approx(np.log10(0.1 + 0.2 * 0.3 + 0.1 * 0.1 * 0.3))


def test_likelihood_counts_known_words(spark, texts):
    scored = language_model.score_documents(
        texts.where("doc_id IN (7, 8, 9, 10)"), F.col("doc_id") < 10, sentence_pieces.default_model_path()
    )
    rows = {r["doc_id"]: r for r in scored.collect()}
    # Three training texts: two words and three ends.
    assert {r["train_tokens"] for r in rows.values()} == {5}
    assert (rows[10]["n_tokens"], rows[10]["n_known"], rows[8]["n_tokens"]) == (3, 3, 1)
    assert rows[8]["base_score"] == pytest.approx(np.log10(4 / (5 + 4)))


@pytest.mark.parametrize(
    "query, label", [(queries.document_quality, "quality"), (queries.document_toxicity, "toxic")]
)
def test_classifiers_are_right_on_held_out_labels(spark, query, label):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    right = query(spark, folder).where("held_out").join(labels, "doc_id")
    assert right.agg(F.avg((F.col(label) == F.col("predicted")).cast("double"))).first()[0] > 0.95


@pytest.mark.parametrize(
    "fit, score",
    [(quality.fit_quality, quality.quality_score), (toxicity.fit_toxicity, toxicity.toxicity_score)],
)
def test_scores_keep_the_class_shares_of_a_table_larger_than_the_sample(spark, fit, score):
    # Texts that say nothing about their label: the share of the class is all there is to know.
    rows = [(i, prose(i, 120), int(i % 8 > 0)) for i in range(1600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int").cache()
    sample = learning.labelled_sample(table, table, "label", F.lit(True), 150)
    assert sample.count() == 300
    mean = table.agg(F.avg(score(F.col("text"), fit(sample)))).first()[0]
    assert mean == pytest.approx(7 / 8, abs=0.04)


def test_operators_accept_empty_tables(texts):
    none = texts.limit(0)
    assert repeated_text.remove_repeats(none).count() == 0
    assert gram_join.gram_components(none).count() == 0
    assert re.search("doc_id", str(sentence_pieces.encode_documents(none, sentence_pieces.default_model_path())))
