"""The whole corpus pipeline, and what disguises and small changes hide.

All texts, insults, credentials and benchmark items here are made up for the tests.
"""

from __future__ import annotations

import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_corpus import prose
from tillroll.llm import queries, sentence_pieces, toxicity

SECRET = "password = hunter2hunter2"


def junk(seed: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("0123456789#%$*") for _ in range(draw.randrange(2, 9))) for _ in range(60))


def changed(text: str, place: int) -> str:
    words = text.split()
    return " ".join([*words[:place], "changed", *words[place + 1 :]])


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    good = [(i, prose(i, 120), 1) for i in range(200)]
    poor = [(i, junk(i), 0) for i in range(200, 400)]
    item = prose(9000, 40)
    planted = [
        (500, prose(3, 120), None),  # an exact copy
        (501, changed(prose(4, 120), 60), None),  # a near copy
        (502, f"{prose(8001, 80)} {item.upper()} {prose(8002, 80)}", None),
        (503, f"{prose(8003, 80)} {changed(item, 38)} {prose(8004, 80)}", None),  # near the item's end
        (504, f"{prose(8005, 100)} {SECRET} {prose(8006, 30)}", None),
        (505, junk(8007), None),
        (506, None, None),
    ]
    rows = [(i, text, "en", "made-up", len(text or "")) for i, text, _ in good + poor + planted]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    frame.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, label, 0) for i, _, label in good + poor]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_pipeline_drops_what_is_planted_and_keeps_the_rest(spark, tables):
    path = sentence_pieces.default_model_path()
    found = corpus_pipeline.run(spark, tables).withColumn("text", sentence_pieces.decode_ids(F.col("ids"), path))
    texts = {r["doc_id"]: r["text"] for r in found.collect()}
    assert set(texts) - {506} == {*range(200), 504}
    assert all(texts[i] == prose(i, 120) for i in range(200))
    assert "hunter2" not in texts[504] and texts[504].startswith(prose(8005, 100))


def test_benchmark_items_with_one_changed_word_are_found(spark, tables):
    assert {r["doc_id"] for r in queries.leaked_benchmark_items(spark, tables).collect()} == {502, 503}


def test_ids_of_whole_texts_equal_the_original_and_decode_again(spark):
    path = sentence_pieces.default_model_path()
    original = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ["", " a  b ", "naïve café\n\n東京 🙂", "▁x", prose(1, 3000), "\x00\x07 odd"]
    rows = list(enumerate(texts))
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = sentence_pieces.encode_documents(frame, path)
    found = found.withColumn("text", sentence_pieces.decode_ids(F.col("ids"), path)).collect()
    for row in found:
        text = texts[row["doc_id"]]
        assert row["ids"] == original.encode(text)
        assert (row["text"] == text) == row["round_trip"]
    assert sum(row["round_trip"] for row in found) >= 5
    none = frame.select(F.lit(None).cast("array<int>").alias("ids"))
    assert none.select(sentence_pieces.decode_ids(F.col("ids"), path)).distinct().collect() == [(None,)]


def test_workers_keep_no_words_after_encoding(spark):
    path = sentence_pieces.default_model_path()
    frame = spark.createDataFrame([(i, prose(i, 50)) for i in range(40)], "doc_id long, text string")
    assert sentence_pieces.encode_documents(frame, path).where("parity").count() == 40
    with open(path, "rb") as file:
        content = file.read()

    def kept(batches):
        for batch in batches:
            yield batch.assign(id=len(sentence_pieces._encoder(content).known))

    assert spark.range(0, 16, 1, 16).mapInPandas(kept, "id long").agg(F.max("id")).first()[0] == 0


def test_disguised_insults_count_and_harmless_phrases_do_not():
    model = toxicity.ToxicityModel({"trash": 3.0, "dolt": 3.0, "oaf ": 3.0})
    insults = ["trash cannot", "dölt", "do\u200blt", "d0lt", "you oaf", "DOLTS"]
    assert all(model.density(text) > 0 for text in insults)
    harmless = ["the trash can", "oafish", "loaf", "", None]
    assert [model.density(text) for text in harmless] == [0.0] * 5
    # The word after an exception still counts.
    assert model.density("trash can dolt") > 0


def test_harmless_phrases_are_learned(spark):
    rows = [(i, f"{prose(i, 30)} you bonehead {prose(i + 500, 5)}", 1, 1.0) for i in range(100)]
    rows += [(i, prose(i, 40), 0, 1.0) for i in range(100, 1500)]
    rows += [(i, f"{prose(i, 30)} bonehead shark", 0, 1.0) for i in range(1500, 1510)]
    model = toxicity.fit_toxicity(
        spark.createDataFrame(rows, "doc_id long, text string, label int, weight double"), min_lift=10.0
    )
    assert model.density("a bonehead shark swims") == 0 < model.density("a bonehead swims")
