"""How the filters of a text corpus act together, in every order.

Whether a text repeats an earlier one is the only condition that a document
cannot answer alone. A counting Bloom filter answers most of it: every text
raises two counters, the counters of all tasks are added up, and a text with a
counter that only it has raised is unique. Only the others, possible repeats,
are shuffled whole to find the smallest doc_id of each text. The conditions of
a document then become the set of filters it fails. Counts per set are all
that any order of the filters needs.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import bit_filter
from tillroll.llm.storage import written

# Counters per document: a unique text is taken for a possible repeat about
# once in 70 times.
COUNTERS_EACH = 16
# The filter travels to every task, so it ends at 128 MB. With more than 70
# million documents it lets more unique texts through to the shuffle.
MOST_COUNTERS = 2**30
# Stands for a missing doc_id, which comes after all others.
NO_ID = 2**63 - 1


def word_conditions(text: Column) -> dict[str, Column]:
    """Common failures of web text: A, under 200 words; B, fewer than half of
    the words distinct; C, over 2% capitals; D, a sign seldom found in prose."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def _counters(number: int) -> list[Column]:
    return [
        F.pmod(F.col("hash"), F.lit(number)),
        F.pmod(F.xxhash64("hash"), F.lit(number)),
    ]


def _raised_again(marks: DataFrame, number: int):
    """A condition on two counters: both were raised more than once."""
    raised = marks.select(F.explode(F.array(*_counters(number))).alias("place"))
    twice = raised.groupBy("place").count().where("count > 1")
    bits = np.frombuffer(bit_filter(twice, number), np.uint8)

    @F.pandas_udf("boolean")
    def both(first: pd.Series, second: pd.Series) -> pd.Series:
        hit = np.ones(len(first), np.uint8)
        for place in (first.to_numpy(), second.to_numpy()):
            hit &= bits[place >> 3] >> (place & 7).astype(np.uint8)
        return pd.Series((hit & 1).astype(bool))

    return both(*_counters(number))


def failed_filters(
    documents: DataFrame, conditions: Mapping[str, Column], repeat: str, keep: Mapping[str, Column]
) -> DataFrame:
    """Each document as (doc_id, *keep, fails): the letters of the filters it fails.

    ``conditions`` maps letters to conditions on the column ``text``, in which
    a null text is empty. ``repeat`` is the letter of one more filter, failed
    by every text that a document with a smaller doc_id has too. Rows without
    a doc_id come after all others and don't fail it because of each other;
    nor do repeated rows of one document. ``keep`` names further columns.
    """
    text = F.coalesce("text", F.lit(""))
    named = F.concat(*[F.when(fails, letter).otherwise("") for letter, fails in conditions.items()])
    whole = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"),
                             *[column.alias(name) for name, column in keep.items()])
    marks = written(
        whole.select("doc_id", *keep, F.xxhash64("text").alias("hash"), named.alias("fails")),
        "filter-marks",
    )
    number = min(MOST_COUNTERS, 2 ** math.ceil(math.log2(COUNTERS_EACH * marks.count() + 2**15)))
    possible = _raised_again(marks, number)

    ordered = F.coalesce("doc_id", F.lit(NO_ID))
    texts = whole.select("doc_id", "text", F.xxhash64("text").alias("hash")).where(possible)
    first = texts.groupBy("text").agg(F.min(ordered).alias("first_id"))
    first = first.select("first_id", F.xxhash64("text").alias("first_hash"))

    tested = marks.withColumn("possible", possible)
    alone = tested.where("NOT possible").select("doc_id", *keep, "fails")
    again = F.when(F.col("first_id").isNull(), repeat).otherwise("")
    shared = tested.where("possible").join(
        first, (ordered == F.col("first_id")) & (F.col("hash") == F.col("first_hash")), "left"
    )
    return alone.unionAll(
        shared.select("doc_id", *keep, F.concat("fails", again).alias("fails"))
    )


def audit_filters(
    documents: DataFrame, labels: DataFrame, conditions: Mapping[str, Column] | None = None,
    repeat: str = "E",
) -> DataFrame:
    """What every filter removes in every order, per source of ``documents``.

    One row per ``part`` (the source; null: empty), ``filter_order`` and
    ``step``, zeros included, with counts of documents: ``kept`` after the
    step, ``removed`` by it, ``redundant`` (fail its filter, already removed),
    ``unique_fails`` (fail its filter only), ``good_lost`` and ``toxic_lost``
    (removed by it, labelled so), and ``shapley``: what the filter removes,
    summed over all orders.

    See ``failed_filters`` for null and repeated rows; each row counts. A
    document labelled more than once has the highest label. Very long texts
    are read whole. Without documents there are no parts and so no rows.
    Columns other than doc_id, text and source don't matter.
    """
    conditions = conditions or word_conditions(F.col("text"))
    letters = [*conditions, repeat]
    failed = failed_filters(
        documents, conditions, repeat, {"part": F.coalesce(F.col("source").cast("string"), F.lit(""))}
    )
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.coalesce(F.max("quality") == 1, F.lit(False)).alias("good"),
        F.coalesce(F.max("toxic") == 1, F.lit(False)).alias("toxic"),
    )
    cells = (
        failed.join(known, "doc_id", "left")
        .groupBy("part", "fails")
        .agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    )
    # At most two to the power of the filters per part.
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("cells"))
    orders = ",".join("".join(order) for order in permutations(letters))
    steps = (
        parts.withColumn("filter_order", F.explode(F.split(F.lit(orders), ",")))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))))
        .withColumn("own", F.expr("substring(filter_order, step, 1)"))
        .withColumn("earlier", F.expr("left(filter_order, step - 1)"))
    )

    def total(condition: str, value: str = "c.n") -> Column:
        return F.expr(f"aggregate(filter(cells, c -> {condition}), 0L, (s, c) -> s + {value})")

    fails, reached = "contains(c.fails, own)", "translate(c.fails, earlier, '') = c.fails"
    share = f"c.n * ({math.factorial(len(letters))} div length(c.fails))"
    return steps.select(
        "part",
        "filter_order",
        "step",
        total(f"{reached} AND NOT {fails}").alias("kept"),
        total(f"{reached} AND {fails}").alias("removed"),
        total(f"NOT {reached} AND {fails}").alias("redundant"),
        total("c.fails = own").alias("unique_fails"),
        total(f"{reached} AND {fails}", "c.good").alias("good_lost"),
        total(f"{reached} AND {fails}", "c.toxic").alias("toxic_lost"),
        total(fails, share).alias("shapley"),
    )
