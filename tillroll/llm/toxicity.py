"""Toxicity from a weighted lexicon, found in one pass over disguised text.

Texts are folded first (look-alike letters, accents, invisible characters,
digits and signs standing for letters), so ``1d10t`` reads as written. An
Aho-Corasick automaton then finds every lexicon entry at the start of a word;
the longest entry counts. The summed weights are set against the text's length,
hits inside an exception phrase do not count, and a logistic curve gives the
probability.

Whole texts are scored, however long. Null counts as the empty text, repeated
rows get the same score, and no column but the text is read.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.learning import fit_logistic, probability

# Characters read as the Latin letter they resemble: Cyrillic and Greek
# letters, then digits and signs used in place of letters.
LOOKALIKES = str.maketrans(
    "асеіјорѕухкмтвнαειοκνρτυ" + "0134579@$!",
    "aceijopsyxkmtbhaeiokvptu" + "oieastgasi",
)
NOT_LETTERS = re.compile(r"[\W\d_]+")
# Accents, once apart from their letters, and characters that show nothing.
UNSEEN = re.compile("[\u0300-\u036f\u00ad\u200b-\u200f\u2060-\u2064\ufe00-\ufe0f\ufeff]+")

# Harmless phrases around words that are insults elsewhere; others are learned.
EXCEPTIONS = (
    "class clown",
    "clown fish",
    "pond scum",
    "trash bag",
    "trash bin",
    "trash can",
)

# Lengths of the word beginnings that can be entries; shorter words count whole.
SHORTEST_ENTRY, LONGEST_ENTRY = 4, 12


def folded(text: str | None) -> str:
    """Lower-case words of the text as they read, each with a space on both sides.

    Two words thus have two spaces between them, and a match that ends with
    its word leaves the next word whole.
    """
    seen = UNSEEN.sub("", unicodedata.normalize("NFKD", text or "").lower())
    plain = NOT_LETTERS.sub("  ", seen.translate(LOOKALIKES)).strip()
    return f" {plain} " if plain else ""


def entries_of(word: str) -> list[str]:
    """What a lexicon entry for the word can be: a beginning or, with a space, all of it."""
    if len(word) < SHORTEST_ENTRY:
        return [f"{word} "]
    return [word[:n] for n in range(SHORTEST_ENTRY, min(len(word), LONGEST_ENTRY) + 1)]


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    intercept: float = 0.0
    slope: float = 0.0
    _machine: list = field(default_factory=list, compare=False, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_machine": []}

    def machine(self) -> ahocorasick.Automaton:
        """The automaton, built once per process."""
        if not self._machine:
            found = ahocorasick.Automaton()
            for entry, weight in self.lexicon.items():
                found.add_word(f" {entry}", weight)
            for phrase in self.exceptions:
                found.add_word(folded(phrase), 0.0)
            found.make_automaton()
            self._machine.append(found)
        return self._machine[0]

    def density(self, text: str | None) -> float:
        """Log of the lexicon weight per hundred words."""
        if not self.lexicon:
            return 0.0
        words = folded(text)
        # The longest match wins, so an exception phrase hides its words.
        weight = sum(w for _, w in self.machine().iter_long(words))
        return float(np.log1p(100 * weight / (words.count(" ") / 2 + 21)))

    def phrases(self, text: str | None) -> list[str]:
        """Distinct pairs of neighbouring words of which one is in the lexicon."""
        words = folded(text).split()
        listed = {word for word in set(words) if any(e in self.lexicon for e in entries_of(word))}
        pairs = zip(words, words[1:], strict=False)
        return sorted({f"{a} {b}" for a, b in pairs if a in listed or b in listed})


def word_starts(text: str | None) -> list[str]:
    """Distinct entries that the text's words can be."""
    return sorted({entry for word in set(folded(text).split()) for entry in entries_of(word)})


def fit_toxicity(
    sample: DataFrame, min_documents: int = 8, min_lift: float = 20.0, max_entries: int = 5000
) -> ToxicityModel:
    """Learn the lexicon, its weights and the calibration from labelled text.

    ``sample`` has text, label (1 toxic) and weight, as
    ``learning.labelled_sample`` gives them. An entry is a word beginning in
    at least ``min_documents`` toxic texts and ``min_lift`` times likelier
    there than in clean ones; its weight is the log of that ratio. The
    ``max_entries`` best supported entries are kept. Two words around an entry
    that at least ``min_documents`` clean texts have, and no toxic one, are
    a further exception, again up to ``max_entries``.
    """

    @F.pandas_udf("array<string>")
    def starts(texts: pd.Series) -> pd.Series:
        return texts.map(word_starts)

    totals = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel({}, intercept=float(np.log((toxic + 0.5) / (clean + 0.5))))
    lift = ((F.col("toxic") + 0.5) / (toxic + 1)) / ((F.col("clean") + 0.5) / (clean + 1))
    entries = (
        sample.select("label", F.explode(starts("text")).alias("entry"))
        .groupBy("entry")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
        .where((F.col("toxic") >= min_documents) & (lift >= min_lift))
        .select("entry", "toxic", F.log(lift).alias("weight"))
        .orderBy(F.desc("toxic"), "entry")
        .limit(max_entries)
        .collect()
    )
    model = ToxicityModel({r["entry"]: r["weight"] for r in entries})

    @F.pandas_udf("array<string>")
    def phrases(texts: pd.Series) -> pd.Series:
        return texts.map(model.phrases)

    harmless = (
        sample.select("label", F.explode(phrases("text")).alias("phrase"))
        .groupBy("phrase")
        .agg(F.max("label").alias("toxic"), F.count("*").alias("clean"))
        .where((F.col("toxic") == 0) & (F.col("clean") >= min_documents))
        .orderBy(F.desc("clean"), "phrase")
        .limit(max_entries)
        .collect()
    )
    model = ToxicityModel(model.lexicon, (*EXCEPTIONS, *(r["phrase"] for r in harmless)))

    @F.pandas_udf("double")
    def density(texts: pd.Series) -> pd.Series:
        return texts.map(model.density).astype(float)

    found = sample.select(density("text").alias("x"), "label", "weight").collect()
    curve = fit_logistic(
        *(np.array([r[name] for r in found], dtype=float) for name in ("x", "label", "weight"))
    )
    return ToxicityModel(model.lexicon, model.exceptions, *curve)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability that ``text`` is toxic; null counts as the empty text."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            x = np.array([model.density(text) for text in batch], dtype=float)
            yield pd.Series(probability(model.intercept, model.slope, x))

    return score(text)
