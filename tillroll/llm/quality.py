"""Text quality from compression: which dictionary shrinks a text more?

One zstandard dictionary is trained on good text and one on bad. A text is
compressed with each; the difference of the two sizes over their sum says
which kind it resembles, and a logistic curve turns that into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.learning import fit_logistic, probability

DICTIONARY_BYTES = 64 << 10
LEVEL = 3
# Texts are compressed in blocks: a long text would otherwise be compressed
# by its own earlier lines, and both dictionaries would look alike.
BLOCK_BYTES = 512


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    intercept: float = 0.0
    slope: float = 0.0

    def differences(self, texts: list[str | None]) -> np.ndarray:
        """(size with the bad dictionary - size with the good one) / their sum."""
        packers = []
        for content in (self.good, self.bad):
            dictionary = zstandard.ZstdCompressionDict(content)
            dictionary.precompute_compress(level=LEVEL)
            packers.append(
                zstandard.ZstdCompressor(
                    dict_data=dictionary, write_content_size=False, write_dict_id=False
                )
            )
        result = np.zeros(len(texts))
        for row, text in enumerate(texts):
            data = (text or "").encode("utf-8", "replace")
            sizes = [0, 0]
            for start in range(0, len(data), BLOCK_BYTES):
                block = data[start : start + BLOCK_BYTES]
                sizes[0] += len(packers[0].compress(block))
                sizes[1] += len(packers[1].compress(block))
            if data:
                result[row] = (sizes[1] - sizes[0]) / (sizes[1] + sizes[0])
        return result


def fit_quality(sample: DataFrame) -> QualityModel:
    """Learn both dictionaries and the calibration from a bounded sample.

    ``sample`` has doc_id, text, label (1 good, 0 bad) and weight and must fit
    the driver, as ``learning.labelled_sample`` guarantees. Two thirds of each class
    build the dictionaries, the rest calibrates. Where a class has too little
    text for a dictionary, every score is the weighted share of good rows.
    """
    rows = sample.orderBy(F.xxhash64("doc_id", F.lit("split")), "doc_id").collect()
    texts = {k: [r["text"] for r in rows if r["label"] == k] for k in (0, 1)}
    weights = {r["label"]: r["weight"] for r in rows}
    content = {}
    for value, own in texts.items():
        blocks = []
        for text in own[: -(-2 * len(own) // 3)]:
            data = text.encode("utf-8", "replace")
            blocks += [data[i : i + 2000] for i in range(0, len(data), 2000)]
        try:
            content[value] = zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
        except (zstandard.ZstdError, ValueError):
            content[value] = b""
    model = QualityModel(content[1], content[0])
    rest = [(t, k) for k, own in texts.items() for t in own[-(-2 * len(own) // 3) :]]
    y = np.array([k for _, k in rest], dtype=float)
    if not (content[0] and content[1]):
        good, bad = (weights.get(k, 0.0) * len(texts[k]) for k in (1, 0))
        share = (good + 1) / (good + bad + 2)
        return QualityModel(b"", b"", float(np.log(share / (1 - share))), 0.0)
    weight = np.array([weights[k] for _, k in rest], dtype=float)
    curve = fit_logistic(model.differences([t for t, _ in rest]), y, weight)
    return QualityModel(model.good, model.bad, *curve)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability that ``text`` is good; null counts as the empty text."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            x = model.differences(batch.tolist()) if model.slope else np.zeros(len(batch))
            yield pd.Series(probability(model.intercept, model.slope, x))

    return score(text)
