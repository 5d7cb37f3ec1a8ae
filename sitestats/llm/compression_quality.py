"""Score text quality by how well good and bad examples help to compress it.

One zstandard dictionary is built from good texts and one from bad texts.  A
text that compresses better with the good one is likely good.  The normalised
difference of the two sizes, beside the compressed share of the text (very low
when it repeats itself), becomes a probability by logistic calibration on
labelled texts that neither dictionary was built from.

A text is compressed in blocks, so the dictionaries matter as much at the end
of a long text as at its start.  Null and empty texts compress to
nothing either way and get the score that stands for.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitestats.llm.labelled import held_out, sample_texts

#: Most labelled texts of each class that a model is fitted on.
SAMPLE_PER_CLASS = 1_000
DICTIONARY_BYTES = 64_000
BLOCK_BYTES = 2_000
LEVEL = 3


def blocks(text: str) -> list[bytes]:
    data = text.encode()
    return [data[at:at + BLOCK_BYTES] for at in range(0, len(data), BLOCK_BYTES)]


@dataclass
class QualityModel:
    """Two dictionaries and the weights that turn compressed sizes into log-odds."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...] = (1.0, 0.0, 0.0)

    def __getstate__(self) -> dict:
        return {"good": self.good, "bad": self.bad, "weights": self.weights}

    @cached_property
    def compressors(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for content in (self.good, self.bad):
            dictionary = zstandard.ZstdCompressionDict(content)
            dictionary.precompute_compress(level=LEVEL)
            made.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary))
        return made

    def measure(self, text: str) -> tuple[float, float, float]:
        """What the good dictionary saves against the bad one, the compressed share (log), and one."""
        parts = blocks(text)
        good, bad = (sum(len(compressor.compress(part)) for part in parts) for compressor in self.compressors)
        plain = sum(map(len, parts))
        return (bad - good) / max(1, good + bad), math.log((min(good, bad) + 20) / (plain + 20)), 1.0

    def score(self, text: str) -> float:
        odds = sum(weight * value for weight, value in zip(self.weights, self.measure(text)))
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))


def build_dictionary(texts: list[str]) -> bytes:
    """A dictionary of what ``texts`` have in common; too few of them are used as they are."""
    samples = [block for text in texts for block in blocks(text)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:] or b" " * 8


def calibrate(values: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Weights of a logistic model by Newton's method, with a weak prior; the last value is constant.

    Without examples all weights are zero, which makes every chance one half.
    """
    if not len(labels):
        return (0.0,) * values.shape[1]
    spread = np.where(values.std(axis=0) > 0, values.std(axis=0), 1.0)
    design = values / spread
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (labels - chance) - 0.01 * weights
        curve = (design * (chance * (1 - chance))[:, None]).T @ design + 0.01 * np.eye(len(weights))
        weights += np.clip(np.linalg.solve(curve, slope), -3, 3)
    return tuple((weights / spread).tolist())


def fit_quality(examples: list[tuple[str, int]]) -> QualityModel:
    """Build dictionaries from half of the examples and calibrate on the other half."""
    texts = {value: [text for text, label in examples if label == value] for value in (0, 1)}
    model = QualityModel(*(build_dictionary(texts[value][::2]) for value in (1, 0)))
    rest = [(model.measure(text), value) for value in (0, 1) for text in texts[value][1::2]]
    if rest:
        values, labels = map(np.array, zip(*rest))
        model.weights = calibrate(values, labels)
    return model


def score_quality(docs: DataFrame, labels: DataFrame, least: float = 0.3,
                  per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (higher is better) and ``predicted`` of every document.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``quality``.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    model = fit_quality(sample_texts(docs, labels, "quality", per_class))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {id_type}, score double").select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= least).cast("int").alias("predicted"))
