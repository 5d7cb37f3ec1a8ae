"""Find toxic text with a small recurrent network over words and characters.

Every word is the sum of its own vector, if it is in the vocabulary, and the
mean vector of its character groups, so unseen spellings are read as well.  A
gated recurrent network reads a window of words in both directions, attention
pools its states, and the result is the window's log-odds.  All overlapping
windows of a text are scored; the highest one, calibrated on whole documents,
gives the text's score.

Null and empty texts are one window without words and score low.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitestats.llm.compression_quality import calibrate
from sitestats.llm.labelled import held_out, sample_texts
from sitestats.llm.recurrent import WindowNetwork, cut_windows, read_words
from sitestats.llm.shingles import text_blocks

#: Most labelled texts of each class, and most windows of each, that a model is fitted on.
SAMPLE_PER_CLASS = 1_000
WINDOWS_PER_CLASS = 20_000
#: One in so many sampled texts calibrates the score instead of training the network.
CALIBRATION_SHARE = 4


def fit_toxicity(examples: list[tuple[str, int]], per_class: int = WINDOWS_PER_CLASS,
                 seed: int = 7) -> tuple[WindowNetwork, tuple[float, ...]]:
    """Train the network on windows, then calibrate the highest window on other documents.

    In the first pass a toxic text marks all its windows as toxic.  The second
    pass keeps the windows the network itself finds toxic and each toxic text's
    highest one, beside as many clean ones, half of them those it errs on most.
    """
    rng = np.random.default_rng(seed)
    labels = np.array([label for _, label in examples], float)
    fitted = np.ones(len(examples), bool)
    for value in (0, 1):
        fitted[np.flatnonzero(labels == value)[::CALIBRATION_SHARE]] = False
    words, counts = read_words(*_joined([text for text, _ in examples]))
    windows, owner = cut_windows(counts)
    network = WindowNetwork.for_words(words, rng)
    marks = labels[owner]
    toxic, clean = (fitted[owner] & (marks == value) for value in (1, 0))

    def highest() -> tuple[np.ndarray, np.ndarray]:
        odds = network.score(words, windows)
        return odds, highest_of(odds, owner, len(examples))

    if toxic.any() and clean.any():
        order = rng.permutation(len(windows))
        network.train(words, windows, marks, np.concatenate(
            [order[toxic[order]][:per_class], order[clean[order]][:per_class]]), rng)
        odds, top = highest()
        found = np.flatnonzero(toxic & ((odds > 1) | (odds >= top[owner])))[:per_class]
        hardest = np.argsort(-odds, kind="stable")
        network.train(words, windows, marks, np.concatenate(
            [found, hardest[clean[hardest]][:len(found)], order[clean[order]][:len(found)]]), rng)
    top = highest()[1]
    return network, calibrate(np.stack([top, np.ones_like(top)], axis=1)[~fitted], labels[~fitted])


def highest_of(odds: np.ndarray, owner: np.ndarray, n_texts: int) -> np.ndarray:
    """The highest window of each text."""
    top = np.full(n_texts, -np.inf)
    np.maximum.at(top, owner, odds)
    return top


def _joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    encoded = [text.encode() for text in texts]
    return np.frombuffer(b"".join(encoded), np.uint8), np.cumsum([0, *map(len, encoded)])


def score_toxicity(docs: DataFrame, labels: DataFrame, least: float = 0.5,
                   per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (higher is more toxic) and ``predicted`` of every document.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``toxic``.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    network, (slope, offset) = fit_toxicity(sample_texts(docs, labels, "toxic", per_class))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, ends in text_blocks(batch.column("text").fill_null("")):
                words, counts = read_words(data, ends)
                windows, owner = cut_windows(counts)
                top = highest_of(network.score(words, windows), owner, last - first)
                odds = np.clip(slope * top + offset, -500, 500)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first), pa.array(1 / (1 + np.exp(-odds)))],
                    names=["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {id_type}, score double").select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= least).cast("int").alias("predicted"))
