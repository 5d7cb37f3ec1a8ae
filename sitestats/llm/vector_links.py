"""Link near-equal embedding vectors through spherical-cap filters.

A filter is a direction made of one random code word per block of coordinates;
it holds every vector whose product with it exceeds a threshold.  The product
structure lets a vector list all its filters without trying each one.  Near-equal
vectors share filters, so only vectors of one filter are compared, by their
exact cosine in double precision.  A pair that shares several filters counts in
the smallest one.

The number of filters follows the number of vectors, which keeps both the
filters per vector and the unrelated vectors per filter about constant.  Large
groups under one filter are cut into blocks that different tasks compare.
Equal vectors are compared once and counted as often as they occur.

Vectors that are null, zero, or hold null or non-finite numbers link with
nothing.  Vectors of different length are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from sitestats.llm.components import components
from sitestats.llm.storage import stored

CODE_BLOCKS = 2
#: Independent sets of filters, and the filters that hold a vector, on average over all directions.
TURNS = 16
CAPS = 32
#: Unrelated vectors under a filter, on average.
CAP_LOAD = 16
#: Most vectors that one comparison takes from a filter on either side.
BLOCK = 1_000


def cap_height(dimension: int, share: float) -> float:
    """Cosine that a ``share`` of all directions exceeds against any fixed one."""
    cosine = (np.arange(200_000) + 0.5) / 100_000 - 1
    density = (1 - cosine ** 2) ** ((dimension - 3) / 2)
    above = np.cumsum(density[::-1]) / density.sum()
    return float(cosine[::-1][np.searchsorted(above, share)])


class CapFilters:
    """Structured random directions; a vector's caps are all those it exceeds the threshold of."""

    def __init__(self, dimension: int, words: int) -> None:
        rng = np.random.default_rng([dimension, words])
        self.words = words
        self.parts = np.array_split(np.arange(dimension), min(CODE_BLOCKS, dimension))
        # Directions have length sqrt(dimension).
        share = min(0.5, CAPS / (TURNS * words ** len(self.parts)))
        self.threshold = cap_height(dimension, share) * np.sqrt(dimension)
        self.turns = []
        for _ in range(TURNS):
            turn = np.linalg.qr(rng.standard_normal((dimension, dimension)))[0]
            codes = []
            for part in self.parts:
                code = rng.standard_normal((words, len(part)))
                codes.append((code * np.sqrt(len(part)) / np.linalg.norm(code, axis=1, keepdims=True)).T)
            self.turns.append((turn, codes))

    def holding(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Sorted numbers of all filters that hold each unit vector.

        Words are chosen block by block.  A choice is given up once even the
        best words of the remaining blocks can't lift it over the threshold.
        """
        owners, numbers = [], []
        for offset, (turn, codes) in enumerate(self.turns):
            turned = vectors @ turn
            scores = [turned[:, part] @ code for part, code in zip(self.parts, codes)]
            rest = sum(score.max(axis=1) for score in scores)
            owner = np.arange(len(vectors))
            total, number = np.zeros(len(vectors)), np.full(len(vectors), offset, np.int64)
            for score in scores:
                rest = rest - score.max(axis=1)
                sums = total[:, None] + score[owner]
                chosen, word = np.nonzero(sums + rest[owner, None] > self.threshold)
                total, number, owner = sums[chosen, word], number[chosen] * self.words + word, owner[chosen]
            owners.append(owner)
            numbers.append(number)
        owner, number = np.concatenate(owners), np.concatenate(numbers)
        order = np.lexsort((number, owner))
        return np.split(number[order], np.searchsorted(owner[order], np.arange(1, len(vectors))))


@lru_cache(maxsize=8)
def load_filters(dimension: int, words: int) -> CapFilters:
    """Filters are random but fixed, so every task makes the same ones."""
    return CapFilters(dimension, words)


def _with_caps(vectors: DataFrame, words: int) -> DataFrame:
    """The vectors with all their ``caps``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                rows = part.column("vector").to_pylist()
                sizes = np.array(list(map(len, rows)))
                caps: list[np.ndarray] = [np.zeros(0, np.int64)] * len(rows)
                for size in np.unique(sizes):
                    at = np.flatnonzero(sizes == size)
                    unit = unit_vectors([rows[i] for i in at])
                    for i, found in zip(at, load_filters(int(size), words).holding(unit)):
                        caps[i] = found
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(caps, pa.list_(pa.int64()))], names=[*part.schema.names, "caps"])

    return vectors.mapInArrow(run, StructType([*vectors.schema, StructField("caps", ArrayType(LongType()))]))


def unit_vectors(rows: list[list[float]] | np.ndarray) -> np.ndarray:
    """Rows scaled to length one, without overflow for very large or small numbers."""
    values = np.array(rows, float)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def groups(batches: Iterator[pa.RecordBatch], key: list[str]) -> Iterator[pa.Table]:
    """Consecutive rows with equal keys, across batch borders."""
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        columns = [batch.column(name).to_numpy(zero_copy_only=False) for name in key]
        change = np.zeros(len(batch), bool)
        for column in columns:
            change[1:] |= column[1:] != column[:-1]
        starts = [0, *np.flatnonzero(change).tolist(), len(batch)]
        for begin, end in zip(starts[:-1], starts[1:]):
            if begin == end:
                continue
            found = tuple(column[begin] for column in columns)
            if held and found != current:
                yield pa.Table.from_batches(held)
                held = []
            current = found
            held.append(batch.slice(begin, end - begin))
    if held:
        yield pa.Table.from_batches(held)


def _compare(table: pa.Table, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes, number of vectors newly linked to each, and a linked code that stands for its group."""
    code, weight, side = (table.column(name).to_numpy() for name in ("code", "weight", "block"))
    # All vectors of a group have the same length.
    unit = unit_vectors(table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(table), -1))
    linked = unit @ unit.T >= least
    np.fill_diagonal(linked, False)
    if table.column("low")[0] != table.column("high")[0]:
        linked &= side[:, None] != side[None, :]
    busy = np.flatnonzero(linked.any(axis=1))
    if not len(busy):
        return code[busy], weight[busy], code[busy]
    code, weight, linked = code[busy], weight[busy], linked[np.ix_(busy, busy)]
    lists = table.column("earlier").take(pa.array(busy)).combine_chunks()
    owner = np.repeat(np.arange(len(busy)), lists.value_lengths().to_numpy())
    earlier, place = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    held = np.zeros((len(busy), len(earlier)), np.float32)
    held[owner, place] = 1
    new = linked & (held @ held.T == 0)
    label = code.copy()
    while True:
        lower = np.minimum(label, np.where(linked, label[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (lower == label).all():
            return code, new @ weight, label
        label = lower


def link_vectors(table: DataFrame, least: float = 0.95, vec_id: str = "vec_id",
                 embedding: str = "embedding") -> DataFrame:
    """``id``, ``n_links`` and ``component_id`` (smallest linked id) of every row."""
    # Single-precision numbers travel as they are and are compared in double precision.
    kind = "array<float>" if dict(table.dtypes)[embedding] == "array<float>" else "array<double>"
    rows = table.select(F.col(vec_id).alias("id"), F.col(embedding).cast(kind).alias("vector"))
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))) & F.exists(
        "vector", lambda x: x != 0)
    rows = rows.select("id", F.when(usable, F.col("vector")).alias("vector")).withColumn(
        "code", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    vectors = stored(rows.where("code is not null").groupBy("code").agg(
        F.count("*").alias("weight"), F.first("vector").alias("vector")), "vectors")

    n_filters = vectors.count() * CAPS / CAP_LOAD
    words = max(4, int(np.ceil((n_filters / TURNS) ** (1 / CODE_BLOCKS))))
    # A vector under a filter brings along its earlier filters, in which its pairs may have been counted.
    caps = stored(_with_caps(vectors, words), "caps").select(
        "*", F.size("vector").alias("length"), F.posexplode("caps").alias("place", "cap")).withColumn(
        "earlier", F.slice("caps", F.lit(1), F.col("place"))).drop("caps", "place")
    loads = caps.groupBy("length", "cap").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.count("*").alias("load"))
    blocked = caps.join(loads.where("load > 1").drop("load"), ["length", "cap"]).withColumn(
        "block", F.pmod(F.xxhash64("code"), F.col("blocks")))
    paired = blocked.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "length", "cap", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "block", "code", "weight", "vector", "earlier")
    key = ["length", "cap", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, key):
            if len(group) > 1:
                code, links, label = _compare(group, least)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(code), pa.array(links.astype(np.int64)), pa.array(label)], names=["code", "links", "label"])

    found = stored(paired.repartition(*key).sortWithinPartitions(*key).mapInArrow(
        run, "code long, links long, label long"), "found")
    links = found.groupBy("code").agg(F.sum("links").alias("links"))
    labels = components(found.where("code <> label").select(F.col("code").alias("a"), F.col("label").alias("b")))
    grouped = rows.join(vectors.select("code", "weight"), "code", "left").join(links, "code", "left").join(
        labels.withColumnRenamed("node", "code"), "code", "left").withColumn(
        "component", F.coalesce("component", "code"))
    smallest = grouped.where("component is not null").groupBy("component").agg(F.min("id").alias("component_id"))
    return grouped.join(smallest, "component", "left").select(
        "id", (F.coalesce(F.col("weight") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))
