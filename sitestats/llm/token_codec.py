"""Encode texts to byte-pair token ids and decode them back.

A long text is cut into overlapping chunks that tasks split into pieces at the
same time.  The split looks ahead but never back, so once two neighbours agree
on a boundary inside their overlap, they agree from there on: that boundary is
where they are stitched.  Texts with a neighbour pair that never agrees (one
unbroken run longer than the overlap) are encoded whole.  Shorter texts are a
single chunk and need no shuffle.

Null and empty texts have no ids and decode to no bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitestats.llm.byte_pairs import SPLIT_PATTERN, Remembered, map_texts, splitter

#: Characters of a chunk, and of the overlap on either side of a chunk border.
CHUNK = 65_536
OVERLAP = 1_024


@lru_cache(maxsize=2)
def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to id from a rank file."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


@lru_cache(maxsize=2)
def load_pieces(path: str) -> Remembered:
    """Ids of a piece as packed little-endian 32-bit numbers."""
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=load_ranks(path), special_tokens={})
    return Remembered(lambda piece: np.array(encoding.encode_ordinary(piece), "<u4").tobytes())


def _with_fields(df: DataFrame, *added: T.StructField, drop: str = "") -> T.StructType:
    return T.StructType([field for field in df.schema if field.name != drop] + list(added))


def _encode_column(df: DataFrame, ranks: str) -> DataFrame:
    """Replace the column ``text`` by ``ids``."""
    schema = _with_fields(df, T.StructField("ids", T.BinaryType()), drop="text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(ranks)
        yield from map_texts(
            batches, "text", lambda value: {"ids": b"".join(map(pieces.__getitem__, splitter.findall(value)))},
            pa.schema([("ids", pa.binary())]))

    return df.mapInArrow(run, schema)


def inner_boundaries(body: str) -> list[int]:
    """Ends of the pieces of a chunk where a text can be cut and still be split alike.

    The last piece is left out, as the chunk's end may have shortened it.  So are
    pieces of white space: how such a run is split depends on what follows it.
    """
    return [match.end() for match in splitter.finditer(body) if not match[0][-1].isspace()][:-1]


def _mark_borders(chunks: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """Add the piece boundaries near the chunk's start and end as positions in the text."""
    places = T.ArrayType(T.LongType())
    schema = _with_fields(chunks, T.StructField("head", places), T.StructField("tail", places))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads, tails = [], []
            for start, part, body in zip(*(batch.column(name).to_pylist() for name in ("start", "part", "text"))):
                ends = [start + end for end in inner_boundaries(body)]
                first, last = part * chunk, (part + 1) * chunk
                heads.append([end for end in ends if first <= end < first + overlap])
                tails.append([end for end in ends if last <= end < last + overlap])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(ends, pa.list_(pa.int64())) for ends in (heads, tails))],
                names=[*batch.schema.names, "head", "tail"])

    return chunks.mapInArrow(run, schema)


def _between(start: Column, end: Column) -> Column:
    """Part of the chunk ``text`` between two positions of the whole text."""
    return F.substring("text", (start - F.col("start") + 1).cast("int"), (end - start).cast("int"))


def stitched_pieces(long_texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """Cut long texts where neighbouring chunks agree; one row per part, in order of ``part``.

    Equal rows are cut once and counted in ``copies``.
    """
    key = ["doc_id", "digest", "copies", "length"]
    whole = long_texts.groupBy("doc_id", "text").agg(F.count("*").alias("copies")).withColumns({
        "digest": F.md5("text"), "length": F.length("text").cast("long")})
    chunks = whole.select(*key, "text", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((F.col("length") - 1) / chunk))).alias("part")).withColumn(
        "start", F.greatest(F.col("part") * chunk - overlap, F.lit(0)))
    chunks = chunks.withColumn("text", F.substring(
        F.col("text"), (F.col("start") + 1).cast("int"), (F.col("part") + 1) * chunk + overlap - F.col("start")))
    in_text = Window.partitionBy(*key).orderBy("part")
    is_last = (F.col("part") + 1) * chunk >= F.col("length")
    cuts = _mark_borders(chunks.repartition(*key, "part"), chunk, overlap).withColumns({
        "from": F.when(F.col("part") == 0, F.lit(0)).otherwise(
            F.array_min(F.array_intersect("head", F.lag("tail").over(in_text)))),
        "to": F.when(is_last, F.col("length")).otherwise(
            F.array_min(F.array_intersect("tail", F.lead("head").over(in_text))))})
    cuts = cuts.withColumn("agree", F.min(
        F.col("from").isNotNull() & F.col("to").isNotNull()).over(Window.partitionBy(*key)))
    stitched = cuts.where("agree").select(*key, "part", _between(F.col("from"), F.col("to")).alias("text"))
    core = _between(F.col("part") * chunk, F.least((F.col("part") + 1) * chunk, F.col("length")))
    unbroken = cuts.where("not agree").groupBy(*key).agg(
        F.array_sort(F.collect_list(F.struct("part", core.alias("text")))).alias("cores"))
    return stitched.unionByName(unbroken.select(
        *key, F.lit(0).cast("long").alias("part"), F.array_join("cores.text", "").alias("text")))


def encode(docs: DataFrame, ranks: str, doc_id: str = "doc_id", text: str = "text",
           chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit numbers) of every row."""
    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    is_long = F.coalesce(F.length("text") > chunk, F.lit(False))
    parts = _encode_column(stitched_pieces(named.where(is_long), chunk, overlap), ranks)
    in_order = F.array_sort(F.collect_list(F.struct("part", F.hex("ids").alias("ids"))))
    joined = parts.groupBy("doc_id", "digest", "copies").agg(in_order.alias("parts")).select(
        "doc_id", F.unhex(F.array_join("parts.ids", "")).alias("ids"),
        F.explode(F.expr("sequence(1, copies)"))).select("doc_id", "ids")
    return _encode_column(named.where(~is_long), ranks).unionByName(joined)


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """Add ``data``, the bytes that the column ``ids`` stands for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in load_ranks(ranks).items()}
        for batch in batches:
            data = [b"".join(map(tokens.__getitem__, np.frombuffer(ids.as_buffer(), "<u4").tolist()))
                    for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(data, pa.binary())], names=[*batch.schema.names, "data"])

    return encoded.mapInArrow(run, _with_fields(encoded, T.StructField("data", T.BinaryType())))
