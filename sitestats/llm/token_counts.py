"""Count byte-pair tokens without producing them.

The bytes of a piece form a linked list, and a heap holds its adjacent pairs by
merge rank.  Popping the lowest pair that still stands merges it.  A piece of n
bytes after m merges has n - m tokens, so no token is ever built.  Special
tokens written out in a text count as one each, as the tokenizer's own library
treats them.

Null and empty texts have no bytes and no tokens.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitestats.llm.byte_pairs import Remembered, map_texts, splitter

#: Symbol pair to its merge rank and the symbol it becomes.
Merges = dict[tuple[int, int], tuple[int, int]]


def count_merges(symbols: list[int], merges: Merges) -> int:
    """Number of merges byte-pair encoding makes in one piece."""
    n = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap: list[tuple[int, int, int, int]] = []

    def offer(left: int, right: int) -> None:
        found = merges.get((symbols[left], symbols[right]))
        if found:
            heapq.heappush(heap, (found[0], left, symbols[left], symbols[right]))

    for left in range(n - 1):
        offer(left, left + 1)
    merged = 0
    while heap:
        _, left, first, second = heapq.heappop(heap)
        right = after[left]
        if symbols[left] != first or right >= n or symbols[right] != second:
            continue  # one side has merged since
        symbols[left], symbols[right] = merges[first, second][1], -1
        merged += 1
        after[left] = following = after[right]
        if following < n:
            before[following] = left
            offer(left, following)
        if before[left] >= 0:
            offer(before[left], left)
    return merged


def byte_letters() -> list[str]:
    """The printable letter by which byte-level vocabularies write each byte."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [byte for byte in range(256) if byte not in shown]
    return [chr(byte) if byte in shown else chr(256 + hidden.index(byte)) for byte in range(256)]


@lru_cache(maxsize=2)
def load_counter(vocabulary: str) -> Callable[[str], int]:
    """A function that counts the tokens of a text under a byte-level BPE file."""
    with open(vocabulary, encoding="utf-8") as file:
        content = json.load(file)
    ids = content["model"]["vocab"]
    of_byte = [ids[letter] for letter in byte_letters()]
    merges: Merges = {}
    for rank, pair in enumerate(content["model"]["merges"]):
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        merges[ids[left], ids[right]] = rank, ids[left + right]
    special = [token["content"] for token in content.get("added_tokens", []) if token["special"]]
    special_pattern = regex.compile("|".join(map(regex.escape, special))) if special else None

    def tokens_of(piece: str) -> int:
        symbols = [of_byte[byte] for byte in piece.encode()]
        return len(symbols) - count_merges(symbols, merges)

    remembered = Remembered(tokens_of)

    def count(text: str) -> int:
        parts = special_pattern.split(text) if special_pattern else [text]
        return len(parts) - 1 + sum(
            sum(map(remembered.__getitem__, splitter.findall(part))) for part in parts)

    return count


def count_tokens(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` (as UTF-8) and ``n_tokens`` of every row."""
    added = pa.schema([("n_bytes", pa.int64()), ("n_tokens", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = load_counter(vocabulary)
        yield from map_texts(
            batches, "text", lambda value: {"n_bytes": len(value.encode()), "n_tokens": count(value)}, added)

    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    return named.mapInArrow(run, T.StructType([
        named.schema["doc_id"], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())]))
