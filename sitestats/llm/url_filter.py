"""Allow and block URLs by host and path rules held in Bloom filter cascades.

A rule is a host followed by a path prefix, such as ``example.com/en/``.  It
fits that host and its subdomains where the path starts with the prefix; the
longest fitting rule decides.  Every URL yields the keys that could be rules:
each parent of its host with each path prefix of a listed length.

A cascade answers exactly whether a key is listed.  Its first Bloom filter
holds the listed keys; the next one holds the unlisted keys of the corpus that
the first lets through, the next the listed keys that the second lets through,
and so on until none is left.  Rows are judged without a join.  The first filter
grows with the rule list.  The later ones hold false positives, about one in 60
of the filter before, so the second grows slowly with the corpus's keys.

A null URL, or one without ``://``, has an empty host and path and fits no rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitestats.llm.storage import stored

BITS_PER_KEY = 12
HASHES = 6
#: Bits kept in one byte, so that each byte is also one ASCII character.
BYTE_BITS = 7


@dataclass(frozen=True)
class BloomFilter:
    """A packed Bloom filter that tests keys inside a Spark expression."""

    n_bits: int
    packed: bytes
    seed: int

    def has(self, key: Column) -> Column:
        held = F.lit(True)
        for place in bit_places(key, self.n_bits, self.seed):
            byte = F.ascii(F.substring(F.lit(self.packed), (F.floor(place / BYTE_BITS) + 1).cast("int"), 1))
            held &= F.getbit(byte, (place % BYTE_BITS).cast("int")) == 1
        return held


def bit_places(key: Column, n_bits: int, seed: int) -> list[Column]:
    """The bits that stand for ``key``, by double hashing."""
    first, step = F.xxhash64(F.lit(2 * seed), key), F.xxhash64(F.lit(2 * seed + 1), key)
    return [F.pmod(F.shiftrightunsigned(first, 8) + F.shiftrightunsigned(step, 8) * i, F.lit(n_bits))
            for i in range(HASHES)]


def build_filter(keys: DataFrame, seed: int) -> BloomFilter | None:
    """Encode the column ``key``; None if there are no keys.

    The set bits reach the driver one packed byte at a time, at most
    ``BITS_PER_KEY / BYTE_BITS`` bytes for each key.
    """
    n_keys = keys.count()
    if not n_keys:
        return None
    n_bits = max(64, n_keys * BITS_PER_KEY)
    places = keys.select(F.explode(F.array(*bit_places(F.col("key"), n_bits, seed))).alias("place"))
    bits = places.groupBy(F.floor(F.col("place") / BYTE_BITS).alias("byte")).agg(
        F.bit_or(F.expr(f"shiftleft(1, cast(place % {BYTE_BITS} as int))")).alias("bits"))
    packed = bytearray(n_bits // BYTE_BITS + 1)
    for row in bits.toLocalIterator():
        packed[row["byte"]] = row["bits"]
    return BloomFilter(n_bits, bytes(packed), seed)


def build_cascade(universe: DataFrame) -> list[BloomFilter]:
    """Filters that tell the ``listed`` keys of ``universe`` from all its others."""
    cascade: list[BloomFilter] = []
    while True:
        side = universe.where(F.col("listed") == (len(cascade) % 2 == 0))
        for level in cascade:
            side = side.where(level.has(F.col("key")))
        level = build_filter(side, len(cascade))
        if level is None:
            return cascade
        cascade.append(level)


def in_cascade(key: Column, cascade: Sequence[BloomFilter]) -> Column:
    """Exact membership of a key of the universe the cascade was built on."""
    answer = F.lit(len(cascade) % 2 == 1)
    for depth, level in reversed(list(enumerate(cascade))):
        answer = F.when(level.has(key), answer).otherwise(F.lit(depth % 2 == 1))
    return answer


def split_url(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    value = F.coalesce(url.cast("string"), F.lit(""))
    return (F.translate(F.regexp_extract(value, pattern, 1), ascii_uppercase, ascii_lowercase),
            F.regexp_extract(value, pattern, 2))


def candidate_keys(host: Column, path: Column, path_lengths: Sequence[int]) -> Column:
    """Every parent of ``host``, itself included, with every path prefix of a listed length."""
    labels = F.split(host, r"\.")
    parents = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))

    def with_prefix(length: int) -> Column:
        prefix = F.when(F.length(path) >= length, F.substring(path, 1, length))
        return F.transform(parents, lambda parent: F.concat(parent, prefix))

    return F.flatten(F.array(*map(with_prefix, path_lengths)))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``row``, ``host``, ``path``, the deciding ``rule`` and the ``verdict`` of every page.

    ``rules`` has the columns ``host``, ``path`` and ``verdict`` (allow or
    block); of two verdicts for one host and path, block counts.  Pages that no
    rule fits get ``default`` and a null rule.
    """
    host, path = split_url(F.col(url))
    parts = pages.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"))
    lengths = [row["n"] for row in rules.select(F.length("path").alias("n")).distinct().collect()]
    if not lengths:
        return parts.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    keyed = parts.withColumn("keys", F.array_compact(
        candidate_keys(F.col("host"), F.col("path"), sorted(lengths))))
    listed = rules.groupBy(F.concat("host", "path").alias("key")).agg(F.max("verdict").alias("verdict"))
    universe = stored(keyed.select(F.explode("keys").alias("key")).distinct().join(listed, "key", "left"), "url-keys")
    cascades = {
        verdict: build_cascade(universe.select("key", F.coalesce(
            F.col("verdict") == verdict, F.lit(False)).alias("listed")))
        for verdict in ("allow", "block")}

    def fitting(verdict: str) -> Column:
        return F.transform(
            F.filter("keys", lambda key: in_cascade(key, cascades[verdict])),
            lambda key: F.struct(F.length(key).alias("length"), F.instr(key, "/").alias("host_length"),
                                 key.alias("rule"), F.lit(verdict).alias("verdict")))

    longest = F.array_max(F.concat(fitting("allow"), fitting("block")))
    return keyed.select("row", "host", "path", longest.alias("longest")).select(
        "row", "host", "path", F.col("longest.rule").alias("rule"),
        F.coalesce("longest.verdict", F.lit(default)).alias("verdict"))
