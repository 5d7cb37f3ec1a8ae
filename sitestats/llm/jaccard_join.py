"""Join documents whose word shingles overlap, by vertical partitioning.

The global order of shingles (by hash) is cut into fragments, so every
document's set falls into segments.  Two sets that are similar enough differ in
fewer shingles than there are filled segments, hence at least one segment is
the same in both: equal segments propose pairs.  The overlap of a proposed pair
is then counted fragment by fragment and summed.  Documents that share too few
segments with others are left out before that.

Equal sets are joined once, through their common code.  Within the documents
that share a segment, each is first compared with one lead.  Where that leaves
several components, documents of different components are compared if their
rarest shingles meet early enough.  No group is expanded into all its pairs, yet
every link that connects different components is found.

Texts without words have an empty set and link with nothing, and so do rows
without an id.  Rows with equal ids are one document.  The number of fragments leaves a
segment unmatched for a similar pair with a chance below one in a billion, as
low as that of two shingles having one 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitestats.llm.components import components
from sitestats.llm.shingles import mix, shingle_sets
from sitestats.llm.storage import stored

#: Fragments in which the overlap of a pair is counted.
OVERLAP_FRAGMENTS = 8
#: Highest chance that a similar pair has no equal segment.
MISSED = 1e-9
#: Fragments are told apart by the upper half of a shingle's hash.
MOST_FRAGMENTS = 1 << 32


def _segment_hashes(values: np.ndarray, owner: np.ndarray, fragment: np.ndarray,
                    salt: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each filled segment and the set it belongs to; values are sorted by set and fragment."""
    if not len(values):
        return np.zeros(0, np.uint64), owner
    new = np.ones(len(values), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (fragment[1:] != fragment[:-1])
    starts = np.flatnonzero(new)
    place = mix(salt[starts] * np.uint64(1 << 32) + fragment[starts])
    return mix(np.add.reduceat(mix(values), starts) + place), owner[starts]


def fragment_counts(size_class: np.ndarray, percent: int) -> np.ndarray:
    """Fragments for sets of 2 ** size_class shingles up to twice as many.

    A similar pair has no equal segment only if each common shingle falls into a
    fragment with a differing one: a chance of (differing / fragments) ** common.
    It is highest for the smallest or the largest sets of a class, and both get
    enough fragments to keep it below ``MISSED``.  Small sets need many, yet fill
    no more segments than they have shingles.
    """
    largest = (np.int64(2) << size_class) - 1
    # Similar sets of sizes a and b differ in at most (a + b)(1 - t)/(1 + t) shingles.
    differing = 2 * largest * (100 - percent) // (100 + percent)
    fragments = differing + 9 + differing // 8
    for common in (np.ceil((1 << size_class) * percent / 100), 2 * largest * percent / (100 + percent)):
        enough = np.ceil(common * (100 - percent) / percent * MISSED ** (-1 / common))
        fragments = np.maximum(fragments, np.minimum(enough, MOST_FRAGMENTS).astype(np.int64))
    return fragments.astype(np.uint64)


def segments(offsets: np.ndarray, values: np.ndarray,
             percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segment hashes of many sets, each with the index of its set, and the least each set must share.

    A similar pair shares at least that many segments of one class, for which
    there are two columns, of even and odd classes.  The lowest bit of a hash
    tells them apart.

    Sizes fall into classes that double.  A pair uses the fragments of its
    larger set's class, so a set is also cut for the next class when a similar
    set could lie there.
    """
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    own_class = np.floor(np.log2(np.maximum(sizes, 1))).astype(np.int64)
    # The largest similar set has percent / 100 of its shingles here.
    apart = (sizes + sizes * 100 // percent) * (100 - percent) // (100 + percent)
    found, least = [], np.full((len(sizes), 2), np.iinfo(np.int64).max)
    for above in (0, 1):
        size_class = own_class + above
        needed = sizes * 100 >= percent * (1 << size_class) if above else sizes > 0
        fragments = fragment_counts(size_class, percent)
        chosen = needed[owner]
        sets, kept = owner[chosen], values[chosen]
        place = ((kept >> np.uint64(32)) * fragments[sets]) >> np.uint64(32)
        hashes, owners = _segment_hashes(kept, sets, place, size_class[sets].astype(np.uint64))
        filled = np.bincount(owners, minlength=len(sizes))
        odd = size_class % 2
        at = np.flatnonzero(needed)
        least[at, odd[at]] = np.maximum(filled - apart, 1)[at]
        found.append((hashes >> np.uint64(1) << np.uint64(1) | odd[owners].astype(np.uint64), owners))
    hashes, owners = (np.concatenate(parts) for parts in zip(*found))
    return hashes, owners, least


def set_codes(offsets: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A number that stands for each whole set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values))])[offsets]
    return mix(np.diff(sums) + np.diff(offsets).astype(np.uint64)).view(np.int64)


def describe_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``id``, set size ``n``, set ``code`` (null for an empty set) and the segments it must share, of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, values in shingle_sets(batch.column("text"), width):
                sizes = np.diff(offsets)
                least = segments(offsets, values, percent)[2]
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(first, len(sizes)), pa.array(sizes),
                    pa.array(set_codes(offsets, values), mask=sizes == 0),
                    pa.FixedSizeListArray.from_arrays(pa.array(least.ravel()), 2).cast(pa.list_(pa.int64()))],
                    names=["id", "n", "code", "least"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, n long, code long, least array<long>")


def offer_segments(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``segment`` and ``id`` for every filled segment of every row that has an id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, values in shingle_sets(batch.column("text"), width):
                hashes, owner, _ = segments(offsets, values, percent)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), batch.column("id").take(pa.array(owner + first))],
                    names=["segment", "id"])

    return docs.where("id is not null").mapInArrow(
        run, f"segment long, id {docs.schema['id'].dataType.simpleString()}")


def _set_pieces(docs: DataFrame, width: int) -> DataFrame:
    """The shingles of every row by overlap fragment."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, values in shingle_sets(batch.column("text"), width):
                sizes = np.diff(offsets)
                piece = np.repeat(np.arange(len(sizes)), sizes) * OVERLAP_FRAGMENTS + (
                    values >> np.uint64(61)).astype(np.int64)
                bounds = np.searchsorted(piece, np.arange(len(sizes) * OVERLAP_FRAGMENTS + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(set_codes(offsets, values), OVERLAP_FRAGMENTS)),
                    pa.array(np.tile(np.arange(OVERLAP_FRAGMENTS), len(sizes))),
                    pa.ListArray.from_arrays(pa.array(bounds), pa.array(values.view(np.int64)))],
                    names=["code", "fragment", "shingles"])

    return docs.select("text").mapInArrow(run, "code long, fragment long, shingles array<long>")


def linked_pairs(pairs: DataFrame, sizes: DataFrame, pieces: DataFrame, percent: int) -> DataFrame:
    """The proposed pairs ``a``, ``b`` of set codes that are similar enough.

    Partial overlaps are counted in each fragment and summed for each pair.
    """
    sized = pairs.join(sizes.select(F.col("code").alias("a"), F.col("n").alias("n_a")), "a").join(
        sizes.select(F.col("code").alias("b"), F.col("n").alias("n_b")), "b").where(
        F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
    left = pieces.select(F.col("code").alias("a"), "fragment", F.col("shingles").alias("left"))
    right = pieces.select(F.col("code").alias("b"), "fragment", F.col("shingles").alias("right"))
    partial = sized.join(left, "a").join(right, ["b", "fragment"]).select(
        "a", "b", "n_a", "n_b", "fragment", F.size(F.array_intersect("left", "right")).alias("common")
    ).distinct()  # repeated rows give equal counts
    overlap = partial.groupBy("a", "b", "n_a", "n_b").agg(F.sum("common").alias("common"))
    return overlap.where(F.col("common") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("common")) * percent).select("a", "b")


def rare_pairs(sets: DataFrame, pieces: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of different components that may be similar by where their shingles first meet.

    Shingles are ordered from the rarest to the most frequent.  If the first
    common one has i others before it in a set of n, at most n - i are common,
    which must do for the sizes of both sets.  In the smaller set of a pair the
    first common shingle comes so early that copies with a few changes each, or
    documents around one passage, hardly ever meet, however many there are.
    """
    shingles = pieces.join(sets.select("code"), "code").select("code", F.explode("shingles").alias("shingle")).repartition(
        "shingle").distinct()
    found = shingles.groupBy("shingle").agg(F.count("*").alias("found")).where("found > 1")
    in_set = Window.partitionBy("code")
    common = shingles.join(found, "shingle").join(sets, "code").withColumn(
        "most", F.count("*").over(in_set) + 1 - F.row_number().over(in_set.orderBy("found", "shingle")))
    # ``most`` shingles are left from this one on; a partner has at least percent / 100 of the set's size.
    early = stored(common.where(F.col("most") * 100 >= F.col("n") * percent), "early")
    parts = early.groupBy("shingle", "component").count().groupBy("shingle").agg(
        F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("parts")).where("parts > 1")
    early = early.join(parts.select("shingle", "main"), "shingle").withColumn("other", F.col("component") != F.col("main"))
    smaller = early.where(F.col("most") * (100 + percent) >= 2 * percent * F.col("n")).select(
        "shingle", "other", *(F.col(name).alias(f"{name}_a") for name in ("code", "n", "most", "component")))
    fits = F.least("most", "most_a") * (100 + percent) >= percent * (F.col("n") + F.col("n_a"))
    ordered = F.struct("n_a", "code_a") < F.struct("n", "code")
    # Two members of a shingle's main component need no comparison.
    met = [smaller.where("other").join(early.drop("other"), "shingle"),
           smaller.where("not other").drop("other").join(early.where("other"), "shingle").drop("other")]
    pairs = [side.where(fits & ordered & (F.col("component") != F.col("component_a"))).select(
        F.least("code", "code_a").alias("a"), F.greatest("code", "code_a").alias("b")) for side in met]
    return pairs[0].unionByName(pairs[1]).distinct()


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id`` (smallest linked id) of every row.

    Two documents link when they share at least ``percent`` % of the distinct
    ``width``-word shingles that either has.
    """
    named = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    described = stored(describe_sets(named, width, percent), "sets")
    sets = stored(described.where("code is not null and id is not null").groupBy("code").agg(
        F.first("n").alias("n"), F.first("least").alias("least"), F.min("id").alias("id")), "codes")

    # Both uses of the offers read one shuffle.  A document offers many segments,
    # so even one that a third of all documents share is a small part of it.
    offers = offer_segments(named, width, percent).where("segment is not null and id is not null").repartition("segment")
    shared = offers.groupBy("segment").agg(F.min("id").alias("least"), F.max("id").alias("last")).where("least < last")
    codes = described.where("id is not null").select("id", "code").distinct()
    sharing = stored(offers.join(shared.select("segment"), "segment").join(codes, "id").select(
        "segment", "code").distinct(), "sharing")
    # A similar pair shares many segments, so it also shares one outside the most
    # frequent of each document; passages found everywhere then propose no pairs.
    in_class = Window.partitionBy("code", F.col("segment").bitwiseAND(1))
    rarest = sharing.join(sharing.groupBy("segment").agg(F.count("*").alias("found")).where("found > 1"), "segment").join(
        sets, "code").withColumn("needed", F.get("least", F.col("segment").bitwiseAND(1).cast("int"))).withColumn(
        "place", F.row_number().over(in_class.orderBy(F.desc("found"), "segment"))).where("place >= needed")
    members = stored(rarest.select("segment", "code", "n", "id"), "members")
    likely = stored(members.select("code", "n", "id").distinct(), "likely")
    texts = named.join(likely.select("id"), "id")
    pieces = stored(_set_pieces(texts, width), "pieces")

    # The lead is the earliest document, as later ones are often copies of it.
    leads = members.groupBy("segment").agg(F.min_by("code", "id").alias("lead"))
    first = members.join(leads, "segment").where("code <> lead").select(
        F.least("lead", "code").alias("a"), F.greatest("lead", "code").alias("b")).distinct()
    links = stored(linked_pairs(first, likely, pieces, percent), "linked")
    labels = components(links)

    # Documents that share a segment and are still apart: compare those whose rarest shingles meet.
    placed = members.select("segment", "code", "n").join(
        labels.withColumnRenamed("node", "code"), "code", "left").withColumn(
        "component", F.coalesce("component", "code"))
    apart = placed.groupBy("segment").agg(F.min("component").alias("least"), F.max("component").alias("last")).where(
        "least < last").select("segment")
    loose = stored(placed.join(apart, "segment", "left_semi").select("code", "n", "component").distinct(), "apart")
    second = stored(rare_pairs(loose, pieces, percent), "rare").join(first, ["a", "b"], "left_anti")
    more = stored(linked_pairs(second, likely, pieces, percent), "linked")
    if not more.isEmpty():
        labels = components(links.unionByName(more))

    grouped = sets.join(labels.withColumnRenamed("node", "code"), "code", "left").withColumn(
        "component", F.coalesce("component", "code"))
    smallest = grouped.groupBy("component").agg(F.min("id").alias("component_id"))
    found = grouped.join(smallest, "component").select("code", "component_id")
    return described.join(found, "code", "left").select(
        "id", F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
