"""Hard negatives for contrastive training, found by exact search in a tree of split points.

An anchor's positives are the most similar rows of its own label.  A hard
negative for such a pair has another label and is nearly, but not quite, as
similar to the anchor as the positive is.

A multiway tree divides the vectors: each node has a few split points, and a
vector belongs to the nearest one's subtree.  Every split point stores how near
and how far the vectors of each sibling subtree are from it.  A wanted range of
scores is a ring around the anchor, so a subtree whose stored range does not
meet the ring is left out.  All rows of the remaining leaves are compared.

Split points come from a bounded sample, but the ranges cover every row, hence
results are exact.  Leaves are cut into blocks of bounded size, and so are the
anchors, so neither many copies of a vector nor many anchors end up in one task.

Scores are inner products of whole numbers, ``floor(scale * component)``.
Rows with a null id, label or vector, or with a null or non-finite component,
take no part.  Shorter vectors are filled up with zeros.  Of rows that repeat an
id, the one with the smallest label and vector counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitestats.llm.storage import stored

#: Rows from which split points are chosen, and split points of a node.
SAMPLE_ROWS = 2048
BRANCHES = 8
#: Nodes on the way to a leaf.
LEVELS = 2
#: Rows of a leaf, and anchors, that one task compares at a time.
BLOCK_ROWS = 8192
BLOCK_ANCHORS = 16384
#: Allowance for rounding in distances, as a share of them.
SLACK = 1e-9

FOUND = "array<struct<part:int,below:bigint,id:bigint>>"


def whole_numbers(column: pa.Array, dims: int, scale: float) -> np.ndarray:
    """``floor(scale * x)`` of every component, one row per vector."""
    starts = column.offsets.to_numpy()
    values = np.floor(scale * column.values.to_numpy(zero_copy_only=False).astype(np.float64))
    sizes = np.diff(starts)
    out = np.zeros((len(sizes), dims))
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[row, np.arange(starts[0], starts[-1]) - np.repeat(starts[:-1], sizes)] = values[starts[0]:starts[-1]]
    return out


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1)[None] - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


class SplitTree:
    """Split points by node; ``ranges`` adds what the search needs to leave subtrees out."""

    def __init__(self, sample: np.ndarray) -> None:
        self.points: list[np.ndarray] = []
        self.children: list[list[int]] = []      # a node's number, or ~leaf
        self.n_leaves = 0
        self.near = self.far = self.short = self.long = None
        self._grow(sample, LEVELS)

    def _grow(self, sample: np.ndarray, levels: int) -> int:
        if not levels or len(sample) <= BRANCHES:
            self.n_leaves += 1
            return ~(self.n_leaves - 1)
        node = len(self.points)
        chosen = [0]                              # each further point lies farthest from those before
        nearest = _distances(sample, sample[:1])[:, 0]
        while len(chosen) < BRANCHES and nearest.max() > 0:
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, _distances(sample, sample[chosen[-1:]])[:, 0])
        self.points.append(sample[chosen])
        self.children.append([])
        nearest_point = _distances(sample, sample[chosen]).argmin(axis=1)
        self.children[node] = [self._grow(sample[nearest_point == i], levels - 1) for i in range(len(chosen))]
        return node

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
        """Leaf of every vector, and for each node (node, child of its vectors, distances to its points, which)."""
        leaves = np.zeros(len(vectors), np.int32)
        visits, todo = [], [(0, np.arange(len(vectors)))] if self.points else []
        while todo:
            node, which = todo.pop()
            apart = _distances(vectors[which], self.points[node])
            child = apart.argmin(axis=1)
            visits.append((node, child, apart, which))
            for i, below in enumerate(self.children[node]):
                part = which[child == i]
                if below < 0:
                    leaves[part] = ~below
                elif len(part):
                    todo.append((below, part))
        return leaves, visits

    def measure(self, vectors: np.ndarray) -> Iterator[tuple]:
        """(node, child, point, least, most): distances from each point to its siblings' vectors.

        Point -1 stands for the lengths of the vectors themselves.
        """
        lengths = np.sqrt((vectors * vectors).sum(axis=1))
        for node, child, apart, which in self.place(vectors)[1]:
            for i in np.unique(child):
                rows = apart[child == i]
                own = lengths[which[child == i]]
                yield node, int(i), -1, float(own.min()), float(own.max())
                for point, (least, most) in enumerate(zip(rows.min(axis=0), rows.max(axis=0))):
                    yield node, int(i), point, float(least), float(most)

    def set_ranges(self, measured: list) -> None:
        shape = (len(self.points), BRANCHES, BRANCHES)
        self.near, self.far = np.full(shape, np.inf), np.full(shape, -np.inf)
        self.short, self.long = np.full(shape[:2], np.inf), np.full(shape[:2], -np.inf)
        for node, child, point, least, most in measured:
            if point < 0:
                self.short[node, child], self.long[node, child] = least * (1 - SLACK), most * (1 + SLACK)
            else:
                self.near[node, child, point], self.far[node, child, point] = least * (1 - SLACK), most * (1 + SLACK)

    def leaves_within(self, anchor: np.ndarray, lowest: np.ndarray, highest: np.ndarray) -> set[int]:
        """Leaves that may hold a vector whose score lies in one of the ranges lowest to highest."""
        if not self.points:
            return {0} if len(lowest) else set()
        found, todo, own = set(), [0] if len(lowest) else [], float(anchor @ anchor)
        while todo:
            node = todo.pop()
            n = len(self.points[node])
            apart = _distances(anchor[None], self.points[node])[0]
            short, long = self.short[node, :n, None], self.long[node, :n, None]
            with np.errstate(invalid="ignore"):          # empty subtrees have endless ranges
                outer = np.sqrt(np.maximum(own + long ** 2 - 2 * lowest, -1)) * (1 + SLACK) + SLACK * own ** 0.5
                inner = np.sqrt(np.maximum(own + short ** 2 - 2 * highest, 0)) * (1 - SLACK) - SLACK * own ** 0.5
            # Triangle inequality: distances from a point to vectors in the ring around the anchor.
            most = apart[None, :, None] + outer[:, None, :]
            least = np.maximum(apart[None, :, None] - outer[:, None, :], inner[:, None, :] - apart[None, :, None])
            meets = ((least <= self.far[node, :n, :n, None]) & (most >= self.near[node, :n, :n, None])).all(axis=1)
            for i in np.flatnonzero(meets.any(axis=1)):
                below = self.children[node][i]
                if below < 0:
                    found.add(~below)
                else:
                    todo.append(below)
        return found


def _best(scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, most: int) -> np.ndarray:
    """Positions of the ``most`` highest allowed scores, ties by smaller id."""
    rows = np.flatnonzero(allowed)
    if len(rows) > most:
        rows = rows[scores[rows] >= np.partition(scores[rows], -most)[-most]]
    return rows[np.lexsort((ids[rows], -scores[rows]))[:most]]


def _search(n_best: int, same_label: bool, dims: int, scale: float):
    """Compare the anchors that reach a block with its rows, for every range of scores they ask for."""

    def compare(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        anchors, rows = anchors.combine_chunks(), rows.combine_chunks()
        names = ["anchor_id", "found"]
        if not anchors.num_rows or not rows.num_rows:
            return pa.table([pa.array([], pa.int64()), pa.array([], _FOUND_ARROW)], names=names)
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        vectors = whole_numbers(_chunk(rows["vector"]), dims, scale)
        own_ids, own_labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
        lowest, highest = anchors["lowest"].to_pylist(), anchors["highest"].to_pylist()
        found = []
        for start in range(0, len(own_ids), 256):
            part = anchors.slice(start, 256)
            scores = whole_numbers(_chunk(part["vector"]), dims, scale) @ vectors.T
            for i, row in enumerate(scores, start):
                fits = (labels == own_labels[i]) == same_label
                fits &= ids != own_ids[i]
                found.append([
                    {"part": k, "below": -int(row[at]), "id": int(ids[at])}
                    for k, (low, high) in enumerate(zip(lowest[i], highest[i]))
                    for at in _best(row, ids, fits & (row >= low) & (row <= high), n_best)])
        return pa.table([pa.array(own_ids), pa.array(found, _FOUND_ARROW)], names=names)

    return compare


_FOUND_ARROW = pa.list_(pa.struct([("part", pa.int32()), ("below", pa.int64()), ("id", pa.int64())]))


def _chunk(column: pa.ChunkedArray) -> pa.Array:
    merged = column.combine_chunks()
    return merged.chunk(0) if isinstance(merged, pa.ChunkedArray) else merged


class Index:
    """Rows dealt to the leaves of a split tree."""

    def __init__(self, rows: DataFrame, scale: float) -> None:
        """``rows`` has ``id``, ``label``, ``vector`` and ``anchor``, all usable."""
        self.scale = scale
        once = rows.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*")
        rows = stored(once, "vectors")
        self.dims = dims = rows.agg(F.max(F.size("vector"))).first()[0] or 1
        sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("id", "label", "vector").toArrow()
        self.sample = whole_numbers(_chunk(sample["vector"]), dims, scale) if sample.num_rows else np.zeros((0, dims))
        self.sample_ids, self.sample_labels = sample["id"].to_numpy(), sample["label"].to_numpy()
        self.tree = tree = SplitTree(self.sample)

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                columns = list(zip(*tree.measure(whole_numbers(batch["vector"], dims, scale)))) or [()] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int32()] * 3 + [pa.float64()] * 2)],
                                                 names=["node", "child", "point", "least", "most"])

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaves = tree.place(whole_numbers(batch["vector"], dims, scale))[0]
                yield batch.append_column("leaf", pa.array(leaves, pa.int32()))

        ranges = rows.select("vector").mapInArrow(measure, "node int, child int, point int, least double, most double")
        tree.set_ranges([tuple(r) for r in ranges.groupBy("node", "child", "point").agg(
            F.min("least"), F.max("most")).collect()])          # at most BRANCHES ** 2 * nodes rows
        placed = rows.mapInArrow(place, f"id bigint, label bigint, vector {rows.schema['vector'].dataType.simpleString()}, "
                                        "anchor boolean, leaf int")
        self.rows = stored(placed, "leaves")
        self.n_blocks = {leaf: -(-n // BLOCK_ROWS) for leaf, n in self.rows.groupBy("leaf").count().collect()}
        self.anchors = self.rows.where("anchor").select("id", "label", "vector")
        self.n_parts = max(-(-self.anchors.count() // BLOCK_ANCHORS), 1)

    def search(self, anchors: DataFrame, n_best: int, same_label: bool) -> DataFrame:
        """``anchor_id`` and ``found``, up to ``n_best`` rows for each range of scores of each anchor.

        ``anchors`` has ``id``, ``label``, ``vector`` and the arrays ``lowest``
        and ``highest``.  ``found`` has the range's number, the negated score
        and the id, sorted by them.
        """
        tree, dims, scale, n_blocks, n_parts = self.tree, self.dims, self.scale, self.n_blocks, self.n_parts
        known, known_ids, known_labels = self.sample, self.sample_ids, self.sample_labels

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = whole_numbers(batch["vector"], dims, scale)
                scores = vectors @ known.T
                to, blocks, lowest = [], [], []
                for i, (own_id, own_label, low, high) in enumerate(zip(*(batch[c].to_pylist() for c in ("id", "label", "lowest", "highest")))):
                    fits = ((known_labels == own_label) == same_label) & (known_ids != own_id)
                    low, high = np.array(low, float), np.array(high, float)
                    for k in range(len(low)):              # the sample's n_best-th score is a lower bound
                        inside = scores[i][fits & (scores[i] >= low[k]) & (scores[i] <= high[k])]
                        if len(inside) >= n_best:
                            low[k] = np.partition(inside, -n_best)[-n_best]
                    lowest.append(low.tolist())
                    for leaf in sorted(tree.leaves_within(vectors[i], low, high)):
                        to += [i] * n_blocks.get(leaf, 0)
                        blocks += [(leaf << 32) + block for block in range(n_blocks.get(leaf, 0))]
                narrowed = batch.set_column(batch.schema.get_field_index("lowest"), "lowest", pa.array(lowest, pa.list_(pa.float64())))
                yield narrowed.take(pa.array(to, pa.int64())).append_column("block", pa.array(blocks, pa.int64()))

        part = F.pmod(F.xxhash64("id"), F.lit(n_parts)).cast("int")
        ordered = anchors.select("id", "label", "vector", F.col("lowest").cast("array<double>").alias("lowest"),
                                 F.col("highest").cast("array<double>").alias("highest"))
        asked = ordered.mapInArrow(route, f"{_ddl(ordered)}, block bigint").withColumn("part", part)
        block = F.shiftleft(F.col("leaf").cast("long"), 32) + F.pmod(F.xxhash64("id"), _per_leaf(n_blocks))
        held = self.rows.select("id", "label", "vector", block.alias("block"),
                                F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1))).alias("part"))
        found = asked.groupBy("block", "part").cogroup(held.groupBy("block", "part")).applyInArrow(
            _search(n_best, same_label, dims, scale), f"anchor_id bigint, found {FOUND}")
        return found.groupBy("anchor_id").agg(F.array_sort(F.flatten(F.collect_list("found"))).alias("found"))


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in df.schema)


def _per_leaf(n_blocks: dict[int, int]) -> Column:
    """Number of blocks of the row's leaf."""
    if not n_blocks:
        return F.lit(1)
    return F.element_at(F.create_map(*(F.lit(x) for pair in n_blocks.items() for x in pair)), F.col("leaf"))


def mine(vectors: DataFrame, anchor: Column, n_positives: int = 5, n_negatives: int = 3,
         least_percent: int = 50, most_percent: int = 95, scale: float = 256.0) -> DataFrame:
    """The hardest negatives of every anchor and positive, ranked from 1.

    ``vectors`` has ``id``, ``label`` and ``vector``; ``anchor`` tells which rows
    are anchors.  A negative's score lies between ``least_percent`` and
    ``most_percent`` of the positive's.  Pairs without such a row are left out.
    """
    usable = vectors.where("id is not null and label is not null and vector is not null").where(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    index = Index(usable.select(F.col("id").cast("long"), F.col("label").cast("long"), "vector", anchor.alias("anchor")), scale)
    everything = index.anchors.withColumn("lowest", F.array(F.lit(float("-inf")))).withColumn("highest", F.array(F.lit(float("inf"))))
    positives = stored(index.search(everything, n_positives, same_label=True).select(
        F.col("anchor_id").alias("id"), F.slice("found", 1, n_positives).alias("positives")), "positives")
    scores = F.transform("positives", lambda p: -p["below"])
    pairs = index.anchors.join(positives, "id").withColumn(
        "lowest", F.transform(scores, lambda s: F.ceil(s * least_percent / 100))).withColumn(
        "highest", F.transform(scores, lambda s: F.floor(s * most_percent / 100)))
    negatives = index.search(pairs, n_negatives, same_label=False)
    ranked = negatives.join(positives.withColumnRenamed("id", "anchor_id"), "anchor_id").select(
        "anchor_id", "found", F.posexplode("positives").alias("part", "positive")).select(
        "anchor_id", "positive", F.posexplode(F.slice(F.filter("found", lambda n: n["part"] == F.col("part")), 1, n_negatives))
        .alias("place", "negative"))
    return ranked.select("anchor_id", F.col("positive.id").alias("positive_id"), (F.col("place") + 1).alias("rank"),
                         F.col("negative.id").alias("negative_id"), (-F.col("positive.below")).alias("positive_score"),
                         (-F.col("negative.below")).alias("negative_score"))
