"""Remove lines that an earlier document already holds.

Documents are taken in batches of ascending id.  The keys of all lines seen so
far lie in sorted runs, each key with the document that owns it.  A batch
merge-anti-joins its keys with the runs and keeps the rest as a run of its own.
When a level has ``FANOUT`` runs, the next batch first merges them into one run
of the next level, so a batch meets few runs however many came before.  In the
end every document loses the lines whose key another one owns.  Texts are split
once and joined once, whatever the number of batches.

A line's key is the line without ASCII white space at its ends and with A-Z in
lower case; keys shorter than ``SHORTEST`` characters are never removed.  A null
or empty text is one empty line.  Rows with equal ids are the same document and
lose the same lines.  Rows without an id come first.
"""

from __future__ import annotations

from functools import reduce
from operator import add
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitestats.llm.storage import stored

#: Fewest characters of a key that counts as a repeated line.
SHORTEST = 10
#: Runs on one level before they are merged into the next.
FANOUT = 4
#: Most documents of a batch, about.  Batches run one after another, so each has
#: to be large enough to keep many executors busy.
BATCH_DOCS = 50_000_000
#: Fewest batches of a corpus: the last two meet a run that was merged before.
FEWEST_BATCHES = FANOUT + 2

KEY = ["key_a", "key_b"]


def line_key(line: Column) -> Column:
    """The line as compared with others."""
    return F.translate(F.btrim(line, F.lit(" \t\n\x0b\f\r")), ascii_uppercase, ascii_lowercase)


class LineRuns:
    """Keys of all lines seen so far, with the document that owns each."""

    def __init__(self, fanout: int = FANOUT) -> None:
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = [[]]

    def merge_full(self, level: int = 0) -> None:
        """Merge the runs of a full level into one of the next, and so on upwards."""
        if len(self.levels[level]) == self.fanout:
            if level + 1 == len(self.levels):
                self.levels.append([])
            merged = reduce(DataFrame.unionByName, self.levels[level])
            self.levels[level] = []
            self.levels[level + 1].append(stored(merged.sort(*KEY), "line-run"))
            self.merge_full(level + 1)

    def unseen(self, keys: DataFrame) -> DataFrame:
        """The rows of ``keys`` that no run holds."""
        self.merge_full()
        for run in (run for level in self.levels for run in level):
            keys = keys.join(run.select(*KEY).hint("merge"), KEY, "left_anti")
        return keys

    def add(self, lines: DataFrame) -> None:
        """Take in the next batch of lines: its smallest id owns a key that no run holds."""
        first = lines.groupBy(*KEY).agg(F.min(F.struct("id")).alias("first"))
        run = self.unseen(first).select(*KEY, F.col("first.id").alias("owner"))
        self.levels[0].append(stored(run.sort(*KEY), "line-run"))

    def owners(self) -> DataFrame:
        """Every key seen so far, with the document that owns it."""
        return reduce(DataFrame.unionByName, [run for level in self.levels for run in level])


def batch_cuts(docs: DataFrame, doc_id: str, batches: int) -> list:
    """Greatest ids of all batches but the last, for batches of about equal size."""
    shares = [i / batches for i in range(1, batches)]
    cuts = docs.agg(F.percentile_approx(doc_id, shares).alias("cuts")).first()["cuts"] if shares else None
    return sorted(set(cuts or []))


def dedupe_lines(docs: DataFrame, batches: int | None = None, doc_id: str = "doc_id", text: str = "text",
                 batch_docs: int | None = None, shortest: int = SHORTEST) -> DataFrame:
    """``row``, its ``n_lines``, ``n_dropped`` and the remaining text as ``kept``, for documents with numeric ids.

    Without a number of ``batches``, each gets about ``batch_docs`` documents; without
    either, there are at least ``FEWEST_BATCHES`` of at most ``BATCH_DOCS``.
    """
    if not batches:
        total = docs.count()
        batches = max(1, -(-total // batch_docs)) if batch_docs else max(FEWEST_BATCHES, -(-total // BATCH_DOCS))
    cuts = batch_cuts(docs, doc_id, batches)
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    split = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"),
                        F.xxhash64(body).alias("digest"), F.split(body, "\n").alias("lines"))
    batch = F.coalesce(reduce(add, [(F.col("id") > cut).cast("int") for cut in cuts], F.lit(0)), F.lit(0))
    keyed = split.select("id", "digest", batch.alias("batch"), F.posexplode("lines").alias("at", "line")).select(
        "id", "digest", "at", "batch", line_key(F.col("line")).alias("key")).where(F.length("key") >= shortest)
    lines = stored(keyed.select("id", "digest", "at", F.xxhash64("key").alias("key_a"),
                                F.xxhash64(F.lit(1), "key").alias("key_b"), "batch"), "lines", "batch")
    runs = LineRuns()
    for number in range(len(cuts) + 1):
        runs.add(lines.where(F.col("batch") == number))
    owned = runs.owners().withColumnsRenamed({"key_a": "own_a", "key_b": "own_b"})
    # A line shared by many documents spreads out, as their ids are part of the join key.
    dropped = lines.join(owned, (F.col("key_a") == F.col("own_a")) & (F.col("key_b") == F.col("own_b"))
                         & F.col("id").eqNullSafe(F.col("owner")), "left_anti")
    drops = dropped.groupBy(F.col("id").alias("of"), F.col("digest").alias("version")).agg(
        F.collect_set("at").alias("drops"))
    marked = split.join(drops, F.col("id").eqNullSafe(F.col("of")) & (F.col("digest") == F.col("version")), "left")
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.coalesce("drops", F.array().cast("array<int>")))
    return marked.select(
        "row", F.size("lines").alias("n_lines"), F.coalesce(F.size("drops"), F.lit(0)).alias("n_dropped"),
        F.array_join(F.transform(places, lambda at: F.get("lines", at)), "\n").alias("kept"))


def drop_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """The documents with their own columns and the remaining text."""
    text = options.get("text", "text")
    return dedupe_lines(docs, **options).select(*(
        F.when(F.col(f"row.`{name}`").isNotNull(), F.col("kept")).alias(name) if name == text
        else F.col(f"row.`{name}`").alias(name) for name in docs.columns))
