"""Mix sources to target weights by hash thresholds, without sorting documents.

Every source gets a word budget.  Whole copies of a source are taken while they
fit; the rest of the budget takes the documents whose hash lies below a
threshold.  Histograms of words by hash bucket locate that threshold: each
level splits only the bucket in which the budget runs out, until it holds one
hash.  The decisions depend on document ids alone, so reruns agree.

A null text has no words.  A null source is a source of its own, ordered last.
Rows with equal ids are taken or left together.  Sources without words get a
target of zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitestats.llm.storage import stored

#: Hash bits that one histogram level resolves, and the number of levels.
LEVEL_BITS = 12
LEVELS = 4


def count_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _hash_prefix(doc_id: Column, level: int) -> Column:
    """The first ``level`` groups of hash bits as a non-negative number."""
    return F.shiftrightunsigned(F.xxhash64(doc_id), 64 - LEVEL_BITS * level)


def source_targets(sources: DataFrame, weights: tuple[float, ...], most_copies: int) -> DataFrame:
    """Share all words among sources by weight, none above its cap.

    ``sources`` has one row per source (``source``, ``source_size``).  Weights
    repeat over the sources in code point order.  What a capped source cannot
    use goes to the others by weight.  With sources ordered by the level at
    which they reach their cap, that common level is the largest one any split
    into capped and uncapped sources gives.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weighted = sources.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    ).withColumn("cap", F.col("source_size") * most_copies)
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("cap") / F.col("weight")).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return weighted.withColumn("level", left / open_weight).select(
        "source", "source_size",
        F.least(F.col("cap").cast("double"), F.col("weight") * F.max("level").over(everything)).alias("target"))


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_copies: int = 3,
             doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """One row per source: size, target, whole copies and the hash threshold."""
    sizes = stored(docs.select(
        F.col(source).alias("source"), _hash_prefix(F.col(doc_id), LEVELS).alias("place"),
        count_words(F.col(text)).alias("size")), "mix-sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, most_copies).withColumn(
        "copies", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
        .otherwise(F.lit(0)).cast("int")).withColumn(
        "rest", F.col("target") - F.col("copies") * F.col("source_size"))
    targets = stored(targets.coalesce(1), "mix-targets")

    edge = targets.select(F.col("source").alias("of"), F.lit(0).cast("long").alias("bucket"), "rest")
    for level in range(1, LEVELS + 1):
        inside = sizes.join(edge, F.col("source").eqNullSafe(F.col("of")) & (
            F.shiftrightunsigned("place", LEVEL_BITS * (LEVELS - level + 1)) == F.col("bucket")))
        histogram = inside.groupBy(
            "of", "rest", F.shiftrightunsigned("place", LEVEL_BITS * (LEVELS - level)).alias("bucket")
        ).agg(F.sum("size").alias("words"))
        upto = F.sum("words").over(Window.partitionBy("of").orderBy("bucket"))
        crossing = histogram.withColumn("upto", upto).where(
            (F.col("upto") > F.col("rest")) & (F.col("upto") - F.col("words") <= F.col("rest")))
        edge = stored(crossing.select(
            "of", "bucket", (F.col("rest") - F.col("upto") + F.col("words")).alias("rest"), "words"
        ).coalesce(1), "mix-edge")
    # The last bucket is one hash: take it when that ends nearer to the target.
    threshold = F.col("bucket") + (F.col("rest") * 2 >= F.col("words")).cast("long")
    return stored(targets.drop("rest").join(
        edge.select("of", threshold.alias("threshold")), F.col("source").eqNullSafe(F.col("of")), "left"
    ).drop("of").coalesce(1), "mix-plan")


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_copies: int = 3,
        doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Every document as ``row``, with its size, its source's target and its copies."""
    plan = plan_mix(docs, weights, most_copies, doc_id, text, source)
    sized = docs.select(
        F.struct("*").alias("row"), F.col(source).alias("from"), count_words(F.col(text)).alias("size"),
        _hash_prefix(F.col(doc_id), LEVELS).alias("place"))
    extra = F.coalesce(F.col("place") < F.col("threshold"), F.lit(False)).cast("int")
    return sized.join(plan, F.col("from").eqNullSafe(F.col("source"))).select(
        "row", "size", "source_size", "target", F.least(F.col("copies") + extra, F.lit(most_copies)).alias("copies"))


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it."""
    return mix(docs, **options).select(
        F.explode(F.expr("array_repeat(row, copies)")).alias("row")).select("row.*")
