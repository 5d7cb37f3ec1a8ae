"""Ranked output: pagination, per-group top-k and global positions.

Ties are always broken by the key columns ascending (nulls last), so every
ranked result is deterministic.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitestats.session import cut_lineage

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

#: Default and maximum page sizes of ranked reports.
DEFAULT_LIMIT = 50
MAX_LIMIT = 500


def check_page(limit: int, offset: int) -> tuple[int, int]:
    """Validate paging: limits above 500 are capped; negatives are errors."""
    if limit < 0 or offset < 0:
        raise ValueError(f"limit and offset must not be negative: {limit}, {offset}")
    return min(limit, MAX_LIMIT), offset


def paginate(df: DataFrame, order: Sequence[Column], limit: int = DEFAULT_LIMIT,
             offset: int = 0, rank_col: str = "rank") -> DataFrame:
    """Descending top-k page of a report, with its overall 1-based rank.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject``: each partition
    keeps only its best ``offset + limit`` rows before anything moves, so the
    sort never sees the full report.  The rank is then numbered on that bounded
    result.
    """
    limit, offset = check_page(limit, offset)
    top = df.orderBy(*order).limit(offset + limit)
    ranked = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return ranked.where(F.col(rank_col) > offset)


def top_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int | Column,
                  rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order``, numbered from 1.

    With a constant ``k`` Catalyst inserts a ``WindowGroupLimit`` before the
    shuffle, so each partition forwards at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= (k if isinstance(k, Column) else F.lit(k)))


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number every row of ``df`` by its 1-based place in ``order``.

    A window without a partition would pull the whole table into one task.
    Instead the rows are range-partitioned on the order and sorted inside each
    partition; a row's place is its index within the partition plus the row
    count of all earlier partitions.  Only one count per partition is
    gathered, and that small table is broadcast back.  The sorted data is
    checkpointed first, because range bounds are sampled anew on every
    execution and both uses must see the same partitions.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = cut_lineage(sorted_df.withColumn("_part", F.spark_partition_id())
                         .withColumn("_mono", F.monotonically_increasing_id()))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    # monotonically_increasing_id puts the partition id in the upper 31 bits and
    # the row index within the partition in the lower 33 bits.
    local_index = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + local_index + 1).cast("int"))
            .drop("_part", "_mono", "_offset"))


def running_max_before(df: DataFrame, order_col: str, value_col: str, name: str,
                       initial=None) -> DataFrame:
    """Add ``name``: the greatest ``value_col`` (a timestamp) over all rows earlier in ``order_col``.

    The first row gets ``initial`` (or NULL).  Computed without pulling the
    frame into one task: rows are range-partitioned on the order and sorted;
    each partition takes its running maximum in an Arrow pass, and the
    maximum of all earlier partitions (one value per partition, combined on
    the driver) is broadcast back and folded in.
    """
    ordered = df.repartitionByRange(order_col).sortWithinPartitions(order_col)

    def local(batches):
        part = TaskContext.get().partitionId()
        running = None
        for batch in batches:
            values = pc.cast(batch.column(value_col), pa.int64()).to_pylist()
            before = []
            for v in values:
                before.append(running)
                if v is not None and (running is None or v > running):
                    running = v
            yield (batch.append_column("_local_before", pa.array(before, pa.int64()))
                   .append_column("_part", pa.array([part] * batch.num_rows, pa.int32())))

    schema = T.StructType(ordered.schema.fields + [T.StructField("_local_before", T.LongType()),
                                                   T.StructField("_part", T.IntegerType())])
    tagged = cut_lineage(ordered.mapInArrow(local, schema))
    maxima = sorted(tagged.groupBy("_part").agg(F.max(F.unix_micros(value_col)).alias("m")).collect(),
                    key=lambda r: r["_part"])
    start = None if initial is None else (initial - _EPOCH) // dt.timedelta(microseconds=1)
    carried, running = [], start
    for row in maxima:
        carried.append((row["_part"], running))
        if row["m"] is not None and (running is None or row["m"] > running):
            running = row["m"]
    spark = df.sparkSession
    offsets = spark.createDataFrame(carried, "_part int, _carried long")
    joined = tagged.join(F.broadcast(offsets), "_part", "left")
    best = F.when(F.col("_local_before").isNull(), F.col("_carried")) \
        .when(F.col("_carried").isNull(), F.col("_local_before")) \
        .otherwise(F.greatest("_local_before", "_carried"))
    return joined.withColumn(name, F.timestamp_micros(best)).drop("_local_before", "_part", "_carried")
