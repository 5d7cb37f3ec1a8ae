"""Per-client throttling of tracking requests.

Within each (bucket, client key), requests are taken in (ts, request_id)
order; a request is accepted if it is the first or comes at least the
interval after the last *accepted* one.  Rejected requests never move the
clock, so times 0, 0.6, 1.2, 1.5 and 2.2 s keep 0, 1.2 and 2.2.  This is a
recurrence, not a window aggregate.

It runs in parallel even when one client (a shared proxy) never pauses and
holds a large share of all requests.  The number of passes is always the same:

1. Rows are range-partitioned on (bucket, key, ts, request_id), so a hot key
   is spread over many partitions in time order.  Each partition is settled as
   if its first key started there, and is checkpointed so that later passes see
   the same partitions.
2. A pass over the keys and times outlines every partition.  For its first key,
   which may go on from the partition before, the outline maps each possible
   time of the last accepted request on entry to the one on exit.  The driver
   follows these maps from partition to partition, which gives every partition
   its true entry time.
3. Partitions whose entry time matters are settled once more, from that time.

Only bursts are walked request by request; a request that comes an interval
after the one before it is accepted whatever happened earlier.  Copies of a
redelivered request have equal times, so at most one of them is accepted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitestats.session import cut_lineage

#: Default minimum spacing between accepted requests of one client and bucket.
THROTTLE_SECONDS = 1.0

_STATE_FLAG = "_carried_state"
#: Rows with this column true travel through the same pass but are never throttled.
PASS_THROUGH = "_pass_through"
_ACCEPTED = "_accepted"
_PART = "_part"

Key = tuple[str | None, str | None]


@dataclass
class Clock:
    """The client a pass has reached and the time of its last accepted request (None: not yet any)."""

    key: Key | None = None
    time: int | None = None


def _times(batch: pa.RecordBatch) -> np.ndarray:
    return pc.fill_null(pc.cast(batch.column("ts"), pa.int64()), 0).to_numpy(zero_copy_only=False)


def _key_at(batch: pa.RecordBatch, row: int) -> Key:
    return batch.column("bucket")[row].as_py(), batch.column("client_key")[row].as_py()


def _key_starts(batch: pa.RecordBatch, key: Key | None) -> np.ndarray:
    """True where a row's client differs from that of the row before; ``key`` came before the first."""
    starts = np.zeros(batch.num_rows, bool)
    starts[0] = key is None or _key_at(batch, 0) != key
    for name in ("bucket", "client_key"):
        column = pc.fill_null(batch.column(name), "")
        starts[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return starts


def accept(times: np.ndarray, starts: np.ndarray, interval: int, entry: int | None) -> np.ndarray:
    """Which requests are accepted; the first ones continue a client last accepted at ``entry``."""
    accepted = starts.copy()
    accepted[1:] |= np.diff(times) >= interval
    if not starts[0]:
        accepted[0] = entry is None or times[0] - entry >= interval
    # A run is an accepted request and those up to the next certain one.
    runs = np.flatnonzero(accepted)
    ends = np.append(runs[1:], len(times))
    long = times[ends - 1] - times[runs] >= interval
    todo = [(start + 1, end, times[start]) for start, end in zip(runs[long], ends[long])]
    if not accepted[0]:
        todo.append((0, runs[0] if len(runs) else len(times), entry))
    for start, end, last in todo:
        burst = times[start:end]
        at = np.searchsorted(burst, last + interval)
        while at < len(burst):
            accepted[start + at] = True
            at = np.searchsorted(burst, burst[at] + interval)
    return accepted


def _settle(batches: Iterator[pa.RecordBatch], interval: int, entries: dict[int, Clock]) -> Iterator[pa.RecordBatch]:
    """Set the accepted flag of a sorted partition.

    Its first client goes on from ``entries``, by partition number, or starts afresh.
    """
    clock, begun = Clock(), False
    for batch in batches:
        if not batch.num_rows:
            continue
        if not begun:
            begun = True
            part = batch.column(_PART)[0].as_py()
            clock = entries.get(part, clock)
        times, starts = _times(batch), _key_starts(batch, clock.key)
        carried = batch.column(_STATE_FLAG).to_numpy(zero_copy_only=False)
        times = _not_before_state(times, starts, carried, clock.time if not starts[0] else None)
        accepted = accept(times, starts, interval, clock.time)
        last_start = np.flatnonzero(starts)[-1] if starts.any() else 0
        latest = np.flatnonzero(accepted[last_start:])
        clock = Clock(_key_at(batch, batch.num_rows - 1),
                      int(times[last_start + latest[-1]]) if len(latest) else clock.time)
        flags = pa.array(accepted | batch.column(PASS_THROUGH).to_numpy(zero_copy_only=False))
        yield batch.set_column(batch.schema.get_field_index(_ACCEPTED), _ACCEPTED, flags)


def _not_before_state(times: np.ndarray, starts: np.ndarray, carried: np.ndarray, entry: int | None) -> np.ndarray:
    """Raise times that lie before the client's carried clock to it; such requests are too early anyway."""
    early = np.flatnonzero((np.diff(times) < 0) & ~starts[1:])
    if not len(early) and (entry is None or times[0] >= entry):
        return times
    times = times.copy()
    bounds = np.append(np.flatnonzero(starts), len(times))
    if entry is not None:
        times[:bounds[0]] = np.maximum(times[:bounds[0]], entry)
    for row in early[carried[early]]:
        end = bounds[np.searchsorted(bounds, row, side="right")]
        times[row:end] = np.maximum(times[row:end], times[row])
    return times


def exit_map(times: np.ndarray, interval: int) -> tuple[np.ndarray, np.ndarray]:
    """Last accepted time of one client's requests, by the earliest time that may be accepted.

    Returns thresholds and exit times: with the first threshold not before
    that earliest time comes the exit time.  Beyond the last threshold nothing
    is accepted.
    """
    following = np.searchsorted(times, times + interval)
    at = np.where(following < len(times), following, np.arange(len(times)))
    while True:                   # follow twice as many accepted requests each time
        further = at[at]
        if (further == at).all():
            break
        at = further
    # A client cannot enter later than at its first request here.
    first = np.arange(min(np.searchsorted(times, times[0] + interval) + 1, len(times)))
    exits = times[at[first]]
    last_of_group = np.append(exits[1:] != exits[:-1], True)
    return times[first][last_of_group], exits[last_of_group]


_OUTLINE = (f"{_PART} int, first_bucket string, first_key string, last_bucket string, last_key string, "
            "first_time bigint, thresholds array<bigint>, exits array<bigint>, last_accepted bigint")


def _outline(batches: Iterator[pa.RecordBatch], interval: int) -> Iterator[pa.RecordBatch]:
    """One row per partition: its first client's exit map and its last client's clock."""
    first = last = part = latest = None
    head: list[np.ndarray] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        if first is None:
            part, first = batch.column(_PART)[0].as_py(), _key_at(batch, 0)
        times, starts = _times(batch), _key_starts(batch, last or first)
        changes = np.flatnonzero(starts)
        if last is None or last == first:
            head.append(times[:changes[0] if len(changes) else None])
        last = _key_at(batch, batch.num_rows - 1)
        accepted = np.flatnonzero(batch.column(_ACCEPTED).to_numpy(zero_copy_only=False)[changes[-1] if len(changes) else 0:])
        if len(accepted):
            latest = int(times[(changes[-1] if len(changes) else 0) + accepted[-1]])
    if first is not None:
        times = np.maximum.accumulate(np.concatenate(head))      # only a carried clock can be later
        thresholds, exits = exit_map(times, interval)
        row = (part, *first, *last, int(times[0]), thresholds.tolist(), exits.tolist(), latest)
        schema = pa.schema([(_PART, pa.int32()), *((name, pa.string()) for name in (
            "first_bucket", "first_key", "last_bucket", "last_key")), ("first_time", pa.int64()),
            ("thresholds", pa.list_(pa.int64())), ("exits", pa.list_(pa.int64())), ("last_accepted", pa.int64())])
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row))], schema=schema)


def entry_clocks(outlines: list, interval: int) -> dict[int, Clock]:
    """The clock with which each partition's first client enters it, where that changes anything."""
    entries: dict[int, Clock] = {}
    clock = Clock()
    for row in sorted(outlines, key=lambda row: row[_PART]):
        first, last = (row["first_bucket"], row["first_key"]), (row["last_bucket"], row["last_key"])
        leaves = row["exits"][0]
        if first == clock.key:
            if row["first_time"] - clock.time < interval:
                entries[row[_PART]] = clock
            at = int(np.searchsorted(row["thresholds"], clock.time + interval))
            leaves = row["exits"][at] if at < len(row["exits"]) else clock.time
        clock = Clock(last, leaves if first == last else row["last_accepted"])
    return entries


def throttle(requests: DataFrame, seconds: float = THROTTLE_SECONDS,
             state: DataFrame | None = None, flag: str | None = None) -> DataFrame:
    """Accepted requests of ``requests`` (columns ``bucket``, ``client_key``,
    ``ts``, ``request_id`` plus any others, which pass through unchanged).

    ``state`` optionally carries ``(bucket, client_key, last_accepted)`` from
    an earlier run, so a slot taken just before one batch still blocks a
    request at the start of the next.  Rows whose ``_pass_through`` column is
    true (when present) are returned untouched: other branches of a pipeline
    can share this one shuffle instead of decoding and shuffling again.  They
    need buckets of their own.  With ``flag``, rejected requests stay too, and
    the column of that name tells them apart.
    """
    interval = int(round(seconds * 1_000_000))
    if interval <= 0:
        raise ValueError(f"the throttle interval must be positive: {seconds}")
    rows = requests.withColumn(_STATE_FLAG, F.lit(False))
    if PASS_THROUGH not in rows.columns:
        rows = rows.withColumn(PASS_THROUGH, F.lit(False))
    if state is not None:
        carried = state.select(
            "bucket", "client_key", F.col("last_accepted").alias("ts"),
            F.lit(None).cast("long").alias("request_id"))
        for field in rows.schema.fields:
            if field.name not in carried.columns:
                carried = carried.withColumn(field.name, F.lit(None).cast(field.dataType))
        carried = carried.select(*rows.columns).withColumn(_STATE_FLAG, F.lit(True)) \
            .withColumn(PASS_THROUGH, F.lit(False))
        rows = rows.unionByName(carried)
    # Carried state sorts first within its key; new rows follow in time order.
    order = ["bucket", "client_key", F.col(_STATE_FLAG).desc(), "ts", "request_id"]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order) \
        .withColumn(_ACCEPTED, F.lit(False)).withColumn(_PART, F.spark_partition_id())
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in ordered.schema.fields])
    fresh = cut_lineage(ordered.mapInArrow(lambda batches: _settle(batches, interval, {}), schema))
    outlines = fresh.where(~F.col(PASS_THROUGH)).select("bucket", "client_key", "ts", _ACCEPTED, _PART) \
        .mapInArrow(lambda batches: _outline(batches, interval), _OUTLINE).collect()     # one row per partition
    entries = entry_clocks(outlines, interval)
    result = fresh
    if entries:
        continued = F.col(_PART).isin(list(entries))
        again = fresh.where(continued).mapInArrow(lambda batches: _settle(batches, interval, entries), schema)
        result = fresh.where(~continued).unionByName(again)
    result = result.where(~F.col(_STATE_FLAG)).drop(_STATE_FLAG, PASS_THROUGH, _PART)
    return result.withColumnRenamed(_ACCEPTED, flag) if flag else result.where(_ACCEPTED).drop(_ACCEPTED)


def throttle_state(accepted: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Last accepted time per (bucket, client_key), merged with earlier state."""
    latest = accepted.groupBy("bucket", "client_key").agg(F.max("ts").alias("last_accepted"))
    if previous is None:
        return latest
    return (latest.unionByName(previous.select("bucket", "client_key", "last_accepted"))
            .groupBy("bucket", "client_key").agg(F.max("last_accepted").alias("last_accepted")))
