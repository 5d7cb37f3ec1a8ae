"""The fact store: pageviews, custom events and daily summaries as Parquet.

Pageviews and events are partitioned by ``day`` (UTC date of created_at), so
range filters prune whole partitions and retention ends whole days.
Summaries are append-only.  A store lives under one root folder:

    <root>/_manifest/<version>.json

    <root>/hits/day=YYYY-MM-DD/...
    <root>/custom_events/day=YYYY-MM-DD/...
    <root>/daily_summaries/...
    <root>/salts/...
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sitestats.functions.numeric import utc_day
from sitestats.sources import files, schemas
from sitestats.sources.tables import _exists, read_table


#: Store roots created by this process; only their partitions may be deleted.
_CREATED_ROOTS: set[str] = set()

#: Tables that are partitioned by day.
FACTS = ("hits", "custom_events")


@dataclass(frozen=True)
class Manifest:
    """What a store remembers between runs.

    ``raw_from`` is the first day whose pageviews and events are kept (None
    keeps all); ``size_bytes`` is the size that the last maintenance run
    measured.  ``revised`` names the days of each table in which a later import
    may have replaced rows.  Every change is a new version, written as a whole.
    """

    version: int = 0
    raw_from: str | None = None
    size_bytes: int | None = None
    revised: dict[str, list[str]] = field(default_factory=dict)

    @property
    def cutoff(self) -> dt.date | None:
        return dt.date.fromisoformat(self.raw_from) if self.raw_from else None


@dataclass(frozen=True)
class Store:
    """Paths of one store's tables."""

    root: str

    @classmethod
    def create(cls, root: str) -> "Store":
        """A new store at ``root`` (a fresh folder), owned by this run."""
        _CREATED_ROOTS.add(root.rstrip("/"))
        return cls(root)

    @property
    def made_here(self) -> bool:
        """Whether this process made the store, and so may delete in it."""
        return self.root.rstrip("/") in _CREATED_ROOTS

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Store":
        """A store that an earlier run made; folders without a manifest are refused."""
        store = cls(root)
        if not store.manifest(spark).version:
            raise PermissionError(f"no store manifest in {root}")
        return store

    def manifest(self, spark: SparkSession) -> Manifest:
        """The latest manifest, or an empty one of version 0."""
        versions = [name for name in files.names(spark, self.path("_manifest")) if name.endswith(".json") and name[0] != "."]
        return Manifest(**json.loads(files.read_text(spark, self.path(f"_manifest/{versions[-1]}")))) if versions else Manifest()

    def record(self, spark: SparkSession, raw_from: dt.date | None = None, size_bytes: int | None = None,
               revised: dict[str, list[str]] | None = None) -> Manifest:
        """Write the next manifest.  Days that were given up never come back, and revised days stay so.

        Two runs at the same time are an error, because only one of them can write a version.
        """
        last = self.manifest(spark)
        cutoff = max(filter(None, (last.cutoff, raw_from)), default=None)
        days = {table: sorted({*last.revised.get(table, ()), *(revised or {}).get(table, ())})
                for table in {*last.revised, *(revised or {})}}
        following = Manifest(last.version + 1, cutoff.isoformat() if cutoff else None, size_bytes, days)
        if not files.write_new(spark, self.path(f"_manifest/{following.version:010d}.json"), json.dumps(asdict(following))):
            raise RuntimeError(f"another run changed the store in {self.root}")
        return following

    def size(self, spark: SparkSession) -> int:
        """Bytes on disk of everything that reports can still read."""
        cutoff = self.manifest(spark).cutoff
        days = [f"{table}/day={day}" for table in FACTS for day in stored_days(spark, self.path(table))
                if cutoff is None or day >= cutoff]
        return sum(files.size(spark, self.path(part)) for part in [*days, "daily_summaries", "salts"])

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def exists(self, spark: SparkSession, table: str) -> bool:
        return _exists(spark, self.path(table))

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a store table with its declared schema (empty if absent).

        Days before the manifest's cutoff are pruned, whether or not their files still exist.
        Of a row that several imports brought, the latest revision counts; only revised days are grouped for that.
        """
        schema = {"hits": schemas.HITS_STORED, "custom_events": schemas.CUSTOM_EVENTS_STORED,
                  "daily_summaries": schemas.DAILY_SUMMARIES, "salts": schemas.SALTS}[table]
        if not self.exists(spark, table):
            return spark.createDataFrame([], schema)
        manifest = self.manifest(spark) if table in FACTS else Manifest()
        days = [dt.date.fromisoformat(day) for day in manifest.revised.get(table, ())]
        if days:
            rows = self.revisions(spark, table)
            again = F.coalesce(F.col("day").isin(days), F.lit(False))
            latest = rows.where(again).groupBy("id").agg(
                F.max_by(F.struct(*schema.names), F.coalesce("revision", F.lit(-1))).alias("row")).select("row.*")
            rows = rows.where(~again).select(*schema.names).unionByName(latest)
        else:
            rows = spark.read.schema(schema).parquet(self.path(table))
        return rows if manifest.cutoff is None else rows.where(F.col("day") >= F.lit(manifest.cutoff))

    def revisions(self, spark: SparkSession, table: str) -> DataFrame:
        """All stored rows of a fact table, replaced ones too, with their ``revision`` (null: never imported)."""
        schema = schemas.HITS_STORED if table == "hits" else schemas.CUSTOM_EVENTS_STORED
        with_revision = StructType([*schema.fields, StructField("revision", LongType())])
        if not self.exists(spark, table):
            return spark.createDataFrame([], with_revision)
        return spark.read.schema(with_revision).parquet(self.path(table))


def with_day(facts: DataFrame) -> DataFrame:
    """Add the ``day`` partition column when missing."""
    if "day" in facts.columns:
        return facts
    return facts.withColumn("day", utc_day(F.col("created_at")))


def append_facts(facts: DataFrame, path: str) -> None:
    """Append pageview or event rows, partitioned by day.

    Rows of one day are brought together first, so that a task writes few
    days; Spark splits a large day over several tasks.
    """
    with_day(facts).hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(path)


def overwrite_days(facts: DataFrame, path: str) -> None:
    """Replace exactly the day partitions present in ``facts`` (others untouched).

    Used to merge late updates (beacons) into stored rows of their day and to
    make a rerun of one day's batch idempotent.
    """
    (with_day(facts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def append_summaries(rows: DataFrame, path: str) -> None:
    rows.select(*[f.name for f in schemas.DAILY_SUMMARIES.fields]).write.mode("append").parquet(path)


def import_tables(spark: SparkSession, tables_dir: str, store: Store,
                  tables=("hits", "custom_events", "daily_summaries")) -> Store:
    """Load a folder of exported tables into a store (facts partitioned by day)."""
    for name in tables:
        df = read_table(spark, tables_dir, name)
        if name in ("hits", "custom_events"):
            append_facts(df, store.path(name))
        else:
            df.write.mode("append").parquet(store.path(name))
    store.record(spark)
    return store


def stored_days(spark: SparkSession, path: str) -> list[dt.date]:
    """Day partitions present under a fact table folder (metadata only)."""
    return [dt.date.fromisoformat(name[4:]) for name in files.names(spark, path) if name.startswith("day=")]


def drop_days_before(spark: SparkSession, path: str, cutoff: dt.date) -> list[dt.date]:
    """Delete whole day partitions older than ``cutoff``; returns the days removed.

    Only ``day=`` folders of a store created by this run are touched; any
    other path is refused.
    """
    if not any(path.rstrip("/").startswith(root + "/") for root in _CREATED_ROOTS):
        raise PermissionError(f"refusing to delete partitions outside a store created by this run: {path}")
    jvm = spark.sparkContext._jvm
    removed = []
    for day in stored_days(spark, path):
        if day < cutoff:
            hpath = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/day={day.isoformat()}")
            fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
            fs.delete(hpath, True)
            removed.append(day)
    return removed
