"""Moving an old installation into the store from dumps of its database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitestats.sources import schemas
from sitestats.sources.store import FACTS, Store, append_facts, stored_days, with_day
from sitestats.sources.tables import table_exists, table_path


def read_dump(spark: SparkSession, dump_dir: str, table: str) -> DataFrame:
    """One table of a dump, brought to today's columns.

    Dumps of older versions lack columns, which read as null, or whole tables,
    which are empty.  Times may be whole epoch seconds.
    """
    schema = schemas.TABLES[table]
    if not table_exists(spark, dump_dir, table):
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(table_path(dump_dir, table))
    return rows.select(*((F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in schema.fields))


def import_dump(spark: SparkSession, store: Store, dump_dir: str, number: int) -> None:
    """Merge dump ``number`` into the store; of a row in several dumps, the highest number counts.

    Nothing stored is rewritten.  Only rows that no equal or later dump has
    brought are appended, compared within the dump's own days.  Days that
    already hold rows are first marked in the manifest, so that no reader
    ever sees both versions of a row.  A repeated import, or one that follows
    a broken-off run, adds just what is missing.  Rows without an id or a time
    cannot be told apart or stored by day, so a dump that has any is refused.
    """
    for table in FACTS:
        rows = with_day(read_dump(spark, dump_dir, table))
        days = rows.groupBy("day").agg(F.count_if(F.col("id").isNull()).alias("nameless")).collect()  # one short row a day
        if any(row["day"] is None or row["nameless"] for row in days):
            raise ValueError(f"dump {number} has rows without id or time in {table}")
        shared = sorted(day.isoformat() for day in {row["day"] for row in days} & set(stored_days(spark, store.path(table))))
        if shared:
            known = store.revisions(spark, table).where(F.col("day").isin([F.lit(day).cast("date") for day in shared])
                                                        & (F.col("revision") >= number))
            rows = rows.join(known.select("day", "id"), ["day", "id"], "left_anti")
            manifest = store.manifest(spark)
            if set(shared) - set(manifest.revised.get(table, ())):
                store.record(spark, size_bytes=manifest.size_bytes, revised={table: shared})
        append_facts(rows.withColumn("revision", F.lit(number).cast("long")), store.path(table))


def stored_rows(spark: SparkSession, store: Store) -> DataFrame:
    """Pageviews and custom events of a store as one table."""
    nothing = F.lit(None)
    hits = store.read(spark, "hits").select(
        F.lit("hit").alias("kind"), "id", "site", "visitor_hash", "page_path", nothing.cast("string").alias("name"),
        "time_on_page", "last_active_at", "created_at", "day")
    events = store.read(spark, "custom_events").select(
        F.lit("event").alias("kind"), "id", "site", "visitor_hash", "page_path", "name",
        nothing.cast("long").alias("time_on_page"), nothing.cast("timestamp").alias("last_active_at"), "created_at", "day")
    return hits.unionByName(events)
