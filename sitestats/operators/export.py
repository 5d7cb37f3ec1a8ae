"""CSV and JSON exports of pageviews, events and ranked reports.

Each export is a DataFrame with a ``position`` column plus a writer that
puts the rows, in order, into a single CSV file with fixed headers.  Raw
row exports are capped at the newest 100,000 rows (``TakeOrderedAndProject``
keeps only that many per partition).  Aggregate exports have no cap, so
their positions are numbered with a distributed range sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitestats.operators.ordering import with_position
from sitestats.operators.scope import Scope, in_scope

#: Raw pageview and event exports keep this many of the newest rows.
RAW_EXPORT_LIMIT = 100_000

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

#: Output column -> CSV header, per export.
PAGEVIEW_HEADERS = (("date", "Date"), ("page", "Page"), ("visitor_hash", "Visitor Hash"),
                    ("referrer", "Referrer"), ("country", "Country"), ("device", "Device"),
                    ("browser", "Browser"), ("os", "OS"), ("screen", "Screen"),
                    ("language", "Language"), ("time_on_page", "Time on Page"))
EVENT_HEADERS = (("date", "Date"), ("name", "Name"), ("value", "Value"), ("props", "Props"),
                 ("visitor_hash", "Visitor Hash"), ("page", "Page"), ("country", "Country"),
                 ("device", "Device"), ("browser", "Browser"), ("os", "OS"))
PAGES_HEADERS = (("page", "Page"), ("pageviews", "Pageviews"), ("unique_visitors", "Unique Visitors"))
REFERRER_HEADERS = (("referrer_domain", "Referrer Domain"), ("visitors", "Visitors"), ("pageviews", "Pageviews"))
UTM_HEADERS = (("source", "Source"), ("medium", "Medium"), ("campaign", "Campaign"), ("visitors", "Visitors"))
COUNTRY_HEADERS = (("country_code", "Country Code"), ("visitors", "Visitors"))


def _newest(rows: DataFrame, limit: int) -> DataFrame:
    order = [F.col("created_at").desc(), F.col("id").desc()]
    top = rows.orderBy(*order).limit(limit)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def export_pageviews(hits: DataFrame, scope: Scope, limit: int = RAW_EXPORT_LIMIT) -> DataFrame:
    """The newest pageviews; the referrer column is the referring domain."""
    rows = _newest(in_scope(hits, scope), limit)
    return rows.select(
        "position", F.date_format("created_at", TIME_FORMAT).alias("date"), F.col("page_path").alias("page"),
        "visitor_hash", F.col("referrer_domain").alias("referrer"), F.col("country_code").alias("country"),
        F.col("device_type").alias("device"), "browser", "os", F.col("screen_res").alias("screen"),
        "language", "time_on_page")


def export_events(events: DataFrame, scope: Scope, limit: int = RAW_EXPORT_LIMIT) -> DataFrame:
    """The newest custom events with their props as stored."""
    rows = _newest(in_scope(events, scope), limit)
    return rows.select(
        "position", F.date_format("created_at", TIME_FORMAT).alias("date"), "name", "value", "props",
        "visitor_hash", F.col("page_path").alias("page"), F.col("country_code").alias("country"),
        F.col("device_type").alias("device"), "browser", "os")


def export_pages(hits: DataFrame, scope: Scope) -> DataFrame:
    """Every page with views and unique visitors, by views."""
    counts = (in_scope(hits, scope).groupBy(F.col("page_path").alias("page"))
              .agg(F.count(F.lit(1)).alias("pageviews"), F.countDistinct("visitor_hash").alias("unique_visitors")))
    return with_position(counts, [F.col("pageviews").desc(), F.col("page").asc()])


def export_referrers(hits: DataFrame, scope: Scope) -> DataFrame:
    """Every referring domain with visitors and views, by visitors."""
    counts = (in_scope(hits, scope).where(F.col("referrer_domain").isNotNull())
              .groupBy("referrer_domain")
              .agg(F.countDistinct("visitor_hash").alias("visitors"), F.count(F.lit(1)).alias("pageviews")))
    return with_position(counts, [F.col("visitors").desc(), F.col("referrer_domain").asc()])


def export_utm(hits: DataFrame, scope: Scope) -> DataFrame:
    """Campaign triples with visitors, where source or medium is set."""
    rows = in_scope(hits, scope).where(F.col("utm_source").isNotNull() | F.col("utm_medium").isNotNull())
    counts = (rows.groupBy(F.col("utm_source").alias("source"), F.col("utm_medium").alias("medium"),
                           F.col("utm_campaign").alias("campaign"))
              .agg(F.countDistinct("visitor_hash").alias("visitors")))
    order = [F.col("visitors").desc(), F.col("source").asc_nulls_last(), F.col("medium").asc_nulls_last(),
             F.col("campaign").asc_nulls_last()]
    return with_position(counts, order)


def export_countries(hits: DataFrame, scope: Scope) -> DataFrame:
    """Every country with visitors, by visitors."""
    counts = (in_scope(hits, scope).where(F.col("country_code").isNotNull())
              .groupBy("country_code").agg(F.countDistinct("visitor_hash").alias("visitors")))
    return with_position(counts, [F.col("visitors").desc(), F.col("country_code").asc()])


def write_csv(rows: DataFrame, headers, path: str) -> None:
    """Write ``rows`` in position order to one CSV file with the given headers.

    Fields are quoted only when needed and quotes are doubled; NULL is an
    empty field.  The one task that writes the file also sorts it, as merged
    partitions come in no certain order.
    """
    out = rows.coalesce(1).sortWithinPartitions("position").select(*[F.col(c).alias(h) for c, h in headers])
    (out.write.mode("overwrite")
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("nullValue", "").option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def write_report_json(report: DataFrame, path: str) -> None:
    """Write report rows as JSON lines, every field present (NULL as null)."""
    report.write.mode("overwrite").option("ignoreNullFields", False).json(path)
