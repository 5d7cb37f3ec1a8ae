"""Traffic reports over stored pageviews and custom events.

"Visitors" and "uniques" are always the exact number of distinct
``visitor_hash`` values.  The hash rotates daily, so over several days these
count visitor-days.  Every report takes a :class:`Scope` and returns a lazy
DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitestats.functions.numeric import round_ratio, utc_day
from sitestats.operators.ordering import DEFAULT_LIMIT, check_page, paginate, top_per_group, with_position
from sitestats.operators.scope import Scope, in_scope

#: The seven hit dimensions of the dashboard: name -> hits column.
DASHBOARD_DIMENSIONS = (
    ("page", "page_path"),
    ("referrer", "referrer_domain"),
    ("utm_source", "utm_source"),
    ("device_type", "device_type"),
    ("country", "country_code"),
    ("screen", "screen_res"),
    ("language", "language"),
)

#: Device, browser and OS breakdowns show a fixed top 20.
DEVICE_LIMIT = 20

#: Label shown for a custom event without a value.
NO_VALUE = "(no value)"

EVENT_NAME_PATTERN = re.compile(r"[A-Za-z0-9_]{1,64}")


def _day(df: DataFrame) -> Column:
    return F.col("day") if "day" in df.columns else utc_day(F.col("created_at"))


# --------------------------------------------------------------------------
# Headline figures
# --------------------------------------------------------------------------

def _headline(hits: DataFrame, group: list[str]) -> DataFrame:
    """Pageviews, uniques, bounce rate and mean time per ``group``.

    One pass over the rows: a (group, visitor, day) aggregate gives each
    visitor-day's row count and time sums; a (group, visitor) aggregate folds
    the days; the final aggregate counts visitors.  Partial aggregation runs
    before every shuffle, so a hot group never moves its raw rows.
    """
    pairs = (hits.select(*group, "visitor_hash", _day(hits).alias("_day"), "time_on_page")
             .groupBy(*group, "visitor_hash", "_day")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.sum("time_on_page").alias("t_sum"),
                  F.count("time_on_page").alias("t_cnt")))
    visitors = (pairs.groupBy(*group, "visitor_hash")
                .agg(F.sum("n").alias("n"),
                     F.count(F.lit(1)).alias("pairs"),
                     F.count_if(F.col("n") == 1).alias("single_pairs"),
                     F.sum("t_sum").alias("t_sum"),
                     F.sum("t_cnt").alias("t_cnt")))
    agg = visitors.groupBy(*group).agg(
        F.sum("n").alias("pageviews"),
        F.count(F.lit(1)).alias("uniques"),
        F.sum("pairs").alias("pairs"),
        F.sum("single_pairs").alias("single_pairs"),
        F.sum("t_sum").alias("t_sum"),
        F.sum("t_cnt").alias("t_cnt"))
    return agg.select(
        *group,
        F.coalesce(F.col("pageviews"), F.lit(0)).cast("long").alias("pageviews"),
        F.coalesce(F.col("uniques"), F.lit(0)).cast("long").alias("uniques"),
        F.coalesce(round_ratio(F.col("single_pairs"), F.col("pairs"), 4), F.lit(0.0)).alias("bounce_rate"),
        round_ratio(F.col("t_sum"), F.col("t_cnt"), 0).alias("avg_time"))


def summary(hits: DataFrame, scope: Scope) -> DataFrame:
    """One row: pageviews, uniques, bounce rate, mean time on page, approximate.

    The bounce rate is the share of (visitor, day) pairs with exactly one
    pageview, to 4 places; 0 without data.  A visitor seen on two sites the
    same day forms one pair.  The mean time is rounded to whole seconds and
    NULL when no pageview has a time.
    """
    return _headline(in_scope(hits, scope), []).withColumn("approximate", F.lit(False))


def summary_by_site(hits: DataFrame, scope: Scope) -> DataFrame:
    """Headline figures of every site in one job (bounce pairs counted per site)."""
    return _headline(in_scope(hits, scope), ["site"])


def summary_approx(hits: DataFrame, scope: Scope, rsd: float = 0.005) -> DataFrame:
    """Exact pageviews and HyperLogLog++ uniques for very large scopes.

    With ``rsd=0.005`` the estimate's standard error is about 0.4%, so it is
    within 2% of the exact count with overwhelming probability, and each
    partial aggregate is a fixed 64 KB sketch whatever the data size.
    """
    return (in_scope(hits, scope)
            .agg(F.count(F.lit(1)).alias("pageviews"),
                 F.approx_count_distinct("visitor_hash", rsd).cast("double").alias("uniques"))
            .withColumn("approximate", F.lit(True)))


def daily_series_approx(hits: DataFrame, scope: Scope, rsd: float = 0.005) -> DataFrame:
    """Per UTC day with data: exact pageviews and approximate uniques."""
    scoped = in_scope(hits, scope)
    return (scoped.groupBy(_day(scoped).alias("date"))
            .agg(F.count(F.lit(1)).alias("pageviews"),
                 F.approx_count_distinct("visitor_hash", rsd).cast("double").alias("uniques")))


# --------------------------------------------------------------------------
# Ranked breakdowns
# --------------------------------------------------------------------------

def counts_by(hits: DataFrame, column: str, alias: str) -> DataFrame:
    """Views and distinct visitors per non-null value of ``column``."""
    return (hits.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias(alias))
            .agg(F.count(F.lit(1)).alias("views"),
                 F.countDistinct("visitor_hash").alias("visitors")))


def top_pages(hits: DataFrame, scope: Scope, limit: int = DEFAULT_LIMIT, offset: int = 0) -> DataFrame:
    """Pages by views: page_path, views, uniques, rank."""
    counts = counts_by(in_scope(hits, scope), "page_path", "page_path")
    ranked = paginate(counts, [F.col("views").desc(), F.col("page_path").asc()], limit, offset)
    return ranked.select("page_path", "views", F.col("visitors").alias("uniques"), "rank")


def top_referrers(hits: DataFrame, scope: Scope, limit: int = DEFAULT_LIMIT, offset: int = 0) -> DataFrame:
    """Referring domains by visitors, direct traffic (NULL) excluded."""
    counts = counts_by(in_scope(hits, scope), "referrer_domain", "domain")
    ranked = paginate(counts, [F.col("visitors").desc(), F.col("domain").asc()], limit, offset)
    return ranked.select("domain", "visitors", "views", "rank")


UTM_GROUPS = {"source": "utm_source", "medium": "utm_medium", "campaign": "utm_campaign"}


def utm_breakdown(hits: DataFrame, scope: Scope, group: str = "source",
                  limit: int = DEFAULT_LIMIT, offset: int = 0) -> DataFrame:
    """Campaign sources, mediums or campaigns by visitors; NULL excluded."""
    counts = counts_by(in_scope(hits, scope), UTM_GROUPS[group], "name")
    ranked = paginate(counts, [F.col("visitors").desc(), F.col("name").asc()], limit, offset)
    return ranked.select("name", "visitors", "views", "rank")


DEVICE_GROUPS = {"type": "device_type", "browser": "browser", "os": "os"}


def device_breakdown(hits: DataFrame, scope: Scope, group: str = "type") -> DataFrame:
    """Visitors per device type, browser or OS: a fixed top 20."""
    counts = counts_by(in_scope(hits, scope), DEVICE_GROUPS[group], "name")
    ranked = paginate(counts, [F.col("visitors").desc(), F.col("name").asc()], DEVICE_LIMIT, 0)
    return ranked.select("name", "visitors", "rank")


def _visitor_ranking(hits: DataFrame, scope: Scope, column: str, alias: str,
                     limit: int, offset: int) -> DataFrame:
    counts = counts_by(in_scope(hits, scope), column, alias)
    ranked = paginate(counts, [F.col("visitors").desc(), F.col(alias).asc()], limit, offset)
    return ranked.select(alias, "visitors", "rank")


def top_countries(hits: DataFrame, scope: Scope, limit: int = DEFAULT_LIMIT, offset: int = 0) -> DataFrame:
    """Countries by visitors: code, visitors, rank."""
    return _visitor_ranking(hits, scope, "country_code", "code", limit, offset)


def top_screens(hits: DataFrame, scope: Scope, limit: int = DEFAULT_LIMIT, offset: int = 0) -> DataFrame:
    """Screen resolutions by visitors ('0x0' is a value like any other)."""
    return _visitor_ranking(hits, scope, "screen_res", "resolution", limit, offset)


def top_languages(hits: DataFrame, scope: Scope, limit: int = DEFAULT_LIMIT, offset: int = 0) -> DataFrame:
    """Browser languages by visitors; tags are not normalised."""
    return _visitor_ranking(hits, scope, "language", "lang", limit, offset)


def all_breakdowns(hits: DataFrame, scope: Scope) -> DataFrame:
    """The dashboard's seven ranked breakdowns in one job.

    One scan unpivots each pageview into (dimension, value) pairs; a single
    aggregate counts views and visitors; a per-dimension window keeps the top
    50 (top 20 device types).  Pages rank by views, the rest by visitors.
    """
    scoped = in_scope(hits, scope)
    pairs = F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(col).alias("value"))
                      for name, col in DASHBOARD_DIMENSIONS])
    long = (scoped.select("visitor_hash", F.inline(pairs))
            .where(F.col("value").isNotNull()))
    counts = (long.groupBy("dimension", "value")
              .agg(F.count(F.lit(1)).alias("views"),
                   F.countDistinct("visitor_hash").alias("visitors")))
    measure = F.when(F.col("dimension") == "page", F.col("views")).otherwise(F.col("visitors"))
    ranked = top_per_group(counts, ["dimension"], [measure.desc(), F.col("value").asc()], DEFAULT_LIMIT)
    ranked = ranked.where((F.col("dimension") != "device_type") | (F.col("rank") <= DEVICE_LIMIT))
    return ranked.select("dimension", "value", "views", "visitors", F.col("rank").cast("int"))


#: Reports of ``site_report`` and the pageview column each one ranks.
SITE_REPORTS = {
    "pages": "page_path", "referrers": "referrer_domain", "utm": "utm_source", "devices": "device_type",
    "countries": "country_code", "screens": "screen_res", "languages": "language",
}


def site_report(hits: DataFrame, events: DataFrame, scope: Scope, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """All ranked tables of a scope, custom events included, up to ``limit`` rows each.

    Pages and events rank by how often they occur, the others by visitors.
    """
    limit, _ = check_page(limit, 0)
    pairs = F.array(*(F.struct(F.lit(report).alias("report"), F.col(column).alias("name"))
                      for report, column in SITE_REPORTS.items()))
    named = in_scope(hits, scope).select("visitor_hash", F.inline(pairs)).unionByName(
        in_scope(events, scope).select("visitor_hash", F.lit("events").alias("report"), "name"))
    counts = named.where(F.col("name").isNotNull()).groupBy("report", "name").agg(
        F.count("*").alias("total"), F.countDistinct("visitor_hash").alias("visitors"))
    measure = F.when(F.col("report").isin("pages", "events"), F.col("total")).otherwise(F.col("visitors"))
    ranked = top_per_group(counts, ["report"], [measure.desc(), F.col("name").asc()], limit)
    return ranked.where((F.col("report") != "devices") | (F.col("rank") <= DEVICE_LIMIT)).select(
        "report", "name", "total", "visitors", F.col("rank").cast("int"))


def top_pages_by_site(hits: DataFrame, scope: Scope, k: int = 10) -> DataFrame:
    """The ``k`` most viewed pages of every site."""
    scoped = in_scope(hits, scope)
    counts = (scoped.groupBy("site", "page_path")
              .agg(F.count(F.lit(1)).alias("views"), F.countDistinct("visitor_hash").alias("uniques")))
    ranked = top_per_group(counts, ["site"], [F.col("views").desc(), F.col("page_path").asc()], k)
    return ranked.select("site", "page_path", "views", "uniques", F.col("rank").cast("int"))


# --------------------------------------------------------------------------
# Shares, intensity and labels on returned rows
# --------------------------------------------------------------------------

def with_share(report: DataFrame, measure: str = "visitors", name: str = "share") -> DataFrame:
    """Each row's percentage of the returned rows' total, half up to 1 place.

    Runs on an already limited report (at most 500 rows), so the
    unpartitioned window is bounded.
    """
    total = F.sum(measure).over(Window.partitionBy(F.lit(1)))
    return report.withColumn(name, F.coalesce(round_ratio(F.col(measure) * 100, total, 1), F.lit(0.0)))


def with_intensity(report: DataFrame, measure: str = "visitors", name: str = "intensity") -> DataFrame:
    """Each row's measure over the largest returned row's (the top row has 1.0)."""
    top = F.max(measure).over(Window.partitionBy(F.lit(1)))
    return report.withColumn(name, F.try_divide(F.col(measure).cast("double"), top.cast("double")))


def with_country_name(report: DataFrame, names: DataFrame, code_col: str = "code") -> DataFrame:
    """Label each country as 'Name (CODE)', or the code alone without a name.

    The name table has one row per country code; it is broadcast after a
    size check.
    """
    lookup = names.select(F.col("code").alias("_code"), F.col("name").alias("_name")).dropDuplicates(["_code"])
    joined = report.join(lookup, F.col(code_col) == F.col("_code"), "left")
    label = F.when(F.col("_name").isNotNull(),
                   F.concat(F.col("_name"), F.lit(" ("), F.col(code_col), F.lit(")"))).otherwise(F.col(code_col))
    return joined.withColumn("label", label).drop("_code", "_name")


# --------------------------------------------------------------------------
# Custom events
# --------------------------------------------------------------------------

def top_events(events: DataFrame, scope: Scope, limit: int = DEFAULT_LIMIT, offset: int = 0) -> DataFrame:
    """Event names by count, with unique visitors."""
    counts = (in_scope(events, scope).groupBy("name")
              .agg(F.count(F.lit(1)).alias("count"), F.countDistinct("visitor_hash").alias("uniques")))
    return paginate(counts, [F.col("count").desc(), F.col("name").asc()], limit, offset)


def check_event_name(name: str) -> str:
    """A malformed event name is an error, not an empty report."""
    if not isinstance(name, str) or not EVENT_NAME_PATTERN.fullmatch(name):
        raise ValueError(f"invalid event name: {name!r}")
    return name


def _value_label() -> Column:
    return F.when(F.col("value").isNull() | (F.col("value") == ""), F.lit(NO_VALUE)).otherwise(F.col("value"))


def event_values(events: DataFrame, scope: Scope, name: str,
                 limit: int = DEFAULT_LIMIT, offset: int = 0) -> DataFrame:
    """Values of one event by count; a missing or empty value shows as '(no value)'."""
    check_event_name(name)
    counts = (in_scope(events, scope).where(F.col("name") == name)
              .groupBy(_value_label().alias("value"))
              .agg(F.count(F.lit(1)).alias("count"), F.countDistinct("visitor_hash").alias("uniques")))
    return paginate(counts, [F.col("count").desc(), F.col("value").asc()], limit, offset)


def event_values_by_name(events: DataFrame, scope: Scope, k: int = DEFAULT_LIMIT) -> DataFrame:
    """For every event name, its top ``k`` values by count, in one job."""
    counts = (in_scope(events, scope)
              .groupBy("name", _value_label().alias("value"))
              .agg(F.count(F.lit(1)).alias("count"), F.countDistinct("visitor_hash").alias("uniques")))
    ranked = top_per_group(counts, ["name"], [F.col("count").desc(), F.col("value").asc()], k)
    return ranked.select("name", "value", "count", "uniques", F.col("rank").cast("int"))


# --------------------------------------------------------------------------
# Live visitors and the site list
# --------------------------------------------------------------------------

def live_visitors(hits: DataFrame, as_of: dt.datetime, minutes: int = 5,
                  sites: tuple[str, ...] = ()) -> DataFrame:
    """Visitors active in the ``minutes`` before ``as_of``, both ends inclusive.

    Active means ``created_at`` or ``last_active_at`` in the window.  Custom
    events do not count.
    """
    lo = as_of - dt.timedelta(minutes=minutes)
    lo_lit, hi_lit = F.lit(lo), F.lit(as_of)
    active = (F.col("created_at").between(lo_lit, hi_lit)
              | F.col("last_active_at").between(lo_lit, hi_lit))
    rows = hits.where(active)
    if sites:
        rows = rows.where(F.col("site").isin(list(sites)))
    return rows.agg(F.countDistinct("visitor_hash").alias("visitors"))


def list_sites(hits: DataFrame, domains: DataFrame) -> DataFrame:
    """Tracked sites and allow-list entries, sorted ignoring case.

    Both sides are de-duplicated before the union, so only distinct site
    names are shuffled.
    """
    tracked = hits.select("site").where(F.col("site").isNotNull() & (F.col("site") != "")).distinct()
    listed = domains.select(F.lower("domain").alias("site")).where(F.col("site").isNotNull()).distinct()
    sites = tracked.union(listed).distinct()
    return with_position(sites, [F.lower("site").asc(), F.col("site").asc()])


def week_over_week(hits: DataFrame, events: DataFrame, week: Scope) -> DataFrame:
    """Pageviews, visitors and events of every site in ``week`` and in the period of equal length before it.

    ``pageviews_change`` is the growth as a share of the period before, NULL without pageviews there.
    """
    length = week.date_to - week.date_from + dt.timedelta(days=1)
    both = Scope(week.date_from - length, week.date_to, week.sites)
    current = (F.col("created_at") >= F.lit(week.start)).alias("current")
    visitors = in_scope(hits, both).groupBy("site", current, "visitor_hash").agg(F.count(F.lit(1)).alias("n"))
    views = visitors.groupBy("site", "current").agg(F.sum("n").alias("pageviews"), F.count(F.lit(1)).alias("visitors"),
                                                    F.lit(0).cast("long").alias("events"))
    counted = in_scope(events, both).groupBy("site", current).agg(F.count(F.lit(1)).alias("events")).select(
        "site", "current", F.lit(0).cast("long").alias("pageviews"), F.lit(0).cast("long").alias("visitors"), "events")
    columns = [F.sum(F.when(F.col("current") == now, F.col(name)).otherwise(0)).alias(prefix + name)
               for name in ("pageviews", "visitors", "events") for prefix, now in (("", True), ("prev_", False))]
    before = F.col("prev_pageviews")
    return views.unionByName(counted).groupBy("site").agg(*columns).withColumn(
        "pageviews_change", F.when(before > 0, (F.col("pageviews") - before) / before))
