"""Daily rollup of pageviews into summaries, and reports that read them.

Old pageviews are rolled into one summary row per (date, site) before they
expire.  Long-range reports then read summaries for days before the
retention cutoff and raw pageviews from the cutoff on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitestats.functions.numeric import round_ratio, utc_day
from sitestats.operators import reports
from sitestats.operators.ordering import top_per_group
from sitestats.operators.scope import Scope, in_scope
from sitestats.sources.schemas import DAILY_SUMMARIES, SUMMARY_TOP_COLUMNS

UTC = dt.timezone.utc

#: Campaign triples kept per summary row.
UTM_LIMIT = 50


def retention_cutoff(as_of: dt.datetime, days: int) -> dt.date:
    """First UTC day whose raw rows are kept: the date of ``as_of - days``."""
    return (as_of - dt.timedelta(days=days)).astimezone(UTC).date()


def _day_start(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(), UTC)


def _with_date(hits: DataFrame) -> DataFrame:
    date = F.col("day") if "day" in hits.columns else utc_day(F.col("created_at"))
    return hits.withColumn("date", date)


def before(df: DataFrame, cutoff: dt.date) -> DataFrame:
    """Rows of UTC days before ``cutoff`` (prunes ``day`` partitions when stored)."""
    out = df.where(F.col("created_at") < F.lit(_day_start(cutoff)))
    if "day" in df.columns:
        out = out.where(F.col("day") < F.lit(cutoff))
    return out


def daily_rollup(hits: DataFrame) -> DataFrame:
    """Per (date, site) with rows: pageviews, unique visitors, bounce rate, mean time.

    Bounce rate is visitors with exactly one pageview that day and site over
    unique visitors (4 places); the mean time on page has 1 place and is NULL
    without times.  A (date, site, visitor) aggregate feeds a (date, site)
    aggregate; both pre-aggregate before their shuffles.
    """
    visitors = (_with_date(hits)
                .groupBy("date", "site", "visitor_hash")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.sum("time_on_page").alias("t_sum"),
                     F.count("time_on_page").alias("t_cnt")))
    days = visitors.groupBy("date", "site").agg(
        F.sum("n").alias("pageviews"),
        F.count(F.lit(1)).alias("unique_visitors"),
        F.count_if(F.col("n") == 1).alias("singles"),
        F.sum("t_sum").alias("t_sum"),
        F.sum("t_cnt").alias("t_cnt"))
    return days.select(
        "date", "site",
        F.col("pageviews").cast("long"), F.col("unique_visitors").cast("long"),
        round_ratio(F.col("singles"), F.col("unique_visitors"), 4).alias("bounce_rate"),
        round_ratio(F.col("t_sum"), F.col("t_cnt"), 1).alias("avg_time_on_page"))


def daily_top_values(hits: DataFrame) -> DataFrame:
    """Per (date, site, dimension), the top values by distinct visitors.

    Every value including NULL forms a group; groups rank by visitors, then
    value with NULL last; the first k are kept and then the NULL group is
    dropped (so a highly ranked NULL leaves k-1 rows), and the survivors are
    renumbered.  One scan unpivots the eight dimensions; a constant top-50
    filter lets Catalyst cut each partition's groups before the shuffle.
    """
    dims = F.array(*[F.struct(F.lit(col).alias("dimension"), F.col(col).alias("value"))
                     for _, col, _ in SUMMARY_TOP_COLUMNS])
    long = _with_date(hits).select("date", "site", "visitor_hash", F.inline(dims))
    counts = (long.groupBy("date", "site", "dimension", "value")
              .agg(F.countDistinct("visitor_hash").alias("visitors")))
    order = [F.col("visitors").desc(), F.col("value").asc_nulls_last()]
    top = top_per_group(counts, ["date", "site", "dimension"], order, 50, rank_col="_r")
    limit = F.lit(50)
    for _, col, k in SUMMARY_TOP_COLUMNS:
        limit = F.when(F.col("dimension") == col, F.lit(k)).otherwise(limit)
    kept = top.where((F.col("_r") <= limit) & F.col("value").isNotNull()).drop("_r")
    ranked = top_per_group(kept, ["date", "site", "dimension"], order, 50)
    return ranked.select("date", "site", "dimension", "value", "visitors", F.col("rank").cast("int"))


def daily_top_utm(hits: DataFrame) -> DataFrame:
    """Per (date, site), the top 50 campaign triples by distinct visitors.

    Rows take part when any of source, medium or campaign is set; NULL is a
    valid part of a triple.
    """
    rows = _with_date(hits).where(F.col("utm_source").isNotNull() | F.col("utm_medium").isNotNull()
                                  | F.col("utm_campaign").isNotNull())
    counts = (rows.groupBy("date", "site", F.col("utm_source").alias("source"),
                           F.col("utm_medium").alias("medium"), F.col("utm_campaign").alias("campaign"))
              .agg(F.countDistinct("visitor_hash").alias("count")))
    order = [F.col("count").desc(), F.col("source").asc_nulls_last(),
             F.col("medium").asc_nulls_last(), F.col("campaign").asc_nulls_last()]
    ranked = top_per_group(counts, ["date", "site"], order, UTM_LIMIT)
    return ranked.select("date", "site", "source", "medium", "campaign", "count", F.col("rank").cast("int"))


#: Marks the groups that count a site's whole day, and those of campaign triples.
_WHOLE, _CAMPAIGN = "*", "campaign"


def _summary_groups(hits: DataFrame) -> DataFrame:
    """Figures of every (date, site, dimension, value), from one scan and one aggregate.

    ``value`` is a struct of three texts.  Campaigns fill it with source, medium
    and campaign, other dimensions only its first field, and the whole day none.
    """
    nothing = F.lit(None).cast("string")

    def group(name: str, *fields: Column) -> Column:
        texts = [*fields, *[nothing] * (3 - len(fields))]
        return F.struct(F.lit(name).alias("dimension"),
                        F.struct(*(text.alias(field) for text, field in zip(texts, "abc"))).alias("value"))

    campaign = [F.col(name) for name in ("utm_source", "utm_medium", "utm_campaign")]
    groups = [group(_WHOLE), *(group(column, F.col(column)) for _, column, _ in SUMMARY_TOP_COLUMNS)]
    tagged = F.coalesce(*campaign).isNotNull()
    groups = F.when(tagged, F.array(*groups, group(_CAMPAIGN, *campaign))).otherwise(F.array(*groups))
    whole = F.col("dimension") == _WHOLE
    visitors = _with_date(hits).select("date", "site", "visitor_hash", "time_on_page", F.inline(groups)).groupBy(
        "date", "site", "dimension", "value", "visitor_hash").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(whole, F.col("time_on_page"))).alias("t_sum"),
        F.count(F.when(whole, F.col("time_on_page"))).alias("t_cnt"))
    return visitors.groupBy("date", "site", "dimension", "value").agg(
        F.count(F.lit(1)).alias("visitors"), F.sum("n").alias("pageviews"), F.count_if(F.col("n") == 1).alias("singles"),
        F.sum("t_sum").alias("t_sum"), F.sum("t_cnt").alias("t_cnt"))


def summary_rows(hits: DataFrame) -> DataFrame:
    """Full daily-summary rows (figures and ranked arrays) for every (date, site) of ``hits``.

    The ranked arrays follow :func:`daily_top_values` and :func:`daily_top_utm`.
    """
    order = [F.col("visitors").desc(), *(F.col(f"value.{field}").asc_nulls_last() for field in "abc")]
    top = top_per_group(_summary_groups(hits), ["date", "site", "dimension"], order, max(UTM_LIMIT, 50))

    def ranked(dimension: str, k: int, entry: Column) -> Column:
        keep = (F.col("dimension") == dimension) & (F.col("rank") <= k)
        if dimension != _CAMPAIGN:
            keep &= F.col("value.a").isNotNull()
        return F.transform(F.sort_array(F.collect_list(F.when(keep, F.struct("rank", entry.alias("entry"))))),
                           lambda item: item["entry"])

    def whole(name: str) -> Column:
        return F.max(F.when(F.col("dimension") == _WHOLE, F.col(name))).alias(name)

    value = F.struct(F.col("value.a").alias("value"), F.col("visitors"))
    triple = F.struct(F.col("value.a").alias("source"), F.col("value.b").alias("medium"),
                      F.col("value.c").alias("campaign"), F.col("visitors").alias("count"))
    rows = top.groupBy("date", "site").agg(
        whole("pageviews"), whole("visitors").alias("unique_visitors"), whole("singles"), whole("t_sum"), whole("t_cnt"),
        *(ranked(column, k, value).alias(name) for name, column, k in SUMMARY_TOP_COLUMNS),
        ranked(_CAMPAIGN, UTM_LIMIT, triple).alias("utm_summary"))
    figures = rows.withColumn("bounce_rate", round_ratio(F.col("singles"), F.col("unique_visitors"), 4)).withColumn(
        "avg_time_on_page", round_ratio(F.col("t_sum"), F.col("t_cnt"), 1))
    return figures.select(*(F.col(field.name).cast(field.dataType) for field in DAILY_SUMMARIES.fields))


def missing_summaries(hits: DataFrame, summaries: DataFrame, cutoff: dt.date) -> DataFrame:
    """Summary rows for expired (date, site) pairs of ``hits`` that have none yet.

    Expired hits are anti-joined with the existing summary keys before any
    aggregation, so days already summarised are never recomputed.  The key
    table grows with sites times days; Spark broadcasts it only while it is
    under the broadcast threshold and sort-merges otherwise.
    """
    keys = summaries.select("date", "site").distinct()
    expired = _with_date(before(hits, cutoff)).join(keys, ["date", "site"], "left_anti")
    return summary_rows(expired.drop("date"))


def _summary_figures(hits: DataFrame, summaries: DataFrame, cutoff: dt.date) -> DataFrame:
    """Existing summaries plus the rows a summary update would add (figures only)."""
    keys = summaries.select("date", "site").distinct()
    expired = _with_date(before(hits, cutoff)).join(keys, ["date", "site"], "left_anti")
    added = daily_rollup(expired.drop("date"))
    cols = ["date", "site", "pageviews", "unique_visitors", "bounce_rate", "avg_time_on_page"]
    return summaries.select(*cols).unionByName(added.select(*cols))


def summary_tiered(hits: DataFrame, summaries: DataFrame, scope: Scope, as_of: dt.datetime,
                   retention_days: int) -> DataFrame:
    """Headline figures for a range reaching back before the retention cutoff.

    Summary rows serve days before the cutoff and respect the range end; raw
    pageviews serve days from the cutoff.  pageviews and uniques add up;
    the bounce rate is the unweighted mean of the summary rates (4 places,
    0 without any); the mean time averages the summary means (NULL as 0) and
    the raw mean over n + 1 parts, rounded to whole seconds; ``approximate``
    says whether any summary rate took part.
    """
    cutoff = retention_cutoff(as_of, retention_days)
    old_to = min(scope.date_to, cutoff - dt.timedelta(days=1))
    figures = _summary_figures(hits, summaries, cutoff)
    if scope.sites:
        figures = figures.where(F.col("site").isin(list(scope.sites)))
    old = (figures.where(F.col("date").between(F.lit(scope.date_from), F.lit(old_to)))
           .agg(F.sum("pageviews").alias("s_pv"),
                F.sum("unique_visitors").alias("s_uv"),
                F.count("bounce_rate").alias("n"),
                F.sum(F.col("bounce_rate").cast("decimal(20,4)") * 10000).cast("long").alias("s_bounce"),
                F.sum(F.coalesce(F.col("avg_time_on_page").cast("decimal(20,1)") * 10, F.lit(0))).cast("long")
                .alias("s_time10")))
    raw_from = max(scope.date_from, cutoff)
    raw = in_scope(hits, Scope(raw_from, max(raw_from, scope.date_to), scope.sites))
    if scope.date_to < cutoff:
        raw = raw.where(F.lit(False))
    recent = raw.agg(F.count(F.lit(1)).alias("r_pv"),
                     F.countDistinct("visitor_hash").alias("r_uv"),
                     F.sum("time_on_page").alias("r_tsum"),
                     F.count("time_on_page").alias("r_tcnt"))
    both = old.crossJoin(recent)
    n = F.col("n")
    s_time10 = F.coalesce(F.col("s_time10"), F.lit(0))
    r_tsum = F.coalesce(F.col("r_tsum"), F.lit(0))
    r_tcnt = F.col("r_tcnt")
    # (s_time10 / 10 + r_tsum / r_tcnt) / (n + 1), as one exact integer ratio.
    num = F.when(r_tcnt > 0, s_time10.cast("decimal(38,0)") * r_tcnt + r_tsum.cast("decimal(38,0)") * 10) \
        .otherwise(s_time10.cast("decimal(38,0)"))
    den = F.when(r_tcnt > 0, r_tcnt.cast("decimal(38,0)") * 10 * (n + 1)) \
        .otherwise(F.lit(10).cast("decimal(38,0)") * (n + 1))
    avg_time = F.when((r_tcnt == 0) & (s_time10 == 0), F.lit(None).cast("double")) \
        .otherwise(round_ratio(num, den, 0))
    return both.select(
        (F.coalesce(F.col("s_pv"), F.lit(0)) + F.col("r_pv")).cast("long").alias("pageviews"),
        (F.coalesce(F.col("s_uv"), F.lit(0)) + F.col("r_uv")).cast("long").alias("uniques"),
        F.coalesce(round_ratio(F.col("s_bounce"), n * 10000, 4), F.lit(0.0)).alias("bounce_rate"),
        avg_time.alias("avg_time"),
        (n > 0).alias("approximate"))


def _tiered_days(hits: DataFrame, summaries: DataFrame, scope: Scope, as_of: dt.datetime,
                 retention_days: int, by_site: bool) -> DataFrame:
    cutoff = retention_cutoff(as_of, retention_days)
    group = ["site", "date"] if by_site else ["date"]
    figures = _summary_figures(hits, summaries, cutoff)
    if scope.sites:
        figures = figures.where(F.col("site").isin(list(scope.sites)))
    old_to = min(scope.date_to, cutoff - dt.timedelta(days=1))
    old = (figures.where(F.col("date").between(F.lit(scope.date_from), F.lit(old_to)))
           .groupBy(*group).agg(F.sum("pageviews").alias("pageviews"),
                                F.sum("unique_visitors").alias("uniques")))
    raw_from = max(scope.date_from, cutoff)
    raw = _with_date(in_scope(hits, Scope(raw_from, max(raw_from, scope.date_to), scope.sites)))
    if scope.date_to < cutoff:
        raw = raw.where(F.lit(False))
    recent = raw.groupBy(*group).agg(F.count(F.lit(1)).alias("pageviews"),
                                     F.countDistinct("visitor_hash").alias("uniques"))
    return old.unionByName(recent).select(*group, F.col("pageviews").cast("long"), F.col("uniques").cast("long"))


def daily_series(hits: DataFrame, summaries: DataFrame, scope: Scope, as_of: dt.datetime,
                 retention_days: int) -> DataFrame:
    """Pageviews and uniques for every calendar day of the range (zeros without data).

    Days before the cutoff sum the summary rows of all sites; later days
    count raw pageviews.  The calendar is generated from the range and left
    joined, so every day appears exactly once.
    """
    days = _tiered_days(hits, summaries, scope, as_of, retention_days, by_site=False)
    spark = hits.sparkSession
    calendar = spark.range(1).select(
        F.explode(F.sequence(F.lit(scope.date_from), F.lit(scope.date_to))).alias("date"))
    return (calendar.join(days, "date", "left")
            .select("date",
                    F.coalesce(F.col("pageviews"), F.lit(0)).cast("long").alias("pageviews"),
                    F.coalesce(F.col("uniques"), F.lit(0)).cast("long").alias("uniques")))


def daily_series_by_site(hits: DataFrame, summaries: DataFrame, scope: Scope, as_of: dt.datetime,
                         retention_days: int) -> DataFrame:
    """Per (site, date) with data: summaries before the cutoff, raw rows after."""
    return _tiered_days(hits, summaries, scope, as_of, retention_days, by_site=True)


def returning_sites(series: DataFrame) -> DataFrame:
    """Gaps in a daily series per site: days without pageviews between days with some.

    ``series`` is the output of :func:`daily_series_by_site`.  Traffic in the
    week up to the gap and in the week from its end tells an outage (high
    figures) from a quiet site (low ones).  Each site has one row a day at most.
    """
    by_day = Window.partitionBy("site").orderBy(F.unix_date("date"))
    weeks = series.where("pageviews > 0").select(
        "site", F.lag("date").over(by_day).alias("last_day"), F.col("date").alias("return_day"),
        F.sum("pageviews").over(by_day.rangeBetween(-6, 0)).alias("week_to"),
        F.sum("pageviews").over(by_day.rangeBetween(0, 6)).alias("pageviews_after"))
    days = F.datediff("return_day", "last_day") - 1
    return weeks.withColumn("pageviews_before", F.lag("week_to").over(
        Window.partitionBy("site").orderBy("return_day"))).where(days > 0).select(
        "site", "last_day", "return_day", days.cast("long").alias("days_without"), "pageviews_before", "pageviews_after")


def history_report(hits: DataFrame, summaries: DataFrame, scope: Scope, as_of: dt.datetime,
                   retention_days: int) -> DataFrame:
    """Every value of every site's ranked dimensions over its whole history.

    Days before the retention cutoff give the values that their summaries
    kept, with the summaries that an update would still add; later days give
    all values of their pageviews.  Visitors of single days add up.
    """
    cutoff = retention_cutoff(as_of, retention_days)
    in_range = F.col("date").between(F.lit(scope.date_from), F.lit(scope.date_to))
    expired = summaries.unionByName(missing_summaries(hits, summaries, cutoff)).where(
        in_range & (F.col("date") < F.lit(cutoff)))

    def entries(name: str, dimension: str) -> Column:
        return F.coalesce(F.transform(name, lambda entry: F.struct(
            F.lit(dimension).alias("dimension"), entry["value"].alias("value"), entry["visitors"].alias("visitors"))), F.array())

    kept = F.flatten(F.array(*(entries(name, column) for name, column, _ in SUMMARY_TOP_COLUMNS)))
    old = expired.select("site", "date", F.inline(kept)).where("value is not null and visitors is not null")
    values = F.array(*(F.struct(F.lit(column).alias("dimension"), F.col(column).alias("value"))
                       for _, column, _ in SUMMARY_TOP_COLUMNS))
    recent = _with_date(in_scope(hits, scope)).where(F.col("date") >= F.lit(cutoff)).select(
        "site", "date", "visitor_hash", F.inline(values)).where("value is not null").groupBy(
        "site", "date", "dimension", "value").agg(F.countDistinct("visitor_hash").alias("visitors"))
    totals = old.unionByName(recent.select(*old.columns)).groupBy("site", "dimension", "value").agg(
        F.sum("visitors").alias("visitors"), F.min("date").alias("first_day"), F.max("date").alias("last_day"))
    place = Window.partitionBy("site", "dimension").orderBy(F.col("visitors").desc(), "value")
    return totals.withColumn("rank", F.row_number().over(place).cast("long"))


def daily_history(hits: DataFrame, events: DataFrame, summaries: DataFrame, scope: Scope,
                  cutoff: dt.date) -> DataFrame:
    """Per day of ``scope`` its source, pageviews, uniques and custom events; 0 without rows.

    Unlike :func:`daily_series`, days before ``cutoff`` come from stored
    summaries alone, as their raw rows are gone.
    """
    date = F.col("date")
    old = summaries.where(date < F.lit(cutoff)).groupBy("date").agg(
        F.sum("pageviews").alias("pageviews"), F.sum("unique_visitors").alias("uniques"))
    recent = _with_date(in_scope(hits, scope)).where(date >= F.lit(cutoff)).groupBy("date").agg(
        F.count(F.lit(1)).alias("pageviews"), F.countDistinct("visitor_hash").alias("uniques"))
    counted = _with_date(in_scope(events, scope)).groupBy("date").agg(F.count(F.lit(1)).alias("events"))
    calendar = hits.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(scope.date_from), F.lit(scope.date_to))).alias("date"))
    figures = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("pageviews", "uniques", "events")]
    return (calendar.join(old.unionByName(recent), "date", "left").join(counted, "date", "left")
            .select("date", F.when(date < F.lit(cutoff), "summary").otherwise("raw").alias("source"), *figures))


def headline(hits: DataFrame, summaries: DataFrame, scope: Scope, as_of: dt.datetime,
             retention_days: int) -> DataFrame:
    """Headline figures, choosing the source by range: raw pageviews when the
    range starts on or after the retention cutoff, otherwise the tiered
    combination of summaries and raw pageviews."""
    if scope.date_from >= retention_cutoff(as_of, retention_days):
        return reports.summary(hits, scope)
    return summary_tiered(hits, summaries, scope, as_of, retention_days)
