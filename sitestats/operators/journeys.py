"""How visitors arrive and move: campaign credit, visit sources, page flows and funnels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitestats.functions.numeric import utc_day

CAMPAIGN = ("utm_source", "utm_medium", "utm_campaign")
#: A visit is one visitor's pageviews on one site and UTC day.
VISIT = ("site", "visitor_hash", "day")
#: Pageviews sorted by one task, about.
TASK_ROWS = 250_000


def campaign_conversions(hits: DataFrame, events: DataFrame) -> DataFrame:
    """Events and visitors per event name and the campaign that brought the visitor.

    An event is credited to its visitor's latest campaign pageview on the same
    site up to the event's own instant.  Both tables meet in one sorted pass
    per visitor and day-long hash; no pairs are formed.
    """
    from_campaign = hits.where(F.coalesce(*CAMPAIGN).isNotNull()).select(
        "site", "visitor_hash", "created_at", "id", F.lit(None).cast("string").alias("name"),
        F.struct(*CAMPAIGN).alias("campaign"))
    happened = events.select(
        "site", "visitor_hash", "created_at", F.lit(None).cast("long").alias("id"), "name",
        F.lit(None).cast(from_campaign.schema["campaign"].dataType).alias("campaign"))
    # At one instant pageviews come first, so that they count for the event.
    until = Window.partitionBy("site", "visitor_hash").orderBy(
        "created_at", F.col("name").isNotNull(), "id").rowsBetween(Window.unboundedPreceding, 0)
    credited = from_campaign.unionByName(happened).withColumn(
        "credit", F.last("campaign", ignorenulls=True).over(until)).where(F.col("name").isNotNull())
    return credited.groupBy("name", *(F.col(f"credit.{field}").alias(field) for field in CAMPAIGN)).agg(
        F.count("*").alias("conversions"), F.countDistinct("visitor_hash").alias("visitors"))


def page_flows(hits: DataFrame) -> DataFrame:
    """Moves between pages of each site, with entries (no ``from_page``) and exits (no ``to_page``).

    Moves are counted per visit before sites are added up.  The number of tasks
    grows with the table, so that none has to hold more as it grows.
    """
    visit = list(VISIT)
    in_visit = Window.partitionBy(*visit).orderBy("created_at", "id")
    page = F.col("page_path")
    dated = hits.select("site", "visitor_hash", utc_day(F.col("created_at")).alias("day"), "created_at", "id", page)
    placed = dated.repartition(hits.count() // TASK_ROWS + 1, *visit).select(
        *visit, page, F.lead(page).over(in_visit).alias("next"), F.lag(page).over(in_visit).isNull().alias("first"))
    onward = F.struct(page.alias("from_page"), F.col("next").alias("to_page"))
    entry = F.struct(F.lit(None).cast("string").alias("from_page"), page.alias("to_page"))
    moves = placed.select(*visit, F.inline(F.when(F.col("first"), F.array(entry, onward)).otherwise(F.array(onward))))
    per_visit = moves.groupBy(*visit, "from_page", "to_page").agg(F.count("*").alias("moves"))
    return per_visit.groupBy("site", "from_page", "to_page").agg(
        F.sum("moves").alias("moves"), F.count("*").alias("visits"))


def visit_sources(hits: DataFrame, events: DataFrame) -> DataFrame:
    """Visits, pageviews, one-page visits and visits with a custom event, per site and source.

    The first pageview gives a visit its source: the campaign source, else the
    referring domain, else none (direct).  Pageviews and events meet in one
    aggregate per visit, which combines before its shuffle, so a visit of any
    length stays one small row per task.
    """
    source = F.coalesce("utm_source", "referrer_domain")
    viewed = hits.select("site", "visitor_hash", utc_day(F.col("created_at")).alias("day"),
                         F.struct("created_at", "id", source.alias("source")).alias("view"))
    happened = events.select("site", "visitor_hash", utc_day(F.col("created_at")).alias("day"),
                             F.lit(None).cast(viewed.schema["view"].dataType).alias("view"))
    visits = viewed.unionByName(happened).groupBy(*VISIT).agg(
        F.min("view").alias("first"), F.count("view").alias("views"),
        F.max(F.col("view").isNull()).alias("converted")).where("views > 0")
    return visits.groupBy("site", F.col("first.source").alias("source")).agg(
        F.count("*").alias("visits"), F.sum("views").alias("pageviews"),
        F.count_if(F.col("views") == 1).alias("bounces"), F.count_if("converted").alias("converted"))


def funnel_steps(hits: DataFrame, pages: Sequence[str]) -> DataFrame:
    """Visits of each site that reach the given pages in order, and their share of all its visits.

    A visit reaches a step at its first pageview of that page after the step
    before; other pages may lie between.  Every visit is one row with the
    place it has reached.  Each further step joins it only with the pageviews
    of that step's page, and keeps the earliest later one.
    """
    if not pages:
        raise ValueError("a funnel needs at least one page")
    place = F.struct("created_at", "id")
    dated = hits.withColumn("day", utc_day(F.col("created_at")))
    visits = dated.groupBy(*VISIT).agg(F.min(F.when(F.col("page_path") == pages[0], place)).alias("at"))
    visits = visits.withColumn("reached", F.col("at").isNotNull().cast("int"))
    for page in pages[1:]:
        views = dated.where(F.col("page_path") == page).select(*VISIT, place.alias("view"))
        visits = visits.join(views, list(VISIT), "left").groupBy(*VISIT, "reached").agg(
            F.min(F.when(F.col("view") > F.col("at"), F.col("view"))).alias("at"))
        visits = visits.withColumn("reached", F.col("reached") + F.col("at").isNotNull().cast("int"))
    steps = [F.struct(F.lit(step).alias("step"), F.lit(page).alias("page"), F.count_if(F.col("reached") >= step).alias("visits"))
             for step, page in enumerate(pages, 1)]
    sites = visits.groupBy("site").agg(F.count("*").alias("total"), F.array(*steps).alias("steps"))
    return sites.select("site", "total", F.inline("steps")).select(
        "site", "step", "page", "visits", (F.col("visits") / F.col("total")).alias("share"))
