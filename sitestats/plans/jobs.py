"""Job catalogue: each function runs one named job over a folder of tables.

Every job takes ``(spark, tables_dir)``, reads the tables it needs with their
declared schemas, and returns a lazy DataFrame (jobs that maintain a store
also write it).  The parameters below describe the deployment these jobs
serve: the reporting window of the pageview store, the moment the
maintenance run treats as "now", and the retention policy.  Change them here
to point the same jobs at another period.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from sitestats.functions import network
from sitestats.operators import beacons as beacon_ops
from sitestats.operators import decode, enrich, gates, joins, journeys, reports, rollup
from sitestats.operators import export
from sitestats.plans import daily, ingest, maintenance, outcomes
from sitestats.sources.store import Store, append_facts, import_tables
from sitestats.operators.scope import Scope
from sitestats.session import use_utc, work_dir
from sitestats.sources import schemas
from sitestats.sources.tables import read_table, table_exists

UTC = dt.timezone.utc

#: The reporting window: every UTC day the pageview store holds.
REPORT_SCOPE = Scope(dt.date(2026, 3, 1), dt.date(2026, 6, 30))
#: Every day a table can hold.
ALL_DAYS = Scope(dt.date(1970, 1, 1), dt.date(9998, 12, 31))
#: Start of the long-range window that reaches back into rolled-up history.
HISTORY_FROM = dt.date(2025, 10, 1)
#: The moment maintenance and tiered reports treat as "now".
MAINTENANCE_AS_OF = dt.datetime(2026, 7, 1, tzinfo=UTC)
#: An earlier maintenance run of the same store.
FIRST_UPKEEP = dt.datetime(2026, 6, 15, tzinfo=UTC)
#: Raw pageviews and events are kept this many days.
RETENTION_DAYS = 90
#: The moment the live-visitor panel is evaluated, and its window.
LIVE_AS_OF = dt.datetime(2026, 6, 30, 20, 0, tzinfo=UTC)
LIVE_MINUTES = 30
#: The dashboard's "now" for the site-filtered headline (default 8-day range).
DASHBOARD_AS_OF = dt.datetime(2026, 6, 30, tzinfo=UTC)
#: A site filter as typed by a user: repeats, case and blanks are cleaned.
DASHBOARD_SITES = "shop.marlowe-goods.example, SHOP.Marlowe-Goods.example,nosuch.example,,"
#: The event whose values the drill-down shows.
DRILLDOWN_EVENT = "add_to_cart"


def _hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "hits")


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All custom events; a store without the table has none."""
    use_utc(spark)
    if not table_exists(spark, tables_dir, "custom_events"):
        return spark.createDataFrame([], schemas.TABLES["custom_events"])
    return read_table(spark, tables_dir, "custom_events")


# ---- headline figures ------------------------------------------------------

def summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures of the whole reporting window."""
    return reports.summary(_hits(spark, tables_dir), REPORT_SCOPE)


def summary_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures of every site."""
    return reports.summary_by_site(_hits(spark, tables_dir), REPORT_SCOPE)


def summary_for_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures for a typed site list over the default 8-day range."""
    scope = Scope.default(DASHBOARD_AS_OF, DASHBOARD_SITES)
    return reports.summary(_hits(spark, tables_dir), scope).drop("approximate")


def summary_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline views with approximate uniques."""
    return reports.summary_approx(_hits(spark, tables_dir), REPORT_SCOPE)


def daily_series_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily views with approximate uniques."""
    return reports.daily_series_approx(_hits(spark, tables_dir), REPORT_SCOPE)


# ---- ranked breakdowns -----------------------------------------------------

def top_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First page of the most viewed pages."""
    return reports.top_pages(_hits(spark, tables_dir), REPORT_SCOPE)


def top_pages_offset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks 51 to 150 of the most viewed pages."""
    return reports.top_pages(_hits(spark, tables_dir), REPORT_SCOPE, limit=100, offset=50)


def top_referrers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Referring domains by visitors."""
    return reports.top_referrers(_hits(spark, tables_dir), REPORT_SCOPE)


def utm_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign sources by visitors."""
    return reports.utm_breakdown(_hits(spark, tables_dir), REPORT_SCOPE, "source")


def utm_mediums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign mediums by visitors."""
    return reports.utm_breakdown(_hits(spark, tables_dir), REPORT_SCOPE, "medium")


def utm_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign names by visitors."""
    return reports.utm_breakdown(_hits(spark, tables_dir), REPORT_SCOPE, "campaign")


def device_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors per device type, top 20."""
    return reports.device_breakdown(_hits(spark, tables_dir), REPORT_SCOPE, "type")


def browser_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors per browser, top 20."""
    return reports.device_breakdown(_hits(spark, tables_dir), REPORT_SCOPE, "browser")


def os_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors per operating system, top 20."""
    return reports.device_breakdown(_hits(spark, tables_dir), REPORT_SCOPE, "os")


def top_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries by visitors."""
    return reports.top_countries(_hits(spark, tables_dir), REPORT_SCOPE)


def top_screens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screen resolutions by visitors."""
    return reports.top_screens(_hits(spark, tables_dir), REPORT_SCOPE)


def top_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Browser languages by visitors."""
    return reports.top_languages(_hits(spark, tables_dir), REPORT_SCOPE)


def all_breakdowns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven dashboard breakdowns in one job."""
    return reports.all_breakdowns(_hits(spark, tables_dir), REPORT_SCOPE)


def top_pages_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most viewed pages of every site."""
    return reports.top_pages_by_site(_hits(spark, tables_dir), REPORT_SCOPE)


def device_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device types with each row's share of the returned total."""
    report = reports.device_breakdown(_hits(spark, tables_dir), REPORT_SCOPE, "type")
    return reports.with_share(report).select("name", "visitors", "share")


def country_intensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries with visitors relative to the top country."""
    report = reports.top_countries(_hits(spark, tables_dir), REPORT_SCOPE)
    return reports.with_intensity(report).select("code", "visitors", "intensity")


def country_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries labelled with display names."""
    report = reports.top_countries(_hits(spark, tables_dir), REPORT_SCOPE)
    names = read_table(spark, tables_dir, "country_names")
    return reports.with_country_name(report, names).select("code", "visitors", "rank", "label")


# ---- custom events ---------------------------------------------------------

def top_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event names by count."""
    return reports.top_events(_events(spark, tables_dir), REPORT_SCOPE)


def event_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values of the drill-down event by count."""
    return reports.event_values(_events(spark, tables_dir), ALL_DAYS, DRILLDOWN_EVENT)


def event_values_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 50 values of every event name."""
    return reports.event_values_by_name(_events(spark, tables_dir), ALL_DAYS)


def campaign_conversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Custom events credited to the campaign that brought their visitor."""
    return journeys.campaign_conversions(_hits(spark, tables_dir), _events(spark, tables_dir))


def page_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries, moves and exits between the pages of every site."""
    return journeys.page_flows(_hits(spark, tables_dir))


def visit_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of every site by the source that brought them."""
    return journeys.visit_sources(_hits(spark, tables_dir), _events(spark, tables_dir))


#: Pages that lead from a first look to an enquiry.
FUNNEL = ("/", "/pricing", "/contact")


def funnel_steps(spark: SparkSession, tables_dir: str, pages: Sequence[str] = FUNNEL) -> DataFrame:
    """How many visits of every site reach a list of pages in order."""
    return journeys.funnel_steps(_hits(spark, tables_dir), pages)


def site_report(spark: SparkSession, tables_dir: str, date_from: str | None = "2026-05-01",
                date_to: str | None = "2026-05-31", sites: str | None = " Shop.Marlowe-Goods.example,,shop.marlowe-goods.example",
                limit: str = "50", as_of: dt.datetime = DASHBOARD_AS_OF) -> DataFrame:
    """Every ranked table for chosen sites and dates, given as text."""
    scope = Scope.from_text(date_from, date_to, sites, as_of)
    return reports.site_report(_hits(spark, tables_dir), _events(spark, tables_dir), scope, int(limit))


# ---- live and sites ----------------------------------------------------------

def live_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors active in the 30 minutes before the panel's moment."""
    return reports.live_visitors(_hits(spark, tables_dir), LIVE_AS_OF, LIVE_MINUTES)


def list_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every known site, sorted ignoring case."""
    return reports.list_sites(_hits(spark, tables_dir), read_table(spark, tables_dir, "site_domains"))


# ---- rollup and long-range reports -----------------------------------------

def _summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "daily_summaries")


def daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and site figures over all pageviews."""
    return rollup.daily_rollup(_hits(spark, tables_dir))


def daily_top_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, site and dimension, the top values by visitors."""
    return rollup.daily_top_values(_hits(spark, tables_dir))


def daily_top_utm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and site, the top 50 campaign triples."""
    return rollup.daily_top_utm(_hits(spark, tables_dir))


def summary_tiered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures over history plus recent raw pageviews."""
    scope = Scope(HISTORY_FROM, REPORT_SCOPE.date_to)
    return rollup.summary_tiered(_hits(spark, tables_dir), _summaries(spark, tables_dir), scope,
                                 MAINTENANCE_AS_OF, RETENTION_DAYS)


def daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily series over history plus recent raw pageviews."""
    scope = Scope(HISTORY_FROM, REPORT_SCOPE.date_to)
    return rollup.daily_series(_hits(spark, tables_dir), _summaries(spark, tables_dir), scope,
                               MAINTENANCE_AS_OF, RETENTION_DAYS)


def daily_series_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily series per site over history plus recent raw pageviews."""
    scope = Scope(HISTORY_FROM, REPORT_SCOPE.date_to)
    return rollup.daily_series_by_site(_hits(spark, tables_dir), _summaries(spark, tables_dir), scope,
                                       MAINTENANCE_AS_OF, RETENTION_DAYS)


def history_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every site's pages, referrers, countries and devices ranked over its whole history."""
    scope = Scope(HISTORY_FROM, REPORT_SCOPE.date_to)
    return rollup.history_report(_hits(spark, tables_dir), _summaries(spark, tables_dir), scope,
                                 MAINTENANCE_AS_OF, RETENTION_DAYS)


def returning_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites of both installations whose traffic returned after days without any."""
    scope = Scope(HISTORY_FROM, REPORT_SCOPE.date_to)
    hits = _hits(spark, tables_dir).unionByName(read_table(spark, tables_dir, "patchy_hits"))
    return rollup.returning_sites(rollup.daily_series_by_site(
        hits, _summaries(spark, tables_dir), scope, MAINTENANCE_AS_OF, RETENTION_DAYS))


# ---- ingest steps over the request log ---------------------------------------

def _log(spark: SparkSession, tables_dir: str, name: str = "request_log") -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, name)


def _decoded(spark: SparkSession, tables_dir: str, log: str = "request_log") -> DataFrame:
    return decode.decode_requests(_log(spark, tables_dir, log))


def decode_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw log as decoded tracking calls."""
    return _decoded(spark, tables_dir)


def drop_unverified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests carrying the verification flag."""
    return gates.drop_unverified(_decoded(spark, tables_dir)).select("request_id", "kind")


def drop_bots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests from non-bot user agents."""
    return gates.drop_bots(_decoded(spark, tables_dir)).select("request_id", "kind")


def drop_opt_outs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that did not opt out."""
    return gates.drop_opt_outs(_decoded(spark, tables_dir)).select("request_id", "kind")


def valid_event_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event requests with a valid name."""
    events = _decoded(spark, tables_dir).where(F.col("kind") == "event")
    return gates.valid_event_names(events).select("request_id", "name")


def site_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned site of every request."""
    return enrich.with_site(_decoded(spark, tables_dir)).select("request_id", "site")


def allowed_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests for allowed sites."""
    sited = enrich.with_site(_decoded(spark, tables_dir))
    return joins.allowed_sites(sited, read_table(spark, tables_dir, "site_domains")).select("request_id", "site")


def valid_beacons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Beacons that may set a time on page."""
    beacons = ingest.valid_beacons(_decoded(spark, tables_dir), read_table(spark, tables_dir, "site_domains"))
    return beacons.select("request_id", "site", "page", F.col("seconds").cast("long"))


def page_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page, referrer, screen and language of every pageview request."""
    hits = _decoded(spark, tables_dir).where(F.col("kind") == "hit")
    fields = enrich.page_fields()
    return hits.select("request_id", *[fields[n].alias(n) for n in
                                       ("page_path", "referrer_url", "screen_res", "language")])


def utm_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign fields of every pageview request."""
    hits = _decoded(spark, tables_dir).where(F.col("kind") == "hit")
    return hits.select("request_id", *[c.alias(n) for n, c in enrich.utm_fields().items()])


def referrer_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Referring domain of every pageview request."""
    hits = _decoded(spark, tables_dir).where(F.col("kind") == "hit")
    with_url = hits.select("request_id", enrich.page_fields()["referrer_url"].alias("referrer_url"))
    return enrich.with_referrer_domain(with_url).select("request_id", "referrer_domain")


def event_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned value, props and page of every event request."""
    events = _decoded(spark, tables_dir).where(F.col("kind") == "event")
    fields = enrich.event_payload()
    return events.select("request_id", *[fields[n].alias(n) for n in ("value", "props", "page_path")])


def client_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Throttle client key of every request."""
    return _decoded(spark, tables_dir).select(
        "request_id", network.normalized_ip(F.col("ip")).alias("normalized_ip"),
        network.client_key(F.col("ip")).alias("client_key"))


def visitor_hashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily visitor hash of every request."""
    salts = read_table(spark, tables_dir, "salts")
    return joins.with_visitor_hash(_decoded(spark, tables_dir), salts).select("request_id", "visitor_hash")


def geo_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country of every request's IPv4 address."""
    geo = read_table(spark, tables_dir, "geo_ranges")
    return joins.with_country(_decoded(spark, tables_dir), geo).select("request_id", "country_code")


def _agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _log(spark, tables_dir).select(F.coalesce(F.col("user_agent"), F.lit("")).alias("user_agent")).distinct()


def agent_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device type, browser and OS of each distinct user agent."""
    fields = enrich.agent_fields(False)
    return _agents(spark, tables_dir).select("user_agent", *[fields[n].alias(n) for n in ("device_type", "browser", "os")])


def agent_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Browser and OS versions of each distinct user agent."""
    fields = enrich.agent_fields(True)
    return _agents(spark, tables_dir).select("user_agent", fields["browser_ver"].alias("browser_ver"),
                                             fields["os_ver"].alias("os_ver"))


def throttle_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit and event requests accepted by the per-client throttle."""
    return ingest.throttled_ids(_decoded(spark, tables_dir))


def throttle_hot_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The throttle over a log in which one client never pauses."""
    return ingest.throttled_ids(_decoded(spark, tables_dir, "skewed_log"))


def _ingest_inputs(spark: SparkSession, tables_dir: str, log: str = "request_log"):
    return (_decoded(spark, tables_dir, log), read_table(spark, tables_dir, "salts"),
            read_table(spark, tables_dir, "geo_ranges"), read_table(spark, tables_dir, "site_domains"))


def apply_beacons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final time on page and last activity of every pageview a beacon matched."""
    return _beacon_updates(*_ingest_inputs(spark, tables_dir))


def beacon_hot_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The beacon match over a log in which one visitor on one page sends most of a day."""
    return _beacon_updates(*_ingest_inputs(spark, tables_dir, "skewed_log"))


def _beacon_updates(requests: DataFrame, salts: DataFrame, geo: DataFrame, domains: DataFrame) -> DataFrame:
    accepted = ingest.throttled(requests, ("hit",), with_beacons=True, identify=(salts, geo))
    before = ingest.pageviews_before_beacons(accepted, salts, geo, domains)
    return beacon_ops.beacon_updates(before, ingest.valid_beacons(accepted, domains))


# ---- full ingest into a store ------------------------------------------------

def ingest_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the request log's pageviews into a new store; return the stored rows."""
    requests, salts, geo, domains = _ingest_inputs(spark, tables_dir)
    store = Store.create(work_dir(spark, "ingest-hits"))
    append_facts(ingest.ingest_hits(requests, salts, geo, domains), store.path("hits"))
    return store.read(spark, "hits")


def ingest_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the request log's custom events into a new store; return the stored rows."""
    requests, salts, geo, domains = _ingest_inputs(spark, tables_dir)
    store = Store.create(work_dir(spark, "ingest-events"))
    append_facts(ingest.ingest_events(requests, salts, geo, domains), store.path("custom_events"))
    return store.read(spark, "custom_events")


def request_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many requests were stored, and why the others were not."""
    return outcomes.request_outcomes(_decoded(spark, tables_dir), read_table(spark, tables_dir, "salts"),
                                     read_table(spark, tables_dir, "site_domains"))


#: The newest week of the request log.
NEWEST_WEEK = Scope(dt.date(2026, 7, 1), dt.date(2026, 7, 7))


def week_over_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every site's newest week against the week before, ingested without country lookup."""
    requests, salts, _, domains = _ingest_inputs(spark, tables_dir)
    store = _store_from(spark, tables_dir, "weekly", ("hits", "custom_events"))
    accepted = ingest.throttled(requests, with_beacons=True, identify=(salts, None))
    append_facts(ingest.ingest_hits(requests, salts, None, domains, accepted=accepted), store.path("hits"))
    append_facts(ingest.ingest_events(requests, salts, None, domains, accepted=accepted), store.path("custom_events"))
    return reports.week_over_week(store.read(spark, "hits"), store.read(spark, "custom_events"), NEWEST_WEEK)


# ---- exports -------------------------------------------------------------------

def _export(spark: SparkSession, rows: DataFrame, headers, name: str) -> DataFrame:
    path = work_dir(spark, f"export-{name}")
    export.write_csv(rows, headers, path)
    return rows


def export_pageviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest 100,000 pageviews as one CSV file."""
    rows = export.export_pageviews(_hits(spark, tables_dir), REPORT_SCOPE)
    return _export(spark, rows, export.PAGEVIEW_HEADERS, "pageviews")


def export_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest 100,000 custom events as one CSV file."""
    rows = export.export_events(_events(spark, tables_dir), ALL_DAYS)
    return _export(spark, rows, export.EVENT_HEADERS, "events")


def export_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as one CSV file."""
    rows = export.export_pages(_hits(spark, tables_dir), REPORT_SCOPE)
    return _export(spark, rows, export.PAGES_HEADERS, "pages")


def export_referrers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every referring domain as one CSV file."""
    rows = export.export_referrers(_hits(spark, tables_dir), REPORT_SCOPE)
    return _export(spark, rows, export.REFERRER_HEADERS, "referrers")


def export_utm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign triples as one CSV file."""
    rows = export.export_utm(_hits(spark, tables_dir), REPORT_SCOPE)
    return _export(spark, rows, export.UTM_HEADERS, "utm")


def export_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every country as one CSV file."""
    rows = export.export_countries(_hits(spark, tables_dir), REPORT_SCOPE)
    return _export(spark, rows, export.COUNTRY_HEADERS, "countries")


def report_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard report written as JSON lines and read back."""
    report = reports.all_breakdowns(_hits(spark, tables_dir), REPORT_SCOPE)
    path = work_dir(spark, "report-json")
    export.write_report_json(report, path)
    return spark.read.schema(report.schema).json(path)


# ---- maintenance -----------------------------------------------------------------

def _store_from(spark: SparkSession, tables_dir: str, purpose: str,
                tables=("hits", "custom_events", "daily_summaries")) -> Store:
    use_utc(spark)
    store = Store.create(work_dir(spark, purpose))
    return import_tables(spark, tables_dir, store, tables)


def update_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summaries added for expired days; a second run adds nothing."""
    store = _store_from(spark, tables_dir, "update-summaries", ("hits", "daily_summaries"))
    added = maintenance.update_summaries(spark, store, MAINTENANCE_AS_OF, RETENTION_DAYS)
    return added


def apply_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows left per table and day after summarising and retention."""
    store = _store_from(spark, tables_dir, "retention")
    maintenance.update_summaries(spark, store, MAINTENANCE_AS_OF, RETENTION_DAYS)
    maintenance.apply_retention(spark, store, MAINTENANCE_AS_OF, RETENTION_DAYS)
    return maintenance.remaining_rows(spark, store)


#: A size over the configured budget (MB).
MEASURED_SIZE_MB = 150.0
MAX_SIZE_MB = 100.0


def shrink_to_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary rows added when the store is over budget (30-day retention)."""
    store = _store_from(spark, tables_dir, "shrink")
    return maintenance.daily_cleanup(spark, store, MAINTENANCE_AS_OF, RETENTION_DAYS,
                                     MAX_SIZE_MB, MEASURED_SIZE_MB)


def store_upkeep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily traffic after two maintenance runs, the second of them over budget.

    Each run opens the store anew and knows only what its files say.
    """
    root = _store_from(spark, tables_dir, "upkeep").root
    maintenance.daily_cleanup(spark, Store.open(spark, root), FIRST_UPKEEP, RETENTION_DAYS)
    store = Store.open(spark, root)
    maintenance.daily_cleanup(spark, store, MAINTENANCE_AS_OF, RETENTION_DAYS, store.size(spark) / 2e6)
    return maintenance.history(spark, Store.open(spark, root), Scope(HISTORY_FROM, REPORT_SCOPE.date_to))


def daily_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full summary table after the daily maintenance run."""
    store = _store_from(spark, tables_dir, "cleanup")
    maintenance.daily_cleanup(spark, store, MAINTENANCE_AS_OF, RETENTION_DAYS)
    return store.read(spark, "daily_summaries")


#: The moment the salt rotation runs.
SALT_AS_OF = dt.datetime(2026, 7, 8, tzinfo=UTC)


def rotate_salts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The salts table after rotation: one fresh salt for the current day."""
    use_utc(spark)
    store = Store.create(work_dir(spark, "salts"))
    read_table(spark, tables_dir, "salts").write.parquet(store.path("salts"))
    return maintenance.rotate_salts(spark, store, SALT_AS_OF)


def ingest_hits_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pageview ingest run as one batch per arrival day; the stored rows equal a single run."""
    use_utc(spark)
    root = work_dir(spark, "ingest-daily")
    store = Store.create(root + "/store")
    daily.ingest_daily(spark, _log(spark, tables_dir), root + "/state", read_table(spark, tables_dir, "salts"),
                       read_table(spark, tables_dir, "geo_ranges"), read_table(spark, tables_dir, "site_domains"),
                       store)
    return store.read(spark, "hits")
