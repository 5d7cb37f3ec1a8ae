"""Lookups expressed as joins: allow-list, IPv4 country ranges and daily salts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitestats.functions import network
from sitestats.functions.numeric import utc_day

#: IPv4 ranges are bucketed by the top 16 bits of the address.
BIN_BITS = 16
IPV4_END = 1 << 32


def site_suffixes(site):
    """The site and every suffix after one of its dots ('a.b.c' -> a.b.c, b.c, c)."""
    labels = F.split(site, r"\.")
    n = F.size(labels)
    return F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
                       lambda i: F.array_join(F.slice(labels, i, n - i + 1), "."))


def allow_list(domains: DataFrame) -> DataFrame:
    """Minimal allow-list: distinct lower-cased entries, minus those under another entry.

    'blog.example.com' adds nothing when 'example.com' is listed (every site
    it allows, the shorter entry allows too).  Without such nested entries a
    site's dot suffixes match at most one entry, so the allow-list join never
    duplicates a row.  The table is the configured list, so this is small work.
    """
    entries = (domains.select(F.lower(F.col("domain")).alias("suffix"))
               .where(F.col("suffix").isNotNull() & (F.col("suffix") != "")).distinct())
    parents = (entries.select("suffix", F.explode(F.filter(site_suffixes(F.col("suffix")), lambda _, i: i > 0)).alias("parent"))
               .join(entries.select(F.col("suffix").alias("parent")), "parent", "left_semi")
               .select("suffix"))
    return entries.join(parents, "suffix", "left_anti")


def keep_allowed(df: DataFrame, domains: DataFrame) -> DataFrame:
    """Keep rows whose ``site`` equals an allow-list entry or ends with '.' plus one.

    The suffix rule becomes an equi-join: each row's site is expanded into
    its dot suffixes and semi-joined with the minimal entries, which Spark
    broadcasts while they are small.  Each site matches at most one minimal
    entry, so rows are not duplicated.  An empty list keeps every row; an empty site never matches a
    non-empty list.
    """
    entries = allow_list(domains)
    if entries.isEmpty():
        return df
    exploded = (df.where(F.col("site") != "")
                .withColumn("_suffix", F.explode(site_suffixes(F.col("site")))))
    return (exploded.join(entries, F.col("_suffix") == F.col("suffix"), "left_semi")
            .drop("_suffix"))


def allowed_sites(df: DataFrame, domains: DataFrame) -> DataFrame:
    """Keep rows whose ``site`` is on the allow-list or a subdomain of an entry."""
    return keep_allowed(df, domains)


def with_allowed(df: DataFrame, domains: DataFrame, flag: str = "allowed") -> DataFrame:
    """Add ``flag``, true where :func:`keep_allowed` would keep the row.

    Each different site is judged once; the short list of allowed ones is joined back.
    """
    judged = keep_allowed(df.select("site").distinct(), domains).withColumn(flag, F.lit(True))
    return df.join(judged, "site", "left").withColumn(flag, F.coalesce(flag, F.lit(False)))


def geo_bins(geo_ranges: DataFrame) -> DataFrame:
    """Country ranges exploded over the /16 bins they cover.

    A range ends where the next one starts; the last runs to the end of the
    IPv4 space.  Each bin row keeps its range bounds, so an equi-join on the
    bin plus a bounds check finds an address's range.  The table has at most
    (ranges + 65,536) rows whatever the request volume.
    """
    ordered = Window.orderBy("ip_from")
    ranges = geo_ranges.select(
        "ip_from", "country_code",
        F.coalesce(F.lead("ip_from").over(ordered), F.lit(IPV4_END)).alias("ip_to"))
    ranges = ranges.where(F.col("ip_to") > F.col("ip_from"))
    return ranges.select(
        F.explode(F.sequence(F.shiftright("ip_from", BIN_BITS),
                             F.shiftright(F.col("ip_to") - 1, BIN_BITS))).alias("geo_bin"),
        "ip_from", "ip_to",
        F.when(F.col("country_code") != "-", F.upper("country_code")).alias("geo_country"))


def with_country(df: DataFrame, geo_ranges: DataFrame | None, ip_col: str = "ip") -> DataFrame:
    """Add ``country_code`` from the IPv4 range table (NULL for IPv6 or junk).

    Without a range table the lookup is off and every country is NULL.

    The range join is a hash join on the address's /16 bin against the
    broadcast bin table (size-checked), then a bounds filter.  A bare range
    predicate would plan as a nested-loop join.
    """
    if geo_ranges is None:
        return df.withColumn("country_code", F.lit(None).cast("string"))
    bins = geo_bins(geo_ranges)
    number = network.ipv4_number(F.col(ip_col))
    keyed = df.withColumn("_ipnum", number).withColumn("_bin", F.shiftright(F.col("_ipnum"), BIN_BITS))
    cond = ((F.col("_bin") == F.col("geo_bin")) & (F.col("_ipnum") >= F.col("ip_from"))
            & (F.col("_ipnum") < F.col("ip_to")))
    joined = keyed.join(bins, cond, "left")
    return (joined.withColumn("country_code", F.col("geo_country"))
            .drop("_ipnum", "_bin", "geo_bin", "ip_from", "ip_to", "geo_country"))


def with_salt(df: DataFrame, salts: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Add the salt of each row's UTC day (NULL when the day has none).

    Salts hold one row per open day, so the table is broadcast after a size
    check.
    """
    day_salts = salts.select(F.col("day").alias("_salt_day"), "salt").dropDuplicates(["_salt_day"])
    keyed = df.withColumn("_day", utc_day(F.col(ts_col)))
    return (keyed.join(day_salts, F.col("_day") == F.col("_salt_day"), "left")
            .drop("_salt_day"))


def with_visitor_hash(df: DataFrame, salts: DataFrame) -> DataFrame:
    """Add ``visitor_hash`` from the raw address, user agent and the day's salt."""
    salted = with_salt(df, salts)
    return (salted.withColumn("visitor_hash",
                              F.when(F.col("salt").isNotNull(),
                                     network.visitor_hash(F.col("ip"), F.col("user_agent"), F.col("salt"))))
            .drop("salt", "_day"))
