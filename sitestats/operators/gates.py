"""Request gates: verification flag, bots, opt-outs, event names, beacons.

Each gate is a narrow filter (no shuffle), so Catalyst pushes the ones that
read raw columns toward the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitestats.functions import agent
from sitestats.functions.text import MAX_PAGE_PATH, cap, param

#: A custom-event name: 1 to 64 ASCII letters, digits or underscores, whole text.
EVENT_NAME_REGEX = r"\A[A-Za-z0-9_]{1,64}\z"
#: Beacon times outside this range (seconds) are ignored.
MIN_BEACON_SECONDS = 1
MAX_BEACON_SECONDS = 3600


def verified() -> Column:
    """The tracking script's flag ``_v`` is present, not empty and not '0'."""
    v = param(F.col("params"), "_v")
    return v.isNotNull() & (v != "") & (v != "0")


def drop_unverified(requests: DataFrame) -> DataFrame:
    """Keep requests that carry the verification flag."""
    return requests.where(verified())


def not_bot() -> Column:
    return ~agent.is_bot(F.col("user_agent"))


def drop_bots(requests: DataFrame) -> DataFrame:
    """Keep requests whose user agent is not empty and has no bot token."""
    return requests.where(not_bot())


def not_opted_out(respect_dnt: bool = True) -> Column:
    """Neither Do-Not-Track nor Global-Privacy-Control is exactly '1'."""
    if not respect_dnt:
        return F.lit(True)
    return ~(F.col("dnt").eqNullSafe("1") | F.col("gpc").eqNullSafe("1"))


def drop_opt_outs(requests: DataFrame, respect_dnt: bool = True) -> DataFrame:
    """Keep requests that did not opt out (when DNT is respected)."""
    return requests.where(not_opted_out(respect_dnt))


def event_name() -> Column:
    """The event's name parameter, missing as empty."""
    return F.coalesce(param(F.col("params"), "name"), F.lit(""))


def valid_event_name() -> Column:
    return event_name().rlike(EVENT_NAME_REGEX)


def valid_event_names(requests: DataFrame) -> DataFrame:
    """Keep event requests whose name is 1 to 64 ASCII letters, digits or '_'."""
    return requests.where(valid_event_name()).withColumn("name", event_name())


def beacon_seconds() -> Column:
    """Leading integer of the beacon's time: optional blanks and sign, digits; none is 0.

    So '12.7' is 12, ' 42' is 42, '1e3' is 1 and 'abc' is 0.
    """
    raw = F.coalesce(param(F.col("params"), "time"), F.lit(""))
    match = F.regexp_extract(raw, r"^\s*([+-]?[0-9]+)", 1)
    digits = F.regexp_extract(match, r"0*([0-9]+)", 1)  # '0000042' is 42
    # Values too long for a long are far outside the accepted range either way.
    capped = F.when(F.length(digits) > 12, F.lit("999999999999")).otherwise(digits)
    value = F.when(capped == "", F.lit(0)).otherwise(capped.cast("long"))
    return F.when(match.startswith("-"), -value).otherwise(value)


def beacon_fields(requests: DataFrame) -> DataFrame:
    """Add the beacon's page and seconds (from the form body)."""
    page = cap(F.coalesce(param(F.col("params"), "page"), F.lit("")), MAX_PAGE_PATH)
    return requests.withColumn("page", page).withColumn("seconds", beacon_seconds())


def beacon_gate() -> Column:
    """A verified POST with a time of 1 to 3600 seconds (site checked separately)."""
    return ((F.col("method") == "POST") & verified()
            & F.col("seconds").between(MIN_BEACON_SECONDS, MAX_BEACON_SECONDS))
