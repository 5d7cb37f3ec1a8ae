"""User-agent classification by ordered regular-expression rules.

Matching is unanchored and ignores ASCII case; the first rule that matches
wins.  Every rule is a JVM ``rlike`` or ``regexp_extract``, so classification
runs inside generated code.  A plain text search for the words with which a
match can begin comes first, because it is many times faster than a pattern.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# (?i): ASCII case-insensitive.  (?d): only '\n' ends a line for '.'.
_FLAGS = "(?id)"

#: Bot tokens: a user agent containing any of these (or empty) is a bot.
BOT_TOKENS = (
    "bot", "crawl", "spider", "slurp", "sogou", "ia_archiver", "semrush", "ahrefs",
    "chatgpt", "archive.org", "wget", "curl", "python-requests", "go-http-client",
    "java/", "headlesschrome", "phantomjs", "lighthouse", "pagespeed", "pingdom",
    "statuspage",
)

#: Device rules in order: (device type, pattern); otherwise 'desktop'.
DEVICE_RULES = (
    ("tablet", r"iPad|Android(?!.*Mobile)|Tablet|PlayBook|Silk|Kindle"),
    ("mobile", r"Mobile|iPhone|iPod|Windows Phone|Opera Mini|Opera Mobi|BlackBerry|IEMobile|wpdesktop"),
)

#: Browser rules in order: (browser, pattern, pattern that must not match).
BROWSER_RULES = (
    ("Edge", r"Edg(e|A|iOS)?/[0-9.]+", None),
    ("Opera", r"OPR/|Opera", None),
    ("Samsung Internet", r"SamsungBrowser", None),
    ("UC Browser", r"UCBrowser|UCWEB", None),
    ("Brave", r"Brave", None),
    ("Vivaldi", r"Vivaldi", None),
    ("Yandex", r"YaBrowser", None),
    ("Firefox", r"Firefox|FxiOS", None),
    ("Chrome", r"CriOS", None),
    ("Chrome", r"Chrome/[0-9.]+", r"Chromium"),
    ("Chromium", r"Chromium", None),
    ("Safari", r"Safari/[0-9.]+", r"Chrome|Chromium"),
    ("Internet Explorer", r"MSIE|Trident", None),
)

#: Operating-system rules in order; otherwise 'Other'.
OS_RULES = (
    ("iOS", r"iPhone|iPad|iPod"),
    ("Android", r"Android"),
    ("Windows", r"Windows"),
    ("macOS", r"Macintosh|Mac OS X"),
    ("Chrome OS", r"CrOS"),
    ("Linux", r"Linux"),
    ("FreeBSD", r"FreeBSD"),
)

_V = r"([0-9]+(?:\.[0-9]+)?)"

#: Browser-version patterns in order; the version is capture group 1.
BROWSER_VERSION_PATTERNS = (
    rf"Edg(?:e|A|iOS)?/{_V}",
    rf"OPR/{_V}",
    rf"SamsungBrowser/{_V}",
    rf"UCBrowser/{_V}",
    rf"Brave/{_V}",
    rf"Vivaldi/{_V}",
    rf"YaBrowser/{_V}",
    rf"(?:Firefox|FxiOS)/{_V}",
    rf"CriOS/{_V}",
    rf"Chrome/{_V}",
    rf"Version/{_V}.*Safari",
    rf"(?:MSIE |rv:){_V}",
)

#: OS-version pattern per detected OS; the version is capture group 1.
OS_VERSION_PATTERNS = (
    ("iOS", r"OS ([0-9]+[_.][0-9]+(?:[_.][0-9]+)?)"),
    ("Android", rf"Android {_V}"),
    ("Windows", r"Windows NT ([0-9]+\.[0-9]+)"),
    ("macOS", r"Mac OS X ([0-9]+[_.][0-9]+(?:[_.][0-9]+)?)"),
    ("Chrome OS", rf"CrOS [^ ]+ {_V}"),
)


def _re(pattern: str) -> str:
    return _FLAGS + "(?:" + pattern + ")"


def openings(pattern: str) -> list[str]:
    """Lower-case text with which a match of each alternative of ``pattern`` begins."""
    first_group = re.match(r"\(\?:([^()]*)\)", pattern)
    outside = first_group[1] if first_group else re.sub(r"\((?:[^()]|\([^()]*\))*\)", "(", pattern)
    return [re.match(r"(?:[A-Za-z0-9_/: -](?![?*{]))*", part)[0].lower() for part in outside.split("|")]


def _matches(ua: Column, pattern: str) -> Column:
    """Whether ``pattern`` occurs in the text, ignoring ASCII case."""
    lower = F.lower(ua)
    return reduce(or_, [lower.contains(text) for text in openings(pattern)]) & ua.rlike(_re(pattern))


def _ua(user_agent: Column) -> Column:
    return F.coalesce(user_agent, F.lit(""))


def is_bot(user_agent: Column) -> Column:
    """Empty (or NULL) user agents and those containing a bot token."""
    ua = _ua(user_agent)
    return (ua == "") | _matches(ua, "|".join(t.replace(".", r"\.") for t in BOT_TOKENS))


def device_type(user_agent: Column) -> Column:
    ua = _ua(user_agent)
    out = F.lit("desktop")
    for name, pattern in reversed(DEVICE_RULES):
        out = F.when(_matches(ua, pattern), F.lit(name)).otherwise(out)
    return out


def browser(user_agent: Column) -> Column:
    ua = _ua(user_agent)
    out = F.lit("Other")
    for name, pattern, unless in reversed(BROWSER_RULES):
        cond = _matches(ua, pattern)
        if unless:
            cond = cond & ~_matches(ua, unless)
        out = F.when(cond, F.lit(name)).otherwise(out)
    return out


def operating_system(user_agent: Column) -> Column:
    ua = _ua(user_agent)
    out = F.lit("Other")
    for name, pattern in reversed(OS_RULES):
        out = F.when(_matches(ua, pattern), F.lit(name)).otherwise(out)
    return out


def _first_capture(ua: Column, patterns) -> Column:
    out = F.lit(None).cast("string")
    for pattern in reversed(patterns):
        regex = _FLAGS + pattern
        out = F.when(_matches(ua, pattern), F.regexp_extract(ua, regex, 1)).otherwise(out)
    return out


def browser_version(user_agent: Column) -> Column:
    """Major and optional minor version after the first matching token, else NULL.

    Chosen independently of the browser name.
    """
    return _first_capture(_ua(user_agent), BROWSER_VERSION_PATTERNS)


def os_version(user_agent: Column, os_name: Column | None = None) -> Column:
    """Version of the detected OS with underscores as dots, else NULL."""
    ua = _ua(user_agent)
    os_name = operating_system(user_agent) if os_name is None else os_name
    out = F.lit(None).cast("string")
    for name, pattern in reversed(OS_VERSION_PATTERNS):
        regex = _FLAGS + pattern
        found = F.when(_matches(ua, pattern), F.translate(F.regexp_extract(ua, regex, 1), "_", "."))
        out = F.when(os_name == name, found).otherwise(out)
    return out
