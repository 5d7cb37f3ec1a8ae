"""Report scope: which sites and which whole UTC days a report covers."""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UTC = dt.timezone.utc

#: Preset ranges and the number of whole days each spans, ending today.
PRESET_DAYS = {"today": 1, "7d": 7, "30d": 30, "90d": 90}


def clean_site_text(site: str) -> str:
    """Python twin of the site cleaning rule, for parameters given as text."""
    return re.sub(r"[^A-Za-z0-9.\-]", "", site).lower()[:253]


def parse_sites(text: str | None) -> tuple[str, ...]:
    """Split a comma-separated site list, clean each part, drop empties and repeats."""
    if not text:
        return ()
    seen: list[str] = []
    for part in text.split(","):
        site = clean_site_text(part)
        if site and site not in seen:
            seen.append(site)
    return tuple(seen)


@dataclass(frozen=True)
class Scope:
    """Sites plus an inclusive range of UTC days.

    No sites means every site.  Days are whole: ``date_to`` includes its
    entire day.
    """

    date_from: dt.date
    date_to: dt.date
    sites: tuple[str, ...] = ()

    def __post_init__(self):
        if self.date_to < self.date_from:
            raise ValueError(f"date range is reversed: {self.date_from} > {self.date_to}")

    @classmethod
    def default(cls, as_of: dt.datetime, sites: str | tuple[str, ...] | None = None) -> "Scope":
        """The default range: seven days before ``as_of`` through its day (8 days)."""
        today = as_of.date()
        return cls(today - dt.timedelta(days=7), today, _as_sites(sites))

    @classmethod
    def from_text(cls, date_from: str | None, date_to: str | None, sites: str | None, as_of: dt.datetime) -> "Scope":
        """A scope from arguments as typed; without dates, the default range.

        A date that is not written YYYY-MM-DD is an error.  A missing end is the
        day of ``as_of``, and a missing start lies seven days before the end.
        """
        def day(text: str) -> dt.date:
            return dt.datetime.strptime(text, "%Y-%m-%d").date() if re.fullmatch(r"\d{4}-\d\d-\d\d", text) else _refuse(text)

        last = day(date_to) if date_to else as_of.date()
        first = day(date_from) if date_from else last - dt.timedelta(days=7)
        return cls(first, last, _as_sites(sites))

    @classmethod
    def preset(cls, name: str, as_of: dt.datetime,
               sites: str | tuple[str, ...] | None = None) -> "Scope":
        """Named ranges: today, yesterday, 7d, 30d and 90d."""
        today = as_of.date()
        if name == "yesterday":
            day = today - dt.timedelta(days=1)
            return cls(day, day, _as_sites(sites))
        days = PRESET_DAYS[name]
        return cls(today - dt.timedelta(days=days - 1), today, _as_sites(sites))

    @property
    def start(self) -> dt.datetime:
        """First instant of the range."""
        return dt.datetime.combine(self.date_from, dt.time(), UTC)

    @property
    def end(self) -> dt.datetime:
        """First instant after the range."""
        return dt.datetime.combine(self.date_to + dt.timedelta(days=1), dt.time(), UTC)


def _refuse(text: str) -> dt.date:
    raise ValueError(f"not a date written YYYY-MM-DD: {text!r}")


def _as_sites(sites) -> tuple[str, ...]:
    if sites is None:
        return ()
    if isinstance(sites, str):
        return parse_sites(sites)
    return tuple(dict.fromkeys(s for s in sites if s))


def in_scope(df: DataFrame, scope: Scope, time_col: str = "created_at") -> DataFrame:
    """Keep rows of the scope's sites and days.

    The bounds are timestamp literals on ``created_at`` so Parquet row groups
    are skipped; stored tables also carry ``day``, whose bound prunes whole
    partitions.  Site lists become an ``IN`` that is pushed to the scan.
    """
    out = df.where((F.col(time_col) >= F.lit(scope.start)) & (F.col(time_col) < F.lit(scope.end)))
    if "day" in df.columns:
        out = out.where(F.col("day").between(F.lit(scope.date_from), F.lit(scope.date_to)))
    if scope.sites:
        out = out.where(F.col("site").isin(list(scope.sites)))
    return out
