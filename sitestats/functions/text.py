"""Text expressions: query-string decoding, caps, and site names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Character caps applied at ingest (counted in Unicode code points).
MAX_PAGE_PATH = 2048
MAX_REFERRER = 2048
MAX_UTM_FIELD = 256
MAX_SCREEN_RES = 20
MAX_LANGUAGE = 20
MAX_SITE_DOMAIN = 253
MAX_EVENT_VALUE = 256
#: Byte caps for custom events.
MAX_EVENT_NAME_BYTES = 64
MAX_EVENT_PROPS_BYTES = 1024

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(col: Column) -> Column:
    """Lower-case ASCII letters only (``lower`` would also fold other scripts)."""
    return F.translate(col, _UPPER, _LOWER)


def cap(col: Column, n: int) -> Column:
    """Keep the first ``n`` code points."""
    return F.substring(col, 1, n)


def blank_to_null(col: Column, zero_too: bool = True) -> Column:
    """NULL for empty text (and for exactly '0' when ``zero_too``)."""
    bad = (col == "") | (col == "0") if zero_too else (col == "")
    return F.when(bad, F.lit(None).cast("string")).otherwise(col)


def percent_decode(col: Column) -> Column:
    """Decode %XX escapes and '+' as space; keep the raw text when that fails.

    Text with a '%' not followed by two hex digits, or whose bytes are not
    valid UTF-8 (the decoder then yields U+FFFD that the input did not
    spell), stays as it was sent.  Text without '%' or '+' is returned as is
    without calling the decoder.
    """
    decoded = F.try_url_decode(col)
    malformed = col.rlike("%(?![0-9A-Fa-f]{2})")
    # Each U+FFFD that was neither in the text nor spelt as an escape marks broken UTF-8.
    invented = F.regexp_count(decoded, F.lit("\ufffd")) > F.regexp_count(col, F.lit("\ufffd|(?i:%EF%BF%BD)"))
    needs = (F.instr(col, "%") > 0) | (F.instr(col, "+") > 0)
    return F.when(~needs, col).when(malformed | decoded.isNull() | invented, col).otherwise(decoded)


def query_string(uri: Column) -> Column:
    """Text after the first '?' of a request URI, else empty."""
    return F.coalesce(after_first(uri, "?"), F.lit(""))


def after_first(col: Column, sep: str) -> Column:
    """Text after the first ``sep``, or NULL when ``sep`` does not occur."""
    pos = F.instr(col, sep)
    return F.when(pos > 0, F.substr(col, pos + F.lit(len(sep)), F.length(col)))


def query_pairs(text: Column) -> Column:
    """Decoded (key, value) pairs of ``a=1&b=2`` in order, empty keys dropped.

    Pairs split on '&' and at their first '='; a pair without '=' has an
    empty value.  Keys and values are percent-decoded.
    """
    raw = F.split(F.coalesce(text, F.lit("")), "&")
    pairs = F.transform(raw, lambda p: F.struct(
        percent_decode(F.substring_index(p, "=", 1)).alias("key"),
        percent_decode(F.coalesce(after_first(p, "="), F.lit(""))).alias("value")))
    return F.filter(pairs, lambda x: x["key"] != "")


def last_wins_map(pairs: Column, reversed_keys: Column) -> Column:
    """Map of ``pairs`` where the last of repeated keys wins.

    ``reversed_keys`` must be the pairs' keys in reverse order, computed in
    an earlier projection so each row builds it once.
    """
    n = F.size(pairs)
    kept = F.filter(pairs, lambda x, i: n - F.array_position(reversed_keys, x["key"]) == i)
    return F.map_from_entries(kept)


def with_query_map(df, text: Column, name: str):
    """Add column ``name``: the decoded parameter map of ``text`` (last key wins).

    Built in three projections so the decoded pairs are computed once per
    row; Catalyst does not inline a costly expression that is used twice.
    Rows without repeated keys (nearly all) skip the last-wins filter.
    """
    pairs, rkeys = f"_{name}_pairs", f"_{name}_rkeys"
    return (df.withColumn(pairs, query_pairs(text))
            .withColumn(rkeys, F.reverse(F.transform(F.col(pairs), lambda x: x["key"])))
            .withColumn(name, F.when(F.size(F.array_distinct(F.col(rkeys))) == F.size(F.col(rkeys)),
                                     F.map_from_entries(F.col(pairs)))
                        .otherwise(last_wins_map(F.col(pairs), F.col(rkeys))))
            .drop(pairs, rkeys))


def clean_site(raw: Column) -> Column:
    """Site name: keep only ASCII letters, digits, '.' and '-', lower-case, 253 max.

    'Example.COM' gives 'example.com', 'example<script>.com' gives
    'examplescript.com' and 'example.com:8080' gives 'example.com8080'.
    Surrounding white space is removed with everything else outside the set.
    """
    kept = F.regexp_replace(F.coalesce(raw, F.lit("")), r"[^A-Za-z0-9.\-]", "")
    return cap(F.lower(kept), MAX_SITE_DOMAIN)


def param(params: Column, key: str) -> Column:
    """Value of ``key`` in a parameter map, NULL when absent."""
    return F.try_element_at(params, F.lit(key))


def has_param(params: Column, key: str) -> Column:
    """Whether the parameter map has ``key`` (even with an empty value)."""
    return F.map_contains_key(params, F.lit(key))
