"""Client address and URL expressions, built from Spark's string functions.

No per-row Python: IPv6 text is validated and expanded with ``split``,
``array_repeat`` and ``transform``, so the whole chain stays in generated
JVM code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitestats.functions.text import ascii_lower

MAPPED_PREFIX = "::ffff:"

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
#: Strict dotted quad, without leading zeros.
_STRICT_IPV4 = rf"{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}"
_HEX_GROUP = r"[0-9A-Fa-f]{1,4}"


def strip_mapped(ip: Column) -> Column:
    """NULL as empty text, then remove one leading '::ffff:'."""
    ip = F.coalesce(ip, F.lit(""))
    return F.when(ip.startswith(MAPPED_PREFIX), F.substr(ip, F.lit(len(MAPPED_PREFIX) + 1), F.length(ip))) \
        .otherwise(ip)


def _groups(text: Column) -> Column:
    """Split a colon-separated run into groups; empty text gives no groups."""
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, ":"))


def _valid_groups(groups: Column) -> Column:
    """Every group is 1-4 hex digits, except that the last may be a dotted quad."""
    n = F.size(groups)
    return F.forall(F.transform(groups, lambda g, i: F.struct(g.alias("g"), i.alias("i"))),
                    lambda x: x["g"].rlike(rf"\A{_HEX_GROUP}\z")
                    | ((x["i"] == n - 1) & x["g"].rlike(rf"\A{_STRICT_IPV4}\z")))


def _width(groups: Column) -> Column:
    """Number of 16-bit groups, a dotted quad counting two."""
    last = F.element_at(groups, -1)
    extra = F.when((F.size(groups) > 0) & last.contains("."), F.lit(1)).otherwise(F.lit(0))
    return F.size(groups) + extra


def ipv6_prefix64(addr: Column) -> Column:
    """The /64 of a valid IPv6 text in compressed form, else NULL.

    Valid text has 8 groups, or fewer around a single '::' standing for at
    least one zero group; the last 32 bits may be written as a dotted quad.
    Zeroing the last four groups leaves the longest zero run at the end, so
    the compressed form is the first four groups without leading zeros or
    trailing zero groups, followed by '::'.
    """
    parts = F.split(addr, "::", -1)
    n_parts = F.size(parts)
    left = _groups(F.element_at(parts, 1))
    right = _groups(F.when(n_parts == 2, F.element_at(parts, 2)).otherwise(F.lit("")))
    whole = _groups(addr)
    one_gap = n_parts == 2
    no_gap = n_parts == 1
    valid = F.when(no_gap, _valid_groups(whole) & (_width(whole) == 8)) \
        .when(one_gap, _valid_groups(left) & ~F.exists(left, lambda g: g.contains("."))
              & _valid_groups(right) & (F.size(left) + _width(right) <= 7)) \
        .otherwise(F.lit(False))
    fill = F.array_repeat(F.lit("0"), F.greatest(F.lit(8) - F.size(left) - _width(right), F.lit(0)))
    expanded = F.when(no_gap, whole).otherwise(F.concat(left, fill, right))
    head = F.transform(F.slice(expanded, 1, 4),
                       lambda g: F.regexp_replace(ascii_lower(g), "^0+(?=.)", ""))
    # Drop trailing zero groups of the first four.
    text = F.regexp_replace(F.concat(F.lit(":"), F.array_join(head, ":")), "(:0)+$", "")
    return F.when(valid, F.concat(F.substr(text, F.lit(2)), F.lit("::")))


def normalized_ip(ip: Column) -> Column:
    """Throttle address: '::ffff:' stripped; valid IPv6 cut to its /64; other text unchanged."""
    rest = strip_mapped(ip)
    return F.when(rest.contains(":"), F.coalesce(ipv6_prefix64(rest), rest)).otherwise(rest)


def client_key(ip: Column) -> Column:
    """Lower-case hex SHA-256 of the normalised address."""
    return F.sha2(normalized_ip(ip), 256)


def ipv4_number(ip: Column) -> Column:
    """Unsigned 32-bit value of a dotted IPv4 address ('::ffff:' stripped), else NULL.

    A part with a leading zero could mean octal, so such text is no address.
    """
    rest = strip_mapped(ip)
    parts = F.split(rest, r"\.")
    octets = [F.element_at(parts, i).cast("long") for i in range(1, 5)]
    number = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    return F.when(rest.rlike(rf"\A{_STRICT_IPV4}\z"), number)


def visitor_hash(ip: Column, user_agent: Column, salt: Column) -> Column:
    """Hex SHA-256 of 'ip|user_agent|salt' with NULL inputs as empty text.

    The raw address is used (not the normalised one) and the site is not
    part of the hash; the salt changes daily, so hashes identify visitor-days.
    """
    return F.sha2(F.concat(F.coalesce(ip, F.lit("")), F.lit("|"),
                           F.coalesce(user_agent, F.lit("")), F.lit("|"), salt), 256)


_URL_AUTHORITY = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)"


def referrer_domain(url: Column) -> Column:
    """Host of a referrer URL: lower-cased, one leading 'www.' removed.

    The URL must start with a scheme and '://' or with '//'; text such as
    'example.com' gives NULL.  Any 'user@' part and ':port' are dropped.
    """
    has_authority = url.rlike(_URL_AUTHORITY)
    authority = F.regexp_extract(url, _URL_AUTHORITY, 1)
    host_port = F.regexp_replace(authority, "(?s)^.*@", "")
    host = F.regexp_extract(host_port, r"^(\[[^\]]*\]|[^:]*)", 1)
    host = ascii_lower(host)
    host = F.regexp_replace(host, r"^www\.", "")
    return F.when(url.isNotNull() & has_authority & (host != ""), host)
