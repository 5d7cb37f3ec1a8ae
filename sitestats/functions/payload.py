"""Custom-event payload checks.

Props must be one JSON object or array whose whole text parses and whose
compact re-encoding fits the byte cap.  Spark's JSON readers accept
trailing text after the first value and reject repeated keys, so a strict
parse runs in an Arrow-batched pandas UDF; the cheap byte cap is applied in
the JVM first so oversized text never reaches Python.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitestats.functions.text import MAX_EVENT_PROPS_BYTES


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def compact_json(text: str | None, limit: int = MAX_EVENT_PROPS_BYTES) -> str | None:
    """Compact re-encoding of a JSON object or array, or None if invalid or too long.

    The compact form escapes '/' and non-ASCII characters; the last of
    repeated keys wins.
    """
    if text is None:
        return None
    try:
        value = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    if not isinstance(value, (dict, list)):
        return None
    try:
        encoded = json.dumps(value, separators=(",", ":"), ensure_ascii=True, allow_nan=False).replace("/", "\\/")
    except ValueError:  # a number too large to write down
        return None
    if len(encoded.encode("utf-8")) > limit:
        return None
    return encoded


@F.pandas_udf(T.StringType())
def _compact_props(texts: pd.Series) -> pd.Series:
    return texts.map(compact_json)


def clean_props(raw: Column) -> Column:
    """Props text for storage, or NULL when missing, empty, too long or not an object/array."""
    fits = raw.isNotNull() & (raw != "") & (F.octet_length(raw) <= MAX_EVENT_PROPS_BYTES)
    return _compact_props(F.when(fits, raw))
