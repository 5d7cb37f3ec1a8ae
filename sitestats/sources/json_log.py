"""Tracking logs delivered as lines of JSON, some of them damaged."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from sitestats.sources import files
from sitestats.sources.schemas import REQUEST_LOG

#: Fields without which a request cannot be used.
REQUIRED = ("request_id", "ts", "method", "request_uri")
#: Times are ISO 8601 with an offset and up to microseconds.
TIME = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)$"

#: The time is read as text first, so that a bad one does not depend on parser settings.
_AS_TEXT = StructType([StructField(f.name, StringType() if f.name == "ts" else f.dataType) for f in REQUEST_LOG.fields])
_ENVELOPE = StructType([StructField("request", _AS_TEXT), StructField("end", LongType())])


def parse_lines(lines: DataFrame) -> DataFrame:
    """Each ``value`` with its ``request``, or null if the line is unreadable.

    A readable line is one complete JSON object with a valid id, time, method
    and address; unknown keys are ignored.  The JSON parser by itself accepts
    text after an object, so the line is parsed inside an envelope that ends
    with the line's hash: a line that closes its object early, or not at all,
    hides the end of the envelope.
    """
    mark = F.xxhash64("value")
    envelope = F.from_json(F.concat(F.lit('{"request":'), "value", F.lit(',"end":'), mark.cast("string"), F.lit("}")),
                           _ENVELOPE, {"allowSingleQuotes": "false"})
    parsed = lines.select("value", mark.alias("mark"), envelope.alias("envelope"))
    text = F.col("envelope.request")
    time = F.when(text["ts"].rlike(TIME), F.try_to_timestamp(text["ts"]))
    request = F.struct(*((time if name == "ts" else text[name]).alias(name) for name in REQUEST_LOG.names))
    whole = parsed.select("value", (F.col("envelope.end") == F.col("mark")).alias("whole"), request.alias("request"))
    usable = F.col("whole")
    for name in REQUIRED:
        usable &= F.col(f"request.{name}").isNotNull()
    return whole.select("value", F.when(usable, F.col("request")).alias("request"))


def read_json_log(spark: SparkSession, path: str) -> DataFrame:
    """The readable requests of a log, with the columns of the raw log."""
    return parse_lines(_lines(spark, path)).where("request is not null").select("request.*")


def keep_unreadable(spark: SparkSession, path: str, apart: str) -> dict[str, int]:
    """Write the unreadable lines of a log, as they were, below the new folder ``apart``.

    Returns how many lines were readable and unreadable, and writes the two
    figures beside the lines.  Both come from the same pass.
    """
    counts = Observation("lines")
    parsed = parse_lines(_lines(spark, path)).observe(
        counts, F.count("request").alias("readable"), F.count_if(F.col("request").isNull()).alias("unreadable"))
    parsed.where("request is null").select("value").write.text(f"{apart}/lines", lineSep="\n")
    files.write_new(spark, f"{apart}/counts.json", json.dumps(counts.get))
    return counts.get


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n")
