"""Prepare a text corpus for training: filter, deduplicate, mix and tokenise.

Every stage takes the documents its predecessor kept, with their own columns,
and returns those it keeps; the last one returns the encoded documents.  Stages
are written to Parquet one by one, so a failed run repeats only its last stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitestats.llm import jaccard_join, line_dedup, quality_rules, source_mix
from sitestats.llm.queries import round_trip_digests
from sitestats.llm.storage import read_table, stored

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return quality_rules.keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that a document with a smaller id already holds."""
    return line_dedup.drop_repeated_lines(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies.

    Rows that repeat an id are one document; the row with the smallest text
    stands for it.  Rows without an id are all kept.
    """
    named = docs.where("doc_id is not null")
    repeated = stored(named.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    if not repeated.isEmpty():
        others = [name for name in docs.columns if name not in ("doc_id", "text")]
        once = named.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(
            F.min(F.struct("text", *others)).alias("row")).select("doc_id", "row.*")
        named = stored(named.join(repeated, "doc_id", "left_anti").unionByName(once), "single")
    groups = jaccard_join.similar_groups(named.select("doc_id", "text"))
    kept = stored(groups.where(F.col("id") == F.col("component_id")).select(F.col("id").alias("doc_id")).distinct(), "kept")
    return named.join(kept, "doc_id", "left_semi").unionByName(docs.where("doc_id is null"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents until every source has its share of words."""
    return source_mix.take_mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts and digests of the encoded and decoded documents."""
    return round_trip_digests(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", keep_prose),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents", "*")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
