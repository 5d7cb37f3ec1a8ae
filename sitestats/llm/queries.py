"""Corpus jobs over a folder of tables; each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitestats.llm import quality_rules, source_mix, token_codec, url_filter
from sitestats.llm.byte_pairs import tokenizer_file
from sitestats.llm.compression_quality import score_quality
from sitestats.llm.jaccard_join import similar_groups
from sitestats.llm.line_dedup import dedupe_lines
from sitestats.llm.main_text import extract_text
from sitestats.llm.storage import read_table
from sitestats.llm.token_counts import count_tokens
from sitestats.llm.toxicity import score_toxicity
from sitestats.llm.vector_links import link_vectors


def rule_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality counts and the verdict of the rule table for every document."""
    docs = read_table(spark, tables, "documents", "doc_id", "text")
    return quality_rules.judge(docs).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


#: Word budgets: sources in code point order weigh 5, 2, 1 and so on again.
SOURCE_WEIGHTS = (5, 2, 1)
#: No source is repeated more often than this.
MOST_COPIES = 3


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document the weighted mix of sources takes."""
    docs = read_table(spark, tables, "documents", "doc_id", "text", "source")
    return source_mix.mix(docs, SOURCE_WEIGHTS, MOST_COPIES).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


#: Host, path prefix and verdict of each URL rule.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def judged_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block every page by the longest URL rule that fits it."""
    pages = read_table(spark, tables, "pages", "page_id", "url")
    rules = spark.range(1).select(F.inline(F.array(*(
        F.struct(F.lit(host).alias("host"), F.lit(path).alias("path"), F.lit(verdict).alias("verdict"))
        for host, path, verdict in URL_RULES))))
    return url_filter.judge_urls(pages, rules).select("row.page_id", "host", "path", "rule", "verdict")


#: Documents with more tokens do not fit one training context.
TOKEN_LIMIT = 512


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and byte-pair tokens of every document."""
    docs = read_table(spark, tables, "documents", "doc_id", "text")
    return count_tokens(docs, tokenizer_file("byte_bpe_50k.json")).withColumn(
        "over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def token_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    return round_trip_digests(read_table(spark, tables, "documents", "doc_id", "text"))


def round_trip_digests(docs: DataFrame) -> DataFrame:
    """Encode and decode ``docs`` and reduce both results to digests."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    return token_codec.decode(token_codec.encode(docs, ranks), ranks).select(
        "doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"))


def line_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Lines that an earlier document holds, removed from every document."""
    docs = read_table(spark, tables, "documents", "doc_id", "text")
    return dedupe_lines(docs).select(
        "row.doc_id", F.col("n_lines").cast("long"), F.col("n_dropped").cast("long"),
        F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share most of their four-word shingles."""
    docs = read_table(spark, tables, "documents", "doc_id", "text")
    return similar_groups(docs, width=4, percent=85).withColumnRenamed("id", "doc_id")


def near_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near-equal embeddings; the smallest id of each group is kept."""
    vectors = read_table(spark, tables, "embeddings", "vec_id", "embedding")
    return link_vectors(vectors).select(
        F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def text_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learnt from labelled ones by compression."""
    return score_quality(read_table(spark, tables, "documents", "doc_id", "text"),
                         read_table(spark, tables, "labels", "doc_id", "quality"))


def text_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document, learnt from labelled ones by a recurrent network."""
    return score_toxicity(read_table(spark, tables, "documents", "doc_id", "text"),
                          read_table(spark, tables, "labels", "doc_id", "toxic"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every web page."""
    pages = extract_text(read_table(spark, tables, "pages", "page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
