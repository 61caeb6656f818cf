"""Runnable text jobs over an input folder that holds one ``<table>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.decontaminate import contained_items
from strata.llm.html_text import extract_text
from strata.llm.licences import scan_licences
from strata.llm.line_rules import line_rules
from strata.llm.mixing import mix
from strata.llm.personal import FORMATS, personal_data, span_text
from strata.llm.secrets import scan_secrets
from strata.llm.sharding import shuffle_into_shards
from strata.llm.simhash import near_duplicates
from strata.llm.suffix_tree import score_documents
from strata.llm.warc import assemble, captured_pages, read_records, write_archives
from strata.session import fresh_dir
from strata.sources.inputs import read_table

SHARDS = 24
# Shares of the token budget: long-form texts beside short ones, then languages.
MIX_WEIGHTS = {"domain": {"long": 0.3, "short": 0.7}, "lang": {"en": 0.6, "de": 0.15, "fr": 0.15, "es": 0.1}}
LONG_FORM_CHARS = 5000


def text_domain() -> Column:
    """Long-form or short texts, the top level of the mix."""
    return F.when(F.length("text") >= LONG_FORM_CHARS, "long").otherwise("short")


def quality_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Text measures of each document and whether the quality rules keep it."""
    judged = line_rules(read_table(spark, input_dir, "documents"))
    return judged.withColumn("n_removed_lines", F.greatest(F.size("removed"), F.lit(0))).drop("removed", "text_key", "host")


def web_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write all pages to WARC files, read these back, and return one row per page."""
    path = fresh_dir(spark, "archives")
    write_archives(read_table(spark, input_dir, "pages"), path)
    return captured_pages(assemble(read_records(spark, path), payloads=False))


def page_text(spark: SparkSession, input_dir: str) -> DataFrame:
    """Main text of each web page."""
    return extract_text(read_table(spark, input_dir, "pages"))


def licence_notices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Licence notices and identifiers in each document, and how freely they let it be used."""
    return scan_licences(read_table(spark, input_dir, "documents"))


def leaked_secrets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Secrets in each document, open or encoded."""
    return scan_secrets(read_table(spark, input_dir, "documents"))


def duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near duplicates it belongs to."""
    return near_duplicates(read_table(spark, input_dir, "documents"))


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Documents chosen to meet target weights by domain, language and source, and their epochs."""
    documents = read_table(spark, input_dir, "documents").withColumn("domain", text_domain())
    return mix(documents, ("domain", "lang", "source"), MIX_WEIGHTS).drop("text_key")


def document_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Shard and slot of each document after a uniform shuffle; row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    narrow = read_table(spark, input_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = shuffle_into_shards(narrow, SHARDS).withColumn("slot", F.col("slot").cast("bigint"))
    return placed.withColumns({"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")})


def model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Log probability of each document by word frequencies and by a suffix tree trained on six sevenths."""
    return score_documents(read_table(spark, input_dir, "documents"))


def benchmark_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the share of its shingles they hold."""
    found = contained_items(read_table(spark, input_dir, "documents"), read_table(spark, input_dir, "benchmark"))
    return found.drop("text_key")


def private_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Personal data in each document: counts by known format, and the places of all of it."""
    found = personal_data(read_table(spark, input_dir, "documents"))
    formats = F.filter("spans", lambda x: x["kind"] < len(FORMATS))
    return found.withColumns({"base_sha256": F.sha2(span_text(formats).cast("binary"), 256), "spans": span_text(F.col("spans"))})
