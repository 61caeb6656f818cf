"""From raw documents to training shards: filter, deduplicate, decontaminate, mix, shard.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps with their
columns; the last one adds the shard and the slot of each.  ``run`` applies all stages to the
``documents`` table and stores what each returns before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm.common import stored
from strata.llm.decontaminate import drop_contaminated
from strata.llm.jobs import MIX_WEIGHTS, SHARDS, text_domain
from strata.llm.line_rules import apply_line_rules
from strata.llm.mixing import mixed_documents
from strata.llm.sharding import sharded_documents
from strata.llm.simhash import drop_near_duplicates
from strata.sources.inputs import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without lines their source repeats everywhere, and without documents that fail the rules."""
    return apply_line_rules(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, distance=4)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that contain an item of the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents for a budget of nine tenths of all tokens, near the target weights.

    One epoch only: repeating documents would undo the deduplication.
    """
    mixed = mixed_documents(docs.withColumn("__domain", text_domain()), ("__domain", "lang", "source"), weights={**MIX_WEIGHTS, "__domain": MIX_WEIGHTS["domain"]}, budget_share=0.9, max_epochs=1)
    return mixed.select(docs.columns)


def shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their place in uniformly shuffled shards of equal size."""
    return sharded_documents(docs, SHARDS)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mix", source_mix),
    ("shards", shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
