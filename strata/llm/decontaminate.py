"""Benchmark decontamination: find short test items inside long documents.

Items are partitioned by size, and each gets a MinHash sketch: its shingles with the
smallest hashes, more of them the larger its partition's items.  A document that contains
enough of an item also contains a known part of the sketch, however long the document is,
so the search misses nothing.  What the search finds is verified by the exact share of the
item's shingles that the document contains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import stored

# Sketch rows (about 40 bytes each) up to which every executor gets a copy.
BROADCAST_ROWS = 1_000_000


def words_of(text: Column) -> Column:
    """Lower-case words of letters, marks and digits."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}]+", " ")), " ")


def shingles_of(words: Column, length: int) -> Column:
    """Hashes of all runs of ``length`` words; empty for fewer words."""
    starts = F.slice(words, 1, F.greatest(F.size(words) - (length - 1), F.lit(0)))
    return F.transform(starts, lambda first, i: F.xxhash64(first, *[F.get(words, i + n) for n in range(1, length)]))


def all_shingles(words: Column, lengths: list[int]) -> Column:
    return F.concat(*(shingles_of(words, n) for n in lengths))


def contained_items(documents: DataFrame, items: DataFrame, shingle_words: int = 5, min_share: float = 0.8) -> DataFrame:
    """Pairs of a document (doc_id, text) and a benchmark item (item_id, text) it contains.

    A document contains an item when it holds at least ``min_share`` of the item's distinct
    shingles.  Returns doc_id, text_key (hash of the document's text), item_id, n_shingles
    of the item and containment.  An item of fewer words than a shingle is one shingle of its
    own length.  Null texts and texts without words match nothing; repeated rows return once; rows with a null id are matched and returned
    with it; empty tables give an empty result; other columns are ignored.
    """
    texts = items.select("item_id", words_of(F.col("text")).alias("words")).filter(F.col("words")[0] != "")
    short = texts.filter(F.size("words") < shingle_words).select(F.size("words")).distinct().collect()  # a few numbers
    lengths = [shingle_words, *sorted(x[0] for x in short)]
    own = F.coalesce(*(F.when(F.size("words") == n, shingles_of(F.col("words"), n)) for n in lengths[1:]), shingles_of(F.col("words"), shingle_words))
    sized = texts.select("item_id", F.array_distinct(own).alias("item")).distinct()
    sized = stored(sized.withColumn("item_key", F.xxhash64("item")).withColumn("n_shingles", F.size("item")), "items")
    may_miss = F.floor(F.lit(1 - min_share) * F.col("n_shingles") + 1e-9)
    largest = F.pow(F.lit(2), F.floor(F.log2("n_shingles")) + 1) - 1  # of the item's size partition
    kept = F.least(F.floor(F.lit(1 - min_share) * largest + 1e-9).cast("int") + 1, F.col("n_shingles"))
    by_hash = F.array_sort(F.transform("item", lambda x: F.struct(F.xxhash64(x).alias("rank"), x.alias("shingle"))))
    sketch = sized.select("item_key", F.greatest(kept - may_miss, F.lit(1)).alias("least"), F.explode(F.slice(by_hash, 1, kept)).alias("x"))
    sketch = stored(sketch.select("item_key", "least", "x.shingle").distinct(), "sketches")
    if sketch.count() <= BROADCAST_ROWS:
        sketch = F.broadcast(sketch)
    worded = documents.select("doc_id", F.xxhash64("text").alias("text_key"), words_of(F.col("text")).alias("words"))
    found = (
        worded.select("doc_id", "text_key", F.explode(all_shingles(F.col("words"), lengths)).alias("shingle"))
        .join(sketch, "shingle").groupBy("doc_id", "text_key", "item_key", "shingle").agg(F.first("least").alias("least"))
        .groupBy("doc_id", "text_key", "item_key").agg(F.count("*").alias("n"), F.first("least").alias("least"))
        .filter("n >= least").select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "item_key")
    )
    found = stored(found, "candidates")
    mine = F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("key"))
    held = F.size(F.array_intersect("item", all_shingles(F.col("words"), lengths)))
    return (
        documents.select("doc_id", "text").join(found, mine).select("doc_id", "key", "item_key", words_of(F.col("text")).alias("words"))
        .join(sized, "item_key").select("doc_id", F.col("key").alias("text_key"), "item_id", "n_shingles", (held / F.col("n_shingles")).alias("containment"))
        .filter(F.col("containment") >= min_share).distinct()
    )


def drop_contaminated(documents: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents that contain no benchmark item; same columns."""
    found = stored(contained_items(documents, items, **options).select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key")).distinct(), "contaminated")
    mine = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__key"))
    return documents.join(found, mine, "left_anti")
