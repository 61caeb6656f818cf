"""Near-duplicate detection by SimHash: pigeonhole blocks find close fingerprints.

Each text becomes a 64-bit fingerprint of its word shingles.  Fingerprints are cut into
blocks; two of them that differ in at most ``distance`` bits agree on all other blocks, so
joining on every choice of that many blocks finds every close pair.  Only fingerprints in
one bucket are compared, and each bucket reports links that connect its close members
rather than all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import stored
from strata.llm.components import components

BITS = 64


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Signed 64-bit SimHash of a text's word shingles; 0 without words."""
    words = text.lower().split()  # of bytes: A-Z only, ASCII white space only
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    votes = np.zeros(BITS, dtype=np.int64)
    for start in range(0, count, 100_000):  # very long texts in steps
        part = range(start, min(count, start + 100_000))
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), 42) for i in part]
        bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > count, bitorder="little").view("<i8")[0])


def block_masks(distance: int, blocks: int) -> list[int]:
    """Signed bit masks of every choice of ``blocks - distance`` of the blocks of a fingerprint."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    each = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    chosen = [sum(x) for x in combinations(each, blocks - distance)]
    return [x - (1 << BITS) if x >> (BITS - 1) else x for x in chosen]


def close_links(values: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect all values reachable over steps of at most ``distance`` bits."""
    links, left = [], np.unique(values).view(np.uint64)
    while len(left) > 1:
        root, left = left[0], left[1:]
        reached = [root]
        while reached and len(left):
            near = np.bitwise_count(left ^ reached.pop()) <= distance
            reached += list(left[near])
            links += [(int(root.view(np.int64)), x) for x in left[near].view(np.int64).tolist()]
            left = left[~near]
    return links


def close_fingerprints(prints: DataFrame, distance: int, blocks: int, bucket_rows: int = 4096) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints ``fp`` lying within ``distance`` bits.

    A bucket of more than ``bucket_rows`` members is cut into pieces, and every two pieces
    are compared in a task of their own, so no task holds more than about two pieces.
    """
    parts = F.array(*[F.struct(F.lit(i).alias("part"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(block_masks(distance, blocks))])
    rows = prints.select("fp", F.explode(parts).alias("x")).select("fp", "x.*")
    crowded = rows.groupBy("part", "bits").agg(F.count("*").alias("n")).filter(F.col("n") > bucket_rows)
    crowded = stored(crowded.withColumn("pieces", F.ceil(F.col("n") / bucket_rows)).drop("n"), "buckets")
    pieces = F.coalesce("pieces", F.lit(1))
    mine = F.pmod(F.xxhash64("fp"), pieces)
    meets = F.transform(F.sequence(F.lit(0).cast("bigint"), pieces - 1), lambda other: F.struct(F.least(mine, other).alias("low"), F.greatest(mine, other).alias("high")))
    buckets = (
        rows.join(crowded, ["part", "bits"], "left").select("part", "bits", "fp", F.explode(meets).alias("piece"))
        .groupBy("part", "bits", "piece").agg(F.collect_list("fp").alias("members")).filter(F.size("members") > 1)
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([x for members in batch["members"] for x in close_links(members, distance)], columns=["a", "b"], dtype="int64")

    return buckets.select("members").mapInPandas(compare, "a bigint, b bigint").distinct()


def _grouped(documents: DataFrame, shingle_words: int, distance: int, blocks: int) -> tuple[DataFrame, DataFrame]:
    """Fingerprint ``fp`` of each row, and per fingerprint the ``first`` row (doc_id, text_key) of its group."""

    def prints_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = [fingerprint(x or b"", shingle_words) for x in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "text_key": batch["text_key"], "fp": prints})

    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.col("text").cast("binary").alias("text"))
    printed = stored(texts.mapInPandas(prints_of, "doc_id bigint, text_key bigint, fp bigint"), "prints")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    prints = stored(printed.groupBy("fp").agg(F.min(row).alias("own")), "prints-distinct")
    roots = stored(components(close_fingerprints(prints, distance, blocks)), "prints-roots")
    linked = prints.join(roots, prints["fp"] == roots["node"]).select("fp", "root", "own")
    lowest = linked.groupBy("root").agg(F.min("own").alias("first"))
    linked = stored(linked.join(lowest, "root").select("fp", "first"), "prints-linked")
    return printed, stored(prints.join(linked, "fp", "left").select("fp", F.coalesce("first", "own").alias("first")), "prints-classes")


def near_duplicates(documents: DataFrame, shingle_words: int = 4, distance: int = 4, blocks: int = 6) -> DataFrame:
    """Group the rows of ``documents`` (doc_id, text) whose fingerprints link, directly or over others.

    Returns one row per input row: doc_id, fingerprint (16 hex digits) and component_id,
    the smallest doc_id reachable.  Texts are lower-cased (A-Z) and cut at ASCII white
    space; a text of fewer words than a shingle is one shingle; null and wordless texts
    have fingerprint zero and link like any other.  Repeated rows return as often as they
    came; a null doc_id never names a group unless the group has no other; an empty table
    gives an empty result; other columns are ignored.

    More ``blocks`` give more and smaller buckets: with b blocks a bucket fixes about
    64 * (b - distance) / b bits, which should exceed the binary logarithm of the number
    of distinct texts less a few.
    """
    printed, classes = _grouped(documents, shingle_words, distance, blocks)
    return printed.join(classes, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("first.doc_id").alias("component_id"))


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 4, distance: int = 4, blocks: int = 6) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id; same columns.

    Different texts under one doc_id, or without one, are documents of their own.
    """
    _, classes = _grouped(documents, shingle_words, distance, blocks)
    first = classes.select(F.col("first.doc_id").alias("__id"), F.col("first.text_key").alias("__first")).distinct()
    keyed = documents.withColumn("__key", F.xxhash64("text"))
    kept = keyed.join(first, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__key") == F.col("__first")))
    return kept.dropDuplicates(["doc_id", "__key"]).select(documents.columns)
