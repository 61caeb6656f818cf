"""Uniform shuffle into shards of exact size, by a random communication matrix.

How many rows each block of the input sends to each shard is drawn first, from the
distribution a uniform shuffle would give (multivariate hypergeometric).  The rows of a
block are then permuted and dealt out by these counts, exchanged, and permuted again within
their shard.  No step sorts or holds a whole shard, and shard sizes differ by one at most.
"""

from __future__ import annotations

import json
import math
import random
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import stored

PIECE_BITS = 10


def hypergeometric(draw: float, good: int, bad: int, taken: int) -> int:
    """Good ones among ``taken`` of ``good + bad``, for a uniform ``draw`` in [0, 1).

    Walks outwards from the most likely value, so the steps grow with the deviation only.
    """
    low, high = max(0, taken - bad), min(good, taken)
    up = down = mode = min(high, max(low, (taken + 1) * (good + 1) // (good + bad + 2)))

    def log_choose(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    above = below = math.exp(log_choose(good, mode) + log_choose(bad, taken - mode) - log_choose(good + bad, taken))
    draw -= above
    while draw >= 0 and (up < high or down > low):
        if up < high:
            above *= (good - up) * (taken - up) / ((up + 1) * (bad - taken + up + 1))
            up, draw = up + 1, draw - above
            if draw < 0:
                return up
        if down > low:
            below *= down * (bad - taken + down) / ((good - down + 1) * (taken - down + 1))
            down, draw = down - 1, draw - below
            if draw < 0:
                return down
    return mode


def communication_matrix(blocks: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows from each block to each shard, for block sizes and shard sizes that differ by one at most."""
    chance, total = random.Random(seed), sum(blocks)
    room = [total // shards + (i < total % shards) for i in range(shards)]
    matrix = []
    for left in blocks:
        others, row = sum(room), []
        for i, size in enumerate(room):
            others -= size
            row.append(hypergeometric(chance.random(), size, others, left))
            left -= row[-1]
            room[i] -= row[-1]
        matrix.append(row)
    return matrix


def shuffle_into_shards(documents: DataFrame, shards: int, seed: int = 0, min_blocks: int = 1024, block_rows: int = 1_000_000) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0, without gaps in a shard) to every row.

    Every assignment of rows to slots is equally likely; the seed and the rows decide it.
    Rows are told apart by all their columns, so pass only those that matter; repeated rows
    get slots of their own.  Nulls are values like others.  With fewer rows than shards,
    some shards stay empty; an empty table gives an empty result.  Columns named shard or
    slot are replaced.
    """
    spark = documents.sparkSession
    rows = documents.drop("shard", "slot")
    columns = rows.columns
    rows = rows.withColumn("__key", F.xxhash64(F.lit(seed), *columns))
    blocks = max(min_blocks, -(-rows.count() // block_rows))
    rows = rows.withColumn("__block", F.pmod("__key", F.lit(blocks)).cast("int"))
    sizes = sorted(tuple(x) for x in rows.groupBy("__block").agg(F.count("*")).collect())
    matrix = communication_matrix([n for _, n in sizes], shards, seed)
    ends = [{"__block": block, "__ends": list(accumulate(row))} for (block, _), row in zip(sizes, matrix)]
    # One row per block: bounded by the number of rows over block_rows.  Read from JSON by
    # Spark itself, as a table made of Python rows would start Python workers.
    ends = F.from_json(F.lit(json.dumps(ends)), "array<struct<__block: int, __ends: array<bigint>>>")
    ends = F.broadcast(spark.range(1).select(F.inline(ends)))
    local = F.row_number().over(Window.partitionBy("__block").orderBy(F.xxhash64(F.lit(seed + 1), "__key"), "__key"))
    dealt = rows.withColumn("__local", local).join(ends, "__block").withColumn("shard", F.size(F.filter("__ends", lambda end: end < F.col("__local"))))
    dealt = dealt.drop("__block", "__ends", "__local").withColumn("__place", F.xxhash64(F.lit(seed + 2), "__key"))
    dealt = stored(dealt.withColumn("__piece", F.shiftrightunsigned("__place", 64 - PIECE_BITS)), "shards")
    first = F.sum("n").over(Window.partitionBy("shard").orderBy("__piece")) - F.col("n")
    firsts = dealt.groupBy("shard", "__piece").agg(F.count("*").alias("n")).select("shard", "__piece", first.alias("__first"))
    within = F.row_number().over(Window.partitionBy("shard", "__piece").orderBy("__place", "__key"))
    placed = dealt.withColumn("__within", within).join(firsts, ["shard", "__piece"])
    return placed.select(*columns, "shard", (F.col("__first") + F.col("__within") - 1).alias("slot"))


def sharded_documents(documents: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Whole documents with their shard and slot; only keys go through the shuffle, texts move once."""
    documents = documents.drop("shard", "slot")
    keyed = documents.withColumn("__row", F.xxhash64(*documents.columns))
    places = shuffle_into_shards(keyed.select("doc_id", F.col("__row").alias("__of")), shards, seed)
    places = places.groupBy("doc_id", "__of").agg(F.collect_list(F.struct("shard", "slot")).alias("__places")).withColumnRenamed("doc_id", "__id")
    mine = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__row") == F.col("__of"))
    return keyed.dropDuplicates(["doc_id", "__row"]).join(places, mine).select(*documents.columns, F.inline("__places"))
