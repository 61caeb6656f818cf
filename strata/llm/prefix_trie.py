"""Prefix trie of conversations: which openings are shared, and what reusing their state would save.

Every turn of a conversation ends a prefix, known by a digest.  Most prefixes occur in one
conversation only.  A count-min sketch proves that of most of them: it never counts too low,
so an estimate of one is certain.  Such nodes are described where they stand; only prefixes
that may be shared are shuffled and grouped exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import stored

ROOT = bytes(16)  # digest of the empty prefix
HASHES = 2
CELLS_PER_PREFIX = 8
MOST_CELLS = 1 << 27  # per hash; all tasks hold one bit of each cell, so 32 MB at most
SLICE = 1 << 16
PREFIX = "conv_id bigint, depth bigint, n_bytes bigint, last boolean, parent binary, node binary"


def cells_of(digests: pd.Series, cells: int) -> np.ndarray:
    """Cells of each digest: one row per hash."""
    a, b = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2).T
    return np.stack([(a + np.uint64(i) * b) % np.uint64(cells) + np.uint64(i * cells) for i in range(HASHES)]).astype(np.int64)


def prefixes(turns: DataFrame) -> DataFrame:
    """Digest, parent's digest and size of the last text of every prefix of one turn or more."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    own = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "own")
    placed = turns.select("conv_id", "turn", role.alias("role"), F.octet_length(text).cast("bigint").alias("n_bytes"), own.alias("own"))
    placed = placed.withColumns({"depth": F.row_number().over(order).cast("bigint"), "last": F.lead("conv_id").over(order).isNull()})

    def chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conversation, node = None, ROOT  # rows of a conversation follow one another, across batches too
        for batch in batches:
            nodes = [node]
            parents = []
            for conv_id, own in zip(batch["conv_id"], batch["own"]):
                parents.append(node if conv_id == conversation else ROOT)
                conversation, node = conv_id, hashlib.blake2b(parents[-1] + own, digest_size=16).digest()
                nodes.append(node)
            yield batch.drop(columns="own").assign(parent=parents, node=nodes[1:])

    return placed.select("conv_id", "depth", "n_bytes", "last", "own").mapInPandas(chain, PREFIX)


def repeated_cells(nodes: DataFrame, cells: int) -> np.ndarray:
    """One bit for each cell of the sketch: whether it counts two or more (packed)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[np.ndarray] = []

        def counted() -> pd.DataFrame:
            found, n = np.unique(np.concatenate(held), return_counts=True)
            places, starts = np.unique(found // SLICE, return_index=True)
            parts = [(found[x] % SLICE, n[x] > 1) for x in map(slice, starts, [*starts[1:], len(found)])]
            return pd.DataFrame({"slice": places, "once": [x[~y].astype("<u2").tobytes() for x, y in parts], "more": [x[y].astype("<u2").tobytes() for x, y in parts]})

        for batch in batches:
            held.append(cells_of(batch["node"], cells).ravel())
            if sum(map(len, held)) > 4_000_000:
                yield counted()
                held = []
        if any(map(len, held)):
            yield counted()

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict[int, np.ndarray] = {}  # up to two
        for batch in batches:
            for place, once, more in zip(batch["slice"], batch["once"], batch["more"]):
                counter = counters.setdefault(place, np.zeros(SLICE, np.uint8))
                once = np.frombuffer(once, "<u2")
                counter[once] = np.minimum(counter[once] + 1, 2)
                counter[np.frombuffer(more, "<u2")] = 2
        yield pd.DataFrame({"slice": list(counters), "bits": [np.packbits(x > 1).tobytes() for x in counters.values()]})

    slices = nodes.select("node").mapInPandas(count, "slice bigint, once binary, more binary")
    bits = np.zeros((-(-HASHES * cells // SLICE), SLICE // 8), np.uint8)
    for row in slices.repartition("slice").mapInPandas(merge, "slice bigint, bits binary").toLocalIterator():
        bits[row.slice] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def screened(found: DataFrame, cells: int) -> DataFrame:
    """``found`` with ``shared`` and ``under_shared``: false where the prefix or its parent is surely in one conversation only."""
    held = found.sparkSession.sparkContext.broadcast(repeated_cells(found, cells))

    def maybe_shared(digests: pd.Series) -> np.ndarray:
        at = cells_of(digests, cells)
        return (held.value[at >> 3] >> (7 - (at & 7)) & 1).all(axis=0).astype(bool)

    def screen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(shared=maybe_shared(batch["node"]), under_shared=maybe_shared(batch["parent"]) | (batch["depth"] == 1))

    return found.mapInPandas(screen, f"{PREFIX}, shared boolean, under_shared boolean")


def ids_digests(ends: DataFrame) -> DataFrame:
    """Per node: SHA-256 of its conv_ids in ascending order, comma-joined.

    Ranges of ids are sorted and joined in parallel; one task then hashes a node's few pieces in turn.
    """

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch.groupby("node", sort=False)["conv_id"]
            yield pd.DataFrame({"first": ids.min(), "ids": ids.agg(lambda x: ",".join(map(str, x)))}).reset_index()

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for node, ids in zip(batch["node"], batch["ids"]):
                if node == current:
                    state.update(b",")
                else:
                    done.append((current, state.hexdigest()))
                    current, state = node, hashlib.sha256()
                state.update(ids.encode())
            yield pd.DataFrame([x for x in done if x[0] is not None], columns=["node", "ends_sha256"])
        if current is not None:
            yield pd.DataFrame({"node": [current], "ends_sha256": [state.hexdigest()]})

    ranges = ends.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    pieces = ranges.mapInPandas(join, "node binary, first bigint, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInPandas(digest, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of all conversations in ``turns`` (conv_id, turn, role, text).

    A node is a distinct sequence of first turns; its members are the conversations that start
    with it.  Columns: conv_id (smallest member) and depth name a node, parent_conv_id its
    parent; n_convs, n_children and n_leaves count its members, its children and the childless
    nodes in its subtree; saved_tokens sums (members - 1) times the UTF-8 bytes of the last text
    over its subtree; ends_sha256 is the SHA-256 of the comma-joined ids of members that end there.

    Turns are ordered by ``turn`` (null first), then by role and content, so repeated turns
    stay.  A null role or text counts as empty.  Rows without conv_id belong to no
    conversation.  ``conversations`` (conv_id) may name some that have no turns; they end at
    the root.  Without any conversation the result is empty.  Other columns are ignored.

    A conversation's own turns pass through one task as a stream, as each prefix builds on the
    one before.  Beyond ``MOST_CELLS`` the sketch proves less and more prefixes are shuffled;
    the result stays exact.
    """
    found = stored(prefixes(turns.dropna(subset=["conv_id"])), "prefixes")
    cells = min(MOST_CELLS, max(SLICE, 1 << (CELLS_PER_PREFIX * found.count()).bit_length()))
    found = stored(screened(found, cells), "prefixes-screened")
    starts = found.filter("depth = 1").select("conv_id", F.lit(False).alias("last"))
    if conversations is not None:
        silent = conversations.select(F.col("conv_id").cast("bigint")).dropna().distinct().join(starts, "conv_id", "left_anti")
        starts = starts.unionByName(silent.withColumn("last", F.lit(True)))
    zero = F.lit(0).cast("bigint")
    root = starts.select("conv_id", zero.alias("depth"), zero.alias("n_bytes"), "last", F.lit(None).cast("binary").alias("parent"), F.lit(ROOT).alias("node"))
    shared = found.filter("shared").select(root.columns).unionByName(root)

    nodes = shared.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("depth").alias("depth"), F.min("parent").alias("parent"), F.min("last").alias("childless")
    )
    nodes = stored(nodes, "nodes")
    # A node belongs to its smallest member, which then owns all nodes further down its own path.
    owners = nodes.groupBy("conv_id").agg(F.min("depth").alias("owned_from"), F.max("childless").alias("owns_leaf"))
    upwards = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    owned_from = F.coalesce("owned_from", F.lit(2**62))
    below = F.lag("depth").over(upwards)
    told = shared.join(owners, "conv_id", "left").select(
        "node",
        F.when(F.first("last").over(upwards), F.coalesce("owns_leaf", F.lit(False))).otherwise(True).cast("bigint").alias("leaf"),
        F.sum(F.when(F.col("depth") < owned_from, F.col("n_bytes")).otherwise(0)).over(upwards).alias("saved"),
        (~F.col("last") & (below.isNull() | (below != F.col("depth") + 1) | (owned_from <= F.col("depth") + 1))).cast("bigint").alias("child"),
    )
    sums = told.groupBy("node").agg(F.sum("child").alias("n_children"), F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    none = F.sha2(F.lit("").cast("binary"), 256)
    facts = ["conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    grouped = nodes.join(sums, "node").join(ids_digests(shared.filter("last")), "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", none))

    one = F.lit(1).cast("bigint")
    alone = found.filter("NOT shared").withColumns({
        "n_convs": one, "n_children": F.when(F.col("last"), 0).otherwise(1).cast("bigint"), "n_leaves": one, "saved_tokens": zero,
        "ends_sha256": F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)).otherwise(none),
    })
    columns = ["conv_id", "depth", "parent_conv_id", *facts[2:]]
    tails = alone.filter("NOT under_shared").withColumn("parent_conv_id", F.col("conv_id")).select(columns)
    tops = alone.filter("under_shared").select("parent", *facts).unionByName(grouped.select("parent", *facts))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    tops = tops.join(parents, "parent", "left")
    # A parent that was not grouped is in this conversation only.
    parent = F.coalesce("parent_conv_id", F.when(F.col("depth") > 0, F.col("conv_id")))
    return tails.unionByName(tops.withColumn("parent_conv_id", parent).select(columns))
