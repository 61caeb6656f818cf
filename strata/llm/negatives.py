"""Hard negatives for contrastive training: close vectors of other labels, by exact inner products.

Anchors meet all vectors in tiles of bounded size.  A tile's scores are one integer matrix
product (Strassen's recursion, zero-padded to even sizes).  Each tile reports only the best
few rows of each anchor; the best of all tiles are the best of these.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import stored

ANCHORS_PER_TILE, ROWS_PER_TILE = 1024, 4096
SMALLEST = 24  # matrices with a shorter side than this are multiplied directly


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of two int64 matrices, modulo 2**64: exact wherever the result fits 64 bits."""
    (n, k), m = a.shape, b.shape[1]
    if min(n, k, m) < SMALLEST:
        return a @ b
    a = np.pad(a, ((0, n % 2), (0, k % 2)))
    b = np.pad(b, ((0, k % 2), (0, m % 2)))
    (top, low), (up, down) = np.split(a, 2), np.split(b, 2)
    (a11, a12), (a21, a22) = np.split(top, 2, axis=1), np.split(low, 2, axis=1)
    (b11, b12), (b21, b22) = np.split(up, 2, axis=1), np.split(down, 2, axis=1)
    p1, p2 = strassen(a11 + a22, b11 + b22), strassen(a21 + a22, b11)
    p3, p4 = strassen(a11, b12 - b22), strassen(a22, b21 - b11)
    p5, p6, p7 = strassen(a11 + a12, b22), strassen(a21 - a11, b11 + b12), strassen(a12 - a22, b21 + b22)
    product = np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])
    return product[:n, :m]


def highest(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, highest first; equal ones in their order."""
    near = np.arange(len(scores))
    if len(scores) > 4 * k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return near[np.argsort(~scores[near], kind="stable")[:k]]


def integers(vectors: pd.Series, width: int, scale: int) -> np.ndarray:
    """One row per vector: floor(scale * x) of each component, zeros behind shorter vectors."""
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for i, x in enumerate(vectors):
        out[i, : len(x)] = np.floor(scale * np.asarray(x, dtype=np.float64))
    return out


def tile_scores(anchors: pd.DataFrame, rows: pd.DataFrame, scale: int) -> np.ndarray:
    width = max(anchors["embedding"].map(len).max(), rows["embedding"].map(len).max())
    return strassen(integers(anchors["embedding"], width, scale), np.ascontiguousarray(integers(rows["embedding"], width, scale).T))


def best_in_tiles(anchors: DataFrame, rows: DataFrame, sizes: tuple[int, int], pick: Callable, schema: str) -> DataFrame:
    """Apply ``pick(anchors, rows)`` to every tile of anchors (``sizes[0]`` in all) and rows (``sizes[1]``)."""
    down, across = -(-sizes[0] // ANCHORS_PER_TILE) or 1, -(-sizes[1] // ROWS_PER_TILE) or 1
    place = F.xxhash64(F.lit(1), "row")
    left = anchors.withColumns({"down": F.pmod(place, F.lit(down)), "across": F.explode(F.sequence(F.lit(0), F.lit(across - 1)))})
    right = rows.withColumns({"across": F.pmod(place, F.lit(across)), "down": F.explode(F.sequence(F.lit(0), F.lit(down - 1)))})
    tile = [F.col("down").cast("bigint"), F.col("across").cast("bigint")]

    def run(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        names = [x.split()[0] for x in schema.split(", ")]
        found = pick(some, others.sort_values("vec_id", ignore_index=True)) if len(some) and len(others) else ()
        return pd.DataFrame(list(found), columns=names)

    return left.groupBy(*tile).cogroup(right.groupBy(*tile)).applyInPandas(run, schema)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256
) -> DataFrame:
    """Hard negatives for the rows of ``vectors`` (vec_id, label, embedding) where ``is_anchor`` holds.

    A component x counts as floor(scale * x); scores are integer inner products.  An anchor's
    positives are its ``positives`` highest-scored other rows of the same label.  For each of
    these, the ``negatives`` highest-scored rows of other labels return whose score lies
    between ``low`` and ``high`` percent of the positive's.  Ties go to the smaller vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score.  Rows without id, label or vector, and those with a missing or infinite
    component, take no part; rows that repeat in all three columns count once; rows that
    share only their id are rows of their own; a shorter vector counts as padded with zeros;
    an empty table gives an empty result; other columns are ignored.  Scores must fit 64 bits.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.withColumn("is_anchor", F.coalesce(is_anchor, F.lit(False))).select("vec_id", "label", "embedding", "is_anchor")
    rows = rows.dropna(subset=["vec_id", "label", "embedding"]).filter(finite)
    rows = rows.withColumn("row", F.xxhash64("vec_id", "label", "embedding")).dropDuplicates(["vec_id", "label", "row"])
    rows = stored(rows, "vectors")
    anchors = rows.filter("is_anchor").drop("is_anchor")
    rows = rows.drop("is_anchor")
    sizes = anchors.count(), rows.count()

    def same_label(some: pd.DataFrame, others: pd.DataFrame) -> Iterator[tuple]:
        by_label = dict(list(others.groupby("label")))
        for label, part in some.groupby("label"):
            if label in by_label:
                near = by_label[label]
                ids, keys = near["vec_id"].to_numpy(), near["row"].to_numpy()
                for row, scores in zip(part["row"], tile_scores(part, near, scale)):
                    other = np.flatnonzero(keys != row)
                    for i in other[highest(scores[other], positives)]:
                        yield row, ids[i], keys[i], scores[i]

    def in_window(some: pd.DataFrame, others: pd.DataFrame) -> Iterator[tuple]:
        ids, labels = others["vec_id"].to_numpy(), others["label"].to_numpy()
        for row, anchor, label, found, scores in zip(some["row"], some["vec_id"], some["label"], some["found"], tile_scores(some, others, scale)):
            other = np.flatnonzero(labels != label)
            scores = scores[other]
            for x in found:
                hundreds, rest = divmod(x["score"], 100)
                inside = np.flatnonzero((scores >= low * hundreds - -low * rest // 100) & (scores <= high * hundreds + high * rest // 100))
                for i in inside[highest(scores[inside], negatives)]:
                    yield row, anchor, x["place"], x["id"], x["score"], ids[other[i]], scores[i]

    best = Window.partitionBy("anchor").orderBy(F.desc("score"), "id", "other")
    near = best_in_tiles(anchors, rows, sizes, same_label, "anchor bigint, id bigint, other bigint, score bigint")
    near = near.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= positives)
    near = near.groupBy("anchor").agg(F.collect_list(F.struct("place", "id", "score")).alias("found"))  # a few each
    asked = stored(anchors.join(near.withColumnRenamed("anchor", "row"), "row"), "anchors")
    schema = "anchor bigint, anchor_id bigint, place int, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint"
    found = best_in_tiles(asked, rows, sizes, in_window, schema)
    best = Window.partitionBy("anchor", "place").orderBy(F.desc("negative_score"), "negative_id")
    found = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
