"""Keep the newest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per ``keys``: the row greatest by ``order``, then by its other columns in table order.

    Comparisons are descending with NULL lowest and bytes compared unsigned, so the winner
    is fully determined by the values and never by row order or partitioning; exact
    copies are interchangeable.

    The choice is an aggregate, ``max(struct(order..., rest...))``, rather than a ranking
    window: Spark computes it partially on the map side before the shuffle, so a key with
    very many copies reaches the shuffle as one row per input partition instead of being
    sorted whole in one task.
    """
    keys = list(keys)
    columns = df.columns
    rest = [c for c in columns if c not in keys]
    fields: list[Column] = []
    used: set[str] = set()
    for i, item in enumerate(order):
        if isinstance(item, str):
            fields.append(F.col(item))
            used.add(item)
        else:
            fields.append(item.alias(f"_order_{i}"))
    fields.extend(F.col(c) for c in rest if c not in used)
    best = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in columns])
