"""Medians and quantiles per group."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lower_median(
    df: DataFrame, value: str, by: Sequence[str], count_name: str = "count", median_name: str = "median"
) -> DataFrame:
    """Exact lower median of ``value`` per group: the smallest v with at least half the values <= v.

    NULL values are ignored; repeats count.  The values are first counted per distinct
    value (a partial aggregate, so hot values collapse before the shuffle); the running
    count then walks the distinct values of each group.  The work after the first
    aggregate is bounded by the number of distinct values, not by the number of rows.
    Result columns: ``by``, ``count_name`` (values counted) and ``median_name``.
    """
    by = list(by)
    counts = df.filter(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*by).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*by)
    ranked = counts.select(
        *by,
        value,
        F.sum("_n").over(running).alias("_at_or_below"),
        F.sum("_n").over(whole).alias("_total"),
    )
    return (
        ranked.filter(F.col("_at_or_below") * 2 >= F.col("_total"))
        .groupBy(*by)
        .agg(F.first("_total").cast("long").alias(count_name), F.min(value).cast("long").alias(median_name))
    )


def sketch_accuracy(rank_error: float) -> int:
    """Accuracy for ``percentile_approx`` whose guaranteed rank error is half of ``rank_error``."""
    return max(1, math.ceil(2.0 / rank_error))


def approx_median(
    df: DataFrame, value: str, by: Sequence[str], rank_error: float, count_name: str = "count", median_name: str = "median"
) -> DataFrame:
    """Approximate median per group, within ``rank_error`` of the exact rank, from a mergeable sketch."""
    return (
        df.filter(F.col(value).isNotNull())
        .groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias(count_name),
            F.percentile_approx(value, 0.5, sketch_accuracy(rank_error)).cast("long").alias(median_name),
        )
    )


def approx_quantiles(
    df: DataFrame, value: str, by: Sequence[str], quantiles: dict[str, float], rank_error: float
) -> DataFrame:
    """Approximate quantiles per group, each within ``rank_error`` of its exact rank; one sketch per group."""
    names = list(quantiles)
    qs = [quantiles[n] for n in names]
    agg = df.filter(F.col(value).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(value, qs, sketch_accuracy(rank_error)).alias("_q"),
    )
    return agg.select(*by, "rows", *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(names)])
