"""Combining relations: slice unions, keyed upserts and keyed comparisons."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_slices(slices: Sequence[DataFrame]) -> DataFrame:
    """``UNION ALL`` of any number of slices, matched by column name."""
    return reduce(DataFrame.unionByName, slices)


def upsert_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``target`` after an upsert of ``source`` on ``keys``.

    Matched target rows are replaced whole by the source row, new source rows are added
    and other target rows stay.  Keys match by plain equality, so NULL keys never match.
    """
    keys = list(keys)
    kept = target.join(source.select(*keys), on=keys, how="left_anti").select(*target.columns)
    return kept.unionByName(source.select(*target.columns))


def _same_values(left: str, right: str, columns: Sequence[str]) -> Column:
    cond: Column = F.lit(True)
    for c in columns:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def change_report(
    new: DataFrame,
    old: DataFrame,
    keys: Sequence[str],
    ignore: Sequence[str] = ("load_date",),
    label: str = "change",
) -> DataFrame:
    """Classify every key of ``new`` or ``old``: 'insert', 'keep', 'same' or 'update'.

    'insert' when only ``new`` has the key, 'keep' when only ``old`` has it, 'same' when
    both have it with every column but ``ignore`` equal (NULL equals NULL), 'update'
    otherwise.
    """
    keys = list(keys)
    compared = [c for c in new.columns if c not in keys and c not in ignore]
    n = new.select(*keys, F.struct(*compared).alias("v"), F.lit(True).alias("in_new")).alias("n")
    o = old.select(*keys, F.struct(*compared).alias("v"), F.lit(True).alias("in_old")).alias("o")
    joined = n.join(o, on=keys, how="full_outer")
    same = _same_values("n.v", "o.v", compared)
    change = (
        F.when(F.col("in_old").isNull(), "insert")
        .when(F.col("in_new").isNull(), "keep")
        .when(same, "same")
        .otherwise("update")
    )
    return joined.select(*keys, change.alias(label))


def key_diff(left: DataFrame, right: DataFrame, keys: Sequence[str], ignore: Sequence[str] = ("load_date",)) -> DataFrame:
    """Keys where two builds disagree: side 'gold_only', 'twin_only' or 'different'."""
    report = change_report(left, right, keys, ignore, label="_c")
    side = (
        F.when(F.col("_c") == "insert", "gold_only")
        .when(F.col("_c") == "keep", "twin_only")
        .when(F.col("_c") == "update", "different")
    )
    return report.filter(F.col("_c") != "same").select(*keys, side.alias("side"))
