"""Row filters with SQL three-valued semantics."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata import rules
from strata.functions.dates import month_in


def require_not_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL."""
    cond: Column | None = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.filter(cond)


def exclude_ids(df: DataFrame, col: str, ids: Iterable[int]) -> DataFrame:
    """Drop rows whose ``col`` is one of ``ids``; like SQL ``NOT IN``, NULL ids are dropped too."""
    return df.filter(~F.col(col).isin(list(ids)))


def filter_months(df: DataFrame, ts: str, first: int = rules.FIRST_MONTH, last: int = rules.LAST_MONTH) -> DataFrame:
    """Keep rows whose ``ts`` falls in months ``first..last`` of any year; NULL times are dropped."""
    return df.filter(month_in(ts, first, last))


def valid_votes(votes: DataFrame, marker: int = rules.UNKNOWN) -> DataFrame:
    """Silver votes that name a known post and a known vote type."""
    return votes.filter(
        F.col("post_id_clean").isNotNull()
        & (F.col("post_id_clean") != marker)
        & F.col("vote_type_id_clean").isNotNull()
        & (F.col("vote_type_id_clean") != marker)
    )
