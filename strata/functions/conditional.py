"""Conditional expressions: unknown markers, masking by vote type, post type labels."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata import rules


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fill_unknown(c: Column | str, marker: int = rules.UNKNOWN) -> Column:
    """Replace NULL by the unknown marker."""
    return F.coalesce(_col(c), F.lit(marker))


def mask_by_type(
    value: Column | str, vote_type: Column | str, kept_types: Iterable[int], marker: int = rules.UNKNOWN
) -> Column:
    """Keep ``value`` (NULL as the marker) for the listed vote types; every other row gets the marker.

    A NULL vote type is not in the list, so it takes the marker too.
    """
    return F.when(_col(vote_type).isin(list(kept_types)), fill_unknown(value, marker)).otherwise(
        F.lit(marker)
    )


def label_post_type(
    code: Column | str,
    labels: Mapping[int, str] = rules.POST_TYPE_LABELS,
    default: str = rules.OTHER_LABEL,
) -> Column:
    """Map a post type code to its label; unlisted codes and NULL get ``default``."""
    expr = None
    c = _col(code)
    for key, label in labels.items():
        expr = F.when(c == key, label) if expr is None else expr.when(c == key, label)
    return F.lit(default) if expr is None else expr.otherwise(default)
