"""Arithmetic on vote counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_half_up(part: Column | str, total: Column | str, places: int = 3) -> Column:
    """``part / total`` rounded half up to ``places`` decimals; 0.0 when ``total`` is not positive.

    The rounding is done in exact integer arithmetic, floor((2 * 10^p * part + total) /
    (2 * total)) / 10^p, so a share such as 201/400 = 0.5025 becomes 0.503 regardless of
    how the quotient would be represented as a double.  Counts are non-negative.
    """
    scale = 10**places
    p = _col(part).cast("long")
    t = _col(total).cast("long")
    numerator = p * (2 * scale) + t
    denominator = t * 2
    # numerator - numerator % denominator is a multiple of the denominator, so the
    # division is exact: it is the floor of the quotient.
    rounded = ((numerator - numerator % denominator) / denominator).cast("long")
    return F.when(t > 0, rounded / F.lit(float(scale))).otherwise(F.lit(0.0))


def net_score(base: Column | str, up: Column | str, down: Column | str) -> Column:
    """Stored score plus the month's up votes minus its down votes; NULL when the score is NULL."""
    return _col(base) + F.coalesce(_col(up), F.lit(0)) - F.coalesce(_col(down), F.lit(0))
