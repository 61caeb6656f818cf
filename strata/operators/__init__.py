"""Generic DataFrame -> DataFrame operators, parameterised by columns, keys and constants."""

from strata.operators.combine import change_report, key_diff, union_slices, upsert_rows
from strata.operators.filters import exclude_ids, filter_months, require_not_null, valid_votes
from strata.operators.latest import keep_latest
from strata.operators.stats import approx_median, approx_quantiles, lower_median

__all__ = [
    "approx_median",
    "approx_quantiles",
    "change_report",
    "exclude_ids",
    "filter_months",
    "keep_latest",
    "key_diff",
    "lower_median",
    "require_not_null",
    "union_slices",
    "upsert_rows",
    "valid_votes",
]
