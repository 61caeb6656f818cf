"""Column expressions shared by the jobs; all are built-in Spark functions."""

from strata.functions.conditional import fill_unknown, label_post_type, mask_by_type
from strata.functions.dates import month_in, utc_date_text, year_range
from strata.functions.math import net_score, ratio_half_up
from strata.functions.text import decode_utf8, id_text, is_valid_utf8, snake_case, tag_array

__all__ = [
    "decode_utf8",
    "fill_unknown",
    "id_text",
    "is_valid_utf8",
    "label_post_type",
    "mask_by_type",
    "month_in",
    "net_score",
    "ratio_half_up",
    "snake_case",
    "tag_array",
    "utc_date_text",
    "year_range",
]
