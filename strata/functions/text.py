"""Text expressions: UTF-8 decoding, id rendering, tags, and the column-name rule."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c: Column | str) -> Column:
    """Decode UTF-8 bytes (or a string) to text, invalid sequences becoming U+FFFD.

    White space and case are kept; NULL stays NULL.
    """
    return F.make_valid_utf8(_col(c).cast("string"))


def is_valid_utf8(c: Column | str) -> Column:
    """True when the bytes form valid UTF-8; NULL for NULL."""
    return F.is_valid_utf8(_col(c).cast("string"))


def id_text(c: Column | str) -> Column:
    """An integer id as decimal text."""
    return _col(c).cast("string")


def tag_array(tags: Column | str) -> Column:
    """Distinct non-empty tags of a ``<a><b-c>`` string: the texts between '<' and the next '>'."""
    found = F.regexp_extract_all(_col(tags), F.lit("<(?=([^>]*)>)"), 1)
    return F.array_distinct(F.filter(found, lambda t: F.length(t) > 0))


_BOUNDARY = re.compile(r"(?<=[a-z0-9])([A-Z])")


def snake_case(name: str) -> str:
    """Put '_' before each upper-case letter that follows a lower-case letter or digit, then lower-case.

    ``Id`` -> ``id``, ``PostTypeId`` -> ``post_type_id``; snake case names stay as they are.
    """
    return _BOUNDARY.sub(r"_\1", name).lower()
