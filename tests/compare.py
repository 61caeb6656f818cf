"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import DataFrame


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    return v


def spark_rows(df: DataFrame, drop=()) -> list[tuple]:
    cols = [c for c in df.columns if c not in drop]
    return [tuple(_norm(v) for v in r) for r in df.select(*cols).collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def assert_same_rows(df: DataFrame, con, sql: str, drop=("load_date",)) -> None:
    names, expected = duck_rows(con, sql)
    got_cols = [c for c in df.columns if c not in drop]
    assert [c.lower() for c in got_cols] == [c.lower() for c in names], (got_cols, names)
    got = spark_rows(df, drop)
    missing = Counter(expected) - Counter(got)
    extra = Counter(got) - Counter(expected)
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
