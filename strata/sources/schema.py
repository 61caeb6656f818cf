"""Checks of a data set's columns and types against the layout the lake expects."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class SchemaMismatchError(RuntimeError):
    """A bronze data set does not have the expected columns and types."""


def compare_schema(dataset: str, found: T.StructType, expected: T.StructType) -> list[tuple]:
    """Rows (dataset, column, expected_type, found_type, status); names compare case-insensitively."""
    exp = {f.name.lower(): (f.name, f.dataType.simpleString()) for f in expected.fields}
    got = {f.name.lower(): (f.name, f.dataType.simpleString()) for f in found.fields}
    rows = []
    for key, (name, etype) in exp.items():
        if key not in got:
            rows.append((dataset, name, etype, None, "missing"))
        else:
            ftype = got[key][1]
            rows.append((dataset, name, etype, ftype, "ok" if ftype == etype else "changed"))
    for key, (name, ftype) in got.items():
        if key not in exp:
            rows.append((dataset, name, None, ftype, "extra"))
    return rows


REPORT_SCHEMA = "dataset string, column string, expected_type string, found_type string, status string"


def schema_report(
    spark: SparkSession, datasets: Mapping[str, DataFrame], expected: Mapping[str, T.StructType], enforce: bool = True
) -> DataFrame:
    """One row per expected or found column of each data set; raises when ``enforce`` and any is not 'ok'.

    Only the data sets' schemas are read (Parquet footers), never their rows.
    """
    rows = []
    for name, df in datasets.items():
        rows.extend(compare_schema(name, df.schema, expected[name]))
    bad = [r for r in rows if r[4] != "ok"]
    if enforce and bad:
        raise SchemaMismatchError(f"bronze schema check failed: {bad}")
    return spark.createDataFrame(rows, REPORT_SCHEMA)
