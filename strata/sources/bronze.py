"""Bronze layer: raw yearly slices, each a part of a versioned table (see ``strata.sources.tables``).

Loading a year writes a new version of that year's slice beside the old one, which readers
see until all files of the new one are in place; the other years are left alone.  Files hold
a bounded number of rows, which bounds the memory any later reader needs per file.

Folders with ``source_year=`` partitions, such as those a stream fills, can be read too.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import rules
from strata.functions.text import snake_case
from strata.sources import fs
from strata.sources.tables import EmptyPartError, Split, TableStore


# Partition column below the year in slices that are loaded file by file.
SOURCE_FILE = "source_file"


class MissingSliceError(RuntimeError):
    """A requested yearly slice has no rows."""


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename CamelCase columns to snake case, keeping order, types and values.

    Idempotent on snake case names.  Two columns that map to one name are an error.
    """
    names = [snake_case(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new.lower() in seen:
            raise ValueError(f"columns {seen[new.lower()]!r} and {old!r} both map to {new!r}")
        seen[new.lower()] = old
    return df.toDF(*names)


def encode_text(df: DataFrame, columns: Iterable[str] = rules.POST_TEXT_COLUMNS) -> DataFrame:
    """Store text columns as UTF-8 bytes, the bronze representation of post text."""
    wanted = set(columns)
    return df.select(
        *[
            F.col(c).cast("binary").alias(c) if c in wanted and dict(df.dtypes)[c] == "string" else F.col(c)
            for c in df.columns
        ]
    )


def conform_to(df: DataFrame, schema) -> DataFrame:
    """Select ``schema``'s columns in its order and types (explicit casts, e.g. for widened ids).

    A value that does not convert (text such as 'x' for a number or a time, out-of-range
    numbers) fails the load, as bronze holds the source's values unchanged.
    """

    def converted(name: str, kind) -> Column:
        value = F.col(name).try_cast(kind)
        message = F.concat(F.lit(f"{name}: not a {kind.simpleString()}: "), F.col(name).cast("string"))
        return F.when(F.col(name).isNotNull() & value.isNull(), F.raise_error(message).cast(kind)).otherwise(value)

    kinds = dict(df.dtypes)
    return df.select(
        *[
            F.col(f.name) if kinds[f.name] == f.dataType.simpleString() else converted(f.name, f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def slice_counts(df: DataFrame, years: Iterable[int]) -> dict[int, int]:
    """Rows per requested ``source_year``; one small aggregate over the partition column."""
    years = list(years)
    rows = df.filter(F.col("source_year").isin(years)).groupBy("source_year").count().collect()
    found = {int(r["source_year"]): int(r["count"]) for r in rows}
    return {y: found.get(y, 0) for y in years}


def slice_store(spark: SparkSession, path: str) -> tuple[TableStore, str]:
    """The store of the bronze data set at ``path``, and its name there."""
    root, name = path.rstrip("/").rsplit("/", 1)
    return TableStore(spark, root, {name: Split("source_year", of_key=True)}), name


def write_slices(df: DataFrame, path: str, years: Iterable[int], max_rows_per_file: int = rules.MAX_ROWS_PER_FILE) -> dict[int, int]:
    """Replace the slices of ``years`` by the rows of ``df``, all at once; returns rows per year.

    Every task writes its own rows, so a year holding most of the data is still written
    by all tasks in parallel; no file exceeds ``max_rows_per_file`` rows.
    """
    spark = df.sparkSession
    if any(x.startswith(("source_year=", "_spark_metadata")) for x in fs.child_dirs(spark, path)):
        raise ValueError(f"{path} is written by a stream or another tool, which would not see the new slices")
    store, name = slice_store(spark, path)
    try:
        store.replace_split(name, df, [str(y) for y in years], max_rows_per_file)
    except EmptyPartError as error:
        raise MissingSliceError(f"source year missing or empty: {error}") from error
    return slice_rows(spark, path, years)


def slice_rows(spark: SparkSession, path: str, years: Iterable[int]) -> dict[int, int]:
    """Rows of each year's slice, 0 where there is none; read from the table's own counts where it has them."""
    store, name = slice_store(spark, path)
    parts = store.parts(name)
    return {y: parts[str(y)].rows if str(y) in parts else 0 for y in years} if parts else slice_counts(read_bronze(spark, path), years)


def _prepared(source: DataFrame, year: int, schema) -> DataFrame:
    rows = normalize_column_names(source)
    if "source_year" in rows.columns:
        rows = rows.drop("source_year")
    rows = rows.withColumn("source_year", F.lit(year).cast("int"))
    if schema is not None:
        rows = conform_to(encode_text(rows), schema)
    return rows


def load_years(
    spark: SparkSession,
    sources: dict[int, DataFrame],
    path: str,
    schema=None,
    max_rows_per_file: int = rules.MAX_ROWS_PER_FILE,
) -> dict[int, int]:
    """Load yearly sources into bronze, replacing each loaded year's slice; returns rows per year.

    Column names are normalised to snake case and each year is stamped as
    ``source_year``.  All years are written by one job.  A missing or empty source is an
    error, and then every slice stays as it was.
    """
    years = sorted(sources)
    rows = reduce(DataFrame.unionByName, [_prepared(sources[y], y, schema) for y in years])
    return write_slices(rows, path, years, max_rows_per_file)


def load_year(
    spark: SparkSession,
    source: DataFrame,
    path: str,
    year: int,
    schema=None,
    max_rows_per_file: int = rules.MAX_ROWS_PER_FILE,
) -> int:
    """Load one yearly source into bronze, replacing only that year's slice; returns rows written."""
    return load_years(spark, {year: source}, path, schema, max_rows_per_file)[year]


def load_files(rows: DataFrame, path: str) -> None:
    """Load rows with the ``path`` of their file and their ``source_year``, file by file.

    Each file has a partition of its own below its year, so a file loaded again replaces
    its own rows and no others.  All rows of a file must come together.
    """
    named = rows.withColumn(SOURCE_FILE, F.concat(F.lit("f-"), F.md5("path"))).drop("path")
    named.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source_year", SOURCE_FILE).parquet(path)


def replace_loaded_files(source: DataFrame, path: str, year: int, schema) -> None:
    """Replace all files of one year in a folder that ``load_files`` fills by a republished source.

    An empty source is an error.  A failed run can leave the year incomplete; run it again.
    """
    rows = _prepared(source, year, schema).drop("source_year")
    if rows.isEmpty():
        raise MissingSliceError(f"source for year(s) [{year}] is missing or empty")
    rows = rows.withColumn(SOURCE_FILE, F.lit("republished"))
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(SOURCE_FILE)
    writer.parquet(f"{path}/source_year={year}")


def slice_versions(spark: SparkSession, path: str) -> dict[int, str]:
    """The version each year's slice was loaded as; none for folders that are not versioned."""
    store, name = slice_store(spark, path)
    prefix = f"{store.location(name)}/"
    return {int(year): part.path.removeprefix(prefix).split("/")[0] for year, part in store.parts(name).items() if part.rows}


def years_present(spark: SparkSession, path: str) -> list[int]:
    """The source years that the bronze folder ``path`` holds; none when it does not exist."""
    store, name = slice_store(spark, path)
    years = [x.removeprefix("source_year=") for x in [*store.parts(name), *fs.child_dirs(spark, path)]]
    return sorted(int(x) for x in years if x.isdigit())


def read_bronze(spark: SparkSession, path: str, years: Iterable[int] | None = None) -> DataFrame:
    """Bronze rows, optionally only some years (other slices are not opened)."""
    store, name = slice_store(spark, path)
    if store.exists(name):
        return store.read(name, only=None if years is None else [str(y) for y in years])
    df = spark.read.parquet(path).drop(SOURCE_FILE)
    if years is not None:
        df = df.filter(F.col("source_year").isin(list(years)))
    return df


def copy_parquet(source: DataFrame, path: str, max_rows_per_file: int = rules.MAX_ROWS_PER_FILE) -> None:
    """Copy a data set into the lake as files of at most ``max_rows_per_file`` rows, in parallel."""
    source.write.mode("overwrite").option("maxRecordsPerFile", max_rows_per_file).parquet(path)
