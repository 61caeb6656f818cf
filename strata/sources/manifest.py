"""Listings of the bronze object store: which Parquet files exist, per dataset and year."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources import fs

PARQUET_SUFFIX = ".parquet"


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """A listing (``path, length, modification_time``) of every file below ``root``, at any depth.

    File contents are not read, and Spark lists large trees on the executors.  Spark skips
    names that start with '_' or '.', but yearly folders such as ``_2022/`` can hold data, so
    these are looked up and listed as well.  A missing root gives an empty listing.
    """
    if not fs.exists(spark, root):
        return spark.createDataFrame([], "path string, length long, modification_time timestamp")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([root, *fs.hidden_entries(spark, root)])
    # A file is a split of its own here; their facts are small enough for a few tasks.
    files = files.coalesce(4 * spark.sparkContext.defaultParallelism)
    return files.select("path", "length", F.col("modificationTime").alias("modification_time"))


def scan_slice(spark: SparkSession, listing: DataFrame, dataset_root: str, year: int) -> DataFrame:
    """The rows of one yearly slice: every Parquet file whose path holds the year token, read as one relation.

    The files are passed to the reader explicitly, so folders such as ``_2022/`` are read
    too.  The file list (not the data) goes through the driver.  A year without files is
    an error.
    """
    paths = [r.path for r in scan_year(listing, dataset_root, [year]).select("path").collect()]
    if not paths:
        raise FileNotFoundError(f"no Parquet files for {year} below {dataset_root}")
    return spark.read.parquet(*paths)


def year_sources(spark: SparkSession, root: str, dataset: str, years: Iterable[int]) -> dict[int, DataFrame]:
    """The yearly slices of one dataset below the folder ``root``, in whatever layout its files lie.

    A file that names several years belongs to each of them.
    """
    place = f"{fs.qualified(spark, root)}/{dataset}/"
    listing = list_files(spark, place)
    return {year: scan_slice(spark, listing, place, year) for year in years}


def _below(root: str) -> tuple[Column, Column]:
    root = root if root.endswith("/") else root + "/"
    path = F.col("path")
    inside = path.startswith(root) & path.endswith(PARQUET_SUFFIX)
    rest = F.substring(path, len(root) + 1, 1 << 30)
    return inside, rest


def file_manifest(listing: DataFrame, root: str) -> DataFrame:
    """Parquet files below ``root`` (suffix case-sensitive) with their dataset: the first folder below it."""
    inside, rest = _below(root)
    return listing.filter(inside).select("path", F.split(rest, "/", 2)[0].alias("dataset"), "length")


def files_per_dataset(listing: DataFrame, root: str) -> DataFrame:
    """Parquet files and bytes per bronze dataset."""
    return (
        file_manifest(listing, root)
        .groupBy("dataset")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("length").cast("long").alias("total_bytes"))
    )


def year_token(year: int) -> str:
    """Pattern of ``year`` as a path token: after the start, '/', '_' or '.', before '/', '_', '.' or the end."""
    return rf"(^|[/_.]){year}([/_.]|$)"


def with_file_year(rows: DataFrame, dataset_root: str, years: Iterable[int], name: str = "year") -> DataFrame:
    """The rows of each year, found by the year token in the relative ``path`` of their Parquet file.

    Rows of a file that names several years return once for each.
    """
    inside, rest = _below(dataset_root)
    matches = F.array_compact(F.array(*[F.when(rest.rlike(year_token(y)), F.lit(y)) for y in years]))
    return rows.filter(inside).withColumn(name, F.explode(matches))


def scan_year(listing: DataFrame, dataset_root: str, years: Iterable[int]) -> DataFrame:
    """(path, year) for each Parquet file below ``dataset_root`` whose relative path holds the year token."""
    return with_file_year(listing, dataset_root, years).select("path", F.col("year").cast("int").alias("year"))


def slices_present(listing: DataFrame, root: str, datasets, years: Iterable[int]) -> DataFrame:
    """Parquet files and bytes per (dataset, year) found by the year token below each dataset's folder.

    One row per requested dataset and year, with 0 files where nothing was found, so a
    missing slice shows before silver runs.
    """
    root = root if root.endswith("/") else root + "/"
    years = list(years)
    parts = []
    for dataset in datasets:
        found = scan_year(listing, f"{root}{dataset}/", years).join(listing.select("path", "length"), "path")
        parts.append(found.select(F.lit(dataset).alias("dataset"), "year", "length"))
    files = parts[0]
    for p in parts[1:]:
        files = files.unionByName(p)
    counted = files.groupBy("dataset", "year").agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").cast("long").alias("total_bytes")
    )
    wanted = listing.sparkSession.createDataFrame(
        [(d, y) for d in datasets for y in years], "dataset string, year int"
    )
    return wanted.join(counted, ["dataset", "year"], "left").select(
        "dataset",
        "year",
        F.coalesce("files", F.lit(0)).cast("long").alias("files"),
        F.coalesce("total_bytes", F.lit(0)).cast("long").alias("total_bytes"),
    )
