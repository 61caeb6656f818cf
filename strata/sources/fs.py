"""Small file-system queries through the session's Hadoop configuration (any Hadoop URI)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme, as listings show it."""
    fs, hpath = _fs_and_path(spark, path)
    return fs.makeQualified(hpath).toString()


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path``; empty when it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of everything directly below ``path``; empty when it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath)) if fs.exists(hpath) else []


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (and its folders)."""
    fs, hpath = _fs_and_path(spark, path)
    fs.create(hpath, True).close()


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made itself in this run."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)


def hidden_entries(spark: SparkSession, root: str) -> list[str]:
    """Files and folders below ``root``, at any depth, whose names start with '_' or '.'."""
    fs, hpath = _fs_and_path(spark, root)
    glob = lambda pattern: fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern))
    found, level = [], hpath.toString()
    while len(glob(f"{level}/*") or []):
        found += [x.getPath().toString() for x in glob(f"{level}/[._]*")]
        level += "/*"
    return found
