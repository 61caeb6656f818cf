"""Helpers the text operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.session import fresh_dir
from strata.sources import fs

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the session's shared folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation, and
    generated row numbers stay as they were written.  The exact sizes of the written
    table also let adaptive execution broadcast it when small and split its hot keys.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Scratch:
    """Stored tables of a job that needs much disk.

    Shuffle files of each write are removed once it ends, as nothing reads them again.  When
    the block ends, the tables written through it are deleted, except those to ``keep``.
    With ``batch_bytes``, Python functions get their rows in batches of about that size, as
    both Spark and Python hold a whole batch in memory.
    """

    def __init__(self, spark: SparkSession, batch_bytes: int | None = None):
        self._spark, self._made = spark, []
        self._settings = {SHUFFLE_CLEANUP: "true"} | ({BATCH_BYTES: str(batch_bytes)} if batch_bytes else {})

    def stored(self, df: DataFrame, label: str, keep: bool = False) -> DataFrame:
        """As the function of that name."""
        path = fresh_dir(self._spark, label)
        if not keep:
            self._made.append(path)
        before = {key: self._spark.conf.get(key) for key in self._settings}
        for key, value in self._settings.items():
            self._spark.conf.set(key, value)
        try:
            df.write.parquet(path)
        finally:
            for key, value in before.items():
                self._spark.conf.set(key, value)
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *error: object) -> None:
        for path in self._made:
            fs.remove(self._spark, path)
