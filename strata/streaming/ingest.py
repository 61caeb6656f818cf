"""Append arriving vote files to bronze, exactly once, through a checkpointed file sink.

The file source records which files each micro-batch read in the checkpoint, and the
Parquet sink records which files each batch committed in its metadata log; a stopped
query restarted from the same checkpoint therefore neither loses nor repeats a file.
Readers of the sink folder see only committed files.

``load_arrivals`` fills a bronze folder whose slices can also be replaced between runs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata import rules
from strata.sources.bronze import load_files, normalize_column_names
from strata.sources.manifest import with_file_year


def vote_file_stream(
    spark: SparkSession, source: str, schema: T.StructType = rules.BRONZE_VOTES_SCHEMA, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of raw vote rows from Parquet files arriving at ``source`` (a folder or glob)."""
    reader = spark.readStream.format("parquet").schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return normalize_column_names(reader.load(source))


def ingest_stream(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    max_rows_per_file: int = rules.MAX_ROWS_PER_FILE,
) -> None:
    """Process every file available at ``source`` into the bronze folder ``sink``, partitioned by year."""
    stream = vote_file_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("maxRecordsPerFile", max_rows_per_file)
        .partitionBy("source_year")
        .trigger(availableNow=True)
        .start(sink)
    )
    query.awaitTermination()


def load_arrivals(
    arrivals: DataFrame, dataset_root: str, sink: str, checkpoint: str, years: Iterable[int] = rules.SOURCE_YEARS
) -> None:
    """Load every arrived vote row into the bronze slice of its year, found by the ``path`` of its file.

    ``arrivals`` is a stream of raw votes with that column; files below ``dataset_root``
    count.  A batch repeated after a stop replaces what it had written, so nothing is lost
    or doubled.  Once a run has ended, a slice may be replaced with
    ``bronze.replace_loaded_files`` before the next run goes on from the checkpoint.
    """
    columns = ["path", *rules.BRONZE_VOTES_SCHEMA.fieldNames()]

    def load(batch: DataFrame, _: int) -> None:
        load_files(with_file_year(batch, dataset_root, years, "source_year").select(columns), sink)

    query = arrivals.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
