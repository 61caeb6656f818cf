"""Streaming jobs over an input folder: the bronze votes files are the arriving stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata import rules
from strata.session import fresh_dir, prepare_session
from strata.streaming.ingest import ingest_stream, vote_file_stream
from strata.streaming.monthly import run_monthly_counts
from strata.streaming.vote_summary import run_vote_summary


def _source(input_dir: str) -> str:
    # A glob, so the file source lists the data set whether it is one file or a folder.
    return f"{input_dir.rstrip('/')}/bronze_vote[s].parquet"


def streaming_bronze_ingest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream the vote files into a bronze folder; return the committed rows."""
    prepare_session(spark)
    run = fresh_dir(spark, "stream")
    sink = f"{run}/bronze/votes"
    ingest_stream(spark, _source(input_dir), sink, f"{run}/checkpoints/bronze_votes")
    return spark.read.parquet(sink).select(*rules.BRONZE_VOTES_SCHEMA.fieldNames())


def streaming_vote_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Maintain the vote summary from the vote stream; return it once all input is processed."""
    prepare_session(spark)
    run = fresh_dir(spark, "stream")
    stream = vote_file_stream(spark, _source(input_dir))
    return run_vote_summary(spark, stream, run, f"{run}/checkpoints/vote_summary")


def streaming_monthly_votes_watermark(spark: SparkSession, input_dir: str) -> DataFrame:
    """Closed monthly vote counts from the vote stream; return the months closed so far."""
    prepare_session(spark)
    run = fresh_dir(spark, "stream")
    stream = vote_file_stream(spark, _source(input_dir))
    return run_monthly_counts(spark, stream, f"{run}/monthly", f"{run}/checkpoints/monthly")
