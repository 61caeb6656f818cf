"""Votes per calendar month from a vote stream, each month closed after a lateness allowance.

The event-time watermark is taken on the month's start.  A month is closed, and its count
emitted once, when rows of a month starting more than ``allowance`` after it have been
seen; rows of a closed month that arrive later are dropped.  The default allowance of
31 days keeps a month open until rows two calendar months later arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_ALLOWANCE = "31 days"


def monthly_counts(stream: DataFrame, allowance: str = DEFAULT_ALLOWANCE) -> DataFrame:
    """Closed months as ``year, month, votes`` (append mode)."""
    months = stream.filter(F.col("creation_date").isNotNull()).select(
        F.date_trunc("month", "creation_date").alias("month_start")
    )
    counted = months.withWatermark("month_start", allowance).groupBy("month_start").agg(F.count(F.lit(1)).alias("votes"))
    return counted.select(
        F.year("month_start").alias("year"), F.month("month_start").alias("month"), "votes"
    )


def run_monthly_counts(
    spark: SparkSession, stream: DataFrame, sink: str, checkpoint: str, allowance: str = DEFAULT_ALLOWANCE
) -> DataFrame:
    """Write the closed months of all available input to ``sink``; returns what the sink holds."""
    query = (
        monthly_counts(stream, allowance)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(sink)
    )
    query.awaitTermination()
    return spark.read.schema("year int, month int, votes long").parquet(sink)
