"""Late reading: choose rows on narrow columns, then fetch their wide ones by place in their file.

The chosen places travel as bitmaps, about one bit for each row of the data set, so the wide
columns are filtered where they are read and rows that were not chosen never leave the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import fresh_dir

FILE, ROW = "_file", "_row"
BITMAP_BYTES = 4096
# Bitmaps every executor may hold; they cover some billion rows.
MOST_BITMAPS = (512 << 20) // BITMAP_BYTES


def with_place(df: DataFrame, *columns: str) -> DataFrame:
    """Some columns of a data set of Parquet files, with the file and the number of each row."""
    return df.select(*columns, F.col("_metadata.file_path").alias(FILE), F.col("_metadata.row_index").alias(ROW))


def rows_at(df: DataFrame, places: DataFrame) -> DataFrame:
    """The rows of ``df``, a data set of Parquet files, at ``places`` (as ``with_place`` names them).

    With more bitmaps than an executor should hold, rows and bitmaps are shuffled instead.
    """
    number = F.col(ROW) + 1
    bitmaps = places.groupBy(F.col(FILE).alias("_in"), F.bitmap_bucket_number(number).alias("_block"))
    path = fresh_dir(df.sparkSession, "bitmaps")
    bitmaps.agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("_bits")).write.parquet(path)
    bitmaps = df.sparkSession.read.parquet(path)
    if bitmaps.count() <= MOST_BITMAPS:
        bitmaps = F.broadcast(bitmaps)
    bit = F.bitmap_bit_position(number)
    byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    chosen = F.call_function("getbit", byte, (bit % 8).cast("int")) == 1
    here = (F.col(FILE) == F.col("_in")) & (F.bitmap_bucket_number(number) == F.col("_block"))
    return with_place(df, *df.columns).join(bitmaps, here).filter(chosen).select(df.columns)
