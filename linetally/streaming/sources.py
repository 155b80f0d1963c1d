"""Streaming sources: folders where new files arrive.

The file source records in its checkpoint which files it has read, so each
file is picked up once, also across restarts. Hidden files (names starting
with '.' or '_', typically still being written) are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.sources.lines import visible_lines

LINE_TABLE_SCHEMA = "path STRING, line_no BIGINT, line STRING"
SALE_RECORD_SCHEMA = (
    "receipt_id BIGINT, sale_date DATE, city STRING, product STRING, price DOUBLE, exported_at TIMESTAMP_NTZ"
)


# Spark ignores files older than this compared with the newest one it has seen; late files must count too.
MAX_FILE_AGE = "36500d"


def _reader(spark: SparkSession, max_files_per_trigger: int | None):
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader


def line_table_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving parquet files of (path, line_no, line) rows, lines of hidden source files dropped."""
    rows = _reader(spark, max_files_per_trigger).schema(LINE_TABLE_SCHEMA).parquet(folder)
    return visible_lines(rows)


def text_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving text files as (path, line_no, line) rows; line_no is null in a stream."""
    raw = _reader(spark, max_files_per_trigger).option("recursiveFileLookup", "true").text(folder)
    return visible_lines(raw.select(
        F.col("_metadata.file_path").alias("path"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"),
    ))


def sale_record_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving parquet exports of typed sale records."""
    return _reader(spark, max_files_per_trigger).schema(SALE_RECORD_SCHEMA).parquet(folder)
