"""Typed tables: the point-of-sale export and the log of report invocations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SALE_RECORD_COLUMNS = ("receipt_id", "sale_date", "city", "product", "price", "exported_at")
JOB_RUN_COLUMNS = ("run_id", "job", "input_path", "output_path", "arg", "submitted_at")


def sale_records(spark: SparkSession, location: str) -> DataFrame:
    """Typed sales exported by point-of-sale systems, one row per exported sale."""
    return spark.read.parquet(location).select(*SALE_RECORD_COLUMNS)


def job_runs(spark: SparkSession, location: str) -> DataFrame:
    """Recorded report invocations: job name, input, output folder and third argument."""
    return spark.read.parquet(location).select(*JOB_RUN_COLUMNS)
