"""Table sinks for typed rows, quarantined lines and run outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(rows: DataFrame, location: str, mode: str = "errorifexists") -> None:
    """Writes rows as a parquet table; by default the location must be new."""
    rows.write.mode(mode).parquet(location)
