"""Report files: key<TAB>value text, sorted by key, in a folder that must not exist yet.

This is the output layout of the classic batch report jobs: one line per key,
tab-separated, ascending by the key's UTF-8 bytes, with a `_SUCCESS` marker
written when the job finishes. Doubles print as Java does (`100.0`,
`1.23456789E7`, `NaN`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def report_lines(report: DataFrame) -> DataFrame:
    """One `value` string per row: the columns in order, cast to text, joined by tabs."""
    return report.select(F.concat_ws("\t", *[F.col(c).cast("string") for c in report.columns]).alias("value"))


def write_report(report: DataFrame, location: str, key: str | Sequence[str] | None = None) -> None:
    """Writes `report` as sorted key<TAB>value lines into the new folder `location`.

    `key` names the sort column or columns, the first column by default. Fails when
    the folder already exists. The rows are sorted by range and written in parallel: the
    names of the part files follow the key order, and adaptive execution writes a
    small report to one file.
    """
    keys = [key] if isinstance(key, str) else list(key or report.columns[:1])
    report_lines(report.orderBy(*keys)).write.mode("errorifexists").text(location)


def read_report(spark: SparkSession, location: str, columns: Sequence[str], types: Sequence[str]) -> DataFrame:
    """Reads report text back into typed columns, in file order."""
    fields = F.split(F.col("value"), "\t", -1)
    return spark.read.text(location).select(
        *[F.get(fields, i).cast(t).alias(c) for i, (c, t) in enumerate(zip(columns, types, strict=True))]
    )
