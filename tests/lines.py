"""Builds small line tables from text, the shape every job reads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

LINE_SCHEMA = "path string, line_no bigint, line string"


def make_lines(spark: SparkSession, texts: Sequence[str], path: str = "data/file.txt") -> DataFrame:
    """One row per text, numbered from 1, all in one file."""
    return spark.createDataFrame([(path, i + 1, t) for i, t in enumerate(texts)], LINE_SCHEMA)


def make_files(spark: SparkSession, files: dict[str, Sequence[str]]) -> DataFrame:
    """Lines of several files, each numbered from 1."""
    rows = [(path, i + 1, t) for path, texts in files.items() for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, LINE_SCHEMA)
