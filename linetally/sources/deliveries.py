"""Delivered files: rows that hold a whole file's text, put in a folder as text files and read back as lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.parsing import is_visible_file
from linetally.sources.lines import read_lines

BYTE_ORDER_MARK = "\ufeff"


def last_deliveries(deliveries: DataFrame) -> DataFrame:
    """The last delivery of each path, by delivered_at and then delivery_id; earlier ones are replaced whole."""
    last = deliveries.groupBy("path").agg(F.max(F.struct("delivered_at", "delivery_id")).alias("last"))
    return deliveries.join(last.select("path", "last.delivery_id"), ["path", "delivery_id"], "left_semi")


def put_files(deliveries: DataFrame, folder: str) -> None:
    """Puts the last delivery of each visible path as a text file below the new folder `folder`.

    `deliveries` has delivery_id, path, delivered_at and content. Each file lies in a folder of its own
    that is named for its path. Line ends stay as delivered, but a file without a last one gets it,
    which changes no line; files without any text are left out.
    """
    files = last_deliveries(deliveries.where(is_visible_file("path"))).where(~F.col("content").isin("", BYTE_ORDER_MARK))
    # The writer ends each row, here a whole file, with a line end of its own.
    text = F.regexp_replace("content", r"\n\z", "")
    files.select(F.col("path").alias("file"), text.alias("value")).write.partitionBy("file").option("lineSep", "\n").text(folder)


def delivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(path, line_no, line) of the files that `put_files` put into `folder`, under the paths they were delivered for."""
    def unescaped(text):
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    # Spark gives the location as a URI, in which the folder's own escapes are escaped again.
    place = F.regexp_extract("path", r"/file=([^/]*)/[^/]*\z", 1)
    return read_lines(spark, folder).select(unescaped(unescaped(place)).alias("path"), "line_no", "line")
