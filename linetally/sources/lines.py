"""Line sources: raw text files, or tables that hold one row per line of a file.

Every job in this library reads lines as a DataFrame with the columns
`path STRING, line_no BIGINT, line STRING`, where (path, line_no) names one
line of one file. Two sources produce that shape:

* `line_table` reads a columnar table that already stores lines that way;
* `read_lines` reads text files (a file, a folder or a glob) directly.

`visible_lines` then drops files whose name starts with '.' or '_', which a
file-based reader treats as hidden (half-written or temporary files).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions.parsing import is_under, is_visible_file
from linetally.session import checkpoint_dir

# Spark cuts files by the number of cores unless this setting fixes the least number of partitions.
SPLIT_LAYOUT = "spark.sql.files.minPartitionNum"

LINE_COLUMNS = ("path", "line_no", "line")

# Largest number of file splits whose line offsets are broadcast when numbering lines of text
# files; each split adds one row of four small fields. Beyond it the offsets are joined with a shuffle.
MAX_BROADCAST_SPLITS = 200_000

# Most bytes of text files that one task reads when the inputs of several tasks are put together.
TASK_BYTES = 128 * 1024 * 1024


def line_table(spark: SparkSession, location: str) -> DataFrame:
    """Reads a parquet table of (path, line_no, line) rows."""
    return spark.read.parquet(location).select(*LINE_COLUMNS)


def visible_lines(lines: DataFrame) -> DataFrame:
    """Keeps the lines of files whose name does not start with '.' or '_'."""
    return lines.where(is_visible_file("path"))


def lines_under(lines: DataFrame, folder: str) -> DataFrame:
    """Keeps the lines of `folder` itself (when it names a file) or of any file below it."""
    return lines.where(is_under("path", F.lit(folder)))


def read_lines(spark: SparkSession, location: str, line_numbers: bool = True) -> DataFrame:
    """Reads text files into (path, line_no, line) rows, one per line.

    Every file below a folder is read, at any depth. Spark's text reader
    already follows the usual conventions: LF, CR and CRLF end a line,
    compressed files are decompressed, blank lines are kept and hidden files
    ('.' or '_') are skipped.

    Line numbers cost one extra, narrow pass, run when this is called: it
    counts the lines of every file split, and a window over those few rows
    turns the counts into offsets, saved with checkpoint(). Each line then adds
    its position inside its split. Nothing is grouped by file, so one huge
    file never lands in one task, and the offsets are broadcast only when
    their counted size is small. Pass `line_numbers=False` when only the text
    matters; line_no is then null and nothing runs here.

    Both passes must cut the files alike, also when executors come or go between
    them. The first call therefore fixes `spark.sql.files.minPartitionNum` for the
    session where it is unset; should the splits differ all the same, the job fails.

    Spark gives a task only a few files, however small they are. The counted sizes
    tell how many of these tasks can be put together, so that thousands of tiny files
    are neither read by hundreds of tasks nor written as hundreds of tiny files.
    """
    raw = spark.read.option("recursiveFileLookup", "true").text(location).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.col("_metadata.file_block_length").alias("_bytes"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    raw = visible_lines(raw)
    if not line_numbers:
        return raw.select("path", F.lit(None).cast("bigint").alias("line_no"), "line")
    if spark.conf.get(SPLIT_LAYOUT, None) is None:
        spark.conf.set(SPLIT_LAYOUT, spark.sparkContext.defaultParallelism)

    # Rows of one split are contiguous in one scan partition, so their ids are consecutive.
    splits = raw.groupBy("path", "_split").agg(
        F.min("_row").alias("_first_row"), F.count(F.lit(1)).alias("_lines"), F.max("_bytes").alias("_bytes")
    )
    earlier = Window.partitionBy("path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    checkpoint_dir(spark)
    offsets = splits.select(
        "path",
        "_split",
        "_first_row",
        "_lines",
        "_bytes",
        F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_lines_before"),
    ).checkpoint(eager=True)
    # The upper bits of a row's id are the number of its scan partition.
    by_task = offsets.groupBy(F.shiftright("_first_row", 33)).agg(F.count("*").alias("splits"), F.sum("_bytes").alias("bytes"))
    splits_read, tasks, largest = by_task.agg(F.sum("splits"), F.count("*"), F.max("bytes")).first()
    fewer = max(spark.sparkContext.defaultParallelism, math.ceil(tasks * (largest or 0) / TASK_BYTES))
    if fewer < tasks:
        raw = raw.coalesce(fewer)
    offsets = offsets.drop("_bytes")
    if (splits_read or 0) <= MAX_BROADCAST_SPLITS:
        offsets = F.broadcast(offsets)
    position = F.col("_row") - F.col("_first_row")
    same_split = (position >= 0) & (position < F.col("_lines"))
    return raw.join(offsets, ["path", "_split"], "left").select(
        "path",
        F.when(same_split, position + F.col("_lines_before") + 1)
        .otherwise(F.raise_error(F.concat(F.lit("file splits changed while numbering lines of "), "path")))
        .alias("line_no"),
        "line",
    )

