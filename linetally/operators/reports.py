"""Operators on finished reports: ordering, numbering and stacking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linetally.session import checkpoint_dir, saved


def order_report(report: DataFrame, key: str | None = None) -> DataFrame:
    """Sorts a report by its key (the first column by default), ascending by UTF-8 bytes.

    Spark compares strings by their UTF-8 bytes under the default collation, so
    upper case sorts before lower case and digits before letters.
    """
    return report.orderBy(key or report.columns[0])


def with_positions(ordered: DataFrame, name: str = "line_no") -> DataFrame:
    """Adds each row's 1-based position in the order `ordered` already has.

    The order is kept, not recomputed: the rows are tagged with their
    partition and their index inside it, saved once with checkpoint() so the
    tags stay fixed, and positions are the number of rows in earlier
    partitions plus the index. Only one count per partition reaches a window,
    so no step holds all rows at once.
    """
    checkpoint_dir(ordered.sparkSession)
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row"),
    ).checkpoint(eager=True)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    # One row per partition: a small, bounded table.
    positioned = tagged.join(F.broadcast(offsets), "_part")
    index_in_part = F.col("_row") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return positioned.select(
        (F.col("_before") + index_in_part + 1).alias(name),
        *[F.col(c) for c in ordered.columns],
    )


def with_total_before(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Adds to each row the sum of `value` over all rows with a smaller `key`; keys must not repeat.

    Rows are split into ranges of the key. Each range adds up its own values, and only one total
    per range reaches a window over all of them.
    """
    ranged = saved(rows.repartitionByRange(key).withColumn("_part", F.spark_partition_id()))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranged.groupBy("_part").agg(F.sum(value).alias("_sum")).select(
        "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_carried"))
    inside = F.sum(value).over(Window.partitionBy("_part").orderBy(key).rowsBetween(Window.unboundedPreceding, -1))
    # One row per range: a small, bounded table.
    return ranged.withColumn("_inside", F.coalesce(inside, F.lit(0))).join(F.broadcast(carried), "_part").select(
        *rows.columns, (F.col("_carried") + F.col("_inside")).alias(name))


def stack_metrics(*reports: DataFrame) -> DataFrame:
    """Stacks two-column reports into one (metric, requests) report, rows kept as they are."""
    if not reports:
        raise ValueError("stack_metrics needs at least one report")
    shaped = [r.toDF("metric", "requests") for r in reports]
    stacked = shaped[0]
    for other in shaped[1:]:
        stacked = stacked.unionByName(other)
    return stacked
