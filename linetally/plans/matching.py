"""Matching filed sales one to one to the tills' own record of them.

Sales are alike when city, product and price are equal. Equal dates are matched first, in
the order of both sides. A till can book a sale some days late, so what is left is matched to
earlier days, each export taking the latest free sale. That choice depends on the ones
before it: alike sales are walked through in the order of their dates, and only
those of the last few days are held.
"""

from __future__ import annotations

import datetime
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linetally.session import saved

LATEST_BOOKING = 7  # days
ALIKE = ("city", "product", "price")
FILED, EXPORTED = ("path", "line_no", "filed_date"), ("export_id", "export_date")
COLUMNS = ("outcome", *FILED, *EXPORTED, *ALIKE)
SCHEMA = ("outcome string, path string, line_no bigint, filed_date date, export_id bigint, export_date date, "
          "city string, product string, price double")


def _same_day(filed: DataFrame, exports: DataFrame) -> DataFrame:
    """Both sides in one table, those of equal date matched: the n-th of one side to the n-th of the other."""
    by_day = Window.partitionBy(*ALIKE, "day")
    filed = filed.withColumn("day", F.col("filed_date")).withColumn("n", F.row_number().over(by_day.orderBy("path", "line_no")))
    exports = exports.withColumn("day", F.col("export_date")).withColumn("n", F.row_number().over(by_day.orderBy("export_id")))
    return filed.join(exports, [*ALIKE, "day", "n"], "full_outer").select("day", *FILED, *EXPORTED, *ALIKE)


def _booked_later(left_over: DataFrame, days: int) -> DataFrame:
    """Matches of exports to filed sales of the `days` days before, and what stays unmatched on either side."""
    arrow = to_arrow_schema(StructType.fromDDL(SCHEMA))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alike, free = None, {}  # free sales of the group by date, each in the order of files and lines

        def expired(before: datetime.date | None) -> list[tuple]:
            """Free sales dated before a day, or all of them, which no export can take any more."""
            gone = [day for day in free if before is None or day < before]
            return [("filed_only", *sale) for day in gone for sale in free.pop(day)]

        def result(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows) if rows else [[]] * len(COLUMNS)
            return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(columns, arrow)], schema=arrow)

        for batch in batches:
            rows = []
            for group, day, *sale in zip(*(column.to_pylist() for column in batch.columns)):
                if group != alike:
                    rows += expired(None)
                    alike = group
                rows += expired(day - datetime.timedelta(days))
                path, line_no, filed_date, export_id, export_date, city, product, price = sale
                if export_id is None:
                    free.setdefault(day, deque()).append(sale)
                    continue
                earlier = max((one for one in free if one < day and free[one]), default=None)
                if earlier is None:
                    rows.append(("export_only", *sale))
                else:
                    path, line_no, filed_date, *_ = free[earlier].popleft()
                    rows.append(("later", path, line_no, filed_date, export_id, export_date, city, product, price))
            yield result(rows)
        yield result(expired(None))

    # Text tells NaN from other prices and is equal to itself; -0.0 is made 0.0 first.
    group = F.concat_ws("\0", "city", "product", (F.col("price") + 0.0).cast("string"))
    ordered = (left_over.withColumn("alike", group).repartition(*ALIKE)
               .sortWithinPartitions("alike", "day", F.col("export_id").isNull(), "export_id", "path", "line_no"))
    return ordered.select("alike", "day", *FILED, *EXPORTED, *ALIKE).mapInArrow(walk, SCHEMA)


def match_sales(filed: DataFrame, exports: DataFrame, latest_booking: int = LATEST_BOOKING) -> DataFrame:
    """(outcome, path, line_no, filed_date, export_id, export_date, city, product, price) of every sale on either side.

    `filed` has path, line_no, sale_date, city, product and price, `exports` has export_id and the same
    four. Each row is matched at most once: `same_day`, or `later` when the export is dated up to
    `latest_booking` days after the filed sale; the rest are `filed_only` or `export_only`. NaN equals
    NaN; a row with a null in one of the four matches nothing.
    """
    nothing = {name: F.lit(None) for name in COLUMNS}

    def outcome(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(F.lit(name).alias("outcome"), *(
            (F.col(column) if column in rows.columns else nothing[column]).alias(column) for column in COLUMNS[1:]))

    filed = filed.select("path", "line_no", F.col("sale_date").alias("filed_date"), *ALIKE)
    exports = exports.select("export_id", F.col("sale_date").alias("export_date"), *ALIKE)
    filed_known = F.concat("filed_date", *ALIKE).isNotNull()
    export_known = F.concat("export_date", *ALIKE).isNotNull()
    both = saved(_same_day(filed.where(filed_known), exports.where(export_known)))
    matched = F.col("path").isNotNull() & F.col("export_id").isNotNull()
    return (outcome(both.where(matched), "same_day").union(_booked_later(both.where(~matched), latest_booking))
            .union(outcome(filed.where(~filed_known), "filed_only"))
            .union(outcome(exports.where(~export_known), "export_only")))
