"""Streaming versions of the reports: totals kept current while new files arrive.

Each job is a Structured Streaming aggregation in update mode. After every
micro-batch the keys whose totals changed are upserted into a totals table
(see `linetally.streaming.upserts`), and the stream's checkpoint records the
files already read and the aggregation state, so a restarted job resumes
where it stopped without losing or double-counting a line. Streams for different
years or addresses keep separate checkpoints under one root. Arrival order and
batch boundaries do not change the final totals.

No watermark is set: a late line (filed days after its timestamp, or a sale
exported months after it happened) still adds to its key, and the state is
one row per city, year or address, which stays small.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linetally.functions.parsing import SUCCESS_STATUS, TOTAL_LABEL, computed_once, in_year, log_address, log_status
from linetally.operators.logs import check_address
from linetally.operators.reports import order_report
from linetally.operators.sales import check_year
from linetally.plans.logs import access_log_table
from linetally.plans.sales import sales_fields, sales_quarantine
from linetally.streaming.upserts import CompactedTable, current_rows, write_changes

# Trigger used when none is given: read everything that has arrived, then stop.
CATCH_UP = {"availableNow": True}


def _upsert_into(table: str) -> Callable[[DataFrame, int], None]:
    def upsert(changes: DataFrame, batch_id: int) -> None:
        write_changes(changes, table, batch_id)

    return upsert


def _start_totals(totals: DataFrame, table: str, checkpoint: str, name: str, trigger: dict | None,
                  store: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    return (
        totals.writeStream.queryName(name)
        .outputMode("update")
        .foreachBatch(store or _upsert_into(table))
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/{name}")
        .trigger(**(trigger or CATCH_UP))
        .start()
    )


def _start_quarantine(rows: DataFrame, location: str, checkpoint: str, name: str, trigger: dict | None):
    """Appends skipped lines to a parquet table; the file sink commits each batch exactly once."""
    return (
        rows.writeStream.queryName(name)
        .outputMode("append")
        .format("parquet")
        .option("path", location)
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/{name}")
        .trigger(**(trigger or CATCH_UP))
        .start()
    )


# ---------------------------------------------------------------- sales


def sales_by_city_stream(
    lines: DataFrame, table: str, checkpoint: str, quarantine: str, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Keeps (city, total_sales) current over arriving sales lines, quarantining unreadable ones.

    A line counts when it has four tokens and a readable price; the date is
    not read. Two queries share the source folder: the totals and the
    quarantine, each with its own checkpoint.
    """
    fields = computed_once(sales_fields(lines).select("city", "has_fields", "price"))
    counted = fields.where(F.col("has_fields") & F.col("price").isNotNull())
    totals = counted.groupBy("city").agg(F.sum("price").alias("total_sales"))
    skipped = sales_quarantine(lines, dates_read=False)
    return [
        _start_totals(totals, table, checkpoint, "sales_by_city_totals", trigger),
        _start_quarantine(skipped, quarantine, checkpoint, "sales_by_city_quarantine", trigger),
    ]


def sales_by_city_for_year_stream(
    lines: DataFrame, year: int, table: str, checkpoint: str, quarantine: str, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Keeps (city, total_sales) for one year current over arriving sales lines.

    A line counts when its date is readable and in `year` and it has four
    tokens and a readable price; lines with an unreadable date, and bad lines
    of that year, go to the quarantine. Late-filed lines count in the year of
    their date.
    """
    check_year(year)
    fields = computed_once(sales_fields(lines).select("sale_date", "city", "has_fields", "price"))
    counted = fields.where(in_year("sale_date", year) & F.col("has_fields") & F.col("price").isNotNull())
    totals = counted.groupBy("city").agg(F.sum("price").alias("total_sales"))
    skipped = sales_quarantine(lines, year=year)
    return [
        _start_totals(totals, table, checkpoint, f"sales_by_city_for_{int(year)}_totals", trigger),
        _start_quarantine(skipped, quarantine, checkpoint, f"sales_by_city_for_{int(year)}_quarantine", trigger),
    ]


def current_city_totals(spark: SparkSession, table: str) -> DataFrame:
    """The totals table of `sales_by_city_stream` or `sales_by_city_for_year_stream`, ascending by city."""
    return order_report(current_rows(spark, table, ["city"], "city STRING, total_sales DOUBLE"))


def sales_by_city_and_year_records_stream(
    records: DataFrame, table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keeps (city, sale_year, total_sales) current over arriving point-of-sale exports.

    A sale exported long after it happened still adds to the year of its
    sale_date. Rows without a date, city or price are left out; repeated rows
    count each time.
    """
    complete = records.where(
        F.col("sale_date").isNotNull() & F.col("city").isNotNull() & F.col("price").isNotNull()
    )
    totals = complete.groupBy("city", F.year("sale_date").alias("sale_year")).agg(
        F.sum("price").alias("total_sales")
    )
    return _start_totals(totals, table, checkpoint, "sales_by_city_and_year_totals", trigger)


def current_city_year_totals(spark: SparkSession, table: str) -> DataFrame:
    """The totals table of `sales_by_city_and_year_records_stream`, ordered by city and year."""
    schema = "city STRING, sale_year INT, total_sales DOUBLE"
    return current_rows(spark, table, ["city", "sale_year"], schema).orderBy("city", "sale_year")


# ---------------------------------------------------------------- access logs


def requests_by_ip_stream(lines: DataFrame, table: str, checkpoint: str, trigger: dict | None = None,
                          compact_every: int | None = None) -> StreamingQuery:
    """Keeps (ip, requests, successes) current over arriving log lines.

    With `compact_every`, the table is compacted after so many batches while the stream goes on.

    Lines without an address separator are left out; an unreadable status
    counts as a request, not as a success.
    """
    log = access_log_table(lines, strict=False).where(F.col("ip").isNotNull())
    totals = log.groupBy("ip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") == SUCCESS_STATUS).alias("successes"),
    )
    store = CompactedTable(table, ["ip"], compact_every) if compact_every else None
    return _start_totals(totals, table, checkpoint, "requests_by_ip_totals", trigger, store)


def current_requests_by_ip(spark: SparkSession, table: str) -> DataFrame:
    """The totals table of `requests_by_ip_stream`, ascending by ip."""
    return order_report(current_rows(spark, table, ["ip"], "ip STRING, requests BIGINT, successes BIGINT"))


def request_report_stream(
    lines: DataFrame, ip: str, table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keeps the report of one address current: all lines, and that address's successes.

    An unreadable status of the address counts as unsuccessful, so the
    stream never fails on a bad line.
    """
    ip = check_address(ip)
    target = log_address("line") == F.lit(ip)
    hit = target & F.coalesce(log_status("line") == SUCCESS_STATUS, F.lit(False))
    counts = lines.groupBy(F.lit(ip).alias("address")).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(hit).alias("hits")
    )
    report = counts.select(
        F.explode(
            F.array(
                F.struct(F.lit(TOTAL_LABEL).alias("metric"), F.col("total").alias("requests")),
                F.struct(F.col("address").alias("metric"), F.col("hits").alias("requests")),
            )
        ).alias("row")
    ).select("row.metric", "row.requests")
    return _start_totals(report, table, checkpoint, f"request_report_{quote(ip, safe='')}_totals", trigger)


def current_request_report(spark: SparkSession, table: str) -> DataFrame:
    """The report table of `request_report_stream`: rows above zero, ascending by metric."""
    current = current_rows(spark, table, ["metric"], "metric STRING, requests BIGINT")
    return order_report(current.where(F.col("requests") > 0))


def await_all(streams: StreamingQuery | list[StreamingQuery]) -> None:
    """Waits for catch-up streams to finish and re-raises the first failure."""
    for stream in streams if isinstance(streams, list) else [streams]:
        stream.awaitTermination()
        if stream.exception() is not None:
            raise RuntimeError(f"stream {stream.name} failed: {stream.exception()}")
