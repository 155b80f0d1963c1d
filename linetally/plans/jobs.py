"""File-to-file report jobs: read an input folder, write a report folder.

Each job takes its input (a text file, folder or glob, or a line table) and
a report folder that must not exist yet; it writes sorted key<TAB>value
lines and a `_SUCCESS` marker, and raises when the input makes the report
fail. An output folder that exists stops a job before it reads anything.
Validated jobs also write the lines they skipped, with the reason, to
a quarantine table; report and quarantine come from one scan of the input.
Load jobs write typed rows and quarantined lines in a single pass, as two
partitions of one table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from linetally.functions.parsing import DEFAULT_YEAR, STATUS_TOKEN
from linetally.operators.logs import check_address
from linetally.operators.sales import check_year
from linetally.plans import logs, products, runs, sales, traffic
from linetally.sources.deliveries import delivered_lines, put_files
from linetally.sources.folders import absolute_path, require_new, working_folder
from linetally.sources.lines import line_table, read_lines, visible_lines
from linetally.sources.records import sale_records
from linetally.sources.report_files import write_report
from linetally.sources.tables import write_table
from linetally.streaming import jobs as streams
from linetally.streaming.sources import line_table_stream, text_file_stream


@dataclass(frozen=True)
class JobInput:
    """Where a job's lines come from: text files, or a parquet table of (path, line_no, line)."""

    location: str
    line_table: bool = False

    def lines(self, spark: SparkSession, line_numbers: bool = True) -> DataFrame:
        if self.line_table:
            return visible_lines(line_table(spark, self.location))
        return read_lines(spark, self.location, line_numbers=line_numbers)


def run_sales_by_city(spark: SparkSession, source: JobInput, output: str) -> None:
    """Total sales per city; any line without four tokens and a readable price fails the job."""
    require_new(spark, output)
    write_report(sales.sales_by_city(source.lines(spark, line_numbers=False)), output)


def run_sales_by_city_for_year(spark: SparkSession, source: JobInput, output: str, year: int = DEFAULT_YEAR) -> None:
    """Total sales per city for one year; an unreadable date anywhere fails the job."""
    require_new(spark, output)
    check_year(year)
    write_report(sales.sales_by_city_for_year(source.lines(spark, line_numbers=False), year), output)


def run_request_report(
    spark: SparkSession, source: JobInput, output: str, ip: str, status_index: int = STATUS_TOKEN
) -> None:
    """All-lines count and the successes of `ip`; an unreadable status of `ip` fails the job."""
    require_new(spark, output)
    check_address(ip)
    write_report(logs.request_report(source.lines(spark, line_numbers=False), ip, status_index), output)


def run_requests_by_ip(spark: SparkSession, source: JobInput, output: str, status_index: int = STATUS_TOKEN) -> None:
    """Requests and successes of every address, as ip<TAB>requests<TAB>successes in several files."""
    require_new(spark, output)
    report = logs.requests_by_ip(source.lines(spark, line_numbers=False), status_index)
    write_report(report, output)


def run_sales_by_city_validated(spark: SparkSession, source: JobInput, output: str, quarantine: str) -> None:
    """City totals over the readable lines; skipped lines go to the quarantine table."""
    require_new(spark, output, quarantine)
    report, skipped = sales.sales_by_city_validated_with_quarantine(source.lines(spark))
    write_table(skipped, quarantine)
    write_report(report, output)


def run_sales_by_city_for_year_validated(
    spark: SparkSession, source: JobInput, output: str, quarantine: str, year: int = DEFAULT_YEAR
) -> None:
    """City totals for one year over the readable lines; unreadable lines of scope are quarantined."""
    require_new(spark, output, quarantine)
    check_year(year)
    report, skipped = sales.sales_by_city_for_year_validated_with_quarantine(source.lines(spark), year)
    write_table(skipped, quarantine)
    write_report(report, output)


def run_request_report_validated(
    spark: SparkSession, source: JobInput, output: str, quarantine: str, ip: str, status_index: int = STATUS_TOKEN
) -> None:
    """The log report of `ip` that never fails; that address's unreadable lines are quarantined."""
    require_new(spark, output, quarantine)
    check_address(ip)
    report, skipped = logs.request_report_validated_with_quarantine(source.lines(spark), ip, status_index)
    write_table(skipped, quarantine)
    write_report(report, output)


def run_load_sales_table(spark: SparkSession, source: JobInput, table: str) -> None:
    """Writes every sales line typed, in one pass, as two folders of one table.

    `<table>/quarantined=false` holds the readable sales; `<table>/quarantined=true`
    holds the unreadable lines with their text and reason. One scan and one
    parse produce both.
    """
    require_new(spark, table)
    rows = sales.load_sales_rows(source.lines(spark))
    rows.write.mode("errorifexists").partitionBy("quarantined").parquet(table)


def run_load_sales_files(spark: SparkSession, deliveries: DataFrame, files: str, table: str) -> None:
    """Puts delivered sales files in the new folder `files` and loads their numbered lines into a new table.

    Every sales report can start from the table; see `put_files` for the columns of `deliveries`.
    """
    require_new(spark, files, table)
    put_files(deliveries, files)
    write_table(delivered_lines(spark, files), table)


def run_load_access_log_table(spark: SparkSession, source: JobInput, table: str) -> None:
    """Writes every log line typed, in one pass; lines without address or status go to `quarantined=true`."""
    require_new(spark, table)
    rows = logs.load_access_log_rows(source.lines(spark))
    rows.write.mode("errorifexists").partitionBy("quarantined").parquet(table)


def run_sales_by_city_and_year(spark: SparkSession, source: JobInput, output: str, quarantine: str) -> None:
    """city<TAB>year<TAB>total lines for every city and year; unreadable lines are quarantined."""
    require_new(spark, output, quarantine)
    report, skipped = sales.sales_by_city_and_year_with_quarantine(source.lines(spark))
    write_table(skipped, quarantine)
    write_report(report, output, key=["city", "sale_year"])


def run_top_products(spark: SparkSession, source: JobInput, output: str, quarantine: str) -> None:
    """city<TAB>place<TAB>product<TAB>total lines of each city's best products; lines left out are quarantined."""
    require_new(spark, output, quarantine)
    lines = source.lines(spark)
    write_table(products.top_products_quarantine(lines), quarantine)
    write_report(products.top_products_by_city(lines), output, key=["city", "place"])


def run_reconcile_sales(spark: SparkSession, source: JobInput, records_table: str, output: str, quarantine: str) -> None:
    """Filed against exported sales of each city and year; unreadable filed lines are quarantined."""
    require_new(spark, output, quarantine)
    lines = source.lines(spark)
    write_table(products.reconciliation_quarantine(lines), quarantine)
    write_report(products.reconcile_sales(lines, sale_records(spark, records_table)), output, key=["city", "sale_year"])


def run_sales_history(spark: SparkSession, records_table: str, table: str) -> None:
    """The typed sales history: the point-of-sale export without its repeated rows."""
    require_new(spark, table)
    write_table(products.deduplicate_sale_records(sale_records(spark, records_table)), table)


def run_sales_cube(spark: SparkSession, records_table: str, table: str) -> None:
    """The report table of exported sales by city, product and month with all subtotals."""
    require_new(spark, table)
    write_table(products.sales_cube(sale_records(spark, records_table)), table)


def run_client_summaries(spark: SparkSession, source: JobInput, table: str) -> None:
    """One stored summary of clients per day, from which `active_clients` counts those of any period."""
    require_new(spark, table)
    write_table(traffic.client_summaries(source.lines(spark, line_numbers=False)), table)


def run_requests_by_ip_stream(
    spark: SparkSession, source: JobInput, table: str, checkpoint: str, compact_every: int | None = None
) -> None:
    """Reads the log files that arrived since the last run and brings the table of requests per address up to date."""
    arriving = line_table_stream if source.line_table else text_file_stream
    streams.await_all(streams.requests_by_ip_stream(arriving(spark, source.location), table, checkpoint, compact_every=compact_every))


def run_sales_by_city_stream(spark: SparkSession, source: JobInput, table: str, checkpoint: str, quarantine: str) -> None:
    """Reads the sales files that arrived since the last run and brings the city totals and the quarantine up to date."""
    arriving = line_table_stream if source.line_table else text_file_stream
    streams.await_all(streams.sales_by_city_stream(arriving(spark, source.location), table, checkpoint, quarantine))


def recorded_runs(spark: SparkSession, job_runs_table: str, source: JobInput) -> tuple[DataFrame, DataFrame]:
    """The recorded runs and the lines they choose from, with paths that can be compared.

    Text files have absolute paths, so recorded inputs are made absolute too, from the
    folder in which the job itself would look for them. Line tables keep their paths.
    """
    recorded, lines = spark.read.parquet(job_runs_table), source.lines(spark, line_numbers=False)
    if source.line_table:
        return recorded, lines
    start = working_folder(spark)
    return (recorded.withColumn("input_path", absolute_path("input_path", start)),
            lines.withColumn("path", absolute_path("path", start)))


def run_sales_run_replay(spark: SparkSession, job_runs_table: str, source: JobInput, outcomes: str, reports: str) -> None:
    """Replays every recorded sales report run: the outcome of each, and each successful run's report."""
    require_new(spark, outcomes)
    recorded, lines = recorded_runs(spark, job_runs_table, source)
    run_outcomes, report = runs.replay_sales_runs(recorded, lines)
    write_table(run_outcomes, outcomes)
    runs.write_run_reports(report, spark.read.parquet(outcomes), "city", reports)


def run_log_run_replay(spark: SparkSession, job_runs_table: str, source: JobInput, outcomes: str, reports: str) -> None:
    """Replays every recorded log-analyser run: the outcome of each, and each successful run's report."""
    require_new(spark, outcomes)
    recorded, lines = recorded_runs(spark, job_runs_table, source)
    run_outcomes, report = runs.replay_log_runs(recorded, lines)
    write_table(run_outcomes, outcomes)
    runs.write_run_reports(report, spark.read.parquet(outcomes), "metric", reports)
