"""Queries over a folder of parquet tables, each called as `query(spark, tables_dir)`.

The folder holds one parquet table per name:

* `sales_text`, `access_text`: one row per line of a sales or access-log
  file, as (path, line_no, line);
* `sale_records`: the typed point-of-sale export;
* `job_runs`: recorded report invocations;
* `sales_files`: sales files as delivered, one row per file with its whole text;
* `sale_exports`: the tills' own record of the sales in these files.

Every query reads the visible files only (names not starting with '.' or
'_') and returns a DataFrame. Most run nothing until it is written or collected; the
replays of recorded runs and the numbered report save intermediate results
when they are called. Parameters default to the year and address the reports are
usually run for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.parsing import DEFAULT_YEAR, computed_once
from linetally.operators.logs import count_by_ip, requests_from, successful_requests, total_requests
from linetally.operators.reports import order_report, stack_metrics, with_positions
from linetally.operators.sales import city_prices, sales_in_year, sum_by_city
from linetally.plans import logs, matching, networks, products, records, runs, sales, traffic
from linetally.plans.jobs import run_load_sales_files
from linetally.session import new_folder
from linetally.sources.lines import line_table, visible_lines
from linetally.sources.records import job_runs, sale_records
from linetally.sources.tables import write_table

# Address investigated by the log reports when none is given: the busiest client in these logs.
DEFAULT_ADDRESS = "10.0.0.1"


def table_location(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the visible sales files."""
    return visible_lines(line_table(spark, table_location(tables_dir, "sales_text")))


def access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the visible access-log files."""
    return visible_lines(line_table(spark, table_location(tables_dir, "access_text")))


def sale_record_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sale_records(spark, table_location(tables_dir, "sale_records"))


def job_run_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return job_runs(spark, table_location(tables_dir, "job_runs"))


# ---------------------------------------------------------------- loads


def read_sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(path, line_no, line) of every visible sales file."""
    return sales_lines(spark, tables_dir)


def load_sales_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sales line typed, with the reason it is unreadable (null when it is not)."""
    return sales.load_sales_table(sales_lines(spark, tables_dir))


def load_sales_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(path, line_no, line) of the delivered sales files, put in a folder as text files and loaded from there."""
    folder = new_folder(spark, "sales-files")
    deliveries = spark.read.parquet(table_location(tables_dir, "sales_files"))
    run_load_sales_files(spark, deliveries, f"{folder}/files", f"{folder}/lines")
    return line_table(spark, f"{folder}/lines")


def load_access_log_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every access-log line as (path, line_no, ip, status), nulls where unreadable."""
    return logs.load_access_log_table(access_lines(spark, tables_dir))


def typed_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(ip, status) of every access-log line that has an address.

    A filter on the address runs before the status is parsed, and a count per
    address never parses it at all.
    """
    loaded = load_access_log_table(spark, tables_dir).select("ip", "status")
    return loaded.where(F.col("ip").isNotNull())


# ---------------------------------------------------------------- sales reports


def sales_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City totals over all sales lines; fails when any line is unreadable."""
    return sales.sales_by_city(sales_lines(spark, tables_dir))


def sales_by_city_for_year(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """City totals for one year; fails on any unreadable date or unreadable line of that year."""
    return sales.sales_by_city_for_year(sales_lines(spark, tables_dir), year)


def sales_by_city_validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City totals over the readable sales lines."""
    return sales.sales_by_city_validated(sales_lines(spark, tables_dir))


def sales_by_city_for_year_validated(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """City totals for one year over the readable sales lines."""
    return sales.sales_by_city_for_year_validated(sales_lines(spark, tables_dir), year)


def sales_by_city_and_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(city, sale_year) totals over the readable sales lines, all years in one pass."""
    return sales.sales_by_city_and_year(sales_lines(spark, tables_dir))


def sales_of_year(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The readable sales lines dated in one year, typed."""
    return sales.sales_of_year(sales_lines(spark, tables_dir), year)


def sales_by_city_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City totals over the typed point-of-sale export."""
    return records.sales_by_city_records(sale_record_rows(spark, tables_dir))


def sales_by_city_for_year_records(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """City totals for one year over the typed point-of-sale export."""
    return records.sales_by_city_for_year_records(sale_record_rows(spark, tables_dir), year)


def sales_by_city_and_year_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(city, sale_year) totals over the typed point-of-sale export, all years at once."""
    return records.sales_by_city_and_year_records(sale_record_rows(spark, tables_dir))


# ---------------------------------------------------------------- log reports


def request_report(spark: SparkSession, tables_dir: str, ip: str = DEFAULT_ADDRESS) -> DataFrame:
    """All-lines count and one address's successes; fails on an unreadable status of that address."""
    return logs.request_report(access_lines(spark, tables_dir), ip)


def request_report_validated(spark: SparkSession, tables_dir: str, ip: str = DEFAULT_ADDRESS) -> DataFrame:
    """The log report for one address, counting unreadable statuses as unsuccessful."""
    return logs.request_report_validated(access_lines(spark, tables_dir), ip)


def requests_by_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and successes of every address."""
    return logs.requests_by_ip(access_lines(spark, tables_dir))


def successes_by_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successes of every address that has one."""
    return logs.successes_by_ip(access_lines(spark, tables_dir))


def requests_from_ip(spark: SparkSession, tables_dir: str, ip: str = DEFAULT_ADDRESS) -> DataFrame:
    """Every line of one address with its parsed status."""
    return logs.requests_from_ip(access_lines(spark, tables_dir), ip)


# ---------------------------------------------------------------- recorded runs


def sales_runs_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City totals of every successful recorded sales report run, tagged with run_id."""
    return runs.sales_runs_report(job_run_rows(spark, tables_dir), sales_lines(spark, tables_dir))


def logs_runs_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows of every successful recorded log-analyser run, tagged with run_id."""
    return runs.logs_runs_report(job_run_rows(spark, tables_dir), access_lines(spark, tables_dir))


# ---------------------------------------------------------------- single operators


def city_prices_of_typed_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(city, price) of every fully readable sales line."""
    return city_prices(sales.typed_sales(load_sales_table(spark, tables_dir)))


def sum_by_city_of_typed_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City totals over the fully readable sales lines (date included)."""
    return sum_by_city(city_prices(sales.typed_sales(load_sales_table(spark, tables_dir))))


def sale_records_of_year(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Point-of-sale rows dated in one year, nulls in other columns kept."""
    return sales_in_year(sale_record_rows(spark, tables_dir), year)


def typed_requests_from(spark: SparkSession, tables_dir: str, ip: str = DEFAULT_ADDRESS) -> DataFrame:
    """(ip, status) of one address's lines."""
    return requests_from(typed_requests(spark, tables_dir), ip)


def typed_successful_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(ip, status) of the lines with status 200; each status is parsed once, then tested."""
    return successful_requests(computed_once(typed_requests(spark, tables_dir)))


def total_access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """('total-request', number of visible access-log lines)."""
    return total_requests(access_lines(spark, tables_dir))


def requests_per_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(ip, requests) over the lines that have an address."""
    return count_by_ip(typed_requests(spark, tables_dir))


def numbered_city_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validated city report with each row's 1-based position in key order."""
    return with_positions(order_report(sales.sales_by_city_validated(sales_lines(spark, tables_dir))))


def stacked_request_report(spark: SparkSession, tables_dir: str, ip: str = DEFAULT_ADDRESS) -> DataFrame:
    """The lenient log report built as a union of the all-lines count and one address's successes."""
    lines = access_lines(spark, tables_dir)
    hits = count_by_ip(successful_requests(requests_from(typed_requests(spark, tables_dir), ip)))
    return order_report(stack_metrics(total_requests(lines), hits))


# ---------------------------------------------------------------- run outcomes and quarantined lines


def sales_run_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recorded sales report run with whether it succeeded and, if not, why."""
    return runs.sales_run_outcomes(job_run_rows(spark, tables_dir), sales_lines(spark, tables_dir))


def log_run_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recorded log-analyser run with whether it succeeded and, if not, why."""
    return runs.log_run_outcomes(job_run_rows(spark, tables_dir), access_lines(spark, tables_dir))


def sales_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unreadable sales line with the first check it fails."""
    return sales.sales_quarantine(sales_lines(spark, tables_dir))


def sales_by_city_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales lines the validated city report skips (the date is not read)."""
    return sales.sales_quarantine(sales_lines(spark, tables_dir), dates_read=False)


def sales_by_city_for_year_quarantine(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The sales lines the validated year report skips: unreadable dates and bad lines of that year."""
    return sales.sales_quarantine(sales_lines(spark, tables_dir), year=year)


def access_log_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access-log lines without an address or a readable status."""
    return logs.access_log_quarantine(access_lines(spark, tables_dir))


def request_quarantine(spark: SparkSession, tables_dir: str, ip: str = DEFAULT_ADDRESS) -> DataFrame:
    """The lines of one address whose status cannot be read."""
    return logs.request_quarantine(access_lines(spark, tables_dir), ip)


# ---------------------------------------------------------------- traffic and products


def client_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each address's requests grouped into visits with no pause above half an hour."""
    return traffic.client_sessions(access_lines(spark, tables_dir))


def traffic_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, clients, successes and server errors of every hour."""
    return traffic.traffic_by_hour(access_lines(spark, tables_dir))


def failures_by_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every url that answered with an error, with how often, to how many clients and when last."""
    return traffic.failures_by_url(access_lines(spark, tables_dir))


def top_products_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products that bring in most in each city."""
    return products.top_products_by_city(sales_lines(spark, tables_dir))


def reconcile_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filed against exported sales of each city and year."""
    return products.reconcile_sales(sales_lines(spark, tables_dir), sale_record_rows(spark, tables_dir))


def deduplicate_sale_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The point-of-sale export with repeated exports removed."""
    return products.deduplicate_sale_records(sale_record_rows(spark, tables_dir))


def price_quantiles_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median, quartiles and outer prices of every city."""
    return products.price_quantiles_by_city(sales_lines(spark, tables_dir))


def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported sales by city, product and month with all subtotals."""
    return products.sales_cube(sale_record_rows(spark, tables_dir))


def match_sales_to_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale of the delivered files and of the tills' exports, matched one to one."""
    filed = sales.typed_sales(sales.load_sales_table(load_sales_files(spark, tables_dir)))
    return matching.match_sales(filed, spark.read.parquet(table_location(tables_dir, "sale_exports")))


def peak_open_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most visits open at one moment of each hour."""
    return traffic.peak_open_visits(client_sessions(spark, tables_dir))


def unusual_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hours with far more or fewer requests than at that time on the 28 days before."""
    return traffic.unusual_hours(traffic_by_hour(spark, tables_dir))


def active_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct clients of the last day, week and month for every day, counted from summaries stored once."""
    summaries = f"{new_folder(spark, 'client-summaries')}/days"
    write_table(traffic.client_summaries(access_lines(spark, tables_dir)), summaries)
    return traffic.active_clients(spark.read.parquet(summaries))


def heavy_networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The networks, of any size, that send at least a hundredth of all requests by themselves."""
    return networks.heavy_networks(access_lines(spark, tables_dir))
