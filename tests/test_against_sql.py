"""Every warehouse query agrees with its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from linetally import warehouse, warehouse_sql
from tests.compare import assert_same_rows

TABLES = ("sales_text", "access_text", "sale_records", "job_runs", "sales_files", "sale_exports")

CASES = [
    (warehouse.read_sales_lines, warehouse_sql.READ_SALES_LINES_SQL),
    (warehouse.load_sales_table, warehouse_sql.LOAD_SALES_TABLE_SQL),
    (warehouse.load_access_log_table, warehouse_sql.LOAD_ACCESS_LOG_TABLE_SQL),
    (warehouse.sales_by_city, warehouse_sql.SALES_BY_CITY_SQL),
    (warehouse.sales_by_city_for_year, warehouse_sql.SALES_BY_CITY_FOR_YEAR_SQL),
    (warehouse.sales_by_city_validated, warehouse_sql.SALES_BY_CITY_VALIDATED_SQL),
    (warehouse.sales_by_city_for_year_validated, warehouse_sql.SALES_BY_CITY_FOR_YEAR_VALIDATED_SQL),
    (warehouse.sales_by_city_and_year, warehouse_sql.SALES_BY_CITY_AND_YEAR_SQL),
    (warehouse.sales_of_year, warehouse_sql.SALES_OF_YEAR_SQL),
    (warehouse.sales_by_city_records, warehouse_sql.SALES_BY_CITY_RECORDS_SQL),
    (warehouse.sales_by_city_for_year_records, warehouse_sql.SALES_BY_CITY_FOR_YEAR_RECORDS_SQL),
    (warehouse.sales_by_city_and_year_records, warehouse_sql.SALES_BY_CITY_AND_YEAR_RECORDS_SQL),
    (warehouse.request_report, warehouse_sql.REQUEST_REPORT_SQL),
    (warehouse.request_report_validated, warehouse_sql.REQUEST_REPORT_VALIDATED_SQL),
    (warehouse.requests_by_ip, warehouse_sql.REQUESTS_BY_IP_SQL),
    (warehouse.successes_by_ip, warehouse_sql.SUCCESSES_BY_IP_SQL),
    (warehouse.requests_from_ip, warehouse_sql.REQUESTS_FROM_IP_SQL),
    (warehouse.sales_runs_report, warehouse_sql.SALES_RUNS_REPORT_SQL),
    (warehouse.logs_runs_report, warehouse_sql.LOGS_RUNS_REPORT_SQL),
    (warehouse.sales_run_outcomes, warehouse_sql.SALES_RUN_OUTCOMES_SQL),
    (warehouse.log_run_outcomes, warehouse_sql.LOG_RUN_OUTCOMES_SQL),
    (warehouse.sales_line_quarantine, warehouse_sql.SALES_LINE_QUARANTINE_SQL),
    (warehouse.sales_by_city_quarantine, warehouse_sql.SALES_BY_CITY_QUARANTINE_SQL),
    (warehouse.sales_by_city_for_year_quarantine, warehouse_sql.SALES_BY_CITY_FOR_YEAR_QUARANTINE_SQL),
    (warehouse.access_log_quarantine, warehouse_sql.ACCESS_LOG_QUARANTINE_SQL),
    (warehouse.request_quarantine, warehouse_sql.REQUEST_QUARANTINE_SQL),
    (warehouse.city_prices_of_typed_sales, warehouse_sql.CITY_PRICES_OF_TYPED_SALES_SQL),
    (warehouse.sum_by_city_of_typed_sales, warehouse_sql.SUM_BY_CITY_OF_TYPED_SALES_SQL),
    (warehouse.sale_records_of_year, warehouse_sql.SALE_RECORDS_OF_YEAR_SQL),
    (warehouse.typed_requests_from, warehouse_sql.TYPED_REQUESTS_FROM_SQL),
    (warehouse.typed_successful_requests, warehouse_sql.TYPED_SUCCESSFUL_REQUESTS_SQL),
    (warehouse.total_access_lines, warehouse_sql.TOTAL_ACCESS_LINES_SQL),
    (warehouse.requests_per_address, warehouse_sql.REQUESTS_PER_ADDRESS_SQL),
    (warehouse.numbered_city_report, warehouse_sql.NUMBERED_CITY_REPORT_SQL),
    (warehouse.stacked_request_report, warehouse_sql.STACKED_REQUEST_REPORT_SQL),
    (warehouse.load_sales_files, warehouse_sql.LOAD_SALES_FILES_SQL),
    (warehouse.price_quantiles_by_city, warehouse_sql.PRICE_QUANTILES_BY_CITY_SQL),
    (warehouse.sales_cube, warehouse_sql.SALES_CUBE_SQL),
]


def run_duckdb(tables_dir: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, data_root, folder, query, sql):
    tables_dir = os.path.join(data_root, folder)
    try:
        expected = run_duckdb(tables_dir, sql)
    except duckdb.Error:
        expected = None
    if expected is None:
        with pytest.raises(Exception, match="unreadable"):
            query(spark, tables_dir).collect()
    else:
        assert_same_rows(query(spark, tables_dir).collect(), expected)
