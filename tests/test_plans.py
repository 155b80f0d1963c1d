"""Physical plans: no Python in the row path, single scans, pushed filters and pruned columns."""

from __future__ import annotations

import re

import pytest

from linetally import warehouse

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture
def tables(data_root):
    return f"{data_root}/sf0.01"


QUERIES = [
    warehouse.sales_by_city,
    warehouse.sales_by_city_for_year,
    warehouse.sales_by_city_validated,
    warehouse.sales_by_city_and_year,
    warehouse.load_sales_table,
    warehouse.request_report,
    warehouse.requests_by_ip,
    warehouse.successes_by_ip,
    warehouse.requests_from_ip,
    warehouse.sales_by_city_records,
    warehouse.sales_runs_report,
    warehouse.logs_runs_report,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_in_the_plan(spark, tables, capsys, query):
    text = plan_text(query(spark, tables), capsys)
    assert not any(node in text for node in PYTHON_NODES)


def test_executed_report_runs_in_generated_code(spark, tables, capsys):
    report = warehouse.requests_by_ip(spark, tables)
    report.collect()
    text = plan_text(report, capsys)
    assert "isFinalPlan=true" in text and "[codegen id : " in text


def test_log_report_scans_once_and_reads_only_the_needed_columns(spark, tables, capsys):
    text = plan_text(warehouse.request_report(spark, tables), capsys)
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, flags=re.M)) == 1
    assert "ReadSchema: struct<path:string,line_no:bigint,line:string>" in text


def test_city_report_aggregates_partially_before_the_shuffle(spark, tables, capsys):
    text = plan_text(warehouse.sales_by_city_validated(spark, tables), capsys)
    assert "partial_sum" in text
    assert text.index("partial_sum") < text.index("hashpartitioning(city")


def test_year_report_on_typed_export_pushes_bounds_to_the_scan(spark, tables, capsys):
    text = plan_text(warehouse.sales_by_city_for_year_records(spark, tables), capsys)
    pushed = re.search(r"PushedFilters: \[(.*)\]", text).group(1)
    assert "GreaterThanOrEqual(sale_date,2022-01-01)" in pushed and "LessThan(sale_date,2023-01-01)" in pushed
    assert "IsNotNull(city)" in pushed and "IsNotNull(price)" in pushed
    assert "ReadSchema: struct<sale_date:date,city:string,price:double>" in text


def test_address_lines_push_a_prefix_filter(spark, tables, capsys):
    text = plan_text(warehouse.requests_from_ip(spark, tables), capsys)
    assert "StringStartsWith(line,10.0.0.1 -- )" in text


def test_run_replay_summaries_scan_the_lines_once(spark, tables, capsys):
    from linetally.plans import runs

    job_runs = warehouse.job_run_rows(spark, tables)
    inputs = job_runs.select("input_path").distinct()
    text = plan_text(runs._sales_summary(warehouse.sales_lines(spark, tables), inputs), capsys)
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, flags=re.M)) == 2  # the lines and the run table
    assert text.count("sales_text.parquet") == 1


def test_single_pass_quarantine_scans_the_lines_once(spark, tables, capsys):
    from linetally.plans import sales

    lines = warehouse.sales_lines(spark, tables)
    report, skipped = sales.sales_by_city_validated_with_quarantine(lines)
    for df in (report, skipped):
        assert "sales_text.parquet" not in plan_text(df, capsys)


def test_peaks_read_the_log_once(spark, tables, capsys):
    """All visits are counted when the hours are saved; what is left to run reads the saved hours only."""
    assert "access_text.parquet" not in plan_text(warehouse.peak_open_visits(spark, tables), capsys)


def test_visits_of_a_day_are_dealt_out_with_one_time_each(spark, tables, capsys):
    text = plan_text(warehouse.client_sessions(spark, tables), capsys)
    dealt = re.search(r"Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\(ip#\d+, day#", text).group(1)
    assert sorted(re.findall(r"(\w+)#", dealt)) == ["day", "ip", "requests", "successes", "time"]
