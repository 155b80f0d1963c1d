"""File-to-file jobs through the command line: report folders, markers, failures and quarantines."""

from __future__ import annotations

import os

import pytest

from linetally.__main__ import main, parse_args
from linetally.sources.folders import absolute_path
from linetally.streaming.jobs import current_city_totals, current_requests_by_ip


def write_text(path: str, lines: list[str]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("\n".join(lines) + "\n")


def report_text(folder: str) -> list[str]:
    out = []
    for name in sorted(n for n in os.listdir(folder) if n.startswith("part-")):
        with open(os.path.join(folder, name), encoding="utf-8") as handle:
            out += handle.read().splitlines()
    return out


# Invented sales and log files for the tests.
SALES = {
    "s/store-1/2022.txt": ["05-01-2022 Rabat laptop 1200.50", "17-03-2022 Tanger phone 300.25"],
    "s/store-1/2023.txt": ["01-01-2023 Rabat screen 250", "29-02-2023 Rabat cable 5.5"],
    "s/store-1/_tmp.txt": ["not a sale"],
}
BAD_SALES = {"b/2022.txt": ["date city product price", "01-01-2022 Rabat tv 10"]}
LOGS = {
    "l/web1/a.log": [
        '10.0.0.1 -- [01/Mar/2024:10:00:00 +0000] "GET /a HTTP/1.1" 200 512',
        '10.0.0.10 -- [01/Mar/2024:10:00:04 +0000] "GET /a HTTP/1.1" 200 512',
        "10.0.0.3 -- truncated",
        "",
    ]
}


@pytest.fixture
def files(scratch):
    for path, lines in {**SALES, **BAD_SALES, **LOGS}.items():
        write_text(os.path.join(scratch, path), lines)
    return scratch


def test_sales_reports(spark, files):
    out = os.path.join(files, "out-city")
    assert main(["sales-by-city", os.path.join(files, "s"), out]) == 0
    assert report_text(out) == ["Rabat\t1456.0", "Tanger\t300.25"]
    assert os.path.exists(os.path.join(out, "_SUCCESS"))
    assert main(["sales-by-city", os.path.join(files, "s"), out]) == 1  # folder exists
    year = os.path.join(files, "out-2023")
    assert main(["sales-by-city-year", os.path.join(files, "s"), year, " 2023"]) == 0
    assert report_text(year) == ["Rabat\t255.5"]


def test_strict_job_fails_and_validated_job_quarantines(spark, files):
    assert main(["sales-by-city", os.path.join(files, "b"), os.path.join(files, "out-bad")]) == 1
    out, bad = os.path.join(files, "out-valid"), os.path.join(files, "quarantine")
    assert main(["sales-by-city-validated", os.path.join(files, "b"), out, "--quarantine", bad]) == 0
    assert report_text(out) == ["Rabat\t10.0"]
    skipped = spark.read.parquet(bad).collect()
    assert [(os.path.basename(r.path), r.line_no, r.reason) for r in skipped] == [("2022.txt", 1, "bad_price")]


def test_log_reports(spark, files):
    logs_dir = os.path.join(files, "l")
    out = os.path.join(files, "out-log")
    assert main(["logs-analyser", logs_dir, out, "10.0.0.1"]) == 0
    assert report_text(out) == ["10.0.0.1\t1", "total-request\t4"]
    assert main(["logs-analyser", logs_dir, os.path.join(files, "out-log3"), "10.0.0.3"]) == 1
    by_ip = os.path.join(files, "out-ip")
    assert main(["requests-by-ip", logs_dir, by_ip]) == 0
    assert report_text(by_ip) == ["10.0.0.1\t1\t1", "10.0.0.10\t1\t1", "10.0.0.3\t1\t0"]


def test_line_table_input_and_all_years_report(spark, files, data_root):
    tables = os.path.join(data_root, "sf0.001", "sales_text.parquet")
    out, bad = os.path.join(files, "by-year"), os.path.join(files, "by-year-bad")
    assert main(["sales-by-city-and-year", tables, out, "--line-table", "--quarantine", bad]) == 0
    lines = report_text(out)
    assert lines and all(len(line.split("\t")) == 3 for line in lines)
    assert lines == sorted(lines, key=lambda t: (t.split("\t")[0].encode(), int(t.split("\t")[1])))


def test_run_replay(spark, files, data_root):
    tables = os.path.join(data_root, "sf0.01")
    outcomes, reports = os.path.join(files, "outcomes"), os.path.join(files, "run-reports")
    argv = [
        "replay-log-runs", os.path.join(tables, "access_text.parquet"), reports,
        "--line-table", "--runs", os.path.join(tables, "job_runs.parquet"), "--outcomes", outcomes,
    ]
    assert main(argv) == 0
    succeeded = {r.run_id for r in spark.read.parquet(outcomes).collect() if r.succeeded}
    marked = [folder for folder, _, names in os.walk(reports) if "_SUCCESS" in names]
    assert succeeded and len(marked) == len(succeeded)


def test_run_replay_over_text_files(spark, files):
    there = os.path.join(files, "s", "store-1", "2022.txt")
    recorded = os.path.join(files, "recorded")
    spark.createDataFrame(
        [(1, "sales-by-city", os.path.join(files, "s") + "/", "/out/all", None),
         (2, "sales-by-city-year", f"file://{there}", "out/year", "2022"),
         (3, "sales-by-city", os.path.join(files, "b"), "out/bad", None)],
        "run_id bigint, job string, input_path string, output_path string, arg string",
    ).selectExpr("*", "timestamp'2025-01-01' AS submitted_at").write.parquet(recorded)
    outcomes, reports = os.path.join(files, "text-outcomes"), os.path.join(files, "text-reports")
    assert main(["replay-sales-runs", files + "/[bs]", reports, "--runs", recorded, "--outcomes", outcomes]) == 0
    assert {r.run_id: r.reason for r in spark.read.parquet(outcomes).collect()} == {1: None, 2: None, 3: "unreadable_line"}
    assert report_text(os.path.join(reports, "out", "all")) == ["Rabat\t1456.0", "Tanger\t300.25"]
    assert report_text(os.path.join(reports, "out", "year")) == ["Rabat\t1200.5", "Tanger\t300.25"]
    assert sorted(os.listdir(os.path.join(reports, "out"))) == ["all", "year"]


def test_an_existing_folder_stops_a_job_before_it_writes(spark, files):
    out, bad = os.path.join(files, "taken"), os.path.join(files, "never-written")
    os.makedirs(out)
    assert main(["sales-by-city-validated", os.path.join(files, "b"), out, "--quarantine", bad]) == 1
    assert not os.path.exists(bad)


def test_paths_in_one_form(spark):
    forms = ["a/b", "./a//b/", "/r/a/./b", "file:///r/a/b", "file:/r/a/b", "hdfs://name:8020/r/a/b/."]
    rows = spark.createDataFrame([(form,) for form in forms], "path string")
    assert {r[0] for r in rows.select(absolute_path("path", "/r")).collect()} == {"/r/a/b"}


def test_arguments_are_checked():
    with pytest.raises(SystemExit):
        parse_args(["sales-by-city-year", "in", "out"])
    with pytest.raises(SystemExit):
        parse_args(["sales-by-city-year", "in", "out", "next"])
    with pytest.raises(SystemExit):
        parse_args(["sales-by-city-validated", "in", "out"])
    assert parse_args(["sales-by-city-year", "in", "out", " 2022"]).arg == 2022


def test_load_jobs_split_typed_rows_and_quarantine_in_one_table(spark, files, data_root):
    from linetally import warehouse

    tables = os.path.join(data_root, "odd")
    out = os.path.join(files, "typed-sales")
    assert main(["load-sales", os.path.join(tables, "sales_text.parquet"), out, "--line-table"]) == 0
    good = spark.read.parquet(os.path.join(out, "quarantined=false"))
    bad = spark.read.parquet(os.path.join(out, "quarantined=true"))
    loaded = warehouse.load_sales_table(spark, tables)
    assert good.count() == loaded.where("reason is null").count()
    assert bad.where("line is null or reason is null").count() == 0
    assert bad.count() == warehouse.sales_line_quarantine(spark, tables).count()

    logs_out = os.path.join(files, "typed-logs")
    assert main(["load-access-log", os.path.join(tables, "access_text.parquet"), logs_out, "--line-table"]) == 0
    both = spark.read.parquet(logs_out)
    assert both.count() == warehouse.load_access_log_table(spark, tables).count()
    assert both.where("quarantined = 'true'").count() == warehouse.access_log_quarantine(spark, tables).count()


def test_status_position_can_be_set_on_the_command_line(spark, files):
    logs_dir = os.path.join(files, "l")
    out = os.path.join(files, "out-ip-6")
    assert main(["requests-by-ip", logs_dir, out, "--status-index", "6"]) == 0
    assert report_text(out) == ["10.0.0.1\t1\t0", "10.0.0.10\t1\t0", "10.0.0.3\t1\t0"]


def test_product_reports_with_their_quarantines(spark, files):
    records = os.path.join(files, "records")
    spark.sql("""SELECT bigint(1) receipt_id, date'2022-05-01' sale_date, 'Rabat' city, 'tv' product, double(10) price,
              timestamp_ntz'2022-05-02 00:00:00' exported_at FROM range(2)""").write.parquet(records)
    best, left_out = os.path.join(files, "best"), os.path.join(files, "left-out")
    assert main(["top-products", os.path.join(files, "b"), best, "--quarantine", left_out]) == 0
    assert report_text(best) == ["Rabat\t1\ttv\t10.0"]
    assert [row["reason"] for row in spark.read.parquet(left_out).collect()] == ["bad_price"]
    both, unread = os.path.join(files, "both"), os.path.join(files, "unread")
    arguments = ["reconcile-sales", os.path.join(files, "b"), both, "--quarantine", unread]
    with pytest.raises(SystemExit):
        main(arguments)
    assert main([*arguments, "--records", records]) == 0
    assert report_text(both) == ["Rabat\t2022\t1\t10.0\t2\t20.0"] and spark.read.parquet(unread).count() == 1
    assert main(["sales-history", records, os.path.join(files, "history")]) == 0
    assert [row["exports"] for row in spark.read.parquet(os.path.join(files, "history")).collect()] == [2]
    assert main(["sales-cube", records, os.path.join(files, "cube")]) == 0
    assert {row["total_sales"] for row in spark.read.parquet(os.path.join(files, "cube")).collect()} == {20.0}


def test_stream_jobs_read_only_what_is_new(spark, files):
    table, checkpoint = os.path.join(files, "by-ip"), os.path.join(files, "checkpoint")
    arguments = ["stream-requests-by-ip", os.path.join(files, "l"), table, "--checkpoint", checkpoint, "--compact-every", "1"]
    assert main(arguments) == 0
    write_text(os.path.join(files, "l/web2/b.log"), LOGS["l/web1/a.log"][:1])
    assert main(arguments) == 0 and main(arguments) == 0
    assert [tuple(row) for row in current_requests_by_ip(spark, table).collect()] == [("10.0.0.1", 2, 2), ("10.0.0.10", 1, 1), ("10.0.0.3", 1, 0)]
    totals, bad = os.path.join(files, "by-city"), os.path.join(files, "bad")
    assert main(["stream-sales-by-city", os.path.join(files, "b"), totals, "--checkpoint", checkpoint, "--quarantine", bad]) == 0
    assert [tuple(row) for row in current_city_totals(spark, totals).collect()] == [("Rabat", 10.0)]
    with pytest.raises(SystemExit):
        main(arguments[:3])
