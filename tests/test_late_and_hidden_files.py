"""Input that is easily lost: late files, hidden files, and files cut differently between two passes."""

from __future__ import annotations

import os
import time

import pytest

from linetally.functions.parsing import java_double, sale_date, strict_int
from linetally.operators.sales import sum_by_city
from linetally.plans import logs, sales
from linetally.sources.lines import SPLIT_LAYOUT, read_lines
from linetally.streaming import jobs, sources
from tests.compare import assert_same_rows
from tests.lines import make_files


def write_lines(folder, name, lines, days_old=0):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as file:
        file.writelines(f"{line}\n" for line in lines)
    os.utime(path, (time.time() - 86_400 * days_old,) * 2)


def test_lines_keep_their_numbers_when_cores_change(spark, scratch):
    for name in "abc":
        write_lines(scratch, f"{name}.txt", [f"{name} {number}" for number in range(1, 120_001)])
    before = spark.conf.get(SPLIT_LAYOUT, None)
    spark.conf.set("spark.sql.files.openCostInBytes", "1024")
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", "2")
    try:
        lines = read_lines(spark, scratch)
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", "5")
        assert lines.where("substring_index(line, ' ', -1) = line_no").count() == 360_000
        spark.conf.set(SPLIT_LAYOUT, "31")
        with pytest.raises(Exception, match="file splits changed"):
            lines.selectExpr("sum(line_no)").collect()
    finally:
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
        spark.conf.unset("spark.sql.files.openCostInBytes")
        spark.conf.set(SPLIT_LAYOUT, before) if before else spark.conf.unset(SPLIT_LAYOUT)


def test_streams_count_late_files_and_keep_years_and_addresses_apart(spark, scratch):
    sold, logged = os.path.join(scratch, "sales"), os.path.join(scratch, "logs")
    log = ['1.1.1.1 -- [x y] "GET / H" 200 1', '::1 -- [x y] "GET / H" 200 1']

    def run():
        for year in (2022, 2023):
            jobs.await_all(jobs.sales_by_city_for_year_stream(
                sources.text_file_stream(spark, sold), year, f"{scratch}/{year}", f"{scratch}/state", f"{scratch}/bad{year}"))
        for number, ip in enumerate(("1.1.1.1", "::1")):
            jobs.await_all(jobs.request_report_stream(
                sources.text_file_stream(spark, logged), ip, f"{scratch}/ip{number}", f"{scratch}/state"))

    write_lines(sold, "new.txt", ["01-01-2022 A x 1", "01-01-2023 A x 2"])
    write_lines(logged, "new.log", log)
    run()
    write_lines(sold, "late.txt", ["01-01-2022 A x 10", "01-01-2023 B x 20"], days_old=30)
    write_lines(logged, "late.log", log, days_old=30)
    write_lines(sold, "_tmp=1.txt", ["01-01-2022 A x 1000"])
    run()
    lines = read_lines(spark, sold, line_numbers=False)
    for year in (2022, 2023):
        assert_same_rows(jobs.current_city_totals(spark, f"{scratch}/{year}").collect(),
                         sales.sales_by_city_for_year(lines, year).collect())
    for number, ip in enumerate(("1.1.1.1", "::1")):
        assert_same_rows(jobs.current_request_report(spark, f"{scratch}/ip{number}").collect(),
                         logs.request_report(read_lines(spark, logged, line_numbers=False), ip).collect())


@pytest.mark.parametrize("generated", ["true", "false"])
def test_strict_reports_do_not_read_hidden_files(spark, generated):
    from linetally.sources.lines import visible_lines

    lines = visible_lines(make_files(spark, {"d/a.txt": ["01-01-2022 A x 1"], "d/_b.txt": ["bad"]}))
    spark.conf.set("spark.sql.codegen.wholeStage", generated)
    try:
        assert [tuple(row) for row in sales.sales_by_city_for_year(lines).collect()] == [("A", 1.0)]
        assert [tuple(row) for row in sales.sales_by_city(lines).collect()] == [("A", 1.0)]
    finally:
        spark.conf.unset("spark.sql.codegen.wholeStage")


def test_values_followed_by_a_line_end_are_unreadable(spark):
    frame = spark.createDataFrame([("200\r", "01-01-2022\n", "1.5\x85")], "status string, day string, price string")
    assert tuple(frame.select(strict_int("status"), sale_date("day"), java_double("price")).first()) == (None, None, None)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_exact_sums_refuse_prices_they_cannot_hold(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        def total(*prices):
            return sum_by_city(spark.createDataFrame([("A", price) for price in prices], "city string, price double"),
                               scale=2).first()["total_sales"]

        assert total(1e17, 2.0) == 1e17 + 2 and total(None, 1.0) == 1.0
        with pytest.raises(Exception, match="exact decimal"):
            total(float("nan"), 1.0)
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
