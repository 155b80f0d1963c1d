"""Sales reports on small hand-made sales files, including lines that must fail or be skipped."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linetally.plans import sales
from tests.compare import assert_same_rows
from tests.lines import make_files, make_lines

# Invented sales lines for the tests: 'dd-MM-yyyy city product price'.
SALES_SMALL = [
    "05-01-2022 Rabat laptop 1200.50",
    "17-03-2022 Tanger phone 300.25",
    "31-12-2022 Rabat mouse 19.75",
    "01-01-2023 Rabat screen 250",
    "14-07-2023 Fès desk 1e2",
    "09-09-2022 Tanger refund -50.25",
    "29-02-2024 rabat cable 5.5",
    "31-12-2021 Agadir sample 0",
]


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_city_report_in_byte_order(spark):
    got = rows(sales.sales_by_city(make_lines(spark, SALES_SMALL)))
    assert got == [("Agadir", 0.0), ("Fès", 100.0), ("Rabat", 1470.25), ("Tanger", 250.0), ("rabat", 5.5)]


@pytest.mark.parametrize(
    "year, expected",
    [
        (2022, [("Rabat", 1220.25), ("Tanger", 250.0)]),
        (2023, [("Fès", 100.0), ("Rabat", 250.0)]),
        (1999, []),
    ],
)
def test_year_report(spark, year, expected):
    assert rows(sales.sales_by_city_for_year(make_lines(spark, SALES_SMALL), year)) == expected


def test_empty_input_gives_empty_reports(spark):
    empty = make_lines(spark, [])
    assert rows(sales.sales_by_city(empty)) == []
    assert rows(sales.sales_by_city_for_year(empty, 2022)) == []
    assert rows(sales.sales_by_city_validated(empty)) == []


ERROR = "error"

# Invented one-line files that test each reading rule: (line, city report, year-2022 report).
ONE_LINE_CASES = [
    ("01-01-2022 Rabat tv", ERROR, ERROR),  # three tokens
    ("01-01-2021 Rabat tv oops", ERROR, []),  # bad price in another year is never read by the year job
    ("2022-01-01 Rabat tv 10", [("Rabat", 10.0)], ERROR),  # ISO date: the city job never reads it
    ("", ERROR, ERROR),  # blank line
    ("date city product price", ERROR, ERROR),  # header line
    ("31-02-2022 Rabat tv 10", [("Rabat", 10.0)], [("Rabat", 10.0)]),  # clamped to 28 February
    ("32-01-2022 Rabat tv 10", [("Rabat", 10.0)], ERROR),  # day 32
    ("1-1-2022 Rabat tv 10", [("Rabat", 10.0)], ERROR),  # unpadded
    ("01-01-0000 Rabat tv 10", [("Rabat", 10.0)], ERROR),  # year 0000
    ("01-01-2022 El Jadida tv 10", ERROR, ERROR),  # two-word city shifts 'tv' into the price
    ("01-01-2022 Rabat phone 14 900", [("Rabat", 14.0)], [("Rabat", 14.0)]),  # two-word product
    ("01-01-2022  tv 10", [("", 10.0)], [("", 10.0)]),  # doubled space: empty city
    ("01-01-2022 Rabat tv 1,5", ERROR, ERROR),  # decimal comma
    ("01-01-2022 Rabat tv 12.5d", [("Rabat", 12.5)], [("Rabat", 12.5)]),  # Java suffix
    ("01-01-2022 Rabat tv 12.5 ", [("Rabat", 12.5)], [("Rabat", 12.5)]),  # trailing space
    ("01-01-2022 Rabat tv -3", [("Rabat", -3.0)], [("Rabat", -3.0)]),  # refund
    ("01-01-2022 Rabat tv 1.2345e2", [("Rabat", 123.45)], [("Rabat", 123.45)]),
    ("01-01-2022 Rabat tv inf", ERROR, ERROR),  # Spark would read it, Java does not
    ("01-01-2022 Rabat tv 0x1p3", ERROR, ERROR),  # hexadecimal is not a price here
]


@pytest.mark.parametrize("line, city_report, year_report", ONE_LINE_CASES, ids=[c[0] or "blank" for c in ONE_LINE_CASES])
def test_one_line_files(spark, line, city_report, year_report):
    lines = make_lines(spark, [line])
    for build, expected in ((sales.sales_by_city, city_report), (lambda x: sales.sales_by_city_for_year(x, 2022), year_report)):
        if expected == ERROR:
            with pytest.raises(Exception, match="unreadable"):
                build(lines).collect()
        else:
            assert_same_rows(build(lines).collect(), expected)


def test_nan_price_makes_the_city_total_nan(spark):
    got = rows(sales.sales_by_city(make_lines(spark, ["01-01-2022 A x NaN", "01-01-2022 A x 1", "01-01-2022 B x 2"])))
    assert got[0][0] == "A" and got[0][1] != got[0][1]
    assert got[1] == ("B", 2.0)


def test_repeated_lines_count_each_time(spark):
    lines = make_lines(spark, ["01-01-2022 A x 1.5", "01-01-2022 A x 1.5"])
    assert rows(sales.sales_by_city(lines)) == [("A", 3.0)]


def test_cities_are_exact_text(spark):
    composed, decomposed = "F\u00e8s", "Fe\u0300s"
    lines = make_lines(spark, [f"01-01-2022 {composed} x 1", f"01-01-2022 {decomposed} x 2", "01-01-2022 f\u00e8s x 4"])
    assert len(rows(sales.sales_by_city(lines))) == 3


# Invented sales lines, readable and not.
MIXED = [
    "date city product price",  # header: four tokens, bad date and bad price
    "01-01-2022 A x 1",
    "",
    "31-04-2022 A x 2",  # 30 April
    "15-06-2023 B x 3",
    "15-06-2022 C x 1,5",
    "99-99-2022 D x 4",
    "15-06-2022 E",
    "15-06-2022 A x 4",
    "15-06-2022 A x 4",
]


def test_validated_reports_skip_unreadable_lines(spark):
    lines = make_lines(spark, MIXED)
    assert rows(sales.sales_by_city_validated(lines)) == [("A", 11.0), ("B", 3.0), ("D", 4.0)]
    assert rows(sales.sales_by_city_for_year_validated(lines, 2022)) == [("A", 11.0)]
    assert rows(sales.sales_by_city_and_year(lines)) == [("A", 2022, 11.0), ("B", 2023, 3.0)]


def test_quarantine_reasons(spark):
    lines = make_lines(spark, MIXED)
    by_line = {r.line_no: r.reason for r in sales.sales_quarantine(lines).collect()}
    assert by_line == {1: "bad_date", 3: "too_few_tokens", 6: "bad_price", 7: "bad_date", 8: "too_few_tokens"}
    city_only = {r.line_no: r.reason for r in sales.sales_quarantine(lines, dates_read=False).collect()}
    assert city_only == {1: "bad_price", 3: "too_few_tokens", 6: "bad_price", 8: "too_few_tokens"}
    year_scope = {r.line_no: r.reason for r in sales.sales_quarantine(lines, year=2023).collect()}
    assert year_scope == {1: "bad_date", 3: "too_few_tokens", 7: "bad_date"}


def test_load_sales_table(spark):
    loaded = sales.load_sales_table(make_lines(spark, MIXED)).orderBy("line_no").collect()
    assert [r.reason for r in loaded] == [
        "bad_date", None, "too_few_tokens", None, None, "bad_price", "bad_date", "too_few_tokens", None, None,
    ]
    april = loaded[3]
    assert (str(april.sale_date), april.city, april.product, april.price) == ("2022-04-30", "A", "x", 2.0)
    assert all(r.city is None and r.price is None for r in loaded if r.reason)


def test_sales_of_year_keeps_late_filed_lines(spark):
    lines = make_files(spark, {"s/2022.txt": ["01-02-2022 A x 1"], "s/2023.txt": ["30-12-2022 B x 2", "02-01-2023 C x 3"]})
    got = sales.sales_of_year(lines, 2022).orderBy("path").collect()
    assert [(r.path, r.line_no, r.city, r.price) for r in got] == [("s/2022.txt", 1, "A", 1.0), ("s/2023.txt", 1, "B", 2.0)]


def test_year_rows_equal_the_validated_year_report(spark, data_root):
    from linetally import warehouse

    tables = f"{data_root}/sf0.01"
    by_year = warehouse.sales_by_city_and_year(spark, tables)
    for year in (2019, 2022, 2024):
        one = by_year.where(F.col("sale_year") == year).select("city", "total_sales")
        assert_same_rows(one.collect(), warehouse.sales_by_city_for_year_validated(spark, tables, year).collect())


def test_exact_decimal_sums_do_not_depend_on_partitioning(spark):
    texts = [f"01-01-2022 C{i % 7} x {i % 1000}.{i % 97:02d}" for i in range(5000)]
    lines = make_lines(spark, texts)
    one = rows(sales.sales_by_city(lines.repartition(1), scale=2))
    many = rows(sales.sales_by_city(lines.repartition(13), scale=2))
    assert one == many


def test_year_must_be_an_int(spark):
    with pytest.raises(TypeError):
        sales.sales_by_city_for_year(make_lines(spark, SALES_SMALL), "2022")
    with pytest.raises(ValueError):
        sales.sales_by_city_for_year(make_lines(spark, SALES_SMALL), 0)


def test_strict_columns_fail_only_when_read(spark):
    lines = make_lines(spark, ["99-99-2022 Rabat tv 1,5"])
    table = sales.sales_table(lines)
    assert rows(table.select("city", "product")) == [("Rabat", "tv")]
    with pytest.raises(Exception, match="unreadable price"):
        table.select("price").collect()
    with pytest.raises(Exception, match="unreadable sale date"):
        table.select("sale_date").collect()


def test_year_reports_add_up_to_the_city_report_on_clean_lines(spark):
    texts = [f"{1 + i % 28:02d}-{1 + i % 12:02d}-{2019 + i % 6} C{i % 5} x {i % 50}.{i % 100:02d}" for i in range(400)]
    lines = make_lines(spark, texts)
    by_year = {}
    for year in range(2019, 2025):
        for city, total in rows(sales.sales_by_city_for_year(lines, year, scale=2)):
            by_year[city] = round(by_year.get(city, 0.0) + total, 2)
    assert sorted(by_year.items()) == rows(sales.sales_by_city(lines, scale=2))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_single_pass_reports_equal_the_separate_jobs(spark, data_root, folder):
    from linetally import warehouse

    lines = warehouse.sales_lines(spark, f"{data_root}/{folder}")
    pairs = [
        (sales.sales_by_city_validated_with_quarantine(lines),
         sales.sales_by_city_validated(lines), sales.sales_quarantine(lines, dates_read=False)),
        (sales.sales_by_city_for_year_validated_with_quarantine(lines, 2022),
         sales.sales_by_city_for_year_validated(lines, 2022), sales.sales_quarantine(lines, year=2022)),
        (sales.sales_by_city_and_year_with_quarantine(lines),
         sales.sales_by_city_and_year(lines), sales.sales_quarantine(lines)),
    ]
    for (report, skipped), expected_report, expected_skipped in pairs:
        assert_same_rows(report.collect(), expected_report.collect())
        assert_same_rows(skipped.collect(), expected_skipped.collect())


def test_reading_rules_do_not_depend_on_ansi_mode(spark):
    lines = make_lines(spark, MIXED)
    with_ansi = rows(sales.sales_by_city_validated(lines))
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert rows(sales.sales_by_city_validated(lines)) == with_ansi
        with pytest.raises(Exception, match="unreadable"):
            sales.sales_by_city(lines).collect()
        with pytest.raises(Exception, match="unreadable"):
            sales.sales_by_city_for_year(lines, 2022).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_failure_names_the_unreadable_line(spark):
    lines = make_lines(spark, ["01-01-2022 A x 1", "01-01-2022 B x 1,5"], path="s/store-1/2022.txt")
    with pytest.raises(Exception, match="unreadable price at s/store-1/2022.txt:2: 01-01-2022 B x 1,5"):
        sales.sales_by_city(lines).collect()
