"""City reports over the typed export, against totals worked out by hand."""

from __future__ import annotations

import datetime
import math

import pytest

from linetally.plans.records import sales_by_city_for_year_records, sales_by_city_records

# Invented sales: (sale date, city, price, days until the export).
SALES = [
    ("2022-01-01", "Rabat", 10.0, 0),  # first and last day of the year
    ("2022-12-31", "Rabat", 5.0, 400),  # exported more than a year later
    ("2021-12-31", "Rabat", 100.0, 1),
    ("2023-01-01", "Rabat", 200.0, 0),
    ("2022-06-01", "Rabat", -2.5, 0),  # a refund
    ("2022-06-01", "Rabat", -2.5, 0),  # the same row again counts again
    ("2022-06-01", "rabat", 1.0, 0),  # case and spaces make other cities
    ("2022-06-01", "Rabat ", 2.0, 0),
    ("2022-06-01", "Fes", math.nan, 0),
    ("2021-06-01", "Fes", 3.0, 0),
    ("2022-06-01", None, 50.0, 0),
    ("2022-06-01", "Agadir", None, 0),
    (None, "Tanger", 7.0, 0),
]


@pytest.fixture(scope="module")
def records(spark):
    rows = []
    for number, (date, city, price, delay) in enumerate(SALES):
        day = date and datetime.date.fromisoformat(date)
        exported = datetime.datetime(2022, 6, 1) + datetime.timedelta(days=delay)
        rows.append((number, day, city, "tea", price, exported))
    return spark.createDataFrame(
        rows, "receipt_id bigint, sale_date date, city string, product string, price double, exported_at timestamp")


def totals(report) -> list[tuple[str, str]]:
    return [(row.city, str(row.total_sales)) for row in report.collect()]


def test_totals_of_all_years(records):
    assert totals(sales_by_city_records(records)) == [
        ("Fes", "nan"), ("Rabat", "310.0"), ("Rabat ", "2.0"), ("Tanger", "7.0"), ("rabat", "1.0")]


def test_totals_of_one_year(records):
    assert totals(sales_by_city_for_year_records(records, 2022)) == [
        ("Fes", "nan"), ("Rabat", "10.0"), ("Rabat ", "2.0"), ("rabat", "1.0")]
    assert totals(sales_by_city_for_year_records(records, 2021)) == [("Fes", "3.0"), ("Rabat", "100.0")]
    assert totals(sales_by_city_for_year_records(records, 2020)) == []
