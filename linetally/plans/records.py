"""City reports over the typed point-of-sale export (sale_records).

The export is already typed, so these reports are a pruned parquet scan with
pushed filters (non-null city and price, and the year's date range) followed
by a partially aggregated sum. Rows exported twice count twice: the export
has no key that would tell a repeat from a second identical sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.functions.parsing import DEFAULT_YEAR
from linetally.operators.reports import order_report
from linetally.operators.sales import city_prices, sales_in_year, sum_by_city


def _complete(records: DataFrame) -> DataFrame:
    """Rows that have both a city and a price; city is kept exactly as typed."""
    return records.where(F.col("city").isNotNull() & F.col("price").isNotNull())


def sales_by_city_records(records: DataFrame) -> DataFrame:
    """Total price per city as stored, ascending by city; NaN prices make the total NaN."""
    return order_report(sum_by_city(city_prices(_complete(records))))


def sales_by_city_for_year_records(records: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Total price per city over the sales dated in `year`, however late they were exported."""
    return order_report(sum_by_city(city_prices(sales_in_year(_complete(records), year))))


def sales_by_city_and_year_records(records: DataFrame) -> DataFrame:
    """Total price per (city, sale year) over rows with a date, a city and a price."""
    dated = _complete(records).where(F.col("sale_date").isNotNull())
    return (
        dated.groupBy("city", F.year("sale_date").alias("sale_year"))
        .agg(F.sum("price").alias("total_sales"))
        .orderBy("city", "sale_year")
    )
