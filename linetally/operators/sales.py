"""Table operators over typed sales: (sale_date, city, product, price)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.functions.parsing import DEFAULT_YEAR, in_year


def check_year(year: int) -> int:
    """Validates a report year on the driver, before any data is read."""
    if isinstance(year, bool) or not isinstance(year, int):
        raise TypeError(f"year must be an int, got {year!r}")
    if not 1 <= year <= 9999:
        raise ValueError(f"year must lie in 1..9999, got {year}")
    return year


def city_prices(sales: DataFrame) -> DataFrame:
    """Each sale's city and price, duplicates kept."""
    return sales.select("city", "price")


def sales_in_year(sales: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """The sales dated in one calendar year.

    Written as a date range rather than year(sale_date) == year so that a
    parquet scan receives both bounds as pushed filters.
    """
    return sales.where(in_year("sale_date", check_year(year)))


def sum_by_city(prices: DataFrame, scale: int | None = None) -> DataFrame:
    """Total price per city as (city, total_sales).

    By default prices are summed as doubles: NaN in a city makes its total NaN,
    and the last digits may depend on how rows are partitioned. With `scale=n`
    each price is rounded to n decimals and summed exactly as a decimal, which
    makes totals reproducible. A price that no decimal of 28 digits holds, such as
    NaN or infinity, then fails the job.
    """
    price = F.col("price")
    if scale is None:
        total = F.sum(price)
    else:
        if not 0 <= scale <= 18:
            raise ValueError(f"scale must lie in 0..18, got {scale}")
        exact = price.try_cast(f"decimal(28,{scale})")
        refused = F.raise_error(F.concat(F.lit("price without an exact decimal: "), price.cast("string")))
        total = F.sum(F.when(price.isNull() | exact.isNotNull(), exact).otherwise(refused)).cast("double")
    return prices.groupBy("city").agg(total.alias("total_sales"))
