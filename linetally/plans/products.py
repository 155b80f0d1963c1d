"""Sales reports beyond city totals: best products, filed against exported sales, and the sales history."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.functions.parsing import computed_once
from linetally.plans.sales import sales_fields, sales_quarantine
from linetally.session import saved

TOP_PRODUCTS = 10
PERCENTS = (5, 25, 50, 75, 95)
RECORD_COLUMNS = ("receipt_id", "sale_date", "city", "product", "price", "exported_at")


def _finite(price: Column) -> Column:
    return ~F.isnan(price) & (F.abs(price) != math.inf)


def top_products_by_city(lines: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """(city, place, product, total_sales): the `k` products of each city that bring in most.

    Totals are compared in whole cents, equal ones by product name. Lines without a finite
    price do not count. Spark keeps the best `k` of each task before it moves any rows.
    """
    fields = computed_once(sales_fields(lines).select("city", "product", "has_fields", "price"))
    totals = fields.where(F.col("has_fields") & _finite(F.col("price"))).groupBy("city", "product").agg(
        F.sum("price").alias("total_sales"))
    best = Window.partitionBy("city").orderBy(F.round("total_sales", 2).desc(), "product")
    return totals.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).select(
        "city", "place", "product", "total_sales")


def top_products_quarantine(lines: DataFrame) -> DataFrame:
    """(path, line_no, line, reason) of the lines that `top_products_by_city` leaves out."""
    fields = computed_once(sales_fields(lines).select("path", "line_no", "line", "has_fields", "price"))
    reason = (F.when(~F.col("has_fields"), "too_few_tokens").when(F.col("price").isNull(), "bad_price")
              .when(~_finite(F.col("price")), "not_finite"))
    return computed_once(fields.select("path", "line_no", "line", reason.alias("reason"))).where("reason is not null")


def reconcile_sales(lines: DataFrame, records: DataFrame) -> DataFrame:
    """(city, sale_year, filed_sales, filed_total, exported_sales, exported_total) found on either side.

    Both sides go through one grouping, so nothing is joined. Unreadable filed lines are
    those of `sales_quarantine`; exported rows without date, city or price do not count.
    """
    fields = computed_once(sales_fields(lines).select("sale_date", "city", "has_fields", "price")).where("has_fields")
    both = fields.select("sale_date", "city", "price", F.lit(True).alias("filed")).union(
        records.select("sale_date", "city", "price", F.lit(False)))
    filed = F.col("filed")

    def total(side: Column) -> Column:
        return F.coalesce(F.sum(F.when(side, F.col("price"))), F.lit(0.0))

    return both.where("sale_date is not null and city is not null and price is not null").groupBy(
        "city", F.year("sale_date").alias("sale_year")).agg(
        F.count_if(filed).alias("filed_sales"), total(filed).alias("filed_total"),
        F.count_if(~filed).alias("exported_sales"), total(~filed).alias("exported_total"))


def reconciliation_quarantine(lines: DataFrame) -> DataFrame:
    """The filed lines that `reconcile_sales` cannot read, with the first check each one fails."""
    return sales_quarantine(lines)


def deduplicate_sale_records(records: DataFrame) -> DataFrame:
    """The rows of the point-of-sale export once each, with `exports`, how often each was exported.

    Rows are equal when all six columns are; null equals null and NaN equals NaN.
    """
    return records.groupBy(*RECORD_COLUMNS).agg(F.count("*").alias("exports"))


def price_quantiles_by_city(lines: DataFrame, percents: tuple[int, ...] = PERCENTS) -> DataFrame:
    """(city, sales, p5, p25, ...): for each N, the lowest price that at least N percent of a city's sales do not exceed.

    The lines that count are those of `top_products_by_city`. Prices are exact and occur in the city.
    Equal prices are counted together first. Each city's prices are then split into steps that
    grow with the price: counting the steps shows which ones hold the wanted ranks, and
    only the prices of those are ranked, each step by itself.
    """
    fields = computed_once(sales_fields(lines).select("city", "has_fields", "price"))
    price = F.col("price")
    step = F.floor(F.signum(price) * F.log2(F.abs(price) + 1) * 64).cast("int")
    counts = saved(fields.where(F.col("has_fields") & _finite(price)).groupBy("city", "price").agg(F.count("*").alias("n"))
                   .withColumn("step", step))
    by_step = Window.partitionBy("city").orderBy("step")
    steps = counts.groupBy("city", "step").agg(F.sum("n").alias("n")).select(
        "city", "step", "n", F.sum("n").over(by_step).alias("reached"), F.sum("n").over(Window.partitionBy("city")).alias("sales"))

    def wanted(reached: Column, before: Column) -> Column:
        """The percents whose rank lies beyond `before` and not beyond `reached`."""
        return F.filter(F.array(*map(F.lit, percents)), lambda percent: (
            reached * 100 >= percent * F.col("sales")) & (before * 100 < percent * F.col("sales")))

    before = F.col("reached") - F.col("n")
    steps = steps.where(F.size(wanted(F.col("reached"), before)) > 0).select("city", "step", "sales", before.alias("before"))
    rank = F.col("before") + F.sum("n").over(Window.partitionBy("city", "step").orderBy("price"))
    ranked = counts.join(saved(steps), ["city", "step"]).select("city", "sales", "price", "n", rank.alias("rank"))
    found = ranked.select("city", "sales", "price", F.explode(wanted(F.col("rank"), F.col("rank") - F.col("n"))).alias("percent"))
    return found.groupBy("city", "sales").agg(*(
        F.max(F.when(F.col("percent") == percent, F.col("price"))).alias(f"p{percent}") for percent in percents))


def sales_cube(records: DataFrame) -> DataFrame:
    """(by_city, by_product, by_month, city, product, month, sales, total_sales) with all subtotals of `records`.

    The three flags tell which of city, product and month a row keeps apart; the columns of the others
    are null. A null in the data is a value of its own. Rows without a price do not count. Sales are
    added up by all three first, so the eight totals are made from few rows.
    """
    keys = ("city", "product", "month")
    finest = records.where(F.col("price").isNotNull()).groupBy(
        "city", "product", F.trunc("sale_date", "month").alias("month")).agg(
        F.count("*").alias("sales"), F.sum("price").alias("total_sales"))
    return finest.cube(*keys).agg(*((F.grouping(key) == 0).alias(f"by_{key}") for key in keys), F.sum("sales").alias("sales"),
                                  F.sum("total_sales").alias("total_sales")).select(
        *(f"by_{key}" for key in keys), *keys, "sales", "total_sales")
