"""Sales reports over raw sales lines of the form `dd-MM-yyyy city product price`.

Lines are split at every single space, empty tokens kept: token 0 is the
date, 1 the city, 2 the product and 3 the price; later tokens are ignored.
Two families of jobs share these rules:

* strict jobs (`sales_by_city`, `sales_by_city_for_year`) fail as a whole on an
  unreadable value, but only on values they actually read: the city report
  never reads dates, the year report reads every date and the other fields of
  that year's lines only;
* validated jobs skip unreadable lines and report them in a quarantine table
  with the reason, so one bad file does not stop the report.

All of them are one scan, a projection of built-in expressions, a partial
aggregation before the shuffle and a final aggregation, so a hot city costs
one row per task in the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.functions.parsing import (
    DEFAULT_YEAR,
    computed_once,
    has_sale_fields,
    in_year,
    java_double,
    sale_date,
    sales_tokens,
    token,
)
from linetally.operators.reports import order_report
from linetally.operators.sales import check_year, city_prices, sales_in_year, sum_by_city
from linetally.session import saved

# Quarantine reasons, in the order the checks apply.
TOO_FEW_TOKENS = "too_few_tokens"
BAD_DATE = "bad_date"
BAD_PRICE = "bad_price"

SALES_COLUMNS = ("path", "line_no", "sale_date", "city", "product", "price")


def _where(message: str) -> Column:
    """Error text naming the line: '<message> at <path>:<line_no>: <line>' (no number when unknown)."""
    place = F.concat_ws(":", F.col("path"), F.col("line_no").cast("string"))
    return F.concat_ws("", F.lit(message + " at "), place, F.lit(": "), F.col("line"))


def _fail_unless(condition: Column, value: Column, message: str) -> Column:
    return F.when(condition, value).otherwise(F.raise_error(_where(message)))


def sales_table(lines: DataFrame) -> DataFrame:
    """Raw sales lines as typed (sale_date, city, product, price), strictly.

    Each column fails the job when it is read on a line where it cannot be
    read, and only then: Spark prunes the columns a job does not use and
    evaluates a column after the filters below it, so a report that never
    reads the date never fails on a bad date. Filters above cannot pass the
    `computed_once` step, so lines that were filtered out before are never read.
    Nothing may be cached between this and the filters, which would read every column.
    """
    tokens = F.col("_tokens")
    size = F.size(tokens)
    parsed = computed_once(lines.select("path", "line_no", "line", sales_tokens("line").alias("_tokens")))
    date = sale_date(token(tokens, 0))
    price = java_double(token(tokens, 3))
    return parsed.select(
        _fail_unless(date.isNotNull(), date, "unreadable sale date").alias("sale_date"),
        _fail_unless(size >= 2, token(tokens, 1), "unreadable sales line, no city").alias("city"),
        _fail_unless(size >= 3, token(tokens, 2), "unreadable sales line, no product").alias("product"),
        _fail_unless(has_sale_fields(tokens) & price.isNotNull(), price, "unreadable price").alias("price"),
    )


def sales_fields(lines: DataFrame) -> DataFrame:
    """Every line with its fields read leniently; never fails.

    Columns: path, line_no, line, has_fields (at least four tokens),
    sale_date, city, product and price, each null when it cannot be read.
    """
    tokens = F.col("_tokens")
    return lines.select("path", "line_no", "line", sales_tokens("line").alias("_tokens")).select(
        "path",
        "line_no",
        "line",
        has_sale_fields(tokens).alias("has_fields"),
        sale_date(token(tokens, 0)).alias("sale_date"),
        token(tokens, 1).alias("city"),
        token(tokens, 2).alias("product"),
        java_double(token(tokens, 3)).alias("price"),
    )


def _priced() -> Column:
    """At least four tokens and a readable price."""
    return F.col("has_fields") & F.col("price").isNotNull()


def _first_failure() -> Column:
    """The first failing check of a line, in the order tokens, date, price; null when all pass."""
    return (
        F.when(~F.col("has_fields"), F.lit(TOO_FEW_TOKENS))
        .when(F.col("sale_date").isNull(), F.lit(BAD_DATE))
        .when(F.col("price").isNull(), F.lit(BAD_PRICE))
    )


# ---------------------------------------------------------------- strict reports


def sales_by_city(lines: DataFrame, scale: int | None = None) -> DataFrame:
    """Total sales per city over all lines, ascending by city; any unreadable line fails the job.

    A line fails when it has fewer than four tokens or its price is not a
    Java double. The date and product are never read.
    """
    return order_report(sum_by_city(city_prices(sales_table(lines)), scale))


def sales_by_city_for_year(lines: DataFrame, year: int = DEFAULT_YEAR, scale: int | None = None) -> DataFrame:
    """Total sales per city for one year, ascending by city.

    Every line's date is read, so an unreadable date anywhere fails the job;
    lines of other years are not read further, while a line of that year
    without a readable price fails it.
    """
    return order_report(sum_by_city(city_prices(sales_in_year(sales_table(lines), year)), scale))


# ---------------------------------------------------------------- lenient loads and reports


def load_sales_table(lines: DataFrame) -> DataFrame:
    """One row per line with its typed fields and the reason it is unreadable.

    reason is the first failing check ('too_few_tokens', 'bad_date',
    'bad_price') or null. Failing lines keep their path and line number but
    have null fields.
    """
    fields = sales_fields(lines).withColumn("reason", _first_failure())
    ok = F.col("reason").isNull()
    return fields.select(
        "path",
        "line_no",
        *[F.when(ok, F.col(c)).alias(c) for c in ("sale_date", "city", "product", "price")],
        "reason",
    )


def load_sales_rows(lines: DataFrame) -> DataFrame:
    """`load_sales_table` plus `line` (the text of unreadable lines only) and a `quarantined` flag.

    Written with partitionBy("quarantined"), one pass gives both the typed
    table and the quarantine table.
    """
    fields = sales_fields(lines).withColumn("reason", _first_failure())
    ok = F.col("reason").isNull()
    return fields.select(
        "path",
        "line_no",
        *[F.when(ok, F.col(c)).alias(c) for c in ("sale_date", "city", "product", "price")],
        "reason",
        F.when(~ok, F.col("line")).alias("line"),
        (~ok).alias("quarantined"),
    )


def typed_sales(loaded: DataFrame) -> DataFrame:
    """The passing rows of `load_sales_table`, without the reason."""
    return computed_once(loaded).where(F.col("reason").isNull()).select(*SALES_COLUMNS)


def _skip_reason(year: int | None, dates_read: bool) -> Column:
    """Why a lenient report skips a line (null when it does not); see `sales_quarantine`."""
    if not dates_read:
        return F.when(~F.col("has_fields"), F.lit(TOO_FEW_TOKENS)).when(F.col("price").isNull(), F.lit(BAD_PRICE))
    if year is None:
        return _first_failure()
    in_scope = F.col("sale_date").isNull() | in_year("sale_date", check_year(year))
    return F.when(in_scope, _first_failure())


def sales_quarantine(lines: DataFrame, year: int | None = None, dates_read: bool = True) -> DataFrame:
    """The lines a lenient report skips, as (path, line_no, line, reason).

    * `dates_read=False`: the city report, which skips lines with fewer than
      four tokens or an unreadable price and never reads the date;
    * `year=None`: every line that fails a check (the all-years report);
    * `year=y`: lines with an unreadable date, and lines dated in y that fail
      a later check. Readable lines of other years are out of scope, not bad.
    """
    fields = sales_fields(lines)
    reason = _skip_reason(year, dates_read)
    reasons = computed_once(fields.select("path", "line_no", "line", reason.alias("reason")))
    return reasons.where(F.col("reason").isNotNull())


def _report_with_quarantine(
    lines: DataFrame, counted: Column, reason: Column, keys: dict[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """A lenient report and the lines it skips, from one scan and one parse of `lines`.

    One group-by serves both: a counted line is grouped by the report key, a
    skipped line by its own identity (path, line_no, text, reason), and lines
    that are neither are dropped first. Counted lines are summed per task
    before the shuffle, so only the skipped lines cross it one by one. The
    small result is saved with checkpoint() and split into the two outputs.
    """
    skipped = reason.isNotNull()
    staged = computed_once(
        sales_fields(lines).select(
            *[F.when(counted, expr).alias(name) for name, expr in keys.items()],
            F.when(counted, F.col("price")).alias("price"),
            counted.alias("_counted"),
            *[F.when(skipped, F.col(c)).alias(c) for c in ("path", "line_no", "line")],
            reason.alias("reason"),
        )
    ).where(F.col("_counted") | F.col("reason").isNotNull())
    grouped = saved(
        staged.groupBy(*keys, "path", "line_no", "line", "reason").agg(
            F.sum("price").alias("total_sales"), F.count_if("_counted").alias("_counted")
        )
    )
    report = grouped.where(F.col("_counted") > 0).select(*keys, "total_sales").orderBy(*keys)
    quarantine = grouped.where(F.col("reason").isNotNull()).select("path", "line_no", "line", "reason")
    return report, quarantine


def sales_by_city_validated_with_quarantine(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """`sales_by_city_validated` and the lines it skips, from a single pass over `lines`."""
    return _report_with_quarantine(lines, _priced(), _skip_reason(None, False), {"city": F.col("city")})


def sales_by_city_for_year_validated_with_quarantine(
    lines: DataFrame, year: int = DEFAULT_YEAR
) -> tuple[DataFrame, DataFrame]:
    """`sales_by_city_for_year_validated` and the lines it skips, from a single pass over `lines`."""
    counted = in_year("sale_date", check_year(year)) & _priced()
    return _report_with_quarantine(lines, counted, _skip_reason(year, True), {"city": F.col("city")})


def sales_by_city_and_year_with_quarantine(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """`sales_by_city_and_year` and the lines it skips, from a single pass over `lines`."""
    counted = F.col("sale_date").isNotNull() & _priced()
    keys = {"city": F.col("city"), "sale_year": F.year("sale_date")}
    return _report_with_quarantine(lines, counted, _skip_reason(None, True), keys)


def sales_by_city_validated(lines: DataFrame) -> DataFrame:
    """Total sales per city over the lines with four tokens and a readable price; never fails."""
    fields = computed_once(sales_fields(lines).select("city", "has_fields", "price"))
    return order_report(sum_by_city(city_prices(fields.where(_priced()))))


def sales_by_city_for_year_validated(lines: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Total sales per city over the readable lines dated in `year`; never fails."""
    fields = computed_once(sales_fields(lines).select("sale_date", "city", "has_fields", "price"))
    counted = fields.where(in_year("sale_date", check_year(year)) & _priced())
    return order_report(sum_by_city(city_prices(counted)))


def sales_by_city_and_year(lines: DataFrame) -> DataFrame:
    """Total sales per (city, sale year) over the fully readable lines, in one pass.

    The rows of one year equal the validated year report for that year.
    """
    fields = computed_once(sales_fields(lines).select("sale_date", "city", "has_fields", "price"))
    counted = fields.where(F.col("sale_date").isNotNull() & _priced())
    return (
        counted.groupBy("city", F.year("sale_date").alias("sale_year"))
        .agg(F.sum("price").alias("total_sales"))
        .orderBy("city", "sale_year")
    )


def sales_of_year(lines: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """The fully readable sales dated in `year`, one row per line, wherever the line was filed."""
    fields = computed_once(sales_fields(lines).select(*SALES_COLUMNS, "has_fields"))
    kept = fields.where(in_year("sale_date", check_year(year)) & _priced())
    return kept.select(*SALES_COLUMNS)
