"""Column expressions that read the fields of raw sales and access-log lines.

Every function here returns a built-in Spark expression, so parsing stays in
the JVM, inside whole-stage code generation, with no Python in the row path.
None of them raises: an unreadable field becomes null, and the jobs decide
whether a null means "skip the line" or "fail the job".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text between a request's client address and the rest of its log line.
LOG_SEPARATOR = " -- "
# Label of the all-lines count in the log report.
TOTAL_LABEL = "total-request"
# The only status that counts as a successful request.
SUCCESS_STATUS = 200
# 0-based position of the status among the space-separated tokens of the request part.
STATUS_TOKEN = 5
# Year used by the year reports when none is given.
DEFAULT_YEAR = 2022

# A Java floating-point literal: optional sign, then NaN, Infinity, or digits with an optional
# fraction and exponent and an optional d/f suffix; control characters and spaces around it are
# ignored. Hexadecimal literals and Spark's extra spellings (inf, nan) are not prices.
_PRICE_PATTERN = (
    r"^[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)[\x00-\x20]*\z"
)
# An integer status: optional sign and ASCII digits, leading zeros allowed.
_STATUS_PATTERN = r"^[+-]?[0-9]+\z"
# A sale date, dd-MM-yyyy with a two-digit day 01-31 and a two-digit month 01-12.
_DATE_PATTERN = r"^(0[1-9]|[12][0-9]|3[01])-(0[1-9]|1[0-2])-[0-9]{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path: Column | str) -> Column:
    """The last component of a file path."""
    return F.substring_index(_col(path), "/", -1)


def is_visible_file(path: Column | str) -> Column:
    """False for files a file-based reader skips as hidden: names starting with '.' or '_'."""
    name = file_name(path)
    return ~(name.startswith(".") | name.startswith("_"))


def is_under(path: Column | str, folder: Column | str) -> Column:
    """True when `path` is `folder` itself or lies anywhere below it."""
    path, folder = _col(path), _col(folder)
    return (path == folder) | path.startswith(F.concat(folder, F.lit("/")))


def path_prefixes(path: Column | str) -> Column:
    """Every folder that contains `path`, plus the path itself, as an array.

    'a/b/c.txt' gives ['a', 'a/b', 'a/b/c.txt']: exactly the input arguments
    whose folder-or-file selection includes this path, which turns a prefix
    match into an equi-join.
    """
    parts = F.split(_col(path), "/", -1)
    return F.transform(
        F.sequence(F.lit(1), F.size(parts)),
        lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"),
    )


def java_double(token: Column | str) -> Column:
    """Reads a token as a Java double literal; null when it is not one (NaN stays NaN)."""
    token = _col(token)
    return F.when(token.rlike(_PRICE_PATTERN), token.try_cast("double"))


def strict_int(token: Column | str) -> Column:
    """Reads a token of ASCII digits with an optional sign as an int; null otherwise or on overflow."""
    token = _col(token)
    return F.when(token.rlike(_STATUS_PATTERN), token.try_cast("int"))


def sale_date(token: Column | str) -> Column:
    """Reads a dd-MM-yyyy token as a date; null when unreadable.

    The year must have four digits and not be 0000. A day past the end of its
    month means the month's last day, so 31-04-2022 is 30 April 2022.
    """
    token = _col(token)
    readable = token.rlike(_DATE_PATTERN) & (F.substring(token, 7, 4) != "0000")
    first_of_month = F.make_date(
        F.substring(token, 7, 4).try_cast("int"),
        F.substring(token, 4, 2).try_cast("int"),
        F.lit(1),
    )
    day = F.substring(token, 1, 2).try_cast("int")
    return F.when(
        readable,
        F.least(F.date_add(first_of_month, day - 1), F.last_day(first_of_month)),
    )


def year_bounds(year: int) -> tuple[Column, Column]:
    """First day of `year` and first day of the next one, as date literals.

    Filtering with a range instead of year(col) == year lets parquet scans
    push both bounds down.
    """
    return F.make_date(F.lit(year), F.lit(1), F.lit(1)), F.make_date(F.lit(year + 1), F.lit(1), F.lit(1))


def in_year(date: Column | str, year: int) -> Column:
    low, high = year_bounds(year)
    date = _col(date)
    return (date >= low) & (date < high)


# ---------------------------------------------------------------- sales lines


def sales_tokens(line: Column | str) -> Column:
    """The line split at every single space, empty tokens kept.

    The split stops after the fifth piece: only tokens 0-3 are ever read, and
    "at least four tokens" is the same test on the shortened array, so long
    trailing text is not cut into pieces for nothing.
    """
    return F.split(_col(line), " ", 5)


def token(tokens: Column, index: int) -> Column:
    """Token at a 0-based index, or null when the line is shorter."""
    return F.get(tokens, index)


def has_sale_fields(tokens: Column) -> Column:
    """True when the line has the four fields date, city, product and price."""
    return F.size(tokens) >= 4


# ---------------------------------------------------------------- access-log lines


def has_address(line: Column | str) -> Column:
    """True when the line holds the address separator."""
    return _col(line).contains(LOG_SEPARATOR)


def log_address(line: Column | str) -> Column:
    """Text before the first separator, or the whole line when there is none."""
    return F.substring_index(_col(line), LOG_SEPARATOR, 1)


def request_part(line: Column | str) -> Column:
    """Text after the first separator, up to the next separator or the end; null without one."""
    line = _col(line)
    at = F.locate(LOG_SEPARATOR, line)
    after = F.substr(line, at + F.lit(len(LOG_SEPARATOR)))
    return F.when(at > 0, F.substring_index(after, LOG_SEPARATOR, 1))


def status_token(line: Column | str, status_index: int = STATUS_TOKEN) -> Column:
    """The raw status token of a log line, or null when the request part is shorter."""
    tokens = F.split(request_part(line), " ", status_index + 2)
    return F.get(tokens, status_index)


def log_status(line: Column | str, status_index: int = STATUS_TOKEN) -> Column:
    """The status of a log line as an int; null when missing or unreadable."""
    return strict_int(status_token(line, status_index))


def computed_once(df: DataFrame) -> DataFrame:
    """Materialises the columns of `df` per row before any later filter runs.

    Catalyst pushes a filter below the projection that computes the columns it
    tests, substituting their expressions, so filtering on a parsed field
    would parse each line once for the filter and again for the output. A
    one-element generator is a step filters are not pushed through: the fields
    are computed once, then filtered. Select only the columns needed first.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))
