"""Request reports over raw access-log lines `<ip> -- <request part>`.

A line's address is its text before the first ' -- ', compared as exact
text. Its request part runs from there to the next ' -- ' or the end, and
the status is token 5 of that part split at single spaces (empty tokens
kept), read as an integer. Only status 200 is a success.

* `request_report` is the strict job: it counts every line, blank and
  malformed ones included, plus the successes of one address, and fails as a
  whole when one of that address's lines has no readable status;
* `request_report_validated` never fails and quarantines those lines instead;
* `requests_by_ip` and `successes_by_ip` report every address at once.

Each is a single scan with partial aggregation, so the busiest address (a
health checker sending a tenth of all lines) adds one row per task to the
shuffle, not one per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.functions.parsing import (
    LOG_SEPARATOR,
    STATUS_TOKEN,
    SUCCESS_STATUS,
    TOTAL_LABEL,
    computed_once,
    has_address,
    log_address,
    log_status,
)
from linetally.operators.logs import check_address, count_by_ip, requests_from, successful_requests, total_requests
from linetally.operators.reports import order_report, stack_metrics
from linetally.session import saved


def access_log_table(lines: DataFrame, status_index: int = STATUS_TOKEN, strict: bool = True) -> DataFrame:
    """Raw log lines as typed (ip, status), one row per line.

    Strict: the address of a line without a separator is the whole line, and
    reading the status of a line where it is missing or unreadable fails the
    job. Spark evaluates the status only for rows that reach it, so a job that
    filters on the address first fails only on that address's lines.

    Lenient: ip is null for a line without a separator, and status is null
    when ip is null or the status cannot be read.
    """
    status = log_status("line", status_index)
    if strict:
        place = F.concat_ws(":", F.col("path"), F.col("line_no").cast("string"))
        where = F.concat_ws("", F.lit("unreadable status at "), place, F.lit(": "), F.col("line"))
        return lines.select(
            log_address("line").alias("ip"),
            F.when(status.isNotNull(), status).otherwise(F.raise_error(where)).alias("status"),
        )
    with_address = has_address("line")
    return lines.select(
        F.when(with_address, log_address("line")).alias("ip"),
        F.when(with_address, status).alias("status"),
    )


def load_access_log_table(lines: DataFrame, status_index: int = STATUS_TOKEN) -> DataFrame:
    """(path, line_no, ip, status) for every line; ip or status null where unreadable. Never fails."""
    with_address = has_address("line")
    return lines.select(
        "path",
        "line_no",
        F.when(with_address, log_address("line")).alias("ip"),
        F.when(with_address, log_status("line", status_index)).alias("status"),
    )


def load_access_log_rows(lines: DataFrame, status_index: int = STATUS_TOKEN) -> DataFrame:
    """`load_access_log_table` plus `line` and `reason` for unreadable lines and a `quarantined` flag.

    Written with partitionBy("quarantined"), one pass gives both the typed
    request table and the quarantine table.
    """
    with_address = has_address("line")
    parsed = lines.select(
        "path",
        "line_no",
        "line",
        F.when(with_address, log_address("line")).alias("ip"),
        F.when(with_address, log_status("line", status_index)).alias("status"),
    )
    reason = F.when(F.col("ip").isNull(), F.lit("no_address")).when(F.col("status").isNull(), F.lit("bad_status"))
    return parsed.select(
        "path",
        "line_no",
        "ip",
        "status",
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("line")).alias("line"),
        reason.isNotNull().alias("quarantined"),
    )


def access_log_quarantine(lines: DataFrame, status_index: int = STATUS_TOKEN) -> DataFrame:
    """Lines without an address or a readable status, as (path, line_no, line, reason)."""
    reason = F.when(~has_address("line"), F.lit("no_address")).when(
        log_status("line", status_index).isNull(), F.lit("bad_status")
    )
    reasons = computed_once(lines.select("path", "line_no", "line", reason.alias("reason")))
    return reasons.where(F.col("reason").isNotNull())


def _report_rows(totals: DataFrame, ip: str) -> DataFrame:
    """Turns one (total, hits) row into the report rows that are above zero, ordered by metric."""
    rows = totals.select(
        F.explode(
            F.array(
                F.struct(F.lit(TOTAL_LABEL).alias("metric"), F.col("total").alias("requests")),
                F.struct(F.lit(ip).alias("metric"), F.col("hits").alias("requests")),
            )
        ).alias("row")
    ).select("row.metric", "row.requests")
    return order_report(rows.where(F.col("requests") > 0))


def _is_success(status: Column) -> Column:
    return status == SUCCESS_STATUS


def request_report(lines: DataFrame, ip: str, status_index: int = STATUS_TOKEN) -> DataFrame:
    """('total-request', all lines) and (ip, its status-200 lines), each only when above zero.

    One scan computes both counts. The status is read only on the lines of
    `ip`, and a missing or unreadable one there fails the whole job.
    """
    ip = check_address(ip)
    log = access_log_table(lines, status_index, strict=True)
    target = F.col("ip") == F.lit(ip)
    totals = log.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.when(target, _is_success(F.col("status")))).alias("hits"),
    )
    return _report_rows(totals, ip)


def request_report_two_scans(lines: DataFrame, ip: str, status_index: int = STATUS_TOKEN) -> DataFrame:
    """The same report built as a union of two aggregates, reading the lines twice.

    Kept as the plain composition of the operators it is made of; it agrees
    with `request_report` and is slower.
    """
    ip = check_address(ip)
    log = access_log_table(lines, status_index, strict=True)
    return order_report(stack_metrics(total_requests(log), count_by_ip(successful_requests(requests_from(log, ip)))))


def request_report_validated(lines: DataFrame, ip: str, status_index: int = STATUS_TOKEN) -> DataFrame:
    """The report of `request_report` that never fails: an unreadable status counts as not 200."""
    ip = check_address(ip)
    target = log_address("line") == F.lit(ip)
    status = log_status("line", status_index)
    totals = lines.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(target & F.coalesce(_is_success(status), F.lit(False))).alias("hits"),
    )
    return _report_rows(totals, ip)


def request_quarantine(lines: DataFrame, ip: str, status_index: int = STATUS_TOKEN) -> DataFrame:
    """The lines of `ip` whose status is missing or unreadable, as (path, line_no, line, reason)."""
    ip = check_address(ip)
    target = log_address("line") == F.lit(ip)
    return lines.where(target & log_status("line", status_index).isNull()).select(
        "path", "line_no", "line", F.lit("bad_status").alias("reason")
    )


def request_report_validated_with_quarantine(
    lines: DataFrame, ip: str, status_index: int = STATUS_TOKEN
) -> tuple[DataFrame, DataFrame]:
    """`request_report_validated` and `request_quarantine` from one scan of `lines`.

    The lines to quarantine are grouped by their own identity and every other
    line falls into one shared group, so each task sends one row for all the
    ordinary lines plus the few unreadable ones. The small result is saved
    with checkpoint(), then read for the report and for the quarantine.
    """
    ip = check_address(ip)
    target = log_address("line") == F.lit(ip)
    status = log_status("line", status_index)
    skipped = target & status.isNull()
    grouped = saved(
        lines.groupBy(
            *[F.when(skipped, F.col(c)).alias(c) for c in ("path", "line_no", "line")],
            F.when(skipped, F.lit("bad_status")).alias("reason"),
        ).agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(target & F.coalesce(_is_success(status), F.lit(False))).alias("hits"),
        )
    )
    totals = grouped.agg(F.sum("total").alias("total"), F.sum("hits").alias("hits"))
    quarantine = grouped.where(F.col("reason").isNotNull()).select("path", "line_no", "line", "reason")
    return _report_rows(totals, ip), quarantine


def requests_by_ip(lines: DataFrame, status_index: int = STATUS_TOKEN) -> DataFrame:
    """(ip, requests, successes) for every address, ascending by ip; never fails.

    Lines without a separator have no address and are left out. A line with
    an unreadable status counts as a request but not as a success.
    """
    log = access_log_table(lines, status_index, strict=False).where(F.col("ip").isNotNull())
    report = log.groupBy("ip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(_is_success(F.col("status"))).alias("successes"),
    )
    return order_report(report)


def successes_by_ip(lines: DataFrame, status_index: int = STATUS_TOKEN) -> DataFrame:
    """(ip, successes) for every address with at least one status-200 line, ascending by ip.

    The status test sits inside the aggregate instead of a filter, so it runs
    where the aggregation runs rather than being pushed into the scan.
    """
    log = access_log_table(lines, status_index, strict=False).where(F.col("ip").isNotNull())
    counts = log.groupBy("ip").agg(F.count_if(_is_success(F.col("status"))).alias("successes"))
    return order_report(counts.where(F.col("successes") > 0))


def requests_from_ip(lines: DataFrame, ip: str, status_index: int = STATUS_TOKEN) -> DataFrame:
    """Every line of one address with its parsed status (null when unreadable).

    The prefix test `line LIKE '<ip> -- %'` is pushed to parquet scans and
    discards most lines cheaply; the exact address test then removes lines
    whose first separator comes earlier.
    """
    prefix = ip + LOG_SEPARATOR
    own = lines.where(F.col("line").startswith(prefix) & (log_address("line") == F.lit(ip)))
    return own.select("path", "line_no", "line", log_status("line", status_index).alias("status"))
