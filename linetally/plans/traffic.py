"""Reports over the times and urls of access-log lines: visits, traffic by hour and failing urls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.functions.parsing import SUCCESS_STATUS, computed_once, has_address, log_address, request_part, strict_int
from linetally.operators.reports import with_total_before
from linetally.session import saved

MONTHS = "JanFebMarAprMayJunJulAugSepOctNovDec"
# The two time tokens of a log line: [dd/Mon/yyyy:HH:MM:SS +hhmm]
_TIME_PATTERN = (
    r"^\[([0-9]{2})/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/([0-9]{4}):"
    r"([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9]) ([+-][0-9]{2})([0-5][0-9])\]\z"
)
# Minutes without a request that end a visit.
VISIT_GAP = 30
# Days back, the day itself included, over which active clients are counted.
PERIODS = (1, 7, 30)
# Binary logarithm of the places in a summary of clients: at most 16 KB a day, and counts within about 1%.
SUMMARY_PRECISION = 14


def log_time(tokens: Column) -> Column:
    """The time of a log line in UTC, without a zone; null when unreadable."""
    text = F.concat(F.get(tokens, 0), F.lit(" "), F.get(tokens, 1))

    def part(group: int) -> Column:
        return F.regexp_extract(text, _TIME_PATTERN, group).try_cast("int")

    month = F.floor((F.position(F.regexp_extract(text, _TIME_PATTERN, 2), F.lit(MONTHS)) + 2) / 3).cast("int")
    local = F.try_make_timestamp_ntz(part(3), month, part(1), part(4), part(5), part(6))
    west = F.regexp_extract(text, _TIME_PATTERN, 7).startswith("-")
    offset = part(7) * 60 + F.when(west, -part(8)).otherwise(part(8))
    return F.when(text.rlike(_TIME_PATTERN), F.timestamp_add("MINUTE", -offset, local))


def hour_of(time: Column | str) -> Column:
    """The start of the hour of a time without a zone, whatever the session's time zone."""
    time = F.col(time) if isinstance(time, str) else time
    return F.timestamp_add("HOUR", F.hour(time), F.to_date(time).cast("timestamp_ntz"))


def requests(lines: DataFrame) -> DataFrame:
    """(ip, time, status, url) of every line with an address; each of the last three null when unreadable.

    url is null unless the request is quoted and has exactly a method, a url and a protocol.
    """
    tokens = F.col("tokens")
    split = lines.where(has_address("line")).select(
        log_address("line").alias("ip"), F.split(request_part("line"), " ", 7).alias("tokens"))
    quoted = F.get(tokens, 2).startswith('"') & F.get(tokens, 4).endswith('"')
    return computed_once(computed_once(split).select(
        "ip", log_time(tokens).alias("time"), strict_int(F.get(tokens, 5)).alias("status"),
        F.when(quoted, F.get(tokens, 3)).alias("url")))


def traffic_by_hour(lines: DataFrame) -> DataFrame:
    """(hour, requests, clients, successes, server_errors) of every hour with a request, in UTC.

    Counts go through one row for each hour and client, so clients are counted exactly in one pass.
    """
    by_client = requests(lines).where("time is not null").groupBy(hour_of("time").alias("hour"), "ip").agg(
        F.count("*").alias("requests"), F.count_if(F.col("status") == SUCCESS_STATUS).alias("successes"),
        F.count_if(F.col("status").between(500, 599)).alias("server_errors"))
    return by_client.groupBy("hour").agg(
        F.sum("requests").alias("requests"), F.count("*").alias("clients"),
        F.sum("successes").alias("successes"), F.sum("server_errors").alias("server_errors"))


def failures_by_url(lines: DataFrame) -> DataFrame:
    """(url, status, requests, clients, last_seen) of every url that answered with a status from 400 to 599."""
    failed = requests(lines).where(F.col("url").isNotNull() & F.col("status").between(400, 599))
    by_client = failed.groupBy("url", "status", "ip").agg(F.count("*").alias("requests"), F.max("time").alias("last_seen"))
    return by_client.groupBy("url", "status").agg(
        F.sum("requests").alias("requests"), F.count("*").alias("clients"), F.max("last_seen").alias("last_seen"))


def _joined_visits(parts: DataFrame, keys: Sequence[str], gap_minutes: int,
                   start: str = "session_start", end: str = "session_end") -> DataFrame:
    """Joins the parts of visits of equal `keys` with no pause above the gap between them.

    `start` and `end` name the columns with the first and last time of a part.
    """
    in_order = Window.partitionBy(*keys).orderBy(start, end)
    before = F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = before.isNull() | (F.col(start) > F.timestamp_add("MINUTE", F.lit(gap_minutes), before))
    numbered = parts.withColumn("begins", begins.cast("int")).withColumn("visit", F.sum("begins").over(in_order))
    return numbered.groupBy(*keys, "visit").agg(
        F.min(start).alias("session_start"), F.max(end).alias("session_end"),
        F.sum("requests").alias("requests"), F.sum("successes").alias("successes")).drop("visit")


def client_sessions(lines: DataFrame, gap_minutes: int = VISIT_GAP) -> DataFrame:
    """(ip, session_start, session_end, requests, successes): each address's requests grouped into visits.

    Visits are first formed within each day, so a busy address is spread over many
    tasks; what is left to join across days is a few parts for each address and day.
    """
    seconds = requests(lines).where("time is not null").groupBy("ip", "time").agg(
        F.count("*").alias("requests"), F.count_if(F.col("status") == SUCCESS_STATUS).alias("successes"))
    # A second is the smallest part of a visit: it begins and ends at its one time.
    by_day = _joined_visits(seconds.withColumn("day", F.to_date("time")), ["ip", "day"], gap_minutes, "time", "time")
    return _joined_visits(by_day.drop("day"), ["ip"], gap_minutes)


def peak_open_visits(visits: DataFrame) -> DataFrame:
    """(hour, peak_visits, peak_at): the most `visits` (session_start, session_end) open at one moment of each hour.

    A visit is open from its first to its last second, both included; `peak_at` is the first moment with
    the peak. Hours in which no visit is open have no row. Openings and closings are added up by
    second and by hour; the visits open when an hour begins are carried over from the hours before.
    """
    def moment(time: Column, opened: int, closed: int) -> Column:
        return F.struct(time.alias("time"), F.lit(opened).alias("opened"), F.lit(closed).alias("closed"))

    # Visits of one second have both edges in the same moment, which leaves one row of them to shuffle.
    edges = F.array(moment(F.col("session_start"), 1, 0), moment(F.col("session_end"), 0, 1))
    # Hours that a visit spans begin with a moment of their own, also when nothing changes in them.
    last_hour = hour_of("session_end")
    spanned = F.transform(F.sequence(F.lit(0), F.timestamp_diff("HOUR", hour_of("session_start"), last_hour).cast("int")),
                          lambda back: moment(F.timestamp_add("HOUR", -back, last_hour), 0, 0))
    changes = visits.select(F.inline(F.concat(edges, spanned))).groupBy("time").agg(
        F.sum(F.col("opened") - F.col("closed")).alias("change"), F.sum("closed").alias("closed"))
    changes = changes.withColumn("hour", hour_of("time"))
    # Visits that close in a second are still open in it.
    open_then = F.sum("change").over(Window.partitionBy("hour").orderBy("time")) + F.col("closed")
    # One row per hour, saved so that putting the hours in order does not read all visits again.
    hours = saved(changes.withColumn("open_then", open_then).groupBy("hour").agg(
        F.sum("change").alias("net"), F.min(F.struct((-F.col("open_then")).alias("less"), "time")).alias("most")))
    return with_total_before(hours, "hour", "net", "open_before").select(
        "hour", (F.col("open_before") - F.col("most.less")).alias("peak_visits"), F.col("most.time").alias("peak_at")).where("peak_visits > 0")


def unusual_hours(traffic: DataFrame, days: int = 28, factor: float = 5.0) -> DataFrame:
    """(hour, requests, expected, spread) of the hours of `traffic` (hour, requests) far from what is usual.

    `expected` is the median of the same hour on the `days` days before, `spread` the median distance from
    it; an hour is unusual when it differs by more than `factor` times the spread, or times 1 if that is
    more. Hours without a row have no requests. The first `days` days are never judged.
    """
    span = traffic.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).where("first is not null")
    day = F.explode(F.sequence(F.to_date("first"), F.to_date("last"))).alias("day")
    hours = span.select("first", "last", day).select(
        "first", "last", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("of_day"), "day").select(
        "first", "last", "of_day", F.timestamp_add("HOUR", F.col("of_day"), F.col("day").cast("timestamp_ntz")).alias("hour"))
    counts = hours.where("hour between first and last").join(traffic.select("hour", "requests"), "hour", "left").select(
        "first", "of_day", "hour", F.coalesce("requests", F.lit(0)).alias("requests"))

    def median(values: Column) -> Column:
        return F.get(F.transform(F.array(F.array_sort(values)), lambda ordered: (
            F.get(ordered, F.lit((days - 1) // 2)) + F.get(ordered, F.lit(days // 2))) / 2), F.lit(0))

    before = Window.partitionBy("of_day").orderBy("hour").rowsBetween(-days, -1)
    judged = counts.withColumn("history", F.collect_list("requests").over(before)).where(
        F.col("hour") >= F.timestamp_add("DAY", F.lit(days), "first"))
    judged = judged.withColumn("expected", median(F.col("history")))
    judged = judged.withColumn("spread", median(F.transform("history", lambda one: F.abs(one - F.col("expected")))))
    return judged.where(F.abs(F.col("requests") - F.col("expected")) > factor * F.greatest("spread", F.lit(1.0))).select(
        "hour", "requests", "expected", "spread")


def client_summaries(lines: DataFrame) -> DataFrame:
    """(day, clients): for every UTC day a summary of its distinct addresses, of bounded size however many there are."""
    return requests(lines).where("time is not null").groupBy(F.to_date("time").alias("day")).agg(
        F.hll_sketch_agg("ip", SUMMARY_PRECISION).alias("clients"))


def clients_between(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """(clients): the number of distinct addresses from the day `first` to the day `last`, from stored summaries."""
    period = summaries.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return period.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("clients")), F.lit(0).cast("bigint")).alias("clients"))


def active_clients(summaries: DataFrame, periods: Sequence[int] = PERIODS) -> DataFrame:
    """(day, clients_1_day, clients_7_days, ...): distinct addresses of the days that end with each day of `summaries`.

    An address seen on several days counts once. Each day's summary is handed on to the days whose
    periods hold it, and the summaries that a day gets are united.
    """
    back = F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1))).alias("back")
    handed_on = summaries.select("day", "clients", back).select(F.date_add("day", F.col("back")).alias("day"), "back", "clients")
    return handed_on.join(summaries.select("day"), "day", "left_semi").groupBy("day").agg(*(
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("back") < days, F.col("clients")))).alias(
            f"clients_{days}_day{'s' if days > 1 else ''}") for days in periods))
