"""Replaying every recorded report invocation in one job.

`job_runs` records each time a report was started: the job, its input (a
folder or a single file), its output folder and its third argument (a year
or a client address). Replaying the runs one by one would scan the same files
again for every run. Instead:

1. one scan aggregates the lines per file (and per city and year, or per
   client address), partially before the shuffle;
2. each file's summary is copied to every folder that contains it (a path
   `a/b/c.txt` belongs to inputs `a`, `a/b` and `a/b/c.txt`), which turns
   "input is this folder or file" into an equi-join on the input path;
3. the summaries are added up per input path and saved with checkpoint(),
   so the lines are read once however many steps use the summary;
4. the saved summary is joined to the runs.

The work grows with the number of files and runs, not with lines times runs,
and a folder named by thousands of runs is summed once.

A run fails, in this order of checks, when its argument is unusable, when an
earlier-submitted run already named the same output folder, or when its input
makes the single report fail (an unreadable line or date for the sales
reports, an unreadable status of the address for the log report).
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.functions.parsing import (
    SUCCESS_STATUS,
    TOTAL_LABEL,
    log_address,
    log_status,
    path_prefixes,
)
from linetally.plans.sales import sales_fields
from linetally.session import saved
from linetally.sources.folders import absolute_path, finish_report, remove_folder, require_new

CITY_JOB = "sales-by-city"
YEAR_JOB = "sales-by-city-year"
LOG_JOB = "logs-analyser"

# The year argument: an integer with optional sign, surrounding white space (as trimmed by Java) allowed.
_YEAR_ARG_PATTERN = r"^[\x00-\x20]*([+-]?[0-9]+)[\x00-\x20]*\z"

# Largest number of distinct run addresses looked up through a broadcast copy; one short string each.
MAX_BROADCAST_ADDRESSES = 200_000

OUTCOME_COLUMNS = ("run_id", "job", "input_path", "output_path", "arg", "succeeded", "reason")


def with_output_taken(runs: DataFrame, all_runs: DataFrame) -> DataFrame:
    """Adds `output_taken`: some run of any job was submitted earlier with the same output folder.

    Of runs submitted at the same time, the one with the smaller run_id came first. The
    first run per folder is an aggregate joined back, not a window, so a folder
    reused by many runs never piles into one task.
    """
    submission = F.struct("submitted_at", "run_id")
    first = all_runs.groupBy("output_path").agg(F.min(submission).alias("_first"))
    return runs.join(first, "output_path", "left").withColumn(
        "output_taken", F.coalesce(submission > F.col("_first"), F.lit(False))
    ).drop("_first")


def _outcome(reason: Column) -> list[Column]:
    return [reason.isNull().alias("succeeded"), reason.alias("reason")]


def _by_input_path(summary: DataFrame, input_paths: DataFrame, keys: list[str], sums: list[str]) -> DataFrame:
    """Adds up per-file summary rows for every run input (folder or the file itself) containing the file.

    Prefixes that no run names are dropped before the aggregation.
    """
    exploded = summary.select(F.explode(path_prefixes("path")).alias("input_path"), *keys, *sums)
    named = exploded.join(input_paths, "input_path", "left_semi")
    return named.groupBy("input_path", *keys).agg(*[F.sum(c).alias(c) for c in sums])


# ---------------------------------------------------------------- sales runs


def _sales_summary(lines: DataFrame, input_paths: DataFrame) -> DataFrame:
    """Per (input path, sale year, city): total of the priced lines and counts of unreadable ones."""
    fields = sales_fields(lines)
    priced = F.col("has_fields") & F.col("price").isNotNull()
    per_file = fields.groupBy("path", F.year("sale_date").alias("sale_year"), "city").agg(
        F.sum(F.when(priced, F.col("price"))).alias("total"),
        F.count_if(~priced).alias("unpriced"),
        F.count_if(F.col("sale_date").isNull()).alias("undated"),
    )
    return _by_input_path(per_file, input_paths, ["sale_year", "city"], ["total", "unpriced", "undated"])


def sales_run_outcomes(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per recorded sales report run: whether it succeeded and, if not, why."""
    return replay_sales_runs(runs, lines)[0]


def sales_runs_report(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """(run_id, city, total_sales) of every successful sales report run, ascending by run and city."""
    return replay_sales_runs(runs, lines)[1]


def replay_sales_runs(runs: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The outcomes and the report rows of the recorded sales report runs, from one pass over the lines."""
    own = runs.where(F.col("job").isin(CITY_JOB, YEAR_JOB))
    year_text = F.regexp_extract(F.coalesce(F.col("arg"), F.lit("")), _YEAR_ARG_PATTERN, 1)
    params = with_output_taken(own, runs).withColumn(
        "run_year",
        F.when((F.col("job") == YEAR_JOB) & (year_text != ""), year_text.try_cast("int")),
    )
    summary = saved(_sales_summary(lines, params.select("input_path").distinct()))
    health = summary.groupBy("input_path").agg(
        F.sum("unpriced").alias("unpriced_all"), F.sum("undated").alias("undated_all")
    )
    year_health = summary.groupBy("input_path", "sale_year").agg(F.sum("unpriced").alias("unpriced_year"))
    checked = params.join(health, "input_path", "left").join(
        year_health.withColumnRenamed("sale_year", "run_year"), ["input_path", "run_year"], "left"
    )
    is_year_job = F.col("job") == YEAR_JOB
    reason = (
        F.when(F.col("output_taken"), F.lit("output_exists"))
        .when(is_year_job & F.col("run_year").isNull(), F.lit("bad_year"))
        .when(~is_year_job & (F.coalesce(F.col("unpriced_all"), F.lit(0)) > 0), F.lit("unreadable_line"))
        .when(is_year_job & (F.coalesce(F.col("undated_all"), F.lit(0)) > 0), F.lit("unreadable_date"))
        .when(is_year_job & (F.coalesce(F.col("unpriced_year"), F.lit(0)) > 0), F.lit("unreadable_line"))
    )
    outcomes = checked.select(
        "run_id", "job", "input_path", "output_path", "arg", "run_year", *_outcome(reason)
    )
    succeeded = outcomes.where("succeeded")

    city_totals = summary.groupBy("input_path", "city").agg(F.sum("total").alias("total_sales"))
    city_rows = succeeded.where(F.col("job") == CITY_JOB).join(city_totals, "input_path")
    year_rows = (
        succeeded.where(is_year_job)
        .join(summary.withColumnRenamed("sale_year", "run_year"), ["input_path", "run_year"])
        .withColumnRenamed("total", "total_sales")
    )
    report = (
        city_rows.select("run_id", "city", "total_sales")
        .unionByName(year_rows.select("run_id", "city", "total_sales"))
        .orderBy("run_id", "city")
    )
    return outcomes.select(*OUTCOME_COLUMNS), report


# ---------------------------------------------------------------- log runs


def _log_summary(lines: DataFrame, addresses: DataFrame) -> DataFrame:
    """Per file and asked-for address: lines, status-200 lines and unreadable statuses.

    Only addresses some run asks about need counts of their own. When there
    are at most MAX_BROADCAST_ADDRESSES of them (counted first), each line looks
    its address up in a broadcast copy, and all other lines of a file share one
    group with a null address, so the summary has about one row per file and
    the status is parsed only on the asked-for lines. Beyond that bound the
    lines are grouped by every address instead, with no broadcast.
    """
    status = log_status("line")
    if addresses.count() <= MAX_BROADCAST_ADDRESSES:
        wanted = F.broadcast(addresses.withColumnRenamed("address", "_wanted"))
        keyed = lines.join(wanted, log_address("line") == F.col("_wanted"), "left")
        address = F.col("_wanted")
    else:
        keyed, address = lines, log_address("line")
    asked = address.isNotNull()
    return keyed.groupBy("path", address.alias("address")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(asked & (status == SUCCESS_STATUS)).alias("hits"),
        F.count_if(asked & status.isNull()).alias("unreadable"),
    )


def replay_log_runs(runs: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The outcomes and the report rows of the recorded log-analyser runs, from one pass over the lines."""
    own = runs.where(F.col("job") == LOG_JOB)
    params = with_output_taken(own, runs)
    input_paths = params.select("input_path").distinct()
    addresses = params.where(F.col("arg").isNotNull()).select(F.col("arg").alias("address")).distinct()

    per_file = saved(_log_summary(lines, addresses))
    totals = _by_input_path(per_file.select("path", "lines"), input_paths, [], ["lines"])
    per_address = _by_input_path(
        per_file.join(addresses, "address", "left_semi"), input_paths, ["address"], ["hits", "unreadable"]
    )

    checked = params.join(totals, "input_path", "left").join(
        per_address.withColumnRenamed("address", "arg"), ["input_path", "arg"], "left"
    )
    reason = (
        F.when(F.col("arg").isNull(), F.lit("no_address"))
        .when(F.col("arg") == TOTAL_LABEL, F.lit("reserved_address"))
        .when(F.col("output_taken"), F.lit("output_exists"))
        .when(F.coalesce(F.col("unreadable"), F.lit(0)) > 0, F.lit("unreadable_status"))
    )
    outcomes = checked.select(*OUTCOME_COLUMNS[:5], "lines", "hits", *_outcome(reason))
    rows = (
        outcomes.where("succeeded")
        .select(
            "run_id",
            F.explode(
                F.array(
                    F.struct(F.lit(TOTAL_LABEL).alias("metric"), F.coalesce("lines", F.lit(0)).alias("requests")),
                    F.struct(F.col("arg").alias("metric"), F.coalesce("hits", F.lit(0)).alias("requests")),
                )
            ).alias("row"),
        )
        .select("run_id", "row.metric", F.col("row.requests").cast("bigint").alias("requests"))
        .where(F.col("requests") > 0)
        .orderBy("run_id", "metric")
    )
    return outcomes.select(*OUTCOME_COLUMNS), rows


def log_run_outcomes(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per recorded log-analyser run: whether it succeeded and, if not, why."""
    return replay_log_runs(runs, lines)[0]


def logs_runs_report(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """(run_id, metric, requests) of every successful log-analyser run, ascending by run and metric."""
    return replay_log_runs(runs, lines)[1]


# ---------------------------------------------------------------- writing the replayed reports


def write_run_reports(report: DataFrame, outcomes: DataFrame, key: str, location: str) -> None:
    """Writes each successful run's report as sorted key<TAB>value lines into its own output folder.

    The recorded output folders are placed below `location`, absolute ones too, so a
    replay leaves the reports of the original runs alone. None of them may exist yet.
    Each gets a `_SUCCESS` marker, also when its report is empty.

    One distributed, sorted write makes all reports, and a large one is spread over several
    files; the driver then only moves files, one run after the other.
    """
    spark, root = report.sparkSession, location.rstrip("/")
    below_root = F.regexp_replace(absolute_path("output_path", ""), "^/", "").alias("folder")
    succeeded = outcomes.where("succeeded").select("run_id", below_root)
    for run in succeeded.toLocalIterator():
        require_new(spark, f"{root}/{run.folder}")
    written = f"{root}/_replay-{uuid.uuid4().hex}"
    body = [F.col(c).cast("string") for c in report.columns if c != "run_id"]
    lines = report.orderBy("run_id", key).select("run_id", F.concat_ws("\t", *body).alias("value"))
    lines.write.partitionBy("run_id").text(written)
    for run in succeeded.toLocalIterator():
        finish_report(spark, f"{written}/run_id={run.run_id}", f"{root}/{run.folder}")
    remove_folder(spark, written)
