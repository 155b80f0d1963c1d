"""Streaming reports: files arrive in several deliveries, the job stops and restarts, nothing counts twice."""

from __future__ import annotations

import datetime
import os

import pytest

from linetally.plans import logs, records, sales
from linetally.streaming import jobs, sources, upserts
from linetally.streaming.upserts import compact, current_rows, write_changes
from tests.compare import assert_same_rows
from tests.lines import LINE_SCHEMA

# Invented sales files, delivered in two batches of files.
FIRST_DELIVERY = [
    ("sales/s1/2022.txt", 1, "01-01-2022 A x 1"),
    ("sales/s1/2022.txt", 2, "date city product price"),
    ("sales/s1/2022.txt", 3, "02-01-2022 B x 2.5"),
]
SECOND_DELIVERY = [
    ("sales/s2/2023.txt", 1, "01-01-2023 A x 10"),
    ("sales/s2/2023.txt", 2, "01-01-2023 A x 10"),
    ("sales/s2/2023.txt", 3, "99-99-2023 C x 1,5"),
    ("sales/s2/_partial.txt", 1, "01-01-2023 A x 1000"),
]


def deliver(spark, landing, rows, schema=LINE_SCHEMA):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)


def test_sales_stream_resumes_without_double_counting(spark, scratch):
    landing, table, quarantine, checkpoint = (os.path.join(scratch, n) for n in ("in", "totals", "bad", "ckpt"))

    def run():
        lines = sources.line_table_stream(spark, landing, max_files_per_trigger=1)
        jobs.await_all(jobs.sales_by_city_stream(lines, table, checkpoint, quarantine))

    deliver(spark, landing, FIRST_DELIVERY)
    run()
    assert_same_rows(jobs.current_city_totals(spark, table).collect(), [("A", 1.0), ("B", 2.5)])

    deliver(spark, landing, SECOND_DELIVERY)
    run()
    run()  # nothing new: totals stay
    everything = spark.createDataFrame(FIRST_DELIVERY + SECOND_DELIVERY, LINE_SCHEMA).where("path not like '%/\\_%'")
    assert_same_rows(jobs.current_city_totals(spark, table).collect(), sales.sales_by_city_validated(everything).collect())
    assert jobs.current_city_totals(spark, table).collect()[0].total_sales == 21.0
    skipped = sorted((r.path, r.line_no, r.reason) for r in spark.read.parquet(quarantine).collect())
    assert skipped == [("sales/s1/2022.txt", 2, "bad_price"), ("sales/s2/2023.txt", 3, "bad_price")]


RECORD_SCHEMA = sources.SALE_RECORD_SCHEMA


def test_late_exports_fold_into_their_sale_year(spark, scratch):
    landing, table, checkpoint = (os.path.join(scratch, n) for n in ("in", "totals", "ckpt"))
    day = datetime.date
    at = datetime.datetime
    first = [
        (1, day(2022, 12, 30), "A", "p", 5.0, at(2022, 12, 30, 10)),
        (2, day(2023, 1, 2), " A", "p", 1.0, at(2023, 1, 2, 10)),
        (3, None, "A", "p", 9.0, at(2023, 1, 3, 10)),
    ]
    late = [
        (4, day(2022, 6, 1), "A", "p", -2.0, at(2023, 9, 1, 10)),  # refund exported 15 months later
        (4, day(2022, 6, 1), "A", "p", -2.0, at(2023, 9, 1, 10)),  # exported twice: both count
        (5, day(2023, 3, 1), "A", None, 3.0, at(2023, 9, 2, 10)),
        (6, day(2023, 3, 1), None, "p", 3.0, at(2023, 9, 2, 10)),
    ]

    def run():
        stream = sources.sale_record_stream(spark, landing, max_files_per_trigger=1)
        jobs.await_all(jobs.sales_by_city_and_year_records_stream(stream, table, checkpoint))

    deliver(spark, landing, first, RECORD_SCHEMA)
    run()
    deliver(spark, landing, late, RECORD_SCHEMA)
    run()
    got = jobs.current_city_year_totals(spark, table).collect()
    assert [tuple(r) for r in got] == [(" A", 2023, 1.0), ("A", 2022, 1.0), ("A", 2023, 3.0)]
    batch = records.sales_by_city_and_year_records(spark.createDataFrame(first + late, RECORD_SCHEMA))
    assert_same_rows(got, batch.collect())


# Invented access-log lines, delivered in two batches of files.
LOG_FIRST_DELIVERY = [
    ("logs/w1/a.log", 1, '1.1.1.1 -- [t +0000] "GET /a HTTP/1.1" 200 5'),
    ("logs/w1/a.log", 2, '2.2.2.2 -- [t +0000] "GET /a HTTP/1.1" 500 5'),
    ("logs/w1/a.log", 3, ""),
]
LOG_SECOND_DELIVERY = [
    ("logs/w1/b.log", 1, '1.1.1.1 -- [t +0000] "GET /a HTTP/1.1" 0200 5'),
    ("logs/w1/b.log", 2, '1.1.1.1 -- [t +0000] "-" 400 0'),
    ("logs/w1/.b.log.tmp", 1, '1.1.1.1 -- [t +0000] "GET /a HTTP/1.1" 200 5'),
]


def test_log_streams_resume_and_equal_the_batch_reports(spark, scratch):
    landing = os.path.join(scratch, "in")
    by_ip, report, checkpoint = (os.path.join(scratch, n) for n in ("by_ip", "report", "ckpt"))

    def run():
        lines = sources.line_table_stream(spark, landing, max_files_per_trigger=1)
        jobs.await_all([
            jobs.requests_by_ip_stream(lines, by_ip, checkpoint),
            jobs.request_report_stream(lines, "1.1.1.1", report, checkpoint),
        ])

    deliver(spark, landing, LOG_FIRST_DELIVERY)
    run()
    assert_same_rows(jobs.current_request_report(spark, report).collect(), [("1.1.1.1", 1), ("total-request", 3)])
    deliver(spark, landing, LOG_SECOND_DELIVERY)
    run()
    everything = spark.createDataFrame(LOG_FIRST_DELIVERY + LOG_SECOND_DELIVERY, LINE_SCHEMA).where("path not like '%/.%'")
    assert [tuple(r) for r in jobs.current_requests_by_ip(spark, by_ip).collect()] == [
        tuple(r) for r in logs.requests_by_ip(everything).collect()
    ]
    assert [tuple(r) for r in jobs.current_request_report(spark, report).collect()] == [
        ("1.1.1.1", 2), ("total-request", 5),
    ]
    assert_same_rows(
        jobs.current_request_report(spark, report).collect(),
        logs.request_report_validated(everything, "1.1.1.1").collect(),
    )


def test_replayed_batch_leaves_the_current_rows_unchanged(spark, scratch):
    table = os.path.join(scratch, "table")
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v bigint")
    write_changes(first, table, 0)
    write_changes(spark.createDataFrame([("a", 5)], "k string, v bigint"), table, 1)
    write_changes(spark.createDataFrame([("a", 5)], "k string, v bigint"), table, 1)
    assert sorted(tuple(r) for r in current_rows(spark, table, ["k"]).collect()) == [("a", 5), ("b", 2)]


def test_text_file_stream_matches_the_batch_report(spark, scratch):
    from linetally.sources.lines import read_lines

    landing = os.path.join(scratch, "landing")
    files = {
        "web1/a.log": [r[2] for r in LOG_FIRST_DELIVERY],
        "web2/b.log": [r[2] for r in LOG_SECOND_DELIVERY[:2]],
        "web2/.b.log.tmp": ['9.9.9.9 -- [t +0000] "GET /a HTTP/1.1" 200 5'],
    }
    for name, texts in files.items():
        path = os.path.join(landing, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as handle:
            handle.write("\n".join(texts) + "\n")
    table, checkpoint = os.path.join(scratch, "by_ip"), os.path.join(scratch, "ckpt")
    jobs.await_all(jobs.requests_by_ip_stream(sources.text_file_stream(spark, landing, 1), table, checkpoint))
    got = [tuple(r) for r in jobs.current_requests_by_ip(spark, table).collect()]
    assert got == [tuple(r) for r in logs.requests_by_ip(read_lines(spark, landing, line_numbers=False)).collect()]
    assert got == [("1.1.1.1", 3, 2), ("2.2.2.2", 1, 0)]


def test_compact_writes_the_current_content_once(spark, scratch):
    table, snapshot = os.path.join(scratch, "table"), os.path.join(scratch, "snapshot")
    for batch, rows in enumerate([[("a", 1), ("b", 2)], [("a", 3)], [("c", 4), ("b", 5)]]):
        write_changes(spark.createDataFrame(rows, "k string, v bigint"), table, batch)
    compact(spark, table, ["k"], snapshot)
    assert sorted(tuple(r) for r in spark.read.parquet(snapshot).collect()) == [("a", 3), ("b", 5), ("c", 4)]


def test_record_stream_reads_the_export_as_written(spark, data_root, scratch):
    from linetally import warehouse

    export = warehouse.sale_record_rows(spark, f"{data_root}/sf0.001")
    landing = os.path.join(scratch, "exports")
    export.write.parquet(landing)
    stream = sources.sale_record_stream(spark, landing)
    assert stream.schema == export.schema
    query = stream.writeStream.format("memory").queryName("exports_seen").trigger(availableNow=True).start()
    query.awaitTermination()
    assert_same_rows(spark.table("exports_seen").collect(), export.collect())


def test_streams_over_an_empty_landing_folder_report_nothing(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    report, checkpoint = os.path.join(scratch, "report"), os.path.join(scratch, "ckpt")
    lines = sources.line_table_stream(spark, landing)
    jobs.await_all(jobs.request_report_stream(lines, "1.1.1.1", report, checkpoint))
    assert jobs.current_request_report(spark, report).collect() == []
    assert jobs.current_city_totals(spark, os.path.join(scratch, "never-written")).collect() == []


def test_year_stream_resumes_and_equals_the_batch_report(spark, scratch):
    landing, table, quarantine, checkpoint = (os.path.join(scratch, n) for n in ("in", "totals", "bad", "ckpt"))

    def run():
        lines = sources.line_table_stream(spark, landing, max_files_per_trigger=1)
        jobs.await_all(jobs.sales_by_city_for_year_stream(lines, 2023, table, checkpoint, quarantine))

    deliver(spark, landing, FIRST_DELIVERY)
    run()
    deliver(spark, landing, SECOND_DELIVERY)
    run()
    everything = spark.createDataFrame(FIRST_DELIVERY + SECOND_DELIVERY, LINE_SCHEMA).where("path not like '%/\\_%'")
    assert [tuple(r) for r in jobs.current_city_totals(spark, table).collect()] == [("A", 20.0)]
    assert_same_rows(
        jobs.current_city_totals(spark, table).collect(),
        sales.sales_by_city_for_year_validated(everything, 2023).collect(),
    )
    skipped = sorted((r.path, r.line_no, r.reason) for r in spark.read.parquet(quarantine).collect())
    assert skipped == [("sales/s1/2022.txt", 2, "bad_date"), ("sales/s2/2023.txt", 3, "bad_date")]


def test_a_table_is_compacted_while_its_stream_goes_on(spark, scratch, monkeypatch):
    """Also when a compaction is stopped halfway: the next run repeats the batch and counts nothing twice."""
    landing, table, checkpoint = (os.path.join(scratch, n) for n in ("in", "totals", "ckpt"))
    lines = []

    def arrive(files):
        for number in range(files):
            more = [("logs/a.log", len(lines) + at, f'10.0.0.{at % 3} -- [t +0] "GET /{number} H" {200 + at % 2} 1') for at in range(7)]
            lines.extend(more)
            deliver(spark, landing, more)

    def run():
        source = sources.line_table_stream(spark, landing, max_files_per_trigger=1)
        jobs.await_all(jobs.requests_by_ip_stream(source, table, checkpoint, compact_every=2))

    def check():
        expected = logs.requests_by_ip(spark.createDataFrame(lines, LINE_SCHEMA)).collect()
        assert_same_rows(jobs.current_requests_by_ip(spark, table).collect(), expected)

    def batches():
        return sorted(name for name in os.listdir(table) if name.startswith("batch_id="))

    arrive(5)
    run()
    check()
    assert batches() == ["batch_id=2", "batch_id=3", "batch_id=4"]  # the first two are compacted and removed

    def stop(*_):
        raise OSError("stopped")

    arrive(1)
    with monkeypatch.context() as broken:
        broken.setattr(upserts, "publish", stop)
        with pytest.raises(Exception, match="stopped"):
            run()
    check()
    run()
    check()
    arrive(4)
    run()
    check()
    assert sorted(name for name in os.listdir(f"{table}/_compacted") if name.startswith("through="))[-1] == "through=9"
