"""Visits, hourly traffic, failing urls, best products, reconciliation and the sales history on small invented rows."""

from __future__ import annotations

import datetime
import math
import random
import statistics
from collections import Counter

from linetally import warehouse
from linetally.operators.reports import with_total_before
from linetally.plans import products, traffic
from tests.lines import make_files


def at(hour, minute=0, second=0, day=1):
    return datetime.datetime(2024, 1, day, hour, minute, second)


def entry(ip, time, url="/a", status="200", zone="+0000", day="01"):
    return f'{ip} -- [{day}/Jan/2024:{time} {zone}] "GET {url} HTTP/1.1" {status} 5'


LOG = [
    entry("a", "10:00:00"), entry("a", "10:30:00", status="500"), entry("a", "11:00:01"), entry("a", "11:00:01"),
    entry("b", "23:50:00", status="404", url="/x?y=1"), entry("b", "00:10:00", day="02", status="0404", url="/x?y=1"),
    entry("b", "01:30:00", zone="+0200", day="02", status="x"), entry("c", "24:00:00"), entry("c", "10:00:00", day="32"),
    entry("c", "10:00:00 ", status="503", url="/z"), "no address", "", 'd -- "-" 404 0', entry("c", "bad", status="599", url="/t"),
]


def test_visits_join_across_midnight_and_split_at_pauses(spark):
    found = traffic.client_sessions(make_files(spark, {"l/1.log": LOG[::2], "l/2.log": LOG[1::2]})).collect()
    assert sorted(map(tuple, found)) == [
        ("a", at(10), at(10, 30), 2, 1), ("a", at(11, 0, 1), at(11, 0, 1), 2, 2),
        ("b", at(23, 30), at(0, 10, day=2), 3, 0),
    ]


def test_hours_count_clients_once(spark):
    found = traffic.traffic_by_hour(make_files(spark, {"l/1.log": LOG})).collect()
    assert sorted(map(tuple, found)) == [
        (at(10), 2, 1, 1, 1), (at(11), 2, 1, 2, 0), (at(23), 2, 1, 0, 0), (at(0, day=2), 1, 1, 0, 0)]


def test_failing_urls(spark):
    found = traffic.failures_by_url(make_files(spark, {"l/1.log": LOG})).collect()
    assert sorted(map(tuple, found)) == [
        ("/a", 500, 1, 1, at(10, 30)), ("/t", 599, 1, 1, None), ("/x?y=1", 404, 2, 1, at(0, 10, day=2))]


SALES = ["01-01-2024 A x 5", "01-01-2024 A y 5.001", "bad A z 7d", "01-01-2024 A z -7", "01-01-2024 A w NaN",
         "01-01-2024 B x 1,5", "01-01-2024 A", "31-02-2023 B v Infinity"]


def test_best_products_compare_cents_and_then_names(spark):
    lines = make_files(spark, {"s/1.txt": SALES})
    found = products.top_products_by_city(lines, k=2).collect()
    assert sorted(map(tuple, found)) == [("A", 1, "x", 5.0), ("A", 2, "y", 5.001)]
    assert sorted(row["reason"] for row in products.top_products_quarantine(lines).collect()) == [
        "bad_price", "not_finite", "not_finite", "too_few_tokens"]


def test_reconciliation_holds_what_either_side_has(spark):
    records = spark.createDataFrame(
        [(datetime.date(2024, 5, 1), "A", 2.0), (datetime.date(2022, 5, 1), "C", 3.0), (None, "A", 9.0)],
        "sale_date date, city string, price double")
    found = {tuple(row)[:2]: tuple(row)[2:] for row in
             products.reconcile_sales(make_files(spark, {"s/1.txt": SALES}), records).collect()}
    assert found[("C", 2022)] == (0, 0.0, 1, 3.0) and found[("B", 2023)] == (1, math.inf, 0, 0.0)
    assert found[("A", 2024)][0] == 4 and math.isnan(found[("A", 2024)][1]) and found[("A", 2024)][2:] == (1, 2.0)
    assert len(found) == 3


def test_sales_history_keeps_every_different_row(spark, data_root):
    for tables in ("sf0.001", "odd"):
        rows = warehouse.sale_record_rows(spark, f"{data_root}/{tables}")
        history = warehouse.deduplicate_sale_records(spark, f"{data_root}/{tables}")
        assert history.agg({"exports": "sum"}).first()[0] == rows.count()
        assert history.count() == rows.distinct().count()


def test_hours_do_not_merge_where_clocks_change(spark):
    """In a session whose clocks skip an hour, times in UTC stay in their own hours."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        log = make_files(spark, {"l/1.log": [line.replace("01/Jan", "10/Mar") for line in (entry("a", "02:15:00"), entry("a", "03:15:00"))]})
        assert [row["requests"] for row in traffic.traffic_by_hour(log).collect()] == [1, 1]
        peaks = traffic.peak_open_visits(traffic.client_sessions(log)).collect()
        assert sorted(row["peak_at"].hour for row in peaks) == [2, 3]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_peaks_equal_a_count_of_every_second(spark):
    choice = random.Random(3)
    start = at(0)
    visits = []
    for _ in range(60):
        begin = choice.choice([choice.randrange(30_000), 3_600 * choice.randrange(9)])
        visits.append((start + datetime.timedelta(seconds=begin), start + datetime.timedelta(seconds=begin + choice.choice([0, 0, 59, 3_599, 9_000]))))
    visits.append((at(20), at(23)))
    open_at = Counter(begin + datetime.timedelta(seconds=more) for begin, end in visits for more in range(int((end - begin).total_seconds()) + 1))
    expected = {}
    for time in sorted(open_at):
        hour = time.replace(minute=0, second=0)
        if open_at[time] > expected.get(hour, (0,))[0]:
            expected[hour] = open_at[time], time
    found = traffic.peak_open_visits(spark.createDataFrame(visits, "session_start timestamp_ntz, session_end timestamp_ntz"))
    assert {row["hour"]: (row["peak_visits"], row["peak_at"]) for row in found.collect()} == expected
    assert traffic.peak_open_visits(found.limit(0).selectExpr("hour session_start", "hour session_end")).count() == 0


def test_peaks_of_equal_short_and_unknown_visits(spark):
    visits = [(at(10, 59, 59), at(10, 59, 59)), (at(10, 59, 59), at(10, 59, 59)), (at(10, 59, 58), at(10, 59, 59)),
              (at(11), at(11)), (at(12, 30), at(12, 31)), (at(12, 31), at(14)), (None, at(15)), (at(15), None), (None, None)]
    rows = spark.createDataFrame(visits, "session_start timestamp_ntz, session_end timestamp_ntz")
    assert sorted(map(tuple, traffic.peak_open_visits(rows).collect())) == [
        (at(10), 3, at(10, 59, 59)), (at(11), 1, at(11)), (at(12), 2, at(12, 31)), (at(13), 1, at(13)), (at(14), 1, at(14))]


def test_outages_and_floods_stand_out(spark):
    choice = random.Random(4)
    counts = {at(0) + datetime.timedelta(hours=hour): choice.randrange(3, 9) + 20 * (hour % 24 == 12) for hour in range(24 * 40)}
    counts[at(12) + datetime.timedelta(35)] = 3_000
    del counts[at(12) + datetime.timedelta(33)], counts[at(5) + datetime.timedelta(3)]
    expected = []
    for day in range(28, 40):
        for hour in range(24):
            time = at(hour) + datetime.timedelta(day)
            history = [counts.get(time - datetime.timedelta(back), 0) for back in range(1, 29)]
            usual = statistics.median(history)
            spread = statistics.median(abs(one - usual) for one in history)
            if abs(counts.get(time, 0) - usual) > 5 * max(spread, 1):
                expected.append((time, counts.get(time, 0), usual, spread))
    rows = spark.createDataFrame(list(counts.items()), "hour timestamp_ntz, requests bigint")
    assert sorted(map(tuple, traffic.unusual_hours(rows).collect())) == expected and len(expected) >= 2
    assert traffic.unusual_hours(rows.limit(0)).count() == 0


def test_quantiles_and_totals_before_hold_for_one_large_city(spark):
    choice = random.Random(5)
    prices = [round(choice.lognormvariate(3, 2), 2) * choice.choice([1, 1, 1, -1]) for _ in range(5_000)] + [0.0, -0.0, 1e300, -1e300]
    lines = make_files(spark, {"s/1.txt": [f"x A p {price}" for price in prices] + ["x B p 7", "x C p NaN", "x C p"]})
    found = {row["city"]: tuple(row)[1:] for row in products.price_quantiles_by_city(lines).collect()}
    ordered = sorted(prices)
    assert found == {"A": (len(prices), *(ordered[math.ceil(len(prices) * percent / 100) - 1] for percent in products.PERCENTS)),
                     "B": (1, 7.0, 7.0, 7.0, 7.0, 7.0)}
    rows = spark.createDataFrame([(key, key % 7 - 3) for key in range(500)], "key int, value int").repartition(6)
    before = with_total_before(rows, "key", "value", "before").collect()
    assert {row["key"]: row["before"] for row in before} == {key: sum(one % 7 - 3 for one in range(key)) for key in range(500)}


def test_active_clients_are_close_to_exact_counts(spark, data_root):
    tables = f"{data_root}/sf0.01"
    seen = {(row["day"], row["ip"]) for row in traffic.requests(warehouse.access_lines(spark, tables)).where("time is not null")
            .selectExpr("to_date(time) day", "ip").distinct().collect()}
    by_day = {}
    for day, ip in seen:
        by_day.setdefault(day, set()).add(ip)

    def exact(last, days):
        return len(set().union(*(by_day.get(last - datetime.timedelta(back), ()) for back in range(days))))

    rows = warehouse.active_clients(spark, tables).collect()
    assert {row["day"] for row in rows} == set(by_day) and len(rows) == len(by_day)
    for row in rows:
        for days, count in zip(traffic.PERIODS, tuple(row)[1:]):
            assert abs(count - exact(row["day"], days)) <= max(2, 0.05 * exact(row["day"], days))
    summaries = traffic.client_summaries(warehouse.access_lines(spark, tables))
    whole = traffic.clients_between(summaries, "2023-02-01", "2023-12-31").first()["clients"]
    assert abs(whole / exact(datetime.date(2023, 12, 31), 334) - 1) < 0.05
    assert traffic.clients_between(summaries, "1999-01-01", "1999-01-02").first()["clients"] == 0
