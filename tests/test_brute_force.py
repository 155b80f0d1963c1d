"""Reports on generated dirty lines agree with a plain-Python reading of the same rules."""

from __future__ import annotations

import calendar
import datetime
import re
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from linetally.plans import logs, sales
from tests.compare import assert_same_rows
from tests.lines import make_lines

_PRICE = re.compile(r"[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)[\x00-\x20]*")
_DATE = re.compile(r"(0[1-9]|[12][0-9]|3[01])-(0[1-9]|1[0-2])-([0-9]{4})")
_INT = re.compile(r"[+-]?[0-9]+")
_OUTER = "".join(chr(i) for i in range(33))


def py_price(token):
    if token is None or not _PRICE.fullmatch(token):
        return None
    core = token.strip(_OUTER)
    if core[-1] in "dDfF":
        core = core[:-1]
    return float(core)


def py_date(token):
    match = _DATE.fullmatch(token or "")
    if not match or match.group(3) == "0000":
        return None
    day, month, year = int(match.group(1)), int(match.group(2)), int(match.group(3))
    return datetime.date(year, month, min(day, calendar.monthrange(year, month)[1]))


def py_sales_fields(line):
    tokens = line.split(" ") + [None] * 4
    return len(line.split(" ")) >= 4, py_date(tokens[0]), tokens[1], py_price(tokens[3])


def py_totals(lines, keep, key):
    totals, seen = defaultdict(float), set()
    for line in lines:
        has_fields, date, city, price = py_sales_fields(line)
        if has_fields and price is not None and keep(date):
            k = key(city, date)
            totals[k] += price
            seen.add(k)
    return [(*k, totals[k]) if isinstance(k, tuple) else (k, totals[k]) for k in seen]


# Invented tokens for generated sales lines, readable and not.
DATES = ["05-01-2022", "31-12-2022", "31-04-2022", "29-02-2023", "29-02-2024", "01-01-2023", "2022-01-01",
         "1-1-2022", "32-01-2022", "00-01-2022", "01-13-2022", "01-01-0000", "", "date"]
CITIES = ["Rabat", "rabat", "Fès", "Fès", "Nova Ardel", "", " Rabat", "city"]
PRODUCTS = ["tv", "phone 14", "", "x" * 40, "product"]
PRICES = ["10", "1200.50", "-3.75", "1e3", "1.2345e2", "12.5d", "0", "NaN", "1,5", "", "inf", "0x1p3", "price",
          "7.", ".5", "-Infinity"]

sales_line = st.builds(
    lambda d, c, p, v, sep, cut: sep.join([d, c, p, v])[: cut or None],
    st.sampled_from(DATES), st.sampled_from(CITIES), st.sampled_from(PRODUCTS), st.sampled_from(PRICES),
    st.sampled_from([" ", " ", " ", "  "]), st.sampled_from([0, 0, 0, 0, 12, 25]),
)


def in_2022(date):
    return date is not None and date.year == 2022


@settings(max_examples=25, deadline=None)
@given(st.lists(sales_line, min_size=0, max_size=60))
def test_sales_reports_agree_with_python(spark, texts):
    lines = make_lines(spark, texts)
    expected_city = py_totals(texts, lambda d: True, lambda c, d: c)
    assert_same_rows(sales.sales_by_city_validated(lines).collect(), expected_city)
    expected_year = py_totals(texts, in_2022, lambda c, d: c)
    assert_same_rows(sales.sales_by_city_for_year_validated(lines, 2022).collect(), expected_year)
    expected_all = py_totals(texts, lambda d: d is not None, lambda c, d: (c, d.year))
    assert_same_rows(sales.sales_by_city_and_year(lines).collect(), expected_all)
    reasons = {r.line_no: r.reason for r in sales.sales_quarantine(lines).collect()}
    for n, text in enumerate(texts, start=1):
        has_fields, date, _, price = py_sales_fields(text)
        want = "too_few_tokens" if not has_fields else "bad_date" if date is None else "bad_price" if price is None else None
        assert reasons.get(n) == want, text


# Invented pieces of generated access-log lines.
ADDRESSES = ["10.0.0.1", "10.0.0.10", " 10.0.0.1", "2001:db8::1", "", "10.0.0.1 "]
SEPARATORS = [" -- ", " -- ", " - - ", " --  ", ""]
REQUESTS = ['[01/Mar/2024:10:00:00 +0000] "GET /a HTTP/1.1" {s} 512',
            '[01/Mar/2024:10:00:00 +0000] "GET /a b HTTP/1.1" {s} 512',
            '[01/Mar/2024:10:00:00 +0000] "-" {s} 0',
            '[01/Mar/2024:10:00:00 +0000] "GET /a HTTP/1.1" {s} 512 -- x y z w v 200 1',
            "truncated {s}"]
STATUSES = ["200", "0200", "+200", "404", "200\t", "abc", "2147483648", "", "-200"]

log_line = st.builds(
    lambda a, sep, r, s: a + sep + r.format(s=s),
    st.sampled_from(ADDRESSES), st.sampled_from(SEPARATORS), st.sampled_from(REQUESTS), st.sampled_from(STATUSES),
)


def py_log_fields(line):
    if " -- " not in line:
        return line, False, None
    address, rest = line.split(" -- ", 1)
    tokens = rest.split(" -- ", 1)[0].split(" ")
    token = tokens[5] if len(tokens) > 5 else None
    status = int(token) if token is not None and _INT.fullmatch(token) else None
    if status is not None and not -(2**31) <= status < 2**31:
        status = None
    return address, True, status


@settings(max_examples=25, deadline=None)
@given(st.lists(log_line, min_size=0, max_size=60))
def test_log_reports_agree_with_python(spark, texts):
    lines = make_lines(spark, texts)
    per_ip = defaultdict(lambda: [0, 0])
    for text in texts:
        address, has_sep, status = py_log_fields(text)
        if has_sep:
            per_ip[address][0] += 1
            per_ip[address][1] += status == 200
    assert_same_rows(logs.requests_by_ip(lines).collect(), [(k, v[0], v[1]) for k, v in per_ip.items()])
    assert_same_rows(logs.successes_by_ip(lines).collect(), [(k, v[1]) for k, v in per_ip.items() if v[1]])
    for ip in ("10.0.0.1", " 10.0.0.1"):
        hits = sum(1 for t in texts if py_log_fields(t)[0] == ip and py_log_fields(t)[2] == 200)
        expected = [(m, n) for m, n in ((ip, hits), ("total-request", len(texts))) if n > 0]
        assert_same_rows(logs.request_report_validated(lines, ip).collect(), expected)
        unreadable = any(py_log_fields(t)[0] == ip and py_log_fields(t)[2] is None for t in texts)
        if not unreadable:
            assert_same_rows(logs.request_report(lines, ip).collect(), expected)
