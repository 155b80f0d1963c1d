"""Delivered files as real text files, and filed sales matched to exports, on small invented rows."""

from __future__ import annotations

import datetime
import math
import random
import re

import pytest

from linetally.plans import matching
from linetally.sources.deliveries import delivered_lines, put_files

DELIVERY = "delivery_id bigint, path string, delivered_at timestamp_ntz, content string"


def test_every_line_comes_back_with_its_number(spark, scratch):
    at = datetime.datetime
    files = {
        "in/a+b c/%41é=1.txt": "\ufeffone\r\ntwo\rthree\n\n\nlast", "in/ends.txt": "x\r", "in/blank.txt": "\n", "in/crlf.txt": "\r\n \r\n",
        "in/odd.txt": "a\x0bb\x0cc d\x85e \n\tf", "long.txt": "word " * 30_000 + "\nend\n", "in/mark.txt": "\ufeff", "in/empty.txt": ""}
    rows = [(number, path, at(2024, 1, 2), content) for number, (path, content) in enumerate(files.items(), 10)]
    rows += [(99, "in/ends.txt", at(2024, 1, 1), "older\n"), (1, "in/ends.txt", at(2024, 1, 2), "lower number\n"),
             (100, "in/_half.txt", at(2024, 1, 3), "hidden\n"), (101, "in/.tmp", at(2024, 1, 3), "hidden\n")]
    put_files(spark.createDataFrame(rows, DELIVERY).repartition(3), f"{scratch}/files")
    found = {(row["path"], row["line_no"]): row["line"] for row in delivered_lines(spark, f"{scratch}/files").collect()}
    expected = {}
    for path, content in files.items():
        lines = re.split("\r\n|\r|\n", content.removeprefix("\ufeff"))
        for number, line in enumerate(lines if lines[-1] else lines[:-1], 1):
            expected[path, number] = line
    assert found == expected


def plain_matches(filed, exports):
    """The same matching, one export after the other."""
    def alike(one, other):
        return None not in (*one, *other) and one[:2] == other[:2] and (one[2] == other[2] or math.isnan(one[2]) and math.isnan(other[2]))

    free, left, result = sorted(filed, key=lambda sale: sale[:2]), [], []
    for export in sorted(exports, key=lambda export: export[0]):
        sale = next((one for one in free if one[2] == export[1] and alike(one[3:], export[2:])), None)
        if sale:
            free.remove(sale)
            result.append(("same_day", *sale[:3], *export))
        else:
            left.append(export)
    for export in sorted(left, key=lambda export: (export[1] or datetime.date.max, export[0])):
        days = {one: (export[1] - one[2]).days for one in free if export[1] and alike(one[3:], export[2:])}
        sale = min((one for one, late in days.items() if 1 <= late <= 7), key=lambda one: (days[one], one[:2]), default=None)
        if sale:
            free.remove(sale)
        result.append(("later", *sale[:3], *export) if sale else ("export_only", None, None, None, *export))
    return result + [("filed_only", *sale[:3], None, None, *sale[3:]) for sale in free]


@pytest.mark.parametrize("seed", range(3))
def test_matching_equals_a_plain_walk(spark, seed):
    choice = random.Random(seed)
    start = datetime.date(2024, 2, 20)

    def sale(*kinds):
        return (start + datetime.timedelta(choice.randrange(25)), choice.choice("AB"), choice.choice("xy"), choice.choice([1.0, 2.5, math.nan, 0.0]))

    filed = [(f"s/{number % 5}.txt", number, *sale()) for number in range(250)]
    exports = [(number, *sale()) for number in range(240)]
    exports += [(900, None, "A", "x", 1.0), (901, start, None, "x", 1.0), (902, start, "A", None, 1.0), (903, start, "A", "x", None), (904, start, "A", "x", -0.0)]
    found = matching.match_sales(
        spark.createDataFrame(filed, "path string, line_no bigint, sale_date date, city string, product string, price double"),
        spark.createDataFrame(exports, "export_id bigint, sale_date date, city string, product string, price double"))
    assert found.columns == list(matching.COLUMNS)

    def shown(rows):
        return sorted(str((*row[:-1], None if row[-1] is None else row[-1] + 0.0)) for row in map(tuple, rows))

    assert shown(found.collect()) == shown(plain_matches(filed, exports))
