"""Line sources, report files and positions."""

from __future__ import annotations

import gzip
import os

import pytest

from linetally.operators.reports import order_report, with_positions
from linetally.sources.lines import read_lines, visible_lines
from linetally.sources.report_files import read_report, write_report
from tests.lines import make_files


def write_text(path: str, text: str, mode: str = "w") -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, mode, newline="") as handle:
        handle.write(text)


def test_read_lines_numbers_lines_across_file_splits(spark, scratch):
    folder = os.path.join(scratch, "in")
    big = [f"line {i:06d} " + "x" * (i % 50) for i in range(1, 6001)]
    write_text(os.path.join(folder, "big.txt"), "\n".join(big) + "\n")
    write_text(os.path.join(folder, "small.txt"), "a\r\nb\rc\n\nd")
    write_text(os.path.join(folder, "_skip.txt"), "hidden\n")
    write_text(os.path.join(folder, ".skip.txt"), "hidden\n")
    with gzip.open(os.path.join(folder, "zipped.txt.gz"), "wt") as handle:
        handle.write("g1\ng2\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        lines = read_lines(spark, folder)
        assert lines.rdd.getNumPartitions() > 3
        got = {(os.path.basename(r.path), r.line_no): r.line for r in lines.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {k: v for k, v in got.items() if k[0] == "big.txt"} == {("big.txt", i + 1): t for i, t in enumerate(big)}
    assert {k: v for k, v in got.items() if k[0] == "small.txt"} == {
        ("small.txt", 1): "a", ("small.txt", 2): "b", ("small.txt", 3): "c", ("small.txt", 4): "", ("small.txt", 5): "d",
    }
    assert {k: v for k, v in got.items() if k[0] == "zipped.txt.gz"} == {("zipped.txt.gz", 1): "g1", ("zipped.txt.gz", 2): "g2"}
    assert not any(name.startswith(("_", ".")) for name, _ in got)


def test_read_lines_without_numbers(spark, scratch):
    write_text(os.path.join(scratch, "in", "f.txt"), "x\ny\n")
    got = read_lines(spark, os.path.join(scratch, "in"), line_numbers=False).collect()
    assert sorted(r.line for r in got) == ["x", "y"] and all(r.line_no is None for r in got)


def test_visible_lines_drop_hidden_files(spark):
    lines = make_files(spark, {"d/a.txt": ["1"], "d/_b.txt": ["2"], "d/.c.tmp": ["3"], "_d/e.txt": ["4"]})
    assert sorted(r.line for r in visible_lines(lines).collect()) == ["1", "4"]


def test_report_files_round_trip(spark, scratch):
    report = spark.createDataFrame(
        [("b", 1.0), ("B", 12345678.9), ("é", float("nan")), ("a", 0.1), ("Z", -2.5)], "city string, total_sales double"
    )
    folder = os.path.join(scratch, "report")
    write_report(report, folder)
    assert os.path.exists(os.path.join(folder, "_SUCCESS"))
    parts = [p for p in os.listdir(folder) if p.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(folder, parts[0]), encoding="utf-8") as handle:
        assert handle.read().splitlines() == ["B\t1.23456789E7", "Z\t-2.5", "a\t0.1", "b\t1.0", "é\tNaN"]
    back = read_report(spark, folder, ["city", "total_sales"], ["string", "double"]).collect()
    assert [r.city for r in back] == ["B", "Z", "a", "b", "é"]
    with pytest.raises(Exception, match="already exists"):
        write_report(report, folder)


def test_large_reports_are_written_in_key_order_across_files(spark, scratch):
    report = spark.range(5000).selectExpr("format_string('ip-%05d', cast(id * 7919 % 5000 as int)) as ip", "id as requests")
    folder = os.path.join(scratch, "by-ip")
    write_report(report, folder)
    keys = []
    for name in sorted(p for p in os.listdir(folder) if p.startswith("part-")):
        with open(os.path.join(folder, name)) as handle:
            keys += [line.split("\t")[0] for line in handle.read().splitlines()]
    assert keys == sorted(keys) and len(keys) == 5000


def test_positions_follow_the_existing_order(spark):
    report = spark.range(3000).selectExpr("cast(id * 7919 % 3000 as string) as city", "id as total").repartition(7)
    numbered = with_positions(order_report(report)).collect()
    ordered = sorted(numbered, key=lambda r: r.line_no)
    assert [r.line_no for r in ordered] == list(range(1, 3001))
    assert [r.city for r in ordered] == sorted(r.city for r in numbered)


def test_line_numbers_without_broadcasting_the_offsets(spark, scratch, monkeypatch):
    from linetally.sources import lines as line_sources

    folder = os.path.join(scratch, "in")
    texts = [f"row {i}" for i in range(1, 2001)]
    write_text(os.path.join(folder, "f.txt"), "\n".join(texts) + "\n")
    monkeypatch.setattr(line_sources, "MAX_BROADCAST_SPLITS", 0)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = sorted((r.line_no, r.line) for r in read_lines(spark, folder).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == [(i + 1, t) for i, t in enumerate(texts)]


def test_many_small_files_are_read_in_few_tasks(spark, scratch, monkeypatch):
    files = {f"{number:02d}.txt": [f"{number}-{line}" for line in range(number % 4)] for number in range(60)}
    for name, lines in files.items():
        with open(f"{scratch}/{name}", "w") as file:
            file.write("".join(f"{line}\n" for line in lines))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4m")  # a task of its own for every file
    try:
        lines = read_lines(spark, scratch)
        assert lines.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
        found = sorted((os.path.basename(row["path"]), row["line_no"], row["line"]) for row in lines.collect())
        assert found == [(name, number, line) for name, texts in files.items() for number, line in enumerate(texts, 1)]
        monkeypatch.setattr("linetally.sources.lines.TASK_BYTES", 1)  # now every file is large enough for a task
        assert read_lines(spark, scratch).rdd.getNumPartitions() > 40
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_saved_results_keep_their_rows_and_use_the_configured_folder(spark):
    from linetally.session import checkpoint_dir, saved

    configured = spark.conf.get("spark.checkpoint.dir")
    assert configured.rstrip("/").split("/")[-1] in checkpoint_dir(spark)
    df = spark.range(100).selectExpr("id % 7 as k").groupBy("k").count()
    assert sorted(tuple(r) for r in saved(df).collect()) == sorted(tuple(r) for r in df.collect())


def test_empty_inputs(spark, scratch):
    folder = os.path.join(scratch, "empty")
    os.makedirs(folder)
    assert read_lines(spark, folder).collect() == []
    empty_report = spark.createDataFrame([], "city string, total_sales double")
    assert with_positions(order_report(empty_report)).collect() == []
